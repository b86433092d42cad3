"""Rerunning or chaining jobs must not lose rows or reintroduce stale ones."""

import json
from dataclasses import replace
from decimal import Decimal

import pytest

from rowtide import FEED
from rowtide.cli import discover_jobs
from rowtide.plans import capture, conformed, staging, warehouse
from rowtide.plans import log as log_jobs
from rowtide.plans.common import StreamOptions
from rowtide.plans.inputs import read_log, read_table
from rowtide.sources.store import StoredTable
from rowtide.streaming.state import open_dead_letter_table
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    CLAIMS_TOPIC,
    add_file,
    change,
    log,
    staged,
    collect_sorted,
    write_tables,
)
from tests.comparison import assert_same_rows, run_concurrently

# Intentionally malformed messages: the first is truncated (unrecoverable), the second double-encoded (recoverable).
CUT_OFF = b'{"claim_id'
QUOTED = json.dumps(json.dumps(change("c", 1, "C9"))).encode()


@pytest.mark.parametrize(
    "job", [staging.staging_merge_soft, staging.staging_ingest_hard_delete]
)
def test_overlapping_incremental_loads_match_full_load(spark, tmp_path, output, job):
    tables = generate_edge_case_tables(seed=3)
    records = sorted(
        tables["topic_records"],
        key=lambda record: (record["offset_no"], record["partition_no"]),
    )
    midpoint = len(records) // 2
    job(
        spark,
        write_tables(
            tmp_path / "first", **tables | {"topic_records": records[:midpoint]}
        ),
        output,
    )
    incremental_df = job(
        spark,
        write_tables(
            tmp_path / "second", topic_records=records[midpoint:] + records[:20]
        ),
        output,
    )

    assert_same_rows(
        incremental_df,
        job(spark, write_tables(tmp_path / "whole", **tables), f"{output}-whole"),
    )
    assert_same_rows(
        open_dead_letter_table(spark, output).read(),
        open_dead_letter_table(spark, f"{output}-whole").read(),
    )


def test_stream_continues_from_tables_written_by_multiple_batch_runs(
    spark, tmp_path, output
):
    for offset in range(3):
        records = log(change("c", 1, f"C{offset}"), first_offset=offset)
        data_dir = write_tables(tmp_path / str(offset), topic_records=records)
        staging_df = (
            staging.staging_merge_soft if offset < 2 else staging.staging_ingest_stream
        )(spark, data_dir, output)
    assert collect_sorted(staging_df, "id", "offset_no") == [
        ("C0", 0),
        ("C1", 1),
        ("C2", 2),
    ]


def test_replay_and_backfill_preserve_dead_letters_from_earlier_runs(
    spark, tmp_path, output
):
    log_jobs.dead_letter_records(
        spark,
        write_tables(tmp_path / "old", topic_records=log(CUT_OFF, QUOTED)),
        output,
    )
    new_dir = write_tables(
        tmp_path / "new",
        topic_records=log(QUOTED, CUT_OFF, change("c", 1), first_offset=2),
    )
    warehouse.daily_summary_backfill(spark, new_dir, output)
    for _ in range(2):
        assert collect_sorted(
            log_jobs.dead_letter_replay(spark, new_dir, output), "offset_no"
        ) == [(1,), (2,)]
        assert collect_sorted(
            open_dead_letter_table(spark, output).read(), "offset_no"
        ) == [(0,), (3,)]

    assert collect_sorted(read_log(spark, f"{output},{new_dir}"), "offset_no") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted(
        warehouse.daily_summary_backfill(spark, f"{output},{new_dir}"), "total_claims"
    ) == [(2,)]
    assert collect_sorted(
        warehouse.daily_summary_backfill(spark, output), "total_claims"
    ) == [(1,)]


def test_consumer_reads_only_latest_snapshot(spark, tmp_path, output):
    first_snapshot = [{"claim_id": "C1", "claim_status": "PENDING"}, {"claim_id": "C2"}]
    for i, claims in enumerate(
        [first_snapshot, [{"claim_id": "C1", "claim_status": "APPROVED"}]]
    ):
        capture.snapshot_publish(
            spark, write_tables(tmp_path / str(i), claims=claims), output
        )
    dynamic_df = conformed.stream_claims_dynamic(
        spark, output, stream=StreamOptions(source=f"{output}/snapshot_topics")
    )
    assert collect_sorted(dynamic_df, "claim_id", "claim_status") == [
        ("C1", "APPROVED")
    ]


def test_batch_jobs_read_archive_and_compacted_log(spark, awkward_dir, output):
    log_jobs.stream_change_archive(spark, awkward_dir, f"{output}/archived")
    archive_summary_df = warehouse.daily_summary_backfill(spark, f"{output}/archived")
    assert_same_rows(
        archive_summary_df, warehouse.daily_summary_backfill(spark, awkward_dir)
    )
    log_jobs.change_log_compact(spark, f"{output}/archived", f"{output}/compacted")
    compacted_df = read_log(spark, f"{output}/compacted")
    assert (
        compacted_df.count()
        == StoredTable(spark, f"{output}/compacted/compacted_log").read().count()
        > 0
    )
    assert compacted_df.exceptAll(read_log(spark, awkward_dir)).isEmpty()


@pytest.fixture(scope="module")
def under_another_prefix(request, spark, tmp_path_factory):
    changes = change("c", 1, claim_status="APPROVED", paid_amount=5), change(
        "c", 2, claim_status="DENIED"
    )
    records = log(*changes, topic=CLAIMS_TOPIC.replace("cdc", "eu"))
    data_dir = write_tables(tmp_path_factory.mktemp("prefixed"), topic_records=records)

    def check_job(name):
        assert not discover_jobs()[name](
            spark, data_dir, feed=replace(FEED, prefix="eu")
        ).isEmpty()

    return run_concurrently(request, check_job)


@pytest.mark.parametrize(
    "name",
    [
        "claim_status_transitions",
        "claim_version_history",
        "daily_summary_backfill",
        "op_sequence_anomalies",
        "payment_movement_ledger",
        "staging_merge_soft",
        "stream_claims_dynamic",
        "stream_conformed_merge",
        "stream_reversal_alerts",
    ],
)
def test_job_reads_changes_with_custom_topic_prefix(under_another_prefix, name):
    under_another_prefix[name].result()


def test_bootstrap_and_stream_build_shared_warehouse_from_scratch(
    spark, tmp_path, output
):
    data_dir = str(tmp_path / "tables")
    assert set(
        collect_sorted(
            warehouse.warehouse_bootstrap(spark, data_dir, output, "new_"), "row_count"
        )
    ) == {(0,)}
    dimension_records = [
        *log(change("c", 1, member_id="M1", state="QA"), topic="cdc.public.members"),
        *log(change("c", 1, provider_npi="P1"), topic="cdc.public.providers"),
    ]
    add_file(data_dir, "topic_records", log(change("c", 1)) + dimension_records)
    warehouse.end_to_end_stream(spark, data_dir, output, prefix="new_")
    add_file(data_dir, "topic_records", log(change("c", 2, "C2"), first_offset=1))
    warehouse.end_to_end_stream(spark, data_dir, output, prefix="new_")

    assert collect_sorted(
        spark.table("new_ANALYTICS.DAILY_CLAIM_SUMMARY"), "total_claims"
    ) == [(2,)]
    assert collect_sorted(
        spark.table("new_CONFORMED.MEMBERS"), "member_id", "state"
    ) == [("M1", "QA")]
    expected_counts = {"CLAIMS": 2, "MEMBERS": 1, "PROVIDERS": 1}
    for layer in ("CDC_STAGING", "CONFORMED"):
        assert {
            name: spark.table(f"new_{layer}.{name}").count() for name in expected_counts
        } == expected_counts
    rerun_df = warehouse.warehouse_bootstrap(spark, data_dir, output, "new_")
    assert dict(
        collect_sorted(rerun_df, "object_name", "row_count")
    ) == expected_counts | {"CLAIMS_DYNAMIC": 2, "DAILY_CLAIM_SUMMARY": 1}


@pytest.mark.parametrize(
    "job", [conformed.stream_conformed_merge, warehouse.end_to_end_stream]
)
def test_streams_populate_promoted_columns(spark, tmp_path, output, job):
    data_dir = write_tables(
        tmp_path,
        conformed_claims=[{"claim_id": "C1", "_deleted": False}],
        staging_claims=[staged("INSERT", 1, copay_amount=5)],
    )
    conformed.schema_drift_promote(spark, data_dir, output)
    job(spark, data_dir, output)
    add_file(data_dir, "topic_records", log(change("c", 2, "C2", copay_amount=7)))
    job(spark, data_dir, output)
    claims_df = read_table(spark, output, "conformed_claims")
    assert collect_sorted(claims_df, "claim_id", "copay_amount") == [
        ("C1", Decimal(5)),
        ("C2", Decimal(7)),
    ]


def test_trial_run_does_not_overwrite_production_report(spark, tmp_path, output):
    warehouse.daily_claim_summary(
        spark,
        write_tables(tmp_path / "real", staging_claims=[staged("INSERT", 1)]),
        output,
    )
    warehouse.daily_claim_summary(spark, write_tables(tmp_path / "trial"))
    assert collect_sorted(spark.table(warehouse.REPORT_VIEW_NAME), "total_claims") == [
        (1,)
    ]
    assert spark.table(f"TRIAL_{warehouse.REPORT_VIEW_NAME}").isEmpty()
