"""Tests that streams produce the same tables regardless of batch boundaries, ordering, duplicates and failures."""

import json
import os
import shutil
import time
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from rowtide import CLAIMS, LEGACY
from rowtide.cli import discover_jobs
from rowtide.operators.skew import HOT_KEY_ROWS_CONF
from rowtide.plans import conformed, warehouse
from rowtide.plans.common import StreamOptions
from rowtide.plans.inputs import read_table
from rowtide.plans.log import stream_change_archive
from rowtide.sources.store import StoredTable
from rowtide.sources.streams import stream_log
from rowtide.sources.tables import table_path
from rowtide.streaming.activity import EditBursts, ReversalAlerts
from rowtide.streaming.claims import ConformedMerge, DynamicClaims, WarehouseStream
from rowtide.streaming.enriched import EnrichedClaims
from rowtide.streaming.ingest import StagingIngest
from tests.builders import (
    CLAIMS_TOPIC,
    START,
    add_file,
    at,
    change,
    configured,
    create_df,
    log,
    collect_sorted,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_concurrently

# For each job, the table whose write fails in the second micro-batch while the job's other tables commit.
FAILING_TABLES = {
    "capture_publish_stream": "topics",
    "end_to_end_stream": "claims_dynamic",
    "live_warehouse_stream": "conformed_members",
    "multi_feed_stream": "cdc/conformed_claims",
    "staging_ingest_stream": "staging_members",
    "stream_change_archive": "deliveries",
    "stream_change_rate": "change_rate",
    "stream_claims_dynamic": "claims_dynamic",
    "stream_conformed_merge": "conformed_claims",
    "stream_edit_bursts": "sessions",
    "stream_enriched_claims": "enriched_claims",
    "stream_reversal_alerts": "alerts",
}


def apply_batches(spark, job, *batches, first_version=1):
    for version, records in enumerate(batches, first_version):
        job.apply(create_df(spark, "topic_records", records), version)


def record_table_reads(monkeypatch) -> list[tuple[str, int]]:
    """Spy on table scans and return a list that collects (table name, version) for each commit read."""
    scanned, original_scan = [], StoredTable._scan

    def record_scan(table, commits):
        scanned.extend(
            (table.path.rpartition("/")[2], commit.last) for commit in commits
        )
        return original_scan(table, commits)

    monkeypatch.setattr(StoredTable, "_scan", record_scan)
    return scanned


@pytest.fixture(scope="module")
def resumed(request, spark, awkward_dir, tmp_path_factory):
    """Run each selected job with one file per batch, fail it once and restart. The last batch has no usable records."""
    root = tmp_path_factory.mktemp("resumed")
    data_dir = str(shutil.copytree(awkward_dir, root / "tables"))
    add_file(
        data_dir, "topic_records", log(None, topic="heartbeat.cdc", first_offset=10**6)
    )
    add_file(
        data_dir,
        "change_envelopes",
        [{"log_pos": 10**6, "op": "c", "source_info": {"table_name": "audit"}}],
    )
    pending_failures = {
        f"{root}/{name}/{table}" for name, table in FAILING_TABLES.items()
    }
    original_write = StoredTable._write

    def write_or_fail_once(table, df, first, last, revision=0):
        path = table.path.removeprefix("file:")
        if last == 2 and path in pending_failures:
            pending_failures.remove(path)
            raise OSError("storage went away")
        original_write(table, df, first, last, revision)

    def check_recovery(name):
        run_job = partial(
            discover_jobs()[name],
            spark,
            data_dir,
            f"{root}/{name}",
            stream=StreamOptions(batch_size=1),
        )
        if name == "live_warehouse_stream":
            run_job = partial(run_job, prefix="resumed_")
        with pytest.raises(StreamingQueryException, match="storage went away"):
            run_job()
        assert_matches_sql(name, run_job(), data_dir)

    with pytest.MonkeyPatch.context() as patch, configured(
        spark, {HOT_KEY_ROWS_CONF: "12"}
    ):
        patch.setattr(StoredTable, "_write", write_or_fail_once)
        patch.setattr("rowtide.sources.store.COMPACT_EVERY", 2)
        return run_concurrently(request, check_recovery)


def test_ingest_accounts_for_every_record_and_preserves_unknown_fields(
    spark, tmp_path, output
):
    # The truncated message is intentionally malformed.
    records = log(
        change("c", 1, extra={"a": [1]}), None, b'{"claim_id', change("d", 2, "C2")
    )
    data_dir = write_tables(tmp_path, files=2, topic_records=[*records, records[2]])
    ingest = StagingIngest(spark, output)
    ingest.drain(stream_log(spark, table_path(data_dir, "topic_records"), batch_size=1))

    assert collect_sorted(ingest.batch_counts.read()) == [
        (0, 2, 1, 1, 0),
        (1, 3, 1, 0, 2),
    ]
    assert collect_sorted(
        ingest.dead_letters.read(), "table_name", "reason", "msg_value"
    ) == [("CDC_STAGING.CLAIMS", "bad_json", b'{"claim_id')]
    inserted, delete_marker = ingest.tables[CLAIMS].read().orderBy("id").collect()
    payload = json.loads(inserted.data)
    assert (
        payload.pop("__consumed_at")
        == inserted.updated_at.isoformat(timespec="microseconds") + "+00:00"
    )
    assert payload == change("INSERT", 1, extra={"a": [1]})
    assert (delete_marker.id, delete_marker.cdc_op) == ("C2", "DELETE")

    merged_df = conformed.conformed_claims_merge(spark, data_dir, staging=output)
    assert collect_sorted(merged_df, "claim_id", "_deleted") == [("C1", False)]


def test_jobs_can_read_upstream_job_outputs(spark, awkward_dir, output):
    report_df = warehouse.end_to_end_stream(spark, awkward_dir, output)
    upstream = WarehouseStream(spark, output)
    search_path = f"{output},{awkward_dir}"
    staging_df = read_table(spark, search_path, "staging_claims")
    assert_same_rows(
        staging_df, upstream.staging.tables[CLAIMS].read().select(staging_df.columns)
    )
    assert_same_rows(
        read_table(spark, search_path, "conformed_claims"),
        upstream.conformed[CLAIMS].read(),
    )
    assert_same_rows(
        read_table(spark, search_path, "members"),
        read_table(spark, awkward_dir, "members"),
    )
    assert_same_rows(upstream.report(), report_df)
    with pytest.raises(FileNotFoundError, match="No table members"):
        read_table(spark, output, "members")


def test_running_stream_picks_up_new_files(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, topic_records=log(change("c", 1, claim_status="PENDING"))
    )
    dynamic_claims = DynamicClaims(spark, output)
    query = dynamic_claims.start(
        stream_log(spark, table_path(data_dir, "topic_records")),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert collect_sorted(dynamic_claims.read(), "claim_status") == [("PENDING",)]
        add_file(
            data_dir,
            "topic_records",
            log(change("u", 2, claim_status="DENIED"), first_offset=1),
        )
        deadline = time.monotonic() + 60
        while collect_sorted(dynamic_claims.read(), "claim_status") != [("DENIED",)]:
            assert time.monotonic() < deadline
    finally:
        query.stop()


def test_restart_reads_backdated_files_and_only_subscribed_topics(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path,
        topic_records=log(change("c", 1)) + log(b"beat", topic="heartbeat.cdc"),
    )
    claims_only = StreamOptions(topics=[CLAIMS_TOPIC])
    stream_change_archive(spark, data_dir, output, claims_only)
    backdated_file = add_file(
        data_dir, "topic_records", log(change("u", 2), first_offset=1)
    )
    os.utime(backdated_file, (START.timestamp(), START.timestamp()))
    totals_df = stream_change_archive(spark, data_dir, output, claims_only)
    assert collect_sorted(totals_df, "topic", "records") == [(CLAIMS_TOPIC, 2)]


def test_stream_output_rejects_mismatched_checkpoints_and_other_writers(
    spark, tmp_path, output
):
    data_dir = write_tables(tmp_path, topic_records=log(change("c", 1)))
    conformed.stream_claims_dynamic(spark, data_dir, output)
    with pytest.raises(ValueError, match="does not belong"):
        conformed.stream_claims_dynamic(
            spark, data_dir, output, StreamOptions(progress=str(tmp_path / "fresh"))
        )
    with pytest.raises(ValueError, match="does not belong"):
        conformed.stream_claims_dynamic(
            spark, data_dir, stream=StreamOptions(progress=f"{output}/_progress")
        )
    with pytest.raises(ValueError, match="only writer"):
        conformed.claims_dynamic_refresh(spark, data_dir, output)
    with pytest.raises(ValueError, match="Another kind of stream"):
        conformed.stream_conformed_merge(spark, data_dir, output)


# One claim per history. Its n-th change arrives in the n-th batch, and `member_id` identifies the applied change.
CHANGE_HISTORIES = {
    "updated": [("c", 1), ("u", 2)],
    "late update": [("c", 1), ("u", 3), ("u", 2)],
    "deleted": [("c", 1), ("d", 2)],
    "created again": [("c", 1), ("d", 2), ("c", 3)],
    "update after newer delete": [("c", 1), ("d", 3), ("u", 2)],
    "delete first": [("d", 2), ("c", 1)],
    "equal times": [("u", 2), ("u", 2)],
    "untimed delete": [("c", 1), ("d", None)],
}


def build_history_batches() -> list[list[dict]]:
    return [
        log(
            *(
                change(*history[step], name, member_id=str(step), billed_amount=10.5)
                for name, history in CHANGE_HISTORIES.items()
                if step < len(history)
            ),
            first_offset=100 * step,
        )
        for step in range(3)
    ]


EXPECTED_FINAL_STATE = [
    ("created again", "2", at(3), False),
    ("delete first", "1", at(2), True),
    ("deleted", "0", at(2), True),
    ("equal times", "1", at(2), False),
    ("late update", "1", at(3), False),
    ("untimed delete", "0", at(1), False),
    ("update after newer delete", "2", at(3), True),
    ("updated", "1", at(2), False),
]


def test_conformed_stream_soft_deletes_and_timestamps_only_changed_rows(spark, output):
    merge = ConformedMerge(spark, output)
    apply_batches(spark, merge, *build_history_batches())
    conformed_df = merge.conformed.read()
    assert (
        collect_sorted(conformed_df, "claim_id", "member_id", "source_ts", "_deleted")
        == EXPECTED_FINAL_STATE
    )
    ingested_at = dict(collect_sorted(conformed_df, "claim_id", "ingested_at"))
    assert (
        ingested_at["untimed delete"]
        < ingested_at["late update"]
        == ingested_at["deleted"]
        < ingested_at["created again"]
    )


@pytest.mark.parametrize("job", [ConformedMerge, WarehouseStream])
def test_single_batch_retains_same_deleted_claims_as_multiple_batches(
    spark, output, job
):
    all_records = [record for batch in build_history_batches() for record in batch]
    stream = job(spark, output)
    apply_batches(spark, stream, all_records)
    conformed_df = read_table(spark, output, "conformed_claims")
    assert (
        collect_sorted(conformed_df, "claim_id", "member_id", "source_ts", "_deleted")
        == EXPECTED_FINAL_STATE
    )
    apply_batches(spark, stream, all_records, first_version=2)
    assert_same_rows(read_table(spark, output, "conformed_claims"), conformed_df)


@pytest.mark.parametrize("job", [ConformedMerge, WarehouseStream])
def test_batch_does_not_scan_earlier_table_versions(spark, output, job, monkeypatch):
    stream, (first_batch, second_batch, _) = job(spark, output), build_history_batches()
    apply_batches(spark, stream, first_batch)
    scanned = record_table_reads(monkeypatch)
    apply_batches(spark, stream, second_batch, first_version=2)
    assert {version for _, version in scanned} <= {2}


def test_warehouse_under_standard_rules(spark, output):
    stream = WarehouseStream(spark, output, report_name="histories_report")
    apply_batches(spark, stream, *build_history_batches())
    assert (
        collect_sorted(
            stream.conformed[CLAIMS].read(),
            "claim_id",
            "member_id",
            "source_ts",
            "_deleted",
        )
        == EXPECTED_FINAL_STATE
    )
    assert collect_sorted(stream.dynamic().filter("_deleted"), "claim_id") == [
        ("delete first",),
        ("deleted",),
        ("update after newer delete",),
    ]
    assert collect_sorted(
        spark.table("histories_report"), "total_claims", "total_billed"
    ) == [(5, Decimal("52.50"))]


def test_warehouse_under_legacy_rules(spark, output):
    stream = WarehouseStream(spark, output, rules=LEGACY)
    first_batch, second_batch, third_batch = build_history_batches()
    apply_batches(
        spark, stream, first_batch, second_batch, [*third_batch, *first_batch]
    )
    staging_rows = [
        ("created again", "2", at(3)),
        ("delete first", "1", at(1)),
        ("equal times", "1", at(2)),
        ("late update", "2", at(1)),
        ("update after newer delete", "2", at(2)),
        ("updated", "1", at(1)),
    ]
    orphaned_rows = [("deleted", "0", at(1)), ("untimed delete", "0", at(1))]
    assert collect_sorted(
        read_table(spark, output, "staging_claims"), "id", "captured_at"
    ) == [row[::2] for row in staging_rows]
    assert (
        collect_sorted(stream.dynamic(), "claim_id", "member_id", "captured_at")
        == staging_rows
    )
    active_df = (
        stream.conformed[CLAIMS].read().filter("NOT _deleted AND billed_amount = 10.5")
    )
    assert collect_sorted(active_df, "claim_id", "member_id", "source_ts") == sorted(
        staging_rows + orphaned_rows
    )
    assert collect_sorted(stream.report(), "total_claims", "total_billed") == [
        (6, Decimal(66))
    ]


def test_warehouse_reports_from_stored_tables_when_source_is_empty(
    spark, sample_dir, tmp_path
):
    empty_source = StreamOptions(
        source=table_path(write_tables(tmp_path), "topic_records")
    )
    assert_matches_sql(
        "daily_claim_summary",
        warehouse.end_to_end_stream(spark, sample_dir, stream=empty_source),
        sample_dir,
    )


def test_late_change_merges_two_sessions(spark, output):
    bursts = EditBursts(spark, output)
    apply_batches(spark, bursts, log(change("u", 10), change("u", 40)))
    assert collect_sorted(bursts.sessions.read(), "session_start", "changes") == [
        (at(10), 1),
        (at(40), 1),
    ]
    apply_batches(
        spark,
        bursts,
        log(change("d", 39), change("c", 0), first_offset=2),
        first_version=2,
    )
    assert collect_sorted(bursts.sessions.read()) == [
        ("claims", "C1", at(0), at(40), 4, 1)
    ]


def test_late_change_retracts_alert(spark, output):
    reversals = ReversalAlerts(spark, output)
    apply_batches(
        spark,
        reversals,
        log(change("u", 1, claim_status="APPROVED", paid_amount=5), change("d", 3)),
    )
    assert collect_sorted(reversals.alerts.read(), "alert", "paid_at_risk") == [
        ("deleted", 5)
    ]
    apply_batches(
        spark,
        reversals,
        log(change("u", 2, claim_status="APPEALED"), first_offset=2),
        first_version=2,
    )
    assert reversals.alerts.read().isEmpty()


def test_member_changes_propagate_to_existing_claims(spark, output):
    enriched = EnrichedClaims(spark, output)
    member_insert, member_delete = log(
        *(change(op, 1, member_id="M1", state="QA") for op in "cd"),
        topic="cdc.public.members",
    )
    apply_batches(spark, enriched, log(change("c", 1, member_id="M1")), [member_insert])
    assert collect_sorted(enriched.joined.read(), "member_found", "member_state") == [
        (True, "QA")
    ]
    apply_batches(spark, enriched, [member_delete], first_version=3)
    assert collect_sorted(enriched.joined.read(), "member_found", "member_state") == [
        (False, None)
    ]


def test_late_record_in_long_history_writes_only_changed_rows(spark, output):
    statuses = ("APPROVED", "DENIED")
    history = log(
        *(
            change("u", 60 * n, claim_status=statuses[n % 2], paid_amount=5)
            for n in range(2000)
        )
    )
    late_batch = log(
        change("u", 60 * 1000 + 1, claim_status="DENIED"), first_offset=2000
    )
    for job in (
        ReversalAlerts(spark, f"{output}/reversals"),
        EditBursts(spark, f"{output}/bursts"),
    ):
        apply_batches(spark, job, history, late_batch)
    alerts, sessions = (
        StoredTable(spark, f"{output}/{name}")
        for name in ("reversals/alerts", "bursts/sessions")
    )
    assert collect_sorted(alerts.read_appended(2), "offset_no", "_present") == [
        (1001, False),
        (2000, True),
    ]
    assert collect_sorted(sessions.read_appended(2), "session_start", "changes") == [
        (at(60 * 1000), 2)
    ]


def test_claims_only_batch_does_not_scan_joined_table(spark, output, monkeypatch):
    enriched = EnrichedClaims(spark, output)
    apply_batches(spark, enriched, log(change("c", 1), change("c", 1, "C2")))
    scanned = record_table_reads(monkeypatch)
    apply_batches(spark, enriched, log(change("d", 2), first_offset=2), first_version=2)
    assert "enriched_claims" not in dict(scanned)
    assert collect_sorted(enriched.joined.read(), "claim_id") == [("C2",)]
