"""Tests for live SQL views, schema rollouts, multiple feeds, purging, erasure and restores. All names are fictitious."""

import json
from datetime import date
from decimal import Decimal

from rowtide import CLAIMS, FEED, Field
from rowtide.functions.times import epoch_millis
from rowtide.plans import live, retention, staging, warehouse
from rowtide.plans.inputs import read_log, read_table
from rowtide.sources.store import StoredTable
from rowtide.sources.streams import stream_log
from rowtide.sources.tables import table_path
from rowtide.streaming.claims import WarehouseStream
from rowtide.streaming.state import open_dead_letter_table
from tests.builders import (
    add_file,
    at,
    change,
    create_df,
    log,
    staged,
    collect_sorted,
    write_tables,
)
from tests.comparison import assert_same_rows


def test_sql_views_show_new_rows_while_stream_is_running(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, topic_records=log(change("c", 1)))
    feed = FEED.only(CLAIMS)
    warehouse.create_layers(spark, output, "running_")
    stream = warehouse.open_warehouse(
        spark, output, output, feed, view="running_report", prefix="running_"
    )
    assert spark.table("running_CONFORMED.CLAIMS").isEmpty()
    query = stream.start(
        stream_log(spark, table_path(data_dir, "topic_records")),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert collect_sorted(spark.table("running_CONFORMED.CLAIMS"), "claim_id") == [
            ("C1",)
        ]
        assert collect_sorted(spark.table("running_report"), "total_claims") == [(1,)]
    finally:
        query.stop()


def test_promotion_preserves_positions_and_soft_deletes_without_skipping_batches(
    spark, output
):
    feed = FEED.only(CLAIMS)
    copay_field = Field("copay_amount", "decimal(18,2)")
    deletions = change("c", 1, "gone"), change("d", 2, "gone"), change("d", 9, "unseen")
    first_batch = log(change("c", 5, copay_amount=1), *deletions)
    second_batch = log(
        change("u", 4, copay_amount=2),
        change("c", 8, "unseen", copay_amount=3, note="n"),
        first_offset=4,
    )
    initial_stream = WarehouseStream(spark, output, feed)
    initial_stream.apply(create_df(spark, "topic_records", first_batch), 1)
    initial_stream.promote(CLAIMS, [copay_field])
    initial_stream.promote(CLAIMS, [copay_field, Field("note")])

    restarted_stream = WarehouseStream(spark, output, feed)
    restarted_stream.apply(create_df(spark, "topic_records", second_batch), 2)
    restarted_stream.promote(CLAIMS, [copay_field])
    assert collect_sorted(
        read_table(spark, output, "conformed_claims"),
        "claim_id",
        "copay_amount",
        "note",
        "_deleted",
    ) == [
        ("C1", 1, None, False),
        ("gone", None, None, True),
        ("unseen", 3, "n", True),
    ]


def test_feeds_isolate_overlapping_ids_and_decode_their_own_formats(
    spark, tmp_path, output
):
    source_info = {
        "schema_name": "public",
        "table_name": "claims",
        "ts_ms": epoch_millis(at(1)),
    }
    after_image = json.dumps(
        {"claim_id": "C1", "billed_amount": "AdTA", "service_date": 19732}
    )
    # The last archived message is intentionally malformed.
    archived_records = log(
        change("c", 1, billed_amount=7, service_date="2024-02-01"),
        b"{",
        topic="cdc.archive.claims",
    )
    data_dir = write_tables(
        tmp_path,
        topic_records=archived_records + log(change("c", 2, billed_amount=99), b"{"),
        change_envelopes=[
            {
                "log_pos": 1,
                "op": "c",
                "after_row": after_image,
                "source_info": source_info,
            }
        ],
    )
    live.multi_feed_stream(spark, data_dir, output)
    claims_by_feed = {
        prefix: read_table(spark, f"{output}/{prefix}", "conformed_claims")
        for prefix in ("cdc", "east")
    }
    assert collect_sorted(claims_by_feed["cdc"], "billed_amount", "service_date") == [
        (7, date(2024, 2, 1))
    ]
    assert collect_sorted(claims_by_feed["east"], "billed_amount", "service_date") == [
        (1200, date(2024, 1, 10))
    ]
    assert collect_sorted(
        open_dead_letter_table(spark, f"{output}/cdc").read(), "topic"
    ) == [("cdc.archive.claims",)]


def test_purge_is_idempotent_and_consumer_continues(spark, tmp_path, output):
    delete_markers = {"purged": 1, "needed": 1, "recent": 60, "undated": None}
    rows = [staged("DELETE", minutes, key) for key, minutes in delete_markers.items()]
    rows += [staged("INSERT", 0, "purged"), *[staged("INSERT", 0, "no_marker")] * 2]
    records = log(change("u", 0, "needed"), change("d", 0, "purged"))
    data_dir = write_tables(tmp_path, staging_claims=rows, topic_records=records)
    first_run_df, second_run_df = (
        retention.staging_marker_purge(spark, data_dir, output, at(120), 1)
        for _ in range(2)
    )

    remaining_counts = {
        "needed": 1,
        "no_marker": 2,
        "purged": 0,
        "recent": 1,
        "undated": 1,
    }
    assert collect_sorted(first_run_df, "id", "outcome", "rows_left") == [
        (key, key, count) for key, count in remaining_counts.items()
    ]
    assert_same_rows(second_run_df, first_run_df.filter("outcome <> 'purged'"))
    staging_df = staging.staging_ingest_stream(spark, data_dir, output)
    assert collect_sorted(staging_df.filter("cdc_op <> 'DELETE'"), "id") == [
        ("no_marker",)
    ]


def test_member_erasure_removes_pii_from_all_output_tables(spark, tmp_path, output):
    def build_member_change(op, minutes, key, name):
        return change(op, minutes, None, member_id=key, last_name=name)

    # The last message is intentionally malformed.
    payloads = (
        build_member_change("c", 1, "M1", "Gone"),
        build_member_change("d", 2, "M1", "Gone"),
        build_member_change("c", 1, "M2", "Stays"),
        b'{"Gone',
    )
    records = [
        record | {"msg_key": b'{"member_id": "M1"}'}
        for record in log(*payloads, topic="cdc.public.members")
    ]
    rows = [
        staged("INSERT", 0, key, member_id=key, last_name=name)
        for key, name in (("M1", "Gone"), ("M2", "Stays"))
    ]
    data_dir = write_tables(
        tmp_path,
        topic_records=records + log(change("c", 1, member_id="M1")),
        staging_members=rows,
    )

    def run_erasure(run_time):
        retention.deleted_member_erasure(spark, data_dir, output, at(3), run_time)
        dead_letters_df = open_dead_letter_table(spark, output).read()
        return (
            read_log(spark, f"{output},{data_dir}"),
            read_table(spark, output, "staging_members"),
            dead_letters_df,
        )

    tables = run_erasure(at(10))
    assert [table.count() for table in tables] == [5, 2, 1]
    assert [collect_sorted(table) for table in run_erasure(at(20))] == (
        stored_rows := [collect_sorted(table) for table in tables]
    )
    assert "Gone" not in str(stored_rows) and "Stays" in str(stored_rows)
    replayed_df = staging.staging_merge_soft(spark, output)
    assert collect_sorted(replayed_df, "id", "cdc_op", "captured_at") == [
        ("M1", "DELETE", at(2)),
        ("M2", "INSERT", at(1)),
    ]


def test_restore_requires_only_archive_and_is_idempotent(spark, tmp_path, output):
    # Two messages are intentionally malformed: one double-encoded and one truncated.
    double_encoded = json.dumps(json.dumps(change("u", 2, paid_amount=5))).encode()
    add_file(
        str(tmp_path / "topics"),
        "topic_records",
        log(change("c", 1), double_encoded, b'{"claim_id'),
    )
    first_run_df = retention.archive_restore(spark, str(tmp_path / "topics"), output)
    assert collect_sorted(first_run_df, "cdc_op", "recovered", "compacted_op") == [
        ("UPDATE", True, "INSERT")
    ]

    assert_same_rows(
        retention.archive_restore(spark, f"{output}/archived", output), first_run_df
    )
    assert collect_sorted(
        StoredTable(spark, f"{output}/daily_claim_summary").read(), "total_paid"
    ) == [(Decimal(5),)]
    assert collect_sorted(
        open_dead_letter_table(spark, output).read(), "offset_no"
    ) == [(2,)]
