"""Tests for decoding, compacting and repairing the message log. Malformed records are intentional."""

import json
from dataclasses import replace

import pytest

from rowtide import CLAIMS, Feed, Field, TableSpec
from rowtide.operators.log_upkeep import compact_log, normalize_changes
from rowtide.operators.records import classify_records, decode_changes
from rowtide.plans import log as log_jobs
from rowtide.plans.inputs import read_table
from rowtide.sources.store import StoredTable
from rowtide.sources.streams import (
    from_kafka_layout,
    kafka_read_options,
    to_kafka_layout,
)
from rowtide.sources.tables import LOG_SCHEMA
from tests.builders import NOW, change, create_df, log, collect_sorted
from tests.comparison import assert_same_rows


def test_operation_codes(spark):
    cases = [
        (change("c", 1), "INSERT"),
        (change("u", 1), "UPDATE"),
        (change("d", 1), "DELETE"),
        (change("r", 1), "SNAPSHOT"),
        (change("D", 1, __deleted="true"), "INSERT"),
        (change(None, 1, __deleted="true"), "DELETE"),
        ({"claim_id": "C1"}, "INSERT"),
    ]
    changes_df = decode_changes(
        create_df(spark, "topic_records", log(*(payload for payload, _ in cases)))
    )
    assert collect_sorted(changes_df, "offset_no", "cdc_op") == [
        (offset, op) for offset, (_, op) in enumerate(cases)
    ]


def test_classifies_records_by_kind_and_first_rejection_reason(spark):
    cases = {
        None: "tombstone",
        b"": "tombstone",
        b" null ": "tombstone",
        b'{"claim_id": 7}': "change",
        b'{"claim_id": "C\xff"}': "bad_utf8",
        b'{"claim_id": "C1"} {': "bad_json",
        b"nullx": "bad_json",
        b" ": "bad_json",
        b'[{"claim_id": "C1"}]': "not_object",
        b'{"Claim_ID": "C1", "row": {"claim_id": "C1"}}': "missing_key",
    }
    records = log(*cases) + log(
        b"\xff", None, topic="cdc.archive.claims", first_offset=50
    )
    classified = collect_sorted(
        classify_records(create_df(spark, "topic_records", records)),
        "offset_no",
        "coalesce(reason, kind)",
    )
    assert [label for _, label in classified] == [
        *cases.values(),
        "unknown_topic",
        "tombstone",
    ]


def test_duplicate_fields_and_out_of_range_timestamps_do_not_fail_batch(spark):
    payloads = [
        b'{"claim_id":"C1","a":1,"a":2}',
        b'{"claim_id":"C2","a":{"b":1,"b":2}}',
    ]
    payloads.append(b'{"claim_id":"C3","__source_ts_ms":9223372036854775807}')
    changes_df = normalize_changes(
        create_df(spark, "topic_records", log(*payloads)), NOW
    )
    assert collect_sorted(changes_df, "id", "captured_at", "data IS NULL") == [
        (f"C{n}", None, False) for n in (1, 2, 3)
    ]


def test_feed_routes_any_declared_table(spark):
    plans_spec = TableSpec(
        "plans",
        Field("plan_id"),
        (Field("deductible", "decimal(18,2)"),),
        schema="billing",
    )
    records = log({"plan_id": "P1", "deductible": 500}, topic="eu.billing.plans") + log(
        change("c", 1)
    )
    changes_df = decode_changes(
        create_df(spark, "topic_records", records),
        Feed((plans_spec,), prefix="eu"),
        plans_spec.business,
    )
    assert collect_sorted(changes_df, "table_name", "id", "deductible") == [
        ("plans", "P1", 500)
    ]


def test_feed_rejects_staging_table_collisions():
    with pytest.raises(ValueError, match="share a staging table"):
        Feed((CLAIMS, replace(CLAIMS, schema="archive")))


def test_field_name_rejects_sql_injection():
    with pytest.raises(ValueError, match="only letters, digits and underscores"):
        Field("a, b")


def test_normalized_payloads_preserve_all_fields(spark, sample_dir):
    records_df = read_table(spark, sample_dir, "topic_records")
    joined_df = normalize_changes(records_df, NOW).join(
        records_df, ["topic", "partition_no", "offset_no"]
    )
    for value, op, data in joined_df.select("msg_value", "cdc_op", "data").collect():
        assert json.loads(data) == json.loads(value) | {
            "__op": op,
            "__consumed_at": "2025-03-01T00:00:00.000000+00:00",
        }


def test_dead_letter_writes_preserve_raw_bytes_and_are_idempotent(
    spark, awkward_dir, output
):
    initial_count = log_jobs.dead_letter_records(spark, awkward_dir, output).count()
    assert (
        log_jobs.dead_letter_records(spark, awkward_dir, output).count()
        == initial_count
        > 0
    )
    stored_df = StoredTable(spark, f"{output}/dead_letters", LOG_SCHEMA).read()
    assert stored_df.exceptAll(
        read_table(spark, awkward_dir, "topic_records").distinct()
    ).isEmpty()


def test_replay_recovers_or_retains_each_dead_letter(spark, awkward_dir, output):
    recovered_df = log_jobs.dead_letter_replay(spark, awkward_dir, output)
    assert {repair for (repair,) in collect_sorted(recovered_df, "repair")} == {
        "unquote",
        "unwrap",
        "key_from_message",
    }
    remaining_df = StoredTable(spark, f"{output}/dead_letters").read()
    key_columns = ["topic", "partition_no", "offset_no"]
    dead_letters_df = log_jobs.dead_letter_records(spark, awkward_dir).select(
        key_columns
    )
    assert_same_rows(
        recovered_df.select(key_columns).union(remaining_df.select(key_columns)),
        dead_letters_df,
    )


def test_log_compaction_keeps_records_unmodified_and_is_idempotent(
    spark, sample_dir, output
):
    log_jobs.change_log_compact(spark, sample_dir, output)
    records_df = read_table(spark, sample_dir, "topic_records")
    compacted_df = (
        StoredTable(spark, f"{output}/compacted_log").read().select(records_df.columns)
    )
    assert compacted_df.exceptAll(records_df).isEmpty()
    assert_same_rows(compact_log(compacted_df).drop("superseded"), compacted_df)


def test_kafka_read_options_and_schema_round_trip(spark):
    assert kafka_read_options("kafka://a:9092,b:9092", ["x", "y"], 500, 64) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "x,y",
        "startingOffsets": "earliest",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "500",
    }
    records_df = create_df(spark, "topic_records", log(change("c", 1)))
    kafka_df = to_kafka_layout(records_df).selectExpr(
        "*", "0L AS offset", "TIMESTAMP'2024-10-15 00:00:00Z' AS timestamp"
    )
    assert_same_rows(from_kafka_layout(kafka_df), records_df)
