"""Tests for publishing snapshots and CDC envelopes."""

import json

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrameReader

from rowtide import CLAIMS, FEED, MEMBERS, Feed
from rowtide.model import names
from rowtide.operators.capture import row_changes, decode_row_changes
from rowtide.operators.conformed import DYNAMIC_COLUMNS
from rowtide.operators.records import decode_changes
from rowtide.plans import capture
from rowtide.plans.common import StreamOptions
from rowtide.plans.conformed import stream_claims_dynamic
from rowtide.plans.inputs import read_sources, read_table
from rowtide.sources.database import read_source_table
from rowtide.sources.store import StoredTable
from rowtide.streaming.relay import CapturePublisher
from tests.builders import create_df, collect_sorted, write_tables
from tests.comparison import assert_same_rows


def test_snapshot_decodes_to_the_source_rows_even_after_a_rerun(
    spark, awkward_dir, output
):
    for _ in range(2):
        published_df = capture.snapshot_publish(spark, awkward_dir, output)
    records_df = StoredTable(spark, f"{output}/snapshot_topics").read().drop("id")
    for spec, source_df in read_sources(spark, awkward_dir).items():
        assert_same_rows(
            decode_changes(records_df, FEED.only(spec), spec.fields).select(
                source_df.columns
            ),
            source_df,
        )
    keys = collect_sorted(
        published_df.filter("topic = 'cdc.public.providers'"), "id", "msg_key"
    )
    assert all(
        json.loads(message_key) == {"provider_npi": key} for key, message_key in keys
    )
    assert (
        records_df.filter("offset_no < 0")
        .select("topic", "offset_no")
        .distinct()
        .count()
        == published_df.count()
    )


def test_published_value_is_the_row_image_plus_metadata(spark, awkward_dir):
    published_df = capture.capture_publish_stream(spark, awkward_dir)
    changes_df = row_changes(read_table(spark, awkward_dir, "change_envelopes"))
    joined_df = changes_df.join(
        published_df.filter("NOT is_tombstone").select("log_pos", "msg_value"),
        "log_pos",
    )
    for image, op, ts_ms, value in joined_df.select(
        "image", "op", "source_info.ts_ms", "msg_value"
    ).collect():
        metadata = {
            "__op": op,
            "__source_ts_ms": ts_ms,
            "__deleted": str(op == "d").lower(),
            "pipeline": "cdc-feed",
        }
        assert json.loads(value) == json.loads(image) | metadata
    partition_assignments = set(collect_sorted(published_df, "id", "partition_no"))
    assert len(partition_assignments) == len(dict(partition_assignments))
    assert set(dict(partition_assignments).values()) == {0, 1, 2, 3}


def test_included_envelopes_are_published_or_quarantined(spark, awkward_dir, output):
    envelopes_df = read_table(spark, awkward_dir, "change_envelopes")
    forwarded_batches = []
    publisher = CapturePublisher(
        spark, output, Feed((MEMBERS,), prefix="eu"), forward=forwarded_batches.append
    )
    publisher.apply(envelopes_df, 1)

    assert collect_sorted(publisher.topics.read().select("topic").distinct()) == [
        ("eu.public.members",)
    ]
    assert_same_rows(forwarded_batches[0], publisher.topics.read())
    published_df = (
        publisher.topics.read().filter("msg_value IS NOT NULL").select("log_pos")
    )
    included_df = envelopes_df.filter(
        "source_info.schema_name = 'public' AND source_info.table_name = 'members'"
    )
    quarantined_df = publisher.quarantine.read().select("log_pos")
    assert_same_rows(
        published_df.union(quarantined_df), included_df.select("log_pos").distinct()
    )


def test_plain_form_and_wire_format_decode_to_the_same_values(
    spark, awkward_dir, output
):
    envelopes_df = read_table(spark, awkward_dir, "change_envelopes")
    publisher = CapturePublisher(spark, output, plain_form=True)
    publisher.apply(envelopes_df, 1)
    consumed_df = decode_changes(
        publisher.topics.read().drop("id"), FEED.only(CLAIMS), CLAIMS.fields
    )
    columns = ["log_pos", *names(CLAIMS.fields)]
    assert_same_rows(
        consumed_df.select(columns),
        decode_row_changes(envelopes_df, CLAIMS).select(columns),
    )


def test_consumer_streams_from_published_topic_directories(
    spark, awkward_dir, tmp_path, output
):
    capture.snapshot_publish(spark, awkward_dir, output)
    stream_options = StreamOptions(source=f"{output}/snapshot_topics", batch_size=7)
    dynamic_df = stream_claims_dynamic(
        spark, write_tables(tmp_path), stream=stream_options
    )
    columns = [CLAIMS.key, *DYNAMIC_COLUMNS]
    assert_same_rows(
        dynamic_df.select(columns),
        read_table(spark, awkward_dir, "claims").select(columns),
    )


def test_database_snapshot_reads_each_row_once_in_balanced_partitions(
    spark, monkeypatch
):
    """Stub the JDBC reader so source database queries run in DuckDB against an Arrow table."""
    members_df = create_df(
        spark, "members", [{"member_id": f"O'{number}"} for number in range(20)]
    )
    partition_sizes = []

    def fake_jdbc(reader, url, table, predicates=("1 = 1",), properties=None):
        with duckdb.connect() as connection:
            connection.register("members", members_df.toArrow())
            queries = [
                f"FROM {table.replace('public.', '')} WHERE {predicate}"
                for predicate in predicates
            ]
            partitions = [pa.table(connection.sql(query)) for query in queries]
        partition_sizes[:] = map(len, partitions)
        return spark.createDataFrame(pa.concat_tables(partitions))

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    assert_same_rows(
        read_source_table(spark, "jdbc:unused", MEMBERS, connections=4), members_df
    )
    assert partition_sizes == [5] * 4
