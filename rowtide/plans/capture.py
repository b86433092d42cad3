"""Change data capture jobs: publish snapshots and change envelopes to topics, and query envelopes directly."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtide.concurrency import run_concurrently
from rowtide.functions.payloads import field_count
from rowtide.functions.times import utc_now
from rowtide.model import CLAIMS, FEED, METADATA_FIELDS, UPDATED_AT, Feed
from rowtide.operators import capture, envelope_audits
from rowtide.operators.payloads import with_fields
from rowtide.operators.rows import union_all
from rowtide.plans.common import DRAIN, EXPORTED_AT, StreamOptions, save
from rowtide.plans.inputs import parquet_path, read_sources, read_table
from rowtide.sources.database import read_source_table
from rowtide.sources.scratch import new_scratch_path
from rowtide.sources.streams import send_to_kafka, stream_files
from rowtide.sources.tables import ENVELOPE_SCHEMA
from rowtide.streaming.relay import CapturePublisher


def _decode_published_records(published: DataFrame) -> DataFrame:
    """Decode published keys and values as strings, and extract the metadata visible to consumers."""
    decoded = published.selectExpr(
        "* EXCEPT (msg_key, msg_value)",
        "string(msg_key) AS msg_key",
        "string(msg_value) AS msg_value",
    )
    return with_fields(decoded, "msg_value", [*METADATA_FIELDS, UPDATED_AT]).selectExpr(
        "*",
        "msg_value IS NULL AS is_tombstone",
        "__op AS op",
        "__source_ts_ms AS source_ts_ms",
        "__deleted AS deleted",
        f"{field_count('msg_value')} AS field_count",
        "updated_at AS row_updated_at",
    )


def snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    started_at: datetime = EXPORTED_AT,
    feed: Feed = FEED,
    database: str | None = None,
    sink: str | None = None,
) -> DataFrame:
    """Publish an initial snapshot of each source table to its topic. A rerun replaces the stored snapshot.

    Rows are read from the exports, or from the JDBC URL `database` if set. With a `sink` such as `kafka://host:port`,
    the records are also sent to that broker.
    """
    if database:
        source_tables = {
            spec: read_source_table(spark, database, spec) for spec in feed.tables
        }
    else:
        source_tables = read_sources(spark, data_dir, feed)
    changes = union_all(
        capture.snapshot_to_changes(df, spec, started_at)
        for spec, df in source_tables.items()
    )
    published = save(
        capture.to_records(changes, utc_now(), feed),
        output,
        "snapshot_topics",
        **capture.TOPIC_LAYOUT,
    )
    if sink:
        send_to_kafka(published, sink)
    return _decode_published_records(published).selectExpr(
        "topic",
        "id",
        "partition_no",
        "msg_key",
        "msg_value",
        "op",
        "source_ts_ms",
        "field_count",
        "row_updated_at",
    )


def capture_publish_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = FEED,
    plain_form: bool = False,
    sink: str | None = None,
    stream: StreamOptions = DRAIN,
) -> DataFrame:
    """Stream flattened envelopes and their metadata to the included tables' topics, with a tombstone per delete.

    `plain_form` decodes wire-format values before publishing. With a `sink` such as `kafka://host:port`, the records
    are also sent to that broker.
    """
    send_to_sink = (
        partial(send_to_kafka, sink=sink, kafka=dict(stream.kafka)) if sink else None
    )
    publisher = CapturePublisher(
        spark, output or new_scratch_path(spark), feed, plain_form, send_to_sink
    )
    source = stream.source or parquet_path(spark, data_dir, "change_envelopes")
    stream.run(
        publisher, stream_files(spark, source, ENVELOPE_SCHEMA, stream.batch_size)
    )
    return _decode_published_records(publisher.topics.read()).selectExpr(
        "log_pos",
        "is_tombstone",
        "topic",
        "id",
        "partition_no",
        "msg_value",
        "op",
        "source_ts_ms",
        "deleted",
        "field_count",
    )


def snapshot_catch_up(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    started_at: datetime = EXPORTED_AT,
) -> DataFrame:
    """Bring the claims snapshot up to date with the feed by applying change envelopes since the export started."""
    output = output or new_scratch_path(spark)
    envelopes = read_table(spark, data_dir, "change_envelopes")
    updated = capture.apply_changes_to_snapshot(
        read_table(spark, data_dir, "claims"), envelopes, CLAIMS, started_at
    )
    claims, _ = run_concurrently(
        spark,
        lambda: save(updated, output, "caught_up_claims"),
        lambda: save(
            capture.unusable_envelopes(envelopes, FEED.only(CLAIMS)),
            output,
            "unusable_envelopes",
        ),
    )
    return claims


def wire_type_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode claim envelopes into a typed table, converting epoch days, epoch microseconds and base64 amounts."""
    return capture.decode_row_changes(
        read_table(spark, data_dir, "change_envelopes"), CLAIMS
    )


def envelope_field_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a column-level audit trail of all updates, with old and new values."""
    return save(
        envelope_audits.field_changes(read_table(spark, data_dir, "change_envelopes")),
        output,
        "field_changes",
    )


def source_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row changes by source transaction to identify bulk and multi-table transactions."""
    return envelope_audits.summarize_transactions(
        read_table(spark, data_dir, "change_envelopes")
    )


def envelope_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missed changes, where a row's before image does not match its previous after image."""
    return envelope_audits.find_chain_breaks(
        read_table(spark, data_dir, "change_envelopes")
    )
