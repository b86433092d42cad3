"""Streaming warehouse jobs: initial deployment, schema evolution and multi-feed replication."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.concurrency import run_concurrently
from rowtide.functions.sql import literal
from rowtide.model import (
    AMOUNT,
    ANALYTICS_LAYER,
    CLAIMS,
    CONFORMED_LAYER,
    FEED,
    MEMBERS,
    PROVIDERS,
    STAGING_LAYER,
    STRINGS,
    UPDATED_AT,
    Feed,
    Field,
    TableSpec,
    names,
)
from rowtide.operators.conformed import DELETED_FLAG, live
from rowtide.operators.payloads import get_payload_form, with_fields
from rowtide.operators.records import ARRIVAL_ORDER
from rowtide.operators.rows import union_all
from rowtide.plans.common import DRAIN, StreamOptions
from rowtide.plans.conformed import PROMOTED_FIELDS
from rowtide.plans.inputs import parquet_path, read_log
from rowtide.plans.warehouse import REPORT_VIEW_NAME, create_layers, open_warehouse
from rowtide.sources.scratch import new_scratch_path
from rowtide.sources.store import StoredTable
from rowtide.sources.streams import stream_files
from rowtide.sources.tables import ENVELOPE_SCHEMA, LOG_SCHEMA
from rowtide.streaming.claims import WarehouseStream
from rowtide.streaming.relay import CapturePublisher

ROLLOUT_FIELDS = (*PROMOTED_FIELDS, Field("modifiers", STRINGS))

PLANS = TableSpec("plans", Field("plan_id"), (Field("deductible", AMOUNT),))
LOG_FEEDS = (Feed((replace(CLAIMS, schema="archive"), PLANS), "cdc"),)
CAPTURED_FEEDS = (Feed((CLAIMS, PROVIDERS), "east", wire_form=True),)

# Columns included in the overview for each table. The first is renamed to `attribute`.
_OVERVIEW_COLUMNS = {
    CLAIMS: ("claim_status", "paid_amount"),
    MEMBERS: ("plan_id",),
    PROVIDERS: ("network_flag",),
}
_OVERVIEW_SCHEMA = (
    "object_name string, id string, cdc_op string, source_ts timestamp_ntz, deleted boolean, attribute string, "
    "paid_amount decimal(38,2)"
)


def live_warehouse_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stream: StreamOptions = DRAIN,
    prefix: str = "",
    feed: Feed = FEED,
) -> DataFrame:
    """Create a warehouse with empty layers, then stream changes into its tables and report, registered in the catalog.

    Namespace names start with `prefix`. Returns an overview of all rows, read back through the catalog.
    """
    output, prefix = create_layers(spark, output, prefix)
    report_name = f"{ANALYTICS_LAYER}.{REPORT_VIEW_NAME}"
    stream.consume_log(
        open_warehouse(
            spark, output, output, feed, view=prefix + report_name, prefix=prefix
        ),
        data_dir,
        feed,
    )

    def rename_for_overview(df: DataFrame, spec: TableSpec) -> DataFrame:
        renames = {
            spec.key: "id",
            _OVERVIEW_COLUMNS[spec][0]: "attribute",
            "captured_at": "source_ts",
            "_deleted": "deleted",
        }
        return df.withColumnsRenamed(renames)

    dynamic_name = f"{CONFORMED_LAYER}.CLAIMS_DYNAMIC"
    overviews = {
        report_name: spark.table(prefix + report_name).selectExpr(
            "sum(total_paid) AS paid_amount"
        ),
        dynamic_name: rename_for_overview(spark.table(prefix + dynamic_name), CLAIMS),
    }
    for spec in _OVERVIEW_COLUMNS.keys() & feed.tables:
        staging_name, conformed_name = (
            f"{layer}.{spec.name.upper()}" for layer in (STAGING_LAYER, CONFORMED_LAYER)
        )
        parsed = with_fields(
            spark.table(prefix + staging_name),
            "data",
            spec.pick(*_OVERVIEW_COLUMNS[spec]),
            get_payload_form(feed),
        )
        overviews[staging_name] = rename_for_overview(
            parsed.selectExpr("*", DELETED_FLAG), spec
        )
        overviews[conformed_name] = rename_for_overview(
            spark.table(prefix + conformed_name), spec
        )
    schema = StructType.fromDDL(_OVERVIEW_SCHEMA)
    return union_all(
        df.selectExpr(f"'{name}' AS object_name", "*").to(schema)
        for name, df in overviews.items()
    )


def live_schema_rollout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stream: StreamOptions = DRAIN,
    fields: Sequence[Field] = ROLLOUT_FIELDS,
    moment: datetime = datetime(2024, 11, 1),
    feed: Feed = FEED,
) -> DataFrame:
    """Stream claims that arrived before `moment`, stop to promote `fields` from staging, then resume the stream.

    Returns the live claims. `filled_by` indicates whether the promotion or the stream populated the new columns. To add
    columns to an existing warehouse, stop its stream and call `WarehouseStream.promote`.
    """
    output, feed = output or new_scratch_path(spark), feed.only(CLAIMS)
    (spec,), records = feed.tables, read_log(spark, data_dir).filter(
        f"topic = {literal(*feed.topics)}"
    )
    source_table = StoredTable(spark, f"{output}/arrivals", LOG_SCHEMA)
    before_rollout = f"broker_ts < {literal(moment)}"
    stream_options = replace(stream, source=source_table.path, follow=False)

    def append_and_consume(batch: DataFrame, version: int) -> WarehouseStream:
        source_table.append(batch, version)
        warehouse = WarehouseStream(spark, output, feed)
        stream_options.consume_log(warehouse, data_dir, feed)
        return warehouse

    append_and_consume(records.filter(before_rollout), 0).promote(spec, fields)
    resumed_warehouse = append_and_consume(records.filter(f"NOT {before_rollout}"), 1)

    pre_rollout_offsets = (
        source_table.read(0)
        .select(*ARRIVAL_ORDER)
        .distinct()
        .selectExpr("*", "'promotion' AS filled_by")
    )
    latest_staged = (
        resumed_warehouse.staging.tables[spec]
        .read()
        .join(pre_rollout_offsets, list(ARRIVAL_ORDER), "left")
    )
    provenance = latest_staged.selectExpr(
        "id AS claim_id", "coalesce(filled_by, 'stream') AS filled_by"
    )
    promoted_exprs = (
        (
            f"array_join({field.name}, ',') AS {field.name}"
            if field.type == STRINGS
            else field.name
        )
        for field in fields
    )
    claims = live(resumed_warehouse.conformed[spec].read()).join(provenance, "claim_id")
    return claims.selectExpr(
        "claim_id",
        "source_ts",
        "claim_status",
        "paid_amount",
        *promoted_exprs,
        "filled_by",
    )


def _build_staging_overview(warehouse: WarehouseStream, spec: TableSpec) -> DataFrame:
    """Build an overview of a table's staging rows, including its first amount field, if any."""
    feed = warehouse.staging.feed
    amount_fields = [field for field in spec.business if field.type == AMOUNT][:1]
    staged = warehouse.staging.tables[spec].read().drop("updated_at")
    return with_fields(
        staged, "data", [*amount_fields, UPDATED_AT], get_payload_form(feed)
    ).selectExpr(
        f"{literal(feed.topic(spec))} AS topic",
        "id",
        "cdc_op",
        "captured_at",
        f"CAST({next(iter(names(amount_fields)), 'NULL')} AS {AMOUNT}) AS amount",
        "updated_at AS row_updated_at",
    )


def multi_feed_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stream: StreamOptions = DRAIN,
    log_feeds: Sequence[Feed] = LOG_FEEDS,
    captured_feeds: Sequence[Feed] = CAPTURED_FEEDS,
) -> DataFrame:
    """Replicate multiple feeds concurrently, each into a separate warehouse in a folder named after its prefix.

    `log_feeds` are consumed from the message log. `captured_feeds` are first published from the connector's envelopes
    to dedicated topics. Every feed must include claims. Returns the staging rows of all feeds.
    """
    output, prefixes = output or new_scratch_path(spark), [
        feed.prefix for feed in (*log_feeds, *captured_feeds)
    ]
    if len(set(prefixes)) < len(prefixes):
        raise ValueError(f"Every feed needs a prefix of its own: {prefixes}")

    def consume(feed: Feed, source: str | None = stream.source) -> DataFrame:
        warehouse = WarehouseStream(spark, f"{output}/{feed.prefix}", feed)
        progress_path = stream.progress and f"{stream.progress}/{feed.prefix}"
        replace(
            stream, source=source, topics=feed.topics, progress=progress_path
        ).consume_log(warehouse, data_dir, feed)
        return union_all(
            _build_staging_overview(warehouse, spec) for spec in feed.tables
        )

    def publish_and_consume(feed: Feed) -> DataFrame:
        publisher = CapturePublisher(
            spark,
            f"{output}/published/{feed.prefix}",
            feed,
            plain_form=not feed.wire_form,
        )
        envelopes = stream_files(
            spark, parquet_path(spark, data_dir, "change_envelopes"), ENVELOPE_SCHEMA
        )
        with publisher.running(envelopes, stream.follow):
            return consume(feed, publisher.topics.path)

    consumers = [partial(consume, feed) for feed in log_feeds]
    return union_all(
        run_concurrently(
            spark,
            *consumers,
            *(partial(publish_and_consume, feed) for feed in captured_feeds),
        )
    )
