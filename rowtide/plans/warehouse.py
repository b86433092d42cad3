"""Jobs that build and maintain the warehouse and its daily claim report."""

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtide.concurrency import run_concurrently
from rowtide.functions.times import utc_now
from rowtide.model import (
    ANALYTICS_LAYER,
    CLAIMS,
    CONFORMED_LAYER,
    FEED,
    LEGACY,
    STAGING_LAYER,
    STANDARD,
    Feed,
    Rules,
)
from rowtide.operators import capture, summary
from rowtide.operators.conformed import build_dynamic_claims, live, get_report_fields
from rowtide.operators.drift import with_promoted_fields
from rowtide.operators.records import (
    ARRIVAL_ORDER,
    filter_table_changes,
    classify_records,
    reduce_for_merge,
    dead_letters,
    get_latest_changes,
    decode_table_changes,
)
from rowtide.operators.rows import latest_per_key, union_all
from rowtide.plans.common import (
    DRAIN,
    EXPORTED_AT,
    StreamOptions,
    resolve_output_folder,
    open_output_table,
    save,
)
from rowtide.plans.inputs import read_log, read_sources, read_table, read_initial_tables
from rowtide.sources import catalog
from rowtide.sources.folders import Folder
from rowtide.sources.scratch import checkpointed, new_scratch_path
from rowtide.sources.store import KeyedTable
from rowtide.streaming.claims import WarehouseStream
from rowtide.streaming.job import is_stream_output
from rowtide.streaming.state import (
    ConformedTable,
    open_dead_letter_table,
    open_staging_table,
)

REPORT_VIEW_NAME = "DAILY_CLAIM_SUMMARY"


def _resolve_report_name(view: str | None, output: str | None) -> str:
    """Return `view` or the default name, prefixed for scratch runs (no `output`) to protect the production view."""
    return view or (REPORT_VIEW_NAME if output else f"TRIAL_{REPORT_VIEW_NAME}")


def create_layers(
    spark: SparkSession, output: str | None, prefix: str
) -> tuple[str, str]:
    """Create any missing layer namespaces. Return their root path and prefix, both generated if `output` is None."""
    if output is None:
        output = new_scratch_path(spark)
        prefix = f"{prefix}trial_{uuid.uuid4().hex[:8]}_"
    for layer in (STAGING_LAYER, CONFORMED_LAYER, ANALYTICS_LAYER):
        catalog.create_namespace(
            spark, prefix + layer, f"{Folder(spark, output).path}/{layer.lower()}"
        )
        if not catalog.namespace_exists_at(spark, prefix + layer, output):
            raise ValueError(
                f"{prefix}{layer} belongs to another warehouse; choose a prefix for the one in {output}"
            )
    return output, prefix


def _load_layers(
    spark: SparkSession, data_dir: str, output: str, prefix: str, feed: Feed
) -> None:
    def seed_and_publish(name: str, table: KeyedTable, df: DataFrame) -> None:
        table.seed(df)
        if len(table.folders()) == 1:
            catalog.publish_table(table, prefix + name, df.schema.toNullable().toDDL())
        else:
            catalog.publish_live_table(spark, prefix + name, table.query())

    (claims_df,) = read_initial_tables(
        spark, data_dir, output, "conformed", feed.only(CLAIMS)
    ).values()
    conformed_table = ConformedTable(
        spark, f"{output}/conformed_claims", with_promoted_fields(CLAIMS, claims_df)
    )
    staging_tasks = [
        partial(
            seed_and_publish,
            f"{STAGING_LAYER}.{spec.name}",
            open_staging_table(spark, f"{output}/staging_{spec.name}"),
            df,
        )
        for spec, df in read_initial_tables(
            spark, data_dir, output, "staging", feed
        ).items()
    ]
    run_concurrently(
        spark,
        *staging_tasks,
        partial(
            seed_and_publish, f"{CONFORMED_LAYER}.CLAIMS", conformed_table, claims_df
        ),
    )

    dynamic_table = open_output_table(spark, output, "claims_dynamic")
    dynamic_table.replace(
        build_dynamic_claims(spark.table(f"{prefix}{STAGING_LAYER}.CLAIMS"))
    )
    catalog.publish_table(
        dynamic_table,
        f"{prefix}{CONFORMED_LAYER}.CLAIMS_DYNAMIC",
        dynamic_table.read().schema.toDDL(),
    )


def warehouse_bootstrap(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = "",
    feed: Feed = FEED,
) -> DataFrame:
    """Create the staging, conformed and analytics layers in the catalog, load them and publish the report view.

    Existing tables keep their rows, tables missing from `data_dir` start empty, and the dynamic table and the view are
    replaced. Once `end_to_end_stream` runs on the same `output`, it keeps these objects up to date and this job only
    registers them. Namespace names begin with `prefix`. A trial run without `output` gets a unique prefix to isolate
    it from the production layers. Returns each object's row count.
    """
    output, prefix = create_layers(spark, output, prefix)
    if is_stream_output(spark, output):
        WarehouseStream(spark, output, feed, layer_prefix=prefix).publish()
    else:
        _load_layers(spark, data_dir, output, prefix, feed)
    report_sql = summary.report_query(f"{prefix}{CONFORMED_LAYER}.CLAIMS_DYNAMIC")
    catalog.publish_view(
        spark, f"{prefix}{ANALYTICS_LAYER}.{REPORT_VIEW_NAME}", report_sql
    )

    def count_rows(layer: str, name: str) -> DataFrame:
        df = spark.table(f"{prefix}{layer}.{name}")
        return df.selectExpr(
            f"'{layer}' AS layer", f"'{name}' AS object_name", "count(*) AS row_count"
        )

    staging_counts = [
        count_rows(STAGING_LAYER, spec.name.upper()) for spec in feed.tables
    ]
    conformed_counts = [
        count_rows(CONFORMED_LAYER, name) for name in ("CLAIMS", "CLAIMS_DYNAMIC")
    ]
    return union_all(
        [
            *staging_counts,
            *conformed_counts,
            count_rows(ANALYTICS_LAYER, REPORT_VIEW_NAME),
        ]
    )


def daily_claim_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: str | None = None,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Compute claim counts, billed and paid totals and denial rate from staging, by date, type and status.

    The report is saved and published in the catalog as `view`, which defaults to `DAILY_CLAIM_SUMMARY` (prefixed with
    `TRIAL_` if there is no `output`). Rows are sorted by service date, descending.
    """
    claims_df = live(
        build_dynamic_claims(
            read_table(spark, data_dir, "staging_claims"),
            summary.SUMMARY_COLUMNS,
            rules,
        )
    )
    table = open_output_table(spark, output, "daily_claim_summary")
    table.replace(summary.summarize(claims_df, rules=rules))
    catalog.publish_view(
        spark,
        _resolve_report_name(view, output),
        summary.sorted_report_query(catalog.as_relation(table)),
    )
    return summary.sort_report(table.read())


def daily_summary_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = FEED
) -> DataFrame:
    """Compute and write the daily report directly from the retained log, without using stored state."""
    output = resolve_output_folder(spark, output)
    classified_df = classify_records(
        read_log(spark, data_dir), feed, get_report_fields(*summary.SUMMARY_COLUMNS)
    )
    records = checkpointed(reduce_for_merge(classified_df.drop("payload")))
    report_df = summary.sort_report(
        summary.summarize(
            filter_table_changes(records, CLAIMS).filter("cdc_op <> 'DELETE'")
        )
    )
    saved_df, _ = run_concurrently(
        spark,
        lambda: save(report_df, output, "daily_claim_summary"),
        lambda: open_dead_letter_table(spark, output).append(dead_letters(records)),
    )
    return summary.sort_report(saved_df)


def daily_summary_backfill_as_written(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> DataFrame:
    """Compute the daily report from the log with legacy rules: deduplicate by arrival and use whole-number amounts."""
    fields = get_report_fields(*summary.SUMMARY_COLUMNS, rules=LEGACY)
    changes_df = decode_table_changes(read_log(spark, data_dir), CLAIMS, fields, feed)
    claims_df = latest_per_key(
        changes_df.drop("source_ts"), ["id"], ARRIVAL_ORDER
    ).filter("cdc_op <> 'DELETE'")
    return summary.sort_report(summary.summarize(claims_df, rules=LEGACY))


def open_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    feed: Feed = FEED,
    rules: Rules = STANDARD,
    view: str | None = None,
    prefix: str = "",
) -> WarehouseStream:
    """Return the `WarehouseStream` for `end_to_end_stream`, seeded and published but not yet started."""
    output_dir = output or new_scratch_path(spark)
    layer_prefix = (
        prefix
        if catalog.namespace_exists_at(spark, prefix + STAGING_LAYER, output_dir)
        else None
    )
    warehouse = WarehouseStream(
        spark, output_dir, feed, rules, _resolve_report_name(view, output), layer_prefix
    )
    warehouse.seed(
        *(
            read_initial_tables(spark, data_dir, output_dir, layer, feed)
            for layer in ("staging", "conformed")
        )
    )
    return warehouse


def end_to_end_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: str | None = None,
    feed: Feed = FEED,
    rules: Rules = STANDARD,
    stream: StreamOptions = DRAIN,
    prefix: str = "",
) -> DataFrame:
    """Run the full pipeline from topics to report as one restartable stream, and publish the report as `view`.

    Catalog layers created by `warehouse_bootstrap` with the same `prefix` and `output` are refreshed every micro-batch.
    """
    warehouse = open_warehouse(spark, data_dir, output, feed, rules, view, prefix)
    stream.consume_log(warehouse, data_dir, feed)
    return warehouse.report()


def cold_start_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    started_at: datetime = EXPORTED_AT,
) -> DataFrame:
    """Run the warehouse's initial load from source data and return its daily report.

    The exported tables are published as a snapshot, and the CDC envelopes since `started_at` as plain row changes.
    Those records are then applied to staging, both claims tables and the report. A rerun on the same `output` only
    writes the tables that a failed run left unwritten.
    """
    output = output or new_scratch_path(spark)
    envelopes_df = capture.since(
        read_table(spark, data_dir, "change_envelopes"), started_at
    )
    snapshot_dfs = [
        capture.snapshot_to_changes(df, spec, started_at)
        for spec, df in read_sources(spark, data_dir).items()
    ]
    records = capture.to_records(
        union_all([*snapshot_dfs, capture.plain_row_changes(envelopes_df)]), utc_now()
    )
    topics_table = open_output_table(spark, output, "topics", **capture.TOPIC_LAYOUT)
    topics_table.seed(records)
    warehouse = WarehouseStream(spark, output)
    warehouse.apply(topics_table.read().drop("log_pos", "id"), version=1)
    return warehouse.report()


def summary_incremental_update(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = FEED
) -> DataFrame:
    """Save the report totals for the conformed table, then update them incrementally with deltas from the log.

    Returns the groups that changed.
    """
    conformed_df = read_table(spark, data_dir, "conformed_claims")
    changes_df = get_latest_changes(
        read_log(spark, data_dir), CLAIMS, CLAIMS.pick(*summary.SUMMARY_COLUMNS), feed
    )
    table = open_output_table(
        spark, output, "daily_totals", schema=summary.totals_schema()
    )
    _, deltas_df = run_concurrently(
        spark,
        lambda: table.replace(summary.aggregate_totals(live(conformed_df))),
        lambda: checkpointed(
            summary.compute_deltas(summary.pair_contributions(conformed_df, changes_df))
        ),
    )
    table.replace(summary.apply_deltas(table.read(), deltas_df))
    return summary.get_changed_groups(deltas_df, table.read())


def denial_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up report metrics by month, claim type and plan, with subtotals. Denial rates are meaningful at this grain."""
    return summary.build_monthly_rollup(read_table(spark, data_dir, "conformed_claims"))
