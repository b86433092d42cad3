"""Jobs that ingest CDC changes into the staging tables and monitor data quality and schema drift."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtide.concurrency import run_concurrently
from rowtide.functions.routing import staging_table_name
from rowtide.functions.sql import literal
from rowtide.model import FEED, LEGACY, STANDARD, UPDATED_AT, Feed, Rules, TableSpec
from rowtide.operators import drift
from rowtide.operators.payloads import get_payload_form, with_fields
from rowtide.operators.records import (
    filter_table_changes,
    classify_records,
    reduce_for_merge,
    dead_letters,
)
from rowtide.operators.rows import union_all
from rowtide.operators.staging import merge_by_arrival, merge_by_source_time
from rowtide.plans.common import (
    DRAIN,
    RUN_TIME,
    StreamOptions,
    resolve_output_folder,
    save,
)
from rowtide.plans.inputs import read_log, read_staging, read_initial_tables
from rowtide.sources.scratch import new_scratch_path, working_tables
from rowtide.streaming.ingest import StagingIngest
from rowtide.streaming.state import DeliveryLedger, open_dead_letter_table


def _build_overview(tables: Mapping[TableSpec, DataFrame], feed: Feed) -> DataFrame:
    """Union all staging tables, exposing the source row's `updated_at` as `row_updated_at`."""
    combined_df = union_all(
        staging_df.selectExpr(
            f"{staging_table_name(literal(spec.name))} AS table_name",
            "* EXCEPT (updated_at)",
        )
        for spec, staging_df in tables.items()
    )
    return with_fields(
        combined_df, "data", [UPDATED_AT], get_payload_form(feed)
    ).selectExpr(
        "table_name",
        "id",
        "cdc_op",
        "captured_at",
        "offset_no",
        "updated_at AS row_updated_at",
        "data",
    )


def staging_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = FEED,
    rules: Rules = STANDARD,
    stream: StreamOptions = DRAIN,
) -> DataFrame:
    """Stream all topics into staging, keeping the latest change per key by source time, with deletes as tombstones."""
    ingest = StagingIngest(spark, output or new_scratch_path(spark), feed, rules)
    ingest.seed(read_initial_tables(spark, data_dir, ingest.output, "staging", feed))
    stream.consume_log(ingest, data_dir, feed)
    return _build_overview(
        {spec: table.read() for spec, table in ingest.tables.items()}, feed
    )


def _merge_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    run_time: datetime,
    feed: Feed,
    rules: Rules,
) -> DataFrame:
    """Merge the log into the staging tables in `output`, so successive log segments can be applied incrementally."""
    output = resolve_output_folder(spark, output)
    staging = read_initial_tables(spark, data_dir, output, "staging", feed)
    ledger = DeliveryLedger.of_records(spark, output)
    merge = merge_by_arrival if rules.by_arrival else merge_by_source_time
    classified_df = classify_records(read_log(spark, data_dir), feed)

    with working_tables(spark) as materialize:
        # When merging by arrival order, skip changes applied by earlier runs: a replay would overwrite newer changes.
        records = materialize(
            ledger.unseen(classified_df)
            if rules.by_arrival
            else reduce_for_merge(classified_df)
        )

        def merge_and_save(spec: TableSpec) -> DataFrame:
            return save(
                merge(staging[spec], filter_table_changes(records, spec), run_time),
                output,
                f"staging_{spec.name}",
            )

        write_dead_letters = partial(
            open_dead_letter_table(spark, output).append, dead_letters(records)
        )
        _, *merged_dfs = run_concurrently(
            spark,
            write_dead_letters,
            *(partial(merge_and_save, spec) for spec in staging),
        )
        if rules.by_arrival:
            ledger.record(records)
    return _build_overview(dict(zip(staging, merged_dfs)), feed).drop("data")


def staging_merge_soft(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    feed: Feed = FEED,
) -> DataFrame:
    """Backfill staging from an archived log in one batch, producing the same result as the streaming ingest."""
    return _merge_log(spark, data_dir, output, run_time, feed, STANDARD)


def staging_ingest_hard_delete(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    feed: Feed = FEED,
) -> DataFrame:
    """Apply the log to staging with legacy rules: merge by arrival order, hard-delete and preserve the capture time."""
    return _merge_log(spark, data_dir, output, run_time, feed, LEGACY)


def unreadable_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values in each declared column that are missing or would become null when conformed."""
    return union_all(
        drift.count_parse_states(staging_df, spec)
        for spec, staging_df in read_staging(spark, data_dir).items()
    )


def schema_drift_report(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> DataFrame:
    """Report every field and JSON type in the log, declared or not, with its first-seen and last-seen times."""
    return drift.build_field_inventory(read_log(spark, data_dir), feed)
