"""Typed layer jobs: merge, refresh, schema evolution and repair for the conformed and dynamic tables."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.concurrency import run_concurrently
from rowtide.model import (
    AMOUNT,
    CLAIMS,
    FEED,
    LEGACY,
    MEMBERS,
    PROVIDERS,
    STANDARD,
    Feed,
    Field,
    Rules,
    TableSpec,
)
from rowtide.operators import conformed, drift
from rowtide.operators.records import get_latest_changes
from rowtide.operators.staging import deduplicate_staging
from rowtide.plans.common import (
    DRAIN,
    EXPORTED_AT,
    RUN_TIME,
    StreamOptions,
    resolve_output_folder,
    save,
)
from rowtide.plans.inputs import read_log, read_table, read_initial_tables
from rowtide.sources.scratch import new_scratch_path, working_tables
from rowtide.streaming.claims import ConformedMerge, DynamicClaims
from rowtide.streaming.state import ConformedTable

log = logging.getLogger(__name__)

PROMOTED_FIELDS = (Field("copay_amount", AMOUNT), Field("replaces_claim_id"))


def _open_claims_target(
    spark: SparkSession, data_dir: str, output: str
) -> tuple[ConformedTable, DataFrame]:
    """Return the conformed claims table in `output` and its rows. The first run reads the rows from `data_dir`."""
    target = read_table(spark, f"{output},{data_dir}", "conformed_claims")
    return (
        ConformedTable(
            spark,
            f"{output}/conformed_claims",
            drift.with_promoted_fields(CLAIMS, target),
        ),
        target,
    )


def conformed_claims_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    rules: Rules = STANDARD,
    staging: str | None = None,
) -> DataFrame:
    """Merge each claim's latest staging row into the conformed table, with auditable soft deletes.

    The target is `conformed_claims` in `output`. Set `staging` to read staged claims from another folder, such as a
    running consumer's output. The first run writes the full table; later runs write only changed rows. Values that
    could not be parsed are written to the `unreadable_values` table.
    """
    output = resolve_output_folder(spark, output)
    table, target = _open_claims_target(spark, data_dir, output)
    merge, write = (
        (conformed.conformed_updates, table.overwrite)
        if table.exists()
        else (conformed.merge_conformed, table.replace)
    )
    staged = read_table(spark, staging or data_dir, "staging_claims")
    with working_tables(spark) as materialize:
        source = materialize(conformed.build_merge_source(staged, table.spec))
        _, unreadable_count = run_concurrently(
            spark,
            lambda: write(merge(target, source, table.spec, run_time, rules)),
            lambda: save(
                conformed.unreadable_values(source, table.spec),
                output,
                "unreadable_values",
            ).count(),
        )
    log.info(
        "%d staged values could not be read; see %s/unreadable_values",
        unreadable_count,
        output,
    )
    return table.read()


def conformed_claims_merge_as_written(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the conformed merge with legacy rules: deleted claims stay deleted and matched rows get a new timestamp."""
    return conformed_claims_merge(spark, data_dir, output, run_time, LEGACY)


def _build_conformed_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    spec: TableSpec,
    run_time: datetime,
    feed: Feed,
) -> DataFrame:
    """Create the conformed table from staging if it does not exist, then merge log changes, skipping stale ones."""
    table = ConformedTable(
        spark, f"{resolve_output_folder(spark, output)}/conformed_{spec.name}", spec
    )
    staging = read_table(spark, data_dir, f"staging_{spec.name}")
    source = conformed.build_merge_source_by_id(deduplicate_staging(staging), spec)
    table.seed(conformed.merge_conformed(table.read(), source, spec, run_time))
    changes = get_latest_changes(read_log(spark, data_dir), spec, spec.business, feed)
    fresh_changes = conformed.drop_stale_changes(changes, staging).withColumnRenamed(
        "id", spec.key
    )
    table.overwrite(
        conformed.conformed_updates(
            table.read(), fresh_changes, spec, run_time, skip_older=True
        )
    )
    return table.read().drop("ingested_at")


def conformed_members_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    feed: Feed = FEED,
) -> DataFrame:
    """Build the typed members table from staging and apply changes from the log, using soft deletes."""
    return _build_conformed_table(spark, data_dir, output, MEMBERS, run_time, feed)


def conformed_providers_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    feed: Feed = FEED,
) -> DataFrame:
    """Build the typed providers table from staging and apply changes from the log, using soft deletes."""
    return _build_conformed_table(spark, data_dir, output, PROVIDERS, run_time, feed)


def claims_dynamic_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Fully refresh the dynamic claims table with the latest typed row and delete flag for each claim."""
    dynamic_claims = conformed.build_dynamic_claims(
        read_table(spark, data_dir, "staging_claims"), rules=rules
    )
    return save(dynamic_claims, output, "claims_dynamic")


def stream_claims_dynamic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stream: StreamOptions = DRAIN,
    feed: Feed = FEED,
) -> DataFrame:
    """Stream log changes into the dynamic claims table, triggering every minute in follow mode."""
    job = DynamicClaims(spark, output or new_scratch_path(spark), feed)
    job.seed(
        *read_initial_tables(
            spark, data_dir, job.output, "staging", feed.only(CLAIMS)
        ).values()
    )
    stream.consume_log(job, data_dir, feed)
    return job.read()


def stream_conformed_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stream: StreamOptions = DRAIN,
    feed: Feed = FEED,
) -> DataFrame:
    """Stream log changes into conformed claims (every five minutes in follow mode) and return non-deleted claims."""
    job = ConformedMerge(spark, output or new_scratch_path(spark), CLAIMS, feed)
    job.seed(
        *read_initial_tables(
            spark, data_dir, job.output, "conformed", feed.only(CLAIMS)
        ).values()
    )
    stream.consume_log(job, data_dir, feed)
    return conformed.live(job.conformed.read()).drop("ingested_at", "_deleted")


def schema_drift_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fields: Sequence[Field] = PROMOTED_FIELDS,
) -> DataFrame:
    """Promote fields that exist only in staged payloads to typed columns of the conformed claims table."""
    table, target = _open_claims_target(
        spark, data_dir, resolve_output_folder(spark, output)
    )
    promoted = drift.promote(
        target, read_table(spark, data_dir, "staging_claims"), CLAIMS, fields
    )
    evolved_table = ConformedTable(
        spark, table.path, drift.with_promoted_fields(CLAIMS, promoted)
    )
    evolved_table.replace(promoted)
    return evolved_table.read().select(promoted.columns)


def conformed_resync(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    exported_at: datetime = EXPORTED_AT,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Repair the conformed claims table from a source export after changes were lost. Return the actions taken."""
    output = resolve_output_folder(spark, output)
    table, target = _open_claims_target(spark, data_dir, output)
    export = read_table(spark, data_dir, "claims")
    actions = save(
        conformed.resync_actions(export, target, CLAIMS), output, "resync_actions"
    )
    table.replace(
        conformed.apply_resync(target, actions, CLAIMS, exported_at, run_time)
    )
    return actions
