"""Streaming jobs that maintain the typed tables, individually or together with staging and the report.

Under the standard rules, merging a batch never reads stored rows, so the cost depends only on the batch size.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtide.concurrency import run_concurrently
from rowtide.functions.times import utc_now
from rowtide.model import (
    CLAIMS,
    CONFORMED_LAYER,
    FEED,
    STAGING_LAYER,
    STANDARD,
    Feed,
    Field,
    Rules,
    TableSpec,
    to_ddl,
    names,
)
from rowtide.operators import summary
from rowtide.operators.conformed import (
    DELETED_FLAG,
    DYNAMIC_COLUMNS,
    conformed_updates,
    live,
    merge_conformed,
    get_report_fields,
)
from rowtide.operators.drift import check_promotable, with_promoted_fields
from rowtide.operators.payloads import get_payload_form, with_fields
from rowtide.operators.records import (
    ARRIVAL_ORDER,
    filter_table_changes,
    classify_records,
    reduce_for_merge,
    dead_letters,
    get_latest_changes,
)
from rowtide.operators.staging import deduplicate_staging
from rowtide.sources.catalog import publish_live_table, publish_view
from rowtide.sources.scratch import cached
from rowtide.sources.store import KeyedTable
from rowtide.streaming.ingest import StagingIngest
from rowtide.streaming.job import StreamJob
from rowtide.streaming.state import (
    NOT_REMOVED,
    ConformedTable,
    open_dead_letter_table,
    open_staging_table,
)

# A latest record whose payload lacks a matching claim ID is hidden, but still supersedes older changes.
_VISIBLE_ROW_FILTER = "claim_id = id"
_DYNAMIC_ROW_COLUMNS = (
    CLAIMS.key,
    *DYNAMIC_COLUMNS,
    "cdc_op",
    "captured_at",
    DELETED_FLAG,
)


def _open_dynamic_table(spark: SparkSession, output: str, rules: Rules) -> KeyedTable:
    """Open the table that stores the latest typed record for each staging ID, along with its ordering columns."""
    fields_ddl = to_ddl(get_report_fields(CLAIMS.key, *DYNAMIC_COLUMNS, rules=rules))
    schema = f"id string, {fields_ddl}, cdc_op string, captured_at timestamp_ntz, offset_no bigint, partition_no int"
    return open_staging_table(
        spark, f"{output}/claims_dynamic", schema, ("captured_at", *ARRIVAL_ORDER)
    )


class DynamicClaims(StreamJob):
    """Maintains the latest typed row for each claim, regardless of arrival order."""

    interval = "1 minute"

    def __init__(self, spark: SparkSession, output: str, feed: Feed = FEED):
        super().__init__(spark, output)
        self.feed = feed
        self._fields = get_report_fields(CLAIMS.key, *DYNAMIC_COLUMNS)
        self._winners = _open_dynamic_table(spark, output, STANDARD)

    def seed(self, staging_df: DataFrame) -> None:
        """Initialize from a staging table. Does nothing once the stream has started."""
        if not self.has_started():
            self._winners.replace(
                with_fields(
                    deduplicate_staging(staging_df),
                    "data",
                    self._fields,
                    get_payload_form(self.feed),
                )
            )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        latest_df = get_latest_changes(batch_df, CLAIMS, self._fields, self.feed)
        self._winners.append(
            latest_df.withColumnRenamed("source_ts", "captured_at"), version
        )

    def read(self) -> DataFrame:
        """Return the dynamic table, including deleted claims."""
        return (
            self._winners.read()
            .filter(_VISIBLE_ROW_FILTER)
            .selectExpr(*_DYNAMIC_ROW_COLUMNS)
        )


class ConformedMerge(StreamJob):
    """Merges one table's changes into its conformed table, handling soft deletes and re-inserts.

    A deleted row keeps its last business column values, even if it was created and deleted within one batch.
    """

    interval = "5 minutes"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        spec: TableSpec = CLAIMS,
        feed: Feed = FEED,
    ):
        super().__init__(spark, output)
        self.spec = spec
        self.feed = feed
        self.conformed = ConformedTable(spark, f"{output}/conformed_{spec.name}", spec)
        self.dead_letters = open_dead_letter_table(spark, output)

    def seed(self, conformed_df: DataFrame) -> None:
        """Initialize from a conformed table, including promoted columns. Does nothing once the stream has started."""
        if not self.has_started():
            self.conformed = ConformedTable(
                self.spark,
                self.conformed.path,
                with_promoted_fields(self.spec, conformed_df),
            )
            self.conformed.replace(conformed_df)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        classified_df = classify_records(
            batch_df, self.feed, self.conformed.spec.business
        ).drop("payload")
        with cached(reduce_for_merge(classified_df, deletes_apart=True)) as records_df:
            changes_df = filter_table_changes(records_df, self.spec).withColumnRenamed(
                "id", self.spec.key
            )
            run_concurrently(
                self.spark,
                lambda: self.conformed.add_changes(changes_df, utc_now(), version),
                lambda: self.dead_letters.append(dead_letters(records_df), version),
            )


class WarehouseStream(StreamJob):
    """Runs the end-to-end pipeline: topics to staging, staging to the conformed and dynamic tables, then the report.

    Args:
        report_name: The view name to publish the daily report under.
        layer_prefix: If set, every table is also published to the catalog, with this prefix on the layer names.

    Attributes:
        conformed: The conformed table for each source table.
        committed_at: When the last batch became readable in 'staging', 'dynamic' and 'conformed'.
    """

    interval = StagingIngest.interval

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        feed: Feed = FEED,
        rules: Rules = STANDARD,
        report_name: str | None = None,
        layer_prefix: str | None = None,
    ):
        (self._claims,) = feed.only(CLAIMS).tables
        if self._claims not in feed.tables:
            raise ValueError("The warehouse stream needs a feed that includes claims")
        super().__init__(spark, output)
        self.rules = rules
        self.report_name = report_name
        self.layer_prefix = layer_prefix
        self.staging = StagingIngest(spark, output, feed, rules)
        self.conformed = {
            spec: ConformedTable(spark, f"{output}/conformed_{spec.name}", spec)
            for spec in feed.tables
        }
        self.committed_at: dict[str, datetime] = {}
        self._winners = _open_dynamic_table(spark, output, rules)
        self._form = get_payload_form(feed)

    def seed(
        self,
        staging_dfs: Mapping[TableSpec, DataFrame],
        conformed_dfs: Mapping[TableSpec, DataFrame],
    ) -> None:
        """Initialize from existing tables, merging any unapplied staging changes into the conformed tables.

        Once the stream has started, this only republishes its tables.
        """
        if not self.has_started():
            self.staging.seed(staging_dfs)
            run_concurrently(
                self.spark,
                lambda: self._winners.replace(
                    self._for_dynamic(self.staging.tables[self._claims].read())
                ),
                *(
                    partial(self._seed_conformed, spec, df)
                    for spec, df in conformed_dfs.items()
                ),
            )
        self.publish()

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.staging.apply(batch_df, version)
        self.committed_at["staging"] = utc_now()
        run_concurrently(
            self.spark,
            partial(self._update_dynamic, version),
            partial(self._update_conformed, version),
        )
        self.publish()

    def dynamic(self) -> DataFrame:
        """Return the dynamic claims table, including deleted claims."""
        return (
            self._winners.read()
            .filter(_VISIBLE_ROW_FILTER)
            .selectExpr(*_DYNAMIC_ROW_COLUMNS)
        )

    def report(self) -> DataFrame:
        """Return the daily report over the dynamic table, sorted by service date descending."""
        return summary.sort_report(
            summary.summarize(live(self.dynamic()), rules=self.rules)
        )

    def promote(self, spec: TableSpec, fields: Sequence[Field]) -> None:
        """Add any missing payload `fields` to a conformed table, backfilling them from staging without a replay.

        The stream must be stopped. On restart, it resumes from its checkpoint and keeps the new columns up to date.
        """
        check_promotable(spec, fields)
        table = self.conformed[spec]
        if new_fields := [
            field for field in fields if field.name not in names(table.spec.business)
        ]:
            backfill_df = with_fields(
                self.staging.tables[spec].read().select("id", "data"),
                "data",
                new_fields,
            )
            self.conformed[spec] = table.widened(
                backfill_df.selectExpr(f"id AS {spec.key}", *names(new_fields))
            )
            self.publish()

    def publish(self) -> None:
        """Point the catalog entries at the latest version of their tables."""
        dynamic_query = f"SELECT {', '.join(_DYNAMIC_ROW_COLUMNS)} FROM ({self._winners.query()}) WHERE {_VISIBLE_ROW_FILTER}"
        if self.report_name:
            publish_view(
                self.spark,
                self.report_name,
                summary.report_query(f"({dynamic_query})", self.rules),
            )
        if self.layer_prefix is not None:
            queries = {f"{CONFORMED_LAYER}.CLAIMS_DYNAMIC": dynamic_query}
            for spec, staging_table in self.staging.tables.items():
                queries[f"{STAGING_LAYER}.{spec.name}"] = (
                    f"SELECT * EXCEPT (applied_in) FROM ({staging_table.query()})"
                )
                queries[f"{CONFORMED_LAYER}.{spec.name}"] = self.conformed[spec].query()
            for name, query in queries.items():
                publish_live_table(self.spark, self.layer_prefix + name, query)

    def _for_dynamic(self, staging_df: DataFrame) -> DataFrame:
        return with_fields(
            staging_df,
            "data",
            get_report_fields(CLAIMS.key, *DYNAMIC_COLUMNS, rules=self.rules),
            self._form,
        )

    def _for_conformed(self, staging_df: DataFrame, spec: TableSpec) -> DataFrame:
        """Convert staging rows to typed changes. Rows hard-deleted from staging never reach the conformed merge."""
        typed_df = with_fields(
            staging_df.filter(NOT_REMOVED),
            "data",
            [spec.key_field, *spec.business],
            self._form,
        )
        columns = [
            f"id AS {spec.key}",
            *names(spec.business),
            "cdc_op",
            "captured_at AS source_ts",
            *ARRIVAL_ORDER,
        ]
        return typed_df.filter(f"{spec.key} = id OR cdc_op = 'DELETE'").selectExpr(
            *columns
        )

    def _seed_conformed(self, spec: TableSpec, conformed_df: DataFrame) -> None:
        table = self.conformed[spec] = ConformedTable(
            self.spark,
            self.conformed[spec].path,
            with_promoted_fields(spec, conformed_df),
        )
        with cached(
            self._for_conformed(self.staging.tables[spec].read(), table.spec)
        ) as changes_df:
            merged_df = merge_conformed(
                conformed_df, changes_df, table.spec, utc_now(), self.rules
            )
            if self.rules.by_arrival:
                table.replace(merged_df)
            else:
                table.restart(merged_df, changes_df)

    def _update_dynamic(self, version: int) -> None:
        self._winners.append(
            self._for_dynamic(self.staging.tables[self._claims].read_appended(version)),
            version,
        )
        self.committed_at["dynamic"] = utc_now()

    def _update_conformed(self, version: int) -> None:
        run_concurrently(
            self.spark,
            *(partial(self._merge_conformed, spec, version) for spec in self.conformed),
        )
        self.committed_at["conformed"] = utc_now()

    def _merge_conformed(self, spec: TableSpec, version: int) -> None:
        table = self.conformed[spec]
        changes_df = self._for_conformed(
            self.staging.tables[spec].read_appended(version), table.spec
        )
        if self.rules.by_arrival:
            stored_df = table.read_keys(changes_df.select(spec.key), version - 1)
            table.overwrite(
                conformed_updates(
                    stored_df, changes_df, table.spec, utc_now(), self.rules
                ),
                version,
            )
        else:
            table.add_changes(changes_df, utc_now(), version)
