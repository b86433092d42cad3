"""Streaming consumer that ingests all topics into their staging tables."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtide.concurrency import run_concurrently
from rowtide.functions.sql import literal
from rowtide.functions.times import utc_now
from rowtide.model import FEED, STANDARD, Feed, Rules, TableSpec
from rowtide.operators.records import (
    filter_table_changes,
    classify_records,
    reduce_for_merge,
    dead_letters,
)
from rowtide.operators.staging import (
    to_staging_rows,
    deduplicate_staging,
    resolve_by_arrival_order,
)
from rowtide.sources.scratch import cached
from rowtide.sources.store import StoredTable
from rowtide.streaming.job import StreamJob
from rowtide.streaming.state import (
    DeliveryLedger,
    open_dead_letter_table,
    open_staging_table,
)

log = logging.getLogger(__name__)

BATCH_COUNT_SCHEMA = (
    "batch_no bigint, records bigint, changes bigint, tombstones bigint, broken bigint"
)


class StagingIngest(StreamJob):
    """Upserts changes into one staging table per source table.

    Tombstones are skipped, malformed records go to `dead_letters`, and per-batch record counts go to `batch_counts`.
    Under the standard rules, a batch never reads the stored tables, so its cost is independent of their size.
    """

    interval = "3 seconds"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        feed: Feed = FEED,
        rules: Rules = STANDARD,
    ):
        super().__init__(spark, output)
        self.feed = feed
        self.rules = rules
        self.tables = {
            spec: open_staging_table(spark, f"{output}/staging_{spec.name}")
            for spec in feed.tables
        }
        self.dead_letters = open_dead_letter_table(spark, output)
        self.batch_counts = StoredTable(
            spark, f"{output}/batch_counts", BATCH_COUNT_SCHEMA, compact=True
        )
        self._ledger = DeliveryLedger.of_records(spark, output)

    def seed(self, staging_dfs: Mapping[TableSpec, DataFrame]) -> None:
        """Initialize from existing staging tables. Does nothing once the stream has started."""
        if not self.has_started():
            writes = [
                partial(self.tables[spec].replace, deduplicate_staging(df))
                for spec, df in staging_dfs.items()
            ]
            run_concurrently(self.spark, *writes)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        now = utc_now()
        classified_df = classify_records(batch_df, self.feed)
        with cached(
            classified_df
            if self.rules.by_arrival
            else reduce_for_merge(classified_df, deletes_apart=True)
        ) as records_df:
            writes = [
                *(
                    partial(
                        self._upsert,
                        spec,
                        filter_table_changes(records_df, spec),
                        now,
                        version,
                    )
                    for spec in self.feed.tables
                ),
                lambda: self.dead_letters.append(dead_letters(records_df), version),
                lambda: self._count(records_df, version),
            ]
            if self.rules.by_arrival:
                writes.append(lambda: self._ledger.record(records_df, version))
            run_concurrently(self.spark, *writes)

    def _upsert(
        self, spec: TableSpec, changes_df: DataFrame, now: datetime, version: int
    ) -> None:
        table = self.tables[spec]
        if not table.exists():
            table.seed(table.read())
        if self.rules.by_arrival:
            # Filter out redelivered changes, which would overwrite later ones when applied in arrival order.
            stored_df = table.read_keys(changes_df.select("id").distinct(), version - 1)
            updates_df = resolve_by_arrival_order(
                stored_df, self._ledger.unseen(changes_df, version), now
            )
            table.append(
                updates_df.selectExpr("*", f"{literal(version)} AS applied_in"), version
            )
        else:
            table.append(to_staging_rows(changes_df, now), version)

    def _count(self, records_df: DataFrame, version: int) -> None:
        weight_expr = "1" if self.rules.by_arrival else "deliveries"
        kind_by_column = {
            "changes": "change",
            "tombstones": "tombstone",
            "broken": "broken",
        }
        counts_df = records_df.selectExpr(
            f"{literal(version - 1)} AS batch_no",
            f"coalesce(sum({weight_expr}), 0) AS records",
            *(
                f"coalesce(sum({weight_expr}) FILTER (WHERE kind = '{kind}'), 0) AS {name}"
                for name, kind in kind_by_column.items()
            ),
        )
        self.batch_counts.append(counts_df, version)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "Consumed %s", self.batch_counts.read_appended(version).first().asDict()
            )
