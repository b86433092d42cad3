"""Table types that store streaming state."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rowtide.functions.sql import literal, quoted, struct
from rowtide.model import TableSpec, names
from rowtide.operators.drift import with_promoted_fields
from rowtide.operators.records import DEAD_LETTER_SCHEMA, POSITION_COLUMNS, SOURCE_ORDER
from rowtide.operators.staging import STAGED_ORDER, STAGED_SCHEMA
from rowtide.sources.store import MergeSpec, KeyedTable, StoredTable, cluster_rows
from rowtide.sources.tables import conformed_schema

NOT_REMOVED = "applied_in IS NULL OR cdc_op <> 'DELETE'"


def open_latest_table(
    spark: SparkSession,
    path: str,
    schema: str,
    key: Sequence[str],
    order: Sequence[str] = (),
    row_filter: str = "true",
    hidden_columns: Sequence[str] = (),
) -> KeyedTable:
    """Open a table that keeps the latest row per key by `order`, using the remaining columns as tie-breakers."""
    tie_breakers = (
        quoted(name)
        for name in StructType.fromDDL(schema).names
        if name not in (*key, *order)
    )
    latest_expr = f"max({struct([*order, *tie_breakers])}) AS _greatest"
    return KeyedTable(
        spark,
        path,
        schema,
        MergeSpec(
            key, [latest_expr], [*key, "_greatest.*"], row_filter, hidden_columns
        ),
    )


def open_aggregate_table(
    spark: SparkSession,
    path: str,
    schema: str,
    key: Sequence[str],
    aggregates: Mapping[str, str],
) -> KeyedTable:
    """Open a table that aggregates each non-key column with its function in `aggregates`, such as sum or max."""
    agg_exprs = [
        f"{function}({name}) AS {name}" for name, function in aggregates.items()
    ]
    return KeyedTable(spark, path, schema, MergeSpec(key, agg_exprs))


def open_staging_table(
    spark: SparkSession,
    path: str,
    schema: str = STAGED_SCHEMA,
    order: Sequence[str] = STAGED_ORDER,
) -> KeyedTable:
    """Open a staging table, or a table derived from it per id, that reads correctly under either merge strategy.

    Rows merged by source time are ranked by `order`. Rows merged by arrival order store their version in
    `applied_in`, which takes precedence over `order`, and their deletes act as tombstones.
    """
    return open_latest_table(
        spark,
        path,
        f"{schema}, applied_in bigint",
        ["id"],
        ["applied_in", *order],
        NOT_REMOVED,
    )


def open_dead_letter_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open a job's dead-letter table, which deduplicates redelivered records."""
    return open_latest_table(
        spark, f"{output}/dead_letters", DEAD_LETTER_SCHEMA, POSITION_COLUMNS
    )


class ConformedTable(KeyedTable):
    """A typed table with soft deletes for `spec`, extended with any promoted columns found in the stored rows.

    A row's operation, source time and delete flag come from its latest change, and its business columns from its
    latest non-delete change. Both are max aggregations, so changes can be merged by appending them in any order and
    with any batching. A delete with no matching row is kept as a hidden tombstone that still supersedes older changes.
    """

    # `values_at` is the position of the change that supplied the business columns, if it differs from the row's own.
    _BOOKKEEPING = {
        "applied_in": "bigint",
        "offset_no": "bigint",
        "partition_no": "int",
        "values_at": "struct<source_ts: timestamp_ntz, offset_no: bigint, partition_no: int>",
        "values_missing": "boolean",
    }

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        stored = StoredTable(spark, path)
        self.spec = (
            with_promoted_fields(spec, stored.read().drop(*self._BOOKKEEPING))
            if stored.exists()
            else spec
        )
        schema = ", ".join(
            [conformed_schema(self.spec), *map(" ".join, self._BOOKKEEPING.items())]
        )
        super().__init__(
            spark, path, schema, self._newest_parts(), (*spec.cluster_by, spec.key)
        )

    def _newest_parts(self) -> MergeSpec:
        # Prefer the first delivery of a change so that a redelivery does not update `ingested_at`.
        tie_breaker = (
            "timestampdiff(MICROSECOND, ingested_at, TIMESTAMP_NTZ'1970-01-01')"
        )
        values_at = f"coalesce(values_at, {struct(SOURCE_ORDER)}) AS values_at"
        state_struct = struct(["applied_in", *SOURCE_ORDER, "cdc_op", "_deleted"])
        values_struct = struct([values_at, *map(quoted, names(self.spec.business))])

        def build_latest_expr(expr: str, *order_by: str) -> str:
            return f"max_by(struct({expr} AS part, ingested_at), {struct(['applied_in', *order_by, tie_breaker])})"

        has_values = "values_missing IS NOT TRUE"
        aggregates = [
            f"{build_latest_expr(state_struct, *SOURCE_ORDER)} AS _state",
            f"{build_latest_expr(values_struct, values_at)} FILTER (WHERE {has_values}) AS _values",
        ]
        ingested_at = "greatest(_state.ingested_at, _values.ingested_at) AS ingested_at"
        columns = [
            self.spec.key,
            "_state.part.*",
            "_values.part.*",
            ingested_at,
            "_values IS NULL AS values_missing",
        ]
        return MergeSpec(
            [self.spec.key], aggregates, columns, has_values, list(self._BOOKKEEPING)
        )

    def restart(self, df: DataFrame, merged_changes: DataFrame) -> None:
        """Replace the table with `df`, retaining the positions of the `merged_changes` already applied to it."""
        flags = "cdc_op <=> 'DELETE' AS _deleted", "true AS values_missing"
        positions_df = merged_changes.selectExpr(
            self.spec.key, *SOURCE_ORDER, "cdc_op", *flags
        )
        markers_df = positions_df.filter("_deleted OR offset_no IS NOT NULL")
        self.replace(self.folded(df.unionByName(markers_df, allowMissingColumns=True)))

    def widened(self, promoted_df: DataFrame) -> "ConformedTable":
        """Rewrite the table with the extra columns in `promoted_df` (one row per key) and return the new table."""
        evolved_table = ConformedTable(
            self.spark, self.path, with_promoted_fields(self.spec, promoted_df)
        )
        evolved_table.revise(
            self.folded(self.read_unfolded()).join(promoted_df, self.spec.key, "left")
        )
        return evolved_table

    def add_changes(self, changes: DataFrame, now: datetime, version: int) -> None:
        """Merge typed changes in source order. A key may have any number of changes."""
        flags = "cdc_op = 'DELETE' AS _deleted", "cdc_op = 'DELETE' AS values_missing"
        self.append(
            changes.selectExpr("*", f"{literal(now)} AS ingested_at", *flags), version
        )

    def overwrite(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert `df` (one row per key), replacing the stored rows regardless of source time."""
        version = self.next_version() if version is None else version
        self.append(
            cluster_rows(
                df.selectExpr("*", f"{literal(version)} AS applied_in"),
                self._cluster_by,
            ),
            version,
        )


class UpsertTable:
    """A table that supports upserts and deletes by key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._key = key
        self._schema = StructType.fromDDL(schema)
        ddl = f"{schema}, _version bigint, _present boolean"
        self._table = open_latest_table(
            spark, path, ddl, key, ["_version"], "_present", ["_version", "_present"]
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest."""
        return self._table.read(version)

    def read_keys(
        self, keys: DataFrame, version: int, where: Column | str = "true"
    ) -> DataFrame:
        """Read the rows as of `version` that match `keys` on its columns; see `KeyedTable.read_keys`."""
        return self._table.read_keys(keys, version, where)

    def upsert(self, df: DataFrame, replacing: DataFrame, version: int) -> None:
        """Diff `df` against the stored rows in `replacing`, writing new or changed rows and deleting missing keys."""
        new_df, old_df = (side.to(self._schema) for side in (df, replacing))
        combined_df = new_df.selectExpr(
            *self._key, "struct(*) AS _new", "NULL AS _old"
        ).union(old_df.selectExpr(*self._key, "NULL", "struct(*)"))
        paired_df = combined_df.groupBy(*self._key).agg(
            F.expr("max(_new) AS _new"), F.expr("max(_old) AS _old")
        )
        diff_df = paired_df.filter("NOT _new <=> _old").selectExpr(
            "coalesce(_new, _old) AS _row", "_new"
        )
        versioned_df = diff_df.selectExpr(
            "_row.*", f"{literal(version)} AS _version", "_new IS NOT NULL AS _present"
        )
        self._table.append(versioned_df, version)


class DeliveryLedger:
    """Tracks the positions a stream has processed to detect redeliveries, however late they arrive.

    Positions are nearly consecutive, so they are stored as a bitmap in 64-bit blocks.

    Args:
        position: The integer column that holds each row's position.
        scope: Names and types of the columns within which positions are unique. The first has low cardinality.
    """

    def __init__(
        self, spark: SparkSession, output: str, position: str, scope: Mapping[str, str]
    ):
        self._position = position
        self._scope = list(scope)
        self._key = [*scope, "_block"]
        schema = ", ".join(
            [
                *(f"{name} {dtype}" for name, dtype in scope.items()),
                "_block bigint, _seen bigint",
            ]
        )
        self._table = open_aggregate_table(
            spark, f"{output}/deliveries", schema, self._key, {"_seen": "bit_or"}
        )

    @classmethod
    def of_records(cls, spark: SparkSession, output: str) -> "DeliveryLedger":
        """Create a ledger that tracks message log offsets per topic and partition."""
        return cls(
            spark, output, "offset_no", {"topic": "string", "partition_no": "int"}
        )

    def _with_bit(self, df: DataFrame) -> DataFrame:
        block = f"shiftright({self._position}, 6)"
        bit = f"shiftleft(1L, int({self._position} & 63))"
        return df.selectExpr("*", f"{block} AS _block", f"{bit} AS _bit")

    def _recent(self, blocks_df: DataFrame) -> Column:
        """Build a predicate for blocks at or above each topic's minimum block in `blocks_df`.

        Positions increase over time, so the predicate lets a scan skip older files.
        """
        prefix_cols = self._scope[:1]
        predicate = lit(False)
        for *prefix_values, min_block in (
            blocks_df.groupBy(prefix_cols).min("_block").collect()
        ):
            in_range = col("_block") >= lit(min_block)
            predicate |= (
                in_range & (col(*prefix_cols) == lit(*prefix_values))
                if prefix_cols
                else in_range
            )
        return predicate

    def unseen(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Deduplicate `df` by position and drop positions recorded before `version` (by default, in any version)."""
        deduped_df = df.dropDuplicates([*self._scope, self._position])
        as_of = None if version is None else version - 1
        if not self._table.folders(as_of):
            return deduped_df
        blocks_df = self._with_bit(df).select(self._key).distinct()
        seen_df = self._table.read_keys(blocks_df, as_of, self._recent(blocks_df))
        joined_df = self._with_bit(deduped_df).join(seen_df, self._key, "left")
        return joined_df.filter("_seen IS NULL OR _seen & _bit = 0").select(df.columns)

    def record(self, df: DataFrame, version: int | None = None) -> None:
        """Record the positions in `df` as seen in `version`, which defaults to the next version."""
        self._table.append(
            self._with_bit(df).groupBy(self._key).agg(F.expr("bit_or(_bit) AS _seen")),
            version,
        )
