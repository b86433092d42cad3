"""Hot key detection and salted joins for skewed data.

A single claim in an update loop, or one large provider, can account for a third of a table. Sampling identifies keys
with more than one task's share of the rows. The sample only affects partitioning, never the results.
"""

from collections.abc import Mapping
from typing import NamedTuple

import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

# Session config for the row count above which a key is hot. Defaults to 1.5 times the average number of rows per
# shuffle partition, clamped to `_HOT_ROWS_RANGE`.
HOT_KEY_ROWS_CONF = "spark.rowtide.hotKeyRows"
_HOT_ROWS_RANGE = (3_000, 12_000_000)

# Number of slices for a key at the hot key threshold. Small slices reduce the imbalance from hash partition collisions.
_MIN_SLICES = 6
_SAMPLES_PER_SLICE = 30

# Maximum slices per table, which bounds the data collected and broadcast. Beyond this limit, slices get larger.
MAX_SLICES = 100_000


class HotKeys(NamedTuple):
    """A table of hot keys (`_hot_key`) and their sorted slice boundaries (`_cuts`), plus the maximum array length."""

    table: DataFrame
    most_cuts: int


def _get_rows_per_slice(spark: SparkSession, row_count: int) -> int:
    """Return the target number of rows per slice for a table of `row_count` rows."""
    min_threshold, max_threshold = _HOT_ROWS_RANGE
    partition_rows = row_count / int(spark.conf.get("spark.sql.shuffle.partitions"))
    threshold = int(
        spark.conf.get(HOT_KEY_ROWS_CONF, None)
        or max(min_threshold, min(1.5 * partition_rows, max_threshold))
    )
    return max(threshold // _MIN_SLICES, row_count // MAX_SLICES, 1)


def find_hot_keys(
    df: DataFrame, row_count: int, key: str, order_expr: str = "0"
) -> HotKeys | None:
    """Return the hot values of `key` with their slice boundaries on `order_expr`, or None if no key is hot.

    The result has at most `MAX_SLICES` boundaries in total, so it carries a broadcast hint. It is materialized once,
    so a retried task partitions its rows the same way as the first attempt.
    """
    spark = df.sparkSession
    rows_per_slice = _get_rows_per_slice(spark, row_count)
    if row_count <= _MIN_SLICES * rows_per_slice:
        return None
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    boundaries = (
        df.selectExpr(f"{key} AS _hot_key", f"{order_expr} AS _place")
        .sample(fraction=stride / rows_per_slice, seed=1)
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY _hot_key ORDER BY _place) AS _drawn"
        )
        .filter(f"_drawn % {stride} = 0")
        .limit(MAX_SLICES)
        .groupBy("_hot_key")
        .agg(expr("sort_array(collect_list(_place)) AS _cuts"))
        .filter(f"size(_cuts) >= {_MIN_SLICES}")
    )
    arrow_table = boundaries.toArrow()
    if not arrow_table.num_rows:
        return None
    max_boundaries = max(
        pyarrow.compute.list_value_length(arrow_table["_cuts"]).to_pylist()
    )
    return HotKeys(
        broadcast(spark.createDataFrame(arrow_table, boundaries.schema)), max_boundaries
    )


class SaltedJoin:
    """A many-to-one join on `key` that salts each hot key, including null, in proportion to its row count.

    Only hot keys are replicated on the lookup side, so that side grows by at most `MAX_SLICES` rows.

    Args:
        df: The fact (many) side, or any table with the same distribution of `key`. Its key column is scanned twice.
        row_count: The number of rows in `df`, if known.
    """

    def __init__(self, df: DataFrame, key: str, row_count: int | None = None):
        hot_keys = find_hot_keys(
            df, df.count() if row_count is None else row_count, key
        )
        self._key = key
        self._salts = (
            None
            if hot_keys is None
            else hot_keys.table.selectExpr("_hot_key", "size(_cuts) + 1 AS _salts")
        )
        self.columns = [key] if hot_keys is None else [key, "_salt"]

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        if self._salts is None:
            return df
        joined = df.join(self._salts, expr(f"{self._key} <=> _hot_key"), "left")
        return joined.selectExpr("* EXCEPT (_hot_key, _salts)", f"{salt_expr} AS _salt")

    def spread(self, fact_df: DataFrame, spread_by: str) -> DataFrame:
        """Salt the fact side for a join on `columns`. `spread_by` names columns that vary within a key."""
        return self._salted(
            fact_df, f"int(pmod(xxhash64({spread_by}), coalesce(_salts, 1)))"
        )

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt value for a join on `columns`."""
        return self._salted(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")

    def join(
        self,
        fact_df: DataFrame,
        lookup_df: DataFrame,
        spread_by: str,
        how: str = "left",
    ) -> DataFrame:
        """Join `fact_df` to `lookup_df`; `how` is "left" or "inner"."""
        return (
            self.spread(fact_df, spread_by)
            .join(self.repeat(lookup_df), self.columns, how)
            .drop("_salt")
        )


def join_lookups(
    df: DataFrame, lookups: Mapping[str, DataFrame], spread_by: str, how: str = "left"
) -> DataFrame:
    """Join `df` to each lookup table, salting hot keys. `lookups` maps each join key to a table unique on that key.

    `df` is read more than once, so it should be a scan or a checkpoint. The lookup tables get no broadcast hint:
    Spark chooses a broadcast join if a table is small enough.
    """
    row_count = df.count()
    joined = df
    for key, lookup_df in lookups.items():
        joined = SaltedJoin(df, key, row_count).join(joined, lookup_df, spread_by, how)
    return joined
