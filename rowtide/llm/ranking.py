"""Exact ranks within groups of any size, and frequency thresholds, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from rowtide.llm.columns import get_shuffle_partitions

# Use several ranges per partition to reduce the skew from ranges that hash to the same task.
_RANGES_PER_PARTITION = 4


def seeded_fraction(seed: int, *columns: str) -> Column:
    """Return a deterministic pseudo-random value in [0, 1) that depends only on `seed` and the values of `columns`."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def add_group_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    fraction_col: str,
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Add a zero-based `rank` per group, ordered by `fraction_col` then `tiebreak_cols`, and the size `group_rows`.

    `fraction_col` must be uniform over [0, 1), so equal-width ranges split every group into buckets of similar size.
    Buckets are ranked in parallel, and only their row counts are combined. The result does not depend on the number
    of buckets. `df` is read twice, and `group_cols` must not contain nulls.
    """
    bucket_cols = [*group_cols, "part"]
    df = df.withColumn(
        "part",
        floor(col(fraction_col) * (_RANGES_PER_PARTITION * get_shuffle_partitions(df))),
    )
    group_window = Window.partitionBy(*group_cols)
    rows_before = F.sum("count").over(group_window.orderBy("part")) - col("count")
    buckets = df.groupBy(bucket_cols).count()
    if group_cols:
        buckets = buckets.repartitionByRange(*group_cols)
    buckets = buckets.select(
        *bucket_cols,
        rows_before.alias("rows_before"),
        F.sum("count").over(group_window).alias("group_rows")
    )
    bucket_rank = row_number().over(
        Window.partitionBy(bucket_cols).orderBy(fraction_col, *tiebreak_cols)
    )
    return (
        df.join(buckets, bucket_cols)
        .withColumn("rank", col("rows_before") + bucket_rank - 1)
        .drop("part", "rows_before")
    )


def compute_frequency_thresholds(
    counts: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return per group the `total` of `count`, and `floor`, the lowest count that at most `limit` rows meet or exceed.

    `floor` is null if more than `limit` rows tie for the highest count. Only the histogram of the counts is sorted,
    and it has fewer than sqrt(2 * total) rows.
    """
    histogram = counts.groupBy(*group_cols, "count").agg(count("*").alias("items"))
    cumulative_items = F.sum("items").over(
        Window.partitionBy(*group_cols).orderBy(desc("count"))
    )
    return (
        histogram.withColumn("fits", cumulative_items <= limit)
        .groupBy(*group_cols)
        .agg(
            expr("min(count) FILTER (WHERE fits) AS floor"),
            expr("sum(count * items) AS total"),
        )
    )
