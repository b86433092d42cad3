"""DataFrame helpers for deduplication by key, top-N per group and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.sql import struct


def _extreme_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], agg_func: str
) -> DataFrame:
    columns = df.columns
    value_cols = [
        *order_cols,
        *(
            column
            for column in columns
            if column not in key_cols and column not in order_cols
        ),
    ]
    aggregated = df.groupBy(*key_cols).agg(
        expr(f"{agg_func}({struct(value_cols)}) AS _picked")
    )
    return aggregated.selectExpr(
        *(column if column in key_cols else f"_picked.{column}" for column in columns)
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_cols`. Nulls sort lowest and the remaining columns break ties.

    Partial aggregation reduces each key to one row per task before the shuffle, so hot keys do not cause skew.
    """
    return _extreme_per_key(df, key_cols, order_cols, "max")


def earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key, using the same ordering rules as `latest_per_key`."""
    return _extreme_per_key(df, key_cols, order_cols, "min")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows per group by the SQL `order_by` clause, numbered from 1 in `rank_col`.

    Spark applies the window group limit in each task before the shuffle, but only up to a configured threshold.
    Larger limits would shuffle an entire group to a single task, so they raise `ValueError`.
    """
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if limit > int(df.sparkSession.conf.get(config_key)):
        raise ValueError(f"Raise {config_key} to at least {limit}")
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{row_number_expr} AS {rank_col}").filter(
        f"{rank_col} <= {limit}"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
