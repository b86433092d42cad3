"""Compute exact percentiles without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.operators.sequence import with_window_measures, sum_before, sum_of_others


def rank_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: str
) -> DataFrame:
    """Build a frequency table for `percentile_expr`, with one row per group and distinct value of `value_col`.

    `frequency` counts the rows with that value, `below` the smaller non-null values, and `population` all non-null
    values in the group. A null value has frequency 0. `extra_aggs` are additional aggregates per distinct value.
    """
    counts = df.groupBy(*group_cols, value_col).agg(
        *map(expr, [f"count({value_col}) AS frequency", *extra_aggs])
    )
    ranked = with_window_measures(
        counts,
        group_cols,
        [value_col],
        below=sum_before("frequency"),
        others=sum_of_others("frequency"),
    )
    return ranked.selectExpr("* EXCEPT (others)", "others + frequency AS population")


def percentile_expr(value_col: str, percent: int) -> str:
    """Return a nearest-rank percentile aggregate over `rank_values` output, at 1-based rank ceil(percent * n / 100)."""
    return f"min({value_col}) FILTER (WHERE (below + frequency) * 100 >= {percent} * population)"
