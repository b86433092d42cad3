"""Skew-resistant ordered window functions.

A standard window sorts each group in a single task. `with_window_measures` range-partitions hot groups into slices
and processes each slice independently. The state needed from other slices (such as the previous row or running total)
is aggregated per slice and added as a boundary row at each end, so results match a standard window exactly.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.sql import struct
from rowtide.operators.skew import HotKeys, find_hot_keys
from rowtide.sources.scratch import checkpointed

_PRECEDING_WINDOW = "OVER ({over} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_FULL_WINDOW = "OVER ({over} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation of `value` over the other rows in a group; null (0 for sums) if there are none.

    Attributes:
        value: A SQL expression evaluated per row.
        summary: The aggregate template that reduces a slice to a single value.
        window: The window function template, applied to both rows and slice summaries.
        end: Whether the boundary value from other slices is placed before (-1) or after (1) a slice.
    """

    value: str
    summary: str
    window: str
    end: int = -1


def previous(value: str) -> WindowMeasure:
    """Return a measure for `value` in the previous row (lag)."""
    return WindowMeasure(
        value, "max_by({value}, {place})", "lag({value}) OVER ({over})"
    )


def next_value(value: str) -> WindowMeasure:
    """Return a measure for `value` in the next row (lead)."""
    return WindowMeasure(
        value, "min_by({value}, {place})", "lead({value}) OVER ({over})", end=1
    )


def last_before(value: str) -> WindowMeasure:
    """Return a measure for the last non-null `value` in the preceding rows."""
    summary = "max_by({value}, {place}) FILTER (WHERE {value} IS NOT NULL)"
    return WindowMeasure(value, summary, f"last({{value}}, true) {_PRECEDING_WINDOW}")


def max_before(value: str) -> WindowMeasure:
    """Return a measure for the maximum `value` in the preceding rows."""
    return WindowMeasure(value, "max({value})", f"max({{value}}) {_PRECEDING_WINDOW}")


def min_before(value: str) -> WindowMeasure:
    """Return a measure for the minimum `value` in the preceding rows."""
    return WindowMeasure(value, "min({value})", f"min({{value}}) {_PRECEDING_WINDOW}")


def sum_before(value: str) -> WindowMeasure:
    """Return a measure for the sum of `value` over the preceding rows, defaulting to 0."""
    return WindowMeasure(
        value, "sum({value})", f"coalesce(sum({{value}}) {_PRECEDING_WINDOW}, 0)"
    )


def sum_of_others(value: str) -> WindowMeasure:
    """Return a measure for the sum of a non-null `value` over the group's other rows, or 0 if there are none."""
    return WindowMeasure(
        value, "sum({value})", f"sum({{value}}) {_FULL_WINDOW} - {{value}}"
    )


def with_window_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each measure, partitioned by `group_cols` and sorted by `order` ascending, nulls first.

    If `group_cols` is empty, the window spans the whole DataFrame. Ties in `order` are broken in an arbitrary but
    fixed order, so long runs of ties can also be split across slices. `df` is computed once and checkpointed.
    """
    output_cols = [*df.columns, *measures]
    df = checkpointed(df.selectExpr("*", "monotonically_increasing_id() AS _tie"))
    order = [*order, "_tie"]
    key_expr = struct(group_cols or ["_tie IS NULL AS everything"])
    hot_keys = find_hot_keys(df, df.count(), key_expr, struct(order))
    if hot_keys is None:
        value_exprs = {name: measure.value for name, measure in measures.items()}
        return _apply_windows(df, group_cols, order, measures, value_exprs).selectExpr(
            *output_cols
        )

    boundary_rows = _summarize_slice_boundaries(
        _with_slice(df, hot_keys, key_expr, order, "inner"), group_cols, order, measures
    )
    sliced = _with_slice(df, hot_keys, key_expr, order, "left")
    padded = sliced.selectExpr("*", "0 AS _end").unionByName(
        boundary_rows, allowMissingColumns=True
    )
    value_exprs = {
        name: f"IF(_end = 0, {measure.value}, _{name})"
        for name, measure in measures.items()
    }
    windowed = _apply_windows(
        padded, [*group_cols, "_slice"], ["_end", *order], measures, value_exprs
    )
    return windowed.filter("_end = 0").selectExpr(*output_cols)


def _apply_windows(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    value_exprs: Mapping[str, str],
) -> DataFrame:
    window_spec = (
        f"PARTITION BY {', '.join(group_cols)} " if group_cols else ""
    ) + f"ORDER BY {', '.join(order)}"
    window_exprs = {
        name: measure.window.format(value=f"({value_exprs[name]})", over=window_spec)
        for name, measure in measures.items()
    }
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in window_exprs.items())
    )


def _with_slice(
    df: DataFrame, hot_keys: HotKeys, key_expr: str, order: Sequence[str], how: str
) -> DataFrame:
    """Add `_slice`, the number of the group's split points at or before the row, using an unrolled binary search.

    Use an inner join to keep only the hot groups. Do not filter on `_slice` instead: the optimizer would inline the
    search steps into a predicate of exponential size.
    """
    df = df.join(hot_keys.table, F.expr(f"{key_expr} = _hot_key"), how)
    df = df.selectExpr("*", f"{struct(order)} AS _place", "0 AS _slice")
    for bit in reversed(range(hot_keys.most_cuts.bit_length())):
        step_expr = (
            f"IF(get(_cuts, _slice + {(1 << bit) - 1}) <= _place, {1 << bit}, 0)"
        )
        df = df.selectExpr("* EXCEPT (_slice)", f"_slice + {step_expr} AS _slice")
    return df.drop("_hot_key", "_cuts", "_place")


def _summarize_slice_boundaries(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Build two boundary rows per slice of a hot group, summarizing the preceding and following slices."""
    summary_exprs = [
        F.expr(
            f"{measure.summary.format(value=f'({measure.value})', place=struct(order))} AS _{name}"
        )
        for name, measure in measures.items()
    ]
    summaries = sliced.groupBy(*group_cols, "_slice").agg(*summary_exprs)
    windowed = _apply_windows(
        summaries,
        group_cols,
        ["_slice"],
        measures,
        {name: f"_{name}" for name in measures},
    )
    return windowed.selectExpr("*", "explode(array(-1, 1)) AS _end").selectExpr(
        *group_cols,
        "_slice",
        "_end",
        *(
            f"IF(_end = {m.end}, {name}, NULL) AS _{name}"
            for name, m in measures.items()
        ),
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    join_key: str,
    time_col: str,
    tiebreak_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Join each row of `df` to the version of its `join_key` that was in effect at its `time_col`.

    The match is the latest version at or before the row's time, with ties broken by `tiebreak_cols`. Its remaining
    columns are added as the struct `output_col`, which is null if there is no match. Both inputs are unioned and
    windowed per key, which avoids joining each row to every version of its key. A null key or time never matches.
    """
    attribute_cols = [
        column
        for column in versions.columns
        if column not in (join_key, time_col, *tiebreak_cols)
    ]
    history = versions.filter(
        f"{join_key} IS NOT NULL AND {time_col} IS NOT NULL"
    ).selectExpr(
        join_key,
        time_col,
        "false AS _probe",
        f"{struct(tiebreak_cols)} AS _ties",
        f"{struct(attribute_cols)} AS _version",
    )
    combined = df.selectExpr("*", "true AS _probe").unionByName(
        history, allowMissingColumns=True
    )
    windowed = with_window_measures(
        combined,
        [join_key],
        [time_col, "_probe", "_ties"],
        **{output_col: last_before("_version")},
    )
    return windowed.filter("_probe").selectExpr(*df.columns, output_col)
