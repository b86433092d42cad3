"""Forecast daily claim intake as a per-plan level multiplied by a trend and day-of-week seasonality.

The level is the exponentially weighted weekly intake. Trend and seasonality are pooled across plans, since small plans
are too noisy to estimate separately. `day_no` is the offset from the first forecast day, and only negative offsets are
used for fitting.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.sql import literal
from rowtide.sources.scratch import checkpointed

# Weekly exponential decay factors for the level, the slower-moving level used to estimate the trend, and the
# day-of-week seasonality.
_LEVEL_DECAY = 0.75
_SLOW_DECAY = 0.9
_WEEKDAY_DECAY = 0.95

_TREND_DAMPING = 0.7
_MAX_WEEKLY_GROWTH = 0.05


def _weighted_claims_expr(decay: float, condition: str = "true") -> str:
    return f"sum(claims * pow({decay}, (-1 - day_no) DIV 7)) FILTER (WHERE day_no < 0 AND {condition})"


def _weekly_level_expr(decay: float) -> str:
    """Build the SQL expression for the exponentially weighted weekly intake.

    The weights of all weeks since the first claim are summed in closed form, so days without claims count as 0.
    """
    history_weeks_expr = "greatest(-min(day_no), 1) / 7"
    return f"{_weighted_claims_expr(decay)} * (1 - {decay}) / (1 - pow({decay}, {history_weeks_expr}))"


def _mean_lag_weeks(decay: float) -> float:
    """Return the mean number of weeks by which a level with this decay lags the most recent week."""
    return decay / (1 - decay)


def _compute_day_factors(daily_counts: DataFrame, horizon_days: int) -> list[float]:
    """Return each forecast day's intake as a fraction of a plan's weekly level."""
    weekday_exprs = [
        f"coalesce({_weighted_claims_expr(_WEEKDAY_DECAY, f'pmod(day_no, 7) = {day}')}, 0)"
        for day in range(7)
    ]
    pooled_stats = daily_counts.selectExpr(
        _weekly_level_expr(_LEVEL_DECAY),
        _weekly_level_expr(_SLOW_DECAY),
        *weekday_exprs,
    )
    level, slow_level, *weekday_counts = pooled_stats.first()
    growth = (
        (1 - slow_level / level)
        / (_mean_lag_weeks(_SLOW_DECAY) - _mean_lag_weeks(_LEVEL_DECAY))
        if level
        else 0.0
    )
    growth = _TREND_DAMPING * max(-_MAX_WEEKLY_GROWTH, min(growth, _MAX_WEEKLY_GROWTH))
    weekday_shares = [
        (count + 1) / (sum(weekday_counts) + 7) for count in weekday_counts
    ]
    return [
        weekday_shares[day % 7]
        * max(1 + growth * (_mean_lag_weeks(_LEVEL_DECAY) + 1 + day // 7), 0)
        for day in range(horizon_days)
    ]


def forecast_intake(
    claims: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return forecast and actual daily claim counts for `horizon_days` from `start_date`, for each plan with history."""
    daily_counts = checkpointed(
        claims.filter("created_at IS NOT NULL")
        .groupBy(
            "plan_id",
            expr(f"datediff(date(created_at), {literal(start_date)}) AS day_no"),
        )
        .agg(expr("count(*) AS claims"))
    )
    actuals_expr = f"collect_list(struct(day_no, claims)) FILTER (WHERE day_no BETWEEN 0 AND {horizon_days - 1})"
    plan_stats = daily_counts.groupBy("plan_id").agg(
        expr(f"{_weekly_level_expr(_LEVEL_DECAY)} AS level"),
        expr(f"map_from_entries({actuals_expr}) AS actual"),
    )
    day_factors = ", ".join(
        f"{factor!r}D" for factor in _compute_day_factors(daily_counts, horizon_days)
    )
    return (
        plan_stats.filter("level IS NOT NULL")
        .selectExpr("*", f"posexplode(array({day_factors})) AS (day_no, factor)")
        .selectExpr(
            "plan_id",
            f"date_add({literal(start_date)}, day_no) AS forecast_date",
            "coalesce(actual[day_no], 0) AS actual_claims",
            "level * factor AS forecast_claims",
        )
    )
