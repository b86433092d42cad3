"""Financial and actuarial reports on postings, costs and reserves. Amounts stay decimal until a ratio is computed."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.measures import MONEY_TOTAL_TYPE, sum_money, ratio
from rowtide.functions.sql import literal
from rowtide.functions.times import calendar_months, month_start
from rowtide.model import FEED, Feed
from rowtide.operators.conformed import live
from rowtide.operators.records import SOURCE_ORDER, get_claim_timeline
from rowtide.operators.rows import top_per_group
from rowtide.operators.sequence import with_window_measures, previous


def compute_daily_payment_deltas(records: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Compute payments and reversals per day and plan.

    Each change posts the delta from the claim's previous paid balance, so redelivered duplicates have no effect.
    A delete reverses the full balance under the plan that held it. If a claim's history does not start with an INSERT,
    its first record is treated as an opening balance.
    """
    balances = get_claim_timeline(
        records, "paid_amount", "plan_id", feed=feed
    ).selectExpr(
        "* EXCEPT (paid_amount)",
        "IF(cdc_op = 'DELETE', 0, coalesce(paid_amount, 0)) AS balance",
    )
    return (
        with_window_measures(
            balances, ["id"], SOURCE_ORDER, prior=previous("struct(balance, plan_id)")
        )
        .selectExpr(
            "date(source_ts) AS posting_date",
            "IF(cdc_op = 'DELETE', prior.plan_id, plan_id) AS plan_id",
            "balance - coalesce(prior.balance, IF(cdc_op = 'INSERT', 0, balance)) AS movement",
        )
        .filter("movement <> 0")
        .groupBy("posting_date", "plan_id")
        .agg(
            expr("count(*) AS movements"),
            expr(f"{sum_money('movement', 'movement > 0')} AS paid_out"),
            expr(f"{sum_money('movement', 'movement < 0')} AS taken_back"),
            expr(f"{sum_money('movement')} AS net_paid"),
        )
    )


def compute_member_month_cost(
    conformed: DataFrame, members: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute per-member-per-month (PMPM) cost and utilization for each plan and month in the period.

    A member is covered in a month if coverage began on or before its first day. Claims are attributed to the member's
    plan.
    """
    first_month_expr = literal(first_month.replace(day=1))
    last_month_expr = literal(last_month.replace(day=1))
    enrolled = members.filter("plan_id IS NOT NULL").select(
        "member_id", "plan_id", "effective_date"
    )
    coverage = (
        enrolled.groupBy("plan_id", "effective_date")
        .count()
        .selectExpr(
            "*",
            f"explode(sequence(0, {calendar_months(first_month_expr, last_month_expr)}, 1)) AS month_no",
        )
        .groupBy(
            "plan_id",
            expr(f"add_months({first_month_expr}, month_no) AS service_month"),
        )
        .agg(
            expr(
                f"sum(IF(effective_date <= add_months({first_month_expr}, month_no), count, 0)) AS covered_members"
            )
        )
    )
    utilization = (
        live(conformed)
        .filter(
            f"service_date BETWEEN {first_month_expr} AND last_day({last_month_expr})"
        )
        .groupBy("member_id", expr(f"{month_start('service_date')} AS service_month"))
        .agg(expr("count(*) AS claims"), expr("sum(paid_amount) AS paid"))
        .join(enrolled, "member_id")
        .filter("effective_date <= service_month")
    )
    return (
        coverage.unionByName(utilization, allowMissingColumns=True)
        .groupBy("plan_id", "service_month")
        .agg(
            expr("sum(covered_members) AS covered_members"),
            expr("coalesce(sum(claims), 0) AS total_claims"),
            expr(f"{sum_money('paid')} AS total_paid"),
        )
        .selectExpr(
            "*",
            f"{ratio('total_paid', 'covered_members')} AS paid_per_member",
            f"{ratio('1000 * total_claims', 'covered_members')} AS claims_per_1000",
        )
    )


def _get_reported_claims(
    claims: DataFrame, valuation_date: date, group_column: str
) -> DataFrame:
    """Return claims reported before `valuation_date`, with their reporting lag and service month age at valuation."""
    return (
        claims.filter(f"created_at < CAST({literal(valuation_date)} AS timestamp_ntz)")
        .selectExpr(
            group_column,
            f"{month_start('service_date')} AS service_month",
            f"{calendar_months('service_date', literal(valuation_date - timedelta(days=1)))} AS age_months",
            f"{calendar_months('service_date', 'date(created_at)')} AS lag_months",
            "paid_amount",
        )
        .filter("lag_months >= 0")
    )


def build_lag_triangle(claims: DataFrame, valuation_date: date) -> DataFrame:
    """Build the development triangle of claim counts and payments by claim type, service month and reporting lag.

    Claims are pre-aggregated into cells, so each triangle row holds at most one entry per month of lag.
    """
    row_keys = ["claim_type", "service_month"]
    cells = (
        _get_reported_claims(claims, valuation_date, "claim_type")
        .groupBy(*row_keys, "age_months", "lag_months")
        .agg(expr("struct(count(*) AS claims, sum(paid_amount) AS paid) AS cell"))
    )
    triangle_rows = cells.groupBy(*row_keys).agg(
        expr("max(age_months) AS age"),
        expr("map_from_entries(collect_list(struct(lag_months, cell))) AS by_lag"),
    )
    dense_cells = triangle_rows.selectExpr(
        *row_keys, "by_lag", "explode(sequence(0, age)) AS lag_months"
    ).selectExpr(
        *row_keys,
        "lag_months",
        "coalesce(by_lag[lag_months].claims, 0) AS reported_claims",
        f"CAST(coalesce(by_lag[lag_months].paid, 0) AS {MONEY_TOTAL_TYPE}) AS reported_paid",
    )
    cumulative_window = f"OVER (PARTITION BY {', '.join(row_keys)} ORDER BY lag_months)"
    return dense_cells.selectExpr(
        "*",
        f"sum(reported_claims) {cumulative_window} AS cumulative_claims",
        f"sum(reported_paid) {cumulative_window} AS cumulative_paid",
    )


def estimate_chain_ladder_ultimates(
    claims: DataFrame, valuation_date: date, development_months: int = 12
) -> DataFrame:
    """Estimate the ultimate cost per plan and service month. The excess over `reported_paid` is the reserve.

    Each age-to-age factor is estimated from the plan's service months that are mature enough to have both lags.
    """

    def cumulative_paid(lag: int) -> Column:
        return expr(sum_money("paid_amount", f"lag_months <= {lag}")).alias(f"by_{lag}")

    def age_to_age_factor_expr(lag: int) -> str:
        next_paid, current_paid = (
            f"sum(IF(age_months > {lag}, by_{max_lag}, 0)) OVER (PARTITION BY plan_id)"
            for max_lag in (lag + 1, lag)
        )
        return f"IF(age_months <= {lag}, coalesce({ratio(next_paid, current_paid)}, 1D), 1D)"

    group_columns = ["plan_id", "service_month", "age_months"]
    return (
        _get_reported_claims(claims, valuation_date, "plan_id")
        .groupBy(*group_columns)
        .agg(
            expr(f"{sum_money('paid_amount')} AS reported_paid"),
            *map(cumulative_paid, range(development_months + 1)),
        )
        .selectExpr(
            "*",
            f"{' * '.join(map(age_to_age_factor_expr, range(development_months)))} AS development_factor",
        )
        .selectExpr(*group_columns, "reported_paid", "development_factor")
        .selectExpr("*", "double(reported_paid) * development_factor AS ultimate_paid")
    )


def get_top_members_by_cost(conformed: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` members by paid amount for each plan and year, with their share of that cohort's total."""
    claims = (
        live(conformed)
        .filter("member_id IS NOT NULL AND service_date IS NOT NULL")
        .selectExpr(
            "struct(plan_id, year(service_date) AS service_year) AS cohort",
            "member_id",
            "paid_amount",
        )
    )
    total_paid = expr(sum_money("paid_amount"))
    member_totals = claims.groupBy("cohort", "member_id").agg(
        expr("count(*) AS total_claims"), total_paid.alias("total_paid")
    )
    cohort_totals = claims.groupBy("cohort").agg(total_paid.alias("cohort_paid"))
    top_members = top_per_group(
        member_totals, ["cohort"], "total_paid DESC, member_id", top_n, "cost_rank"
    )
    return top_members.join(cohort_totals, "cohort").selectExpr(
        "cohort.*",
        "member_id",
        "cost_rank",
        "total_claims",
        "total_paid",
        f"{ratio('total_paid', 'cohort_paid')} AS paid_share",
    )
