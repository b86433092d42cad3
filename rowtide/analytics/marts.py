"""Dashboard data marts that combine live claims with members and providers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.measures import (
    MONEY_TOTAL_TYPE,
    distinct_sketch,
    sum_money,
    ratio,
)
from rowtide.functions.times import age_in_years, month_start
from rowtide.model import AMOUNT
from rowtide.operators.conformed import live
from rowtide.operators.sequence import with_window_measures, sum_before, sum_of_others
from rowtide.operators.skew import join_lookups
from rowtide.sources.scratch import checkpointed


def enriched_claims(
    conformed: DataFrame, members: DataFrame, providers: DataFrame
) -> DataFrame:
    """Return one row per live claim with member and provider attributes, which are null for unmatched join keys."""
    claims = live(conformed).selectExpr(
        "claim_id",
        "member_id",
        "provider_npi",
        "service_date",
        "claim_type",
        "claim_status",
        "plan_id",
        "billed_amount",
        "paid_amount",
    )
    provider_columns = ["provider_name", "specialty", "network_flag"]
    lookups = {
        "member_id": members.selectExpr(
            "member_id", "gender", "state AS member_state", "dob"
        ),
        "provider_npi": providers.selectExpr(
            "provider_npi", *provider_columns, "state AS provider_state"
        ),
    }
    return join_lookups(claims, lookups, spread_by="claim_id").selectExpr(
        *claims.columns,
        "gender",
        "member_state",
        f"{age_in_years('dob', 'service_date')} AS age_at_service",
        *provider_columns,
        "provider_state",
    )


def build_provider_scorecard(conformed: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each provider's volume, payments and denial rate, with its specialty's denial rate and its payment rank.

    Ranks are computed within each specialty over distinct paid totals, since a large number of providers may tie at zero.
    """
    provider_stats = (
        live(conformed)
        .groupBy("provider_npi")
        .agg(
            expr("count(*) AS claims"),
            expr("count(DISTINCT member_id) AS members"),
            expr("count_if(claim_status = 'DENIED') AS denials"),
            expr("sum(billed_amount) AS billed"),
            expr("sum(paid_amount) AS paid"),
        )
    )
    scorecards = checkpointed(
        providers.join(provider_stats, "provider_npi", "left").selectExpr(
            "provider_npi",
            "specialty",
            "network_flag",
            "coalesce(claims, 0) AS total_claims",
            "coalesce(members, 0) AS distinct_members",
            f"CAST(coalesce(billed, 0) AS {MONEY_TOTAL_TYPE}) AS total_billed",
            f"CAST(coalesce(paid, 0) AS {MONEY_TOTAL_TYPE}) AS total_paid",
            "coalesce(denials, 0) AS denials",
            "struct(specialty, -total_paid AS descending) AS rung",
        )
    )
    tie_groups = scorecards.groupBy("rung").agg(
        expr("count(*) AS providers"),
        expr("sum(total_claims) AS claims"),
        expr("sum(denials) AS denials"),
    )
    rank_lookup = with_window_measures(
        tie_groups.selectExpr("*", "rung.*"),
        ["specialty"],
        ["descending"],
        ahead=sum_before("providers"),
        other_claims=sum_of_others("claims"),
        other_denials=sum_of_others("denials"),
    ).selectExpr(
        "rung",
        f"{ratio('denials + other_denials', 'claims + other_claims')} AS specialty_rate",
        "ahead",
    )
    return join_lookups(
        scorecards, {"rung": rank_lookup}, spread_by="provider_npi"
    ).selectExpr(
        "* EXCEPT (rung, denials, specialty_rate, ahead)",
        f"{ratio('denials', 'total_claims')} AS denial_rate",
        "specialty_rate AS specialty_denial_rate",
        "ahead + 1 AS paid_rank",
    )


def build_hospital_stays(conformed: DataFrame, readmission_days: int) -> DataFrame:
    """Merge overlapping inpatient claims into hospital stays, and compute the days until the member's next admission.

    Claims are pre-aggregated by member and admission date, so each member's window has at most one row per day.
    """
    member_window = "PARTITION BY member_id ORDER BY admit_date"
    preceding_window = (
        f"{member_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        live(conformed)
        .filter(
            "claim_type = 'inpatient' AND member_id IS NOT NULL AND discharge_date >= service_date"
        )
        .groupBy("member_id", expr("service_date AS admit_date"))
        .agg(
            expr("max(discharge_date) AS leaves"),
            expr("count(*) AS claims"),
            expr("sum(paid_amount) AS paid"),
        )
        .selectExpr("*", f"max(leaves) OVER ({preceding_window}) AS occupied_until")
        .selectExpr(
            "*",
            f"count_if(admit_date > occupied_until) OVER ({member_window}) AS stay_no",
        )
        .groupBy("member_id", "stay_no")
        .agg(
            expr("min(admit_date) AS admit_date"),
            expr("max(leaves) AS discharge_date"),
            expr("sum(claims) AS total_claims"),
            expr(f"{sum_money('paid')} AS total_paid"),
        )
        .selectExpr(
            "* EXCEPT (stay_no)",
            f"datediff(lead(admit_date) OVER ({member_window}), discharge_date) AS days_to_next",
        )
        .selectExpr("*", f"(days_to_next <= {readmission_days}) IS TRUE AS readmitted")
    )


def estimate_distinct_members(conformed: DataFrame) -> DataFrame:
    """Count claims and estimate distinct members per plan and month, per plan, per month and overall.

    Claims are aggregated only at the finest grain. Coarser grains merge the resulting HyperLogLog sketches.
    """
    return (
        live(conformed)
        .filter("member_id IS NOT NULL")
        .groupBy("plan_id", expr(f"{month_start('service_date')} AS service_month"))
        .agg(
            expr("count(*) AS claims"),
            expr(f"{distinct_sketch('member_id')} AS members"),
        )
        .cube("plan_id", "service_month")
        .agg(
            expr(
                "array('plan_month', 'plan', 'month', 'all')[int(grouping_id())] AS grain"
            ),
            expr("sum(claims) AS total_claims"),
            expr("hll_sketch_estimate(hll_union_agg(members)) AS members_estimate"),
        )
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def estimate_paid_quantiles(
    conformed: DataFrame,
    providers: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate quantiles of approved payments per claim type and network status, with a rank error of about 0.02%.

    The KLL sketch stores integer cents, so each quantile is an actual paid amount and large values lose no precision.
    """
    group_columns = ["claim_type", "network_flag"]
    approved = live(conformed).filter(
        "claim_status = 'APPROVED' AND paid_amount IS NOT NULL"
    )
    enriched = join_lookups(
        approved,
        {"provider_npi": providers.select("provider_npi", "network_flag")},
        "claim_id",
    )
    payments = enriched.selectExpr(*group_columns, "bigint(paid_amount * 100) AS cents")
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = payments.groupBy(*group_columns).agg(
        expr("count(*) AS total_claims"),
        expr(
            f"kll_sketch_get_quantile_bigint(kll_sketch_agg_bigint(cents, 16384), array({probabilities})) AS cents"
        ),
    )
    amount_exprs = [
        f"CAST(cents[{index}] * 0.01 AS {AMOUNT}) AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    ]
    return quantiles.selectExpr(*group_columns, "total_claims", *amount_exprs)
