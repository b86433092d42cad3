"""Data marts and reports for dashboards, finance and actuarial analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowtide.analytics import finance, marts
from rowtide.model import FEED, Feed
from rowtide.plans.common import CLAIM_CLUSTERING, DRAIN, StreamOptions, save
from rowtide.plans.inputs import read_log, read_table
from rowtide.sources.scratch import new_scratch_path
from rowtide.streaming.enriched import EnrichedClaims

VALUATION_DATE = date(2025, 2, 1)


def claims_enriched_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a denormalized mart of live claims with member and provider attributes, clustered by date and type."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("conformed_claims", "members", "providers")
    )
    return save(
        marts.enriched_claims(*tables),
        output,
        "claims_mart",
        cluster_by=CLAIM_CLUSTERING,
    )


def stream_enriched_claims(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stream: StreamOptions = DRAIN,
    feed: Feed = FEED,
) -> DataFrame:
    """Maintain a table of claims joined to members and providers, applying changes from all three topics."""
    enriched = EnrichedClaims(spark, output or new_scratch_path(spark), feed)
    stream.consume_log(enriched, data_dir, feed)
    return enriched.joined.read()


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's volume, payments and denial rate with peers in the same specialty."""
    conformed = read_table(spark, data_dir, "conformed_claims")
    providers = read_table(spark, data_dir, "providers")
    return marts.build_provider_scorecard(conformed, providers)


def inpatient_readmissions(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Merge overlapping inpatient claims into stays and flag those followed by a readmission within `within_days` days."""
    return marts.build_hospital_stays(
        read_table(spark, data_dir, "conformed_claims"), within_days
    )


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct members with claims per plan and month, plus totals, since distinct counts are not additive."""
    return marts.estimate_distinct_members(
        read_table(spark, data_dir, "conformed_claims")
    )


def approx_paid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of approved payments per claim type and network status."""
    conformed = read_table(spark, data_dir, "conformed_claims")
    providers = read_table(spark, data_dir, "providers")
    return marts.estimate_paid_quantiles(conformed, providers)


def payment_movement_ledger(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> DataFrame:
    """Build a ledger of payments and reversals per day and plan from claim changes."""
    return finance.compute_daily_payment_deltas(read_log(spark, data_dir), feed)


def plan_member_month_cost(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2023, 10, 1),
    last_month: date = date(2024, 7, 1),
) -> DataFrame:
    """Compute paid cost per member per month (PMPM) for each plan over a reporting period."""
    conformed = read_table(spark, data_dir, "conformed_claims")
    members = read_table(spark, data_dir, "members")
    return finance.compute_member_month_cost(
        conformed, members, first_month, last_month
    )


def claim_lag_triangle(
    spark: SparkSession, data_dir: str, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Build the actuarial development triangle of claims and payments by service month and reporting lag."""
    return finance.build_lag_triangle(
        read_table(spark, data_dir, "claims"), valuation_date
    )


def unreported_claims_reserve(
    spark: SparkSession, data_dir: str, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Estimate incurred but not reported (IBNR) claim costs per plan and service month using the chain-ladder method."""
    return finance.estimate_chain_ladder_ultimates(
        read_table(spark, data_dir, "claims"), valuation_date
    )


def high_cost_members(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the highest-cost members per plan and year, with their share of the plan's payments."""
    return finance.get_top_members_by_cost(
        read_table(spark, data_dir, "conformed_claims"), top
    )
