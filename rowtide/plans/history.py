"""History jobs: version history, point-in-time queries and claim lifecycle metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.analytics import adjudication
from rowtide.model import CLAIMS, FEED, MEMBERS, PROVIDERS, Feed
from rowtide.operators import conformed, history
from rowtide.plans.common import save
from rowtide.plans.inputs import read_log, read_table


def claim_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = FEED
) -> DataFrame:
    """Write the SCD Type 2 claim history with validity intervals. No-op updates do not create a new version."""
    return save(
        history.build_version_history(read_log(spark, data_dir), CLAIMS, feed),
        output,
        "claim_versions",
    )


def member_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = FEED
) -> DataFrame:
    """Write the SCD Type 2 member history, which supports point-in-time plan eligibility checks."""
    return save(
        history.build_version_history(read_log(spark, data_dir), MEMBERS, feed),
        output,
        "member_versions",
    )


def provider_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = FEED
) -> DataFrame:
    """Write the SCD Type 2 provider history, which records when each provider joined or left the network."""
    return save(
        history.build_version_history(read_log(spark, data_dir), PROVIDERS, feed),
        output,
        "provider_versions",
    )


def claims_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2024, 11, 1),
    feed: Feed = FEED,
) -> DataFrame:
    """Return a snapshot of non-deleted claims as of `moment`, for a period close or an audit."""
    staging = read_table(spark, data_dir, "staging_claims")
    records = read_log(spark, data_dir)
    return history.get_claims_as_of(staging, records, moment, feed)


def claim_net_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime = datetime(2024, 10, 1),
    end: datetime = datetime(2025, 1, 1),
    feed: Feed = FEED,
) -> DataFrame:
    """Write one net change per claim for a period, for downstream systems that do not need intermediate versions."""
    return save(
        history.net_changes(read_log(spark, data_dir), start, end, feed),
        output,
        "net_changes",
    )


def deleted_claims_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deleted claims with their deletion times and amounts."""
    return conformed.get_deleted_claims(read_table(spark, data_dir, "conformed_claims"))


def network_status_at_submission(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> DataFrame:
    """Enrich each submitted claim with the provider's network status and the member's plan as of submission."""
    return adjudication.enrich_claims_at_submission(read_log(spark, data_dir), feed)


def claim_status_transitions(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> DataFrame:
    """Summarize claim status transitions and the time spent in the preceding status."""
    return adjudication.compute_status_transitions(read_log(spark, data_dir), feed)


def adjudication_turnaround(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> DataFrame:
    """Compute the median and 90th percentile time from submission to first decision, per month and claim type."""
    return adjudication.compute_turnaround_times(read_log(spark, data_dir), feed)


def pending_backlog_daily(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> DataFrame:
    """Compute the count and total billed amount of pending claims at the end of each day."""
    return adjudication.compute_daily_backlog(read_log(spark, data_dir), feed)
