"""Scoring, forecasting, clustering and ranking jobs on claims data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.analytics import forecast, models, networks
from rowtide.plans.inputs import read_table

TRAINING_CUTOFF = datetime(2024, 10, 1)


def denial_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a denial risk model on claims created before `cutoff` and score the newer claims."""
    return models.predict_denial_risk(
        read_table(spark, data_dir, "claims"),
        read_table(spark, data_dir, "providers"),
        cutoff,
    )


def paid_amount_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the paid amount, assuming approval, of each claim created at or after `cutoff`, for setting reserves."""
    claims = read_table(spark, data_dir, "claims")
    providers = read_table(spark, data_dir, "providers")
    return models.predict_payments(claims, providers, cutoff)


def claim_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 13),
    days: int = 28,
) -> DataFrame:
    """Forecast daily claim volume per plan from the history before `first_day`, for staffing and capacity planning."""
    return forecast.forecast_intake(
        read_table(spark, data_dir, "claims"), first_day, days
    )


def provider_peer_groups(
    spark: SparkSession, data_dir: str, groups: int = 5
) -> DataFrame:
    """Cluster providers by volume, prices and denial rate for peer benchmarking."""
    return models.cluster_providers(
        read_table(spark, data_dir, "conformed_claims"), groups
    )


def provider_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by PageRank on the graph of member flows between them, for network planning."""
    return networks.compute_provider_pagerank(
        read_table(spark, data_dir, "conformed_claims")
    )
