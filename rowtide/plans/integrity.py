"""Payment integrity jobs: validation, alerts, audit sampling, claim lineage and member entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.analytics import anomalies, integrity, networks
from rowtide.model import FEED, Feed
from rowtide.plans.common import DRAIN, StreamOptions
from rowtide.plans.inputs import read_log, read_table
from rowtide.sources.scratch import new_scratch_path
from rowtide.streaming.activity import ReversalAlerts


def claim_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity of live claims against members and providers, since the source has no foreign keys."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("conformed_claims", "members", "providers")
    )
    return integrity.find_integrity_violations(*tables)


def duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services submitted under multiple claim ids and flag duplicate payments."""
    return integrity.find_duplicate_services(read_table(spark, data_dir, "claims"))


def stream_reversal_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stream: StreamOptions = DRAIN,
    feed: Feed = FEED,
) -> DataFrame:
    """Maintain a table of payment recovery alerts for approved, paid claims that were later denied or deleted."""
    reversals = ReversalAlerts(spark, output or new_scratch_path(spark), feed)
    stream.consume_log(reversals, data_dir, feed)
    return reversals.alerts.read()


def claim_audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 50, seed: str = "audit-1"
) -> DataFrame:
    """Draw a reproducible stratified sample of adjudicated claims for manual audit, with sampling weights."""
    return integrity.sample_claims_for_audit(
        read_table(spark, data_dir, "conformed_claims"), per_stratum, seed
    )


def billing_anomaly_scores(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> DataFrame:
    """Rank providers by how much their prices, code mix and claim edits deviate from their specialty's baseline."""
    tables = (
        read_table(spark, data_dir, name) for name in ("conformed_claims", "providers")
    )
    return anomalies.score_billing_anomalies(*tables, read_log(spark, data_dir), feed)


def claim_replacement_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace replacement claims back to the original claim, using a field that exists only in the raw payloads."""
    return networks.resolve_replacement_lineage(
        read_table(spark, data_dir, "staging_claims")
    )


def member_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster member keys that belong to the same person across enrollments, so reports can count distinct people."""
    return networks.resolve_member_identities(read_table(spark, data_dir, "members"))
