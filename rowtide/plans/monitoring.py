"""Jobs that monitor replication completeness, ordering and latency."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import CLAIMS, FEED, Feed
from rowtide.operators import log_audits, log_metrics, reconcile
from rowtide.operators.conformed import build_dynamic_claims
from rowtide.operators.rows import union_all
from rowtide.plans.common import DRAIN, StreamOptions, save
from rowtide.plans.inputs import read_log, read_sources, read_staging, read_table
from rowtide.plans.warehouse import open_warehouse
from rowtide.sources.scratch import new_scratch_path
from rowtide.sources.streams import KAFKA_SCHEME, count_records
from rowtide.streaming.activity import ChangeRate, EditBursts
from rowtide.streaming.claims import WarehouseStream
from rowtide.streaming.freshness import BacklogListener, FreshnessMonitor


def source_replica_reconcile(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = FEED
) -> DataFrame:
    """Compare the source tables row by row with staging after the log is applied, and write the findings."""
    staging = read_staging(spark, data_dir, feed)
    records = read_log(spark, data_dir)
    findings = union_all(
        reconcile.replica_findings(export, staging[spec], records, spec, feed)
        for spec, export in read_sources(spark, data_dir, feed).items()
    )
    return save(findings, output, "replica_findings")


def control_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly claim counts and amounts between the source export and the conformed table."""
    export = read_table(spark, data_dir, "claims")
    conformed = read_table(spark, data_dir, "conformed_claims")
    return reconcile.reconcile_control_totals(export, conformed)


def conformed_dynamic_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that differ between the conformed and dynamic tables."""
    dynamic_claims = build_dynamic_claims(read_table(spark, data_dir, "staging_claims"))
    return reconcile.find_dynamic_mismatches(
        read_table(spark, data_dir, "conformed_claims"), dynamic_claims
    )


def merge_rules_impact(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> DataFrame:
    """Find claims that the legacy rules merge incorrectly, to show the impact of migrating to the standard rules."""
    return reconcile.compare_merge_rules(read_log(spark, data_dir), feed)


def message_key_audit(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> DataFrame:
    """Find rows whose message keys or partitioning break offset ordering or log compaction."""
    return log_audits.find_message_key_errors(read_log(spark, data_dir), feed)


def tombstone_pairing_audit(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> DataFrame:
    """Find deletes without a tombstone, which compaction never purges, and tombstones whose delete event was lost."""
    return log_audits.find_unpaired_deletes(read_log(spark, data_dir), feed)


def batch_record_counts(
    spark: SparkSession, data_dir: str, batch_size: int = 500, feed: Feed = FEED
) -> DataFrame:
    """Count changes, tombstones and invalid records per consumer batch and topic."""
    return log_metrics.batch_counts(read_log(spark, data_dir), batch_size, feed)


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, redelivered records and the resume offset for each topic partition."""
    return log_audits.find_offset_gaps(read_log(spark, data_dir))


def out_of_order_audit(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> DataFrame:
    """Find out-of-order changes for each row and flag those that would corrupt a merge in arrival order."""
    return log_audits.find_late_changes(read_log(spark, data_dir), feed)


def op_sequence_anomalies(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> DataFrame:
    """Find invalid CDC operation sequences for each row, which indicate lost changes or missing operation codes."""
    return log_audits.find_invalid_transitions(read_log(spark, data_dir), feed)


def stage_latency_report(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> DataFrame:
    """Report daily latency from source commit to the topic, staging and conformed layers, compared with the targets."""
    records = read_log(spark, data_dir)
    conformed = read_table(spark, data_dir, "conformed_claims")
    return log_metrics.compute_stage_latencies(
        records, read_staging(spark, data_dir, feed).values(), conformed, feed
    )


def polling_blind_spots(
    spark: SparkSession, data_dir: str, poll_seconds: int = 300, feed: Feed = FEED
) -> DataFrame:
    """Compute the share of changes that polling the source would miss compared with log-based CDC."""
    return log_metrics.count_missed_by_polling(
        read_log(spark, data_dir), poll_seconds, feed
    )


def approx_changed_keys(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> DataFrame:
    """Estimate distinct keys changed per day and over trailing 7-day and 30-day windows, for sizing merges."""
    return log_metrics.estimate_changed_keys(read_log(spark, data_dir), feed=feed)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01, feed: Feed = FEED
) -> DataFrame:
    """Find hot claim, member and provider keys in the claims feed, which cause skew in merges and joins."""
    records = read_log(spark, data_dir)
    return log_metrics.find_frequent_values(
        records, CLAIMS, ["claim_id", "member_id", "provider_npi"], share, feed
    )


def stream_change_rate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stream: StreamOptions = DRAIN,
    feed: Feed = FEED,
) -> DataFrame:
    """Maintain hourly change counts per table and operation to detect bulk updates, snapshots and capture lag."""
    change_rate = ChangeRate(spark, output or new_scratch_path(spark), feed)
    stream.consume_log(change_rate, data_dir, feed)
    return change_rate.metrics.read()


def stream_edit_bursts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stream: StreamOptions = DRAIN,
    feed: Feed = FEED,
) -> DataFrame:
    """Detect update loops: sessions of three or more changes to the same row, less than 30 minutes apart."""
    burst_detector = EditBursts(spark, output or new_scratch_path(spark), feed)
    stream.consume_log(burst_detector, data_dir, feed)
    return burst_detector.bursts()


def stream_freshness_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stream: StreamOptions = DRAIN,
    feed: Feed = FEED,
) -> DataFrame:
    """Run and monitor the warehouse stream, alerting on missed freshness targets and a growing backlog.

    Resumes from the tables of `end_to_end_stream` if given that job's `output`; otherwise starts from empty tables.
    Returns the `FreshnessMonitor` measurements, one row per batch, layer and table.
    """
    source = stream.log_source(spark, data_dir)
    count_source = (
        None
        if source.startswith(KAFKA_SCHEME)
        else partial(count_records, spark, source, stream.topics)
    )
    warehouse = (
        open_warehouse(spark, output, output, feed)
        if output
        else WarehouseStream(spark, new_scratch_path(spark), feed)
    )
    monitor = FreshnessMonitor(warehouse, count_source)
    if count_source is None:
        spark.streams.addListener(BacklogListener())
    with monitor.watching():
        stream.consume_log(monitor, data_dir, feed)
    return monitor.measurements.read()
