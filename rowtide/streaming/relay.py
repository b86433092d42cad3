"""Streaming jobs that forward records exactly once: envelopes to topics, and topics to an archive."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowtide.concurrency import run_concurrently
from rowtide.functions.times import utc_now
from rowtide.model import FEED, Feed
from rowtide.operators import capture
from rowtide.sources.scratch import cached
from rowtide.sources.store import StoredTable
from rowtide.sources.tables import LOG_SCHEMA
from rowtide.streaming.job import StreamJob
from rowtide.streaming.state import DeliveryLedger

# Even a small backfill can span hundreds of partition folders, and creating each one adds overhead to a write task.
_MIN_WRITERS = 8


class CapturePublisher(StreamJob):
    """Flattens a stream of CDC envelopes into the feed's topics, and quarantines invalid envelopes.

    Records are stored in one folder per topic and partition. Any number of tasks can write to each folder.

    Args:
        plain_form: Convert dates, timestamps and amounts to plain form, instead of leaving row images unchanged.
        forward: Called with the records of each batch once they are stored, for example to send them to a broker.
    """

    interval = "1 second"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        feed: Feed = FEED,
        plain_form: bool = False,
        forward: Callable[[DataFrame], None] | None = None,
    ):
        super().__init__(spark, output)
        self.feed = feed
        self.topics = StoredTable(spark, f"{output}/topics", **capture.TOPIC_LAYOUT)
        self.quarantine = StoredTable(
            spark, f"{output}/quarantine", capture.QUARANTINE_SCHEMA, compact=True
        )
        self._row_changes = (
            capture.plain_row_changes if plain_form else capture.row_changes
        )
        self._forward = forward
        self._ledger = DeliveryLedger(spark, output, "log_pos", {})

    def apply(self, batch_df: DataFrame, version: int) -> None:
        with cached(
            self._ledger.unseen(
                capture.filter_feed_envelopes(batch_df, self.feed), version
            )
        ) as envelopes_df:
            records_df = capture.to_records(
                self._row_changes(envelopes_df, self.feed), utc_now(), self.feed
            )
            run_concurrently(
                self.spark,
                lambda: self.topics.append(records_df, version),
                lambda: self.quarantine.append(
                    capture.unusable_envelopes(envelopes_df, self.feed), version
                ),
                lambda: self._ledger.record(envelopes_df, version),
            )
        if self._forward:
            self._forward(self.topics.read_appended(version))

    @contextmanager
    def running(self, envelopes_df: DataFrame, follow: bool) -> Iterator[None]:
        """Publish all available envelopes, then yield so that the caller can consume the topics.

        With `follow`, keep publishing while the context is active, and wait for at least one record before yielding,
        because a file stream infers the partition layout when it starts.
        """
        self.drain(envelopes_df)
        if not follow:
            yield
            return
        query = self.start(envelopes_df)
        try:
            while self.topics.read().isEmpty() and not query.awaitTermination(1):
                continue
            yield
        finally:
            query.stop()


class LogArchiver(StreamJob):
    """Appends every record, of any topic and kind, exactly once to an archive partitioned by arrival date and topic."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"{LOG_SCHEMA}, broker_date date"
        self.archive = StoredTable(
            spark, f"{output}/archive", schema, partition_by=("broker_date", "topic")
        )
        self._ledger = DeliveryLedger.of_records(spark, output)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        records_df = self._ledger.unseen(batch_df, version).selectExpr(
            "*", "date(broker_ts) AS broker_date"
        )
        # Range partitioning limits the files per folder while still spreading a high-volume day across many tasks.
        num_partitions = max(batch_df.rdd.getNumPartitions(), _MIN_WRITERS)
        repartitioned_df = records_df.repartitionByRange(
            num_partitions, "broker_date", "topic", "partition_no", "offset_no"
        )
        self.archive.append(repartitioned_df, version)
        self._ledger.record(batch_df, version)

    def read(self) -> DataFrame:
        """Return the archive. Spark reads empty partition values as null, but topics are never null, so restore them."""
        return self.archive.read().fillna("", "topic")
