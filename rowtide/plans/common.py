"""Shared job defaults, output helpers and streaming options."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import CLAIMS, Feed
from rowtide.plans.inputs import parquet_path
from rowtide.sources.scratch import new_scratch_path
from rowtide.sources.store import StoredTable
from rowtide.sources.streams import stream_log
from rowtide.streaming.job import StreamJob, is_stream_output

# A fixed run time keeps a batch job's output reproducible. The CLI passes the current time instead.
RUN_TIME = datetime(2025, 3, 1)

# Start time of the source table export.
EXPORTED_AT = datetime(2025, 2, 10)

CLAIM_CLUSTERING = (*CLAIMS.cluster_by, CLAIMS.key)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` or a new scratch folder for a batch job. Raise ValueError if a stream owns `output`."""
    if output and is_stream_output(spark, output):
        raise ValueError(
            f"A stream maintains the tables in {output}, and must be their only writer"
        )
    return output or new_scratch_path(spark)


def open_output_table(
    spark: SparkSession, output: str | None, name: str, **layout
) -> StoredTable:
    """Open the table `name` in `output`, or in a new scratch folder. `layout` is passed to `StoredTable`."""
    return StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/{name}", **layout
    )


def save(df: DataFrame, output: str | None, name: str, **layout) -> DataFrame:
    """Replace the table `name` with `df` and read it back. Readers see the old table until the write completes."""
    table = open_output_table(df.sparkSession, output, name, **layout)
    table.replace(df)
    return table.read()


@dataclass(frozen=True)
class StreamOptions:
    """Source and execution options for a streaming job.

    Attributes:
        source: `kafka://host:port` or a Parquet path. Defaults to the job's table in `data_dir`.
        topics: The topics to read; see `stream_log`.
        batch_size: The maximum number of Kafka records or files per micro-batch.
        progress: The streaming checkpoint location. Defaults to a folder inside the output.
        follow: Run continuously instead of processing the available data and stopping.
        interval: The trigger interval when `follow` is set. Defaults to the job's own interval.
        kafka: Additional (name, value) options for Spark's Kafka connector, such as authentication settings.
    """

    source: str | None = None
    topics: Sequence[str] | None = None
    batch_size: int | None = None
    progress: str | None = None
    follow: bool = False
    interval: str | None = None
    kafka: Sequence[tuple[str, str]] = ()

    def run(self, job: StreamJob, stream: DataFrame) -> None:
        """Run `job` on `stream` until all available input is processed or, in follow mode, until the query stops."""
        if self.follow:
            job.start(stream, self.progress, self.interval).awaitTermination()
        else:
            job.drain(stream, self.progress)

    def log_source(self, spark: SparkSession, data_dir: str) -> str:
        """Return the Kafka URL or Parquet path of the message log."""
        return self.source or parquet_path(spark, data_dir, "topic_records")

    def consume_log(self, job: StreamJob, data_dir: str, feed: Feed) -> None:
        """Run `job` on the message log."""
        source = self.log_source(job.spark, data_dir)
        self.run(
            job,
            stream_log(
                job.spark, source, self.topics, self.batch_size, feed, dict(self.kafka)
            ),
        )


DRAIN = StreamOptions()
