"""Base class for streaming jobs: triggers, checkpointing and exactly-once output."""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.sources.folders import Folder
from rowtide.sources.store import get_latest_version

_STREAM_MARKER_PREFIX = "_stream-"


def is_stream_output(spark: SparkSession, folder: str) -> bool:
    """Return whether a stream has been started on the tables in `folder`."""
    return bool(Folder(spark, folder).names(f"{_STREAM_MARKER_PREFIX}*"))


class StreamJob(ABC):
    """A streaming job that maintains tables under the `output` folder.

    Spark commits a micro-batch only after `apply` returns, and replays it after a failure. Each batch is written as one
    version of each table and is computed from the previous version. Numbering continues from the highest version of any
    table when the stream first started. Replays are therefore idempotent: tables that already have the batch skip it,
    and the others get the same result as they would have on the first attempt.
    """

    # The default trigger interval for `start`.
    interval = "1 minute"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch, advancing every table to `version`."""

    @property
    def kind(self) -> str:
        """The job type. Jobs of the same type maintain the same tables, so they can resume from each other's output."""
        return type(self).__name__

    def has_started(self) -> bool:
        """Return whether this job has ever run on its output.

        Raises:
            ValueError: If another job type owns the output, as this job's tables would miss the batches it consumed.
        """
        markers = Folder(self.spark, self.output).names(f"{_STREAM_MARKER_PREFIX}*")
        if not all(
            marker.startswith(f"{_STREAM_MARKER_PREFIX}{self.kind}-")
            for marker in markers
        ):
            raise ValueError(
                f"Another kind of stream maintains the tables in {self.output}"
            )
        return bool(markers)

    def start(
        self,
        stream: DataFrame,
        checkpoint_path: str | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that processes new data at every trigger interval until stopped."""
        return (
            self._writer(stream, checkpoint_path)
            .trigger(processingTime=interval or self.interval)
            .start()
        )

    def drain(self, stream: DataFrame, checkpoint_path: str | None = None) -> None:
        """Process all available data, including the final partial batch, then stop."""
        self._writer(stream, checkpoint_path).trigger(
            availableNow=True
        ).start().awaitTermination()

    def _writer(
        self, stream: DataFrame, checkpoint_path: str | None
    ) -> DataStreamWriter:
        checkpoint_path = checkpoint_path or f"{self.output}/_progress"
        first_version = self._pair_with(checkpoint_path)
        writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
        return writer.foreachBatch(
            lambda batch_df, batch_id: self.apply(batch_df, first_version + batch_id)
        )

    def _pair_with(self, checkpoint_path: str) -> int:
        """Bind the output to a single checkpoint, and return the table version of that checkpoint's first batch.

        Batch IDs from any other checkpoint would cause records to be silently skipped.
        """
        output_folder = Folder(self.spark, self.output)
        checkpoint_folder = Folder(self.spark, checkpoint_path)
        output_markers = output_folder.names(f"{_STREAM_MARKER_PREFIX}*")
        checkpoint_markers = checkpoint_folder.names(f"{_STREAM_MARKER_PREFIX}*")
        if not self.has_started() and not checkpoint_folder.names("offsets/*"):
            output_markers = [
                f"{_STREAM_MARKER_PREFIX}{self.kind}-{uuid.uuid4().hex}-{get_latest_version(self.spark, self.output) + 1}"
            ]
            checkpoint_folder.touch(*output_markers)
            output_folder.touch(*output_markers)
        elif not set(output_markers) & set(checkpoint_markers):
            raise ValueError(
                f"The progress in {checkpoint_path} does not belong to the tables in {self.output}"
            )
        return int(output_markers[0].rpartition("-")[2])
