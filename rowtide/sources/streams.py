"""Kafka and Parquet streaming sources for the message log, and a Kafka sink.

Both sources return the columns of `LOG_SCHEMA`. Kafka requires Spark's `spark-sql-kafka` package on the classpath.
"""

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rowtide.functions.times import from_epoch_micros
from rowtide.model import FEED, Feed
from rowtide.sources.folders import Folder
from rowtide.sources.store import StoredTable
from rowtide.sources.tables import LOG_SCHEMA

KAFKA_SCHEME = "kafka://"

# Default rate limits, so a large backlog is split into micro-batches that fit the cluster when no batch size is set.
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
_BATCH_RECORDS_PER_CORE = 1_000_000

# By default Spark silently skips new files over a week older than the latest, such as those restored from backup.
_MAX_FILE_AGE = "36500d"


def _resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the current snapshot directory if `path` is an overwritten stored table, otherwise `path` itself."""
    table = StoredTable(spark, path)
    if not table.superseded_folders():
        return path
    (snapshot_dir,) = table.folders()
    return snapshot_dir


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or a directory of incoming files, oldest first. The directory may be partitioned."""
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit = {
            "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism
        }
    if Folder(spark, path).is_file():
        # Spark can stream directories and glob patterns but not a single file, so wrap the file name in a glob.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    else:
        path = _resolve_current_path(spark, path)
    read_schema = StructType.fromDDL(schema)
    return (
        spark.readStream.schema(read_schema)
        .options(maxFileAge=_MAX_FILE_AGE, **rate_limit)
        .parquet(path)
        .to(read_schema)
    )


def stream_log(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] | None = None,
    batch_size: int | None = None,
    feed: Feed = FEED,
    kafka: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all `topics` as one stream, starting from the earliest record on the first run.

    Args:
        source: `kafka://host:port[,host:port]`, or a path to Parquet files with the log schema.
        topics: Topics to read. Defaults to the topics of `feed` for Kafka, and to all topics for files.
        batch_size: Maximum number of records (Kafka) or files per micro-batch. The rest are left for later batches.
        kafka: Additional Kafka source options, such as authentication settings.
    """
    if source.startswith(KAFKA_SCHEME):
        options = kafka_read_options(
            source,
            topics or feed.topics,
            batch_size,
            spark.sparkContext.defaultParallelism,
        )
        return from_kafka_layout(
            spark.readStream.format("kafka")
            .options(**options | dict(kafka or {}))
            .load()
        )
    records = stream_files(spark, source, LOG_SCHEMA, batch_size)
    return records.filter(col("topic").isin(*topics)) if topics else records


def count_records(
    spark: SparkSession, source: str, topics: Sequence[str] | None = None
) -> int:
    """Count the records available to `stream_log` in the files at `source`. Without `topics`, only footers are read."""
    records = spark.read.schema(LOG_SCHEMA).parquet(
        _resolve_current_path(spark, source)
    )
    return (records.filter(col("topic").isin(*topics)) if topics else records).count()


def kafka_read_options(
    source: str, topics: Sequence[str], batch_size: int | None, num_tasks: int
) -> dict[str, str]:
    """Build Kafka source options. Topics have few partitions, so their offset ranges are split across `num_tasks`."""
    return {
        "kafka.bootstrap.servers": source.removeprefix(KAFKA_SCHEME),
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "minPartitions": str(num_tasks),
        "maxOffsetsPerTrigger": str(batch_size or _BATCH_RECORDS_PER_CORE * num_tasks),
    }


def from_kafka_layout(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to `LOG_SCHEMA`."""
    return records.selectExpr(
        "key AS msg_key",
        "value AS msg_value",
        "topic",
        "`partition` AS partition_no",
        "`offset` AS offset_no",
        f"{from_epoch_micros('unix_micros(`timestamp`)')} AS broker_ts",
    )


def send_to_kafka(
    records: DataFrame, sink: str, kafka: Mapping[str, str] | None = None
) -> None:
    """Produce log records to `kafka://host:port`. Delivery is at-least-once; downstream merges are idempotent."""
    options = {
        "kafka.bootstrap.servers": sink.removeprefix(KAFKA_SCHEME),
        **(kafka or {}),
    }
    to_kafka_layout(records).write.format("kafka").options(**options).save()


def to_kafka_layout(records: DataFrame) -> DataFrame:
    """Prepare log records for `write.format("kafka")`.

    Kafka only preserves order within one producer, so each key's records are sent from a single task in offset order.
    """
    sorted_df = records.repartition("topic", "msg_key").sortWithinPartitions(
        "offset_no"
    )
    return sorted_df.selectExpr(
        "msg_key AS key", "msg_value AS value", "topic", "partition_no AS `partition`"
    )
