"""Session setup for Python workers: code distribution, batch size and memory limits, and model files."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

from rowtide.sources.folders import Folder
from rowtide.sources.scratch import new_scratch_path

# Tasks allocate a few numeric values per input byte, so the batch size in bytes determines their memory usage.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Vectored reads copy a whole column chunk through an off-heap buffer, which the pooled thread then retains. Text
# chunks are large, so over repeated scans these buffers consume the memory that Python workers need.
VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def prepare_workers(spark: SparkSession) -> None:
    """Ship rowtide to executors so they can import it without installing it, and limit their off-heap memory usage.

    Caps the Arrow batch size and disables vectored Parquet reads for the rest of the session, unless already configured.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    if spark.conf.get(VECTORED_READS_SETTING, None) is None:
        spark.conf.set(
            VECTORED_READS_SETTING,
            spark.conf.get(f"spark.hadoop.{VECTORED_READS_SETTING}", "false"),
        )
    if spark.sparkContext not in _prepared_contexts:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for filename, source in _iter_module_sources(files("rowtide"), "rowtide"):
                archive.writestr(filename, source)
        filename = f"rowtide-{uuid.uuid4().hex}.zip"
        spark.sparkContext.addPyFile(
            Folder(spark, new_scratch_path(spark)).create(filename, buffer.getvalue())
        )
        _prepared_contexts.add(spark.sparkContext)


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Write a file to shared storage for each executor to fetch once, and return its `SparkFiles` name."""
    filename = uuid.uuid4().hex + suffix
    spark.sparkContext.addFile(
        Folder(spark, new_scratch_path(spark)).create(filename, content)
    )
    return filename
