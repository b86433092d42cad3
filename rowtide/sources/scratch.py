"""Intermediate results on the shared storage named by `spark.checkpoint.dir`, where they outlive any executor."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowtide.sources.folders import Folder

_MIN_PARTITION_ROWS = 5_000


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="rowtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/rowtide-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` so it can be reused without recomputation."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def written(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to Parquet to truncate lineage and give the optimizer actual sizes, not compounded estimates."""
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames like `written`, in a temporary directory deleted on exit."""
    shared_dir = Folder(spark, get_shared_dir(spark))
    temp_dir_name = f"rowtide-{uuid.uuid4().hex}"
    try:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{shared_dir.path}/{temp_dir_name}/{uuid.uuid4().hex}"
        )
    finally:
        shared_dir.remove(temp_dir_name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lineage is preserved, so lost partitions are recomputed.

    Spark does not coalesce the small shuffle partitions of a cached plan. They are coalesced here so that a small
    batch does not write one file per shuffle partition.
    """
    rows = rows.persist()
    try:
        target_partitions = rows.count() // _MIN_PARTITION_ROWS + 1
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        yield (
            rows.coalesce(target_partitions)
            if target_partitions < shuffle_partitions
            else rows
        )
    finally:
        rows.unpersist()
