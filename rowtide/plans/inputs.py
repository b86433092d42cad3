"""Locate and read job input tables.

`data_dir` is a folder or a comma-separated list of folders, searched in order. A table is either plain Parquet named
`<table>.parquet` or a table maintained by another job, so one job's output can be used as another's input.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import FEED, Feed, TableSpec, to_ddl
from rowtide.operators.records import POSITION_COLUMNS
from rowtide.sources.folders import Folder
from rowtide.sources.store import StoredTable
from rowtide.sources.tables import (
    LOG_SCHEMA,
    SCHEMAS,
    STAGING_SCHEMA,
    conformed_schema,
    empty_table,
    table_path,
)
from rowtide.streaming.state import ConformedTable, open_staging_table

log = logging.getLogger(__name__)

# Tables that can serve as the message log, in lookup order within a folder.
LOG_TABLES = ("topic_records", "archive", "topics", "compacted_log", "snapshot_topics")

# Tables whose records override log records with the same topic, partition and offset, in order of precedence.
ERASED_TABLE, RECOVERED_TABLE = CORRECTION_TABLES = ("members_log", "recovered_records")


def has_parquet(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the plain Parquet table `name` exists in `data_dir`."""
    return any(
        Folder(spark, table_path(folder, name)).exists()
        for folder in data_dir.split(",")
    )


def parquet_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the plain Parquet table `name`, for use as a streaming source."""
    for folder in data_dir.split(","):
        if has_parquet(spark, folder, name):
            return table_path(folder, name)
    raise FileNotFoundError(f"No table {name}.parquet in {data_dir}")


def _read_from_folder(
    spark: SparkSession, folder: str, name: str, schema: str, feed: Feed
) -> DataFrame | None:
    if has_parquet(spark, folder, name):
        return spark.read.schema(schema).parquet(table_path(folder, name))
    path = f"{folder}/{name}"
    if not StoredTable(spark, path).exists():
        return None
    for spec in feed.tables:
        if name == f"staging_{spec.name}":
            return open_staging_table(spark, path).read().drop("applied_in")
        if name == f"conformed_{spec.name}":
            return ConformedTable(spark, path, spec).read()
    df = StoredTable(spark, path, schema).read()
    # Stored logs are partitioned by topic, and Spark reads an empty partition value as null.
    return df.fillna("", "topic") if name in LOG_TABLES else df


def _read_first_existing(
    spark: SparkSession, data_dir: str, schema: str, *names: str, feed: Feed = FEED
) -> DataFrame | None:
    candidates = (
        _read_from_folder(spark, folder, name, schema, feed)
        for folder in data_dir.split(",")
        for name in names
    )
    return next((df for df in candidates if df is not None), None)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str | None = None,
    feed: Feed = FEED,
) -> DataFrame:
    """Read the input table `name` using `schema`, which defaults to its entry in `SCHEMAS`.

    Job-maintained staging tables also include offsets, and job-maintained conformed tables include promoted columns.
    """
    df = _read_first_existing(spark, data_dir, schema or SCHEMAS[name], name, feed=feed)
    if df is None:
        raise FileNotFoundError(f"No table {name} in {data_dir}")
    return df


def _apply_corrections(corrections: DataFrame, records: DataFrame) -> DataFrame:
    return corrections.unionByName(
        records.join(corrections, list(POSITION_COLUMNS), "left_anti")
    )


def read_corrections(
    spark: SparkSession, data_dir: str, names: Sequence[str] = CORRECTION_TABLES
) -> DataFrame | None:
    """Merge the named tables from all folders into one record per log position, or return None if none exist."""
    folders = dict.fromkeys(data_dir.split(","))
    candidates = (
        _read_from_folder(spark, folder, name, LOG_SCHEMA, FEED)
        for name in names
        for folder in folders
    )
    tables = [df for df in candidates if df is not None]
    return reduce(_apply_corrections, tables) if tables else None


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log from the first of `LOG_TABLES` found. Erased and recovered records override the originals."""
    records = _read_first_existing(spark, data_dir, LOG_SCHEMA, *LOG_TABLES)
    corrections = read_corrections(spark, data_dir)
    if corrections is not None:
        return (
            corrections if records is None else _apply_corrections(corrections, records)
        )
    if records is None:
        raise FileNotFoundError(f"No table topic_records or other log in {data_dir}")
    return records


def read_sources(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> dict[TableSpec, DataFrame]:
    """Read the export of each source table in the feed."""
    return {
        spec: read_table(spark, data_dir, spec.name, to_ddl(spec.fields))
        for spec in feed.tables
    }


def read_staging(
    spark: SparkSession, data_dir: str, feed: Feed = FEED
) -> dict[TableSpec, DataFrame]:
    """Read the staging table for each source table in the feed."""
    return {
        spec: read_table(spark, data_dir, f"staging_{spec.name}", STAGING_SCHEMA, feed)
        for spec in feed.tables
    }


def read_initial_tables(
    spark: SparkSession, data_dir: str, output: str, layer: str, feed: Feed
) -> dict[TableSpec, DataFrame]:
    """Read the initial 'staging' or 'conformed' tables from `output`, falling back to `data_dir`, then to empty tables."""
    tables = {}
    for spec in feed.tables:
        name = f"{layer}_{spec.name}"
        schema = STAGING_SCHEMA if layer == "staging" else conformed_schema(spec)
        df = _read_first_existing(
            spark, f"{output},{data_dir}", schema, name, feed=feed
        )
        if df is None:
            log.info(
                "No table %s in %s or %s; starting it empty", name, output, data_dir
            )
        tables[spec] = empty_table(spark, schema) if df is None else df
    return tables
