"""Helpers for registering stored tables and reports in the Spark catalog so they can be queried with SQL."""

import threading
from urllib.parse import unquote

from pyspark.sql import SparkSession

from rowtide.functions.sql import literal, quoted
from rowtide.sources.folders import Folder
from rowtide.sources.store import StoredTable

# Prevents a race where two jobs in the same session both find a view missing and try to create it.
_VIEW_REPLACE_LOCK = threading.Lock()


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {literal(location)}")


def namespace_exists_at(spark: SparkSession, name: str, parent_dir: str) -> bool:
    """Return whether the namespace `name` exists and is located directly under `parent_dir`."""
    if not spark.catalog.databaseExists(name):
        return False
    return (
        unquote(spark.catalog.getDatabase(name).locationUri).rpartition("/")[0]
        == Folder(spark, parent_dir).path
    )


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def publish_table(table: StoredTable, name: str, schema: str) -> None:
    """Create the external table `name` if needed and point it at `table`, which must consist of a single directory."""
    spark, (location,) = table.spark, table.folders()
    if _get_table_type(spark, name) == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet LOCATION {literal(location)}"
    )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(location)}")


def publish_live_table(spark: SparkSession, name: str, query: str) -> None:
    """Publish a table with incremental commits as a view, dropping any external table `name` but keeping its files."""
    if _get_table_type(spark, name) == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    publish_view(spark, name, query)


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or alter the view `name`. CREATE OR REPLACE would drop it first, so a reader might find it missing."""
    with _VIEW_REPLACE_LOCK:
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
        )


def as_relation(table: StoredTable) -> str:
    """Return a reference to `table` for a view's FROM clause. The table must consist of a single directory."""
    (location,) = table.folders()
    return f"parquet.{quoted(location)}"
