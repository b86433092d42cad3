"""Recommended Spark session configuration for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams checkpoint every micro-batch to truncate lineage; let Spark clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder(app_name: str = "rowtide") -> SparkSession.Builder:
    """Return a builder with `SETTINGS`. Master, memory and shuffle partitions are left to `spark-submit` or the caller."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
