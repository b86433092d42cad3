"""JDBC reads for taking snapshots of source database tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import TableSpec

_JDBC_PROPERTIES = {"preferTimestampNTZ": "true", "fetchsize": "10000"}


def build_key_range_predicates(key: str, bounds: Sequence[str]) -> list[str]:
    """Build SQL predicates that partition `key` at ascending `bounds`. Both ends are unbounded, so no row is missed."""
    literals = ["'" + bound.replace("'", "''") + "'" for bound in bounds]
    lower_predicates = ["1 = 1", *(f"{key} >= {literal}" for literal in literals)]
    upper_predicates = [*(f"{key} < {literal}" for literal in literals), "1 = 1"]
    return [
        f"{lower} AND {upper}"
        for lower, upper in zip(lower_predicates, upper_predicates)
    ]


def read_source_table(
    spark: SparkSession, url: str, spec: TableSpec, connections: int = 32
) -> DataFrame:
    """Read a source table in parallel over equally sized key ranges and cast its columns to their declared types.

    The database computes the partition bounds from its key index, so they follow its collation.
    """
    table = f"{spec.schema}.{spec.name}"
    ntile_query = f"SELECT {spec.key}, NTILE({connections}) OVER (ORDER BY {spec.key}) AS tile FROM {table}"
    bounds_query = f"(SELECT tile, MIN({spec.key}) AS first_key FROM ({ntile_query}) tiles GROUP BY tile) starts"
    bounds = [
        key
        for _, key in sorted(
            spark.read.jdbc(url, bounds_query, properties=_JDBC_PROPERTIES).take(
                connections
            )
        )
    ]
    df = spark.read.jdbc(
        url,
        table,
        predicates=build_key_range_predicates(spec.key, bounds[1:]),
        properties=_JDBC_PROPERTIES,
    )
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in spec.fields
        )
    )
