"""Small corpora for the tests. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that operators use for their temporary columns, plus two that need quoting.
CLASHING_NAMES = (
    "row",
    "salt",
    "part",
    "rank",
    "count",
    "draw",
    "content",
    "word",
    "node",
    "place",
    "a.b",
    "c`d",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "\x00",
    "naïve 漢字 😀 e\u0301\u00a0!",
    "ab " * 40_000,
    "z" * 50_000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return create_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of `CLASHING_NAMES`, with the column name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_kept(df: DataFrame) -> None:
    """Assert that an operator preserved the columns added by `with_clashing_columns`."""
    assert {tuple(row[name] for name in CLASHING_NAMES) for row in df.collect()} == {
        CLASHING_NAMES
    }


def random_words(rng: random.Random, count: int) -> list[str]:
    """Sample words from a vocabulary large enough that two texts do not share a shingle by chance."""
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a sample table without Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_reference_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the sample tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))
