"""Helpers for building small input tables. All people, claims and codes in the tests are synthetic."""

import io
import json
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.times import epoch_millis
from rowtide.sources.tables import SCHEMAS, table_path

START = datetime(2024, 10, 15)
NOW = datetime(2025, 3, 1)
CLAIMS_TOPIC = "cdc.public.claims"

# Disable shuffle partition coalescing and broadcast joins to mimic the plans used for large tables.
LARGE_TABLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SOURCE_INFO_TYPE = "struct<schema_name: string, table_name: string, ts_ms: bigint>"
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "source_info": pa.struct(
        [
            ("schema_name", pa.string()),
            ("table_name", pa.string()),
            ("ts_ms", pa.int64()),
        ]
    ),
}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply session settings for the duration of a `with` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    columns = (
        SCHEMAS.get(schema, schema)
        .replace(_SOURCE_INFO_TYPE, "source_info")
        .replace("`", "")
        .split(", ")
    )
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, columns)]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple] = ()
) -> DataFrame:
    """Create a DataFrame. `schema` is a DDL string or an input table name. Columns missing from a dict are null."""
    table = _to_arrow_table(schema, rows)
    return spark.createDataFrame(table, SCHEMAS.get(schema, schema))


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write every input table, empty by default. The two streaming sources are each split into `files` files."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        num_parts = files if name in ("topic_records", "change_envelopes") else 1
        for part in range(num_parts):
            add_file(
                str(data_dir),
                name,
                rows[
                    part * len(rows) // num_parts : (part + 1) * len(rows) // num_parts
                ],
            )
    return str(data_dir)


def add_file(data_dir: str, table_name: str, rows: list[dict]) -> Path:
    """Add a file to an input table, with the latest modification time so that a stream reads it last."""
    table_dir = Path(table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_file = table_dir / ".incomplete"
    pq.write_table(_to_arrow_table(table_name, rows), temp_file)
    os.utime(temp_file, (NOW.timestamp() + file_index,) * 2)
    return temp_file.rename(table_dir / f"part-{file_index:03d}.parquet")


def at(minutes: float | None) -> datetime | None:
    """Return the timestamp that is `minutes` minutes after `START`."""
    return None if minutes is None else START + timedelta(minutes=minutes)


def change(
    op: str | None, minutes: float | None, claim_id: str | None = "C1", **fields
) -> dict:
    """Build a CDC payload with the given operation code and source time."""
    millis = None if minutes is None else epoch_millis(at(minutes))
    return {"claim_id": claim_id, **fields, "__op": op, "__source_ts_ms": millis}


def log(
    *values: dict | bytes | None, topic: str = CLAIMS_TOPIC, first_offset: int = 0
) -> list[dict]:
    """Build topic records that hold `values` at consecutive offsets."""
    return [
        {
            "msg_value": (
                json.dumps(value).encode() if isinstance(value, dict) else value
            ),
            "topic": topic,
            "partition_no": 0,
            "offset_no": offset,
            "broker_ts": at(offset),
        }
        for offset, value in enumerate(values, first_offset)
    ]


def staged(
    op: str | None, minutes: float | None, claim_id: str = "C1", **fields
) -> dict:
    """Build a staging row for a claim."""
    data = json.dumps({"claim_id": claim_id, **fields})
    return {"id": claim_id, "data": data, "cdc_op": op, "captured_at": at(minutes)}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of `df`."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or expressions (all columns by default) as tuples in ascending order."""
    selected_df = df.selectExpr(*columns) if columns else df
    aliases = [f"_{index}" for index in range(len(selected_df.columns))]
    return [tuple(row) for row in selected_df.toDF(*aliases).orderBy(aliases).collect()]
