"""Schema drift: detect new or changed source fields and promote them to typed columns."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2, unhex

from rowtide.functions.payloads import parse_all_fields, extract_field_names, json_type
from rowtide.functions.sql import case_when, is_in, literal
from rowtide.model import FEED, METADATA_FIELDS, Feed, Field, TableSpec, names
from rowtide.operators.payloads import (
    PARSED,
    typed_field_expr,
    unreadable_text_expr,
    with_parsed,
)
from rowtide.operators.records import ARRIVAL_ORDER, decode_changes
from rowtide.operators.staging import get_latest_typed_rows
from rowtide.sources.scratch import working_tables, written

_PARSE_STATES = ("absent", "json_null", "unreadable", "readable")
_RESERVED_COLUMNS = (
    "id",
    "data",
    "cdc_op",
    "captured_at",
    "source_ts",
    "ingested_at",
    "_deleted",
)

# Maximum number of payload shapes to collect into a single row for one id.
_MAX_SHAPES_PER_ID = 32


def _group_ids_by_shapes(changes: DataFrame) -> DataFrame:
    """Group ids with the same set of payload shapes, returning the `ids` count per `cohort` and `shape_key`.

    An id with more than `_MAX_SHAPES_PER_ID` shapes forms its own cohort, and its shapes stay in separate rows.
    """
    exceeds_shape_limit = (
        f"count(*) OVER (PARTITION BY table_name, id) > {_MAX_SHAPES_PER_ID}"
    )
    return (
        changes.select("table_name", "id", "shape_key")
        .distinct()
        .selectExpr("*", f"IF({exceeds_shape_limit}, id, NULL) AS lone_id")
        .groupBy(
            "table_name", "id", "lone_id", expr("IF(lone_id IS NULL, NULL, shape_key)")
        )
        .agg(expr("sort_array(collect_list(shape_key)) AS shape_keys"))
        .groupBy("table_name", "lone_id", "shape_keys")
        .agg(expr("count(*) AS ids"))
        .withColumn(
            "cohort", expr("coalesce('id ' || lone_id, sha2(to_json(shape_keys), 256))")
        )
        .selectExpr("table_name", "cohort", "ids", "explode(shape_keys) AS shape_key")
    )


def _explode_shape_fields(df: DataFrame, shapes: DataFrame) -> DataFrame:
    """Explode each row into one row per `field_name` and `json_type` in its shape, excluding metadata fields."""
    return (
        df.join(shapes, "shape_key")
        .selectExpr(
            *df.columns,
            "explode(from_json(shape, 'map<string, string>')) AS (field_name, json_type)",
        )
        .filter(f"NOT {is_in('field_name', names(METADATA_FIELDS))}")
    )


def build_field_inventory(records: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Profile each table's top-level fields and JSON types: change count, distinct id count, and first and last seen.

    A change's shape is its field names and types; large shuffles use a hash of the shape instead. Changes are
    counted per shape and ids per set of shapes. Only these aggregates are exploded into fields, so task memory does
    not scale with the number of ids times the number of fields.
    """
    shape_expr = f"to_json(transform_values({parse_all_fields('payload')}, (name, value) -> {json_type('value')}))"
    changes_with_shape = decode_changes(records, feed).selectExpr(
        "table_name", "id", *ARRIVAL_ORDER, "source_ts", f"{shape_expr} AS shape"
    )
    group_keys = ["table_name", "field_name", "json_type"]
    shape_aggs = (
        "count(*) AS changes",
        "min(source_ts) AS first_seen",
        "max(source_ts) AS last_seen",
    )
    field_aggs = (
        "sum(changes) AS changes",
        "min(first_seen) AS first_seen",
        "max(last_seen) AS last_seen",
    )
    is_declared = case_when(
        "table_name",
        {spec.name: is_in("field_name", names(spec.fields)) for spec in feed.tables},
    )

    with working_tables(records.sparkSession) as materialize:
        changes = materialize(
            changes_with_shape.withColumn("shape_key", unhex(sha2("shape", 256)))
        )
        shapes = materialize(changes.select("shape_key", "shape").distinct())
        shape_stats = (
            changes.drop("shape")
            .distinct()
            .groupBy("table_name", "shape_key")
            .agg(*map(expr, shape_aggs))
        )
        field_stats = (
            _explode_shape_fields(shape_stats, shapes)
            .groupBy(group_keys)
            .agg(*map(expr, field_aggs))
        )
        field_cohorts = (
            _explode_shape_fields(_group_ids_by_shapes(changes), shapes)
            .select(*group_keys, "cohort", "ids")
            .distinct()
        )
        inventory = field_stats.join(
            field_cohorts.groupBy(group_keys).agg(expr("sum(ids) AS ids")), group_keys
        )
        return written(
            inventory.selectExpr(
                *group_keys,
                "changes",
                "ids",
                "first_seen",
                "last_seen",
                f"{is_declared} AS declared",
            )
        )


def _state(field: Field) -> str:
    """Build a SQL expression for the field's parse state, encoded as the first letter of its `_PARSE_STATES` entry."""
    return f"""CASE
        WHEN {typed_field_expr(field)} IS NOT NULL THEN 'r'
        WHEN {unreadable_text_expr(field)} IS NOT NULL THEN 'u'
        WHEN array_contains(given, {literal(field.name)}) THEN 'j'
        ELSE 'a' END"""


def count_parse_states(staging: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the absent, JSON null, unreadable and readable staged values for each declared column.

    Delete markers are excluded because they may contain only the key. Rows are first aggregated by state pattern
    (one letter per column), so only the distinct patterns are exploded.
    """
    parsed = with_parsed(
        staging.filter("cdc_op IS DISTINCT FROM 'DELETE'"), "data", spec.fields
    )
    pattern_counts = (
        parsed.filter(f"{PARSED} IS NOT NULL")
        .selectExpr("id", PARSED, f"{extract_field_names('data')} AS given")
        .groupBy(expr(f"concat({', '.join(map(_state, spec.fields))}) AS states"))
        .agg(expr("count(*) AS staged_rows"), expr("min(id) AS first_id"))
    )
    # A zero-count placeholder ensures one output row per column even when the table is empty.
    placeholder = staging.sparkSession.sql("SELECT '', 0L, string(NULL)")
    explode_expr = f"posexplode(array({', '.join(map(literal, names(spec.fields)))})) AS (position, column_name)"
    return (
        pattern_counts.union(placeholder)
        .selectExpr("*", explode_expr)
        .selectExpr(
            "*",
            f"{literal(spec.name)} AS table_name",
            "substring(states, position + 1, 1) AS state",
        )
        .groupBy("table_name", "column_name")
        .agg(
            expr("sum(staged_rows) AS rows_checked"),
            *(
                expr(f"sum(IF(state = '{state[0]}', staged_rows, 0)) AS {state}")
                for state in _PARSE_STATES
            ),
            expr("min(first_id) FILTER (WHERE state = 'u') AS first_bad_id"),
        )
    )


def with_promoted_fields(spec: TableSpec, conformed: DataFrame) -> TableSpec:
    """Return `spec` with the promoted columns of `conformed` added as business columns, so merges maintain them."""
    known_columns = {spec.key, *names(spec.business), *_RESERVED_COLUMNS}
    promoted_fields = [
        Field(name, data_type, promoted=True)
        for name, data_type in conformed.dtypes
        if name not in known_columns
    ]
    return replace(spec, business=(*spec.business, *promoted_fields))


def check_promotable(spec: TableSpec, fields: Sequence[Field]) -> None:
    """Raise `ValueError` if a name in `fields` conflicts with a key, business or reserved column."""
    existing_names = {
        name.lower() for name in [spec.key, *names(spec.business), *_RESERVED_COLUMNS]
    }
    conflicts = [name for name in names(fields) if name.lower() in existing_names]
    if conflicts:
        raise ValueError(f"Cannot promote over existing columns: {conflicts}")


def promote(
    conformed: DataFrame, staging: DataFrame, spec: TableSpec, fields: Sequence[Field]
) -> DataFrame:
    """Add `fields` to a conformed table, backfilled from each key's latest staging row without replaying history.

    Previously promoted columns are refreshed, so the operation is idempotent.
    """
    check_promotable(spec, fields)
    promoted_values = get_latest_typed_rows(staging, spec, fields).drop(
        "cdc_op", "captured_at"
    )
    return conformed.drop(*names(fields)).join(promoted_values, spec.key, "left")
