"""Bulk inserts and updates that apply the source schema's defaults, constraints and `updated_at` timestamp.

Each insert has an `insert_no` (submission order), a `table_name` and a `row_json` payload.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from rowtide.functions.payloads import extract_field_names
from rowtide.functions.sql import is_in, literal
from rowtide.model import FEED, Feed, Field, TableSpec, names
from rowtide.operators.payloads import (
    PARSED,
    typed_column_exprs,
    unreadable_text_expr,
    with_parsed,
)
from rowtide.operators.rows import earliest_per_key


def _field_violation_expr(field: Field) -> str:
    checks = [f"WHEN {unreadable_text_expr(field)} IS NOT NULL THEN 'bad_value'"]
    if field.required:
        checks.append(f"WHEN {field.name} IS NULL THEN 'not_null'")
    if field.max_length is not None:
        checks.append(f"WHEN length({field.name}) > {field.max_length} THEN 'too_long'")
    return f"struct({literal(field.name)} AS column_name, CASE {' '.join(checks)} END AS violation)"


def _row_violation_expr(violation: str) -> str:
    return f"array(struct(string(NULL) AS column_name, '{violation}' AS violation))"


def _value_or_default_expr(field: Field, run_time: datetime) -> str:
    """Build an expression that applies the default only if the column is omitted. Explicit nulls are preserved."""
    default = run_time if field.defaults_to_now else field.default
    if default is None:
        return field.name
    is_provided = f"array_contains(given, {literal(field.name)})"
    return f"IF({is_provided}, {field.name}, CAST({literal(default)} AS {field.type})) AS {field.name}"


def check_inserts(inserts: DataFrame, spec: TableSpec, run_time: datetime) -> DataFrame:
    """Validate one table's inserts, adding typed columns with defaults applied and a `violations` array."""
    parsed = with_parsed(
        inserts.filter(f"table_name = {literal(spec.name)}"), "row_json", spec.fields
    )
    field_violations = f"filter(array({', '.join(map(_field_violation_expr, spec.fields))}), found -> found.violation IS NOT NULL)"
    return parsed.selectExpr(
        "*",
        *typed_column_exprs(spec.fields),
        f"{extract_field_names('row_json')} AS given",
    ).selectExpr(
        *inserts.columns,
        *(_value_or_default_expr(field, run_time) for field in spec.fields),
        f"IF({PARSED} IS NULL, {_row_violation_expr('not_object')}, {field_violations}) AS violations",
    )


def find_unknown_table_inserts(inserts: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Return inserts whose target table is not in the feed, with `unknown_table` as their only violation."""
    is_known_table = is_in("table_name", [spec.name for spec in feed.tables])
    unknown_table_inserts = inserts.filter(f"({is_known_table}) IS NOT TRUE")
    return unknown_table_inserts.selectExpr(
        "*", f"{_row_violation_expr('unknown_table')} AS violations"
    )


def get_rejected_inserts(checked_inserts: DataFrame) -> DataFrame:
    """Return the inserts that violate a constraint, as submitted, with their `violations`."""
    return checked_inserts.filter("size(violations) > 0").select(
        "insert_no", "table_name", "row_json", "violations"
    )


def get_valid_inserts(checked_inserts: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the valid inserts with the table's columns, followed by `insert_no`."""
    return checked_inserts.filter("size(violations) = 0").selectExpr(
        *names(spec.fields), "insert_no"
    )


def find_duplicate_keys(
    target: DataFrame, valid_inserts: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return a violation for each valid insert whose key exists in `target` or in an earlier valid insert.

    Duplicates are found with an anti join on `insert_no`, so a frequently submitted key does not cause join skew.
    """
    first_inserts = valid_inserts.groupBy(spec.key).agg(
        expr("min(insert_no) AS insert_no")
    )
    inserted = first_inserts.join(target, spec.key, "left_anti")
    return valid_inserts.join(inserted, "insert_no", "left_anti").selectExpr(
        "insert_no",
        f"{literal(spec.name)} AS table_name",
        f"{literal(spec.key)} AS column_name",
        "'duplicate_key' AS violation",
    )


def insert_if_absent(
    target: DataFrame, valid_inserts: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return `target` plus the earliest valid insert for each new key. `insert_no` identifies a new row's origin."""
    new_rows = earliest_per_key(valid_inserts, [spec.key], ["insert_no"]).join(
        target, spec.key, "left_anti"
    )
    return target.unionByName(new_rows, allowMissingColumns=True)


def update_where(
    target: DataFrame,
    condition: Column,
    values: Mapping[str, Column],
    run_time: datetime,
) -> DataFrame:
    """Apply a SQL-style UPDATE: evaluate `values` on the old row, and set `updated_at` even if nothing else changes."""
    assignments = {**values, "updated_at": expr(literal(run_time))}
    return target.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def apply_updates(
    target: DataFrame,
    requests: DataFrame,
    spec: TableSpec,
    columns: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Apply update requests as if in `request_no` order. A null in any of `columns` leaves that value unchanged."""
    latest_value_exprs = [
        f"max_by({name}, request_no) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in columns
    ]
    net_updates = requests.groupBy(spec.key).agg(
        expr(f"struct({', '.join(latest_value_exprs)}) AS request")
    )
    values = {name: expr(f"coalesce(request.{name}, {name})") for name in columns}
    updated = update_where(
        target.join(net_updates, spec.key, "left"),
        expr("request IS NOT NULL"),
        values,
        run_time,
    )
    return updated.drop("request")
