"""Audits that require raw CDC envelopes: column-level diffs, source transactions and missed changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.decoding import wire
from rowtide.functions.payloads import extract_field_names
from rowtide.functions.sql import labels, literal
from rowtide.model import FEED, UPDATED_AT, Feed, TableSpec
from rowtide.operators.capture import row_changes
from rowtide.operators.payloads import typed_field_expr, with_parsed
from rowtide.operators.rows import union_all
from rowtide.operators.sequence import with_window_measures, previous


def field_changes(envelopes: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Return one row per update and business column whose decoded value changed, with old and new values as strings.

    Only columns present in both images are compared, so an update with a key-only before image produces no rows.
    """
    updates = envelopes.filter("op = 'u' AND before_row IS NOT NULL")
    return union_all(
        _diff_update_images(updates, spec) for spec in feed.tables
    ).distinct()


def _diff_update_images(updates: DataFrame, spec: TableSpec) -> DataFrame:
    images = with_parsed(
        row_changes(updates, FEED.only(spec), spec.business),
        "before_row",
        spec.business,
        wire,
        "old",
    )
    diff_exprs = ", ".join(
        f"""IF({typed_field_expr(field, "old")} <=> {field.name}, NULL, struct({literal(field.name)} AS column_name,
            string({typed_field_expr(field, "old")}) AS old_value, string({field.name}) AS new_value))"""
        for field in spec.business
    )
    in_both_images = " AND ".join(
        f"(change.{value_field} IS NOT NULL OR array_contains({extract_field_names(image_column)}, change.column_name))"
        for value_field, image_column in (
            ("old_value", "before_row"),
            ("new_value", "after_row"),
        )
    )
    changed_fields_expr = f"inline(filter(array({diff_exprs}), change -> change IS NOT NULL AND {in_both_images}))"
    return (
        images.filter("old IS NOT NULL")
        .selectExpr("log_pos", "table_name", "id", "source_ts", changed_fields_expr)
        .select(
            "log_pos",
            "column_name",
            "table_name",
            "id",
            "source_ts",
            "old_value",
            "new_value",
        )
    )


def summarize_transactions(envelopes: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Summarize each source transaction: log position range, operation counts, and affected rows and tables."""
    changes = row_changes(envelopes.filter("op <> 'r' AND tx_id IS NOT NULL"), feed)
    table_affected_exprs = {
        name: f"max(table_name = {literal(name)})"
        for name in sorted(spec.name for spec in feed.tables)
    }
    return (
        changes.select("tx_id", "log_pos", "op", "table_name", "id", "source_ts")
        .distinct()
        .groupBy("tx_id")
        .agg(
            expr("min(log_pos) AS first_pos"),
            expr("max(log_pos) AS last_pos"),
            expr("max(source_ts) AS committed_at"),
            expr("count_if(op = 'c') AS inserts"),
            expr("count_if(op = 'u') AS updates"),
            expr("count_if(op = 'd') AS deletes"),
            expr("count(DISTINCT table_name, id) AS rows_touched"),
            expr(f"{labels(table_affected_exprs)} AS table_names"),
        )
    )


def find_chain_breaks(envelopes: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Find updates and deletes whose before image does not match the after image of the row's previous change.

    The source sets `updated_at` on every write, so a mismatch in that column means an intermediate change was lost.
    """
    images = with_parsed(
        row_changes(envelopes, feed, [UPDATED_AT]),
        "before_row",
        [UPDATED_AT],
        wire,
        "old",
    )
    image_timestamps = images.selectExpr(
        "log_pos",
        "table_name",
        "id",
        f"IF(op IN ('u', 'd'), {typed_field_expr(UPDATED_AT, 'old')}, NULL) AS found_updated_at",
        "IF(op = 'd', NULL, updated_at) AS left_updated_at",
    )
    with_previous = with_window_measures(
        image_timestamps,
        ["table_name", "id"],
        ["log_pos"],
        prior=previous("struct(log_pos, left_updated_at)"),
    )
    return with_previous.filter(
        "prior.log_pos <> log_pos AND prior.left_updated_at <> found_updated_at"
    ).selectExpr(
        "log_pos",
        "table_name",
        "id",
        "prior.log_pos AS previous_pos",
        "prior.left_updated_at AS expected_updated_at",
        "found_updated_at",
    )
