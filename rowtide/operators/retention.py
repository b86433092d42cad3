"""Data retention: purge expired delete markers and redact deleted rows without changing replay results."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from rowtide.functions.payloads import select_fields, set_fields, decode_utf8
from rowtide.functions.sql import case_when, literal, struct
from rowtide.model import METADATA_FIELDS, Feed, TableSpec, names
from rowtide.operators.payloads import typed_field_expr, with_parsed
from rowtide.operators.records import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    SOURCE_ORDER,
    classify_records,
    decode_changes,
)
from rowtide.operators.rows import latest_per_key
from rowtide.operators.skew import join_lookups
from rowtide.operators.staging import deduplicate_staging


def classify_delete_markers(
    staging: DataFrame, changes: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each staged `id` with its current `cdc_op`, `captured_at` and `outcome` ('purged' or a retention reason).

    A delete marker older than `cutoff` can be purged unless it supersedes an upsert in `changes` that may still arrive.
    """
    oldest_upserts = (
        changes.filter("cdc_op <> 'DELETE'")
        .groupBy("id")
        .agg(expr(f"min({struct(SOURCE_ORDER)}) AS oldest"))
    )
    outcome_expr = f"""CASE
        WHEN cdc_op IS DISTINCT FROM 'DELETE' THEN 'no_marker'
        WHEN captured_at IS NULL THEN 'undated'
        WHEN captured_at >= {literal(cutoff)} THEN 'recent'
        WHEN oldest < {struct(["captured_at AS source_ts", *ARRIVAL_ORDER])} THEN 'needed'
        ELSE 'purged' END"""
    joined = deduplicate_staging(staging).join(oldest_upserts, "id", "left")
    return joined.selectExpr(
        "id", "cdc_op", "captured_at", f"{outcome_expr} AS outcome"
    )


def _flag_listed_ids(df: DataFrame, ids: DataFrame, salt_by: str) -> DataFrame:
    """Add `listed` using a skew-aware join: true if the row's `id` is in the distinct `ids`, otherwise null."""
    return join_lookups(df, {"id": ids.selectExpr("id", "true AS listed")}, salt_by)


def exclude_ids(staging: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the staging rows, including duplicates, whose `id` is not in the distinct `ids`."""
    return (
        _flag_listed_ids(staging, ids, "captured_at, updated_at, data")
        .filter("listed IS NULL")
        .select(staging.columns)
    )


def _strip_payload(payload_col: str, spec: TableSpec) -> str:
    """Return an expression that keeps only the row key and metadata fields of `payload_col`."""
    return set_fields(
        select_fields(payload_col, names(METADATA_FIELDS)), {spec.key: "id"}
    )


def build_erasure_markers(
    staging: DataFrame,
    records: DataFrame,
    spec: TableSpec,
    cutoff: datetime,
    now: datetime,
    feed: Feed,
) -> DataFrame:
    """Build a redacted staging row per id whose latest change, in staging or the log, is a delete before `cutoff`."""
    changes = decode_changes(records, feed.only(spec)).select(
        "id", "cdc_op", "payload", *SOURCE_ORDER
    )
    latest_changes = latest_per_key(changes, ["id"], SOURCE_ORDER)
    # Log changes have no `updated_at`, so a marker from an earlier erasure of the same change takes precedence.
    unstaged = latest_changes.withColumnsRenamed(
        {"payload": "data", "source_ts": "captured_at"}
    )
    deduplicated = deduplicate_staging(
        staging.unionByName(unstaged, allowMissingColumns=True)
    )
    expired_deletes = deduplicated.filter(
        f"cdc_op = 'DELETE' AND captured_at < {literal(cutoff)}"
    )
    updated_at_expr = f"coalesce(updated_at, {literal(now)})"
    return expired_deletes.withColumns(
        {
            "data": expr(_strip_payload("data", spec)),
            "updated_at": expr(updated_at_expr),
        }
    )


def _with_message_id(records: DataFrame, spec: TableSpec) -> DataFrame:
    parsed = with_parsed(
        records.selectExpr("*", f"{decode_utf8('msg_key')} AS key_text"),
        "key_text",
        [spec.key_field],
    )
    return parsed.selectExpr(
        *records.columns, f"{typed_field_expr(spec.key_field)} AS message_id"
    )


def redact_log(
    records: DataFrame, erased_ids: DataFrame, spec: TableSpec, feed: Feed
) -> DataFrame:
    """Deduplicate and redact one table's topic, adding each record's `subject` id and the `action` taken.

    For `erased_ids`, changes are 'stripped' and broken records are 'blanked'. All other records are 'kept'.
    """
    deduplicated = records.filter(
        f"topic = {literal(feed.only(spec).topics[0])}"
    ).dropDuplicates(list(POSITION_COLUMNS))
    originals = _with_message_id(deduplicated, spec).selectExpr(
        "*", "msg_key AS key_bytes", "msg_value AS value_bytes"
    )
    classified = classify_records(originals, feed.only(spec)).withColumn(
        "id", coalesce("id", "message_id")
    )
    action_expr = case_when(
        "IF(listed, kind, NULL)",
        {"change": "'stripped'", "broken": "'blanked'"},
        "'kept'",
    )
    value_expr = case_when(
        "action",
        {
            "stripped": f"binary({_strip_payload('payload', spec)})",
            "kept": "value_bytes",
        },
    )
    return (
        _flag_listed_ids(classified, erased_ids, "offset_no")
        .selectExpr("*", f"{action_expr} AS action")
        .selectExpr(
            "key_bytes AS msg_key",
            f"{value_expr} AS msg_value",
            *POSITION_COLUMNS,
            "broker_ts",
            "id AS subject",
            "action",
        )
    )


def redact_dead_letters(
    dead_letters: DataFrame, erased_ids: DataFrame, spec: TableSpec, feed: Feed
) -> DataFrame:
    """Set `msg_value` to null for dead letters whose message key matches one of the table's `erased_ids`."""
    subject_expr = (
        f"IF(topic = {literal(feed.only(spec).topics[0])}, message_id, NULL) AS id"
    )
    flagged = _flag_listed_ids(
        _with_message_id(dead_letters, spec).selectExpr("*", subject_expr),
        erased_ids,
        "offset_no",
    )
    return flagged.withColumn("msg_value", expr("IF(listed, NULL, msg_value)")).select(
        dead_letters.columns
    )
