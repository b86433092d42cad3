"""Build the typed tables derived from staging.

The *conformed* table is a merge target that soft-deletes rows with the `_deleted` flag. The *dynamic* claims table
holds a subset of columns from each claim's latest staging row. The daily report reads the dynamic table.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.sql import diff_columns, literal, quoted, struct
from rowtide.model import (
    AMOUNT,
    CLAIMS,
    STANDARD,
    WHOLE_AMOUNT,
    Field,
    Rules,
    TableSpec,
    names,
)
from rowtide.operators.payloads import unreadable_text_expr, with_fields
from rowtide.operators.staging import get_latest_typed_rows

DYNAMIC_COLUMNS = (
    "member_id",
    "provider_npi",
    "service_date",
    "billed_amount",
    "paid_amount",
    "claim_status",
    "claim_type",
)

# Evaluates to null when `cdc_op` is null, so `live` filters those rows out too.
DELETED_FLAG = "cdc_op = 'DELETE' AS _deleted"


def live(df: DataFrame) -> DataFrame:
    """Return rows where `_deleted` is false. Rows with a null flag are excluded."""
    return df.filter("_deleted = false")


def get_report_fields(*columns: str, rules: Rules = STANDARD) -> list[Field]:
    """Return the named claim fields, with amounts at the reporting precision set by `rules`."""
    amount_type = WHOLE_AMOUNT if rules.whole_amounts else AMOUNT
    return [
        replace(field, type=amount_type) if field.type == AMOUNT else field
        for field in CLAIMS.pick(*columns)
    ]


def build_dynamic_claims(
    staging: DataFrame,
    columns: Sequence[str] = DYNAMIC_COLUMNS,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Return the latest typed staging row for each claim, including deleted claims."""
    latest = get_latest_typed_rows(
        staging, CLAIMS, get_report_fields(*columns, rules=rules)
    )
    return latest.selectExpr(
        CLAIMS.key, *columns, "cdc_op", "captured_at", DELETED_FLAG
    )


def build_merge_source(staging: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest staging row for each key, typed for `merge_conformed`.

    The `unreadable` struct keeps the raw text of values that failed to parse and became null; see `unreadable_values`.
    """
    raw_value_exprs = [
        f"{unreadable_text_expr(field)} AS {field.name}" for field in spec.business
    ]
    latest = get_latest_typed_rows(
        staging, spec, spec.business, f"{struct(raw_value_exprs)} AS unreadable"
    )
    return latest.withColumnRenamed("captured_at", "source_ts")


def unreadable_values(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key and column that `build_merge_source` could not parse, with the raw staged value."""
    raw_values = source.selectExpr(spec.key, "unreadable.*")
    unpivoted = raw_values.unpivot(
        spec.key, names(spec.business), "column_name", "staged_value"
    )
    return unpivoted.filter("staged_value IS NOT NULL")


def build_merge_source_by_id(latest_staging: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert staging rows, one per id, to typed rows for `merge_conformed`, using the id as the merge key.

    Deletes are kept even without a payload. All other rows need an operation and a payload containing the key.
    """
    typed_rows = with_fields(latest_staging, "data", [spec.key_field, *spec.business])
    valid_rows = typed_rows.filter(
        f"cdc_op = 'DELETE' OR (cdc_op IS NOT NULL AND {spec.key} IS NOT NULL)"
    )
    return valid_rows.selectExpr(
        f"id AS {spec.key}", *names(spec.business), "cdc_op", "captured_at AS source_ts"
    )


def drop_stale_changes(changes: DataFrame, staging: DataFrame) -> DataFrame:
    """Drop changes (one per id) with a source timestamp before that id's latest in staging. Nulls sort first."""
    staged_timestamps = staging.groupBy("id").agg(expr("max(captured_at) AS staged_ts"))
    return (
        changes.join(staged_timestamps, "id", "left")
        .filter("staged_ts IS NULL OR source_ts >= staged_ts")
        .drop("staged_ts")
    )


def _merged(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    run_time: datetime,
    rules: Rules,
) -> DataFrame:
    """Merge `source` into `target`, adding the flags `_touched` (inserted or updated) and `_older` (stale source)."""
    business_expr = f"{struct(names(spec.business))} AS business"
    target_rows = target.selectExpr(
        spec.key,
        f"struct({business_expr}, cdc_op, source_ts, _deleted) AS old",
        "ingested_at",
    )
    source_rows = source.selectExpr(
        spec.key, f"struct({business_expr}, cdc_op, source_ts) AS new"
    )
    delete_audit_struct = "new" if rules.audit_deletes else "old"
    deleted_after_update = "false" if rules.revive else "old._deleted"
    merge_expr = f"""CASE
        WHEN new IS NULL THEN old
        WHEN old IS NULL THEN struct(new.business, new.cdc_op, new.source_ts, false AS _deleted)
        WHEN new.cdc_op = 'DELETE'
            THEN struct(old.business, {delete_audit_struct}.cdc_op, {delete_audit_struct}.source_ts, true AS _deleted)
        ELSE struct(new.business, new.cdc_op, new.source_ts, {deleted_after_update} AS _deleted) END"""
    is_modified = "new IS NOT NULL" if rules.restamp_matched else "NOT merged <=> old"
    return (
        target_rows.join(source_rows, spec.key, "full_outer")
        .filter("old IS NOT NULL OR new.cdc_op <> 'DELETE'")
        .selectExpr("*", f"{merge_expr} AS merged")
        .selectExpr(
            spec.key,
            "merged.business.*",
            "merged.cdc_op",
            "merged.source_ts",
            f"IF({is_modified}, {literal(run_time)}, ingested_at) AS ingested_at",
            "merged._deleted",
            f"{is_modified} AS _touched",
            "struct(new.source_ts) < struct(old.source_ts) AS _older",
        )
    )


def merge_conformed(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    run_time: datetime,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Merge typed rows into a conformed table. Both have one row per key, so the join has no hot key.

    A matched delete sets `_deleted` and keeps the business columns, since a delete may contain only the key. Any other
    match overwrites them, including with nulls. An unmatched row is inserted unless it is a delete or has no operation.
    `rules` controls restoring soft-deleted rows, auditing deletes and which rows get `run_time` as `ingested_at`.
    """
    return _merged(target, source, spec, run_time, rules).drop("_touched", "_older")


def conformed_updates(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    run_time: datetime,
    rules: Rules = STANDARD,
    skip_older: bool = False,
) -> DataFrame:
    """Return only the rows that `merge_conformed` inserts or updates. `target` only needs the keys in `source`.

    With `skip_older`, source rows with an earlier `source_ts` than the target row are ignored. Nulls sort first.
    """
    merged = _merged(target, source, spec, run_time, rules)
    return merged.filter("_touched AND NOT _older" if skip_older else "_touched").drop(
        "_touched", "_older"
    )


def resync_actions(
    export: DataFrame, conformed: DataFrame, spec: TableSpec
) -> DataFrame:
    """Compute the 'insert', 'revive', 'update' and 'delete' actions that sync active conformed rows to a source export.

    Each action includes the changed columns and the row's business column values after the resync.
    """
    columns = names(spec.business)
    source_rows = export.selectExpr(spec.key, f"{struct(columns)} AS source")
    target_rows = conformed.selectExpr(
        spec.key, f"{struct(columns)} AS stored", "_deleted"
    )
    action_expr = """CASE
        WHEN stored IS NULL THEN 'insert'
        WHEN source IS NULL THEN IF(_deleted, NULL, 'delete')
        WHEN _deleted IS NOT FALSE THEN 'revive'
        WHEN source <> stored THEN 'update' END"""
    return (
        source_rows.join(target_rows, spec.key, "full_outer")
        .selectExpr(
            spec.key,
            f"{action_expr} AS action",
            f"{diff_columns('source', 'stored', columns)} AS changed_columns",
            "coalesce(source, stored) AS repaired",
        )
        .filter("action IS NOT NULL")
        .selectExpr(spec.key, "action", "changed_columns", "repaired.*")
    )


def apply_resync(
    conformed: DataFrame,
    actions: DataFrame,
    spec: TableSpec,
    exported_at: datetime,
    run_time: datetime,
) -> DataFrame:
    """Apply `resync_actions` to a conformed table, using soft deletes and keeping columns missing from the export."""
    update_exprs = {
        **{name: f"repair.{name}" for name in names(spec.business)},
        "cdc_op": "IF(repair.action = 'delete', 'DELETE', 'SNAPSHOT')",
        "source_ts": literal(exported_at),
        "ingested_at": literal(run_time),
        "_deleted": "repair.action = 'delete'",
    }
    joined = conformed.join(
        actions.selectExpr(spec.key, f"struct(* EXCEPT ({spec.key})) AS repair"),
        spec.key,
        "full",
    )
    return joined.selectExpr(
        *(
            (
                f"IF(repair IS NULL, {name}, {update_exprs[name]}) AS {name}"
                if name in update_exprs
                else quoted(name)
            )
            for name in conformed.columns
        )
    )


def get_deleted_claims(conformed: DataFrame) -> DataFrame:
    """Return soft-deleted claims with their deletion time and billed and paid amounts.

    `time_basis` is 'source' if the source deletion time was recorded, or 'ingest' if only the merge time is known.
    """
    has_source_delete_ts = "cdc_op = 'DELETE' AND source_ts IS NOT NULL"
    return conformed.filter("_deleted = true").selectExpr(
        "claim_id",
        "member_id",
        "provider_npi",
        "service_date",
        "claim_status",
        "billed_amount",
        "paid_amount",
        f"IF({has_source_delete_ts}, source_ts, ingested_at) AS deleted_at",
        f"IF({has_source_delete_ts}, 'source', 'ingest') AS time_basis",
        "datediff(date(deleted_at), service_date) AS days_after_service",
        "(paid_amount > 0) IS TRUE AS was_paid",
    )
