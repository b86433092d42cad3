"""Staging layer: one raw row per key, storing the full untyped payload so that new source columns are never lost.

Rows from the log also retain their offset and partition as tiebreakers across batches.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.payloads import set_fields
from rowtide.functions.sql import literal
from rowtide.functions.times import as_utc
from rowtide.model import OP_CODE, Field, TableSpec, names
from rowtide.operators.payloads import typed_column_exprs, with_fields, with_parsed
from rowtide.operators.records import ARRIVAL_ORDER, SOURCE_ORDER
from rowtide.operators.rows import latest_per_key
from rowtide.operators.sequence import with_window_measures, previous
from rowtide.sources.tables import STAGING_SCHEMA

STAGED_SCHEMA = f"{STAGING_SCHEMA}, offset_no bigint, partition_no int"

# The latest source timestamp takes precedence. On a tie, a row from the log ranks above a row with no offset.
STORED_ORDER = ("captured_at", "updated_at", "data", "cdc_op")
STAGED_ORDER = ("captured_at", *ARRIVAL_ORDER, *STORED_ORDER[1:])


def stamped_payload_expr(now: datetime) -> str:
    """Build an expression that sets the full operation name and processing time (ISO-8601 UTC) in a payload."""
    consumed_at = as_utc(now).isoformat(timespec="microseconds")
    return set_fields(
        "payload", {OP_CODE.name: "cdc_op", "__consumed_at": literal(consumed_at)}
    )


def to_staging_rows(
    changes: DataFrame, now: datetime, captured_at_expr: str = "source_ts"
) -> DataFrame:
    """Convert changes to staging rows (`STAGED_SCHEMA`). Rewriting payloads is costly, so reduce the changes first."""
    return changes.selectExpr(
        "id",
        f"{stamped_payload_expr(now)} AS data",
        "cdc_op",
        f"{captured_at_expr} AS captured_at",
        f"{literal(now)} AS updated_at",
        *ARRIVAL_ORDER,
    )


def _with_null_positions(staging: DataFrame) -> DataFrame:
    if "offset_no" in staging.columns:
        return staging
    return staging.selectExpr(
        "*", "bigint(NULL) AS offset_no", "int(NULL) AS partition_no"
    )


def deduplicate_staging(staging: DataFrame) -> DataFrame:
    """Return the latest staging row per id (`STAGED_SCHEMA`), dropping older versions and duplicates."""
    return latest_per_key(_with_null_positions(staging), ["id"], STAGED_ORDER)


def merge_by_source_time(
    staging: DataFrame, changes: DataFrame, now: datetime
) -> DataFrame:
    """Upsert changes, keeping the row with the latest source timestamp regardless of delivery order.

    Deletes are retained as markers, even for unseen ids, so that a late-arriving update cannot restore the row.
    Calling `reduce_for_merge` on the changes first is optional, but makes the merge cheaper.
    """
    return deduplicate_staging(
        _with_null_positions(staging).unionByName(to_staging_rows(changes, now))
    )


def resolve_by_arrival_order(
    current: DataFrame, changes: DataFrame, now: datetime
) -> DataFrame:
    """Return the final staging row for each changed id, as if changes were applied sequentially in arrival order.

    The payload comes from the last change to arrive; a final delete means the row is removed. Updates never refresh
    `captured_at`, so it comes from the change that last created the row: the one after the last delete, falling back
    to the stored row and then to the first change. `current` must have one row per id. `changes` is read twice.
    """
    operations = changes.select("id", "cdc_op", *SOURCE_ORDER)
    with_prior_op = with_window_measures(
        operations, ["id"], ARRIVAL_ORDER, prior_op=previous("cdc_op")
    )
    arrival_struct = "struct(offset_no, partition_no, source_ts)"
    creation_events = with_prior_op.groupBy("id").agg(
        expr(f"min({arrival_struct}) AS first_step"),
        expr(
            f"max({arrival_struct}) FILTER (WHERE prior_op = 'DELETE') AS after_delete"
        ),
    )
    latest = latest_per_key(
        changes.select("id", *ARRIVAL_ORDER, "cdc_op", "payload"), ["id"], ARRIVAL_ORDER
    )
    stored = current.selectExpr("id", "struct(captured_at) AS stored")
    captured_at_expr = """CASE
        WHEN after_delete IS NOT NULL THEN after_delete.source_ts
        WHEN stored IS NOT NULL THEN stored.captured_at
        ELSE first_step.source_ts END"""
    return to_staging_rows(
        latest.join(creation_events, "id").join(stored, "id", "left"),
        now,
        captured_at_expr,
    )


def merge_by_arrival(
    staging: DataFrame, changes: DataFrame, now: datetime
) -> DataFrame:
    """Apply changes in arrival order with hard deletes; see `resolve_by_arrival_order`."""
    current = deduplicate_staging(staging)
    unchanged = current.join(changes.select("id").distinct(), "id", "left_anti")
    return unchanged.unionByName(
        resolve_by_arrival_order(current, changes, now).filter("cdc_op <> 'DELETE'")
    )


def get_latest_typed_rows(
    staging: DataFrame, spec: TableSpec, fields: Sequence[Field], *extra_exprs: str
) -> DataFrame:
    """Return the key, `fields`, `cdc_op` and `captured_at` of the latest staging row for each payload key.

    Delete markers are included and must only be filtered out afterwards, or an older version of the row would reappear.
    `extra_exprs` are additional column expressions, which can reference both typed fields and raw columns.
    """
    selected_fields = [spec.key_field, *fields]
    typed = with_parsed(staging, "data", selected_fields).selectExpr(
        "* EXCEPT (updated_at)",
        "updated_at AS _staged_at",
        *typed_column_exprs(selected_fields),
    )
    order_by = ["captured_at", "_staged_at", "data", "cdc_op"]
    keyed = typed.selectExpr(*names(selected_fields), *order_by, *extra_exprs).filter(
        f"{spec.key} IS NOT NULL"
    )
    return latest_per_key(keyed, [spec.key], order_by).drop("_staged_at", "data")


def merge_typed_by_source_time(
    staging: DataFrame, changes: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Merge like `merge_by_source_time`, returning `cdc_op`, `source_ts`, `broker_ts` and `fields` for each id.

    `changes` already has the typed `fields`, so its payloads are not shuffled.
    """
    stored = staging.selectExpr(
        "id", "cdc_op", "captured_at AS source_ts", "updated_at AS _staged_at", "data"
    )
    candidates = changes.selectExpr(
        "id", "cdc_op", *SOURCE_ORDER, "broker_ts", *names(fields)
    ).unionByName(with_fields(stored, "data", fields), allowMissingColumns=True)
    latest = latest_per_key(
        candidates, ["id"], [*SOURCE_ORDER, "_staged_at", "data", "cdc_op"]
    )
    return latest.drop("_staged_at", "data")
