"""Reconcile tables across pipeline layers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.measures import sum_money
from rowtide.functions.sql import diff_columns, literal, struct
from rowtide.functions.times import month_start
from rowtide.model import CLAIMS, FEED, Feed, TableSpec, names
from rowtide.operators.conformed import DYNAMIC_COLUMNS, live
from rowtide.operators.records import (
    ARRIVAL_ORDER,
    SOURCE_ORDER,
    decode_changes,
    decode_table_changes,
)
from rowtide.operators.staging import merge_typed_by_source_time


def replica_findings(
    export: DataFrame,
    staging: DataFrame,
    records: DataFrame,
    spec: TableSpec,
    feed: Feed = FEED,
) -> DataFrame:
    """Apply the log to staging and report rows that are 'missing', 'extra' or 'different' relative to `export`."""
    columns = names(spec.business)
    merged = merge_typed_by_source_time(
        staging, decode_changes(records, feed.only(spec), spec.business), spec.business
    )
    replica = merged.selectExpr(
        "id", "source_ts", f"IF(cdc_op <> 'DELETE', {struct(columns)}, NULL) AS replica"
    )
    source = export.selectExpr(f"{spec.key} AS id", f"{struct(columns)} AS source")
    return (
        source.join(replica, "id", "full_outer")
        .filter("NOT source <=> replica")
        .selectExpr(
            f"{literal(spec.name)} AS table_name",
            "id",
            "CASE WHEN replica IS NULL THEN 'missing' WHEN source IS NULL THEN 'extra' ELSE 'different' END AS finding",
            f"{diff_columns('source', 'replica', columns)} AS differing_columns",
            "source_ts AS replica_ts",
        )
    )


def reconcile_control_totals(export: DataFrame, conformed: DataFrame) -> DataFrame:
    """Compare source counts and sums with non-deleted conformed claims, per service month and claim type.

    Both inputs are unioned and aggregated with opposite signs to avoid a join.
    """
    columns = [
        f"{month_start('service_date')} AS service_month",
        "claim_type",
        "billed_amount",
        "paid_amount",
    ]
    combined = export.selectExpr(*columns, "true AS in_source").union(
        live(conformed).selectExpr(*columns, "false")
    )
    return (
        combined.groupBy("service_month", "claim_type")
        .agg(
            expr("count_if(in_source) AS source_claims"),
            expr(f"{sum_money('billed_amount', 'in_source')} AS source_billed"),
            expr(f"{sum_money('paid_amount', 'in_source')} AS source_paid"),
            expr("sum(IF(in_source, 1, -1)) AS claims_gap"),
            expr(
                f"{sum_money('IF(in_source, billed_amount, -billed_amount)')} AS billed_gap"
            ),
            expr(
                f"{sum_money('IF(in_source, paid_amount, -paid_amount)')} AS paid_gap"
            ),
        )
        .selectExpr(
            "*", "claims_gap = 0 AND billed_gap = 0 AND paid_gap = 0 AS balanced"
        )
    )


def find_dynamic_mismatches(conformed: DataFrame, dynamic: DataFrame) -> DataFrame:
    """Find claims that differ between the conformed and dynamic tables.

    A 'ghost' is the serious case: its staging row was hard-deleted, so no merge will ever mark it as deleted.
    """
    row_expr = struct(DYNAMIC_COLUMNS)
    conformed_claims = conformed.selectExpr(
        "claim_id",
        f"{row_expr} AS merged",
        "_deleted IS FALSE AS merged_live",
        "source_ts",
    )
    dynamic_claims = dynamic.selectExpr(
        "claim_id",
        f"{row_expr} AS newest",
        "_deleted IS FALSE AS newest_live",
        "captured_at",
    )
    finding_expr = """CASE
        WHEN merged_live AND newest IS NULL THEN 'ghost'
        WHEN merged_live AND NOT newest_live THEN 'delete_pending'
        WHEN newest_live AND merged IS NULL THEN 'not_merged'
        WHEN newest_live AND NOT merged_live THEN 'stuck_deleted'
        WHEN newest_live AND merged <> newest THEN 'stale' END"""
    return (
        conformed_claims.join(dynamic_claims, "claim_id", "full_outer")
        .selectExpr(
            "claim_id",
            f"{finding_expr} AS finding",
            "merged.paid_amount AS conformed_paid",
            "newest.paid_amount AS dynamic_paid",
            "source_ts",
            "captured_at",
        )
        .filter("finding IS NOT NULL")
    )


def compare_merge_rules(records: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Find claims whose final state differs between merging in arrival order and merging in source order.

    The arrival-order result is labelled 'wrongly_live', 'wrongly_deleted' or 'outdated'. Status and paid amount
    are null on the side where the claim is deleted.
    """
    columns = names(CLAIMS.business)
    state_expr = f"IF(cdc_op = 'DELETE', NULL, {struct(columns)})"
    effect_expr = "CASE WHEN newest IS NULL THEN 'wrongly_live' WHEN kept IS NULL THEN 'wrongly_deleted' ELSE 'outdated' END"
    return (
        decode_table_changes(records, CLAIMS, CLAIMS.business, feed)
        .groupBy("id")
        .agg(
            expr(f"max_by({state_expr}, {struct(SOURCE_ORDER)}) AS newest"),
            expr(f"max_by({state_expr}, {struct(ARRIVAL_ORDER)}) AS kept"),
        )
        .filter("NOT newest <=> kept")
        .selectExpr(
            "id AS claim_id",
            f"{effect_expr} AS effect",
            f"{diff_columns('newest', 'kept', columns)} AS differing_columns",
            "kept.claim_status AS legacy_status",
            "newest.claim_status AS standard_status",
            "kept.paid_amount AS legacy_paid",
            "newest.paid_amount AS standard_paid",
        )
    )
