"""Claim summary report: counts, billed and paid totals and the denial rate.

The report is computed in two steps. *Totals* are additive, so they can be rolled up and updated incrementally with
deltas. The report's *measures* are then derived from each row of totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_first

from rowtide.functions.measures import MONEY_TOTAL_TYPE, percent, ratio
from rowtide.functions.sql import struct
from rowtide.functions.times import month_start
from rowtide.model import CLAIMS, STANDARD, WHOLE_AMOUNT, Rules, to_ddl
from rowtide.operators.conformed import live

DAILY_GRAIN = ("service_date", "claim_type", "claim_status")
SUMMARY_COLUMNS = (*DAILY_GRAIN, "billed_amount", "paid_amount")

# SQL expressions for a single claim's contribution to each total.
_CONTRIBUTIONS = {
    "total_claims": "1",
    "denied_count": "int(claim_status <=> 'DENIED')",
    "billed_claims": "int(billed_amount IS NOT NULL)",
    "billed_sum": "coalesce(billed_amount, 0)",
    "paid_claims": "int(paid_amount IS NOT NULL)",
    "paid_sum": "coalesce(paid_amount, 0)",
}


def _get_total_type(rules: Rules) -> str:
    return WHOLE_AMOUNT if rules.whole_amounts else MONEY_TOTAL_TYPE


def totals_schema(rules: Rules = STANDARD) -> str:
    """Return the DDL schema of the stored daily totals."""
    column_defs = [
        f"{name} {_get_total_type(rules) if name.endswith('_sum') else 'bigint'}"
        for name in _CONTRIBUTIONS
    ]
    return ", ".join([to_ddl(CLAIMS.pick(*DAILY_GRAIN)), *column_defs])


def _sum_contributions() -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in _CONTRIBUTIONS]


def aggregate_totals(
    claims: DataFrame, grain: Sequence[str] = DAILY_GRAIN, retracted: str = "false"
) -> DataFrame:
    """Aggregate claim totals by `grain`. Rows for which `retracted` is true are subtracted instead of added."""
    signed_exprs = [
        f"IF({retracted}, -{expr}, {expr}) AS {name}"
        for name, expr in _CONTRIBUTIONS.items()
    ]
    return (
        claims.selectExpr(*grain, *signed_exprs)
        .groupBy(*grain)
        .agg(*_sum_contributions())
    )


def report_measure_exprs(rules: Rules = STANDARD) -> list[str]:
    """Build the measure expressions over totals. Sums and the mean ignore nulls, and are null if all amounts are."""
    total_type = _get_total_type(rules)
    return [
        "total_claims",
        f"IF(billed_claims > 0, CAST(billed_sum AS {total_type}), NULL) AS total_billed",
        f"IF(paid_claims > 0, CAST(paid_sum AS {total_type}), NULL) AS total_paid",
        f"{ratio('paid_sum', 'paid_claims')} AS avg_paid",
        "denied_count",
        f"{percent('denied_count', 'total_claims')} AS denial_rate_pct",
    ]


def summarize(
    claims: DataFrame, grain: Sequence[str] = DAILY_GRAIN, rules: Rules = STANDARD
) -> DataFrame:
    """Compute the report measures for `claims` grouped by `grain`. Null grouping keys form their own groups."""
    return aggregate_totals(claims, grain).selectExpr(
        *grain, *report_measure_exprs(rules)
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the daily report by service date descending with nulls first, then by claim type and status."""
    return report.orderBy(
        desc_nulls_first("service_date"), "claim_type", "claim_status"
    )


def report_query(dynamic_relation: str, rules: Rules = STANDARD) -> str:
    """Build the view SQL for the daily report over the non-deleted rows of a dynamic claims table."""
    sums = ", ".join(f"sum({expr}) AS {name}" for name, expr in _CONTRIBUTIONS.items())
    totals_sql = f"SELECT {', '.join(DAILY_GRAIN)}, {sums} FROM {dynamic_relation} WHERE _deleted = false GROUP BY ALL"
    return sorted_report_query(
        f"(SELECT {', '.join([*DAILY_GRAIN, *report_measure_exprs(rules)])} FROM ({totals_sql}))"
    )


def sorted_report_query(report_relation: str) -> str:
    """Build the view SQL equivalent of `sort_report`."""
    return f"SELECT * FROM {report_relation} ORDER BY service_date DESC NULLS FIRST, claim_type, claim_status"


def build_monthly_rollup(conformed: DataFrame) -> DataFrame:
    """Roll up non-deleted claims by month, claim type and plan (`depth` 3), with subtotals and a grand total (0)."""
    grain = ["service_month", "claim_type", "plan_id"]
    totals = aggregate_totals(
        live(conformed).selectExpr(
            "*", f"{month_start('service_date')} AS service_month"
        ),
        grain,
    )
    depth = F.expr(f"int({len(grain)} - bit_count(grouping_id())) AS depth")
    return (
        totals.rollup(*grain)
        .agg(depth, *_sum_contributions())
        .selectExpr("depth", *grain, *report_measure_exprs())
    )


def pair_contributions(conformed: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the `old` and `new` report contributions for each change that is not older than its stored claim.

    A contribution is null if the claim is deleted or absent. `latest_changes` must have one row per `id`.
    """
    contribution = struct(SUMMARY_COLUMNS)
    stored = conformed.selectExpr(
        f"{CLAIMS.key} AS id",
        "source_ts AS stored_ts",
        f"IF(_deleted = false, {contribution}, NULL) AS old",
    )
    incoming = latest_changes.selectExpr(
        "id", "source_ts", f"IF(cdc_op = 'DELETE', NULL, {contribution}) AS new"
    )
    return (
        incoming.join(stored, "id", "left")
        .filter("stored_ts IS NULL OR source_ts >= stored_ts")
        .select("old", "new")
    )


def compute_deltas(contribution_pairs: DataFrame) -> DataFrame:
    """Compute deltas to the daily totals by retracting each `old` contribution and adding each `new` one."""
    exploded = contribution_pairs.filter("NOT old <=> new").selectExpr(
        "posexplode(array(old, new)) AS (side, claim)"
    )
    return aggregate_totals(
        exploded.filter("claim IS NOT NULL").selectExpr("claim.*", "side"),
        retracted="side = 0",
    )


def apply_deltas(stored_totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add the output of `compute_deltas` to the stored daily totals, dropping groups that become empty."""
    return (
        stored_totals.unionByName(deltas)
        .groupBy(*DAILY_GRAIN)
        .agg(*_sum_contributions())
        .filter("total_claims > 0")
    )


def get_changed_groups(deltas: DataFrame, updated_totals: DataFrame) -> DataFrame:
    """Return groups whose count, billed or paid total changed, with their deltas and updated values (0 if empty)."""
    group_key = f"{struct(DAILY_GRAIN)} AS grain"
    changed = deltas.filter(
        "total_claims <> 0 OR billed_sum <> 0 OR paid_sum <> 0"
    ).selectExpr(
        group_key,
        "total_claims AS delta_claims",
        f"CAST(billed_sum AS {MONEY_TOTAL_TYPE}) AS delta_billed",
        f"CAST(paid_sum AS {MONEY_TOTAL_TYPE}) AS delta_paid",
    )
    return changed.join(
        updated_totals.selectExpr(group_key, "total_claims", "billed_sum", "paid_sum"),
        "grain",
        "left",
    ).selectExpr(
        "grain.*",
        "delta_claims",
        "delta_billed",
        "delta_paid",
        "coalesce(total_claims, 0) AS total_claims",
        f"CAST(coalesce(billed_sum, 0) AS {MONEY_TOTAL_TYPE}) AS total_billed",
        f"CAST(coalesce(paid_sum, 0) AS {MONEY_TOTAL_TYPE}) AS total_paid",
    )
