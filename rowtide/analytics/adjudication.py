"""Claim adjudication metrics, based on history that is only available in the change log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.measures import MONEY_TOTAL_TYPE
from rowtide.functions.sql import is_in, struct
from rowtide.functions.times import millis_between, month_start
from rowtide.model import FEED, MEMBERS, PROVIDERS, Feed, TableSpec
from rowtide.operators.quantiles import percentile_expr, rank_values
from rowtide.operators.records import (
    ARRIVAL_ORDER,
    SOURCE_ORDER,
    get_claim_timeline,
    decode_table_changes,
)
from rowtide.operators.rows import earliest_per_key, latest_per_key
from rowtide.operators.sequence import (
    as_of_join,
    with_window_measures,
    min_before,
    previous,
)

DECIDED = is_in("claim_status", ["APPROVED", "DENIED"])
UNDECIDED = is_in("claim_status", ["PENDING", "IN_REVIEW", "APPEALED"])


def compute_status_transitions(records: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Count claim state transitions and compute the average time spent in the source state.

    A state is a claim status, '(none)' or '(deleted)'. Events that leave the state unchanged, including redelivered
    duplicates, are not transitions and do not reset the time in state.
    """
    state_expr = "IF(cdc_op = 'DELETE', '(deleted)', coalesce(claim_status, '(none)'))"
    states = get_claim_timeline(records, "claim_status", feed=feed).selectExpr(
        "id", *SOURCE_ORDER, f"{state_expr} AS to_state"
    )
    state_pairs = with_window_measures(
        states, ["id"], SOURCE_ORDER, from_state=previous("to_state")
    )
    transitions = state_pairs.filter("NOT from_state <=> to_state")
    return (
        with_window_measures(
            transitions, ["id"], SOURCE_ORDER, since=previous("source_ts")
        )
        .filter("from_state IS NOT NULL")
        .groupBy("from_state", "to_state")
        .agg(
            expr("count(*) AS transitions"),
            expr("count(DISTINCT id) AS claims"),
            expr(
                f"avg({millis_between('since', 'source_ts')}) / 3600000 AS avg_wait_hours"
            ),
        )
        .selectExpr(
            "*",
            "transitions / sum(transitions) OVER (PARTITION BY from_state) AS from_share",
        )
    )


def compute_turnaround_times(records: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Summarize turnaround times by submission month and claim type.

    Turnaround is the time from a claim's first INSERT to the first decision at or after that INSERT.
    """
    decision_expr = f"IF(cdc_op <> 'DELETE' AND {DECIDED}, claim_status, NULL)"
    events = get_claim_timeline(
        records, "claim_status", "claim_type", feed=feed
    ).selectExpr(
        "id",
        *SOURCE_ORDER,
        "claim_type",
        "cdc_op = 'INSERT' AS submits",
        f"{decision_expr} AS verdict",
    )
    submission_expr = f"IF(submits, {struct([*SOURCE_ORDER, 'claim_type'])}, NULL)"
    claims = (
        with_window_measures(
            events.filter("submits OR verdict IS NOT NULL"),
            ["id"],
            SOURCE_ORDER,
            earlier=min_before(submission_expr),
        )
        .filter("submits OR earlier IS NOT NULL")
        .groupBy("id")
        .agg(
            expr(f"min({submission_expr}) AS submission"),
            expr(
                f"min({struct([*SOURCE_ORDER, 'verdict'])}) FILTER (WHERE verdict IS NOT NULL) AS decision"
            ),
        )
        .selectExpr(
            f"{month_start('submission.source_ts')} AS submitted_month",
            "submission.claim_type",
            "decision.verdict",
            f"{millis_between('submission.source_ts', 'decision.source_ts')} AS wait_ms",
        )
    )
    group_columns = ["submitted_month", "claim_type"]
    ranked_durations = rank_values(
        claims,
        group_columns,
        "wait_ms",
        "count(*) AS claims",
        "count_if(verdict = 'DENIED') AS denials",
    )
    return ranked_durations.groupBy(*group_columns).agg(
        expr("sum(claims) AS submitted"),
        expr("sum(frequency) AS decided"),
        expr("sum(denials) AS denied_first"),
        expr(f"{percentile_expr('wait_ms', 50)} AS median_ms"),
        expr(f"{percentile_expr('wait_ms', 90)} AS p90_ms"),
    )


def compute_daily_backlog(records: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Compute the end-of-day count and billed amount of undecided claims, including days with no activity.

    Only the latest change per claim and day is kept, so every window is bounded by the number of days. The backlog is
    a running total of daily deltas, which avoids generating a row for each day that a claim stays open.
    """
    is_open_expr = f"(cdc_op <> 'DELETE' AND {UNDECIDED}) IS TRUE"
    changes = get_claim_timeline(
        records, "claim_status", "billed_amount", feed=feed
    ).selectExpr(
        "id",
        "date(source_ts) AS day",
        *SOURCE_ORDER,
        f"int({is_open_expr}) AS is_open",
        f"IF({is_open_expr}, coalesce(billed_amount, 0), 0) AS billed",
    )
    claim_window = "OVER (PARTITION BY id ORDER BY day)"
    claim_deltas = latest_per_key(changes, ["id", "day"], SOURCE_ORDER).selectExpr(
        "day",
        f"is_open - lag(is_open, 1, 0) {claim_window} AS move",
        f"billed - lag(billed, 1, 0) {claim_window} AS billed",
    )
    daily_deltas = claim_deltas.groupBy("day").agg(
        expr("count_if(move > 0) AS opened"),
        expr("count_if(move < 0) AS closed"),
        expr("sum(billed) AS billed"),
    )
    return (
        daily_deltas.selectExpr(
            "*",
            "sum(opened - closed) OVER (ORDER BY day) AS open_claims",
            "sum(billed) OVER (ORDER BY day) AS open_billed",
            "coalesce(date_sub(lead(day) OVER (ORDER BY day), 1), day) AS quiet_until",
        )
        .selectExpr("*", "explode(sequence(0, datediff(quiet_until, day))) AS days_on")
        .selectExpr(
            "date_add(day, days_on) AS backlog_date",
            "open_claims",
            f"CAST(open_billed AS {MONEY_TOTAL_TYPE}) AS open_billed",
            "IF(days_on = 0, opened, 0) AS opened",
            "IF(days_on = 0, closed, 0) AS closed",
        )
    )


def enrich_claims_at_submission(records: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Join each claim's first INSERT to the provider's network status and the member's plan as of that time."""

    def get_versions(spec: TableSpec, column: str) -> DataFrame:
        return decode_table_changes(records, spec, spec.pick(column), feed).selectExpr(
            f"id AS {spec.key}",
            *SOURCE_ORDER,
            "cdc_op <> 'DELETE' AS live",
            f"IF(live, {column}, NULL) AS {column}",
        )

    inserts = get_claim_timeline(
        records, "provider_npi", "member_id", feed=feed
    ).filter("cdc_op = 'INSERT'")
    claims = earliest_per_key(inserts, ["id"], SOURCE_ORDER).select(
        "id", "source_ts", "provider_npi", "member_id"
    )
    providers = get_versions(PROVIDERS, "network_flag")
    members = get_versions(MEMBERS, "plan_id")
    claims = as_of_join(
        claims, providers, "provider_npi", "source_ts", ARRIVAL_ORDER, "provider"
    )
    claims = as_of_join(
        claims, members, "member_id", "source_ts", ARRIVAL_ORDER, "member"
    )
    return claims.selectExpr(
        "id AS claim_id",
        "source_ts AS submitted_at",
        "provider_npi",
        "member_id",
        "provider.live IS TRUE AS provider_found",
        "member.live IS TRUE AS member_found",
        "provider.network_flag",
        "member.plan_id AS member_plan_id",
    )
