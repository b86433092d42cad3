"""Example-based tests for history, finance, audit and reconciliation jobs, covering ties, nulls and boundaries."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from rowtide.plans import history, monitoring, reporting
from tests.builders import (
    CLAIMS_TOPIC,
    at,
    change,
    log,
    staged,
    collect_sorted,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60
MEMBERS_TOPIC = "cdc.public.members"
PROVIDERS_TOPIC = "cdc.public.providers"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the input tables and runs a job, forwarding extra positional arguments."""
    return lambda job, *job_args, **tables: job(
        spark, write_tables(tmp_path, **tables), *job_args
    )


def status(op, minutes, claim_status, claim_id="C1", **fields):
    return change(op, minutes, claim_id, claim_status=claim_status, **fields)


def claim(claim_id, paid=None, **columns):
    """Build a source or conformed claim row, with `_deleted` defaulting to False."""
    return {
        "claim_id": claim_id,
        "paid_amount": None if paid is None else Decimal(paid),
        "_deleted": False,
    } | columns


def day(offset):
    return at(offset * MINUTES_PER_DAY).date()


def test_version_history_skips_noop_updates_and_keeps_zero_duration_versions(run):
    records = log(
        status("c", 1, None),
        status("u", 2, None),
        status("u", 3, "A"),
        status("u", 3, "B"),
        status("u", None, "untimed"),
        status("c", 5, "B"),
        status("d", 4, "B"),
    )
    versions_df = run(
        history.claim_version_history, topic_records=records + records[2:3]
    )
    assert collect_sorted(
        versions_df,
        "version_no",
        "claim_status",
        "valid_from",
        "valid_to",
        "ended_by_delete",
    ) == [
        (1, None, at(1), at(3), False),
        (2, "A", at(3), at(3), False),
        (3, "B", at(3), at(4), True),
        (4, "B", at(5), None, False),
    ]


def test_claims_as_of_includes_late_arrivals_and_excludes_changes_at_cutoff(run):
    staging = [
        staged("INSERT", 1, key, claim_status="staged")
        for key in ("tie", "boundary", "gone")
    ]
    on_time = (
        status("u", 1, "log", "tie"),
        status("u", 3, "log", "boundary"),
        change("d", 2, "gone"),
    )
    records = log(*on_time, status("c", 2, "log", "late"))
    claims_df = run(
        history.claims_as_of,
        at(3),
        staging_claims=[*staging, staged("INSERT", None)],
        topic_records=records,
    )
    assert collect_sorted(claims_df, "claim_id", "claim_status", "arrived_later") == [
        ("boundary", "staged", False),
        ("late", "log", True),
        ("tie", "log", False),
    ]


def test_net_changes_omit_reverted_changes_and_use_half_open_interval(run):
    records = log(
        *(status("c", 1, "A", key) for key in ("back", "moved", "removed")),
        *(status("u", 10, "B", key) for key in ("back", "moved", "brief")),
        *(change("d", 15, key) for key in ("removed", "brief")),
        status("u", 19, "A", "back"),
        status("u", 20, "C", "moved"),
        status("u", 11, None, "new"),
    )
    net_changes_df = run(
        history.claim_net_changes, None, at(10), at(20), topic_records=records
    )
    assert collect_sorted(
        net_changes_df, "claim_id", "net_op", "changes", "old_status", "new_status"
    ) == [
        ("moved", "UPDATE", 1, "A", "B"),
        ("new", "INSERT", 1, None, None),
        ("removed", "DELETE", 1, "A", None),
    ]


def test_transition_duration_is_measured_from_when_status_was_entered(run):
    c1_changes = (
        status("c", 0, "PENDING"),
        status("u", 60, "PENDING"),
        status("u", 120, None),
        change("d", 150),
    )
    c2_changes = status("c", 0, "PENDING", "C2"), status("u", 0, "pending", "C2")
    assert collect_sorted(
        run(
            history.claim_status_transitions,
            topic_records=log(*c1_changes, *c2_changes),
        )
    ) == [
        ("(none)", "(deleted)", 1, 1, 0.5, 1.0),
        ("PENDING", "(none)", 1, 1, 2.0, 0.5),
        ("PENDING", "pending", 1, 1, 0.0, 0.5),
    ]


def test_turnaround_is_measured_from_first_insert_to_first_decision(run):
    records = log(
        status("c", 0, "APPROVED", "at once"),
        *(status(*event, "slow") for event in [("u", 0, "APPROVED"), ("c", 1, None)]),
        *(
            status(*event, "slow")
            for event in [("u", 3, "DENIED"), ("u", 4, "APPROVED")]
        ),
        *(
            status(*event, "withdrawn")
            for event in [("c", 0, "PENDING"), ("d", 1, "APPROVED")]
        ),
        status("u", 0, "DENIED", "never inserted"),
    )
    assert collect_sorted(
        run(history.adjudication_turnaround, topic_records=records)
    ) == [(date(2024, 10, 1), None, 3, 2, 1, 0, 120_000)]


def test_backlog_is_measured_at_end_of_day_including_days_without_changes(run):
    records = log(
        status("c", 0, "PENDING", billed_amount=10),
        status("u", 2 * MINUTES_PER_DAY, "APPROVED", billed_amount=10),
        status("c", MINUTES_PER_DAY - 1, "APPEALED", "unbilled"),
        status("c", 5, "PENDING", "same day"),
        status("u", 6, "DENIED", "same day"),
    )
    assert collect_sorted(
        run(history.pending_backlog_daily, topic_records=records)
    ) == [
        (day(0), 2, 10, 2, 0),
        (day(1), 2, 10, 0, 0),
        (day(2), 1, 0, 0, 1),
    ]


def test_provider_and_member_are_joined_as_of_submission_time_inclusive(run):
    claims = log(
        *(
            change("c", minutes, f"C{minutes}", provider_npi="P", member_id="M")
            for minutes in (1, 2, 4)
        )
    )
    provider_changes = [
        change("u", minutes, provider_npi="P", network_flag=flag)
        for minutes, flag in ((2, "IN"), (5, "OUT"))
    ]
    member_changes = [
        change(op, minutes, member_id="M", plan_id="gold")
        for op, minutes in (("c", 0), ("d", 3))
    ]
    records = (
        claims
        + log(*provider_changes, topic=PROVIDERS_TOPIC)
        + log(*member_changes, topic=MEMBERS_TOPIC)
    )
    enriched_df = run(history.network_status_at_submission, topic_records=records)
    assert collect_sorted(
        enriched_df,
        "claim_id",
        "provider_found",
        "network_flag",
        "member_found",
        "member_plan_id",
    ) == [
        ("C1", False, None, True, "gold"),
        ("C2", True, "IN", True, "gold"),
        ("C4", True, "IN", False, None),
    ]


def test_delete_without_source_timestamp_falls_back_to_ingestion_time(run):
    time_columns = {
        "service_date": day(1),
        "source_ts": at(0),
        "ingested_at": at(3 * MINUTES_PER_DAY),
    }
    rows = [
        claim("audited", 5, cdc_op="DELETE", _deleted=True, **time_columns),
        claim("flagged", cdc_op="UPDATE", _deleted=True, **time_columns),
        claim("unknown", cdc_op="DELETE", _deleted=None),
    ]
    deleted_df = run(history.deleted_claims_audit, conformed_claims=rows)
    assert collect_sorted(
        deleted_df, "claim_id", "time_basis", "days_after_service", "was_paid"
    ) == [
        ("audited", "source", -1, True),
        ("flagged", "ingest", 2, False),
    ]


def test_ledger_reverses_deleted_payments_against_previous_plan_and_excludes_opening_balances(
    run,
):
    records = log(
        change("c", 0, paid_amount=10, plan_id="A"),
        change("u", 1, paid_amount=4, plan_id="A"),
        change("d", MINUTES_PER_DAY, paid_amount=4, plan_id="B"),
        change("u", 0, "midway", paid_amount=50),
        change("u", 1, "midway", paid_amount="unreadable"),
    )
    assert collect_sorted(
        run(reporting.payment_movement_ledger, topic_records=records)
    ) == [
        (day(0), None, 1, 0, -50, -50),
        (day(0), "A", 2, 10, -6, 4),
        (day(1), "A", 1, 0, -4, -4),
    ]


def test_member_months_require_coverage_on_first_day_of_month(run):
    effective_dates = {"M1": date(2024, 6, 1), "M2": date(2024, 6, 2), "M3": None}
    members = [
        {"member_id": key, "plan_id": "A", "effective_date": start}
        for key, start in effective_dates.items()
    ]
    claims = [
        claim(key, 30, member_id=key, plan_id="other", service_date=date(2024, 6, 30))
        for key in effective_dates
    ]
    costs_df = run(
        reporting.plan_member_month_cost, members=members, conformed_claims=claims
    )
    assert collect_sorted(costs_df.filter("service_month >= '2024-05-01'")) == [
        ("A", date(2024, 5, 1), 0, 0, 0, None, None),
        ("A", date(2024, 6, 1), 1, 1, 30, 30.0, 1000.0),
        ("A", date(2024, 7, 1), 2, 0, 0, 0.0, 0.0),
    ]


REPORTED_CLAIMS = [
    claim(
        "prompt", 100, service_date=date(2024, 11, 30), created_at=datetime(2024, 11, 1)
    ),
    claim(
        "late",
        50,
        service_date=date(2024, 11, 30),
        created_at=datetime(2025, 1, 31, 23, 59),
    ),
    claim(
        "after valuation",
        7,
        service_date=date(2024, 11, 30),
        created_at=datetime(2025, 2, 1),
    ),
    claim(
        "before service",
        7,
        service_date=date(2024, 11, 1),
        created_at=datetime(2024, 10, 31),
    ),
    claim("recent", 10, service_date=date(2025, 1, 1), created_at=datetime(2025, 1, 2)),
]


def test_lag_triangle_counts_calendar_months_and_fills_empty_cells(run):
    assert collect_sorted(
        run(reporting.claim_lag_triangle, claims=REPORTED_CLAIMS)
    ) == [
        (None, date(2024, 11, 1), 0, 1, 100, 1, 100),
        (None, date(2024, 11, 1), 1, 0, 0, 1, 100),
        (None, date(2024, 11, 1), 2, 1, 50, 2, 150),
        (None, date(2025, 1, 1), 0, 1, 10, 1, 10),
    ]


def test_reserve_applies_historical_development_factors_to_recent_months(run):
    assert collect_sorted(
        run(reporting.unreported_claims_reserve, claims=REPORTED_CLAIMS)
    ) == [
        (None, date(2024, 11, 1), 2, 150, 1.0, 150.0),
        (None, date(2025, 1, 1), 0, 10, 1.5, 15.0),
    ]


def test_cost_rank_breaks_ties_by_member_id_and_share_is_null_for_zero_total(run):
    payments = [
        ("A", "M2", 30),
        ("A", "M1", 40),
        ("A", "M1", -10),
        ("A", "M3", None),
        (None, "M1", 0),
    ]
    rows = [
        claim(str(index), paid, plan_id=plan, member_id=member, service_date=day(0))
        for index, (plan, member, paid) in enumerate(payments)
    ]
    members_df = run(reporting.high_cost_members, conformed_claims=rows)
    assert collect_sorted(
        members_df, "plan_id", "cost_rank", "member_id", "paid_share"
    ) == [
        (None, 1, "M1", None),
        ("A", 1, "M1", 0.5),
        ("A", 2, "M2", 0.5),
        ("A", 3, "M3", 0.0),
    ]


def test_offset_audit_distinguishes_gaps_from_redeliveries(run):
    records = [
        record
        for offset in (3, 4, 4, 6, 10)
        for record in log(None, first_offset=offset)
    ]
    records.append(records[0] | {"partition_no": 1})
    assert collect_sorted(
        run(monitoring.partition_offset_audit, topic_records=records)
    ) == [
        (CLAIMS_TOPIC, 0, 5, 4, 1, 3, 11, 2, 4, 3),
        (CLAIMS_TOPIC, 1, 1, 1, 0, 3, 4, 0, 0, 0),
    ]


def test_out_of_order_audit_ignores_equal_and_null_timestamps(run):
    records = log(
        *(change("u", minutes) for minutes in (5, 5, 3, None)),
        change("u", 2, "C2"),
        change("d", 1, "C2"),
    )
    out_of_order_df = run(monitoring.out_of_order_audit, topic_records=records)
    assert collect_sorted(
        out_of_order_df, "offset_no", "behind_ms", "arrived_last"
    ) == [(2, 120_000, False), (5, 60_000, True)]


def test_op_sequence_anomalies_exclude_duplicates_and_first_event(run):
    events = [("d", 1), ("d", 1), ("d", 2), ("r", 3), ("c", 3), ("d", 4), ("c", 5)]
    anomalies_df = run(
        monitoring.op_sequence_anomalies,
        topic_records=log(*(change(*event) for event in events)),
    )
    assert collect_sorted(anomalies_df, "offset_no", "anomaly", "previous_op") == [
        (2, "double_delete", "DELETE"),
        (3, "change_after_delete", "DELETE"),
        (4, "insert_on_live", "SNAPSHOT"),
    ]


def test_polling_captures_only_last_change_per_interval(run):
    records = log(
        change("c", 0), change("u", 4), change("u", 5), change("d", 9), change("r", 20)
    )
    assert collect_sorted(
        run(monitoring.polling_blind_spots, topic_records=records)
    ) == [("claims", day(0), 4, 1, 2, 1, 0.75)]


def test_replica_reconciliation_uses_exact_null_safe_comparison(run):
    source = [
        claim("same"),
        claim("differs", 1, claim_status="DENIED"),
        claim("deleted"),
        claim("unseen"),
    ]
    staging = [
        staged("INSERT", 1, key) for key in ("same", "differs", "deleted", "same ")
    ]
    records = log(status("u", 1, "denied", "differs"), change("d", 2, "deleted"))
    findings_df = run(
        monitoring.source_replica_reconcile,
        claims=source,
        staging_claims=staging,
        topic_records=records,
    )
    assert collect_sorted(
        findings_df, "id", "finding", "differing_columns", "replica_ts"
    ) == [
        ("deleted", "missing", "", at(2)),
        ("differs", "different", "paid_amount,claim_status", at(1)),
        ("same ", "extra", "", at(1)),
        ("unseen", "missing", "", None),
    ]


def test_control_totals_match_null_groups_and_count_a_missing_side_as_zero(run):
    conformed = [
        claim("C1", 5),
        claim("hidden", 9, _deleted=None),
        claim("extra", 2, claim_type="dental"),
    ]
    totals_df = run(
        monitoring.control_totals_reconcile,
        claims=[claim("C1", 5)],
        conformed_claims=conformed,
    )
    assert collect_sorted(
        totals_df, "claim_type", "source_claims", "claims_gap", "paid_gap", "balanced"
    ) == [
        (None, 1, 0, 0, True),
        ("dental", 0, -1, -2, False),
    ]


def test_conformed_dynamic_divergence_reports_each_finding_type(run):
    conformed = [
        *map(claim, ("agrees", "ghost", "delete_pending", "stale")),
        claim("stuck_deleted", _deleted=None),
    ]
    staging = [
        *(
            staged("UPDATE", 1, key)
            for key in ("agrees", "not_merged", "stuck_deleted")
        ),
        staged(None, 1, "delete_pending"),
        staged("UPDATE", 1, "stale", paid_amount=0),
        staged("DELETE", 1, "never merged"),
    ]
    findings_df = run(
        monitoring.conformed_dynamic_divergence,
        conformed_claims=conformed,
        staging_claims=staging,
    )
    expected = ["delete_pending", "ghost", "not_merged", "stale", "stuck_deleted"]
    assert collect_sorted(findings_df, "claim_id", "finding") == list(
        zip(expected, expected)
    )
