"""Tests for the daily report, its catalog registration, and the calculations used by other reports."""

from datetime import date
from decimal import Decimal

from rowtide import LEGACY
from rowtide.functions.measures import percent
from rowtide.functions.times import age_in_years, millis_between
from rowtide.operators import summary
from rowtide.plans import conformed, warehouse
from rowtide.sources.store import StoredTable
from tests.builders import at, create_df, staged, collect_sorted, write_tables
from tests.comparison import assert_same_rows


def test_report_is_published_newest_first_and_excludes_deleted_claims(spark, tmp_path):
    approved = {
        "service_date": "2024-01-10",
        "claim_status": "APPROVED",
        "billed_amount": 10.5,
    }
    rows = [
        *(
            staged("INSERT", 1, f"A{paid}", paid_amount=paid, **approved)
            for paid in (10, 0, None)
        ),
        staged("UPDATE", 1, "denied", service_date="2024-01-11", claim_status="DENIED"),
        staged("UPDATE", 1, "undated"),
        staged("INSERT", 1, "gone", **approved),
        staged("DELETE", 2, "gone"),
    ]
    data_dir = write_tables(tmp_path, staging_claims=rows)
    report_df = warehouse.daily_claim_summary(spark, data_dir, view="claims_by_day")
    expected = [
        (None, None, None, 1, None, None, None, 0, 0.0),
        (date(2024, 1, 11), None, "DENIED", 1, None, None, None, 1, 100.0),
        (
            date(2024, 1, 10),
            None,
            "APPROVED",
            3,
            Decimal("31.50"),
            Decimal("10.00"),
            5.0,
            0,
            0.0,
        ),
    ]
    assert (
        report_df.collect()
        == spark.sql("SELECT * FROM claims_by_day").collect()
        == expected
    )
    assert (
        warehouse.daily_claim_summary(spark, data_dir, rules=LEGACY)
        .collect()[-1]
        .total_billed
        == 33
    )


def test_bootstrap_rerun_does_not_drop_or_duplicate_rows(
    spark, awkward_dir, tmp_path, output
):
    counts = collect_sorted(warehouse.warehouse_bootstrap(spark, awkward_dir, output))
    assert (
        collect_sorted(warehouse.warehouse_bootstrap(spark, awkward_dir, output))
        == counts
    )
    assert (
        collect_sorted(
            warehouse.warehouse_bootstrap(spark, write_tables(tmp_path), output)
        )
        == counts
    )
    assert_same_rows(
        spark.table("ANALYTICS.DAILY_CLAIM_SUMMARY"),
        warehouse.daily_claim_summary(spark, awkward_dir),
    )


def test_incremental_totals_match_full_recompute(spark, awkward_dir, output):
    warehouse.summary_incremental_update(spark, awkward_dir, output)
    totals_df = StoredTable(spark, f"{output}/daily_totals").read()
    assert_same_rows(
        totals_df,
        summary.aggregate_totals(conformed.stream_conformed_merge(spark, awkward_dir)),
    )


def test_percent_rounds_half_up(spark):
    df = create_df(
        spark,
        "part bigint, whole bigint",
        [(0, 0), (1, 3), (29, 20_000), (201, 20_000)],
    )
    assert [
        value for _, value in collect_sorted(df, "part", percent("part", "whole"))
    ] == [None, 33.33, 0.15, 1.01]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    days = [date(2000, 2, 28), date(2023, 2, 28), date(2023, 3, 1), date(2024, 2, 29)]
    df = create_df(
        spark, "born date, day date", [(date(2000, 2, 29), day) for day in days]
    )
    assert collect_sorted(df, "day", age_in_years("born", "day")) == list(
        zip(days, [None, 22, 23, 24])
    )


def test_millis_between_floors_negative_intervals(spark):
    df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", [(at(0), at(-0.00001))])
    assert collect_sorted(df, millis_between("a", "b"), millis_between("b", "a")) == [
        (-1, 0)
    ]
