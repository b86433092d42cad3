"""Sketch-based estimates must stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from rowtide.plans import monitoring, reporting
from tests.builders import collect_sorted, write_tables
from tests.comparison import STATEMENTS, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, num_key_columns):
    rows = [tuple(row.values()) for row in rows.to_pylist()]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_approx_distinct_members(spark, data_dir):
    estimates = index_by_key(
        reporting.approx_distinct_members(spark, data_dir).toArrow(), 3
    )
    exact = index_by_key(run_sql(STATEMENTS["exact_distinct_members"], data_dir), 3)
    assert estimates == {
        key: (claims, pytest.approx(members, rel=0.05))
        for key, (claims, members) in exact.items()
    }


def test_approx_changed_keys(spark, data_dir):
    estimates = index_by_key(
        monitoring.approx_changed_keys(spark, data_dir).toArrow(), 2
    )
    exact = index_by_key(run_sql(STATEMENTS["exact_changed_keys"], data_dir), 2)
    assert estimates == {
        key: pytest.approx(counts, rel=0.05) for key, counts in exact.items()
    }


def test_approx_hot_keys(spark, data_dir):
    estimates = index_by_key(monitoring.approx_hot_keys(spark, data_dir).toArrow(), 2)
    exact = index_by_key(run_sql(STATEMENTS["exact_key_counts"], data_dir), 2)
    assert estimates.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    }
    for key, (estimate, total) in estimates.items():
        assert exact[key] == (pytest.approx(estimate, abs=0.001 * total), total)
        assert exact[key][0] >= 0.005 * total


def test_approx_paid_quantiles(spark, data_dir):
    estimates = index_by_key(
        reporting.approx_paid_quantiles(spark, data_dir).toArrow(), 2
    )
    exact = index_by_key(run_sql(STATEMENTS["sorted_payments"], data_dir), 2)
    assert estimates.keys() == exact.keys()
    for key, (count, *quantiles) in estimates.items():
        (payments,) = exact[key]
        assert count == len(payments)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(payments, value) + 1, bisect_right(payments, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_paid_quantiles_preserve_eighteen_digit_decimal_precision(spark, tmp_path):
    amounts = [Decimal("9999999999999999.97"), Decimal("9999999999999999.99")]
    approved_claim = {"claim_status": "APPROVED", "_deleted": False}
    rows = [
        approved_claim | {"claim_id": str(amount), "paid_amount": amount}
        for amount in amounts
    ]
    quantiles_df = reporting.approx_paid_quantiles(
        spark, write_tables(tmp_path, conformed_claims=rows)
    )
    assert collect_sorted(quantiles_df, "p50", "p99") == [tuple(amounts)]
