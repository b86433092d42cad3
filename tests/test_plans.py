"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from rowtide.operators import capture, log_audits, summary
from rowtide.operators.conformed import build_dynamic_claims, live
from rowtide.operators.records import get_claim_timeline
from rowtide.plans import integrity, reporting
from rowtide.plans.inputs import read_table
from tests.builders import NOW, get_physical_plan


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample_dir(request, samples) -> str:
    """Return the sample directory for each scale factor, since plans must not depend on input size."""
    return str(samples / request.param)


def get_plan(df) -> str:
    plan = get_physical_plan(df)
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)
    return plan


def test_claim_timeline_pushes_down_topic_filter_and_parses_once(spark, sample_dir):
    changes_df = get_claim_timeline(
        read_table(spark, sample_dir, "topic_records"), "paid_amount"
    )
    plan = get_plan(changes_df.filter("paid_amount > 0 AND cdc_op = 'UPDATE'"))
    assert "EqualTo(topic,cdc.public.claims)" in plan
    assert plan.count("columnNameOfCorruptRecord") == 1
    assert "Exchange" not in plan and "msg_key" not in plan


def test_envelope_timestamp_filter_is_pushed_down(spark, sample_dir):
    plan = get_plan(
        capture.row_changes(
            capture.since(read_table(spark, sample_dir, "change_envelopes"), NOW)
        )
    )
    assert "GreaterThanOrEqual(source_info.ts_ms," in plan


def test_daily_report_aggregates_before_both_shuffles(spark, sample_dir):
    claims_df = live(
        build_dynamic_claims(
            read_table(spark, sample_dir, "staging_claims"), summary.SUMMARY_COLUMNS
        )
    )
    plan = get_plan(summary.summarize(claims_df))
    assert (
        len(re.findall(r"Exchange \(\d+\)\s+\+- \w+Aggregate", plan))
        == len(re.findall(r"Exchange \(", plan))
        == 2
    )


def test_offset_audit_prunes_payload_columns(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("rowtide.operators.sequence.checkpointed", lambda df: df)
    plan = get_plan(
        log_audits.find_offset_gaps(read_table(spark, sample_dir, "topic_records"))
    )
    assert "ReadSchema: struct<topic:string,partition_no:int,offset_no:bigint>" in plan


@pytest.mark.parametrize(
    "job", [reporting.high_cost_members, integrity.claim_audit_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"Exchange \(\d+\)[\s:]+\+- WindowGroupLimit", get_plan(job(spark, sample_dir))
    )
