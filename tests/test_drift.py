"""Tests for the change log's field inventory. All change events are synthetic."""

from collections import Counter
from contextlib import nullcontext

from rowtide.operators import drift
from rowtide.sources.scratch import written
from tests.builders import (
    LARGE_TABLE_CONF,
    at,
    change,
    configured,
    create_df,
    log,
    collect_sorted,
)


def count_exploded_rows(plan) -> int:
    """Return the total number of rows output by the Generate nodes of an executed plan."""
    node_row_count = (
        plan.metrics().apply("numOutputRows").value()
        if plan.nodeName() == "Generate"
        else 0
    )
    children = plan.children()
    return node_row_count + sum(
        count_exploded_rows(children.apply(i)) for i in range(children.size())
    )


def test_ids_with_same_schemas_are_grouped_before_explode(spark, monkeypatch):
    # Keep the result lazy so its plan metrics can be read. Its scratch tables must therefore outlive the call.
    monkeypatch.setattr(drift, "written", lambda df: df, raising=False)
    monkeypatch.setattr(
        drift, "working_tables", lambda session: nullcontext(written), raising=False
    )
    fields = {f"field_{i}": i for i in range(20)}
    records = log(*(change("c", i, f"C{i}", **fields) for i in range(500)))
    with configured(spark, LARGE_TABLE_CONF):
        inventory_df = drift.build_field_inventory(
            create_df(spark, "topic_records", records)
        )
        assert [(row["changes"], row["ids"]) for row in inventory_df.collect()] == [
            (500, 500)
        ] * 21
    assert (
        0 < count_exploded_rows(inventory_df._jdf.queryExecution().executedPlan()) < 100
    )


def test_id_with_multiple_schemas_is_counted_once(spark):
    schema_counts = {
        "C1": 1,
        "C2": 2,
        "C3": 2,
        "C4": 32,
        "C5": 33,
        "C6": 100,
        "C7": 100,
    }
    changes = [
        (claim_id, i) for claim_id, count in schema_counts.items() for i in range(count)
    ]
    records = log(
        *(change("u", i, claim_id, **{f"field_{i}": 1}) for claim_id, i in changes)
    )
    expected = [
        (
            "claims",
            "claim_id",
            "string",
            len(changes),
            len(schema_counts),
            at(0),
            at(99),
            True,
        )
    ]
    for i, id_count in Counter(i for _, i in changes).items():
        expected.append(
            ("claims", f"field_{i}", "number", id_count, id_count, at(i), at(i), False)
        )
    redelivered_df = create_df(spark, "topic_records", records + records[::3])
    assert collect_sorted(drift.build_field_inventory(redelivered_df)) == sorted(
        expected
    )
