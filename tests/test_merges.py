"""Tests for each branch of the staging and conformed merges, and for reruns of the jobs that use them."""

import json
import random
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from rowtide import CLAIMS, LEGACY, STANDARD, Field
from rowtide.operators.conformed import build_merge_source, merge_conformed
from rowtide.operators.records import decode_changes
from rowtide.operators.source_writes import update_where
from rowtide.operators.staging import merge_by_arrival, merge_by_source_time
from rowtide.plans import conformed, source
from rowtide.plans.inputs import read_table
from rowtide.sources.scratch import checkpointed
from rowtide.sources.store import StoredTable
from tests.builders import (
    NOW,
    at,
    change,
    create_df,
    log,
    staged,
    collect_sorted,
    write_tables,
)
from tests.comparison import assert_same_rows

LATER = datetime(2025, 4, 1)


def random_changes(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.choice("cuudr"), rng.choice([None, *range(6)]), f"C{rng.randrange(60)}")
        for _ in range(300)
    ]


def merge_in_batches(spark, merge_fn, existing_rows, batches):
    staging_df = create_df(spark, "staging_claims", existing_rows)
    for records in batches:
        staging_df = checkpointed(
            merge_fn(
                staging_df,
                decode_changes(create_df(spark, "topic_records", records)),
                NOW,
            )
        )
    return collect_sorted(staging_df, "id", "captured_at", "offset_no")


@pytest.mark.parametrize("batch_size", [300, 110])
def test_merge_by_arrival_matches_applying_changes_sequentially(spark, batch_size):
    changes = random_changes(1)
    existing_rows = [
        staged("DELETE" if i % 2 else "UPDATE", i or None, f"C{i}")
        for i in range(0, 70, 3)
    ]
    expected = {row["id"]: (row["captured_at"], None) for row in existing_rows}
    for offset, (op, minutes, key) in enumerate(changes):
        if op == "d":
            expected.pop(key, None)
        else:
            expected[key] = (
                expected[key][0] if key in expected else at(minutes),
                offset,
            )

    records = log(*(change(*args) for args in changes))
    batches = [
        records[start : start + batch_size]
        for start in range(0, len(records), batch_size)
    ]
    assert merge_in_batches(spark, merge_by_arrival, existing_rows, batches) == [
        (key, *expected[key]) for key in sorted(expected)
    ]


def test_merge_by_source_time_ignores_order_duplicates_and_batch_boundaries(spark):
    records = log(*(change(*args) for args in random_changes(2)))
    existing_rows = [staged("UPDATE", 5, f"C{i}") for i in range(0, 70, 3)]
    shuffled = random.Random(3).sample(records * 2, 600)
    expected = merge_in_batches(spark, merge_by_source_time, existing_rows, [records])
    assert (
        merge_in_batches(
            spark,
            merge_by_source_time,
            existing_rows,
            [shuffled[start::3] for start in range(3)],
        )
        == expected
    )


# Per claim: (existing _deleted flag, staged operation, expected row under STANDARD, expected row under LEGACY).
ABSENT = object()
MERGE_CASES = {
    "deleted": (
        False,
        "DELETE",
        ("old", "DELETE", at(2), NOW, True),
        ("old", "INSERT", at(1), NOW, True),
    ),
    "updated": (
        False,
        "UPDATE",
        ("new", "UPDATE", at(2), NOW, False),
        ("new", "UPDATE", at(2), NOW, False),
    ),
    "created again": (
        True,
        "INSERT",
        ("new", "INSERT", at(2), NOW, False),
        ("new", "INSERT", at(2), NOW, True),
    ),
    "no operation": (
        None,
        None,
        ("new", None, at(2), NOW, False),
        ("new", None, at(2), NOW, None),
    ),
    "new": (
        ABSENT,
        "UPDATE",
        ("new", "UPDATE", at(2), NOW, False),
        ("new", "UPDATE", at(2), NOW, False),
    ),
    "new but deleted": (ABSENT, "DELETE", None, None),
    "new without operation": (ABSENT, None, None, None),
    "not staged": (
        True,
        ABSENT,
        ("old", "INSERT", at(1), at(1), True),
        ("old", "INSERT", at(1), at(1), True),
    ),
}


@pytest.mark.parametrize(("rules", "outcome"), [(STANDARD, 2), (LEGACY, 3)])
def test_all_conformed_merge_branches(spark, rules, outcome):
    old_values = {
        "plan_id": "old",
        "cdc_op": "INSERT",
        "source_ts": at(1),
        "ingested_at": at(1),
    }
    existing_rows = [
        old_values | {"claim_id": key, "_deleted": case[0]}
        for key, case in MERGE_CASES.items()
        if case[0] is not ABSENT
    ]
    staging_rows = [
        staged(case[1], 2, key, plan_id="new")
        for key, case in MERGE_CASES.items()
        if case[1] is not ABSENT
    ]
    source_df = build_merge_source(
        create_df(spark, "staging_claims", staging_rows), CLAIMS
    )

    merged_df = checkpointed(
        merge_conformed(
            create_df(spark, "conformed_claims", existing_rows),
            source_df,
            CLAIMS,
            NOW,
            rules,
        )
    )
    assert collect_sorted(
        merged_df,
        "claim_id",
        "plan_id",
        "cdc_op",
        "source_ts",
        "ingested_at",
        "_deleted",
    ) == [
        (key, *MERGE_CASES[key][outcome])
        for key in sorted(MERGE_CASES)
        if MERGE_CASES[key][outcome]
    ]
    ingestion_times = collect_sorted(
        merge_conformed(merged_df, source_df, CLAIMS, LATER, rules), "ingested_at"
    )
    assert ingestion_times.count((LATER,)) == (5 if rules.restamp_matched else 0)


def test_merge_reports_unparseable_values(spark, tmp_path, output):
    rows = [
        staged(
            "INSERT",
            1,
            service_date="01/30/2025",
            billed_amount="136,50",
            paid_amount=None,
        )
    ]
    conformed.conformed_claims_merge(
        spark, write_tables(tmp_path, staging_claims=rows), output
    )
    assert collect_sorted(StoredTable(spark, f"{output}/unreadable_values").read()) == [
        ("C1", "billed_amount", "136,50"),
        ("C1", "service_date", "01/30/2025"),
    ]


def test_conformed_files_are_clustered(spark, sample_dir, output):
    files = sorted(
        conformed.conformed_claims_merge(spark, sample_dir, output).inputFiles()
    )
    rows = [
        row
        for file in files
        for row in pq.ParquetFile(file.removeprefix("file://")).read().to_pylist()
    ]
    sort_keys = [
        (
            str(row["service_date"] or ""),
            row["claim_type"] is not None,
            row["claim_type"] or "",
        )
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("job", "table", "second_run"),
    [
        (conformed.conformed_claims_merge, "conformed_claims", {"run_time": LATER}),
        (conformed.conformed_members_build, "conformed_members", {"run_time": LATER}),
        (conformed.schema_drift_promote, "conformed_claims", {}),
        (source.source_tables_load, "claims", {"run_time": LATER}),
        (source.source_claims_update, "claims", {}),
    ],
)
def test_job_is_idempotent(spark, awkward_dir, output, job, table, second_run):
    job(spark, awkward_dir, output)
    read_output = partial(
        read_table,
        spark,
        output,
        table,
        StoredTable(spark, f"{output}/{table}").read().schema.toDDL(),
    )
    first_run_df = read_output()
    job(spark, awkward_dir, output, **second_run)
    assert set(read_output().inputFiles()) - set(first_run_df.inputFiles())
    assert_same_rows(read_output(), first_run_df)


def test_incremental_merges_write_only_changed_rows(spark, tmp_path, output):
    staging_rows = [staged("INSERT", 5, f"C{i}") for i in range(20)]
    conformed.conformed_claims_merge(
        spark, write_tables(tmp_path / "first", staging_claims=staging_rows), output
    )
    # The merge applies the staged row even if its source timestamp is older than the target's.
    updated_dir = write_tables(
        tmp_path / "later",
        staging_claims=[staged("UPDATE", 1, "C0", plan_id="P"), *staging_rows[1:]],
    )
    for _ in range(2):
        merged_df = conformed.conformed_claims_merge(spark, updated_dir, output, LATER)
    assert collect_sorted(
        merged_df.filter(f"ingested_at = '{LATER}'"), "claim_id", "plan_id"
    ) == [("C0", "P")]
    target_table = StoredTable(spark, f"{output}/conformed_claims")
    assert (
        merged_df.count(),
        target_table.read().count(),
        target_table.superseded_folders(),
    ) == (20, 21, [])


def test_resync_reconciles_active_rows_with_export(spark, awkward_dir, output):
    actions_df = conformed.conformed_resync(spark, awkward_dir, output)
    resynced_df = StoredTable(spark, f"{output}/conformed_claims").read()
    export_df = read_table(spark, awkward_dir, "claims").drop(
        "created_at", "updated_at"
    )
    assert_same_rows(
        resynced_df.filter("NOT _deleted").select(export_df.columns), export_df
    )
    assert (
        read_table(spark, awkward_dir, "conformed_claims")
        .join(resynced_df, "claim_id", "left_anti")
        .isEmpty()
    )
    assert set(
        collect_sorted(
            resynced_df.join(actions_df, "claim_id", "left_semi"),
            "cdc_op",
            "source_ts",
            "ingested_at",
        )
    ) == {(op, datetime(2025, 2, 10), NOW) for op in ("SNAPSHOT", "DELETE")}
    assert conformed.conformed_resync(spark, awkward_dir, output).isEmpty()


def test_subsequent_merges_update_promoted_columns(spark, tmp_path, output):
    existing_rows = [{"claim_id": key, "_deleted": False} for key in ("C1", "C2")]
    staging_rows = [staged("UPDATE", 1, key, modifiers=["x2"]) for key in ("C1", "C2")]
    initial_dir = write_tables(
        tmp_path / "before", conformed_claims=existing_rows, staging_claims=staging_rows
    )
    conformed.schema_drift_promote(
        spark, initial_dir, output, [Field("modifiers", "array<string>")]
    )

    updated_dir = write_tables(
        tmp_path / "after", staging_claims=[staged("UPDATE", 2, modifiers=["q7"])]
    )
    merged_df = conformed.conformed_claims_merge(spark, updated_dir, output)
    assert collect_sorted(merged_df, "claim_id", "modifiers") == [
        ("C1", ["q7"]),
        ("C2", ["x2"]),
    ]
    conformed.conformed_resync(
        spark, write_tables(tmp_path / "export", claims=[{"claim_id": "C3"}]), output
    )
    resynced_df = StoredTable(spark, f"{output}/conformed_claims").read()
    assert collect_sorted(resynced_df, "claim_id", "modifiers") == [
        ("C1", ["q7"]),
        ("C2", ["x2"]),
        ("C3", None),
    ]

    with pytest.raises(ValueError, match="existing columns"):
        conformed.schema_drift_promote(spark, updated_dir, output, [Field("Plan_ID")])


def test_load_defaults_only_omitted_columns_and_quarantines_invalid_rows(
    spark, tmp_path, output
):
    rows = [
        {"claim_id": "omitted", "member_id": "M1"},
        {
            "claim_id": "explicit",
            "member_id": "M1",
            "claim_status": None,
            "created_at": None,
        },
        {"claim_id": "x" * 51, "billed_amount": 1e16},
    ]
    inserts = [
        {"insert_no": i, "table_name": "claims", "row_json": json.dumps(row)}
        for i, row in enumerate(rows)
    ]
    loaded_df = source.source_tables_load(
        spark, write_tables(tmp_path, source_inserts=inserts), output
    )
    assert collect_sorted(loaded_df, "id", "status", "created_at") == [
        ("explicit", None, None),
        ("omitted", "PENDING", NOW),
    ]
    assert collect_sorted(
        StoredTable(spark, f"{output}/rejected_inserts").read(),
        "insert_no",
        "inline(violations)",
    ) == [
        (2, "billed_amount", "bad_value"),
        (2, "claim_id", "too_long"),
        (2, "member_id", "not_null"),
    ]


def test_update_uses_original_values_and_modifies_only_matching_rows(spark):
    df = create_df(
        spark,
        "a int, b int, updated_at timestamp_ntz",
        [(1, 2, None), (3, 3, None), (None, 5, None)],
    )
    updated_df = update_where(df, expr("a > 0"), {"a": col("b"), "b": col("a")}, NOW)
    assert collect_sorted(updated_df) == [(None, 5, None), (2, 1, NOW), (3, 3, NOW)]
