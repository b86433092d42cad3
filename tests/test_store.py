"""Tests for stored tables and shared scratch space."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rowtide.sources import store
from rowtide.sources.folders import Folder
from rowtide.sources.scratch import new_scratch_path, get_shared_dir, working_tables
from rowtide.sources.store import StoredTable
from rowtide.streaming.state import (
    DeliveryLedger,
    UpsertTable,
    open_aggregate_table,
    open_latest_table,
)
from tests.builders import create_df, get_physical_plan, collect_sorted

SCHEMA = "k bigint, v bigint"


def test_failed_write_leaves_previous_version_readable(spark, output):
    table = StoredTable(spark, output, SCHEMA)
    table.replace(create_df(spark, SCHEMA, [(1, 1)]))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(8).selectExpr(
                "id AS k", "IF(id = 7, raise_error('lost'), id) AS v"
            )
        )
    assert collect_sorted(StoredTable(spark, output).read()) == [(1, 1)]
    table.replace(table.read().selectExpr("k", "v + 1 AS v"))
    assert (
        collect_sorted(StoredTable(spark, output).read())
        == collect_sorted(spark.read.parquet(*table.folders()))
        == [(1, 2)]
    )


def test_snapshot_remains_readable_after_multiple_overwrites(spark, output):
    table = StoredTable(spark, output, SCHEMA)
    table.replace(create_df(spark, SCHEMA, [(1, 0)]))
    snapshot_df = table.read()
    for value in (1, 2, 3):
        table.replace(create_df(spark, SCHEMA, [(1, value)]))
    assert collect_sorted(snapshot_df) == [(1, 0)]


def test_writes_are_idempotent_per_version(spark, output):
    table = StoredTable(spark, output, SCHEMA)
    assert not table.exists() and table.read().isEmpty()
    for version, value in [(1, 10), (2, 20), (2, 99), (1, 99)]:
        table.append(create_df(spark, SCHEMA, [(version, value)]), version)
    table.seed(create_df(spark, SCHEMA, [(0, 99)]))
    assert collect_sorted(table.read()) == [(1, 10), (2, 20)]
    assert collect_sorted(table.read(1)) == [(1, 10)]
    assert collect_sorted(table.read_appended(2)) == [(2, 20)]


def test_compaction_preserves_sums_and_deletes_only_current_run_folders(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_EVERY", 2)
    monkeypatch.setattr(store, "GRACE_SECONDS", 0)
    open_aggregate_table(spark, output, SCHEMA, ["k"], {"v": "sum"}).seed(
        create_df(spark, SCHEMA, [(0, 100)])
    )
    (previous_run_folder,) = Path(output).iterdir()

    table = open_aggregate_table(spark, output, SCHEMA, ["k"], {"v": "sum"})
    for version in range(1, 9):
        table.append(create_df(spark, SCHEMA, [(version % 2, version)]), version)
    assert collect_sorted(table.read()) == [(0, 120), (1, 16)]
    assert collect_sorted(table.read(7)) == [(0, 112), (1, 16)]
    assert previous_run_folder.exists()
    assert len(table.folders()) == 2
    assert len(table.superseded_folders()) == len(list(Path(output).iterdir())) - 2 == 4


def test_minor_compaction_skips_large_base_and_preserves_deletes(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_EVERY", 2)
    empty_df = create_df(spark, SCHEMA)
    table = UpsertTable(spark, output, SCHEMA, ["k"])
    table.upsert(
        spark.range(20_000).selectExpr("id AS k", "xxhash64(id) AS v"), empty_df, 1
    )
    base_files = set(table.read().inputFiles())
    table.upsert(empty_df, create_df(spark, SCHEMA, [(0, None)]), 2)
    table.upsert(
        create_df(spark, SCHEMA, [(1, 5)]), create_df(spark, SCHEMA, [(1, None)]), 3
    )
    table.upsert(empty_df, empty_df, 4)
    assert collect_sorted(table.read().filter("k < 2")) == [(1, 5)]
    assert base_files < set(table.read().inputFiles())


def test_full_read_key_lookup_and_view_query_are_consistent(spark, output):
    table = open_latest_table(spark, output, SCHEMA, ["k"], order=["v"])
    assert spark.sql(table.query()).isEmpty()
    table.seed(spark.range(20_000).selectExpr("id AS k", "id AS v"))
    table.append(create_df(spark, SCHEMA, [(-1, 0), (1, 7), (2, 0)]), 1)

    for full_df in (table.read(), spark.sql(table.query())):
        assert collect_sorted(full_df.filter("k < 3")) == [
            (-1, 0),
            (0, 0),
            (1, 7),
            (2, 2),
        ]
        assert full_df.count() == 20_001
    assert collect_sorted(
        table.read_keys(create_df(spark, "k bigint", [(-5,), (1,), (3,)]))
    ) == [(1, 7), (3, 3)]
    assert table.read_keys(create_df(spark, "k bigint")).isEmpty()


@pytest.mark.parametrize("lost", [0, 1])
def test_read_fails_when_version_is_missing(spark, output, tmp_path, lost):
    table = StoredTable(spark, output, SCHEMA)
    for version in range(3):
        table.append(create_df(spark, SCHEMA, [(version, 0)]))
    missing_folder = Path(table.folders()[lost]).name
    partial_copy = shutil.copytree(
        output, tmp_path / "copy", ignore=shutil.ignore_patterns(missing_folder)
    )
    with pytest.raises(FileNotFoundError, match=f"lacks its version {lost}"):
        StoredTable(spark, str(partial_copy)).read()


def test_writer_lists_folders_only_on_first_append(spark, output, monkeypatch):
    table = StoredTable(spark, output, SCHEMA)
    table.append(create_df(spark, SCHEMA, [(1, 1)]), 1)
    monkeypatch.delattr(Folder, "names")
    table.append(create_df(spark, SCHEMA, [(2, 2)]), 2)
    assert collect_sorted(table.read_appended(2)) == [(2, 2)]


def test_conflicting_write_is_rejected(spark, output):
    first_writer, second_writer = (StoredTable(spark, output, SCHEMA) for _ in range(2))
    first_writer.append(create_df(spark, SCHEMA, [(1, 1)]))
    second_writer.append(create_df(spark, SCHEMA, [(2, 2)]))
    with pytest.raises(FileExistsError):
        first_writer.append(create_df(spark, SCHEMA, [(3, 3)]))
    assert collect_sorted(second_writer.read()) == [(1, 1), (2, 2)]


def test_ledger_deduplicates_signed_positions_across_blocks(spark, output):
    ledger = DeliveryLedger(spark, output, "v", {"k": "bigint"})
    seen = [(0, position) for position in (-65, -1, 0, 63, 64, 2**62)]
    ledger.record(create_df(spark, SCHEMA, seen), 1)
    unseen = [(0, -64), (0, 1), (0, 127), (1, 0)]
    assert (
        collect_sorted(
            ledger.unseen(create_df(spark, SCHEMA, seen + unseen + unseen), 2)
        )
        == unseen
    )
    assert ledger.unseen(create_df(spark, SCHEMA), 2).isEmpty()
    assert "GreaterThanOrEqual(_block,100)" in get_physical_plan(
        ledger.unseen(create_df(spark, SCHEMA, [(0, 6400)]), 2)
    )


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as materialize:
        (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert Folder(spark, file).exists()
    assert not Folder(spark, file).exists()


def test_scratch_space_uses_configured_directory(spark):
    assert new_scratch_path(spark).startswith(get_shared_dir(spark))
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
