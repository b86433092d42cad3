"""Tests for stratified sharding."""

import re
import zlib
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rowtide.llm import jobs
from rowtide.llm.ranking import seeded_fraction
from rowtide.llm.sharding import assign_shards, write_shards
from tests.builders import configured, create_df, get_physical_plan, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    sample_rows,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, source string, text string"
SOURCE_COUNTS = {"hot": 700, "middling": 213, None: 80, "rare": 7, "single": 1}


@pytest.fixture(scope="module")
def docs(spark):
    return create_df(
        spark,
        SCHEMA,
        [
            (doc_id, source, None)
            for doc_id, source in enumerate(Counter(SOURCE_COUNTS).elements())
        ],
    )


def assert_balanced_and_contiguous(assignments, num_shards):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1


def test_rows_are_ordered_by_fractional_rank(docs):
    sharded_df = assign_shards(docs, 16)
    rows = collect_sorted(sharded_df, "shard", "slot", "source")
    rank_offsets = {
        source: Fraction(offset)
        for source, offset in docs.select(
            "source", seeded_fraction(0, "source")
        ).collect()
    }
    fractional_ranks = [
        ((rank + rank_offsets[source]) / n, source or "")
        for source, n in SOURCE_COUNTS.items()
        for rank in range(n)
    ]
    assert [source or "" for _, _, source in rows] == [
        source for _, source in sorted(fractional_ranks)
    ]
    assert_balanced_and_contiguous([row[:2] for row in rows], 16)
    shard_source_counts = Counter((shard, source) for shard, _, source in rows)
    assert all(
        abs(shard_source_counts[shard, source] - size / 16) < 2
        for shard in range(16)
        for source, size in SOURCE_COUNTS.items()
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))


def test_long_tail_sources_are_distributed_across_all_shards(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "IF(id < 4000, string(id), 'hot') AS source"
    )
    tail_counts = Counter(
        collect_sorted(assign_shards(docs, 8).where("source <> 'hot'"), "shard")
    )
    assert len(tail_counts) == 8 and all(
        400 < row_count < 600 for row_count in tail_counts.values()
    )


def test_result_depends_on_the_seed_and_not_on_partitioning(spark, docs):
    baseline = collect_sorted(assign_shards(docs, 5))
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted(assign_shards(docs.repartition(5), 5)) == baseline
    assert collect_sorted(assign_shards(docs, 5, seed=1)) != baseline


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    rows = [
        (doc_id, "web", text) for text in EDGE_CASE_TEXTS for doc_id in (1, 1, None)
    ]
    sharded_df = assign_shards(
        with_clashing_columns(create_df(spark, SCHEMA, rows)).selectExpr(
            "*", "'old' AS shard"
        ),
        30,
    )
    assert_balanced_and_contiguous(collect_sorted(sharded_df, "shard", "slot"), 30)
    assert Counter(collect_sorted(sharded_df, "doc_id", "source", "text")) == Counter(
        rows
    )
    assert_clashing_columns_kept(sharded_df)


def test_empty_table(spark):
    assert assign_shards(create_df(spark, SCHEMA), 4).isEmpty()


def test_shards_are_written_in_slot_order(docs, output):
    write_shards(assign_shards(docs, 3), output)
    for shard, size in enumerate((334, 334, 333)):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(size))


def test_sharding_preserves_all_sample_documents(spark, sample_dir):
    sharded_df = jobs.stratified_shards(spark, sample_dir)
    assert_balanced_and_contiguous(collect_sorted(sharded_df, "shard", "slot"), 16)
    texts = sorted(
        (row["doc_id"], (row["text"] or "").encode()) for row in sample_rows(sample_dir)
    )
    assert collect_sorted(sharded_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    ]
