"""Tests for exact deduplication and its Bloom filters."""

import re

import pytest

from rowtide.llm import jobs, sql
from rowtide.llm.bloom import MAX_WORDS, build_bloom_filter, build_duplicate_key_filter
from rowtide.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.builders import create_df, get_physical_plan, collect_sorted
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_kept,
    documents,
    run_reference_sql,
    with_clashing_columns,
)

TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "ab",
    "a b",
    "a\nb",
    "A b",
    "a\u00a0b",
    "😀 " * 100_000,
    "😀" * 100_000,
]
EXPECTED_CANONICAL_IDS = [2, 2, 2, 4, 4, 4, 6, 7, 8, 8]


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.exact_duplicate_groups(spark, sample_dir),
        run_reference_sql(sql.EXACT_DUPLICATE_GROUPS, sample_dir),
    )


@pytest.mark.parametrize("filter_words", [MAX_WORDS, 1])
def test_keeps_longest_text_regardless_of_bloom_filter_saturation(spark, filter_words):
    docs = with_clashing_columns(documents(spark, TEXTS))
    assert collect_sorted(
        mark_exact_duplicates(docs, filter_words),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (doc_id, keep_id, EXPECTED_CANONICAL_IDS.count(keep_id), doc_id == keep_id)
        for doc_id, keep_id in enumerate(EXPECTED_CANONICAL_IDS)
    ]
    deduped_df = drop_exact_duplicates(docs, filter_words)
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (keep_id, TEXTS[keep_id]) for keep_id in sorted(set(EXPECTED_CANONICAL_IDS))
    ]
    assert_clashing_columns_kept(deduped_df)


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = create_df(
        spark, DOCUMENT_SCHEMA, [(1, "a"), (1, "a"), (None, "a"), (None, "b")]
    )
    marked_rows = collect_sorted(
        mark_exact_duplicates(docs), "group_size", "doc_id", "keep_id", "kept"
    )
    assert marked_rows == [
        (1, None, None, True),
        (3, None, 1, False),
        (3, 1, 1, True),
        (3, 1, 1, True),
    ]
    assert collect_sorted(drop_exact_duplicates(docs)) == [(None, "b"), (1, "a")]


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        mark_exact_duplicates(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df).isEmpty()
    )


def test_duplicate_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).selectExpr(
        "id AS key", "explode(sequence(1, IF(id < 400, id % 4 + 2, 1)))"
    )
    candidates_df, unique_df = build_duplicate_key_filter(keys_df, "key").split(
        keys_df, "key"
    )
    assert unique_df.filter("key < 400").isEmpty()
    assert candidates_df.filter("key >= 400").count() < 1000
    assert candidates_df.count() + unique_df.count() == keys_df.count()
    assert not re.search(r"\bExchange|Python|Arrow", get_physical_plan(unique_df))


def test_membership_filter_has_few_false_positives(spark):
    candidates_df, _ = build_bloom_filter(spark.range(1000), "id").split(
        spark.range(50_000), "id"
    )
    assert (
        candidates_df.filter("id < 1000").count()
        == 1000
        <= candidates_df.count()
        < 1200
    )
