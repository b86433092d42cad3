"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison of full shingle sets."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import jobs, near_dedup, sql
from rowtide.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from rowtide.llm.sketches import SimilaritySettings, candidate_pair_mask, sketch_texts
from rowtide.llm.workers import prepare_workers
from rowtide.sources.scratch import working_tables
from tests.builders import (
    LARGE_TABLE_CONF,
    configured,
    create_df,
    get_physical_plan,
    collect_sorted,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    documents,
    random_words,
    run_reference_sql,
    with_clashing_columns,
)


def shingle_set(text, size):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    } - {()}


def reference_near_dedup(texts, similarity):
    shingles = [shingle_set(text, similarity.shingle_words) for text in texts]
    component_ids, threshold = list(range(len(texts))), Fraction(
        str(similarity.threshold)
    )
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        ):
            min_label, max_label = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_label if label == max_label else label for label in component_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(component_ids)
    ]


def apply_random_edits(words, num_edits, rng):
    edited = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), num_edits), random_words(rng, num_edits)
    ):
        edited[index] = word
    return edited


def generate_near_duplicates():
    """Generate clusters near the similarity threshold, a long transitive chain, and short, mostly boilerplate texts."""
    rng = random.Random(1)
    *originals, chain, boilerplate = (
        random_words(rng, size) for size in (30, 120, 400, 300, 20)
    )
    texts = [
        apply_random_edits(words, rng.randrange(len(words) // 25 + 2), rng)
        for words in originals
        for _ in range(30)
    ]
    texts += [chain[start : start + 100] for start in range(0, 200, 7)]
    texts += [boilerplate + random_words(rng, rng.randrange(1, 5)) for _ in range(40)]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        "one\ttwo",
        " ONE  two\n",
        "two one",
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.near_duplicate_groups(spark, sample_dir),
        run_reference_sql(sql.NEAR_DUPLICATE_GROUPS, sample_dir),
    )


@pytest.mark.parametrize(
    ("similarity", "block_nodes"),
    [(SimilaritySettings(), 512), (SimilaritySettings(3, 0.85), 4)],
)
def test_matches_brute_force_regardless_of_block_size(
    spark, tiny_slices, similarity, block_nodes
):
    texts = generate_near_duplicates()
    marked_df = mark_near_duplicates(documents(spark, texts), similarity, block_nodes)
    assert collect_sorted(marked_df) == reference_near_dedup(texts, similarity)


def test_similarity_threshold_is_inclusive(spark):
    first, second = (random_words(random.Random(seed), 1004) for seed in (1, 2))
    texts = map(" ".join, [first, first[:804], second, second[:803]])
    assert collect_sorted(
        mark_near_duplicates(documents(spark, texts)), "component_id"
    ) == [(0,), (0,), (2,), (3,)]


def test_large_near_identical_cluster_needs_no_tiled_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    tile_row_counts = []
    original_tile_links = near_dedup._tile_links
    original = random_words(rng, 200)

    def spy_tile_links(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_tile_links(tiles, *args)

    monkeypatch.setattr(near_dedup, "_tile_links", spy_tile_links)
    marked_df = mark_near_duplicates(
        documents(
            spark, (" ".join(apply_random_edits(original, 1, rng)) for _ in range(3000))
        )
    )
    assert collect_sorted(marked_df.groupBy("component_id").count()) == [(0, 3000)]
    assert tile_row_counts == [0]


def test_building_postings_does_not_shuffle_sketches(spark):
    rng = random.Random(4)
    original = random_words(rng, 200)
    texts = [
        original,
        apply_random_edits(original, 1, rng),
        *(random_words(rng, 200) for _ in range(20)),
    ]
    prepare_workers(spark)
    with configured(spark, LARGE_TABLE_CONF), working_tables(spark) as materialize:
        sketches_df = near_dedup._compute_sketches(
            documents(spark, map(" ".join, texts)), SimilaritySettings()
        )
        postings_df = near_dedup._build_postings(
            materialize(near_dedup._deduplicate_shingle_sets(sketches_df)),
            SimilaritySettings(),
            materialize,
        )
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(postings_df)
        )
        assert collect_sorted(postings_df, "doc_id") == [(0,), (1,)]
    assert shuffle_inputs and not any(
        "sketch#" in columns for columns in shuffle_inputs
    )


def test_drop_preserves_columns_null_ids_and_all_rows_of_retained_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c d"),
        (2, "C D"),
        (3, "A b"),
        (3, "A b"),
        (None, "a b"),
        (4, None),
        (5, ""),
    ]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    )
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (None, "a b"),
        *rows[:3],
        (4, None),
        (5, ""),
    ]
    assert_clashing_columns_kept(deduped_df)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_candidate_mask_accepts_similar_pairs_and_rejects_dissimilar_pairs():
    words = random_words(random.Random(3), 2000)
    texts = pa.array([" ".join(words[start : start + 1000]) for start in (0, 100, 700)])
    sketches = pa.RecordBatch.from_struct_array(
        sketch_texts(texts, SimilaritySettings())
    )
    assert candidate_pair_mask(
        sketches, np.array([0, 0]), np.array([1, 2]), SimilaritySettings()
    ).tolist() == [True, False]
