"""Tests for Hilbert indexing and approximate nearest-neighbour search, using brute force as the reference."""

import math
from itertools import product

import numpy as np
import pytest

from rowtide.llm import jobs
from rowtide.llm.hilbert import hilbert_index
from rowtide.llm.neighbours import SearchSettings, find_nearest_neighbours
from rowtide.llm.workers import SHUFFLE_CLEANUP_SETTING
from tests.builders import collect_sorted
from tests.llm.corpus import sample_rows, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours_df, ids, vectors, k):
    """Return recall@k against brute-force search, also asserting that the scores and ranks are valid."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = collect_sorted(neighbours_df), []
    for query in np.flatnonzero(ids % 50 == 0):
        cosines = dict(
            zip(
                np.delete(ids, query),
                np.delete(unit_vectors @ unit_vectors[query], query),
            )
        )
        _, ranks, neighbours, scores = zip(
            *(row for row in rows if row[0] == ids[query])
        )
        assert ranks == tuple(range(1, k + 1)) and len(set(neighbours)) == k
        assert sorted(scores, reverse=True) == pytest.approx(
            [cosines[vec_id] for vec_id in neighbours], abs=1e-14
        )
        hits += [
            expected_id in neighbours
            for expected_id in sorted(cosines, key=cosines.get)[-k:]
        ]
    return np.mean(hits)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_sample_recall(spark, sample_dir):
    rows = sample_rows(sample_dir, "embeddings")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    assert (
        compute_recall(jobs.similar_embeddings(spark, sample_dir), ids, vectors, 5)
        >= 0.9
    )


def test_calibrated_window_maintains_recall_on_unsampled_queries(spark):
    vectors = np.random.default_rng(0).standard_normal((10_000, 32))
    embeddings_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    neighbours_df = find_nearest_neighbours(
        embeddings_df,
        "vec_id % 50 = 0",
        5,
        SearchSettings(sample_queries=64, page_rows=100),
    )
    assert compute_recall(neighbours_df, np.arange(len(vectors)), vectors, 5) >= 0.9


def test_clustered_vectors_need_only_a_narrow_window(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((250, 64))[rng.integers(250, size=5000)] + rng.normal(
        3, 0.2, (5000, 64)
    )
    embeddings_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    neighbours_df = find_nearest_neighbours(
        embeddings_df, "vec_id % 50 = 0", 5, SearchSettings(curves=8, window=20)
    )
    assert compute_recall(neighbours_df, np.arange(len(vectors)), vectors, 5) >= 0.9


def test_multi_pass_paged_search_preserves_results_and_session_config(spark):
    embeddings_df = spark.createDataFrame(
        enumerate(np.random.default_rng(2).standard_normal((1000, 16)).tolist()), SCHEMA
    )
    single_pass = SearchSettings(curves=3, window=40)
    multi_pass = single_pass._replace(curves_per_pass=2, page_rows=7, page_bytes=0)
    original_cleanup = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    expected, actual = (
        collect_sorted(
            find_nearest_neighbours(embeddings_df, "vec_id < 200", 5, settings)
        )
        for settings in (single_pass, multi_pass)
    )
    assert expected == actual and len(expected) == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_cleanup


def test_full_window_search_is_exact_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(3).standard_normal((6000, 8))
    vectors[::3] = vectors[0]
    embeddings_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    neighbours_df = find_nearest_neighbours(
        embeddings_df, "vec_id < 200", 5, SearchSettings(curves=1, window=len(vectors))
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for query in range(200):
        nearest = np.argsort(
            -(unit_vectors * unit_vectors[query]).sum(axis=1), kind="stable"
        )
        expected += [
            (query, rank, vec_id)
            for rank, vec_id in enumerate(nearest[nearest != query][:5], 1)
        ]
    assert collect_sorted(neighbours_df, "query_id", "rank", "vec_id") == expected


def test_handles_edge_case_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_vector_rows = [
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-300]),
        (4, [-3.0, 4.0]),
        (4, [-3.0, 4.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(
            [*valid_vector_rows, *enumerate(invalid_vectors, 10)], SCHEMA
        )
    )
    assert collect_sorted(
        find_nearest_neighbours(embeddings_df, "vec_id = 0 OR vec_id >= 10", 5)
    ) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, -0.6),
        (0, 4, 4, -0.6),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    neighbours_df = find_nearest_neighbours(
        spark.createDataFrame(rows, SCHEMA), "true", 5
    )
    assert neighbours_df.isEmpty() and neighbours_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
