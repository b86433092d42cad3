"""Tests for document splitting and sequence packing, using sequential bin packing as the reference."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rowtide.llm import jobs
from rowtide.llm.packing import (
    PackingPlan,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tests.builders import configured, create_df, collect_sorted
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    sample_rows,
    with_clashing_columns,
)

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_bin_fills(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fills = []
    while large_lengths:
        largest = large_lengths.pop()
        paired_length = max(
            (length for length in large_lengths if largest + length <= capacity),
            default=0,
        )
        if paired_length:
            large_lengths.remove(paired_length)
        fills.append(largest + paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit = max((fill for fill in fills if fill + length <= capacity), default=0)
        if best_fit:
            fills.remove(best_fit)
        fills.append(best_fit + length)
    return sorted(fills)


def get_validated_bin_fills(packed_df):
    fills = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


def expected_pieces(ids, capacity):
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    parts = [
        (max(end - capacity, 0), ids[max(end - capacity, 0) : end]) for end in ends
    ]
    return [
        (piece, start, len(part), np.array(part, "<u4").tobytes())
        for piece, (start, part) in enumerate(parts)
    ]


@pytest.mark.parametrize("seed", range(30))
def test_histogram_plan_matches_sequential_packing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 6, 30, 100])
    max_length = rng.randint(1, capacity)
    lengths = [rng.randint(1, max_length) for _ in range(rng.randrange(300))]
    plan = PackingPlan(Counter(lengths), capacity)
    fills = Counter()
    for placement in plan.placements:
        for piece_index in range(placement.pieces):
            fills[
                placement.first_sequence + piece_index // placement.per_sequence
            ] += placement.length
    assert sorted(fills.values()) == reference_bin_fills(lengths, capacity)
    assert sorted(fills) == list(range(plan.sequences))


def test_plan_stays_small_for_a_trillion_pieces():
    assert (
        len(
            PackingPlan(
                {length: 10**9 + 7 * length**2 for length in range(1, 1025)}, 1024
            ).placements
        )
        < 10_000
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [7] * 400 + [rng.randint(1, 64) for _ in range(600)]
    pieces_df = with_clashing_columns(
        create_df(
            spark,
            PIECE_SCHEMA,
            [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        )
    )
    packed_df = pack_pieces(pieces_df, 64)
    assert get_validated_bin_fills(packed_df) == reference_bin_fills(lengths, 64)
    assert_clashing_columns_kept(packed_df)
    assignments = collect_sorted(packed_df, "doc_id", "sequence_id", "offset")
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted(
                pack_pieces(pieces_df.repartition(5), 64),
                "doc_id",
                "sequence_id",
                "offset",
            )
            == assignments
        )


def test_edge_case_and_duplicate_documents_round_trip(spark, codec, library_tokenizer):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " a" * 99, " a" * 100]),
        (None, "twice"),
        (None, "twice"),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(
            with_clashing_columns(create_df(spark, DOCUMENT_SCHEMA, rows)),
            codec,
            100,
            2,
        ),
        100,
    )
    assert Counter(
        collect_sorted(packed_df, "doc_id", "piece", "start", "length", "ids")
    ) == Counter(
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in expected_pieces(
            [*library_tokenizer.encode(text or "").ids, 2], 100
        )
    )
    assert max(get_validated_bin_fills(packed_df)) == 100
    sequences = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_accepts_empty_table_and_rejects_oversized_pieces(spark, codec):
    assert pack_pieces(
        tokenize_and_split(create_df(spark, DOCUMENT_SCHEMA), codec, 8, 2), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(create_df(spark, PIECE_SCHEMA, [(1, 0, 9)]), 8)


def test_sample_is_packed_close_to_the_lower_bound(
    spark, sample_dir, library_tokenizer
):
    packed_df = jobs.packed_pieces(spark, sample_dir)
    assert collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(
        (row["doc_id"], *piece_metadata, zlib.crc32(ids))
        for row in sample_rows(sample_dir)
        for *piece_metadata, ids in expected_pieces(
            [*library_tokenizer.encode(row["text"] or "").ids, 2], 1024
        )
    )
    fills = get_validated_bin_fills(packed_df)
    assert max(fills) <= 1024 and len(fills) <= 1.02 * sum(fills) / 1024
