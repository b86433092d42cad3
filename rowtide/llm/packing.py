"""Bin packing of tokenized documents into fixed-length training sequences. Only oversized documents are split.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired greedily: the largest
with the largest that still fits. The smaller pieces are then packed using best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is computed from the length histogram, which has at most
`capacity` rows for any corpus. Each piece looks up its placement by its rank among pieces of the same length. The
result matches packing the whole corpus on one machine, with no space wasted at partition boundaries.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from rowtide.llm.batches import (
    binary_array,
    list_view,
    lengths_to_offsets,
    concat_ranges,
)
from rowtide.llm.columns import unpack_row_struct, valid_utf8_text, pack_row_struct
from rowtide.llm.ranking import add_group_rank, seeded_fraction
from rowtide.llm.tokenization import Codec
from rowtide.sources.scratch import written


class Placement(NamedTuple):
    """Assignment of `pieces` equal-length pieces from `first_rank` on to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class PackingPlan:
    """A bin-packing plan for a histogram of piece lengths, holding the `placements` and the number of `sequences`.

    Each length creates or splits at most three runs of equally filled sequences, and a sequence contains fewer than
    sqrt(2 * capacity) distinct lengths, so the bound on the plan's size depends only on the capacity.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        if not all(
            length is not None and 0 < length <= capacity for length in histogram
        ):
            raise ValueError(f"Every piece must have a length from 1 to {capacity}")
        self.placements: list[Placement] = []
        self.sequences = 0
        self._capacity = capacity
        self._histogram = histogram
        self._left = Counter(histogram)
        self._runs_by_gap: defaultdict[int, list[range]] = defaultdict(list)

        lengths = sorted(histogram, reverse=True)
        large_lengths = [length for length in lengths if 3 * length > capacity]
        for length in large_lengths:
            self._match(length, large_lengths)
        for length in lengths[len(large_lengths) :]:
            self._best_fit(length)

    def _open(self, count: int) -> range:
        self.sequences += count
        return range(self.sequences - count, self.sequences)

    def _place(self, length: int, run: range, gap: int, per_sequence: int = 1) -> int:
        """Add pieces to a run of sequences that each have `gap` free tokens, and return the remaining gap."""
        first_rank = self._histogram[length] - self._left[length]
        num_pieces = per_sequence * len(run)
        self.placements.append(
            Placement(
                length,
                first_rank,
                num_pieces,
                run.start,
                per_sequence,
                self._capacity - gap,
            )
        )
        self._left[length] -= num_pieces
        return gap - per_sequence * length

    def _match(self, length: int, large_lengths: list[int]) -> None:
        def count_pairs(other: int) -> int:
            return (
                self._left[length] // 2
                if other == length
                else min(self._left[length], self._left[other])
            )

        while self._left[length]:
            paired_length = next(
                (
                    other
                    for other in large_lengths
                    if length + other <= self._capacity and count_pairs(other)
                ),
                None,
            )
            run = self._open(
                self._left[length]
                if paired_length is None
                else count_pairs(paired_length)
            )
            gap = self._place(length, run, self._capacity)
            self._runs_by_gap[
                gap if paired_length is None else self._place(paired_length, run, gap)
            ].append(run)

    def _best_fit(self, length: int) -> None:
        while remaining := self._left[length]:
            gap = next(
                (
                    gap
                    for gap in range(length, self._capacity)
                    if self._runs_by_gap[gap]
                ),
                self._capacity,
            )
            # Adding a piece makes a sequence the tightest fit, so fill it before moving on to the next.
            per_sequence = min(gap // length, remaining)
            num_sequences = remaining // per_sequence
            run = (
                self._open(num_sequences)
                if gap == self._capacity
                else self._runs_by_gap[gap].pop()
            )
            if run[num_sequences:]:
                self._runs_by_gap[gap].append(run[num_sequences:])
            self._runs_by_gap[
                self._place(length, run[:num_sequences], gap, per_sequence)
            ].append(run[:num_sequences])


def tokenize_and_split(
    docs: DataFrame, codec: Codec, capacity: int, separator_id: int
) -> DataFrame:
    """Tokenize each text, append `separator_id`, and split into pieces of `capacity` tokens; the first may be shorter.

    Returns `doc_id`, a 0-based `piece`, `start` within the document, `length`, and `ids` as little-endian uint32
    values. A null or empty text yields one piece containing only the separator. Duplicate rows are not deduplicated.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = list_view(codec.encode(batch["text"]))
            ids = np.insert(ids, offsets[1:], separator_id).astype("<u4")
            doc_lengths = np.diff(offsets).astype(np.int64) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            token_bytes = binary_array(
                ids.view(np.uint8), ids.itemsize * lengths_to_offsets(lengths)
            ).cast(pa.binary())
            columns = [
                batch["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                ends - lengths,
                lengths,
                token_bytes,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each piece, keyed by `doc_id` and `piece`, a 0-based `sequence_id` and a contiguous `offset` within it.

    The seed randomizes the order of pieces of equal `length`, so that adjacent pieces come from unrelated documents.
    """
    df = written(
        pack_row_struct(
            pieces, length=col("length"), draw=seeded_fraction(seed, "doc_id", "piece")
        )
    )
    plan = PackingPlan(dict(df.groupBy("length").count().take(capacity + 1)), capacity)
    columns = np.array(plan.placements, np.int64).reshape(-1, len(Placement._fields)).T
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), Placement._fields)
    )

    df = add_group_rank(
        df.withColumn("content", expr("xxhash64(string(row))")),
        ["length"],
        "draw",
        ["content"],
    )
    packed_pieces = (
        df.join(broadcast(placements), "length")
        .withColumn("place", col("rank") - col("first_rank"))
        .filter("place >= 0 AND place < pieces")
        .withColumn("sequence_id", expr("first_sequence + place DIV per_sequence"))
        .withColumn("offset", expr("first_offset + place % per_sequence * length"))
    )
    return unpack_row_struct(packed_pieces, "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` and its pieces' `doc_ids` and `lengths` for attention masks."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
