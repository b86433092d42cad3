"""Word shingles, bottom-k sketches, and pairwise comparison of document blocks within a task."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cache
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowtide.llm.batches import (
    group_offsets,
    list_array,
    list_view,
    lengths_to_offsets,
    concat_ranges,
)

_MISSING_HASH = np.iinfo(np.int64).max
_PAIR_BATCH_SIZE = 4096
_ROW_BATCH_SIZE = 1024

# A tile is a pair of blocks, `left` and `right`, from the posting list of a `value`.
TILE_KEY = ("value", "left", "right")


class SimilaritySettings(NamedTuple):
    """Documents match if their sets of `shingle_words`-word shingles have a Jaccard index of at least `threshold`.

    `sketch_size` and `miss_chance` only affect the candidate search. The false negative probability is at most three
    times `miss_chance` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-7

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as an (intersection, union) ratio, so matches are decided with integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def most_unshared(self) -> int:
        """Return how many of `sketch_size` values sampled from a matching pair may occur in only one document."""
        size = self.sketch_size
        threshold = self.threshold
        tail_prob = 0.0
        for unshared in range(size, 0, -1):
            tail_prob += (
                math.comb(size, unshared)
                * (1 - threshold) ** unshared
                * threshold ** (size - unshared)
            )
            if tail_prob > self.miss_chance:
                return unshared
        return 0


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _hash_shingles(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 63-bit hashes of each text's shingles."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.greater(pc.binary_length(word_lists.flatten()), 0)
    offsets = lengths_to_offsets(non_empty.to_numpy(zero_copy_only=False))[
        word_lists.offsets.to_numpy()
    ]
    words = word_lists.flatten().dictionary_encode().filter(non_empty)
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, words.dictionary.cast(pa.binary()).to_numpy(False)
        ),
        np.uint64,
    )

    # Pad each text so that one with fewer than `shingle_size` words still produces a single shingle.
    padded = np.insert(
        word_hashes[words.indices.to_numpy()], np.repeat(offsets[1:], shingle_size), 0
    )
    hashes = np.zeros(max(len(padded) - shingle_size, 0), np.uint64)
    for position in range(shingle_size):
        hashes = _splitmix64_finalize(
            hashes + padded[position : position + len(hashes)]
        )
    hashes = (hashes >> 1).view(np.int64)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        hash_start = start + row * shingle_size
        num_shingles = max(end - start - shingle_size + 1, min(end - start, 1))
        sorted_hashes = np.sort(hashes[hash_start : hash_start + num_shingles])
        yield np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )


def sketch_texts(texts: pa.Array, similarity: SimilaritySettings) -> pa.StructArray:
    """Return each text's `n_shingles`, a 128-bit `set_key` of its shingle set, and its bottom-k `sketch`."""
    hash_sets = list(_hash_shingles(texts, similarity.shingle_words))
    sizes = np.array([len(hashes) for hashes in hash_sets], np.int64)
    keys = pa.array(
        [xxhash.xxh3_128_digest(hashes) for hashes in hash_sets], pa.binary()
    )
    bottom_k = np.concatenate(
        [sizes[:0], *(hashes[: similarity.sketch_size] for hashes in hash_sets)]
    )
    sketches = list_array(
        bottom_k, lengths_to_offsets(np.minimum(sizes, similarity.sketch_size))
    )
    return pa.StructArray.from_arrays(
        [pa.array(sizes), keys, sketches], ["n_shingles", "set_key", "sketch"]
    )


def candidate_pair_mask(
    docs: pa.RecordBatch,
    first: np.ndarray,
    second: np.ndarray,
    similarity: SimilaritySettings,
) -> np.ndarray:
    """Return a mask of row pairs that pass the Jaccard estimate, sampling the union by the merged bottom-k hashes."""
    values, offsets = list_view(docs["sketch"])
    sketch_size = similarity.sketch_size
    set_sizes = docs["n_shingles"].to_numpy()
    sketches = np.full((len(docs), sketch_size), _MISSING_HASH)
    sketches[np.arange(sketch_size) < np.diff(offsets)[:, None]] = values

    numerator, denominator = similarity.ratio()
    mask = denominator * np.minimum(
        set_sizes[first], set_sizes[second]
    ) >= numerator * np.maximum(set_sizes[first], set_sizes[second])
    for pairs in np.array_split(
        np.flatnonzero(mask), mask.sum() // _PAIR_BATCH_SIZE + 1
    ):
        merged = np.sort(
            np.hstack([sketches[first[pairs]], sketches[second[pairs]]]), axis=1
        )
        is_duplicate = np.diff(merged, axis=1, prepend=-1) == 0
        sampled = (np.cumsum(~is_duplicate, axis=1, dtype=np.int32) <= sketch_size) & (
            merged != _MISSING_HASH
        )
        unshared = sampled.sum(axis=1) - 2 * (sampled & is_duplicate).sum(axis=1)
        mask[pairs] = unshared <= similarity.most_unshared()
    return mask


def find_tile_candidates(
    docs: pa.RecordBatch, similarity: SimilaritySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate pairs as two arrays of row indices. `docs` must hold complete tiles, each sorted by `block`.

    Pairs with the same `label` are already connected and are skipped. Pairs with the same `lowest` or `previous` value
    also appear in that value's posting list and are compared there; both columns are -1 for a row in no earlier list.
    """
    block, left, right, label, *earlier_values = (
        docs[name].to_numpy()
        for name in ("block", "left", "right", "label", "lowest", "previous")
    )
    boundaries = group_offsets(docs, TILE_KEY), group_offsets(
        docs, (*TILE_KEY, "block")
    )
    tile_end, block_end = (
        np.repeat(offsets[1:], np.diff(offsets)) for offsets in boundaries
    )
    candidate_start = np.where(left == right, np.arange(len(docs)) + 1, block_end)
    candidate_pairs = []
    for rows in np.array_split(
        np.flatnonzero(block == left), len(docs) // _ROW_BATCH_SIZE + 1
    ):
        pair_counts = tile_end[rows] - candidate_start[rows]
        first = np.repeat(rows, pair_counts)
        second = concat_ranges(candidate_start[rows], pair_counts)
        should_compare = label[first] != label[second]
        for value in earlier_values:
            should_compare &= (value[first] != value[second]) | (value[first] < 0)
        pairs = np.stack([first[should_compare], second[should_compare]])
        candidate_pairs.append(pairs[:, candidate_pair_mask(docs, *pairs, similarity)])
    return tuple(np.hstack(candidate_pairs))


def extract_shingles(text: str, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the shingles as word tuples, so that hash collisions cannot affect match verification."""
    words = text.encode().lower().split()
    return set(
        zip(*(words[position:] for position in range(min(shingle_size, len(words)))))
    )


def verify_candidate_pairs(
    texts: Sequence[str],
    first: np.ndarray,
    second: np.ndarray,
    similarity: SimilaritySettings,
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the pairs that pass an exact Jaccard check. Pairs must be sorted by `first`."""
    shingle_ids = defaultdict(count().__next__)
    numerator, denominator = similarity.ratio()

    @cache
    def get_shingle_ids(row: int) -> np.ndarray:
        return np.fromiter(
            map(
                shingle_ids.__getitem__,
                extract_shingles(texts[row], similarity.shingle_words),
            ),
            np.int32,
        )

    component = np.arange(len(texts))
    rows, starts = np.unique(first, return_index=True)
    for row, candidates in zip(rows.tolist(), np.split(second, starts[1:])):
        candidates = candidates[component[candidates] != component[row]]
        if not len(candidates):
            continue
        row_shingles = get_shingle_ids(row)
        candidate_shingles = [
            get_shingle_ids(candidate) for candidate in candidates.tolist()
        ]
        sizes = np.fromiter(map(len, candidate_shingles), np.int64)
        in_row = np.zeros(len(shingle_ids), bool)
        in_row[row_shingles] = True
        overlap = np.add.reduceat(
            in_row[np.concatenate(candidate_shingles)],
            lengths_to_offsets(sizes)[:-1],
            dtype=np.int64,
        )
        for candidate in candidates[
            denominator * overlap >= numerator * (len(row_shingles) + sizes - overlap)
        ].tolist():
            if component[candidate] != component[row]:
                component[component == component[candidate]] = component[row]
                yield row, candidate
