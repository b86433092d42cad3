"""Blocked Bloom filters using built-in expressions: built with an aggregation and probed with a broadcast join.

Each key sets four bits of one 64-bit word, one per 16-bit lane. A filter is stored as a table of its non-zero words.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from rowtide.sources.scratch import checkpointed

# Maximum number of words to broadcast (a 64 MiB bit array). Larger filters are folded down to this size, which raises
# the false positive rate but introduces no false negatives.
MAX_WORDS = 1 << 23

_BITS_PER_KEY = 4


def _word_index(key_col: str, num_words: int) -> Column:
    return pmod(
        shiftrightunsigned(xxhash64(key_col), 4 * _BITS_PER_KEY), lit(num_words)
    )


def _bit_mask(key_col: str) -> Column:
    bit_positions = (
        f"{16 * lane} + int(shiftright(xxhash64({key_col}), {4 * lane}) & 15)"
        for lane in range(4)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))


class BloomFilter(NamedTuple):
    """A Bloom filter of `size` 64-bit words, stored sparsely as its non-zero `words`."""

    words: DataFrame
    size: int

    def split(self, df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose key may be in the filter and rows whose key is not, without a shuffle."""
        probed_df = df.join(
            broadcast(self.words),
            _word_index(key_col, self.size) == col("filter_word"),
            "left",
        )
        might_contain = coalesce("filter_bits", lit(0)).bitwiseAND(
            _bit_mask(key_col)
        ) == _bit_mask(key_col)
        return probed_df.filter(might_contain).select(df.columns), probed_df.filter(
            ~might_contain
        ).select(df.columns)


def _compute_word_masks(df: DataFrame, key_col: str) -> tuple[DataFrame, int]:
    """Return each row's word index and bit mask, and the word count of a filter sized for one or two rows per word."""
    num_words = 1 << (df.count() // 2).bit_length()
    return (
        df.select(
            _word_index(key_col, num_words).alias("word"),
            _bit_mask(key_col).alias("bits"),
        ),
        num_words,
    )


def _fold_filter(words_df: DataFrame, num_words: int, max_words: int) -> BloomFilter:
    num_words = min(num_words, 1 << (max_words.bit_length() - 1))
    folded_df = words_df.groupBy((col("word") % num_words).alias("filter_word")).agg(
        bit_or("bits").alias("filter_bits")
    )
    return BloomFilter(checkpointed(folded_df), num_words)


def build_bloom_filter(
    df: DataFrame, key_col: str, max_words: int = MAX_WORDS
) -> BloomFilter:
    """Build a Bloom filter containing every value of `key_col`."""
    return _fold_filter(*_compute_word_masks(df, key_col), max_words)


def build_duplicate_key_filter(
    df: DataFrame, key_col: str, max_words: int = MAX_WORDS
) -> BloomFilter:
    """Build a Bloom filter containing every duplicated value of `key_col`, from the bits set at least twice.

    Each task aggregates its words locally, so only words are shuffled and merged, never keys. A bit that is set by OR
    but not by XOR was hit an even number of times. If two hits per such bit and one per other set bit account for all
    of a word's hits, the even bits are exactly its repeated bits. Otherwise some bit was hit three or more times, and
    all set bits are kept.
    """
    masks_df, num_words = _compute_word_masks(df, key_col)
    words_df = masks_df.groupBy("word").agg(
        expr("bit_or(bits) AS seen"),
        expr("bit_or(bits) & ~bit_xor(bits) AS even"),
        expr("sum(bit_count(bits)) AS hits"),
    )
    repeated_bits_df = words_df.selectExpr(
        "word", "IF(hits = bit_count(seen) + bit_count(even), even, seen) AS bits"
    )
    return _fold_filter(
        repeated_bits_df.filter(bit_count("bits") >= _BITS_PER_KEY),
        num_words,
        max_words,
    )
