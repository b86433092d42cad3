"""Vectorized byte-level BPE tokenization of Arrow batches: pre-tokenization, merging and decoding."""

import heapq
import json
import os
import re
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from rowtide.llm.batches import (
    binary_array,
    byte_view,
    list_array,
    list_view,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _BLANK = range(5)
_CLASS_SAMPLES = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# Vectorized merging takes one iteration per byte of the longest word, so words over this limit use a heap instead.
_MAX_VECTORIZED_BYTES = 64
_NO_MERGE = np.iinfo(np.int32).max


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; others use code points from 256 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = (byte for byte in range(256) if byte not in printable)
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        model["type"] != "BPE" or any(model.get(option) for option in options),
        splitter.get("type") != "ByteLevel"
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True),
        any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        ),
        config["normalizer"],
    ]
    if any(unsupported):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


class ByteBpe:
    """Byte-level BPE tokenizer loaded from a `tokenizers` JSON file, by default `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""

    def __init__(self, path: str | None = None):
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            ).read_bytes()
        )
        _check_supported(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        self._special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in self._special.items()}
        # All unknown ids decode to the extra empty entry at the end.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._classes = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's character class, computed once with `tokenizers` to match its Unicode version."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ).tolist():
            matches = (
                kind
                for kind, sample in _CLASS_SAMPLES.items()
                if len(pre_tokenize(sample + chr(point))) == 1
            )
            self._classes[point] = next(matches, _BLANK)
        return self._classes[code_points]

    def _byte_classes(self, content: np.ndarray) -> np.ndarray:
        """Return the class of the UTF-8 character that each byte belongs to."""
        classes = self._classes_of(np.arange(256))[content]
        non_ascii = np.flatnonzero(content >= 0x80)
        points = np.frombuffer(
            content[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        classes[non_ascii] = np.repeat(
            self._classes_of(points), 2 + (points >= 0x800) + (points >= 0x10000)
        )
        return classes

    def _special_spans(
        self, raw: bytes, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        present = sorted(
            (token for token in self._special if token in raw), key=len, reverse=True
        )
        if not present:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present)))
        bounds = text_offsets.tolist()
        return [
            match.span()
            for start, end in zip(bounds, bounds[1:])
            for match in pattern.finditer(raw, start, end)
        ]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize `texts` into a flat array of words and the offsets that delimit each text's words.

        A word is a special token, an English contraction, or a run of letters, numbers, symbols or whitespace. The
        last space before another run belongs to that run.
        """
        content, text_offsets = byte_view(texts)
        raw = content.tobytes()
        classes = self._byte_classes(content)
        special_spans = self._special_spans(raw, text_offsets)
        bounds = np.union1d(text_offsets, np.array(special_spans, np.int64).ravel())

        is_start = np.zeros(len(content) + 1, bool)
        is_space = classes == _BLANK
        is_start[bounds] = True
        last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_start[1:-1])
        while (is_continuation := content[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation
        is_start[last_spaces] = True
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (content[:-1] != 0x20)

        quotes = np.flatnonzero((content == 0x27) & is_start[:-1])
        for quote, bound in zip(
            quotes.tolist(), bounds[np.searchsorted(bounds, quotes, "right")].tolist()
        ):
            if contraction := _CONTRACTION.match(raw, quote, bound):
                is_start[quote + 1], is_start[contraction.end()] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        word_offsets = np.flatnonzero(is_start)
        return binary_array(content, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32)

    def _merge_in_step(self, symbols: np.ndarray) -> None:
        """Merge the lowest-ranked pair of every row in place until none remain. Consumed symbols become -1."""
        num_words, width = symbols.shape
        ranks = np.full_like(symbols, _NO_MERGE)
        ranks[:, :-1] = self._ranks(
            symbols[:, :-1].ravel(), symbols[:, 1:].ravel()
        ).reshape(num_words, -1)
        next_pos, prev_pos = (
            np.tile(np.arange(width, dtype=np.int8) + step, (num_words, 1))
            for step in (1, -1)
        )
        rows = np.arange(num_words)
        while len(rows):
            pos = ranks[rows].argmin(axis=1)
            rank = ranks[rows, pos]
            can_merge = rank != _NO_MERGE
            rows = rows[can_merge]
            pos = pos[can_merge]
            merged = self._merged_ids[rank[can_merge]]
            removed_pos = next_pos[rows, pos]
            left = prev_pos[rows, pos]
            right = next_pos[rows, removed_pos]
            symbols[rows, pos], symbols[rows, removed_pos], next_pos[rows, pos] = (
                merged,
                -1,
                right,
            )
            ranks[rows, pos] = ranks[rows, removed_pos] = _NO_MERGE
            valid = right < width
            prev_pos[rows[valid], right[valid]] = pos[valid]
            ranks[rows[valid], pos[valid]] = self._ranks(
                merged[valid], symbols[rows[valid], right[valid]]
            )
            valid = left >= 0
            ranks[rows[valid], left[valid]] = self._ranks(
                symbols[rows[valid], left[valid]], merged[valid]
            )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to a single word using a heap, in O(n log n)."""
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        heap: list[tuple[int, int, int]] = []

        def pair_key(pos: int) -> int:
            return (
                symbols[pos] << 32 | symbols[next_pos[pos]]
                if pos >= 0 and next_pos[pos] < len(symbols)
                else -1
            )

        def push_candidate(pos: int) -> None:
            if pair_key(pos) in self._pairs:
                heapq.heappush(
                    heap, (self._pairs.get_loc(pair_key(pos)), pos, pair_key(pos))
                )

        for pos in range(len(symbols)):
            push_candidate(pos)
        while heap:
            rank, pos, queued_key = heapq.heappop(heap)
            if pair_key(pos) == queued_key:
                removed_pos = next_pos[pos]
                symbols[pos], symbols[removed_pos] = int(self._merged_ids[rank]), -1
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids by merging its byte pairs in rank order, leftmost first on ties."""
        content, offsets = byte_view(words)
        symbols = self._byte_ids[content]
        lengths = np.diff(offsets)
        for length in np.unique(lengths[lengths > 1]).tolist():
            byte_indices = offsets[:-1][lengths == length, None] + np.arange(length)
            block = symbols[byte_indices]
            if length <= _MAX_VECTORIZED_BYTES:
                self._merge_in_step(block)
            else:
                block[:] = [self._merge_by_heap(word) for word in block.tolist()]
            for token in (token for token in self._special if len(token) == length):
                is_token = (
                    content[byte_indices] == np.frombuffer(token, np.uint8)
                ).all(axis=1)
                block[is_token] = [self._special[token], *[-1] * (length - 1)]
            symbols[byte_indices] = block
        return list_array(
            symbols[symbols >= 0], lengths_to_offsets(symbols >= 0)[offsets]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids, offsets = list_view(ids)
        unknown_id = len(self._spellings) - 1
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
        ).astype(np.int32)
        content, token_offsets = byte_view(self._spellings.take(flat_ids))
        texts = binary_array(content, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
