"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored in a flat, memory-mapped file.

Each arc consumes one byte or the end-of-word symbol and emits the common id prefix of all words reachable through it.
Emitting ids as early as possible lets different prefixes reach equivalent states, so words also share suffixes.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from rowtide.llm.batches import byte_view, list_array, lengths_to_offsets, concat_ranges

_END_OF_WORD = 256
_SYMBOLS = 257

_Entry = tuple[bytes, tuple[int, ...]]
_Arc = tuple[int, tuple[int, ...], int]


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a mapping from words to token ids into an FST, serialized as an array of 32-bit integers.

    The layout is: start state, number of arcs, sorted arc keys (state and symbol), target states, output offsets
    and outputs.
    """
    states: dict[tuple[_Arc, ...], int] = {(): 0}

    def build_state(words: list[_Entry], depth: int) -> int:
        """Build or reuse the state for `words`, which share a `depth`-byte prefix and hold the ids not yet emitted."""
        arcs = []
        for symbol, group in groupby(words, lambda entry: entry[0][depth : depth + 1]):
            group = list(group)
            output = commonprefix([ids for _, ids in group])
            if symbol:
                remainders = [(word, ids[len(output) :]) for word, ids in group]
                arcs.append((symbol[0], output, build_state(remainders, depth + 1)))
            else:
                arcs.append((_END_OF_WORD, output, 0))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start = build_state(sorted((word, tuple(ids)) for word, ids in entries.items()), 0)
    keys = [
        state * _SYMBOLS + symbol
        for arcs, state in states.items()
        for symbol, _, _ in arcs
    ]
    targets = [target for _, _, target in chain.from_iterable(states)]
    outputs = [output for _, output, _ in chain.from_iterable(states)]
    offsets = lengths_to_offsets([len(output) for output in outputs]).tolist()
    return np.array(
        [start, len(keys), *keys, *targets, *offsets, *chain.from_iterable(outputs)],
        "<i4",
    ).tobytes()


class Lexicon:
    """A compiled lexicon, memory-mapped so that all tasks on a node share one copy without loading it up front."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, "<i4", "r"))
        self._start, num_arcs = data[:2].tolist()
        self._keys, self._targets, self._offsets, self._outputs = np.split(
            data[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )

    @property
    def states(self) -> int:
        """The number of states, including the final state."""
        return self._start + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the `words` found in the lexicon and their token ids, using a vectorized FST traversal."""
        content, offsets = byte_view(words)
        symbols = np.insert(content.astype(np.int32), offsets[1:], _END_OF_WORD)
        offsets = offsets + np.arange(len(offsets))
        visited_arcs = np.zeros(len(symbols), np.int64)
        is_known = np.zeros(len(words), bool)

        active = np.arange(len(words) if len(self._keys) else 0)
        pos = offsets[active]
        state = np.full(len(active), self._start, np.int32)
        while len(active):
            key = state * _SYMBOLS + symbols[pos]
            arc = visited_arcs[pos] = np.minimum(
                np.searchsorted(self._keys, key), len(self._keys) - 1
            )
            has_arc = self._keys[arc] == key
            at_end = symbols[pos] == _END_OF_WORD
            is_known[active[has_arc & at_end]] = True
            can_advance = has_arc & ~at_end
            active = active[can_advance]
            pos = pos[can_advance] + 1
            state = self._targets[arc[can_advance]]

        path_lengths = np.diff(offsets)[is_known]
        path = visited_arcs[concat_ranges(offsets[:-1][is_known], path_lengths)]
        output_lengths = self._offsets[path + 1] - self._offsets[path]
        ids = self._outputs[concat_ranges(self._offsets[path], output_lengths)]
        return is_known, list_array(
            ids, lengths_to_offsets(output_lengths)[lengths_to_offsets(path_lengths)]
        )
