"""Moving between Arrow batches and NumPy inside a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of a row of items starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes `start` to `start + length - 1` of each pair, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all `strings`, none of which is null, and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, content = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `byte_view`. The bytes are not copied."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_view(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The items of all `lists`, none of which is null, and the offsets that delimit them."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def list_array(items: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of `list_view`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32, copy=False), items)


def group_offsets(batch: pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    """The offsets that delimit the runs of rows that are equal in the integer columns `key`."""
    keys = np.column_stack([batch[name].to_numpy() for name in key])
    return np.concatenate(
        [[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(batch)]]
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """A partition that is sorted by `key`, cut anew so that no group straddles two batches. Groups must be small."""
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*unfinished, batch])
        last_start = group_offsets(batch, key)[-2]
        unfinished = [batch.slice(last_start)]
        if last_start:
            yield batch.slice(0, last_start)
    yield from unfinished


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """The batches of each group of a partition that is sorted by `key`, without gathering them."""

    def runs() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            for start, end in pairwise(group_offsets(batch, key).tolist()):
                yield [batch[name][start].as_py() for name in key], batch.slice(
                    start, end - start
                )

    return (map(itemgetter(1), group) for _, group in groupby(runs(), itemgetter(0)))
