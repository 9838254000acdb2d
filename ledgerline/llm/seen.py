"""Filters that tell which hashes a corpus holds once, twice, or three times and more.

They are Bloom filters with one hash function, kept side by side: a cell counts
to three in two bits. Two hashes may share a cell, so a count can be too high
but never too low, and a hash that looks rare is rare. The number of cells is
fixed. In a corpus far larger than that, more hashes look frequent, which costs
time and storage in later exact steps and changes no result. Where only repeated
hashes matter, ``count_repeated`` keeps the others out of full filters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.arrays import combine_arrays

#: log2 of the number of cells; four cells take a byte, so this is 32 MB.
CELL_BITS = 27
#: Filters with a larger share of used cells are made again from repeated hashes alone.
FULL = 0.25
#: To be counted exactly, hashes are dealt by their upper bits and sent as the 32 bits after these.
GROUP_BITS = 10
#: Hashes that a task sorts and sends at once.
SENT_AT_ONCE = 1 << 19

_counts = np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3
_SUMS = (np.minimum(_counts[:, None] + _counts[None], 3) << np.array([0, 2, 4, 6])).sum(2).astype(np.uint8)


def _cells(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


class Seen:
    """The filters of one corpus. They travel compressed, as a small corpus leaves most cells empty."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells
        self.bits = int(len(cells)).bit_length() + 1

    def __getstate__(self):
        return len(self.cells), pa.compress(self.cells.tobytes(), codec="zstd", asbytes=True)

    def __setstate__(self, state):
        self.__init__(np.frombuffer(pa.decompress(state[1], state[0], codec="zstd"), np.uint8))

    def times(self, hashes: np.ndarray) -> np.ndarray:
        """How often each hash occurs at most: 0, 1, 2, or 3 for three times and more."""
        cells = _cells(hashes, self.bits)
        return self.cells[cells >> 2] >> (2 * (cells & 3)).astype(np.uint8) & 3

    def used(self) -> float:
        """The share of cells that hold a hash."""
        return sum(np.count_nonzero(self.cells & np.uint8(3 << 2 * lane)) for lane in range(4)) / (4 * len(self.cells))


def _add(seen: np.ndarray, cells: np.ndarray, counts: np.ndarray) -> None:
    """Count ``cells``, each given once, up to three."""
    for lane in range(4):
        own = (cells & 3) == lane
        at, shift = cells[own] >> 2, np.uint8(2 * lane)
        old = seen[at] >> shift & np.uint8(3)
        new = np.minimum(old + np.minimum(counts[own], 3), 3).astype(np.uint8)
        seen[at] += (new - old) << shift


def count_seen(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterable[np.ndarray]], bits: int = CELL_BITS) -> Seen:
    """The filters over all hashes that ``hashes`` finds in the rows' batches."""

    def fill(batches) -> np.ndarray:
        seen = np.zeros(1 << bits - 2, np.uint8)
        for batch in batches:
            for some in hashes(batch):
                _add(seen, *np.unique(_cells(some, bits), return_counts=True))
        return seen

    return Seen(combine_arrays(rows, fill, lambda a, b: _SUMS[a, b], 1 << bits - 2, np.uint8))


def _up_to_three(ordered: np.ndarray) -> np.ndarray:
    """Sorted values without the fourth and later copies of each."""
    keep = np.ones(len(ordered), bool)
    keep[3:] = ordered[3:] != ordered[:-3]
    return ordered[keep]


def _grouped(hashes: list[np.ndarray]) -> pa.RecordBatch:
    """A row for each group of hashes, which holds the next 32 bits of each."""
    ordered = _up_to_three(np.sort(np.concatenate(hashes)))
    groups = np.arange((1 << GROUP_BITS) + 1)
    ends = np.searchsorted(ordered >> np.uint64(64 - GROUP_BITS), groups.astype(np.uint64)).astype(np.int32) * 4
    numbers = (ordered >> np.uint64(32 - GROUP_BITS)).astype(np.uint32)
    numbers = pa.Array.from_buffers(pa.binary(), len(groups) - 1, [None, pa.py_buffer(ends), pa.py_buffer(numbers)])
    return pa.RecordBatch.from_arrays([pa.array(groups[:-1], pa.int32()), numbers], ["group", "numbers"])


def count_repeated(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterable[np.ndarray]], bits: int = CELL_BITS) -> Seen:
    """Like ``count_seen``, but hashes that occur once may be left out, so that they don't fill the cells of a large corpus.

    If the filters get too full to tell, hashes that look repeated are sent through a
    shuffle, four bytes each, and counted there. Only those found twice enter new filters.
    """
    first = count_seen(rows, hashes, bits)
    if first.used() <= FULL:
        return first
    first = rows.sparkSession.sparkContext.broadcast(first)

    def sent(batches):
        waiting, size = [], 0
        for batch in batches:
            for some in hashes(batch):
                waiting.append(some[first.value.times(some) > 1])
                size += len(waiting[-1])
                if size >= SENT_AT_ONCE:
                    yield _grouped(waiting)
                    waiting, size = [], 0
        if size:
            yield _grouped(waiting)

    def fill(batches) -> np.ndarray:
        seen, groups = np.zeros(1 << bits - 2, np.uint8), defaultdict(list)
        for batch in batches:
            for group, numbers in zip(batch["group"].to_pylist(), batch["numbers"]):
                groups[group].append(np.frombuffer(numbers.as_buffer(), np.uint32))
        for group in list(groups):
            numbers, counts = np.unique(np.concatenate(groups.pop(group)), return_counts=True)
            numbers, counts = numbers[counts > 1].astype(np.uint64), counts[counts > 1]
            cells = _cells((np.uint64(group) << np.uint64(32) | numbers) << np.uint64(32 - GROUP_BITS), bits)
            heads = np.flatnonzero(np.diff(cells, prepend=-1))
            if len(heads):
                _add(seen, cells[heads], np.add.reduceat(counts, heads))
        return seen

    # A task holds its groups' numbers, so there are more tasks for a larger table.
    tasks = min(4 * rows.rdd.getNumPartitions(), 1 << GROUP_BITS)
    dealt = rows.mapInArrow(sent, "group int, numbers binary").repartition(tasks, "group")
    repeated = Seen(combine_arrays(dealt, fill, lambda a, b: _SUMS[a, b], 1 << bits - 2, np.uint8))
    first.destroy()
    return repeated
