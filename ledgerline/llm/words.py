"""Words and shingles of many texts at once, as numpy arrays inside a task.

A word is a run of bytes other than ``[\\x20\\x09-\\x0D]``; A-Z count as a-z. Each
word gets a 64-bit hash that depends only on its bytes, so tasks on different
machines agree. Texts are taken in blocks of a quarter megabyte, which bounds the
memory of a task whatever the batch holds; a longer text makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def _byte_values() -> np.ndarray:
    values = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[SPACE] = 0
    return values


_VALUES = _byte_values()
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers[base]
    if len(table) < length:
        steps = np.full(max(length, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) of consecutive rows; a null text is an empty one."""
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield start, data[ends[start] : ends[stop]], ends[start : stop + 1] - ends[start]
        start = stop
    # Spark keeps its Python workers for later jobs, and Arrow what earlier batches took, until it is told.
    pa.default_memory_pool().release_unused()


def word_spans(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The position of every word's first byte."""
    solid = ~SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = solid[heads]
    return np.flatnonzero(first)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, bounds): the words of text i are hashes[bounds[i]:bounds[i + 1]]."""
    begin = word_spans(data, offsets)
    bounds = np.searchsorted(begin, offsets)
    if not len(begin):
        return np.zeros(0, np.uint64), bounds
    sums = np.add.reduceat(_VALUES[data] * _power_table(_BASE, len(data)), begin)
    return mix(sums * _power_table(_INVERSE, len(data))[begin]), bounds


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each run of ``size`` words, bounds). Fewer words make one shingle, no words none."""
    counts = np.diff(bounds)
    at, end = np.arange(len(hashes)), np.repeat(bounds[1:], counts)
    total = np.zeros(len(hashes), np.uint64)
    for j, salt in enumerate(np.random.Generator(np.random.PCG64(21)).integers(1, 1 << 63, size, np.uint64)):
        left = max(len(hashes) - j, 0)
        inside = at[:left] + j < end[:left]
        total[:left] += np.where(inside, hashes[j:] * (salt * np.uint64(2) + np.uint64(1)), np.uint64(0))
    whole = (at + size <= end) | (at == np.repeat(bounds[:-1], counts))
    return mix(total[whole]), np.concatenate([[0], np.cumsum(whole)])[bounds]


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each ``data[begin:end]``, white space included."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    values = _VALUES if fold_case else _EXACT_VALUES
    values = np.where(SPACE, _EXACT_VALUES, values)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power_table(_BASE, len(data)), out=sums[1:])
    total = (sums[end] - sums[begin]) * _power_table(_INVERSE, len(data) + 1)[begin]
    return mix(total + (end - begin).astype(np.uint64))


_EXACT_VALUES = np.random.Generator(np.random.PCG64(22)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
