"""Stretches of text that repeat themselves over and over, such as loops of a broken generator.

A run is a stretch of words that keeps repeating with some period and that no
neighbouring word continues. Two places where the same words follow, but different
words stand before and after them, are a maximal pair. If the places lie no further
apart than the words they share, both copies touch or overlap, and the pair spans
exactly one run; nothing has to be extended.

Pairs are found in the tree of intervals that a suffix array's common prefixes form,
from the deepest interval up. Each interval has a list of its places, in order, and
places fall into classes by the word on their left. Where two lists meet, only
neighbours of different classes are paired: copies that overlap lie at equal
distances, so any pair further apart spans the same run.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.words import mix

WORDS_AT_ONCE = 200_000


def _suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in order, words that each shares with the one before it), by doubling the ranked length."""
    ranks, length, count = [np.unique(words, return_inverse=True)[1]], 1, len(words)
    while int(ranks[-1].max()) + 1 < count:
        following = np.zeros(count, np.int64)
        following[: count - length] = ranks[-1][length:] + 1
        ranks.append(np.unique(ranks[-1] * (count + 1) + following, return_inverse=True)[1])
        length *= 2
    order = np.empty(count, np.int64)
    order[ranks[-1]] = np.arange(count)
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(count, np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        inside = np.flatnonzero((left < count) & (right < count))
        same = inside[ranks[level][left[inside]] == ranks[level][right[inside]]]
        for sums in (left, right, common[1:]):
            sums[same] += 1 << level
    return order, common


def _repeated_places(words: np.ndarray, length: int) -> np.ndarray:
    """The places of all words that lie in ``length`` words found twice or more."""
    starts = len(words) - length + 1
    if starts <= 0:
        return np.zeros(0, np.int64)
    sums = np.zeros(starts, np.uint64)  # two sums that agree by chance only add places to look at
    for i in range(length):
        sums = mix(sums + words[i : i + starts].astype(np.uint64))
    _, within, counts = np.unique(sums, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[within] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[again] += 1
    edges[again + length] -= 1
    return np.flatnonzero(np.cumsum(edges[:-1]))


def find_runs(words: np.ndarray, min_words: int = 12) -> list[tuple[int, int, int]]:
    """(first word, end, smallest period) of every run of at least ``min_words`` words and two periods.

    ``words`` are numbers from 0, equal for equal words. Several texts may follow one another
    if no word of one has a number from another.
    """
    shared = max(-(-min_words // 2), 1)  # the copies of a run share half of its words at least
    places = _repeated_places(words, shared)
    if not len(places):
        return []
    # Only repeated words are sorted. A gap between them becomes a word of its own.
    gaps = np.append(np.flatnonzero(np.diff(places) > 1) + 1, len(places))
    order, common = _suffix_order(np.insert(words[places], gaps, words.max() + 1 + np.arange(len(gaps))))
    left = [-1, *words[:-1].tolist()]
    found: dict[tuple[int, int], int] = {}

    def joined(some: list[int], others: list[int], depth: int) -> list[int]:
        """All places of two parts of an interval, noting the runs that pairs between the parts span."""
        if len(some) < len(others):
            some, others = others, some
        pairs = []
        for place in others:
            at = bisect_left(some, place)
            if at:
                pairs.append((some[at - 1], place))
            if at < len(some):
                pairs.append((place, some[at]))
        for a, b in pairs:
            if b - a <= depth and b - a + depth >= min_words and left[a] != left[b]:
                run = (a, b + depth)
                found[run] = min(found.get(run, b - a), b - a)
        for place in others:
            insort(some, place)
        return some

    open_intervals: list[tuple[int, list[int]]] = []
    for place, following in zip(np.insert(places, gaps, -1)[order].tolist(), [*common[1:].tolist(), 0]):
        own = [place]
        while open_intervals and open_intervals[-1][0] >= max(following, shared):
            depth, others = open_intervals.pop()
            own = joined(others, own, depth)
        if following >= shared:
            open_intervals.append((following, own))
    return sorted((start, end, period) for (start, end), period in found.items())


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of a few texts at a time."""
    block, size = [], 0
    for text in texts.cast(pa.large_binary()):
        block.append((text.as_py() or b"").split())  # at [\x20\x09-\x0D]
        size += len(block[-1])
        if size > WORDS_AT_ONCE:
            yield block
            block, size = [], 0
    yield block


def _collapse(min_words: int):
    def collapse(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for block in _blocks(texts):
            numbers: dict[tuple[int, bytes], int] = {}
            words = np.array([numbers.setdefault((i, word), len(numbers)) for i, text in enumerate(block) for word in text], np.int64)
            heads = np.cumsum([0, *map(len, block)])
            own: list[list[dict]] = [[] for _ in block]
            for start, end, period in find_runs(words, min_words) if len(words) else []:
                text = int(np.searchsorted(heads, start, "right")) - 1
                own[text].append({"start": start - int(heads[text]), "length": end - start, "period": period})
            for text, found in zip(block, own):
                if found:
                    keep = np.ones(len(text), bool)
                    for run in found:
                        keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
                    text = [text[i] for i in np.flatnonzero(keep).tolist()]
                collapsed.append(b" ".join(text).decode())
            runs += own
        return pa.StructArray.from_arrays([pa.array(runs, _RUNS), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return F.arrow_udf(collapse, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(text: Column, min_words: int = 12) -> Column:
    """A struct of a text's ``runs`` and the text with every run ``collapsed`` to its first period.

    Words are runs of characters other than ``[\\x20\\x09-\\x0D]``; case counts. Each run has
    ``start`` (word number from 0), ``length`` and smallest ``period``, both in words, in the
    order of start and period. A run has at least ``min_words`` words and two periods. Words
    outside runs stay, joined by one space. A null or empty text has no runs and stays empty.
    """
    return _collapse(min_words)(text)
