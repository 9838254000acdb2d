"""Exact join of documents whose sets of word shingles are nearly the same.

Two sets that reach the threshold differ in few shingles. So if shingles are put
in one order for all documents, rare ones first, two similar documents share one
of the first few. Documents are indexed by these:

- A shingle that only one document has leads to no partner and is not indexed.
- A rare one (two documents) is indexed by itself.
- Frequent shingles would each lead to many wrong partners, so only combinations of
  them are indexed. Of a small document these are all pairs in its prefix, which is
  one shingle longer for it: similar documents then share two of its shingles.
- A large document has too many pairs. Its prefix is extended over all its frequent
  shingles, which are dealt into parts by hash, and each part is one combination.
  There are more parts than similar documents can differ in, so such documents
  agree in one part at least.

Documents that meet in the index are then compared exactly, shingle by shingle.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.seen import CELL_BITS, count_repeated
from ledgerline.llm.storage import stored
from ledgerline.llm.words import mix, shingle_hashes, text_blocks, word_hashes


#: Sets and shingles in a block of a family; a task compares two blocks at most.
BLOCK_SETS = 1500
BLOCK_SHINGLES = 2_000_000
COLUMNS_AT_ONCE = 2048
ROWS_AT_ONCE = 256
#: Sets that a task sends at once.
SETS_AT_ONCE = 1000
#: Sets whose smaller partners have at most so many shingles are indexed by pairs of frequent ones.
PAIRED_SHINGLES = 64


class Prefixes:
    """Index entries of shingle sets for a threshold in percent."""

    def __init__(self, percent: int):
        self.percent = percent
        self.levels = [1]  # the least set size of each level; sizes within one differ by a fifth at most
        while self.levels[-1] < 1 << 40:
            self.levels.append(max(self.levels[-1] + 1, self.levels[-1] * 6 // 5))

    def smallest_partner(self, size: int) -> int:
        return -(-self.percent * size // 100)

    def may_differ(self, level: int) -> int:
        """In how many shingles two similar sets can differ at most, the smaller being in ``level``."""
        return (100 - self.percent) * (self.levels[level + 1] - 1) // self.percent

    def entries(self, shingles: np.ndarray, seen: np.ndarray) -> np.ndarray | None:
        """Index entries of one set; None if it has too many shingles of its own to have a partner."""
        may_miss = len(shingles) - self.smallest_partner(len(shingles))
        room = may_miss + 1 - int((seen < 2).sum())
        if room <= 0:
            return None
        rare = mix(shingles[seen == 2][:room] + np.uint64(1))
        if len(rare) == room:
            return rare
        frequent, found = shingles[seen > 2], [rare]
        least = self.smallest_partner(len(shingles))
        if least <= PAIRED_SHINGLES:
            found.append(self._pairs(frequent[: room - len(rare) + 1]))
        if least < 2:  # sets this small may share a single shingle
            found.append(mix(frequent[: room - len(rare)] + np.uint64(2)))
        if len(shingles) > PAIRED_SHINGLES:
            low, high = np.searchsorted(self.levels, [max(least, PAIRED_SHINGLES + 1), len(shingles)], "right") - 1
            found += [self._parts(frequent, level) for level in range(low, high + 1)]
        return np.concatenate(found)

    def _pairs(self, frequent: np.ndarray) -> np.ndarray:
        first, second = np.triu_indices(len(frequent), 1)
        return mix(mix(frequent[first]) + frequent[second])

    def _parts(self, frequent: np.ndarray, level: int) -> np.ndarray:
        differ = self.may_differ(level)
        parts = differ + 2 + differ // 4
        part = (mix(frequent) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(frequent[order])])
        ends = np.searchsorted(part[order], np.arange(parts + 1))
        entries = mix(mix(sums[ends[1:]] - sums[ends[:-1]]) + np.uint64(level << 32) + np.arange(parts).astype(np.uint64))
        # Each shingle in which two sets differ spoils one part at most. A set that fills more parts than
        # that agrees with its partner in a filled one; empty parts would lead to every set of its size.
        filled = np.diff(ends) > 0
        return entries[filled] if filled.sum() > differ else entries


def _shingle_sets(texts: pa.Array, words: int):
    """Yield the sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_blocks(texts):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets), words)
        ends = bounds.tolist()
        for a, b in zip(ends[:-1], ends[1:]):
            yield np.unique(hashes[a:b])


def _groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first one that links reach, comparing all of them with each other."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    rows, column = rows[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        member = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(column[-1]) + 1 - start)), np.float32)
        member[rows[a:b], column[a:b] - start] = 1
        common += member @ member.T
    sizes = np.array([len(s) for s in sets])
    linked = np.eye(len(sets), dtype=bool)
    some = [slice(i, i + ROWS_AT_ONCE) for i in range(0, len(sets), ROWS_AT_ONCE)]  # bounds the wide integers below
    for rows in some:
        shared = common[rows].astype(np.int64)
        linked[rows] |= 100 * shared >= percent * (sizes[rows, None] + sizes - shared)
    del common
    first = np.arange(len(sets))
    while True:
        reached = np.concatenate([np.where(linked[rows], first, len(sets)).min(1) for rows in some])
        reached = reached[reached]
        if (reached == first).all():
            return first
        first = reached


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, cell_bits: int = CELL_BITS) -> DataFrame:
    """Group documents linked by shingle sets of at least ``percent`` Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles) and ``component_id``,
    the smallest ``doc_id`` that links reach. A text of fewer words than a
    shingle is one shingle. A text without words, or null, is linked with nothing.
    Rows that repeat a ``doc_id`` are documents of their own. A null ``doc_id``
    never names a group of others; alone, it names its own.

    Equal sets are one set from the start. Sets that meet in index entries form
    a family, and only sets of one family are compared. A family goes to one task
    as a whole, or in pairs of blocks if it is large; what comes back is one link
    for each set, not one for every pair.
    """
    spark, prefixes = docs.sparkSession, Prefixes(percent)

    def hashes(batch):
        for _, data, offsets in text_blocks(batch["text"]):
            yield shingle_hashes(*word_hashes(data, offsets), words)[0]

    seen = spark.sparkContext.broadcast(count_repeated(docs.select("text"), hashes, cell_bits))

    def index(batches):
        # The sets are larger than their texts, so few are held at once.
        for batch in (b.slice(i, SETS_AT_ONCE) for b in batches for i in range(0, b.num_rows, SETS_AT_ONCE)):
            sizes, names, sets, entries = [], [], [], []
            for shingles in _shingle_sets(batch["text"], words):
                found = prefixes.entries(shingles, seen.value.times(shingles)) if len(shingles) else None
                sizes.append(len(shingles))
                names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                sets.append(None if found is None else shingles.tobytes())
                entries.append(None if found is None else found.view(np.int64))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "name": pa.array(names, pa.binary()), "shingles": pa.array(sets, pa.binary()), "entries": pa.array(entries, pa.list_(pa.int64()))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles bigint, name binary, shingles binary, entries array<bigint>"
    indexed = stored(docs.select("doc_id", "text").mapInArrow(index, schema), "shingle-sets")
    seen.destroy()
    sets = indexed.where("shingles is not null").select("name", "shingles")
    entries = indexed.where("entries is not null").select("name", F.explode("entries").alias("entry")).distinct()
    leads = entries.groupBy("entry").agg(F.min("name").alias("lead"), F.max("name").alias("last")).where("lead != last").drop("last")
    families = connected_components(entries.join(leads, "entry").select(F.col("name").alias("a"), F.col("lead").alias("b")))
    related = sets.join(families.withColumnRenamed("node", "name"), "name").dropDuplicates(["name"])
    sizes = related.groupBy("component").agg(F.count("*").alias("sets"), F.sum(F.octet_length("shingles") / 8).alias("total"))
    blocks = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("component", F.least(own, other), F.greatest(own, other)))
    dealt = related.join(sizes.select("component", blocks.alias("blocks")), "component").select(F.explode(pairs).alias("pair"), "name", "shingles")

    def compare(batches):
        pair, names, sets = None, [], []
        links: list[tuple[bytes, bytes]] = []

        def finish():
            if len(sets) > 1:
                links.extend((names[i], names[first]) for i, first in enumerate(_groups(sets, percent)) if first != i)

        for batch in batches:
            for key, name, shingles in zip(batch["pair"].to_pylist(), batch["name"].to_pylist(), batch["shingles"]):
                if key != pair:
                    finish()
                    pair, names, sets = key, [], []
                names.append(name)
                sets.append(np.frombuffer(shingles.as_buffer(), np.uint64))
        finish()
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.binary()) for i in (0, 1)], ["a", "b"])

    links = dealt.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "a binary, b binary")
    groups = connected_components(stored(links, "near-copy-links")).select(F.col("node").alias("name"), F.col("component").alias("group"))

    members = indexed.select("doc_id", "n_shingles", "name").join(groups, "name", "left").withColumn("group", F.coalesce("group", "name"))
    first = members.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return members.join(first, "group", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
