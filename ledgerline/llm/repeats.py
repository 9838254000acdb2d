"""Removing long passages that occur more than once, byte by byte.

A passage of ``length`` bytes that starts at two places must go at both. To find
equal ones without comparing or sorting all of them, each passage is named by its
anchor, the half-length string inside it with the smallest hash: equal passages
have equal anchors. Neighbouring passages mostly share an anchor and form a run.

- Runs whose anchor occurs once are left out; filters of fixed size tell which.
- Runs that are equal as a whole repeat as a whole, so copies of documents cost
  a row for each run, not for each byte.
- Runs that differ but have one anchor are compared in blocks of a few neighbouring
  passages. If no other run has the bytes that all passages of a block share, none
  of them repeats; if another has all bytes of the block, each of them does.
- Only the passages of the blocks between those cases are compared one by one.

Of equal runs and blocks, one copy takes part in the next step. Texts are read again
for each step, not stored or sent.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.seen import CELL_BITS, count_repeated, count_seen
from ledgerline.llm.storage import stored
from ledgerline.llm.words import mix, span_hashes, text_blocks

#: Texts are read in blocks of about this many bytes: a block's arrays take some 80 times as much.
_BLOCK = 1 << 18


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the string of ``length`` bytes at each position that has one."""
    begin = np.arange(max(len(data) - length + 1, 0))
    return span_hashes(data, begin, begin + length)


def _runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """(document, first passage, number of passages, distance from there to the anchor, anchor hash) of each run."""
    half = length // 2
    width = length - half + 1  # half-length strings in a passage
    hashes = _string_hashes(data, half)
    passages = len(hashes) - width + 1
    none = np.zeros(0, np.int64)
    if passages <= 0:
        return none, none, none, none, np.zeros(0, np.uint64)
    # The least hash of each window, the leftmost of equal ones: minima from both ends of blocks of its width.
    keys = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes)).astype(np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(keys)] = keys
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).reshape(-1)
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    least = np.minimum(behind[:passages], ahead[width - 1 : width - 1 + passages])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(passages + 1, np.int64)  # 1 where a passage lies within one text
    long = np.flatnonzero(np.diff(offsets) >= length)
    np.add.at(inside, offsets[long], 1)
    np.add.at(inside, offsets[long + 1] - length + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    change = np.ones(passages + 1, bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(change)
    first, count = edges[:-1][inside[edges[:-1]]], np.diff(edges)[inside[edges[:-1]]]
    # Anchors have the least hashes of all, so these are spread anew over the filters' cells.
    return np.searchsorted(offsets, first, "right") - 1, first, count, anchor[first] - first, mix(hashes[anchor[first]])


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, number) for every number from ``low`` to ``high`` of each row."""
    count = high - low + 1
    row = np.repeat(np.arange(len(count)), count)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + low[row]


def _hashes(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def _shared(rows: DataFrame, column: str, cell_bits: int):
    """Test that is true for each hash in ``column`` that other rows have too, and for very few others.

    Different hashes in one cell of a filter look shared. Those that pass the first
    filter are counted again in another, where the cells are dealt anew; otherwise
    the false ones would grow with the square of the corpus.
    """
    broadcast = rows.sparkSession.sparkContext.broadcast
    first = broadcast(count_repeated(rows.select(column), lambda batch: [_hashes(batch[column])], cell_bits))

    def passed(batch):
        hashes = _hashes(batch[column])
        yield mix(hashes[first.value.times(hashes) > 1])

    second = broadcast(count_seen(rows.select(column), passed, cell_bits))
    return lambda hashes: (first.value.times(hashes) > 1) & (second.value.times(mix(hashes)) > 1)


def _condition(test):
    return F.arrow_udf(lambda column: pa.array(test(_hashes(column))), "boolean")


def _cut(length: int):
    def cut(texts: pa.Array, firsts: pa.Array, ends: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for text, first, end in zip(texts.cast(pa.binary()).to_pylist(), firsts.to_pylist(), ends.to_pylist()):
            text = text or b""
            if first:
                edges = np.zeros(len(text) + 1, np.int64)
                np.add.at(edges, np.array(first), 1)
                np.add.at(edges, np.array(end) - 1 + length, -1)
                gone = (np.cumsum(edges[:-1]) > 0).astype(np.uint8)
                removed.append(int(gone.sum()))
                spans.append(len(re.findall(b"\x01+", gone.tobytes())))
                text = np.frombuffer(text, np.uint8)[gone == 0].tobytes()
            else:
                removed.append(0)
                spans.append(0)
            kept.append(text)
        arrays = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
        return pa.StructArray.from_arrays(arrays, ["kept", "n_removed", "n_spans"])

    return F.arrow_udf(cut, "kept binary, n_removed bigint, n_spans bigint")


def drop_repeated_passages(docs: DataFrame, length: int = 400, cell_bits: int = CELL_BITS) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts at another place too.

    Strings may overlap, lie in one document or in two, and never cross documents;
    all are judged on the texts as given. Adds ``kept`` (the remaining bytes, which
    may cut a character), ``n_removed`` and ``n_spans`` (maximal removed runs),
    replacing columns of those names. A null text counts as empty. Rows that
    repeat a ``doc_id`` count as documents of their own.
    """

    def anchors(batch):
        for _, data, offsets in text_blocks(batch["text"], _BLOCK):
            yield _runs(data, offsets, length)[4]

    broadcast = docs.sparkSession.sparkContext.broadcast
    seen = broadcast(count_repeated(docs.select("text"), anchors, cell_bits))

    def runs(batches):
        for batch in batches:
            for start, data, offsets in text_blocks(batch["text"], _BLOCK):
                found = _runs(data, offsets, length)
                often = seen.value.times(found[4]) > 1
                document, first, count, back, anchor = (x[often] for x in found)
                rows = pa.array(document + start)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(rows), "text_id": batch["text_id"].take(rows),
                    "first": pa.array(first - offsets[document], pa.int32()), "count": pa.array(count, pa.int32()), "back": pa.array(back, pa.int32()), "anchor": pa.array(anchor.view(np.int64)),
                    "run": pa.array(span_hashes(data, first, first + count - 1 + length).view(np.int64)),
                })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    text_id = F.xxhash64("doc_id", "text")
    texts = docs.select("doc_id", "text", text_id.alias("text_id"))
    found = stored(texts.mapInArrow(runs, f"doc_id {id_type}, text_id bigint, first int, count int, back int, anchor bigint, run bigint"), "passage-runs")
    seen.destroy()
    # A place is named by its text and, in the upper bits that choose a filter's cell, where the run starts.
    place = F.col("text_id").bitwiseXOR(F.shiftleft(F.col("first").cast("long"), 40))
    kinds = stored(found.groupBy("anchor", "run").agg(F.count("*").alias("times"), F.min(place).alias("place")), "run-kinds")
    # One anchor can have a large share of all runs, so a filter tells where runs differ, not a join.
    differs = _condition(_shared(kinds, "anchor", cell_bits))
    compared = stored(kinds.where(differs("anchor")).select("run", "times", "place"), "compared-runs")
    chosen = broadcast(count_seen(compared.select("place"), lambda batch: [_hashes(batch["place"])], cell_bits))

    step = max(length // 50, 1)  # passages in a block

    def compared_runs(batches):
        """(bytes, offsets, document, first passage, least and greatest distance to the anchor, run hash) for each block of texts."""
        for batch in batches:
            for start, data, offsets in text_blocks(batch["text"], _BLOCK):
                document, first, count, back, _ = _runs(data, offsets, length)
                place = _hashes(batch["text_id"])[document + start] ^ (first - offsets[document] << 40).view(np.uint64)
                one = chosen.value.times(place) > 0
                document, first, count, back = document[one], first[one], count[one], back[one]
                yield data, offsets, document, first, back - count + 1, back, span_hashes(data, first, first + count - 1 + length)

    def blocks(batches):
        for data, offsets, document, first, low, high, run in compared_runs(batches):
            row, block = _spread(low // step, high // step)
            anchor, last = (first + high)[row], (first + high)[row] - block * step
            begin = np.maximum(last - step + 1, offsets[document[row]])
            core = mix(span_hashes(data, last, last - step + 1 + length) + block.astype(np.uint64))
            whole = mix(span_hashes(data, begin, np.minimum(last + length, offsets[document[row] + 1])) + (anchor - begin).astype(np.uint64))
            yield pa.RecordBatch.from_pydict({"run": pa.array(run[row].view(np.int64)), "block": pa.array(block, pa.int32()), "core": pa.array(core.view(np.int64)), "whole": pa.array(whole.view(np.int64))})

    # Runs that repeat as a whole take part too: a passage of another run may be one of theirs.
    # If a filter lets a second copy of a run through, its passages do occur twice.
    texts = texts.select("text_id", "text")
    parts = texts.mapInArrow(blocks, "run bigint, block int, core bigint, whole bigint").groupBy("core", "whole")
    parts = stored(parts.agg(F.count("*").alias("times"), F.min("run").alias("run"), F.min("block").alias("block")), "passage-blocks")
    split = _shared(parts, "core", cell_bits)
    between = _condition(split)("core")
    block_place = F.col("run").bitwiseXOR(F.shiftleft(F.col("block").cast("long"), 58))
    # The test is made where places are counted: a filter before it would need Python workers of its own.
    open_places = lambda batch: [_hashes(batch["place"])[split(_hashes(batch["core"]))]]
    open_blocks = broadcast(count_seen(parts.select("core", block_place.alias("place")), open_places, cell_bits))

    def passages(batches):
        for data, _, _, first, low, high, run in compared_runs(batches):
            row, back = _spread(low, high)
            one = open_blocks.value.times(run[row] ^ (back // step << 58).view(np.uint64)) > 0
            row, back = row[one], back[one]
            passage = _string_hashes(data, length)[(first + high)[row] - back]
            yield pa.RecordBatch.from_pydict({"run": pa.array(run[row].view(np.int64)), "back": pa.array(back, pa.int32()), "passage": pa.array(passage.view(np.int64))})

    single = texts.mapInArrow(passages, "run bigint, back int, passage bigint").groupBy("passage")
    single = single.agg(F.count("*").alias("times"), F.min("run").alias("run"), F.min("back").alias("back")).where("times = 1")
    single = single.select("run", F.floor(F.col("back") / step).cast("int").alias("block"), "back")
    alone = parts.where("times = 1")
    single = single.join(alone.select("run", "block"), ["run", "block"], "left_semi").select("run", F.lit(None).cast("int").alias("block"), "back")
    single = single.union(alone.where(~between).select("run", "block", F.lit(None).cast("int")))
    single = single.groupBy("run").agg(F.collect_set("block").alias("blocks"), F.collect_set("back").alias("backs"))
    of_blocks = F.flatten(F.transform("blocks", lambda b: F.sequence(b * step, b * step + (step - 1))))
    single = single.select("run", F.concat("backs", of_blocks).alias("single"))

    once = compared.where("times = 1").select("run").join(single, "run", "left").select("run", F.coalesce("single", F.array().cast("array<int>")).alias("single"))
    whole = kinds.where("times > 1").select("run", F.lit(None).cast("array<int>").alias("single"))
    places = found.select("doc_id", "text_id", "first", "count", "back", "run").join(once.union(whole), "run")
    again = F.array_except(F.sequence(F.col("back") - F.col("count") + 1, F.col("back")), "single")
    places = places.withColumn("at", F.transform(again, lambda b: F.col("back") - b)).where("at is null or size(at) > 0")
    starts = F.when(F.col("at").isNull(), F.array("first")).otherwise(F.transform("at", lambda i: i + F.col("first")))
    ends = F.when(F.col("at").isNull(), F.array(F.col("first") + F.col("count"))).otherwise(F.transform("at", lambda i: i + F.col("first") + 1))
    places = places.select(F.col("doc_id").alias("__doc_id"), F.col("text_id").alias("__text_id"), starts.alias("starts"), ends.alias("ends"))
    places = places.groupBy("__doc_id", "__text_id").agg(F.flatten(F.collect_list("starts")).alias("__starts"), F.flatten(F.collect_list("ends")).alias("__ends"))
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (text_id == F.col("__text_id"))
    new = ("kept", "n_removed", "n_spans")
    cut = docs.drop(*new).join(places, same, "left").withColumn("__cut", _cut(length)("text", "__starts", "__ends"))
    return cut.select("*", *[F.col(f"__cut.{c}").alias(c) for c in new]).drop("__doc_id", "__text_id", "__starts", "__ends", "__cut")
