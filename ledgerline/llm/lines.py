"""Removing lines that many documents share, such as menus and notices.

A first pass fills filters with the hash of every line. A second pass sends only
lines that may be frequent through a shuffle, where their texts are compared and
counted exactly; all other lines stay where they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.seen import CELL_BITS, count_repeated
from ledgerline.llm.storage import stored
from ledgerline.llm.words import SPACE, span_hashes, text_blocks


def line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int):
    """(hash, document, line number, first byte, end) of each line key with enough characters.

    A key is the line without white space at either end; case does not count.
    """
    breaks = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    document = np.searchsorted(offsets, begin, "right") - 1
    solid = np.flatnonzero(~SPACE[data])
    if not len(solid):
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(4)))
    end = np.minimum(np.append(begin[1:], len(data)), offsets[np.minimum(document + 1, len(offsets) - 1)])
    at = np.searchsorted(solid, begin)
    first = solid[np.minimum(at, len(solid) - 1)]
    last = solid[np.maximum(np.searchsorted(solid, end) - 1, 0)] + 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    keep = (at < len(solid)) & (first < end) & (begin < end)
    keep &= np.where(keep, chars[last] - chars[np.minimum(first, last)], 0) >= min_chars
    breaks_before = np.searchsorted(breaks, first) - np.searchsorted(breaks, offsets[document])
    first, last = first[keep], last[keep]
    return span_hashes(data, first, last, fold_case=True), document[keep], breaks_before[keep], first, last


_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


@F.arrow_udf(T.StringType())
def without_lines(texts: pa.Array, lines: pa.Array) -> pa.Array:
    """The text without the lines of the given numbers (from 0); the others stay, joined by line breaks."""
    out = []
    for text, drop in zip(texts.to_pylist(), lines.to_pylist()):
        if drop:
            drop = set(drop)
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)
        out.append(text)
    return pa.array(out, pa.string())


def drop_shared_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20, cell_bits: int = CELL_BITS) -> DataFrame:
    """Remove lines found in many documents from all but the one with the largest ``doc_id``.

    Lines are the same if they differ only in white space at their ends and in
    the case of A-Z. A line counts if it has ``min_chars`` characters and is in
    ``min_documents`` documents (rows of one ``doc_id`` are one document; a null
    id is a document too, and never the one that keeps the line). A document that keeps a line
    keeps all its repeats.

    Adds ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of
    those names, and changes ``text``; a null text stays null and has one empty line.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))

    def hashes(batch):
        for _, data, offsets in text_blocks(batch["text"]):
            yield line_keys(data, offsets, min_chars)[0]

    seen = docs.sparkSession.sparkContext.broadcast(count_repeated(docs.select("text"), hashes, cell_bits))

    def suspects(batches):
        for batch in batches:
            for start, data, offsets in text_blocks(batch["text"]):
                found = line_keys(data, offsets, min_chars)
                often = seen.value.times(found[0]) >= min(min_documents, 3)
                _, document, number, first, last = (x[often] for x in found)
                raw = data.tobytes().translate(_LOWER)
                keys = [raw[a:b] for a, b in zip(first.tolist(), last.tolist())]
                rows = pa.array(document + start)
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].take(rows), "text_id": batch["text_id"].take(rows), "key": pa.array(keys, pa.binary()), "line": pa.array(number, pa.int32())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = stored(texts.mapInArrow(suspects, f"doc_id {id_type}, text_id bigint, key binary, line int"), "shared-lines")
    seen.destroy()
    shared = found.select("key", "doc_id").distinct().groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
    shared = shared.where(F.col("documents") >= min_documents)
    dropped = (
        found.join(shared, "key")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("__doc_id"), F.col("text_id").alias("__text_id"))
        .agg(F.collect_set("line").alias("__lines"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.xxhash64("text") == F.col("__text_id"))
    return (
        docs.drop("n_lines", "n_dropped")
        .join(dropped, same, "left")
        .withColumn("n_lines", F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)).cast("long") + 1)
        .withColumn("n_dropped", F.greatest(F.size("__lines"), F.lit(0)).cast("long"))
        .withColumn("text", without_lines("text", "__lines"))
        .drop("__doc_id", "__text_id", "__lines")
    )
