"""Drawing documents that look like a target collection.

Every run of words is a feature, hashed into a bucket. A bucket's gain is how much
likelier its features are in the target texts than in the documents, and a document
weighs as much as its features gain. Adding a random draw with a Gumbel distribution
to each weight and keeping the highest sums picks documents without replacement,
in proportion to their weights.

Texts are handled by Arrow kernels, a few megabytes at a time: split into words, each
different word numbered once, numbers shifted against each other to form the runs, and
each different run hashed once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrays import combine_arrays
from ledgerline.operators.ranking import global_row_number

#: What stands between words: every ASCII character that is neither a digit nor a letter.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BYTES_AT_ONCE = 4 << 20


def _slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) of a few megabytes each; a longer text comes alone.

    The texts are copied: Arrow lower-cases the wrong bytes of a slice that was cast.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
        yield start, texts.take(pa.array(np.arange(start, stop)))
        start = stop


def feature_buckets(texts: pa.Array, max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of words of each text, text of each feature, bucket of each feature)."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")), pattern=BETWEEN_WORDS)
    rows = pc.list_parent_indices(lists).to_numpy()
    words = pc.list_flatten(lists).dictionary_encode()
    number, known = words.indices.to_numpy().astype(np.int64), words.dictionary
    solid = number != pc.index(known, "").as_py()  # a text that begins or ends between words has an empty part there
    rows, number = rows[solid], number[solid]
    counts = np.bincount(rows, minlength=len(texts))
    owners, found = [], []
    run, strings = number, known
    for length in range(1, max_words + 1):
        if length > 1:  # runs of one word more: a run's number next to that of the word after it
            inside = rows[length - 1 :] == rows[: len(rows) - length + 1]
            pairs = run[: len(inside)] * len(known) + number[length - 1 :]
            different, within = np.unique(pairs[inside], return_inverse=True)
            strings = pc.binary_join_element_wise(strings.take(pa.array(different // len(known))), known.take(pa.array(different % len(known))), pa.scalar(" ", pa.large_string()))
            run = np.zeros(len(inside), np.int64)
            run[inside] = within
            owner = rows[: len(inside)][inside]
        else:
            within, owner = number, rows
        hashes = np.fromiter((zlib.crc32(s) for s in strings.cast(pa.large_binary()).to_pylist()), np.int64, len(strings))
        owners.append(owner)
        found.append((hashes % buckets)[within])
    return counts, np.concatenate(owners), np.concatenate(found)


def bucket_counts(texts: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket."""

    def fill(batches) -> np.ndarray:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, some in _slices(batch["text"]):
                counts += np.bincount(feature_buckets(some, max_words, buckets)[2], minlength=buckets)
        return counts

    return combine_arrays(texts.select("text"), fill, np.add, buckets, np.int64)


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over that in the source, one added to each count."""
    buckets, all_target, all_source = len(source), int(target.sum()), int(source.sum())
    gains = [math.floor(1000 * math.log(float(t + 1) * (all_source + buckets) / (float(s + 1) * (all_target + buckets)))) for t, s in zip(target.tolist(), source.tolist())]
    return np.array(gains, np.int64)


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, max_words: int = 1, buckets: int = 10_000, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, those like the ``target`` texts being likelier.

    Returns ``docs`` (doc_id, text, others) without ``text``, which would only travel
    through the sort, and with the columns ``n_features`` (runs of 1 to
    ``max_words`` words), ``weight``, ``score`` (weight plus random draw, in
    thousandths) and ``rank``: 1, 2, ... from the highest score down for the documents
    drawn, null for the others. Columns of those names are replaced. Only documents of
    at least ``min_words`` words can be drawn; ties go to the smaller ``doc_id``.

    The draw depends on ``seed`` and ``doc_id`` only. A null text has no words. A null
    ``doc_id`` draws like an empty one, and rows that repeat an id draw the same number.
    An empty target makes the documents' rarer words gain.
    """
    gains = bucket_gains(bucket_counts(target, max_words, buckets), bucket_counts(docs, max_words, buckets))

    def weigh(texts: pa.Array) -> pa.Array:
        words, features, weights = (np.zeros(len(texts), np.int64) for _ in range(3))
        for start, some in _slices(texts):
            counts, owner, bucket = feature_buckets(some, max_words, buckets)
            order = np.argsort(owner, kind="stable")
            held = np.bincount(owner, minlength=len(some))
            heads = np.cumsum(held) - held
            rows = slice(start, start + len(some))
            words[rows], features[rows] = counts, held
            if len(owner):
                weights[start + np.flatnonzero(held)] = np.add.reduceat(gains.take(bucket[order]), heads[held > 0])
        return pa.StructArray.from_arrays([pa.array(words), pa.array(features), pa.array(weights)], ["words", "features", "weight"])

    added = ("n_features", "weight", "score", "rank")
    uniform = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((uniform + 0.5) / 4294967296.0)))
    weighed = docs.drop(*added).withColumn("__found", F.arrow_udf(weigh, "words bigint, features bigint, weight bigint")("text"))
    weighed = weighed.select("*", F.col("__found.features").alias("n_features"), F.col("__found.weight").alias("weight"))
    weighed = weighed.withColumn("score", F.col("weight") + gumbel).withColumn("__able", F.col("__found.words") >= min_words)
    ranked = global_row_number(weighed.drop("__found", "text"), [F.desc("__able"), F.desc("score"), F.asc("doc_id")], "rank")
    drawn = percent * ranked.where("__able").count() // 100
    return ranked.withColumn("rank", F.when(F.col("__able") & (F.col("rank") <= drawn), F.col("rank"))).drop("__able")
