"""A quality classifier for documents, learned from labelled ones.

Words get vectors by random indexing: every word has a few random signs of its
own, and its vector is the sum of its neighbours' signs over the corpus. A
document's vector is the weighted mean of its words' vectors, and a network of
two layers turns it into a probability, whose temperature is set on labelled
rows that the training did not see.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrays import combine_arrays
from ledgerline.llm.words import SPACE, span_hashes, text_blocks

WORD_BITS = 15
DIMENSIONS = 32
SIGNS = 4
#: Labelled rows to learn from, at most.
MAX_LABELLED = 20_000

_KINDS = np.where(SPACE, 0, 3).astype(np.uint8)  # white space, digits, letters, marks
_KINDS[48:58] = 1
_KINDS[65:91] = _KINDS[97:123] = _KINDS[128:] = 2


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word numbers, bounds by text). Runs of letters, of digits and of marks are words; case counts."""
    kinds = _KINDS[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kinds[1:] != kinds[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    word = kinds[edges[:-1]] > 0
    begin, end = edges[:-1][word], edges[1:][word]
    return (span_hashes(data, begin, end) >> np.uint64(64 - WORD_BITS)).astype(np.int64), np.searchsorted(begin, offsets)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of each of 2**15 hashed words over all texts, scaled by how telling the word is."""
    words = 1 << WORD_BITS
    draw = np.random.Generator(np.random.PCG64(5))
    places = draw.integers(0, DIMENSIONS, (words, SIGNS))
    signs = draw.integers(0, 2, (words, SIGNS)) * 2 - 1

    def contexts(batches) -> np.ndarray:
        sums = np.zeros((words, DIMENSIONS + 1), np.int64)  # the last column counts the word
        flat = sums.reshape(-1)
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                terms, bounds = _terms(data, offsets)
                sums[:, -1] += np.bincount(terms, minlength=words)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                near = text[1:] == text[:-1]
                left, right = terms[:-1][near], terms[1:][near]
                for word, other in ((left, right), (right, left)):
                    for k in range(SIGNS):
                        np.add.at(flat, word * (DIMENSIONS + 1) + places[other, k], signs[other, k])
        return flat

    sums = combine_arrays(docs.select("text"), contexts, np.add, words * (DIMENSIONS + 1), np.int64).reshape(words, -1)
    counts, vectors = sums[:, -1], sums[:, :-1].astype(np.float64)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    weight = 1e-3 / (1e-3 + counts / max(counts.sum(), 1))
    return (vectors * weight[:, None]).astype(np.float32)


def document_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: the mean of its words' vectors, its length, and log(1 + number of words)."""
    out = np.zeros((len(texts), vectors.shape[1] + 2), np.float32)
    for start, data, offsets in text_blocks(texts):
        terms, bounds = _terms(data, offsets)
        counts = np.diff(bounds)
        some = np.flatnonzero(counts)
        if len(some):
            means = np.add.reduceat(vectors[terms], bounds[:-1][some], axis=0) / counts[some, None]
            length = np.linalg.norm(means, axis=1, keepdims=True)
            out[start + some] = np.hstack([means / np.maximum(length, 1e-9), length * 4, np.log1p(counts[some, None])])
    return out


@dataclass
class Network:
    """Standardised inputs, one hidden layer, and a temperature for the output."""

    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        hidden, offset, out, bias = self.layers
        return np.maximum((inputs - self.mean) / self.scale @ hidden + offset, 0) @ out + bias

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(inputs) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _loss(network: Network, inputs: np.ndarray, labels: np.ndarray, temperature: float) -> float:
    p = _sigmoid(network.logits(inputs) / temperature)
    return float(-np.mean(np.log(np.where(labels > 0, p, 1 - p) + 1e-12)))


def train_network(inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 3) -> Network:
    """Fit by Adam on four fifths of the rows; the last fifth sets the temperature.

    Without rows, every probability is one half.
    """
    draw = np.random.Generator(np.random.PCG64(seed))
    width = inputs.shape[1]
    if not len(inputs):
        return Network(np.zeros(width), np.ones(width), (np.zeros((width, 1)), np.zeros(1), np.zeros(1), 0.0))
    inputs, labels = inputs.astype(np.float64), labels.astype(np.float64)
    order = draw.permutation(len(inputs))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    mean, scale = inputs[train].mean(0), inputs[train].std(0) + 1e-6
    weights = [draw.normal(0, (2 / width) ** 0.5, (width, hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    x, y = (inputs[train] - mean) / scale, labels[train]
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(len(x)), max(1, len(x) // 256)):
            active = np.maximum(x[rows] @ weights[0] + weights[1], 0)
            error = (_sigmoid(active @ weights[2] + weights[3]) - y[rows]) / len(rows)
            back = error[:, None] * weights[2] * (active > 0)
            gradients = [x[rows].T @ back + 1e-4 * weights[0], back.sum(0), active.T @ error, error.sum(keepdims=True)]
            step += 1
            for w, g, m, v in zip(weights, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, scale, (weights[0], weights[1], weights[2], float(weights[3][0])))
    if len(held):
        network.temperature = float(min(np.geomspace(0.25, 8, 41), key=lambda t: _loss(network, inputs[held], labels[held], t)))
    return network


class QualityModel:
    """Learns from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1; nulls are left out).

    Word vectors come from all texts. The network learns from ``max_labelled``
    labelled documents at most, chosen by a hash of their id; only their short
    vectors reach the driver. No other column is an input. Without labelled
    documents every score is one half.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED):
        context = docs.sparkSession.sparkContext
        vectors = context.broadcast(word_vectors(docs))
        chosen = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)

        def pooled(batches):
            for batch in batches:
                rows = document_vectors(batch["text"], vectors.value)
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "quality": batch["quality"], "inputs": pa.array(list(rows), pa.list_(pa.float32()))})

        id_type = docs.schema["doc_id"].dataType.simpleString()
        examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
        rows = sorted((r["doc_id"], r["quality"], r["inputs"]) for r in examples.mapInArrow(pooled, f"doc_id {id_type}, quality int, inputs array<float>").collect())
        inputs = np.array([r[2] for r in rows], np.float32).reshape(len(rows), DIMENSIONS + 2)
        self.network = network = train_network(inputs, np.array([r[1] for r in rows]))

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(network.probability(document_vectors(texts, vectors.value).astype(np.float64)), pa.float64())

        self._score = F.arrow_udf(score, "double")

    def score(self, text: Column) -> Column:
        """The probability that a text is of good quality; null counts as empty."""
        return self._score(text)
