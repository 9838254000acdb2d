"""Finding documents that contain items of a benchmark, reworded ones too.

Passages of the benchmark, weighted by TF-IDF, span a space whose main directions
a randomised singular value decomposition finds. Passages of documents are laid
into it wherever an item's heaviest words stand, and those close to a passage of
the item are candidates. Each is then checked word by word: the longest common
subsequence must cover most of the item, and the words that answer it, those of
most weight, must be there too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrays import combine_arrays
from ledgerline.llm.words import text_blocks, word_hashes

TERM_BITS = 20  # hashed terms with a document frequency of their own
LATENT_BITS = 16  # hashed terms of the latent space
DIRECTIONS = 128
PASSAGE = 16  # words
STRIDE = 8
ITEMS_AT_ONCE = 20_000
LEAST_WEIGHT = 0.1  # of a word that every text has
ANSWER_SHARE = 0.6  # of the weight of an item's distinct words
ANCHOR_SHARE = 0.8  # of that weight; its heaviest words, by which places to compare are found
ROUNDING = 1e-6  # room for sums in another order


class Directions:
    """A vector for each hashed term; terms that no item has share one of zeros."""

    def __init__(self, vectors: np.ndarray):
        used = np.flatnonzero(vectors.any(1))
        self.places = np.zeros(len(vectors), np.int32)
        self.places[used] = np.arange(1, len(used) + 1)
        self.vectors = np.vstack([np.zeros((1, vectors.shape[1]), np.float32), vectors[used]])

    def __getitem__(self, terms: np.ndarray) -> np.ndarray:
        return self.vectors[self.places[terms]]


def _random_directions() -> np.ndarray:
    """The start of the search, which every task draws alike."""
    return np.random.Generator(np.random.PCG64(7)).standard_normal((1 << LATENT_BITS, DIRECTIONS), np.float32)


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """How many texts hold each hashed term; the last cell counts the texts."""

    def count(batches) -> np.ndarray:
        found = np.zeros((1 << TERM_BITS) + 1, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                hashes, bounds = word_hashes(data, offsets)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                once = np.unique(text << TERM_BITS | (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64))
                found[:-1] += np.bincount(once & (1 << TERM_BITS) - 1, minlength=1 << TERM_BITS)
                found[-1] += len(offsets) - 1
        return found

    return combine_arrays(docs.select("text"), count, np.add, (1 << TERM_BITS) + 1, np.int64)


def _term_weights(found: np.ndarray) -> np.ndarray:
    """Inverse document frequencies, above zero even for words of every text: an item may be in all of them."""
    return (np.log((found[-1] + 1) / (found[:-1] + 1)) + LEAST_WEIGHT).astype(np.float32)


def _weights_of(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights[(hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)]


def _passages(words: int) -> np.ndarray:
    """First words of passages that cover a text; the last one ends with it."""
    last = max(words - PASSAGE, 0)
    return np.unique(np.append(np.arange(0, last + 1, STRIDE), last))


def _projected(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, directions: Directions, size: int = PASSAGE) -> np.ndarray:
    """Latent unit vectors of the passages of ``hashes`` that begin at ``starts``."""
    at = starts[:, None] + np.arange(size)
    inside = at < len(hashes)
    at = np.minimum(at, len(hashes) - 1)
    terms = (hashes >> np.uint64(64 - LATENT_BITS)).astype(np.int64)
    latent = np.einsum("pw,pwd->pd", np.where(inside, _weights_of(hashes, weights)[at], 0), directions[terms[at]])
    latent /= np.maximum(np.abs(latent).max(1, keepdims=True), np.finfo(np.float32).tiny)
    return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 0.5)


def latent_directions(items: DataFrame, weights: np.ndarray, rounds: int = 2) -> Directions:
    """Main directions of the items' TF-IDF passages, by randomised subspace iteration.

    Each round multiplies the passage matrix and its transpose by the directions
    so far, passage by passage in the tasks that hold them.
    """
    size = 1 << LATENT_BITS
    directions = None
    for _ in range(rounds):

        def multiply(batches, directions=directions) -> np.ndarray:
            out = np.zeros((size, DIRECTIONS), np.float32)
            directions = _random_directions() if directions is None else directions
            for batch in batches:
                for _, data, offsets in text_blocks(batch["text"]):
                    hashes, bounds = word_hashes(data, offsets)
                    for a, b in zip(bounds[:-1], bounds[1:]):
                        for start in _passages(b - a) + a if b > a else ():
                            own = hashes[start : min(start + PASSAGE, b)]
                            terms, weight = (own >> np.uint64(64 - LATENT_BITS)).astype(np.int64), _weights_of(own, weights)
                            np.add.at(out, terms, weight[:, None] * (weight @ directions[terms]))
            return out.reshape(-1)

        product = combine_arrays(items.select("text"), multiply, np.add, size * DIRECTIONS, np.float32).reshape(size, DIRECTIONS)
        used = np.flatnonzero(product.any(1))
        vectors = np.zeros((size, DIRECTIONS), np.float32)
        if len(used):
            basis = np.linalg.qr(product[used].astype(np.float64))[0]
            vectors[used, : basis.shape[1]] = basis
        directions = Directions(vectors)
    return directions


def common_subsequence(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, one machine word of the item at a time."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for word in text:
        if match := places.get(word):
            hit = row & match
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def contaminated(docs: DataFrame, items: DataFrame, min_cosine: float = 0.5, min_covered: float = 0.7) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain.

    ``docs`` has doc_id and text, ``items`` item_id and text. Returns ``doc_id``,
    ``item_id``, ``cosine`` (of the closest passages) and ``covered`` (the share
    of the item's words found in order), one row for each pair. The words
    found must carry most of the item's weight, so common words in the right
    order are not enough. Texts without
    words match nothing. Items are taken 20,000 at a time, which bounds what a
    task holds; every document is compared with all of them.
    """
    context = docs.sparkSession.sparkContext
    weights = _term_weights(_document_frequencies(docs))
    items = items.select("item_id", "text").where(F.col("text").rlike("[^\\x20\\x09-\\x0D]")).dropDuplicates()
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        directions = latent_directions(own, weights)
        rows = sorted(((r["item_id"], r["text"]) for r in own.collect()), key=str)
        texts = [next(text_blocks(pa.array([t]))) for _, t in rows]
        words = [word_hashes(data, offsets)[0] for _, data, offsets in texts]
        latent = [_projected(w, weights, _passages(len(w)), directions) for w in words]
        answers = [dict(zip(w.tolist(), _weights_of(w, weights).tolist())) for w in words]
        shared = context.broadcast(
            {
                "ids": [r[0] for r in rows],
                "words": [w.tolist() for w in words],
                "answers": answers,
                "anchors": _Anchors(answers),
                "lengths": np.array([len(w) for w in words], np.int64),
                "latent": np.concatenate(latent) if latent else np.zeros((0, DIRECTIONS), np.float32),
                "firsts": np.cumsum([0, *(len(x) for x in latent)]),
                "weights": weights,
                "directions": directions,
            }
        )
        pairs = _search(docs, shared, items.schema["item_id"].dataType.simpleString(), min_cosine, min_covered)
        found = pairs if found is None else found.union(pairs)
    return found


class _Anchors:
    """The heaviest words of each item: a text that answers the item has enough of them.

    What an item's other words weigh can't reach ANSWER_SHARE, so ``needed`` is
    the weight that must come from its anchors.
    """

    def __init__(self, answers: list[dict[int, float]]):
        words, items, weights = [], [], []
        self.needed = np.zeros(len(answers))
        for item, answer in enumerate(answers):
            total, taken = sum(answer.values()), 0.0
            for word in sorted(answer, key=lambda w: (-answer[w], w)):
                if taken >= ANCHOR_SHARE * total:
                    break
                taken += answer[word]
                words.append(word)
                items.append(item)
                weights.append(answer[word])
            self.needed[item] = (taken - (1 - ANSWER_SHARE) * total) * (1 - ROUNDING)
        words = np.array(words, np.uint64)
        order = np.argsort(words, kind="stable")
        self.items, self.weights = np.array(items, np.int64)[order], np.array(weights)[order]
        self.words, self.starts = np.unique(words[order], return_index=True)
        self.counts = np.diff(np.append(self.starts, len(words)))
        self.hashed = np.zeros(1 << TERM_BITS, bool)
        self.hashed[(self.words >> np.uint64(64 - TERM_BITS)).astype(np.int64)] = True

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in ``hashes``, item, weight) of every anchor, by place."""
        at = np.flatnonzero(self.hashed[(hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)])
        word = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        same = self.words[word] == hashes[at]
        at, word = at[same], word[same]
        counts = self.counts[word]
        entry = np.repeat(self.starts[word] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(at, counts), self.items[entry], self.weights[entry]


def _search(docs: DataFrame, shared, item_type: str, min_cosine: float, min_covered: float) -> DataFrame:
    def search(batches):
        given = shared.value
        for batch in batches:
            out = {"row": [], "item": [], "cosine": [], "covered": []}
            for first, data, offsets in text_blocks(batch["text"]):
                hashes, bounds = word_hashes(data, offsets)
                for row, item, start, end in _stretches(hashes, bounds, given):
                    match = _compared(hashes[start:end], item, given, min_cosine, min_covered)
                    if match:
                        for name, value in zip(out, (first + row, item, *match)):
                            out[name].append(value)
            ids = [given["ids"][i] for i in out["item"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(out["row"], pa.int64())), pa.array(ids, pa.int64() if item_type == "bigint" else None), pa.array(out["cosine"], pa.float64()), pa.array(out["covered"], pa.float64())], ["doc_id", "item_id", "cosine", "covered"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    pairs = docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, item_id {item_type}, cosine double, covered double")
    return pairs.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("covered").alias("covered"))


def _stretches(hashes: np.ndarray, bounds: np.ndarray, given: dict):
    """Yield (row, item, first word, end) of the parts of texts with enough anchors of an item."""
    anchors, lengths = given["anchors"], given["lengths"]
    if not len(hashes) or not len(lengths):
        return
    at, item, weight = anchors.hits(hashes)
    if not len(at):
        return
    order = np.argsort(item, kind="stable")
    at, item, weight = at[order], item[order], weight[order]
    row = np.searchsorted(bounds, at, "right") - 1
    reach = np.minimum(lengths, PASSAGE) + 2 * lengths
    new = np.append(True, (np.diff(item) != 0) | (np.diff(row) != 0) | (np.diff(at) >= reach[item[1:]]))
    heads = np.flatnonzero(new)
    last = np.append(heads[1:], len(at)) - 1
    enough = np.add.reduceat(weight, heads) >= anchors.needed[item[heads]]
    for head, tail in zip(heads[enough], last[enough]):
        r, i = int(row[head]), int(item[head])
        yield r, i, max(int(at[head] - reach[i]), int(bounds[r])), min(int(at[tail] + reach[i]) + 1, int(bounds[r + 1]))


def _compared(text: np.ndarray, item: int, given: dict, min_cosine: float, min_covered: float) -> tuple[float, float] | None:
    """(cosine, covered) of the passages of ``text`` that hold the item, if any does.

    Passages begin at every word and are no longer than the item, so a copy is
    always compared with its own words alone. The words looked at reach as far
    around a passage as the item is long.
    """
    words, answers = given["words"][item], given["answers"][item]
    size, total = min(PASSAGE, len(words)), sum(answers.values())
    weight = np.array([answers.get(w, 0.0) for w in text.tolist()])
    starts = np.arange(max(len(text) - size, 0) + 1)
    low, high = np.maximum(starts - len(words), 0), np.minimum(starts + size + len(words), len(text))
    weights, counts = np.append(0, np.cumsum(weight)), np.append(0, np.cumsum(weight > 0))
    # Repeated words count each time here, so this leaves out nothing that the comparison below would keep.
    enough = (weights[high] - weights[low] >= ANSWER_SHARE * total * (1 - ROUNDING)) & (counts[high] - counts[low] >= min_covered * len(words) * (1 - ROUNDING))
    starts = starts[enough]
    if not len(starts):
        return None
    latent = given["latent"][given["firsts"][item] : given["firsts"][item + 1]]
    cosines = np.concatenate([(_projected(text, given["weights"], some, given["directions"], size) @ latent.T).max(1) for some in np.array_split(starts, len(starts) // 2000 + 1)])
    best = None
    for start, cosine in zip(starts[cosines >= min_cosine].tolist(), cosines[cosines >= min_cosine].tolist()):
        near = text[max(start - len(words), 0) : start + size + len(words)].tolist()
        if sum(answers[w] for w in answers.keys() & set(near)) < ANSWER_SHARE * total:
            continue
        covered = common_subsequence(words, near) / len(words)
        if covered >= min_covered:
            best = (max(cosine, best[0]), max(covered, best[1])) if best else (cosine, covered)
    return best
