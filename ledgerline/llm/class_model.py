"""A language model of word classes.

The exchange algorithm assigns words to classes so that the class of a word
tells most about the class of the next. A word's probability is that of its class
after the class before it, times that of the word within its class.

Every word has a class. The most frequent words start with those that single moves
find; then all words choose the class that explains their neighbours best, round
after round. All word counts come from a shuffle and stay distributed, as do the
neighbours and classes of rarer words. Only tables of fixed size leave it: the
most frequent words with their classes, and class by class counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrays import combine_arrays
from ledgerline.llm.storage import stored
from ledgerline.llm.words import text_blocks, word_hashes

KNOWN_WORDS = 1 << 18  # whose counts and classes every task holds; rarer ones are looked up by a join
SEED_WORDS = 1024  # whose first classes come from moving one word at a time
ROUNDS = 3  # in which all words choose their classes
CLASSES = 48
PRIOR = 0.1  # added to the count of every word and of one unseen word

END = np.uint64(0x5851F42D4C957F2D)
_PREFIX_BITS = 20


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes with one END after each text, bounds by text)."""
    hashes, bounds = word_hashes(data, offsets)
    return np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


class Vocabulary:
    """Ranks of hashed words by frequency, from 0."""

    def __init__(self, hashes: np.ndarray):
        self.ranks = np.argsort(hashes, kind="stable")
        self.hashes = hashes[self.ranks]
        self.starts = np.searchsorted(self.hashes >> np.uint64(64 - _PREFIX_BITS), np.arange((1 << _PREFIX_BITS) + 1).astype(np.uint64))
        self.longest = int(np.diff(self.starts).max(initial=0))

    def rank(self, hashes: np.ndarray) -> np.ndarray:
        """-1 for other words."""
        out = np.full(len(hashes), -1)
        if len(self.hashes):
            start = self.starts[(hashes >> np.uint64(64 - _PREFIX_BITS)).astype(np.int64)]
            for step in range(self.longest):
                at = np.minimum(start + step, len(self.hashes) - 1)
                hit = self.hashes[at] == hashes
                out[hit] = self.ranks[at[hit]]
        return out


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """Classes of the words 0 to n-1 from how often each word follows each other one.

    Words move one by one to the class that makes the classes' mutual
    information largest, until a round moves none.
    """
    words = len(pairs)
    own = np.arange(words) % classes
    member = np.zeros((words, classes))
    member[np.arange(words), own] = 1
    table = member.T @ pairs @ member
    log = lambda x: x * np.log(np.maximum(x, 1e-300))
    for _ in range(rounds):
        moved = 0
        for w in range(words):
            before, after, twice = pairs[:, w] @ member, pairs[w] @ member, pairs[w, w]
            old = own[w]
            member[w, old] = 0
            before[old] -= twice
            after[old] -= twice
            table[:, old] -= before
            table[old] -= after
            table[old, old] -= twice
            diagonal = np.diag(table)
            gain = log(table + before[:, None]).sum(0) - log(table).sum(0) + log(table + after).sum(1) - log(table).sum(1)
            gain += log(diagonal + before + after + twice) + log(diagonal) - log(diagonal + before) - log(diagonal + after)
            ins, outs = table.sum(0), table.sum(1)
            gain -= log(ins + before.sum() + twice) - log(ins) + log(outs + after.sum() + twice) - log(outs)
            new = int(np.argmax(gain))
            member[w, new] = 1
            table[:, new] += before
            table[new] += after
            table[new, new] += twice
            own[w] = new
            moved += new != old
        if not moved:
            break
    return own


def _count_pairs(ranked: DataFrame, numbers, width: int, height: int, dtype: type = np.int64) -> np.ndarray:
    """How often number b follows number a; ``numbers`` turns the ranks of neighbours into (first, second) numbers."""

    def count(batches) -> np.ndarray:
        out = np.zeros(width * height, np.int32)
        for batch in batches:
            for size, ranks in zip(batch["size"].to_pylist(), batch["ranks"]):
                ranks = np.frombuffer(pa.decompress(ranks.as_buffer(), 4 * size, codec="zstd"), np.int32)
                # A block ends with an END, which also stands before its first text.
                for cells in numbers(np.roll(ranks, 1), ranks):
                    np.add.at(out, cells, 1)
        return out

    return combine_arrays(ranked, count, np.add, width * height, dtype).reshape(width, height)


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of every value in a column of lists."""
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


class ClassModel:
    """Learns from all texts of ``training`` (column ``text``); null counts as empty."""

    def __init__(self, training: DataFrame, classes: int = CLASSES):
        texts = training.select("text")

        def count(batches):
            for batch in batches:
                hashes = np.concatenate([_tokens(data, offsets)[0] for _, data, offsets in text_blocks(batch["text"])] or [np.zeros(0, np.uint64)])
                words, counts = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": pa.array(words.view(np.int64)), "count": pa.array(counts, pa.int64())})

        self.words = stored(texts.mapInArrow(count, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
        total = self.words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        self.tokens, self.distinct = int(total[0]), int(total[1])
        hashes, self.counts = self._frequent()
        vocabulary = self.vocabulary = training.sparkSession.sparkContext.broadcast(Vocabulary(hashes))
        seeds = min(SEED_WORDS, len(hashes))

        def rank(batches):
            for batch in batches:
                for _, data, offsets in text_blocks(batch["text"]):
                    ranks = vocabulary.value.rank(_tokens(data, offsets)[0]).astype(np.int32)
                    packed = pa.compress(ranks.tobytes(), codec="zstd", asbytes=True)
                    yield pa.RecordBatch.from_pydict({"size": pa.array([len(ranks)], pa.int64()), "ranks": pa.array([packed], pa.binary())})

        # Every later pass reads these ranks, not the texts.
        ranked = stored(texts.mapInArrow(rank, "size bigint, ranks binary"), "word-ranks")

        def seed_pairs(a, b):
            both = (a >= 0) & (a < seeds) & (b >= 0) & (b < seeds)
            yield a[both] * seeds + b[both]

        kinds = np.full(len(hashes) + 1, -1)  # the last entry stands for words of no rank
        kinds[:seeds] = exchange_classes(_count_pairs(ranked, seed_pairs, seeds, seeds).astype(np.float64), classes)
        rare, rare_pairs = self._rare_words(texts)
        for _ in range(ROUNDS):
            kinds, rare = self._choose(ranked, kinds, rare, rare_pairs, classes)
        self.rare = rare.select("word", "count", "kind")

        def class_pairs(first, second):
            a, b = kinds[first], kinds[second]
            both = (a >= 0) & (b >= 0)
            yield a[both] * classes + b[both]

        def rare_steps(batches) -> np.ndarray:
            out = np.zeros(classes * classes, np.int64)
            for batch in batches:
                own = batch["kind"].to_numpy()
                row, rank = _flat(batch["before"])
                np.add.at(out, kinds[rank] * classes + own[row], 1)
                row, rank = _flat(batch["after"])
                np.add.at(out, own[row] * classes + kinds[rank], 1)
            return out

        steps = _count_pairs(ranked, class_pairs, classes, classes).astype(np.float64)
        steps += combine_arrays(rare.select("before", "after", "kind"), rare_steps, np.add, classes * classes, np.int64).reshape(classes, classes)
        first, second = (self.rare.select(F.col("word").alias(side), F.col("kind").alias(f"{side}_kind")) for side in ("first", "second"))
        for row in rare_pairs.join(first, "first").join(second, "second").groupBy("first_kind", "second_kind").count().collect():
            steps[row["first_kind"], row["second_kind"]] += row["count"]
        members = np.bincount(kinds[:-1], self.counts, classes) if len(hashes) else np.zeros(classes)
        for row in self.rare.groupBy("kind").agg(F.sum("count").alias("count")).collect():
            members[row["kind"]] += row["count"]
        # One more class holds the words of no training text; it is as likely after any other.
        unseen = PRIOR / (self.tokens + 2 * PRIOR)
        share = (members + PRIOR) / (members + PRIOR).sum()
        after = np.vstack([(steps + 20 * share) / (steps.sum(1, keepdims=True) + 20), share]) * (1 - unseen)
        steps = np.log10(np.hstack([after, np.full((classes + 1, 1), unseen)]))
        within = np.log10(self.counts / np.maximum(members[kinds[:-1]], 1))
        self.parts = training.sparkSession.sparkContext.broadcast((kinds, steps, np.append(within, 0.0), np.log10(np.maximum(members, 1))))

    def _rare_words(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Words beyond the vocabulary with the ranks of their neighbours, and the pairs of such words."""
        vocabulary = self.vocabulary

        def occurrences(batches):
            for batch in batches:
                for _, data, offsets in text_blocks(batch["text"]):
                    hashes, _ = _tokens(data, offsets)
                    ranks = vocabulary.value.rank(np.append(hashes, END))
                    at = np.flatnonzero(ranks[:-1] < 0)
                    before, after = ranks[at - 1], ranks[at + 1]
                    words = hashes.view(np.int64)
                    columns = [pa.array(words[at]), pa.array(before.astype(np.int32), mask=before < 0), pa.array(after.astype(np.int32), mask=after < 0), pa.array(words[at - 1], mask=before >= 0)]
                    yield pa.RecordBatch.from_arrays(columns, ["word", "before", "after", "previous"])

        found = texts.mapInArrow(occurrences, "word bigint, before int, after int, previous bigint")
        words = found.groupBy("word").agg(F.count("*").alias("count"), F.collect_list("before").alias("before"), F.collect_list("after").alias("after"))
        pairs = found.where("previous is not null").select(F.col("previous").alias("first"), F.col("word").alias("second"))
        return stored(words.withColumn("kind", F.lit(None).cast("int")), "rare-words"), stored(pairs, "rare-pairs")

    def _choose(self, ranked: DataFrame, kinds: np.ndarray, rare: DataFrame, rare_pairs: DataFrame, classes: int) -> tuple[np.ndarray, DataFrame]:
        """Let every word take the class whose words have neighbours most like its own."""
        known = len(kinds) - 1

        def contexts(a, b):
            """Classes before a word in the first columns, after it in the others."""
            use = (b >= 0) & (kinds[a] >= 0)
            yield b[use] * 2 * classes + kinds[a[use]]
            use = (a >= 0) & (kinds[b] >= 0)
            yield a[use] * 2 * classes + classes + kinds[b[use]]

        def beside_rare(batches) -> np.ndarray:
            out = np.zeros(known * 2 * classes, np.int32)
            for batch in batches:
                own = batch["kind"].to_numpy()
                row, rank = _flat(batch["before"])
                np.add.at(out, rank * 2 * classes + classes + own[row], 1)
                row, rank = _flat(batch["after"])
                np.add.at(out, rank * 2 * classes + own[row], 1)
            return out

        around = _count_pairs(ranked, contexts, known, 2 * classes, np.float32)
        around += combine_arrays(rare.where("kind is not null").select("before", "after", "kind"), beside_rare, np.add, known * 2 * classes, np.float32).reshape(known, 2 * classes)
        table = np.full((classes, 2 * classes), PRIOR)
        for kind in range(classes):
            table[kind] += around[kinds[:-1] == kind].sum(0, np.float64)
        fit = np.log(np.hstack([half / half.sum(1, keepdims=True) for half in np.hsplit(table, 2)])).T
        chosen = np.full(known + 1, -1)
        for start in range(0, known, 1 << 14):
            chosen[start : min(start + (1 << 14), known)] = np.argmax(around[start : start + (1 << 14)] @ fit, axis=1)

        def choose(batches):
            for batch in batches:
                near = np.zeros((batch.num_rows, 2 * classes))
                for name, shift in (("before", 0), ("after", classes)):
                    row, rank = _flat(batch[name])
                    row, kind = row[kinds[rank] >= 0], kinds[rank[kinds[rank] >= 0]]
                    np.add.at(near, (row, kind + shift), 1)
                    row, kind = _flat(batch[f"rare_{name}"])
                    np.add.at(near, (row, kind + shift), 1)
                kind = pa.array(np.argmax(near @ fit, axis=1).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("word", "count", "before", "after")), kind], ["word", "count", "before", "after", "kind"])

        classed = rare.where("kind is not null").select("word", "kind")
        rows = rare.drop("kind")
        for name, own, other in (("before", "second", "first"), ("after", "first", "second")):
            near = rare_pairs.join(classed.withColumnRenamed("word", other), other).groupBy(F.col(own).alias("word")).agg(F.collect_list("kind").alias(f"rare_{name}"))
            rows = rows.join(near, "word", "left")
        return chosen, stored(rows.mapInArrow(choose, rare.schema), "rare-words")

    def _frequent(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and counts of the most frequent words, at most KNOWN_WORDS, by rank.

        Steps of an eighth of a power of two in the counts say how rare a word
        may be, so no task sorts more words than it has.
        """
        step = F.floor(F.log2("count") * 8)
        room, least = KNOWN_WORDS, None
        for row in sorted(self.words.groupBy(step.alias("step")).count().collect(), reverse=True):
            room -= row["count"]
            if room < 0:
                break
            least = row["step"]
        end = F.col("word") == int(END.view(np.int64))
        top = self.words.where(end | (step >= least) if least is not None else end).toArrow()
        hashes, counts = top["word"].to_numpy().view(np.uint64), top["count"].to_numpy()
        order = np.lexsort((hashes, -counts))
        return hashes[order], counts[order]

    def score(self, docs: DataFrame) -> DataFrame:
        """Put these columns in place of ``text``, and of columns of the same names.

        ``n_tokens`` counts words and one end, ``n_known`` those of the training
        texts. ``score`` is the log10 probability of the text by classes, and
        ``base_score`` by word counts alone. ``perplexity`` follows from ``score``.
        """
        vocabulary, parts = self.vocabulary, self.parts
        base = np.log10(self.tokens + PRIOR * (self.distinct + 1))
        single = np.append(np.log10(self.counts + PRIOR) - base, -base)
        new = ("n_tokens", "n_known", "base_score", "score", "perplexity")
        docs = docs.drop(*new)

        def head(texts: pa.Array) -> pa.Array:
            kinds, _, within, _ = parts.value
            columns = [[], [], [], [], [], []]
            for _, data, offsets in text_blocks(texts):
                hashes, bounds = _tokens(data, offsets)
                ranks = vocabulary.value.rank(hashes)
                sums = lambda x: np.add.reduceat(x, bounds[:-1])
                columns[0].append(np.diff(bounds))
                columns[1].append(sums((ranks >= 0).astype(np.int64)))
                columns[2].append(sums(single[ranks]))
                columns[3].append(sums(within[ranks]))
                own = kinds[ranks].astype(np.int16)
                columns[4] += [own[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                columns[5] += [hashes[a:b][ranks[a:b] < 0].view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
            sums = [np.concatenate(c) if c else np.zeros(0) for c in columns[:4]]
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            arrays = [pa.array(c, t, from_pandas=False) for c, t in zip(sums, types)]
            return pa.StructArray.from_arrays([*arrays, pa.array(columns[4], pa.binary()), pa.array(columns[5], pa.list_(pa.int64()))], [*new[:4], "kinds", "rare"])

        def follow(texts: pa.Array, places: pa.Array, found: pa.Array) -> pa.Array:
            """Log10 probability of the classes, and of rare words within theirs but for their counts."""
            kinds, steps, _, members = parts.value
            start, out = kinds[vocabulary.value.rank(np.array([END]))[0]], np.zeros(len(texts))
            rows, place = _flat(places)
            _, kind = _flat(found)
            bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
            for i, text in enumerate(texts):
                own = np.frombuffer(text.as_buffer(), np.int16).astype(np.int64)
                rare = np.flatnonzero(own < 0)
                own[rare] = len(members)
                some = slice(bounds[i], bounds[i + 1])
                own[rare[place[some]]] = kind[some]
                out[i] = steps[np.append(start, own[:-1]), own].sum() - members[kind[some]].sum()
            return pa.array(out)

        add = F.arrow_udf(head, "n_tokens bigint, n_known bigint, base_score double, score double, kinds binary, rare array<bigint>")
        part = stored(docs.withColumn("__row", F.monotonically_increasing_id()).withColumn("__model", add("text")).select(*[f"`{c}`" for c in docs.columns if c != "text"], "__row", "__model"), "head-scores")
        # Words beyond the vocabulary: their counts and classes are where the shuffle put them.
        rare = part.select("__row", F.posexplode("__model.rare").alias("place", "word")).join(self.rare, "word")
        rare = rare.groupBy("__row").agg(
            F.count("*").alias("__known"),
            F.sum(F.log10(F.col("count") + PRIOR)).alias("__gain"),
            F.sum(F.log10("count")).alias("__within"),
            F.collect_list(F.struct("place", "kind")).alias("__found"),
        )
        # A word without a count has the prior alone.
        gain = F.coalesce("__gain", F.lit(0.0)) + (F.size("__model.rare") - F.coalesce("__known", F.lit(0))) * float(np.log10(PRIOR))
        classes = F.arrow_udf(follow, "double")("__model.kinds", "__found.place", "__found.kind")
        scored = part.join(rare, "__row", "left").withColumn("__gain", gain).withColumn("__classes", classes + F.coalesce("__within", F.lit(0.0)))
        return (
            scored.withColumn("n_tokens", F.col("__model.n_tokens"))
            .withColumn("n_known", F.col("__model.n_known") + F.coalesce("__known", F.lit(0)))
            .withColumn("base_score", F.col("__model.base_score") + F.col("__gain"))
            .withColumn("score", F.col("__model.score") + F.col("__classes"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
            .drop("__row", "__model", "__known", "__gain", "__within", "__found", "__classes")
        )
