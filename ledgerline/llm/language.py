"""Telling a text's language by how well it compresses.

Each language has a dictionary of sample passages. A text is encoded with every
dictionary in turn, and the language whose dictionary makes it smallest wins. Where
the sizes are close, the text is encoded again at the strongest level; if they are
still close, the answer is marked as narrow.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sample text of each language, in bytes, and the pieces it is drawn in.
DICTIONARY_BYTES = 64 << 10
PASSAGE_BYTES = 1 << 10
#: Texts are encoded in pieces, so that the dictionary counts in long texts too.
PIECE_BYTES = 8 << 10
LANES = 64

UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")
_MARKS_TO_SPACES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _plain_words(text: str) -> bytes:
    """The words of a text in lower case, joined by spaces; ASCII marks and digits tell no language."""
    return b" ".join(text.lower().encode().translate(_MARKS_TO_SPACES).split())


def _sample(texts: DataFrame, room: int) -> dict[str, bytes]:
    """Passages of the labelled texts (lang, text) for each language, chosen by hash over whole texts.

    A passage counts once however many texts hold it, so copies don't fill a dictionary.
    """

    def least(found: dict[str, dict[bytes, bytes]], lang: str) -> None:
        found[lang] = dict(sorted(found[lang].items())[:room])

    def sent(found):
        for lang, passages in found.items():
            least(found, lang)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found[lang]), pa.string()), "hash": pa.array(list(found[lang]), pa.binary()), "passage": pa.array(list(found[lang].values()), pa.binary())})

    def drawn(batches):
        found: dict[str, dict[bytes, bytes]] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                raw, passages = _plain_words(text.as_py()), found.setdefault(lang, {})
                for start in range(0, len(raw), PASSAGE_BYTES):
                    passage = raw[start : start + PASSAGE_BYTES]
                    passages[hashlib.blake2b(passage, digest_size=8).digest()] = passage
                if len(passages) > 8 * room:
                    least(found, lang)
        yield from sent(found)

    def merged(batches):
        found: dict[str, dict[bytes, bytes]] = {}
        for batch in batches:
            for lang, key, passage in zip(*(batch[c].to_pylist() for c in ("lang", "hash", "passage"))):
                found.setdefault(lang, {})[key] = passage
                if len(found[lang]) > 8 * room:
                    least(found, lang)
        yield from sent(found)

    schema = "lang string, hash binary, passage binary"
    parts = texts.mapInArrow(drawn, schema).withColumn("lane", F.spark_partition_id() % LANES)
    parts = parts.repartition("lang", "lane").mapInArrow(merged, schema)
    out: dict[str, list[tuple[bytes, bytes]]] = {}
    for row in parts.repartition("lang").mapInArrow(merged, schema).collect():
        out.setdefault(row["lang"], []).append((bytes(row["hash"]), bytes(row["passage"])))
    return {lang: b"\n".join(passage for _, passage in sorted(found)) for lang, found in out.items()}


class _Encoders:
    """Compressors of all languages at one level, made once in each Python worker."""

    made: dict[tuple[str, int], list[zstandard.ZstdCompressor]] = {}

    @classmethod
    def of(cls, name: str, samples: list[bytes], level: int) -> list[zstandard.ZstdCompressor]:
        if (name, level) not in cls.made:
            if any(other != name for other, _ in cls.made):
                cls.made.clear()
            cls.made[name, level] = []
            for sample in samples:
                words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                words.precompute_compress(level=level)
                cls.made[name, level].append(zstandard.ZstdCompressor(dict_data=words, level=level, write_content_size=False, write_dict_id=False))
        return cls.made[name, level]


def _likelihood(sizes: np.ndarray) -> np.ndarray:
    """Each language's share if every byte saved makes a language e times as likely."""
    share = np.exp(np.minimum(sizes.min() - sizes, 0.0))
    return share / share.sum()


class LanguageModel:
    """Learns from ``docs`` with ``text`` and ``lang``; rows where either is null, or without a letter, are left out.

    A language's dictionary holds ``dictionary_bytes`` at most, drawn from all its
    texts. The dictionaries pass through the driver, so their number must be that of
    languages, not of documents. ``level`` and ``strong_level`` are compression levels.
    """

    def __init__(self, docs: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES, level: int = 7, strong_level: int = 19, min_score: float = 0.95):
        context = docs.sparkSession.sparkContext
        known = docs.where("text is not null and lang is not null").where(F.col("text").rlike(r"\p{L}"))
        samples = _sample(known.select("lang", "text"), max(dictionary_bytes // PASSAGE_BYTES, 1)) if dictionary_bytes else {}
        # Languages with more texts come first: they win where sizes are equal.
        counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
        self.languages = sorted(samples, key=lambda lang: (-counts[lang], lang))
        name = hashlib.sha256(repr([(lang, samples[lang]) for lang in self.languages]).encode()).hexdigest()
        broadcast, languages = context.broadcast([samples[lang] for lang in self.languages]), self.languages

        def shares(raw: bytes, at_level: int) -> np.ndarray:
            pieces = [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
            return _likelihood(np.array([sum(len(e.compress(p)) for p in pieces) for e in _Encoders.of(name, broadcast.value, at_level)], float))

        def identify(texts: pa.Array) -> pa.Array:
            langs, scores, narrow = [], [], []
            for text in texts:
                text = text.as_py() or ""
                if not languages or not _LETTER.search(text):
                    found, score = UNDETERMINED, 0.0
                else:
                    raw = _plain_words(text)
                    share = shares(raw, level)
                    if share.max() < min_score:
                        share = shares(raw, strong_level)
                    found, score = languages[int(share.argmax())], float(share.max())
                langs.append(found)
                scores.append(score)
                narrow.append(score < min_score)
            return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(narrow, pa.bool_())], ["lang", "score", "narrow"])

        self._identify = F.arrow_udf(identify, "lang string, score double, narrow boolean")

    def identify(self, text: Column) -> Column:
        """A struct of the likeliest ``lang``, its ``score`` (0 to 1), and whether the lead was ``narrow``.

        Callers that want a language only where it is certain leave out narrow rows.
        A text that is null, or has no letter, is ``und`` with score 0; so is every
        text if nothing was learned.
        """
        return self._identify(text)
