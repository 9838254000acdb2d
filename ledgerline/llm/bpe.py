"""Byte-pair encoding and decoding with a given byte-level vocabulary.

A byte pair that occurs inside no vocabulary token can never be joined by a
merge, so a text may be cut between its two bytes. Cutting every text this way
gives short fragments that repeat all over the corpus: each is encoded once per
task and looked up afterwards, and a text's ids are its fragments' ids in order.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import SPACE, text_blocks

MAX_KNOWN = 400_000
LONGEST_KNOWN = 64
#: New fragments that are encoded at once: the tokenizer's results take far more memory than their ids.
ENCODED_AT_ONCE = 4096


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteCodec:
    """One tokenizer definition (the JSON text), ready to encode and decode in a task."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        if parts["model"]["type"] != "BPE" or parts["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("only byte-level BPE without a normalizer or an added first space is supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        alphabet = byte_alphabet()
        tokens = {i: bytes(alphabet[c] for c in token) for token, i in parts["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.joined = np.zeros(1 << 16, bool)
        for token in self.tokens:
            inside = np.frombuffer(token, np.uint8).astype(np.uint32)
            self.joined[inside[:-1] << 8 | inside[1:]] = True
        self.known: dict[bytes, bytes] = {}

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where to cut: text starts, and forced boundaries between a word and white space.

        The vocabulary's own split into words looks past white space but never
        past a word, so only these of the forced boundaries leave it unchanged.
        """
        first, second = data[:-1], data[1:]
        word = (first > 32) & (first < 127)
        word[1:] |= (first[1:] > 127) & (first[:-1] > 0xC2) & (first[:-1] < 0xE0)  # ends a two-byte letter
        forced = word & SPACE[second] & ~self.joined[first.astype(np.uint32) << 8 | second]
        return np.union1d(np.flatnonzero(forced) + 1, offsets)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        cuts, raw = self.cuts(data, offsets), data.tobytes()
        ends = cuts.tolist()
        fragments = [raw[a:b] for a, b in zip(ends[:-1], ends[1:])]
        known = self.known
        if len(known) > MAX_KNOWN:
            known.clear()
        new, fresh = list({f for f in fragments if f not in known}), {}
        for some in (new[i : i + ENCODED_AT_ONCE] for i in range(0, len(new), ENCODED_AT_ONCE)):
            ids = self.tokenizer.encode_batch_fast([f.decode() for f in some], add_special_tokens=False)
            fresh.update((f, np.array(e.ids, "<u4").tobytes()) for f, e in zip(some, ids))
        known.update((f, i) for f, i in fresh.items() if len(f) <= LONGEST_KNOWN)
        packed = [known[f] if f in known else fresh[f] for f in fragments]
        at = np.searchsorted(cuts, offsets).tolist()
        return [b"".join(packed[a:b]) for a, b in zip(at[:-1], at[1:])]

    def decode(self, ids: bytes) -> str:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


_codecs: dict[str, ByteCodec] = {}


def _codec(definition: str) -> ByteCodec:
    if definition not in _codecs:
        _codecs.clear()
        _codecs[definition] = ByteCodec(definition)
    return _codecs[definition]


def _joined(blocks: Iterator[pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays([pa.array([], kind), *blocks])


class TextCodec:
    """Column functions for one tokenizer file.

    The file (a few megabytes at most) is read once here and sent to the tasks.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

        def encoded(texts: pa.Array) -> Iterator[list[bytes]]:
            for _, data, offsets in text_blocks(texts):
                yield _codec(definition.value).encode(data, offsets)

        def encode(texts: pa.Array) -> pa.Array:
            return _joined((pa.array(ids, pa.binary()) for ids in encoded(texts)), pa.binary())

        def decode(ids: pa.Array) -> pa.Array:
            codec = _codec(definition.value)
            return pa.array((codec.decode(i.as_py() or b"") for i in ids), pa.string())

        def round_trip(texts: pa.Array) -> pa.Array:
            # Of a block at a time, ids and texts are Python objects; those of a whole batch would take far more memory.
            codec, kind = _codec(definition.value), pa.struct([("ids", pa.binary()), ("decoded", pa.string())])
            blocks = ((pa.array(ids, pa.binary()), pa.array([codec.decode(i) for i in ids], pa.string())) for ids in encoded(texts))
            return _joined((pa.StructArray.from_arrays(block, fields=list(kind)) for block in blocks), kind)

        self._encode, self._decode = F.arrow_udf(encode, "binary"), F.arrow_udf(decode, "string")
        self._round_trip = F.arrow_udf(round_trip, "ids binary, decoded string")

    def encode(self, text: Column) -> Column:
        """Token ids of a text as packed little-endian unsigned 32-bit integers.

        The ids are those of the whole text under the vocabulary's own rules,
        without added start or end tokens; the name of a special token inside a
        text counts as that token. A null or empty text has no ids.
        """
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of packed ids, special tokens by name. No ids or null: an empty text."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of a text's ``ids`` and the text that they ``decoded`` to, in one pass.

        Spark may compute a column again for each column made from it, so this is
        cheaper than ``decode(encode(text))`` where both are wanted.
        """
        return self._round_trip(text)
