"""Bottom-k fingerprints of texts.

A fingerprint holds the k smallest of the hashes of a text's distinct five-word
shingles. It estimates how alike two texts are, how much of one is in the
other, and how many distinct shingles a text has. The fingerprint of parts taken
together follows from the parts' fingerprints.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.words import shingle_hashes, text_blocks, word_hashes

SIZE = 128
WORDS = 5
#: Hashes are 48 bits long, which base64 writes as eight characters.
HASH_BITS = 48


def _pack(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def _unpack(fingerprint: str | None) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint or ""), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (2, 0))).view(">u8").reshape(-1).astype(np.uint64)


def bottom_hashes(texts: pa.Array, words: int = WORDS, size: int = SIZE):
    """Yield the sorted smallest distinct shingle hashes of each text."""
    for _, data, offsets in text_blocks(texts):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets), words)
        hashes, ends = hashes >> np.uint64(64 - HASH_BITS), bounds.tolist()
        for a, b in zip(ends[:-1], ends[1:]):
            yield np.unique(hashes[a:b])[:size]


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column function: the fingerprint of a whole text.

    Equal texts have equal fingerprints. A text of fewer than five words counts
    as one shingle; a null text, or one without words, has an empty fingerprint.
    """
    return pa.array([_pack(h) for h in bottom_hashes(texts)], pa.string())


@F.arrow_udf(T.StringType())
def merged(one: pa.Array, other: pa.Array) -> pa.Array:
    """Column function: the fingerprint of two sets of shingles taken together."""
    return pa.array([_pack(np.union1d(_unpack(a), _unpack(b))[:SIZE]) for a, b in zip(one.to_pylist(), other.to_pylist())], pa.string())


def _shared(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Of the smallest hashes of both sets together: how many are in both, in a, and in all."""
    both = np.union1d(a, b)[:SIZE]
    in_a = np.isin(both, a, assume_unique=True)
    return int((in_a & np.isin(both, b, assume_unique=True)).sum()), int(in_a.sum()), len(both)


@F.arrow_udf(T.DoubleType())
def resemblance(one: pa.Array, other: pa.Array) -> pa.Array:
    """Column function: estimated share of common shingles among all of both texts.

    Exact while both texts together have at most k shingles. Two empty
    fingerprints resemble each other fully.
    """
    out = []
    for a, b in zip(one.to_pylist(), other.to_pylist()):
        common, _, total = (1, 1, 1) if a == b else _shared(_unpack(a), _unpack(b))
        out.append(common / total)
    return pa.array(out, pa.float64())


@F.arrow_udf(T.DoubleType())
def containment(part: pa.Array, whole: pa.Array) -> pa.Array:
    """Column function: estimated share of the shingles of ``part`` that are in ``whole`` too (1 for none)."""
    out = []
    for a, b in zip(part.to_pylist(), whole.to_pylist()):
        common, own, _ = _shared(_unpack(a), _unpack(b))
        out.append(common / own if own else float(not a))
    return pa.array(out, pa.float64())


@F.arrow_udf(T.DoubleType())
def distinct_shingles(fingerprints: pa.Array) -> pa.Array:
    """Column function: the number of distinct shingles, exact below k and estimated from there."""
    out = []
    for f in fingerprints.to_pylist():
        hashes = _unpack(f)
        out.append(float(len(hashes)) if len(hashes) < SIZE else (SIZE - 1) * 2.0**HASH_BITS / float(hashes[-1]))
    return pa.array(out, pa.float64())
