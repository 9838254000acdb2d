"""Repeatable random draws from keyed hashes.

A draw depends only on the seed, a purpose label and the row's key, so it does
not change with partitioning, retries or the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def unit_draw(seed: int, purpose: str, *key) -> Column:
    """A double uniform in [0, 1) from the top 53 bits of a 64-bit hash."""
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def int_draw(seed: int, purpose: str, lo: int, hi: int, *key) -> Column:
    """An integer uniform in [lo, hi], both ends included."""
    span = hi - lo + 1
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(k) if isinstance(k, str) else k for k in key])
    return (F.lit(lo) + F.pmod(h, F.lit(span))).cast("long")
