"""Plain single-machine versions of the corpus operators, which their results are compared with."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    w = words(text)
    return {tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set()


def near_copy_groups(docs: list[tuple], size: int, percent: int) -> dict:
    """doc_id: (set size, smallest doc_id that links reach)."""
    sets = {d: shingles(t, size) for d, t in docs}
    holders = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for d, s in sets.items():
        common = defaultdict(int)
        for x in s:
            for other in holders[x]:
                common[other] += 1
        for other, n in common.items():
            if 100 * n >= percent * (len(s) + len(sets[other]) - n) and root(other) != root(d):
                a, b = sorted((root(other), root(d)))
                group[b] = a
    return {d: (len(s), root(d)) for d, s in sets.items()}


def without_shared_lines(docs: list[tuple], min_documents: int = 3, min_chars: int = 20) -> dict:
    """doc_id: (lines, dropped lines, text left)."""
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for d, t in docs:
        for line in (t or "").split("\n"):
            holders[key(line)].add(d)
    out = {}
    for d, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_documents or max(holders[key(x)]) == d]
        out[d] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def without_repeats(docs: list[tuple], length: int) -> dict:
    """doc_id: (bytes, removed bytes, removed runs, bytes left)."""
    starts = defaultdict(int)
    raw = [(d, (t or "").encode()) for d, t in docs]
    for _, b in raw:
        for i in range(len(b) - length + 1):
            starts[b[i : i + length]] += 1
    out = {}
    for d, b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if starts[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out[d] = (len(b), sum(gone), len(re.findall(rb"\x01+", bytes(gone))), bytes(x for x, g in zip(b, gone) if not g))
    return out
