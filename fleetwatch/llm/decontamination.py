"""Finding benchmark items inside documents.

Each document is read through windows as long as the items, in words; an item
longer than the document is held against all of it.  The
SimHash fingerprint of a window is looked up in a multi-index: fingerprints are
cut into blocks, and two fingerprints within the radius must nearly agree in at
least one block, so trying every small change of every block misses none.
Candidates are confirmed by the exact similarity of their shingles, weighted by
how often they occur.  Windows that share too few shingles with any item to
reach the threshold are passed over before fingerprinting.

Items are loaded in portions of bounded size, and every portion is held against
all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.common import text_function
from fleetwatch.llm.shingles import SIZE, shingle_hashes, word_hashes

SIMILARITY = 0.8
#: Largest Hamming distance of two fingerprints that counts as close, and the blocks they are cut into.
RADIUS, BLOCKS = 19, 4
#: Bytes of item text held by a task at once.
PORTION = 8_000_000

MATCHES = "array<struct<item_id: long, start: long, end: long, similarity: double>>"
_WORD = re.compile(r"\w+")
_BITS = 64 // BLOCKS


def words(text: str) -> np.ndarray:
    """Hashes of a text's words, without case and punctuation."""
    return word_hashes([w.encode("utf-8", "replace") for w in _WORD.findall(text.lower())])


def fingerprints(windows: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes: per bit, the majority."""
    bits = np.unpackbits(windows.view(np.uint8).reshape(*windows.shape, 8), axis=2)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > windows.shape[1], axis=1).view(np.uint64).ravel()


@lru_cache(maxsize=1)
def _changes() -> np.ndarray:
    """Every change of a block by at most RADIUS // BLOCKS bits."""
    return np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1)
                     for bits in combinations(range(_BITS), n)], np.uint16)


class ItemIndex:
    """Benchmark items by fingerprint block."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        self.ids, self.shingles = [], []
        for item_id, text in items:
            hashed = words(text)
            if len(hashed) >= SIZE:
                self.ids.append(item_id)
                self.shingles.append(shingle_hashes(hashed))
        self.lengths = sorted({len(s) for s in self.shingles})
        self.prints = np.array([fingerprints(s[None, :])[0] for s in self.shingles], np.uint64)
        self.counts = [Counter(s.tolist()) for s in self.shingles]
        # of every known shingle, the length of the items that have it; 0 if they differ
        owned: dict[int, int] = {}
        for item in self.shingles:
            for s in item.tolist():
                owned[s] = len(item) if owned.get(s, len(item)) == len(item) else 0
        self.known = np.array(sorted(owned), np.uint64)
        self.owner = np.array([owned[s] for s in self.known.tolist()], np.int64)
        self.quick = np.zeros(2 ** 22, bool)
        self.quick[self.known & np.uint64(2 ** 22 - 1)] = True
        self.table: list[dict[int, list[int]]] = [{} for _ in range(BLOCKS)]
        self.taken = np.zeros((BLOCKS, 2 ** _BITS), bool)
        for i, parts in enumerate(self.prints.view(np.uint16).reshape(-1, BLOCKS)):
            for b, value in enumerate(parts.tolist()):
                self.table[b].setdefault(value, []).append(i)
                self.taken[b, value] = True

    def close(self, fingerprint: np.uint64) -> list[int]:
        """Items whose fingerprint lies within the radius."""
        found = set()
        for b, value in enumerate(np.array([fingerprint]).view(np.uint16)):
            near = value ^ _changes()
            for v in near[self.taken[b, near]].tolist():
                found.update(self.table[b][v])
        order = sorted(found)
        distance = np.bitwise_count(self.prints[order] ^ fingerprint) if order else []
        return [i for i, d in zip(order, distance) if d <= RADIUS]

    def matches(self, text: str, similarity: float) -> list[tuple[int, int, int, float]]:
        """The best window of each item found in a text, as (item, first word,
        last word + 1, similarity)."""
        shingles = shingle_hashes(words(text)) if self.ids else np.zeros(0, np.uint64)
        seen = np.flatnonzero(self.quick[shingles & np.uint64(2 ** 22 - 1)])
        if not len(seen):
            return []
        at = np.minimum(np.searchsorted(self.known, shingles[seen]), len(self.known) - 1)
        same = self.known[at] == shingles[seen]
        seen, owner = seen[same], self.owner[at[same]]
        best: dict[int, tuple[float, int, int]] = {}
        for length in self.lengths if 0 in owner else np.unique(owner).tolist():
            size = min(length, len(shingles))
            if size < similarity * length:
                break
            shared = np.zeros(len(shingles) + 1, np.int64)
            shared[seen[(owner == length) | (owner == 0)] + 1] = 1
            shared = shared.cumsum()
            starts = np.flatnonzero(shared[size:] - shared[:-size] >= similarity * length)
            for part in np.array_split(starts, len(starts) // 10_000 + 1):
                windows = shingles[part[:, None] + np.arange(size)]
                for at, fingerprint, window in zip(part.tolist(), fingerprints(windows), windows):
                    for i in self.close(fingerprint):
                        if len(self.shingles[i]) != length:
                            continue
                        both = sum((Counter(window.tolist()) & self.counts[i]).values())
                        share = both / (size + length - both)
                        if share >= similarity and (share, -at) > best.get(self.ids[i], (0.0, 0, 0))[:2]:
                            best[self.ids[i]] = (share, -at, size)
        return [(item, -at, -at + n + SIZE - 1, share) for item, (share, at, n) in sorted(best.items())]


@lru_cache(maxsize=2)
def _index(items: tuple[tuple[int, str], ...]) -> ItemIndex:
    return ItemIndex(items)


def _portions(items: DataFrame, size: int) -> list[tuple[tuple[int, str], ...]]:
    """The items in portions of about ``size`` bytes, one after the other; all texts of an item are in one."""
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = total // size + 1
    for k in range(count):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == k)
        yield tuple(sorted((r["item_id"], r["text"]) for r in part.collect()))


def matches_in(text: Column, items: tuple[tuple[int, str], ...], similarity: float) -> Column:
    def find(t: str) -> tuple:
        return ([dict(zip(("item_id", "start", "end", "similarity"), m))
                 for m in _index(items).matches(t, similarity)],)

    return text_function(find, f"matches {MATCHES}")(text)["matches"]


def contaminated(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, portion: int = PORTION) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id,
    first word, last word + 1 and similarity of the best window.  An item that is
    listed more than once, with the same or other texts, counts once.  Items of
    fewer than five words are too short to recognize and are left out; null and
    empty texts match nothing."""
    found = None
    for part in _portions(items, portion):
        rows = docs.select("doc_id", F.explode(matches_in(F.col("text"), part, similarity)).alias("m")).select(
            "doc_id", "m.*")
        found = rows if found is None else found.union(rows)
    return found


def remove_contaminated(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY,
                        portion: int = PORTION) -> DataFrame:
    """The rows of ``docs``, unchanged, in which no benchmark item is found."""
    for part in _portions(items, portion):
        docs = docs.where(F.size(matches_in(F.col("text"), part, similarity)) == 0)
    return docs
