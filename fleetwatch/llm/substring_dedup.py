"""Removing byte strings that stand earlier in a corpus, with sorted suffixes.

Stretches of text that may hold the edge of a repeat are turned into suffixes
that begin at their shared gram.  Each task sorts its suffixes and sends them
front-coded, as the bytes that differ from the suffix before; the runs are
merged by a loser tree that knows the common prefixes and never compares them
again.  In the merged order, the shared lengths of neighbours tell which
suffixes agree to the right of the gram, and comparing the bytes on its left
completes the window.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.common import document_key, map_batches, mix64
from fleetwatch.llm.merge import front_code, merge_runs
from fleetwatch.llm.repeats import Scheme, covered, repeated_windows, unpacked

#: Bytes in a string that may stand only once.
WINDOW = 100
GRAM = 24


def _symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), np.uint8)


def _encode(rows: list) -> tuple[list, bytes]:
    """A front-coded run of suffixes, each with the bytes on its left."""
    coded = sorted(((r[-1][r[4]:].tobytes(), r) for r in rows), key=lambda x: x[0])
    shared, rest, data = front_code([s for s, _ in coded])
    rows = [r for _, r in coded]
    left = np.array([r[4] for r in rows], "<u2")
    return rows, b"".join([np.array([len(rows), len(data)], "<u4").tobytes(), shared.tobytes(), rest.tobytes(),
                           left.tobytes(), data, *[r[-1][:r[4]].tobytes() for r in rows]])


def _decode(run: bytes) -> tuple[tuple[np.ndarray, np.ndarray, bytes], np.ndarray, bytes]:
    n, size = np.frombuffer(run, "<u4", 2).tolist()
    shared, rest, left = np.frombuffer(run, "<u2", 3 * n, 8).reshape(3, n)
    at = 8 + 6 * n
    return (shared, rest, run[at:at + size]), left, run[at + size:]


def _earlier(window: int, gram: int):
    """Windows of each stretch that also stand in an earlier one."""
    def resolve(runs: list[bytes], doc: np.ndarray, start: np.ndarray, length: np.ndarray):
        suffixes, lefts, before = zip(*map(_decode, runs))
        place, before = np.concatenate(lefts).astype(np.int64), np.frombuffer(b"".join(before), np.uint8)
        left_end = np.cumsum(place)
        merged = np.array(list(merge_runs(list(suffixes))), np.int64).reshape(-1, 2)
        # the n-th string of a run in merged order is its n-th stretch
        entry = np.empty(len(merged), np.int64)
        entry[np.argsort(merged[:, 0], kind="stable")] = np.arange(len(merged))
        shared = merged[:, 1]
        rank = np.empty(len(doc), np.int64)
        rank[np.lexsort((start, doc))] = np.arange(len(doc))

        place, length, left_end, rank = place[entry], length[entry], left_end[entry], rank[entry]
        repeated = np.zeros((len(entry), window - gram + 2), bool)
        left = np.zeros(len(entry), np.uint64)
        for back in range(window - gram + 1):
            if back:
                has = np.flatnonzero(place >= back)
                left[has] = mix64(left[has] * np.uint64(0x9E3779B97F4A7C15) + before[left_end[has] - back] + np.uint64(1))
            here = np.flatnonzero((back <= place) & (back > place - length))
            alike = (shared < window - back).cumsum()[here].astype(np.uint64)
            same = mix64(left[here] * np.uint64(0xD1B54A32D192ED03) + alike)
            order = np.lexsort((rank[here], same))
            again = here[order[1:][same[order][1:] == same[order][:-1]]]
            repeated[again, place[again] - back] = True
        flat = np.concatenate([[False], repeated.ravel()]).astype(np.int8)
        edges = np.diff(flat)
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        return entry[begin // repeated.shape[1]], begin % repeated.shape[1], end - begin

    return resolve


def without_earlier(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept_sha256, the digest of the bytes left.  A byte is
    removed if it lies in a string of ``window`` bytes that also starts earlier:
    in a document of smaller id or further ahead in the same one.  A null text is
    empty.  Rows with the same id and text count as one document."""
    scheme = Scheme(_symbols, window, gram, spare_first=True)
    found = repeated_windows(docs, scheme, _encode, _earlier(window, gram))

    def cut(batch: dict) -> dict:
        out = {"key_id": batch["key_id"], "key_text": batch["key_text"], "removed": [], "spans": [], "sha": []}
        for text, repeats in zip(batch["text"], batch["found"]):
            data = _symbols(unpacked(text))
            gone = covered(repeats, window, len(data))
            out["removed"].append(int(gone.sum()))
            out["spans"].append(int((np.diff(np.concatenate([[0], gone.astype(np.int8)])) == 1).sum()))
            out["sha"].append(hashlib.sha256(data[~gone].tobytes()).hexdigest())
        return out

    removed = map_batches(found, cut, "key_id long, key_text long, removed long, spans long, sha string")
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", *document_key(), F.octet_length(text).cast("long").alias("n_bytes"),
                       F.sha2(text.cast("binary"), 256).alias("whole"))
    return base.join(removed, ["key_id", "key_text"], "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", F.lit(0)).alias("n_removed"),
        F.coalesce("spans", F.lit(0)).alias("n_spans"), F.coalesce("sha", "whole").alias("kept_sha256"))
