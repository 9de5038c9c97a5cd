"""Removing passages of words that occur more than once in a corpus.

Where repeated passages begin and end is found by relative Lempel-Ziv parsing:
the stretches that may hold an edge are gathered in reference blocks by the
gram they share, each block indexes its windows, and every stretch is factored
greedily against it.  A factor is the longest run of words that also stands
elsewhere; after a factor, windows across its end are looked up again, so that
none that two factors share is missed.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.common import document_key, map_batches, text_function
from fleetwatch.llm.repeats import Scheme, covered, repeated_windows, unpacked
from fleetwatch.llm.shingles import shingle_hashes, word_hashes

#: Words in a passage that may stand only once.
WINDOW = 35
GRAM = 12


def words(text: str) -> list[bytes]:
    """Words as they are; ASCII white space parts them."""
    return text.encode("utf-8", "replace").split()


def _symbols(text: str) -> np.ndarray:
    return word_hashes(words(text))


def _encode(rows: list) -> tuple[list, bytes]:
    return rows, np.concatenate([r[-1] for r in rows]).astype("<u8").tobytes()


def _factors(window: int):
    """Greedy factors of every stretch against all stretches of the block."""
    def resolve(runs: list[bytes], doc: np.ndarray, start: np.ndarray, length: np.ndarray):
        text = np.concatenate([np.frombuffer(r, "<u8") for r in runs])
        ends = np.cumsum(length + window - 1)
        begins = ends - length - window + 1
        # the index: for every window of the block, another place where it stands
        hashes = shingle_hashes(text, window)
        at = np.repeat(begins - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
        order = np.argsort(hashes[at], kind="stable")
        new = np.concatenate([[True], np.diff(hashes[at][order]) != 0])
        group = np.cumsum(new) - 1
        first = at[order][new]
        last = at[order][np.append(np.flatnonzero(new)[1:], len(order)) - 1]
        other = np.full(len(text), -1)
        other[at[order]] = np.where(at[order] == first[group], last[group], first[group])
        other[other == np.arange(len(text))] = -1

        stretch, offset, count = [], [], []
        for i in np.unique(np.searchsorted(ends, np.flatnonzero(other >= 0), "right")).tolist():
            here, stop, end = int(begins[i]), int(begins[i] + length[i]), int(ends[i])
            while here < stop:
                there = int(other[here])
                if there < 0:
                    here += 1
                    continue
                limit = min(end - here, len(text) - there)
                differ = text[here:here + limit] != text[there:there + limit]
                factor = int(differ.argmax()) if differ.any() else limit
                windows = min(factor - window + 1, stop - here)
                stretch.append(i)
                offset.append(here - int(begins[i]))
                count.append(windows)
                here += windows
        return np.array(stretch, np.int64), np.array(offset, np.int64), np.array(count, np.int64)

    return resolve


def without_repeats(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and kept_sha256,
    the digest of the words left, joined by single spaces.  A word is removed if
    it lies in ``window`` consecutive words that also start anywhere else in the
    corpus.  A null text has no words.  Rows with the same id and text count as
    one document."""
    scheme = Scheme(_symbols, window, gram, spare_first=False)
    found = repeated_windows(docs, scheme, _encode, _factors(window))

    def cut(batch: dict) -> dict:
        out = {"key_id": batch["key_id"], "key_text": batch["key_text"], "removed": [], "sha": []}
        for text, repeats in zip(batch["text"], batch["found"]):
            all_words = words(unpacked(text))
            gone = covered(repeats, window, len(all_words))
            out["removed"].append(int(gone.sum()))
            out["sha"].append(hashlib.sha256(b" ".join([w for w, g in zip(all_words, gone.tolist()) if not g])).hexdigest())
        return out

    removed = map_batches(found, cut, "key_id long, key_text long, removed long, sha string")

    def whole(text: str) -> tuple:
        w = words(text)
        return len(w), hashlib.sha256(b" ".join(w)).hexdigest()

    base = docs.select("doc_id", *document_key(), text_function(whole, "n long, sha string")("text").alias("w")).select(
        "doc_id", "key_id", "key_text", F.col("w.n").alias("n_words"), F.col("w.sha").alias("whole"))
    return base.join(removed, ["key_id", "key_text"], "left").select(
        "doc_id", "n_words", F.coalesce("removed", F.lit(0)).alias("n_removed"),
        F.coalesce("sha", "whole").alias("kept_sha256"))
