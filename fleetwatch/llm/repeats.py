"""Finding every window of symbols that occurs more than once in a corpus.

A text is a sequence of symbols (bytes or words); a window is a fixed number of
consecutive symbols.  Shipping every window would multiply the corpus, so the
search narrows down in steps:

1. Consecutive windows that share their smallest gram (a short run of symbols,
   ordered by hash) form a stretch.  Equal windows have the same smallest gram
   at the same place, so only stretches with equal grams need comparing.  Each
   stretch travels as a few numbers, packed by the hash of its gram; equal
   stretches of a batch travel once.
2. Stretches whose gram is unique are done, and those that equal another one
   are repeats throughout.  Only where stretches share a gram but differ, at the
   edges of repeated passages, their symbols are compared.
3. A resolver, which the caller chooses, compares them and names the repeated
   windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.common import document_key, map_batches, mix64, save

#: Symbols searched at once; longer texts are taken in overlapping parts.
PART = 2 ** 17
_PLACE = np.uint64(2 ** 18 - 1)
#: Characters of text per group of stretches that one task compares.
GROUP_CHARS = 24_000_000

STRETCHES = "gram binary, whole binary, start binary, length binary, doc binary, many binary"
DOCS = "ids binary, texts binary"


@dataclass(frozen=True)
class Scheme:
    """``symbols`` turns a text into an array, ``window`` and ``gram`` are
    lengths in symbols.  With ``spare_first``, the first occurrence (smallest
    doc_id, then position) of a window isn't a repeat."""
    symbols: Callable[[str], np.ndarray]
    window: int
    gram: int
    spare_first: bool


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    base, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2 ** 64)
    n = PART + 4096
    factors = np.ones(n, np.uint64)
    powers = []
    for b in (base, inverse):
        factors[1:] = b
        powers.append(factors.cumprod(dtype=np.uint64))
    return tuple(powers)


def _sums(symbols: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), (mix64(symbols + np.uint64(1)) * _powers()[0][:len(symbols)]).cumsum(dtype=np.uint64)])


def stretches(symbols: np.ndarray, scheme: Scheme) -> tuple[np.ndarray, ...]:
    """Gram hash, hash of all symbols, first window, number of windows and
    place of the gram of every stretch."""
    found = []
    for begin in range(0, max(len(symbols) - scheme.window + 1, 0), PART - scheme.window):
        part = symbols[begin:begin + PART].astype(np.uint64)
        windows, grams = len(part) - scheme.window + 1, scheme.window - scheme.gram + 1
        if windows <= 0:
            break
        windows = min(windows, PART - scheme.window)
        sums, back = _sums(part), _powers()[1]
        gram = mix64((sums[scheme.gram:] - sums[:-scheme.gram]) * back[:len(sums) - scheme.gram])
        least, width = (gram & ~_PLACE) | np.arange(len(gram), dtype=np.uint64), 1
        while 2 * width <= grams:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:windows], least[grams - width:grams - width + windows])
        place = (least & _PLACE).astype(np.int64)
        start = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        length = np.diff(np.append(start, windows))
        whole = mix64((sums[start + length + scheme.window - 1] - sums[start]) * back[start] + length.astype(np.uint64))
        place = place[start]
        found.append((gram[place], whole, start + begin, length, place + begin))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64),) * 2 + (
        np.zeros(0, np.int64),) * 3


def _first_of_equal(gram: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by (gram, whole), stable, and in that order whether an entry
    begins a new gram and a new class of equal stretches."""
    order = np.lexsort((whole, gram))
    g, w = gram[order], whole[order]
    new_gram = np.concatenate([[True], g[1:] != g[:-1]])
    return order, new_gram, new_gram | np.concatenate([[True], w[1:] != w[:-1]])


def _pack(scheme: Scheme, groups: int):
    """Stretches of a batch of documents, one row per group of grams."""
    def run(batch: dict) -> dict | None:
        docs = sorted(zip(batch["key_id"], batch["key_text"], batch["text"]), key=lambda d: d[:2])
        parts, owner = [], []
        for i, (_, _, text) in enumerate(docs):
            gram, whole, start, length, _ = stretches(scheme.symbols(text or ""), scheme)
            if len(gram):
                parts.append((gram, whole, start, length))
                owner.append(np.full(len(gram), i))
        if not parts:
            return None
        gram, whole, start, length = (np.concatenate(x) for x in zip(*parts))
        doc = np.concatenate(owner)
        order, _, first = _first_of_equal(gram, whole)
        many = np.zeros(len(gram), np.uint8)  # 1: has an equal in this batch; 2: is one of the later equals
        again = np.flatnonzero(~first)
        many[order[again]] = 2
        head = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))[again]
        many[order[head]] = 1
        ids, texts = (np.array([d[k] for d in docs], np.int64) for k in (0, 1))
        group = (gram >> np.uint64(20)) % np.uint64(groups)
        out = {k: [] for k in ("part", "gram", "whole", "start", "length", "doc", "many", "ids", "texts")}
        order = np.argsort(group, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            used, local = np.unique(doc[rows], return_inverse=True)
            sent = many[rows] < 2
            for k, v in (("part", int(group[rows[0]])), ("gram", gram[rows][sent]), ("whole", whole[rows][sent]),
                         ("start", start[rows].astype("<u4")), ("length", length[rows].astype("<u2")),
                         ("doc", local.astype("<u4")), ("many", many[rows]), ("ids", ids[used]), ("texts", texts[used])):
                out[k].append(v if k == "part" else v.tobytes())
        return out

    return run


FOUND = "key_id long, key_text long, start binary, length binary, ask binary"


def _per_doc(ids, texts, doc, start, length, ask) -> pd.DataFrame:
    order = np.lexsort((start, doc))
    cuts = np.flatnonzero(np.diff(doc[order])) + 1
    rows = [(ids[doc[r[0]]], texts[doc[r[0]]], start[r].astype("<u4").tobytes(), length[r].astype("<u2").tobytes(),
             ask[r].astype(np.uint8).tobytes()) for r in np.split(order, cuts)] if len(order) else []
    return pd.DataFrame(rows, columns=["key_id", "key_text", "start", "length", "ask"])


def _numbered(group: pd.DataFrame, doc: np.ndarray, counts: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the documents of all rows together, in order of their keys."""
    ids = [np.frombuffer(x, np.int64) for x in group["ids"]]
    base = np.repeat(np.cumsum([0, *map(len, ids[:-1])]), counts)
    ids, texts = np.concatenate(ids), np.concatenate([np.frombuffer(x, np.int64) for x in group["texts"]])
    order = np.lexsort((texts, ids))
    new = np.concatenate([[True], (np.diff(ids[order]) != 0) | (np.diff(texts[order]) != 0)])
    number = np.empty(len(ids), np.int64)
    number[order] = np.cumsum(new) - 1
    return number[doc + base], ids[order][new], texts[order][new]


def _sort_out(scheme: Scheme):
    """Tell repeated stretches from those whose symbols must be compared."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        column = lambda c, kind: [np.frombuffer(x, kind) for x in group[c]]
        starts = column("start", "<u4")
        start, length, many = np.concatenate(starts), np.concatenate(column("length", "<u2")), np.concatenate(column("many", np.uint8))
        doc, ids, texts = _numbered(group, np.concatenate(column("doc", "<u4")), list(map(len, starts)))
        sent = np.flatnonzero(many < 2)
        sent = sent[np.lexsort((start[sent], doc[sent]))]
        at = np.empty(len(many), np.int64)
        at[np.flatnonzero(many < 2)] = np.arange(len(sent))
        gram, whole = (np.concatenate(column(c, np.uint64))[at[sent]] for c in ("gram", "whole"))

        order, new_gram, new_class = _first_of_equal(gram, whole)
        class_of, gram_of = np.cumsum(new_class) - 1, np.cumsum(new_gram) - 1
        classes = np.bincount(gram_of[new_class])[gram_of]  # different stretches with the same gram
        size = np.bincount(class_of, weights=many[sent[order]] + 1)[class_of]
        covered = ~new_class if scheme.spare_first else size > 1
        ask = new_class & (classes > 1)
        named = covered | ask
        rows = np.concatenate([sent[order[named]], np.flatnonzero(many == 2)])
        # 0: a repeat; 1: to be compared; 2: a repeat that others are compared with
        kind = np.concatenate([(ask * (1 + covered))[named], np.zeros((many == 2).sum(), int)])
        return _per_doc(ids, texts, doc[rows], start[rows], length[rows], kind)

    return run


def compressed(batch: dict) -> dict:
    pack = zstandard.ZstdCompressor(level=1).compress
    return batch | {"text": [pack((t or "").encode("utf-8", "replace")) for t in batch["text"]]}


def unpacked(text: bytes) -> str:
    return zstandard.ZstdDecompressor().decompress(text).decode()


def joined(rows: list, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows), kind)


def _questions(scheme: Scheme, groups: int, encode: Callable):
    """Symbols of the stretches to be compared, one row per group of grams."""
    def run(batch: dict) -> dict | None:
        entries = []
        for n, (text, found) in enumerate(zip(batch["text"], batch["found"])):
            start, ask = joined([f["start"] for f in found], "<u4"), joined([f["ask"] for f in found], np.uint8)
            if not ask.any():
                continue
            symbols = scheme.symbols(unpacked(text))
            gram, _, first, length, place = stretches(symbols, scheme)
            for i in np.searchsorted(first, np.sort(start[ask > 0])).tolist():
                s, e = int(first[i]), int(first[i] + length[i])
                entries.append((int((gram[i] >> np.uint64(20)) % np.uint64(groups)), int(gram[i]), n, s, e - s,
                                int(place[i]) - s, symbols[s:e + scheme.window - 1]))
        if not entries:
            return None
        out = {k: [] for k in ("part", "run", "doc", "start", "length", "ids", "texts")}
        parts: dict[int, list] = {}
        for e in entries:
            parts.setdefault(e[0], []).append(e[1:])
        for part, rows in parts.items():
            rows, packed = encode(rows)
            used, local = np.unique([r[1] for r in rows], return_inverse=True)
            for k, v in (("part", part), ("run", packed), ("doc", local.astype("<u4").tobytes()),
                         ("start", np.array([r[2] for r in rows], "<u4").tobytes()),
                         ("length", np.array([r[3] for r in rows], "<u2").tobytes()),
                         ("ids", np.array([batch["key_id"][i] for i in used], np.int64).tobytes()),
                         ("texts", np.array([batch["key_text"][i] for i in used], np.int64).tobytes())):
                out[k].append(v)
        return out

    return run


def _answers(resolve: Callable):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        starts = [np.frombuffer(x, "<u4") for x in group["start"]]
        start, length = np.concatenate(starts).astype(np.int64), joined(list(group["length"]), "<u2").astype(np.int64)
        doc, ids, texts = _numbered(group, joined(list(group["doc"]), "<u4"), list(map(len, starts)))
        entry, first, count = resolve(list(group["run"]), doc, start, length)
        return _per_doc(ids, texts, doc[entry], start[entry] + first, count, np.zeros(len(entry), int))

    return run


def repeated_windows(docs: DataFrame, scheme: Scheme, encode: Callable, resolve: Callable) -> DataFrame:
    """Documents with repeated windows: key_id, key_text, the text compressed,
    and ``found``, a list of structs whose start and length hold the first window
    and number of windows of each repeat (where ask is 0 or 2).

    ``encode`` packs a list of stretches (gram, document, start, length, place of
    the gram, symbols) that differ but share grams into one value and returns
    them in its own order with it; ``resolve`` gets these values with document
    number, start and length of all their stretches, and returns arrays of
    (stretch, first repeated window, number of windows)."""
    keyed = docs.select(*document_key(), "text")
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    groups = max(8, chars // GROUP_CHARS)
    packed = map_batches(keyed, _pack(scheme, groups), f"part int, {STRETCHES}, {DOCS}")
    found = packed.groupBy("part").applyInPandas(_sort_out(scheme), FOUND)
    listed = found.groupBy("key_id", "key_text").agg(F.collect_list(F.struct("start", "length", "ask")).alias("found"))
    texts = map_batches(keyed, compressed, "key_id long, key_text long, text binary")
    known = save(texts.join(listed, ["key_id", "key_text"]).dropDuplicates(["key_id", "key_text"]), "repeats")

    asked = map_batches(known, _questions(scheme, groups, encode),
                        f"part int, run binary, doc binary, start binary, length binary, {DOCS}")
    answers = (asked.groupBy("part").applyInPandas(_answers(resolve), FOUND)
               .groupBy("key_id", "key_text").agg(F.collect_list(F.struct("start", "length", "ask")).alias("more")))
    return known.join(answers, ["key_id", "key_text"], "left").select(
        "key_id", "key_text", "text", F.concat("found", F.coalesce("more", F.array().cast(
            "array<struct<start: binary, length: binary, ask: binary>>"))).alias("found"))


def covered(found: list, window: int, n: int) -> np.ndarray:
    """Which of ``n`` symbols lie in a repeated window."""
    start, length, ask = (joined([f[c] for f in found], k) for c, k in (
        ("start", "<u4"), ("length", "<u2"), ("ask", np.uint8)))
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, start[ask != 1].astype(np.int64), 1)
    np.add.at(edge, start[ask != 1].astype(np.int64) + length[ask != 1] + window - 1, -1)
    return edge[:n].cumsum() > 0
