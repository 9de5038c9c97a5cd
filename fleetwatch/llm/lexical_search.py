"""Ranked search for benchmark items over whole documents, with equal bags of
words scored once.

Only the items' words matter for a score, so every document is reduced to how
often each of them occurs in it and to its length factor ``m``.  Documents that
agree in both form a class: they are brought together by a hash and told apart by
the vectors themselves.  Each class is scored against all items, and the best
classes are expanded to their documents by ascending id.  Any number of copies
thus costs one scoring, and ``top`` members of a class are all that can rank.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.common import map_batches, save

#: A term: a run of letters, digits and everything beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
TOP = 10
#: Terms of the items ranked in one pass over the documents; more items take more passes.
PASS_TERMS = 2_000_000
#: Numbers in the table of terms and classes that a task scores at once (32 MB).
TABLE_NUMBERS = 2 ** 22


def terms_of(text: str | None) -> list[str]:
    """Terms in order, with only A-Z lower-cased."""
    return TERM.findall((text or "").translate(SMALL))


def item_terms(items: DataFrame) -> DataFrame:
    """Distinct terms of each item id (rows that share an id are one item)."""
    rows = map_batches(items.select("item_id", "text"), lambda b: {
        "item_id": b["item_id"], "terms": [sorted(set(terms_of(t))) for t in b["text"]]},
        "item_id long, terms array<string>")
    return rows.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def term_counts(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """Per document: number of terms ``n`` and, by ascending number of the term,
    the vocabulary's terms in it (``terms``) and their occurrences (``counts``)."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batch: dict) -> dict:
        number, out = known.value, {"doc_id": batch["doc_id"], "n": [], "terms": [], "counts": []}
        for text in batch["text"]:
            bag = Counter(terms_of(text))
            found = sorted((number[t], c) for t, c in bag.items() if t in number)
            out["n"].append(bag.total())
            out["terms"].append([t for t, _ in found])
            out["counts"].append([c for _, c in found])
        return out

    return map_batches(docs.select("doc_id", "text"), count, "doc_id long, n long, terms array<int>, counts array<int>")


def length_factor(n_docs: int, n_terms: int) -> Column:
    """``m``, which weakens the counts of longer documents; 100 at average length."""
    return F.expr(f"10 + (90 * n * {n_docs}L) div {n_terms}L")


def classes(counted: DataFrame, top: int) -> DataFrame:
    """Documents with equal vectors and ``m`` as one row, with the ``top``
    smallest of their ids (a null id counts as the smallest)."""
    key = ["hash", "m", "terms", "counts"]
    hashed = counted.withColumn("hash", F.xxhash64("m", "terms", "counts"))
    order = Window.partitionBy(*key).orderBy(F.col("doc_id").asc_nulls_first())
    first = hashed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
    return first.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("place", "doc_id"))).alias("members"))


class Best:
    """The ``top`` best classes per item among those offered: highest score, then
    smallest first document."""

    def __init__(self, top: int, n_items: int):
        self.top, self.least = top, np.ones(n_items, np.int64)
        self.item, self.score, self.first = (np.empty(0, np.int64) for _ in range(3))
        self.members = np.empty(0, object)

    def offer(self, scores: np.ndarray, first: np.ndarray, members: np.ndarray) -> None:
        """``scores`` has a row per item and a column per class."""
        item, at = np.nonzero(scores >= self.least[:, None])
        if len(item):
            self._keep(np.concatenate([self.item, item]), np.concatenate([self.score, scores[item, at]]),
                       np.concatenate([self.first, first[at]]), np.concatenate([self.members, members[at]]))

    def _keep(self, item, score, first, members) -> None:
        order = np.lexsort((first, -score, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        order, last = order[place < self.top], order[place == self.top - 1]
        self.item, self.score, self.first, self.members = item[order], score[order], first[order], members[order]
        self.least[item[last]] = score[last]

    def documents(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, score and id of the ``top`` best documents per item."""
        sizes = np.array([len(m) for m in self.members], int)
        ids = np.array([d for m in self.members for d in m], np.int64)
        self._keep(np.repeat(self.item, sizes), np.repeat(self.score, sizes), ids, ids)
        return self.item, self.score, self.first


NO_ID = -(2 ** 63)


def best_documents(found: DataFrame, items: list[tuple[int | None, list[int]]], weights: dict[int, int], top: int) -> DataFrame:
    """Score each class of ``found`` once against all items.  Every task returns
    its ``top`` best documents per item."""
    terms = np.array([t for _, own in items for t in own], np.int64)
    weight = np.array([weights.get(t, 0) for t in terms], np.int64)
    starts = np.cumsum([0] + [len(own) for _, own in items])[:-1]
    known = found.sparkSession.sparkContext.broadcast((terms, weight, starts, [i for i, _ in items]))
    schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight, starts, ids = known.value
        best, width = Best(top, len(ids)), int(terms.max()) + 1
        step = max(1, TABLE_NUMBERS // max(len(terms), width))
        for batch in batches:
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                m, own, counts, members = (part.column(n) for n in ("m", "terms", "counts", "members"))
                of_class = np.repeat(np.arange(part.num_rows), own.value_lengths().to_numpy())
                tf, m = counts.flatten().to_numpy().astype(np.int64), m.to_numpy()
                table = np.zeros((width, part.num_rows), np.int64)
                table[own.flatten().to_numpy(), of_class] = 1_000_000_000 * tf // (1000 * tf + 8 * m[of_class])
                scores = np.add.reduceat(table[terms] * weight[:, None], starts, axis=0)
                lists = np.empty(part.num_rows, object)
                lists[:] = [[NO_ID if x["doc_id"] is None else x["doc_id"] for x in row] for row in members.to_pylist()]
                best.offer(scores, np.array([row[0] for row in lists], np.int64), lists)
        item, total, doc = best.documents()
        yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in item], pa.int64()),
                                          pa.array(doc, pa.int64(), mask=doc == NO_ID), pa.array(total, pa.int64())], schema=schema)

    return found.select("m", "terms", "counts", "members").mapInArrow(score, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item.

    A term weighs more the fewer documents hold it, and its occurrences in a
    document count less the longer the document is.  Columns: item_id, rank
    (from 1), doc_id and score; equal scores rank by ascending doc_id (null
    first).  Null and empty texts have no terms, so such documents are never
    found and such items find nothing.  Rows of ``docs`` that repeat an id are
    documents of their own; rows of ``items`` that do are one item.  Items are
    ranked in passes of about ``pass_terms`` terms, each over all documents.
    """
    spark = docs.sparkSession
    wanted = save(item_terms(items).where(F.size("terms") > 0), "search-items")
    total = wanted.agg(F.sum(F.size("terms"))).first()[0] or 0
    passes, ranked = -(-total // pass_terms), None
    for number in range(passes):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        if rows:
            found = _one_pass(docs, [(r["item_id"], r["terms"]) for r in rows], top)
            ranked = found if ranked is None or found is None else ranked.unionByName(found)
    if ranked is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_first())
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")


def _one_pass(docs: DataFrame, items: list[tuple[int | None, list[str]]], top: int) -> DataFrame | None:
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, own in items for t in own}))}
    counted = save(term_counts(docs, vocabulary), "search-terms")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("n"), F.sum("n")).first()
    if not n_docs:
        return None
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = {r["term"]: floor(1000 * log((2 * n_docs + 2) / (2 * r["count"] + 1))) for r in held}
    found = classes(counted.where(F.size("terms") > 0).withColumn("m", length_factor(n_docs, n_terms)).drop("n"), top)
    return best_documents(found, [(i, [vocabulary[t] for t in own]) for i, own in items], weights, top)
