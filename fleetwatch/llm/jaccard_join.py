"""Joining documents on the Jaccard similarity of their word shingles.

Texts with the same shingles count as one node from the start.  MinHash bands
bring similar nodes into neighbourhoods (connected through shared bands), and
only within these are pairs compared: MinHash values a few at a time, dropping
a pair as soon as the probability that its similarity reaches the threshold
falls below a tolerance, and the rest by exact intersection.  Large
neighbourhoods are compared block against block, so no task holds more than two
blocks; each task reports counts and a spanning link per node, never pairs.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.common import map_batches, mix64, save, split_by_keys
from fleetwatch.llm.graph import components
from fleetwatch.llm.quality_rules import at_most
from fleetwatch.llm.repeats import compressed, unpacked
from fleetwatch.llm.shingles import shingle_set

SIMILARITY = 0.8
#: MinHash values per node, in bands of ROWS: of 100 million pairs at the threshold, two share no band.
VALUES, ROWS = 768, 8
#: Probability of reaching the threshold below which a pair is dropped, and after how many values it is judged.
TOLERANCE, STEPS = 1e-5, (32, 64, 128, 256)
#: Nodes of one neighbourhood that are compared in one piece.
BLOCK = 250
#: Stands for a null id inside the join.
NO_ID = -(2 ** 63)


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    draws = mix64(np.arange(1, 2 * VALUES + 1, dtype=np.uint64)).astype(np.uint32)
    return draws[:VALUES, None], draws[VALUES:, None] | np.uint32(1)


def signature(shingles: np.ndarray, values: int = VALUES) -> np.ndarray:
    """The first ``values`` MinHash values, 16 bits of each."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    shift, factor = (x[:values] for x in _permutations())
    best = np.full(values, 2 ** 32 - 1, np.uint32)
    for i in range(0, len(low), 64):
        np.minimum(best, ((low[i:i + 64] ^ shift) * factor).min(axis=1), out=best)
    return (mix64(best.astype(np.uint64)) & np.uint64(0xFFFF)).astype("<u2")


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band of a signature."""
    rows = signature.astype(np.uint64).reshape(-1, ROWS)
    key = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for i in range(ROWS):
        key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return key.view(np.int64)


def _banded(batch: dict) -> dict:
    sets = [shingle_set(t) for t in batch.pop("text")]
    return batch | {"node": [_node(s) if len(s) else None for s in sets],
                    "bands": [band_keys(signature(s)) if len(s) else None for s in sets]}


def _least_matches(similarity: float) -> dict[int, int]:
    """Per number of compared values, the fewest matches at which a pair stays.
    With a uniform prior, the posterior that the similarity reaches s after m
    of n matches is the chance of at most m successes in n + 1 draws at s."""
    return {n: next(m for m in range(n + 1) if at_most(m, n + 1, similarity) >= TOLERANCE) for n in STEPS}


def _compare(similarity: float):
    """Compare the nodes of one neighbourhood block, or of one pair of blocks."""
    least = _least_matches(similarity)

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, left, right = key
        group = group.sort_values("node", ignore_index=True)
        node, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        signatures = np.frombuffer(b"".join(group["signature"]), "<u2").reshape(-1, STEPS[-1])
        size = np.array([len(s) for s in sets])
        # postings: for every shingle, the nodes that have it
        _, code = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), size)
        order = np.argsort(code, kind="stable")
        postings, first = owner[order], np.searchsorted(code[order], np.arange(code.max() + 2))
        own = np.split(code, np.cumsum(size)[:-1])

        links, parent = np.zeros(len(sets), np.int64), np.arange(len(sets))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for i in range(len(sets) - 1):
            others = np.arange(i + 1, len(sets))
            if left != right:
                others = others[block[i + 1:] != block[i]]
            ratio = np.minimum(size[others], size[i]) / np.maximum(size[others], size[i])
            others = others[ratio >= similarity]
            same, done = np.zeros(len(others), np.int64), 0
            for n in STEPS:
                if not len(others):
                    break
                same += (signatures[others, done:n] == signatures[i, done:n]).sum(axis=1)
                stay, done = same >= least[n], n
                others, same = others[stay], same[stay]
            if not len(others):
                continue
            if len(others) < 8:
                shared = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for j in others])
            else:
                shared = np.bincount(np.concatenate([postings[first[c]:first[c + 1]] for c in own[i]]),
                                     minlength=len(sets))[others]
            found = others[shared >= similarity * (size[others] + size[i] - shared) - 1e-9]
            links[i] += copies[found].sum()
            links[found] += copies[i]
            for r in {root(j) for j in found}:
                a, b = sorted((root(i), r))
                parent[b] = a
        return pd.DataFrame({"node": node, "links": links, "parent": node[[root(i) for i in range(len(sets))]]})

    return run


def _shingles(batch: dict) -> dict:
    sets = [shingle_set(unpacked(t)) for t in batch.pop("text")]
    return batch | {"shingles": [s.tobytes() for s in sets], "signature": [signature(s, STEPS[-1]).tobytes() for s in sets]}


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id (the smallest doc_id
    connected to it through similar documents, itself included) and n_links,
    the number of other rows whose similarity is at least ``similarity``.  A
    text without words is similar to nothing.  Null ids count as the smallest."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text",
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    signed = save(map_batches(docs, _banded, "doc_id long, text_key long, node long, bands array<long>"), "bands")
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands")
    ).select("node", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("text_key"), "copies", "bands")

    # brought together once, for the smallest node of a band and for the links to it
    bands = nodes.select("node", F.explode("bands").alias("band")).repartition("band")
    shared = bands.groupBy("band").agg(F.min("node").alias("m"), F.max("node").alias("n")).where("m < n")
    near = components(bands.join(shared, "band").where("node > m").select(F.col("node").alias("a"), F.col("m").alias("b")))

    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    wanted = save(near.join(sizes, "component").join(nodes.drop("bands"), "node"), "neighbours")
    # texts without neighbours stay where they are; repeated rows go while the texts are still
    # packed and lie where the join left them
    row = ["first_id", "text_key"]
    asked, _ = split_by_keys(docs, "doc_id", wanted.select("first_id"))
    texts = map_batches(asked.withColumnRenamed("doc_id", "first_id"), compressed,
                        "first_id long, text binary, text_key long").join(wanted, row).dropDuplicates(row)
    members = (map_batches(texts.select("node", "copies", "component", "blocks", "text"), _shingles,
                           "node long, copies long, component long, blocks int, shingles binary, signature binary")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")))
    compared = save(members.groupBy("component", "left", "right").applyInPandas(
        _compare(similarity), "node long, links long, parent long"), "links")

    classes = components(compared.select(F.col("node").alias("a"), F.col("parent").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    named = (nodes.select("node", "first_id", "copies").join(classes, "node", "left").join(links, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("class_id"))
    by_node = named.join(smallest, "component").select(
        "node", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "node").join(by_node, "node", "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        F.nullif(F.coalesce("class_id", "doc_id"), F.lit(NO_ID)).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs``, unchanged, without those similar to one of smaller
    doc_id; rows that repeat both id and text stay once."""
    classes = save(similar_documents(docs, similarity).select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.coalesce("class_id", F.lit(NO_ID)).alias("_class")), "classes")
    # only documents that go, or whose id occurs again, are brought together with their classes
    doubtful = save(classes.groupBy("_id").agg(F.count("*").alias("n"), F.count_if(F.col("_id") == F.col("_class")).alias("first"))
                    .where("n > 1 or first = 0"), "doubtful")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    maybe, sure = split_by_keys(rows, "_id", doubtful.select("_id"))
    judged = maybe.join(doubtful, "_id", "left").where("first is null or first > 0").dropDuplicates(["_id", "text_key"])
    return sure.select("row.*").union(judged.select("row.*"))
