"""Ranked search against a brute-force version that scores every document."""

import math
import random
import re
from collections import Counter

from fleetwatch.llm import lexical_search

DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank string"


def terms(text):
    return [t for t in re.split(r"[\x00-/:-@\[-`{-\x7f]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")) if t]


def brute_force(docs, items, top):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text, _ in docs]
    n_docs, n_terms = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    held, wanted = Counter(t for _, b in bags for t in b), {}
    for item_id, text, _ in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, own in wanted.items():
        scored = []
        for doc_id, bag in bags:
            m = 100 - 90 + (90 * bag.total() * n_docs) // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1000000000 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in own if bag[t])
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0))
        out += [(item_id, rank, d if known else None, -s) for rank, (s, known, d) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def test_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["Öl", "öl", "it's", "A", "a"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30))), "x") for i in range(300)]
    docs += [(1000 - i, "the same w1 w2 w2", "copy") for i in range(50)] + [(1000, "the same w1 w2 w2", "repeated row")] * 2
    docs += [(2000, "w1 " * 50_000 + "w3", "long"), (2001, None, None), (2002, "", ""), (2003, "?! \n", ""), (None, "w5 w6", "no id")]
    items = [(i, " ".join(rng.choices(words, k=8)), "r") for i in range(20)]
    items += [(1, "w7 w8", "same id"), (50, None, None), (51, "unknown", ""), (52, "same", "ties"), (None, "w5 w5 W6", "")]
    frames = spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS)
    want = brute_force(docs, items, 10)
    assert sorted(map(tuple, lexical_search.search(*frames).collect()), key=str) == want
    assert sorted(map(tuple, lexical_search.search(*frames, pass_terms=60).collect()), key=str) == want
    ties = [r[2] for r in want if r[0] == 52]
    assert sorted(ties) == list(range(951, 961))


def test_copies_are_scored_once(spark):
    docs = spark.createDataFrame([(i, "b a c", "") for i in range(100)] + [(200, "c A b", ""), (201, "a b b", "")], DOCS)
    counted = lexical_search.term_counts(docs, {"a": 0, "b": 1}).selectExpr("*", "100L as m").drop("n")
    found = lexical_search.classes(counted, 10).collect()
    assert sorted([m["doc_id"] for m in r["members"]] for r in found) == [list(range(10)), [201]]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "")], DOCS), spark.createDataFrame([(1, "a", "")], ITEMS)
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in lexical_search.search(docs, items).collect()] == brute_force([(1, "a", "")], [(1, "a", "")], 10)
