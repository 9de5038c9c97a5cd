"""Similarity join and benchmark decontamination against brute force."""

import random

import numpy as np

from fleetwatch.llm import decontamination, jaccard_join
from fleetwatch.llm.common import split_by_keys


def some_text(n: int) -> list[str]:
    return [random.choice(["ka", "lo", "mi", "nu", "pe"]) + str(random.randint(0, 999)) for _ in range(n)]


def shingles(text: str | None) -> set:
    w = (text or "").split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_similar_documents(spark):
    random.seed(2)
    docs = []
    for _ in range(12):
        base = some_text(random.choice([3, 40, 200]))
        for _ in range(random.randint(1, 9)):
            copy = list(base)
            for _ in range(random.randint(0, 4)):
                copy[random.randrange(len(copy))] = "edited"
            docs.append(" ".join(copy))
    docs = [*enumerate(docs), (900, None), (901, ""), (902, " "), (903, docs[0]), (904, docs[0] + " ")]
    sets = {i: shingles(t) for i, t in docs}
    alike = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
             for i in sets}

    def group(i):
        seen, todo = {i}, [i]
        while todo:
            new = set(alike[todo.pop()]) - seen
            seen |= new
            todo += new
        return min(seen)

    frame = spark.createDataFrame(docs, "doc_id long, text string")
    want = {i: (group(i), len(alike[i])) for i in sets}
    for block in (250, 4):  # the second splits the larger groups
        got = jaccard_join.similar_documents(frame, block=block).collect()
        assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == want
    clashing = frame.selectExpr("*", "1 as first", "2 as n", "3 as text_key", "4 as _id", "5 as row")
    kept = jaccard_join.one_of_each(clashing.union(clashing)).collect()
    assert kept[0].asDict().items() >= {"first": 1, "n": 2, "text_key": 3, "_id": 4, "row": 5}.items()
    assert sorted(r["doc_id"] for r in kept) == sorted(i for i in want if want[i][0] == i)
    assert jaccard_join.similar_documents(frame.limit(0)).count() == 0


def test_pairs_at_the_threshold_share_a_band():
    draw = np.random.default_rng(6)
    for _ in range(5000):
        shingles = draw.integers(0, 2 ** 64, 100, np.uint64)
        a, b = (jaccard_join.band_keys(jaccard_join.signature(s)) for s in (shingles[:90], shingles[10:]))
        assert (a == b).any()


def test_split_by_keys(spark):
    rows, keys = spark.range(-5000, 100_000).withColumnRenamed("id", "k"), spark.range(0, 60_000, 7)
    maybe, sure = split_by_keys(rows, "k", keys)
    assert maybe.join(keys, maybe["k"] == keys["id"]).count() == keys.count()
    # one other row in 16 meets a marked bit
    assert maybe.count() < keys.count() + rows.count() / 14 and maybe.count() + sure.count() == rows.count()
    assert split_by_keys(rows, "k", keys.limit(0))[1].count() == rows.count()


def test_similar_documents_that_share_an_id(spark):
    random.seed(3)
    base = some_text(100)
    near, other = " ".join([*base[:-1], "edited"]), " ".join(some_text(100))
    base = " ".join(base)
    for shared in (None, 7):
        docs = [(shared, base), (shared, near), (shared, near), (shared, other), (8, base)]
        found = jaccard_join.similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
        assert sorted(r["n_links"] for r in found if r["doc_id"] == shared) == [0, 3, 3, 3]
        assert [(r["class_id"], r["n_links"]) for r in found if r["doc_id"] == 8] == [(shared, 3)]


def test_contaminated(spark):
    random.seed(3)
    items = [(i, " ".join(some_text(n))) for i, n in enumerate([15, 30, 45, 45, 60, 3])] + [(6, None), (7, "")]
    long, edited = items[4][1], items[4][1].split()
    edited[1] = "other"
    pad = lambda: " ".join(some_text(50))
    docs = [(0, f"{pad()} {items[0][1]} {pad()}"), (1, f"{pad()}, {items[1][1].upper()}!"), (2, pad()), (3, None), (4, ""),
            (5, f"{' '.join(edited)} {pad()}"), (6, f"{items[2][1]} {pad()} {items[3][1]}"), (7, long[:len(long) // 2]), (8, items[5][1])]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for portion in (8_000_000, 300):  # the second needs several passes
        found = decontamination.contaminated(frame, bench, portion=portion).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (1, 1), (5, 4), (6, 2), (6, 3)]
    assert {(r["start"], r["end"]) for r in found if r["doc_id"] == 0} == {(50, 65)}
    clean = decontamination.remove_contaminated(frame, bench)
    assert clean.columns == frame.columns and sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4, 7, 8]
    assert decontamination.contaminated(frame, bench.limit(0)).count() == 0


def test_items_and_documents_that_repeat(spark):
    random.seed(6)
    first, second, pad = (" ".join(some_text(n)) for n in (20, 30, 20_000))
    bench = spark.createDataFrame([(1, first), (1, first), (1, second), (2, second)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{first} {pad} {second}"), (1, f"{first} {pad} {second}"), (2, second)], "doc_id long, text string")
    for portion in (8_000_000, 50):
        found = decontamination.contaminated(docs, bench, portion=portion).collect()
        assert sorted((r["doc_id"], r["item_id"], r["start"]) for r in found) == [
            (1, 1, 0), (1, 1, 0), (1, 2, 20_020), (1, 2, 20_020), (2, 1, 0), (2, 2, 0)]


def test_documents_shorter_than_the_item():
    random.seed(5)
    item = some_text(40)
    index = decontamination.ItemIndex(((1, " ".join(item)), (2, " ".join(some_text(60)))))
    for a, b in ((0, 39), (1, 40), (2, 38)):
        assert index.matches(" ".join(item[a:b]), 0.8) == [(1, 0, b - a, (b - a - 4) / 36)]
    assert index.matches(" ".join(item[:32]), 0.8) == []  # 28 of 36 shingles


def test_close_fingerprints_are_all_found():
    random.seed(4)
    index = decontamination.ItemIndex(tuple((i, " ".join(some_text(20))) for i in range(200)))
    for _ in range(50):
        i = random.randrange(200)
        changed = index.prints[i]
        for bit in random.sample(range(64), decontamination.RADIUS):
            changed ^= type(changed)(1 << bit)
        assert i in index.close(changed)
