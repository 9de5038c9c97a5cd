"""Finding licence notices in whole texts with a positional rare-token index.

Every notice template is indexed under the rarest word of its mandatory key phrase,
by document frequency over the whole corpus.  A text's occurrences of this word,
each less the word's position in the template, give the places where the notice
may start, however much the rest of it was altered; a place is confirmed by the
key phrase and by the words found at their relative positions, weighted by rarity.  All of it is
DataFrame expressions on one row at a time, so nothing is shuffled but the word
frequencies.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that mark a licence wherever their words stand together, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Licence notices: label, words of the notice, mandatory key phrase.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("apache-2.0", "you may not use this file except in compliance with the license", "in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "license version 3"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]
#: Weighted share of a notice's words that must stand at their places.
LEAST_SHARE = 0.7

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but digits and small letters parts words.
PARTS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case words of a text (null: none)."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), PARTS), "")


def templates() -> list[dict]:
    """Phrases and notices in one form; a phrase is its own key."""
    rows = [(label, phrase, phrase, True) for phrase, label in PHRASES.items()]
    rows += [(*notice, False) for notice in NOTICES]
    out = []
    for label, text, key, base in rows:
        words, key_words = text.split(), key.split()
        at = next(i for i in range(len(words)) if words[i:i + len(key_words)] == key_words)
        out.append({"label": label, "words": words, "key": key_words, "key_at": at, "base": base})
    return out


def rarity(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each vocabulary word over all rows; the
    result has as many entries as the templates have words."""
    found = words.select(F.explode(F.array_append(F.array_intersect("words", _texts(vocabulary)), F.lit(""))).alias("w"))
    count = {r["w"]: r["count"] for r in found.groupBy("w").count().collect()}
    return {w: log((count.get("", 0) + 1) / (count.get(w, 0) + 1)) + 1e-3 for w in vocabulary}


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def license_labels(docs: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """One row per row of ``docs``: its number of words, the places of the
    phrases (``n_base``, first and last starting word), the phrases' labels, all
    labels, and the best share of a notice found.  A null or empty text has no
    words and no labels."""
    known = templates()
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    idf = rarity(words, sorted({w for t in known for w in t["words"]}))

    postings: dict[str, list[tuple[int, int]]] = {}
    for number, t in enumerate(known):
        rarest = min(t["key"], key=lambda w: (-idf[w], w))
        postings.setdefault(rarest, []).append((number, t["key_at"] + t["key"].index(rarest)))
    rare = _texts(sorted(postings))
    index = F.create_map(*[c for w, found in sorted(postings.items()) for c in (
        F.lit(w), F.array(*[F.struct(F.lit(n).alias("t"), F.lit(p).alias("p")) for n, p in found]))])
    table = F.array(*[F.struct(_texts(t["words"]).alias("words"), F.array(*[F.lit(idf[w]) for w in t["words"]]).alias("idf"),
                               F.lit(sum(idf[w] for w in t["words"])).alias("total"), _texts(t["key"]).alias("key"),
                               F.lit(t["key_at"]).alias("key_at"), F.lit(t["base"]).alias("base"),
                               F.lit(t["label"]).alias("label")) for t in known])
    n = len(known)

    # a place is coded as start * n + template, so that equal ones are found by hashing
    hits = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains(rare, w), i)), lambda i: i.isNotNull())
    coded = F.flatten(F.transform(hits, lambda i: F.transform(
        index[F.get(F.col("words"), i)], lambda s: (i - s["p"]).cast("long") * n + s["t"])))
    places = F.array_distinct(F.filter(coded, lambda c: c >= 0))

    def check(code: Column) -> Column:
        start, t = F.floor(code / n).cast("int"), F.get(table, F.pmod(code, F.lit(n)).cast("int"))
        there = F.slice("words", start + 1, F.size(t["words"]))
        same = F.zip_with(F.zip_with(there, t["words"], lambda a, b: F.coalesce(a == b, F.lit(False))), t["idf"],
                          lambda hit, idf: F.when(hit, idf).otherwise(0.0))
        share = F.aggregate(same, F.lit(0.0), lambda a, b: a + b) / t["total"]
        keyed = F.slice("words", start + t["key_at"] + 1, F.size(t["key"])) == t["key"]
        return F.struct(start.alias("start"), t["label"].alias("label"), t["base"].alias("base"),
                        F.when(keyed, F.least(share, F.lit(1.0))).otherwise(0.0).alias("share"))

    found = F.filter(F.transform("places", check),
                     lambda x: F.when(x["base"], x["share"] > 0).otherwise(x["share"] >= least_share))
    placed = words.select("doc_id", "words", F.when(F.arrays_overlap("words", rare), places)
                          .otherwise(F.array().cast("array<bigint>")).alias("places"))
    checked = placed.select("doc_id", F.size("words").cast("long").alias("n_words"), found.alias("found"))
    base = F.filter("found", lambda x: x["base"])
    starts = F.transform(base, lambda x: x["start"].cast("long"))

    def written(rows: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(rows, lambda x: x["label"]))), ",")

    return checked.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), written(base).alias("base_labels"), written("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"))
