"""Exact quantiles per group with bounded memory.

Spark's exact ``percentile`` keeps every value of a group in one buffer,
which a hot group (one host may send a third of all rows) cannot afford.
:func:`exact_quantiles` finds the same linearly interpolated quantile in two
passes: a mergeable quantile summary gives a bracket of values around the
target rank (its rank error is at most n / accuracy), then only the distinct
values inside the bracket are collected, each with its count, and the exact
order statistics are read from them.  A group whose bracket misses the target (not expected) falls back
to the exact aggregate for that group alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _at(counted: Column, rank: Column) -> Column:
    """The value at ``rank`` (from 0) of a sorted array of (v, c), each v standing c times."""
    return F.aggregate(
        counted, F.struct(rank.alias("left"), F.lit(None).cast("double").alias("v")),
        lambda acc, x: F.struct((acc["left"] - x["c"]).alias("left"),
                                F.when((acc["left"] >= 0) & (acc["left"] < x["c"]), x["v"]).otherwise(acc["v"]).alias("v")),
        lambda acc: acc["v"])


def exact_quantiles(df: DataFrame, keys: list[str], value: str, qs: dict[str, float],
                    accuracy: int = 10_000) -> DataFrame:
    """One row per group: ``n`` and one column per entry of ``qs`` holding the
    quantile at position q * (n - 1), interpolated linearly."""
    eps = 2.0 / accuracy
    names = list(qs)
    lo_hi = []
    for name in names:
        q = qs[name]
        lo_hi += [max(0.0, q - eps), min(1.0, q + eps)]
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, F.array(*[F.lit(x) for x in lo_hi]), F.lit(accuracy)).alias("_br"))
    counted = df.groupBy(*keys, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    j = counted.join(stats, keys)
    aggs = [F.first("n").alias("n")]
    for i, name in enumerate(names):
        lo, hi = F.col("_br")[2 * i], F.col("_br")[2 * i + 1]
        v, c = F.col("_v"), F.col("_c")
        aggs.append(F.sum(F.when(v < lo, c).otherwise(0)).alias(f"_below{i}"))
        aggs.append(F.array_sort(F.collect_list(F.when((v >= lo) & (v <= hi), F.struct(v.alias("v"), c.alias("c"))))
                                 ).alias(f"_in{i}"))
    g = j.groupBy(*keys).agg(*aggs)
    outs, oks = [], []
    for i, name in enumerate(names):
        q = qs[name]
        pos = F.lit(q) * (F.col("n") - 1)
        k = F.floor(pos).cast("long")
        frac = pos - k
        inside, first = F.col(f"_in{i}"), k - F.col(f"_below{i}")
        a = _at(inside, first)
        b = _at(inside, F.when(k + 1 <= F.col("n") - 1, first + 1).otherwise(first))
        ok = a.isNotNull() & b.isNotNull()
        outs.append(F.when(ok, F.when(frac == 0, a).otherwise(a + (b - a) * frac)).alias(name))
        oks.append(ok)
    all_ok = oks[0]
    for o in oks[1:]:
        all_ok = all_ok & o
    res = g.select(*keys, "n", *outs, all_ok.alias("_ok"))
    good = res.where(F.col("_ok")).drop("_ok")
    bad_keys = res.where(~F.col("_ok")).select(*keys)
    fallback = df.join(bad_keys, keys, "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), *[F.percentile(value, F.lit(qs[nm])).alias(nm) for nm in names])
    return good.unionByName(fallback)

