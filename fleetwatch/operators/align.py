"""Minute alignment of the five metric sets of a host.

A minute is aligned when every set has at least one clean sample in it.
``first`` keeps, per set, the earliest sample by (ts, sample_id), as one
aggregation keyed by (host, minute) with partial aggregation before the
shuffle.  ``product`` reproduces the original behaviour of pairing every
combination of samples in the minute, which multiplies repeated minutes; it
is for batch replays only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions import catalog

#: Combinations of a minute that one row of work stands for.
COMBINATIONS = 1000


def _concat(cols: list[str], field: str):
    return F.concat(*[F.col(c).getField(field) for c in cols])


def align_first(samples_df: DataFrame) -> DataFrame:
    """One row per (host, minute) with all five sets: the earliest clean sample
    of each set, with names, features and full-width values concatenated, or those
    of the three that ``samples_df`` has."""
    lists = [c for c in ("feature_names", "features", "values") if c in samples_df.columns]
    aggs = []
    for s in catalog.FEATURE_SETS:
        order = F.when(F.col("feature_set") == s, F.struct("ts", "sample_id"))
        aggs.append(F.min_by(F.struct("sample_id", "ts", *lists), order).alias(s))
    g = samples_df.groupBy("hostname", "minute").agg(*aggs)
    for s in catalog.FEATURE_SETS:
        g = g.where(F.col(s).isNotNull())
    sets = list(catalog.FEATURE_SETS)
    return g.select(
        "hostname", "minute",
        *[F.col(s).getField("sample_id").alias(f"{s}_id") for s in sets],
        F.col("cpu").getField("ts").alias("ts"),
        *[_concat(sets, c).alias(c) for c in lists])


def align_product(samples_df: DataFrame, most: int = COMBINATIONS) -> DataFrame:
    """Every combination of one clean sample per set within the minute.

    The combinations of a minute are numbered, and ``most`` numbers at a time
    form a row of work, so that one crowded minute is spread over many tasks.
    Names are the same in all rows of a series, so they are put together once per
    minute.  ``ts`` and ``values`` are returned if ``samples_df`` has them.
    """
    sets = list(catalog.FEATURE_SETS)
    extra = [c for c in ("ts", "values") if c in samples_df.columns]
    sample = F.struct("sample_id", "features", *extra)
    minutes = samples_df.groupBy("hostname", "minute").agg(
        *[F.collect_list(F.when(F.col("feature_set") == s, sample)).alias(s) for s in sets],
        *[F.first(F.when(F.col("feature_set") == s, F.col("feature_names")), ignorenulls=True).alias(f"_{s}") for s in sets])
    total = F.lit(1).cast("long")
    for s in sets:
        total = total * F.size(s)
    parts = minutes.withColumn("_n", total).where(F.col("_n") > 0).select(
        "hostname", "minute", *sets, "_n", F.concat(*[f"_{s}" for s in sets]).alias("feature_names"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / most))).alias("_part"))
    numbered = parts.repartition("hostname", "minute", "_part").select("*", F.explode(F.sequence(
        F.col("_part") * most, F.least(F.col("_n"), (F.col("_part") + 1) * most) - 1)).alias("_i"))
    picks, rest = [], F.col("_i")
    for s in sets:
        picks.append(F.get(F.col(s), F.pmod(rest, F.size(s)).cast("int")).alias(s))
        rest = F.floor(rest / F.size(s))
    j = numbered.select("hostname", "minute", "feature_names", *picks)
    more = {"ts": F.col("cpu").getField("ts"), "values": _concat(sets, "values")}
    return j.select(
        "hostname", "minute", *[F.col(s).getField("sample_id").alias(f"{s}_id") for s in sets],
        "feature_names", _concat(sets, "features").alias("features"), *[more[c].alias(c) for c in extra])


def joint_samples(aligned: DataFrame) -> DataFrame:
    """Aligned rows as samples of the joint model ``ALL``; the cpu sample id
    identifies the row."""
    return aligned.select(
        "hostname", F.lit(catalog.JOINT_SET).alias("feature_set"),
        F.col("cpu_id").alias("sample_id"), "ts", "minute", "feature_names", "features", "values")


def alignment_loss(samples_df: DataFrame) -> DataFrame:
    """Per (host, set): clean rows, their minutes, the host's aligned minutes,
    minutes lost to alignment and the row count product alignment would give.
    The product count is computed from per-minute counts, never by
    materialising the product."""
    per_set = samples_df.groupBy("hostname", "feature_set").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_distinct("minute").alias("n_minutes"))
    per_minute = samples_df.groupBy("hostname", "minute").agg(
        *[F.count_if(F.col("feature_set") == s).alias(f"k_{s}") for s in catalog.FEATURE_SETS])
    prod = F.lit(1).cast("long")
    all_present = F.lit(True)
    for s in catalog.FEATURE_SETS:
        prod = prod * F.col(f"k_{s}")
        all_present = all_present & (F.col(f"k_{s}") > 0)
    per_host = per_minute.groupBy("hostname").agg(
        F.count_if(all_present).alias("n_aligned"),
        F.coalesce(F.sum(F.when(all_present, prod)), F.lit(0)).cast("long").alias("product_rows"))
    j = per_set.join(per_host, "hostname", "left")
    return j.select("hostname", "feature_set", "n_samples", "n_minutes",
                    F.coalesce("n_aligned", F.lit(0)).cast("long").alias("n_aligned"),
                    (F.col("n_minutes") - F.coalesce("n_aligned", F.lit(0))).cast("long").alias("n_lost"),
                    F.coalesce("product_rows", F.lit(0)).cast("long").alias("product_rows"))
