"""Standard scaler per series: mean and population deviation per feature,
scale 1 for a constant feature.  Statistics are plain Spark aggregates, so
each series is reduced map-side before the shuffle; applying them is an
array expression with no Python in the path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import is_finite
from fleetwatch.operators.documents import set_names

SERIES = ["hostname", "feature_set"]


def scaler_stats(samples_df: DataFrame) -> DataFrame:
    """One row per (host, set, feature): n, mean, std, min, max, is_constant, scale."""
    ex = samples_df.select(*SERIES, "feature_names", F.posexplode("features").alias("pos", "x"))
    # a place has one name in all rows of a series; as a key it lets the rows be summed without sorting
    g = ex.groupBy(*SERIES, "pos", F.get("feature_names", F.col("pos")).alias("feature")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"))
    g = g.withColumn("is_constant", F.col("min") == F.col("max"))
    return g.withColumn("scale", F.when(F.col("is_constant"), F.lit(1.0)).otherwise(F.col("std")))


def scaler_models(samples_df: DataFrame) -> DataFrame:
    """One row per series: n_train, feature_names, feature_index (positions
    in the set's full-width vector), mean and scale arrays."""
    st = scaler_stats(samples_df)
    g = st.groupBy(*SERIES).agg(
        F.max("n").alias("n_train"),
        F.array_sort(F.collect_list(F.struct("pos", "feature", "mean", "scale"))).alias("_s"))
    full = set_names(F.col("feature_set"))
    return g.select(
        *SERIES, "n_train",
        F.transform("_s", lambda z: z["feature"]).alias("feature_names"),
        F.transform("_s", lambda z: (F.array_position(full, z["feature"]) - 1).cast("int")).alias("feature_index"),
        F.transform("_s", lambda z: z["mean"]).alias("mean"),
        F.transform("_s", lambda z: z["scale"]).alias("scale"))


def standardize(rows: DataFrame, scalers: DataFrame, keep: list[str] | None = None, complete: bool = False) -> DataFrame:
    """Scale rows with their series' training statistics.

    ``rows`` carry full-width ``values``; the model's ``feature_index`` picks
    the training features, and rows with a non-finite value among them are
    left out; rows known to be ``complete`` aren't searched for them.  Series without statistics give no rows (inner join on a table
    with one row per series).
    """
    keep = keep or []
    features = F.arrays_zip(F.col("feature_index").alias("at"), F.col("mean").alias("mean"), F.col("scale").alias("scale"))
    j = rows.join(scalers.select(*SERIES, "feature_index", features.alias("_f")), SERIES)
    if not complete:
        j = j.where(F.forall("feature_index", lambda p: is_finite(F.col("values")[p])))
    scaled = F.transform("_f", lambda f: (F.col("values")[f["at"]] - f["mean"]) / f["scale"])
    return j.select(*SERIES, "sample_id", "ts", "minute", *keep, scaled.alias("scaled"))
