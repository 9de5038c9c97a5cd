"""Historical report for named hosts: fit and score their last 30 days in
sample, per metric set and jointly, and derive the chart data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions import catalog
from fleetwatch.operators import align, reports, series
from fleetwatch.operators.documents import set_names
from fleetwatch.plans import modeling
from fleetwatch.plans.scoring import score_rows
from fleetwatch.session import stored


def host_scores(metric_docs: DataFrame, hosts: Iterable[str] | None, as_of, seed: int = 0,
                days: int = catalog.TRAIN_LOOKBACK_DAYS, cap: int | None = catalog.SERIES_CAP) -> DataFrame:
    """One row per aligned minute with the six in-sample scores and labels.
    ``hosts=None`` reports every host."""
    s = stored(series.samples(metric_docs, as_of, days=days, cap=cap, hosts=hosts), "samples")
    aligned = align.align_first(s)
    scored = modeling.fit_score(modeling.with_joint(s), seed=seed)
    return score_rows(scored, aligned, as_of).drop("run_date")


def charts(scores: DataFrame) -> dict[str, DataFrame]:
    """Chart data of reported scores."""
    long = reports.score_series(scores)
    return {
        "score_series": long,
        "anomaly_points": reports.anomaly_points(long),
        "trailing_views": reports.trailing_views(long),
        "anomaly_counts": reports.anomaly_counts(scores),
    }


def spike_check(samples_df: DataFrame, as_of, seed: int = 0, n_planted: int = 5) -> DataFrame:
    """Plant far-out rows into every series and check the in-sample forest
    ranks them lowest.  A planted feature is ``max + 10 * (max - min) + 1``."""
    from fleetwatch.functions.columns import ts_lit, as_timestamp
    st = samples_df.groupBy("hostname", "feature_set").agg(
        F.count(F.lit(1)).alias("n_orig"), F.first("feature_names").alias("feature_names"),
        F.first("values").alias("_v0"))
    ex = samples_df.select("hostname", "feature_set", F.posexplode("values").alias("pos", "v"))
    rng = ex.groupBy("hostname", "feature_set", "pos").agg(F.max("v").alias("mx"), F.min("v").alias("mn"))
    far = rng.groupBy("hostname", "feature_set").agg(F.array_sort(F.collect_list(F.struct(
        "pos", (F.col("mx") + 10 * (F.col("mx") - F.col("mn")) + 1).alias("x")))).alias("_far"))
    ts = ts_lit(as_timestamp(as_of))
    planted = st.join(far, ["hostname", "feature_set"]).select(
        "hostname", "feature_set",
        F.explode(F.array(*[F.lit(f"planted-{i}") for i in range(1, n_planted + 1)])).alias("sample_id"),
        ts.alias("ts"), F.date_trunc("minute", ts).alias("minute"), "feature_names",
        F.transform("_far", lambda z: z["x"]).alias("values"))
    names = set_names(F.col("feature_set"))
    planted = planted.withColumn("features", F.transform(
        "feature_names", lambda n: F.get(F.col("values"), F.array_position(names, n).cast("int") - 1)))
    cols = ["hostname", "feature_set", "sample_id", "ts", "minute", "feature_names", "features", "values"]
    both = samples_df.select(*cols).unionByName(planted.select(*cols))
    scored = modeling.fit_score(stored(both, "planted-samples"), seed=seed)
    from pyspark.sql import Window
    w = Window.partitionBy("hostname", "feature_set").orderBy(
        F.col("score"), F.col("sample_id").startswith("planted-").desc())
    ranked = scored.withColumn("_r", F.row_number().over(w))
    return ranked.groupBy("hostname", "feature_set").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if((F.col("_r") <= n_planted) & F.col("sample_id").startswith("planted-")).cast("int").alias("lowest")
    ).withColumn("passed", F.col("lowest") == n_planted)
