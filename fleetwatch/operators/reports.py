"""Reports over stored score rows: one row per (host, minute) with a score
and a label for each of the six models.

Every report starts from :func:`dedupe_scores`, which undoes the repeats
written by overlapping scoring passes.  Reports are aggregations keyed by
host or by (minute, model); none collects a series to one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions import catalog
from fleetwatch.functions.columns import as_timestamp, short_name_of, ts_lit
from fleetwatch.sources.tables import score_columns

KEY = ["hostname", "event_time"]


def dedupe_scores(score_history: DataFrame) -> DataFrame:
    """One stored row per (host, minute): greatest index_name, then greatest doc_id."""
    cols = ["doc_id", "index_name", "hostname", "event_time", *score_columns()]
    g = score_history.groupBy(*KEY).agg(
        F.max_by(F.struct(*cols), F.struct("index_name", "doc_id")).alias("r"),
        F.count(F.lit(1)).alias("n_copies"))
    return g.select(*[F.col("r").getField(c).alias(c) for c in cols], "n_copies")


def restrict(scores: DataFrame, hosts: Iterable[str] | None = None, start=None, end=None) -> DataFrame:
    """Optional host list and [start, end) range of event_time."""
    if hosts is not None:
        scores = scores.where(F.col("hostname").isin(list(hosts)))
    if start is not None:
        scores = scores.where(F.col("event_time") >= ts_lit(as_timestamp(start)))
    if end is not None:
        scores = scores.where(F.col("event_time") < ts_lit(as_timestamp(end)))
    return scores


def score_series(scores: DataFrame) -> DataFrame:
    """Wide score rows to a long series: (host, minute, model, score, label)."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(s).alias("feature_set"), F.col(f"{s}_score").alias("score"),
                 F.col(f"{s}_label").cast("int").alias("label"))
        for s in catalog.MODEL_SETS]))
    return scores.select("hostname", F.col("event_time").alias("minute"), stack.alias("z")).select(
        "hostname", "minute", "z.feature_set", "z.score", "z.label")


def anomaly_points(series: DataFrame) -> DataFrame:
    """Anomalous minutes as the charts draw them: value -1 and the score."""
    return series.where(F.col("label") == -1).select(
        "hostname", "minute", "feature_set", F.lit(-1).alias("value"), "score")


def trailing_views(series: DataFrame, view_days: Iterable[int] = (7, 15, 30)) -> DataFrame:
    """The last N days of each host's series, back from its own latest minute."""
    ends = series.groupBy("hostname").agg(F.max("minute").alias("_end"))
    views = F.explode(F.array(*[F.lit(int(d)) for d in view_days])).alias("view_days")
    j = series.join(ends, "hostname").select("*", views)
    keep = F.col("minute") >= F.col("_end") - F.make_dt_interval(F.col("view_days"))
    return j.where(keep).select("view_days", "hostname", "minute", "feature_set", "score", "label")


def anomaly_counts(scores: DataFrame) -> DataFrame:
    """Per host and model: anomalies over the whole input, zero included, and
    the chart legend caption."""
    g = scores.groupBy("hostname").agg(*[
        F.count_if(F.col(f"{s}_label") == -1).alias(s) for s in catalog.MODEL_SETS])
    stack = F.explode(F.array(*[F.struct(F.lit(s).alias("feature_set"), F.col(s).alias("n_anomalies"))
                                for s in catalog.MODEL_SETS]))
    out = g.select("hostname", stack.alias("z")).select("hostname", "z.feature_set", "z.n_anomalies")
    return out.withColumn("caption", F.concat_ws(" - ", short_name_of(F.col("feature_set")),
                                                 F.col("n_anomalies").cast("string")))


def report_views(scores: DataFrame, view_days: Iterable[int] = (7, 15, 30)) -> DataFrame:
    """Everything a report's chart shows: the trailing views of each score series,
    with the model's anomalies over the whole report and its caption."""
    return trailing_views(score_series(scores), view_days).join(anomaly_counts(scores), ["hostname", "feature_set"]).select(
        "view_days", "hostname", F.col("minute").alias("event_time"), "feature_set", "score", "label", "n_anomalies", "caption")


def anomaly_drivers(scored: DataFrame, rows: DataFrame, scalers: DataFrame) -> DataFrame:
    """What sets each anomaly apart: one row per anomaly and feature of its series,
    with the feature's distance from its normal level in units of its scale.

    ``rows`` hold the features that ``scored`` was computed from, and ``scalers``
    the normal levels.  Rank 1 is the feature furthest from normal."""
    series = ["hostname", "feature_set"]
    found = scored.where(F.col("label") == -1).select(*series, "sample_id", "minute", "score")
    found = found.join(rows.select(*series, "sample_id", "features"), [*series, "sample_id"]).join(
        scalers.select(*series, "feature_names", "mean", "scale"), series)

    def driver(i):
        deviation = (F.get("features", i) - F.get("mean", i)) / F.get("scale", i)
        return F.struct((-F.abs(deviation)).alias("order"), i.alias("place"), F.get("feature_names", i).alias("feature"),
                        F.get("features", i).alias("value"), deviation.alias("deviation"))

    ranked = F.array_sort(F.transform(F.sequence(F.lit(0), F.size("features") - 1), driver))
    return found.select(*series, "sample_id", "minute", "score", F.posexplode(ranked).alias("at", "d")).select(
        *series, "sample_id", "minute", "score", "d.feature", "d.value", "d.deviation", (F.col("at") + 1).cast("int").alias("rank"))


def anomaly_episodes(series: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Merge anomalous minutes at most ``gap_minutes`` apart into episodes.

    Gaps-and-islands over the anomalous points only: a new episode starts
    where the previous point is more than the gap away, and a running sum of
    starts numbers the episodes.
    """
    pts = series.where(F.col("label") == -1)
    w = Window.partitionBy("hostname", "feature_set").orderBy("minute")
    prev = F.lag("minute").over(w)
    starts = pts.withColumn(
        "_new", F.when(prev.isNull() | (F.col("minute") - prev > F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")), 1).otherwise(0))
    numbered = starts.withColumn("_ep", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("hostname", "feature_set", "_ep").agg(
        F.min("minute").alias("start"), F.max("minute").alias("end"),
        F.count(F.lit(1)).alias("n_minutes"), F.min("score").alias("min_score")).drop("_ep")


def top_anomalous_hosts(series: DataFrame, k: int = 10) -> DataFrame:
    """Per model, the k hosts with the most anomalous minutes."""
    counts = series.where(F.col("label") == -1).groupBy("feature_set", "hostname").agg(
        F.count(F.lit(1)).alias("n_anomalies"))
    w = Window.partitionBy("feature_set").orderBy(F.col("n_anomalies").desc(), F.col("hostname").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "feature_set", "rank", "hostname", "n_anomalies")


def daily_anomaly_summary(series: DataFrame, threshold: float = catalog.ALERT_THRESHOLD) -> DataFrame:
    return series.groupBy(F.to_date("minute").alias("day"), "feature_set").agg(
        F.count_distinct("hostname").alias("n_hosts"),
        F.count(F.lit(1)).alias("n_minutes"),
        F.count_if(F.col("label") == -1).alias("n_anomalies"),
        F.count_if(F.col("score") < threshold).alias("n_alert_level"),
        F.min("score").alias("min_score"))


def latest_host_scores(scores: DataFrame, as_of) -> DataFrame:
    """Each host's most recent row and its age in whole minutes at ``as_of``."""
    cols = ["event_time", *score_columns()]
    g = scores.groupBy("hostname").agg(F.max_by(F.struct(*cols), F.col("event_time")).alias("r"))
    out = g.select("hostname", *[F.col("r").getField(c).alias(c) for c in cols])
    age_us = F.unix_micros(ts_lit(as_timestamp(as_of))) - F.unix_micros(F.col("event_time"))
    age = F.when(age_us >= 0, F.floor(age_us / F.lit(60_000_000))).otherwise(-F.floor(-age_us / F.lit(60_000_000)))
    return out.withColumn("age_minutes", age.cast("long"))


def fleet_incidents(series: DataFrame, m: int = 3) -> DataFrame:
    """Minutes in which at least ``m`` hosts were anomalous on one model."""
    g = series.where(F.col("label") == -1).groupBy("minute", "feature_set").agg(
        F.count_distinct("hostname").alias("n_hosts"),
        F.array_sort(F.collect_set("hostname")).alias("hosts"),
        F.min("score").alias("min_score"))
    return g.where(F.col("n_hosts") >= m).select("minute", "feature_set", "n_hosts", "hosts", "min_score")


def alert_filter(series: DataFrame, threshold: float = catalog.ALERT_THRESHOLD) -> DataFrame:
    """Alerts implied by stored scores: every score strictly below the threshold."""
    return series.where(F.col("score") < threshold).select(
        "hostname", "minute", F.col("feature_set").alias("feature"), "score", F.lit(-1).alias("status"))


def alert_threshold_sweep(series: DataFrame, thresholds: Iterable[float] = (-0.2, -0.15, -0.1, -0.05, 0.0)) -> DataFrame:
    """Alerts, alerting hosts and share of rows per model and candidate threshold."""
    ths = [float(t) for t in thresholds]
    g = series.groupBy("feature_set").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("score") < t).alias(f"_a{i}") for i, t in enumerate(ths)],
        *[F.count_distinct(F.when(F.col("score") < t, F.col("hostname"))).alias(f"_h{i}") for i, t in enumerate(ths)])
    stack = F.explode(F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"_a{i}").alias("n_alerts"),
                                         F.col(f"_h{i}").alias("n_hosts")) for i, t in enumerate(ths)]))
    out = g.select("feature_set", "_n", stack.alias("z")).select("feature_set", "_n", "z.*")
    grid = series.sparkSession.createDataFrame([(s, t) for s in catalog.MODEL_SETS for t in ths],
                                               "feature_set string, threshold double")
    out = grid.join(out, ["feature_set", "threshold"], "left").na.fill(0, ["_n", "n_alerts", "n_hosts"])
    return out.select("feature_set", "threshold", "n_alerts", "n_hosts",
                      F.when(F.col("_n") > 0, F.col("n_alerts") / F.col("_n")).otherwise(F.lit(0.0)).alias("share"))


def score_quantiles_approx(series: DataFrame, qs: Iterable[float] = (0.0007, 0.005, 0.01, 0.05, 0.5),
                           accuracy: int = 10_000, threshold: float = catalog.ALERT_THRESHOLD) -> DataFrame:
    """Fleet-wide score quantiles per model from a mergeable quantile summary
    (rank error at most n / accuracy), with exact counts."""
    qs = [float(q) for q in qs]
    g = series.groupBy("feature_set").agg(
        F.percentile_approx("score", F.array(*[F.lit(q) for q in qs]), F.lit(accuracy)).alias("_v"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("score") < threshold).alias("n_below"))
    stack = F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value")))
    return g.select("feature_set", "n", "n_below", stack.alias("z")).select(
        "feature_set", F.col("z.q").alias("q"), F.col("z.value").alias("value"), "n", "n_below")


def score_json(scores: DataFrame) -> DataFrame:
    """One JSON document per (host, minute) for the search index."""
    doc = F.to_json(F.struct(
        "hostname",
        F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("event_time"),
        *[F.col(c) for c in score_columns()]))
    return scores.select("index_name", "hostname", "event_time", doc.alias("doc"))


def fleet_overview(samples: DataFrame, active: DataFrame, scores: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per host that is active or has samples, scores or alerts: when
    it last reported and was scored, and how often it was anomalous.  The
    inputs are cut to the window already; each is reduced to a row per host
    before they meet."""
    odd = F.greatest(*[F.coalesce((F.col(f"{s}_label") == -1).cast("int"), F.lit(0)) for s in catalog.MODEL_SETS])
    parts = [
        active.select("hostname", F.lit(True).alias("is_active")),
        samples.groupBy("hostname").agg(F.max("ts").alias("last_sample")),
        scores.groupBy("hostname").agg(F.max("event_time").alias("last_scored"), F.count(F.lit(1)).alias("n_scored"),
                                       F.sum(odd).alias("n_anomalous")),
        alerts.groupBy("hostname").agg(F.count(F.lit(1)).alias("n_alerts"), F.min("score").alias("worst_score"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "hostname", "full")
    return out.where("hostname is not null").select(
        "hostname", F.coalesce("is_active", F.lit(False)).alias("is_active"), "last_sample", "last_scored",
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_scored", "n_anomalous", "n_alerts")], "worst_score")
