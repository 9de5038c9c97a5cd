"""Data-quality checks of the landing documents: repeats, clocks, delivery
delay, volume and feature profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import seconds_between
from fleetwatch.operators.documents import documents
from fleetwatch.operators.quantiles import exact_quantiles

CONTENT = ["event_time", "beat", "metricset", "service", "system", "tags", "event_date"]
#: Written so that different contents never look alike.
WHOLE = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def duplicate_docs(metric_docs: DataFrame) -> DataFrame:
    """Repeats per (host, day): exact copies, re-deliveries and resends.

    Contents are compared by their digests (NaN equals NaN, null equals null),
    so the wide rows themselves are never shuffled."""
    rows = metric_docs.where(F.col("beat.hostname").isNotNull()).select(
        F.col("beat.hostname").alias("hostname"), "event_date", "sample_id", "ingested_at",
        F.unhex(F.sha2(F.to_json(F.struct(*CONTENT), WHOLE), 256)).alias("content"))
    distinct_rows = rows.groupBy("hostname", "event_date", "sample_id", "ingested_at", "content").agg(
        F.count(F.lit(1)).alias("_c"))
    g = distinct_rows.groupBy("hostname", "event_date").agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("_n_distinct_rows"),
        F.count_distinct("sample_id", "ingested_at").alias("_n_pairs"),
        F.count_distinct("sample_id").alias("n_ids"),
        F.count_distinct("content").alias("_n_contents"))
    return g.select(
        "hostname", "event_date", F.col("n_rows").cast("long").alias("n_rows"), "n_ids",
        (F.col("n_rows") - F.col("_n_distinct_rows")).cast("long").alias("n_exact"),
        (F.col("_n_pairs") - F.col("n_ids")).cast("long").alias("n_redelivered"),
        (F.col("n_ids") - F.col("_n_contents")).cast("long").alias("n_resent"))


def future_timestamps(metric_docs: DataFrame, tolerance_s: float = 60.0) -> DataFrame:
    """Documents stamped more than ``tolerance_s`` after arrival, per host and arrival day."""
    d = documents(metric_docs)
    ahead_s = seconds_between(F.col("ts"), F.col("ingested_at"))
    a = d.withColumn("_ahead", ahead_s).withColumn("arrival_date", F.to_date("ingested_at")).where(
        F.col("_ahead") > tolerance_s)
    return a.groupBy("hostname", "arrival_date").agg(
        F.count(F.lit(1)).alias("n_ahead"), F.max("_ahead").alias("max_ahead_s"),
        F.count_if(F.col("event_date") > F.col("arrival_date")).alias("n_future_index"))


def ingest_lag(metric_docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delivery delay per host: median, 99th percentile (exact, interpolated),
    maximum and documents later than 5 minutes."""
    d = documents(metric_docs).withColumn("lag", seconds_between(F.col("ingested_at"), F.col("ts")))
    q = exact_quantiles(d, ["hostname"], "lag", {"p50_s": 0.5, "p99_s": 0.99}, accuracy)
    m = d.groupBy("hostname").agg(F.max("lag").alias("max_s"), F.count_if(F.col("lag") > 300.0).alias("n_over_5m"))
    return q.join(m, "hostname").select("hostname", "n", "p50_s", "p99_s", "max_s", "n_over_5m")


def fleet_daily_volume(metric_docs: DataFrame) -> DataFrame:
    return metric_docs.groupBy("event_date", F.col("metricset.name").alias("metricset")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("sample_id").alias("n_docs"),
        F.count_distinct("beat.hostname").alias("n_hosts"),
        F.count_if(F.col("beat.hostname").isNull()).alias("n_null_host"))


def feature_quantiles_approx(samples_df: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles per host, set and feature."""
    ex = samples_df.select("hostname", "feature_set", F.explode(F.arrays_zip(
        F.col("feature_names").alias("feature"), F.col("features").alias("x"))).alias("z"))
    g = ex.groupBy("hostname", "feature_set", F.col("z.feature").alias("feature")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("z.x", F.array(F.lit(0.01), F.lit(0.5), F.lit(0.99)), F.lit(accuracy)).alias("_p"))
    return g.select("hostname", "feature_set", "feature", "n", F.col("_p")[0].alias("p01"),
                    F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p99"))
