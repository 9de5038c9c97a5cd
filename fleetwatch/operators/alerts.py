"""Alert-store operators.  Alerts are written to two stores one after the
other, without a shared transaction, so the stores drift apart; these
operators summarise, compare and expire them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions import catalog
from fleetwatch.functions.columns import as_timestamp, ts_lit


def labelled(stores: dict[str, DataFrame]) -> DataFrame:
    """Union of stores with a ``store`` column naming each."""
    out = None
    for name, df in stores.items():
        d = df.select(F.lit(name).alias("store"), *df.columns)
        out = d if out is None else out.unionByName(d, allowMissingColumns=True)
    return out


def alert_daily_summary(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("store", F.to_date("DATETIME").alias("day"), "hostname", "feature").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.min("score").alias("min_score"))


def alert_repeats(alerts: DataFrame) -> DataFrame:
    """Alerts stored more than once: equal (host, feature, score) within a store."""
    g = alerts.groupBy("store", "hostname", "feature", "score").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("DATETIME").alias("first_at"), F.max("DATETIME").alias("last_at"),
        F.array_sort(F.collect_list("id")).alias("ids"))
    return g.where(F.col("n_rows") >= 2)


def unpaired(alerts: DataFrame) -> DataFrame:
    """Alerts of two stores that only one of them holds.  Rows match on (host,
    feature, score), nulls included; within a match group the i-th rows of the
    two stores (by DATETIME, nulls first, then id) pair up."""
    key = ["hostname", "feature", "score"]
    order = Window.partitionBy("store", *key).orderBy(F.col("DATETIME").asc_nulls_first(), F.col("id"))
    numbered = alerts.repartition(*key).withColumn("_i", F.row_number().over(order))
    pairs = F.count(F.lit(1)).over(Window.partitionBy(*key, "_i"))
    return numbered.withColumn("_n", pairs).where("_n = 1").drop("_i", "_n")


def alert_store_drift(alerts: DataFrame, first: str = "alert_store_1", second: str = "alert_store_2") -> DataFrame:
    """Rows one store holds and the other does not."""
    return unpaired(alerts.where(F.col("store").isin(first, second))).select(
        "store", "id", "hostname", "feature", "score", "DATETIME")


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their rank by (min_score, hostname, feature).  Each thousandth
    of a score is numbered by itself, from where the lower ones end, so the rows
    never come together in one task; there are about 2,000 such levels at most."""
    score = F.col("min_score")
    level = F.when(score.isNull(), -1001).otherwise(
        F.floor(F.greatest(F.least(score, F.lit(1.0)), F.lit(-1.0)) * 1000)).cast("int")
    rows = rows.withColumn("_level", level)
    before = Window.orderBy("_level").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_level").agg(F.count("*").alias("_n")).select(
        "_level", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_level").orderBy("min_score", "hostname", "feature"))
    return rows.withColumn("_i", within).join(F.broadcast(starts), "_level").withColumn(
        "rank", (F.col("_start") + F.col("_i")).cast("int")).drop("_level", "_i", "_start")


def open_alert_digest(alerts: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Last hours' open alerts of one store per (host, feature), worst first."""
    end = as_timestamp(as_of)
    import datetime as dt
    start = end - dt.timedelta(hours=hours)
    rows = alerts.where((F.col("status") == -1) & (F.col("DATETIME") >= ts_lit(start)) & (F.col("DATETIME") < ts_lit(end)))
    g = rows.groupBy("hostname", "feature").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.min("score").alias("min_score"), F.max("DATETIME").alias("last_at"))
    return _ranked(g)


def retained(alerts: DataFrame, as_of, days: int = catalog.RETENTION_DAYS) -> DataFrame:
    """Rows kept by retention: dated at or after ``as_of - days``, or undated."""
    import datetime as dt
    bound = as_timestamp(as_of) - dt.timedelta(days=days)
    return alerts.where(F.col("DATETIME").isNull() | (F.col("DATETIME") >= ts_lit(bound)))
