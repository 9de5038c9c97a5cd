"""Hourly minimum, average and maximum of every feature, kept as a table.

Each load of documents adds partial rollups (count, sum, minimum, maximum) to the
table; reading merges them.  A late document therefore corrects its hour without
any stored file being rewritten or any old document being read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions import catalog
from fleetwatch.functions.columns import is_finite
from fleetwatch.operators.documents import documents, set_names, values_of_any_set
from fleetwatch.sources.store import read_parquet

KEY = ["hostname", "feature_set", "feature", "hour"]
PARTS = ("hostname string, feature_set string, feature string, hour timestamp, n bigint, total double, "
         "min_value double, max_value double, load string")


def partial_rollup(metric_docs: DataFrame) -> DataFrame:
    """Count, sum, minimum and maximum of the finite values of each feature, per
    host and hour.  Documents that repeat a ``sample_id`` count once."""
    docs = documents(metric_docs, {"features": values_of_any_set()}, where=F.col("metricset.name").isin(*catalog.FEATURE_SETS))
    values = docs.select("hostname", F.col("metricset").alias("feature_set"), F.date_trunc("hour", "ts").alias("hour"),
                         F.explode(F.arrays_zip(set_names(F.col("metricset")).alias("feature"), F.col("features").alias("x"))).alias("v"))
    return values.select("hostname", "feature_set", "v.feature", "hour", "v.x").where(is_finite(F.col("x"))).groupBy(*KEY).agg(
        F.count("*").alias("n"), F.sum("x").alias("total"), F.min("x").alias("min_value"), F.max("x").alias("max_value"))


class HourlyRollup:
    """The rollup table at ``root``, one folder per load.  Repeating a load
    replaces what it wrote.  Loads must not share documents: pass each document
    once, as the document store returns them load by load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def load(self, metric_docs: DataFrame, name: str) -> None:
        partial_rollup(metric_docs).write.mode("overwrite").parquet(f"{self.root}/load={name}")

    def read(self) -> DataFrame:
        parts = read_parquet(self.spark, self.root, PARTS)
        return parts.groupBy(*KEY).agg(
            F.sum("n").alias("n"), F.min("min_value").alias("min_value"), (F.sum("total") / F.sum("n")).alias("avg_value"),
            F.max("max_value").alias("max_value"))
