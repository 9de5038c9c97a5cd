"""Comparing model versions: how far normal levels moved, what a retrained version
would change on the latest data, and how a version ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions import catalog
from fleetwatch.functions.columns import is_finite
from fleetwatch.operators import align, series
from fleetwatch.plans import modeling
from fleetwatch.plans.training import day_start

SERIES = ["hostname", "feature_set"]
#: Weekdays on which the fleet is retrained at midnight: Wednesday and Sunday.
TRAINING_WEEKDAYS = (2, 6)


def scheduled_trainings(as_of, n: int = 2) -> list[dt.datetime]:
    """The last ``n`` scheduled trainings at or before ``as_of``, oldest first."""
    day, found = day_start(as_of), []
    while len(found) < n:
        if day.weekday() in TRAINING_WEEKDAYS:
            found.append(day)
        day -= dt.timedelta(days=1)
    return found[::-1]


def model_drift(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Per series with a model in both versions: how far the means of the features
    named in both moved, in units of the older scale."""
    new = newer.select(*SERIES, F.col("feature_names").alias("_names"), F.col("mean").alias("_mean"))
    both = older.select(*SERIES, "feature_names", "mean", "scale").join(new, SERIES)

    def shift(i: Column) -> Column:
        name = F.get("feature_names", i)
        moved = F.get("_mean", F.array_position("_names", name).cast("int") - 1) - F.get("mean", i)
        return F.struct((F.abs(moved) / F.get("scale", i)).alias("shift"), name.alias("feature"))

    shifts = F.filter(F.transform(F.sequence(F.lit(0), F.size("feature_names") - 1), shift), lambda x: x["shift"].isNotNull())
    top = F.array_max("_shifts")
    total = F.aggregate("_shifts", F.lit(0.0), lambda a, x: a + x["shift"])
    return both.withColumn("_shifts", shifts).select(
        F.col("hostname").alias("host"), "feature_set", F.size("_shifts").alias("n_features"), top["shift"].alias("max_shift"),
        F.least(F.try_divide(total, F.size("_shifts")), top["shift"]).alias("mean_shift"), top["feature"].alias("top_feature"))


def usable(rows: DataFrame, *versions: DataFrame) -> DataFrame:
    """Rows whose series has a model in every version that finds its features finite."""
    for models in versions:
        needed = models.select(*SERIES, "feature_index")
        rows = rows.join(needed, SERIES).where(F.forall(
            "feature_index", lambda p: is_finite(F.get("values", p)))).drop("feature_index")
    return rows


def window_rows(metric_docs: DataFrame, start, end, *versions: DataFrame) -> DataFrame:
    """Documents of the five sets in [start, end) that all versions can score, and
    the joint rows of the minutes that these documents align in."""
    docs = series.set_documents(metric_docs, start, minutes=0, until=end)
    docs = docs.withColumns({"minute": F.date_trunc("minute", "ts"), "feature_names": F.array().cast("array<string>"),
                             "features": F.array().cast("array<double>")})
    columns = [*SERIES, "sample_id", "ts", "minute", "values"]
    single = modeling.stored(usable(docs, *versions), "window-samples")
    joint = align.joint_samples(align.align_first(single))
    return single.select(*columns).unionByName(usable(joint, *versions).select(*columns))


def _alerts(score: str, threshold: float) -> Column:
    return F.count_if(F.col(score) < threshold)


def retrain_impact(rows: DataFrame, older: DataFrame, newer: DataFrame,
                   threshold: float = catalog.ALERT_THRESHOLD) -> DataFrame:
    """Per series: anomalies and alerts that each of two versions finds in ``rows``,
    and the rows whose label would change."""
    def scored(models: DataFrame, name: str) -> DataFrame:
        return modeling.score(rows, models).select(*SERIES, "sample_id", F.col("score").alias(f"{name}_score"),
                                                   F.col("label").alias(f"{name}_label"))

    both = scored(older, "old").join(scored(newer, "new"), [*SERIES, "sample_id"])
    return both.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("old_label") == -1).alias("old_anomalies"), F.count_if(F.col("new_label") == -1).alias("new_anomalies"),
        _alerts("old_score", threshold).alias("old_alerts"), _alerts("new_score", threshold).alias("new_alerts"),
        F.count_if(F.col("old_label") != F.col("new_label")).alias("n_changed"))


def model_aging(scored: DataFrame, trained_at: dt.datetime, threshold: float = catalog.ALERT_THRESHOLD) -> DataFrame:
    """Per metric set and whole day since the training: hosts, rows, anomalies and
    alerts.  The joint model's rows count from their minute."""
    when = F.when(F.col("feature_set") == catalog.JOINT_SET, F.col("minute")).otherwise(F.col("ts"))
    age = F.floor((F.unix_micros(when) - F.unix_micros(F.lit(trained_at))) / 86_400_000_000).cast("int")
    out = scored.groupBy("feature_set", age.alias("age_days")).agg(
        F.count_distinct("hostname").alias("n_hosts"), F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == -1).alias("n_anomalies"), _alerts("score", threshold).alias("n_alerts"))
    return out.withColumn("anomaly_share", F.col("n_anomalies") / F.col("n_rows"))
