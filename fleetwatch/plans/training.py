"""Fleet training, model lookup and run status.

Training fits six models per production host in one plan: the five metric
sets and the joint model over aligned minutes.  Models are written as one
new committed version; lookups take, per exact (host, set), the greatest
committed version that has a model for that key, so a series that had no
data in a retraining keeps its older model.
"""

from __future__ import annotations

import datetime as dt
import json
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.functions import catalog
from fleetwatch.functions.columns import as_date
from fleetwatch.operators import hosts as hosts_ops
from fleetwatch.operators import series
from fleetwatch.operators.documents import marked
from fleetwatch.plans import modeling
from fleetwatch.sources.store import VersionedTable, read_parquet

SERIES = ["hostname", "feature_set"]

MODEL_SUMMARY_COLUMNS = ["host", "feature_set", "n_train", "feature_names", "mean", "scale", "contamination",
                    "sample_size", "score_offset"]


def training_samples(metric_docs: DataFrame, as_of, until=None, days: int = catalog.TRAIN_LOOKBACK_DAYS,
                     cap: int | None = catalog.SERIES_CAP, host_frame: DataFrame | None = None) -> DataFrame:
    """Clean rows of the fleet's series, joint rows included."""
    s = series.samples(metric_docs, as_of, days=days, cap=cap, until=until, host_frame=host_frame)
    return modeling.with_joint(s)


def train(metric_docs: DataFrame, as_of, until=None, seed: int = 0, host_frame: DataFrame | None = None,
          days: int = catalog.TRAIN_LOOKBACK_DAYS, cap: int | None = catalog.SERIES_CAP,
          n_trees: int = catalog.N_TREES) -> DataFrame:
    """Models for the production hosts of ``as_of``'s date (or ``host_frame``)."""
    metric_docs = marked(metric_docs, keep=True)
    if host_frame is None:
        host_frame = hosts_ops.production_names(metric_docs, as_date(as_of))
    rows = training_samples(metric_docs, as_of, until, days, cap, host_frame)
    models, _ = modeling.fit(rows, seed=seed, n_trees=n_trees)
    return models.select(*modeling.MODEL_COLUMNS)


class Trial(NamedTuple):
    """A model version that is written but not committed."""
    folder: str
    version: int
    schema: T.StructType


class ModelStore:
    """Model versions; each row names its own as ``model_version``."""

    def __init__(self, spark, root: str):
        self.table = VersionedTable(spark, root)

    def stage(self, models: DataFrame, version: int | None = None) -> Trial:
        """Write models as a version (the next one by default) that lookups don't
        see until it is committed."""
        v = self.table.next_version() if version is None else int(version)
        models = models.withColumn("model_version", F.lit(v).cast("long"))
        return Trial(self.table.stage(models), v, models.schema)

    def commit(self, trial: Trial) -> int:
        return self.table.commit(trial.folder, trial.schema, trial.version)

    def write(self, models: DataFrame, version: int | None = None) -> int:
        """Write and commit a version.  A repeated version replaces the earlier
        one as a whole, also when it has no models."""
        return self.commit(self.stage(models, version))

    def read(self, trial: Trial) -> DataFrame:
        """The models of a version on trial."""
        return read_parquet(self.table.spark, self.table.folder_path(trial.folder), trial.schema)

    def committed(self) -> DataFrame | None:
        """The models of all committed versions."""
        found = self.table.latest_commits()
        if not found:
            return None
        schema = T.StructType.fromJson(json.loads(found[max(found)]["schema"]))
        return self.table.spark.read.schema(schema).parquet(*[self.table.folder_path(c["folder"]) for c in found.values()])


def latest_models(committed: DataFrame | None, keys: DataFrame) -> DataFrame:
    """For each key (hostname, feature_set): the greatest committed version
    with a model for exactly that key, or null with status ``no_model``."""
    if committed is None:
        chosen = keys.select(*SERIES).distinct().withColumn("model_version", F.lit(None).cast("long"))
    else:
        best = committed.join(keys.select(*SERIES).distinct(), SERIES, "left_semi").groupBy(*SERIES).agg(
            F.max("model_version").alias("model_version"))
        chosen = keys.select(*SERIES).distinct().join(best, SERIES, "left")
    return chosen.withColumn("status", F.when(F.col("model_version").isNull(), F.lit("no_model")).otherwise(F.lit("ok")))


def chosen_models(committed: DataFrame | None, keys: DataFrame) -> DataFrame | None:
    """The model rows selected by :func:`latest_models`."""
    if committed is None:
        return None
    pick = latest_models(committed, keys).where(F.col("model_version").isNotNull())
    return committed.join(pick.select(*SERIES, "model_version"), [*SERIES, "model_version"], "left_semi")


def run_status(active: DataFrame, samples_df: DataFrame, models: DataFrame | None = None) -> DataFrame:
    """Per discovered host and each of the six models: rows in the window and
    whether the series could be processed (ok, no_data, no_model,
    feature_mismatch).  ``models`` is given for scoring runs."""
    sets = F.explode(F.array(*[F.lit(s) for s in catalog.MODEL_SETS])).alias("feature_set")
    grid = active.select("hostname").distinct().select("hostname", sets)
    counts = samples_df.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first("feature_names").alias("_window_names"))
    j = grid.join(counts, SERIES, "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("long"))
    if models is None:
        status = F.when(F.col("n_rows") == 0, F.lit("no_data")).otherwise(F.lit("ok"))
        return j.select(*SERIES, "n_rows", status.alias("status"))
    j = j.join(models.select(*SERIES, F.col("feature_names").alias("_model_names")), SERIES, "left")
    mismatch = F.size(F.array_except("_model_names", "_window_names")) > 0
    status = (F.when(F.col("n_rows") == 0, F.lit("no_data"))
              .when(F.col("_model_names").isNull(), F.lit("no_model"))
              .when(mismatch, F.lit("feature_mismatch"))
              .otherwise(F.lit("ok")))
    return j.select(*SERIES, "n_rows", status.alias("status"))


def model_summary(models: DataFrame) -> DataFrame:
    return models.select(F.col("hostname").alias("host"), *MODEL_SUMMARY_COLUMNS[1:])


def day_start(day) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
