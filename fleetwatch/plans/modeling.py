"""Fit and apply the scaler and isolation forest of every series at once.

A series is one (host, metric set), or (host, ``ALL``) for the joint model
over aligned minutes.  All six model kinds go through the same plan: the
joint rows are unioned into the per-set samples, so one scaler aggregation,
one sampling step, one grouped fit and one co-grouped scoring cover the
whole fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions import catalog
from fleetwatch.operators import align, forest, scaling, series
from fleetwatch.session import stored

SERIES = ["hostname", "feature_set"]


def with_joint(samples_df: DataFrame) -> DataFrame:
    """Per-set samples plus the joint model's rows (first-sample alignment).

    ``samples_df`` is read several times, as :func:`fleetwatch.operators.series.samples`
    returns it: on top of stored documents.  The joint rows are stored with their values
    only, as their features have the same names in all minutes of a host.
    """
    aligned = align.align_first(samples_df.drop("feature_names", "features"))
    joint = stored(aligned.select("hostname", F.lit(catalog.JOINT_SET).alias("feature_set"), F.col("cpu_id").alias("sample_id"),
                                  "ts", "values"), "joint-samples")
    joint = series.with_features(joint.join(F.broadcast(series.reported_features(joint, len(catalog.ALL_FEATURES))), SERIES))
    return samples_df.select(*joint.columns).unionByName(joint)


def fit(samples_df: DataFrame, seed: int = 0, n_trees: int = catalog.N_TREES,
        max_samples: int = catalog.MAX_SAMPLES) -> tuple[DataFrame, DataFrame]:
    """Fit every series of ``samples_df``, which is read several times and should
    be a stored table or little work on top of one.

    Returns ``(models, training_raw)``: one model row per series (scaler,
    forest and offset) and the raw score of every training row.
    """
    scalers = stored(scaling.scaler_models(samples_df), "scalers")
    scaled = stored(scaling.standardize(samples_df, scalers, complete=True), "scaled")
    forests = stored(forest.grow(forest.tree_samples(scaled, seed, n_trees, max_samples), seed), "forests")
    raw = stored(forest.raw_scores(scaled, forests), "raw-scores")
    offs = stored(forest.offsets(raw), "offsets")
    models = (scalers.join(forests, SERIES)
              .join(offs.select(*SERIES, "contamination", "score_offset"), SERIES)
              .withColumn("seed", F.lit(int(seed)).cast("long")))
    return models, raw


MODEL_COLUMNS = ["hostname", "feature_set", "n_train", "feature_names", "feature_index", "mean", "scale",
                 "contamination", "sample_size", "score_offset", "seed", "n_trees", "max_depth",
                 "node_tree", "node_id", "node_depth", "node_size", "node_feature", "node_threshold"]


def fit_score(samples_df: DataFrame, seed: int = 0, n_trees: int = catalog.N_TREES,
              max_samples: int = catalog.MAX_SAMPLES) -> DataFrame:
    """In-sample scores: fit each series and score its own rows."""
    models, raw = fit(samples_df, seed, n_trees, max_samples)
    return forest.apply_offset(raw, models.select(*SERIES, "score_offset"))


def score(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Score rows (with full-width ``values``) with their series' model.

    Rows whose model features are not all finite, and series without a
    model, give no output.  Columns: hostname, feature_set, sample_id, ts,
    minute, raw, score, label.
    """
    scaled = scaling.standardize(rows, models)
    raw = forest.raw_scores(scaled, models)
    return forest.apply_offset(raw, models.select(*SERIES, "score_offset"))
