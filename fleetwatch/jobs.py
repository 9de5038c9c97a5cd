"""Scheduled jobs: each binds the landing tables in a folder to an operator
or plan with the parameters a daily run uses, and returns a DataFrame.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
Parquet tables ``metric_docs``, ``score_history``, ``alert_store_1`` and
``alert_store_2``.  Jobs that write put their files under the shared folder
named by ``spark.checkpoint.dir``, in a new sub-folder per run, and return
what they wrote, read back.

The run time of the data snapshot is ``AS_OF``; the scoring pass runs at
``SCORE_AS_OF`` so that its window (5 minutes back, to the minute, with no
upper bound) covers the last day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch import session
from fleetwatch.functions import catalog
from fleetwatch.functions.columns import as_date, as_timestamp, lookback_bound, ts_lit
from fleetwatch.operators import align, alerts, documents, forest, hosts, quality, reports, scaling, series
from fleetwatch.plans import modeling, report, scoring, training, versions
from fleetwatch.sources import sinks, tables
from fleetwatch.sources.landing import DocumentStore, load_report, verdicts
from fleetwatch.sources.rollup import HourlyRollup
from fleetwatch.sources.store import VersionedTable, path_exists, read_parquet

AS_OF = "2026-11-30T23:59:59Z"
SCORE_AS_OF = "2026-11-30T00:05:00Z"
DAY = "2026-11-30"
SEED = 42
BACKFILL_DAYS = ("2026-11-29", "2026-11-30")
#: Days of a backfill that are trained and scored side by side.
BACKFILL_AT_ONCE = 2


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a folder: from its document store if it has one, so that
    jobs read single days, else from the raw arrivals."""
    if path_exists(spark, tables.store_path(data_dir)):
        return DocumentStore(spark, tables.store_path(data_dir)).read()
    return tables.read_metric_docs(spark, tables.table_path(data_dir, "metric_docs"))


def _marked_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`_docs` for jobs that go over them in several steps."""
    return documents.marked(_docs(spark, data_dir), keep=True)


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_metric_docs(spark, tables.table_path(data_dir, "metric_docs"))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_score_history(spark, tables.table_path(data_dir, "score_history"))


def _stores(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: tables.read_alert_store(spark, tables.table_path(data_dir, n)) for n in tables.ALERT_STORES}


def _deduped(spark, data_dir) -> DataFrame:
    return reports.dedupe_scores(_history(spark, data_dir))


def _series(spark, data_dir) -> DataFrame:
    return reports.score_series(_deduped(spark, data_dir))


def _run_root(spark: SparkSession, name: str) -> str:
    return session.work_path(spark, "fleetwatch", name, session.run_id())


# ------------------------------------------------------------ scans and filters

def metric_scan(spark, data_dir):
    return documents.metric_scan(_docs(spark, data_dir))


def daily_scan(spark, data_dir, day=DAY):
    return documents.daily_scan(_docs(spark, data_dir), day)


def feature_projection(spark, data_dir, feature_set="cpu"):
    return documents.feature_projection(_docs(spark, data_dir), feature_set)


def host_set_filter(spark, data_dir, hosts_list=None, sets=("cpu", "load")):
    """Documents of the day's production hosts (exact names) for the given sets."""
    docs = _docs(spark, data_dir)
    if hosts_list is None:
        cond = F.col("beat.hostname").isNotNull() & F.col("metricset.name").isin(list(sets))
        active = hosts.active_hosts(docs, DAY).select("hostname")
        d = documents.documents(docs, where=cond).join(active, "hostname", "left_semi")
        return d.select("sample_id", "hostname", "metricset", "ts")
    return documents.host_set_filter(docs, hosts_list, sets)


def lookback_filter(spark, data_dir, as_of=AS_OF, days=catalog.TRAIN_LOOKBACK_DAYS):
    return documents.lookback_filter(_docs(spark, data_dir), as_of, days=days)


def series_cap(spark, data_dir, as_of=AS_OF, cap=catalog.SERIES_CAP):
    return series.series_cap(_docs(spark, data_dir), as_of, cap=cap).select(
        "hostname", "feature_set", "sample_id", "ts", "rank")


def cap_loss(spark, data_dir, as_of=AS_OF, cap=catalog.SERIES_CAP):
    return series.cap_loss(_docs(spark, data_dir), as_of, cap=cap)


def clean_samples(spark, data_dir, as_of=AS_OF, cap=catalog.SERIES_CAP):
    return series.clean_samples(_docs(spark, data_dir), as_of, cap=cap)


def fleet_samples(spark, data_dir, as_of=AS_OF, cap=catalog.SERIES_CAP):
    docs = _docs(spark, data_dir)
    active = hosts.active_hosts(docs, as_date(as_of)).select("hostname")
    s = series.samples(docs, as_of, cap=cap, host_frame=active)
    return s.select("hostname", "feature_set", "sample_id", "ts", "minute", "feature_names", "features")


def series_apply(spark, data_dir, as_of=AS_OF):
    """Example per-series function: each sample's position in its series and
    its distance from the series median, per reported feature (L1)."""
    import numpy as np
    import pandas as pd

    def position_and_spread(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ts", "sample_id"]).reset_index(drop=True)
        X = np.stack([np.asarray(v, dtype=float) for v in pdf["features"]])
        pdf["position"] = np.arange(1, len(pdf) + 1, dtype=np.int64)
        pdf["median_distance"] = np.abs(X - np.median(X, axis=0)).sum(axis=1)
        return pdf[["hostname", "feature_set", "sample_id", "ts", "position", "median_distance"]]

    s = series.clean_samples(_docs(spark, data_dir), as_of)
    return series.series_apply(s, position_and_spread,
                               "hostname string, feature_set string, sample_id string, ts timestamp, "
                               "position long, median_distance double")


# ------------------------------------------------------------ hosts

def active_hosts(spark, data_dir, day=DAY):
    return hosts.active_hosts(_docs(spark, data_dir), day)


def fleet_size(spark, data_dir):
    return hosts.fleet_size(_docs(spark, data_dir))


def host_cap(spark, data_dir, day=DAY, n=catalog.HOST_CAP):
    return hosts.host_cap(hosts.active_hosts(_docs(spark, data_dir), day), n)


def silent_hosts(spark, data_dir, as_of=AS_OF):
    return hosts.silent_hosts(_docs(spark, data_dir), as_of)


def host_purpose_changes(spark, data_dir):
    return hosts.host_purpose_changes(_docs(spark, data_dir))


def host_name_clashes(spark, data_dir):
    return hosts.host_name_clashes(_docs(spark, data_dir))


# ------------------------------------------------------------ alignment and series checks

def _samples(spark, data_dir, as_of=AS_OF, cap=catalog.SERIES_CAP):
    return series.samples(_docs(spark, data_dir), as_of, cap=cap)


def align_first(spark, data_dir, as_of=AS_OF, cap=catalog.SERIES_CAP):
    return align.align_first(_samples(spark, data_dir, as_of, cap)).drop("ts", "values")


def align_product(spark, data_dir, as_of=AS_OF, cap=catalog.SERIES_CAP):
    return align.align_product(_samples(spark, data_dir, as_of, cap).drop("ts", "values"))


def alignment_loss(spark, data_dir, as_of=AS_OF, cap=catalog.SERIES_CAP):
    return align.alignment_loss(_samples(spark, data_dir, as_of, cap))


def repeated_minutes(spark, data_dir, as_of=AS_OF, cap=catalog.SERIES_CAP):
    return series.repeated_minutes(_samples(spark, data_dir, as_of, cap))


def series_gaps(spark, data_dir, as_of=AS_OF, gap_minutes=15):
    return series.series_gaps(_docs(spark, data_dir), as_of, gap_minutes=gap_minutes)


def feature_presence(spark, data_dir, as_of=AS_OF):
    return series.feature_presence(_docs(spark, data_dir), as_of)


def feature_quantiles_approx(spark, data_dir, as_of=AS_OF):
    return quality.feature_quantiles_approx(_samples(spark, data_dir, as_of, cap=None))


# ------------------------------------------------------------ data quality

def duplicate_docs(spark, data_dir):
    return quality.duplicate_docs(_docs(spark, data_dir))


def future_timestamps(spark, data_dir):
    return quality.future_timestamps(_docs(spark, data_dir))


def ingest_lag(spark, data_dir):
    return quality.ingest_lag(_docs(spark, data_dir))


def shared_host_names(spark, data_dir):
    """Names under which several machines report, such as clones of one image."""
    return hosts.shared_host_names(_docs(spark, data_dir))


def hourly_rollup(spark, data_dir):
    """The hourly rollup of all documents, as written to its table."""
    table = HourlyRollup(spark, _run_root(spark, "hourly_rollup"))
    table.load(_docs(spark, data_dir), "all")
    return table.read()


def fleet_daily_volume(spark, data_dir):
    return quality.fleet_daily_volume(_docs(spark, data_dir))


# ------------------------------------------------------------ scaler and forest

def _fleet_rows(spark, data_dir, as_of=AS_OF, until=None, cap=catalog.SERIES_CAP):
    docs = _marked_docs(spark, data_dir)
    active = hosts.production_names(docs, as_date(as_of))
    return training.training_samples(docs, as_of, until, cap=cap, host_frame=active)


def scaler_stats(spark, data_dir, as_of=AS_OF, cap=catalog.SERIES_CAP):
    s = modeling.with_joint(_samples(spark, data_dir, as_of, cap))
    return scaling.scaler_stats(s).drop("pos")


def _apply_rows(docs, start, end, cap):
    """Samples of a later window with all their values, complete or not, and
    the joint rows: the training features decide which of them are usable."""
    capped = series.oldest_per_series(series.set_documents(docs, start, minutes=0, until=end), cap).drop("rank")
    joint = align.joint_samples(align.align_first(series.clean(capped)))
    columns = ["hostname", "feature_set", "sample_id", "ts", "minute", "values"]
    return capped.withColumn("minute", F.date_trunc("minute", "ts")).select(*columns).unionByName(joint.select(*columns))


def standardize(spark, data_dir, start=SCORE_AS_OF, end=None, cap=catalog.SERIES_CAP):
    """Scale the window from the last day's start with statistics of the 30
    days before it."""
    docs = _marked_docs(spark, data_dir)
    t0 = lookback_bound(start, minutes=0)
    train_rows = modeling.with_joint(series.samples(docs, t0, cap=cap, until=t0))
    scalers = scaling.scaler_models(train_rows)
    return scaling.standardize(_apply_rows(docs, t0, end, cap), scalers).select("hostname", "feature_set", "sample_id", "ts", "scaled")


def _fit(spark, data_dir, as_of=AS_OF, until=None, seed=SEED, cap=catalog.SERIES_CAP):
    rows = _fleet_rows(spark, data_dir, as_of, until, cap)
    return modeling.fit(rows, seed=seed)


def forest_fit(spark, data_dir, as_of=AS_OF, seed=SEED, cap=catalog.SERIES_CAP):
    models, _ = _fit(spark, data_dir, as_of, seed=seed, cap=cap)
    return forest.forest_nodes(models)


def forest_threshold(spark, data_dir, as_of=AS_OF, seed=SEED, cap=catalog.SERIES_CAP):
    models, raw = _fit(spark, data_dir, as_of, seed=seed, cap=cap)
    below = raw.join(F.broadcast(models.select("hostname", "feature_set", "score_offset")), ["hostname", "feature_set"]).groupBy(
        "hostname", "feature_set").agg(F.count_if(F.col("raw") < F.col("score_offset")).alias("n_below"))
    return models.join(below, ["hostname", "feature_set"]).select(
        F.col("hostname").alias("host"), "feature_set", "n_train", "contamination", "score_offset", "n_below")


def threshold_calibration_approx(spark, data_dir, as_of=AS_OF, seed=SEED):
    """Offsets of whole series, however long, from summaries of their scores."""
    _, raw = _fit(spark, data_dir, as_of, seed=seed, cap=None)
    return forest.summary_offsets(raw).withColumnRenamed("hostname", "host").select(
        "host", "feature_set", "n_train", "contamination", "score_offset")


def forest_score(spark, data_dir, start=SCORE_AS_OF, seed=SEED, cap=catalog.SERIES_CAP):
    """Score the last day with models trained on the 30 days before it."""
    docs = _marked_docs(spark, data_dir)
    t0 = lookback_bound(start, minutes=0)
    models, rows = session.together(lambda: training.train(docs, t0, until=t0, seed=seed, cap=cap),
                                    lambda: session.stored(_apply_rows(docs, t0, None, cap), "window-rows"))
    scored = modeling.score(rows, models)
    return scored.select("hostname", "feature_set", "sample_id", "ts", "raw", "score", "label")


def fit_score(spark, data_dir, as_of=AS_OF, seed=SEED, cap=catalog.SERIES_CAP):
    s = session.stored(_samples(spark, data_dir, as_of, cap), "samples")
    out = modeling.fit_score(s, seed=seed)
    return out.select("hostname", "feature_set", "sample_id", "minute", "score", "label")


def joint_fit_score(spark, data_dir, as_of=AS_OF, seed=SEED, cap=catalog.SERIES_CAP):
    aligned = align.align_first(_samples(spark, data_dir, as_of, cap))
    out = modeling.fit_score(session.stored(align.joint_samples(aligned), "joint-samples"), seed=seed)
    return out.select("hostname", "minute", "score", "label")


def anomaly_drivers(spark, data_dir, as_of=AS_OF, seed=SEED, cap=catalog.SERIES_CAP):
    """Every anomaly that the six in-sample models find, feature by feature."""
    rows = modeling.with_joint(_samples(spark, data_dir, as_of, cap))
    models, raw = modeling.fit(rows, seed=seed)
    return reports.anomaly_drivers(forest.apply_offset(raw, models), rows, models)


def spike_detection_check(spark, data_dir, as_of=AS_OF, seed=SEED, cap=catalog.SERIES_CAP):
    return report.spike_check(session.stored(_samples(spark, data_dir, as_of, cap), "samples"), as_of, seed=seed)


# ------------------------------------------------------------ pipelines

def _open_stores(spark, data_dir, root):
    found = _stores(spark, data_dir)
    return dict(zip(found, session.together(*[lambda n=n: sinks.open_alert_store(spark, f"{root}/{n}", found[n]) for n in found])))


def run_training(spark, docs, stores, store_root, as_of, until=None, seed=SEED, cap=catalog.SERIES_CAP):
    """The scheduled training run: expire old alerts in both stores, discover
    the day's production hosts, fit all models and commit them as a version.
    The outcome per host and set is stored beside the models.  Returns (model
    store, status, version)."""
    store, status = training.ModelStore(spark, store_root), VersionedTable(spark, f"{store_root}_status")

    def fitted():
        active = hosts.production_names(docs, as_date(as_of))
        rows = training.training_samples(docs, as_of, until, cap=cap, host_frame=active)
        outcome = training.run_status(active, rows)
        (models, _), folder = session.together(lambda: modeling.fit(rows, seed=seed), lambda: status.stage(outcome))
        return models, folder, outcome.schema

    (models, folder, schema), *_ = session.together(
        fitted, *[lambda st=st: sinks.expire_alerts(st, as_of) for st in stores.values()])
    version = store.write(models.select(*modeling.MODEL_COLUMNS))
    status.commit(folder, schema, version)
    return store, status.read(version), version


def train_fleet(spark, data_dir, as_of=AS_OF, until=None, seed=SEED, cap=catalog.SERIES_CAP):
    root = _run_root(spark, "train_fleet")
    docs = _marked_docs(spark, data_dir)
    stores = _open_stores(spark, data_dir, root)
    store, _, version = run_training(spark, docs, stores, f"{root}/models", as_of, until, seed, cap)
    models = store.committed().where(F.col("model_version") == version)
    return training.model_summary(models)


def model_lookup(spark, data_dir, as_of=SCORE_AS_OF, seed=SEED):
    """Two training versions (a month apart) and the version each key of the
    last day's scoring batch uses."""
    root = _run_root(spark, "model_lookup")
    docs = _marked_docs(spark, data_dir)
    t0 = lookback_bound(as_of, minutes=0)
    store = training.ModelStore(spark, f"{root}/models")
    *trained, window = session.together(
        lambda: _version_at(docs, t0 - dt.timedelta(days=7), seed), lambda: _version_at(docs, t0, seed),
        lambda: modeling.with_joint(scoring.window_samples(docs, t0)[0]))
    for models in trained:
        store.write(models)
    keys = window.select("hostname", "feature_set").distinct()
    return training.latest_models(store.committed(), keys)


def _version_at(docs, when, seed):
    return training.train(docs, when, until=when, seed=seed)


def _versions_at(docs, times, seed):
    """The models of several trainings, which run side by side."""
    return session.together(*[lambda when=when: _version_at(docs, when, seed) for when in times])


def model_drift(spark, data_dir, as_of=AS_OF, seed=SEED):
    """How far normal levels moved between the last two scheduled trainings."""
    docs = _marked_docs(spark, data_dir)
    store = training.ModelStore(spark, f"{_run_root(spark, 'model_drift')}/models")
    older, newer = [store.write(models) for models in _versions_at(docs, versions.scheduled_trainings(as_of), seed)]
    models = store.committed()
    return versions.model_drift(*[models.where(F.col("model_version") == v) for v in (older, newer)])


def retrain_impact(spark, data_dir, as_of=AS_OF, seed=SEED):
    """What the last scheduled training changes on the data since, before its
    version is committed."""
    docs = _marked_docs(spark, data_dir)
    store = training.ModelStore(spark, f"{_run_root(spark, 'retrain_impact')}/models")
    before, last = versions.scheduled_trainings(as_of)
    used, retrained = _versions_at(docs, (before, last), seed)
    store.write(used)
    trial = store.stage(retrained)
    older, newer = store.committed(), store.read(trial)
    return versions.retrain_impact(versions.window_rows(docs, last, as_of, older, newer), older, newer)


def model_aging(spark, data_dir, as_of=AS_OF, seed=SEED, days=14):
    """Anomalies and alerts by age of the models, for the last scheduled training at
    least ``days`` days ago."""
    docs = _marked_docs(spark, data_dir)
    trained_at, = versions.scheduled_trainings(as_timestamp(as_of) - dt.timedelta(days=days), 1)
    models = session.stored(_version_at(docs, trained_at, seed), "models")
    return versions.model_aging(modeling.score(versions.window_rows(docs, trained_at, as_of, models), models), trained_at)


def run_status(spark, data_dir, as_of=SCORE_AS_OF, seed=SEED):
    """Status of each discovered host and model for the last day's scoring run."""
    docs = _marked_docs(spark, data_dir)
    t0 = lookback_bound(as_of, minutes=0)
    root = _run_root(spark, "run_status")
    store = training.ModelStore(spark, f"{root}/models")
    models, (active, window) = session.together(lambda: _version_at(docs, t0, seed), lambda: _window_of_active(docs, as_of))
    store.write(models.select(*modeling.MODEL_COLUMNS))
    out = scoring.score_pass(docs, store.committed(), as_of, host_frame=active, window=window)
    return out["status"]


def score_fleet(spark, data_dir, as_of=SCORE_AS_OF, minutes=catalog.SCORE_LOOKBACK_MINUTES, seed=SEED):
    root = _run_root(spark, "score_fleet")
    res = score_fleet_pass(spark, data_dir, root, as_of, minutes, seed)
    return res["scores"]


def _window_of_active(docs, as_of, minutes=catalog.SCORE_LOOKBACK_MINUTES, cap=catalog.SERIES_CAP):
    """The day's production hosts and what a scoring pass reads of them."""
    active = hosts.production_names(docs, as_date(as_of))
    return active, scoring.stored_window(docs, as_of, minutes, host_frame=active, cap=cap)


def score_fleet_pass(spark, data_dir, root, as_of, minutes=catalog.SCORE_LOOKBACK_MINUTES, seed=SEED,
                     batch="pass", cap=catalog.SERIES_CAP):
    """Train at the window start and read the window meanwhile, then score it,
    write score rows, fan alerts out to both stores and record statuses."""
    docs = _marked_docs(spark, data_dir)
    start = lookback_bound(as_of, minutes=minutes)
    stores = _open_stores(spark, data_dir, root)
    (store, _, _), (active, window) = session.together(
        lambda: run_training(spark, docs, stores, f"{root}/models", start, until=start, seed=seed, cap=cap),
        lambda: _window_of_active(docs, as_of, minutes, cap))

    out = scoring.score_pass(docs, store.committed(), as_of, minutes, host_frame=active, cap=cap, window=window)
    session.together(*[lambda name=name: out[name].write.mode("overwrite").parquet(f"{root}/pass/{name}")
                       for name in ("scores", "alerts", "status")])
    pass_scores = spark.read.parquet(f"{root}/pass/scores")
    pass_alerts = spark.read.parquet(f"{root}/pass/alerts")
    sinks.append_scores(spark, pass_scores, f"{root}/scores")
    appended = sinks.fanout_alerts(spark, pass_alerts, stores, as_of, batch)
    return {"scores": pass_scores, "alerts": pass_alerts, "appended": appended, "stores": stores,
            "status": spark.read.parquet(f"{root}/pass/status")}


def alert_fanout(spark, data_dir, as_of=SCORE_AS_OF, seed=SEED):
    root = _run_root(spark, "alert_fanout")
    return score_fleet_pass(spark, data_dir, root, as_of, seed=seed)["appended"]


def score_sink(spark, data_dir, as_of=SCORE_AS_OF, seed=SEED):
    root = _run_root(spark, "score_sink")
    res = score_fleet_pass(spark, data_dir, root, as_of, seed=seed)
    merged = sinks.merge_score_store(_history(spark, data_dir), res["scores"])
    return sinks.write_score_snapshot(spark, merged, f"{root}/score_store")


def score_backfill(spark, data_dir, days=BACKFILL_DAYS, seed=SEED):
    """Each day scored with models trained on the 30 days before it; days
    are written under their run_date, replacing only that day."""
    root = _run_root(spark, "score_backfill")
    docs = _marked_docs(spark, data_dir)
    first, last = as_date(days[0]), as_date(days[-1])

    def scored(d):
        t0 = training.day_start(d)
        store = training.ModelStore(spark, f"{root}/models/run_date={d}")
        active = hosts.production_names(docs, d)
        store.write(training.train(docs, t0, until=t0, seed=seed, host_frame=active))
        return scoring.score_pass(docs, store.committed(), t0, minutes=0, end=t0 + dt.timedelta(days=1), host_frame=active)["scores"]

    wanted = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    for i in range(0, len(wanted), BACKFILL_AT_ONCE):
        for scores in session.together(*[lambda d=d: scored(d) for d in wanted[i:i + BACKFILL_AT_ONCE]]):
            (scores.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("run_date").parquet(f"{root}/scores"))
    return read_parquet(spark, f"{root}/scores", scoring.score_schema()).select(*scoring.SCORE_ROW_COLUMNS, "run_date")


def host_report(spark, data_dir, host=None, as_of=AS_OF, seed=SEED, cap=catalog.SERIES_CAP):
    """In-sample report of one host; by default the day's busiest production
    host.  The chart tables are written beside the scores."""
    docs = _marked_docs(spark, data_dir)
    if host is None:
        top = hosts.top_hosts(hosts.active_hosts(docs, as_date(as_of)), 1).first()
        if top is None:
            return spark.createDataFrame([], scoring.score_schema()).drop("run_date")
        host = top["hostname"]
    root, scores = _run_root(spark, "host_report"), report.host_scores(docs, [host], as_of, seed, cap=cap)
    scores.write.parquet(f"{root}/scores")
    scores = read_parquet(spark, f"{root}/scores", scores.schema)
    for name, chart in report.charts(scores).items():
        chart.write.parquet(f"{root}/{name}")
    return scores


def host_report_views(spark, data_dir, host=None, as_of=AS_OF, seed=SEED):
    """The same report as its chart shows it."""
    return reports.report_views(host_report(spark, data_dir, host, as_of, seed))


# ------------------------------------------------------------ stored scores

def score_history_dedupe(spark, data_dir):
    return _deduped(spark, data_dir)


def score_series(spark, data_dir):
    return _series(spark, data_dir)


def anomaly_points(spark, data_dir):
    return reports.anomaly_points(_series(spark, data_dir))


def trailing_views(spark, data_dir):
    return reports.trailing_views(_series(spark, data_dir))


def anomaly_counts(spark, data_dir):
    return reports.anomaly_counts(_deduped(spark, data_dir))


def anomaly_episodes(spark, data_dir, gap_minutes=5):
    return reports.anomaly_episodes(_series(spark, data_dir), gap_minutes)


def top_anomalous_hosts(spark, data_dir, as_of=AS_OF, days=7, k=10):
    t = as_timestamp(as_of)
    rows = reports.restrict(_deduped(spark, data_dir), start=t - dt.timedelta(days=days), end=t)
    return reports.top_anomalous_hosts(reports.score_series(rows), k)


def daily_anomaly_summary(spark, data_dir):
    return reports.daily_anomaly_summary(_series(spark, data_dir))


def latest_host_scores(spark, data_dir, as_of=AS_OF):
    return reports.latest_host_scores(_deduped(spark, data_dir), as_of)


def fleet_incidents(spark, data_dir, m=3):
    return reports.fleet_incidents(_series(spark, data_dir), m)


def alert_filter(spark, data_dir):
    return reports.alert_filter(_series(spark, data_dir))


def alert_threshold_sweep(spark, data_dir):
    return reports.alert_threshold_sweep(_series(spark, data_dir))


def score_quantiles_approx(spark, data_dir):
    return reports.score_quantiles_approx(_series(spark, data_dir))


def score_history_retention(spark, data_dir, as_of=AS_OF, days=catalog.RETENTION_DAYS):
    root = _run_root(spark, "score_history_retention")
    kept = sinks.score_retention(_history(spark, data_dir), as_of, days)
    snap = sinks.write_score_snapshot(spark, kept, f"{root}/score_store")
    return snap.select("doc_id", "index_name", "hostname", "event_time")


def score_json_export(spark, data_dir):
    root = _run_root(spark, "score_json_export")
    docs = reports.score_json(_deduped(spark, data_dir))
    sinks.export_json(docs, f"{root}/export")
    return docs


# ------------------------------------------------------------ alert stores

def _labelled(spark, data_dir):
    return alerts.labelled(_stores(spark, data_dir))


def alert_daily_summary(spark, data_dir):
    return alerts.alert_daily_summary(_labelled(spark, data_dir))


def alert_repeats(spark, data_dir):
    return alerts.alert_repeats(_labelled(spark, data_dir))


def alert_store_drift(spark, data_dir):
    return alerts.alert_store_drift(_labelled(spark, data_dir))


def open_alert_digest(spark, data_dir, store="alert_store_1", as_of=AS_OF, hours=24):
    return alerts.open_alert_digest(_stores(spark, data_dir)[store], as_of, hours)


def alert_retention(spark, data_dir, as_of=AS_OF, days=catalog.RETENTION_DAYS):
    """Expire both stores into new generations and return the survivors."""
    root = _run_root(spark, "alert_retention")
    out = None
    for name, df in _stores(spark, data_dir).items():
        st = sinks.open_alert_store(spark, f"{root}/{name}", df)
        sinks.expire_alerts(st, as_of, days)
        kept = st.read().select(F.lit(name).alias("store"), "id", "hostname", "feature", "status", "score", "DATETIME")
        out = kept if out is None else out.unionByName(kept)
    return out


def alert_store_repair(spark, data_dir, as_of=AS_OF, days=catalog.RETENTION_DAYS):
    """Expire old alerts and give each store what only the other holds."""
    return sinks.repair_alerts(_open_stores(spark, data_dir, _run_root(spark, "alert_store_repair")), as_of, days)


def fleet_overview(spark, data_dir, as_of=AS_OF, days=7):
    """One line per host for administrators, over the last ``days`` days."""
    end = as_timestamp(as_of)
    start = end - dt.timedelta(days=days)

    def recent(column):
        return (F.col(column) >= ts_lit(start)) & (F.col(column) < ts_lit(end))

    docs = _docs(spark, data_dir)
    samples = documents.documents(docs, where=F.col("metricset.name").isin(*catalog.FEATURE_SETS) & recent("event_time"))
    alerts_ = _stores(spark, data_dir)["alert_store_1"].where((F.col("status") == -1) & recent("DATETIME"))
    return reports.fleet_overview(samples, hosts.active_hosts(docs, as_date(as_of)),
                                  _deduped(spark, data_dir).where(recent("event_time")), alerts_)


# ------------------------------------------------------------ landing

def metric_ingest(spark, data_dir):
    """Load all arrivals into a new document store."""
    store = DocumentStore(spark, f"{_run_root(spark, 'metric_ingest')}/documents")
    return verdicts(store.load(_arrivals(spark, data_dir), "all"))


def document_store_load(spark, data_dir):
    """Load the arrivals into a new document store, a day at a time, and report
    what each day brought."""
    root = _run_root(spark, "document_store_load")
    store, arrivals = DocumentStore(spark, f"{root}/documents"), _arrivals(spark, data_dir)
    days = arrivals.select(F.to_date("ingested_at").alias("day")).distinct().orderBy("day").collect()
    for (day,) in days:
        start = F.lit(day).cast("timestamp")
        store.load(arrivals.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < start + F.expr("INTERVAL 1 DAY"))), str(day))
    return load_report(arrivals, store.everything())
