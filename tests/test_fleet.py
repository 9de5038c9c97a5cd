"""Training, lookup, scoring and reports on a small fleet with known values."""

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwatch import jobs
from fleetwatch.functions import catalog
from fleetwatch.operators import align, documents, forest, reports, scaling, series
from fleetwatch.plans import modeling, report, training, versions
from fleetwatch.session import stored
from tests.fleet import at, document, frame, nested, samples, uptime, value

N = 60


@pytest.fixture(scope="module")
def docs(spark):
    rows = samples("a", at(29, 1), N) + samples("test", at(29, 1), 5) + samples("cpu-only", at(29, 1), 8, sets=("cpu",))
    rows += samples("gone", at(29, 1), 5) + [uptime("gone", at(29, 2))]
    rows += [uptime("a", at(30)), uptime("cpu-only", at(30)), uptime("test", at(30), "TEST"), uptime("idle", at(30)),
             document("partial", "a", "load", at(29, 0, 30), nested(catalog.SET_FEATURES["load"], [1.0, None, 4.0]))]
    # the last day: three normal minutes, one with a far-out load, one without load, and a set that nobody trained
    day = samples("a", at(30, 5), 5, tag="new-")
    for d in day:
        if d["sample_id"] == "a-new-load-3":
            d["system"] = nested(catalog.SET_FEATURES["load"], [1e6, 1e6, 1e6])
    rows += [d for d in day if d["sample_id"] != "a-new-load-4"] + samples("cpu-only", at(30, 5), 1, sets=("memory",))
    return frame(spark, rows)


@pytest.fixture(scope="module")
def models(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models"))
    training.train(docs, at(30), until=at(30), seed=1, n_trees=30).write.mode("overwrite").parquet(path)
    return docs.sparkSession.read.parquet(path)


def test_training_takes_todays_production_hosts_and_their_known_levels(models):
    found = {(r["hostname"], r["feature_set"]): r for r in models.collect()}
    assert set(found) == {("a", s) for s in catalog.MODEL_SETS} | {("cpu-only", "cpu")}
    for s in catalog.FEATURE_SETS:
        used = [f for f in range(len(catalog.SET_FEATURES[s])) if value(s, f, 0) is not None]
        x = np.array([[value(s, f, i) for f in used] for i in range(N)], float)
        r = found["a", s]
        assert r["n_train"] == N and r["feature_names"] == [catalog.SET_FEATURES[s][f] for f in used]
        assert np.allclose(r["mean"], x.mean(0)) and np.allclose(r["scale"], np.where(np.ptp(x, 0) == 0, 1, x.std(0)))
        assert r["contamination"] == (0.0007 if s.endswith("summary") else 0.005) and r["sample_size"] == N
    joint = found["a", "ALL"]
    assert joint["n_train"] == N and joint["feature_names"] == [n for s in catalog.FEATURE_SETS for n in found["a", s]["feature_names"]]
    assert np.allclose(joint["mean"], [m for s in catalog.FEATURE_SETS for m in found["a", s]["mean"]])


def test_training_searches_for_repeated_documents_once(docs, monkeypatch):
    searches, search = [], documents.repeated_ids
    for module in (documents, series):
        monkeypatch.setattr(module, "repeated_ids", lambda rows: searches.append(1) or search(rows), raising=False)
    twice = docs.unionByName(docs.withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY")))
    models = training.train(twice, at(30), until=at(30), seed=1, n_trees=5)
    assert {r["n_train"] for r in models.where("hostname = 'a'").collect()} == {N} and len(searches) == 1


def test_scaled_values_and_rows_that_miss_a_trained_feature(docs, models):
    rows = series.set_documents(docs, at(30), minutes=0).withColumn("minute", F.date_trunc("minute", "ts"))
    scaled = {r["sample_id"]: r["scaled"] for r in scaling.standardize(rows, models).collect()}
    m = models.where("hostname = 'a' and feature_set = 'load'").first()
    assert np.allclose(scaled["a-new-load-3"], (1e6 - np.array(m["mean"])) / np.array(m["scale"]))
    assert len(scaled) == 5 * 5 - 1


def test_lookup_takes_the_latest_version_of_exactly_that_series(spark, models, tmp_path):
    store = training.ModelStore(spark, str(tmp_path))
    keys = spark.createDataFrame([("a", "cpu"), ("cpu-only", "cpu"), ("xa", "cpu"), ("A", "cpu")], "hostname string, feature_set string")

    def found():
        return {r["hostname"]: r["model_version"] for r in training.latest_models(store.committed(), keys).collect()}

    assert set(found().values()) == {None}
    store.write(models)
    assert store.write(models.where("hostname = 'cpu-only'")) == 1
    assert found() == {"a": 0, "cpu-only": 1, "xa": None, "A": None}
    trial = store.stage(models)
    assert found()["a"] == 0 and store.read(trial).count() == models.count()
    store.write(models.limit(0), version=1)
    assert found()["cpu-only"] == 0
    assert store.commit(trial) == 2 and found()["a"] == 2


def test_alignment_takes_the_earliest_samples_or_every_combination(spark):
    twice = samples("h", at(1), 2) + samples("h", at(1), 1, tag="again-") + samples("h", at(1, 0, 5), 1, sets=("cpu", "load"), tag="late-")
    clean = series.samples(frame(spark, twice), at(2), days=3)
    first = {r["minute"].minute: r for r in align.align_first(clean).collect()}
    assert sorted(first) == [0, 1] and first[0]["cpu_id"] == "h-again-cpu-0" and first[1]["load_id"] == "h-load-1"
    assert len(first[1]["features"]) == 27 == len(first[1]["feature_names"])
    ids = [f"{s}_id" for s in catalog.FEATURE_SETS]
    for most in (5, 1000):
        product = align.align_product(clean, most).select("minute", *ids, F.size("features").alias("n")).collect()
        assert len(product) == len(set(product)) == 33 and {r["n"] for r in product} == {27}
    narrow = align.align_product(clean.drop("ts", "values"))
    assert narrow.columns == ["hostname", "minute", *ids, "feature_names", "features"]
    names = [n for s in catalog.FEATURE_SETS for n in clean.where(F.col("feature_set") == s).first()["feature_names"]]
    assert [r["feature_names"] for r in narrow.collect()] == [names] * 33
    loss = {r["feature_set"]: tuple(r)[2:] for r in align.alignment_loss(clean).collect()}
    assert loss["cpu"] == (4, 3, 2, 1, 33) and loss["memory"] == (3, 2, 2, 0, 33)


def test_clean_rows_have_every_feature_their_series_reports(docs):
    found = series.clean_samples(docs, at(30), until=at(30)).where("hostname = 'a'")
    assert found.where("feature_set = 'load'").count() == N and found.where("sample_id = 'partial'").count() == 0
    assert found.where("feature_set = 'memory'").first()["feature_names"] == [catalog.SET_FEATURES["memory"][i] for i in (0, 2)]


def test_report_views_and_drivers(docs):
    scores = report.host_scores(docs, ["a"], at(30, 23), seed=1)
    views = reports.report_views(modeling.stored(scores, "report"))
    assert views.count() == (N + 4) * 6 * 3 and views.where("label = -1").select("feature_set", "n_anomalies").distinct().where(
        "n_anomalies = 0").count() == 0
    rows = modeling.with_joint(series.samples(docs, at(30, 23), hosts=["a"]))
    models, raw = modeling.fit(rows, seed=1, n_trees=30)
    scored = forest.apply_offset(raw, models)
    drivers = reports.anomaly_drivers(scored, rows, models).where("feature_set = 'load'").orderBy("sample_id", "rank").collect()
    assert [d["rank"] for d in drivers if d["sample_id"] == "a-new-load-3"] == [1, 2, 3]
    x = np.array([value("load", 0, i) for i in range(N)] + [value("load", 0, i) for i in range(3)] + [1e6])
    far = next(d for d in drivers if d["sample_id"] == "a-new-load-3" and d["feature"] == catalog.SET_FEATURES["load"][0])
    assert far["value"] == 1e6 and np.isclose(far["deviation"], (1e6 - x.mean()) / x.std())


def test_versions_compared(docs, models):
    same = versions.model_drift(models, models).collect()
    assert len(same) == models.count() and all(r["max_shift"] == r["mean_shift"] == 0 for r in same)
    moved = models.withColumn("mean", F.transform("mean", lambda m, i: F.when(i == 1, m + 3).otherwise(m)))
    row = versions.model_drift(models, moved).where("host = 'a' and feature_set = 'load'").first()
    scale = models.where("hostname = 'a' and feature_set = 'load'").first()["scale"]
    assert np.isclose(row["max_shift"], 3 / scale[1]) and np.isclose(row["mean_shift"], 1 / scale[1])
    assert row["top_feature"] == catalog.SET_FEATURES["load"][1] and row["n_features"] == 3
    rows = versions.window_rows(docs, at(30), at(30, 23), models, models)
    impact = {r["feature_set"]: r for r in versions.retrain_impact(rows, models, models.withColumn("score_offset", F.lit(0.0))).collect()}
    assert impact["load"]["n_rows"] == 4 == impact["ALL"]["n_rows"] and impact["cpu"]["n_rows"] == 5
    assert all(r["new_anomalies"] == r["new_alerts"] == r["n_rows"] == r["n_changed"] + r["old_anomalies"] for r in impact.values())
    assert [d.day for d in versions.scheduled_trainings(at(30, 12))] == [25, 29]


def test_offsets_from_summaries_are_close_in_rank(spark):
    n = 300_000
    raw = spark.range(n).selectExpr("'h' as hostname", "case when id % 2 = 0 then 'cpu' else 'socket_summary' end as feature_set",
                                    "-((id * 7919) % 300007) / 300007D as raw").repartition(8)
    exact = {r["feature_set"]: r for r in forest.offsets(raw).collect()}
    for r in forest.summary_offsets(raw).collect():
        near = raw.where(F.col("feature_set") == r["feature_set"])
        below = near.where(F.col("raw") < r["score_offset"]).count()
        assert abs(below - r["contamination"] * (n / 2 - 1)) <= 0.0001 * n / 2
        assert (r["n_train"], r["contamination"]) == (exact[r["feature_set"]]["n_train"], exact[r["feature_set"]]["contamination"])


def test_only_the_oldest_hours_of_a_long_series_are_sorted(spark):
    docs = samples("a", at(20), 600, ("cpu",)) + samples("b", at(20), 30, ("cpu",))
    late = docs[5] | {"ingested_at": at(25), "event_time": at(20, 9)}  # a second copy; the first one counts
    early = docs[7] | {"ingested_at": at(19), "event_time": at(20, 9)}  # arrived first, so its time counts
    docs = frame(spark, docs + [late, early, docs[9]])
    rows = series.set_documents(docs, at(30), days=30)
    assert series.until_full(rows, rows, 100).groupBy("hostname").count().collect() == [("a", 120 - 1), ("b", 30)]
    found = series.samples(docs, at(30), cap=100).where("hostname = 'a'").select("sample_id").collect()
    assert sorted(r[0] for r in found) == sorted(f"a-cpu-{i}" for i in range(101) if i != 7)
    ranked = series.series_cap(docs, at(30), cap=100).where("hostname = 'a'").select("sample_id", "rank").collect()
    assert sorted(r[1] for r in ranked) == list(range(1, 101)) and {r[0] for r in ranked} == {r[0] for r in found}


def test_trainings_of_several_versions_run_side_by_side(monkeypatch):
    both = threading.Barrier(2, timeout=20)
    monkeypatch.setattr(training, "train", lambda docs, when, **_: both.wait() * 0 + when)
    assert jobs._versions_at(None, (1, 2), seed=1) == [1, 2]


def test_only_repeated_documents_and_long_series_are_moved(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(series, "stored", lambda df, name: kept.setdefault(name, stored(df, name)))
    docs = samples("a", at(20), 200, ("cpu",)) + samples("b", at(20), 30, ("cpu",))
    docs = frame(spark, docs + [docs[-1] | {"ingested_at": at(25)}])
    assert series.samples(docs, at(30), cap=100).groupBy("hostname").count().orderBy("hostname").collect() == [("a", 100), ("b", 30)]
    assert kept["capped-documents"].groupBy("hostname").count().orderBy("hostname").collect() == [("a", 100), ("b", 1)]


def test_a_pass_reads_its_window_during_the_training(monkeypatch):
    both, done = threading.Barrier(2, timeout=20), []

    def step(*_, **__):
        both.wait()
        done.append(1)
        raise LookupError

    monkeypatch.setattr(jobs, "_marked_docs", lambda *_: None)
    monkeypatch.setattr(jobs, "_run_root", lambda *_: "root")
    for name in ("_version_at", "_window_of_active"):
        monkeypatch.setattr(jobs, name, step, raising=False)
    monkeypatch.setattr(training, "ModelStore", lambda *_: None)
    with pytest.raises(LookupError):
        jobs.run_status(None, "data")
    assert len(done) == 2
