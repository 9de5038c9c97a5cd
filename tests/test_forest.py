"""Isolation forest: the NumPy core against a direct re-computation, and the
laws of the fitted scores on small series built here (including odd rows)."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetwatch.functions import catalog
from fleetwatch.operators import forest
from fleetwatch.plans import modeling


def test_average_path_length_values():
    got = forest.average_path_length(np.array([1, 2, 3, 256]))
    assert got[0] == 0 and got[1] == 1
    assert got[2] == pytest.approx(1.207392, abs=1e-6)
    assert got[3] == pytest.approx(10.244770, abs=1e-5)


def _walk(tree_nodes, x):
    """Brute-force path length of x in one tree given as a dict node -> row."""
    node, depth = 1, 0
    while True:
        n = tree_nodes[node]
        if n["feature"] < 0:
            return depth + float(forest.average_path_length(np.array([n["size"]]))[0])
        node = 2 * node + (0 if x[n["feature"]] <= n["threshold"] else 1)
        depth += 1


def test_dense_scoring_matches_brute_force_walk():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(300, 4))
    trees = np.repeat(np.arange(10), 256)
    rows = np.concatenate([rng.choice(300, 256, replace=False) for _ in range(10)])
    f = forest.grow_forest(X[rows], trees, 256, 12345)
    dense = forest.DenseForest(10, f["max_depth"], 256, f["tree"], f["node"], f["size"], f["feature"], f["threshold"])
    raw = dense.raw_scores(X)
    by_tree = {}
    for t, n, s, ft, th in zip(f["tree"], f["node"], f["size"], f["feature"], f["threshold"]):
        by_tree.setdefault(int(t), {})[int(n)] = {"size": int(s), "feature": int(ft), "threshold": float(th)}
    c = float(forest.average_path_length(np.array([256]))[0])
    for i in range(0, 300, 37):
        h = np.mean([_walk(by_tree[t], X[i]) for t in range(10)])
        assert raw[i] == pytest.approx(-(2.0 ** (-h / c)), rel=1e-12)


def test_tree_structure_laws():
    rng = np.random.default_rng(5)
    X = rng.normal(size=(256, 3))
    f = forest.grow_forest(X, np.zeros(256, dtype=np.int64), 256, 99)
    nodes = {int(n): (int(s), int(ft)) for n, s, ft in zip(f["node"], f["size"], f["feature"])}
    assert nodes[1][0] == 256
    for n, (size, ft) in nodes.items():
        if ft >= 0:
            assert nodes[2 * n][0] + nodes[2 * n + 1][0] == size
            assert nodes[2 * n][0] > 0 and nodes[2 * n + 1][0] > 0
    assert max(f["depth"]) <= 8


def _samples(spark, rows):
    """rows: (host, set, sample_id, minute, [features])."""
    data = [(h, s, sid, pd.Timestamp(ts, tz="UTC").to_pydatetime(), pd.Timestamp(ts, tz="UTC").to_pydatetime(),
             list(catalog.SET_FEATURES[s][:len(v)]), [float(x) for x in v],
             [float(x) for x in v] + [None] * (len(catalog.SET_FEATURES[s]) - len(v)))
            for h, s, sid, ts, v in rows]
    return spark.createDataFrame(data, "hostname string, feature_set string, sample_id string, ts timestamp, "
                                       "minute timestamp, feature_names array<string>, features array<double>, "
                                       "values array<double>")


def _series_rows(host, fset, n, d, seed, spikes=0):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, d))
    if spikes:
        X[:spikes] += 50.0
    return [(host, fset, f"{host}-{fset}-{i:05d}", f"2026-11-01 {i // 60 % 24:02d}:{i % 60:02d}:00", X[i])
            for i in range(n)]


def test_fit_score_laws(spark):
    rows = (_series_rows("db1", "cpu", 600, 3, 1, spikes=5) + _series_rows("proddb1", "cpu", 400, 3, 2)
            + [("solo", "load", "solo-1", "2026-11-01 00:00:00", np.array([1.0, 2.0, 3.0]))]
            + [("same", "load", f"same-{i}", "2026-11-01 00:00:00", np.array([7.0, 7.0, 7.0])) for i in range(20)])
    out = modeling.fit_score(_samples(spark, rows), seed=11, n_trees=50).toPandas()
    assert ((out["label"] == -1) == (out["score"] < 0)).all()
    for (h, s), g in out.groupby(["hostname", "feature_set"]):
        n = len(g)
        assert (g["label"] == -1).sum() <= math.ceil(0.005 * (n - 1))
    flat = out[out["hostname"].isin(["solo", "same"])]
    assert (flat["score"] == 0).all() and (flat["label"] == 1).all()
    db1 = out[out["hostname"] == "db1"].sort_values("score")
    assert set(db1["sample_id"].head(5)) == {f"db1-cpu-{i:05d}" for i in range(5)}


def test_hosts_do_not_affect_each_other_and_seed_is_stable(spark):
    a = _series_rows("db1", "cpu", 300, 3, 1)
    b = _series_rows("proddb1", "cpu", 300, 3, 2)
    both = modeling.fit_score(_samples(spark, a + b), seed=4, n_trees=30).toPandas()
    alone = modeling.fit_score(_samples(spark, a), seed=4, n_trees=30).toPandas()
    m = both[both["hostname"] == "db1"].merge(alone, on="sample_id")
    assert np.allclose(m["score_x"], m["score_y"], atol=0, rtol=0)


def test_tree_samples_are_exact_and_bounded(spark):
    rows = _series_rows("big", "cpu", 3000, 2, 7)
    s = _samples(spark, rows)
    scaled = s.select("hostname", "feature_set", "sample_id", "ts", "minute", F.col("features").alias("scaled"))
    cand = forest.tree_samples(scaled, seed=3, n_trees=20, max_samples=64).toPandas()
    assert len(cand) < 3000
    picked_rows, picked_trees = forest.pick_tree_samples(cand["cand"].to_numpy(),
                                                         cand["sample_id"].to_numpy().astype(str), 64)
    counts = np.bincount(picked_trees, minlength=20)
    assert (counts == 64).all()


def test_few_more_rows_than_a_tree_takes_are_candidates(spark):
    scaled = _samples(spark, _series_rows("big", "cpu", 3000, 2, 7)).withColumnRenamed("features", "scaled")
    found = forest.tree_samples(scaled, seed=3, n_trees=20, max_samples=64).agg(F.sum(F.size("cand"))).first()[0]
    assert 64 * 20 <= found < 2 * 64 * 20
    scarce = forest.tree_samples(scaled, seed=3, n_trees=20, max_samples=64, oversample=0.5)
    assert scarce.where(F.size("cand") == 20).count() == 3000


def test_candidates_of_a_long_series_travel_alone(spark):
    scaled = _samples(spark, _series_rows("big", "cpu", 3000, 2, 7)).withColumnRenamed("features", "scaled")
    found = forest.tree_samples(scaled, seed=3, n_trees=20, max_samples=64).toPandas()  # 1920 candidates expected
    assert set(found["cand"].str.len()) == {1}
    all_rows = forest.tree_samples(scaled, seed=3, n_trees=20, max_samples=64, oversample=50.0).toPandas()
    picks = []
    for cand in (found, all_rows):
        ids = cand["sample_id"].to_numpy().astype(str)
        rows, trees = forest.pick_tree_samples(cand["cand"].to_numpy(), ids, 64)
        picks.append(set(zip(ids[rows], trees)))
    assert picks[0] == picks[1] and len(picks[0]) == 64 * 20


def test_rows_drawn_for_few_trees_travel_once_per_tree(spark):
    scaled = _samples(spark, _series_rows("big", "cpu", 1000, 2, 7)).withColumnRenamed("features", "scaled")
    found = forest.tree_samples(scaled, seed=3, n_trees=20, max_samples=64)  # about two trees a row
    assert {r[0] for r in found.select(F.size("cand")).collect()} == {1}


def test_small_series_are_scored_in_several_tasks(spark):
    rows = [r for i in range(12) for r in _series_rows(f"db{i}", "cpu", 30, 2, i)]
    scaled = _samples(spark, rows).withColumnRenamed("features", "scaled")
    forests = forest.grow(forest.tree_samples(scaled, seed=3, n_trees=5, max_samples=16), seed=3)
    tasks = forest.raw_scores(scaled, forests).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 2 and sum(r["count"] for r in tasks) == 360
