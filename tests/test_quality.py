"""Data-quality checks and ranks against plain Python on small made-up rows."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from fleetwatch.operators import alerts, quality
from fleetwatch.operators.quantiles import exact_quantiles


def test_exact_quantiles_with_many_equal_values(spark):
    random.seed(1)
    values = {"ties": [5.0] * 30_000 + [random.random() for _ in range(200)] + [9.0] * 400, "one": [3.5], "two": [1.0, 2.0],
              "spread": [random.gauss(0, 1) for _ in range(20_000)], "equal": [0.25] * 999}
    rows = spark.createDataFrame([(h, v) for h, vs in values.items() for v in vs], "hostname string, lag double")
    got = {r["hostname"]: r for r in exact_quantiles(rows, ["hostname"], "lag", {"p50": 0.5, "p99": 0.99}, 1000).collect()}
    assert set(got) == set(values)
    for h, vs in values.items():
        assert got[h]["n"] == len(vs)
        assert np.allclose([got[h]["p50"], got[h]["p99"]], np.quantile(vs, [0.5, 0.99]), rtol=1e-12)


def test_repeated_documents_by_kind(spark):
    day, nan = dt.datetime(2026, 11, 30, 1, tzinfo=dt.timezone.utc), float("nan")
    micro = day + dt.timedelta(microseconds=1)

    def row(sample, arrived, a, b=None, when=day, host="h"):
        return sample, when, (host,), ("cpu",), (None,), (a, b), ["x"], day + dt.timedelta(minutes=arrived), day.date()

    rows = [row("1", 1, nan), row("1", 1, nan),                       # an exact copy
            row("2", 1, 0.5), row("2", 5, 0.5),                       # delivered again
            row("3", 1, 0.7), row("4", 1, 0.7),                       # sent again under another id
            row("5", 1, None, 0.9), row("6", 1, 0.9, None),           # the same number in another field
            row("7", 1, 0.3), row("8", 1, 0.3, when=micro),           # a microsecond apart
            row("9", 1, 0.1, host=None)]
    docs = spark.createDataFrame(rows, "sample_id string, event_time timestamp, beat struct<hostname: string>, metricset struct<name: string>, "
                                       "service struct<aim_of_use: string>, system struct<a: double, b: double>, tags array<string>, "
                                       "ingested_at timestamp, event_date date")
    [got] = quality.duplicate_docs(docs).collect()
    assert got.asDict() == {"hostname": "h", "event_date": day.date(), "n_rows": 10, "n_ids": 8, "n_exact": 1,
                            "n_redelivered": 1, "n_resent": 1}


def test_open_alerts_are_ranked_over_all_levels(spark):
    random.seed(2)
    end = dt.datetime(2026, 11, 30, tzinfo=dt.timezone.utc)
    scores = [None, -0.25, -0.25, -0.1004, -0.1001, -7.0, -3.0, 2.0, 5.0] + [-random.random() for _ in range(200)]
    rows = [(i, f"h{i % 150:03}", f"f{i // 150}", s, end - dt.timedelta(hours=1), -1) for i, s in enumerate(scores)]
    rows += [(999, "closed", "f", -0.9, end - dt.timedelta(hours=1), 0), (998, "old", "f", -0.9, end - dt.timedelta(days=2), -1)]
    stored = spark.createDataFrame(rows, "id long, hostname string, feature string, score double, DATETIME timestamp, status int")
    got = alerts.open_alert_digest(stored, end).orderBy("rank").collect()
    wanted = sorted((r[3] is not None, r[3] or 0, r[1], r[2]) for r in rows[:-2])
    assert [r["rank"] for r in got] == list(range(1, len(scores) + 1))
    assert [(r["hostname"], r["feature"]) for r in got] == [w[2:] for w in wanted]
    assert alerts.open_alert_digest(stored.where(F.lit(False)), end).count() == 0
