"""Documents, caps and stores on small hand-made inputs: repeats, replays and empty passes."""

import datetime as dt

from pyspark.sql import functions as F

from fleetwatch.functions import catalog
from fleetwatch.operators import documents, hosts, reports, series
from fleetwatch.sources.store import LoadedTable, VersionedTable

DOCS = ("sample_id string, event_time timestamp, beat struct<hostname: string>, metricset struct<name: string>, "
        "service struct<aim_of_use: string>, ingested_at timestamp, event_date date")


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 11, day, hour, minute, tzinfo=dt.timezone.utc)


def doc(sample, host, name, when, arrived, purpose=None):
    return sample, when, (host,), (name,), (purpose,), arrived, when.date()


def test_a_document_is_its_first_copy_even_when_filtered(spark):
    rows = [doc("a", "h", "uptime", at(29), at(29, 1), "PROD"), doc("a", "h", "uptime", at(30), at(30, 1), "PROD"),
            doc("b", "h", "uptime", at(30), at(30, 1), "PROD"), doc("b", "h", "uptime", at(30), at(30, 2), "PROD"),
            doc("c", "g", "uptime", at(30), at(30, 1), "TEST"), doc("c", "g", "uptime", at(30), at(30, 2), "PROD")]
    docs = spark.createDataFrame(rows, DOCS)
    assert [r["sample_id"] for r in documents.daily_scan(docs, "2026-11-30").orderBy("sample_id").collect()] == ["b", "c"]
    assert [tuple(r) for r in hosts.active_hosts(docs, "2026-11-30").collect()] == [("h", 1)]


def test_silent_hosts(spark):
    rows = [doc("1", "prod", "cpu", at(29), at(29, 1)), doc("2", "prod", "uptime", at(30), at(30, 1), "PROD"),
            doc("3", "gone", "cpu", at(28), at(28, 1)), doc("4", "gone", "uptime", at(28), at(28, 1), "PROD"),
            doc("5", "unnamed", "load", at(29), at(29, 1)), doc("6", "unnamed", "uptime", at(30), at(30, 1)),
            doc("7", "mute", "uptime", at(30), at(30, 1), "TEST")]
    found = hosts.silent_hosts(spark.createDataFrame(rows, DOCS), at(30, 12)).orderBy("hostname").collect()
    assert [(r["hostname"], r["last_seen"].day, r["reason"], r["last_purpose"]) for r in found] == [
        ("gone", 28, "silent", "PROD"), ("unnamed", 29, "not_prod", None)]


def test_cap_loss(spark):
    docs = spark.createDataFrame([doc(str(i), "h", "cpu", at(20 + i), at(20 + i, 1)) for i in range(5)], DOCS)
    row = series.cap_loss(docs, at(30), cap=2).first()
    assert (row["n_docs"], row["n_cut"], row["last_kept"].day, row["last_seen"].day) == (5, 3, 21, 24)
    assert series.cap_loss(docs, at(30), cap=None).first()["n_cut"] == 0
    assert series.series_cap(docs, at(30), cap=2).count() == 2


def test_an_empty_version_is_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    empty = spark.createDataFrame([], "a long, day date")
    table.write(empty, partition_by=["day"])
    assert table.read().count() == 0 and table.read().schema["a"].dataType == empty.schema["a"].dataType


def test_fleet_overview(spark):
    labels = ", ".join(f"{s}_label int" for s in catalog.MODEL_SETS)
    samples = spark.createDataFrame([("a", at(29)), ("a", at(30)), ("b", at(28))], "hostname string, ts timestamp")
    active = spark.createDataFrame([("a", 1), ("new", 1)], "hostname string, n_docs long")
    scores = spark.createDataFrame([("a", at(29), 1, -1, 1, 1, 1, -1), ("a", at(28), 1, 1, 1, None, 1, 1)],
                                   f"hostname string, event_time timestamp, {labels}")
    alerts = spark.createDataFrame([("c", -0.2), ("c", -0.4), (None, -0.9)], "hostname string, score double")
    found = reports.fleet_overview(samples, active, scores, alerts).orderBy("hostname").collect()
    assert [(r["hostname"], r["is_active"], r["n_scored"], r["n_anomalous"], r["n_alerts"], r["worst_score"]) for r in found] == [
        ("a", True, 2, 1, 0, None), ("b", False, 0, 0, 0, None), ("c", False, 0, 0, 2, -0.4), ("new", True, 0, 0, 0, None)]
    assert found[0]["last_sample"].day == 30 and found[0]["last_scored"].day == 29


def test_a_load_looks_at_few_ids_of_other_loads(spark, tmp_path):
    table = LoadedTable(spark, str(tmp_path), "sample_id string, event_date date")

    def rows(first, last):
        return spark.range(first, last).select(F.concat(F.lit("id-"), "id").alias("sample_id"), F.lit("2026-11-01").cast("date").alias("event_date"))

    table.write(rows(0, 20_000), "old")
    new = rows(19_900, 20_100)
    looked_at = {r["sample_id"] for r in table.held(new, "new").collect()}
    assert {f"id-{i}" for i in range(19_900, 20_000)} <= looked_at and len(looked_at) < 150
    assert {r["sample_id"] for r in table.unseen(new, "new").collect()} == {f"id-{i}" for i in range(20_000, 20_100)}


def test_a_commit_starts_no_python_worker(spark, tmp_path, monkeypatch):
    table, rows = VersionedTable(spark, str(tmp_path)), spark.range(3)
    made, create = [], type(spark).createDataFrame
    monkeypatch.setattr(type(spark), "createDataFrame", lambda self, data, *a, **k: made.extend(data) or create(self, data, *a, **k))
    assert [table.write(rows), table.write(rows.where("id > 0"))] == [0, 1] and made == []
    assert table.read(0).count() == 3 and table.read().count() == 2
