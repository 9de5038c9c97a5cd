"""The document store: whole documents, each once, and jobs that read single days of it."""

import datetime as dt

import pytest

from fleetwatch import jobs
from fleetwatch.sources import schemas, tables
from fleetwatch.sources.landing import DocumentStore, load_report, verdicts
from tests.frames import assert_same


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 11, day, hour, minute, tzinfo=dt.timezone.utc)


def arrivals(spark, *rows):
    """Documents (id, host, event time, arrival, filed under day) with a load average in them."""
    docs = [{"sample_id": i, "event_time": when, "beat": {"hostname": host}, "metricset": {"name": "load"},
             "system": {"load": {"m1": 1.5}}, "tags": ["a"], "ingested_at": arrived, "event_date": dt.date(2026, 11, day)}
            for i, host, when, arrived, day in rows]
    return spark.createDataFrame(docs, schemas.METRIC_DOCS)


def test_each_document_is_stored_once_whatever_day_its_copies_are_filed_under(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path))
    first = arrivals(spark, ("a", "h", at(1), at(1, 1), 1), ("a", "h", at(1), at(1, 2), 1), ("b", "  ", at(1), at(1, 1), 1),
                     ("c", "h", at(3), at(1, 1), 3), ("d", None, at(1), at(1, 1), 1))
    second = arrivals(spark, ("a", "h", at(2), at(2), 2), ("b", "h", at(2), at(2), 2), ("e", "h", at(2), at(2, 0, 1), 2))
    reports = [load_report(docs, store.load(docs, name)).orderBy("event_date").collect()
               for docs, name in ((first, "1"), (second, "2"), (second, "2"), (first, "1"))]
    found = [[(r["event_date"].day, r["n_rows"], r["n_stored"], r["n_quarantined"], r["n_repeats"]) for r in rep] for rep in reports]
    assert found[0] == found[3] == [(1, 4, 1, 2, 1), (3, 1, 0, 1, 0)]
    assert found[1] == found[2] == [(2, 3, 1, 0, 2)]
    assert sorted((r["sample_id"], r["verdict"]) for r in store.quarantined().collect()) == [("b", "no_host"), ("c", "future"), ("d", "no_host")]
    whole = store.read().orderBy("sample_id").select(*schemas.METRIC_DOCS.names).collect()
    want = first.unionByName(second).where("sample_id in ('a', 'e') and ingested_at in ('2026-11-01 01:00:00', '2026-11-02 00:01:00')")
    assert whole == want.orderBy("sample_id").collect()
    assert verdicts(store.everything()).count() == 5


def scans(frame) -> list[str]:
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    physical = frame._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Relation") == physical.count("FileScan")
    return [line for line in physical.splitlines() if "FileScan" in line]


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    """A data folder with a document store, and one with the accepted documents as raw arrivals."""
    folder, raw = str(tmp_path_factory.mktemp("landed")), str(tmp_path_factory.mktemp("raw"))
    docs = tables.read_metric_docs(spark, tables.table_path(sf0001, "metric_docs"))
    store = DocumentStore(spark, tables.store_path(folder))
    store.load(docs.where("ingested_at < '2026-11-20'"), "old")
    store.load(docs.where("ingested_at >= '2026-11-20'"), "new")
    bad = store.quarantined().select("sample_id")
    docs.join(bad, "sample_id", "left_anti").select(*docs.columns).write.parquet(tables.table_path(raw, "metric_docs"))
    return folder, raw


@pytest.mark.parametrize("name", ["metric_scan", "clean_samples", "active_hosts", "daily_scan", "lookback_filter", "silent_hosts"])
def test_jobs_return_the_same_from_the_store(spark, landed, name):
    stored, raw = (getattr(jobs, name)(spark, folder).toPandas() for folder in landed)
    assert len(raw)
    assert_same(stored, raw)


def test_one_day_and_a_few_minutes_are_one_scan_of_their_days(spark, landed):
    day = scans(jobs.daily_scan(spark, landed[0]))
    assert len(day) == 1 and "PartitionFilters: [" in day[0] and "event_date" in day[0].split("PartitionFilters: [")[1].split("]")[0]
    from fleetwatch.operators import documents
    window = scans(documents.lookback_filter(jobs._docs(spark, landed[0]), at(30, 12), minutes=5))
    assert len(window) == 1 and "event_day" in window[0].split("PartitionFilters: [")[1].split("]")[0]
