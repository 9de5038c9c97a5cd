"""Hourly rollups over several loads, and names shared by machines, on made-up documents."""

import datetime as dt

from fleetwatch.operators import hosts
from fleetwatch.sources.landing import DocumentStore
from fleetwatch.sources.rollup import HourlyRollup
from tests.fleet import at, document, frame


def load_doc(sample_id, when, m1, arrived=None):
    return document(sample_id, "web1", "load", when, {"load": {"m1": m1, "m5": float("nan"), "m15": None}}, arrived=arrived)


def test_late_documents_correct_their_hour(spark, tmp_path):
    first = [load_doc("a", at(3, 10, 5), 1.0), load_doc("b", at(3, 10, 50), 3.0), load_doc("c", at(3, 11), 7.0)]
    # one document is late, one comes again
    second = [load_doc("d", at(3, 10, 20), 8.0, arrived=at(4)), load_doc("b", at(3, 10, 50), 3.0, arrived=at(4))]
    store, rollup = DocumentStore(spark, str(tmp_path / "docs")), HourlyRollup(spark, str(tmp_path / "rollup"))

    def take(docs, name):
        store.load(frame(spark, docs), name)
        rollup.load(store.read().where(f"load = '{name}'"), name)
        return {r["hour"].hour: (r["n"], r["min_value"], r["avg_value"], r["max_value"]) for r in rollup.read().collect()
                if r["feature"] == "system.load.m1"}

    before = take(first, "day3")
    assert sorted(before.values()) == [(1, 7.0, 7.0, 7.0), (2, 1.0, 2.0, 3.0)]
    after = take(second, "day4")
    assert sorted(after.values()) == [(1, 7.0, 7.0, 7.0), (3, 1.0, 4.0, 8.0)]
    assert take(second, "day4") == after
    assert rollup.read().count() == 2  # values that are null or not a number have no rows


def test_shared_host_names(spark):
    def up(host, when, minutes, arrived=None):
        return document(f"{host}{when}{minutes}", host, "uptime", when, {"uptime": {"duration": {"ms": minutes * 60_000}}}, arrived=arrived)

    docs = [up("one", at(3, 10), 600), up("one", at(3, 11), 5), up("one", at(4, 11), 1445),  # reboots once
            up("two", at(3, 10), 10), up("two", at(4, 10), 5000), up("two", at(4, 10), 3), up("two", at(4, 11), 5060),
            up("fast", at(3, 10), 10, arrived=at(3, 9)), document("x", "none", "uptime", at(3))]
    got = {r["hostname"]: r for r in hosts.shared_host_names(frame(spark, docs + docs)).collect()}
    assert set(got) == {"one", "two"}
    assert (got["one"]["n_docs"], got["one"]["n_conflicts"], got["one"]["first_conflict"], got["one"]["is_shared"]) == (3, 0, None, False)
    assert (got["two"]["n_docs"], got["two"]["n_conflicts"], got["two"]["is_shared"]) == (4, 2, True)
    assert got["two"]["first_conflict"].astimezone(dt.timezone.utc) == at(4, 10)
