"""A small fleet made up for the tests: documents with known feature values."""

import datetime as dt

from fleetwatch.functions import catalog
from fleetwatch.sources import schemas


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 11, day, hour, minute, second, tzinfo=dt.timezone.utc)


def nested(paths, values) -> dict:
    """``system.load.m1`` etc. with their values as nested dicts."""
    out: dict = {}
    for path, value in zip(paths, values):
        here, *rest = path.split(".")[1:]
        spot = out
        while rest:
            spot, here, rest = spot.setdefault(here, {}), rest[0], rest[1:]
        spot[here] = value
    return out


def document(sample_id, host, name, when, system=None, purpose=None, arrived=None, filed=None) -> dict:
    return {"sample_id": sample_id, "event_time": when, "beat": {"hostname": host}, "metricset": {"name": name},
            "service": {"aim_of_use": purpose}, "system": system, "ingested_at": arrived or when + dt.timedelta(seconds=5),
            "event_date": filed or when.date()}


def value(feature_set: str, feature: int, i: int):
    """A value that varies with the sample; the last load feature is constant, and
    memory never reports its second feature (hugepages)."""
    if feature_set == "memory" and feature == 1:
        return None
    if feature_set == "load" and feature == 2:
        return 4.0
    x = (i * 37 + feature * 11) % 23 + 1
    return float(x) if feature_set in ("cpu", "load") or (feature_set == "memory" and feature == 2) else int(x)


def samples(host: str, start: dt.datetime, n: int, sets=catalog.FEATURE_SETS, tag: str = "") -> list[dict]:
    """``n`` minutes with one sample of each set."""
    return [document(f"{host}-{tag}{s}-{i}", host, s, start + dt.timedelta(minutes=i, seconds=k), nested(
        catalog.SET_FEATURES[s], [value(s, f, i) for f in range(len(catalog.SET_FEATURES[s]))]))
        for i in range(n) for k, s in enumerate(sets)]


def uptime(host: str, when: dt.datetime, purpose: str = "PROD") -> dict:
    return document(f"{host}-up-{when:%d%H%M}", host, "uptime", when, purpose=purpose)


def frame(spark, docs: list[dict]):
    return spark.createDataFrame(docs, schemas.METRIC_DOCS)
