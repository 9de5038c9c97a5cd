"""Reusable column expressions.  All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatch.functions import catalog

# Leaf of a document for each dotted feature path.  The agent nests every
# leaf under ``system``; the path maps one-to-one onto struct fields.


def leaf(path: str) -> Column:
    """The nested column for a dotted path such as ``system.load.m1``."""
    parts = path.split(".")
    c = F.col(parts[0])
    for p in parts[1:]:
        c = c.getField(p)
    return c


def is_finite(c: Column) -> Column:
    """True when the value is present, not NaN and not infinite.  NaN sorts after
    infinity, so one comparison tells, and the value is looked up once."""
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))


def at_places(values: str, places: str) -> Column:
    """The values at ascending places of a list; all of them need no picking."""
    picked = F.transform(places, lambda i: F.get(F.col(values), i))
    return F.when(F.size(places) == F.size(values), F.col(values)).otherwise(picked)


def finite_or_null(c: Column) -> Column:
    return F.when(is_finite(c), c)


def minute_of(ts: Column) -> Column:
    """The minute key: event time truncated to the minute (session zone UTC)."""
    return F.date_trunc("minute", ts)


def contamination_of(feature_set: Column) -> Column:
    return (F.when(feature_set.isin(*catalog.SUMMARY_SETS), F.lit(catalog.CONTAMINATION_SUMMARY))
            .otherwise(F.lit(catalog.CONTAMINATION_DEFAULT)))


def short_name_of(feature_set: Column) -> Column:
    return (F.when(feature_set == "socket_summary", F.lit("socket"))
            .when(feature_set == "process_summary", F.lit("process"))
            .otherwise(feature_set))


def index_name_of(day: Column, prefix: str = catalog.SCORE_INDEX_PREFIX) -> Column:
    """Daily index name: prefix plus the date as YYYY.MM.DD."""
    return F.concat(F.lit(prefix), F.date_format(day, "yyyy.MM.dd"))


def index_date_of(index_name: Column) -> Column:
    """The date encoded in the YYYY.MM.DD suffix of a daily index name."""
    return F.to_date(F.regexp_extract(index_name, r"(\d{4}\.\d{2}\.\d{2})$", 1), "yyyy.MM.dd")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microseconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def ts_lit(value) -> Column:
    """A UTC timestamp literal from a string or datetime."""
    return F.lit(as_timestamp(value)).cast("timestamp")


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        v = value
    elif isinstance(value, dt.date):
        v = dt.datetime(value.year, value.month, value.day)
    else:
        v = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return v.astimezone(dt.timezone.utc)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return as_timestamp(value).date()
    if isinstance(value, dt.date):
        return value
    s = str(value)
    if len(s) <= 10:
        return dt.date.fromisoformat(s)
    return as_timestamp(s).date()


def lookback_bound(as_of, days: int | None = None, minutes: int | None = None) -> dt.datetime:
    """Inclusive lower bound of a lookback: ``as_of`` minus the lookback,
    truncated to the day for a day lookback and to the minute otherwise."""
    t = as_timestamp(as_of)
    if days is not None:
        b = t - dt.timedelta(days=days)
        return b.replace(hour=0, minute=0, second=0, microsecond=0)
    if minutes is not None:
        b = t - dt.timedelta(minutes=minutes)
        return b.replace(second=0, microsecond=0)
    raise ValueError("give days or minutes")
