"""Series operators: a series is the documents of one (host, metric set).

:func:`samples` is the feature extraction every model step starts from:
lookback window, oldest-rows cap, then complete rows only.  A feature that a
series never reports is left out of that series instead of deleting all of
its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions import catalog
from fleetwatch.functions.columns import at_places, is_finite, minute_of, seconds_between
from fleetwatch.operators.documents import arrivals, documents, in_window, marked, set_names, settled, values_of_any_set
from fleetwatch.session import stored

SERIES = ["hostname", "feature_set"]


def in_sets(metric_docs: DataFrame, as_of, days: int | None = None, minutes: int | None = None, until=None,
            hosts: Iterable[str] | None = None) -> Column:
    """Whether a document belongs to one of the five metric sets and to a window."""
    cond = F.col("metricset.name").isin(*catalog.FEATURE_SETS)
    if as_of is not None:
        cond = cond & in_window(metric_docs, as_of, days, minutes, until)
    if hosts is not None:
        cond = cond & F.col("beat.hostname").isin(list(hosts))
    return cond


def set_documents(metric_docs: DataFrame, as_of, days: int | None = None, minutes: int | None = None, until=None,
                  hosts: Iterable[str] | None = None, with_values: bool = True) -> DataFrame:
    """Documents of the five metric sets in a window, with their full-width
    ``values``, complete or not."""
    extra = {"values": values_of_any_set()} if with_values else {}
    d = documents(metric_docs, extra, where=in_sets(metric_docs, as_of, days, minutes, until, hosts))
    return d.withColumnRenamed("metricset", "feature_set")


def crowded_series(rows: DataFrame, cap: int, surely: Column | None = None) -> DataFrame:
    """The series that may hold more than ``cap`` rows, with the hour (``_full``) in
    which they reach ``cap`` rows that ``surely`` count, all by default."""
    hours = rows.groupBy(*SERIES, F.date_trunc("hour", F.col("ts")).alias("_hour")).agg(
        F.count_if(F.lit(True) if surely is None else surely).alias("_n"), F.count(F.lit(1)).alias("_all"))
    so_far = F.sum("_n").over(Window.partitionBy(*SERIES).orderBy("_hour"))
    series = hours.withColumn("_n", so_far).groupBy(*SERIES).agg(
        F.min(F.when(F.col("_n") >= cap, F.col("_hour"))).alias("_full"), F.sum("_all").alias("_all"))
    return series.where(F.col("_all") >= cap).select(*SERIES, "_full", F.lit(True).alias("crowded"))


def _until_full(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """Rows up to the hour in which their series is full, and whether it is ``crowded``."""
    near = F.coalesce(F.date_trunc("hour", F.col("ts")) <= F.col("_full"), F.lit(True))
    return rows.join(F.broadcast(crowded), SERIES, "left").where(near).select(
        *rows.columns, F.coalesce("crowded", F.lit(False)).alias("crowded"))


def until_full(rows: DataFrame, counted: DataFrame, cap: int) -> DataFrame:
    """Rows up to the hour in which their series reaches ``cap`` rows of ``counted``."""
    return _until_full(rows, crowded_series(counted, cap)).drop("crowded")


def oldest_per_series(rows: DataFrame, cap: int | None) -> DataFrame:
    """Keep the ``cap`` oldest rows of each series by (ts, sample_id) and add
    their 1-based ``rank``.

    Rows are first counted per series and hour.  Those after the hour in which a
    series reaches its cap are left out where they are read, so at most ``cap``
    rows and those of one hour are moved and sorted per series, however long it is.
    """
    return _ranked(rows if cap is None else until_full(rows, rows, cap), cap)


def _ranked(rows: DataFrame, cap: int | None) -> DataFrame:
    w = Window.partitionBy(*SERIES).orderBy("ts", "sample_id")
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked if cap is None else ranked.where(F.col("rank") <= cap)


def series_cap(metric_docs: DataFrame, as_of, days: int = catalog.TRAIN_LOOKBACK_DAYS,
               cap: int | None = catalog.SERIES_CAP, until=None,
               hosts: Iterable[str] | None = None, with_values: bool = False) -> DataFrame:
    """The oldest ``cap`` documents of each (host, set) in the lookback window."""
    d = set_documents(metric_docs, as_of, days, None, until, hosts, with_values)
    return oldest_per_series(d, cap)


def cap_loss(metric_docs: DataFrame, as_of, days: int = catalog.TRAIN_LOOKBACK_DAYS,
             cap: int | None = catalog.SERIES_CAP, until=None) -> DataFrame:
    """Per series, how many of its newest documents the cap cuts, and the times
    of the newest document kept and of the newest there is."""
    d = set_documents(metric_docs, as_of, days, None, until, None, with_values=False).select(*SERIES, "sample_id", "ts")
    seen = d.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_docs"), F.max("ts").alias("last_seen"))
    if cap is None:
        return seen.select(*SERIES, "n_docs", F.lit(0).cast("long").alias("n_cut"), F.col("last_seen").alias("last_kept"),
                           "last_seen")
    kept = oldest_per_series(d, cap).groupBy(*SERIES).agg(F.max("ts").alias("last_kept"))
    return seen.join(kept, SERIES, "left").select(
        *SERIES, "n_docs", F.greatest(F.col("n_docs") - cap, F.lit(0)).cast("long").alias("n_cut"), "last_kept", "last_seen")


def samples(metric_docs: DataFrame, as_of, days: int | None = catalog.TRAIN_LOOKBACK_DAYS,
            minutes: int | None = None, cap: int | None = catalog.SERIES_CAP, until=None,
            hosts: Iterable[str] | None = None, host_frame: DataFrame | None = None) -> DataFrame:
    """Clean feature rows per (host, set).

    Columns: hostname, feature_set, sample_id, ts, minute, feature_names,
    features (the reported features) and values (the full-width vector, kept
    so that a model trained on other features can still be applied).
    ``host_frame`` (one column ``hostname``) restricts the fleet by a
    semi-join, so the host list is never collected.  The documents are stored
    once read, as several steps go over them.  Only documents that come again and
    those of series longer than the cap are moved and sorted; the others stay as stored.
    """
    metric_docs = marked(metric_docs, keep=True)
    rows = arrivals(metric_docs, {"values": values_of_any_set()},
                    where=in_sets(metric_docs, as_of, days, minutes, until, hosts)).withColumnRenamed("metricset", "feature_set")
    rows = rows.select(*SERIES, "sample_id", "ts", "ingested_at", "values", "again")
    if host_frame is not None:
        rows = rows.join(F.broadcast(host_frame.select("hostname")), "hostname", "left_semi")
    # rows without copies surely count
    rows = rows.withColumn("crowded", F.lit(False)) if cap is None else _until_full(rows, crowded_series(rows, cap, ~F.col("again")))
    docs, apart = stored(rows, "documents"), F.col("again") | F.col("crowded")
    rest = stored(_ranked(settled(docs.where(apart).drop("crowded"), metric_docs), cap).drop("rank"), "capped-documents")
    return clean(docs.where(~apart).select(*rest.columns).unionByName(rest))


def reported_features(rows: DataFrame, width: int) -> DataFrame:
    """Per series, as a stored table: which of the first ``width`` values at least one
    row has finite (``_p0``, ...), with their places and feature names."""
    present = [f"_p{i}" for i in range(width)]
    presence = rows.groupBy(*SERIES).agg(*[F.max(is_finite(F.get(F.col("values"), i))).alias(p) for i, p in enumerate(present)])
    idx = F.array_compact(F.array(*[F.when(F.col(p), F.lit(i)) for i, p in enumerate(present)]))
    found = presence.select("*", idx.alias("_idx"), set_names(F.col("feature_set")).alias("_names")).where(F.size("_idx") > 0)
    return stored(found.select(*SERIES, "_idx", *present, F.transform("_idx", lambda i: F.col("_names")[i]).alias("feature_names")),
                  "reported-features")


def with_features(rows: DataFrame) -> DataFrame:
    """Complete rows, joined with :func:`reported_features`, as samples."""
    return rows.select(*SERIES, "sample_id", "ts", minute_of(F.col("ts")).alias("minute"), "feature_names",
                       at_places("values", "_idx").alias("features"), "values")


def clean(rows: DataFrame) -> DataFrame:
    """Drop rows missing a feature their series reports.  A feature is
    reported when at least one row of the series has a finite value."""
    width = max(map(len, catalog.SET_FEATURES.values()))
    # written out for each place, as functions of a list's elements are slow
    complete = reduce(and_, [~F.coalesce(f"_p{i}", F.lit(False)) | is_finite(F.get(F.col("values"), i)) for i in range(width)])
    return with_features(rows.join(F.broadcast(reported_features(rows, width)), SERIES).where(complete))


def clean_samples(metric_docs: DataFrame, as_of, days: int = catalog.TRAIN_LOOKBACK_DAYS,
                  cap: int | None = catalog.SERIES_CAP, until=None,
                  hosts: Iterable[str] | None = None) -> DataFrame:
    s = samples(metric_docs, as_of, days=days, cap=cap, until=until, hosts=hosts)
    return s.select(*SERIES, "sample_id", "ts", "minute", "feature_names", "features")


def feature_presence(metric_docs: DataFrame, as_of, days: int = catalog.TRAIN_LOOKBACK_DAYS,
                     cap: int | None = catalog.SERIES_CAP, until=None) -> DataFrame:
    """Per series and model feature: rows, nulls, non-finite values, reported."""
    d = set_documents(metric_docs, as_of, days, None, until, None)
    capped = oldest_per_series(d, cap)
    names = set_names(F.col("feature_set"))
    exploded = capped.select(*SERIES, F.posexplode("values").alias("pos", "v")).select(
        *SERIES, names[F.col("pos")].alias("feature"), "v")
    agg = exploded.groupBy(*SERIES, "feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("v").isNull()).alias("n_null"),
        F.count_if(F.col("v").isNotNull() & ~is_finite(F.col("v"))).alias("n_nonfinite"))
    return agg.withColumn("reported", F.col("n_rows") > F.col("n_null") + F.col("n_nonfinite"))


def repeated_minutes(samples_df: DataFrame) -> DataFrame:
    """(host, set, minute) with more than one clean sample."""
    order = F.struct("ts", "sample_id")
    g = samples_df.groupBy(*SERIES, "minute").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.min_by("sample_id", order).alias("first_id"),
        F.max_by("sample_id", order).alias("last_id"))
    return g.where(F.col("n_samples") >= 2)


def series_gaps(metric_docs: DataFrame, as_of, days: int = catalog.TRAIN_LOOKBACK_DAYS,
                gap_minutes: float = 15.0, until=None) -> DataFrame:
    """Silent stretches: consecutive documents of a series more than a gap apart.

    Consecutive pairs are found per (series, UTC day) so that a hot series is
    split over many tasks; the first document of each day is paired with the
    last one of the series' previous non-empty day through a small per-day
    table.
    """
    d = set_documents(metric_docs, as_of, days, None, until, None, with_values=False)
    d = d.select(*SERIES, "sample_id", "ts", F.to_date("ts").alias("_day"))
    w = Window.partitionBy(*SERIES, "_day").orderBy("ts", "sample_id")
    within = d.withColumn("prev_ts", F.lag("ts").over(w))
    days_tbl = d.groupBy(*SERIES, "_day").agg(F.max("ts").alias("_last"))
    wd = Window.partitionBy(*SERIES).orderBy("_day")
    days_tbl = days_tbl.withColumn("_prev_last", F.lag("_last").over(wd)).select(*SERIES, "_day", "_prev_last")
    firsts = within.where(F.col("prev_ts").isNull()).join(days_tbl, [*SERIES, "_day"])
    pairs = (within.where(F.col("prev_ts").isNotNull()).select(*SERIES, "prev_ts", "ts")
             .unionByName(firsts.select(*SERIES, F.col("_prev_last").alias("prev_ts"), "ts")))
    gap_s = seconds_between(F.col("ts"), F.col("prev_ts"))
    return (pairs.where(F.col("prev_ts").isNotNull() & (gap_s > gap_minutes * 60.0))
            .select(*SERIES, F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    gap_s.alias("gap_s")))


def series_apply(samples_df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Run ``func(pdf) -> pdf`` on each clean (host, set) series with pandas.

    Each group is one series, bounded by the series cap.  ``schema`` is the
    output schema; the function may add columns to the frame it receives.
    """
    return samples_df.groupBy(*SERIES).applyInPandas(func, schema)
