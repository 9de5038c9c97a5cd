"""Document-level operators: keep each document once, flatten, project,
filter by host, set and time.

The store may hold a document several times (re-deliveries share a
``sample_id``).  :func:`documents` keeps the copy with the earliest
``ingested_at``.  Few documents are delivered again, so it first counts hashed
ids to find those, and only their rows are moved and compared; the others stay
where the scan reads them.  Documents read from the document store are there
once and are taken as they are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions import catalog
from fleetwatch.functions.columns import as_timestamp, leaf, lookback_bound, minute_of, ts_lit
from fleetwatch.session import stored

#: Columns of the document store: the load a document came with, and the day of its
#: event time, by which its files can be told apart.
LOADED, EVENT_DAY = "load", "event_day"

#: Column of :func:`marked` documents.
AGAIN = "again"

#: Places in the bitmap of ids that stand in several rows, kept as words of 64 bits.
ID_BITS = 2 ** 26


def _base() -> dict[str, Column]:
    return {
        "hostname": F.col("beat.hostname"),
        "metricset": F.col("metricset.name"),
        "ts": F.col("event_time"),
        "event_date": F.col("event_date"),
        "ingested_at": F.col("ingested_at"),
    }


def set_values(feature_set: str) -> Column:
    """Full-width feature vector of one set, as doubles in model order.
    A null leaf (or a null branch) is a null element; NaN stays NaN."""
    return F.array(*[leaf(p).cast("double") for p in catalog.SET_FEATURES[feature_set]])


def values_of_any_set(metricset: Column | None = None) -> Column:
    """The feature vector for whichever of the five sets a document belongs to."""
    if metricset is None:
        metricset = F.col("metricset.name")
    expr = None
    for s in catalog.FEATURE_SETS:
        expr = (F.when(metricset == s, set_values(s)) if expr is None
                else expr.when(metricset == s, set_values(s)))
    return expr


def set_names(feature_set: Column) -> Column:
    """Full list of feature names of the set in a column (literal arrays)."""
    expr = None
    for s in catalog.FEATURE_SETS + (catalog.JOINT_SET,):
        names = catalog.ALL_FEATURES if s == catalog.JOINT_SET else catalog.SET_FEATURES[s]
        lit = F.array(*[F.lit(n) for n in names])
        expr = F.when(feature_set == s, lit) if expr is None else expr.when(feature_set == s, lit)
    return expr


def first_copies(rows: DataFrame) -> DataFrame:
    """Of the rows that share a ``sample_id``, the one with the earliest
    ``ingested_at``, with all its columns."""
    rest = [c for c in rows.columns if c != "sample_id"]
    picked = rows.groupBy("sample_id").agg(F.min_by(F.struct(*rest), F.col("ingested_at")).alias("d"))
    return picked.select("sample_id", *[F.col("d").getField(n).alias(n) for n in rest]).select(*rows.columns)


def repeated_ids(rows: DataFrame) -> DataFrame:
    """A bitmap of the ids that stand in several rows, as its words (``_word``,
    ``_bits``) that aren't empty.  Ids whose hash has the same place as one of these
    are in it too."""
    hashed = rows.groupBy(F.xxhash64("sample_id").alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    word, bit = _place(F.col("_hash"))
    return hashed.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))


def _place(hashed: Column) -> tuple[Column, Column]:
    """Word and bit of a hashed id in the bitmap."""
    place = F.pmod(hashed, F.lit(ID_BITS))
    return F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")


def marked(metric_docs: DataFrame, keep: bool = False) -> DataFrame:
    """Documents with the column ``again``, which is false in rows that are surely the
    only one with their id.  Finding repeated ids goes over the whole table, so a job
    that reads it in several steps marks it once, with ``keep``, and passes it on."""
    if AGAIN in metric_docs.columns:
        return metric_docs
    if LOADED in metric_docs.columns:
        return metric_docs.withColumn(AGAIN, F.lit(False))
    repeated = repeated_ids(metric_docs)
    word, bit = _place(F.xxhash64("sample_id"))
    found = metric_docs.join(F.broadcast(stored(repeated, "repeated-ids") if keep else repeated), word == F.col("_word"), "left")
    return found.select(*metric_docs.columns, (F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False)) | F.col("ingested_at").isNull()).alias(AGAIN))


def arrivals(metric_docs: DataFrame, extra: dict[str, Column] | None = None, keep_null_host: bool = False,
             where: Column | None = None) -> DataFrame:
    """The rows and columns of :func:`documents`, but with every copy, from
    :func:`marked` documents, and whether they come ``again``."""
    cols = _base()
    cols.update(extra or {})
    df = metric_docs
    if where is not None:
        df = df.where(where)
    df = df.select(F.col("sample_id"), *[c.alias(n) for n, c in cols.items()], AGAIN)
    return df if keep_null_host else df.where(F.col("hostname").isNotNull())


def settled(rows: DataFrame, metric_docs: DataFrame, keep_null_host: bool = False) -> DataFrame:
    """Of :func:`arrivals`, or a selection of them, those that no other copy among
    the :func:`marked` documents precedes."""
    once = rows.where(~F.col(AGAIN)).drop(AGAIN)
    if LOADED in metric_docs.columns:
        return once
    copies = metric_docs if keep_null_host else metric_docs.where(F.col("beat.hostname").isNotNull())
    copies = copies.where(AGAIN).select(F.col("sample_id").alias("_id"), F.col("ingested_at").alias("_at"))
    picked = first_copies(rows.where(AGAIN).drop(AGAIN))
    return once.unionByName(picked.join(copies, (F.col("sample_id") == F.col("_id")) & (F.col("_at") < F.col("ingested_at")), "left_anti"))


def documents(metric_docs: DataFrame, extra: dict[str, Column] | None = None,
              keep_null_host: bool = False, where: Column | None = None) -> DataFrame:
    """One row per distinct ``sample_id``: the copy with the earliest ``ingested_at``.

    Columns: sample_id, hostname, metricset, ts, event_date, ingested_at and
    the ``extra`` named columns.  ``where`` selects among these documents.  It
    is applied in the scan, and a row that passes it stays only if no copy of
    its document arrived earlier.  Rows whose id stands nowhere else need no
    such search, nor do documents from the store.
    """
    docs = marked(metric_docs)
    return settled(arrivals(docs, extra, keep_null_host, where), docs, keep_null_host)


def metric_scan(metric_docs: DataFrame) -> DataFrame:
    """Every document once, flattened: identifying fields and the 28 leaves."""
    flat = {
        "aim_of_use": F.col("service.aim_of_use"),
        "cpu_user_pct": leaf("system.cpu.user.pct"),
        "cpu_system_pct": leaf("system.cpu.system.pct"),
        "cpu_iowait_pct": leaf("system.cpu.iowait.pct"),
        "cpu_idle_pct": leaf("system.cpu.idle.pct"),
        "cpu_nice_pct": leaf("system.cpu.nice.pct"),
        "cpu_irq_pct": leaf("system.cpu.irq.pct"),
        "cpu_softirq_pct": leaf("system.cpu.softirq.pct"),
        "cpu_steal_pct": leaf("system.cpu.steal.pct"),
        "cpu_total_pct": leaf("system.cpu.total.pct"),
        "memory_actual_free": leaf("system.memory.actual.free"),
        "memory_swap_used_pct": leaf("system.memory.swap.used.pct"),
        "memory_hugepages_used_pct": leaf("system.memory.hugepages.used.pct"),
        "load_1": leaf("system.load.m1"),
        "load_5": leaf("system.load.m5"),
        "load_15": leaf("system.load.m15"),
        "socket_tcp_listening": leaf("system.socket.summary.tcp.all.listening"),
        "socket_tcp_established": leaf("system.socket.summary.tcp.all.established"),
        "socket_tcp_close_wait": leaf("system.socket.summary.tcp.all.close_wait"),
        "socket_tcp_time_wait": leaf("system.socket.summary.tcp.all.time_wait"),
        "socket_tcp_count": leaf("system.socket.summary.tcp.all.count"),
        "socket_all_count": leaf("system.socket.summary.all.count"),
        "process_running": leaf("system.process.summary.running"),
        "process_sleeping": leaf("system.process.summary.sleeping"),
        "process_stopped": leaf("system.process.summary.stopped"),
        "process_zombie": leaf("system.process.summary.zombie"),
        "process_idle": leaf("system.process.summary.idle"),
        "process_dead": leaf("system.process.summary.dead"),
        "process_total": leaf("system.process.summary.total"),
    }
    d = documents(metric_docs, flat)
    return d.select("sample_id", "hostname", "metricset", "ts", "event_date", "ingested_at",
                    *flat.keys())


def daily_scan(metric_docs: DataFrame, day) -> DataFrame:
    """Documents filed under one daily index (``event_date = day``), any set.
    The date predicate is pushed to the scan; on a table partitioned by
    ``event_date`` it prunes whole partitions."""
    d = documents(metric_docs, {"aim_of_use": F.col("service.aim_of_use")},
                  where=F.col("event_date") == F.lit(str(day)).cast("date"))
    return d.select("sample_id", "hostname", "metricset", "ts", "aim_of_use")


def feature_projection(metric_docs: DataFrame, feature_set: str) -> DataFrame:
    """Each document of one set as a full-width feature vector in model order."""
    if feature_set not in catalog.FEATURE_SETS:
        raise ValueError(f"unknown metric set {feature_set!r}")
    d = documents(metric_docs, {"features": set_values(feature_set)},
                  where=F.col("metricset.name") == feature_set)
    return d.select("sample_id", "hostname", F.lit(feature_set).alias("feature_set"), "ts",
                    minute_of(F.col("ts")).alias("minute"), "features")


def host_set_filter(metric_docs: DataFrame, hosts: Iterable[str], sets: Iterable[str]) -> DataFrame:
    """Documents of the given hosts and metric sets, matched exactly."""
    hosts, sets = list(hosts), list(sets)
    if not hosts or not sets:
        cond = F.lit(False)
    else:
        cond = F.col("beat.hostname").isin(hosts) & F.col("metricset.name").isin(sets)
    d = documents(metric_docs, where=cond)
    return d.select("sample_id", "hostname", "metricset", "ts")


def in_window(metric_docs: DataFrame, as_of, days: int | None = None, minutes: int | None = None,
              until=None) -> Column:
    """``event_time`` at or after the rounded lookback bound and, if given,
    before ``until``.  Of the document store only the files of these days are read."""
    bound = lookback_bound(as_of, days=days, minutes=minutes)
    by_day = EVENT_DAY in metric_docs.columns
    cond = F.col("event_time") >= ts_lit(bound)
    if by_day:
        cond = cond & (F.col(EVENT_DAY) >= F.lit(bound.date()))
    if until is not None:
        until = as_timestamp(until)
        cond = cond & (F.col("event_time") < ts_lit(until))
        if by_day:
            cond = cond & (F.col(EVENT_DAY) <= F.lit(until.date()))
    return cond


def lookback_filter(metric_docs: DataFrame, as_of, days: int | None = None,
                    minutes: int | None = None, until=None) -> DataFrame:
    d = documents(metric_docs, where=in_window(metric_docs, as_of, days, minutes, until))
    return d.select("sample_id", "hostname", "metricset", "ts")
