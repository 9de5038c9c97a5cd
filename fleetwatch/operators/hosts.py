"""Host discovery and host-level audits.

A host is in the day's production fleet when one of its ``uptime``
documents in that day's index says ``PROD``, compared exactly.  Only the
day's documents count; a chosen host then brings its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions import catalog
from fleetwatch.functions.columns import as_date, lookback_bound, seconds_between, ts_lit
from fleetwatch.operators.documents import documents
from fleetwatch.session import stored

NBSP_TRIM = "[\\s\\u00a0]+"


def _uptime_docs(metric_docs: DataFrame, day=None) -> DataFrame:
    cond = F.col("metricset.name") == catalog.UPTIME_SET
    if day is not None:
        cond = cond & (F.col("event_date") == F.lit(str(as_date(day))).cast("date"))
    return documents(metric_docs, {"aim_of_use": F.col("service.aim_of_use")}, where=cond)


def active_hosts(metric_docs: DataFrame, day) -> DataFrame:
    """Production hosts of a day with their count of qualifying documents."""
    d = _uptime_docs(metric_docs, day).where(F.col("aim_of_use") == catalog.PROD)
    return d.groupBy("hostname").agg(F.count(F.lit(1)).alias("n_docs"))


def production_names(metric_docs: DataFrame, day) -> DataFrame:
    """The names of :func:`active_hosts` as a stored table, for runs that use them in several steps."""
    return stored(active_hosts(metric_docs, day).select("hostname"), "production-hosts")


def active_hosts_by_day(metric_docs: DataFrame) -> DataFrame:
    """active_hosts for every day at once: (event_date, hostname, n_docs)."""
    d = _uptime_docs(metric_docs).where(F.col("aim_of_use") == catalog.PROD)
    return d.groupBy("event_date", "hostname").agg(F.count(F.lit(1)).alias("n_docs"))


def fleet_size(metric_docs: DataFrame) -> DataFrame:
    """Per daily index: discovered production hosts and all reporting hosts."""
    d = documents(metric_docs, {"aim_of_use": F.col("service.aim_of_use")})
    prod = (F.col("metricset") == catalog.UPTIME_SET) & (F.col("aim_of_use") == catalog.PROD)
    return d.groupBy("event_date").agg(
        F.count_distinct(F.when(prod, F.col("hostname"))).alias("n_hosts"),
        F.count_distinct("hostname").alias("n_reporting"))


def host_cap(active: DataFrame, n: int | None = catalog.HOST_CAP) -> DataFrame:
    """The ``n`` hosts with the most production uptime documents, ties by name."""
    if n is not None:
        active = top_hosts(active, n)
    w = Window.orderBy(F.col("n_docs").desc(), F.col("hostname").asc())
    return active.select("hostname", "n_docs", F.row_number().over(w).alias("rank"))


def top_hosts(active: DataFrame, n: int) -> DataFrame:
    """Host cap without a single-partition window: the ``n`` best by a global
    top-k, which Spark computes with a per-partition heap."""
    return active.orderBy(F.col("n_docs").desc(), F.col("hostname").asc()).limit(n)


def silent_hosts(metric_docs: DataFrame, as_of, days: int = catalog.TRAIN_LOOKBACK_DAYS) -> DataFrame:
    """Hosts with recent data that the day's run skips, and why."""
    day = as_date(as_of)
    bound = lookback_bound(as_of, days=days)
    d = documents(metric_docs, {"aim_of_use": F.col("service.aim_of_use")})
    uptime = F.col("metricset") == catalog.UPTIME_SET
    recent = F.col("metricset").isin(*catalog.FEATURE_SETS) & (F.col("ts") >= ts_lit(bound))
    today = F.col("event_date") == F.lit(str(day)).cast("date")
    prod = F.coalesce(uptime & (F.col("aim_of_use") == catalog.PROD), F.lit(False))
    seen = d.groupBy("hostname").agg(
        F.max(F.when(recent, F.col("ts"))).alias("last_seen"), F.max(F.when(today, prod)).alias("_prod"),
        F.max_by("aim_of_use", F.when(uptime, F.struct("ts", "sample_id"))).alias("last_purpose"))
    return seen.where(F.col("last_seen").isNotNull() & ~F.coalesce(F.col("_prod"), F.lit(False))).select(
        "hostname", "last_seen", F.when(F.col("_prod").isNull(), "silent").otherwise("not_prod").alias("reason"),
        "last_purpose")


def host_purpose_changes(metric_docs: DataFrame) -> DataFrame:
    """Purposes each host declares per day, and whether they changed."""
    d = _uptime_docs(metric_docs)
    per_day = d.groupBy("hostname", "event_date").agg(
        F.array_sort(F.collect_set(F.coalesce(F.col("aim_of_use"), F.lit("null")))).alias("purposes"))
    w = Window.partitionBy("hostname").orderBy("event_date")
    prev = F.lag("purposes").over(w)
    return per_day.select(
        "hostname", "event_date", "purposes",
        F.array_contains("purposes", catalog.PROD).alias("is_prod"),
        F.when(prev.isNull(), F.lit(False)).otherwise(prev != F.col("purposes")).alias("changed"))


def shared_host_names(metric_docs: DataFrame, tolerance_s: float = 60.0) -> DataFrame:
    """Host names under which several machines report, one row per host.

    Every ``uptime`` document tells when its machine booted.  A single machine
    never returns to an older boot, so a document conflicts when one of a strictly
    earlier time has a boot more than ``tolerance_s`` later.  Documents stamped
    more than ``tolerance_s`` after their arrival have a wrong clock and are left out.

    A cloned name may hold most documents, so the latest boot so far is carried
    from day to day: days are sorted by themselves, and only one row per host
    and day is brought together.
    """
    up = documents(metric_docs, {"up": F.col("system.uptime.duration.ms")}, where=F.col("metricset.name") == catalog.UPTIME_SET)
    boots = up.where(F.col("up").isNotNull() & (seconds_between(F.col("ts"), F.col("ingested_at")) <= tolerance_s)).select(
        "hostname", F.to_date("ts").alias("day"), F.unix_micros("ts").alias("at"), "ts",
        (F.unix_micros("ts") - 1000 * F.col("up")).alias("boot"))
    by_day = Window.partitionBy("hostname").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = boots.groupBy("hostname", "day").agg(F.max("boot").alias("latest")).select(
        "hostname", "day", F.max("latest").over(by_day).alias("before"))
    # by value, so that documents of the same instant don't count as earlier
    earlier = Window.partitionBy("hostname", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    judged = boots.withColumn("today", F.max("boot").over(earlier)).join(carried, ["hostname", "day"])
    conflict = F.coalesce(F.greatest("today", "before") - F.col("boot") > int(tolerance_s * 1e6), F.lit(False))
    return judged.groupBy("hostname").agg(
        F.count("*").alias("n_docs"), F.count_if(conflict).alias("n_conflicts"),
        F.min(F.when(conflict, F.col("ts"))).alias("first_conflict")).withColumn("is_shared", F.col("n_conflicts") > 0)


def host_name_clashes(metric_docs: DataFrame) -> DataFrame:
    """Pairs of host names that an unanchored match or a case-blind store
    would confuse.

    Substring pairs come from an equi-join: every substring of each name whose
    length equals the length of some host name is matched against the names
    themselves, so no pair of names is enumerated blindly.
    """
    names = documents(metric_docs).select("hostname").distinct().withColumnRenamed("hostname", "name")
    lengths = names.select(F.length("name").alias("len")).distinct()
    others = names.withColumnRenamed("name", "other").withColumn("_olen", F.length("other"))
    shorter = others.select("other", "_olen", F.explode(
        F.sequence(F.lit(1), F.greatest(F.col("_olen") - 1, F.lit(1)))).alias("len"))
    shorter = shorter.where(F.col("len") < F.col("_olen")).join(lengths, "len")
    subs = (shorter
            .select("other", "len", F.explode(F.sequence(F.lit(1), F.col("_olen") - F.col("len") + 1)).alias("pos"))
            .select("other", F.substring("other", F.col("pos"), F.col("len")).alias("name"))
            .distinct())
    substring_pairs = subs.join(names, "name").select("name", "other", F.lit("substring").alias("kind"))
    norm = F.lower(F.regexp_replace(F.regexp_replace("name", "^" + NBSP_TRIM, ""), NBSP_TRIM + "$", ""))
    keyed = names.withColumn("_k", norm)
    case_pairs = (keyed.alias("a").join(keyed.alias("b"), F.col("a._k") == F.col("b._k"))
                  .where(F.col("a.name") != F.col("b.name"))
                  .select(F.col("a.name").alias("name"), F.col("b.name").alias("other"),
                          F.lit("case_or_space").alias("kind")))
    only_sub = substring_pairs.join(case_pairs.select("name", "other"), ["name", "other"], "left_anti")
    return case_pairs.unionByName(only_sub)
