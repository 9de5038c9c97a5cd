"""Lists of hosts and folders applied to page addresses through a cascade of
Bloom filters.

A list entry is a host, alone or followed by a path: ``net/``, ``example.net/en/``
or ``ads.example.org``.  It fits the host and all its subdomains, where the page's
path starts with the entry's, folder by folder.  The keys under which the pages of
a corpus could be listed are known, so membership can be made exact: the first
filter holds the listed keys, the second the corpus keys that the first accepts by
mistake, the third the listed keys that the second accepts by mistake, and so on
until a filter makes no mistake.  The cascade takes a few bits a listed key and
travels with the plan, so pages are judged where they lie, without a join.
"""

from __future__ import annotations

from math import ceil, log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.common import save

BLOCK, ALLOW, UNWANTED = "block", "allow", "unwanted"
#: Parts of host names that advertise what no corpus needs.
UNWANTED_WORDS = ("casino", "cheap", "pills", "porn", "spam", "viagra", "xxx")
#: Up to so many keys get a filter large enough to make no mistake, as a rule.
FEW_KEYS = 10_000
#: Most 64-bit words of a filter: 32 MB.  Larger lists are joined instead.
FILTER_WORDS = 2 ** 22

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Lower-case host (with its port, if any); empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def _up_to(n: Column) -> Column:
    return F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def keys_of(host: Column, path: Column, labels: int, folders: int, whole: bool) -> Column:
    """Keys under which a page may be listed, as (host, path) pairs: the last
    1 to ``labels`` labels of its host, each with no path, with the path's
    first 1 to ``folders`` folders and, if asked, with the whole path."""
    parts, steps = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(_up_to(F.least(F.size(parts), F.lit(labels))),
                        lambda n: F.array_join(F.slice(parts, -n, n), "."))
    starts = F.transform(_up_to(F.least(F.size(steps) - 1, F.lit(folders))),
                         lambda n: F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/")))
    paths = F.array_distinct(F.concat(F.array(F.lit("")), starts, *([F.array(path)] if whole else [])))
    return F.flatten(F.transform(hosts, lambda h: F.transform(
        paths, lambda p: F.struct(h.alias("host"), p.alias("path")))))


def _bits(level: int, size: int, hashes: int, entry: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)),
                       lambda i: F.pmod(F.xxhash64(F.lit(level), i, entry), F.lit(size)))


class Cascade:
    """Exact membership of ``keys`` (column ``entry``, each once, and boolean
    ``listed``), for just these keys.  ``keys`` is read several times and should
    be a stored table."""

    def __init__(self, keys: DataFrame, most_words: int = FILTER_WORDS):
        self.levels: list[tuple[DataFrame, int, int]] = []
        counts = {r["listed"]: r["count"] for r in keys.groupBy("listed").count().collect()}
        inside, n_in, n_out = True, counts.get(True, 0), counts.get(False, 0)
        self.fits = True
        while n_in:
            # the share of mistakes that keeps all filters together smallest
            share = 0.5 if self.levels else min(0.5, n_in / (sqrt(2) * max(n_out, 1)))
            if self.levels and n_in <= FEW_KEYS:
                share = 1 / (8 * max(n_out, 1))
            hashes = max(1, round(log2(1 / share)))
            words = ceil(n_in * hashes / 0.69 / 64)
            if words > most_words:
                self.fits = False
                return
            held = self._reached(keys.where(F.col("listed") == inside))
            bits = held.select(F.explode(_bits(len(self.levels), 64 * words, hashes, F.col("entry"))).alias("bit"))
            marked = bits.select(F.floor(F.col("bit") / 64).alias("place"), F.expr("shiftleft(1L, cast(bit % 64 as int))").alias("word"))
            every = keys.sparkSession.range(words).select(F.col("id").alias("place"), F.lit(0).cast("long").alias("word"))
            row = marked.unionByName(every).groupBy("place").agg(F.bit_or("word").alias("word")).agg(
                F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]).alias("words"))
            self.levels.append((save(row, "url-filter"), 64 * words, hashes))
            inside = not inside
            n_in, n_out = self._reached(keys.where(F.col("listed") == inside)).count(), n_in

    def _reached(self, keys: DataFrame) -> DataFrame:
        """Keys that every filter so far accepts."""
        rows = self.attach(keys)
        for number in range(len(self.levels)):
            rows = rows.where(self._accepts(number, F.col("entry")))
        return rows.select(*keys.columns)

    def attach(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the filters, which the plan carries once and no row copies."""
        return rows.withColumns({f"_filter{i}": row.scalar() for i, (row, _, _) in enumerate(self.levels)})

    def _accepts(self, level: int, entry: Column) -> Column:
        _, size, hashes = self.levels[level]
        return F.forall(_bits(level, size, hashes, entry), lambda bit: F.getbit(
            F.get(F.col(f"_filter{level}"), F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1)

    def holds(self, entry: Column) -> Column:
        """Whether an entry is listed, for rows with the filters attached."""
        found = F.lit(False)
        for level in reversed(range(len(self.levels))):
            found = self._accepts(level, entry) & ~found
        return found


def unwanted_hosts(pages: DataFrame, words: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """Hosts of ``pages`` with one of ``words`` between the dots and hyphens of
    their name, as list entries of their own (columns ``host``, ``path``)."""
    hosts = pages.select(host_of(F.col("url")).alias("host")).distinct()
    return hosts.where(F.arrays_overlap(F.split("host", r"[.-]"), F.array(*map(F.lit, words)))).select(
        "host", F.lit("").alias("path"))


def judge(pages: DataFrame, rules: DataFrame, unwanted: DataFrame, most_words: int = FILTER_WORDS) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``): host, path, the rule
    that fits and the verdict.

    ``rules`` has the columns host, path and verdict (block or allow); the
    longest fitting rule decides, of equally long ones that with the longer
    host, and block where a rule says both.  Pages without a rule are blocked
    when ``unwanted`` (host, path) lists them, and allowed otherwise.  A null
    address, or one without ``://``, has an empty host and path and is allowed.
    Repeated rows stay; a null in a list matches nothing.
    """
    lists = rules.select(F.col("verdict").alias("list"), "host", "path").unionByName(
        unwanted.select(F.lit(UNWANTED).alias("list"), "host", "path")).dropna().distinct()
    shape = lists.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1),
                      F.max((F.col("path") != "") & ~F.col("path").endswith("/"))).first()
    places = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if shape[0] is None:
        return places.select("*", F.lit(None).cast("string").alias("rule"), F.lit(ALLOW).alias("verdict"))

    def entry(x: Column) -> Column:
        return F.concat_ws(" ", x["list"], x["host"], x["path"])

    keys = keys_of(F.col("host"), F.col("path"), *shape)
    # best first: the longest, then the longer host, then block before allow
    tried = F.sort_array(F.flatten(F.transform(keys, lambda k: F.array(*[F.struct(
        F.length(F.concat(k["host"], k["path"])).alias("length"), F.length(k["host"]).alias("host_length"),
        F.lit(name).alias("list"), k["host"].alias("host"), k["path"].alias("path")) for name in (ALLOW, BLOCK, UNWANTED)]))), False)
    tried_rows = places.withColumn("tried", tried)
    possible = places.select(F.explode(keys).alias("k")).distinct().select(F.explode(F.array(*[F.struct(
        F.lit(name).alias("list"), "k.host", "k.path") for name in (ALLOW, BLOCK, UNWANTED)])).alias("x"))
    known = save(possible.select(entry(F.col("x")).alias("entry"), F.lit(False).alias("listed"), F.lit(True).alias("seen")).unionByName(
        lists.select(entry(F.struct("list", "host", "path")).alias("entry"), F.lit(True).alias("listed"), F.lit(False).alias("seen")))
        .groupBy("entry").agg(F.max("listed").alias("listed"), F.max("seen").alias("seen"))
        .where("seen").select("entry", "listed"), "url-keys")
    cascade = Cascade(known, most_words)
    if cascade.fits:
        found = cascade.attach(tried_rows).select("page_id", "host", "path", F.filter(
            "tried", lambda x: cascade.holds(entry(x))).alias("found"))
    else:
        found = _joined(tried_rows, known.where("listed"), entry)
    rule = F.get(F.filter("found", lambda x: x["list"] != UNWANTED), F.lit(0))
    return found.select("page_id", "host", "path", F.concat(rule["host"], rule["path"]).alias("rule"),
                        F.coalesce(rule["list"], F.when(F.size("found") > 0, BLOCK).otherwise(ALLOW)).alias("verdict"))


def _joined(rows: DataFrame, listed: DataFrame, entry) -> DataFrame:
    """The same for lists too long for a filter: every tried key is joined to the
    listed ones, and each page gathers what it matched."""
    rows = save(rows.withColumn("row", F.monotonically_increasing_id()), "url-rows")
    hits = rows.select("row", F.explode("tried").alias("x")).withColumn("entry", entry(F.col("x"))).join(
        listed.select("entry"), "entry", "left_semi")
    gathered = hits.groupBy("row").agg(F.sort_array(F.collect_list("x"), False).alias("hits"))
    none = F.filter("tried", lambda x: F.lit(False))
    return rows.join(gathered, "row", "left").select("page_id", "host", "path", F.coalesce("hits", none).alias("found"))
