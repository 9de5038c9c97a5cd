"""Versioned tables on any Hadoop-compatible file system.

Parquet has no row-level delete or merge, so every rewrite (retention, score
merges, model training) writes a complete new version into its own folder
and then appends a row to the table's commit log.  Readers take the greatest
committed version, so a reader never sees a half-written version and a
writer never overwrites the files being read.  A folder that is written but not
committed can be tried out and then committed or left alone.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.session import run_id

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("schema", T.StringType()),
    T.StructField("folder", T.StringType()),
])


#: Places in the bitmap of a load's ids.
ID_BITS = 2 ** 26


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet data at ``path`` in the declared schema: no rows when the
    folder is missing or holds no data files, as after writing an empty table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class VersionedTable:
    """Folder layout: ``<root>/data/<folder>/...``, a new folder per write, and
    ``<root>/_commits``, which says which folder holds which version.  Writing a
    version again commits another folder for it, whatever the old one held."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.commits_path = f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        return read_parquet(self.spark, self.commits_path, COMMIT_SCHEMA)

    def current_version(self) -> int | None:
        row = self.commits().agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def next_version(self) -> int:
        cur = self.current_version()
        return 0 if cur is None else cur + 1

    def latest_commits(self) -> dict[int, Row]:
        """The last commit of every version (one short row each)."""
        rows = self.commits().groupBy("version").agg(F.max_by(F.struct("folder", "schema"), "committed_at").alias("c")).collect()
        return {r["version"]: r["c"] for r in rows}

    def folder_path(self, folder: str) -> str:
        return f"{self.root}/data/{folder}"

    def version_path(self, version: int) -> str:
        return self.folder_path(self.latest_commits()[int(version)]["folder"])

    def stage(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a new folder that no version refers to yet."""
        folder = run_id()
        w = df.write
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.folder_path(folder))
        return folder

    def commit(self, folder: str, schema: T.StructType, version: int | None = None) -> int:
        """Make a folder a version (the next one by default)."""
        version = self.next_version() if version is None else int(version)
        values = (version, dt.datetime.now(dt.timezone.utc), schema.json(), folder)
        # as literals the row needs no Python worker, whose start takes longer than the write
        row = self.spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(c.dataType).alias(c.name) for v, c in zip(values, COMMIT_SCHEMA)])
        row.write.mode("append").parquet(self.commits_path)
        return version

    def write(self, df: DataFrame, version: int | None = None, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as a version (the next one by default) and commit it."""
        return self.commit(self.stage(df, partition_by), df.schema, version)

    def read(self, version: int | None = None) -> DataFrame | None:
        if version is None:
            version = self.current_version()
        if version is None:
            return None
        last = self.latest_commits()[version]
        return read_parquet(self.spark, self.folder_path(last["folder"]), T.StructType.fromJson(json.loads(last["schema"])))


class LoadedTable:
    """A table that grows by named loads and holds each ``sample_id`` once.

    A load writes its own folder ``<root>/load=<name>`` in one job, so repeating it
    replaces what it wrote before.  The first load that brings an id keeps it.  The
    search for ids held by other loads reads that one column of the table.  A bitmap of
    the new load's ids, of at most 8 MB, tells which of them can matter, so a load moves
    few ids besides its own, however large the table has grown.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str, partition_by: tuple[str, ...] = ("event_date",)):
        self.spark, self.root, self.partition_by = spark, root.rstrip("/"), partition_by
        own = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.schema = T.StructType([*own.fields, T.StructField("load", T.StringType())])

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.root, self.schema)

    def held(self, rows: DataFrame, name: str) -> DataFrame:
        """Ids that other loads hold: all those among ``rows``, and a few others whose
        hash has the same place in the bitmap."""
        place = F.pmod(F.xxhash64("sample_id"), F.lit(ID_BITS))
        part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
        bitmap = rows.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
        ids = self.read().where(F.col("load") != name).select("sample_id", part.alias("part"), bit.cast("int").alias("bit"))
        byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return ids.join(F.broadcast(bitmap), "part").where(F.getbit(byte, F.col("bit") % 8) == 1).select("sample_id")

    def unseen(self, rows: DataFrame, name: str) -> DataFrame:
        """Rows whose id no other load holds."""
        return rows.join(self.held(rows, name), "sample_id", "left_anti")

    def write(self, rows: DataFrame, name: str) -> DataFrame:
        """Store rows as a load, in place of what it held, and return them."""
        rows.select(*self.schema.names[:-1]).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            *self.partition_by).parquet(f"{self.root}/load={name}")
        return self.read().where(F.col("load") == name)


class AlertStore:
    """An append-mostly alert table.

    Each write appends its rows as partition ``batch=<id>`` of the current
    generation.  Writers make appends idempotent by anti-joining on the alert
    key first, so a replayed pass appends nothing.  Retention writes the
    surviving rows as a new generation and commits it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.generations = VersionedTable(spark, root)

    def initialize(self, df: DataFrame) -> None:
        """Load existing alerts as the first generation if the store is empty."""
        if self.generations.current_version() is None:
            self.generations.write(df.withColumn("batch", F.lit("initial")), 0, partition_by=["batch"])

    def read(self) -> DataFrame:
        return self.generations.read()

    def append(self, df: DataFrame, batch: str) -> DataFrame:
        """Append rows as a new batch and return them as stored.  ``batch`` must
        be new to the store."""
        path = self.generations.version_path(self.generations.current_version())
        df.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch").parquet(path)
        return self.read().where(F.col("batch") == batch)

    def rewrite(self, survivors: DataFrame) -> int:
        """Write survivors (with their batch column) as the next generation."""
        return self.generations.write(survivors, partition_by=["batch"])
