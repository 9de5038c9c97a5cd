"""The document store: whole agent documents, each once, filed by day.

Arrivals are loaded in named batches, such as a day's arrivals or a stream's
micro-batch.  Later copies of a document are recognized by its id, whatever day
they are filed under.  Discovery, training and scoring read the store instead of
the raw arrivals: a day or a few minutes are then one scan of those days, with no
search for earlier copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.operators.documents import EVENT_DAY, documents, first_copies
from fleetwatch.sources import schemas
from fleetwatch.sources.store import LoadedTable

NBSP_SPACE = "^[\\s\\u00a0]*$"
FUTURE_TOLERANCE_S = 60.0
OK = "ok"
STORED = T.StructType([*schemas.METRIC_DOCS.fields, T.StructField(EVENT_DAY, T.DateType()),
                       T.StructField("verdict", T.StringType())])


def verdict_of(hostname: Column, ts: Column, ingested_at: Column, tolerance_s: float = FUTURE_TOLERANCE_S) -> Column:
    """``no_host``, ``future`` (stamped more than ``tolerance_s`` after arrival) or ``ok``."""
    ahead = F.unix_micros(ts) - F.unix_micros(ingested_at) > int(tolerance_s * 1_000_000)
    return (F.when(hostname.isNull() | hostname.rlike(NBSP_SPACE), "no_host")
            .when(ahead, "future").otherwise(OK))


class DocumentStore:
    """Documents at ``root``, which may be empty or missing."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = LoadedTable(spark, root, STORED, ("event_date", EVENT_DAY, "verdict"))

    def everything(self) -> DataFrame:
        """All documents with their load and verdict."""
        return self.table.read()

    def read(self) -> DataFrame:
        """The accepted documents."""
        return self.everything().where(F.col("verdict") == OK).drop("verdict")

    def quarantined(self) -> DataFrame:
        """The rejected documents, with the reason as ``verdict``."""
        return self.everything().where(F.col("verdict") != OK)

    def load(self, arrivals: DataFrame, name: str) -> DataFrame:
        """Add the documents that no other load holds and return them as stored."""
        new = self.table.unseen(first_copies(arrivals.select(*schemas.METRIC_DOCS.names)), name)
        verdict = verdict_of(F.col("beat.hostname"), F.col("event_time"), F.col("ingested_at"))
        return self.table.write(new.withColumns({EVENT_DAY: F.to_date("event_time"), "verdict": verdict}), name)


def load_report(arrivals: DataFrame, stored: DataFrame) -> DataFrame:
    """Per arrival day and daily index: rows that arrived, documents stored and
    quarantined from them, and repeats."""
    key = [F.to_date("ingested_at").alias("load_date"), "event_date"]
    rows = arrivals.select(*key, F.lit(1).alias("n"), F.lit(0).alias("ok"), F.lit(0).alias("bad"))
    kept = stored.select(*key, F.lit(0).alias("n"), (F.col("verdict") == OK).cast("int").alias("ok"),
                         (F.col("verdict") != OK).cast("int").alias("bad"))
    sums = rows.unionByName(kept).groupBy("load_date", "event_date").agg(
        F.sum("n").alias("n_rows"), F.sum("ok").alias("n_stored"), F.sum("bad").alias("n_quarantined"))
    return sums.withColumn("n_repeats", F.col("n_rows") - F.col("n_stored") - F.col("n_quarantined"))


def verdicts(stored: DataFrame) -> DataFrame:
    """One row per stored document: what it is and whether it was accepted."""
    return documents(stored, {"verdict": F.col("verdict")}, keep_null_host=True).select(
        "sample_id", "hostname", "metricset", "ts", "ingested_at", "event_date", "verdict")
