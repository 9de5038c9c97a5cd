"""Session settings and the shared work folder.

Jobs that write (sinks, model versions, streaming checkpoints) put their
files under the folder named by ``spark.checkpoint.dir``, which a cluster
points at shared storage.  Nothing falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",  # long plans are described again at every step
}


def build_session(master: str | None = None, app: str = "fleetwatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Settings every job relies on: UTC times and dynamic partition overwrite."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = jdir.get() if jdir.isDefined() else None
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return d.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), *parts])


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for frames that several
    results are computed from: no lost executor makes them be computed again, and
    plans that build on them stay short."""
    path = work_path(df.sparkSession, "fleetwatch", "work", f"{name}-{run_id()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` spread by its keys over all shuffle partitions, for work whose time
    isn't told by the size of its rows: Spark would join small partitions, and some
    cores would have none."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def together(*steps: Callable) -> list:
    """The results of steps that don't need each other, run at the same time: where
    one has few tasks left, the others use the free cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [running.result() for running in [pool.submit(step) for step in steps]]
