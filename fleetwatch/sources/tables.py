"""Readers of the landing tables.  Each reader takes a path and applies the
declared schema; nothing here names a particular data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions import catalog
from fleetwatch.sources import schemas

ALERT_STORES = ("alert_store_1", "alert_store_2")


def table_path(data_dir: str, name: str) -> str:
    """Path of a table in a folder of Parquet tables (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def store_path(data_dir: str) -> str:
    """Path of the document store in a folder of tables."""
    return os.path.join(data_dir, "document_store")


def read_metric_docs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.METRIC_DOCS).parquet(path)


def read_score_history(spark: SparkSession, path: str) -> DataFrame:
    """Stored score documents; labels are read as the int labels of the model."""
    df = spark.read.schema(schemas.SCORE_HISTORY).parquet(path)
    return df.select(*[F.col(c).cast("int").alias(c) if c.endswith("_label") else F.col(c)
                       for c in df.columns])


def read_alert_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ALERT_STORE).parquet(path)


def score_columns() -> list[str]:
    cols = []
    for s in catalog.MODEL_SETS:
        cols += [f"{s}_score", f"{s}_label"]
    return cols
