"""Helpers shared by the corpus operators: reading the document table, running
a function over batches of whole texts, and cutting lineage through the shared
folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from fleetwatch.session import run_id, work_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def schema_of(ddl: str) -> StructType:
    return _parse_datatype_string(ddl)


def map_batches(df: DataFrame, fn: Callable[[dict], dict | None], ddl: str) -> DataFrame:
    """Run ``fn`` over Arrow batches.  It gets a dict of column name to Python
    list (binary, string and number columns alike) and returns a dict of lists
    or arrays in the columns of ``ddl``, of any length, or None for no rows."""
    schema = schema_of(ddl)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            out = fn({n: batch.column(i).to_pylist() for i, n in enumerate(batch.schema.names)})
            if out is not None:
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def text_function(fn: Callable[[str], tuple], ddl: str) -> Callable[[Column], Column]:
    """A column function from a text to the struct ``ddl``; ``fn`` gets one whole
    text (null: empty) and returns the struct's values.  It counts as
    non-deterministic so that a filter on its result doesn't run it twice."""
    schema = schema_of(ddl)
    names = schema.names

    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([fn(t or "") for t in texts], columns=names)

    return F.pandas_udf(run, schema).asNondeterministic()


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps
    neither repeat the work nor depend on an executor's local files."""
    spark = df.sparkSession
    path = work_path(spark, f"{name}-{run_id()}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Most bits of a membership filter: 32 MB, whatever the number of keys.
FILTER_BITS = 2 ** 28


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be among ``keys`` (one
    column, no nulls), and those whose key surely isn't.  The second part needs
    no join, so its texts stay where they are.  Keys are marked in a bitmap of
    16 bits a key and ``FILTER_BITS`` at most; it only gets less selective with
    more keys.  ``keys`` is read twice and should be a stored table."""
    bits = min(FILTER_BITS, 16 * keys.count() + 1)

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(bits)) + 1

    at = place(keys.columns[0])
    marked = keys.groupBy(F.bitmap_bucket_number(at).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("_marks"))
    found = rows.withColumn("_at", place(key)).join(
        F.broadcast(marked), F.bitmap_bucket_number("_at") == F.col("_bucket"), "left")
    bit = F.bitmap_bit_position("_at").cast("int")
    byte = F.conv(F.hex(F.substring("_marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    maybe = F.coalesce(F.expr("shiftright(_byte, _bit % 8) & 1") == 1, F.lit(False))
    found = found.withColumn("_byte", byte).withColumn("_bit", bit).withColumn("_maybe", maybe)
    return tuple(found.where(c).select(*rows.columns) for c in (F.col("_maybe"), ~F.col("_maybe")))


def document_key() -> list:
    """Columns that identify a document: its id and a digest of its text.  Rows
    that repeat both are one document; a null id counts as the smallest."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2 ** 63))).alias("key_id"),
            F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("key_text")]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x
