"""Tables that grow by appends.

Every run, load or micro-batch adds its rows to plain Parquet files under one
folder, and readers take the newest row per key.  Rows that come again change
nothing, and rows that come late count like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurekit.operators.joins import checked_broadcast
from featurekit.sources.fs import child_dirs, exists
from featurekit.sources.writers import store_and_reload


def line_digest(columns: Sequence[str]) -> F.Column:
    """Digest of a raw line's text in ``columns``."""
    return F.xxhash64(*[F.coalesce(F.col(c), F.lit("\0")) for c in columns])


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows appended at ``path``; none if nothing was."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def append_new_rows(rows: DataFrame, path: str, keys: Sequence[str], batch_col: str) -> bool:
    """Append the ``rows`` that aren't at ``path`` yet, in a folder per value of
    ``batch_col``; False if there are none.

    Rows are compared by ``keys`` alone, never by their batch, so one that
    arrives late in a batch applied long ago is still added, and a run that was
    cut short is completed by the next.  Only keys are shuffled; what else
    ``rows`` computes is computed for new rows only.
    """
    spark = rows.sparkSession
    if exists(spark, path):
        known = read_appended(spark, path, rows.schema).select(*keys)
        new = store_and_reload(
            spark, rows.select(*keys).distinct().join(known, list(keys), "left_anti"), "new_keys"
        )
        if new.isEmpty():
            return False
        rows = rows.join(checked_broadcast(new), list(keys), "left_semi").select(rows.columns)
    rows.hint("rebalance", batch_col).write.mode("append").partitionBy(batch_col).parquet(path)
    return True


def write_batch_once(df: DataFrame, root: str, batch_col: str, batch_id: str) -> bool:
    """Append ``df`` as batch ``batch_id`` of an append-only table at
    ``root`` unless that batch is already committed; True if written.  A
    replayed batch therefore never adds rows twice."""
    if f"{batch_col}={batch_id}" in child_dirs(df.sparkSession, root):
        return False
    (
        df.withColumn(batch_col, F.lit(batch_id))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_col).parquet(root)
    )
    return True
