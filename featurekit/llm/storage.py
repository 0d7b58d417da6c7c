"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurekit.session import new_run_dir
from featurekit.sources.tables import table_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of the corpus, read lazily."""
    return spark.read.parquet(table_path(tables_dir, name))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as ``df`` has columns of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it
    back.  What follows starts from the stored rows: nothing is computed
    twice, generated ids stay fixed, and lost executors take nothing along."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
