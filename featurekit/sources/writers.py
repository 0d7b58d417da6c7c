"""Sinks: Parquet tables and CSV exports.

Tables are rebuilt whole by default (a new version; nothing is deleted) and
raw loads may append.  Writing a table and reading it back also cuts the
lineage of long plans, so a lost executor recomputes from the stored table
rather than from raw input.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from featurekit.session import new_run_dir
from featurekit.sources.fs import child_dirs, exists


def _version_name() -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"version={stamp}-{uuid.uuid4().hex[:8]}"


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed versions of a table written by ``write_table``, oldest first."""
    return [
        v for v in child_dirs(spark, path)
        if v.startswith("version=") and exists(spark, f"{path}/{v}/_SUCCESS")
    ]


def current_version(spark: SparkSession, path: str) -> str | None:
    versions = table_versions(spark, path)
    return f"{path.rstrip('/')}/{versions[-1]}" if versions else None


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> str:
    """Store ``df`` as a table at ``path`` and return the folder written.

    ``overwrite`` (the default) writes a new version folder, named so that
    versions sort by write time; readers (``read_table_version``) take the
    newest committed one, so a table is never replaced while it is being
    read and nothing is deleted (old versions stay until a retention policy
    removes them).  ``append`` adds files to the current version.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    spark = df.sparkSession
    target = current_version(spark, path) if mode == "append" else None
    if target is None:
        target = f"{path.rstrip('/')}/{_version_name()}"
    writer = df.write.mode("append" if mode == "append" else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_table_version(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The newest committed version of a table written by ``write_table``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed table version under {path}")
    df = spark.read.parquet(version)
    return df.select(*columns) if columns else df


def read_back(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a stored table with its columns in the given order (partition
    columns are appended by the reader)."""
    return spark.read.parquet(path).select(*columns)


def store_and_reload(
    spark: SparkSession,
    df: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and return the
    stored table, columns in their original order."""
    target = new_run_dir(spark, label)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return read_back(spark, target, df.columns)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Export as CSV with a header and no index column.

    Values with commas, quotes or newlines are quoted, quotes are escaped by
    doubling, leading and trailing spaces are kept, and NULL is written as
    an empty field while an empty string is written as ``""``.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )
    return path
