"""Exploration summaries: group rankings, cross counts, histograms,
table profiles and ordered previews.  All are aggregates planned with a
partial aggregate before the shuffle; sorts run on the (small) results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rank_groups_by_mean(df: DataFrame, key: str, value: str,
                        mean_col: str = "avg_value", count_col: str = "count") -> DataFrame:
    """Mean of ``value`` and row count per group (NULL key is a group),
    highest mean first, NULL means last."""
    return (
        df.groupBy(key)
        .agg(F.avg(value).alias(mean_col), F.count(F.lit(1)).alias(count_col))
        .orderBy(F.col(mean_col).desc_nulls_last(), F.col(key).asc_nulls_last())
    )


def outcome_counts(df: DataFrame, keys: Sequence[str], count_col: str = "cnt") -> DataFrame:
    """Row counts per combination of ``keys`` (NULL a value of its own),
    ordered by the keys ascending with NULL last."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    )


def bin_histogram(df: DataFrame, bin_col: str, count_col: str = "count") -> DataFrame:
    """Row count per bin label, in label (text) order, NULL bin last."""
    return (
        df.groupBy(bin_col)
        .agg(F.count(F.lit(1)).alias(count_col))
        .orderBy(F.col(bin_col).asc_nulls_last())
    )


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type name, the table's row
    count and column count."""
    fields = df.schema.fields
    meta = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(fields)
    ])
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(meta), "row_count", F.lit(len(fields)).alias("column_count"))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a key is required: Spark tables
    have no row order).  Plans as a top-k, not a full sort."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
