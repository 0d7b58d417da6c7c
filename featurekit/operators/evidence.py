"""Supervised bins: values are cut where the share of a binary outcome changes,
and each bin is described by its weight of evidence."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START_BINS = 20

BINS_SCHEMA = (
    "feature_name string, bin int, min_value double, max_value double, loans bigint, charged_off bigint"
)


def value_counts(df: DataFrame, features: Sequence[str], outcome: str) -> DataFrame:
    """How often each value of each feature occurs, and with ``outcome`` 1:
    feature_name, value (NULL counts as one), loans, charged_off."""
    pairs = [F.struct(F.lit(f).alias("feature_name"), F.col(f).cast("double").alias("value")) for f in features]
    return (
        df.select(outcome, F.inline(F.array(*pairs)))
        .groupBy("feature_name", "value")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum(outcome).alias("charged_off"))
    )


def quantile_edges(counts: DataFrame, n_bins: int) -> DataFrame:
    """Exact ``n_bins``-quantiles of each feature of ``value_counts``:
    feature_name and its distinct ``edges``.

    Values are counted up within stretches of similar size; only the totals of
    the stretches are counted up per feature, so no task sees all values of one.
    """
    stretch = F.floor(100 * F.signum("value") * F.log1p(F.abs("value")))
    values = counts.filter("value is not null").withColumn("stretch", stretch)
    feature = Window.partitionBy("feature_name")
    totals = (
        values.groupBy("feature_name", "stretch")
        .agg(F.sum("loans").alias("inside"))
        .select(
            "feature_name",
            "stretch",
            (F.sum("inside").over(feature.orderBy("stretch")) - F.col("inside")).alias("before"),
            F.sum("inside").over(feature).alias("total"),
        )
    )
    up_to = F.col("before") + F.sum("loans").over(Window.partitionBy("feature_name", "stretch").orderBy("value"))
    ranks = F.expr(f"transform(sequence(1, {n_bins - 1}), k -> (k * total + {n_bins - 1}) div {n_bins})")
    return (
        values.join(totals, ["feature_name", "stretch"])
        .withColumn("up_to", up_to)
        .filter(F.exists(ranks, lambda r: (r <= F.col("up_to")) & (r > F.col("up_to") - F.col("loans"))))
        .groupBy("feature_name")
        .agg(F.sort_array(F.collect_list("value")).alias("edges"))
    )


def pool_neighbours(loans: Sequence[int], charged_off: Sequence[int]) -> list[int]:
    """Number of the pooled bin, from 0, of each of a row of bins.

    Neighbours are pooled until the share of charged-off loans rises, or falls,
    from each bin to the next; of the two, the one that keeps more of the
    differences between the bins is taken, and rising shares on a tie.  All
    arithmetic is exact.
    """
    best = None
    for sign in (1, -1):
        pools: list[list[int]] = []  # loans, charged off, bins
        for n, bad in zip(loans, charged_off):
            pools.append([int(n), int(bad), 1])
            while len(pools) > 1 and sign * (
                pools[-2][1] * pools[-1][0] - pools[-1][1] * pools[-2][0]
            ) >= 0:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last)]
        kept = sum(Fraction(bad * bad, n) for n, bad, _ in pools)
        if best is None or kept > best[0]:
            best = kept, [i for i, (*_, size) in enumerate(pools) for _ in range(size)]
    return best[1]


def evidence_bins(
    df: DataFrame, features: Sequence[str], outcome: str = "charged_off", n_bins: int = START_BINS
) -> DataFrame:
    """Bins of each of ``features`` along which the share of rows with
    ``outcome`` 1 steadily rises or falls.

    Returns feature_name, bin (from 1 by ascending value; 0 holds missing
    values), min_value, max_value, loans, charged_off and weight_of_evidence,
    the log of the bin's share of all good rows over its share of all bad ones
    (half a row is added to both counts; NULL if there are no good or no bad
    rows).  Start bins are quantiles; what is pooled are at most ``n_bins`` rows
    per feature.  An empty table has no bins.
    """
    counts = value_counts(df, features, outcome)
    below = F.size(F.filter("edges", lambda edge: edge < F.col("value")))
    start = (
        counts.join(F.broadcast(quantile_edges(counts, n_bins)), "feature_name", "left")
        .groupBy("feature_name", F.when(F.col("value").isNotNull(), below + 1).otherwise(0).alias("bin"))
        .agg(
            F.min("value").alias("min_value"), F.max("value").alias("max_value"),
            F.sum("loans").alias("loans"), F.sum("charged_off").alias("charged_off"),
        )
    )

    def pool(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows[rows["bin"] > 0].sort_values("bin")
        numbers = pool_neighbours(known["loans"].tolist(), known["charged_off"].tolist())
        rows.loc[known.index, "bin"] = [number + 1 for number in numbers]
        steps = {"min_value": "min", "max_value": "max", "loans": "sum", "charged_off": "sum"}
        return rows.groupby(["feature_name", "bin"], as_index=False).agg(steps)

    bins = start.groupBy("feature_name").applyInPandas(pool, BINS_SCHEMA)
    good, bad = df.agg(F.count_if(F.col(outcome) == 0), F.count_if(F.col(outcome) == 1)).first()
    odds = (F.col("loans") - F.col("charged_off") + 0.5) / (F.col("charged_off") + 0.5)
    weight = F.ln(odds * bad / good) if good and bad else F.lit(None).cast("double")
    return bins.withColumn("weight_of_evidence", weight)


def encode_by_evidence(df: DataFrame, bins: DataFrame) -> DataFrame:
    """``df`` with a column ``<feature>_evidence`` for each feature of ``bins``:
    the weight of evidence of the bin that holds the row's value.

    Values between two bins belong to the upper one, those above all bins to
    the last.  Missing values get their own bin's weight, or NULL if there were
    none before.
    """
    fitted: dict[str, list] = {}
    for row in bins.orderBy("feature_name", "bin").collect():
        fitted.setdefault(row.feature_name, []).append(row)
    encoded = {}
    for feature, rows in fitted.items():
        value, known = F.col(feature), [row for row in rows if row.bin]
        weight = F.when(F.lit(False), F.lit(None).cast("double"))
        for row in rows:
            hit = value.isNull() if not row.bin else value <= row.max_value
            if known and row is known[-1]:
                hit = value.isNotNull()
            weight = weight.when(hit, F.lit(row.weight_of_evidence))
        encoded[f"{feature}_evidence"] = weight
    return df.withColumns(encoded)
