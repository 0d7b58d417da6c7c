"""Encoders learned from data, with separate fit and transform steps.

The fitted state of every encoder is a small DataFrame (value -> code or
share) that can be stored as a table, so training and scoring share one
encoding.  Transforms are equi-joins against that state, which is broadcast
after its size has been checked, so that rows aren't shuffled on a column with
few values.  A state that isn't stored yet (``stored=False``) is stored first:
counting it would otherwise run the fit twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekit.operators.joins import checked_broadcast
from featurekit.session import shared_dir
from featurekit.sources.writers import store_and_reload

STATE_BROADCAST_ROWS = 1_000_000
#: One-hot categories that a row meets at once.
CATEGORY_BLOCK = 1000


def fit_label_encoder(df: DataFrame, col: str, code_col: str = "code") -> DataFrame:
    """Fitted label-encoder state: each distinct non-NULL value of ``col``
    with its 0-based position in code-point order.

    Ranks are computed without a single-partition window: the vocabulary is
    range-partitioned and checkpointed (which fixes its partitioning), each
    partition numbers its own rows, and a per-partition offset (one row per
    partition) is added.
    """
    shared_dir(df.sparkSession)
    vocab = (
        df.select(col).filter(F.col(col).isNotNull()).distinct()
        .repartitionByRange(col).sortWithinPartitions(col)
        .checkpoint(eager=True)
        .withColumn("_p", F.spark_partition_id())
    )
    local = vocab.withColumn(
        "_i", F.row_number().over(Window.partitionBy("_p").orderBy(col)) - 1
    )
    sizes = vocab.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_p",
        (F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    )
    return local.join(F.broadcast(offsets), "_p").select(
        col, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_i")).cast("int").alias(code_col)
    )


def _state_side(state: DataFrame, stored: bool) -> DataFrame:
    if not stored:
        state = store_and_reload(state.sparkSession, state, "encoder_state")
    return checked_broadcast(state, STATE_BROADCAST_ROWS)


def apply_label_encoder(df: DataFrame, state: DataFrame, col: str, code_col: str = "code",
                        out: str | None = None, stored: bool = False) -> DataFrame:
    """Add the fitted code of ``col``; unseen or NULL values give NULL."""
    right = _state_side(
        state.select(F.col(col).alias("_v"), F.col(code_col).alias(out or code_col)), stored
    )
    return df.join(right, df[col] == right["_v"], "left").drop("_v")


def fit_frequency_encoder(df: DataFrame, col: str, share_col: str = "share") -> DataFrame:
    """Fitted frequency state: each non-NULL value's share of the non-NULL rows."""
    rows = df.filter(F.col(col).isNotNull())
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return counts.select(col, (F.col("_n") / total).cast("double").alias(share_col))


def apply_frequency_encoder(df: DataFrame, state: DataFrame, col: str,
                            share_col: str = "share", out: str | None = None,
                            stored: bool = False) -> DataFrame:
    """Add the fitted share of ``col``; unseen or NULL values give NULL."""
    right = _state_side(
        state.select(F.col(col).alias("_v"), F.col(share_col).alias(out or share_col)), stored
    )
    return df.join(right, df[col] == right["_v"], "left").drop("_v")


def group_mean(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Attach each row's group mean of ``value``; a NULL key gets NULL.

    The means are one aggregate (partial before the shuffle) joined back,
    rather than a window partitioned by a low-cardinality key, which would
    put a whole category into one task.
    """
    means = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.avg(value).alias(out)
    )
    right = _state_side(means.withColumnRenamed(key, "_gk"), stored=False)
    return df.join(right, df[key] == right["_gk"], "left").drop("_gk")


def one_hot_categories(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-NULL values of ``col``.  They become column names,
    so they are part of the plan and pass through the driver."""
    return sorted(r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().collect())


def one_hot_wide(df: DataFrame, cols: Sequence[str], drop_source: bool = True) -> DataFrame:
    """One boolean ``<col>_<value>`` column per sorted category, none dropped;
    a NULL value gives false everywhere.  Column names ignore case in Spark, so
    a category that differs from an earlier one only in case gets a number."""
    out = df
    for c in cols:
        taken: dict[str, int] = {}
        flags = {}
        for v in one_hot_categories(df, c):
            same = taken[v.lower()] = taken.get(v.lower(), 0) + 1
            name = f"{c}_{v}" if same == 1 else f"{c}_{v}_{same}"
            flags[name] = F.coalesce(F.col(c) == F.lit(v), F.lit(False))
        out = out.withColumns(flags)
        if drop_source:
            out = out.drop(c)
    return out


def one_hot_long(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Long one-hot form: one row per (id, category) with a boolean flag.

    Categories are every distinct non-NULL value of each column, however many.
    They are kept as a table of blocks of about ``CATEGORY_BLOCK`` values; each
    row meets every block once, in a join on the block number, and the block is
    unfolded afterwards.
    """
    blocks = None
    for c in cols:
        values = df.select(F.col(c).alias("_value")).filter(F.col(c).isNotNull()).distinct()
        found = values.select(F.lit(c).alias("_source"), "_value")
        blocks = found if blocks is None else blocks.union(found)
    n_blocks = -(-blocks.count() // CATEGORY_BLOCK)
    number = F.pmod(F.xxhash64("_source", "_value"), F.lit(max(1, n_blocks))).cast("int")
    blocks = blocks.groupBy(number.alias("_block")).agg(
        F.collect_list(F.struct("_source", "_value")).alias("_categories")
    )
    own = F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c))])
    rows = df.select(
        id_col, own.alias("_own"), F.explode(F.sequence(F.lit(0), F.lit(max(1, n_blocks) - 1))).alias("_block")
    )
    joined = rows.join(checked_broadcast(blocks, CATEGORY_BLOCK), "_block").select(
        id_col, "_own", F.explode("_categories").alias("_c")
    )
    return joined.select(
        id_col,
        F.concat_ws("_", "_c._source", "_c._value").alias("feature_name"),
        F.coalesce(F.col("_own")[F.col("_c._source")] == F.col("_c._value"), F.lit(False)).alias("flag"),
    )


# --- means without a row's own outcome -------------------------------------------------


def fit_out_of_fold_means(df: DataFrame, cols: Sequence[str], outcome: Column, fold: Column) -> DataFrame:
    """Mean ``outcome`` of each value of ``cols`` outside each fold:
    column_name, value, fold, mean.

    One pass counts per value and fold; a mean is added up from the other
    folds' sums, so a fold's own outcomes never touch it.  NULL values and
    outcomes are left out; without an outcome in other folds the mean is NULL.
    """
    values = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    folds = (
        df.select(fold.alias("fold"), outcome.cast("double").alias("outcome"), F.inline(F.array(*values)))
        .filter("value is not null")
        .groupBy("column_name", "value", "fold")
        .agg(F.coalesce(F.sum("outcome"), F.lit(0.0)).alias("total"), F.count("outcome").alias("n"))
        .groupBy("column_name", "value")
        .agg(F.sort_array(F.collect_list(F.struct("fold", "total", "n"))).alias("folds"))
        .select("column_name", "value", "folds", F.explode("folds.fold").alias("fold"))
    )
    others = F.filter("folds", lambda f: f["fold"] != F.col("fold"))
    add = lambda part: F.aggregate(others, F.lit(0.0), lambda total, f: total + f[part])
    return folds.select(
        "column_name", "value", "fold", F.try_divide(add("total"), add("n")).alias("mean")
    )


def attach_out_of_fold_means(df: DataFrame, fitted: DataFrame, cols: Sequence[str], fold: str) -> DataFrame:
    """``df`` with ``<column>_outcome_mean`` for each of ``cols``, from stored
    ``fit_out_of_fold_means``; rows of one fold with equal values get equal means."""
    for c in cols:
        means = fitted.filter(F.col("column_name") == c).select(
            F.col("value").alias("_value"), F.col("fold").alias("_fold"), F.col("mean").alias(f"{c}_outcome_mean")
        )
        same = (F.col(c).cast("string") == F.col("_value")) & (F.col(fold) == F.col("_fold"))
        df = df.join(checked_broadcast(means), same, "left").drop("_value", "_fold")
    return df
