"""Time-bucketed aggregates, rolling windows and history joins.

Windows over a fact table are never partitioned by the entity key alone: a
key holding a large share of the rows would then be one task.  Instead:

* rows are first reduced to one row per (key, time) with partial aggregates,
  so copies and same-time rows collapse map-side;
* rolling frames ``[t - lookback, t)`` are evaluated in partitions of
  (key, time bucket one lookback wide), with each row also copied into the
  next bucket, because every frame lies within its own and the previous
  bucket;
* results are joined back to the rows on (key, time), a plain equi-join
  that AQE can broadcast or split when skewed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekit.functions.columns import truncate_time
from featurekit.operators.joins import (
    DEFAULT_BROADCAST_BYTES,
    DEFAULT_BROADCAST_ROWS,
    expand_counts,
    fits_broadcast,
)
from featurekit.session import shared_dir


def _as_col(c: Column | str) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def _prefixed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rename join columns of a derived table so a join back to its own
    source is unambiguous."""
    return df.withColumnsRenamed({c: f"_r_{c}" for c in cols})


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return cond


def time_bucket_agg(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    unit: str,
    aggs: Mapping[str, Column | str],
    where: Column | str | None = None,
    ts_out: str = "event_timestamp",
) -> DataFrame:
    """Optional filter, then named aggregates per keys and calendar bucket.

    Aggregates may be ``Column`` objects or SQL text.  Output columns are the
    keys, ``ts_out`` (bucket start) and the aggregate names.  Spark plans a
    partial aggregate before the shuffle and a final one after it.
    """
    rows = df if where is None else df.filter(_as_col(where))
    return rows.groupBy(*keys, truncate_time(ts, unit).alias(ts_out)).agg(
        *[_as_col(expr).alias(name) for name, expr in aggs.items()]
    )


def _lookback_micros(lookback: dt.timedelta) -> int:
    if not isinstance(lookback, dt.timedelta):
        raise TypeError("lookback must be a fixed duration (datetime.timedelta); "
                        "calendar months and years have no fixed length")
    micros = int(lookback / dt.timedelta(microseconds=1))
    if micros <= 0:
        raise ValueError("lookback must be positive")
    return micros


def rolling_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    lookback: dt.timedelta,
    partials: Mapping[str, Column],
    finals: Mapping[str, Column],
    splits: int = 1,
    few_keys: bool = False,
) -> DataFrame:
    """Attach rolling aggregates over ``[t - lookback, t)`` to every row.

    Rows at the same time as the current row (the row itself included) are
    outside the frame; exactly ``lookback`` back is inside.  A row with NULL
    time sees all NULL-time rows of its key, itself included.  Keys compare
    NULL-equal, so NULL is one group.

    ``partials`` are aggregates computed per (key, time) -- e.g.
    ``{"s": F.sum("x")}``; ``finals`` combine the frame's partials -- each a
    function of columns named after the partials, e.g.
    ``{"total": F.sum("s")}``, evaluated as window aggregates.

    Window partitions are (key, bucket) with buckets ``lookback / splits``
    wide; each (key, time) row is also copied into the next ``splits``
    buckets, which together cover every frame that can contain it.  Raising
    ``splits`` bounds a window partition to a smaller slice of one key's
    distinct times, at the price of ``splits + 1`` copies of the (already
    aggregated) rows.

    With ``few_keys`` the result per (key, time) is broadcast to the rows, if its
    checked size allows; they then needn't be shuffled on a few keys.
    """
    if splits < 1:
        raise ValueError("splits must be at least 1")
    span = _lookback_micros(lookback)
    t = F.unix_micros(F.col(ts).cast("timestamp"))
    rows = df.withColumn("_t", t)
    grouped = rows.groupBy(*keys, "_t").agg(*[c.alias(n) for n, c in partials.items()])

    timed = grouped.filter(F.col("_t").isNotNull())
    width = -(-span // splits)
    own = F.floor(F.col("_t") / F.lit(width))
    spread = timed.withColumn("_own", own).withColumn(
        "_b", F.explode(F.sequence(own, own + F.lit(splits)))
    )
    w = Window.partitionBy(*keys, "_b").orderBy("_t").rangeBetween(-span, -1)
    framed = spread.select(
        *keys, "_t", "_b", "_own",
        *[expr.over(w).alias(name) for name, expr in finals.items()],
    ).filter(F.col("_b") == F.col("_own")).drop("_b", "_own")

    untimed = grouped.filter(F.col("_t").isNull())
    whole = Window.partitionBy(*keys)
    null_framed = untimed.select(
        *keys, "_t", *[expr.over(whole).alias(name) for name, expr in finals.items()]
    )
    per_time = _prefixed(framed.unionByName(null_framed), [*keys, "_t"])
    # The frames have one row per group, so the groups' size tells theirs.
    if few_keys and fits_broadcast(grouped, DEFAULT_BROADCAST_ROWS, DEFAULT_BROADCAST_BYTES):
        per_time = F.broadcast(per_time)
    joined = rows.join(per_time, _null_safe_on(rows, per_time, [*keys, "_t"]), "left")
    return joined.select(*df.columns, *finals)


def rolling_sum(
    df: DataFrame, keys: Sequence[str], ts: str, value: str, lookback: dt.timedelta,
    out: str, splits: int = 1, few_keys: bool = False,
) -> DataFrame:
    """Sum of non-NULL ``value`` over ``[t - lookback, t)`` per key; NULL when
    the frame holds no value."""
    return rolling_aggregate(
        df, keys, ts, lookback,
        partials={"_s": F.sum(value)},
        finals={out: F.sum("_s")},
        splits=splits,
        few_keys=few_keys,
    )


def rolling_count(
    df: DataFrame, keys: Sequence[str], ts: str, lookback: dt.timedelta, out: str,
    value: str | None = None, where: Column | str | None = None, splits: int = 1,
    few_keys: bool = False,
) -> DataFrame:
    """Count of rows (or non-NULL ``value``) over ``[t - lookback, t)`` per
    key, optionally only rows meeting ``where``; 0 for an empty frame."""
    counted = F.lit(1) if value is None else F.col(value)
    if where is not None:
        counted = F.when(_as_col(where), counted)
    return rolling_aggregate(
        df, keys, ts, lookback,
        partials={"_c": F.count(counted)},
        finals={out: F.sum("_c")},
        splits=splits,
        few_keys=few_keys,
    ).withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("bigint"))


def lag_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_names: Sequence[str],
    value: str,
    out: str,
    exists_out: str | None = None,
) -> DataFrame:
    """The previous row's ``value`` within each key, ordered by
    ``order_names`` ascending with NULL last; NULL for the first row.  Rows equal in every order column and in ``value`` are
    interchangeable, so their relative order is free.

    To keep a key with very many rows out of a single task:

    1. rows collapse into distinct (key, order, value) groups, remembering
       each group's first row id (copies merge map-side);
    2. the groups are range-partitioned in key and row order, and the lag
       runs within (key, partition); the first group of a partition takes the
       last value of the key's previous partition, found on a table of at
       most one row per key and partition;
    3. the first row of a group gets that lag, its copies get the group's
       own value.

    The tagged input and the partitioned groups are checkpointed to the shared
    folder: every branch reads the same ids and partitions (also after an
    executor is lost) and the input plan runs once.  ``exists_out`` names an
    optional boolean column telling whether a previous row exists (the previous
    value itself may be NULL).
    """
    shared_dir(df.sparkSession)
    rows = df.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    group_cols = [*keys, *order_names, value]
    sort_key = [*[F.col(n).asc_nulls_last() for n in order_names], F.col(value).asc_nulls_first()]
    groups = (
        rows.groupBy(*group_cols).agg(F.min("_rid").alias("_first"))
        .repartitionByRange(*keys, *sort_key)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    w_in = Window.partitionBy(*keys, "_part").orderBy(*sort_key)
    ordered = groups.withColumn("_prev_in", F.lag(value).over(w_in)).withColumn(
        "_is_first", F.row_number().over(w_in) == 1
    )

    nulls_last = [c for n in order_names for c in (F.col(n).isNull(), F.col(n))]
    carry = groups.groupBy(*keys, "_part").agg(
        F.max_by(F.struct(F.col(value)), F.struct(*nulls_last, F.col(value))).alias("_last")
    )
    w_part = Window.partitionBy(*keys).orderBy("_part")
    carried = _prefixed(
        carry.select(*keys, "_part", F.lag("_last").over(w_part).alias("_before")),
        [*keys, "_part"],
    )
    with_prev = ordered.join(
        carried, _null_safe_on(ordered, carried, [*keys, "_part"]), "left"
    ).select(
        *group_cols, "_first",
        F.when(F.col("_is_first"), F.col("_before")[value])
        .otherwise(F.col("_prev_in")).alias("_prev_first"),
        (~F.col("_is_first") | F.col("_before").isNotNull()).alias("_first_has_prev"),
    )

    with_prev = _prefixed(with_prev, group_cols)
    joined = rows.join(with_prev, _null_safe_on(rows, with_prev, group_cols), "left")
    is_first = F.col("_rid") == F.col("_first")
    extra = []
    if exists_out:
        extra.append(
            F.when(is_first, F.col("_first_has_prev")).otherwise(F.lit(True)).alias(exists_out)
        )
    return joined.select(
        *df.columns,
        F.when(is_first, F.col("_prev_first")).otherwise(F.col(value)).alias(out),
        *extra,
    )


def prior_history_join(
    facts: DataFrame,
    key: str,
    bucket: str,
    history_cols: Sequence[str],
    bucket_out: str,
    prior_bucket_out: str,
) -> DataFrame:
    """Pair every distinct (key, bucket) with each fact of the same non-NULL
    key from a strictly earlier bucket.

    A pair with no earlier fact (or a NULL key or bucket) gives one row with
    ``has_history = 0`` and NULL history columns.  Facts are first reduced to
    distinct rows with a count, so copies meet the join once; the pairs come
    from an inner equi-join on the key with a range residual (AQE may split
    either side of a skewed key) and are expanded back to their
    multiplicity in bounded chunks.  Pairs without history are found from
    each key's first bucket, so no outer join has to carry a hot key.
    """
    pairs = facts.select(F.col(key), F.col(bucket).alias(bucket_out)).distinct()
    hist = (
        facts.filter(F.col(key).isNotNull() & F.col(bucket).isNotNull())
        .groupBy(F.col(key).alias("_hk"), F.col(bucket).alias(prior_bucket_out), *history_cols)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    matched = pairs.join(
        hist, (pairs[key] == hist["_hk"]) & (hist[prior_bucket_out] < pairs[bucket_out]), "inner"
    ).select(key, bucket_out, prior_bucket_out, *history_cols, "_n")
    with_history = expand_counts(matched, "_n").select(
        key, bucket_out, F.lit(1).alias("has_history"), prior_bucket_out, *history_cols
    )
    first = hist.groupBy("_hk").agg(F.min(prior_bucket_out).alias("_first"))
    no_history = pairs.join(first, pairs[key] == first["_hk"], "left").filter(
        F.col(key).isNull() | F.col(bucket_out).isNull() | (F.col(bucket_out) <= F.col("_first"))
        | F.col("_first").isNull()
    ).select(
        key, bucket_out, F.lit(0).alias("has_history"),
        F.lit(None).cast(facts.schema[bucket].dataType).alias(prior_bucket_out),
        *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in history_cols],
    )
    return with_history.unionByName(no_history)
