"""Feature-store operators: snapshots, bulk lookups and point-in-time joins.

* ``materialize_latest`` keeps the newest row per entity inside a time range
  (the online snapshot).  It plans as a top-1-per-key window whose partial
  ``WindowGroupLimit`` runs before the shuffle, so exact copies and old
  versions are dropped map-side.
* ``merge_latest`` folds new rows into an existing snapshot (incremental
  materialization).  Because "newest wins" is associative and commutative,
  the result never depends on how the input was cut into runs.
* ``lookup_features`` answers a whole spine of entity rows against snapshots
  with left equi-joins; the spine's row count is preserved.
  ``retrieve_features`` and ``retrieve_service`` do the same for
  ``view:feature`` references and whole feature services.
* ``point_in_time_join`` is an as-of join for training sets.  Spark has no
  as-of join, so it unions spine and feature rows and takes the last feature
  row at or before each spine time with a window.  The window is partitioned
  by key and by a time bucket one TTL wide (feature rows are copied into
  their own and the next bucket), and keys with many spine rows are further
  salted, so one hot entity never lands in a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekit.operators.joins import checked_broadcast, hot_keys
from featurekit.sources.feature_view import FeatureService, FeatureView

ColumnFn = Callable[[Column], Column]


def _order_desc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in cols]


def materialize_latest(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    start: dt.datetime | Column | None = None,
    end: dt.datetime | None = None,
    tie_break: Sequence[str] = (),
    drop: Sequence[str] = (),
) -> DataFrame:
    """The newest row per key with ``start <= ts <= end`` (bounds inclusive,
    either optional).  The whole row wins, NULL values included; ties on
    ``ts`` go to the largest ``tie_break`` values.  Rows still tied are
    resolved by their remaining values (largest first, NULL lowest), so the
    choice is deterministic.  Rows with NULL ``ts`` never qualify.  ``drop``
    names helper columns removed from the result."""
    rows = df.filter(F.col(ts).isNotNull())
    if start is not None:
        rows = rows.filter(F.col(ts) >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col(ts) <= F.lit(end))
    rest = [c for c in df.columns if c not in {*keys, ts, *tie_break}]
    w = Window.partitionBy(*keys).orderBy(*_order_desc([ts, *tie_break, *rest]))
    latest = rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    return latest.drop("_rank", *drop)


def merge_latest(
    snapshot: DataFrame | None,
    delta: DataFrame,
    keys: Sequence[str],
    ts: str,
    tie_break: Sequence[str] = (),
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Fold ``delta`` into ``snapshot``: per key the row with the newest
    ``ts`` wins, ties going to the latest ``tie_break`` values.  An older row
    never replaces a newer one, late rows are still folded in, and keys absent
    from ``delta`` stay unchanged."""
    rows = delta if snapshot is None else snapshot.unionByName(delta)
    return materialize_latest(rows, keys, ts, start, end, tie_break)


def lookup_features(
    spine: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    casts: dict[str, str] | None = None,
    broadcast_rows: int | None = None,
) -> DataFrame:
    """Add the snapshot's ``features`` to every spine row by exact key match.

    A NULL or unknown key gives NULL features; the spine keeps its row count
    because the snapshot holds one row per key.  ``broadcast_rows`` enables a
    size-checked broadcast of the snapshot; otherwise the planner (and AQE at
    runtime) chooses the join strategy.
    """
    casts = casts or {}
    right = snapshot.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        *[F.col(f).cast(casts[f]).alias(f) if f in casts else F.col(f) for f in features],
    )
    if broadcast_rows is not None:
        right = checked_broadcast(right, broadcast_rows)
    cond = None
    for k in keys:
        c = spine[k] == right[f"_k_{k}"]
        cond = c if cond is None else cond & c
    joined = spine.join(right, cond, "left")
    return joined.drop(*[f"_k_{k}" for k in keys])


@dataclass(frozen=True)
class AsOfSide:
    """One feature table for ``point_in_time_join``.

    ``available`` maps the feature timestamp column to the time the row may
    first be used (default: the timestamp itself).  ``tie_break`` orders rows
    with equal availability, the largest winning.
    """

    rows: DataFrame
    keys: Sequence[str]
    ts: str
    features: Sequence[str]
    ttl: dt.timedelta | None = None
    tie_break: Sequence[str] = ()
    available: ColumnFn | None = None
    casts: dict[str, str] = field(default_factory=dict)


def _micros(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


def point_in_time_join(
    spine: DataFrame,
    spine_keys: Sequence[str],
    spine_ts: str,
    side: AsOfSide,
    hot_key_rows: int = 2_000_000,
) -> DataFrame:
    """For every spine row, the values of the feature row with the same key
    whose availability time ``a`` satisfies ``spine_ts - ttl <= a <=
    spine_ts``, taking the largest ``a`` (then the largest ``tie_break``).

    The chosen row is returned whole, NULL values included; rows still tied
    are resolved by their feature values (largest first, NULL lowest).  No
    match gives NULL.  Spine rows with a NULL key or time never match.  Adding feature
    rows later than every spine time changes nothing.

    ``hot_key_rows`` bounds the spine rows of one key and time bucket that
    share a window partition; larger groups are split into salted slices,
    each receiving a copy of that group's feature rows.
    """
    if len(spine_keys) != len(side.keys):
        raise ValueError("spine and feature keys differ in number")
    clashes = sorted(set(side.features) & set(spine.columns))
    if clashes:
        raise ValueError(f"feature names already on the spine: {clashes}")
    keys = [f"_key{i}" for i in range(len(spine_keys))]
    ttl_us = None if side.ttl is None else int(side.ttl / dt.timedelta(microseconds=1))
    spine_cols = spine.columns

    def bucket(t_us: Column) -> Column:
        return F.lit(0).cast("bigint") if ttl_us is None else F.floor(t_us / F.lit(ttl_us))

    # Spine rows that can never match bypass the window entirely.
    spine_ok = F.col(spine_ts).isNotNull()
    for k in spine_keys:
        spine_ok = spine_ok & F.col(k).isNotNull()
    spine_flagged = spine.withColumn("_ok", spine_ok)

    probe = spine_flagged.filter("_ok").select(
        *[F.col(k).alias(n) for k, n in zip(spine_keys, keys)],
        _micros(F.col(spine_ts)).alias("_t"),
        F.struct(*spine_cols).alias("_s"),
    ).withColumn("_b", bucket(F.col("_t")))

    avail = F.col(side.ts) if side.available is None else side.available(F.col(side.ts))
    feats = side.rows.select(
        *[F.col(k).alias(n) for k, n in zip(side.keys, keys)],
        _micros(avail).alias("_t"),
        *[F.col(c).alias(f"_tb{i}") for i, c in enumerate(side.tie_break)],
        F.struct(
            *[
                (F.col(f).cast(side.casts[f]) if f in side.casts else F.col(f)).alias(f)
                for f in side.features
            ],
            _micros(avail).alias("_avail"),
        ).alias("_f"),
    ).filter(F.col("_t").isNotNull())
    for k in keys:
        feats = feats.filter(F.col(k).isNotNull())
    if ttl_us is None:
        feats = feats.withColumn("_b", bucket(F.col("_t")))
    else:
        own = F.floor(F.col("_t") / F.lit(ttl_us))
        feats = feats.withColumn("_b", F.explode(F.array(own, own + F.lit(1))))

    # Salt spine groups that are too large for one task: one hot-key list,
    # joined once to spine and feature rows together; a spine row takes one
    # slice by hash, a feature row is copied into every slice of its group.
    hot = F.broadcast(hot_keys(probe, [*keys, "_b"], hot_key_rows))
    n_tb = len(side.tie_break)
    union = probe.select(
        *keys, "_b", "_t", F.lit(1).alias("_kind"),
        *[F.lit(None).alias(f"_tb{i}") for i in range(n_tb)],
        F.lit(None).cast(feats.schema["_f"].dataType).alias("_f"), "_s",
    ).unionByName(
        feats.select(
            *keys, "_b", "_t", F.lit(0).alias("_kind"),
            *[f"_tb{i}" for i in range(n_tb)], "_f",
            F.lit(None).cast(probe.schema["_s"].dataType).alias("_s"),
        )
    )
    slices = F.coalesce(F.col("n_salts"), F.lit(1))
    union = union.join(hot, [*keys, "_b"], "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_kind") == 1, F.array(F.pmod(F.xxhash64("_s"), slices).cast("int")))
            .otherwise(F.sequence(F.lit(0), slices - F.lit(1)))
        ),
    ).drop("n_salts")
    w = (
        Window.partitionBy(*keys, "_b", "_salt")
        .orderBy("_t", "_kind", *[F.col(f"_tb{i}").asc_nulls_first() for i in range(n_tb)], "_f")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = union.withColumn("_m", F.last("_f", ignorenulls=True).over(w)).filter(
        F.col("_kind") == 1
    )
    if ttl_us is not None:
        in_ttl = F.col("_m._avail") >= F.col("_t") - F.lit(ttl_us)
        matched = matched.withColumn("_m", F.when(in_ttl, F.col("_m")))

    feature_types = {f.name: f.dataType for f in feats.schema["_f"].dataType.fields}
    answered = matched.select(
        *[F.col(f"_s.{c}").alias(c) for c in spine_cols],
        *[F.col(f"_m.{f}").alias(f) for f in side.features],
    )
    unmatched = spine_flagged.filter(~F.col("_ok")).select(
        *spine_cols,
        *[F.lit(None).cast(feature_types[f]).alias(f) for f in side.features],
    )
    return answered.unionByName(unmatched)


def retrieve_features(
    spine: DataFrame,
    refs: Sequence[str],
    views: Mapping[str, tuple[FeatureView, DataFrame]],
    prefixed: bool = False,
    broadcast_rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add features named by ``view:feature`` references to every spine row.

    ``views`` maps a view name to its declaration and its snapshot (one row
    per key).  Each view is joined once on its own keys, with its features at
    their declared types; an unknown or NULL key gives NULL.  With
    ``prefixed`` the output columns are named ``view__feature``; otherwise a
    name used by two views is an error.
    """
    wanted: dict[str, list[str]] = {}
    for ref in refs:
        view_name, _, feature = ref.partition(":")
        if view_name not in views:
            raise KeyError(f"unknown feature view {view_name!r}")
        if feature not in views[view_name][0].feature_names:
            raise KeyError(f"view {view_name!r} has no feature {feature!r}")
        wanted.setdefault(view_name, []).append(feature)
    out_names = [
        f"{v}__{f}" if prefixed else f for v, feats in wanted.items() for f in feats
    ]
    clashes = {n for n in out_names if out_names.count(n) > 1} | (set(out_names) & set(spine.columns))
    if clashes:
        raise ValueError(f"feature names clash: {sorted(clashes)}; use prefixed=True")
    out = spine
    for view_name, feats in wanted.items():
        view, snapshot = views[view_name]
        types = dict(view.fields)
        renamed = snapshot.select(
            *view.keys,
            *[F.col(f).cast(types[f]).alias(f"{view_name}__{f}" if prefixed else f) for f in feats],
        )
        names = [f"{view_name}__{f}" if prefixed else f for f in feats]
        out = lookup_features(
            out, renamed, list(view.keys), names,
            broadcast_rows=(broadcast_rows or {}).get(view_name),
        )
    return out


def retrieve_service(
    spine: DataFrame,
    service: FeatureService,
    snapshots: Mapping[str, DataFrame],
    prefixed: bool = False,
    broadcast_rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Every feature of every view in ``service`` for every spine row."""
    views = {v.name: (v, snapshots[v.name]) for v in service.views}
    return retrieve_features(
        spine, service.feature_refs(), views, prefixed, broadcast_rows
    )
