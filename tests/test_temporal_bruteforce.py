"""Rolling windows, lags, history pairs and as-of joins against brute-force
Python versions on random rows with NULL keys, NULL times, repeated rows,
equal times and exact window boundaries."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from featurekit.operators.store import AsOfSide, merge_latest, materialize_latest, point_in_time_join
from featurekit.operators.temporal import (
    lag_previous,
    prior_history_join,
    rolling_count,
    rolling_sum,
)

BASE = dt.datetime(2010, 1, 1)
DAY = dt.timedelta(days=1)
LOOKBACK = dt.timedelta(days=30)


def _times(rng, n):
    # Day-aligned times make equal times and exact 30-day boundaries common.
    return [None if rng.random() < 0.08 else BASE + rng.randrange(0, 120) * DAY for _ in range(n)]


def _fact_rows(seed=7, n=300):
    rng = random.Random(seed)
    keys = ["CA"] * 6 + ["NY", "TX", None]          # CA is a hot key
    times = _times(rng, n)
    rows = []
    for i in range(n):
        amount = None if rng.random() < 0.1 else float(rng.randrange(1, 50))
        status = rng.choice(["Charged Off", "Fully Paid", None])
        rows.append((rng.choice(keys), f"L{rng.randrange(0, 60):03d}", times[i], amount, status))
    rows += rows[:20]                                 # exact copies
    return rows


FACT_SCHEMA = "k string, id string, ts timestamp, amount double, status string"


def _brute_rolling(rows):
    out = []
    for k, i, t, a, s in rows:
        if t is None:
            frame = [r for r in rows if r[0] == k and r[2] is None]
        else:
            frame = [r for r in rows if r[0] == k and r[2] is not None and t - LOOKBACK <= r[2] < t]
        vals = [r[3] for r in frame if r[3] is not None]
        out.append((k, i, t, a, s, sum(vals) if vals else None,
                    sum(1 for r in frame if r[4] == "Charged Off")))
    return sorted(out, key=repr)


@pytest.mark.parametrize("splits", [1, 3, 7])
def test_rolling_sum_and_count(spark, splits):
    rows = _fact_rows()
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    summed = rolling_sum(df, ["k"], "ts", "amount", LOOKBACK, "s", splits=splits)
    both = rolling_count(summed, ["k"], "ts", LOOKBACK, "c", where=F.col("status") == "Charged Off",
                         splits=splits)
    got = sorted([tuple(r) for r in both.collect()], key=repr)
    assert got == _brute_rolling(rows)


def test_rolling_rejects_calendar_lookback(spark):
    df = spark.createDataFrame(_fact_rows(n=5), FACT_SCHEMA)
    with pytest.raises(TypeError):
        rolling_sum(df, ["k"], "ts", "amount", "1 month", "s")


def _brute_lag(rows):
    def order(r):
        return (r[2] is None, r[2] or BASE, r[1], (r[3] is not None, r[3] or 0.0))

    out = []
    for k in {r[0] for r in rows}:
        group = sorted([r for r in rows if r[0] == k], key=order)
        prev = None
        for r in group:
            out.append((r[0], r[1], r[2], r[3], prev))
            prev = r[3]
    return sorted(out, key=repr)


@pytest.mark.parametrize("one_group", [False, True])
def test_lag_previous(spark, one_group):
    rows = [(None if one_group else k, i, t, a) for k, i, t, a, _ in _fact_rows(seed=11)]
    df = spark.createDataFrame(rows, "k string, id string, ts timestamp, amount double")
    got = lag_previous(df, ["k"], ["ts", "id"], "amount", "prev")
    assert sorted([tuple(r) for r in got.collect()], key=repr) == _brute_lag(rows)


def _brute_history(rows):
    months = {(k, t) for k, t, _ in rows}
    out = []
    for k, m in months:
        hist = [r for r in rows if k is not None and m is not None and r[0] == k
                and r[1] is not None and r[1] < m]
        if hist:
            out += [(k, m, 1, h[1], h[2]) for h in hist]
        else:
            out.append((k, m, 0, None, None))
    return sorted(out, key=repr)


def test_prior_history_join(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c", None]),
             None if rng.random() < 0.1 else BASE + rng.randrange(0, 6) * 31 * DAY,
             float(rng.randrange(100))) for _ in range(80)]
    rows += rows[:5]
    df = spark.createDataFrame(rows, "k string, m timestamp, v double")
    got = prior_history_join(df, "k", "m", ["v"], "m", "pm").select("k", "m", "has_history", "pm", "v")
    assert sorted([tuple(r) for r in got.collect()], key=repr) == _brute_history(rows)


def _brute_asof(spine, feats, ttl, delay_days=0):
    out = []
    for rid, k, t in spine:
        best = None
        if k is not None and t is not None:
            for fk, ft, load, v in feats:
                if fk != k or ft is None:
                    continue
                avail = ft + delay_days * DAY
                if t - ttl <= avail <= t:
                    cand = (avail, load, (v is not None, v or 0.0))
                    if best is None or cand > best[0]:
                        best = (cand, v)
        out.append((rid, k, t, None if best is None else best[1]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("hot_rows,delay", [(2_000_000, 0), (3, 0), (3, 5)])
def test_point_in_time_join(spark, hot_rows, delay):
    rng = random.Random(5)
    keys = ["a"] * 5 + ["b", "c", None]
    spine = [(i, rng.choice(keys), None if rng.random() < 0.05 else
              BASE + rng.randrange(0, 200) * DAY + dt.timedelta(hours=rng.randrange(24)))
             for i in range(150)]
    feats = [(rng.choice(keys), None if rng.random() < 0.05 else BASE + rng.randrange(0, 200) * DAY,
              BASE + rng.randrange(0, 3) * DAY, None if rng.random() < 0.2 else float(i))
             for i in range(120)]
    spine_df = spark.createDataFrame(spine, "rid bigint, k string, t timestamp")
    feat_df = spark.createDataFrame(feats, "k string, ft timestamp, load timestamp, v double")
    ttl = dt.timedelta(days=30)
    side = AsOfSide(
        rows=feat_df, keys=["k"], ts="ft", features=["v"], ttl=ttl, tie_break=["load"],
        available=(lambda c: c + F.expr(f"INTERVAL {delay} DAYS")) if delay else None,
    )
    got = point_in_time_join(spine_df, ["k"], "t", side, hot_key_rows=hot_rows)
    assert got.count() == len(spine)
    assert sorted([tuple(r) for r in got.collect()], key=repr) == _brute_asof(spine, feats, ttl, delay)


def test_point_in_time_join_ignores_future_rows(spark):
    spine = spark.createDataFrame([(1, "a", BASE + 10 * DAY), (2, "b", BASE + 20 * DAY)],
                                  "rid bigint, k string, t timestamp")
    feats = [("a", BASE + 5 * DAY, 1.0), ("b", BASE + 19 * DAY, 2.0)]
    later = feats + [("a", BASE + 11 * DAY, 9.0), ("b", BASE + 400 * DAY, 9.0)]

    def run(rows):
        df = spark.createDataFrame(rows, "k string, ft timestamp, v double")
        side = AsOfSide(rows=df, keys=["k"], ts="ft", features=["v"], ttl=dt.timedelta(days=365))
        return sorted(tuple(r) for r in point_in_time_join(spine, ["k"], "t", side).collect())

    assert run(feats) == run(later)


def test_incremental_merge_equals_full_for_any_split(spark):
    rng = random.Random(9)
    rows = [(f"L{rng.randrange(30)}", BASE + rng.randrange(0, 50) * DAY,
             BASE + rng.randrange(0, 400) * DAY, float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "id string, ts timestamp, load timestamp, v double")
    full = materialize_latest(df, ["id"], "ts", tie_break=["load"])
    expected = sorted(tuple(r) for r in full.collect())
    for cuts in ([BASE + 100 * DAY], [BASE + 50 * DAY, BASE + 200 * DAY, BASE + 300 * DAY]):
        snapshot = None
        bounds = [None, *cuts, None]
        for lo, hi in zip(bounds, bounds[1:]):
            part = df
            if lo is not None:
                part = part.filter(F.col("load") >= F.lit(lo))
            if hi is not None:
                part = part.filter(F.col("load") < F.lit(hi))
            snapshot = merge_latest(snapshot, part, ["id"], "ts", ["load"])
        assert sorted(tuple(r) for r in snapshot.collect()) == expected


def test_retrieve_features_by_reference(spark):
    from featurekit.operators.store import retrieve_features, retrieve_service
    from featurekit.sources.feature_view import FeatureService, FeatureView

    a = FeatureView("a", ("k",), "ts", (("x", "float"), ("y", "string")))
    b = FeatureView("b", ("s",), "ts", (("x", "bigint"),))
    snap_a = spark.createDataFrame([("k1", BASE, 1.5, "p")], "k string, ts timestamp, x double, y string")
    snap_b = spark.createDataFrame([("s1", BASE, 7)], "s string, ts timestamp, x bigint")
    spine = spark.createDataFrame([(1, "k1", "s1"), (2, "k9", None), (3, None, "s1")],
                                  "rid int, k string, s string")
    views = {"a": (a, snap_a), "b": (b, snap_b)}
    got = retrieve_features(spine, ["a:x", "b:x"], views, prefixed=True).orderBy("rid").collect()
    assert [(r.rid, r.a__x, r.b__x) for r in got] == [(1, 1.5, 7), (2, None, None), (3, None, 7)]
    with pytest.raises(ValueError):
        retrieve_features(spine, ["a:x", "b:x"], views)
    with pytest.raises(KeyError):
        retrieve_features(spine, ["a:zzz"], views)
    whole = retrieve_service(spine, FeatureService("svc", (a, b)), {"a": snap_a, "b": snap_b},
                             prefixed=True)
    assert whole.columns == ["rid", "k", "s", "a__x", "a__y", "b__x"]
    assert whole.count() == 3


def test_point_in_time_join_rejects_name_clash(spark):
    spine = spark.createDataFrame([(1, "a", BASE)], "v bigint, k string, t timestamp")
    feats = spark.createDataFrame([("a", BASE, 1.0)], "k string, ft timestamp, v double")
    with pytest.raises(ValueError):
        point_in_time_join(spine, ["k"], "t", AsOfSide(rows=feats, keys=["k"], ts="ft", features=["v"]))


def test_retrieve_service_with_checked_broadcast(spark):
    from featurekit.operators.store import retrieve_service
    from featurekit.sources.feature_view import FeatureService, FeatureView

    view = FeatureView("v", ("k",), "ts", (("x", "float"),))
    snap = spark.createDataFrame([("a", BASE, 2.5), ("b", BASE, 3.5)], "k string, ts timestamp, x double")
    spine = spark.createDataFrame([("a",), ("a",), ("z",), (None,)], "k string")
    for limit in (1, 10):
        got = retrieve_service(spine, FeatureService("s", (view,)), {"v": snap},
                               broadcast_rows={"v": limit})
        assert sorted((r.k, r.x) for r in got.collect() if r.k) == [("a", 2.5), ("a", 2.5), ("z", None)]
        assert got.count() == 4
