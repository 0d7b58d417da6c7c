"""Quality checks fire on planted violations and count them exactly."""

from __future__ import annotations

import datetime as dt

from featurekit.operators.quality import (
    Rule,
    check_accepted_values,
    check_keys_not_null,
    check_no_leakage,
    check_not_future,
    check_range,
    check_sparsity,
    check_unique_keys,
    quality_report,
)
from featurekit.plans.loan_quality import LOAN_RULES

T = dt.datetime


def test_single_checks(spark):
    df = spark.createDataFrame(
        [("a", T(2010, 1, 1), 5.0, "x"), ("a", T(2010, 1, 1), -1.0, "y"), (None, None, None, None),
         ("b", T(2030, 1, 1), 101.0, "z"), (None, None, 7.0, "z")],
        "k string, ts timestamp, v double, c string",
    )
    assert check_range(df, "v", 0, 100).count() == 2
    assert check_range(df, "v", min_value=0).count() == 1
    assert check_range(df, "v", 0, 100, inclusive=False).count() == 2
    assert sorted(tuple(r) for r in check_accepted_values(df, "c", ["x"]).collect()) == [
        ("y", 1), ("z", 2)]
    assert check_keys_not_null(df, ["k"], "ts").count() == 2
    dupes = {(r.k, r.ts): r.cnt for r in check_unique_keys(df, ["k"], "ts").collect()}
    assert dupes == {("a", T(2010, 1, 1)): 2, (None, None): 2}
    assert check_not_future(df, "ts", T(2020, 1, 1)).count() == 1


def test_leakage_and_sparsity(spark):
    feats = spark.createDataFrame([("a", T(2010, 2, 1)), ("b", T(2010, 1, 1)), (None, T(2011, 1, 1))],
                                  "id string, ts timestamp")
    events = spark.createDataFrame([("a", T(2010, 1, 1)), ("a", T(2010, 3, 1)), ("b", None)],
                                   "id string, ts timestamp")
    leaks = check_no_leakage(feats, events, "id", "ts", "ts").collect()
    assert [tuple(r) for r in leaks] == [("a", T(2010, 2, 1), T(2010, 1, 1))]

    rows = spark.createDataFrame([(None, None)] * 2 + [(1.0, None)] * 18, "a double, b double")
    assert check_sparsity(rows, ["a", "b"], 0.05).collect()[0].total_rows == 20
    assert check_sparsity(rows, ["a", "b"], 0.2).count() == 0
    empty = rows.filter("false")
    assert check_sparsity(empty, ["a", "b"]).count() == 0


def test_report_counts_and_status(spark):
    t1 = spark.createDataFrame([(None, 5.0, "x"), ("a", -2.0, "q"), ("b", 3.0, "r"), ("c", None, "q")],
                               "k string, v double, c string")
    rules = [
        Rule("t1", "not_null", "k"),
        Rule("t1", "range", "v", "warn", min_value=0),
        Rule("t1", "accepted_values", "c", values=("x",)),
        Rule("t1", "range", "v", min_value=-10, max_value=10),
    ]
    got = {(r.check_name, r.column_name, r.severity): (r.failures, r.status)
           for r in quality_report({"t1": t1}, rules).collect()}
    assert got == {
        ("not_null", "k", "error"): (1, "fail"),
        ("range", "v", "warn"): (1, "warn"),
        ("accepted_values", "c", "error"): (2, "fail"),
        ("range", "v", "error"): (0, "pass"),
    }


def test_loan_suite_has_34_rules():
    assert len(LOAN_RULES) == 34
    assert sum(r.severity == "warn" for r in LOAN_RULES) == 5


def test_expand_counts_splits_large_groups(spark):
    from featurekit.operators.joins import expand_counts

    df = spark.createDataFrame([("a", 25), ("b", 1), ("c", 0)], "k string, n bigint")
    got = expand_counts(df, "n", chunk=4).groupBy("k").count().collect()
    assert sorted(tuple(r) for r in got) == [("a", 25), ("b", 1)]


def test_leakage_counts_copies(spark):
    feats = spark.createDataFrame([("a", T(2010, 2, 1))] * 3, "id string, ts timestamp")
    events = spark.createDataFrame([("a", T(2010, 1, 1))] * 4 + [("a", T(2010, 2, 1))],
                                   "id string, ts timestamp")
    assert check_no_leakage(feats, events, "id", "ts", "ts").count() == 12


def test_check_not_null(spark):
    from featurekit.operators.quality import check_not_null

    df = spark.createDataFrame([("a",), (None,), ("",)], "k string")
    assert [r.k for r in check_not_null(df, "k").collect()] == [None]


def test_hot_keys_and_slices(spark):
    from featurekit.operators.joins import fits_broadcast, hot_keys

    rows = [("hot",)] * 25 + [("warm",)] * 5 + [("cold",)] * 2 + [(None,)] * 6
    df = spark.createDataFrame(rows, "k string")
    got = {r.k: r.n_salts for r in hot_keys(df, ["k"], 5).collect()}
    assert got == {"hot": 5, None: 2}
    assert fits_broadcast(df, 38, 10_000) and not fits_broadcast(df, 37, 10_000)
    assert not fits_broadcast(df.selectExpr("repeat('x', 1000) long_text"), 38, 10_000)
