"""Learned encoders: codes, shares and one-hot flags."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from featurekit.operators.encoders import (
    apply_frequency_encoder,
    apply_label_encoder,
    fit_frequency_encoder,
    fit_label_encoder,
    group_mean,
    one_hot_long,
    one_hot_wide,
)


def test_label_codes_sorted_by_code_point_without_gaps(spark):
    rng = random.Random(1)
    # Made-up category labels with case, accents and CJK for ordering.
    alphabet = ["a", "B", "b", "é", "Z", "_", "漢", "1"]
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 4))) for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v string").repartition(7)
    state = fit_label_encoder(df, "v", "code")
    codes = {r.v: r.code for r in state.collect()}
    expected = {v: i for i, v in enumerate(sorted(set(values)))}
    assert codes == expected
    scored = apply_label_encoder(df, state, "v", "code").collect()
    assert all((r.code is None) == (r.v is None) for r in scored)


def test_frequency_shares_sum_to_one(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("c",)], "m string")
    state = fit_frequency_encoder(df, "m", "share")
    shares = {r.m: r.share for r in state.collect()}
    assert shares == {"a": 0.5, "b": 0.25, "c": 0.25}
    new = spark.createDataFrame([("a",), ("zzz",), (None,)], "m string")
    got = [r.share for r in apply_frequency_encoder(new, state, "m", "share").orderBy("m").collect()]
    assert sorted(got, key=lambda x: (x is None, x)) == [0.5, None, None]


def test_group_mean_null_key(spark):
    df = spark.createDataFrame([("x", 1), ("x", 3), (None, 100), ("y", 5)], "e string, d bigint")
    got = {(r.e, r.d): r.avg_d for r in group_mean(df, "e", "d", "avg_d").collect()}
    assert got == {("x", 1): 2.0, ("x", 3): 2.0, (None, 100): None, ("y", 5): 5.0}


def test_one_hot_forms(spark):
    df = spark.createDataFrame([(1, "admin.", "cellular"), (2, None, "telephone"), (3, "cook", None)],
                               "id bigint, job string, contact string")
    long = one_hot_long(df, "id", ["job", "contact"]).collect()
    assert len(long) == 3 * 4
    flags = {(r.id, r.feature_name): r.flag for r in long}
    assert flags[(1, "job_admin.")] and not flags[(2, "job_admin.")] and not flags[(2, "job_cook")]
    wide = one_hot_wide(df, ["job", "contact"])
    assert "job" not in wide.columns and "job_cook" in wide.columns
    assert wide.filter("id = 2").first()["contact_telephone"] is True


def test_wide_one_hot_keeps_categories_that_differ_in_case(spark):
    from featurekit.operators.encoders import one_hot_wide

    df = spark.createDataFrame([(1, "Admin"), (2, "admin"), (3, None)], "id int, job string")
    rows = one_hot_wide(df, ["job"]).orderBy("id")
    assert rows.columns == ["id", "job_Admin", "job_admin_2"]
    assert [tuple(r) for r in rows.collect()] == [(1, True, False), (2, False, True), (3, False, False)]


def test_long_one_hot_takes_any_number_of_categories(spark):
    df = spark.range(10_001).selectExpr("id", "concat('job', id) job")
    flags = one_hot_long(df.filter("id < 3"), "id", ["job"])
    assert sorted(r.feature_name for r in flags.filter("flag").collect()) == ["job_job0", "job_job1", "job_job2"]
    both = df.unionAll(spark.createDataFrame([(-1, None)], "id long, job string"))
    counts = (
        one_hot_long(both, "id", ["job"]).filter("id in (-1, 7)")
        .groupBy("id").agg(F.count_distinct("feature_name"), F.count_if("flag")).orderBy("id")
    )
    assert [tuple(r) for r in counts.collect()] == [(-1, 10_001, 0), (7, 10_001, 1)]
