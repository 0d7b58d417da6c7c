"""Column builders on small hand-made rows, including awkward values."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featurekit.functions import columns as C
from featurekit.functions import encodings as E
from featurekit.sources.ingest import normalize_name, normalize_name_col


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_decimal(spark):
    values = [" 10.65", "12,000", "$5000", "n/a", "1e5", "-2.5", "", None, "1d", "NaN",
              "Infinity", "+3", "5.", ".5", "7\n", "  "]
    got = _one_col(spark, values, C.parse_decimal)
    assert got == [10.65, None, None, None, 100000.0, -2.5, None, None, None, None,
                   None, 3.0, None, None, None, None]


def test_parse_percent(spark):
    got = _one_col(spark, [" 10.65%", "150%", "-2.5%", "%", "", None, "1%%"], C.parse_percent)
    assert got == [10.65, 150.0, -2.5, None, None, None, 1.0]


def test_parse_month_year(spark):
    got = _one_col(spark, ["Dec-2011", "dec-2011", "DEC-2011", "Dec-2011\n", "Abc-2011",
                           "", None, " Dec-2011", "Sept-2011"], C.parse_month_year)
    midnight = dt.datetime(2011, 12, 1)
    assert got == [midnight, midnight, midnight, None, None, None, None, None, None]


def test_parse_mixed_date(spark):
    values = ["2010-05-06", "5/6/2010", "05/06/2010", "2010-02-30", "2/30/2015", "2/29/2008",
              "2010-05-06\n", "2010/05/06", "0000-00-00", "May-2012", "unknown", "", None]
    got = _one_col(spark, values, C.parse_mixed_date)
    d = dt.date
    assert got == [d(2010, 5, 6), d(2010, 5, 6), d(2010, 5, 6), None, None, d(2008, 2, 29),
                   None, None, None, None, None, None, None]
    ts = _one_col(spark, values[:2], C.parse_mixed_date_ts)
    assert ts == [dt.datetime(2010, 5, 6), dt.datetime(2010, 5, 6)]
    edges = ["0001-01-01", "0000-01-01", "1/1/0000", "12/31/9999", "2010-5-6", "5/6/10", "13/1/2010",
             " 2010-05-06", "2010-05-06 ", "5/6/2010\n", "-2010-05-06"]
    assert _one_col(spark, edges, C.parse_mixed_date) == [
        d(1, 1, 1), None, None, d(9999, 12, 31), None, None, None, None, None, None, None]


def test_a_range_of_mixed_dates_matches_few_patterns(spark):
    date = C.parse_mixed_date("v")
    kept = spark.createDataFrame([("5/6/2010",)], "v string").filter(date.between("2007-01-01", "2011-12-31"))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    # One match per way of writing a date, for each end of the range.
    assert kept.count() == 1 and plan.count("RLIKE(") <= 4


def test_normalize_text(spark):
    got = _one_col(spark, [" 60 MONTHS", "36 months", "   ", "", None], C.normalize_text)
    assert got == ["60 months", "36 months", "", None, None]


def test_first_year(spark):
    got = _one_col(spark, ["5/6/2008", "2010/05/06", "May-2012", "0000-00-00", "unknown",
                           "", None, "12-ab", "x2009y", "123-4"], C.first_year)
    assert got == [2008, 2010, 2012, 0, None, None, None, 12, 2009, 123]


def test_null_outside_range_and_bucketize(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 599.99, 600.0, 899.0, 900.0, None]],
                               "v double")
    rows = df.select(
        C.null_outside_range("v", 0, 600).alias("r"),
        C.bucketize("v", [0, 600, 900], ["low", "high"]).alias("b"),
        C.bucketize("v", [0, 600, 900]).alias("i"),
    ).collect()
    assert [r.r for r in rows] == [None, 0.0, 599.99, 600.0, None, None, None]
    assert [r.b for r in rows] == ["other", "low", "low", "high", "high", "other", "other"]
    assert [r.i for r in rows] == [None, 0, 0, 1, 1, None, None]


def test_safe_divide_and_smoothed_ratio(spark):
    df = spark.createDataFrame([(10, 4), (10, 0), (None, 4), (10, None), (10, -1)],
                               "n bigint, d bigint")
    rows = df.select(
        C.safe_divide("n", "d").alias("q"),
        C.safe_divide("n", "d", 0.0).alias("q0"),
        C.smoothed_ratio("n", "d").alias("s"),
    ).collect()
    assert [r.q for r in rows] == [2.5, None, None, None, -10.0]
    assert [r.q0 for r in rows] == [2.5, 0.0, None, 0.0, -10.0]
    assert [r.s for r in rows] == [2.0, 10.0, None, None, None]


def test_weekday_from_parts(spark):
    df = spark.createDataFrame(
        [(5, "may"), (29, "feb"), (31, "feb"), (31, "apr"), (1, "JANUARY"), (1, "xyz"),
         (None, "may"), (3, None)],
        "d int, m string",
    )
    got = [r[0] for r in df.select(C.weekday_from_parts("d", "m")).collect()]
    assert got == [0, 4, None, None, 1, None, None, None]


def test_fixed_width_bin(spark):
    got = _one_col(spark, [18, 39, 40, 100, 0, -1, None], C.fixed_width_bin, "int")
    assert got == ["10-19", "30-39", "40-49", "100-109", "0-9", "-10--1", None]


def test_parse_iso_to_utc(spark):
    values = ["2011-03-02T10:00:00-08:00", "2011-03-02T10:00:00Z", "2011-03-02 10:00:00",
              "2011-03-02T10:00:00+05:30", "2011-03-02T10:00:00", "2011-02-30T10:00:00Z",
              "not a time", None, "2011-03-02T10:00:00.5Z", "2011-03-02T10:00:00+19:00",
              "2011-03-02T25:00:00Z"]
    got = _one_col(spark, values, C.parse_iso_to_utc)
    t = dt.datetime
    assert got == [t(2011, 3, 2, 18), t(2011, 3, 2, 10), t(2011, 3, 2, 10), t(2011, 3, 2, 4, 30),
                   t(2011, 3, 2, 10), None, None, None, None, None, None]


def test_literal_encodings(spark):
    df = spark.createDataFrame(
        [("yes", "tertiary", "jan"), ("no", "unknown", "dec"), ("YES", "Primary", "Jan"),
         (" no", None, None), (None, "other", "sept")],
        "f string, e string, m string",
    )
    rows = df.select(
        E.encode_binary("f").alias("b"), E.encode_ordinal("e").alias("o"),
        E.encode_month("m").alias("m"), E.cross_features(["e", "f"]).alias("x"),
    ).collect()
    assert [r.b for r in rows] == [1, 0, None, None, None]
    assert [r.o for r in rows] == [3, 0, None, None, None]
    assert [r.m for r in rows] == [1, 12, None, None, None]
    assert [r.x for r in rows] == ["tertiary_yes", "unknown_no", "Primary_YES", "nan_ no",
                                   "other_nan"]


def test_truncate_time_rejects_unknown_unit():
    import pytest

    with pytest.raises(ValueError):
        C.truncate_time("ts", "decade")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=" -_aZ9%é\tx.()", max_size=12), min_size=1, max_size=20))
def test_normalize_name_agrees_with_column_version(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(normalize_name_col(F.col("n"))).collect()]
    assert got == [normalize_name(n) for n in names]


def test_normalize_name_examples():
    assert normalize_name("Debt-To-Income Ratio") == "debt_to_income_ratio"
    assert normalize_name("2nd Pay") == "c_2nd_pay"
    assert normalize_name("a - b") == "a___b"
    assert normalize_name("   ") == "_empty_"
    assert normalize_name("Risk_Score") == "risk_score"


def test_frame_level_steps_and_strict_mode(spark):
    import pytest
    from pyspark.errors import PySparkException

    from featurekit.functions import frames

    # Made-up raw text, including one junk number.
    df = spark.createDataFrame([(" 10.5", "12%", "Dec-2011", "5/6/2010"),
                                ("", None, "", "junk"), ("$5", "1%", "jan-2012", "")],
                               "n string, p string, m string, d string")
    typed = frames.cast_mixed_dates(
        frames.cast_month_year(frames.cast_percent(frames.cast_numeric(df, ["n"]), ["p"]), ["m"]),
        "d",
    ).collect()
    assert [r.n for r in typed] == [10.5, None, None]
    assert [r.p for r in typed] == [12.0, None, 1.0]
    assert typed[0].d == dt.date(2010, 5, 6) and typed[0].event_timestamp == dt.datetime(2010, 5, 6)
    with pytest.raises(PySparkException):
        frames.cast_numeric(df, ["n"], strict=True).collect()
    clean = df.filter("n <> '$5'")
    assert [r.n for r in frames.cast_numeric(clean, ["n"], strict=True).collect()] == [10.5, None]


def test_utc_conversions(spark):
    from featurekit.functions import frames

    df = spark.createDataFrame([(dt.datetime(2011, 3, 13, 10, 30),)], "t timestamp_ntz")
    zoned = df.select(C.ntz_as_utc_instant("t").alias("z"))
    assert zoned.schema["z"].dataType.simpleString() == "timestamp"
    back = frames.to_utc(zoned, "z", "w").first()
    assert back.w == dt.datetime(2011, 3, 13, 10, 30)
    assert zoned.select(F.unix_micros("z")).first()[0] == 1300012200000000
