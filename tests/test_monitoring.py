"""Approximate profiles and quantiles stay within their stated bounds of
the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from featurekit.plans import loans, monitoring
from featurekit.sources.tables import ACCEPTED_EXPORT_COLUMNS


def test_column_profile(spark, odd_tables):
    raw = spark.read.parquet(f"{odd_tables}/accepted_raw.parquet")
    got = {r.column_name: r for r in monitoring.approx_raw_column_profile(spark, odd_tables).collect()}
    assert set(got) == set(ACCEPTED_EXPORT_COLUMNS)
    exact = raw.agg(*[
        F.struct(F.count(F.col(f"`{c}`")), F.count_if(F.trim(F.col(f"`{c}`")) == ""),
                 F.count_distinct(F.col(f"`{c}`"))).alias(c)
        for c in ACCEPTED_EXPORT_COLUMNS
    ]).first()
    for c in ACCEPTED_EXPORT_COLUMNS:
        nn, blank, distinct = exact[c]
        assert got[c].non_null == nn and got[c].blank == blank
        assert abs(got[c].distinct_estimate - distinct) <= 0.05 * distinct


def test_quantile_ranks(spark, odd_tables):
    staged = loans.staged_accepted_rows(spark, odd_tables).filter(F.col("event_timestamp").isNotNull())
    values = {}
    for r in staged.select(F.year("event_timestamp").alias("y"), *monitoring.QUANTILE_COLUMNS).collect():
        for c in monitoring.QUANTILE_COLUMNS:
            if r[c] is not None:
                values.setdefault((r.y, c), []).append(r[c])
    for row in monitoring.approx_loan_quantiles(spark, odd_tables).collect():
        for c in monitoring.QUANTILE_COLUMNS:
            data = sorted(values.get((row.issue_year, c), []))
            for q in (50, 90):
                got = row[f"{c}_p{q}"]
                if not data:
                    assert got is None
                    continue
                n = len(data)
                assert got in data
                lo = sum(v < got for v in data)
                hi = sum(v <= got for v in data)
                target = q / 100 * n
                assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_borrowers_per_state(spark, odd_tables):
    staged = loans.staged_accepted_rows(spark, odd_tables).filter(
        F.col("addr_state").isNotNull() & F.col("event_timestamp").isNotNull())
    exact = {(r.addr_state, r.y): (r.n, r.d) for r in staged.groupBy(
        "addr_state", F.year("event_timestamp").alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("d")).collect()}
    got = monitoring.approx_borrowers_per_state(spark, odd_tables).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[(r.addr_state, r.issue_year)]
        assert r.lines == n
        assert abs(r.distinct_borrowers_estimate - d) <= 0.05 * d
