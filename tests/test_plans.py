"""Plan shape: no Python UDFs or cartesian products, filters and column
selection pushed into the Parquet scans, top-1-per-key limits before the
shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from featurekit.operators.store import materialize_latest
from featurekit.plans import analytics, contacts, loads, loan_quality, loans, monitoring
from featurekit.sources.tables import ACCEPTED_EXPORT_COLUMNS

JOBS = [
    loans.lookup_online_features, loans.build_training_set_asof,
    loans.build_customer_rolling_12m, loan_quality.run_quality_suite,
    analytics.rolling_state_loan_amount_365d, analytics.previous_loan_per_customer,
    analytics.prior_month_history_pairs, analytics.state_month_approval_rate,
    contacts.one_hot_job_contact, contacts.avg_duration_by_education,
    loads.raw_load_audit, loads.dedupe_raw_accepted, monitoring.approx_raw_column_profile,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JIT_LIMIT_BYTES = 8000


def _method_sizes(df) -> list[int]:
    """Largest generated method of each stage in bytes, -1 where it doesn't compile."""
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    return [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]


def test_staging_is_small_enough_for_the_jvm_to_compile(spark, small_tables):
    staged = loans.staged_accepted_rows(spark, small_tables, ("ingested_at",))
    assert all(0 <= size <= JIT_LIMIT_BYTES for size in _method_sizes(staged))


def test_features_of_a_period_are_small_enough_to_compile(spark, small_tables):
    in_range = F.col("event_timestamp").between(F.lit(loans.SNAPSHOT_START), F.lit(loans.SNAPSHOT_END))
    features = loans.loan_feature_rows(spark, small_tables).filter(in_range)
    assert all(0 <= size <= JIT_LIMIT_BYTES for size in _method_sizes(features))


def test_reading_exports_is_small_enough_to_compile(spark, scratch):
    # A made-up export with one line.
    with open(f"{scratch}/a.csv", "w") as f:
        f.write(",".join(ACCEPTED_EXPORT_COLUMNS) + "\n1" + "," * (len(ACCEPTED_EXPORT_COLUMNS) - 1) + "\n")
    assert -1 not in _method_sizes(loads.ingest_accepted(spark, scratch))


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian(spark, small_tables, job):
    plan = _plan(job(spark, small_tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_prunes_columns(spark, small_tables):
    plan = _plan(contacts.contact_ratio_features(spark, small_tables))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<contact_id:bigint,balance:bigint,duration:bigint,campaign:int>" in scan


def test_snapshot_filter_reaches_stored_scan(spark, small_tables, scratch):
    features = loans.loan_feature_rows(spark, small_tables)
    features.write.parquet(f"{scratch}/features")
    stored = spark.read.parquet(f"{scratch}/features")
    plan = _plan(loans.loan_snapshot(stored))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(event_timestamp), GreaterThanOrEqual(event_timestamp" in scan


def test_latest_per_key_limits_before_shuffle(spark, small_tables):
    raw = spark.read.parquet(f"{small_tables}/accepted_raw.parquet")
    plan = _plan(materialize_latest(raw, ["id"], "ingested_at"))
    assert "WindowGroupLimit" in plan
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def _snapshot(spark, tables):
    return loans.loan_snapshot(loans.loan_feature_rows(spark, tables))


def _rolling_12m(spark, tables):
    return loans.customer_rolling_12m(loans.staged_accepted_rows(spark, tables))


def _latest_lines(spark, tables):
    return loads.latest_raw_lines(spark.read.parquet(f"{tables}/accepted_raw.parquet"))


FACT_WINDOW_JOBS = [
    loans.build_training_set_asof, _snapshot, _rolling_12m,
    analytics.rolling_state_chargeoffs_365d, analytics.previous_loan_per_customer,
    analytics.loan_status_roll_rates, _latest_lines,
]


@pytest.mark.parametrize("job", FACT_WINDOW_JOBS, ids=[j.__name__ for j in FACT_WINDOW_JOBS])
def test_no_unpartitioned_window_over_facts(spark, small_tables, job):
    import re

    plan = _plan(job(spark, small_tables))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        assert not re.search(r"\], \[\], \[", line), line


def test_as_of_join_counts_hot_keys_once(spark):
    import datetime as dt

    from featurekit.operators.store import AsOfSide, point_in_time_join

    spine = spark.createDataFrame([(1, "a", dt.datetime(2010, 1, 2))], "rid int, k string, t timestamp")
    feats = spark.createDataFrame([("a", dt.datetime(2010, 1, 1), 1.0)],
                                  "k string, ft timestamp, v double")
    joined = point_in_time_join(spine, ["k"], "t", AsOfSide(
        rows=feats, keys=["k"], ts="ft", features=["v"], ttl=dt.timedelta(days=30)))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("AS _rows") + plan.count("_rows#") >= 1
    assert plan.count("BroadcastExchange") == 1


@pytest.mark.parametrize(
    "job, joins",
    [
        (contacts.label_encode_education_job, 0),
        (contacts.frequency_encode_marital, 0),
        (contacts.avg_duration_by_education, 0),
        (analytics.rolling_state_loan_amount_365d, 0),
        # Requests meet the loans by id; the states are broadcast.
        (loans.lookup_online_features, 1),
        (loans.retrieve_feature_service, 1),
    ],
)
def test_small_sides_are_broadcast_after_a_check(spark, small_tables, job, joins):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("SortMergeJoin") == joins and "BroadcastHashJoin" in plan
