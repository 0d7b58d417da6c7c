"""Laws of the time-based operators, checked on generated rows: rows later
than every existing row never change earlier results, and the input's
partitioning never changes any result."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from featurekit.operators.temporal import rolling_count, rolling_sum
from featurekit.plans.loans import customer_rolling_12m

BASE = dt.datetime(2010, 1, 1)
LOOKBACK = dt.timedelta(days=30)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["CA", "NY", None]),
        st.one_of(st.none(), st.integers(0, 90).map(lambda d: BASE + dt.timedelta(days=d))),
        st.one_of(st.none(), st.integers(1, 9).map(float)),
    ),
    min_size=1, max_size=40,
)
SCHEMA = "k string, ts timestamp, v double"
SETTINGS = dict(max_examples=15, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rolled(spark, rows, parts=None):
    df = spark.createDataFrame(rows, SCHEMA)
    if parts:
        df = df.repartition(parts)
    out = rolling_count(rolling_sum(df, ["k"], "ts", "v", LOOKBACK, "s"), ["k"], "ts", LOOKBACK, "c")
    return sorted((tuple(r) for r in out.collect()), key=repr)


@settings(**SETTINGS)
@given(rows=rows_strategy, later=rows_strategy)
def test_rolling_ignores_later_rows(spark, rows, later):
    last = max((r[1] for r in rows if r[1] is not None), default=BASE)
    future = [(k, last + dt.timedelta(days=1 + i), v) for i, (k, _, v) in enumerate(later)]
    before = [r for r in _rolled(spark, rows) if r[1] is not None]
    after = [r for r in _rolled(spark, rows + future) if r[1] is not None and r[1] <= last]
    assert before == after


@settings(**SETTINGS)
@given(rows=rows_strategy)
def test_rolling_ignores_partitioning(spark, rows):
    assert _rolled(spark, rows) == _rolled(spark, rows, parts=5)


def _staged(spark, rows):
    return spark.createDataFrame(
        [(k, ts, v, v, v) for k, ts, v in rows],
        "customer_id string, event_timestamp timestamp, loan_amount double, "
        "int_rate_pct double, dti double",
    )


@settings(**SETTINGS)
@given(rows=rows_strategy, later=rows_strategy)
def test_borrower_history_ignores_later_months(spark, rows, later):
    last = max((r[1] for r in rows if r[1] is not None), default=BASE)
    start = dt.datetime(last.year + (last.month == 12), last.month % 12 + 1, 1)
    future = [(k, start + dt.timedelta(days=i), v) for i, (k, _, v) in enumerate(later)]

    def run(data):
        return sorted(tuple(r) for r in customer_rolling_12m(_staged(spark, data)).collect()
                      if r.event_timestamp < start)

    assert run(rows) == run(rows + future)
