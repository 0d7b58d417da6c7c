"""Loan analytics and history features built on the staged tables.

All jobs read the raw tables in ``tables_dir`` and stage them lazily.
Rolling and lag features use the skew-aware operators in
``featurekit.operators.temporal``: a state or borrower holding a large share
of the lines is split by time bucket instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.functions import columns as C
from featurekit.operators.temporal import (
    lag_previous,
    prior_history_join,
    rolling_count,
    rolling_sum,
    time_bucket_agg,
)
from featurekit.plans import loans as L
from featurekit.plans.loads import latest_raw_lines
from featurekit.session import ensure_utc
from featurekit.sources.tables import ACCEPTED_RAW, FEATURE_REQUESTS, read_table
from featurekit.sources.writers import store_and_reload

STATE_LOOKBACK = dt.timedelta(days=365)
CHARGED_OFF = "Charged Off"
# Loan statuses that count as a charge-off in loss reporting.
CHARGE_OFF_STATUSES = (
    "Charged Off",
    "Default",
    "Does not meet the credit policy. Status:Charged Off",
)


def monthly_loans_by_purpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan lines and mean loan amount per purpose and issue month."""
    return time_bucket_agg(
        L.staged_accepted_rows(spark, tables_dir),
        keys=["purpose"], ts="event_timestamp", unit="month",
        aggs={"loan_count": F.count(F.lit(1)), "avg_loan_amount": F.avg("loan_amount")},
    ).select("purpose", "event_timestamp", "loan_count", "avg_loan_amount")


def _state_lines(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    """State, id, time and one column of every loan line; stored, so that the
    raw text is typed once."""
    lines = L.staged_accepted_rows(spark, tables_dir).select("addr_state", "loan_id", "event_timestamp", column)
    return store_and_reload(spark, lines, "state_lines")


def rolling_state_loan_amount_365d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan line, the loan amount its state issued in the prior 365 days."""
    return rolling_sum(
        _state_lines(spark, tables_dir, "loan_amount"), ["addr_state"], "event_timestamp",
        "loan_amount", STATE_LOOKBACK, "prior_365d_state_amount", few_keys=True,
    )


def rolling_state_chargeoffs_365d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan line, charged-off loans its state issued in the prior 365 days."""
    return rolling_count(
        _state_lines(spark, tables_dir, "loan_status"), ["addr_state"], "event_timestamp",
        STATE_LOOKBACK, "prior_365d_chargeoffs", where=F.col("loan_status") == F.lit(CHARGED_OFF),
        few_keys=True,
    )


def previous_loan_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan line, the amount of the same borrower's previous line
    (by issue time, NULL last, then loan id)."""
    lines = L.staged_accepted_rows(spark, tables_dir).select(
        "customer_id", "loan_id", "event_timestamp", "loan_amount"
    )
    return lag_previous(
        lines, ["customer_id"], ["event_timestamp", "loan_id"], "loan_amount",
        "prev_loan_amount",
    )


def prior_month_history_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borrower-month paired with every line of that borrower from a
    strictly earlier month."""
    lines = L.staged_accepted_rows(spark, tables_dir).select(
        "customer_id",
        C.truncate_time("event_timestamp", "month").alias("event_month"),
        "loan_amount", "int_rate_pct", "dti",
    )
    pairs = prior_history_join(
        lines, "customer_id", "event_month", ["loan_amount", "int_rate_pct", "dti"],
        "event_month", "prior_month",
    )
    return pairs.select(
        "customer_id", "event_month", F.col("has_history").cast("int"), "prior_month",
        "loan_amount", "int_rate_pct", "dti",
    )


def state_month_approval_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funded lines, rejected lines and approval rate per state and month.

    Both inputs are tagged and unioned, then counted in one aggregate: one
    shuffle, with partial counts before it.
    """
    month = C.truncate_time("event_timestamp", "month")
    funded = L.staged_accepted_rows(spark, tables_dir).select(
        F.col("addr_state").alias("state"), month.alias("event_timestamp"),
        F.lit(1).alias("_a"), F.lit(0).alias("_r"),
    )
    rejected = L.staged_rejected_rows(spark, tables_dir).select(
        "state", month.alias("event_timestamp"), F.lit(0).alias("_a"), F.lit(1).alias("_r"),
    )
    both = funded.unionByName(rejected).filter(
        F.col("state").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    counts = both.groupBy("state", "event_timestamp").agg(
        F.sum("_a").cast("bigint").alias("funded"), F.sum("_r").cast("bigint").alias("rejected"),
    )
    return counts.withColumn(
        "approval_rate", (F.col("funded") / (F.col("funded") + F.col("rejected"))).cast("double")
    )


def grade_month_chargeoff_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge-off rate per grade and issue month over each loan's latest load."""
    ensure_utc(spark)
    current = L.stage_accepted(latest_raw_lines(read_table(spark, tables_dir, ACCEPTED_RAW)))
    counts = time_bucket_agg(
        current, ["grade"], "event_timestamp", "month",
        aggs={
            "loans": F.count(F.lit(1)),
            "charged_off": F.count_if(F.col("loan_status").isin(list(CHARGE_OFF_STATUSES))),
        },
    )
    return counts.select(
        "grade", "event_timestamp", "loans", "charged_off",
        (F.col("charged_off") / F.col("loans")).cast("double").alias("chargeoff_rate"),
    )


def request_times_to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client-sent request times, with or without offsets, as UTC wall clock."""
    ensure_utc(spark)
    return read_table(spark, tables_dir, FEATURE_REQUESTS).select(
        "request_id", C.parse_iso_to_utc("sent_at").alias("sent_at_utc")
    )


def loan_status_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll rates: how loans move between statuses from one load to the next.

    Each loan's distinct loads (copies removed) are ordered by load time
    (then status); every load after the first is a transition from the
    previous load's status.  Per month of the later load and status pair:
    the number of transitions and its share of all transitions out of that
    status in that month.  NULL statuses are values of their own.
    """
    loads = L.staged_accepted_rows(spark, tables_dir, ("ingested_at",)).select(
        "loan_id", "ingested_at", "loan_status"
    ).distinct()
    moved = lag_previous(
        loads, ["loan_id"], ["ingested_at"], "loan_status", "from_status",
        exists_out="_moved",
    ).filter("_moved")
    counts = moved.groupBy(
        "from_status", F.col("loan_status").alias("to_status"),
        C.truncate_time("ingested_at", "month").alias("load_month"),
    ).agg(F.count(F.lit(1)).alias("loans"))
    out_of = Window.partitionBy("from_status", "load_month")
    return counts.withColumn(
        "roll_rate", (F.col("loans") / F.sum("loans").over(out_of)).cast("double")
    ).select("from_status", "to_status", "load_month", "loans", "roll_rate")


TREND_MONTHS = 3


def state_reject_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and month with rejects: the month's rejects, the mean over
    the three previous calendar months (months without rejects count as 0)
    and their ratio (NULL when that mean is 0).  Months whose date did not
    parse are left out.

    The window runs over the state-month table (one row per state and month),
    ordered by a month number, so no state's raw lines meet in one task.
    """
    months = L.state_monthly_rejects(L.staged_rejected_rows(spark, tables_dir)).filter(
        F.col("event_timestamp").isNotNull()
    )
    index = F.year("event_timestamp") * 12 + F.month("event_timestamp")
    w = Window.partitionBy("state").orderBy(index).rangeBetween(-TREND_MONTHS, -1)
    prior = F.coalesce(F.sum("state_rejects_in_month").over(w), F.lit(0)) / F.lit(TREND_MONTHS)
    return months.select(
        "state", "event_timestamp", "state_rejects_in_month",
        prior.cast("double").alias("prior_3m_avg_rejects"),
        C.safe_divide("state_rejects_in_month", prior).alias("reject_trend_ratio"),
    )
