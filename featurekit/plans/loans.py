"""Loan feature pipeline: staging, feature tables, snapshots and retrieval.

Data flow::

    accepted_raw ─► stage_accepted ─► loan_features ─► loan snapshot ─┐
                                  └─► customer_rolling_12m            ├─► lookups,
    rejected_raw ─► stage_rejected ─► state_monthly_rejects ─► state ─┘   training sets

Staging and loan features are single projections (no shuffle).  The
state-month table is one partial/final hash aggregate.  Snapshots keep the
newest row per key; lookups are left equi-joins; training sets use the
point-in-time join.

Each ``(spark, tables_dir)`` function below is a job over the stored raw
tables in ``tables_dir``; the DataFrame-level functions compose freely.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.functions import columns as C
from featurekit.operators.store import (
    AsOfSide,
    materialize_latest,
    point_in_time_join,
    retrieve_features,
    retrieve_service,
)
from featurekit.operators.temporal import time_bucket_agg
from featurekit.session import ensure_utc
from featurekit.sources.feature_view import LOAN_SERVICE, LOAN_VIEW, STATE_VIEW, read_feature_view
from featurekit.sources.tables import (
    ACCEPTED_RAW,
    FEATURE_REQUESTS,
    REJECTED_EXPORT_COLUMNS,
    REJECTED_EXPORT_HEADERS,
    REJECTED_RAW,
    read_table,
)
from featurekit.sources.writers import store_and_reload

# The materialized range of the online snapshots (inclusive bounds, UTC).
SNAPSHOT_START = dt.datetime(2007, 1, 1, 0, 0, 0)
SNAPSHOT_END = dt.datetime(2011, 12, 31, 23, 59, 59)
FEATURE_TTL = dt.timedelta(days=365)

# Staging spec for accepted loans: (raw column, staged column, kind), in the
# staged table's column order.
ACCEPTED_STAGING_SPEC = [
    ("id", "loan_id", "id"),
    ("member_id", "customer_id", "text"),
    ("loan_amnt", "loan_amount", "number"),
    ("funded_amnt", "funded_amount", "number"),
    ("funded_amnt_inv", "funded_amount_investor", "number"),
    ("installment", "installment", "number"),
    ("annual_inc", "annual_income", "number"),
    ("dti", "dti", "number"),
    ("int_rate", "int_rate_pct", "percent"),
    ("revol_util", "revol_util_pct", "percent"),
    ("fico_range_low", "fico_range_low", "number"),
    ("fico_range_high", "fico_range_high", "number"),
    ("delinq_2yrs", "delinq_2yrs", "number"),
    ("inq_last_6mths", "inq_last_6mths", "number"),
    ("open_acc", "open_acc", "number"),
    ("pub_rec", "pub_rec", "number"),
    ("revol_bal", "revol_bal", "number"),
    ("total_acc", "total_acc", "number"),
    ("total_pymnt", "total_pymnt", "number"),
    ("total_pymnt_inv", "total_pymnt_inv", "number"),
    ("total_rec_prncp", "total_rec_prncp", "number"),
    ("total_rec_int", "total_rec_int", "number"),
    ("total_rec_late_fee", "total_rec_late_fee", "number"),
    ("recoveries", "recoveries", "number"),
    ("collection_recovery_fee", "collection_recovery_fee", "number"),
    ("issue_d", "issue_ts", "month"),
    ("last_pymnt_d", "last_pymnt_ts", "month"),
    ("next_pymnt_d", "next_pymnt_ts", "month"),
    ("earliest_cr_line", "earliest_cr_line_ts", "month"),
    ("grade", "grade", "text"),
    ("sub_grade", "sub_grade", "text"),
    ("term", "term", "term"),
    ("emp_title", "emp_title", "text"),
    ("emp_length", "emp_length_raw", "text"),
    ("home_ownership", "home_ownership", "text"),
    ("verification_status", "verification_status", "text"),
    ("purpose", "purpose", "text"),
    ("addr_state", "addr_state", "text"),
    ("loan_status", "loan_status", "text"),
    ("application_type", "application_type", "text"),
    ("issue_d", "event_timestamp", "month"),
]

STAGED_ACCEPTED_COLUMNS = [target for _, target, _ in ACCEPTED_STAGING_SPEC]

_STAGING_KIND = {
    "id": C.blank_to_null,
    "text": C.blank_to_null,
    "number": C.parse_decimal,
    "percent": C.parse_percent,
    "month": C.parse_month_year,
    "term": C.normalize_text,
}

LOAN_FEATURE_COLUMNS = [
    "loan_id", "event_timestamp", "loan_amount", "funded_amount", "annual_income",
    "dti", "int_rate_pct", "revol_util_pct", "fico_avg", "fico_band",
]
LOAN_VIEW_FEATURES = LOAN_FEATURE_COLUMNS[2:]

# FICO band edges and labels (half-open bins).
FICO_EDGES = [0, 600, 660, 700, 740, 780, 900]
FICO_LABELS = ["subprime", "near-prime", "prime-", "prime", "prime+", "super"]

STATE_MONTH_COLUMNS = ["state", "event_timestamp", "state_rejects_in_month"]

ROLLING_12M_COLUMNS = [
    "customer_id", "event_timestamp", "prior_12m_loan_cnt", "prior_12m_loan_amt",
    "prior_12m_avg_int_rate", "prior_12m_avg_dti",
]


# --- accepted loans ---------------------------------------------------------------


def is_valid_loan_line(id_col: Column | None = None) -> Column:
    """A line is a loan line when its trimmed id is all digits; repeated
    headers, footers and blank lines are not."""
    c = F.col("id") if id_col is None else id_col
    return F.coalesce(F.trim(c).rlike(r"^[0-9]+\z"), F.lit(False))


def _typed(src: str, kind: str) -> Column:
    """A raw column at its staged type.  Features need only the issue month;
    the other months are parsed by calls, as the full projection is wide."""
    parse = _STAGING_KIND[kind]
    return (C.called(parse) if kind == "month" and src != "issue_d" else parse)(F.col(src))


def stage_accepted(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type and rename raw accepted lines into the 41 staged columns.

    Junk lines are dropped; every other line, copies included, gives one row.
    Blank text is NULL; numbers and percents that do not parse are NULL; a
    month that is not ``Mon-YYYY`` is NULL.  ``carry`` keeps raw columns
    (such as ``ingested_at``) after the staged ones.
    """
    return raw.filter(is_valid_loan_line()).select(
        *[_typed(src, kind).alias(dst) for src, dst, kind in ACCEPTED_STAGING_SPEC],
        *carry,
    )


def loan_features(staged: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Loan-level feature row per staged line: month stamp, amounts,
    range-checked rates, average FICO and FICO band."""
    fico_avg = (F.col("fico_range_low") + F.col("fico_range_high")) / F.lit(2.0)
    with_avg = staged.withColumn("_fico_avg", fico_avg)
    return with_avg.select(
        "loan_id",
        C.truncate_time("event_timestamp", "month").alias("event_timestamp"),
        "loan_amount",
        "funded_amount",
        "annual_income",
        "dti",
        C.null_outside_range("int_rate_pct", 0, 100).alias("int_rate_pct"),
        C.null_outside_range("revol_util_pct", 0, 200).alias("revol_util_pct"),
        F.col("_fico_avg").alias("fico_avg"),
        C.bucketize("_fico_avg", FICO_EDGES, FICO_LABELS).alias("fico_band"),
        *carry,
    )


def staged_accepted_rows(spark: SparkSession, tables_dir: str, carry=()) -> DataFrame:
    ensure_utc(spark)
    return stage_accepted(read_table(spark, tables_dir, ACCEPTED_RAW), carry)


def loan_feature_rows(spark: SparkSession, tables_dir: str, carry=("ingested_at",)) -> DataFrame:
    return loan_features(staged_accepted_rows(spark, tables_dir, carry), carry)


# --- rejected applications ------------------------------------------------------


def is_rejected_header_line() -> Column:
    """True for a repeated header line of the rejected export."""
    cond = F.lit(True)
    for name, header in zip(REJECTED_EXPORT_COLUMNS, REJECTED_EXPORT_HEADERS):
        cond = cond & F.coalesce(F.col(name) == F.lit(header), F.lit(False))
    return cond


def stage_rejected(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type and rename raw rejected lines into the 10 staged columns."""
    return raw.filter(~is_rejected_header_line()).select(
        C.parse_decimal("amount_requested").alias("amount_requested"),
        C.parse_decimal("risk_score").alias("risk_score"),
        C.parse_decimal("policy_code").alias("policy_code"),
        C.parse_percent("debt_to_income_ratio").alias("dti_ratio_pct"),
        C.blank_to_null("loan_title").alias("loan_title"),
        C.blank_to_null("zip_code").alias("zip_code"),
        C.blank_to_null("state").alias("state"),
        C.blank_to_null("employment_length").alias("employment_length"),
        C.parse_mixed_date("application_date").alias("application_date"),
        C.parse_mixed_date_ts("application_date").alias("event_timestamp"),
        *carry,
    )


def state_monthly_rejects(staged_rejected: DataFrame) -> DataFrame:
    """Rejected applications per state and calendar month (NULL states
    dropped, an unparsed month is a group of its own)."""
    counted = time_bucket_agg(
        staged_rejected,
        keys=["state"],
        ts="event_timestamp",
        unit="month",
        aggs={"state_rejects_in_month": F.count(F.lit(1))},
        where=F.col("state").isNotNull(),
    )
    return counted.select(*STATE_MONTH_COLUMNS)


def staged_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return stage_rejected(read_table(spark, tables_dir, REJECTED_RAW))


# --- borrower history -------------------------------------------------------------


def customer_rolling_12m(staged: DataFrame, lookback: dt.timedelta = FEATURE_TTL) -> DataFrame:
    """Per borrower and month with a loan line, a summary of the borrower's
    lines from months ``m`` with ``t - lookback <= m < t``.

    Lines are first reduced to one row per (borrower, month) with partial
    sums, so the range window runs over months rather than lines and a
    borrower with very many lines stays small.  Averages divide by the line
    count, so lines with a NULL value still count.
    """
    lines = staged.filter(
        F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull()
    ).withColumn("_month", C.truncate_time("event_timestamp", "month"))
    monthly = lines.groupBy("customer_id", "_month").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("loan_amount").alias("_amt"),
        F.count("loan_amount").alias("_amt_n"),
        F.sum("int_rate_pct").alias("_rate"),
        F.sum("dti").alias("_dti"),
    )
    span = int(lookback / dt.timedelta(microseconds=1))
    w = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_micros(F.col("_month")))
        .rangeBetween(-span, -1)
    )
    cnt = F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("bigint")
    rolled = monthly.select(
        "customer_id",
        F.col("_month").alias("event_timestamp"),
        cnt.alias("prior_12m_loan_cnt"),
        F.when(F.sum("_amt_n").over(w) > 0, F.sum("_amt").over(w)).alias("prior_12m_loan_amt"),
        C.safe_divide(F.sum("_rate").over(w), cnt).alias("prior_12m_avg_int_rate"),
        C.safe_divide(F.sum("_dti").over(w), cnt).alias("prior_12m_avg_dti"),
    )
    return rolled.select(*ROLLING_12M_COLUMNS)


# --- snapshots and retrieval -----------------------------------------------------


def loan_snapshot(
    features_with_load: DataFrame, start: dt.datetime | Column = SNAPSHOT_START
) -> DataFrame:
    """Newest loan feature row per loan inside the materialized range, or its
    part from ``start`` on; equal times go to the latest load."""
    latest = materialize_latest(
        features_with_load, ["loan_id"], "event_timestamp",
        start, SNAPSHOT_END, tie_break=["ingested_at"],
    )
    return latest.select(*LOAN_FEATURE_COLUMNS)


def state_snapshot(state_months: DataFrame) -> DataFrame:
    """Newest state-month reject count per state inside the range."""
    latest = materialize_latest(
        state_months, ["state"], "event_timestamp", SNAPSHOT_START, SNAPSHOT_END
    )
    return latest.select(*STATE_MONTH_COLUMNS)


def lookup_online(
    spine: DataFrame,
    loans: DataFrame,
    states: DataFrame,
    loan_features_wanted: list[str],
    state_key: str = "state",
    broadcast_rows: int | None = None,
) -> DataFrame:
    """Bulk online lookup: the wanted loan-view features by ``loan_id`` and
    the state reject count by ``state_key``, exact text match, at the views'
    declared types; the spine's row count is preserved."""
    states = states.withColumnRenamed("state", state_key) if state_key != "state" else states
    state_view = STATE_VIEW if state_key == "state" else replace(STATE_VIEW, keys=(state_key,))
    refs = [f"{LOAN_VIEW.name}:{f}" for f in loan_features_wanted]
    refs.append(f"{STATE_VIEW.name}:state_rejects_in_month")
    views = {LOAN_VIEW.name: (LOAN_VIEW, loans), STATE_VIEW.name: (state_view, states)}
    limits = None if broadcast_rows is None else {STATE_VIEW.name: broadcast_rows}
    return retrieve_features(spine, refs, views, broadcast_rows=limits)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, FEATURE_REQUESTS)


def _snapshots(
    spark: SparkSession, tables_dir: str, oldest: dt.datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Loan and state snapshots, without rows stamped before ``oldest`` if given."""
    start = F.lit(SNAPSHOT_START)
    if oldest is not None:
        # Newer rows outrank older ones: no loan's choice depends on rows that are too old.
        start = F.greatest(start, F.lit(oldest))
    loans = loan_snapshot(loan_feature_rows(spark, tables_dir), start)
    states = state_snapshot(state_monthly_rejects(staged_rejected_rows(spark, tables_dir)))
    # Stored to be counted and broadcast: requests aren't shuffled by state.
    states = store_and_reload(spark, states, "state_snapshot")
    return loans, states if oldest is None else states.filter(F.col("event_timestamp") >= F.lit(oldest))


#: Largest state snapshot that lookups broadcast.
STATE_BROADCAST_ROWS = 100_000
LOOKUP_COLUMNS = [
    "request_id", "loan_id", "state", "loan_amount", "fico_band", "state_rejects_in_month",
]
SERVICE_COLUMNS = [
    "request_id", "loan_id", "state", *LOAN_VIEW_FEATURES, "state_rejects_in_month",
]
TRAINING_COLUMNS = [
    "request_id", "loan_id", "state", "requested_at", *LOAN_VIEW_FEATURES,
    "state_rejects_in_month",
]


def months_later(months: int):
    """For ``AsOfSide.available``: a row may be used so many calendar months
    after its stamp."""
    return lambda stamp: F.add_months(stamp, months).cast("timestamp")


def training_set(
    spine: DataFrame,
    loan_rows: DataFrame,
    state_rows: DataFrame,
    state_delay_months: int = 0,
    hot_key_rows: int = 2_000_000,
    id_col: str = "request_id",
) -> DataFrame:
    """Point-in-time training set over both views with a 365-day expiry.

    Each view is joined as of ``requested_at`` on its own copy of the spine,
    so the second join never re-runs the first one's plan; the two answers
    meet on the spine's unique ``id_col``.
    ``state_delay_months`` makes a state-month count usable only that many
    calendar months after its stamp.
    """
    casts = {f: "float" for f in LOAN_VIEW_FEATURES if f != "fico_band"}
    loans = point_in_time_join(
        spine, ["loan_id"], "requested_at",
        AsOfSide(
            rows=loan_rows, keys=["loan_id"], ts="event_timestamp",
            features=LOAN_VIEW_FEATURES, ttl=FEATURE_TTL,
            tie_break=["ingested_at"], casts=casts,
        ),
        hot_key_rows=hot_key_rows,
    )
    delay = months_later(state_delay_months) if state_delay_months else None
    states = point_in_time_join(
        spine.select(id_col, "state", "requested_at"), ["state"], "requested_at",
        AsOfSide(
            rows=state_rows, keys=["state"], ts="event_timestamp",
            features=["state_rejects_in_month"], ttl=FEATURE_TTL, available=delay,
        ),
        hot_key_rows=hot_key_rows,
    )
    return loans.join(states.select(id_col, "state_rejects_in_month"), id_col, "inner")


# --- jobs over the stored raw tables ---------------------------------------------


def stage_accepted_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged accepted-loan table (41 typed columns), stored and returned."""
    return store_and_reload(spark, staged_accepted_rows(spark, tables_dir), "accepted_loans")


def stage_rejected_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rejected-application table (10 columns), stored and returned."""
    return store_and_reload(spark, staged_rejected_rows(spark, tables_dir), "rejected_loans")


def build_loan_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan feature table, one row per staged line, stored and returned."""
    rows = loan_feature_rows(spark, tables_dir, carry=())
    return store_and_reload(spark, rows, "base_customer_features")


def build_state_monthly_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State-month reject counts, stored and returned."""
    rows = state_monthly_rejects(staged_rejected_rows(spark, tables_dir))
    return store_and_reload(spark, rows, "geo_aggregates_monthly")


def build_customer_rolling_12m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borrower-month prior-365-day summaries, stored and returned."""
    rows = customer_rolling_12m(staged_accepted_rows(spark, tables_dir))
    return store_and_reload(spark, rows, "customer_rolling_12m")


def read_loan_feature_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan feature view at its declared retrieval types."""
    return read_feature_view(LOAN_VIEW, loan_feature_rows(spark, tables_dir, carry=()))


def materialize_loan_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest loan feature row per loan for 2007-01-01..2011-12-31."""
    rows = loan_snapshot(loan_feature_rows(spark, tables_dir))
    return store_and_reload(spark, rows, "loan_snapshot")


def materialize_state_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state-month reject count per state for 2007-01-01..2011-12-31."""
    rows = state_snapshot(state_monthly_rejects(staged_rejected_rows(spark, tables_dir)))
    return store_and_reload(spark, rows, "state_snapshot")


def lookup_online_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan amount, FICO band and state reject count for every request."""
    loans, states = _snapshots(spark, tables_dir)
    out = lookup_online(
        _requests(spark, tables_dir), loans, states, ["loan_amount", "fico_band"],
        broadcast_rows=STATE_BROADCAST_ROWS,
    )
    return out.select(*LOOKUP_COLUMNS)


def lookup_with_expiry(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = dt.datetime(2012, 1, 1, tzinfo=dt.timezone.utc),
    expiry_days: int = 365,
) -> DataFrame:
    """``lookup_online_features`` without values that have expired: a snapshot
    row stamped more than ``expiry_days`` before ``as_of`` gives NULL for the
    features of its view, and no older row takes its place."""
    requests = _requests(spark, tables_dir)
    loans, states = _snapshots(spark, tables_dir, as_of - dt.timedelta(days=expiry_days))
    out = lookup_online(
        requests, loans, states, ["loan_amount", "fico_band"], broadcast_rows=STATE_BROADCAST_ROWS
    )
    return out.select(*LOOKUP_COLUMNS)


def retrieve_feature_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine features of the loan service (loan and state views) for
    every request."""
    loans, states = _snapshots(spark, tables_dir)
    out = retrieve_service(
        _requests(spark, tables_dir).select("request_id", "loan_id", "state"),
        LOAN_SERVICE, {LOAN_VIEW.name: loans, STATE_VIEW.name: states},
        broadcast_rows={STATE_VIEW.name: STATE_BROADCAST_ROWS},
    )
    return out.select(*SERVICE_COLUMNS)


def build_training_set_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-in-time training set: the features current at each request."""
    spine = _requests(spark, tables_dir).select("request_id", "loan_id", "state", "requested_at")
    out = training_set(
        spine,
        loan_feature_rows(spark, tables_dir),
        state_monthly_rejects(staged_rejected_rows(spark, tables_dir)),
    )
    return out.select(*TRAINING_COLUMNS)


def training_set_with_state_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``build_training_set_asof``, but a state-month count becomes usable
    only one calendar month after its stamp."""
    spine = _requests(spark, tables_dir).select("request_id", "loan_id", "state", "requested_at")
    out = training_set(
        spine,
        loan_feature_rows(spark, tables_dir),
        state_monthly_rejects(staged_rejected_rows(spark, tables_dir)),
        state_delay_months=1,
    )
    return out.select(*TRAINING_COLUMNS)
