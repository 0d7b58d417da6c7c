"""The loan pipeline's quality rules and checks.

``LOAN_RULES`` is the 34-rule suite over the staged, feature and aggregate
tables; ``run_quality_suite`` reports every rule, passing ones included.
The check jobs return violating rows, so an empty result is a pass.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.operators.quality import (
    Rule,
    check_accepted_values,
    check_keys_not_null,
    check_no_leakage,
    check_not_future,
    check_sparsity,
    check_unique_keys,
    quality_report,
)
from featurekit.plans import loans as L
from featurekit.sources.writers import store_and_reload

# The 50 US states and DC, as two-letter codes.
US_STATES_AND_DC = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "DC", "FL", "GA", "HI", "ID",
    "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO",
    "MT", "NE", "NV", "NH", "NJ", "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA",
    "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
)

LOAN_TERMS = ("36 months", "60 months")


def _nn(table: str, col: str, severity: str = "error") -> Rule:
    return Rule(table, "not_null", col, severity)


def _rng(table: str, col: str, lo=None, hi=None, severity: str = "error") -> Rule:
    return Rule(table, "range", col, severity, min_value=lo, max_value=hi)


def _vals(table: str, col: str, values, severity: str = "error") -> Rule:
    return Rule(table, "accepted_values", col, severity, values=tuple(values))


LOAN_RULES = [
    _nn("accepted_loans", "loan_id"),
    _nn("accepted_loans", "customer_id", "warn"),
    _rng("accepted_loans", "int_rate_pct", 0, 100),
    _rng("accepted_loans", "revol_util_pct", 0, 200, "warn"),
    _rng("accepted_loans", "total_pymnt", 0),
    _rng("accepted_loans", "total_pymnt_inv", 0),
    _rng("accepted_loans", "total_rec_prncp", 0),
    _rng("accepted_loans", "total_rec_int", 0),
    _rng("accepted_loans", "total_rec_late_fee", 0, None, "warn"),
    _rng("accepted_loans", "recoveries", 0),
    _rng("accepted_loans", "collection_recovery_fee", 0),
    _vals("accepted_loans", "term", LOAN_TERMS),
    _nn("rejected_loans", "application_date"),
    _nn("rejected_loans", "event_timestamp"),
    _rng("rejected_loans", "dti_ratio_pct", 0, 200, "warn"),
    _rng("rejected_loans", "amount_requested", 0),
    _rng("rejected_loans", "risk_score", 0),
    _vals("rejected_loans", "state", US_STATES_AND_DC, "warn"),
    _nn("base_customer_features", "loan_id"),
    _nn("base_customer_features", "event_timestamp"),
    _rng("base_customer_features", "int_rate_pct", 0, 100),
    _rng("base_customer_features", "fico_avg", 300, 850),
    _rng("base_customer_features", "loan_amount", 0),
    _rng("base_customer_features", "revol_util_pct", 0),
    _vals("base_customer_features", "fico_band", L.FICO_LABELS),
    _nn("customer_rolling_12m", "customer_id"),
    _nn("customer_rolling_12m", "event_timestamp"),
    _rng("customer_rolling_12m", "prior_12m_avg_int_rate", 0, 100),
    _rng("customer_rolling_12m", "prior_12m_loan_cnt", 0),
    _rng("customer_rolling_12m", "prior_12m_loan_amt", 0),
    _rng("customer_rolling_12m", "prior_12m_avg_dti", 0),
    _nn("geo_aggregates_monthly", "state"),
    _nn("geo_aggregates_monthly", "event_timestamp"),
    _rng("geo_aggregates_monthly", "state_rejects_in_month", 0),
]


def _together(*jobs):
    """Run independent Spark jobs from concurrent driver threads (Spark
    schedules them side by side) and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


def loan_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five checked tables.  The staged tables are stored once (typed,
    columnar) and the feature tables derived from the stored copies, so the
    raw text is parsed once and each check reads only the columns it needs."""
    staged, rejected = _together(
        lambda: store_and_reload(spark, L.staged_accepted_rows(spark, tables_dir), "accepted_loans"),
        lambda: store_and_reload(spark, L.staged_rejected_rows(spark, tables_dir), "rejected_loans"),
    )
    return {
        "accepted_loans": staged,
        "rejected_loans": rejected,
        "base_customer_features": L.loan_features(staged),
        "customer_rolling_12m": L.customer_rolling_12m(staged),
        "geo_aggregates_monthly": L.state_monthly_rejects(rejected),
    }


def run_quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of all 34 rules (passing ones included), stored and returned."""
    report = quality_report(loan_tables(spark, tables_dir), LOAN_RULES)
    return store_and_reload(spark, report, "quality_report")


def check_feature_keys_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan feature rows whose loan_id or event_timestamp is NULL."""
    rows = L.loan_feature_rows(spark, tables_dir, carry=())
    return check_keys_not_null(rows, ["loan_id"], "event_timestamp")


def check_feature_keys_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(loan_id, event_timestamp) groups holding more than one feature row."""
    rows = L.loan_feature_rows(spark, tables_dir, carry=())
    return check_unique_keys(rows, ["loan_id"], "event_timestamp")


def check_no_future_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan feature rows stamped after the end of the materialized range."""
    rows = L.loan_feature_rows(spark, tables_dir, carry=())
    return check_not_future(rows, "event_timestamp", L.SNAPSHOT_END).select(
        "loan_id", "event_timestamp"
    )


def check_no_feature_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan feature rows stamped later than the staged loan line they describe."""
    staged = L.staged_accepted_rows(spark, tables_dir)
    return check_no_leakage(
        L.loan_features(staged), staged, "loan_id", "event_timestamp", "event_timestamp"
    )


def check_rolling_sparsity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row when over 5% of borrower-month rows lack every rolling value."""
    rolled = L.customer_rolling_12m(L.staged_accepted_rows(spark, tables_dir))
    return check_sparsity(
        rolled, ["prior_12m_loan_cnt", "prior_12m_loan_amt", "prior_12m_avg_int_rate"], 0.05
    )


def unexpected_term_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged term values outside the accepted set, with line counts."""
    return check_accepted_values(L.staged_accepted_rows(spark, tables_dir), "term", LOAN_TERMS)


def refresh_and_lookup_all_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end refresh, then a lookup for every accepted loan.

    Stages both raw tables, builds loan and state-month features, runs the
    quality suite for reporting only (failures do not stop the run), writes
    both snapshots, and answers (loan_id, state) for every distinct staged
    pair.  Each layer is written and read back, so later steps start from
    stored tables rather than re-running the raw parsing; layers that do
    not depend on each other are written concurrently.
    """
    staged, rejected = _together(
        lambda: store_and_reload(
            spark, L.staged_accepted_rows(spark, tables_dir, ("ingested_at",)), "accepted_loans"),
        lambda: store_and_reload(spark, L.staged_rejected_rows(spark, tables_dir), "rejected_loans"),
    )
    features, state_months, rolling = _together(
        lambda: store_and_reload(spark, L.loan_features(staged, ("ingested_at",)),
                                 "base_customer_features"),
        lambda: store_and_reload(spark, L.state_monthly_rejects(rejected), "geo_aggregates_monthly"),
        lambda: store_and_reload(spark, L.customer_rolling_12m(staged), "customer_rolling_12m"),
    )
    tables = {
        "accepted_loans": staged,
        "rejected_loans": rejected,
        "base_customer_features": features,
        "customer_rolling_12m": rolling,
        "geo_aggregates_monthly": state_months,
    }
    _, loans, states = _together(
        lambda: store_and_reload(spark, quality_report(tables, LOAN_RULES), "quality_report"),
        lambda: store_and_reload(spark, L.loan_snapshot(features), "loan_snapshot"),
        lambda: store_and_reload(spark, L.state_snapshot(state_months), "state_snapshot"),
    )
    spine = staged.select("loan_id", F.col("addr_state").alias("state")).distinct()
    out = L.lookup_online(spine, loans, states, ["loan_amount", "fico_band"],
                          broadcast_rows=100_000)
    return out.select("loan_id", "state", "loan_amount", "fico_band", "state_rejects_in_month")
