"""Reference SQL (DuckDB) for the loan quality jobs; see ``loans_sql``."""

from __future__ import annotations

from featurekit.plans.loans_sql import (
    CUSTOMER_ROLLING_12M_SQL,
    LOAN_FEATURES_SQL,
    LOAN_SNAPSHOT_SQL,
    STATE_SNAPSHOT_SQL,
    STAGED_ACCEPTED_LOANS_SQL,
    STAGED_REJECTED_APPLICATIONS_SQL,
    STATE_MONTHLY_REJECTS_SQL,
)

_TABLES = f"""
accepted_loans AS ({STAGED_ACCEPTED_LOANS_SQL}),
rejected_loans AS ({STAGED_REJECTED_APPLICATIONS_SQL}),
base_customer_features AS ({LOAN_FEATURES_SQL}),
customer_rolling_12m AS ({CUSTOMER_ROLLING_12M_SQL}),
geo_aggregates_monthly AS ({STATE_MONTHLY_REJECTS_SQL})
"""

_STATES = (
    "'AL','AK','AZ','AR','CA','CO','CT','DE','DC','FL','GA','HI','ID','IL','IN','IA',"
    "'KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM',"
    "'NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA',"
    "'WV','WI','WY'"
)
_BANDS = "'subprime','near-prime','prime-','prime','prime+','super'"

# (table, check, column, severity, failure-count SQL expression)
_RULES = [
    ("accepted_loans", "not_null", "loan_id", "error", "count(*) FILTER (WHERE loan_id IS NULL)"),
    ("accepted_loans", "not_null", "customer_id", "warn", "count(*) FILTER (WHERE customer_id IS NULL)"),
    ("accepted_loans", "range", "int_rate_pct", "error", "count(*) FILTER (WHERE int_rate_pct < 0 OR int_rate_pct > 100)"),
    ("accepted_loans", "range", "revol_util_pct", "warn", "count(*) FILTER (WHERE revol_util_pct < 0 OR revol_util_pct > 200)"),
    ("accepted_loans", "range", "total_pymnt", "error", "count(*) FILTER (WHERE total_pymnt < 0)"),
    ("accepted_loans", "range", "total_pymnt_inv", "error", "count(*) FILTER (WHERE total_pymnt_inv < 0)"),
    ("accepted_loans", "range", "total_rec_prncp", "error", "count(*) FILTER (WHERE total_rec_prncp < 0)"),
    ("accepted_loans", "range", "total_rec_int", "error", "count(*) FILTER (WHERE total_rec_int < 0)"),
    ("accepted_loans", "range", "total_rec_late_fee", "warn", "count(*) FILTER (WHERE total_rec_late_fee < 0)"),
    ("accepted_loans", "range", "recoveries", "error", "count(*) FILTER (WHERE recoveries < 0)"),
    ("accepted_loans", "range", "collection_recovery_fee", "error", "count(*) FILTER (WHERE collection_recovery_fee < 0)"),
    ("accepted_loans", "accepted_values", "term", "error",
     "count(DISTINCT term) FILTER (WHERE term NOT IN ('36 months', '60 months'))"),
    ("rejected_loans", "not_null", "application_date", "error", "count(*) FILTER (WHERE application_date IS NULL)"),
    ("rejected_loans", "not_null", "event_timestamp", "error", "count(*) FILTER (WHERE event_timestamp IS NULL)"),
    ("rejected_loans", "range", "dti_ratio_pct", "warn", "count(*) FILTER (WHERE dti_ratio_pct < 0 OR dti_ratio_pct > 200)"),
    ("rejected_loans", "range", "amount_requested", "error", "count(*) FILTER (WHERE amount_requested < 0)"),
    ("rejected_loans", "range", "risk_score", "error", "count(*) FILTER (WHERE risk_score < 0)"),
    ("rejected_loans", "accepted_values", "state", "warn",
     f"count(DISTINCT state) FILTER (WHERE state NOT IN ({_STATES}))"),
    ("base_customer_features", "not_null", "loan_id", "error", "count(*) FILTER (WHERE loan_id IS NULL)"),
    ("base_customer_features", "not_null", "event_timestamp", "error", "count(*) FILTER (WHERE event_timestamp IS NULL)"),
    ("base_customer_features", "range", "int_rate_pct", "error", "count(*) FILTER (WHERE int_rate_pct < 0 OR int_rate_pct > 100)"),
    ("base_customer_features", "range", "fico_avg", "error", "count(*) FILTER (WHERE fico_avg < 300 OR fico_avg > 850)"),
    ("base_customer_features", "range", "loan_amount", "error", "count(*) FILTER (WHERE loan_amount < 0)"),
    ("base_customer_features", "range", "revol_util_pct", "error", "count(*) FILTER (WHERE revol_util_pct < 0)"),
    ("base_customer_features", "accepted_values", "fico_band", "error",
     f"count(DISTINCT fico_band) FILTER (WHERE fico_band NOT IN ({_BANDS}))"),
    ("customer_rolling_12m", "not_null", "customer_id", "error", "count(*) FILTER (WHERE customer_id IS NULL)"),
    ("customer_rolling_12m", "not_null", "event_timestamp", "error", "count(*) FILTER (WHERE event_timestamp IS NULL)"),
    ("customer_rolling_12m", "range", "prior_12m_avg_int_rate", "error",
     "count(*) FILTER (WHERE prior_12m_avg_int_rate < 0 OR prior_12m_avg_int_rate > 100)"),
    ("customer_rolling_12m", "range", "prior_12m_loan_cnt", "error", "count(*) FILTER (WHERE prior_12m_loan_cnt < 0)"),
    ("customer_rolling_12m", "range", "prior_12m_loan_amt", "error", "count(*) FILTER (WHERE prior_12m_loan_amt < 0)"),
    ("customer_rolling_12m", "range", "prior_12m_avg_dti", "error", "count(*) FILTER (WHERE prior_12m_avg_dti < 0)"),
    ("geo_aggregates_monthly", "not_null", "state", "error", "count(*) FILTER (WHERE state IS NULL)"),
    ("geo_aggregates_monthly", "not_null", "event_timestamp", "error", "count(*) FILTER (WHERE event_timestamp IS NULL)"),
    ("geo_aggregates_monthly", "range", "state_rejects_in_month", "error", "count(*) FILTER (WHERE state_rejects_in_month < 0)"),
]

_REPORT_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS check_name, '{col}' AS column_name, "
    f"'{sev}' AS severity, CAST(({expr}) AS BIGINT) AS failures FROM {t}"
    for t, c, col, sev, expr in _RULES
)

QUALITY_REPORT_SQL = f"""
WITH {_TABLES},
report AS ({_REPORT_ROWS})
SELECT table_name, check_name, column_name, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM report
"""

FEATURE_KEYS_NOT_NULL_SQL = f"""
SELECT loan_id, event_timestamp FROM ({LOAN_FEATURES_SQL})
WHERE loan_id IS NULL OR event_timestamp IS NULL
"""

FEATURE_KEYS_UNIQUE_SQL = f"""
SELECT loan_id, event_timestamp, count(*) AS cnt FROM ({LOAN_FEATURES_SQL})
GROUP BY 1, 2 HAVING count(*) > 1
"""

FUTURE_TIMESTAMPS_SQL = f"""
SELECT loan_id, event_timestamp FROM ({LOAN_FEATURES_SQL})
WHERE event_timestamp > TIMESTAMP '2011-12-31 23:59:59'
"""

FEATURE_LEAKAGE_SQL = f"""
SELECT f.loan_id, f.event_timestamp AS feature_ts, s.event_timestamp AS event_ts
FROM ({LOAN_FEATURES_SQL}) f JOIN ({STAGED_ACCEPTED_LOANS_SQL}) s ON f.loan_id = s.loan_id
WHERE f.event_timestamp > s.event_timestamp
"""

ROLLING_SPARSITY_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE prior_12m_loan_cnt IS NULL AND prior_12m_loan_amt IS NULL
                  AND prior_12m_avg_int_rate IS NULL) AS all_null_rows,
         count(*) AS total_rows
  FROM ({CUSTOMER_ROLLING_12M_SQL})
)
SELECT all_null_rows, total_rows, all_null_rows / total_rows AS null_share FROM c
WHERE total_rows > 0 AND all_null_rows / total_rows > 0.05
"""

UNEXPECTED_TERM_VALUES_SQL = f"""
SELECT term, count(*) AS cnt FROM ({STAGED_ACCEPTED_LOANS_SQL})
WHERE term IS NOT NULL AND term NOT IN ('36 months', '60 months')
GROUP BY 1
"""

REFRESH_AND_LOOKUP_SQL = f"""
WITH spine AS (
  SELECT DISTINCT loan_id, addr_state AS state FROM ({STAGED_ACCEPTED_LOANS_SQL})
),
l AS ({LOAN_SNAPSHOT_SQL}),
s AS ({STATE_SNAPSHOT_SQL})
SELECT spine.loan_id, spine.state, CAST(l.loan_amount AS FLOAT) AS loan_amount,
       l.fico_band, s.state_rejects_in_month
FROM spine LEFT JOIN l ON spine.loan_id = l.loan_id LEFT JOIN s ON spine.state = s.state
"""
