"""Reference SQL for the loan jobs, written for DuckDB over the raw tables.

Each constant states, in plain SQL over views named after the stored tables
(``accepted_raw``, ``rejected_raw``, ``feature_requests``), what the job of
the same name returns.  Tests run both and compare.  The SQL is deliberately
written out by hand rather than generated from the staging spec, so that a
mistake in the spec shows up as a difference.
"""

from __future__ import annotations

_NUM = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '{_NUM}') THEN CAST(trim({c}) AS DOUBLE) END"


def _pct(c: str) -> str:
    return _num(f"replace({c}, '%', '')")


def _mon(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[A-Za-z]{{3}}-[0-9]{{4}}') "
        f"THEN try_strptime({c}, '%b-%Y') END"
    )


STAGED_ACCEPTED_LOANS_SQL = f"""
SELECT
  nullif(id, '') AS loan_id,
  nullif(member_id, '') AS customer_id,
  {_num('loan_amnt')} AS loan_amount,
  {_num('funded_amnt')} AS funded_amount,
  {_num('funded_amnt_inv')} AS funded_amount_investor,
  {_num('installment')} AS installment,
  {_num('annual_inc')} AS annual_income,
  {_num('dti')} AS dti,
  {_pct('int_rate')} AS int_rate_pct,
  {_pct('revol_util')} AS revol_util_pct,
  {_num('fico_range_low')} AS fico_range_low,
  {_num('fico_range_high')} AS fico_range_high,
  {_num('delinq_2yrs')} AS delinq_2yrs,
  {_num('inq_last_6mths')} AS inq_last_6mths,
  {_num('open_acc')} AS open_acc,
  {_num('pub_rec')} AS pub_rec,
  {_num('revol_bal')} AS revol_bal,
  {_num('total_acc')} AS total_acc,
  {_num('total_pymnt')} AS total_pymnt,
  {_num('total_pymnt_inv')} AS total_pymnt_inv,
  {_num('total_rec_prncp')} AS total_rec_prncp,
  {_num('total_rec_int')} AS total_rec_int,
  {_num('total_rec_late_fee')} AS total_rec_late_fee,
  {_num('recoveries')} AS recoveries,
  {_num('collection_recovery_fee')} AS collection_recovery_fee,
  {_mon('issue_d')} AS issue_ts,
  {_mon('last_pymnt_d')} AS last_pymnt_ts,
  {_mon('next_pymnt_d')} AS next_pymnt_ts,
  {_mon('earliest_cr_line')} AS earliest_cr_line_ts,
  nullif(grade, '') AS grade,
  nullif(sub_grade, '') AS sub_grade,
  trim(lower(nullif(term, ''))) AS term,
  nullif(emp_title, '') AS emp_title,
  nullif(emp_length, '') AS emp_length_raw,
  nullif(home_ownership, '') AS home_ownership,
  nullif(verification_status, '') AS verification_status,
  nullif(purpose, '') AS purpose,
  nullif(addr_state, '') AS addr_state,
  nullif(loan_status, '') AS loan_status,
  nullif(application_type, '') AS application_type,
  {_mon('issue_d')} AS event_timestamp
FROM accepted_raw
WHERE regexp_full_match(coalesce(trim(id), ''), '[0-9]+')
"""

# Staged lines with their load time, as a reusable sub-query.
STAGED_WITH_LOAD_SQL = STAGED_ACCEPTED_LOANS_SQL.replace(
    "FROM accepted_raw", ", ingested_at FROM accepted_raw"
)

LOAN_FEATURES_SQL = f"""
WITH s AS ({STAGED_WITH_LOAD_SQL}),
f AS (
  SELECT *, (fico_range_low + fico_range_high) / 2.0 AS fa FROM s
)
SELECT
  loan_id,
  date_trunc('month', event_timestamp) AS event_timestamp,
  loan_amount, funded_amount, annual_income, dti,
  CASE WHEN int_rate_pct BETWEEN 0 AND 100 THEN int_rate_pct END AS int_rate_pct,
  CASE WHEN revol_util_pct BETWEEN 0 AND 200 THEN revol_util_pct END AS revol_util_pct,
  fa AS fico_avg,
  CASE
    WHEN fa >= 0 AND fa < 600 THEN 'subprime'
    WHEN fa >= 600 AND fa < 660 THEN 'near-prime'
    WHEN fa >= 660 AND fa < 700 THEN 'prime-'
    WHEN fa >= 700 AND fa < 740 THEN 'prime'
    WHEN fa >= 740 AND fa < 780 THEN 'prime+'
    WHEN fa >= 780 AND fa < 900 THEN 'super'
    ELSE 'other'
  END AS fico_band
FROM f
"""

_LOAN_FEATURES_WITH_LOAD = LOAN_FEATURES_SQL.replace(
    "ELSE 'other'\n  END AS fico_band\nFROM f",
    "ELSE 'other'\n  END AS fico_band, ingested_at\nFROM f",
)

STAGED_REJECTED_APPLICATIONS_SQL = f"""
WITH r AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(application_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN CAST(try_strptime(application_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(application_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN CAST(try_strptime(application_date, '%m/%d/%Y') AS DATE)
    END AS d
  FROM rejected_raw
  WHERE NOT (
    coalesce(amount_requested = 'Amount Requested', false)
    AND coalesce(application_date = 'Application Date', false)
    AND coalesce(loan_title = 'Loan Title', false)
    AND coalesce(risk_score = 'Risk_Score', false)
    AND coalesce(debt_to_income_ratio = 'Debt-To-Income Ratio', false)
    AND coalesce(zip_code = 'Zip Code', false)
    AND coalesce(state = 'State', false)
    AND coalesce(employment_length = 'Employment Length', false)
    AND coalesce(policy_code = 'Policy Code', false)
  )
)
SELECT
  {_num('amount_requested')} AS amount_requested,
  {_num('risk_score')} AS risk_score,
  {_num('policy_code')} AS policy_code,
  {_pct('debt_to_income_ratio')} AS dti_ratio_pct,
  nullif(loan_title, '') AS loan_title,
  nullif(zip_code, '') AS zip_code,
  nullif(state, '') AS state,
  nullif(employment_length, '') AS employment_length,
  d AS application_date,
  CAST(d AS TIMESTAMP) AS event_timestamp
FROM r
"""

STATE_MONTHLY_REJECTS_SQL = f"""
SELECT state, date_trunc('month', event_timestamp) AS event_timestamp,
       count(*) AS state_rejects_in_month
FROM ({STAGED_REJECTED_APPLICATIONS_SQL})
WHERE state IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_ROLLING_12M_SQL = f"""
WITH s AS (
  SELECT customer_id, date_trunc('month', event_timestamp) AS m,
         loan_amount, int_rate_pct, dti
  FROM ({STAGED_ACCEPTED_LOANS_SQL})
  WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
),
months AS (SELECT DISTINCT customer_id, m FROM s)
SELECT
  a.customer_id,
  a.m AS event_timestamp,
  count(b.m) AS prior_12m_loan_cnt,
  sum(b.loan_amount) AS prior_12m_loan_amt,
  CASE WHEN count(b.m) > 0 THEN sum(b.int_rate_pct) / count(b.m) END AS prior_12m_avg_int_rate,
  CASE WHEN count(b.m) > 0 THEN sum(b.dti) / count(b.m) END AS prior_12m_avg_dti
FROM months a
LEFT JOIN s b
  ON a.customer_id = b.customer_id
 AND b.m >= a.m - INTERVAL 365 DAY AND b.m < a.m
GROUP BY 1, 2
"""

READ_LOAN_FEATURE_VIEW_SQL = f"""
SELECT loan_id, event_timestamp,
  CAST(loan_amount AS FLOAT) AS loan_amount,
  CAST(funded_amount AS FLOAT) AS funded_amount,
  CAST(annual_income AS FLOAT) AS annual_income,
  CAST(dti AS FLOAT) AS dti,
  CAST(int_rate_pct AS FLOAT) AS int_rate_pct,
  CAST(revol_util_pct AS FLOAT) AS revol_util_pct,
  CAST(fico_avg AS FLOAT) AS fico_avg,
  fico_band
FROM ({LOAN_FEATURES_SQL})
"""

LOAN_SNAPSHOT_SQL = f"""
SELECT loan_id, event_timestamp, loan_amount, funded_amount, annual_income, dti,
       int_rate_pct, revol_util_pct, fico_avg, fico_band
FROM ({_LOAN_FEATURES_WITH_LOAD})
WHERE event_timestamp BETWEEN TIMESTAMP '2007-01-01 00:00:00' AND TIMESTAMP '2011-12-31 23:59:59'
QUALIFY row_number() OVER (
  PARTITION BY loan_id ORDER BY event_timestamp DESC, ingested_at DESC,
  loan_amount DESC NULLS LAST, funded_amount DESC NULLS LAST, annual_income DESC NULLS LAST, dti DESC NULLS LAST, int_rate_pct DESC NULLS LAST, revol_util_pct DESC NULLS LAST, fico_avg DESC NULLS LAST, fico_band DESC NULLS LAST) = 1
"""

STATE_SNAPSHOT_SQL = f"""
SELECT state, event_timestamp, state_rejects_in_month
FROM ({STATE_MONTHLY_REJECTS_SQL})
WHERE event_timestamp BETWEEN TIMESTAMP '2007-01-01 00:00:00' AND TIMESTAMP '2011-12-31 23:59:59'
QUALIFY row_number() OVER (PARTITION BY state ORDER BY event_timestamp DESC) = 1
"""

LOOKUP_ONLINE_FEATURES_SQL = f"""
SELECT r.request_id, r.loan_id, r.state,
       CAST(l.loan_amount AS FLOAT) AS loan_amount, l.fico_band,
       s.state_rejects_in_month
FROM feature_requests r
LEFT JOIN ({LOAN_SNAPSHOT_SQL}) l ON r.loan_id = l.loan_id
LEFT JOIN ({STATE_SNAPSHOT_SQL}) s ON r.state = s.state
"""

RETRIEVE_FEATURE_SERVICE_SQL = f"""
SELECT r.request_id, r.loan_id, r.state,
       CAST(l.loan_amount AS FLOAT) AS loan_amount,
       CAST(l.funded_amount AS FLOAT) AS funded_amount,
       CAST(l.annual_income AS FLOAT) AS annual_income,
       CAST(l.dti AS FLOAT) AS dti,
       CAST(l.int_rate_pct AS FLOAT) AS int_rate_pct,
       CAST(l.revol_util_pct AS FLOAT) AS revol_util_pct,
       CAST(l.fico_avg AS FLOAT) AS fico_avg,
       l.fico_band,
       s.state_rejects_in_month
FROM feature_requests r
LEFT JOIN ({LOAN_SNAPSHOT_SQL}) l ON r.loan_id = l.loan_id
LEFT JOIN ({STATE_SNAPSHOT_SQL}) s ON r.state = s.state
"""


def _training_set_sql(state_delay_months: int) -> str:
    avail = (
        "event_timestamp" if state_delay_months == 0
        else f"event_timestamp + INTERVAL {state_delay_months} MONTH"
    )
    return f"""
WITH lf AS ({_LOAN_FEATURES_WITH_LOAD}),
sf AS (SELECT *, {avail} AS avail FROM ({STATE_MONTHLY_REJECTS_SQL})),
lm AS (
  SELECT r.request_id, f.*
  FROM feature_requests r JOIN lf f
    ON r.loan_id = f.loan_id
   AND f.event_timestamp <= r.requested_at
   AND f.event_timestamp >= r.requested_at - INTERVAL 365 DAY
  QUALIFY row_number() OVER (
    PARTITION BY r.request_id ORDER BY f.event_timestamp DESC, f.ingested_at DESC,
    f.loan_amount DESC NULLS LAST, f.funded_amount DESC NULLS LAST, f.annual_income DESC NULLS LAST, f.dti DESC NULLS LAST, f.int_rate_pct DESC NULLS LAST, f.revol_util_pct DESC NULLS LAST, f.fico_avg DESC NULLS LAST, f.fico_band DESC NULLS LAST) = 1
),
sm AS (
  SELECT r.request_id, f.state_rejects_in_month
  FROM feature_requests r JOIN sf f
    ON r.state = f.state
   AND f.avail <= r.requested_at
   AND f.avail >= r.requested_at - INTERVAL 365 DAY
  QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY f.avail DESC) = 1
)
SELECT r.request_id, r.loan_id, r.state, r.requested_at,
       CAST(lm.loan_amount AS FLOAT) AS loan_amount,
       CAST(lm.funded_amount AS FLOAT) AS funded_amount,
       CAST(lm.annual_income AS FLOAT) AS annual_income,
       CAST(lm.dti AS FLOAT) AS dti,
       CAST(lm.int_rate_pct AS FLOAT) AS int_rate_pct,
       CAST(lm.revol_util_pct AS FLOAT) AS revol_util_pct,
       CAST(lm.fico_avg AS FLOAT) AS fico_avg,
       lm.fico_band,
       sm.state_rejects_in_month
FROM feature_requests r
LEFT JOIN lm ON r.request_id = lm.request_id
LEFT JOIN sm ON r.request_id = sm.request_id
"""


TRAINING_SET_ASOF_SQL = _training_set_sql(0)
TRAINING_SET_WITH_STATE_DELAY_SQL = _training_set_sql(1)
