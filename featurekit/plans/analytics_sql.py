"""Reference SQL (DuckDB) for the loan analytics jobs; see ``loans_sql``."""

from __future__ import annotations

from featurekit.plans.loads_sql import LATEST_RAW_LINES_SQL
from featurekit.plans.loans_sql import (
    STAGED_ACCEPTED_LOANS_SQL,
    STAGED_REJECTED_APPLICATIONS_SQL,
    STATE_MONTHLY_REJECTS_SQL,
)

MONTHLY_LOANS_BY_PURPOSE_SQL = f"""
SELECT purpose, date_trunc('month', event_timestamp) AS event_timestamp,
       count(*) AS loan_count, avg(loan_amount) AS avg_loan_amount
FROM ({STAGED_ACCEPTED_LOANS_SQL}) GROUP BY 1, 2
"""

ROLLING_STATE_LOAN_AMOUNT_365D_SQL = f"""
WITH s AS (SELECT addr_state, loan_id, event_timestamp, loan_amount
           FROM ({STAGED_ACCEPTED_LOANS_SQL}))
SELECT a.addr_state, a.loan_id, a.event_timestamp, a.loan_amount,
  CASE WHEN a.event_timestamp IS NULL THEN
    (SELECT sum(b.loan_amount) FROM s b
     WHERE b.addr_state IS NOT DISTINCT FROM a.addr_state AND b.event_timestamp IS NULL)
  ELSE
    (SELECT sum(b.loan_amount) FROM s b
     WHERE b.addr_state IS NOT DISTINCT FROM a.addr_state
       AND b.event_timestamp >= a.event_timestamp - INTERVAL 365 DAY
       AND b.event_timestamp < a.event_timestamp)
  END AS prior_365d_state_amount
FROM s a
"""

ROLLING_STATE_CHARGEOFFS_365D_SQL = f"""
WITH s AS (SELECT addr_state, loan_id, event_timestamp, loan_status
           FROM ({STAGED_ACCEPTED_LOANS_SQL}))
SELECT a.addr_state, a.loan_id, a.event_timestamp, a.loan_status,
  CAST(coalesce(CASE WHEN a.event_timestamp IS NULL THEN
    (SELECT count(*) FILTER (WHERE b.loan_status = 'Charged Off') FROM s b
     WHERE b.addr_state IS NOT DISTINCT FROM a.addr_state AND b.event_timestamp IS NULL)
  ELSE
    (SELECT count(*) FILTER (WHERE b.loan_status = 'Charged Off') FROM s b
     WHERE b.addr_state IS NOT DISTINCT FROM a.addr_state
       AND b.event_timestamp >= a.event_timestamp - INTERVAL 365 DAY
       AND b.event_timestamp < a.event_timestamp)
  END, 0) AS BIGINT) AS prior_365d_chargeoffs
FROM s a
"""

PREVIOUS_LOAN_PER_CUSTOMER_SQL = f"""
SELECT customer_id, loan_id, event_timestamp, loan_amount,
  lag(loan_amount) OVER (PARTITION BY customer_id
    ORDER BY event_timestamp ASC NULLS LAST, loan_id ASC, loan_amount ASC NULLS FIRST)
    AS prev_loan_amount
FROM ({STAGED_ACCEPTED_LOANS_SQL})
"""

PRIOR_MONTH_HISTORY_PAIRS_SQL = f"""
WITH s AS (SELECT customer_id, date_trunc('month', event_timestamp) AS m,
                  loan_amount, int_rate_pct, dti
           FROM ({STAGED_ACCEPTED_LOANS_SQL})),
p AS (SELECT DISTINCT customer_id, m FROM s)
SELECT p.customer_id, p.m AS event_month,
       CAST(CASE WHEN h.m IS NULL THEN 0 ELSE 1 END AS INTEGER) AS has_history,
       h.m AS prior_month, h.loan_amount, h.int_rate_pct, h.dti
FROM p LEFT JOIN s h ON p.customer_id = h.customer_id AND h.m < p.m
"""

STATE_MONTH_APPROVAL_RATE_SQL = f"""
WITH u AS (
  SELECT addr_state AS state, date_trunc('month', event_timestamp) AS m, 1 AS a, 0 AS r
  FROM ({STAGED_ACCEPTED_LOANS_SQL})
  UNION ALL
  SELECT state, date_trunc('month', event_timestamp), 0, 1
  FROM ({STAGED_REJECTED_APPLICATIONS_SQL})
)
SELECT state, m AS event_timestamp, CAST(sum(a) AS BIGINT) AS funded,
       CAST(sum(r) AS BIGINT) AS rejected, sum(a) / (sum(a) + sum(r)) AS approval_rate
FROM u WHERE state IS NOT NULL AND m IS NOT NULL GROUP BY 1, 2
"""

_LATEST_STAGED = STAGED_ACCEPTED_LOANS_SQL.replace(
    "FROM accepted_raw", f"FROM {LATEST_RAW_LINES_SQL}"
)

GRADE_MONTH_CHARGEOFF_RATE_SQL = f"""
SELECT grade, date_trunc('month', event_timestamp) AS event_timestamp,
       count(*) AS loans,
       count(*) FILTER (WHERE loan_status IN ('Charged Off', 'Default',
                'Does not meet the credit policy. Status:Charged Off')) AS charged_off,
       count(*) FILTER (WHERE loan_status IN ('Charged Off', 'Default',
                'Does not meet the credit policy. Status:Charged Off')) / count(*) AS chargeoff_rate
FROM ({_LATEST_STAGED}) GROUP BY 1, 2
"""

REQUEST_TIMES_TO_UTC_SQL = r"""
SELECT request_id,
  CASE
    WHEN regexp_full_match(sent_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2})')
      THEN CAST(timezone('UTC', try_strptime(replace(sent_at, ' ', 'T'), '%Y-%m-%dT%H:%M:%S%z')) AS TIMESTAMP)
    WHEN regexp_full_match(sent_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
      THEN try_strptime(replace(replace(sent_at, ' ', 'T'), 'Z', ''), '%Y-%m-%dT%H:%M:%S')
  END AS sent_at_utc
FROM feature_requests
"""

LOAN_STATUS_ROLL_RATES_SQL = f"""
WITH loads AS (
  SELECT DISTINCT loan_id, ingested_at, loan_status
  FROM ({STAGED_ACCEPTED_LOANS_SQL.replace("FROM accepted_raw", ", ingested_at FROM accepted_raw")})
),
moves AS (
  SELECT loan_status AS to_status,
         lag(loan_status) OVER w AS from_status,
         row_number() OVER w AS n,
         date_trunc('month', ingested_at) AS load_month
  FROM loads
  WINDOW w AS (PARTITION BY loan_id ORDER BY ingested_at ASC NULLS LAST, loan_status ASC NULLS FIRST)
),
counts AS (
  SELECT from_status, to_status, load_month, count(*) AS loans
  FROM moves WHERE n > 1 GROUP BY 1, 2, 3
)
SELECT from_status, to_status, load_month, loans,
       loans / sum(loans) OVER (PARTITION BY from_status, load_month) AS roll_rate
FROM counts
"""

STATE_REJECT_TREND_SQL = f"""
WITH m AS (
  SELECT state, event_timestamp, state_rejects_in_month,
         year(event_timestamp) * 12 + month(event_timestamp) AS ix
  FROM ({STATE_MONTHLY_REJECTS_SQL}) WHERE event_timestamp IS NOT NULL
),
p AS (
  SELECT a.state, a.event_timestamp, a.state_rejects_in_month,
         coalesce(sum(b.state_rejects_in_month), 0) / 3.0 AS prior
  FROM m a LEFT JOIN m b ON a.state = b.state AND b.ix BETWEEN a.ix - 3 AND a.ix - 1
  GROUP BY 1, 2, 3
)
SELECT state, event_timestamp, state_rejects_in_month, prior AS prior_3m_avg_rejects,
       CASE WHEN prior <> 0 THEN state_rejects_in_month / prior END AS reject_trend_ratio
FROM p
"""
