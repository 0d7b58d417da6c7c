"""Reference SQL (DuckDB) for training sets, feature drift, published tables
and loan history; tests compare the jobs with it."""

from __future__ import annotations

from featurekit.plans import loans as L
from featurekit.plans import loans_sql as S

_REST_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in L.STAGED_ACCEPTED_COLUMNS if c != "loan_id")

BORROWER_TRAINING_SET_SQL = f"""
WITH f AS ({S.CUSTOMER_ROLLING_12M_SQL}),
m AS (
  SELECT r.request_id, f.* EXCLUDE (customer_id)
  FROM borrower_requests r JOIN f
    ON r.customer_id = f.customer_id
   AND f.event_timestamp <= r.requested_at
   AND f.event_timestamp >= r.requested_at - INTERVAL 365 DAY
  QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY f.event_timestamp DESC) = 1
)
SELECT r.request_id, r.customer_id, r.requested_at, m.* EXCLUDE (request_id)
FROM borrower_requests r LEFT JOIN m ON r.request_id = m.request_id
"""

CREDIT_RISK_TRAINING_SET_SQL = f"""
WITH latest AS (
  SELECT * FROM ({S.STAGED_WITH_LOAD_SQL})
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY ingested_at DESC, {_REST_DESC}) = 1
),
f AS ({S.LOAN_FEATURES_SQL.replace(S.STAGED_WITH_LOAD_SQL, "SELECT * FROM latest")}),
loans AS (
  SELECT f.*, l.customer_id, l.addr_state,
    CASE WHEN l.loan_status IN ('Charged Off', 'Default',
           'Does not meet the credit policy. Status:Charged Off') THEN 1
         WHEN l.loan_status IN ('Fully Paid',
           'Does not meet the credit policy. Status:Fully Paid') THEN 0 END AS charged_off
  FROM f JOIN latest l ON f.loan_id = l.loan_id
),
rejects AS (
  SELECT l.loan_id, s.state_rejects_in_month
  FROM loans l JOIN ({S.STATE_MONTHLY_REJECTS_SQL}) s
    ON l.addr_state = s.state
   AND s.event_timestamp + INTERVAL 1 MONTH <= l.event_timestamp
   AND s.event_timestamp + INTERVAL 1 MONTH >= l.event_timestamp - INTERVAL 365 DAY
  QUALIFY row_number() OVER (PARTITION BY l.loan_id ORDER BY s.event_timestamp DESC) = 1
)
SELECT l.* EXCLUDE (customer_id, addr_state, charged_off),
       h.* EXCLUDE (customer_id, event_timestamp), r.state_rejects_in_month, l.charged_off
FROM loans l
LEFT JOIN ({S.CUSTOMER_ROLLING_12M_SQL}) h
  ON l.customer_id = h.customer_id AND l.event_timestamp = h.event_timestamp
LEFT JOIN rejects r ON l.loan_id = r.loan_id
WHERE l.charged_off IS NOT NULL AND l.event_timestamp IS NOT NULL
"""


def _compare(feature: str) -> str:
    view = "geo_aggregates_monthly" if feature == "state_rejects_in_month" else "base_customer_features"
    return f"""
SELECT '{view}' AS view_name, '{feature}' AS feature_name,
  count(*) FILTER (o.{feature} = t.{feature}) AS equal_values,
  count(*) FILTER (o.{feature} <> t.{feature}) AS different_values,
  count(*) FILTER (o.{feature} IS NOT NULL AND t.{feature} IS NULL) AS online_only,
  count(*) FILTER (o.{feature} IS NULL AND t.{feature} IS NOT NULL) AS training_only,
  count(*) FILTER (o.{feature} IS NULL AND t.{feature} IS NULL) AS both_missing
FROM o JOIN t ON o.request_id = t.request_id"""


COMPARE_ONLINE_AND_TRAINING_SQL = (
    f"WITH o AS ({S.RETRIEVE_FEATURE_SERVICE_SQL}), t AS ({S.TRAINING_SET_ASOF_SQL})"
    + " UNION ALL ".join(_compare(f) for f in [*L.LOAN_VIEW_FEATURES, "state_rejects_in_month"])
)

_NUMBERS = [f for f in L.LOAN_VIEW_FEATURES if f != "fico_band"]

FEATURE_DRIFT_SQL = f"""
WITH rows AS (
  SELECT *, year(event_timestamp) AS y FROM ({S.LOAN_FEATURES_SQL})
  WHERE year(event_timestamp) >= 2007
),
numbers AS ({" UNION ALL ".join(
    f"SELECT y, '{f}' AS feature_name, CAST({f} AS DOUBLE) AS v FROM rows" for f in _NUMBERS)}),
ranked AS (
  SELECT feature_name, v, row_number() OVER (PARTITION BY feature_name ORDER BY v) AS rank,
         count(*) OVER (PARTITION BY feature_name) AS n
  FROM numbers WHERE y <= 2011 AND v IS NOT NULL
),
edges AS (
  SELECT DISTINCT feature_name, v FROM ranked, range(1, 10) k(k) WHERE rank = (k * n + 9) // 10
),
binned AS (
  SELECT y, feature_name, CASE WHEN v IS NULL THEN 'null' ELSE CAST(
    (SELECT count(*) FROM edges e WHERE e.feature_name = x.feature_name AND e.v < x.v) AS VARCHAR) END AS bin
  FROM numbers x
  UNION ALL SELECT y, 'fico_band', coalesce('=' || fico_band, 'null') FROM rows
),
counts AS (
  SELECT CASE WHEN y > 2011 THEN y ELSE 0 END AS y, feature_name, bin, count(*) AS n
  FROM binned GROUP BY 1, 2, 3
),
totals AS (SELECT y, feature_name, sum(n) AS n FROM counts GROUP BY 1, 2),
shares AS (
  SELECT t.y, t.feature_name, t.n AS row_count,
    greatest(coalesce(c.n, 0) / t.n, 0.0001) AS a,
    CASE WHEN bt.n > 0 THEN greatest(coalesce(b.n, 0) / bt.n, 0.0001) END AS b
  FROM totals t
  JOIN (SELECT DISTINCT feature_name, bin FROM counts) g ON g.feature_name = t.feature_name
  LEFT JOIN counts c ON c.y = t.y AND c.feature_name = t.feature_name AND c.bin = g.bin
  LEFT JOIN counts b ON b.y = 0 AND b.feature_name = t.feature_name AND b.bin = g.bin
  LEFT JOIN totals bt ON bt.y = 0 AND bt.feature_name = t.feature_name
  WHERE t.y > 0
)
SELECT CAST(y AS INTEGER) AS issue_year, feature_name, CAST(row_count AS BIGINT) AS row_count,
       sum((a - b) * ln(a / b)) AS psi
FROM shares GROUP BY 1, 2, 3
"""

_PUBLISHED = [
    ("staging", "accepted_loans", S.STAGED_ACCEPTED_LOANS_SQL),
    ("staging", "rejected_loans", S.STAGED_REJECTED_APPLICATIONS_SQL),
    ("features", "base_customer_features", S.LOAN_FEATURES_SQL),
    ("features", "geo_aggregates_monthly", S.STATE_MONTHLY_REJECTS_SQL),
    ("features", "customer_rolling_12m", S.CUSTOMER_ROLLING_12M_SQL),
    ("online", "base_customer_features", S.LOAN_SNAPSHOT_SQL),
    ("online", "geo_aggregates_monthly", S.STATE_SNAPSHOT_SQL),
]
PUBLISHED_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count,
    min(event_timestamp) AS first_event, max(event_timestamp) AS last_event FROM ({sql})"""
    for layer, name, sql in _PUBLISHED
)

_STATE = f"row({', '.join(L.STAGED_ACCEPTED_COLUMNS)})"

LOAN_HISTORY_SQL = f"""
WITH one AS (
  SELECT * FROM ({S.STAGED_WITH_LOAD_SQL}) WHERE ingested_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_id, ingested_at ORDER BY {_REST_DESC}) = 1
),
changed AS (
  SELECT * FROM one
  QUALIFY {_STATE} IS DISTINCT FROM lag({_STATE}) OVER (PARTITION BY loan_id ORDER BY ingested_at)
)
SELECT {", ".join(L.STAGED_ACCEPTED_COLUMNS)}, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY loan_id ORDER BY ingested_at) AS valid_to
FROM changed
"""
