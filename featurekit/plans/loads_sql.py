"""Reference SQL (DuckDB) for the raw-load jobs; see ``loans_sql``."""

from __future__ import annotations

from featurekit.plans.loans_sql import STAGED_ACCEPTED_LOANS_SQL

# Export columns of the accepted-loan file, in export order.
_ACCEPTED = [
    "id", "member_id", "loan_amnt", "funded_amnt", "funded_amnt_inv", "term",
    "int_rate", "installment", "grade", "sub_grade", "emp_title", "emp_length",
    "home_ownership", "annual_inc", "verification_status", "issue_d",
    "loan_status", "pymnt_plan", "url", "desc", "purpose", "title", "zip_code",
    "addr_state", "dti", "delinq_2yrs", "earliest_cr_line", "fico_range_low",
    "fico_range_high", "inq_last_6mths", "open_acc", "pub_rec", "revol_bal",
    "revol_util", "total_acc", "total_pymnt", "total_pymnt_inv",
    "total_rec_prncp", "total_rec_int", "total_rec_late_fee", "recoveries",
    "collection_recovery_fee", "last_pymnt_d", "next_pymnt_d", "application_type",
]
# Rejected export: (stored column, header text), in export order.
_REJECTED = [
    ("amount_requested", "Amount Requested"), ("application_date", "Application Date"),
    ("loan_title", "Loan Title"), ("risk_score", "Risk_Score"),
    ("debt_to_income_ratio", "Debt-To-Income Ratio"), ("zip_code", "Zip Code"),
    ("state", "State"), ("employment_length", "Employment Length"),
    ("policy_code", "Policy Code"),
]


def _q(c: str) -> str:
    return f'"{c}"'


_ACC_HEADER = " AND ".join(f"coalesce({_q(c)} = '{c}', false)" for c in _ACCEPTED)
_ACC_BLANK = " AND ".join(f"coalesce(trim({_q(c)}) = '', true)" for c in _ACCEPTED)
_REJ_HEADER = " AND ".join(f"coalesce({_q(c)} = '{h}', false)" for c, h in _REJECTED)
_REJ_BLANK = " AND ".join(f"coalesce(trim({_q(c)}) = '', true)" for c, _ in _REJECTED)

DROP_JUNK_ROWS_SQL = f"""
SELECT * FROM accepted_raw
WHERE NOT ({_ACC_HEADER}) AND NOT ({_ACC_BLANK}) AND NOT coalesce(trim(issue_d) = '', true)
"""

_YEAR = """coalesce(
  CAST(nullif(regexp_extract(application_date, '([0-9]{4})', 1), '') AS INTEGER),
  CASE WHEN contains(application_date, '-')
        AND regexp_full_match(split_part(application_date, '-', 1), '[0-9]+')
       THEN CAST(split_part(application_date, '-', 1) AS DECIMAL(38, 0)) END)"""

FILTER_APPLICATION_YEARS_SQL = f"""
SELECT * FROM rejected_raw WHERE {_YEAR} BETWEEN 2007 AND 2011 AND {_YEAR} <> 0
"""

NORMALIZE_RAW_HEADERS_SQL = r"""
WITH c AS (
  SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS source_name,
    regexp_replace(regexp_replace(trim(lower(column_name)), '\s+', '_', 'g'),
                   '[^a-z0-9_]', '_', 'g') AS n
  FROM information_schema.columns
  WHERE table_name IN ('accepted_raw', 'rejected_raw')
),
d AS (
  SELECT *, CASE WHEN n = '' THEN '_empty_'
                 WHEN regexp_matches(n, '^[0-9]') THEN 'c_' || n ELSE n END AS column_name
  FROM c
)
SELECT table_name, position, source_name, column_name,
       position = max(position) OVER (PARTITION BY table_name, column_name) AS kept
FROM d
"""


def _infer(table: str, cols: list[str], header_cond: str) -> str:
    parts = []
    for i, c in enumerate(cols):
        t = f"trim({_q(c)})"
        present = f"({t} IS NOT NULL AND {t} <> '')"
        parts.append(f"""
SELECT '{table}' AS table_name, {i + 1} AS position, '{c}' AS column_name,
  CASE
    WHEN count(*) FILTER (WHERE {present}) = 0 THEN 'DOUBLE PRECISION'
    WHEN count(*) FILTER (WHERE {present}) = count(*)
         AND count(*) FILTER (WHERE {present} AND NOT regexp_full_match({t}, '[+-]?[0-9]+')) = 0 THEN 'BIGINT'
    WHEN count(*) FILTER (WHERE {present} AND NOT regexp_full_match({t},
         '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'DOUBLE PRECISION'
    WHEN count(*) FILTER (WHERE {present} AND lower({t}) NOT IN ('true', 'false')) = 0 THEN 'BOOLEAN'
    ELSE 'TEXT'
  END AS sql_type
FROM {table} WHERE NOT ({header_cond})""")
    return "\nUNION ALL".join(parts)


INFER_RAW_SCHEMA_SQL = (
    "SELECT table_name, CAST(position AS INTEGER) AS position, column_name, sql_type FROM ("
    + _infer("accepted_raw", _ACCEPTED, _ACC_HEADER)
    + "\nUNION ALL"
    + _infer("rejected_raw", [c for c, _ in _REJECTED], _REJ_HEADER)
    + ")"
)


def _audit(table: str, header: str, blank: str, date_col: str) -> str:
    return f"""
SELECT '{table}' AS table_name, source_file,
  count(*) AS lines,
  count(*) FILTER (WHERE {header}) AS header_lines,
  count(*) FILTER (WHERE {blank}) AS blank_lines,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} d
                                    WHERE d.source_file = t.source_file)) AS extra_copies,
  count(*) FILTER (WHERE CAST(nullif(regexp_extract({date_col}, '([0-9]{{4}})', 1), '') AS INTEGER)
           BETWEEN 2007 AND 2011) AS in_range_lines
FROM {table} t GROUP BY source_file
"""


RAW_LOAD_AUDIT_SQL = f"""
WITH a AS ({_audit('accepted_raw', _ACC_HEADER, _ACC_BLANK, 'issue_d')}),
r AS ({_audit('rejected_raw', _REJ_HEADER, _REJ_BLANK, 'application_date')})
SELECT table_name, source_file, CAST(lines AS BIGINT) AS lines,
       CAST(header_lines AS BIGINT) AS header_lines, CAST(blank_lines AS BIGINT) AS blank_lines,
       CAST(extra_copies AS BIGINT) AS extra_copies, CAST(in_range_lines AS BIGINT) AS in_range_lines
FROM (SELECT * FROM a UNION ALL SELECT * FROM r)
"""

# Ties on the load time are broken by the remaining columns, largest first.
_RAW_TIES = ", ".join(f"{_q(c)} DESC NULLS LAST" for c in [*_ACCEPTED[1:], "source_file"])

LATEST_RAW_LINES_SQL = f"""(SELECT * FROM accepted_raw
          WHERE regexp_full_match(coalesce(trim(id), ''), '[0-9]+')
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC,
            {_RAW_TIES}) = 1)"""

DEDUPE_RAW_ACCEPTED_SQL = f"SELECT * FROM {LATEST_RAW_LINES_SQL}"

_STAGED_COLUMNS = [
    "loan_id", "customer_id", "loan_amount", "funded_amount", "funded_amount_investor",
    "installment", "annual_income", "dti", "int_rate_pct", "revol_util_pct",
    "fico_range_low", "fico_range_high", "delinq_2yrs", "inq_last_6mths", "open_acc",
    "pub_rec", "revol_bal", "total_acc", "total_pymnt", "total_pymnt_inv",
    "total_rec_prncp", "total_rec_int", "total_rec_late_fee", "recoveries",
    "collection_recovery_fee", "issue_ts", "last_pymnt_ts", "next_pymnt_ts",
    "earliest_cr_line_ts", "grade", "sub_grade", "term", "emp_title", "emp_length_raw",
    "home_ownership", "verification_status", "purpose", "addr_state", "loan_status",
    "application_type", "event_timestamp",
]
_STAGED_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in _STAGED_COLUMNS[1:])

UPSERT_STAGED_LOANS_SQL = f"""
SELECT * FROM ({STAGED_ACCEPTED_LOANS_SQL.replace("FROM accepted_raw", ", ingested_at FROM accepted_raw")})
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY ingested_at DESC, {_STAGED_TIES}) = 1
"""

_NUMBERS = [
    "loan_amnt", "funded_amnt", "funded_amnt_inv", "installment", "annual_inc", "dti",
    "fico_range_low", "fico_range_high", "delinq_2yrs", "inq_last_6mths", "open_acc",
    "pub_rec", "revol_bal", "total_acc", "total_pymnt", "total_pymnt_inv",
    "total_rec_prncp", "total_rec_int", "total_rec_late_fee", "recoveries",
    "collection_recovery_fee",
]
_PERCENTS = ["int_rate", "revol_util"]
_MONTHS = ["issue_d", "last_pymnt_d", "next_pymnt_d", "earliest_cr_line"]
_NUM = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _bad(c: str, kind: str) -> str:
    base = f"{_q(c)} IS NOT NULL AND {_q(c)} <> ''"
    if kind == "number":
        return f"{base} AND NOT regexp_full_match(trim({_q(c)}), '{_NUM}')"
    if kind == "percent":
        return f"{base} AND NOT regexp_full_match(trim(replace({_q(c)}, '%', '')), '{_NUM}')"
    return (f"{base} AND NOT coalesce(regexp_full_match({_q(c)}, '[A-Za-z]{{3}}-[0-9]{{4}}') "
            f"AND try_strptime({_q(c)}, '%b-%Y') IS NOT NULL, false)")


_FIELDS = (
    [(c, "number") for c in _NUMBERS] + [(c, "percent") for c in _PERCENTS]
    + [(c, "month") for c in _MONTHS]
)

QUARANTINE_UNPARSEABLE_LOANS_SQL = "\nUNION ALL\n".join(
    f"SELECT id, source_file, ingested_at, '{c}' AS column_name, {_q(c)} AS raw_value "
    f"FROM accepted_raw WHERE regexp_full_match(coalesce(trim(id), ''), '[0-9]+') "
    f"AND {_bad(c, kind)}"
    for c, kind in _FIELDS
)
