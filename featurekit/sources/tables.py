"""Reading the stored raw tables and describing their layout.

Raw loan tables keep every export column as text exactly as exported, plus
two load columns (``source_file``, ``ingested_at``).  Tables are Parquet and
are read lazily, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ACCEPTED_RAW = "accepted_raw"
REJECTED_RAW = "rejected_raw"
BANK_CONTACTS = "bank_contacts"
FEATURE_REQUESTS = "feature_requests"
BORROWER_REQUESTS = "borrower_requests"

LOAD_COLUMNS = ["source_file", "ingested_at"]

# Export columns of the accepted-loan file, in export order.
ACCEPTED_EXPORT_COLUMNS = [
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

# Stored names of the rejected-application export columns, in export order.
REJECTED_EXPORT_COLUMNS = [
    "amount_requested", "application_date", "loan_title", "risk_score",
    "debt_to_income_ratio", "zip_code", "state", "employment_length", "policy_code",
]

# Header text of the rejected-application export, in the same order.
REJECTED_EXPORT_HEADERS = [
    "Amount Requested", "Application Date", "Loan Title", "Risk_Score",
    "Debt-To-Income Ratio", "Zip Code", "State", "Employment Length", "Policy Code",
]

# Header text a repeated header line holds in each export column.
EXPORT_HEADER_TEXT = {
    ACCEPTED_RAW: dict(zip(ACCEPTED_EXPORT_COLUMNS, ACCEPTED_EXPORT_COLUMNS)),
    REJECTED_RAW: dict(zip(REJECTED_EXPORT_COLUMNS, REJECTED_EXPORT_HEADERS)),
}

EXPORT_COLUMNS = {
    ACCEPTED_RAW: ACCEPTED_EXPORT_COLUMNS,
    REJECTED_RAW: REJECTED_EXPORT_COLUMNS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table: ``<dir>/<name>.parquet`` if present, else
    ``<dir>/<name>`` (a folder of Parquet files)."""
    base = tables_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one stored table."""
    return spark.read.parquet(table_path(tables_dir, name))
