"""Every job that has reference SQL returns what that SQL returns, on the
small tables and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from featurekit.plans import (
    analytics,
    analytics_sql,
    contacts,
    contacts_sql,
    loads,
    loads_sql,
    loan_quality,
    loan_quality_sql,
    loans,
    loans_sql,
    monitoring,
    publishing,
    training,
    training_sql,
)
from oracle import assert_same

CASES = [
    (loans.stage_accepted_loans, loans_sql.STAGED_ACCEPTED_LOANS_SQL),
    (loans.stage_rejected_applications, loans_sql.STAGED_REJECTED_APPLICATIONS_SQL),
    (loans.build_loan_features, loans_sql.LOAN_FEATURES_SQL),
    (loans.build_state_monthly_rejects, loans_sql.STATE_MONTHLY_REJECTS_SQL),
    (loans.build_customer_rolling_12m, loans_sql.CUSTOMER_ROLLING_12M_SQL),
    (loans.read_loan_feature_view, loans_sql.READ_LOAN_FEATURE_VIEW_SQL),
    (loans.materialize_loan_snapshot, loans_sql.LOAN_SNAPSHOT_SQL),
    (loans.materialize_state_snapshot, loans_sql.STATE_SNAPSHOT_SQL),
    (loans.lookup_online_features, loans_sql.LOOKUP_ONLINE_FEATURES_SQL),
    (loans.retrieve_feature_service, loans_sql.RETRIEVE_FEATURE_SERVICE_SQL),
    (loans.build_training_set_asof, loans_sql.TRAINING_SET_ASOF_SQL),
    (loans.training_set_with_state_delay, loans_sql.TRAINING_SET_WITH_STATE_DELAY_SQL),
    (loan_quality.run_quality_suite, loan_quality_sql.QUALITY_REPORT_SQL),
    (loan_quality.check_feature_keys_not_null, loan_quality_sql.FEATURE_KEYS_NOT_NULL_SQL),
    (loan_quality.check_feature_keys_unique, loan_quality_sql.FEATURE_KEYS_UNIQUE_SQL),
    (loan_quality.check_no_future_timestamps, loan_quality_sql.FUTURE_TIMESTAMPS_SQL),
    (loan_quality.check_no_feature_leakage, loan_quality_sql.FEATURE_LEAKAGE_SQL),
    (loan_quality.check_rolling_sparsity, loan_quality_sql.ROLLING_SPARSITY_SQL),
    (loan_quality.unexpected_term_values, loan_quality_sql.UNEXPECTED_TERM_VALUES_SQL),
    (loan_quality.refresh_and_lookup_all_loans, loan_quality_sql.REFRESH_AND_LOOKUP_SQL),
    (analytics.monthly_loans_by_purpose, analytics_sql.MONTHLY_LOANS_BY_PURPOSE_SQL),
    (analytics.rolling_state_loan_amount_365d, analytics_sql.ROLLING_STATE_LOAN_AMOUNT_365D_SQL),
    (analytics.rolling_state_chargeoffs_365d, analytics_sql.ROLLING_STATE_CHARGEOFFS_365D_SQL),
    (analytics.previous_loan_per_customer, analytics_sql.PREVIOUS_LOAN_PER_CUSTOMER_SQL),
    (analytics.prior_month_history_pairs, analytics_sql.PRIOR_MONTH_HISTORY_PAIRS_SQL),
    (analytics.state_month_approval_rate, analytics_sql.STATE_MONTH_APPROVAL_RATE_SQL),
    (analytics.grade_month_chargeoff_rate, analytics_sql.GRADE_MONTH_CHARGEOFF_RATE_SQL),
    (analytics.request_times_to_utc, analytics_sql.REQUEST_TIMES_TO_UTC_SQL),
    (analytics.loan_status_roll_rates, analytics_sql.LOAN_STATUS_ROLL_RATES_SQL),
    (analytics.state_reject_trend, analytics_sql.STATE_REJECT_TREND_SQL),
    (contacts.rank_jobs_by_balance, contacts_sql.RANK_JOBS_BY_BALANCE_SQL),
    (contacts.marital_outcome_counts, contacts_sql.MARITAL_OUTCOME_COUNTS_SQL),
    (contacts.age_bin_histogram, contacts_sql.AGE_BIN_HISTOGRAM_SQL),
    (contacts.profile_contacts, contacts_sql.PROFILE_CONTACTS_SQL),
    (contacts.preview_contacts, contacts_sql.PREVIEW_CONTACTS_SQL),
    (contacts.contact_ratio_features, contacts_sql.CONTACT_RATIO_FEATURES_SQL),
    (contacts.contact_weekday, contacts_sql.CONTACT_WEEKDAY_SQL),
    (contacts.age_bins, contacts_sql.AGE_BINS_SQL),
    (contacts.encode_yes_no_flags, contacts_sql.ENCODE_YES_NO_FLAGS_SQL),
    (contacts.encode_education_level, contacts_sql.ENCODE_EDUCATION_LEVEL_SQL),
    (contacts.encode_contact_month, contacts_sql.ENCODE_CONTACT_MONTH_SQL),
    (contacts.label_encode_education_job, contacts_sql.LABEL_ENCODE_EDUCATION_JOB_SQL),
    (contacts.one_hot_job_contact, contacts_sql.ONE_HOT_JOB_CONTACT_SQL),
    (contacts.frequency_encode_marital, contacts_sql.FREQUENCY_ENCODE_MARITAL_SQL),
    (contacts.avg_duration_by_education, contacts_sql.AVG_DURATION_BY_EDUCATION_SQL),
    (contacts.apply_fitted_contact_encoders, contacts_sql.APPLY_FITTED_CONTACT_ENCODERS_SQL),
    (loads.drop_junk_rows, loads_sql.DROP_JUNK_ROWS_SQL),
    (loads.filter_application_years, loads_sql.FILTER_APPLICATION_YEARS_SQL),
    (loads.normalize_raw_headers, loads_sql.NORMALIZE_RAW_HEADERS_SQL),
    (loads.infer_raw_schema, loads_sql.INFER_RAW_SCHEMA_SQL),
    (loads.raw_load_audit, loads_sql.RAW_LOAD_AUDIT_SQL),
    (loads.dedupe_raw_accepted, loads_sql.DEDUPE_RAW_ACCEPTED_SQL),
    (loads.upsert_staged_loans, loads_sql.UPSERT_STAGED_LOANS_SQL),
    (loads.quarantine_unparseable_loans, loads_sql.QUARANTINE_UNPARSEABLE_LOANS_SQL),
    (loads.materialize_incremental_snapshot, loans_sql.LOAN_SNAPSHOT_SQL),
    (loads.export_loan_features_csv, loans_sql.LOAN_FEATURES_SQL),
    (training.borrower_training_set_asof, training_sql.BORROWER_TRAINING_SET_SQL),
    (training.build_credit_risk_training_set, training_sql.CREDIT_RISK_TRAINING_SET_SQL),
    (training.compare_online_and_training_values, training_sql.COMPARE_ONLINE_AND_TRAINING_SQL),
    (monitoring.monitor_feature_drift, training_sql.FEATURE_DRIFT_SQL),
    (publishing.publish_feature_tables, training_sql.PUBLISHED_TABLES_SQL),
    (publishing.snapshot_loan_history, training_sql.LOAN_HISTORY_SQL),
]

IDS = [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_small_tables(spark, small_tables, job, sql):
    assert_same(job(spark, small_tables), sql, small_tables)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_tables(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), sql, odd_tables)
