"""Bank-marketing contact pipeline: exploration, encodings and derived
features of phone contacts, with the campaign outcome ``y`` as the label.

Every job reads the ``bank_contacts`` table from ``tables_dir``.  Fitted
encoders (label codes, frequency shares) keep their state as tables, so a
model trained on one set of contacts scores new ones with the same codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions import columns as C
from featurekit.functions import encodings as E
from featurekit.operators.encoders import (
    apply_frequency_encoder,
    apply_label_encoder,
    attach_out_of_fold_means,
    fit_frequency_encoder,
    fit_label_encoder,
    fit_out_of_fold_means,
    group_mean,
    one_hot_long,
    one_hot_wide,
)
from featurekit.operators.explore import (
    bin_histogram,
    outcome_counts,
    preview,
    profile_table,
    rank_groups_by_mean,
)
from featurekit.session import new_run_dir
from featurekit.sources.tables import BANK_CONTACTS, read_table
from featurekit.sources.writers import store_and_reload, write_csv

WEEKDAY_YEAR = 2008
AGE_BIN_WIDTH = 10


def contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BANK_CONTACTS)


def job_edu_combo():
    return E.cross_features(["education", "job"])


# --- exploration -----------------------------------------------------------------


def rank_jobs_by_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs by mean balance, highest first, with group sizes."""
    return rank_groups_by_mean(contacts(spark, tables_dir), "job", "balance", "avg_balance", "count")


def marital_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts per marital status and campaign outcome."""
    return outcome_counts(contacts(spark, tables_dir), ["marital", "y"], "cnt")


def age_bin_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts per ten-year age bin, in label order."""
    binned = contacts(spark, tables_dir).select(
        C.fixed_width_bin("age", AGE_BIN_WIDTH).alias("age_bin")
    )
    return bin_histogram(binned, "age_bin", "count")


def profile_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and each column's type."""
    return profile_table(contacts(spark, tables_dir))


def preview_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five contacts by contact id."""
    return preview(contacts(spark, tables_dir), ["contact_id"], 5)


# --- derived columns and fixed encodings ----------------------------------------


def contact_ratio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance over (duration + 1) and over (campaign + 1)."""
    return contacts(spark, tables_dir).select(
        "contact_id",
        C.smoothed_ratio("balance", "duration").alias("balance_to_duration_ratio"),
        C.smoothed_ratio("balance", "campaign").alias("balance_per_campaign"),
    )


def contact_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday (Monday 0) of day-of-month + month name in the fixed year."""
    return contacts(spark, tables_dir).select(
        "contact_id",
        C.weekday_from_parts("day_of_week", "month", WEEKDAY_YEAR).alias("day_of_week"),
    )


def age_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact's ten-year age bin label."""
    return contacts(spark, tables_dir).select(
        "contact_id", C.fixed_width_bin("age", AGE_BIN_WIDTH).alias("age_bin")
    )


def encode_yes_no_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and three yes/no columns as 1/0."""
    return contacts(spark, tables_dir).select(
        "contact_id",
        E.encode_binary("y").alias("target"),
        E.encode_binary("default").alias("has_default"),
        E.encode_binary("housing").alias("has_housing"),
        E.encode_binary("loan").alias("has_loan"),
    )


def encode_education_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Education as an ordinal level."""
    return contacts(spark, tables_dir).select(
        "contact_id", E.encode_ordinal("education").alias("education_level")
    )


def encode_contact_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact month name as its number."""
    return contacts(spark, tables_dir).select(
        "contact_id", E.encode_month("month").alias("contact_month")
    )


# --- learned encodings --------------------------------------------------------------


def label_encode_education_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Education crossed with job, and the combination's 0-based sorted code."""
    rows = contacts(spark, tables_dir).select("contact_id", job_edu_combo().alias("job_edu_combo"))
    state = fit_label_encoder(rows, "job_edu_combo", "job_edu_encoded")
    return apply_label_encoder(rows, state, "job_edu_combo", "job_edu_encoded")


def one_hot_job_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form one-hot flags of job and contact channel."""
    return one_hot_long(contacts(spark, tables_dir), "contact_id", ["job", "contact"])


def frequency_encode_marital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marital status as its share of contacts with a known status."""
    rows = contacts(spark, tables_dir).select("contact_id", "marital")
    state = fit_frequency_encoder(rows, "marital", "marital_freq")
    return apply_frequency_encoder(rows, state, "marital", "marital_freq").select(
        "contact_id", "marital_freq"
    )


def avg_duration_by_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact's education-group mean call duration."""
    rows = contacts(spark, tables_dir).select("contact_id", "education", "duration")
    return group_mean(rows, "education", "duration", "avg_duration_by_edu").select(
        "contact_id", "education", "avg_duration_by_edu"
    )


def apply_fitted_contact_encoders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit label and frequency encoders on even contact ids, store the fit,
    and score odd contact ids from the stored state only."""
    rows = contacts(spark, tables_dir).select(
        "contact_id", "marital", job_edu_combo().alias("job_edu_combo")
    )
    train = rows.filter(F.col("contact_id") % 2 == 0)
    score = rows.filter(F.col("contact_id") % 2 != 0)
    label_state = store_and_reload(
        spark, fit_label_encoder(train, "job_edu_combo", "job_edu_encoded"), "label_encoder_state"
    )
    freq_state = store_and_reload(
        spark, fit_frequency_encoder(train, "marital", "marital_freq"), "frequency_encoder_state"
    )
    scored = apply_label_encoder(score, label_state, "job_edu_combo", "job_edu_encoded",
                                 stored=True)
    scored = apply_frequency_encoder(scored, freq_state, "marital", "marital_freq", stored=True)
    return scored.select("contact_id", "job_edu_encoded", "marital_freq")


def engineered_contacts(df: DataFrame) -> DataFrame:
    """The whole contact feature table: flags, ordinal and month codes,
    ratios, weekday, age bin, education-job code, marital share, education
    mean duration and wide one-hot job and contact columns."""
    base = df.withColumns({
        "target": E.encode_binary("y"),
        "has_default": E.encode_binary("default"),
        "has_housing": E.encode_binary("housing"),
        "has_loan": E.encode_binary("loan"),
        "balance_to_duration_ratio": C.smoothed_ratio("balance", "duration"),
        "balance_per_campaign": C.smoothed_ratio("balance", "campaign"),
        "education_level": E.encode_ordinal("education"),
        "contact_month": E.encode_month("month"),
        "day_of_week": C.weekday_from_parts("day_of_week", "month", WEEKDAY_YEAR),
        "age_bin": C.fixed_width_bin("age", AGE_BIN_WIDTH),
        "job_edu_combo": job_edu_combo(),
    })
    base = apply_label_encoder(
        base, fit_label_encoder(base, "job_edu_combo", "job_edu_encoded"),
        "job_edu_combo", "job_edu_encoded",
    )
    base = apply_frequency_encoder(
        base, fit_frequency_encoder(base, "marital", "marital_freq"), "marital", "marital_freq"
    )
    base = group_mean(base, "education", "duration", "avg_duration_by_edu")
    return one_hot_wide(base, ["job", "contact"])


def engineer_contact_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the engineered contact table, export it as CSV (header, no
    index column) and return the exported rows read back."""
    table = engineered_contacts(contacts(spark, tables_dir))
    target = new_run_dir(spark, "contact_features_csv")
    write_csv(table, target)
    return (
        spark.read.schema(table.schema)
        .option("header", True).option("escape", '"').option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(target)
    )


# Contact columns that are encoded by their share of successes, and the number of folds.
OUTCOME_MEAN_COLUMNS = ["job", "marital", "education", "contact", "month", "poutcome"]
FOLDS = 5


def out_of_fold_group_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of successes among contacts with the same value, for six columns,
    taken from the folds that a contact isn't in."""
    rows = read_table(spark, tables_dir, BANK_CONTACTS).withColumn(
        "fold", F.pmod("contact_id", F.lit(FOLDS)).cast("int")
    )
    outcome = F.when(F.col("y") == "yes", 1).when(F.col("y") == "no", 0)
    fitted = fit_out_of_fold_means(rows, OUTCOME_MEAN_COLUMNS, outcome, F.col("fold"))
    stored = store_and_reload(spark, fitted, "out_of_fold_means")
    encoded = attach_out_of_fold_means(rows, stored, OUTCOME_MEAN_COLUMNS, "fold")
    return encoded.select("contact_id", "fold", *[f"{c}_outcome_mean" for c in OUTCOME_MEAN_COLUMNS])
