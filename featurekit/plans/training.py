"""Training tables for credit models, and the check that online and training
values of the same features agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.operators.evidence import evidence_bins
from featurekit.operators.store import AsOfSide, materialize_latest, point_in_time_join
from featurekit.plans import loans as L
from featurekit.session import ensure_utc
from featurekit.sources.feature_view import LOAN_SERVICE
from featurekit.sources.tables import BORROWER_REQUESTS, read_table
from featurekit.sources.writers import store_and_reload

BORROWER_FEATURES = L.ROLLING_12M_COLUMNS[2:]
# Final loan statuses and whether the loan was charged off.
FINAL_STATUSES = {
    "Charged Off": 1,
    "Default": 1,
    "Does not meet the credit policy. Status:Charged Off": 1,
    "Fully Paid": 0,
    "Does not meet the credit policy. Status:Fully Paid": 0,
}
# Number features of the credit-risk training set.
NUMBER_FEATURES = [
    *[c for c in L.LOAN_FEATURE_COLUMNS if c not in ("loan_id", "event_timestamp", "fico_band")],
    *BORROWER_FEATURES, "state_rejects_in_month",
]
# Slices over which loans without a borrower are spread in borrower joins.
NO_BORROWER_SLICES = 1000


def borrower_training_set_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each borrower request, the rolling 12-month loan features that were
    current at its time, at most 365 days old."""
    ensure_utc(spark)
    spine = read_table(spark, tables_dir, BORROWER_REQUESTS)
    rolling = L.customer_rolling_12m(L.staged_accepted_rows(spark, tables_dir))
    columns = ["event_timestamp", *BORROWER_FEATURES]
    return point_in_time_join(
        spine.select("request_id", "customer_id", "requested_at"), ["customer_id"], "requested_at",
        AsOfSide(
            rows=rolling, keys=["customer_id"], ts="event_timestamp", features=columns,
            ttl=L.FEATURE_TTL,
        ),
    )


def labelled_loans(staged: DataFrame) -> DataFrame:
    """Features of every finished loan, taken from its latest loaded line, with
    its borrower, state and ``charged_off``."""
    latest = materialize_latest(staged, ["loan_id"], "ingested_at")
    label = F.create_map(*[F.lit(x) for pair in FINAL_STATUSES.items() for x in pair])
    finished = L.loan_features(latest, ("customer_id", "addr_state", "loan_status")).withColumn(
        "charged_off", label[F.col("loan_status")].cast("int")
    )
    return finished.filter("charged_off is not null and event_timestamp is not null").drop(
        "loan_status"
    )


def build_credit_risk_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished loans with what was known when they were issued and whether
    they were charged off; stored and returned.

    Borrower history comes from months before the issue month, and state
    rejects from months that had ended by then, so nothing leaks back.
    """
    staged = store_and_reload(
        spark, L.staged_accepted_rows(spark, tables_dir, ("ingested_at",)), "accepted_loans"
    )
    # Loans without a borrower match nothing; their slice keeps them from one task.
    slice_of = F.when(
        F.col("customer_id").isNull(), F.pmod(F.xxhash64("loan_id"), F.lit(NO_BORROWER_SLICES))
    ).otherwise(F.lit(0))
    with_history = labelled_loans(staged).withColumn("_slice", slice_of).join(
        L.customer_rolling_12m(staged).withColumn("_slice", F.lit(0).cast("long")),
        ["customer_id", "event_timestamp", "_slice"], "left",
    ).drop("_slice")
    complete = point_in_time_join(
        with_history, ["addr_state"], "event_timestamp",
        AsOfSide(
            rows=L.state_monthly_rejects(L.staged_rejected_rows(spark, tables_dir)),
            keys=["state"], ts="event_timestamp", features=["state_rejects_in_month"],
            ttl=L.FEATURE_TTL, available=L.months_later(1),
        ),
    )
    out = complete.select(
        *L.LOAN_FEATURE_COLUMNS, *BORROWER_FEATURES, "state_rejects_in_month", "charged_off"
    )
    return store_and_reload(spark, out, "credit_risk_training_set")


def bin_by_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard bins of every number feature, learned from the finished loans;
    stored for encoding later loans (``encode_by_evidence``) and returned."""
    loans = build_credit_risk_training_set(spark, tables_dir)
    return store_and_reload(spark, evidence_bins(loans, NUMBER_FEATURES), "evidence_bins")


def compare_online_and_training_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature of the loan service, how many requests get the same value
    online and in the training set, another one, or one from one side only."""
    features = [(view.name, name) for view in LOAN_SERVICE.views for name in view.feature_names]
    online = L.retrieve_feature_service(spark, tables_dir).select(
        "request_id", *[F.col(f).alias(f"online_{f}") for _, f in features]
    )
    training = L.build_training_set_asof(spark, tables_dir).select(
        "request_id", *[F.col(f).alias(f"training_{f}") for _, f in features]
    )
    counts = []
    for _, f in features:
        a, b = F.col(f"online_{f}"), F.col(f"training_{f}")
        outcomes = {
            "equal_values": a == b,
            "different_values": a != b,
            "online_only": a.isNotNull() & b.isNull(),
            "training_only": a.isNull() & b.isNotNull(),
            "both_missing": a.isNull() & b.isNull(),
        }
        counts.append(F.struct(*[F.count_if(hit).alias(k) for k, hit in outcomes.items()]).alias(f))
    counted = online.join(training, "request_id").agg(*counts)
    rows = [
        F.struct(
            F.lit(view).alias("view_name"), F.lit(f).alias("feature_name"),
            *[F.col(f"{f}.{k}").alias(k) for k in outcomes],
        )
        for view, f in features
    ]
    return counted.select(F.inline(F.array(*rows)))
