"""Published tables: every layer of the loan pipeline under a known place, and
the history of every loan.

A published table lies in ``<root>/<layer>/<table>``; jobs that come later read
it there instead of building it again from raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.plans import loans as L
from featurekit.session import ensure_utc, new_run_dir, shared_dir
from featurekit.sources.tables import FEATURE_REQUESTS, read_table
from featurekit.sources.writers import (
    current_version,
    read_table_version,
    store_and_reload,
    write_table,
)

ONLINE_BROADCAST_ROWS = 100_000


def feature_store_root(spark: SparkSession) -> str:
    """Where tables are published unless a job is told otherwise: in the folder
    that ``spark.checkpoint.dir`` names, so that later sessions find them.  Spark
    gives each session a folder of its own in there, which wouldn't do."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return f"{(configured or shared_dir(spark)).rstrip('/')}/feature_store"


def published_table(spark: SparkSession, layer: str, name: str, root: str | None = None) -> DataFrame:
    """The current build of a published table."""
    return read_table_version(spark, f"{root or feature_store_root(spark)}/{layer}/{name}")


def publish_feature_tables(
    spark: SparkSession, tables_dir: str, root: str | None = None
) -> DataFrame:
    """Build the staging, feature and online tables, publish each under its
    layer and name, and list what was stored.  Every run replaces the tables of
    the one before."""
    root = root or feature_store_root(spark)
    # Parsed once; the load time breaks ties in the online snapshot.
    staged = store_and_reload(
        spark, L.staged_accepted_rows(spark, tables_dir, ("ingested_at",)), "accepted_loans"
    )

    def publish(layer: str, name: str, rows: DataFrame) -> DataFrame:
        write_table(rows, f"{root}/{layer}/{name}")
        return published_table(spark, layer, name, root)

    rejected = publish("staging", "rejected_loans", L.staged_rejected_rows(spark, tables_dir))
    state_months = publish("features", "geo_aggregates_monthly", L.state_monthly_rejects(rejected))
    tables = {
        ("staging", "accepted_loans"): publish(
            "staging", "accepted_loans", staged.select(*L.STAGED_ACCEPTED_COLUMNS)),
        ("staging", "rejected_loans"): rejected,
        ("features", "base_customer_features"): publish(
            "features", "base_customer_features", L.loan_features(staged)),
        ("features", "geo_aggregates_monthly"): state_months,
        ("features", "customer_rolling_12m"): publish(
            "features", "customer_rolling_12m", L.customer_rolling_12m(staged)),
        ("online", "base_customer_features"): publish(
            "online", "base_customer_features",
            L.loan_snapshot(L.loan_features(staged, ("ingested_at",)))),
        ("online", "geo_aggregates_monthly"): publish(
            "online", "geo_aggregates_monthly", L.state_snapshot(state_months)),
    }
    listed = None
    for (layer, name), table in tables.items():
        row = table.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        ).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*")
        listed = row if listed is None else listed.union(row)
    return listed


def lookup_published_features(
    spark: SparkSession, tables_dir: str, root: str | None = None
) -> DataFrame:
    """Loan amount, FICO band and state rejects for every feature request, from
    the published online tables alone."""
    ensure_utc(spark)
    out = L.lookup_online(
        read_table(spark, tables_dir, FEATURE_REQUESTS),
        published_table(spark, "online", "base_customer_features", root),
        published_table(spark, "online", "geo_aggregates_monthly", root),
        ["loan_amount", "fico_band"],
        broadcast_rows=ONLINE_BROADCAST_ROWS,
    )
    return out.select(*L.LOOKUP_COLUMNS)


def loan_versions(lines: DataFrame) -> DataFrame:
    """Versions of every loan with the time span in which each was valid.

    ``lines`` holds staged loan lines with ``ingested_at``.  A version starts
    wherever a staged column differs from the loan's line before; the current
    version has no ``valid_to``.  Of lines with the same loan and load time the
    one with the largest values counts.
    """
    state = F.struct(*L.STAGED_ACCEPTED_COLUMNS)
    one = lines.groupBy(F.col("loan_id").alias("_id"), "ingested_at").agg(F.max(state).alias("_s"))
    by_load = Window.partitionBy("_id").orderBy("ingested_at")
    changed = one.withColumn("_before", F.lag("_s").over(by_load)).filter(
        ~F.col("_s").eqNullSafe(F.col("_before"))
    )
    return changed.select(
        "_s.*",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(by_load).alias("valid_to"),
    )


def snapshot_loan_history(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Fold the loaded lines into the loan history under ``store`` (a fresh
    folder by default) and return it.

    All distinct lines are kept, because a late load can split a version;
    lines folded in before are not added again, so a load can be applied twice.
    """
    store = store or new_run_dir(spark, "loan_history")
    lines = L.staged_accepted_rows(spark, tables_dir, ("ingested_at",)).filter(
        F.col("ingested_at").isNotNull()
    )
    if current_version(spark, f"{store}/lines"):
        known = read_table_version(spark, f"{store}/lines").select("loan_id", "ingested_at")
        lines = lines.join(known, ["loan_id", "ingested_at"], "left_anti").select(lines.columns)
    write_table(lines, f"{store}/lines", "append")
    write_table(loan_versions(read_table_version(spark, f"{store}/lines")), f"{store}/versions")
    return read_table_version(spark, f"{store}/versions")
