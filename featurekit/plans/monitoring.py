"""Profiling and drift monitoring with approximate aggregates.

Distinct counts use HyperLogLog sketches and quantiles use Greenwald-Khanna
summaries (``percentile_approx``).  Both merge partial sketches across
partitions, so memory per group stays fixed no matter how many rows a group
holds, and a whole profile is one aggregate per table.

Distinct counts use ``hll_sketch_agg``: its sketch is one compact binary
buffer (``approx_count_distinct`` keeps every register word as a separate
buffer field, too many for dozens of sketches in one aggregate), and it is
exact for small groups.  The sketch ignores empty strings, so an empty value
is counted separately and exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.plans import loans as L
from featurekit.session import shared_dir
from featurekit.sources.tables import ACCEPTED_EXPORT_COLUMNS, ACCEPTED_RAW, read_table
from featurekit.sources.writers import store_and_reload

# log2 of the HLL sketch size (relative standard error about 0.8%, so a 5%
# bound is six standard errors away; small groups are counted exactly).
HLL_LG_K = 14
# Quantile accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: exact non-NULL and blank counts and an approximate
    distinct count of non-NULL values, all from one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`")
        aggs += [
            F.count(col).alias(f"nn{i}"),
            F.count_if(F.trim(col) == F.lit("")).alias(f"bl{i}"),
            F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).alias(f"dc{i}"),
            F.max(F.when(col == F.lit(""), F.lit(1)).otherwise(F.lit(0))).alias(f"em{i}"),
        ]
    counted = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"nn{i}").cast("bigint").alias("non_null"),
            F.col(f"bl{i}").cast("bigint").alias("blank"),
            (F.col(f"dc{i}") + F.coalesce(F.col(f"em{i}"), F.lit(0)))
            .cast("double").alias("distinct_estimate"),
        )
        for i, c in enumerate(columns)
    ])
    return counted.select(F.inline(rows))


def approx_raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every raw accepted export column, junk and copies included."""
    return column_profile(read_table(spark, tables_dir, ACCEPTED_RAW), ACCEPTED_EXPORT_COLUMNS)


QUANTILE_COLUMNS = ["loan_amount", "annual_income", "dti"]


def approx_loan_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly approximate medians and 90th percentiles of loan amount,
    income and debt-to-income."""
    staged = L.staged_accepted_rows(spark, tables_dir).filter(
        F.col("event_timestamp").isNotNull()
    )
    aggs = [
        F.percentile_approx(c, [0.5, 0.9], QUANTILE_ACCURACY).alias(f"_{c}")
        for c in QUANTILE_COLUMNS
    ]
    per_year = staged.groupBy(F.year("event_timestamp").alias("issue_year")).agg(*aggs)
    return per_year.select(
        F.col("issue_year").cast("int"),
        *[
            F.col(f"_{c}")[i].cast("double").alias(f"{c}_p{q}")
            for c in QUANTILE_COLUMNS for i, q in ((0, 50), (1, 90))
        ],
    )


def approx_borrowers_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines (exact) and approximate distinct borrowers per state and issue year."""
    staged = L.staged_accepted_rows(spark, tables_dir).filter(
        F.col("addr_state").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    return staged.groupBy(
        "addr_state", F.year("event_timestamp").cast("int").alias("issue_year")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).cast("double")
        .alias("distinct_borrowers_estimate"),
    )


# --- drift --------------------------------------------------------------------------

BASELINE_YEARS = (2007, 2011)
DRIFT_BINS = 10
#: Smaller shares count as this one, so that an empty bin has a finite weight.
MIN_SHARE = 0.0001


def quantile_edges(values: DataFrame, parts: int = DRIFT_BINS) -> dict[str, list[float]]:
    """Exact inner quantile edges per name: the distinct values at the ranks
    k * n / ``parts``, rounded up, of ``values`` (name, value).

    Distinct values are counted and range-partitioned; each partition ranks its
    own, shifted by the counts of the partitions before it.
    """
    shared_dir(values.sparkSession)
    counts = (
        values.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
        .repartitionByRange("name", "value")
        .withColumn("part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = counts.groupBy("name", "part").agg(F.sum("n").alias("size"))
    before = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(
        "name", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shift"),
        F.sum("size").over(Window.partitionBy("name")).alias("total"),
    )
    within = Window.partitionBy("name", "part").orderBy("value")
    ranked = counts.withColumn("upto", F.sum("n").over(within)).join(shifts, ["name", "part"])
    last = F.col("shift") + F.col("upto")
    ranks = F.transform(
        F.sequence(F.lit(1), F.lit(parts - 1)),
        lambda k: F.floor((k * F.col("total") + parts - 1) / F.lit(parts)),
    )
    hit = F.exists(ranks, lambda r: (r > last - F.col("n")) & (r <= last))
    edges: dict[str, list[float]] = {}
    for row in ranked.filter(hit).select("name", "value").orderBy("name", "value").collect():
        edges.setdefault(row["name"], []).append(row["value"])
    return edges


def monitor_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability index of every loan feature per issue year, against
    the years 2007 to 2011.

    Numbers are binned by the baseline's deciles, bands by their value, and NULL
    is a bin of its own.  An empty baseline gives NULL.
    """
    first, last = BASELINE_YEARS
    year = F.year("event_timestamp")
    rows = store_and_reload(
        spark,
        L.loan_feature_rows(spark, tables_dir, carry=())
        .filter(year >= first)
        .select(F.when(year > last, year).alias("issue_year"), *L.LOAN_VIEW_FEATURES),
        "drift_features",
    )
    numbers = [f for f in L.LOAN_VIEW_FEATURES if f != "fico_band"]
    baseline = rows.filter("issue_year is null").select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("name"), F.col(f).alias("value")) for f in numbers]))
    )
    edges = quantile_edges(baseline.filter("value is not null"))

    def bin_of(feature: str) -> F.Column:
        if feature not in numbers:
            named = F.concat(F.lit("="), F.col(feature))
        else:
            above = [(F.col(feature) > F.lit(e)).cast("int") for e in edges.get(feature, [])]
            named = sum(above, F.when(F.col(feature).isNotNull(), F.lit(0))).cast("string")
        return F.coalesce(named, F.lit("null"))

    counts = rows.select(
        "issue_year",
        F.inline(F.array(*[
            F.struct(F.lit(f).alias("feature_name"), bin_of(f).alias("bin"))
            for f in L.LOAN_VIEW_FEATURES
        ])),
    ).groupBy("issue_year", "feature_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    # A few hundred counts are left: one row per year, feature and bin.
    counts = store_and_reload(spark, counts, "drift_counts")
    per_year = counts.groupBy("issue_year", "feature_name").agg(F.sum("n").alias("row_count"))
    base = counts.filter("issue_year is null").select("feature_name", "bin", F.col("n").alias("base_n"))
    base_rows = per_year.filter("issue_year is null").select(
        "feature_name", F.col("row_count").alias("base_rows")
    )
    share = F.greatest(F.coalesce("n", F.lit(0)) / F.col("row_count"), F.lit(MIN_SHARE))
    base_share = F.greatest(F.coalesce("base_n", F.lit(0)) / F.col("base_rows"), F.lit(MIN_SHARE))
    return (
        per_year.filter("issue_year is not null")
        .join(counts.select("feature_name", "bin").distinct(), "feature_name")
        .join(counts, ["issue_year", "feature_name", "bin"], "left")
        .join(base, ["feature_name", "bin"], "left")
        .join(base_rows, "feature_name", "left")
        .groupBy("issue_year", "feature_name", "row_count")
        .agg(
            F.sum(
                F.when(F.col("base_rows") > 0, (share - base_share) * F.log(share / base_share))
            ).alias("psi")
        )
        .select("issue_year", "feature_name", "row_count", "psi")
    )
