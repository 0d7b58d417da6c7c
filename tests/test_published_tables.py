"""Published tables serve later jobs; loan history and the campaign model."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import subprocess
import sys

from pyspark.sql import functions as F

from featurekit.plans import campaign_model, loans, publishing


def test_lookup_reads_what_an_earlier_job_published(spark, small_tables, scratch):
    root = f"{scratch}/store"
    first = publishing.publish_feature_tables(spark, small_tables, root).collect()
    again = publishing.publish_feature_tables(spark, small_tables, root).collect()
    assert first == again
    only_requests = f"{scratch}/requests"
    os.makedirs(only_requests)
    shutil.copy(f"{small_tables}/feature_requests.parquet", only_requests)
    published = publishing.lookup_published_features(spark, only_requests, root)
    expected = loans.lookup_online_features(spark, small_tables)
    assert sorted(published.collect(), key=str) == sorted(expected.collect(), key=str)


def test_history_does_not_depend_on_how_loads_are_cut(spark, small_tables, scratch):
    raw = spark.read.parquet(f"{small_tables}/accepted_raw.parquet")
    # The later half of the loads first, then everything, twice.
    late = f"{scratch}/late"
    cut = raw.agg(F.expr("percentile_approx(cast(ingested_at as timestamp), 0.5)")).first()[0]
    raw.filter(F.col("ingested_at") >= F.lit(cut)).write.parquet(f"{late}/accepted_raw.parquet")
    store = f"{scratch}/history"
    for tables in (late, small_tables, small_tables):
        out = publishing.snapshot_loan_history(spark, tables, store)
    whole = publishing.snapshot_loan_history(spark, small_tables)
    assert sorted(map(str, out.collect())) == sorted(map(str, whole.collect()))


def test_a_return_to_earlier_values_is_a_new_version(spark):
    # Made-up loan lines.
    columns = ", ".join(
        f"cast({'id' if c == 'loan_id' else 'status' if c == 'loan_status' else 'null'} as string) {c}"
        for c in loans.STAGED_ACCEPTED_COLUMNS
    )
    day = lambda n: dt.datetime(2020, 1, n)
    lines = [("a", "new", day(1)), ("a", "new", day(2)), ("a", "late", day(3)), ("a", "new", day(4)), ("a", "new", day(4))]
    df = spark.createDataFrame(lines, "id string, status string, ingested_at timestamp_ntz")
    versions = publishing.loan_versions(df.selectExpr(*columns.split(", "), "ingested_at"))
    found = sorted((r.valid_from, r.loan_status, r.valid_to) for r in versions.collect())
    assert found == [(day(1), "new", day(3)), (day(3), "late", day(4)), (day(4), "new", None)]


def test_campaign_model_ranks_unseen_contacts(spark, data_root):
    rows = campaign_model.predict_campaign_outcome(spark, os.path.join(data_root, "sf0.01")).collect()
    assert all(r.contact_id % 2 == 1 and 0 <= r.probability <= 1 for r in rows)
    yes, no = ([r.probability for r in rows if r.target == k] for k in (1, 0))
    assert sum((a > b) + 0.5 * (a == b) for a in yes for b in no) >= 0.85 * len(yes) * len(no)


SESSION = """
import sys
from featurekit.plans.publishing import feature_store_root, published_table
from featurekit.session import build_session
from featurekit.sources.writers import write_table
spark = build_session("local[1]", extra_conf={"spark.checkpoint.dir": sys.argv[1]})
if sys.argv[2] == "write":
    write_table(spark.range(7), f"{feature_store_root(spark)}/online/seven")
print("rows:", published_table(spark, "online", "seven").count())
"""


def test_a_later_session_finds_published_tables(scratch):
    for step in ("write", "read"):
        run = subprocess.run(
            [sys.executable, "-c", SESSION, scratch, step], capture_output=True, text=True,
            cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
        )
        assert "rows: 7" in run.stdout, run.stderr[-2000:]
