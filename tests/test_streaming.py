"""Streaming jobs over a landing folder: restarts neither lose nor double
lines, and the final tables equal the batch results."""

from __future__ import annotations

from pyspark.sql import functions as F

from featurekit.plans import loans
from featurekit.streaming import loans as S


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _stream(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)


def test_state_month_counts_survive_restart(spark, small_tables, scratch):
    raw = spark.read.parquet(f"{small_tables}/rejected_raw.parquet")
    landing, table, ckpt = f"{scratch}/land", f"{scratch}/table", f"{scratch}/ckpt"
    first = raw.filter(F.year("ingested_at") < 2014)
    rest = raw.filter((F.year("ingested_at") >= 2014) | F.col("ingested_at").isNull())
    first.write.mode("append").parquet(landing)
    S.stream_state_monthly_rejects(_stream(spark, landing, raw.schema), table, ckpt).awaitTermination()
    rest.write.mode("append").parquet(landing)
    # A restart from the same checkpoint picks up only the new files.
    S.stream_state_monthly_rejects(_stream(spark, landing, raw.schema), table, ckpt).awaitTermination()
    expected = _rows(loans.state_monthly_rejects(loans.stage_rejected(raw)))
    assert _rows(S.read_state_monthly_rejects(spark, table)) == expected


def test_staged_upsert_and_snapshot_streams(spark, small_tables, scratch):
    raw = spark.read.parquet(f"{small_tables}/accepted_raw.parquet")
    landing = f"{scratch}/land"
    raw.write.mode("append").parquet(landing)
    raw.filter(F.col("id").endswith("7")).write.mode("append").parquet(landing)  # delivered twice
    S.stream_staged_loans(_stream(spark, landing, raw.schema), f"{scratch}/staged",
                          f"{scratch}/ck1").awaitTermination()
    S.stream_loan_snapshot(_stream(spark, landing, raw.schema), f"{scratch}/snap",
                           f"{scratch}/ck2").awaitTermination()
    staged = S.read_staged_loans(spark, f"{scratch}/staged")
    assert staged.count() == staged.select("loan_id").distinct().count()
    expected = _rows(loans.loan_snapshot(loans.loan_features(
        loans.stage_accepted(raw, ("ingested_at",)), ("ingested_at",))))
    assert _rows(S.read_loan_snapshot(spark, f"{scratch}/snap")) == expected


def test_feature_lookups_answer_each_request_once(spark, small_tables, scratch):
    requests = spark.read.parquet(f"{small_tables}/feature_requests.parquet")
    loans_snap = loans.loan_snapshot(loans.loan_feature_rows(spark, small_tables))
    states_snap = loans.state_snapshot(loans.state_monthly_rejects(loans.staged_rejected_rows(
        spark, small_tables)))
    landing, results, ckpt = f"{scratch}/land", f"{scratch}/answers", f"{scratch}/ckpt"
    requests.filter(F.year("requested_at") < 2012).write.parquet(landing, mode="append")
    S.stream_feature_lookups(_stream(spark, landing, requests.schema), loans_snap, states_snap,
                             results, ckpt).awaitTermination()
    requests.filter(F.year("requested_at") >= 2012).write.parquet(landing, mode="append")
    S.stream_feature_lookups(_stream(spark, landing, requests.schema), loans_snap, states_snap,
                             results, ckpt).awaitTermination()
    got = S.read_feature_lookups(spark, results)
    assert got.count() == requests.count() == got.select("request_id").distinct().count()
    expected = loans.lookup_online(requests, loans_snap, states_snap, ["loan_amount", "fico_band"])
    assert _rows(got) == _rows(expected.select(*loans.LOOKUP_COLUMNS))


def test_streams_that_share_a_table_add_up(spark, small_tables, scratch):
    raw = spark.read.parquet(f"{small_tables}/rejected_raw.parquet")
    table, odd = f"{scratch}/table", F.xxhash64("application_date", "zip_code") % 2 != 0
    raw.filter(odd).write.parquet(f"{scratch}/a")
    raw.filter(~odd | odd.isNull()).write.parquet(f"{scratch}/b")
    # The third stream starts anew under the second one's name.
    for name, ckpt in (("a", "c1"), ("b", "c2"), ("b", "c3")):
        lines = _stream(spark, f"{scratch}/{name}", raw.schema)
        S.stream_state_monthly_rejects(lines, table, f"{scratch}/{ckpt}", name=name).awaitTermination()
    expected = _rows(loans.state_monthly_rejects(loans.stage_rejected(raw)))
    assert _rows(S.read_state_monthly_rejects(spark, table)) == expected


def test_streams_without_lines_leave_empty_tables(spark, small_tables, scratch):
    accepted, rejected, requests = (
        spark.read.parquet(f"{small_tables}/{t}.parquet").limit(0)
        for t in ("accepted_raw", "rejected_raw", "feature_requests")
    )
    for name, rows in (("accepted", accepted), ("rejected", rejected), ("requests", requests)):
        rows.write.parquet(f"{scratch}/{name}")
    lines = lambda name, rows: _stream(spark, f"{scratch}/{name}", rows.schema)
    S.stream_staged_loans(lines("accepted", accepted), f"{scratch}/1", f"{scratch}/c1").awaitTermination()
    S.stream_loan_snapshot(lines("accepted", accepted), f"{scratch}/2", f"{scratch}/c2").awaitTermination()
    S.stream_state_monthly_rejects(lines("rejected", rejected), f"{scratch}/3", f"{scratch}/c3").awaitTermination()
    snapshot = loans.loan_snapshot(loans.loan_features(loans.stage_accepted(accepted, ("ingested_at",)), ("ingested_at",)))
    states = loans.state_snapshot(loans.state_monthly_rejects(loans.stage_rejected(rejected)))
    S.stream_feature_lookups(
        lines("requests", requests), snapshot, states, f"{scratch}/4", f"{scratch}/c4"
    ).awaitTermination()
    readers = S.read_staged_loans, S.read_loan_snapshot, S.read_state_monthly_rejects, S.read_feature_lookups
    assert [read(spark, f"{scratch}/{i}").count() for i, read in enumerate(readers, 1)] == [0] * 4
