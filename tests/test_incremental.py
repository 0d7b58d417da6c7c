"""Tables that grow by appends: idempotent, resumable, and equal to a full rebuild."""

from __future__ import annotations

from featurekit.plans import loads, loans
from featurekit.sources import appended as A
from featurekit.sources.writers import read_table_version, table_versions, write_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_appends_add_new_rows_only(spark, scratch):
    schema = "k string, load int, v double, batch string"
    rows = [("a", 1, 1.0, "b1"), ("a", 2, 2.0, "b2"), ("b", 1, 3.0, "b1")]
    root = f"{scratch}/table"
    append = lambda rows: A.append_new_rows(spark.createDataFrame(rows, schema), root, ["k", "load"], "batch")
    stored = lambda: _rows(A.read_appended(spark, root, spark.createDataFrame([], schema).schema))
    assert stored() == [] and append(rows[:1]) and append(rows) and not append(rows)
    assert stored() == sorted(rows)
    # A late row of a batch that was applied long ago.
    assert append([("c", 0, 4.0, "b1"), *rows]) and len(stored()) == 4


def _part_of_table(spark, tables, folder, condition):
    raw = spark.read.parquet(f"{tables}/accepted_raw.parquet")
    raw.filter(condition).write.parquet(f"{folder}/accepted_raw.parquet")
    return folder


def test_runs_cut_within_a_period_lose_no_rows(spark, small_tables, scratch):
    early = _part_of_table(spark, small_tables, f"{scratch}/early", "ingested_at < '2010-06-15'")
    for job in (loads.upsert_staged_loans, loads.materialize_incremental_snapshot):
        store = f"{scratch}/{job.__name__}"
        job(spark, early, store)
        assert _rows(job(spark, small_tables, store)) == _rows(job(spark, small_tables))


def test_empty_tables_give_no_rows(spark, small_tables, scratch):
    none = _part_of_table(spark, small_tables, f"{scratch}/none", "false")
    assert loads.upsert_staged_loans(spark, none).count() == 0
    assert loads.materialize_incremental_snapshot(spark, none).count() == 0


def test_upsert_resumes_and_matches_latest_lines(spark, small_tables, scratch):
    store = f"{scratch}/staged"
    once = _rows(loads.upsert_staged_loans(spark, small_tables, store))
    lines = spark.read.parquet(store).count()
    assert once == _rows(loads.upsert_staged_loans(spark, small_tables, store))
    assert spark.read.parquet(store).count() == lines
    latest = loans.stage_accepted(loads.latest_raw_lines(
        spark.read.parquet(f"{small_tables}/accepted_raw.parquet")), ("ingested_at",))
    assert len(once) == latest.count()


def test_snapshot_runs_write_new_rows_only_and_raise_their_mark(spark, small_tables, scratch):
    store = f"{scratch}/versions"
    early = _part_of_table(spark, small_tables, f"{scratch}/early", "ingested_at < '2010-06-15'")
    marks = lambda: {r.load_year: r.high_water_mark for r in loads.high_water_marks(spark, store).collect()}
    loads.materialize_incremental_snapshot(spark, early, store)
    before = marks()
    first = _rows(loads.materialize_incremental_snapshot(spark, small_tables, store))
    after = marks()
    assert after["2010"] > before["2010"] and max(after) > max(before)
    versions, rows = table_versions(spark, f"{store}/snapshot"), spark.read.parquet(f"{store}/applied").count()
    assert first == _rows(loads.materialize_incremental_snapshot(spark, small_tables, store))
    assert table_versions(spark, f"{store}/snapshot") == versions and len(versions) == 2
    assert spark.read.parquet(f"{store}/applied").count() == rows
    assert first == _rows(loans.loan_snapshot(loans.loan_feature_rows(spark, small_tables)))


def test_table_versions_replace_without_deleting(spark, scratch):
    path = f"{scratch}/table"
    one = spark.createDataFrame([(1,)], "x int")
    two = spark.createDataFrame([(2,)], "x int")
    first = write_table(one, path)
    write_table(two, path)
    assert len(table_versions(spark, path)) == 2
    assert _rows(read_table_version(spark, path)) == [(2,)]
    write_table(one, path, mode="append")
    assert _rows(read_table_version(spark, path)) == [(1,), (2,)]
    assert _rows(spark.read.parquet(first)) == [(1,)]
