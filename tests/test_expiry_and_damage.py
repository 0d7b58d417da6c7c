"""Expiring online features, and export files that are damaged."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from featurekit.plans import loads, loans
from featurekit.sources.ingest import files_by_table, list_csv_files, load_raw
from featurekit.sources.writers import read_table_version


def test_lookup_drops_expired_features_only(spark, small_tables):
    def rows(df):
        return {r.request_id: tuple(r)[3:] for r in df.collect()}

    everything = rows(loans.lookup_online_features(spark, small_tables))
    stamped = dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc)
    on_edge, after = (
        rows(loans.lookup_with_expiry(spark, small_tables, stamped + dt.timedelta(days=365, seconds=s)))
        for s in (0, 1)
    )
    assert on_edge.keys() == after.keys() == everything.keys()
    for request, values in after.items():
        assert all(a is None or a == b for a, b in zip(values, on_edge[request]))
        assert all(a is None or a == b for a, b in zip(on_edge[request], everything[request]))
    found = [sum(v is not None for row in x.values() for v in row) for x in (everything, on_edge, after)]
    assert found[0] > found[1] > found[2] > 0


def test_expired_loan_rows_are_left_out_before_ranking(spark, small_tables):
    as_of = dt.datetime(2011, 7, 5, tzinfo=dt.timezone.utc)
    looked_up = loans.lookup_with_expiry(spark, small_tables, as_of)
    plan = looked_up._jdf.queryExecution().optimizedPlan().toString()
    below_ranking = plan.split("Window [", 1)[1].split("Relation [", 1)[0]
    assert ">= 2010-07-05 00:00:00" in below_ranking


def test_a_cut_gzip_file_is_left_out_whole(spark, scratch):
    # Made-up lines; the second file is cut in half on purpose.
    lines = "a,b\n" + "".join(f"{i},{i * 7919 % 10007}\n" for i in range(20000))
    packed = gzip.compress(lines.encode())
    for name, data in (("whole.csv.gz", packed), ("cut.csv.gz", packed[: len(packed) // 2])):
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(data)
    assert load_raw(spark, scratch, ["a", "b"]).count() == 20000


def test_a_mixed_folder_goes_to_its_tables_by_name(spark, scratch):
    # Made-up exports: one cut in half, one empty, one that fits no table, one in a misleading folder.
    accepted = "Issue_D,id,extra\n" + "Dec-2010,7,x\n" * 3 + "issue_d,id,extra\nJan-2015,8,x\n"
    rejected = "Application Date,State\n2010-02-03,CA\n\n2019-02-03,CA\n2007-01-01,NY\n"
    files = {
        "in/ACCEPTED_1.CSV": accepted.encode(),
        "in/accepted 2+é.csv.gz": gzip.compress(accepted.encode()),
        "in/accepted_cut.csv.gz": gzip.compress("".join(map(str, range(90000))).encode())[:9000],
        "accepted/old_rejected.csv": rejected.encode(),
        "rejected_none.csv": b"",
        "accepted/updates_1.csv": accepted.encode(),
        "accepted_notes.txt": b"not an export",
    }
    for name, data in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/exports/{name}"), exist_ok=True)
        with open(f"{scratch}/exports/{name}", "wb") as file:
            file.write(data)
    report = loads.load_mixed_exports(spark, f"{scratch}/exports", f"{scratch}/tables")
    assert {tuple(r) for r in report.collect()} == {
        ("in/ACCEPTED_1.CSV", "accepted_raw", 3),
        ("in/accepted 2+é.csv.gz", "accepted_raw", 3),
        ("in/accepted_cut.csv.gz", "accepted_raw", 0),
        ("accepted/old_rejected.csv", "rejected_raw", 2),
        ("accepted/updates_1.csv", None, 0),
    }
    stored = read_table_version(spark, f"{scratch}/tables/accepted_raw")
    assert stored.count() == 6 and {(r.id, r.issue_d) for r in stored.collect()} == {("7", "Dec-2010")}


def test_a_table_prefers_files_with_its_whole_name(spark, scratch):
    os.makedirs(f"{scratch}/x")
    for name in ("accepted_raw_1.csv", "accepted_2.csv", "rejected_3.csv"):
        with open(f"{scratch}/x/{name}", "w") as file:
            file.write("id\n1\n")
    taken = files_by_table(list_csv_files(spark, f"{scratch}/x"), loads.EXPORT_KEYWORDS)
    names = {t: [r.path.rsplit("/", 1)[1] for r in rows] for t, rows in taken.items()}
    assert names == {"accepted_raw": ["accepted_raw_1.csv"], "rejected_raw": ["rejected_3.csv"]}


def test_only_invalid_bytes_are_removed(spark, scratch):
    # Made-up text: a genuine U+FFFD, four-byte and Latin-1 range characters, and stray bytes.
    genuine = "kept \ufffd é 漢 😀 \u0085."
    with open(f"{scratch}/bytes.csv", "wb") as file:
        file.write(b'\xef\xbb\xbf"a","b"\n"' + genuine.encode() + b'","x\xff\xe9,\xc3y\n\xe6\xbcz"\n')
    assert [tuple(r) for r in load_raw(spark, scratch, ["a", "b"]).collect()] == [(genuine, "x,y\nz")]


def test_valid_exports_are_read_without_repairing_text(spark, scratch):
    # Made-up text; the first file starts with a byte order mark, the second holds a stray byte.
    genuine = "kept \ufffd é 漢 😀 \u0085."
    with open(f"{scratch}/valid.csv", "wb") as file:
        file.write(b'\xef\xbb\xbf"a","b"\n' + f'"{genuine}"," x\ny"\n,\n'.encode())
    expected = [(genuine, " x\ny"), (None, None)]
    valid = load_raw(spark, scratch, ["a", "b"])
    assert [tuple(r) for r in valid.collect()] == expected
    assert "regexp_replace" not in valid._jdf.queryExecution().optimizedPlan().toString()
    with open(f"{scratch}/stray.csv", "wb") as file:
        file.write(b"a,b\n1,fine\n2,\xe9t\xc3\xa9\n")
    both = {tuple(r) for r in load_raw(spark, scratch, ["a", "b"]).collect()}
    assert both == {*expected, ("1", "fine"), ("2", "té")}


def test_files_that_share_a_partition_are_all_loaded(spark, scratch):
    for i in range(5):
        with open(f"{scratch}/{i}.csv", "w") as file:
            file.write(f"a,b\n{i},x\n" if i % 2 else f"b,a\nx,{i}\n")
    spark.conf.set("spark.sql.files.maxPartitionNum", "2")
    try:
        found = load_raw(spark, scratch, ["a", "b"]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionNum")
    assert {tuple(r) for r in found} == {(str(i), "x") for i in range(5)}


def test_listing_files_takes_one_job(spark, scratch):
    for name in ("b.csv", "a.CSV", "c.txt"):
        with open(f"{scratch}/{name}", "w") as file:
            file.write("a\n1\n")
    spark.sparkContext.setJobGroup("listing", "list files")
    try:
        names = [row.path.rsplit("/", 1)[1] for row in list_csv_files(spark, scratch)]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert names == ["a.CSV", "b.csv"]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("listing")) == 1
