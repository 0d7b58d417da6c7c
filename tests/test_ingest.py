"""CSV exports with differing headers, compression, quoting and junk lines
load into aligned raw text tables; CSV export round-trips exactly."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from featurekit.plans import loads
from featurekit.sources import ingest as I
from featurekit.sources.tables import ACCEPTED_EXPORT_COLUMNS, REJECTED_EXPORT_COLUMNS


def _write(path: str, text: str, zipped: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with (gzip.open(path, "wb") if zipped else open(path, "wb")) as f:
        f.write(data)


def _accepted_line(values: dict[str, str], order: list[str]) -> str:
    def q(v: str) -> str:
        return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\n') else v

    return ",".join(q(values.get(c, "")) for c in order)


def test_ingest_accepted_exports(spark, scratch):
    # Made-up loan lines for the test.
    base = {c: "" for c in ACCEPTED_EXPORT_COLUMNS}
    good = dict(base, id="1001", member_id="77", issue_d="Dec-2011", emp_title="  Teacher ",
                desc='said "hi", then\nleft', title="Café 漢")
    late = dict(base, id="1002", issue_d="Jan-2012")
    early = dict(base, id="1003", issue_d="Jun-2007", loan_amnt="5000")
    header = dict(zip(ACCEPTED_EXPORT_COLUMNS, ACCEPTED_EXPORT_COLUMNS))
    footer = dict(base, id="Total amount funded in policy code 1: 123")
    order_a = ACCEPTED_EXPORT_COLUMNS
    order_b = ACCEPTED_EXPORT_COLUMNS[::-1]
    _write(f"{scratch}/a/one.csv.gz", "\n".join(
        [",".join(order_a)] + [_accepted_line(v, order_a) for v in (good, late, header, footer)]
        + [","* (len(order_a) - 1)]) + "\n", zipped=True)
    upper_names = [c.upper() if i % 2 else c for i, c in enumerate(order_b)]
    _write(f"{scratch}/b/deeper/two.CSV", "\n".join(
        [",".join(upper_names)] + [_accepted_line(v, order_b) for v in (early, early)]) + "\n")
    _write(f"{scratch}/b/ignored.txt", "not,a,csv\n")
    _write(f"{scratch}/b/empty.csv", "")
    got = loads.ingest_accepted(spark, scratch).collect()
    rows = sorted((r.id, r.issue_d, r.emp_title, r.desc, r.title, r.loan_amnt) for r in got)
    assert rows == [
        ("1001", "Dec-2011", "  Teacher ", 'said "hi", then\nleft', "Café 漢", None),
        ("1003", "Jun-2007", None, None, None, "5000"),
        ("1003", "Jun-2007", None, None, None, "5000"),
    ]
    assert loads.ingest_accepted(spark, scratch).columns == ACCEPTED_EXPORT_COLUMNS


def test_ingest_rejected_exports(spark, scratch):
    headers = ["Amount Requested", "Application Date", "Loan Title", "Risk_Score",
               "Debt-To-Income Ratio", "Zip Code", "State", "Employment Length", "Policy Code"]
    lines = [
        ",".join(headers),
        ",".join(headers),
        '1000,"2010-05-06\n",Car,,5%,941xx,CA,2 years,0',
        "1000.0,5/6/2008,Car,700,-1%,941xx, CA,2 years,0",
        "500,May-2012,Car,,1%,941xx,CA,,0",
        "500,0000-00-00,Car,,1%,941xx,CA,,0",
        "500,2006-01-01,Car,,1%,941xx,CA,,0",
        ",,,,,,,,",
    ]
    _write(f"{scratch}/r.csv", "\n".join(lines) + "\n")
    got = loads.ingest_rejected(spark, scratch)
    assert got.columns == REJECTED_EXPORT_COLUMNS
    rows = sorted((r.amount_requested, r.application_date, r.state) for r in got.collect())
    assert rows == [("1000", "2010-05-06\n", "CA"), ("1000.0", "5/6/2008", " CA")]


def test_normalize_columns_last_wins(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`A b` int, `a-b` int, `9x` int")
    out = I.normalize_columns(df)
    assert out.columns == ["a_b", "c_9x"]
    assert out.first().a_b == 2


def test_infer_schema_rules(spark):
    rows = [(" 1", "1.5", "", "true", "x", "1"), ("-2", "2", None, "FALSE", "1", None),
            ("+3", "1e3", "  ", "True", "2", "2")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    got = {r.column_name: r.sql_type for r in I.infer_schema(df, df.columns, "t").collect()}
    assert got == {"a": "BIGINT", "b": "DOUBLE PRECISION", "c": "DOUBLE PRECISION",
                   "d": "BOOLEAN", "e": "TEXT", "f": "DOUBLE PRECISION"}


def test_csv_round_trip(spark, scratch):
    from featurekit.sources.writers import write_csv

    rows = [("  lead", dt.datetime(2011, 12, 1), 0.1 + 0.2, 'q"u,o\nte'),
            (None, None, None, None), ("x", dt.datetime(2007, 6, 1, 12, 30, 1, 123456), -0.0, "")]
    df = spark.createDataFrame(rows, "s string, t timestamp, d double, q string")
    write_csv(df, f"{scratch}/out")
    back = loads.read_csv_table(spark, f"{scratch}/out", df.schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(
        [("  lead", rows[0][1], 0.1 + 0.2, 'q"u,o\nte'), (None, None, None, None),
         ("x", rows[2][1], -0.0, None)], key=repr)
