"""Raw-load jobs: cleaning, auditing, deduplicating and incrementally
merging the appended raw loan loads, plus file ingest and CSV export.

Loads are append-only: a loan can arrive again later with a newer
``ingested_at`` and a progressed status, files can be loaded twice, and some
lines arrive long after their issue month.  The latest load of an id is its
current state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurekit.functions import columns as C
from featurekit.operators.store import materialize_latest
from featurekit.plans import loans as L
from featurekit.session import ensure_utc, new_run_dir
from featurekit.sources import appended as A
from featurekit.sources import ingest as I
from featurekit.sources.fs import qualified
from featurekit.sources.tables import (
    ACCEPTED_EXPORT_COLUMNS,
    ACCEPTED_RAW,
    EXPORT_COLUMNS,
    EXPORT_HEADER_TEXT,
    REJECTED_EXPORT_COLUMNS,
    REJECTED_RAW,
    read_table,
)
from featurekit.sources.writers import (
    current_version,
    read_table_version,
    store_and_reload,
    write_csv,
    write_table,
)

FIRST_YEAR, LAST_YEAR = 2007, 2011
# What the names of a table's export files contain if no file has the table's name.
EXPORT_KEYWORDS = {ACCEPTED_RAW: "accepted", REJECTED_RAW: "rejected"}
DATE_COLUMN = {ACCEPTED_RAW: "issue_d", REJECTED_RAW: "application_date"}

# Raw accepted columns that staging types, by kind.
NUMBER_SOURCES = [src for src, _, kind in L.ACCEPTED_STAGING_SPEC if kind == "number"]
PERCENT_SOURCES = [src for src, _, kind in L.ACCEPTED_STAGING_SPEC if kind == "percent"]
MONTH_SOURCES = list(dict.fromkeys(
    src for src, _, kind in L.ACCEPTED_STAGING_SPEC if kind == "month"
))


# --- cleaning ---------------------------------------------------------------------


def drop_junk_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw accepted lines without repeated headers, blank lines and lines
    lacking an issue date (footers); all 47 columns, copies kept."""
    raw = read_table(spark, tables_dir, ACCEPTED_RAW)
    return I.drop_junk_rows(raw, EXPORT_HEADER_TEXT[ACCEPTED_RAW], "issue_d")


def filter_application_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rejected lines whose application year is 2007 to 2011."""
    raw = read_table(spark, tables_dir, REJECTED_RAW)
    return I.filter_year_range(raw, "application_date", FIRST_YEAR, LAST_YEAR)


def normalize_raw_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized name of every raw column, flagging names a later column of
    the same table also takes (the later one is kept)."""
    rows = []
    for table in (ACCEPTED_RAW, REJECTED_RAW):
        for i, name in enumerate(read_table(spark, tables_dir, table).columns):
            rows.append((table, i + 1, name))
    schema = "table_name string, position int, source_name string"
    names = spark.createDataFrame(rows, schema).withColumn(
        "column_name", I.normalize_name_col(F.col("source_name"))
    )
    last = F.max("position").over(Window.partitionBy("table_name", "column_name"))
    return names.withColumn("kept", F.col("position") == last).select(
        "table_name", "position", "source_name", "column_name", "kept"
    )


def _without_headers(raw: DataFrame, table: str) -> DataFrame:
    return raw.filter(~I.is_header_line(EXPORT_HEADER_TEXT[table]))


def infer_raw_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type manifest of both raw tables' export columns, from every value
    except repeated header lines; stored and returned."""
    parts = [
        I.infer_schema(
            _without_headers(read_table(spark, tables_dir, t), t), EXPORT_COLUMNS[t], t
        )
        for t in (ACCEPTED_RAW, REJECTED_RAW)
    ]
    manifest = parts[0].unionByName(parts[1])
    return store_and_reload(spark, manifest, "raw_schema_manifest")


# --- audit --------------------------------------------------------------------------


def load_audit(raw: DataFrame, table: str) -> DataFrame:
    """Per export file: lines, repeated headers, blank lines, extra exact
    copies and lines dated inside the kept year range.

    Lines are first grouped by a digest of their full content (copies collapse
    in the partial aggregate), then the groups are summed per file; no line's
    text is shuffled.
    """
    exports = EXPORT_COLUMNS[table]
    year = C.first_four_digit_year(DATE_COLUMN[table])
    # Each value with its length before it, so different lines never read alike.
    values = [F.col(c).cast("string") for c in raw.columns]
    line = F.concat_ws(
        ",", *[F.coalesce(F.concat(F.length(v), F.lit(":"), v), F.lit("null")) for v in values]
    )
    flagged = raw.select(
        "source_file",
        F.sha2(line, 256).alias("_line"),
        I.is_header_line(EXPORT_HEADER_TEXT[table]).alias("_h"),
        I.is_blank_line(exports).alias("_b"),
        F.coalesce(year.between(FIRST_YEAR, LAST_YEAR), F.lit(False)).alias("_y"),
    ).groupBy("source_file", "_line", "_h", "_b", "_y").agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    return flagged.groupBy("source_file").agg(
        F.sum(n).alias("lines"),
        F.sum(F.when(F.col("_h"), n).otherwise(0)).alias("header_lines"),
        F.sum(F.when(F.col("_b"), n).otherwise(0)).alias("blank_lines"),
        F.sum(n - 1).alias("extra_copies"),
        F.sum(F.when(F.col("_y"), n).otherwise(0)).alias("in_range_lines"),
    ).select(
        F.lit(table).alias("table_name"), "source_file",
        *[F.col(c).cast("bigint") for c in
          ["lines", "header_lines", "blank_lines", "extra_copies", "in_range_lines"]],
    )


def raw_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of every loaded export file of both raw tables; stored and returned."""
    audit = load_audit(read_table(spark, tables_dir, ACCEPTED_RAW), ACCEPTED_RAW).unionByName(
        load_audit(read_table(spark, tables_dir, REJECTED_RAW), REJECTED_RAW)
    )
    return store_and_reload(spark, audit, "raw_load_audit")


# --- current state per loan -----------------------------------------------------------


def latest_raw_lines(raw: DataFrame) -> DataFrame:
    """The latest-loaded line of every non-junk loan id (all columns)."""
    return materialize_latest(raw.filter(L.is_valid_loan_line()), ["id"], "ingested_at")


def dedupe_raw_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current raw line per loan id; stored and returned."""
    current = latest_raw_lines(read_table(spark, tables_dir, ACCEPTED_RAW))
    return store_and_reload(spark, current, "accepted_raw_current")


UPSERT_COLUMNS = [*L.STAGED_ACCEPTED_COLUMNS, "ingested_at"]
FIRST_BATCH_END = dt.datetime(2012, 1, 1)
# What tells one raw line from another, whatever file it came in.
LINE_KEY = ["loan_id", "ingested_at", "line_digest"]


def load_batch_id() -> F.Column:
    """Batch of a raw line: everything loaded before 2012 is the initial
    batch, then one batch per calendar month of ``ingested_at``."""
    return F.when(F.col("ingested_at") < F.lit(FIRST_BATCH_END), F.lit("initial")).otherwise(
        F.concat(F.lit("m"), F.date_format("ingested_at", "yyyyMM"))
    )


def upsert_staged_loans(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge the raw loads, batch by batch in load order, into a staged loan
    table keyed by loan id; a newer load replaces an older version.

    All lines ever applied are kept under ``store`` (a fresh folder by default,
    see ``featurekit.sources.appended``), and a loan's latest counts.  The job
    may run again at any time, also within a batch's month: lines applied before
    are neither typed nor stored again, and late ones are merged.
    """
    ensure_utc(spark)
    root = store or new_run_dir(spark, "staged_loans")
    raw = read_table(spark, tables_dir, ACCEPTED_RAW).withColumns(
        {"load_batch": load_batch_id(), "line_digest": A.line_digest(ACCEPTED_EXPORT_COLUMNS)}
    )
    staged = L.stage_accepted(raw, carry=("ingested_at", "line_digest", "load_batch"))
    A.append_new_rows(staged, root, LINE_KEY, "load_batch")
    applied = A.read_appended(spark, root, staged.schema).select(*UPSERT_COLUMNS)
    return materialize_latest(applied, ["loan_id"], "ingested_at").select(*UPSERT_COLUMNS)


# --- quarantine -----------------------------------------------------------------------


def bad_field_flags() -> list[tuple[str, F.Column]]:
    """(raw column, is-bad predicate) for every column staging types."""
    def present(c):
        return F.col(c).isNotNull() & (F.col(c) != F.lit(""))

    flags = [(c, present(c) & ~C.is_decimal_text(c)) for c in NUMBER_SOURCES]
    flags += [(c, present(c) & ~C.is_decimal_text(C.strip_percent(c))) for c in PERCENT_SOURCES]
    flags += [(c, present(c) & ~F.coalesce(C.is_month_year_text(c), F.lit(False)))
              for c in MONTH_SOURCES]
    return flags


def quarantine_fields(raw: DataFrame) -> DataFrame:
    """One row per raw field that staging could not type."""
    lines = raw.filter(L.is_valid_loan_line())
    fields = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), bad.alias("_bad"))
        for c, bad in bad_field_flags()
    ])
    bad_fields = F.filter(fields, lambda f: f["_bad"])
    return lines.select("id", "source_file", "ingested_at", F.inline(bad_fields)).drop("_bad")


def clean_loan_lines(raw: DataFrame) -> DataFrame:
    """Non-junk raw lines with no untypeable field."""
    any_bad = F.lit(False)
    for _, bad in bad_field_flags():
        any_bad = any_bad | bad
    return raw.filter(L.is_valid_loan_line() & ~any_bad)


def quarantine_unparseable_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bad fields to a quarantine table and stage only clean lines;
    returns the quarantine rows.  Bad values never fail the run."""
    ensure_utc(spark)
    raw = read_table(spark, tables_dir, ACCEPTED_RAW)
    quarantine = store_and_reload(spark, quarantine_fields(raw), "loan_quarantine")
    store_and_reload(spark, L.stage_accepted(clean_loan_lines(raw)), "accepted_loans_clean")
    return quarantine


# --- incremental snapshot -------------------------------------------------------------


def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan feature rows inside the materialized range, with their load year."""
    raw = read_table(spark, tables_dir, ACCEPTED_RAW).withColumn(
        "line_digest", A.line_digest(ACCEPTED_EXPORT_COLUMNS)
    )
    carried = ("ingested_at", "line_digest")
    features = L.loan_features(L.stage_accepted(raw, carried), carried)
    return features.filter(
        F.col("event_timestamp").between(F.lit(L.SNAPSHOT_START), F.lit(L.SNAPSHOT_END))
    ).withColumn("load_year", F.format_string("%04d", F.year("ingested_at")))


def materialize_incremental_snapshot(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Fold feature rows into the loan snapshot, a run per load year.

    The rows that no run has applied yet join the latest snapshot under
    ``store`` (a fresh folder by default); the newest row per loan (newest event
    time, then latest load) makes a new version of it.  A row behind the
    high-water mark is folded in too, and an older row never replaces a newer
    one.  Without new rows nothing is written.  ``high_water_marks`` tells how
    far each run got.
    """
    ensure_utc(spark)
    root = store or new_run_dir(spark, "loan_snapshot")
    rows = snapshot_rows(spark, tables_dir)
    kept = [*L.LOAN_FEATURE_COLUMNS, "ingested_at"]
    if A.append_new_rows(rows, f"{root}/applied", LINE_KEY, "load_year") or not current_version(
        spark, f"{root}/snapshot"
    ):
        applied = A.read_appended(spark, f"{root}/applied", rows.schema).select(*kept)
        newest = materialize_latest(applied, ["loan_id"], "event_timestamp", tie_break=["ingested_at"])
        write_table(newest.select(*kept), f"{root}/snapshot")
    return read_table_version(spark, f"{root}/snapshot", L.LOAN_FEATURE_COLUMNS)


def high_water_marks(spark: SparkSession, store: str) -> DataFrame:
    """Latest load time that each run of the snapshot under ``store`` has
    applied: load_year, high_water_mark."""
    applied = spark.read.schema("ingested_at timestamp_ntz, load_year string").parquet(f"{store}/applied")
    return applied.groupBy("load_year").agg(F.max("ingested_at").alias("high_water_mark"))


# --- CSV round trip ----------------------------------------------------------------------


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back at the given column types."""
    return (
        spark.read.schema(schema)
        .option("header", True).option("multiLine", True)
        .option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "").option("emptyValue", "")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


def export_loan_features_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the loan feature table as CSV (header, no index column) and
    return the rows read back at the table's types."""
    features = L.loan_feature_rows(spark, tables_dir, carry=())
    target = new_run_dir(spark, "loan_features_csv")
    write_csv(features, target)
    return read_csv_table(spark, target, features.schema)


# --- file ingest ---------------------------------------------------------------------------


def keep_accepted_lines(raw: DataFrame) -> DataFrame:
    """Accepted-loan lines without junk lines, issue years 2007 to 2011 only."""
    kept = I.drop_junk_rows(raw, EXPORT_HEADER_TEXT[ACCEPTED_RAW], "issue_d")
    year = C.first_four_digit_year("issue_d")
    return kept.filter(F.coalesce(year.between(FIRST_YEAR, LAST_YEAR), F.lit(False)))


def keep_rejected_lines(raw: DataFrame) -> DataFrame:
    """Rejected-application lines without repeated headers and blank lines,
    application years 2007 to 2011 only."""
    no_blank = raw.filter(
        ~I.is_header_line(EXPORT_HEADER_TEXT[REJECTED_RAW])
        & ~I.is_blank_line(REJECTED_EXPORT_COLUMNS)
    )
    return I.filter_year_range(no_blank, "application_date", FIRST_YEAR, LAST_YEAR)


KEEP_LINES = {ACCEPTED_RAW: keep_accepted_lines, REJECTED_RAW: keep_rejected_lines}


def load_mixed_exports(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load a folder tree that holds exports of both kinds into the two raw
    tables under ``store`` (a fresh folder by default), and report every file.

    Files go to the tables by name (see ``files_by_table``).  Both tables are
    written anew, with each line's file in ``source_file``.  Returns one row per
    non-empty CSV file: its path under ``root``, the table that took it, and the lines it
    added there, 0 for files that are damaged or hold no line to keep.
    """
    store = store or new_run_dir(spark, "raw_tables")
    files = I.list_csv_files(spark, root)
    loaded, table_of = None, {}
    for table, taken in I.files_by_table(files, EXPORT_KEYWORDS).items():
        table_of |= {row.path: table for row in taken}
        write_table(KEEP_LINES[table](I.load_files(spark, taken, EXPORT_COLUMNS[table])), f"{store}/{table}")
        lines = read_table_version(spark, f"{store}/{table}").groupBy(I.SOURCE_COLUMN).count()
        loaded = lines if loaded is None else loaded.union(lines)
    base = qualified(spark, root).rstrip("/") + "/"
    listed = spark.createDataFrame(
        [(row.file_path, row.path.removeprefix(base), table_of.get(row.path)) for row in files],
        "file_path string, source_file string, table_name string",
    )
    return listed.join(loaded.toDF("file_path", "lines"), "file_path", "left").select(
        "source_file", "table_name", F.coalesce("lines", F.lit(0)).alias("loaded_lines")
    )


def ingest_accepted(spark: SparkSession, root: str) -> DataFrame:
    """Accepted-loan exports under ``root`` as the raw text table: the 45 export
    columns of the lines to keep."""
    return keep_accepted_lines(I.load_raw(spark, root, ACCEPTED_EXPORT_COLUMNS))


def ingest_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Rejected-application exports under ``root`` as the raw text table."""
    return keep_rejected_lines(I.load_raw(spark, root, REJECTED_EXPORT_COLUMNS))


def load_accepted_exports(
    spark: SparkSession, root: str, target: str | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Ingest accepted-loan CSV exports under ``root`` and store the raw table
    at ``target`` (a fresh folder by default).  ``overwrite`` writes a new
    version of the table; ``append`` adds to the current one."""
    path = target or new_run_dir(spark, "accepted_raw_loaded")
    write_table(ingest_accepted(spark, root), path, mode)
    return read_table_version(spark, path, ACCEPTED_EXPORT_COLUMNS)


def load_rejected_exports(
    spark: SparkSession, root: str, target: str | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Ingest rejected-application CSV exports under ``root`` and store the
    raw table at ``target`` (a fresh folder by default)."""
    path = target or new_run_dir(spark, "rejected_raw_loaded")
    write_table(ingest_rejected(spark, root), path, mode)
    return read_table_version(spark, path, REJECTED_EXPORT_COLUMNS)


def align_accepted_exports(spark: SparkSession, root: str) -> DataFrame:
    """Accepted-loan export files with differing columns under ``root``,
    aligned to the 45 export columns (copies and junk lines kept)."""
    return I.load_aligned_parquet(spark, root, ACCEPTED_EXPORT_COLUMNS)

