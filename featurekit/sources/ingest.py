"""Loading exported CSV files into all-text raw tables.

Export files share no guaranteed column order: headers are read per file,
files are grouped by header, each group is read with its own column names
and aligned to the target columns by normalized name, and the groups are
unioned.  Spark's file index lists the files, one Spark job reads them to their
ends and returns their header lines and whether they are valid UTF-8, and
Spark's CSV reader parses the rows.

Helpers here also recognise junk lines (repeated headers, blank lines),
derive normalized column names and infer a column-type manifest.
"""

from __future__ import annotations

import csv
import io
import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from featurekit.functions.columns import DECIMAL_PATTERN, INTEGER_PATTERN, called, first_year

log = logging.getLogger(__name__)

CSV_SUFFIXES = (".csv", ".csv.gz")
#: Column with the file that a loaded line came from, as Spark spells it.
SOURCE_COLUMN = "source_file"
# Well-formed UTF-8 sequences, each byte written as the character of its number.
VALID_UTF8 = (
    r"[\x00-\x7F]+|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|\xED[\x80-\x9F][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


# --- column names ------------------------------------------------------------------


def normalize_name(name: str) -> str:
    """Stored column name for an export header: trimmed, lower-cased, each
    whitespace run to ``_``, every other character outside ``[a-z0-9_]`` to
    ``_``, ``c_`` before a leading digit, ``_empty_`` for an empty result."""
    out = re.sub(r"\s+", "_", name.strip().lower())
    out = re.sub(r"[^a-z0-9_]", "_", out)
    if out[:1].isdigit():
        out = "c_" + out
    return out or "_empty_"


def normalize_name_col(c: Column) -> Column:
    """``normalize_name`` as a Spark expression over a column of names."""
    t = F.regexp_replace(F.lower(c), r"^\s+|\s+$", "")
    t = F.regexp_replace(t, r"\s+", "_")
    t = F.regexp_replace(t, r"[^a-z0-9_]", "_")
    t = F.when(t.rlike(r"^[0-9]"), F.concat(F.lit("c_"), t)).otherwise(t)
    return F.when(t == F.lit(""), F.lit("_empty_")).otherwise(t)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name; when two columns collide,
    the later one wins and a warning is logged."""
    original = df.columns
    names = [normalize_name(c) for c in original]
    last = {n: i for i, n in enumerate(names)}
    for i, n in enumerate(names):
        if last[n] != i:
            log.warning("column %r normalizes to %r, which a later column also uses; "
                        "the later column is kept", original[i], n)
    positional = df.toDF(*[f"_p{i}" for i in range(len(original))])
    return positional.select(
        *[F.col(f"_p{i}").alias(n) for i, n in enumerate(names) if last[n] == i]
    )


def conform_to_schema(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Align by name to ``columns``: reorder, drop extra columns and fill
    absent ones with NULL text."""
    present = set(df.columns)
    return df.select(*[
        F.col(f"`{c}`") if c in present else F.lit(None).cast("string").alias(c)
        for c in columns
    ])


# --- junk lines -----------------------------------------------------------------------


def is_header_line(header_text: Mapping[str, str]) -> Column:
    """True when every listed column holds exactly its header text."""
    cond = F.lit(True)
    for col, text in header_text.items():
        cond = cond & F.coalesce(F.col(f"`{col}`") == F.lit(text), F.lit(False))
    return cond


def is_blank(c: Column) -> Column:
    """NULL, empty or only spaces."""
    return F.coalesce(F.trim(c) == F.lit(""), F.lit(True))


def is_blank_line(columns: Sequence[str]) -> Column:
    """True when all listed columns are NULL or blank."""
    cond = F.lit(True)
    for col in columns:
        cond = cond & is_blank(F.col(f"`{col}`"))
    return cond


def drop_junk_rows(df: DataFrame, header_text: Mapping[str, str], required: str) -> DataFrame:
    """Drop repeated header lines, blank lines and lines whose ``required``
    column is NULL or blank (footers, short rows)."""
    return df.filter(
        ~is_header_line(header_text)
        & ~is_blank_line(list(header_text))
        & ~is_blank(F.col(f"`{required}`"))
    )


def filter_year_range(df: DataFrame, col: str, start: int, end: int) -> DataFrame:
    """Keep rows whose free-form date text has a year within [start, end]
    (first run of four digits, else the integer before the first ``-``);
    rows with no year or year 0 are dropped."""
    year = first_year(F.col(f"`{col}`"))
    return df.filter(year.isNotNull() & (year != 0) & year.between(start, end))


# --- schema inference -------------------------------------------------------------------


_INT, _DEC, _BOOL, _TEXT, _BLANK = 1, 2, 4, 8, 16


def _value_class(value: Column) -> Column:
    """One bit per kind of value: blank, integer, other number, boolean word
    or text (the checks stop at the first that matches)."""
    t = F.trim(value)
    return (
        F.when(t.isNull() | (t == F.lit("")), F.lit(_BLANK))
        .when(t.rlike(INTEGER_PATTERN), F.lit(_INT))
        .when(t.rlike(DECIMAL_PATTERN), F.lit(_DEC))
        .when(F.lower(t).isin("true", "false"), F.lit(_BOOL))
        .otherwise(F.lit(_TEXT))
    )


def infer_schema(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """Column-type manifest from every value: one row per column with
    ``table_name``, 1-based ``position``, ``column_name`` and ``sql_type``.

    A value is present when it is not NULL and not blank after trimming.
    First match wins: no present value gives DOUBLE PRECISION; every value
    present and an integer gives BIGINT; every present value a number gives
    DOUBLE PRECISION; every present value true/false (any case) gives
    BOOLEAN; otherwise TEXT.  Each value is classified once, and the classes
    seen at each position are OR-ed together.
    """
    classes = F.array(*[_value_class(F.col(f"`{c}`")) for c in columns])
    seen = df.select(F.posexplode(classes).alias("i", "kind")).groupBy("i").agg(
        F.bit_or("kind").alias("kinds")
    )
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "i int, column_name string")
    kinds = F.coalesce("kinds", F.lit(_BLANK))
    present = kinds.bitwiseAND(F.lit(~_BLANK))
    sql_type = (
        F.when(kinds == _INT, F.lit("BIGINT"))
        .when(present.bitwiseAND(F.lit(_BOOL | _TEXT)) == 0, F.lit("DOUBLE PRECISION"))
        .when(present == _BOOL, F.lit("BOOLEAN"))
        .otherwise(F.lit("TEXT"))
    )
    return names.join(seen, "i", "left").select(
        F.lit(table_name).alias("table_name"),
        (F.col("i") + 1).alias("position"),
        "column_name",
        sql_type.alias("sql_type"),
    )


# --- files ---------------------------------------------------------------------------------


def list_csv_files(spark: SparkSession, root: str) -> list[Row]:
    """Every non-empty file under ``root`` whose name ends in ``.csv`` or
    ``.csv.gz`` in any case, found recursively: its path, and ``file_path``, the
    path as Spark spells it in a row's metadata.

    Spark's own file index does the listing (in parallel for large trees); no
    file is read.
    """
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", "_metadata.file_path")
        .collect()
    )
    # Sorted here: a sort in Spark would list the files twice, to find its ranges first.
    listed.sort(key=lambda row: row.path)
    names = [row.path.rsplit("/", 1)[-1].lower() for row in listed]
    return [
        row for row, name in zip(listed, names)
        if name.endswith(CSV_SUFFIXES) and not name.startswith(("_", "."))
    ]


def files_by_table(files: Sequence[Row], keywords: Mapping[str, str]) -> dict[str, list[Row]]:
    """Share ``files`` out to the tables that ``keywords`` names.

    A table takes the files whose name contains its own, or if there are none,
    those whose name contains its keyword.  Case and folder names don't count;
    a file that fits several tables goes to the first.  Files that no table
    takes are logged.
    """
    left, taken = list(files), {}
    has = lambda row, word: word.lower() in row.path.rsplit("/", 1)[-1].lower()
    for table, keyword in keywords.items():
        named = any(has(row, table) for row in files)
        taken[table] = [row for row in left if has(row, table if named else keyword)]
        left = [row for row in left if row not in taken[table]]
    for row in left:
        log.warning("no table takes file %s", row.path)
    return taken


def read_headers(spark: SparkSession, files: Sequence[Row]) -> dict[str, tuple[list[str], bool]]:
    """Header fields of each file in ``files``, by path, and whether the whole
    file is valid UTF-8.  Damaged files are logged and left out.

    Executors read every file to its end, so damage shows before a line is
    loaded; one line per file reaches the driver.  Only if the job fails is the
    list halved until the damaged files are found.
    """
    if not files:
        return {}
    # A large opening cost puts each piece of a file in a partition of its own;
    # the header is the first line of the one that starts at byte 0.
    cost = "spark.sql.files.openCostInBytes"
    usual = spark.conf.get(cost)
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    try:
        spark.conf.set(cost, str(1 << 40))
        lines = (
            spark.read.option("ignoreCorruptFiles", False)
            .text([row.path for row in files])
            .select("value", "_metadata.file_path", "_metadata.file_block_start", first.alias("first"))
            .groupBy("file_path")
            .agg(
                F.collect_list(F.when(F.expr("first and file_block_start = 0"), F.col("value"))).alias("header"),
                F.bool_and(F.is_valid_utf8("value")).alias("valid"),
            )
            .collect()
        )
    except Exception as exc:
        if len(files) == 1:
            log.warning("skipping damaged file %s: %s", files[0].path, str(exc)[:200])
            return {}
        half = len(files) // 2
        return read_headers(spark, files[:half]) | read_headers(spark, files[half:])
    finally:
        spark.conf.set(cost, usual)
    paths = {row.file_path: row.path for row in files}
    headers = {
        paths[row.file_path]: (next(csv.reader(io.StringIO(row.header[0].lstrip("\ufeff"))), None), row.valid)
        for row in lines if row.header
    }
    # Some sessions put several files in a partition anyway, which shows one header
    # only; the other files are read again.
    unseen = {row.file_path for row in lines if not row.header}
    others = read_headers(spark, [row for row in files if row.file_path in unseen])
    return {path: found for path, found in headers.items() if found[0]} | others


def text_from_bytes(c: Column) -> Column:
    """Text of a column whose characters each stand for one byte of UTF-8;
    bytes that aren't valid are removed, all others kept."""

    def decoded(c: Column) -> Column:
        valid = F.regexp_replace(c, rf"(?s)({VALID_UTF8})|.", "$1")
        return F.decode(F.encode(valid, "ISO-8859-1"), "UTF-8")

    # Only characters above 0x7F take more than one byte, and few values have any.
    return F.when(F.octet_length(c) != F.char_length(c), called(decoded)(c)).otherwise(c)


def scan_csv(
    spark: SparkSession,
    files: Sequence[str],
    names: Sequence[str],
    multiline: bool = True,
    valid_utf8: bool = False,
) -> DataFrame:
    """Read CSV files that share one header as text columns named ``names``.

    Quoted commas, quotes and (with ``multiline``) newlines survive; leading
    and trailing spaces are kept; empty fields are NULL; bytes that aren't valid
    UTF-8 are removed.  A last column, ``SOURCE_COLUMN``, names each line's file.
    A damaged file fails the read (see ``read_headers``).  Multi-line parsing
    reads each file in one task; exports known to hold no quoted newlines can
    turn it off so large plain files split.  Files known to be ``valid_utf8``
    hold nothing to remove and are read at less cost.
    """
    schema = StructType([StructField(n, StringType(), True) for n in names])
    # Others are read byte by byte: a UTF-8 reader would turn invalid bytes into
    # U+FFFD, which can't be told from the same character in the file.
    text = F.col if valid_utf8 else lambda n: text_from_bytes(F.col(n)).alias(n)
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8" if valid_utf8 else "ISO-8859-1")
        .csv(list(files))
    )
    return rows.select(*[text(n) for n in names], F.col("_metadata.file_path").alias(SOURCE_COLUMN))


def load_files(
    spark: SparkSession, files: Sequence[Row], columns: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Union of ``files`` (see ``list_csv_files``) aligned to ``columns``, with
    each line's file in ``SOURCE_COLUMN``.

    Files are grouped by header and valid encoding; each group is read with its
    own names, normalized, and conformed to ``columns``.  Damaged and empty files are left
    out whole.
    """
    groups: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for path, (header, valid) in read_headers(spark, files).items():
        groups.setdefault((tuple(header), valid), []).append(path)
    wanted = [*columns, SOURCE_COLUMN]
    loaded = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in wanted]))
    for (header, valid), paths in groups.items():
        rows = scan_csv(spark, paths, [f"_c{i}" for i in range(len(header))], multiline, valid)
        loaded = loaded.union(conform_to_schema(normalize_columns(rows.toDF(*header, SOURCE_COLUMN)), wanted))
    return loaded


def load_raw(
    spark: SparkSession,
    root: str,
    columns: Sequence[str],
    multiline: bool = True,
) -> DataFrame:
    """Union of every CSV export under ``root`` aligned to ``columns``; see
    ``load_files``."""
    return load_files(spark, list_csv_files(spark, root), columns, multiline).select(*columns)


def load_aligned_parquet(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """Parquet exports under ``root`` whose files carry different column
    sets and orders, aligned by normalized name to ``columns``.

    Spark merges the file schemas by name (``mergeSchema``); columns a file
    lacks are NULL, extra columns are dropped, and values are unchanged.
    """
    merged = spark.read.option("mergeSchema", True).option("recursiveFileLookup", True).parquet(root)
    return conform_to_schema(normalize_columns(merged), columns)
