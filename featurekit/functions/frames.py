"""DataFrame-level forms of the column builders: each applies one cleaning,
typing or derivation step to whole columns of a table in one projection.

Typing steps are lenient by default (text of the wrong shape becomes NULL).
With ``strict=True`` a non-blank value of the wrong shape fails the job with
an error naming the column and value instead, for pipelines that must stop
on bad input rather than quarantine it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.functions import columns as C
from featurekit.functions import encodings as E


def _strictly(parsed: Column, raw: Column, name: str, strict: bool) -> Column:
    if not strict:
        return parsed
    bad = parsed.isNull() & raw.isNotNull() & (raw != F.lit(""))
    message = F.concat(F.lit(f"cannot type column {name}: "), raw)
    return F.when(bad, F.raise_error(message)).otherwise(parsed)


def _typed(df: DataFrame, cols: Sequence[str], parse: Callable[[Column], Column],
           strict: bool) -> DataFrame:
    return df.withColumns({
        c: _strictly(parse(F.col(c)), F.col(c), c, strict) for c in cols
    })


def blank_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exactly empty text becomes NULL in each column."""
    return C.apply_to(df, cols, C.blank_to_null)


def cast_numeric(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Trimmed decimal text to double; blank to NULL."""
    return _typed(df, cols, C.parse_decimal, strict)


def cast_percent(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Every ``%`` removed, then as ``cast_numeric`` (not divided by 100)."""
    return _typed(df, cols, C.parse_percent, strict)


def normalize_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Blank to NULL, lower-case, trim."""
    return C.apply_to(df, cols, C.normalize_text)


def cast_month_year(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """``Mon-YYYY`` (any case) to midnight UTC on the first of the month."""
    return _typed(df, cols, C.parse_month_year, strict)


def cast_mixed_dates(df: DataFrame, col: str, date_out: str | None = None,
                     ts_out: str = "event_timestamp", strict: bool = False) -> DataFrame:
    """``YYYY-MM-DD`` or ``M/D/YYYY`` text to a date (replacing ``col`` unless
    ``date_out`` is given) and its midnight UTC timestamp ``ts_out``."""
    raw = F.col(col)
    return df.withColumns({
        ts_out: _strictly(C.parse_mixed_date_ts(raw), raw, col, strict),
        date_out or col: _strictly(C.parse_mixed_date(raw), raw, col, strict),
    })


def truncate_time(df: DataFrame, col: str, unit: str, out: str | None = None) -> DataFrame:
    """Start of the calendar bucket."""
    return df.withColumn(out or col, C.truncate_time(col, unit))


def to_utc(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Zoned instant to its UTC wall clock; zoneless values are UTC already."""
    return df.withColumn(out or col, C.to_utc_wall_clock(col))


def null_outside_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Values outside the inclusive range become NULL."""
    return df.withColumn(col, C.null_outside_range(col, lo, hi))


def safe_divide(df: DataFrame, num: str, den: str, out: str, default=None) -> DataFrame:
    """``num / den``; ``default`` when the denominator is NULL or 0."""
    return df.withColumn(out, C.safe_divide(num, den, default))


def bucketize(df: DataFrame, col: str, edges: Sequence[float], out: str,
              labels: Sequence[str] | None = None) -> DataFrame:
    """Half-open bins; labels (``other`` for misses) or 0-based indexes."""
    return df.withColumn(out, C.bucketize(col, edges, labels))


def smoothed_ratio(df: DataFrame, num: str, den: str, out: str, offset: float = 1) -> DataFrame:
    """``num / (den + offset)``; NULL for a zero denominator."""
    return df.withColumn(out, C.smoothed_ratio(num, den, offset))


def weekday_from_parts(df: DataFrame, day: str, month: str, out: str,
                       year: int = 2008) -> DataFrame:
    """Weekday (Monday 0) of the date built from day of month, month name and year."""
    return df.withColumn(out, C.weekday_from_parts(day, month, year))


def fixed_width_bin(df: DataFrame, col: str, out: str, width: int = 10) -> DataFrame:
    """Labels such as ``30-39``."""
    return df.withColumn(out, C.fixed_width_bin(col, width))


def encode_binary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``yes`` 1, ``no`` 0, else NULL, in each column."""
    return C.apply_to(df, cols, E.encode_binary)


def encode_ordinal(df: DataFrame, col: str, order: Sequence[str] = tuple(E.EDUCATION_LEVELS),
                   out: str | None = None) -> DataFrame:
    """0-based position in ``order``; unlisted or NULL gives NULL."""
    return df.withColumn(out or col, E.encode_ordinal(col, order))


def encode_month(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """``jan``..``dec`` to 1..12."""
    return df.withColumn(out or col, E.encode_month(col))


def cross_features(df: DataFrame, cols: Sequence[str], out: str, sep: str = "_") -> DataFrame:
    """Columns joined as text, NULL parts written ``nan``."""
    return df.withColumn(out, E.cross_features(cols, sep))
