"""Column builders for cleaning, typing and deriving feature columns.

Each builder takes and returns a ``Column`` made only of built-in Spark
expressions, so it stays inside whole-stage code generation and never leaves
the JVM.  ``apply_to`` lifts any builder to a whole set of DataFrame columns.

Parsing is lenient: text that does not have the expected shape gives NULL
instead of failing the query (ANSI casts would raise).  ``quarantine``-style
jobs find such values separately with the ``is_*`` predicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str

# Shapes accepted when typing text.  Patterns end in \z, not $, because in
# Java regular expressions $ also matches before a trailing newline.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
MONTH_YEAR_PATTERN = r"^([A-Za-z]{3})-([0-9]{4})\z"
# Dates have no year 0.
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"

# Three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = [
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
]

TIME_UNITS = ("year", "quarter", "month", "week", "day", "hour", "minute", "second")


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def apply_to(
    df: DataFrame, cols: Iterable[str], fn: Callable[[Column], Column]
) -> DataFrame:
    """Replace each named column with ``fn(column)`` in one projection."""
    return df.withColumns({c: fn(F.col(c)) for c in cols})


def called(fn: Callable[[Column], Column]) -> Callable[[ColumnLike], Column]:
    """``fn`` evaluated by a call instead of by code generated in place.

    The JVM runs methods above 8000 bytes without compiling them; this keeps
    projections that type many columns below that size.
    """
    return lambda c: F.transform(F.array(_col(c)), fn)[0]


# --- blanks, numbers and text -------------------------------------------------


def blank_to_null(c: ColumnLike) -> Column:
    """Exactly empty text becomes NULL; whitespace is kept as a value."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def is_decimal_text(c: ColumnLike) -> Column:
    """True when the trimmed text is a decimal number (sign, digits,
    optional fraction, optional exponent)."""
    return F.trim(_col(c)).rlike(DECIMAL_PATTERN)


def parse_decimal(c: ColumnLike) -> Column:
    """Trimmed decimal text as a double; anything else, blank included, NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def strip_percent(c: ColumnLike) -> Column:
    """Remove every ``%`` sign."""
    return F.replace(_col(c), F.lit("%"), F.lit(""))


def parse_percent(c: ColumnLike) -> Column:
    """Remove every ``%``, then parse as a decimal.  Not divided by 100."""
    return parse_decimal(strip_percent(c))


def normalize_text(c: ColumnLike) -> Column:
    """Blank to NULL, then lower-case, then trim (all spaces give '')."""
    return F.trim(F.lower(blank_to_null(c)))


# --- dates and times ------------------------------------------------------------


def month_number(name: ColumnLike) -> Column:
    """1..12 for a three-letter month name in any case, else NULL."""
    lookup = F.create_map(
        *[x for i, m in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(m), F.lit(i + 1))]
    )
    return F.try_element_at(lookup, F.lower(_col(name)))


def is_month_year_text(c: ColumnLike) -> Column:
    """True for ``Mon-YYYY`` text naming a real month (any case)."""
    c = _col(c)
    return c.rlike(MONTH_YEAR_PATTERN) & parse_month_year(c).isNotNull()


MICROS_PER_DAY = 86_400_000_000


def utc_midnight(d: ColumnLike) -> Column:
    """Midnight UTC at the start of a date, computed from the day number so
    it needs no time-zone lookup and is exact at any session zone."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("bigint") * F.lit(MICROS_PER_DAY))


def parse_month_year(c: ColumnLike) -> Column:
    """``Dec-2011`` (any case) to midnight UTC on the first of that month."""
    c = _col(c)
    # The pattern fixes the places of month and year.
    mon = month_number(F.substring(c, 1, 3))
    year = F.substring(c, 5, 4).try_cast("int")
    return F.when(
        c.rlike(MONTH_YEAR_PATTERN) & (year >= 1) & mon.isNotNull(),
        utc_midnight(F.make_date(year, mon, F.lit(1))),
    )


def parse_mixed_date_ts(c: ColumnLike) -> Column:
    """Midnight UTC of a date written ``YYYY-MM-DD`` or ``M/D/YYYY``.

    The whole text must match (a trailing newline does not), and the date
    must exist in the calendar; anything else gives NULL.
    """
    return utc_midnight(parse_mixed_date(c))


def parse_mixed_date(c: ColumnLike) -> Column:
    """The calendar date of ``parse_mixed_date_ts``, independent of zone."""
    c = _col(c)
    # Short, as a range filter on the date evaluates all of it again for each bound.
    year_first = F.when(c.rlike(ISO_DATE_PATTERN), c).when(
        c.rlike(US_DATE_PATTERN), F.regexp_replace(c, US_DATE_PATTERN, "$3-$1-$2")
    )
    return year_first.try_cast("date")


def truncate_time(c: ColumnLike, unit: str) -> Column:
    """Start of the calendar bucket (UTC session).  Unknown units are rejected
    here because Spark would silently return NULL for them."""
    if unit.lower() not in TIME_UNITS:
        raise ValueError(f"unknown time unit {unit!r}; use one of {TIME_UNITS}")
    return F.date_trunc(unit, _col(c))


def to_utc_wall_clock(c: ColumnLike) -> Column:
    """A zoned instant as its UTC wall clock (``timestamp_ntz``); a zoneless
    value is taken to be UTC already.  Requires the UTC session zone, which
    every job pins with ``ensure_utc``."""
    return _col(c).cast("timestamp_ntz")


def ntz_as_utc_instant(c: ColumnLike) -> Column:
    """A zoneless UTC wall-clock value as a zoned instant (UTC session)."""
    return _col(c).cast("timestamp")


ISO_DATETIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def parse_iso_to_utc(c: ColumnLike) -> Column:
    """ISO-8601 text to a UTC wall-clock ``timestamp_ntz``.

    ``+HH:MM``/``-HH:MM`` offsets (up to 18:00) are shifted to UTC, ``Z``
    means UTC and text without an offset is read as UTC.  Other text, and
    dates or times that do not exist, give NULL.
    """
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, ISO_DATETIME_PATTERN, i).cast("int")

    zone = F.regexp_extract(c, ISO_DATETIME_PATTERN, 7)
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    has_offset = zone.rlike(r"^[+-]")
    zone_hours = F.substring(zone, 2, 2).cast("int")
    zone_minutes = F.substring(zone, 5, 2).cast("int")
    valid_zone = ~has_offset | ((zone_hours <= 18) & (zone_minutes <= 59))
    offset_minutes = F.when(has_offset, sign * (zone_hours * 60 + zone_minutes)).otherwise(F.lit(0))
    wall = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(
        c.rlike(ISO_DATETIME_PATTERN) & valid_zone,
        F.timestamp_add("MINUTE", -offset_minutes, wall),
    )


# --- numeric features -----------------------------------------------------------


def null_outside_range(c: ColumnLike, lo: float | None, hi: float | None) -> Column:
    """Keep values inside the inclusive range; others become NULL."""
    c = _col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return F.when(cond, c)


def safe_divide(num: ColumnLike, den: ColumnLike, default: float | None = None) -> Column:
    """``num / den`` as a double; ``default`` when the denominator is NULL or 0."""
    num, den = _col(num).cast("double"), _col(den).cast("double")
    fallback = F.lit(default).cast("double")
    return F.when(den.isNull() | (den == 0), fallback).otherwise(num / den)


def bucketize(
    c: ColumnLike, edges: Sequence[float], labels: Sequence[str] | None = None,
    other: str = "other",
) -> Column:
    """Half-open bins ``[e_i, e_i+1)`` (the last one too).

    With labels a miss or NULL gives ``other``; without, the 0-based bin
    index or NULL.
    """
    if len(edges) < 2:
        raise ValueError("need at least two edges")
    if labels is not None and len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    c = _col(c)
    out = None
    for i in range(len(edges) - 1):
        value = F.lit(labels[i]) if labels is not None else F.lit(i)
        cond = (c >= F.lit(edges[i])) & (c < F.lit(edges[i + 1]))
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(F.lit(other)) if labels is not None else out


def smoothed_ratio(num: ColumnLike, den: ColumnLike, offset: float = 1) -> Column:
    """``num / (den + offset)`` as a double; NULL (never inf or NaN) when the
    shifted denominator is 0 or any input is NULL."""
    return safe_divide(num, _col(den) + F.lit(offset))


def weekday_from_parts(day: ColumnLike, month_name: ColumnLike, year: int = 2008) -> Column:
    """Weekday (Monday 0 .. Sunday 6) of the date built from a day of month,
    the first three letters of a month name (any case) and a fixed year.
    Impossible dates, unknown names and NULL parts give NULL."""
    mon = month_number(F.substring(_col(month_name), 1, 3))
    ts = F.try_make_timestamp_ntz(F.lit(year), mon, _col(day), F.lit(0), F.lit(0), F.lit(0))
    return F.weekday(ts.cast("date"))


def fixed_width_bin(c: ColumnLike, width: int = 10) -> Column:
    """Label such as ``30-39``: ``lo = floor(c / width) * width``."""
    lo = (F.floor(_col(c) / F.lit(width)) * F.lit(width)).cast("bigint")
    return F.concat(lo.cast("string"), F.lit("-"), (lo + F.lit(width - 1)).cast("string"))


def first_four_digit_year(c: ColumnLike) -> Column:
    """The first run of four digits anywhere in the text, as a year; NULL
    when there is none."""
    four = F.regexp_extract(_col(c), r"([0-9]{4})", 1)
    return F.when(four != F.lit(""), four.cast("int"))


def first_year(c: ColumnLike) -> Column:
    """The year in free-form date text: the first run of four digits, else the
    integer before the first ``-``; NULL when there is neither."""
    c = _col(c)
    four = F.regexp_extract(c, r"([0-9]{4})", 1)
    before_dash = F.substring_index(c, "-", 1)
    return F.coalesce(
        F.when(four != F.lit(""), four.cast("int")),
        F.when(
            c.contains("-") & before_dash.rlike(r"^[0-9]+\z"),
            before_dash.cast("decimal(38,0)"),
        ).cast("int"),
    )
