"""Data-quality checks.  Each check returns the violating rows, so an empty
result is a pass; ``quality_report`` runs a whole rule suite and reports one
row per rule.

The report evaluates all row-level rules of a table in a single aggregate
(one scan per table) instead of one query per rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.operators.joins import expand_counts


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct value outside ``values``, with its row count.
    NULL passes."""
    bad = df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
    return bad.groupBy(col).agg(F.count(F.lit(1)).alias("cnt"))


def _outside(c: Column, lo, hi, inclusive: bool) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | ((c < F.lit(lo)) if inclusive else (c <= F.lit(lo)))
    if hi is not None:
        cond = cond | ((c > F.lit(hi)) if inclusive else (c >= F.lit(hi)))
    return c.isNotNull() & cond


def check_range(df: DataFrame, col: str, min_value=None, max_value=None,
                inclusive: bool = True) -> DataFrame:
    """Rows whose ``col`` lies outside the bounds; NULL passes."""
    return df.filter(_outside(F.col(col), min_value, max_value, inclusive))


def check_keys_not_null(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Keys and timestamp of rows where any of them is NULL."""
    cond = F.col(ts).isNull()
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.filter(cond).select(*keys, ts)


def check_unique_keys(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """(keys, timestamp) groups holding more than one row; NULLs group together."""
    return (
        df.groupBy(*keys, ts)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") > 1)
    )


def check_not_future(df: DataFrame, col: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Rows stamped strictly after ``as_of`` (default: now).  NULL passes."""
    limit = F.current_timestamp() if as_of is None else F.lit(as_of)
    return df.filter(F.col(col) > limit)


def check_no_leakage(
    features: DataFrame, events: DataFrame, key: str, feature_ts: str, event_ts: str,
) -> DataFrame:
    """Feature rows stamped after the event they describe: each feature row
    meets every event with the same non-NULL key; NULL times never violate.
    One row per violating (feature row, event) pair.

    Both sides are first counted per (key, time), so the join meets one row
    per distinct time of a key however many copies it has; the violating
    pairs are then expanded back to their multiplicity in bounded chunks.
    """
    f = (
        features.filter(F.col(key).isNotNull() & F.col(feature_ts).isNotNull())
        .groupBy(F.col(key), F.col(feature_ts).alias("feature_ts"))
        .agg(F.count(F.lit(1)).alias("_nf"))
    )
    e = (
        events.filter(F.col(key).isNotNull() & F.col(event_ts).isNotNull())
        .groupBy(F.col(key).alias("_ek"), F.col(event_ts).alias("event_ts"))
        .agg(F.count(F.lit(1)).alias("_ne"))
    )
    pairs = f.join(e, (f[key] == e["_ek"]) & (f["feature_ts"] > e["event_ts"]), "inner").select(
        key, "feature_ts", "event_ts", (F.col("_nf") * F.col("_ne")).alias("_n")
    )
    return expand_counts(pairs, "_n")


def check_sparsity(df: DataFrame, cols: Sequence[str], max_share: float = 0.05) -> DataFrame:
    """One row of counts when strictly more than ``max_share`` of the rows
    have every listed column NULL; no row otherwise or for an empty table."""
    all_null = F.lit(True)
    for c in cols:
        all_null = all_null & F.col(c).isNull()
    counts = df.agg(
        F.count_if(all_null).alias("all_null_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ).withColumn(
        "null_share", F.try_divide(F.col("all_null_rows").cast("double"), F.col("total_rows"))
    )
    return counts.filter(F.col("null_share") > F.lit(max_share))


@dataclass(frozen=True)
class Rule:
    """One quality rule on one column of one table.

    ``check`` is ``not_null``, ``range`` (``min_value``/``max_value``,
    inclusive, either optional) or ``accepted_values`` (``values``).
    """

    table: str
    check: str
    column: str
    severity: str = "error"
    min_value: float | None = None
    max_value: float | None = None
    values: tuple[str, ...] = ()

    def failures(self) -> Column:
        """Aggregate counting this rule's failures over its table."""
        c = F.col(self.column)
        if self.check == "not_null":
            return F.count_if(c.isNull())
        if self.check == "range":
            return F.count_if(_outside(c, self.min_value, self.max_value, True))
        if self.check == "accepted_values":
            return F.count_distinct(F.when(~c.isin(list(self.values)), c))
        raise ValueError(f"unknown check {self.check!r}")


REPORT_COLUMNS = ["table_name", "check_name", "column_name", "severity", "failures", "status"]


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Run ``rules`` and return one row per rule: table, check, column,
    severity, failure count and status (``pass``, ``warn`` or ``fail``).

    Every table is scanned once: all of its rules become aggregates of one
    ``agg``, whose single result row is unpivoted into report rows.
    """
    for r in rules:
        if r.severity not in ("error", "warn"):
            raise ValueError(f"severity must be 'error' or 'warn', not {r.severity!r}")
        if r.table not in tables:
            raise KeyError(f"no table named {r.table!r}")
    parts = []
    for name, df in tables.items():
        table_rules = [r for r in rules if r.table == name]
        if not table_rules:
            continue
        counts = df.agg(*[r.failures().alias(f"_r{i}") for i, r in enumerate(table_rules)])
        meta = F.array(*[
            F.struct(
                F.lit(r.table).alias("table_name"),
                F.lit(r.check).alias("check_name"),
                F.lit(r.column).alias("column_name"),
                F.lit(r.severity).alias("severity"),
                F.col(f"_r{i}").cast("bigint").alias("failures"),
            )
            for i, r in enumerate(table_rules)
        ])
        parts.append(counts.select(F.inline(meta)))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return report.withColumn("status", status).select(*REPORT_COLUMNS)
