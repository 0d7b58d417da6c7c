"""Join helpers: size-checked broadcasts and hot-key detection.

A side is broadcast only after its rows and bytes have been checked against
bounds; otherwise the join stays a shuffle join, where AQE can still switch to
a broadcast from runtime sizes or split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, NumericType, StringType, StructType

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """Rough size of a row: eight bytes a value, plus the length of texts and
    the elements of arrays; other nested values count as their JSON text."""
    size = F.lit(8 * len(df.columns))
    for field in df.schema:
        kind, col = field.dataType, F.col(f"`{field.name}`")
        if isinstance(kind, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(col), F.lit(0))
        elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
            size = size + 8 * F.coalesce(F.size(col), F.lit(0))
        elif isinstance(kind, (ArrayType, MapType, StructType)):
            size = size + F.coalesce(F.octet_length(F.to_json(col)), F.lit(0))
    return size


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """True when ``df`` has at most so many rows and bytes.  Both are summed
    within the partitions, so no rows are gathered in one task."""
    rows, size = df.agg(F.count(F.lit(1)), F.sum(_row_bytes(df))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def checked_broadcast(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Mark ``df`` for broadcast only if its rows and their size are within
    ``max_rows`` and ``max_bytes``.

    Meant for stored or cheap-to-count tables (snapshots, fitted encoder
    state, hot-key lists).  Beyond the bounds the DataFrame is returned
    unchanged and the join planner chooses a shuffle join.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def hot_keys(
    df: DataFrame,
    keys: Sequence[str | Column],
    max_rows_per_key: int,
) -> DataFrame:
    """Keys holding more than ``max_rows_per_key`` rows, with the number of
    salt slices ``n_salts`` needed to keep every slice within the bound.

    The result has at most ``rows(df) / max_rows_per_key`` rows, which is the
    bound that makes it safe to broadcast.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.filter(F.col("_rows") > max_rows_per_key).select(
        *[c for c in counts.columns if c != "_rows"],
        F.ceil(F.col("_rows") / F.lit(max_rows_per_key)).cast("int").alias("n_salts"),
    )


def expand_counts(df: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``count_col`` times (the column is dropped; rows with
    a count of 0 or NULL disappear).

    Rows of at most ``chunk`` copies are expanded where they are.  Larger ones
    first split into chunks, which are spread over the cluster, so a row standing
    for a huge group never makes one task emit every copy.
    """
    n = F.col(count_col)
    few = df.filter((n > 0) & (n <= chunk)).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), n.cast("long")))
    ).drop("_copy", count_col)
    chunks = df.filter(n > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.ceil(n / F.lit(chunk)).cast("long") - 1))
    ).withColumn(
        "_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk))
    )
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    many = spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size")))).drop(
        "_chunk", "_size", "_copy", count_col
    )
    return few.union(many)
