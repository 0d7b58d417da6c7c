"""Least squares over distributed rows, and calibration of its scores."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long number lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def in_sample(doc_id: str, folds: int, held_out: int) -> Column:
    """Whether a document's labels may be learned from: the CRC-32 of its id
    as text doesn't leave ``held_out`` when divided by ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds != held_out


def normal_equations(
    rows: DataFrame, prepare: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Weighted normal equations X'WX and X'Wy of all ``rows``.

    ``prepare`` turns a batch into features, targets and weights.  Each
    partition adds up its own small matrix, and Spark sums these; only the
    final matrix reaches the driver, whatever the number of rows.
    """

    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                x, y, w = prepare(batch)
                z = np.column_stack([x, y])
                product = (z * w[:, None]).T @ z
                total = product if total is None else total + product
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                ["i", "sums"],
            )

    sums = (
        rows.mapInArrow(run, "i int, sums array<double>")
        .select("i", F.posexplode("sums").alias("j", "value"))
        .groupBy("i", "j")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    if not sums:
        return np.zeros((0, 0)), np.zeros(0)
    size = max(r.i for r in sums) + 1
    full = np.zeros((size, size))
    for r in sums:
        full[r.i, r.j] = r.value
    return full[:-1, :-1], full[:-1, -1]


def isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve from score to share of positives that fits best.

    Takes groups of rows in ascending order of score; neighbours that would
    make the curve fall are pooled.  Returns its points for interpolation.
    """
    pools: list[list[float]] = []
    for s, p, n in zip(scores, positives, counts):
        pools.append([s * n, p, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    total = np.array(pools).reshape(-1, 3)
    return total[:, 0] / total[:, 2], total[:, 1] / total[:, 2]
