"""Whitening of embeddings: uncorrelated components of unit variance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm import exact_eigen
from featurekit.llm.linear import normal_equations
from featurekit.llm.storage import corpus_table, store

#: Entries are counted in steps of 1 / STEPS.
STEPS = 64
COMPONENTS = 16
#: Sums are kept in two parts, as one may exceed the 38 digits of a decimal.
_PART = 10**30


@dataclass
class Whitening:
    """A fitted whitening: ``rows`` distinct vectors with ``sums`` per
    dimension, one axis per component, and its share of the variance."""

    rows: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """rows * x - sums, exactly."""
        most = self.rows * (int(np.abs(x).max(initial=0)) + 1) + max(map(abs, self.sums), default=0)
        if len(self.sums) * most * most >= 1 << 63:
            return self.rows * x.astype(object) - np.array(self.sums, object)
        return self.rows * x - np.array(self.sums, np.int64)

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x).astype(float) @ self.axes


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x) of all usable rows: entries in whole steps, rounded down."""
    entry = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    usable = F.forall(
        "embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double") * STEPS) < float(1 << 62))
    )
    return embeddings.filter(usable & (F.size("embedding") > 0)).select("vec_id", entry.alias("x"))


def scatter(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of rows of ``vectors`` (x), sums per dimension, and the integer
    scatter matrix: n * sum(x x') - sum(x) sum(x)', that is n * n times the
    covariance.  Partitions add up their own products; only the sums of these
    reach the driver."""

    def run(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = _vectors(batch.column(0))
                x = np.column_stack([np.ones(len(x), np.int64), x])
                # Double precision is exact as long as every sum is below 2**53.
                exact = len(x) * int(np.abs(x).max()) ** 2 < 1 << 53
                x = x.astype(float if exact else object)
                product = x.T @ x
                total = total + (product.astype(np.int64) if exact else product).astype(object)
        if isinstance(total, np.ndarray):
            parts = [divmod(value, _PART) for value in total.ravel()]
            yield pa.RecordBatch.from_pydict(
                {
                    "cell": pa.array(range(total.size), pa.int32()),
                    "high": pa.array([str(high) for high, _ in parts]).cast(pa.decimal128(38, 0)),
                    "low": pa.array([str(low) for _, low in parts]).cast(pa.decimal128(38, 0)),
                }
            )

    cells = (
        vectors.select("x")
        .mapInArrow(run, "cell int, high decimal(38,0), low decimal(38,0)")
        .groupBy("cell")
        .agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
        .orderBy("cell")
        .collect()
    )
    size = int(len(cells) ** 0.5)
    total = np.array([int(c.high) * _PART + int(c.low) for c in cells], object).reshape(size, size)
    n, sums = total[0, 0], total[0, 1:]
    return n, sums.tolist(), n * total[1:, 1:] - np.outer(sums, sums)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The whitening of ``vectors`` (x), exact up to the last step.

    Tasks reduce the scatter matrix modulo one prime each; these images give
    its characteristic polynomial with whole coefficients.  Its largest roots
    are isolated and refined, and tasks solve for the axis of each root.  What
    the driver holds depends on the number of dimensions, not on that of rows.
    Fewer components come back if the vectors span fewer dimensions.
    """
    context = vectors.sparkSession.sparkContext
    n, sums, matrix = scatter(vectors)
    primes = exact_eigen.large_primes(exact_eigen.coefficient_bits(matrix))
    slices = min(len(primes), context.defaultParallelism)
    residues = context.parallelize(primes, slices).map(lambda p: exact_eigen.polynomial_modulo(matrix, p))
    polynomial = exact_eigen.combine_residues(primes, residues.collect())
    roots = exact_eigen.largest_roots(polynomial, components)
    if not roots:
        return Whitening(n, sums, np.zeros((len(sums), 0)), [])
    solved = context.parallelize(roots, len(roots)).map(
        lambda root: exact_eigen.eigenvectors(matrix, *root) / float(root[0]) ** 0.5
    )
    trace = int(np.trace(matrix))
    explained = [float(root) / trace for root, times in roots for _ in range(times)]
    return Whitening(n, sums, np.vstack(solved.collect())[:components].T, explained[:components])


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened ``vectors``
    and the identity matrix."""
    if not model.explained:
        return 0.0

    def prepare(batch):
        ones = np.ones(batch.num_rows)
        return model.project(_vectors(batch.column(0))), ones, ones

    products, sums = normal_equations(vectors.select("x"), prepare)
    means = sums / model.rows
    return float(np.abs(products / model.rows - np.outer(means, means) - np.eye(len(means))).max())


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every row of ``embeddings`` (vec_id, embedding).

    Returns vec_id, n (distinct vectors), deviation (squared distance from the
    mean, times n * n, in steps), whitened and explained (one number per
    component, by falling variance), and identity_error.

    The covariance is that of the distinct vectors, so copies have no weight.
    Rows drop out if the vector is null or empty, has entries that are null,
    not finite or too large for 64-bit steps, or isn't as long as most distinct
    vectors are (of two lengths that are equally frequent, the larger one).  If
    all vectors are equal there are no components: the lists are empty.
    Repeated rows give one row each, other columns are ignored, and an empty
    table gives no rows.
    """
    rows = whole_vectors(embeddings)
    distinct = store(rows.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    schema = (
        f"vec_id {id_type}, n bigint, deviation decimal(38,0), whitened array<double>,"
        " explained array<double>, identity_error double"
    )
    if usual is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    of_usual_length = F.size("x") == usual["size"]
    distinct = distinct.filter(of_usual_length)
    model = fit_whitening(distinct, components)
    error = identity_error(distinct, model)

    def run(batches):
        for batch in batches:
            x = _vectors(batch.column(1)) if batch.num_rows else np.zeros((0, len(model.sums)), np.int64)
            squares = (model.deviations(x) ** 2).sum(axis=1)
            whitened = pa.array(list(model.project(x)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.repeat(pa.scalar(model.rows, pa.int64()), len(x)),
                    pa.array([str(s) for s in squares], pa.string()).cast(pa.decimal128(38, 0)),
                    whitened,
                    pa.array([model.explained] * len(x), pa.list_(pa.float64())),
                    pa.repeat(pa.scalar(error), len(x)),
                ],
                ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.filter(of_usual_length).mapInArrow(run, schema)


def whiten_stored_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored embedding and component."""
    whitened = whiten(corpus_table(spark, tables_dir, "embeddings"))
    return whitened.select(
        "vec_id", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"),
        "n", "deviation", "identity_error",
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n",
        F.expr("try_cast(deviation as bigint)").alias("deviation"),
        "part.whitened", "part.explained", "identity_error",
    )
