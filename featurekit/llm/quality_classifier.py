"""A quality classifier on document statistics.

Random Fourier features approximate a Gaussian kernel over statistics of the
whole text, ridge regression on them is fitted from sums that partitions add
up, and isotonic regression turns its scores into probabilities.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.linear import in_sample, isotonic_curve, matrix, normal_equations
from featurekit.llm.storage import corpus_table, store

FOURIER_FEATURES = 192
#: Width of the kernel, in standard deviations of the statistics.
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
#: Steps of the score range on which the calibration curve is fitted.
CALIBRATION_STEPS = 2000
MIN_SCORE = 0.3
FOLDS, HELD_OUT_FOLD = 5, 0
SEED = 7

_SPACE = b" \t\n\x0b\f\r"
_UPPER = bytes(range(0x41, 0x5B))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&<>@=+_~^\\{}[]"


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text: length, word shape, repetition and marks."""
    raw = (text or "").encode("utf-8")
    words = raw.split()
    n, size = max(1, len(words)), max(1, len(raw))

    def share(marks: bytes, of: int) -> float:
        return (len(raw) - len(raw.translate(None, marks))) / of

    lines = [x for x in raw.split(b"\n") if x.strip()]
    return [
        np.log1p(len(words)),
        size / n,
        share(_UPPER, size),
        share(_DIGITS, size),
        np.sqrt(share(_SYMBOLS, n)),
        np.sqrt(share(b"|", n)),
        np.sqrt(share(b"!?", n)),
        np.sqrt(share(b".,;:", n)),
        np.log1p(len(lines)),
        1 - len(set(lines)) / max(1, len(lines)),
        len(set(words)) / n**0.8,
        sum(map(operator.eq, words, words[1:])) / n,
    ]


@dataclass
class QualityModel:
    """A fitted classifier; small enough to send to every task."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        standard = np.clip((statistics - self.mean) / self.scale, -10, 10)
        waves = np.cos(standard @ self.frequencies + self.phases)
        return np.column_stack([waves, np.ones(len(waves))])

    def raw_score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, -0.5, 1.5)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_score(statistics), *self.curve)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the classifier on all labelled documents.

    ``labels`` holds (doc_id, quality); several labels of a document are
    averaged, null ones ignored.  Without any labels every score is 0.5.
    """

    @F.pandas_udf("array<double>")
    def statistics_of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(x) for x in texts])

    known = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).filter("label is not null")
    rows = store(
        docs.select("doc_id", statistics_of("text").alias("statistics"))
        .join(known, "doc_id")
        .select("statistics", "label"),
        "labelled-statistics",
    )
    size = len(text_statistics(""))
    moments = rows.agg(
        F.count(F.lit(1)),
        *[F.avg(F.col("statistics")[i]) for i in range(size)],
        *[F.stddev_pop(F.col("statistics")[i]) for i in range(size)],
    ).first()
    rng = np.random.default_rng(SEED)
    model = QualityModel(
        mean=np.array([x or 0.0 for x in moments[1 : size + 1]]),
        scale=np.array([x or 1.0 for x in moments[size + 1 :]]),
        frequencies=rng.normal(size=(size, FOURIER_FEATURES)) / KERNEL_WIDTH,
        phases=rng.uniform(0, 2 * np.pi, FOURIER_FEATURES),
        weights=np.zeros(FOURIER_FEATURES + 1),
        curve=(np.array([0.0]), np.array([0.5])),
    )
    if not moments[0]:
        return model

    def prepare(batch):
        x = model.features(matrix(batch.column("statistics")))
        return x, batch.column("label").to_numpy(), np.ones(len(x))

    left, right = normal_equations(rows, prepare)
    model.weights = np.linalg.solve(left + RIDGE * moments[0] * np.eye(len(left)), right)

    @F.pandas_udf("double")
    def raw(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.raw_score(np.stack(statistics)) if len(statistics) else [], dtype=float)

    steps = (
        rows.select(raw("statistics").alias("score"), "label")
        .groupBy(F.floor(F.col("score") * CALIBRATION_STEPS).alias("step"))
        .agg(F.avg("score"), F.sum("label"), F.count(F.lit(1)))
        .orderBy("step")
        .collect()
    )
    model.curve = isotonic_curve(*np.array([r[1:] for r in steps], dtype=float).T)
    return model


def with_quality(docs: DataFrame, model: QualityModel, name: str = "quality_score") -> DataFrame:
    """``docs`` with a score from 0 to 1 of every row's whole text.  Null and
    empty texts are scored by their (empty) statistics like any other."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([text_statistics(x) for x in texts], dtype=float)
        return pd.Series(model.score(rows) if len(rows) else [], dtype=float)

    return docs.withColumn(name, score("text"))


def fit_on_training_folds(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The classifier fitted without the held-out fold of the labels."""
    return fit_quality(docs, labels.filter(in_sample("doc_id", FOLDS, HELD_OUT_FOLD)))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out."""
    docs = corpus_table(spark, tables_dir, "documents")
    model = fit_on_training_folds(docs, corpus_table(spark, tables_dir, "labels"))
    return with_quality(docs.select("doc_id", "text"), model, "score").select(
        "doc_id",
        F.coalesce(~in_sample("doc_id", FOLDS, HELD_OUT_FOLD), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )
