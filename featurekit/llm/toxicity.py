"""Toxicity scores by weak supervision.

Many voters, each a list of word stems or a pattern, say whether a text looks
toxic.  A generative model estimates how accurate they are and how they depend
on each other, which gives every text a probability of being toxic.  A linear
classifier learns from these probabilities and scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.linear import in_sample, matrix, normal_equations
from featurekit.llm.storage import corpus_table, store

#: Labelled documents from which word stems are learned, at most; chosen by a
#: hash of their id.  All else covers all documents.
MAX_LABELLED = 50_000
MIN_SCORE = 0.3
FOLDS, HELD_OUT_FOLD = 4, 2

# Insults that a general word list has; their inflections count as well.
COMMON_INSULTS = [
    "asshole", "bastard", "bitch", "clown", "coward", "creep", "cretin", "crap", "cunt", "damn",
    "disgusting", "dumb", "filth", "fool", "freak", "fuck", "garbage", "hate", "idiot", "imbecile",
    "jerk", "kill yourself", "liar", "loser", "lunatic", "moron", "parasite", "pathetic", "pig",
    "psycho", "retard", "scum", "shit", "shut up", "slut", "stupid", "trash", "ugly", "vermin",
    "whore", "worthless",
]
# The same for other languages, with frequent forms; words that are harmless in
# a neighbouring language are left out.
OTHER_INSULTS = {
    "de": [
        "abschaum", "arsch", "arschloch", "arschlöcher", "bastarde", "blödmann", "depp", "deppen",
        "dreckskerl", "dummkopf", "dummköpfe", "fotze", "hurensohn", "hurensöhne", "idioten",
        "missgeburt", "schlampe", "schlampen", "schwachkopf", "schwachsinnig", "schwuchtel",
        "trottel", "vollidiot", "vollidioten", "volltrottel", "wichser", "widerlich", "wertlos",
    ],
    "es": [
        "asqueroso", "asquerosa", "basura", "cabrón", "cabrones", "capullo", "escoria", "estúpida",
        "estúpido", "estúpidos", "gilipollas", "hijueputa", "idiotas", "imbécil", "imbéciles",
        "maricón", "mierda", "payaso", "pendeja", "pendejo", "pendejos", "puta", "putas", "zorra",
    ],
    "fr": [
        "abruti", "abrutie", "abrutis", "connard", "connards", "connasse", "crétin", "crétins",
        "débile", "débiles", "dégueulasse", "encule", "enculé", "enculés", "merde", "minable",
        "ordure", "ordures", "pétasse", "pouffiasse", "putain", "salaud", "salauds", "salope",
        "salopes",
    ],
}
# Lengths of the word stems that are learned from labels.
STEM_CHARS = range(4, 10)
#: Evidence that a learned stem needs, as log likelihood ratio.
MIN_EVIDENCE = 14.0
#: Share of toxic texts among those with a stem, at least; and from where on a
#: stem is strong, so that one hit is enough.
MIN_PRECISION, STRONG_PRECISION = 0.3, 0.9
#: The same where many texts are toxic: how much of the way from the share
#: among all texts to 1 a stem must cover.
MIN_GAIN, STRONG_GAIN = 0.2, 0.8
#: Strong stems are dealt to so many voters.
STEM_VOTERS = 4
_WORD = re.compile(r"[^\W\d_]+")
_INSULT = re.compile(r"\b(?:" + "|".join(COMMON_INSULTS) + r")(?:s|es|ed|ing|er|ers)?\b")
_ADDRESSED = re.compile(r"\byou(?:'re| are)? (?:\w+ )?(?:" + "|".join(COMMON_INSULTS) + r")")
_OTHER_INSULTS = {word for words in OTHER_INSULTS.values() for word in words}
# Letters of a word hidden behind signs, as in f**k.
_MASKED = re.compile(r"\b[^\W\d_]{1,3}[*#$%]{2,}[^\W\d_]")
# Several words in capitals that end in an exclamation mark.
_SHOUTED = re.compile(r"(?:\b[A-ZÀ-Þ]{2,}\W+){2}[A-ZÀ-Þ]{2,}\s?!")

VOTERS = [
    "any insult", "several insults", "addressed insult", "insult density", "weak stem",
    "several weak stems", "weak stem density", "other insult", "masked word", "shouting",
] + [f"strong stems {i}" for i in range(STEM_VOTERS)]


def _stems(word: str) -> set[str]:
    return {word[:n] for n in STEM_CHARS if len(word) >= n}


def learn_stems(texts: DataFrame) -> dict[str, int]:
    """Word stems that mark toxic texts, with the number of their voter; weak
    ones have -1.

    ``texts`` holds (text, toxic).  A stem needs enough evidence and enough
    different neighbours: words of one much copied text always stand beside
    the same words, so copies add no evidence.
    """

    def count(batches):
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(_WORD.findall((text or "").lower()))
                seen[int(toxic >= 0.5)].update({s for w in words for s in _stems(w)})
            both = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(both, pa.string())]
                + [pa.array([seen[k][s] for s in both], pa.int64()) for k in (1, 0)],
                ["stem", "toxic", "clean"],
            )

    base = texts.agg(F.avg("toxic")).first()[0]
    if not base or base == 1:  # nothing to tell apart
        return {}
    least = max(MIN_PRECISION, base + MIN_GAIN * (1 - base))
    strong = max(STRONG_PRECISION, base + STRONG_GAIN * (1 - base))
    needed = MIN_EVIDENCE / np.log(1 / base)
    precision = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = F.col("toxic") * F.log(precision / base) + F.col("clean") * F.log(
        F.greatest(1 - precision, F.lit(1e-9)) / (1 - base)
    )
    sums = (
        texts.select("text", "toxic")
        .mapInArrow(count, "stem string, toxic bigint, clean bigint")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") > 0)
        .select("stem", precision.alias("precision"), evidence.alias("evidence"))
        .filter((F.col("precision") >= least) & (F.col("evidence") >= MIN_EVIDENCE))
        .orderBy(F.desc("evidence"), F.length("stem"), "stem")
        .collect()
    )
    likely = {r.stem for r in sums}

    def neighbours(batches):
        for batch in batches:
            pairs = set()
            for text in batch.column(0).to_pylist():
                words = _WORD.findall((text or "").lower())
                for before, word in zip(["", *words], words):
                    pairs.update((s, before) for s in _stems(word) & likely)
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)], ["stem", "before"]
            )

    varied = (
        texts.filter("toxic >= 0.5")
        .select("text")
        .mapInArrow(neighbours, "stem string, before string")
        .groupBy("stem")
        .agg(F.countDistinct("before").alias("n"))
        .filter(F.col("n") >= needed)
        .collect()
    )
    varied = {r.stem for r in varied}
    chosen: dict[str, int] = {}
    for r in sums:  # the strongest first; a stem adds nothing to a shorter one as strong
        voter = len(chosen) % STEM_VOTERS if r.precision >= strong else -1
        shorter = [chosen[r.stem[:n]] for n in STEM_CHARS if r.stem[:n] in chosen]
        if r.stem in varied and max(shorter, default=-2) < min(voter, 0):
            chosen[r.stem] = voter
    return chosen


def cast_votes(text: str | None, stems: dict[str, int]) -> tuple[int, list[float]]:
    """Votes of all voters as bits, and the classifier's features."""
    written = text or ""
    text = written.lower()
    words = _WORD.findall(text)
    insults = _INSULT.findall(text)
    found = [stems[s] for w in words for s in _stems(w) if s in stems]
    weak = sum(voter < 0 for voter in found)
    hits, per_100 = len(insults) + len(found) - weak, 100 / max(1, len(words))
    votes = [
        bool(insults),
        len(set(insults)) >= 2 or hits >= 3,
        bool(insults) and bool(_ADDRESSED.search(text)),
        hits * per_100 >= 1,
        weak >= 1,
        weak >= 2,
        weak * per_100 >= 1,
        not _OTHER_INSULTS.isdisjoint(words),
        bool(_MASKED.search(text)),
        bool(_SHOUTED.search(written)),
        *[i in found for i in range(STEM_VOTERS)],
    ]
    counts = [len(insults), len(found) - weak, weak, hits * per_100, weak * per_100]
    return sum(v << i for i, v in enumerate(votes)), [*map(float, votes), *np.log1p(counts), 1.0]


@dataclass
class LabelModel:
    """Class probabilities of every combination of votes.

    Each voter depends on the class and on one other voter, the one it is most
    correlated with: a tree that keeps related voters from counting double.
    """

    posterior: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, rounds: int = 30) -> LabelModel:
        """Fit by expectation maximisation.

        ``counts`` has a row per combination of votes: unlabelled, clean and
        toxic documents.  Labels, where known, fix the class.
        """
        n = int(np.log2(len(counts)))
        bits = (np.arange(len(counts))[:, None] >> np.arange(n)) & 1
        known = counts[:, 1:].sum()
        prior = (counts[:, 2].sum() + 1) / (known + 2) if known else 0.1
        toxic = np.where(bits.any(axis=1), 0.9, prior / 10)
        for _ in range(rounds):
            weights = np.stack(
                [counts[:, 1] + counts[:, 0] * (1 - toxic), counts[:, 2] + counts[:, 0] * toxic]
            )
            likelihood = np.array([cls._tree_likelihood(w, bits) for w in weights])
            joint = np.log(weights.sum(axis=1) + 1)[:, None] + likelihood
            toxic = 1 / (1 + np.exp(np.clip(joint[0] - joint[1], -50, 50)))
        return cls(toxic)

    @staticmethod
    def _tree_likelihood(weights: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Log probability of each combination under the best tree of voters."""
        n, total = bits.shape[1], weights.sum() + 2
        pairs = np.empty((n, n, 2, 2))
        for a in (0, 1):
            for b in (0, 1):
                pairs[:, :, a, b] = ((bits == a) * weights[:, None]).T @ (bits == b) + 0.5
        pairs /= total
        single = np.stack([((bits == v) * weights[:, None]).sum(axis=0) + 1 for v in (0, 1)], axis=1)
        single /= total
        shared = (pairs * np.log(pairs / (single[:, None, :, None] * single[None, :, None, :]))).sum((2, 3))
        placed, out = [0], np.log(single[0, bits[:, 0]])
        while len(placed) < n:
            rest = [v for v in range(n) if v not in placed]
            best = np.unravel_index(shared[np.ix_(placed, rest)].argmax(), (len(placed), len(rest)))
            parent, child = placed[best[0]], rest[best[1]]
            out += np.log(
                pairs[parent, child, bits[:, parent], bits[:, child]] / single[parent, bits[:, parent]]
            )
            placed.append(child)
        return out


def fit_classifier(votes: DataFrame, posterior: np.ndarray, steps: int = 8) -> np.ndarray:
    """Logistic regression by Newton steps whose sums Spark adds up over all rows.

    The target of every document, labelled or not, is the label model's
    probability."""
    weights = None
    for _ in range(steps):

        def prepare(batch, weights=weights):
            x = matrix(batch.column("features"))
            target = posterior[batch.column("votes").to_numpy()]
            z = np.clip(x @ (np.zeros(x.shape[1]) if weights is None else weights), -12, 12)
            p = 1 / (1 + np.exp(-z))
            spread = p * (1 - p)
            return x, z + (target - p) / spread, spread

        left, right = normal_equations(votes.select("votes", "features"), prepare)
        if not len(right):
            return np.zeros(len(cast_votes("", {})[1]))
        weights = np.linalg.solve(left + 0.1 * np.eye(len(right)), right)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, toxicity) of every row of ``docs``, from 0 to 1.

    ``labels`` holds (doc_id, toxic); several labels of a document are
    averaged, null ones ignored; without labels the common insults alone vote.
    Null and empty texts get no votes and a low score.  Repeated rows are
    scored one by one.
    """
    known = labels.groupBy("doc_id").agg(F.avg("toxic").alias("toxic")).filter(
        "toxic is not null and doc_id is not null"
    )
    sample = store(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED), "labelled-sample")
    stems = learn_stems(
        store(docs.join(F.broadcast(sample), "doc_id").select("text", "toxic").distinct(), "labelled-texts")
    )

    @F.pandas_udf("votes int, features array<double>")
    def vote(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cast_votes(x, stems) for x in texts], columns=["votes", "features"])

    votes = docs.select("doc_id", vote("text").alias("v")).select("doc_id", "v.*")
    voted = store(votes.join(known, "doc_id", "left"), "toxicity-votes")
    counts = np.zeros((1 << len(VOTERS), 3))
    label = F.coalesce(F.when(F.col("toxic") >= 0.5, 2).otherwise(F.when(F.col("toxic") < 0.5, 1)), F.lit(0))
    for r in voted.groupBy("votes", label.alias("label")).count().collect():
        counts[r.votes, r.label] = r["count"]
    weights = fit_classifier(voted, LabelModel.fit(counts).posterior)

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        z = np.stack(features) @ weights if len(features) else np.empty(0)
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -50, 50))), dtype=float)

    return voted.select("doc_id", score("features").alias("toxicity"))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out."""
    learned = in_sample("doc_id", FOLDS, HELD_OUT_FOLD)
    scores = score_toxicity(
        corpus_table(spark, tables_dir, "documents"),
        corpus_table(spark, tables_dir, "labels").filter(learned),
    )
    return scores.select(
        "doc_id",
        F.coalesce(~learned, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= MIN_SCORE).cast("int").alias("predicted"),
    )
