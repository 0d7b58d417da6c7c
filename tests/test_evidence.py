"""Supervised bins and out-of-fold means against plain computations."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from featurekit.operators.encoders import attach_out_of_fold_means, fit_out_of_fold_means
from featurekit.operators.evidence import encode_by_evidence, evidence_bins, pool_neighbours
from featurekit.plans import training


def plain_pools(loans, bad):
    """The best of all ways to cut the bins into pools with rising or falling shares."""
    n, found = len(loans), []
    for size in range(n):
        for cuts in combinations(range(1, n), size):
            edges = [0, *cuts, n]
            pools = [(sum(loans[a:b]), sum(bad[a:b])) for a, b in zip(edges, edges[1:])]
            shares = [Fraction(b, a) for a, b in pools]
            steps = [y > x for x, y in zip(shares, shares[1:])]
            if len(set(shares)) == len(shares) and (all(steps) or not any(steps)):
                error = -sum(Fraction(b * b, a) for a, b in pools)
                found.append((error, not all(steps), edges))
    edges = min(found)[2]
    return [i for i, (a, b) in enumerate(zip(edges, edges[1:])) for _ in range(a, b)]


def test_pools_are_the_best_of_all():
    rng = random.Random(1)
    for _ in range(300):
        loans = [rng.randrange(1, 9) for _ in range(rng.randrange(1, 8))]
        bad = [rng.randrange(n + 1) for n in loans]
        assert pool_neighbours(loans, bad) == plain_pools(loans, bad)


def plain_bins(values, outcomes, n_bins):
    known = sorted(v for v in values if v is not None)
    edges = sorted({known[-(-k * len(known) // n_bins) - 1] for k in range(1, n_bins)}) if known else []
    groups = defaultdict(list)
    for value, outcome in zip(values, outcomes):
        groups[0 if value is None else 1 + sum(e < value for e in edges)].append((value, outcome))
    starts = sorted(groups.keys() - {0})
    lost = [sum(o for _, o in groups[s]) for s in starts]
    pools = plain_pools([len(groups[s]) for s in starts], lost) if starts else []
    bins = defaultdict(list, {0: groups[0]} if groups[0] else {})
    for start, pool in zip(starts, pools):
        bins[pool + 1] += groups[start]
    good, bad = outcomes.count(0), outcomes.count(1)
    rows = []
    for number, rows_in in bins.items():
        n, lost = len(rows_in), sum(o for _, o in rows_in)
        weight = math.log((n - lost + 0.5) / good / ((lost + 0.5) / bad)) if good and bad else None
        low, high = (min(rows_in)[0], max(rows_in)[0]) if number else (None, None)
        rows.append((number, low, high, n, lost, weight and round(weight, 9)))
    return sorted(rows)


@pytest.mark.parametrize("case", ["mixed", "all good", "equal values", "no values"])
def test_bins_equal_plain_ones(spark, case):
    rng = random.Random(5)
    values = [rng.choice([None, -3.5, 0.0, 7.0, rng.gauss(0, 40), rng.expovariate(1e-5)]) for _ in range(600)]
    outcomes = [int(rng.random() < (0.5 if (v or 0) > 5 else 0.2)) for v in values]
    if case == "all good":
        outcomes = [0] * 600
    if case == "equal values":
        values = [2.0] * 600
    if case == "no values":
        values = [None] * 600
    rows = spark.createDataFrame(list(zip(values, outcomes)), "x double, charged_off int")
    bins = evidence_bins(rows, ["x"], n_bins=8)
    found = [(*r[1:6], r[6] and round(r[6], 9)) for r in map(tuple, bins.collect())]
    assert sorted(found, key=lambda r: r[0]) == plain_bins(values, outcomes, 8)
    if case == "mixed":
        weights = {r.bin: r.weight_of_evidence for r in bins.collect()}
        later = spark.createDataFrame([(None,), (-1e9,), (1e9,)], "x double")
        assert [r.x_evidence for r in encode_by_evidence(later, bins).collect()] == [
            weights[0], weights[1], weights[max(weights)]
        ]


def test_bins_of_the_stored_loans(spark, small_tables):
    bins = training.bin_by_evidence(spark, small_tables)
    rows = bins.collect()
    assert {r.feature_name for r in rows} == set(training.NUMBER_FEATURES) and len(training.NUMBER_FEATURES) == 12
    sizes = {r.n for r in bins.groupBy("feature_name").agg(F.sum("loans").alias("n")).collect()}
    assert len(sizes) == 1 and sizes.pop() > 0
    for feature in training.NUMBER_FEATURES:
        shares = [r.charged_off / r.loans for r in sorted(rows, key=lambda r: r.bin) if r.bin and r.feature_name == feature]
        assert shares in (sorted(set(shares)), sorted(set(shares), reverse=True))


def out_of_fold(spark, rows):
    df = spark.createDataFrame(rows, "i int, fold int, job string, y int")
    fitted = fit_out_of_fold_means(df, ["job"], F.col("y"), F.col("fold"))
    return {r.i: r.job_outcome_mean for r in attach_out_of_fold_means(df, fitted, ["job"], "fold").collect()}


def test_a_fold_never_sees_its_own_outcomes(spark):
    rng = random.Random(2)
    rows = [(i, i % 3, rng.choice(["a", "A", "", None, f"rare{i}"]), rng.choice([0, 1, None])) for i in range(120)]
    means = out_of_fold(spark, rows)
    for i, fold, job, _ in rows:
        others = [y for _, f, j, y in rows if f != fold and j == job and job is not None and y is not None]
        assert means[i] == (pytest.approx(sum(others) / len(others)) if others else None)
    changed = out_of_fold(spark, [(i, f, j, 1 - y if f == 0 and y is not None else y) for i, f, j, y in rows])
    assert all(changed[i] == means[i] for i, fold, *_ in rows if fold == 0) and changed != means
