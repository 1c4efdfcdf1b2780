"""Odds ratios and their limits against a plain version, whatever the partitioning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.operators.regression import logistic_odds

SCHEMA = "who int, a double, b double, y boolean"


def made_up(size=600, seed=2):
    random = np.random.default_rng(seed)
    a, b, who = random.integers(0, 2, size), random.normal(size=size).round(1), random.integers(0, 80, size)
    y = random.random(size) < 1 / (1 + np.exp(1 - a + 0.5 * b))
    return [(int(w), float(p), float(q), bool(r)) for w, p, q, r in zip(who, a, b, y)]


def plain(rows):
    who, x, y = [r[0] for r in rows], np.array([(1, r[1], r[2]) for r in rows]), np.array([r[3] for r in rows], float)
    weights = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        inverse = np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)
        weights += inverse @ x.T @ (y - p)
    scores = np.array([sum(((y[i] - p[i]) * x[i] for i in range(len(y)) if who[i] == w), np.zeros(3)) for w in set(who)])
    errors = np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse))
    return np.exp([weights, weights - 1.96 * errors, weights + 1.96 * errors]).T


def odds(frame, **more):
    terms = {"intercept": F.lit(1), "a": F.col("a"), "b": F.col("b"), **more}
    return [tuple(row)[1:] for row in logistic_odds(frame, terms, F.col("y"), F.col("who")).collect()]


@pytest.mark.parametrize("partitions", [1, 7])
def test_matches_a_plain_version(spark, partitions):
    rows = made_up()
    found = odds(spark.createDataFrame(rows, SCHEMA).repartition(partitions))
    assert np.allclose(found, plain(rows), rtol=1e-8)


def test_terms_that_others_determine_have_no_odds(spark):
    rows = made_up()
    found = odds(spark.createDataFrame(rows, SCHEMA), never=F.lit(0), twice=2 * F.col("a"))
    assert found[3:] == [(None, None, None)] * 2 and np.allclose(found[:3], plain(rows), rtol=1e-8)


def test_one_outcome_or_no_rows(spark):
    assert odds(spark.createDataFrame([(1, 0.0, 1.0, True)] * 3, SCHEMA)) == [(None, None, None)] * 3
    assert odds(spark.createDataFrame([], SCHEMA)) == [(None, None, None)] * 3
