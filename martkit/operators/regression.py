"""Logistic regression by maximum likelihood, with standard errors that allow for repeated subjects.

Rows with equal terms and outcome are counted first, so that each Newton step reads patterns instead of rows.
Tasks add up the few numbers that a step needs; only these reach the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.session import shared_dir

# Sums are made in Python workers; this module's code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_STEPS = 50
TOLERANCE = 1e-10


def _summed(df: DataFrame, size: int, numbers: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``numbers`` gives for each batch of them: ``size`` values."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            total += numbers(batch.to_numpy(float)).ravel()
        yield pd.DataFrame({"at": np.arange(size), "value": total})

    parts = df.mapInPandas(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    result = np.zeros(size)
    for row in parts.collect():
        result[row["at"]] = row["value"]
    return result


def _chance(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(terms @ weights, -700, 700)))


def logistic_odds(rows: DataFrame, terms: dict[str, Column], outcome: Column, subject: Column) -> DataFrame:
    """Odds ratios of ``outcome`` (a boolean) for each of ``terms`` (numbers), with 95 % limits.

    Rows of one ``subject`` may depend on each other: the errors come from scores summed per subject (the
    sandwich estimate, without small-sample correction). Returns ``term``, ``odds_ratio``, ``low_95`` and ``high_95``.
    All three are null for a term that the others determine, such as one that never varies, and for every term if
    there are no rows or one outcome only. ``terms``, ``outcome`` and ``subject`` must not be null.
    """
    spark, names, size = rows.sparkSession, list(terms), len(terms)
    shared_dir(spark)
    columns = [F.struct(*[c.cast("double").alias(n) for n, c in terms.items()]).alias("terms"), outcome.cast("double").alias("y")]
    data = rows.select(*columns, subject.alias("subject")).checkpoint()
    patterns = data.groupBy("terms", "y").agg(F.count(F.lit(1)).cast("double").alias("n")).select("terms.*", "y", "n").checkpoint()

    def slope_and_curve(weights: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        def numbers(batch: np.ndarray) -> np.ndarray:
            x, y, n = batch[:, :size], batch[:, size], batch[:, size + 1]
            chance = _chance(x, weights)
            return np.concatenate([((y - chance) * n) @ x, ((x * (chance * (1 - chance) * n)[:, None]).T @ x).ravel()])

        return numbers

    weights, inverse, known = np.zeros(size), np.zeros((size, size)), np.zeros(size, bool)
    outcomes = patterns.agg(F.min("y"), F.max("y")).first()
    if outcomes[0] != outcomes[1]:
        for _ in range(MOST_STEPS):
            sums = _summed(patterns, size + size * size, slope_and_curve(weights))
            slope, curve = sums[:size], sums[size:].reshape(size, size)
            if not known.any():
                known = _independent(curve)
            inverse[np.ix_(known, known)] = np.linalg.pinv(curve[np.ix_(known, known)])
            step = inverse @ slope
            weights = weights + step
            if np.abs(step).max() < TOLERANCE:
                break

    residual = F.col("y") - 1 / (1 + F.exp(-sum((F.col(f"terms.{n}") * float(w) for n, w in zip(names, weights)), F.lit(0.0))))
    scores = data.withColumn("residual", residual).groupBy("subject").agg(
        *[F.sum(F.col("residual") * F.col(f"terms.{n}")).alias(n) for n in names]
    )
    spread = _summed(scores.select(*names), size * size, lambda s: s.T @ s).reshape(size, size)
    errors = np.sqrt(np.diag(inverse @ spread @ inverse))
    limits = [
        (name, *(np.exp(w + k * 1.96 * e).item() if k_known else None for k in (0, -1, 1)))
        for name, w, e, k_known in zip(names, weights, errors, known)
    ]
    return spark.createDataFrame(limits, "term string, odds_ratio double, low_95 double, high_95 double")


def _independent(curve: np.ndarray) -> np.ndarray:
    """Which terms are not determined by those before them."""
    scale = np.sqrt(np.diag(curve))
    kept: list[int] = []
    for i in np.flatnonzero(scale > 0):
        tried = [*kept, i]
        if np.linalg.matrix_rank(curve[np.ix_(tried, tried)] / np.outer(scale[tried], scale[tried]), tol=1e-9) == len(tried):
            kept = tried
    return np.isin(np.arange(len(curve)), kept)
