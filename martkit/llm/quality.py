"""Text quality from pairwise preferences (Bradley-Terry).

Labelled documents give preference pairs: a good document against a bad one. The score is a
weighted sum of text features whose difference predicts the preferred side, fitted by logistic
loss. A quantile of the scores then sets the threshold, so that as many labelled documents
fall below it as are labelled bad.

Scores depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.workers import Shared, map_rows
from martkit.session import shared_dir

# Most labelled documents used for training, and opponents drawn for each of them.
TRAINING_DOCUMENTS = 20_000
OPPONENTS = 8
# The score that the threshold is moved to.
ACCEPTED_SCORE = 0.3

# Byte classes whose shares are features.
_CLASSES = [
    bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58)), b".,;:", b"!?", b"|", b"#$%&*<>@^~=+\\/_{}[]",
    b"\"'()-`", b"\n", bytes(range(128, 256)),
]
FEATURES = 2 * len(_CLASSES) + 7


def text_features(text: str | None) -> np.ndarray:
    """Shares of character classes, word lengths, and how often words, neighbours and lines repeat."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = np.array([counts[list(c)].sum() for c in _CLASSES]) / max(1, len(data))
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    echoes = sum(map(bytes.__eq__, words, words[1:])) / n
    return np.concatenate([
        shares,
        np.sqrt(shares),  # a small share of an unusual class says more than the same step later
        [
            min(np.log1p(len(words)), 7.0),
            1 / n,
            min(sum(map(len, words)) / n, 20) / 20,
            echoes,
            echoes**0.5,
            len(set(words)) / n**0.9,
            1 - len(set(lines)) / len(lines),
        ],
    ])


@dataclass(frozen=True)
class PreferenceModel:
    """Feature weights, and the raw score of the threshold."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.scale, -8, 8) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the threshold is at ``ACCEPTED_SCORE``."""
        odds = self.raw(features) - self.threshold + np.log(ACCEPTED_SCORE / (1 - ACCEPTED_SCORE))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_preferences(features: np.ndarray, good: np.ndarray, seed: int = 0) -> PreferenceModel:
    """Fit the weights on pairs of a good and a bad document, by Newton steps with a small penalty.

    Every document meets ``OPPONENTS`` random ones of the other class. With one class only,
    there are no preferences: all documents then score alike, on that class's side.
    """
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    flat = PreferenceModel(centre, scale, np.zeros(features.shape[1]), 1.0 if not good.any() else -1.0)
    if good.all() or not good.any():
        return flat
    rows = np.clip((features - centre) / scale, -8, 8)
    random = np.random.default_rng(seed)
    above, below = np.flatnonzero(good), np.flatnonzero(~good)
    winners = np.concatenate([np.repeat(above, OPPONENTS), random.choice(above, len(below) * OPPONENTS)])
    losers = np.concatenate([random.choice(below, len(above) * OPPONENTS), np.repeat(below, OPPONENTS)])
    margins, weights = rows[winners] - rows[losers], np.zeros(rows.shape[1])
    penalty = 1e-3 * len(margins)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(margins @ weights, -30, 30)))
        slope = margins.T @ (1 - chance) - penalty * weights
        curve = (margins * (chance * (1 - chance))[:, None]).T @ margins + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    # Between the last document below the quantile and the first above it.
    ranked = np.sort(rows @ weights)
    threshold = (ranked[len(below) - 1] + ranked[len(below)]) / 2
    return PreferenceModel(centre, scale, weights, float(threshold))


def _at_rank(scores: DataFrame, rank: int) -> float:
    """The value of ``raw`` that has ``rank`` smaller ones before it, by counting in ever narrower ranges."""
    low, high = scores.agg(F.min("raw"), F.max("raw")).first()
    while low < high:
        part = F.floor((F.col("raw") - low) / (high - low) * 1000)
        counts = scores.where(F.col("raw").between(low, high)).groupBy(part.alias("part")).agg(
            F.count(F.lit(1)).alias("n"), F.min("raw").alias("low"), F.max("raw").alias("high")
        )
        for row in sorted(counts.collect(), key=lambda row: row.part):
            if rank < row.n:
                low, high = row.low, row.high
                break
            rank -= row.n
    return low


def _threshold(documents: DataFrame, labels: DataFrame, model: PreferenceModel) -> float:
    """The raw score that as many of the labelled documents fall below as are labelled bad."""
    shared = Shared(documents.sparkSession, "quality model", vars(model), lambda fields: PreferenceModel(**fields))

    def run(batch) -> dict:
        features = np.array([text_features(t) for t in batch.column(1).to_pylist()])
        return {"doc_id": batch.column(0), "raw": shared.get().raw(features)}

    # Texts are scored where they are read, so that only ids and scores move to their labels.
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared_dir(documents.sparkSession)
    scored = map_rows(documents.select("doc_id", "text"), run, f"doc_id {kind}, raw double")
    scores = scored.join(labels, "doc_id").select("quality", "raw").checkpoint()
    bad = scores.where("quality != 1").count()
    return (_at_rank(scores, bad - 1) + _at_rank(scores, bad)) / 2


def train_quality(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> PreferenceModel:
    """Fit the weights on at most ``most`` labelled documents, and the threshold on all of them.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).
    Rows with a null id or label are ignored. Without labels, every document is accepted. Beyond ``most``, labels are chosen by a hash of the id.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(
        "doc_id", F.col("quality").cast("int").alias("quality")
    )
    chosen = known.orderBy(F.xxhash64("doc_id"), "quality").limit(most)
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def run(batch) -> dict:
        return {"good": batch.column(0), "features": [text_features(t) for t in batch.column(1).to_pylist()]}

    rows = map_rows(labelled, run, "good int, features array<double>").collect()
    if not rows:
        return PreferenceModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), -1.0)
    rows.sort(key=lambda row: (row.good, row.features))
    model = fit_preferences(np.array([r.features for r in rows]), np.array([r.good == 1 for r in rows]))
    if not model.weights.any() or known.limit(most + 1).count() <= most:
        return model
    return replace(model, threshold=_threshold(documents, known, model))


def quality_score(spark: SparkSession, model: PreferenceModel) -> Callable[[Column], Column]:
    """A column function: the quality score of a text, from 0 to 1. Null texts count as empty."""
    shared = Shared(spark, "quality model", vars(model), lambda fields: PreferenceModel(**fields))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.get().score(np.array([text_features(t) for t in texts]).reshape(-1, FEATURES)))

    return score
