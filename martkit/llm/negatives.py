"""Hard negatives for contrastive training: near an anchor, but of another label.

For each anchor, the best rows of its own label are its positives. Negatives of a positive are the rows of
other labels that score highest among those scoring between given shares of the positive: close enough
to teach something, far enough not to be unlabelled positives. Scores are integer inner products.

The search uses an inverted multi-index. Vectors are cut into two halves, and each half has a
codebook; a pair of codes is a cell. No row of a cell can score higher with an anchor than the sum of two
half scores: each that of the code itself plus the length of the anchor's half times the radius around the code.
A heap walks the cells by falling sums, and stops once no cell ahead can change the result. So
results are exact, whatever the codebooks.

Anchors are taken in parts of bounded size, each of which all tasks search for in their own rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.workers import Shared, fold_rows
from martkit.session import fresh_location

# Components are rounded down to this part of one.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# Least and greatest score of a negative, in percent of its positive's.
WINDOW = (50, 95)
CODES = 16
# Most rows that the codebooks are fitted on. All rows are indexed.
CODEBOOK_ROWS = 5_000
ANCHORS_AT_ONCE = 10_000
# Rows of neighbouring cells that are scored together.
ROWS_AT_ONCE = 512


def _nearest(codes: np.ndarray, halves: np.ndarray) -> np.ndarray:
    return np.argmin((codes**2).sum(axis=1) - 2 * halves @ codes.T, axis=1)


def fit_codebook(halves: np.ndarray, codes: int = CODES, rounds: int = 10) -> np.ndarray:
    """Centres of ``codes`` groups of half vectors, by k-means from evenly spread rows."""
    centres = halves[np.linspace(0, len(halves) - 1, min(codes, len(halves))).astype(int)]
    for _ in range(rounds):
        group = _nearest(centres, halves)
        centres = np.array([halves[group == k].mean(axis=0) if (group == k).any() else c for k, c in enumerate(centres)])
    return centres


class MultiIndex:
    """Some rows, sorted by cell."""

    def __init__(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.cut = codebooks[0].shape[1]
        halves = vectors[:, : self.cut], vectors[:, self.cut :]
        codes = [_nearest(book, half) for book, half in zip(codebooks, halves)]
        self.used, self.radii = [], []
        for k, (book, half) in enumerate(zip(codebooks, halves)):
            used, codes[k] = np.unique(codes[k], return_inverse=True)
            radii = np.zeros(len(used))
            np.maximum.at(radii, codes[k], np.sqrt(((half - book[used][codes[k]]) ** 2).sum(axis=1)))
            self.used.append(book[used])
            self.radii.append(radii)
        width = len(self.used[1])
        cell = codes[0] * width + codes[1]
        order = np.argsort(cell, kind="stable")
        self.keys, self.labels, self.vectors = keys[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(self.used[0]) * width + 1)).tolist()

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """All cells by falling bound on their rows' scores: the bound, the first row, and the row after the last."""
        orders, bounds = [], []
        for codes, radii, half in zip(self.used, self.radii, (anchor[: self.cut], anchor[self.cut :])):
            bound = codes @ half + np.sqrt(half @ half) * radii
            orders.append(np.argsort(-bound).tolist())
            bounds.append(np.sort(bound)[::-1].tolist())
        (rows, columns), (high, low), width = orders, bounds, len(self.radii[1])
        heap = [(-high[0] - low[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = rows[i] * width + columns[j]
            # Scores are whole numbers, so half of one covers rounding errors.
            yield 0.5 - bound * (1 + 1e-9), self.starts[cell], self.starts[cell + 1]
            if j + 1 < len(columns):
                heapq.heappush(heap, (-high[i] - low[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (-high[i + 1] - low[0], i + 1, 0))


class _Best:
    """The best rows that score within a window, ties by smaller key."""

    def __init__(self, most: int, least: float = -np.inf, greatest: float = np.inf):
        self.most, self.needed, self.greatest = most, least, greatest
        self.scores, self.keys = np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        fit = np.flatnonzero((scores >= self.needed) & (scores <= self.greatest))
        if len(fit):
            scores, keys = np.concatenate([self.scores, scores[fit]]), np.concatenate([self.keys, keys[fit]])
            order = np.lexsort([keys, -scores])[: self.most]
            self.scores, self.keys = scores[order], keys[order]
            if len(order) == self.most:
                self.needed = self.scores[-1]


class _Search:
    """Searches the rows of a task for each anchor's best, batch by batch.

    Anchors have a key, a label, a vector, and the windows to search: none for positives, or the positives'
    keys and scores.
    """

    def __init__(self, anchors: dict, codebooks: list[np.ndarray]):
        self.anchors, self.codebooks = anchors, codebooks
        self.same = "positives" not in anchors
        if self.same:
            self.best = [[_Best(POSITIVES)] for _ in anchors["keys"]]
        else:
            low, high = WINDOW
            self.best = [
                [_Best(NEGATIVES, -(-low * score // 100), high * score // 100) for _, score in positives]
                for positives in anchors["positives"]
            ]

    def add(self, batch: pa.RecordBatch) -> None:
        keys, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        vectors = batch.column(2).flatten().to_numpy().reshape(len(keys), -1).astype(float)
        index = MultiIndex(keys, labels, vectors, self.codebooks)
        for key, label, vector, best in zip(self.anchors["keys"], self.anchors["labels"], self.anchors["vectors"], self.best):
            best = [b for b in best if b.needed <= b.greatest]
            if best:
                self._visit(index, key, label, vector, best)

    def _visit(self, index: MultiIndex, key: int, label: int, vector: np.ndarray, best: list[_Best]) -> None:
        def score() -> None:
            rows = np.concatenate([np.arange(a, b) for a, b in waiting])
            fit = (index.labels[rows] == label) & (index.keys[rows] != key) if self.same else index.labels[rows] != label
            rows = rows[fit]
            scores = index.vectors[rows] @ vector
            for b in best:
                b.add(scores, index.keys[rows])

        waiting, size = [], 0
        for bound, first, last in index.cells(vector):
            if bound < min(b.needed for b in best):
                break
            if first < last:
                waiting.append((first, last))
                size += last - first
            if size >= ROWS_AT_ONCE:
                score()
                waiting, size = [], 0
        if waiting:
            score()

    def result(self) -> dict:
        columns = {"anchor": [], "positive": [], "positive_score": [], "key": [], "score": []}
        for i, (anchor, best) in enumerate(zip(self.anchors["keys"], self.best)):
            for k, b in enumerate(best):
                positive, score = (None, None) if self.same else self.anchors["positives"][i][k]
                found = [anchor] * len(b.keys), [positive] * len(b.keys), [score] * len(b.keys), b.keys.tolist(), map(int, b.scores)
                for column, values in zip(columns.values(), found):
                    column.extend(values)
        return columns


_FOUND = "anchor bigint, positive bigint, positive_score bigint, key bigint, score bigint"
_RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _whole_vectors(rows: DataFrame, anchors: Column, key: str, label: str, vector: str) -> DataFrame:
    """``key``, ``label``, whole-numbered ``vector`` and ``is_anchor`` of the rows that are complete and finite."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    complete = F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()
    return rows.where(complete & finite).select(
        F.col(key).cast("bigint").alias("key"),
        F.col(label).cast("bigint").alias("label"),
        F.transform(numbers, lambda x: F.floor(x * SCALE)).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
    )


def _found(spark: SparkSession, rows: DataFrame, anchors: dict, codebooks: list[np.ndarray], groups: list[str], most: int) -> DataFrame:
    """The best rows for each anchor, or for each of its positives, with their ``rank`` from 1."""
    shared = Shared(spark, "anchors", (anchors, codebooks), lambda value: value)
    found = fold_rows(rows, lambda: _Search(*shared.get()), _FOUND)
    order = Window.partitionBy(*groups).orderBy(F.col("score").desc(), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    spark: SparkSession, rows: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding"
) -> DataFrame:
    """Up to ``NEGATIVES`` hard negatives for each of the ``POSITIVES`` best positives of each anchor.

    ``anchors`` says which rows are anchors. Keys and labels are whole numbers. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``, higher scores first and ties
    by smaller key. Rows with a null key, label or vector, or a null or infinite component, take no part.
    Shorter vectors count as ending in zeros. Rows that share a key are not each other's positives, and only one
    of them, the smallest, is an anchor. Scores are exact below 2**53.
    """
    work = fresh_location(spark, "negatives")
    _whole_vectors(rows, anchors, key, label, vector).write.parquet(f"{work}/rows")
    stored = spark.read.parquet(f"{work}/rows")
    size, n_anchors = stored.agg(F.max(F.size("vector")), F.count_if(F.col("is_anchor"))).first()
    if not n_anchors:
        return spark.createDataFrame([], _RESULT)
    stored = stored.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(size) - F.size("vector"))))
    searched = stored.select("key", "label", "vector")
    sample = searched.orderBy(F.xxhash64("key"), "vector").limit(CODEBOOK_ROWS).select("vector").collect()
    sample = np.array([row.vector for row in sample], float)
    codebooks = [fit_codebook(half) for half in (sample[:, : size // 2], sample[:, size // 2 :])]

    parts = 1 + n_anchors // ANCHORS_AT_ONCE
    for part in range(parts):
        taken = stored.where(F.col("is_anchor") & (F.pmod(F.xxhash64("key"), F.lit(parts)) == part))
        taken = taken.groupBy("key").agg(F.min(F.struct("label", "vector")).alias("row")).collect()
        anchors = {
            "keys": [r.key for r in taken],
            "labels": [r.row.label for r in taken],
            "vectors": np.array([r.row.vector for r in taken], float),
        }
        positives = {key: [] for key in anchors["keys"]}
        for row in _found(spark, searched, anchors, codebooks, ["anchor"], POSITIVES).collect():
            positives[row.anchor].append((row.key, row.score))
        anchors["positives"] = list(positives.values())
        found = _found(spark, searched, anchors, codebooks, ["anchor", "positive"], NEGATIVES)
        found.select(
            F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("key").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ).write.parquet(f"{work}/found/part={part}")
    return spark.read.schema(_RESULT).parquet(*[f"{work}/found/part={part}" for part in range(parts)])
