"""Hard negatives equal those of a search through all pairs, on small odd inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, key string, rank string"


def brute_force(rows):
    whole = [
        (i, np.array([int(np.floor(256 * np.float64(np.float32(x)))) for x in v] + [0] * (8 - len(v))), label)
        for i, v, label, *_ in rows
        if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)
    ]
    found = []
    for anchor, vector, label in whole:
        if anchor % 5 == 0:
            scored = sorted((-int(v @ vector), i, other == label) for i, v, other in whole if i != anchor)
            for positive, p, _ in [row for row in scored if row[2]][:5]:
                fit = [(-s, i) for s, i, same in scored if not same and 50 * -positive <= 100 * -s <= 95 * -positive][:3]
                found += [(anchor, p, rank, i, -positive, s) for rank, (s, i) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_matches_all_pairs(spark, spread, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 30)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 8))
    vectors = [(centres[i % 6] + spread * random.normal(size=8)).tolist() for i in range(300)]
    rows = [(i, v, int(random.integers(4)), "x", "y") for i, v in enumerate(vectors)]
    rows += [(300 + i, vectors[0], i % 2, "x", "y") for i in range(60)]  # many rows with one vector
    rows += [
        (400, None, 1, "x", "y"), (405, vectors[1], None, "x", "y"), (None, vectors[1], 1, "x", "y"),
        (410, [float("nan")] * 8, 1, "x", "y"), (415, [float("inf")] * 8, 1, "x", "y"), (420, [None] * 8, 1, "x", "y"),
        (425, [], 1, "x", "y"), (430, [1.0, 2.0], 1, "x", "y"), (435, [0.0] * 8, 2, "x", "y"),
    ]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = negatives.hard_negatives(spark, frame, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(row) for row in found.collect()) == brute_force(rows)


def test_cells_never_hide_a_better_row():
    random = np.random.default_rng(4)
    vectors = np.floor(random.normal(size=(500, 8)) * 100)
    books = [negatives.fit_codebook(vectors[:100, :4]), negatives.fit_codebook(vectors[:100, 4:])]
    index = negatives.MultiIndex(np.arange(500), np.zeros(500, int), vectors, books)
    cells = list(index.cells(vectors[7]))
    assert sum(last - first for _, first, last in cells) == 500
    assert [bound for bound, *_ in cells] == sorted((bound for bound, *_ in cells), reverse=True)
    assert all((index.vectors[first:last] @ vectors[7] <= bound).all() for bound, first, last in cells)


def test_no_rows_and_no_anchors(spark):
    assert negatives.hard_negatives(spark, spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []
    rows = spark.createDataFrame([(1, [1.0], 1, "x", "y"), (2, [1.0], 2, "x", "y")], SCHEMA)
    assert negatives.hard_negatives(spark, rows, F.col("vec_id") % 5 == 0).collect() == []
