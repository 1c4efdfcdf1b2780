"""Bounded-memory summaries against exact answers."""

import math
import os
import random
from collections import Counter

from martkit.hospital import analyses
from martkit.hospital.layers import Layers
from martkit.operators.sketches import approx_distinct, heavy_hitters


def test_heavy_hitters_error_bound(spark):
    rng = random.Random(7)
    values = [f"id{int(rng.paretovariate(1.2)) % 500}" for _ in range(40000)] + ["hot"] * 13000
    df = spark.createDataFrame([(v,) for v in values], "diagnosis_id string").repartition(8)
    capacity = 50
    got = {r.diagnosis_id: r["count"] for r in heavy_hitters(df, "diagnosis_id", capacity).collect()}
    exact = Counter(values)
    bound = len(values) / (capacity + 1)
    for key, n in exact.items():
        assert got.get(key, 0) <= n
        assert n - got.get(key, 0) <= bound
    assert got["hot"] >= 13000 - bound


def test_approx_distinct_is_exact_for_small_groups(spark):
    rows = [(g, p) for g in range(30) for p in range(g * 3 + 1)] + [(0, None)]
    df = spark.createDataFrame(rows, "g int, p bigint")
    got = {r.g: r.n for r in df.groupBy("g").agg(approx_distinct("p").alias("n")).collect()}
    assert got == {g: g * 3 + 1 for g in range(30)}


def test_top_diagnoses_and_percentiles_within_bounds(spark, data_root):
    layers = Layers.from_folder(spark, os.path.join(data_root, "sf0.001"))
    slots = layers.current_slot_ids(distinct_per_encounter=False)
    exact = Counter(r.diagnosis_id for r in slots.collect())
    total = sum(exact.values())
    top = analyses.approx_top_diagnoses(layers).collect()
    assert len(top) == min(20, len(exact))
    for r in top:
        assert abs(r.rows_approx - exact[r.diagnosis_id]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    reported = {r.diagnosis_id for r in top}
    assert all(k in reported for k, n in exact.items() if n > twentieth + 0.002 * total)

    stays = {}
    for r in layers.current_slot_ids(carry=("time_in_hospital",)).collect():
        if r.time_in_hospital is not None:
            stays.setdefault(r.diagnosis_id, []).append(r.time_in_hospital)
    for r in analyses.approx_stay_percentiles_by_diagnosis(layers).collect():
        values = sorted(stays[r.diagnosis_id])
        n = len(values)
        assert r.stays == n
        for q, got in ((0.5, r.p50_stay), (0.9, r.p90_stay)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1
