"""The stored history of encounters: the same however files arrive, and equal to the merged fact at any moment."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.hospital import history, warehouse
from martkit.hospital.layers import Layers
from martkit.hospital.schema import STAGED_TYPES
from martkit.plans import tables
from martkit.plans.tables import TableStore
from martkit.session import fresh_location


def store(spark):
    return TableStore(spark, fresh_location(spark, "test-history"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def staged(spark, versions):
    """Made-up lines: (encounter, day, file, stay), all other columns null."""
    base = spark.createDataFrame(
        [(e, dt.datetime(2025, 1, day), f"{file}.csv", 2, stay) for e, day, file, stay in versions],
        "encounter_id bigint, landed_at timestamp, source_file string, line_no bigint, time_in_hospital int",
    )
    types = STAGED_TYPES
    return base.select(*[F.lit(None).cast(t).alias(c) for c, t in types.items() if c not in base.columns], "*")


def intervals(df):
    return [(r.encounter_id, r.time_in_hospital, r.valid_from.day, r.valid_to and r.valid_to.day) for r in df.collect()]


VERSIONS = [
    (1, 1, "a", 3), (1, 2, "b", 3), (1, 3, "c", 4), (1, 5, "e", 3),  # unchanged, changed, and back
    (2, 2, "b", 7), (2, 2, "c", 8),  # two files of one moment: the larger name counts
    (3, 4, "a", 5), (3, 6, "a", 6), (3, 6, "b", 5),  # the later file of the moment takes the change back
    (4, 1, "a", None), (4, 2, "b", None), (4, 3, "c", 0),
]
EXPECTED = [(1, 3, 1, 3), (1, 3, 5, None), (1, 4, 3, 5), (2, 8, 2, None), (3, 5, 4, None), (4, None, 1, 3), (4, 0, 3, None)]


@pytest.mark.parametrize("order", [range(12), reversed(range(12)), [4, 0, 8, 2, 2, 11, 6, 1, 10, 3, 7, 9, 5, 0]])
def test_arrival_order_and_repeats_change_nothing(spark, order):
    at = store(spark)
    taken = [VERSIONS[i] for i in order]
    for part in (taken[:4], taken[4:7], taken[7:], taken[:2]):
        history.extend_history(staged(spark, part), at)
    assert sorted(intervals(history.read_history(at)), key=repr) == sorted(EXPECTED, key=repr)


def test_equals_the_merged_fact_at_any_moment(spark, smallest):
    layers = Layers.from_folder(spark, smallest)
    at = store(spark)
    history.extend_history(layers.staged_lines_with_copies, at)
    whole = history.read_history(at)
    for day in ("2025-06-15", "2026-01-01", "2026-08-01"):
        moment = F.lit(day).cast("timestamp")
        then = whole.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
        landed = Layers(layers.encounter_lines.where(F.col("landed_at") <= moment), layers.lookup_lines, layers.code_lines)
        fact = warehouse.upsert_fact(landed, store(spark)).drop("load_ts")
        assert rows(then.drop("valid_from", "valid_to")) == rows(fact)


def test_tables_grow_into_more_buckets(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_BUCKET", 100)
    at = store(spark)
    stamp = F.lit(dt.datetime(2030, 1, 1))
    for low, high, version in ((0, 10, 1), (5, 1000, 2), (0, 1000, 3)):
        numbers = spark.range(low, high).selectExpr("id AS k", f"{version} AS version", f"'{version}' AS v")
        at.merge_latest(numbers, "marts", "grown", "k", ["version"], ["v"], stamp)
    stored = at.read("marts", "grown")
    assert stored.count() == stored.select("k").distinct().count() == stored.where("version = 3").count() == 1000
    assert at._bucket_count("marts", "grown") > 5


def test_table_retired_by_a_stop_is_put_back(spark):
    at = store(spark)
    history.extend_history(staged(spark, VERSIONS[:6]), at)
    # A stop after the old table was moved aside to be written anew: made up for the test.
    at._retire(at.path("marts", history.TABLE), under=f"marts.{history.TABLE}.whole")
    history.extend_history(staged(spark, VERSIONS[6:]), at)
    assert sorted(intervals(history.read_history(at)), key=repr) == sorted(EXPECTED, key=repr)
