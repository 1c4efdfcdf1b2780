"""Shaping and quality operators on small rows built here, odd rows included."""

from pyspark.sql import functions as F

from martkit.operators import (
    check_not_null,
    check_relationship,
    check_unique,
    first_per_key,
    forward_fill,
    latest_per_key,
    unpivot_slots,
)
from martkit.operators.quality import Check, quality_report


def test_forward_fill_stays_within_each_file(spark):
    rows = [("a", 1, None), ("a", 2, "s1"), ("a", 3, None), ("b", 1, None), ("b", 2, "s2"), ("b", 3, None), ("a", 4, "s3")]
    df = spark.createDataFrame(rows, "f string, n int, h string")
    got = {(r.f, r.n): r.h for r in forward_fill(df, "h", ["n"], ["f"]).collect()}
    assert got == {("a", 1): None, ("a", 2): "s1", ("a", 3): "s1", ("a", 4): "s3",
                   ("b", 1): None, ("b", 2): "s2", ("b", 3): "s2"}


def test_first_and_latest_per_key_with_a_hot_key(spark):
    hot = [("hot", i, f"v{i}") for i in range(20000)]
    df = spark.createDataFrame(hot + [("cold", 5, "c5"), ("cold", 2, "c2"), (None, 1, "n1")], "k string, o int, v string")
    first = {r.k: r.v for r in first_per_key(df, ["k"], ["o"]).collect()}
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], ["o"]).collect()}
    assert first == {"hot": "v0", "cold": "c2", None: "n1"}
    assert latest == {"hot": "v19999", "cold": "c5", None: "n1"}


def test_unpivot_slots_drops_nulls_and_keeps_repeats(spark):
    df = spark.createDataFrame([(1, "x", "x", None), (2, None, None, None), (3, "y", None, "z")], "id int, a string, b string, c string")
    got = sorted(tuple(r) for r in unpivot_slots(df, ["id"], ["a", "b", "c"], "v").collect())
    assert got == [(1, "x"), (1, "x"), (3, "y"), (3, "z")]


def test_checks_on_clean_and_broken_data(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id int")
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "pid int")
    assert check_not_null(parent, "id").count() == 1
    assert [tuple(r) for r in check_unique(parent, "id").collect()] == [(2, 2)]
    assert check_relationship(child, "pid", parent, "id").count() == 2
    clean = spark.createDataFrame([(1,), (2,)], "id int")
    checks = [
        Check("parent", "id", "not_null"),
        Check("parent", "id", "unique"),
        Check("child", "pid", "relationships", "parent", "id"),
        Check("clean", "id", "not_null"),
        Check("clean", "id", "unique"),
        Check("child", "pid", "relationships", "clean", "id"),
    ]
    tables = {"parent": parent, "child": child, "clean": clean}
    for small in ((), ("parent", "clean")):
        report = {(r.table_name, r.column_name, r.check_name, r.failures, r.passed)
                  for r in quality_report(tables, checks, small_tables=small).collect()}
        assert report == {
            ("parent", "id", "not_null", 1, False),
            ("parent", "id", "unique", 1, False),
            ("child", "pid", "relationships", 2, False),
            ("clean", "id", "not_null", 0, True),
            ("clean", "id", "unique", 0, True),
            ("child", "pid", "relationships", 2, False),
        }
