"""Stored tables: create once, replace, insert-only append by key, merge by latest version."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from martkit.plans.tables import TableStore, export_file
from martkit.session import fresh_location

SCHEMA = "k bigint, v string"


@pytest.fixture
def store(spark):
    return TableStore(spark, fresh_location(spark, "test-store"), prefix=f"t{uuid.uuid4().hex[:6]}_")


def _order(row):
    return (row[0] is not None, row[0] or 0, row[1])


def _keys(store, table="fact"):
    return sorted(((r.k, r.v) for r in store.read("marts", table).collect()), key=_order)


def test_create_if_absent_is_a_noop_on_rerun(spark, store):
    assert store.create_if_absent(spark.createDataFrame([(1, "a")], SCHEMA), "raw", "t")
    assert not store.create_if_absent(spark.createDataFrame([(2, "b")], SCHEMA), "raw", "t")
    assert [r.k for r in store.read("raw", "t").collect()] == [1]


def test_replace_and_attach_in_a_new_handle(spark, store):
    store.replace(spark.createDataFrame([(1, "a")], SCHEMA), "marts", "d")
    store.replace(spark.createDataFrame([(2, "b"), (3, "c")], SCHEMA), "marts", "d")
    again = TableStore(spark, store.root, prefix=store.prefix + "again_")
    assert "marts.d" in again.attach(["marts"])
    assert sorted(r.k for r in spark.table(again.qualified("marts", "d").replace("`", "")).collect()) == [2, 3]


@pytest.mark.parametrize(
    "before, source, after",
    [
        (None, [(1, "a"), (2, "b")], [(1, "a"), (2, "b")]),
        ([(1, "a"), (2, "b")], [(1, "a"), (2, "b")], [(1, "a"), (2, "b")]),
        ([(1, "a"), (2, "b")], [(2, "edited"), (3, "c")], [(1, "a"), (2, "b"), (3, "c")]),
        ([(1, "a")], [(4, "d"), (4, "d")], [(1, "a"), (4, "d"), (4, "d")]),
        ([(1, "a")], [(None, "n"), (5, "e")], [(1, "a"), (5, "e")]),
        ([], [(None, "n"), (5, "e")], [(None, "n"), (5, "e")]),
        ([(1, "a"), (None, "n")], [(6, "f")], [(None, "n"), (1, "a")]),
    ],
)
def test_append_new_keys_follows_not_in(spark, store, before, source, after):
    if before is not None:
        store.append_new_keys(spark.createDataFrame(before, SCHEMA), "marts", "fact", "k")
    store.append_new_keys(spark.createDataFrame(source, SCHEMA), "marts", "fact", "k")
    assert _keys(store) == sorted(after, key=_order)


MERGE_SCHEMA = "k bigint, v string, landed_at timestamp, line_no bigint"


def _at(day):
    return dt.datetime(2025, 1, day)


def test_merge_latest_is_independent_of_batching(spark):
    rows = [(1, "a", _at(1), 1), (2, "b", _at(1), 2), (1, "a2", _at(2), 1), (3, "c", _at(3), 1), (2, "b", _at(3), 5)]
    df = spark.createDataFrame(rows, MERGE_SCHEMA)
    stamp = F.lit(dt.datetime(2030, 1, 1))

    one = TableStore(spark, fresh_location(spark, "merge-one"))
    one.merge_latest(df, "marts", "cur", "k", ["landed_at", "line_no"], ["v"], stamp, buckets=4)
    split = TableStore(spark, fresh_location(spark, "merge-split"))
    for day in (1, 2, 3):
        batch = df.where(F.col("landed_at") == _at(day))
        split.merge_latest(batch, "marts", "cur", "k", ["landed_at", "line_no"], ["v"], stamp, buckets=4)
    expect = [(1, "a2"), (2, "b"), (3, "c")]
    assert sorted((r.k, r.v) for r in one.read("marts", "cur").collect()) == expect
    assert sorted((r.k, r.v) for r in split.read("marts", "cur").collect()) == expect
    assert split.merge_latest(df, "marts", "cur", "k", ["landed_at", "line_no"], ["v"], stamp, buckets=4) == 0


def test_merge_keeps_stamp_of_unchanged_rows(spark):
    store = TableStore(spark, fresh_location(spark, "merge-stamp"))
    first = spark.createDataFrame([(1, "a", _at(1), 1)], MERGE_SCHEMA)
    store.merge_latest(first, "marts", "cur", "k", ["landed_at", "line_no"], ["v"], F.lit(_at(10)))
    resend = spark.createDataFrame([(1, "a", _at(2), 1), (2, "b", _at(2), 2)], MERGE_SCHEMA)
    store.merge_latest(resend, "marts", "cur", "k", ["landed_at", "line_no"], ["v"], F.lit(_at(20)))
    stamps = {r.k: r.load_ts for r in store.read("marts", "cur").collect()}
    assert stamps == {1: _at(10), 2: _at(20)}


def test_export_csv_keeps_spaces_and_quotes(spark, tmp_path):
    df = spark.createDataFrame([(1, ' padded "quoted", text ')], "k int, v string")
    out = export_file(df, str(tmp_path / "out.csv"), single_file=True)
    back = spark.read.option("header", True).option("escape", '"').csv(out).collect()
    assert back[0].v == ' padded "quoted", text '


def test_analyses_can_read_a_stored_merged_fact(spark, data_root):
    import os

    from martkit.hospital import analyses
    from martkit.hospital.layers import Layers
    from martkit.hospital.warehouse import upsert_fact

    folder = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, fresh_location(spark, "merged-fact"))
    upsert_fact(Layers.from_folder(spark, folder), store)
    stored = Layers.from_folder(spark, folder).with_current_encounters(store.read("marts", "fact_current"))
    lazy = Layers.from_folder(spark, folder)
    a = analyses.patient_utilization(stored)
    b = analyses.patient_utilization(lazy)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_restores_a_bucket_left_retired_by_a_stop(spark):
    store = TableStore(spark, fresh_location(spark, "merge-stop"))
    rows = [(k, f"v{k}", _at(1), k) for k in range(40)]
    stamp = F.lit(_at(10))
    store.merge_latest(spark.createDataFrame(rows, MERGE_SCHEMA), "marts", "cur", "k", ["landed_at", "line_no"], ["v"], stamp, buckets=4)
    target = store.path("marts", "cur")
    bucket = sorted(d for d in store._list_dirs(target) if d.startswith("bucket="))[0]
    # A stop right after the old folder of one bucket was retired: made up for the test.
    store._retire(f"{target}/{bucket}", under="marts.cur")
    assert store.read("marts", "cur").count() < 40
    change = spark.createDataFrame([(0, "changed", _at(2), 0)], MERGE_SCHEMA)
    store.merge_latest(change, "marts", "cur", "k", ["landed_at", "line_no"], ["v"], stamp, buckets=4)
    got = {r.k: r.v for r in store.read("marts", "cur").collect()}
    assert len(got) == 40 and got[0] == "changed"


def test_stores_with_one_prefix_do_not_share_tables(spark):
    for rows in (3, 5):
        store = TableStore(spark, fresh_location(spark, "test-store"), prefix="same_")
        store.create_if_absent(spark.range(rows), "raw", "numbers")
        assert [r.id for r in spark.table(store.qualified("raw", "numbers")).orderBy("id").collect()] == list(range(rows))


def test_appended_and_merged_tables_read_the_same_by_name(spark, store):
    for upper in (4, 9):
        store.append_new_keys(spark.range(upper), "marts", "appended", "id")
        assert spark.table(store.qualified("marts", "appended")).count() == upper
    rows = spark.range(200).selectExpr("id AS k", "1 AS version", "'a' AS v")
    store.merge_latest(rows, "marts", "merged", "k", ["version"], ["v"], F.lit(_at(10)), buckets=4)
    assert spark.table(store.qualified("marts", "merged")).count() == 200
    with pytest.raises(ValueError, match="4 buckets"):
        store.merge_latest(rows, "marts", "merged", "k", ["version"], ["v"], F.lit(_at(10)), buckets=8)
    more = spark.range(100, 300).selectExpr("id AS k", "2 AS version", "'b' AS v")
    assert store.merge_latest(more, "marts", "merged", "k", ["version"], ["v"], F.lit(_at(20))) == 200
    assert spark.table(store.qualified("marts", "merged")).groupBy("v").count().orderBy("v").collect() == [("a", 100), ("b", 200)]


def test_an_export_appears_whole_or_not_at_all(spark, tmp_path):
    path = str(tmp_path / "export")
    export_file(spark.range(3), path, "parquet")
    with pytest.raises(Exception, match="made up for the test"):
        export_file(spark.range(5).select(F.raise_error(F.lit("made up for the test")).cast("string").alias("id")), path)
    assert spark.read.parquet(path).count() == 3
    export_file(spark.range(4), path, "parquet")
    assert spark.read.parquet(path).count() == 4


def test_each_bucket_is_written_by_a_task_of_its_own(spark, store):
    rows = spark.range(500).selectExpr("id AS k", "1 AS version", "'a' AS v")
    store.merge_latest(rows, "marts", "dealt", "k", ["version"], ["v"], F.lit(_at(10)), buckets=12)
    files = store.read("marts", "dealt").inputFiles()
    tasks = {name.rsplit("/", 1)[1].split("-")[1] for name in files}
    assert len(files) == len(tasks) == 12
