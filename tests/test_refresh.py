"""A stored warehouse that is refreshed as files land, also from another session's handle."""

import pytest
from pyspark.sql import functions as F

from martkit.hospital import jobs, warehouse
from martkit.hospital.layers import Layers
from martkit.plans.tables import TableStore
from martkit.session import fresh_location


def counts(df):
    return {r.table_name: r[-1] for r in df.collect()}


def content(store, namespace, table, columns=None):
    df = store.read(namespace, table)
    return sorted((tuple(r) for r in df.select(*(columns or sorted(df.columns))).collect()), key=repr)


def test_refresh_equals_a_full_build_but_for_the_fact(spark, smallest):
    location = fresh_location(spark, "test-refresh")
    grown = {r.table_name: (r.rows_before, r.rows_after) for r in jobs.warehouse_refresh(spark, smallest, location=location).collect()}
    full = fresh_location(spark, "test-full")
    expected = counts(jobs.warehouse_build(spark, smallest, full))
    assert set(grown) == set(expected)
    for name, (before, after) in grown.items():
        assert before <= after
        if name not in ("fact_patient_visits", "export_diabetes_stats"):
            assert after == expected[name]
    refreshed, built = TableStore(spark, location, "a_"), TableStore(spark, full, "b_")
    for namespace, table in warehouse.STORED_TABLES[:9]:
        assert content(refreshed, namespace, table) == content(built, namespace, table)

    fact = content(refreshed, "marts", "fact_patient_visits")
    again = {r.table_name: (r.rows_before, r.rows_after) for r in jobs.refresh_warehouse(spark, smallest, location).collect()}
    assert again == {name: (after, after) for name, (_, after) in grown.items()}
    assert content(refreshed, "marts", "fact_patient_visits") == fact


def test_first_refresh_builds(spark, smallest):
    grown = jobs.refresh_warehouse(spark, smallest, fresh_location(spark, "test-refresh")).collect()
    assert len(grown) == 12 and all(r.rows_before == 0 for r in grown)


def test_fact_looks_only_at_new_loads(spark, smallest, monkeypatch):
    location = fresh_location(spark, "test-fact-loads")
    store = TableStore(spark, location)
    layers = Layers.from_folder(spark, smallest)
    cutoff = F.col("landed_at") < F.lit(jobs.DEFAULT_CUTOFF).cast("timestamp")
    earlier = Layers(layers.encounter_lines.where(cutoff), layers.lookup_lines, layers.code_lines)
    looked_at = []
    append = TableStore.append_new_keys

    def counted(self, df, *args):
        looked_at.append(df.count())
        return append(self, df, *args)

    monkeypatch.setattr(TableStore, "append_new_keys", counted)
    for landed in (earlier, layers, layers):
        warehouse.load_raw_and_staging(landed, store, refresh_raw=True)
        warehouse.extend_fact(store, F.current_timestamp())
    old = earlier.raw_patient_records.count()
    assert looked_at == [old, layers.raw_patient_records.count() - old]


def test_a_load_that_stopped_half_way_is_taken_in_again(spark, smallest, monkeypatch):
    layers = Layers.from_folder(spark, smallest)
    store = TableStore(spark, fresh_location(spark, "test-stop"))
    for namespace in warehouse.NAMESPACES:
        store.ensure_namespace(namespace)
    append = TableStore.append_load

    def stops_at_records(self, df, namespace, table, load):
        if table == warehouse.RECORDS:
            raise KeyboardInterrupt("stopped: made up for the test")
        append(self, df, namespace, table, load)

    monkeypatch.setattr(TableStore, "append_load", stops_at_records)
    with pytest.raises(KeyboardInterrupt):
        warehouse.take_in_extracts(layers, store)
    monkeypatch.undo()
    warehouse.take_in_extracts(layers, store)
    assert store.read("raw", warehouse.QUARANTINE).count() == layers.encounter_quarantine.count()
    assert store.read("raw", warehouse.RECORDS).count() == layers.raw_patient_records.count()


@pytest.mark.parametrize("file_format, single_file", [("csv", True), ("parquet", False), ("parquet", True)])
def test_export_choices(spark, smallest, file_format, single_file):
    location = fresh_location(spark, "test-export")
    stored = jobs.export_diabetes_cohort(spark, smallest, location, file_format, single_file)
    path = f"{location}/exports.files/export_diabetes_stats.{file_format}"
    written = spark.read.option("header", True).format(file_format).load(path)
    assert written.count() == stored.count()
    if single_file:
        assert written.select(F.input_file_name()).distinct().count() == 1
