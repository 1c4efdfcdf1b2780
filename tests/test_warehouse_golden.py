"""Hand-worked expectations on small invented inputs."""

import datetime as dt

from pyspark.sql import functions as F

from martkit.hospital.checks import run_quality_checks
from martkit.hospital.layers import Layers
from tests.fixtures import dictionary_table, fixture_encounter_lines, line_table, lookup_table


def _layers(spark):
    return Layers(line_table(spark, fixture_encounter_lines()), lookup_table(spark), dictionary_table(spark),
                  F.lit(dt.datetime(2025, 1, 1)))


def test_lookup_sections(spark):
    rows = {(r.mapping_name, r.id, r.description) for r in _layers(spark).staged_mappings.collect()}
    assert rows == {
        (None, 9, "Before any header"),
        ("admission_type_id", 1, "Emergency"),
        ("admission_type_id", 2, "Urgent"),
        ("admission_type_id", 6, "NULL"),
        ("discharge_disposition_id", 1, "Home"),
        ("discharge_disposition_id", 2, '"Hospice'),
        ("admission_source_id", 7, "Referral"),
        ("admission_source_id", 8, ""),
    }
    raw = {r.id: r.description for r in _layers(spark).raw_mappings.where("mapping_name = 'admission_type_id'").collect()}
    assert raw[2] == " Urgent"


def test_diagnosis_dimension(spark):
    rows = {(r.diagnosis_id, r.diagnosis_key) for r in _layers(spark).dim_diagnosis.collect()}
    assert rows == {
        ("03800", "0380"), ("25000", "25000"), ("25010", "25010"), ("25013", "25013"), ("38000", "3800"),
        ("38600", "38600"), ("42800", "4281"), ("E8800", "E8809"), ("V0800", "V08"),
    }
    names = {r.diagnosis_id: r.diagnosis_name for r in _layers(spark).dim_diagnosis.collect()}
    assert names["38600"] == "M\xe9ni\xe8re, first"


def test_bridge_keeps_repeats_and_orphans(spark):
    rows = sorted((r.encounter_id, r.diagnosis_id) for r in _layers(spark).bridge.collect())
    assert rows == sorted([
        (1, "25013"), (1, "42800"), (2, "25000"), (2, "25000"), (2, "V0800"), (3, "38000"), (3, "25010"),
        (3, "E8800"), (5, "80000"), (5, "25099"), (5, "38600"),
    ])


def test_export(spark):
    rows = sorted(tuple(r) for r in _layers(spark).export.collect())
    assert rows == sorted([
        (1, 10, "[50-60)", "Diabetes, variant 13", "25013", 3, "Home"),
        (2, 10, "[50-60)", "Diabetes, base", "25000", 5, '"Hospice'),
        (2, 10, "[50-60)", "Diabetes, base", "25000", 5, '"Hospice'),
        (3, 11, "[70-80)", "Diabetes, variant 10", "25010", 1, None),
    ])


def test_quality_report_shows_two_failures(spark):
    layers = _layers(spark)
    tables = {
        "dim_admission_types": layers.dim_admission_types,
        "dim_admission_sources": layers.dim_admission_sources,
        "dim_discharge_dispositions": layers.dim_discharge_dispositions,
        "dim_diagnosis": layers.dim_diagnosis,
        "fact_patient_visits": layers.fact,
        "bridge_patient_visits_diagnosis": layers.bridge,
        "export_diabetes_stats": layers.export,
    }
    report = run_quality_checks(tables).collect()
    assert len(report) == 22
    failed = {(r.table_name, r.column_name, r.check_name): r.failures for r in report if not r.passed}
    assert failed == {
        ("bridge_patient_visits_diagnosis", "diagnosis_id", "relationships"): 2,
        ("fact_patient_visits", "discharge_disposition_id", "relationships"): 1,
    }


def test_odd_encounter_lines(spark):
    """Dirty lines land in quarantine with the first failing reason."""
    good = fixture_encounter_lines()
    header = good[0]
    base = good[1]
    odd = [
        "﻿" + header,                      # header with a byte-order mark
        base,
        base.replace("[50-60),?,1,", "[50-60),?, 3,", 1),  # spaced integer
        base.replace("[50-60),?,1,", "[50-60),?,1.0,", 1),
        base.split(",", 1)[1],                  # one field short
        "ENC-9," + base.split(",", 1)[1],        # non-numeric key
        "," + base.split(",", 1)[1],             # empty key
        header,                                 # stray header
        base.replace("?,?,?,?", '"unclosed,?,?,?', 1),
        base.replace("[50-60)", '"[50-60)"', 1),  # quoted field is fine
    ]
    lines = line_table(spark, odd)
    layers = Layers(lines, lookup_table(spark), dictionary_table(spark))
    bad = {r.line_no: (r.reason, r.bad_column) for r in layers.encounter_quarantine.collect()}
    assert bad == {
        3: ("bad_integer", "admission_type_id"),
        4: ("bad_integer", "admission_type_id"),
        5: ("field_count", None),
        6: ("bad_integer", "encounter_id"),
        7: ("missing_key", None),
        9: ("field_count", None),
    }
    kinds = {r.line_no: r.kind for r in layers.classified_lines.collect()}
    assert kinds[1] == "header" and kinds[8] == "header"
    assert sorted(r.line_no for r in layers.raw_patient_records.collect()) == [2, 10]


def test_copies_count_once(spark):
    lines = fixture_encounter_lines()
    table = line_table(spark, lines)
    doubled = table.unionByName(table)
    layers = Layers(doubled, lookup_table(spark), dictionary_table(spark))
    assert layers.raw_patient_records.count() == len(lines) - 1
    assert layers.current_encounters.count() == len(lines) - 1


def test_results_do_not_depend_on_partition_count(spark, smallest):
    from martkit.hospital import analyses

    def snapshot():
        layers = Layers.from_folder(spark, smallest)
        return (
            sorted(tuple(r) for r in layers.bridge.collect()),
            sorted(tuple(r) for r in analyses.top_diagnoses_per_age_band(layers).collect()),
            sorted(tuple(r) for r in layers.dim_diagnosis.collect()),
        )

    before = snapshot()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
