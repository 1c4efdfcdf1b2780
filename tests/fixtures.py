"""Small landed inputs built by the tests, with the odd rows the warehouse must handle.

All values are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martkit.hospital.schema import RAW_NAMES

LANDED = dt.datetime(2025, 3, 1, 12, 0, 0)

LOOKUP_TEXT = [
    "9,Before any header",
    "admission_type_id,description",
    "1,Emergency",
    "2, Urgent",
    "6,NULL",
    ",",
    "discharge_disposition_id,description",
    "1,Home",
    '2,"Hospice, at home"',
    "x7,Not numeric",
    ",",
    "admission_source_id,description",
    "007,Referral",
    "8",
]

DICTIONARY_TEXT = [
    "0380  Category 038",
    "25000 Diabetes, base",
    "25010 Diabetes, variant 10",
    "25013 Diabetes, variant 13",
    "3800  Category 380",
    "38600 M\xe9ni\xe8re, first",
    "38601 M\xe9ni\xe8re, second",
    "4281  Heart, one",
    "42820 Heart, two",
    "E8809 Stairs",
    "E8880 Other fall",
    "V08   Status code",
]

# encounter_id, patient_nbr, age, admission type, disposition, source, stay, diag_1..3
ENCOUNTERS = [
    ("1", "10", "[50-60)", "1", "1", "7", "3", "250.13", "428", "?"),
    ("2", "10", "[50-60)", "2", "2", "7", "5", "250", "250", "V08"),
    ("3", "11", "[70-80)", "1", "99", "8", "1", "38", "250.1", "E888"),
    ("4", "12", "[0-10)", "6", "1", "8", "2", "?", "?", "?"),
    ("5", "13", "[80-90)", "1", "1", "7", "9", "8", "250.99", "386"),
]


def encounter_line(values: dict[str, str]) -> str:
    """One extract line: the given fields, '?' elsewhere."""
    return ",".join(values.get(name, "?") for name in RAW_NAMES)


def fixture_encounter_lines() -> list[str]:
    names = ["encounter_id", "patient_nbr", "age", "admission_type_id", "discharge_disposition_id",
             "admission_source_id", "time_in_hospital", "diag_1", "diag_2", "diag_3"]
    return [",".join(RAW_NAMES)] + [encounter_line(dict(zip(names, row))) for row in ENCOUNTERS]


def line_table(spark: SparkSession, lines: list[str], source_file: str = "landing/encounters/extract_20250301_a.csv",
               landed_at: dt.datetime = LANDED) -> DataFrame:
    rows = [(source_file, i + 1, line, landed_at) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string, landed_at timestamp")


def lookup_table(spark: SparkSession, lines: list[str] = LOOKUP_TEXT) -> DataFrame:
    rows = [("lookups/ids_mapping.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def dictionary_table(spark: SparkSession, lines: list[str] = DICTIONARY_TEXT) -> DataFrame:
    rows = [("dictionary/dx.txt", i + 1, bytearray(line.encode("latin-1"))) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line binary")
