"""The warehouse's 22 declared data tests and the report that counts their failures."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martkit.operators.quality import Check, quality_report

# The declared tests: not_null and unique on each dimension key; on the fact, not_null
# on the encounter, patient and lookup keys, unique on the encounter, and each lookup
# key related to its dimension; on the bridge, not_null on both columns and relations to
# the fact and the diagnosis dimension; on the export, not_null on the encounter.
DECLARED_CHECKS: list[Check] = [
    Check("dim_admission_types", "admission_type_id", "not_null"),
    Check("dim_admission_types", "admission_type_id", "unique"),
    Check("dim_admission_sources", "admission_source_id", "not_null"),
    Check("dim_admission_sources", "admission_source_id", "unique"),
    Check("dim_discharge_dispositions", "discharge_disposition_id", "not_null"),
    Check("dim_discharge_dispositions", "discharge_disposition_id", "unique"),
    Check("dim_diagnosis", "diagnosis_id", "not_null"),
    Check("dim_diagnosis", "diagnosis_id", "unique"),
    Check("fact_patient_visits", "encounter_id", "not_null"),
    Check("fact_patient_visits", "encounter_id", "unique"),
    Check("fact_patient_visits", "patient_id", "not_null"),
    Check("fact_patient_visits", "admission_type_id", "not_null"),
    Check("fact_patient_visits", "admission_type_id", "relationships", "dim_admission_types", "admission_type_id"),
    Check("fact_patient_visits", "discharge_disposition_id", "not_null"),
    Check(
        "fact_patient_visits",
        "discharge_disposition_id",
        "relationships",
        "dim_discharge_dispositions",
        "discharge_disposition_id",
    ),
    Check("fact_patient_visits", "admission_source_id", "not_null"),
    Check("fact_patient_visits", "admission_source_id", "relationships", "dim_admission_sources", "admission_source_id"),
    Check("bridge_patient_visits_diagnosis", "encounter_id", "not_null"),
    Check("bridge_patient_visits_diagnosis", "encounter_id", "relationships", "fact_patient_visits", "encounter_id"),
    Check("bridge_patient_visits_diagnosis", "diagnosis_id", "not_null"),
    Check("bridge_patient_visits_diagnosis", "diagnosis_id", "relationships", "dim_diagnosis", "diagnosis_id"),
    Check("export_diabetes_stats", "encounter_id", "not_null"),
]

# Parents small enough by construction (built from the fixed-size lookup file and
# dictionary) to be broadcast after a size check.
DIMENSION_TABLES = ("dim_admission_types", "dim_admission_sources", "dim_discharge_dispositions", "dim_diagnosis")


def run_quality_checks(tables: dict[str, DataFrame], bounds: dict[str, DataFrame] | None = None, rows: int | None = None) -> DataFrame:
    """Failures per declared test over the tables of one build.

    ``bounds`` maps dimension names to the line table each is derived from, whose row
    count then stands in for the dimension's in the broadcast size check. ``rows`` is the
    number of encounters, or an upper bound of it; it sets the number of tasks that compare their ids.
    """
    return quality_report(tables, DECLARED_CHECKS, small_tables=DIMENSION_TABLES, bounds=bounds, rows=rows)
