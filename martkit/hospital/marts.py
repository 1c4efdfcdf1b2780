"""Marts: the star schema (three lookup dimensions, the diagnosis dimension, the
encounter-to-diagnosis bridge, the encounter fact) and the diabetes cohort export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.codes import (
    DIABETES_PREFIX,
    conform_dictionary_code,
    conform_recorded_code,
    restore_leading_zeros,
    subcode_rank,
)
from martkit.hospital.schema import DIAGNOSIS_SLOTS, STAGED_NAMES
from martkit.operators.shaping import bounded_broadcast, deal_out, first_per_key, shuffled, unpivot_slots

# Lookup sections and the key column of the dimension built from each.
LOOKUP_DIMENSIONS: dict[str, str] = {
    "dim_admission_types": "admission_type_id",
    "dim_admission_sources": "admission_source_id",
    "dim_discharge_dispositions": "discharge_disposition_id",
}


def lookup_dimension(mappings: DataFrame, section: str) -> DataFrame:
    """One lookup section as a dimension ``(<section>, description)``; repeated ids stay."""
    return mappings.where(F.col("mapping_name") == section).select(
        F.col("id").alias(section), "description"
    )


def dim_admission_types(mappings: DataFrame) -> DataFrame:
    return lookup_dimension(mappings, "admission_type_id")


def dim_admission_sources(mappings: DataFrame) -> DataFrame:
    return lookup_dimension(mappings, "admission_source_id")


def dim_discharge_dispositions(mappings: DataFrame) -> DataFrame:
    return lookup_dimension(mappings, "discharge_disposition_id")


def first_description(mappings: DataFrame, section: str) -> DataFrame:
    """One description per id of a section: the first in lookup-file order."""
    rows = mappings.where(F.col("mapping_name") == section).select(
        "source_file", "line_no", F.col("id").alias(section), "description"
    )
    return first_per_key(rows.where(F.col(section).isNotNull()), [section], ["source_file", "line_no"]).select(
        section, "description"
    )


def diagnosis_members(diagnosis: DataFrame, detail_prefix: str = DIABETES_PREFIX) -> DataFrame:
    """Staged dictionary rows with their conformed ``diagnosis_id`` and ``rank``."""
    return diagnosis.select(
        conform_dictionary_code("diagnosis_key", detail_prefix).alias("diagnosis_id"),
        subcode_rank("diagnosis_key").alias("rank"),
        "diagnosis_key",
        "diagnosis_name",
    )


def dim_diagnosis(diagnosis: DataFrame, detail_prefix: str = DIABETES_PREFIX) -> DataFrame:
    """One row per conformed id, named by its first member.

    The first member has the lowest rank (fourth character); ties go to the smallest
    code, then the smallest name, in code-point order. Written as a grouped minimum of
    ``(rank, code, name)`` so it combines on the map side like any aggregate.
    """
    members = diagnosis_members(diagnosis, detail_prefix)
    best = members.groupBy("diagnosis_id").agg(
        F.min(F.struct("rank", "diagnosis_key", "diagnosis_name")).alias("m")
    )
    return best.select("diagnosis_id", "m.diagnosis_key", "m.diagnosis_name")


def slot_ids(restore_zeros: bool = False, detail_prefix: str = DIABETES_PREFIX):
    """The conformer applied to a recorded diagnosis slot."""
    if restore_zeros:
        return lambda c: conform_recorded_code(restore_leading_zeros(c, detail_prefix), detail_prefix)
    return lambda c: conform_recorded_code(c, detail_prefix)


def bridge_visit_diagnosis(
    records: DataFrame, restore_zeros: bool = False, detail_prefix: str = DIABETES_PREFIX
) -> DataFrame:
    """One ``(encounter_id, diagnosis_id)`` row per filled slot of every staged line.

    Slot numbers are dropped and repeats stay; ids missing from the dictionary stay too.
    A narrow operator: one scan, no shuffle.
    """
    return unpivot_slots(
        records, ["encounter_id"], DIAGNOSIS_SLOTS, "diagnosis_id", slot_ids(restore_zeros, detail_prefix)
    )


def fact_patient_visits(records: DataFrame, load_ts: Column) -> DataFrame:
    """The encounter fact: the 50 staged columns of every staged line, plus ``load_ts``."""
    return records.select(*STAGED_NAMES, load_ts.cast("timestamp").alias("load_ts"))


def diabetes_diagnoses(dim: DataFrame, detail_prefix: str = DIABETES_PREFIX) -> DataFrame:
    """Dimension rows whose listed code starts with the detail prefix."""
    return dim.where(F.col("diagnosis_key").startswith(detail_prefix))


def export_diabetes_stats(
    dim: DataFrame,
    bridge: DataFrame,
    fact: DataFrame,
    discharge: DataFrame,
    detail_prefix: str = DIABETES_PREFIX,
    rows: int | None = None,
) -> DataFrame:
    """The diabetes cohort, one row per matching diagnosis slot.

    Diabetes dimension rows (small, size-checked and broadcast) select bridge rows, which
    then meet the fact on ``encounter_id`` (the one shuffle join) and take the discharge
    text from the broadcast disposition dimension. Duplicates stay. ``rows``, an upper
    bound of the fact's rows, sets the number of tasks that join them.
    """
    cohort_dx = bounded_broadcast(
        diabetes_diagnoses(dim, detail_prefix).select("diagnosis_id", "diagnosis_key", "diagnosis_name")
    )
    slots = bridge.join(cohort_dx, "diagnosis_id")
    visits = fact.select("encounter_id", "patient_id", "age", "time_in_hospital", "discharge_disposition_id")
    visits = visits if rows is None else deal_out(visits, ["encounter_id"], rows)
    joined = slots.join(shuffled(visits), "encounter_id")
    with_text = joined.join(
        bounded_broadcast(discharge.withColumnRenamed("description", "discharge_disposition")),
        "discharge_disposition_id",
        "left",
    )
    return with_text.select(
        "encounter_id",
        "patient_id",
        "age",
        "diagnosis_name",
        "diagnosis_key",
        "time_in_hospital",
        "discharge_disposition",
    )
