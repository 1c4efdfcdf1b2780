"""Staging: standard names and trimmed text over the raw tables, as views (no stored rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.text import trim_spaces
from martkit.hospital.schema import RAW_NAMES, STAGED_RENAMES


def stage_patient_records(raw: DataFrame) -> DataFrame:
    """Raw encounters under standard names; values unchanged, line provenance kept."""
    extra = [c for c in raw.columns if c not in RAW_NAMES]
    return raw.select(*[F.col(f"`{n}`").alias(STAGED_RENAMES.get(n, n)) for n in RAW_NAMES], *extra)


def stage_lookup_mappings(raw: DataFrame) -> DataFrame:
    """Raw mappings with section names and descriptions trimmed of (no-break) spaces."""
    return raw.select(
        "source_file",
        "line_no",
        trim_spaces("mapping_name").alias("mapping_name"),
        "id",
        trim_spaces("description").alias("description"),
    )


def stage_diagnosis(raw: DataFrame) -> DataFrame:
    """Raw dictionary rows with the listed code renamed ``diagnosis_key``."""
    return raw.withColumnRenamed("diagnosis_id", "diagnosis_key")
