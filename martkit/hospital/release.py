"""Release of the diabetes cohort to outside partners in a form that singles out no patient."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.hospital.layers import Layers
from martkit.hospital.marts import diabetes_diagnoses, first_description
from martkit.operators.shaping import bounded_broadcast
from martkit.session import shared_dir

# The fewest patients that a released combination of values may stand for.
SMALLEST_GROUP = 11
# Columns that may tell patients apart, and the order in which they are hidden from small groups.
DESCRIBING = ["diagnosis_key", "age", "time_in_hospital", "discharge_disposition"]
HIDDEN_IN_TURN = ["discharge_disposition", "time_in_hospital", "age"]


def cohort_records(layers: Layers) -> DataFrame:
    """One record per cohort encounter and diabetes diagnosis on it, with its patient."""
    diagnoses = diabetes_diagnoses(layers.dim_diagnosis)
    slots = layers.current_slot_ids(carry=("patient_id", "age", "time_in_hospital", "discharge_disposition_id"))
    named = slots.join(layers.dictionary_sized(diagnoses), "diagnosis_id")
    texts = first_description(layers.staged_mappings, "discharge_disposition_id")
    described = named.join(layers.lookup_sized(texts), "discharge_disposition_id", "left")
    return described.withColumnRenamed("description", "discharge_disposition").select(
        "patient_id", "diagnosis_name", *DESCRIBING
    )


def anonymous_release(records: DataFrame, smallest_group: int = SMALLEST_GROUP) -> DataFrame:
    """Records whose combination of describing values at least ``smallest_group`` patients share.

    Records of smaller groups lose one more column in each of three further rounds and are grouped again;
    ``columns_hidden`` is the round that released a record. What never finds enough company is withheld, and so are
    records without a patient, who cannot be counted. Repeated records all stay; null is a value like any other.

    Patients are counted by a distinct aggregate, so a combination that most records share is counted by many tasks.
    """
    shared_dir(records.sparkSession)
    left = records.where(F.col("patient_id").isNotNull()).checkpoint()
    released = []
    for hidden in range(len(HIDDEN_IN_TURN) + 1):
        if hidden:
            column = HIDDEN_IN_TURN[hidden - 1]
            left = left.withColumn(column, F.lit(None).cast(left.schema[column].dataType))
        groups = left.groupBy(*[F.col(c).alias(f"_{c}") for c in DESCRIBING]).agg(F.count_distinct("patient_id").alias("_patients"))
        large = groups.where(F.col("_patients") >= smallest_group).checkpoint()
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DESCRIBING])
        released.append(left.join(bounded_broadcast(large), same, "left_semi").withColumn("columns_hidden", F.lit(hidden)))
        left = left.join(bounded_broadcast(large), same, "left_anti").checkpoint()
    return reduce(DataFrame.unionByName, released).select(
        "diagnosis_key", "diagnosis_name", "age", "time_in_hospital", "discharge_disposition", "columns_hidden"
    )
