"""Analyses over the marts: cohort mixes, outcomes, diagnosis statistics, utilization.

"Current encounters" are the latest landed version of each encounter id (one row per id).
The diabetes cohort is the current encounters with a slot that conforms to a diagnosis id
whose dictionary code starts with '250'; each encounter counts once, however many slots
match (a semi-join style flag, never a join through the bridge).

All analyses are aggregations that combine on the map side, so a patient holding a large
share of the encounters does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.codes import conform_recorded_code
from martkit.hospital.layers import VERSION_ORDER, Layers, extract_day, lookup_slot_values
from martkit.hospital.marts import first_description, slot_ids
from martkit.hospital.schema import DIAGNOSIS_SLOTS, MEDICATIONS, READMITTED_30, READMITTED_LATER
from martkit.operators.regression import logistic_odds
from martkit.session import shared_dir

USING_STATUSES = ["Steady", "Up", "Down"]
# A ten-year age band such as [70-80).
AGE_BAND = r"^\[([0-9]+)-[0-9]+\)\z"


def _readmit_30_share() -> Column:
    return F.count_if(F.col("readmitted") == READMITTED_30) / F.count(F.lit(1))


def _describe(df: DataFrame, layers: Layers, section: str, name: str) -> DataFrame:
    """Left join the first description of each lookup id, as column ``name``."""
    desc = first_description(layers.staged_mappings, section).withColumnRenamed("description", name)
    return df.join(layers.lookup_sized(desc), section, "left")


def admission_mix(layers: Layers) -> DataFrame:
    """Cohort encounters and distinct patients by admission source and admission type."""
    grouped = layers.cohort().groupBy("admission_source_id", "admission_type_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("patient_id").alias("patients"),
    )
    return named_admissions(grouped, layers)


def named_admissions(grouped: DataFrame, layers: Layers) -> DataFrame:
    """Counts by admission source and type, with their descriptions."""
    described = _describe(grouped, layers, "admission_source_id", "admission_source")
    described = _describe(described, layers, "admission_type_id", "admission_type")
    return described.select(
        "admission_source_id", "admission_source", "admission_type_id", "admission_type", "encounters", "patients"
    )


def discharge_outcomes(layers: Layers) -> DataFrame:
    """Cohort encounters, mean stay and 30-day readmission share per discharge disposition."""
    grouped = layers.cohort().groupBy("discharge_disposition_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.avg("time_in_hospital").alias("mean_stay"),
        _readmit_30_share().alias("readmit_30_share"),
    )
    return named_discharges(grouped, layers)


def named_discharges(grouped: DataFrame, layers: Layers) -> DataFrame:
    """Outcomes by discharge disposition, with its description."""
    described = _describe(grouped, layers, "discharge_disposition_id", "discharge_disposition")
    return described.select(
        "discharge_disposition_id", "discharge_disposition", "encounters", "mean_stay", "readmit_30_share"
    )


def diagnosis_drilldown(layers: Layers) -> DataFrame:
    """Distinct encounters by category > diagnosis id > age band, with subtotals (a rollup).

    Level 0 is (category, diagnosis_id, age), 1 is (category, diagnosis_id), 2 is
    (category), 3 the grand total. Only ids present in the diagnosis dimension count.

    An encounter has at most three ids, so repeats are removed inside its row; each level is
    then a plain count, and no encounter ids are shuffled.
    """
    counted = drilldown_levels(layers, layers.current_encounters)
    return counted.groupBy("level", "category", "diagnosis_id", "age").agg(F.count(F.lit(1)).alias("encounters"))


def drilldown_levels(layers: Layers, encounters: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row for each place in the drill-down that an encounter counts in, with the columns in ``carry``."""
    known = layers.dictionary_sized(
        layers.dim_diagnosis.select("diagnosis_id", F.col("diagnosis_id").alias("known_id"))
    )
    names = ["_id1", "_id2", "_id3"]
    slots = encounters.select("age", *DIAGNOSIS_SLOTS, *carry)
    ids = F.array_distinct(F.array_compact(F.array(*names)))
    rows = lookup_slot_values(slots, known, "diagnosis_id", "known_id", names).select("age", ids.alias("ids"), *carry)
    none = F.lit(None).cast("string")

    def row(level: int, category: Column = none, diagnosis_id: Column = none, age: Column = none) -> Column:
        return F.struct(
            F.lit(level).alias("level"), category.alias("category"), diagnosis_id.alias("diagnosis_id"), age.alias("age")
        )

    levels = F.concat(
        F.transform("ids", lambda x: row(0, F.substring(x, 1, 3), x, F.col("age"))),
        F.transform("ids", lambda x: row(1, F.substring(x, 1, 3), x)),
        F.transform(F.array_distinct(F.transform("ids", lambda x: F.substring(x, 1, 3))), lambda x: row(2, x)),
        F.array(row(3)),
    )
    return rows.where(F.size("ids") > 0).select(*carry, F.inline(levels))


def cohort_summary_by_age(layers: Layers) -> DataFrame:
    """Cohort encounters, patients and stay statistics by age band."""
    return layers.cohort().groupBy("age").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("patient_id").alias("patients"),
        F.min("time_in_hospital").alias("min_stay"),
        F.avg("time_in_hospital").alias("mean_stay"),
        F.max("time_in_hospital").alias("max_stay"),
    )


def medication_pairs(df: DataFrame, carry: list[str]) -> DataFrame:
    """One ``(medication, status)`` row per encounter and medication column, nulls kept."""
    pairs = F.array(*[F.struct(F.lit(m).alias("medication"), F.col(m).alias("status")) for m in MEDICATIONS])
    return df.select(*carry, F.inline(pairs))


def treatment_outcomes(layers: Layers) -> DataFrame:
    """Encounters by medication, status, age band, gender and readmission outcome."""
    keys = ["age", "gender", "readmitted"]
    pairs = medication_pairs(layers.current_encounters, keys)
    return pairs.groupBy("medication", "status", *keys).agg(F.count(F.lit(1)).alias("encounters"))


def _named(df: DataFrame, layers: Layers) -> DataFrame:
    names = layers.dictionary_sized(layers.dim_diagnosis.select("diagnosis_id", "diagnosis_name"))
    return df.join(names, "diagnosis_id", "left")


def readmission_by_diagnosis(layers: Layers) -> DataFrame:
    """Encounters and 30-day readmissions per conformed diagnosis id (each id once per encounter)."""
    grouped = layers.current_slot_ids(carry=("readmitted",)).groupBy("diagnosis_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(F.col("readmitted") == READMITTED_30).alias("readmit_30"),
    )
    grouped = grouped.withColumn("readmit_30_share", F.col("readmit_30") / F.col("encounters"))
    return _named(grouped, layers).select(
        "diagnosis_id", "diagnosis_name", "encounters", "readmit_30", "readmit_30_share"
    )


def length_of_stay_by_diagnosis(layers: Layers) -> DataFrame:
    """Stay statistics per conformed diagnosis id; the median is the lower median (exact)."""
    stay = F.col("time_in_hospital")
    return layers.current_slot_ids(carry=("time_in_hospital",)).groupBy("diagnosis_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count(stay).alias("stays"),
        F.min(stay).alias("min_stay"),
        F.max(stay).alias("max_stay"),
        F.avg(stay).alias("mean_stay"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY time_in_hospital)").cast("int").alias("median_stay"),
    )


def top_diagnoses_per_age_band(layers: Layers, top: int = 5) -> DataFrame:
    """The ``top`` conformed ids per age band by distinct encounters (ties: smaller id)."""
    counts = layers.current_slot_ids(carry=("age",)).groupBy("age", "diagnosis_id").agg(
        F.count(F.lit(1)).alias("encounters")
    )
    window = Window.partitionBy("age").orderBy(F.col("encounters").desc(), F.col("diagnosis_id"))
    ranked = counts.withColumn("rank", F.row_number().over(window))
    return ranked.where(F.col("rank") <= top).select("age", "rank", "diagnosis_id", "encounters")


def primary_diagnosis_mix(layers: Layers) -> DataFrame:
    """Current encounters by conformed primary diagnosis, with shares."""
    grouped = (
        layers.current_encounters.select(
            conform_recorded_code(F.col("diag_1")).alias("diagnosis_id"), "readmitted"
        )
        .groupBy("diagnosis_id")
        .agg(F.count(F.lit(1)).alias("encounters"), _readmit_30_share().alias("readmit_30_share"))
    )
    # Stored once, so that the total is read from the counts and not from the encounters again.
    shared_dir(grouped.sparkSession)
    grouped = grouped.checkpoint()
    total = grouped.agg(F.sum("encounters")).first()[0]
    shared = grouped.withColumn("encounter_share", F.col("encounters") / F.lit(total))
    return _named(shared, layers).select(
        "diagnosis_id", "diagnosis_name", "encounters", "encounter_share", "readmit_30_share"
    )


def comorbidity_pairs(layers: Layers) -> DataFrame:
    """Encounters per unordered pair of distinct conformed ids on one encounter.

    An encounter has at most three slots, so at most three pairs: they are built inside
    the row, and only the pair counts are shuffled.
    """
    conform = slot_ids()
    ids = F.array_sort(
        F.array_distinct(F.filter(F.array(*[conform(F.col(s)) for s in DIAGNOSIS_SLOTS]), lambda x: x.isNotNull()))
    )
    a = [F.try_element_at(ids, F.lit(i)) for i in (1, 2, 3)]
    pairs = F.filter(
        F.array(
            F.struct(a[0].alias("id_a"), a[1].alias("id_b")),
            F.struct(a[0].alias("id_a"), a[2].alias("id_b")),
            F.struct(a[1].alias("id_a"), a[2].alias("id_b")),
        ),
        lambda p: p["id_a"].isNotNull() & p["id_b"].isNotNull(),
    )
    rows = layers.current_encounters.select(F.inline(pairs))
    return rows.groupBy("id_a", "id_b").agg(F.count(F.lit(1)).alias("encounters"))


def diabetes_cohort_patients(layers: Layers) -> DataFrame:
    """One row per cohort patient: encounters, days in hospital, any 30-day readmission."""
    return (
        layers.cohort()
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("cohort_encounters"),
            F.coalesce(F.sum("time_in_hospital"), F.lit(0)).cast("bigint").alias("total_days"),
            F.bool_or(F.coalesce(F.col("readmitted") == READMITTED_30, F.lit(False))).alias("readmitted_30"),
            F.min("encounter_id").alias("first_encounter_id"),
        )
    )


def patient_utilization(layers: Layers) -> DataFrame:
    """Per patient: encounters, days in hospital, most prior inpatient visits, 30-day readmissions."""
    return (
        layers.current_encounters.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.coalesce(F.sum("time_in_hospital"), F.lit(0)).cast("bigint").alias("total_days"),
            F.max("number_inpatient").alias("max_prior_inpatient"),
            F.count_if(F.col("readmitted") == READMITTED_30).alias("readmit_30_encounters"),
        )
    )


def encounters_per_patient_histogram(layers: Layers) -> DataFrame:
    """Patients by their number of current encounters."""
    per_patient = (
        layers.current_encounters.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_patient.groupBy("n").agg(F.count(F.lit(1)).alias("patients"))


def medication_usage_by_age(layers: Layers) -> DataFrame:
    """Per age band and medication: encounters using it (Steady, Up or Down) and their share.

    One aggregate per band counts all 23 medications at once; the counts are then turned
    into rows, so medications nobody used in a band still get a row with zero.
    """
    counts = layers.current_encounters.groupBy("age").agg(
        F.count(F.lit(1)).alias("band_encounters"),
        *[F.count_if(F.col(m).isin(*USING_STATUSES)).alias(m) for m in MEDICATIONS],
    )
    rows = counts.select(
        "age",
        "band_encounters",
        F.inline(F.array(*[F.struct(F.lit(m).alias("medication"), F.col(m).alias("encounters_using")) for m in MEDICATIONS])),
    )
    return rows.select(
        "age",
        "medication",
        "encounters_using",
        "band_encounters",
        (F.col("encounters_using") / F.col("band_encounters")).alias("usage_share"),
    )


def a1c_result_outcomes(layers: Layers) -> DataFrame:
    """Cohort encounters by A1C result and medication change, with 30-day readmission share."""
    return layers.cohort().groupBy("a1c_result", "change").agg(
        F.count(F.lit(1)).alias("encounters"), _readmit_30_share().alias("readmit_30_share")
    )


def visit_detail_wide(layers: Layers) -> DataFrame:
    """One row per current encounter with lookup descriptions and named conformed diagnoses."""
    conform = slot_ids()
    base = layers.current_encounters.select(
        "encounter_id",
        "patient_id",
        "age",
        "gender",
        "admission_type_id",
        "admission_source_id",
        "discharge_disposition_id",
        *[conform(F.col(f"diag_{i}")).alias(f"diag_{i}_id") for i in (1, 2, 3)],
        "time_in_hospital",
        "readmitted",
    )
    out = _describe(base, layers, "admission_type_id", "admission_type")
    out = _describe(out, layers, "admission_source_id", "admission_source")
    out = _describe(out, layers, "discharge_disposition_id", "discharge_disposition")
    names = layers.dictionary_sized(layers.dim_diagnosis.select("diagnosis_id", "diagnosis_name"))
    for i in (1, 2, 3):
        alias = f"_names{i}"
        out = out.join(names.alias(alias), out[f"diag_{i}_id"] == F.col(f"{alias}.diagnosis_id"), "left").select(
            *[out[c] for c in out.columns], F.col(f"{alias}.diagnosis_name").alias(f"diag_{i}_name")
        )
    return out.select(
        "encounter_id",
        "patient_id",
        "age",
        "gender",
        "admission_type",
        "admission_source",
        "discharge_disposition",
        "diag_1_id",
        "diag_2_id",
        "diag_3_id",
        "diag_1_name",
        "diag_2_name",
        "diag_3_name",
        "time_in_hospital",
        "readmitted",
    )


def specialty_payer_mix(layers: Layers) -> DataFrame:
    """Current encounters by admitting specialty and payer, with patients and mean stay."""
    return layers.current_encounters.groupBy("medical_specialty", "payer_code").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("patient_id").alias("patients"),
        F.avg("time_in_hospital").alias("mean_stay"),
    )


def readmission_by_prior_inpatient(layers: Layers) -> DataFrame:
    """Readmission shares by the number of inpatient visits in the prior year."""
    return layers.current_encounters.groupBy("number_inpatient").agg(
        F.count(F.lit(1)).alias("encounters"),
        _readmit_30_share().alias("readmit_30_share"),
        (F.count_if(F.col("readmitted").isin(READMITTED_30, READMITTED_LATER)) / F.count(F.lit(1))).alias(
            "readmit_any_share"
        ),
    )


def approx_distinct_patients_by_disposition(layers: Layers) -> DataFrame:
    """Exact encounters and sketched distinct patients per discharge disposition."""
    from martkit.operators.sketches import approx_distinct

    return layers.current_encounters.groupBy("discharge_disposition_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        approx_distinct("patient_id").alias("patients_approx"),
    )


def approx_stay_percentiles_by_diagnosis(layers: Layers) -> DataFrame:
    """Approximate median and 90th percentile stay per conformed diagnosis id."""
    from martkit.operators.sketches import approx_percentiles

    stays = layers.current_slot_ids(carry=("time_in_hospital",)).where(F.col("time_in_hospital").isNotNull())
    grouped = stays.groupBy("diagnosis_id").agg(
        F.count(F.lit(1)).alias("stays"),
        approx_percentiles("time_in_hospital", [0.5, 0.9]).alias("p"),
    )
    return grouped.select(
        "diagnosis_id",
        "stays",
        F.col("p")[0].cast("int").alias("p50_stay"),
        F.col("p")[1].cast("int").alias("p90_stay"),
    )


# Counters each task keeps for the heavy-hitter report: the undercount is at most
# N / 2001, inside a 0.001 N error budget.
TOP_DIAGNOSES_CAPACITY = 2000


def approx_top_diagnoses(layers: Layers, top: int = 20) -> DataFrame:
    """The ``top`` most frequent conformed ids over all filled slots (repeats counted)."""
    slots = layers.current_slot_ids(distinct_per_encounter=False)
    counted = F.call_function("approx_top_k", F.col("diagnosis_id"), F.lit(top), F.lit(TOP_DIAGNOSES_CAPACITY))
    return slots.agg(counted.alias("top")).select(F.inline("top")).select(
        F.col("item").alias("diagnosis_id"), F.col("count").alias("rows_approx")
    )


def diagnosis_trends(layers: Layers) -> DataFrame:
    """Encounters per conformed diagnosis id and month, without gaps, with share and change from the month before.

    An encounter belongs to the month of the earliest extract day among the files that hold it, so corrections
    do not move it. Encounters without any dated file have no month and are left out.
    """
    slots = F.struct(*DIAGNOSIS_SLOTS).alias("slots")
    latest = F.max_by(slots, F.struct(*VERSION_ORDER)).alias("slots")
    encounters = layers.staged_lines_with_copies.groupBy("encounter_id").agg(
        latest, F.trunc(F.min(extract_day()), "month").alias("month")
    )
    conform = slot_ids()
    ids = F.array_distinct(F.array_compact(F.array(*[conform(F.col(f"slots.{s}")) for s in DIAGNOSIS_SLOTS])))
    # One row for each month and set of ids would do; a null id counts the month's encounters.
    counted = encounters.where("month IS NOT NULL").select(
        "month", F.explode(F.concat(ids, F.array(F.lit(None).cast("string")))).alias("diagnosis_id")
    )
    shared_dir(layers.encounter_lines.sparkSession)
    counts = counted.groupBy("diagnosis_id", "month").agg(F.count(F.lit(1)).alias("encounters")).checkpoint()
    totals = counts.where("diagnosis_id IS NULL").select("month", F.col("encounters").alias("total"))
    first, last = totals.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    series = counts.where("diagnosis_id IS NOT NULL").select("diagnosis_id").distinct().withColumn("month", F.explode(months))
    filled = series.join(counts, ["diagnosis_id", "month"], "left").join(F.broadcast(totals), "month", "left")
    encounters_or_0 = F.coalesce("encounters", F.lit(0))
    in_order = Window.partitionBy("diagnosis_id").orderBy("month")
    trends = filled.select(
        "diagnosis_id",
        "month",
        encounters_or_0.alias("encounters"),
        (encounters_or_0 / F.col("total")).alias("month_share"),
        (encounters_or_0 - F.lag(encounters_or_0).over(in_order)).alias("change"),
    )
    return _named(trends, layers).select("diagnosis_id", "month", "diagnosis_name", "encounters", "month_share", "change")


def adjusted_readmission_odds(layers: Layers) -> DataFrame:
    """How A1C results and treatment go with readmission within 30 days, other things equal.

    A logistic regression over current encounters, adjusted for age, stay and earlier hospital use. Encounters that
    lack a value or have an age that is no ten-year band are left out. Errors allow for patients with several encounters.
    """
    a1c, insulin = F.col("a1c_result"), F.col("insulin")
    terms = {
        "intercept": F.lit(1),
        "a1c_norm": a1c == "Norm",
        "a1c_over_7": a1c == ">7",
        "a1c_over_8": a1c == ">8",
        "medication_change": F.col("change") == "Ch",
        "insulin": insulin.isin(USING_STATUSES),
        "age": F.regexp_extract("age", AGE_BAND, 1).try_cast("int") / 10,
        "time_in_hospital": F.col("time_in_hospital"),
        "number_inpatient": F.col("number_inpatient"),
        "number_emergency": F.col("number_emergency"),
    }
    needed = ["a1c_result", "change", "insulin", "age", "time_in_hospital", "number_inpatient", "number_emergency", "readmitted"]
    complete = layers.current_encounters.dropna(subset=needed).where(F.col("age").rlike(AGE_BAND))
    # A null patient is nobody else: each such encounter stands alone.
    patient = F.struct("patient_id", F.when(F.col("patient_id").isNull(), F.col("encounter_id")).alias("encounter_id"))
    return logistic_odds(complete, terms, F.col("readmitted") == READMITTED_30, patient)
