"""Audits: load reconciliation, lateness, corrections, orphans, domains and dictionary checks.

These reports explain what ingest did with the landed data and where the warehouse's
declared tests will fail, so failures can be traced to files, lines and codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.codes import DIABETES_PREFIX, code_stem, conform_recorded_code
from martkit.hospital import ingest, staging
from martkit.hospital.layers import VERSION_ORDER, Layers, extract_day
from martkit.hospital.marts import LOOKUP_DIMENSIONS, diagnosis_members
from martkit.hospital.schema import DIAGNOSIS_SLOTS, DOMAINS, STAGED_NAMES
from martkit.operators.shaping import bounded_broadcast, deal_out, first_per_key
from martkit.session import shared_dir
from martkit.sources.lines import distinct_lines

# Deliveries landing more than this many hours after their extract day are late.
LATE_AFTER_HOURS = 168.0


def file_landing_audit(layers: Layers) -> DataFrame:
    """Per landed file: lines, repeated copies, header, good and bad lines, encounters.

    Two aggregates: per line (copies collapse, keeping their number) and then per file.
    Law: lines = header_lines + good_lines + bad_lines.
    """
    per_line = layers.classified_lines.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("landed_at").alias("landed_at"),
        F.first("kind").alias("kind"),
        F.first("encounter_id").alias("encounter_id"),
    )
    return per_line.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_lines"),
        F.count_if(F.col("kind") == ingest.KIND_HEADER).alias("header_lines"),
        F.count_if(F.col("kind") == ingest.KIND_GOOD).alias("good_lines"),
        F.count_if(F.col("kind") == ingest.KIND_BAD).alias("bad_lines"),
        F.count_distinct(F.when(F.col("kind") == ingest.KIND_GOOD, F.col("encounter_id"))).alias("encounters"),
    )


def late_extract_files(encounter_lines: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Hours from each file's extract day (in its name) to its landing; late beyond a week."""
    files = encounter_lines.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    hours = (F.unix_micros(F.col("landed_at")) - F.unix_date(F.col("extract_day")).cast("bigint") * 86_400_000_000) / 3.6e9
    return (
        files.withColumn("extract_day", extract_day())
        .withColumn("lateness_hours", hours.cast("double"))
        .select(
            "source_file",
            "extract_day",
            "landed_at",
            "lateness_hours",
            (F.col("lateness_hours") > late_after_hours).alias("is_late"),
        )
    )


def _as_text(name: str):
    return F.col(name).cast("string")


def encounter_version_changes(layers: Layers) -> DataFrame:
    """Field-level differences between consecutive landed versions of each encounter.

    Versions are an encounter's good lines in (landed_at, source_file, line_no) order; a
    window per encounter id pairs each version with the one before it. Encounters have few
    versions, so the window's groups stay small. Copies of a line sit next to each other in
    that order and differ in nothing, so they need no removal first.
    """
    records = layers.staged_lines_with_copies
    compared = [c for c in STAGED_NAMES if c != "encounter_id"]
    snapshot = F.struct(*[_as_text(c).alias(c) for c in compared], "source_file", "line_no")
    window = Window.partitionBy("encounter_id").orderBy(*VERSION_ORDER)
    paired = records.select(
        "encounter_id",
        snapshot.alias("new"),
        F.lag(snapshot).over(window).alias("old"),
    ).where(F.col("old").isNotNull())
    changes = F.filter(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col("old")[c].alias("old_value"),
                    F.col("new")[c].alias("new_value"),
                )
                for c in compared
            ]
        ),
        lambda x: ~x["old_value"].eqNullSafe(x["new_value"]),
    )
    return paired.select(
        "encounter_id",
        F.inline(changes),
        F.col("old.source_file").alias("old_source_file"),
        F.col("old.line_no").alias("old_line_no"),
        F.col("new.source_file").alias("new_source_file"),
        F.col("new.line_no").alias("new_line_no"),
    )


def encounter_identity_conflicts(layers: Layers) -> DataFrame:
    """Encounter ids whose good lines carry two or more patients (null counts as one)."""
    grouped = layers.staged_records.groupBy("encounter_id").agg(
        F.array_sort(F.collect_set("patient_id")).alias("patient_ids"),
        F.bool_or(F.col("patient_id").isNull()).alias("has_null"),
        F.count(F.lit(1)).alias("versions"),
    )
    distinct_values = F.size("patient_ids") + F.when(F.col("has_null"), 1).otherwise(0)
    return grouped.where(distinct_values >= 2)


def diagnosis_orphan_codes(layers: Layers) -> DataFrame:
    """Bridge diagnosis ids with no dictionary entry: bridge rows and distinct encounters."""
    known = layers.dictionary_sized(layers.dim_diagnosis.select("diagnosis_id"))
    orphans = layers.bridge.join(known, "diagnosis_id", "left_anti")
    return orphans.groupBy("diagnosis_id").agg(
        F.count(F.lit(1)).alias("bridge_rows"),
        F.count_distinct("encounter_id").alias("encounters"),
    )


def lookup_orphan_keys(layers: Layers) -> DataFrame:
    """Lookup ids on fact rows with no dimension row, per key column and value."""
    keys = list(LOOKUP_DIMENSIONS.values())
    known = None
    for table, key in LOOKUP_DIMENSIONS.items():
        ids = getattr(layers, table).select(F.lit(key).alias("key_column"), F.col(key).alias("key_value"))
        known = ids if known is None else known.unionByName(ids)
    known = bounded_broadcast(known.where(F.col("key_value").isNotNull()).distinct())
    pairs = layers.fact.select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).alias("key_value")) for k in keys]))
    ).where(F.col("key_value").isNotNull())
    orphans = pairs.join(known, ["key_column", "key_value"], "left_anti")
    return orphans.groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("fact_rows"))


def domain_value_violations(layers: Layers) -> DataFrame:
    """Staged values outside each categorical column's documented domain, with row counts.

    Each row is checked in place against the (small, fixed) domains, and only the
    violations are emitted and counted.
    """
    checks = F.array(
        *[
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(column).alias("value"),
                (F.col(column).isNull() | F.col(column).isin(*allowed)).alias("ok"),
            )
            for column, allowed in DOMAINS.items()
        ]
    )
    violations = layers.staged_records.select(F.inline(F.filter(checks, lambda x: ~x["ok"])))
    return violations.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def dictionary_duplicate_codes(layers: Layers) -> DataFrame:
    """Dictionary codes listed more than once, with their competing names."""
    grouped = layers.staged_diagnosis.groupBy("diagnosis_key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("diagnosis_name")).alias("names"),
    )
    return grouped.where(F.col("copies") >= 2)


def category_rank_ties(layers: Layers) -> DataFrame:
    """Conformed ids whose lowest-rank members hold several codes, and the code chosen."""
    members = diagnosis_members(layers.staged_diagnosis)
    by_rank = members.groupBy("diagnosis_id", "rank").agg(F.array_sort(F.collect_set("diagnosis_key")).alias("tied_keys"))
    lowest = first_per_key(by_rank, ["diagnosis_id"], ["rank"])
    ties = lowest.where(F.size("tied_keys") >= 2)
    chosen = layers.dim_diagnosis.select("diagnosis_id", F.col("diagnosis_key").alias("chosen_key"))
    return ties.join(chosen, "diagnosis_id", "left").select("diagnosis_id", "tied_keys", "chosen_key")


def short_code_collisions(layers: Layers, detail_prefix: str = DIABETES_PREFIX) -> DataFrame:
    """Recorded codes with a one- or two-character stem, and where right-padding sends them.

    ``padded_id`` reads a numeric stem with its leading zeros restored (38 → 03800).
    """
    slots = layers.staged_records.select(F.explode(F.array(*[F.col(s) for s in DIAGNOSIS_SLOTS])).alias("recorded_code"))
    stem = code_stem(F.col("recorded_code"))
    selected = slots.where(
        F.col("recorded_code").isNotNull()
        & ~F.col("recorded_code").startswith(detail_prefix)
        & F.length(stem).between(1, 2)
    )
    counted = selected.groupBy("recorded_code").agg(F.count(F.lit(1)).alias("slot_rows"))
    stem = code_stem(F.col("recorded_code"))
    counted = counted.select(
        "recorded_code",
        conform_recorded_code(F.col("recorded_code"), detail_prefix).alias("diagnosis_id"),
        "slot_rows",
        F.when(stem.rlike(r"^[0-9]+\z"), F.rpad(F.lpad(stem, 3, "0"), 5, "0")).alias("padded_id"),
    )
    known = layers.dictionary_sized(layers.dim_diagnosis.select("diagnosis_id"))
    flagged = counted.join(
        known.select(F.col("diagnosis_id"), F.lit(True).alias("id_in_dictionary")), "diagnosis_id", "left"
    ).join(
        known.select(F.col("diagnosis_id").alias("padded_id"), F.lit(True).alias("padded_in_dictionary")),
        "padded_id",
        "left",
    )
    return flagged.select(
        "recorded_code",
        "diagnosis_id",
        "slot_rows",
        F.coalesce("id_in_dictionary", F.lit(False)).alias("id_in_dictionary"),
        "padded_id",
        F.coalesce("padded_in_dictionary", F.lit(False)).alias("padded_in_dictionary"),
    )


def lookup_description_conflicts(layers: Layers) -> DataFrame:
    """Lookup ids listed more than once within a section, with their descriptions."""
    grouped = (
        layers.staged_mappings.where(F.col("mapping_name").isNotNull())
        .groupBy("mapping_name", "id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("description")).alias("descriptions"),
        )
    )
    return grouped.where(F.col("rows") >= 2)


def column_null_profile(layers: Layers) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every staged encounter column.

    Values are turned into ``(column_name, value)`` rows, counted per pair (combining on
    the map side), then per column, instead of one distinct aggregate per column.
    """
    pairs = layers.staged_records.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(c).alias("value")) for c in STAGED_NAMES]))
    )
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").alias("distinct_values"),
    )


def extract_drift(layers: Layers) -> DataFrame:
    """How far each extract file's values shift, column by column, against all files that landed before it.

    ``drift`` is the total variation distance between the file's shares of each value and those of the earlier rows:
    0 if both are alike, 1 if they have no value in common, null without earlier rows. ``new_values`` counts values,
    null among them, that no earlier row has. A file lands with its first line; files that land at the same moment
    are not compared with each other.

    Rows are counted per file, column and value where they are read. What follows works on these counts alone, so it
    grows with the number of files and of different values, not with the number of encounters. Each task reads lines that
    stand next to each other, so it counts the values of a few files only, however many files there are.
    """
    lines = deal_out(layers.encounter_lines, ["source_file", "line_no"], layers.line_count, in_ranges=True)
    classified = ingest.classify_encounter_lines(distinct_lines(lines))
    records = staging.stage_patient_records(ingest.good_records(classified, lines.columns))
    compared = [c for c in STAGED_NAMES if c not in ("encounter_id", "patient_id")]
    # A row without a column name for each encounter counts the rows of the file.
    values = [F.struct(F.lit(c).alias("column_name"), _as_text(c).alias("value")) for c in compared]
    rows = F.struct(F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("value"))
    pairs = records.select("source_file", F.inline(F.array(*values, rows)))
    counts = pairs.groupBy("source_file", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    landings = layers.encounter_lines.groupBy("source_file").agg(F.unix_micros(F.min("landed_at")).alias("landed"))
    before = Window.partitionBy("column_name", "value").orderBy("landed").rangeBetween(Window.unboundedPreceding, -1)
    shared_dir(layers.encounter_lines.sparkSession)
    # Stored once, because the counts of rows are joined to the counts of values.
    history = counts.join(landings, "source_file").withColumn("n_before", F.sum("n").over(before)).checkpoint()
    sizes = history.where("column_name IS NULL").select(
        "source_file", F.col("n").alias("rows"), F.col("n_before").alias("rows_before")
    )
    # Shares add up to 1 on both sides, so half the sum of all differences is the sum of those above 0.
    excess = F.col("n") / F.col("rows") - F.coalesce("n_before", F.lit(0)) / F.col("rows_before")
    compared_values = history.where("column_name IS NOT NULL").join(bounded_broadcast(sizes), "source_file")
    return compared_values.groupBy("source_file", "column_name").agg(
        F.sum(F.when(F.col("rows_before").isNotNull(), F.greatest(excess, F.lit(0.0)))).alias("drift"),
        F.count_if(F.col("n_before").isNull()).alias("new_values"),
    )
