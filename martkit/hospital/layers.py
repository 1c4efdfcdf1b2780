"""The warehouse's layers as lazy DataFrames over the three landed line tables.

``Layers`` wires ingest, staging and marts together without storing anything: each
property is a DataFrame plan, built on first use. Stored builds
(:mod:`martkit.hospital.warehouse`) write these same plans to tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.hospital import ingest, marts, staging
from martkit.hospital.schema import DIAGNOSIS_SLOTS
from martkit.operators.shaping import bounded_broadcast, deal_out, fits_broadcast, latest_per_key
from martkit.sources.lines import read_table, spread_lines

# The landed line tables the warehouse reads.
ENCOUNTER_LINES = "encounter_rows"
LOOKUP_LINES = "mapping_lines"
CODE_LINES = "code_lines"
ARCHIVES = "landed_archives"

# Order of versions of one encounter: the latest landing wins, then the larger file name,
# then the larger line number.
VERSION_ORDER = ["landed_at", "source_file", "line_no"]


def extract_day() -> Column:
    """The day that an extract file covers, from its name; null if the name has none."""
    name = F.substring_index(F.col("source_file"), "/", -1)
    digits = F.regexp_extract(name, r"(?:extract|correction)_([0-9]{8})", 1)
    return F.to_date(F.try_to_timestamp(F.when(digits != "", digits), F.lit("yyyyMMdd")))


def lookup_slot_values(base: DataFrame, small: DataFrame, key: str, value: str, names: list[str]) -> DataFrame:
    """Add ``names[i]``: ``value`` of the ``small`` row whose ``key`` equals slot i's conformed id.

    The same ``small`` DataFrame is joined once per slot under a different alias, so a
    broadcast of it is built once and reused by all three joins. ``small`` must hold each
    key once.
    """
    conform = marts.slot_ids()
    out = base
    for i, (slot, name) in enumerate(zip(DIAGNOSIS_SLOTS, names)):
        alias = f"_slot{i}"
        out = out.join(small.alias(alias), conform(out[slot]) == F.col(f"{alias}.{key}"), "left").select(
            *[out[c] for c in out.columns], F.col(f"{alias}.{value}").alias(name)
        )
    return out


@dataclass
class Layers:
    """Lazy raw, staging and mart DataFrames over landed line tables."""

    encounter_lines: DataFrame
    lookup_lines: DataFrame
    code_lines: DataFrame
    load_ts: Column = field(default_factory=F.current_timestamp)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, load_ts: Column | None = None) -> "Layers":
        """Read the three line tables stored as Parquet under ``folder``."""
        return cls(
            read_table(spark, folder, ENCOUNTER_LINES),
            read_table(spark, folder, LOOKUP_LINES),
            read_table(spark, folder, CODE_LINES),
            load_ts if load_ts is not None else F.current_timestamp(),
        )

    # ---- raw ---------------------------------------------------------------
    @cached_property
    def line_count(self) -> int:
        """The number of landed encounter lines, copies included."""
        return self.encounter_lines.count()

    @cached_property
    def classified_lines(self) -> DataFrame:
        """Every encounter line, copies included, classified and typed."""
        return ingest.classify_encounter_lines(spread_lines(self.encounter_lines, rows=self.line_count))

    @cached_property
    def distinct_classified_lines(self) -> DataFrame:
        """Every encounter line once, classified and typed."""
        return ingest.classify_distinct_lines(self.encounter_lines, rows=self.line_count)

    @cached_property
    def raw_patient_records(self) -> DataFrame:
        return ingest.good_records(self.distinct_classified_lines, self.encounter_lines.columns)

    @cached_property
    def encounter_quarantine(self) -> DataFrame:
        return ingest.bad_lines(self.distinct_classified_lines)

    @cached_property
    def raw_mappings(self) -> DataFrame:
        return ingest.ingest_lookup_mappings(self.lookup_lines)

    @cached_property
    def raw_diagnosis(self) -> DataFrame:
        return ingest.ingest_code_dictionary(self.code_lines)

    def dictionary_sized(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` (derived from the dictionary without adding rows) if the dictionary is small."""
        return bounded_broadcast(df, bounded_by=self.code_lines)

    def lookup_sized(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` (derived from the lookup file without adding rows) if that file is small."""
        return bounded_broadcast(df, bounded_by=self.lookup_lines)

    def with_stored_records(self) -> "Layers":
        """Cut the lineage of the parsed raw records with a checkpoint in the shared folder.

        Jobs that derive several tables (fact, bridge, export, checks) from the records
        then read the stored rows instead of parsing the landed lines once per table.
        """
        from martkit.session import shared_dir

        shared_dir(self.encounter_lines.sparkSession)
        self.__dict__["raw_patient_records"] = self.raw_patient_records.checkpoint(eager=True)
        return self

    def with_stored_dimensions(self) -> "Layers":
        """Read the lookup file and the dictionary once, for jobs that join them again and again."""
        from martkit.session import shared_dir

        shared_dir(self.encounter_lines.sparkSession)
        for name in ("staged_mappings", "dim_diagnosis"):
            self.__dict__[name] = getattr(self, name).checkpoint(eager=True)
        return self

    def with_current_encounters(self, current: DataFrame) -> "Layers":
        """Use stored current encounters (such as a merged fact) instead of re-deriving them.

        ``current`` must hold one row per encounter id with the staged columns; analyses
        then read it instead of parsing the landed lines.
        """
        self.__dict__["current_encounters"] = current
        return self

    # ---- staging -----------------------------------------------------------
    @cached_property
    def staged_records(self) -> DataFrame:
        return staging.stage_patient_records(self.raw_patient_records)

    @cached_property
    def staged_mappings(self) -> DataFrame:
        return staging.stage_lookup_mappings(self.raw_mappings)

    @cached_property
    def staged_diagnosis(self) -> DataFrame:
        return staging.stage_diagnosis(self.raw_diagnosis)

    # ---- marts -------------------------------------------------------------
    @cached_property
    def dim_admission_types(self) -> DataFrame:
        return marts.dim_admission_types(self.staged_mappings)

    @cached_property
    def dim_admission_sources(self) -> DataFrame:
        return marts.dim_admission_sources(self.staged_mappings)

    @cached_property
    def dim_discharge_dispositions(self) -> DataFrame:
        return marts.dim_discharge_dispositions(self.staged_mappings)

    @cached_property
    def dim_diagnosis(self) -> DataFrame:
        return marts.dim_diagnosis(self.staged_diagnosis)

    @cached_property
    def bridge(self) -> DataFrame:
        return marts.bridge_visit_diagnosis(self.staged_records)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.fact_patient_visits(self.staged_records, self.load_ts)

    @cached_property
    def export(self) -> DataFrame:
        return marts.export_diabetes_stats(
            self.dim_diagnosis, self.bridge, self.fact, self.dim_discharge_dispositions, rows=self.line_count
        )

    # ---- current encounters ------------------------------------------------
    @cached_property
    def staged_lines_with_copies(self) -> DataFrame:
        """Staged rows of every good line, copies not removed.

        For computations where a copy changes nothing - the latest version of an id, or
        differences between consecutive versions - this saves looking for copies.
        """
        return staging.stage_patient_records(
            self.classified_lines.where(F.col("kind") == ingest.KIND_GOOD).drop("line", "kind", "reason", "bad_column")
        )

    @cached_property
    def current_encounters(self) -> DataFrame:
        """One row per encounter id: its latest landed version (staged columns, provenance).

        Copies of a line are equal, so they need no separate de-duplication here: the
        latest-version pick keeps exactly one row per id either way.
        """
        lines = deal_out(self.staged_lines_with_copies, ["encounter_id"], self.line_count)
        return latest_per_key(lines, ["encounter_id"], VERSION_ORDER)

    def current_slot_ids(
        self, carry: tuple[str, ...] = (), distinct_per_encounter: bool = True, restore_zeros: bool = False
    ) -> DataFrame:
        """``(encounter_id, diagnosis_id, *carry)`` from the slots of current encounters.

        With ``distinct_per_encounter`` an id counts once per encounter (at most three ids
        per encounter, deduplicated within the row, so no shuffle is needed).
        """
        conform = marts.slot_ids(restore_zeros)
        ids = F.array(*[conform(F.col(s)) for s in DIAGNOSIS_SLOTS])
        if distinct_per_encounter:
            ids = F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))
        rows = self.current_encounters.select("encounter_id", *carry, F.explode(ids).alias("diagnosis_id"))
        return rows.where(F.col("diagnosis_id").isNotNull()).select("encounter_id", "diagnosis_id", *carry)

    def with_cohort_flag(self, df: DataFrame | None = None) -> DataFrame:
        """Current encounters with ``in_cohort``: some slot conforms to a diabetes dimension id.

        The diabetes ids come from the dictionary (a fixed-size input), so they are checked
        for size and broadcast; each slot is looked up with a broadcast hash join, which
        needs no shuffle of the encounters.
        """
        base = df if df is not None else self.current_encounters
        cohort_ids = marts.diabetes_diagnoses(self.dim_diagnosis).select("diagnosis_id").distinct()
        hits = cohort_ids.select(F.col("diagnosis_id").alias("_dx"), F.lit(True).alias("_hit"))
        hits = F.broadcast(hits) if fits_broadcast(self.code_lines) else hits
        names = [f"_hit{i}" for i in range(len(DIAGNOSIS_SLOTS))]
        flagged = lookup_slot_values(base, hits, "_dx", "_hit", names)
        in_cohort = F.coalesce(*[F.col(n) for n in names], F.lit(False))
        return flagged.withColumn("in_cohort", in_cohort).drop(*names)

    def cohort(self) -> DataFrame:
        """Current encounters in the diabetes cohort, each once."""
        return self.with_cohort_flag().where(F.col("in_cohort")).drop("in_cohort")
