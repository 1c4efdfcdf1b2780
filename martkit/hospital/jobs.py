"""Runnable jobs: each takes a session and the folder holding the landed line tables.

Every job reads ``encounter_rows``, ``mapping_lines``, ``code_lines`` (and, for archive
jobs, ``landed_archives``) as Parquet under ``folder`` and returns a DataFrame; jobs that
store tables write them under ``location``, or else under a fresh folder inside the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import utc_instant
from martkit.hospital import analyses, audits, dashboards, history, ingest, marts, release, warehouse, withdrawal
from martkit.hospital.checks import run_quality_checks as _run_checks
from martkit.hospital.layers import ARCHIVES, CODE_LINES, ENCOUNTER_LINES, LOOKUP_LINES, Layers
from martkit.hospital.quality_history import extend_quality_history, read_quality_history
from martkit.hospital.schema import STAGED_NAMES
from martkit.plans.tables import TableStore, export_file
from martkit.session import fresh_location, shared_dir
from martkit.sources.archives import archive_errors, archive_members, expand_archives, member_lines, undecodable_members
from martkit.sources.lines import read_table

# Landing time separating the first and second load of the incremental fact job, and
# the training and test encounters of the readmission model.
DEFAULT_CUTOFF = "2026-01-01 00:00:00"


def _layers(spark: SparkSession, folder: str) -> Layers:
    return Layers.from_folder(spark, folder)


def _store(spark: SparkSession, kind: str, location: str | None = None) -> TableStore:
    """A store in ``location``, by default a fresh folder; its namespaces are prefixed with ``kind``."""
    return TableStore(spark, location or fresh_location(spark, kind), prefix=f"{kind}_")


def _replaced(spark: SparkSession, df: DataFrame, table: str, location: str | None) -> DataFrame:
    """Replace a stored mart in full and return its rows."""
    store = _store(spark, "marts", location)
    store.replace(df, warehouse.MARTS, table)
    return store.read(warehouse.MARTS, table)


def _staged(spark: SparkSession, raw: DataFrame, table: str, view: str, location: str | None) -> DataFrame:
    """Store a raw table unless it exists, publish the staging view over it and return the view."""
    store = _store(spark, "staging", location)
    store.create_if_absent(raw, warehouse.RAW, table)
    return warehouse.publish_staging_view(store, view)


# ---- ingest and staging ------------------------------------------------------------
def ingest_encounter_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw encounter table: each distinct good extract line typed into the 50 declared columns."""
    return _layers(spark, folder).raw_patient_records


def quarantine_encounter_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Extract lines rejected by ingest, with the reason and first bad column, for repair."""
    return _layers(spark, folder).encounter_quarantine


def ingest_lookup_mappings(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Raw lookup rows: each id line of the sectioned file with the section it falls under."""
    store = _store(spark, "raw", location)
    store.create_if_absent(_layers(spark, folder).raw_mappings, warehouse.RAW, "raw_mappings")
    return store.read(warehouse.RAW, "raw_mappings")


def ingest_lookup_mappings_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lookup rows read as CSV, so quoted descriptions with commas arrive whole."""
    return ingest.ingest_lookup_mappings(read_table(spark, folder, LOOKUP_LINES), quote_aware=True)


def stage_lookup_mappings(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Staged lookup rows: section names and descriptions trimmed of (no-break) spaces."""
    staged = _staged(spark, _layers(spark, folder).raw_mappings, "raw_mappings", "stg_mappings", location)
    return staged


def ingest_code_dictionary(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Staged diagnosis dictionary: code and name cut from each Latin-1 fixed-width line."""
    staged = _staged(spark, _layers(spark, folder).raw_diagnosis, "raw_diagnosis", "stg_diagnosis", location)
    return staged


def stage_patient_records(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Staged encounters: standard column names, values unchanged, with line provenance."""
    staged = _staged(spark, _layers(spark, folder).raw_patient_records, "raw_patient_records", "stg_patient_records", location)
    return staged.select(*STAGED_NAMES, "source_file", "line_no")


def expand_landed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Members of every readable landed zip archive, with their decompressed bytes."""
    return archive_members(expand_archives(read_table(spark, folder, ARCHIVES)))


# ---- marts ---------------------------------------------------------------------------
def build_dim_admission_types(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Admission type dimension from its lookup section."""
    return _replaced(spark, _layers(spark, folder).dim_admission_types, "dim_admission_types", location)


def build_dim_admission_sources(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Admission source dimension from its lookup section."""
    return _replaced(spark, _layers(spark, folder).dim_admission_sources, "dim_admission_sources", location)


def build_dim_discharge_dispositions(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Discharge disposition dimension from its lookup section."""
    return _replaced(spark, _layers(spark, folder).dim_discharge_dispositions, "dim_discharge_dispositions", location)


def build_dim_diagnosis(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Diagnosis dimension: one row per conformed id, named by its first member code."""
    return _replaced(spark, _layers(spark, folder).dim_diagnosis, "dim_diagnosis", location)


def build_bridge_visit_diagnosis(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Encounter-to-diagnosis bridge: one row per filled slot, conformed to the dimension's id."""
    return _replaced(spark, _layers(spark, folder).bridge, "bridge_patient_visits_diagnosis", location)


def bridge_restored_leading_zeros(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge variant that reads one- or two-digit codes with their leading zeros restored."""
    return marts.bridge_visit_diagnosis(_layers(spark, folder).staged_records, restore_zeros=True)


def load_fact_patient_visits(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """First load of the stored encounter fact, every staged line stamped with the load time."""
    return warehouse.load_fact_once(_layers(spark, folder), _store(spark, "fact", location))


def _stored_export(
    spark: SparkSession, df: DataFrame, name: str, location: str | None = None, file_format: str = "csv", single_file: bool = False
) -> DataFrame:
    """Store ``df`` once, write its export file from the stored rows, return the stored rows."""
    store = _store(spark, "export", location)
    store.replace(df, "exports", name)
    stored = store.read("exports", name)
    export_file(stored, f"{store.root}/exports.files/{name}.{file_format}", file_format, single_file)
    return stored


def export_diabetes_cohort(
    spark: SparkSession, folder: str, location: str | None = None, file_format: str = "csv", single_file: bool = False
) -> DataFrame:
    """Diabetes cohort export (one row per matching slot), stored, and written as CSV or Parquet.

    The export is a folder of files in ``exports.files`` under ``location``; ``single_file`` asks for one file.
    """
    export = _layers(spark, folder).with_stored_records().export
    return _stored_export(spark, export, "export_diabetes_stats", location, file_format, single_file)


def run_quality_checks(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Failures of the warehouse's 22 declared tests, one row per test."""
    layers = _layers(spark, folder).with_stored_records()
    tables = {
        "dim_admission_types": layers.dim_admission_types,
        "dim_admission_sources": layers.dim_admission_sources,
        "dim_discharge_dispositions": layers.dim_discharge_dispositions,
        "dim_diagnosis": layers.dim_diagnosis,
        "fact_patient_visits": layers.fact,
        "bridge_patient_visits_diagnosis": layers.bridge,
        "export_diabetes_stats": layers.export,
    }
    bounds = {
        "dim_admission_types": layers.lookup_lines,
        "dim_admission_sources": layers.lookup_lines,
        "dim_discharge_dispositions": layers.lookup_lines,
        "dim_diagnosis": layers.code_lines,
    }
    return _replaced(spark, _run_checks(tables, bounds, layers.line_count), "quality_report", location)


def withdraw_extract_files(
    spark: SparkSession, folder: str, files: list[str] | None = None, location: str | None = None
) -> DataFrame:
    """Take extract files back out of a stored warehouse; what became of each encounter that they held.

    By default these are the extract and the correction that landed last. Files that the warehouse lacks are taken in first.
    """
    layers, store = _layers(spark, folder), _store(spark, "withdrawal", location)
    withdrawal.keep_warehouse(layers, store)
    return withdrawal.withdraw_files(store, files or withdrawal.latest_files(layers.encounter_lines))


def quality_history(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, location: str | None = None) -> DataFrame:
    """Failures of the 22 declared tests after each landing day, in a stored history that new days extend.

    A new history starts with the days before ``cutoff``, a midnight in UTC, and is then extended with all others.
    """
    store = _store(spark, "quality", location)
    for landed in (_landed(spark, folder, cutoff)[0], _layers(spark, folder)):
        extend_quality_history(landed, store)
    return read_quality_history(store)


# ---- stored builds ---------------------------------------------------------------------
def warehouse_build(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Full stored build; one row per stored table with its row count."""
    result = warehouse.build_warehouse(_layers(spark, folder), _store(spark, "warehouse", location))
    return result.row_counts()


def refresh_warehouse(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Take new extract files into the warehouse stored at ``location``; rows of each table before and after.

    Builds the warehouse if there is none.
    """
    return warehouse.refresh_warehouse(_layers(spark, folder), _store(spark, "warehouse", location))


def _landed(spark: SparkSession, folder: str, cutoff: str) -> tuple[Layers, Layers]:
    """The layers over encounter lines landed before the cutoff, and over those landed since."""
    layers, at = _layers(spark, folder), F.col("landed_at") < utc_instant(cutoff)
    return tuple(Layers(layers.encounter_lines.where(part), layers.lookup_lines, layers.code_lines) for part in (at, ~at))


def warehouse_refresh(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, location: str | None = None) -> DataFrame:
    """A warehouse built from lines landed before the cutoff, then refreshed with all lines: growth of each table."""
    location = location or fresh_location(spark, "warehouse")
    warehouse.build_warehouse(_landed(spark, folder, cutoff)[0], _store(spark, "warehouse", location))
    return refresh_warehouse(spark, folder, location)


def encounter_history(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, location: str | None = None) -> DataFrame:
    """All versions of every encounter with the time each held, stored and extended in landing order."""
    store = _store(spark, "history", location)
    for landed in _landed(spark, folder, cutoff):
        history.extend_history(landed.staged_lines_with_copies, store)
    return history.read_history(store)


def incremental_fact_append(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, location: str | None = None
) -> DataFrame:
    """Fact loaded from lines landed before the cutoff, then rerun with all lines: unseen ids only."""
    return warehouse.incremental_fact_append(
        spark,
        read_table(spark, folder, ENCOUNTER_LINES),
        read_table(spark, folder, LOOKUP_LINES),
        read_table(spark, folder, CODE_LINES),
        _store(spark, "incremental", location),
        cutoff,
    )


def upsert_fact_patient_visits(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, location: str | None = None
) -> DataFrame:
    """Stored fact merged in landing order, so that each encounter id holds its latest landed version."""
    store = _store(spark, "upsert", location)
    merged = [warehouse.upsert_fact(landed, store) for landed in _landed(spark, folder, cutoff)]
    return merged[-1]


# ---- analyses ------------------------------------------------------------------------
def admission_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Diabetes-cohort encounters and patients by admission source and type."""
    return analyses.admission_mix(_layers(spark, folder))


def discharge_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Diabetes-cohort encounters, mean stay and 30-day readmission share by discharge disposition."""
    return analyses.discharge_outcomes(_layers(spark, folder))


def diagnosis_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct encounters by diagnosis category, id and age band, with subtotals."""
    return analyses.diagnosis_drilldown(_layers(spark, folder))


def cohort_summary_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Diabetes-cohort counts and stay statistics by age band, stored and written as CSV."""
    return _stored_export(spark, analyses.cohort_summary_by_age(_layers(spark, folder)), "cohort_summary_by_age")


def anonymous_cohort_release(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The diabetes cohort in a form that singles out no patient, stored and written as CSV for partners."""
    released = release.anonymous_release(release.cohort_records(_layers(spark, folder)))
    return _stored_export(spark, released, "anonymous_cohort_release", location)


def treatment_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters by medication, its status, age band, gender and readmission outcome."""
    return analyses.treatment_outcomes(_layers(spark, folder))


def readmission_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters and 30-day readmission share per conformed diagnosis id."""
    return analyses.readmission_by_diagnosis(_layers(spark, folder))


def diagnosis_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters per conformed diagnosis id month by month, with share and change."""
    return analyses.diagnosis_trends(_layers(spark, folder))


def adjusted_readmission_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Odds of 30-day readmission by A1C result and treatment, adjusted for age, stay and earlier use."""
    return analyses.adjusted_readmission_odds(_layers(spark, folder))


def length_of_stay_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Length-of-stay statistics (with exact lower median) per conformed diagnosis id."""
    return analyses.length_of_stay_by_diagnosis(_layers(spark, folder))


def top_diagnoses_per_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent conformed diagnoses in each age band."""
    return analyses.top_diagnoses_per_age_band(_layers(spark, folder))


def primary_diagnosis_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters by conformed primary diagnosis with their share and readmission share."""
    return analyses.primary_diagnosis_mix(_layers(spark, folder))


def comorbidity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters per pair of distinct conformed diagnoses recorded together."""
    return analyses.comorbidity_pairs(_layers(spark, folder))


def diabetes_cohort_patients(spark: SparkSession, folder: str) -> DataFrame:
    """One row per diabetes-cohort patient: encounters, days in hospital, any 30-day readmission."""
    return analyses.diabetes_cohort_patients(_layers(spark, folder))


def patient_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient: encounters, days in hospital, prior inpatient visits, 30-day readmissions."""
    return analyses.patient_utilization(_layers(spark, folder))


def encounters_per_patient_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of patients by their number of current encounters."""
    return analyses.encounters_per_patient_histogram(_layers(spark, folder))


def medication_usage_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Per age band and medication: encounters using it and their share of the band."""
    return analyses.medication_usage_by_age(_layers(spark, folder))


def a1c_result_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Diabetes-cohort encounters by A1C result and medication change, with readmission share."""
    return analyses.a1c_result_outcomes(_layers(spark, folder))


def visit_detail_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per current encounter with lookup descriptions and named diagnoses."""
    return analyses.visit_detail_wide(_layers(spark, folder))


def specialty_payer_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Current encounters, patients and mean stay by admitting specialty and payer."""
    return analyses.specialty_payer_mix(_layers(spark, folder))


def readmission_by_prior_inpatient(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission shares by the number of inpatient visits in the prior year."""
    return analyses.readmission_by_prior_inpatient(_layers(spark, folder))


def approx_distinct_patients_by_disposition(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters and sketched distinct patients per discharge disposition."""
    return analyses.approx_distinct_patients_by_disposition(_layers(spark, folder))


def approx_stay_percentiles_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile stay per conformed diagnosis id."""
    return analyses.approx_stay_percentiles_by_diagnosis(_layers(spark, folder))


def approx_top_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent conformed diagnosis ids, counted in bounded memory."""
    return analyses.approx_top_diagnoses(_layers(spark, folder))


def refresh_analyses(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Bring five stored analyses up to date, landing day by landing day; what each day changed in them."""
    return dashboards.refresh_analyses(_layers(spark, folder), _store(spark, "analyses", location))


# ---- audits --------------------------------------------------------------------------
def file_landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, copies, header, good and bad lines and encounters, to reconcile loads."""
    return audits.file_landing_audit(_layers(spark, folder))


def late_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from each file's extract day to its landing, flagging deliveries over a week late."""
    return audits.late_extract_files(read_table(spark, folder, ENCOUNTER_LINES))


def encounter_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Field-level changes between consecutive landed versions of each encounter."""
    return audits.encounter_version_changes(_layers(spark, folder))


def encounter_identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Encounter ids whose landed versions disagree on the patient."""
    return audits.encounter_identity_conflicts(_layers(spark, folder))


def diagnosis_orphan_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge diagnosis ids missing from the dictionary, with row and encounter counts."""
    return audits.diagnosis_orphan_codes(_layers(spark, folder))


def lookup_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup ids on fact rows that have no dimension row, per key column and value."""
    return audits.lookup_orphan_keys(_layers(spark, folder))


def domain_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Staged categorical values outside their documented domain, with row counts."""
    return audits.domain_value_violations(_layers(spark, folder))


def dictionary_duplicate_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary codes listed more than once, with their competing names."""
    return audits.dictionary_duplicate_codes(_layers(spark, folder))


def category_rank_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed ids whose lowest-rank member codes tie, and the code the dimension chose."""
    return audits.category_rank_ties(_layers(spark, folder))


def short_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded codes whose dropped leading zeros send them to the wrong category."""
    return audits.short_code_collisions(_layers(spark, folder))


def lookup_description_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup ids listed more than once within a section, with their descriptions."""
    return audits.lookup_description_conflicts(_layers(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every staged encounter column."""
    return audits.column_null_profile(_layers(spark, folder))


def extract_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each extract file's values shift against all earlier deliveries, per column."""
    return audits.extract_drift(_layers(spark, folder))


# ---- readmission model -------------------------------------------------------------------
def readmission_risk_model(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Train the 30-day readmission model on earlier encounters; test-set size, rate and AUC."""
    from martkit.hospital.model import fit_readmission_model

    current = _layers(spark, folder).current_encounters
    _, metrics = fit_readmission_model(current, cutoff, f"{fresh_location(spark, 'model')}/readmission")
    return metrics


def readmission_risk_scores(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Estimated 30-day readmission probability for every current encounter."""
    from martkit.hospital.model import risk_scores

    current = _layers(spark, folder).current_encounters
    return risk_scores(current, cutoff, f"{fresh_location(spark, 'model')}/readmission")


# ---- builds from zip deliveries ----------------------------------------------------------
EXTRACT_MEMBERS = r"(?i)\.csv\z"


def archived_encounter_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Encounter extract lines of the CSV members of every readable landed archive.

    Each member is one extract file: ``source_file`` is ``<archive_path>/<member_name>``
    and ``landed_at`` is the archive's landing time.
    """
    archives = read_table(spark, folder, ARCHIVES)
    members = archive_members(expand_archives(archives))
    lines = member_lines(members, EXTRACT_MEMBERS).join(archives.select("archive_path", "landed_at"), "archive_path")
    return lines.select(
        F.concat_ws("/", "archive_path", "member_name").alias("source_file"), "line_no", "line", "landed_at"
    )


def archive_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Landed archives that cannot be read, with the error, so that their senders can deliver them again."""
    errors = archive_errors(expand_archives(read_table(spark, folder, ARCHIVES)))
    return errors.groupBy("archive_path").agg(F.min("error").alias("error"))


def unreadable_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Landed archives, and extracts in them, that give no encounter lines: ``archive_path`` and ``error``."""
    expanded = expand_archives(read_table(spark, folder, ARCHIVES))
    return archive_errors(expanded).union(undecodable_members(archive_members(expanded), EXTRACT_MEMBERS)).distinct()


def warehouse_build_from_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The whole build with encounters taken from the landed zip deliveries.

    What could not be read is stored as ``unreadable_archives``.
    """
    shared_dir(spark)
    layers = Layers(
        archived_encounter_lines(spark, folder).checkpoint(),  # expanded once, then counted and parsed
        read_table(spark, folder, LOOKUP_LINES),
        read_table(spark, folder, CODE_LINES),
    )
    store = _store(spark, "archive_warehouse")
    store.ensure_namespace(warehouse.RAW)
    store.replace(unreadable_archives(spark, folder), warehouse.RAW, "unreadable_archives")
    return warehouse.build_warehouse(layers, store).row_counts()
