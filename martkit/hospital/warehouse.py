"""Stored builds of the warehouse: ingest, staging views, marts, fact loads, export, tests.

The build is written so that running it again, after success or after a stop at any
point, ends with the same stored tables as one uninterrupted run:

* extract files are taken in once: each run parses only files that the raw tables do not hold yet;
* the lookup and dictionary tables are created once, or replaced on request;
* staging is a set of catalog views over the raw tables (no stored rows);
* the bridge gets what new loads of encounters add to it;
* dimensions, export and the test report are replaced in full;
* the fact is appended by unseen encounter id, one atomically published load at a time,
  so no encounter is loaded twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import utc_instant
from martkit.hospital import ingest, marts, staging
from martkit.hospital.checks import run_quality_checks
from martkit.hospital.layers import VERSION_ORDER, Layers
from martkit.hospital.schema import RAW_NAMES, STAGED_NAMES, STAGED_RENAMES
from martkit.operators.shaping import bounded_broadcast
from martkit.plans.tables import TableStore, export_file

RAW, STAGING, MARTS, EXPORTS = "raw", "staging", "marts", "exports"
NAMESPACES = (RAW, STAGING, MARTS, EXPORTS)
RECORDS, QUARANTINE, BRIDGE = "raw_patient_records", "encounter_quarantine", "bridge_patient_visits_diagnosis"
FACT = "fact_patient_visits"
CURRENT_FACT = "fact_current"
LINE_KEYS = ("source_file", "line_no")

# Stored tables of one build, in build order, with their namespace.
STORED_TABLES: list[tuple[str, str]] = [
    (RAW, "raw_patient_records"),
    (RAW, "encounter_quarantine"),
    (RAW, "raw_mappings"),
    (RAW, "raw_diagnosis"),
    (MARTS, "dim_admission_types"),
    (MARTS, "dim_admission_sources"),
    (MARTS, "dim_discharge_dispositions"),
    (MARTS, "dim_diagnosis"),
    (MARTS, "bridge_patient_visits_diagnosis"),
    (MARTS, "fact_patient_visits"),
    (EXPORTS, "export_diabetes_stats"),
    (MARTS, "quality_report"),
    (RAW, "unreadable_archives"),  # only in builds from archives
]


def _staging_view_sql(store: TableStore) -> dict[str, str]:
    """SQL of the three staging views, over the stored raw tables."""
    renamed = ", ".join(f"`{n}` AS `{STAGED_RENAMES.get(n, n)}`" for n in RAW_NAMES)
    # Space and no-break space, as the characters of a SQL string literal.
    trim = " \\u00A0"
    return {
        "stg_patient_records": (
            f"SELECT {renamed}, source_file, line_no, landed_at FROM {store.qualified(RAW, 'raw_patient_records')}"
        ),
        "stg_mappings": (
            "SELECT source_file, line_no, btrim(mapping_name, '" + trim + "') AS mapping_name, id, "
            "btrim(description, '" + trim + "') AS description "
            f"FROM {store.qualified(RAW, 'raw_mappings')}"
        ),
        "stg_diagnosis": (
            "SELECT source_file, line_no, diagnosis_id AS diagnosis_key, diagnosis_name "
            f"FROM {store.qualified(RAW, 'raw_diagnosis')}"
        ),
    }


@dataclass
class BuildResult:
    store: TableStore
    export_path: str

    def row_counts(self) -> DataFrame:
        """One row per stored table: ``(table_name, row_count)``, counted in one job."""
        parts = [
            self.store.read(ns, name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for ns, name in STORED_TABLES
            if self.store.exists(ns, name)
        ]
        counts = parts[0]
        for part in parts[1:]:
            counts = counts.unionByName(part)
        return counts


def build_warehouse(
    layers: Layers,
    store: TableStore,
    load_ts: Column | None = None,
    refresh_raw: bool = False,
    export_format: str = "csv",
    single_file: bool = False,
) -> BuildResult:
    """Run ingest, staging, dimensions, bridge, fact, export and tests, in order.

    ``refresh_raw`` takes in extract files that landed since the last run, and the current lookup and
    dictionary files, instead of keeping the first load. Test failures are written to the report and never
    stop the export. ``export_format`` is csv or parquet; ``single_file`` asks for one file instead of a folder.
    """
    stamp = load_ts if load_ts is not None else F.current_timestamp()
    _, staged_mappings, staged_diagnosis = load_raw_and_staging(layers, store, refresh_raw)

    store.replace(marts.dim_admission_types(staged_mappings), MARTS, "dim_admission_types")
    store.replace(marts.dim_admission_sources(staged_mappings), MARTS, "dim_admission_sources")
    store.replace(marts.dim_discharge_dispositions(staged_mappings), MARTS, "dim_discharge_dispositions")
    store.replace(marts.dim_diagnosis(staged_diagnosis), MARTS, "dim_diagnosis")
    extend_bridge(store)
    extend_fact(store, stamp)

    tables = {name: store.read(ns, name) for ns, name in STORED_TABLES[4:10]}
    encounters = tables[FACT].count()
    export = marts.export_diabetes_stats(
        tables["dim_diagnosis"],
        tables["bridge_patient_visits_diagnosis"],
        tables["fact_patient_visits"],
        tables["dim_discharge_dispositions"],
        rows=encounters,
    )
    store.replace(export, EXPORTS, "export_diabetes_stats")
    export_path = f"{store.root}/{EXPORTS}.files/export_diabetes_stats.{export_format}"
    export_file(store.read(EXPORTS, "export_diabetes_stats"), export_path, export_format, single_file)

    tables["export_diabetes_stats"] = store.read(EXPORTS, "export_diabetes_stats")
    raw_mappings, raw_diagnosis = store.read(RAW, "raw_mappings"), store.read(RAW, "raw_diagnosis")
    bounds = {
        "dim_admission_types": raw_mappings,
        "dim_admission_sources": raw_mappings,
        "dim_discharge_dispositions": raw_mappings,
        "dim_diagnosis": raw_diagnosis,
    }
    store.replace(run_quality_checks(tables, bounds, encounters), MARTS, "quality_report")
    return BuildResult(store, export_path)


def publish_staging_view(store: TableStore, view: str) -> DataFrame:
    """Publish one staging view over its stored raw table and return it."""
    store.publish_view(STAGING, view, _staging_view_sql(store)[view])
    return store.spark.table(store.qualified(STAGING, view))


def take_in_extracts(layers: Layers, store: TableStore) -> None:
    """Add the extract files that the raw tables do not hold yet, as one load of records and of rejected lines.

    Lines are parsed once, into a work table that both are written from. Rejected lines are published first:
    a load of them without records is from a run that stopped in between, and is taken out.
    """
    for load in store.loads(RAW, QUARANTINE) - store.loads(RAW, RECORDS):
        store.withdraw_load(RAW, QUARANTINE, load)
    lines = layers.encounter_lines
    if store.exists(RAW, RECORDS):
        known = store.read(RAW, RECORDS).select("source_file").union(store.read(RAW, QUARANTINE).select("source_file"))
        lines = lines.join(bounded_broadcast(known.distinct()), "source_file", "left_anti")
    new = Layers(lines.select(layers.encounter_lines.columns), layers.lookup_lines, layers.code_lines)
    parsed = new.distinct_classified_lines.where(F.col("kind") != ingest.KIND_HEADER)
    with store.work_table(parsed) as rows:
        if rows.isEmpty() and store.exists(RAW, RECORDS):
            return
        load = uuid.uuid4().hex
        # Both select their lines from rows that are distinct already.
        rejected = rows.where(F.col("kind") == ingest.KIND_BAD)
        store.append_load(rejected.select(*LINE_KEYS, "line", "reason", "bad_column"), RAW, QUARANTINE, load)
        records = rows.where(F.col("kind") == ingest.KIND_GOOD)
        store.append_load(records.select(*RAW_NAMES, *[c for c in lines.columns if c != "line"]), RAW, RECORDS, load)


def extend_bridge(store: TableStore) -> None:
    """Add to the stored bridge what the loads of encounters that it lacks give."""
    for load in sorted(store.loads(RAW, RECORDS) - store.loads(MARTS, BRIDGE)):
        records = staging.stage_patient_records(store.read_load(RAW, RECORDS, load))
        store.append_load(marts.bridge_visit_diagnosis(records), MARTS, BRIDGE, load)


def extend_fact(store: TableStore, stamp: Column) -> None:
    """Insert the encounters with unseen ids into the stored fact.

    The fact holds every id of the loads of records that it was made from, so only other loads are looked at. A load of
    the fact bears the id of the last load of records in it.
    """
    new = sorted(store.loads(RAW, RECORDS) - store.loads(MARTS, FACT))
    if new:
        records = reduce(DataFrame.unionByName, [store.read_load(RAW, RECORDS, load) for load in new])
        fact = marts.fact_patient_visits(staging.stage_patient_records(records), stamp)
        store.append_new_keys(fact, MARTS, FACT, "encounter_id", new[-1])


def load_raw_and_staging(
    layers: Layers, store: TableStore, refresh_raw: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store the raw tables (once, or refreshed) and publish the staging views over them.

    Returns the staged encounter, mapping and dictionary views.
    """
    for ns in NAMESPACES:
        store.ensure_namespace(ns)

    if refresh_raw or not store.exists(RAW, RECORDS):
        take_in_extracts(layers, store)
    for name, df in {"raw_mappings": layers.raw_mappings, "raw_diagnosis": layers.raw_diagnosis}.items():
        if refresh_raw:
            store.replace(df, RAW, name)
        else:
            store.create_if_absent(df, RAW, name)

    staged_records, staged_mappings, staged_diagnosis = (
        publish_staging_view(store, view) for view in ("stg_patient_records", "stg_mappings", "stg_diagnosis")
    )
    return staged_records, staged_mappings, staged_diagnosis


def refresh_warehouse(layers: Layers, store: TableStore) -> DataFrame:
    """Take what has landed since the last build into a stored warehouse, and report how each table grew.

    Finds the tables by the store's folder, so it also continues the work of an earlier session. The fact gains
    encounters with unseen ids only. Returns ``table_name``, ``rows_before`` (0 if the table is new) and ``rows_after``.
    """
    store.attach(NAMESPACES)
    before = {}
    if any(store.exists(ns, name) for ns, name in STORED_TABLES):
        before = {row.table_name: row.row_count for row in BuildResult(store, "").row_counts().collect()}
    after = build_warehouse(layers, store, refresh_raw=True).row_counts()
    known = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else F.lit(None).cast("map<string,bigint>")
    grown = F.coalesce(F.try_element_at(known, F.col("table_name")), F.lit(0)).cast("bigint")
    return after.select("table_name", grown.alias("rows_before"), F.col("row_count").alias("rows_after"))


def load_fact_once(layers: Layers, store: TableStore, load_ts: Column | None = None) -> DataFrame:
    """First load of the fact from staged encounters; later calls insert unseen ids only."""
    stamp = load_ts if load_ts is not None else F.current_timestamp()
    store.ensure_namespace(MARTS)
    store.append_new_keys(marts.fact_patient_visits(layers.staged_records, stamp), MARTS, "fact_patient_visits", "encounter_id")
    return store.read(MARTS, "fact_patient_visits").select(*STAGED_NAMES, "load_ts")


def incremental_fact_append(
    spark: SparkSession, encounter_lines: DataFrame, lookup_lines: DataFrame, code_lines: DataFrame,
    store: TableStore, cutoff: str,
) -> DataFrame:
    """Load the fact from lines landed before ``cutoff``, then rerun after the rest land.

    The second run refreshes raw and staging from all lines and inserts only encounters
    with unseen ids; existing rows keep their values and load time.
    """
    before = encounter_lines.where(F.col("landed_at") < utc_instant(cutoff))
    for lines, refresh in ((before, False), (encounter_lines, True)):
        load_raw_and_staging(Layers(lines, lookup_lines, code_lines), store, refresh)
        extend_fact(store, F.current_timestamp())
    return store.read(MARTS, "fact_patient_visits").select(*STAGED_NAMES, "load_ts")


def upsert_fact(layers: Layers, store: TableStore, load_ts: Column | None = None, table: str = CURRENT_FACT) -> DataFrame:
    """Merge staged encounters into the stored fact so each id holds its latest version."""
    merge_fact(layers.current_encounters, store, load_ts, table)
    return store.read(MARTS, table).select(*STAGED_NAMES, "load_ts")


def merge_fact(staged: DataFrame, store: TableStore, load_ts: Column | None = None, table: str = CURRENT_FACT) -> None:
    """Merge staged lines into the stored fact of current encounters."""
    store.ensure_namespace(MARTS)
    store.merge_latest(
        staged.select(*STAGED_NAMES, *VERSION_ORDER),
        MARTS,
        table,
        key="encounter_id",
        version=VERSION_ORDER,
        compare=STAGED_NAMES,
        stamp=load_ts if load_ts is not None else F.current_timestamp(),
    )
