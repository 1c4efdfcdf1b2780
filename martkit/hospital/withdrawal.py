"""Taking faulty extract files back out of a stored warehouse, so that it stands as if they had never landed.

The warehouse keeps good lines, rejected lines, the bridge and the fact of current encounters. The fact is put right
first and the good lines, from which everything else is worked out, last; so a run that stopped can be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.hospital import marts, staging
from martkit.hospital.layers import VERSION_ORDER, Layers
from martkit.hospital.schema import STAGED_NAMES
from martkit.hospital.warehouse import (
    BRIDGE, CURRENT_FACT, MARTS, NAMESPACES, QUARANTINE, RAW, RECORDS, extend_bridge, merge_fact, take_in_extracts,
)
from martkit.operators.shaping import latest_per_key, shuffled
from martkit.plans.tables import TableStore
from martkit.session import shared_dir


def latest_files(encounter_lines: DataFrame, kinds: Sequence[str] = ("extract_", "correction_")) -> list[str]:
    """For each kind of file, by the start of its name, the one that landed last (ties: the larger path)."""
    name = F.substring_index("source_file", "/", -1)
    newest = [F.max(F.when(name.startswith(kind), F.struct("landed_at", "source_file")))["source_file"] for kind in kinds]
    return [file for file in encounter_lines.agg(*newest).first() if file is not None]


def keep_warehouse(layers: Layers, store: TableStore) -> None:
    """Take new extract files into the stored lines, bridge and fact of current encounters."""
    for namespace in NAMESPACES:
        store.ensure_namespace(namespace)
    take_in_extracts(layers, store)
    # The bridge comes last, so a load that it lacks may be missing from the fact too; merging one again changes nothing.
    known = store.loads(MARTS, BRIDGE) if store.exists(MARTS, CURRENT_FACT) else set()
    for load in sorted(store.loads(RAW, RECORDS) - known):
        merge_fact(staging.stage_patient_records(store.read_load(RAW, RECORDS, load)), store)
    extend_bridge(store)


def affected_encounters(records: DataFrame, withdrawn: Column) -> DataFrame:
    """Encounters with a line in a withdrawn file: their latest other version, if any, and what becomes of them."""
    ids = records.where(withdrawn).groupBy("encounter_id").agg(F.max(F.struct(*VERSION_ORDER)).alias("withdrawn_version"))
    others = records.where(~withdrawn).join(shuffled(ids.select("encounter_id")), "encounter_id", "left_semi")
    left = ids.join(shuffled(latest_per_key(others, ["encounter_id"], VERSION_ORDER)), "encounter_id", "left")
    action = (
        F.when(F.col("source_file").isNull(), "removed")
        .when(F.col("withdrawn_version") > F.struct(*VERSION_ORDER), "restored")
        .otherwise("kept")
    )
    return left.select(*STAGED_NAMES, *VERSION_ORDER, action.alias("action"))


def with_earlier_versions(rows: DataFrame) -> DataFrame:
    """Rows of the fact, with those that have an ``action`` in place of the stored rows of their encounters.

    The load time stays where the values do.
    """
    encounter, values, is_stored = Window.partitionBy("encounter_id"), F.struct(*STAGED_NAMES), F.col("action").isNull()
    stored = F.max(F.when(is_stored, F.struct("load_ts", values.alias("staged")))).over(encounter)
    marked = rows.withColumn("_stored", stored).withColumn("_replaced", F.max(~is_stored).over(encounter))
    valid = marked.where((is_stored & ~F.col("_replaced")) | (F.col("action") == "restored"))
    same = values.eqNullSafe(F.col("_stored.staged"))
    load_ts = F.when(is_stored, F.col("load_ts")).when(same, F.col("_stored.load_ts")).otherwise(F.current_timestamp())
    return valid.withColumn("load_ts", load_ts).drop("action", "_stored", "_replaced")


def withdraw_files(store: TableStore, files: Sequence[str]) -> DataFrame:
    """Take extract files out of the stored warehouse; return what became of each encounter that they held.

    ``action`` is removed if no other file has the encounter, restored if an earlier version is current again, and kept if
    the current version came from another file. ``source_file`` and ``line_no`` say where the current version comes from.
    """
    for namespace, table in ((RAW, RECORDS), (RAW, QUARANTINE), (MARTS, BRIDGE)):
        store.restore_loads(namespace, table)
    withdrawn = F.col("source_file").isin(*files)
    affected = affected_encounters(staging.stage_patient_records(store.read(RAW, RECORDS)), withdrawn)
    # Stored, because the lines that it is worked out from are about to go.
    shared_dir(store.spark)
    affected = affected.checkpoint()
    changed = affected.where("action != 'kept'")
    if not changed.isEmpty():
        store.rebuild_keys(changed, MARTS, CURRENT_FACT, "encounter_id", with_earlier_versions)

    loads = store.loads_holding(RAW, RECORDS, withdrawn)
    for load in sorted(loads):
        left = staging.stage_patient_records(store.read_load(RAW, RECORDS, load).where(~withdrawn))
        store.replace_load(marts.bridge_visit_diagnosis(left), MARTS, BRIDGE, load)
    for load in sorted(store.loads_holding(RAW, QUARANTINE, withdrawn)):
        store.replace_load(store.read_load(RAW, QUARANTINE, load).where(~withdrawn), RAW, QUARANTINE, load)
    for load in sorted(loads):
        store.replace_load(store.read_load(RAW, RECORDS, load).where(~withdrawn), RAW, RECORDS, load)
    return affected.select("encounter_id", "action", "source_file", "line_no")
