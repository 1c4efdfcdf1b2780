"""The warehouse's data tests followed from landing day to landing day, in a stored table.

New landings are counted without reading earlier encounters again. Most checks look at one row at a time, so their
failures add up over the days. Whether an encounter id is unique depends on earlier days, of which the store keeps
the ids with their number of lines. Two checks cannot fail: each slot of the bridge comes from a line that the fact holds too,
and the export joins on the encounter id.

Days are taken in whole and once. Run the job when a day is over: lines that land later on a day that
is stored already are not counted. A changed lookup file or dictionary counts from the next day on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.text import utc_day
from martkit.hospital import marts
from martkit.hospital.checks import DECLARED_CHECKS, DIMENSION_TABLES
from martkit.hospital.layers import Layers
from martkit.hospital.warehouse import MARTS
from martkit.operators.quality import quality_report
from martkit.operators.shaping import shuffled
from martkit.plans.tables import TableStore

HISTORY, LINES_PER_ENCOUNTER = "quality_history", "encounter_line_counts"
CHECK = ["table_name", "column_name", "check_name"]
DAY = "landing_day"

OF_DIMENSIONS = [c for c in DECLARED_CHECKS if c.table in DIMENSION_TABLES]
OF_ROWS = [
    c for c in DECLARED_CHECKS
    if c not in OF_DIMENSIONS and c.kind != "unique" and c.parent != "fact_patient_visits" and c.table != "export_diabetes_stats"
]


def newly_repeated(line_counts: DataFrame, known: DataFrame) -> DataFrame:
    """Encounter ids that get their second line, counted by landing day.

    ``line_counts`` has the new lines per id and day, ``known`` the earlier lines per id.
    """
    earlier = known.groupBy("encounter_id").agg(F.sum("lines").alias("earlier"))
    so_far = F.sum("lines").over(Window.partitionBy("encounter_id").orderBy(DAY)) + F.coalesce("earlier", F.lit(0))
    running = line_counts.join(shuffled(earlier), "encounter_id", "left").select(DAY, "lines", so_far.alias("so_far"))
    return running.where("so_far >= 2 AND so_far - lines < 2").groupBy(DAY).agg(F.count(F.lit(1)).alias("failures"))


def extend_quality_history(layers: Layers, store: TableStore) -> None:
    """Add the landing days that the stored history lacks, one row for each day and declared check."""
    store.ensure_namespace(MARTS)
    for load in store.loads(MARTS, HISTORY) - store.loads(MARTS, LINES_PER_ENCOUNTER):
        # From a run that stopped before it stored the ids of these days.
        store.withdraw_load(MARTS, HISTORY, load)
    lines, last_day = layers.encounter_lines, None
    if store.loads(MARTS, HISTORY):
        last_day = store.read(MARTS, HISTORY).agg(F.max(DAY)).first()[0]
        lines = lines.where(utc_day(F.col("landed_at")) > F.lit(last_day))
    new_days = lines.select(utc_day(F.col("landed_at")).alias(DAY)).distinct()
    first_day = new_days.agg(F.min(DAY)).first()[0]
    if first_day is None:
        return

    new = Layers(lines, layers.lookup_lines, layers.code_lines).with_stored_records()
    records = new.staged_records.withColumn(DAY, utc_day(F.col("landed_at")))
    slots = F.explode(F.array(*[marts.slot_ids()(F.col(s)) for s in marts.DIAGNOSIS_SLOTS])).alias("diagnosis_id")
    tables = {name: getattr(layers, name) for name in DIMENSION_TABLES} | {
        "fact_patient_visits": records,
        "bridge_patient_visits_diagnosis": records.select(DAY, "encounter_id", slots).where("diagnosis_id IS NOT NULL"),
    }
    bounds = {name: layers.code_lines if name == "dim_diagnosis" else layers.lookup_lines for name in DIMENSION_TABLES}

    load = first_day.isoformat()
    counts = records.groupBy("encounter_id", DAY).agg(F.count(F.lit(1)).alias("lines"))
    known = counts.where(F.lit(False))
    if store.loads(MARTS, LINES_PER_ENCOUNTER):
        known = store.read(MARTS, LINES_PER_ENCOUNTER)
    repeated = newly_repeated(counts, known).select(
        DAY, *[F.lit(x).alias(c) for x, c in zip(("fact_patient_visits", "encounter_id", "unique"), CHECK)], "failures"
    )
    by_day = quality_report(tables, OF_ROWS, DIMENSION_TABLES, bounds, by=[DAY]).drop("passed").unionByName(repeated)
    standing = quality_report(tables, OF_DIMENSIONS).select(*CHECK, F.col("failures").alias("standing"))

    checks = F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip((c.table, c.column, c.kind), CHECK)]) for c in DECLARED_CHECKS])
    rows = new_days.select(DAY, F.inline(checks)).join(by_day, [DAY, *CHECK], "left").join(standing, CHECK, "left")
    before = F.lit(0)
    if last_day is not None:
        last = store.read(MARTS, HISTORY).where(F.col(DAY) == F.lit(last_day)).select(*CHECK, F.col("failures").alias("before"))
        rows, before = rows.join(last, CHECK, "left"), F.col("before")
    in_order = Window.partitionBy(*CHECK).orderBy(DAY)
    added_up = before + F.sum(F.coalesce("failures", F.lit(0))).over(in_order)
    rows = rows.withColumn("failures", F.coalesce("standing", added_up).cast("bigint"))
    change = F.col("failures") - F.coalesce(F.lag("failures").over(in_order), before)
    history = rows.withColumn("new_failures", change.cast("bigint")).select(DAY, *CHECK, "failures", "new_failures")

    store.append_load(history, MARTS, HISTORY, load)
    store.append_load(counts.groupBy("encounter_id").agg(F.sum("lines").alias("lines")), MARTS, LINES_PER_ENCOUNTER, load)


def read_quality_history(store: TableStore) -> DataFrame:
    """Failures of every declared check after each landing day, and how many of them that day brought."""
    history = store.read(MARTS, HISTORY).select(DAY, *CHECK, "failures", "new_failures")
    return history.withColumn("passed", F.col("failures") == 0)
