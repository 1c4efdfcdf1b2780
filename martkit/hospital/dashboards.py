"""The five dashboard analyses as stored tables that new landing days bring up to date.

New versions of encounters are added to stored counts, and the versions that they replace are taken off again,
so earlier encounters are neither parsed nor counted anew. The counts are fine enough to give each analysis in full:
distinct patients need a count per patient, the shortest and the longest stay one per length of stay.

All new days are counted in one pass, however many there are. Each change bears its landing day, so running totals over
the days tell how every analysis stood at the end of each.

Days are taken in whole, once and in order. A day that is stored already is left alone, also when more lines land on it
later, so run the job when a day is over. Lines without a landing time belong to no day. Lookup files and the dictionary
should not change over the life of the tables: encounters were counted by the diagnoses that the dictionary had when they landed.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martkit.functions.text import utc_day
from martkit.hospital.analyses import drilldown_levels, medication_pairs, named_admissions, named_discharges
from martkit.hospital.layers import VERSION_ORDER, Layers
from martkit.hospital.schema import DIAGNOSIS_SLOTS, MEDICATIONS, READMITTED_30
from martkit.hospital.warehouse import MARTS
from martkit.operators.shaping import deal_out, latest_per_key, shuffled
from martkit.plans.tables import TableStore

VERSIONS, CHANGES, LOG = "analysed_versions", "analysis_changes", "analysis_log"
ANALYSED = [
    "patient_id", "age", "gender", "admission_type_id", "admission_source_id", "discharge_disposition_id", "time_in_hospital",
    "readmitted", *DIAGNOSIS_SLOTS, *MEDICATIONS,
]
LOGGED = ["landing_day", "analysis", "rows_added", "rows_removed", "rows_changed", "rows_total"]
# What each change bears: its day, and by how much it changes a count.
CHANGE = ("landing_day", "n")


@dataclass(frozen=True)
class StoredAnalysis:
    """How an analysis is kept: the counts that it needs of encounters, and its rows from the totals of these counts.

    ``count`` gets encounters with ``in_cohort``, ``landing_day`` and ``n`` (1 for a version that came, -1 for one that
    went) and returns the last two with the columns to add ``n`` up by. ``values`` are the columns beside the key, as SQL over
    the totals of :func:`daily_totals`; ``named`` adds descriptions to the rows.
    """

    key: list[str]
    count: Callable[[Layers, DataFrame], DataFrame]
    values: dict[str, str]
    named: Callable[[DataFrame, Layers], DataFrame] = lambda rows, layers: rows


def _of_cohort(*columns: str) -> Callable[[Layers, DataFrame], DataFrame]:
    return lambda layers, encounters: encounters.where("in_cohort").select(*columns, *CHANGE)


def _same(*names: str) -> dict[str, str]:
    return {name: name for name in names}


MEAN_STAY = "try_divide(days_stayed, stays)"
LEVELS = ["level", "category", "diagnosis_id", "age"]
TREATMENTS = ["medication", "status", "age", "gender", "readmitted"]
ANALYSES: dict[str, StoredAnalysis] = {
    "admission_mix": StoredAnalysis(
        ["admission_source_id", "admission_type_id"],
        _of_cohort("admission_source_id", "admission_type_id", "patient_id"),
        _same("encounters", "patients"),
        named_admissions,
    ),
    "discharge_outcomes": StoredAnalysis(
        ["discharge_disposition_id"],
        _of_cohort("discharge_disposition_id", "time_in_hospital", "readmitted"),
        _same("encounters") | {"mean_stay": MEAN_STAY, "readmit_30_share": "try_divide(readmitted_30, encounters)"},
        named_discharges,
    ),
    "diagnosis_drilldown": StoredAnalysis(
        LEVELS, lambda layers, encounters: drilldown_levels(layers, encounters, carry=CHANGE), _same("encounters")
    ),
    "cohort_summary_by_age": StoredAnalysis(
        ["age"],
        _of_cohort("age", "patient_id", "time_in_hospital"),
        _same("encounters", "patients", "min_stay") | {"mean_stay": MEAN_STAY} | _same("max_stay"),
    ),
    "treatment_outcomes": StoredAnalysis(
        TREATMENTS,
        lambda layers, encounters: medication_pairs(encounters, ["age", "gender", "readmitted", *CHANGE]),
        _same("encounters"),
    ),
}


def signed_versions(store: TableStore, load: str, rows: int) -> DataFrame:
    """Versions that came with a stored load (``n`` is 1) and those that they replace (-1), by ``landing_day``.

    A version goes on the day on which the next one of its encounter lands. ``rows`` is an upper bound of the load's rows.
    """
    came = store.read_load(MARTS, VERSIONS, load)
    versions = came.withColumn("is_new", F.lit(True))
    earlier = [store.read_load(MARTS, VERSIONS, x) for x in store.loads(MARTS, VERSIONS) - {load}]
    if earlier:
        replaced = reduce(DataFrame.unionByName, earlier).join(shuffled(came.select("encounter_id")), "encounter_id", "left_semi")
        last = latest_per_key(deal_out(replaced, ["encounter_id"], rows), ["encounter_id"], VERSION_ORDER)
        versions = versions.unionByName(last.withColumn("is_new", F.lit(False)))
    day = utc_day(F.col("landed_at"))
    next_day = F.lead(day).over(Window.partitionBy("encounter_id").orderBy(*VERSION_ORDER))
    coming = F.struct(F.when(F.col("is_new"), day).alias("landing_day"), F.lit(1).alias("n"))
    going = F.struct(F.col("next_day").alias("landing_day"), F.lit(-1).alias("n"))
    followed = deal_out(versions, ["encounter_id"], rows).withColumn("next_day", next_day)
    signed = followed.select("encounter_id", *ANALYSED, F.inline(F.array(coming, going)))
    return signed.where(F.col("landing_day").isNotNull())


def counted_changes(layers: Layers, signed: DataFrame) -> DataFrame:
    """The change of each count of each analysis on each day; columns that an analysis does not count by are null."""
    parts = [a.count(layers, signed).withColumn("analysis", F.lit(name)) for name, a in ANALYSES.items()]
    counted = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return counted.groupBy(*[c for c in counted.columns if c != "n"]).agg(F.sum("n").alias("n")).where("n != 0")


def _so_far(by: list[str]) -> WindowSpec:
    """All days up to each; what was stored before has no day and comes first."""
    return Window.partitionBy(*by).orderBy("landing_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def turning_points(changes: DataFrame, key: list[str], value: str) -> DataFrame:
    """The days on which a key got its first encounter with some ``value`` (``turn`` is 1) or lost its last one (-1)."""
    by = [*key, value]
    daily = changes.where(F.col(value).isNotNull()).groupBy(*by, "landing_day").agg(F.sum("n").alias("n"))
    after = F.sum("n").over(_so_far(by))
    turns = daily.withColumn("after", after).withColumn(
        "turn", (F.col("after") > 0).cast("int") - (F.col("after") > F.col("n")).cast("int")
    )
    return turns.where("turn != 0").select(*by, "landing_day", "turn")


def daily_totals(changes: DataFrame, key: list[str]) -> DataFrame:
    """The totals of each key at the end of every day that changed it: encounters, patients, and their stays."""
    stay, n = F.col("time_in_hospital"), F.col("n")
    counted = changes.select(
        *key, "landing_day", n.alias("encounters"), F.lit(0).alias("patients"), (stay * n).alias("days_stayed"),
        F.when(stay.isNotNull(), n).alias("stays"), F.when(F.col("readmitted") == READMITTED_30, n).alias("readmitted_30"),
    )
    patients = turning_points(changes, key, "patient_id").select(*key, "landing_day", F.col("turn").alias("patients"))
    summed = ["encounters", "patients", "days_stayed", "stays", "readmitted_30"]
    daily = counted.unionByName(patients, allowMissingColumns=True).groupBy(*key, "landing_day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in summed]
    )
    return daily.select(*key, "landing_day", *[F.sum(c).over(_so_far(key)).alias(c) for c in summed])


def with_stay_limits(totals: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Add the shortest and the longest stay that each key had at the end of each day.

    Stays last few different numbers of days, so a key has few turning points, whatever the number of encounters.
    """
    turns = turning_points(changes, key, "time_in_hospital").alias("turns")
    is_past = F.col("turns.landing_day").isNull() | (F.col("turns.landing_day") <= F.col("totals.landing_day"))
    same_key = reduce(Column.__and__, [F.col(f"totals.{c}").eqNullSafe(F.col(f"turns.{c}")) for c in key])
    columns = [F.col(f"totals.{c}") for c in totals.columns]
    lengths = totals.alias("totals").join(turns, same_key & is_past, "left").groupBy(*columns, "time_in_hospital")
    held = F.when(F.col("turn") > 0, F.col("time_in_hospital"))
    return lengths.agg(F.sum("turn").alias("turn")).groupBy(*totals.columns).agg(
        F.min(held).alias("min_stay"), F.max(held).alias("max_stay")
    )


def daily_rows(analysis: StoredAnalysis, changes: DataFrame) -> DataFrame:
    """Each key's row at the end of every day that changed it: ``old`` and ``new`` values, null where there is no row.

    ``is_last`` marks the row that holds now.
    """
    key = analysis.key
    totals = daily_totals(changes, key)
    if "min_stay" in analysis.values:
        totals = with_stay_limits(totals, changes, key)
    values = F.when(F.col("encounters") > 0, F.struct(*[F.expr(value).alias(name) for name, value in analysis.values.items()]))
    in_order = Window.partitionBy(*key).orderBy("landing_day")
    return totals.select(*key, "landing_day", values.alias("new")).select(
        "*", F.lag("new").over(in_order).alias("old"), (F.lead(F.lit(1)).over(in_order).isNull()).alias("is_last")
    )


def logged_changes(rows: dict[str, DataFrame], days: list[date]) -> DataFrame:
    """For each day and analysis, how many rows came, went, and changed in a value, and how many there are."""
    old, new = F.col("old"), F.col("new")
    kinds = {
        "rows_added": old.isNull() & new.isNotNull(),
        "rows_removed": old.isNotNull() & new.isNull(),
        "rows_changed": old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new),
    }
    parts = [
        df.select("landing_day", F.lit(name).alias("analysis"), *[is_so.cast("int").alias(kind) for kind, is_so in kinds.items()])
        for name, df in rows.items()
    ]
    # Days that change nothing in an analysis are logged too.
    spark = parts[0].sparkSession
    quiet = spark.createDataFrame([(day, name, 0, 0, 0) for day in days for name in rows], parts[0].schema)
    log = reduce(DataFrame.union, parts, quiet).groupBy("landing_day", "analysis").agg(*[F.sum(kind).alias(kind) for kind in kinds])
    total = F.sum(F.col("rows_added") - F.col("rows_removed")).over(_so_far(["analysis"]))
    return log.withColumn("rows_total", total).where(F.col("landing_day").isNotNull()).select(*LOGGED)


def take_in_days(layers: Layers, store: TableStore, days: list[date]) -> None:
    """Bring all analyses up to the end of the last of these landing days, and log what each day changed.

    ``layers`` hold the lines of these days only. The log is written last. Until then a run can stop anywhere: the next
    one takes all these days in again.
    """
    load = days[-1].isoformat()
    lines = deal_out(layers.staged_lines_with_copies, ["encounter_id"], layers.line_count)
    lines = lines.select("encounter_id", *VERSION_ORDER, *ANALYSED, utc_day(F.col("landed_at")).alias("landing_day"))
    versions = latest_per_key(lines, ["encounter_id", "landing_day"], VERSION_ORDER)
    store.append_load(versions.drop("landing_day"), MARTS, VERSIONS, load)
    with store.work_table(layers.with_cohort_flag(signed_versions(store, load, layers.line_count))) as signed:
        store.append_load(counted_changes(layers, signed), MARTS, CHANGES, load)

    changes = store.read_load(MARTS, CHANGES, load)
    for earlier in store.loads(MARTS, CHANGES) - {load}:
        stored = store.read_load(MARTS, CHANGES, earlier).withColumn("landing_day", F.lit(None).cast("date"))
        changes = changes.unionByName(stored)
    with ExitStack() as work:
        rows = {
            name: work.enter_context(store.work_table(daily_rows(analysis, changes.where(F.col("analysis") == name))))
            for name, analysis in ANALYSES.items()
        }
        for name, analysis in ANALYSES.items():
            current = rows[name].where(F.col("is_last") & F.col("new").isNotNull()).select(*analysis.key, "new.*")
            store.replace(analysis.named(current, layers), MARTS, name)
        store.append_load(logged_changes(rows, days), MARTS, LOG, load)


def refresh_analyses(layers: Layers, store: TableStore) -> DataFrame:
    """Take in the landing days that the stored analyses lack; return the whole log."""
    store.ensure_namespace(MARTS)
    done = store.loads(MARTS, LOG)
    for table in (VERSIONS, CHANGES):
        for load in store.loads(MARTS, table) - done:
            store.withdraw_load(MARTS, table, load)
    day = utc_day(F.col("landed_at"))
    is_new = day > F.lit(date.fromisoformat(max(done))) if done else day.isNotNull()
    lines = layers.encounter_lines.where(is_new)
    # One value for each calendar day, however many lines there are.
    days = sorted(row.day for row in lines.select(day.alias("day")).distinct().collect())
    if days:
        take_in_days(Layers(lines, layers.lookup_lines, layers.code_lines).with_stored_dimensions(), store, days)
    return store.read(MARTS, LOG).select(*LOGGED)
