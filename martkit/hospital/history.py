"""The full history of every encounter, readable as it stood at any past moment.

The stored table holds one row for each moment at which a line of the encounter landed. A row that repeats
the values before it is kept, marked, because another line of the same moment may still replace it;
the history is the rows without that mark. New landings extend it: they add rows, close the one that was
open, and leave all other encounters alone. The order in which files are taken in does not matter, and
taking one in again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.hospital.layers import VERSION_ORDER
from martkit.hospital.schema import STAGED_NAMES
from martkit.hospital.warehouse import MARTS
from martkit.plans.tables import TableStore

TABLE = "encounter_history"


def with_validity(versions: DataFrame) -> DataFrame:
    """Staged lines of whole encounters, one per moment, with ``is_repeat`` and ``valid_to``.

    Of several lines with one landing time, that with the largest file name, then line number, counts. All
    windows share one shuffle by encounter.
    """
    in_order = Window.partitionBy("encounter_id").orderBy(*VERSION_ORDER)
    followed = F.lead("landed_at").over(in_order).eqNullSafe(F.col("landed_at"))
    moments = versions.select(*STAGED_NAMES, *VERSION_ORDER, followed.alias("_followed")).where(~F.col("_followed"))
    values = F.struct(*STAGED_NAMES)
    marked = moments.drop("_followed").withColumn("is_repeat", values.eqNullSafe(F.lag(values).over(in_order)))
    later = Window.partitionBy("encounter_id").orderBy(F.col("landed_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    next_change = F.last(F.when(~F.col("is_repeat"), F.col("landed_at")), ignorenulls=True).over(later)
    return marked.withColumn("valid_to", next_change)


def extend_history(staged: DataFrame, store: TableStore) -> None:
    """Take staged lines into the stored history."""
    store.ensure_namespace(MARTS)
    store.rebuild_keys(staged.select(*STAGED_NAMES, *VERSION_ORDER), MARTS, TABLE, "encounter_id", with_validity)


def read_history(store: TableStore) -> DataFrame:
    """One row for each change of an encounter: the staged columns, and from when until when they held.

    ``valid_to`` is null while the row is current.
    """
    rows = store.read(MARTS, TABLE).where(~F.col("is_repeat"))
    return rows.select(*STAGED_NAMES, F.col("landed_at").alias("valid_from"), "valid_to")
