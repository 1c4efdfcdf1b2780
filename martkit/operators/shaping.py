"""Shaping operators: forward fill, top-1 per key, slot unpivot, joins with a size guard."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast to the executors.
DEFAULT_BROADCAST_ROWS = 1_000_000
# About as many wide rows as one task should sort.
ROWS_PER_TASK = 100_000


def deal_out(df: DataFrame, keys: Sequence[str], rows: int, in_ranges: bool = False) -> DataFrame:
    """Deal rows out by key to as many tasks as ``rows``, an upper bound of their number, asks for.

    Spark alone never makes more tasks than its set number of shuffle partitions, and joins them up by compressed size.
    What a task sorts would then grow with the table. With ``in_ranges``, each task gets neighbouring keys.
    """
    deal = df.repartitionByRange if in_ranges else df.repartition
    if rows <= ROWS_PER_TASK:
        return deal(*keys)
    tasks = -(-rows // ROWS_PER_TASK)
    return deal(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)


def forward_fill(
    df: DataFrame,
    column: str,
    order_by: Sequence[str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Carry the last non-null value of ``column`` down each partition, in order.

    Rows before the first value stay null. Partition by file so that a value never leaks
    into the next file.
    """
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(column, F.last(F.col(column), ignorenulls=True).over(window))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key by ``order_by`` (ascending unless the columns say so).

    The window plans as a per-key top-1 (a group limit runs before the shuffle as well as
    after it), so a key with many rows does not travel whole.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Keep the row with the largest ``version`` tuple in each key."""
    return first_per_key(df, keys, [F.col(c).desc() for c in version])


def unpivot_slots(
    df: DataFrame,
    ids: Sequence[str],
    slots: Sequence[str],
    value_name: str,
    value: "callable | None" = None,
) -> DataFrame:
    """Turn slot columns (like ``diag_1..3``) into one row per filled slot.

    Nulls are dropped and repeats kept; the slot number is not returned. ``value`` maps
    each slot column to the emitted value (for example, a code conformer).
    """
    make = value or (lambda c: c)
    exploded = df.select(
        *ids,
        F.explode(F.array(*[make(F.col(s)) for s in slots])).alias(value_name),
    )
    return exploded.where(F.col(value_name).isNotNull())


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` rows.

    The verdict is remembered on the DataFrame, so a dimension joined several times is
    counted once.
    """
    verdicts = df.__dict__.setdefault("_fits_broadcast", {})
    if max_rows not in verdicts:
        verdicts[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return verdicts[max_rows]


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    ``bounded_by`` may name a DataFrame whose row count bounds ``df``'s (the table ``df``
    is derived from by filters, projections, aggregates or windows, which never add rows);
    that table is counted instead, once, however many tables derive from it. Beyond the
    bound the DataFrame is returned unmarked, and joins against it shuffle both sides on
    the key as usual.
    """
    return F.broadcast(df) if fits_broadcast(bounded_by if bounded_by is not None else df, max_rows) else df


def shuffled(df: DataFrame) -> DataFrame:
    """Mark a table that grows with the encounters, so that joins never broadcast it.

    Spark takes the size of stored tables from their compressed files. The ids of many million rows look small then,
    and would be gathered in the driver's memory.
    """
    return df.hint("merge")


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column, how: str = "left") -> DataFrame:
    """Left join a (size-checked) dimension onto a fact; unmatched fact rows stay with nulls."""
    return fact.join(bounded_broadcast(dim), on, how)


def anti_join_new(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``source`` whose ``key`` is not among ``target``'s keys, with ``NOT IN`` rules.

    ``NOT IN`` against a target holding a null key admits nothing; a null source key is
    admitted only when the target is empty. Both rules come from a one-row aggregate of the
    target (its row count and null-key count, two numbers read back), so the anti join
    itself stays a plain equi-join on the key.
    """
    state = target.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    ).first()
    if state["null_keys"] > 0:
        warnings.warn(
            f"target holds {state['null_keys']} null {key} value(s); NOT IN admits no new rows",
            stacklevel=2,
        )
        return source.where(F.lit(False))
    if state["rows"] == 0:
        return source
    known = target.select(key).where(F.col(key).isNotNull())
    rows = deal_out(source.where(F.col(key).isNotNull()), [key], state["rows"])
    return rows.join(shuffled(known), key, "left_anti")
