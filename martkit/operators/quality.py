"""Data-quality checks: not null, unique and relationships, and a report over many checks.

Each ``check_*`` returns the violating rows (to inspect them); each ``count_*`` returns a
one-row DataFrame with ``failures`` (to report them). The report is one lazy union of
one-row aggregates, so all checks run in a single Spark job when it is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.shaping import bounded_broadcast, deal_out, shuffled


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value of ``column`` that occurs more than once, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` has no ``field`` value in the parent."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def count_not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: ``failures`` = rows whose ``column`` is null."""
    return df.agg(F.count_if(F.col(column).isNull()).cast("bigint").alias("failures"))


def count_unique_failures(df: DataFrame, column: str, rows: int | None = None) -> DataFrame:
    """One row: ``failures`` = distinct non-null values that occur more than once.

    ``rows``, about the number of rows, sets the number of tasks that count large tables.
    """
    if rows is not None:
        df = deal_out(df.select(column).where(F.col(column).isNotNull()), [column], rows)
    return check_unique(df, column).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def count_relationship_failures(
    child: DataFrame, column: str, parent: DataFrame, field: str, broadcast_parent: bool = False, rows: int | None = None
) -> DataFrame:
    """One row: ``failures`` = child rows whose non-null value is absent from the parent.

    ``rows``, about the number of rows of a large parent, sets the number of tasks that look values up in it.
    """
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    values = child.select(column).where(F.col(column).isNotNull())
    if broadcast_parent:
        keys = bounded_broadcast(keys.distinct())
    elif rows is None:
        keys = shuffled(keys.distinct())
    else:
        keys, values = shuffled(deal_out(keys, [column], rows)), deal_out(values, [column], rows)
    orphans = values.join(keys, column, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


@dataclass(frozen=True)
class Check:
    """One declared test: ``kind`` is not_null, unique or relationships."""

    table: str
    column: str
    kind: str
    parent: str | None = None
    parent_field: str | None = None


def quality_report(
    tables: dict[str, DataFrame],
    checks: Sequence[Check],
    small_tables: Sequence[str] = (),
    bounds: dict[str, DataFrame] | None = None,
    by: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Count failures of every check: ``(table_name, column_name, check_name, failures, passed)``.

    Checks are grouped per table so each table is scanned once for all of its not-null
    checks and its relationships to small parents: ``small_tables`` names parents of a
    known small size (dimensions), whose keys are broadcast after a size check and looked
    up in place; ``bounds`` may give, per small table, the table it derives from without
    adding rows, which is counted instead. Uniqueness and relationships to large parents
    shuffle on the key.

    ``by`` names columns of the tables to count the rows of each of their values apart. Only checks of single
    rows can be counted so: not-null checks, and relationships to small parents.

    ``rows``, about the number of rows of the largest parent, sets the number of tasks that compare the keys of large tables.
    """
    bounds = bounds or {}
    parts = []
    for table in dict.fromkeys(c.table for c in checks):
        own = [c for c in checks if c.table == table]
        df = tables[table]
        looked_up = df
        counts = []
        for i, check in enumerate(own):
            if check.kind == "not_null":
                counts.append((check, F.count_if(F.col(check.column).isNull())))
            elif check.kind == "relationships" and check.parent in small_tables:
                flag = f"_known_{i}"
                keys = (
                    tables[check.parent]
                    .select(F.col(check.parent_field).alias(f"_key_{i}"))
                    .where(F.col(f"_key_{i}").isNotNull())
                    .distinct()
                    .withColumn(flag, F.lit(True))
                )
                looked_up = looked_up.join(
                    bounded_broadcast(keys, bounded_by=bounds.get(check.parent)),
                    F.col(check.column) == F.col(f"_key_{i}"),
                    "left",
                )
                counts.append((check, F.count_if(F.col(check.column).isNotNull() & F.col(flag).isNull())))
        if counts:
            row = looked_up.groupBy(*by).agg(*[expr.cast("bigint").alias(f"_c{i}") for i, (_, expr) in enumerate(counts)])
            parts.append(
                row.select(
                    *by,
                    F.inline(
                        F.array(
                            *[
                                F.struct(
                                    F.lit(c.table).alias("table_name"),
                                    F.lit(c.column).alias("column_name"),
                                    F.lit(c.kind).alias("check_name"),
                                    F.col(f"_c{i}").alias("failures"),
                                )
                                for i, (c, _) in enumerate(counts)
                            ]
                        )
                    )
                )
            )
        for check in own:
            if by and (check.kind == "unique" or check.parent not in (None, *small_tables)):
                raise ValueError(f"{check} needs all rows of its table at once")
            if check.kind == "unique":
                counted = count_unique_failures(df, check.column, None if check.table in small_tables else rows)
            elif check.kind == "relationships" and check.parent not in small_tables:
                counted = count_relationship_failures(df, check.column, tables[check.parent], check.parent_field, rows=rows)
            elif check.kind in ("not_null", "relationships"):
                continue
            else:
                raise ValueError(f"unknown check kind {check.kind!r}")
            parts.append(
                counted.select(
                    F.lit(check.table).alias("table_name"),
                    F.lit(check.column).alias("column_name"),
                    F.lit(check.kind).alias("check_name"),
                    F.col("failures"),
                )
            )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("passed", F.col("failures") == 0)
