"""Line tables: landed files kept line by line with their file name and 1-based line number.

A line table has at least ``source_file``, ``line_no`` and ``line``. Files already landed
as line tables (Parquet) are read with :func:`read_table`; raw text files are read with
:func:`read_lines`, which numbers lines without funnelling a file through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.shaping import deal_out

# Largest per-split offsets table that is broadcast to the line rows.
MAX_BROADCAST_SPLITS = 200_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread_lines(
    lines: DataFrame, keys: tuple[str, ...] = ("source_file", "line_no"), rows: int | None = None
) -> DataFrame:
    """Deal lines out evenly by their key before they are parsed.

    A line is several times as large once it is parsed, and compressed files put millions of lines into one task of a
    scan. The spread keeps what a task sorts small, keeps all cores busy on small tables, and puts copies of a line together.
    The lines are counted first, unless ``rows`` gives their number or an upper bound of it.
    """
    return deal_out(lines, keys, lines.count() if rows is None else rows)


def distinct_lines(lines: DataFrame, keys: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Keep one copy of each line. Copies share their file and line number and are equal."""
    # By line number first: numbers are faster to sort by than names.
    return lines.dropDuplicates(list(reversed(keys)))


def read_lines(spark: SparkSession, path: str | list[str], binary: bool = False) -> DataFrame:
    """Read text files as ``(source_file, line_no, line)`` with 1-based line numbers.

    ``binary=True`` keeps each line's bytes (for files in a legacy charset; decode them with
    :func:`martkit.functions.decode_latin1`). Numbering is distributed: every file split is
    read by its own task, which records the split's start and each row's position in the
    split; a small per-split table of row counts gives each split its offset in the file,
    and rows get ``offset + position``. Only that per-split table is ever grouped by file.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = (
        spark.read.format("text").option("wholetext", "false").load(paths)
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").cast("binary").alias("line") if binary else F.col("value").alias("line"),
        )
    )
    blocks = raw.groupBy("source_file", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("rows")
    )
    by_file = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        "source_file",
        "block_start",
        "first_row_id",
        F.coalesce(F.sum("rows").over(by_file), F.lit(0)).alias("offset"),
    )
    # One offsets row per file split: at most one per file plus one per scan partition,
    # a bound known before anything runs. Broadcast it when that bound is small.
    splits_bound = len(raw.inputFiles()) + raw.rdd.getNumPartitions()
    if splits_bound <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    return raw.join(offsets, ["source_file", "block_start"]).select(
        "source_file",
        (F.col("offset") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "line",
    )
