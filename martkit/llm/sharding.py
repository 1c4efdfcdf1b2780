"""Equal shards by histogram sort.

Documents are ordered by a 64-bit key that starts with a hash of the text, so equal texts are
neighbours. Boundaries between shards are found by counting: in each round, all tasks add up
the exact bytes below a set of probe keys, and the probes close in on each boundary until the
bytes below it are near enough to the ideal. Then every document moves once, to its shard.

A large group of copies is split where a boundary must fall inside it, because the end of the
key tells copies apart; smaller groups stay whole where that keeps shards within the tolerance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Bits of the key that tell equal texts apart.
COPY_BITS = 24
PROBES = 32
TOLERANCE = 0.001
# Text that one task sorts and writes; larger shards get several tasks and files.
TASK_BYTES = 256 << 20


def sharding_keys(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` as ``row``, with its ``size`` (UTF-8 bytes plus 1) and sort key ``place``."""
    copy = F.shiftrightunsigned(F.xxhash64(F.lit("copy"), key), 64 - COPY_BITS)
    group = F.shiftleft(F.shiftright(F.xxhash64(text), COPY_BITS), COPY_BITS)
    return documents.select(
        F.struct("*").alias("row"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        group.bitwiseOR(copy).alias("place"),
    )


def _bucket(borders: list[int]):
    """The number of borders at or below a key. A document belongs below a border if its key is smaller."""
    sorted_borders = np.array(borders, np.int64)

    @F.pandas_udf(LongType())
    def bucket(place):
        return place.__class__(np.searchsorted(sorted_borders, place.to_numpy(), side="right"))

    return bucket


def _between(low: int, high: int) -> list[int]:
    """Probe keys strictly above ``low`` and up to ``high``; on borders between texts while there are any."""
    step = 1 << COPY_BITS
    grain = step if high - low > PROBES * step else 1
    points = (low + (high - low) * k // (PROBES + 1) for k in range(1, PROBES + 1))
    return sorted({p for p in (q // grain * grain for q in points) if low < p <= high})


def find_splitters(keyed: DataFrame, parts: int, tolerance: float = TOLERANCE) -> tuple[list[int], list[tuple[int, int]]]:
    """``parts - 1`` border keys with near equal bytes between them, and rows and bytes below each.

    ``keyed`` has ``place`` and ``size`` and is read once per round; pass a stored, narrow table.
    The bytes below a border miss the ideal by at most ``tolerance`` of a part, or by one
    document where documents are too large for that.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    goals = [total * k // parts for k in range(1, parts)]
    lowest, highest = -(2**63), 2**63 - 1
    # Counted keys: rows and bytes below each.
    below = {lowest: (0, 0), highest: (keyed.count(), total)}
    while True:
        probes = set()
        for goal in goals:
            if min(abs(size - goal) for _, size in below.values()) > tolerance * total / parts:
                low = max(p for p, (_, size) in below.items() if size <= goal)
                high = min(p for p, (_, size) in below.items() if size >= goal and p > low)
                if below[high][0] - below[low][0] > 1:
                    probes.update(p for p in _between(low, high) if p not in below)
        if not probes:
            break
        borders = sorted(probes)
        counts = {
            row.bucket: (row.rows, row.bytes)
            for row in keyed.groupBy(_bucket(borders)("place").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))
            .collect()
        }
        rows = size = 0
        for number, border in enumerate(borders):
            more = counts.get(number, (0, 0))
            rows, size = rows + more[0], size + more[1]
            below[border] = rows, size
    chosen = [min(below, key=lambda p: (abs(below[p][1] - goal), p)) for goal in goals]
    return chosen, [below[p] for p in chosen]


def write_shards(
    spark: SparkSession, documents: DataFrame, path: str, shards: int, work: str, key: str = "doc_id", text: str = "text"
) -> None:
    """Write ``documents`` to ``path`` in ``shards`` folders of near equal bytes.

    Columns are ``row`` (the document), ``size``, ``shard`` and ``slot``: the document's place in its
    shard, from 0 without gaps. All rows stay, repeated ones and null texts too; shards stay
    empty where there are too few documents. ``work`` is a free folder for the sort keys.
    """
    keyed = sharding_keys(documents, key, text)
    keyed.select("place", "size").write.parquet(work)
    sizes = spark.read.parquet(work)
    files = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // (shards * TASK_BYTES)
    borders, below = find_splitters(sizes, shards * files)
    before = [0] + [rows for rows, _ in below]
    first_slots = F.array(*[F.lit(rows - before[i - i % files]).cast("bigint") for i, rows in enumerate(before)])
    placed = (
        keyed.withColumn("bucket", _bucket(borders)("place").cast("int"))
        .repartitionById(shards * files, F.col("bucket"))
        .sortWithinPartitions("place")
    )
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed.select(
        "row",
        "size",
        F.floor(F.col("bucket") / files).cast("int").alias("shard"),
        (in_task + F.get(first_slots, F.col("bucket"))).alias("slot"),
    ).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, documents: DataFrame) -> DataFrame:
    """The shards written from ``documents``; an empty corpus has no files, and so no rows."""
    schema = StructType([StructField("row", documents.schema)] + StructType.fromDDL("size bigint, slot bigint, shard int").fields)
    return spark.read.schema(schema).parquet(path)
