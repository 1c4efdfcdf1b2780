"""Near-duplicate documents by HyperMinHash sketches and exact confirmation.

A document is the set of its shingles, runs of four words unless another width is given. Each of 160 buckets hashes the whole set and
keeps the smallest value in 16 bits: the count of leading zeros and ten mantissa bits.
Bands of five registers bring similar documents together, the share of equal registers
(corrected for chance collisions) estimates their similarity, and what may reach the
threshold is confirmed on the full sets. At a similarity of 0.8, no band agrees for about
three pairs in a million.

Equal sets are merged first, so copies cost no comparisons. In each band bucket, all members
are compared with one of them, the hub. Most groups of near copies are connected by that.
Only members of a bucket that are still in different components are then compared with each other, in
blocks of bounded size, and a block returns only links that join components.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from martkit.llm.workers import map_rows

SHINGLE_WORDS, MOST_SHINGLE_WORDS = 4, 16
BANDS, BAND_REGISTERS = 32, 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
# Links need 100 * intersection >= SIMILAR_PERCENT * union.
SIMILAR_PERCENT = 80
# Five standard errors of the estimate below the threshold.
LEAST_ESTIMATE = SIMILAR_PERCENT / 100 - 5 * (0.8 * 0.2 / REGISTERS) ** 0.5
BLOCK_MEMBERS = 500

_ODD = np.random.default_rng(7).integers(0, 2**63, (REGISTERS + MOST_SHINGLE_WORDS, 2), np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS, _FACTORS = _ODD[:REGISTERS, :1], _ODD[:REGISTERS, 1:]
_WORD_FACTORS = _ODD[REGISTERS:, 0]


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a text of fewer words than one shingle is one."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs += hashes[i : i + len(runs)] * _WORD_FACTORS[i]
    runs ^= runs >> np.uint64(32)
    return np.unique(runs * _WORD_FACTORS[0])


def registers(found: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a set that is not empty."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for at in range(0, len(found), 2048):
        np.minimum(least, ((found[at : at + 2048] ^ _MASKS) * _FACTORS).min(axis=1), out=least)
    fraction, exponent = np.frexp((least >> np.uint64(11)).astype(np.float64))
    zeros = 53 - exponent
    mantissa = (fraction * 2 ** (MANTISSA_BITS + 1)).astype(np.int64) & (2**MANTISSA_BITS - 1)
    return (zeros << MANTISSA_BITS | mantissa).astype("<u2")


def estimated_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Jaccard similarity from register rows, less the registers that would agree by chance."""
    equal = (left == right).mean(axis=-1)
    sizes = n_left.astype(float) + n_right
    chance = np.log(2) / 2**MANTISSA_BITS * n_left * n_right / (sizes * sizes)
    return (equal - chance) / (1 - chance)


def _sketches(documents: DataFrame, kind: str, width: int) -> DataFrame:
    def run(batch) -> dict:
        sets = [shingles(t, width) for t in batch.column(2).to_pylist()]
        return {
            "key": batch.column(0),
            "copy": batch.column(1),
            "n": [len(s) for s in sets],
            "set": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "registers": [registers(s).tobytes() if len(s) else None for s in sets],
        }

    return map_rows(documents, run, f"key {kind}, copy bigint, n bigint, set binary, registers binary")


def _shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """``set`` and its ``shingles``, one row per row of ``set``, ``text``."""

    def run(batch) -> dict:
        return {"set": batch.column(0), "shingles": [shingles(t, width).view(np.int64) for t in batch.column(1).to_pylist()]}

    return map_rows(documents, run, "set binary, shingles array<bigint>")


@F.pandas_udf(DoubleType())
def _estimate(left, right, n_left, n_right):
    rows = [np.frombuffer(b"".join(side), "<u2").reshape(-1, REGISTERS) for side in (left, right)]
    return left.__class__(estimated_similarity(*rows, n_left.to_numpy(), n_right.to_numpy()))


def _block_links(group: pa.Table) -> pa.Table:
    """Links between the components of one block: one link joins two of them, further ones are not needed.

    A pair is compared only in the first band that it shares.
    """
    rows = np.frombuffer(b"".join(group["registers"].to_pylist()), "<u2").reshape(-1, REGISTERS)
    bands = rows.reshape(-1, BANDS, BAND_REGISTERS)
    sets, sizes = group["set"].to_pylist(), group["n"].to_numpy()
    full = [s.values.to_numpy().view(np.uint64) for s in group["shingles"]]
    _, component = np.unique(group["component"].to_pylist(), return_inverse=True)
    block, first, band = group["block"].to_numpy(), group["first"][0].as_py(), group["band"][0].as_py()
    left, right = [], []
    for i in np.flatnonzero(block == first):
        others = np.flatnonzero((component != component[i]) & ((block != first) | (np.arange(len(sets)) > i)))
        near = others[estimated_similarity(rows[i], rows[others], sizes[i], sizes[others]) >= LEAST_ESTIMATE]
        near = near[(bands[i] == bands[near]).all(axis=-1).argmax(axis=-1) == band]
        if len(near):
            found = np.concatenate([full[j] for j in near])
            shared = full[i][np.minimum(np.searchsorted(full[i], found), sizes[i] - 1)] == found
            common = np.add.reduceat(shared.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
            for j in near[100 * common >= SIMILAR_PERCENT * (sizes[i] + sizes[near] - common)]:
                if component[j] != component[i]:
                    component[component == component[j]] = component[i]
                    left.append(sets[i])
                    right.append(sets[j])
    return pa.table({"a": pa.array(left, pa.binary()), "b": pa.array(right, pa.binary())})


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of the undirected ``links`` (a, b).

    Each round takes the smallest label among neighbours and then that label's own label, so
    the reach doubles. Rounds are stored in the checkpoint folder.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node").checkpoint()
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near.withColumnRenamed("a", "node"), "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = lower.join(jump, "label").select("node", "old", F.col("next").alias("label")).checkpoint()
        labels = moved.select("node", "label")
        if moved.where("old != label").isEmpty():
            return labels.withColumnRenamed("label", "component")


def _band_buckets(sets: DataFrame) -> DataFrame:
    """One row per band of each set: ``band``, ``bucket`` (a hash of the band and its registers) and ``set``."""
    width = 2 * BAND_REGISTERS
    bands = [F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BANDS)]
    return sets.select("set", F.posexplode(F.array(*bands)).alias("band", "bucket"))


def _full_sets(wanted: DataFrame, sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The shingles of the ``wanted`` sets, made again from the text of one document each."""
    holders = sets.join(wanted.select("set").distinct(), "set", "left_semi").select("set", "holder.copy")
    return _shingle_sets(holders.join(texts, "copy").select("set", "text"), width).dropDuplicates(["set"])


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that reach the threshold on their full shingle sets."""
    sketch = sets.select("set", "n", "registers")
    for side in ("a", "b"):
        pairs = pairs.join(sketch.select(*[F.col(c).alias(c if c == "set" else f"{c}_{side}") for c in sketch.columns]).withColumnRenamed("set", side), side)
    likely = (
        pairs.where(_estimate("registers_a", "registers_b", "n_a", "n_b") >= LEAST_ESTIMATE)
        .select("a", "b", "n_a", "n_b")
        .checkpoint()
    )
    wanted = likely.select(F.col("a").alias("set")).union(likely.select(F.col("b").alias("set")))
    full = _full_sets(wanted, sets, texts, width)
    for side in ("a", "b"):
        likely = likely.join(full.select(F.col("set").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return likely.where(100 * common >= SIMILAR_PERCENT * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _remaining_links(members: DataFrame, sets: DataFrame, texts: DataFrame, labels: DataFrame, width: int) -> DataFrame:
    """Links between members of a band bucket that the comparison with its hub left in different components."""
    placed = members.where("set != hub").join(labels.withColumnRenamed("node", "set"), "set", "left").select(
        "band", "bucket", "set", F.coalesce("component", "set").alias("component")
    )
    mixed = (
        placed.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members"))
        .where("low != high")
        .select("bucket", (1 + F.floor(F.col("members") / BLOCK_MEMBERS)).cast("int").alias("blocks"))
    )
    placed = placed.join(mixed, "bucket").checkpoint()
    own = F.pmod(F.hash("set"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    blocks = (
        placed.select("band", "bucket", "set", "component", own.alias("block"), other)
        .select("*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
        .join(sets.select("set", "n", "registers").join(_full_sets(placed, sets, texts, width), "set"), "set")
    )
    return blocks.groupBy("bucket", "first", "second").applyInArrow(_block_links, "a binary, b binary")


def near_duplicates(
    spark: SparkSession, documents: DataFrame, work: str, key: str = "doc_id", text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """The near-duplicate component of every document.

    Returns ``key``, ``copy`` (a hash of key and text), ``n_shingles`` and ``component``: the smallest
    key that can be reached over links, or null if all of them are null. Documents without words have no links, and
    their component is their own key. Rows that share a key stay separate rows. Intermediate
    tables are written under ``work``, a free folder that all executors share. ``shingle_words`` is at
    most ``MOST_SHINGLE_WORDS``.
    """
    if not 1 <= shingle_words <= MOST_SHINGLE_WORDS:
        raise ValueError(f"shingle_words must be from 1 to {MOST_SHINGLE_WORDS}")
    texts = documents.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("copy"), F.col(text).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    _sketches(texts, kind, shingle_words).write.parquet(f"{work}/sketches")
    rows = spark.read.parquet(f"{work}/sketches")
    sets = rows.where("n > 0").groupBy("set").agg(
        F.min(F.struct("key", "copy")).alias("holder"),
        F.min("key").alias("lowest"),
        F.first("n").alias("n"),
        F.first("registers").alias("registers"),
    )
    sets.write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")

    buckets = _band_buckets(sets)
    hubs = buckets.groupBy("bucket").agg(F.min("set").alias("hub"), F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets.join(hubs.select("bucket", "hub"), "bucket").write.parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")

    to_hubs = members.where("set != hub").select(F.col("hub").alias("a"), F.col("set").alias("b")).distinct()
    _similar(to_hubs, sets, texts, shingle_words).write.parquet(f"{work}/links/round=1")
    labels = connected_components(spark.read.parquet(f"{work}/links/round=1"))
    _remaining_links(members, sets, texts, labels, shingle_words).write.parquet(f"{work}/links/round=2")
    if not spark.read.parquet(f"{work}/links/round=2").isEmpty():
        labels = connected_components(spark.read.parquet(f"{work}/links"))

    lowest = sets.select("set", "lowest").join(labels.withColumnRenamed("node", "set"), "set", "left")
    components = lowest.groupBy(F.coalesce("component", "set").alias("component")).agg(F.min("lowest").alias("smallest"))
    of_set = labels.join(components, "component").select(F.col("node").alias("set"), "smallest")
    of_set = sets.select("set", "lowest").join(of_set, "set", "left").select(
        "set", F.coalesce("smallest", "lowest").alias("component")
    )
    return rows.join(of_set, "set", "left").select(
        "key", "copy", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("key")).alias("component")
    )
