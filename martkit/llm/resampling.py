"""Importance resampling: draw the documents whose words look most like a target corpus.

Features are all runs of one to three words, hashed by CRC-32 into buckets. A bucket's gain is the log of
its share in the target over its share in the corpus; a document's weight is the sum of its gains.
Gumbel noise, fixed by the document's id, turns the highest scores into a weighted draw without
replacement.

No run of words is ever built as text. An Aho-Corasick automaton holds the distinct words of a batch
between spaces, each with its checksum and length. Scanning the texts once gives these in order, and the
checksum of a run follows from those of its words, because appending ``n`` bytes changes a checksum by a
linear map that depends on ``n`` alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.contamination import normalised
from martkit.llm.workers import Shared, map_rows
from martkit.session import fresh_location

BUCKETS = 10_000
RUN_WORDS = 3
LEAST_WORDS = 20
SEED = 42
# Characters scanned at once, by one automaton.
SCANNED_CHARS = 4_000_000


def _shift_tables() -> np.ndarray:
    """``tables[k][j][b]``: what byte ``j`` of a checksum, if ``b``, adds to it after ``2**k`` more bytes."""
    values = np.arange(256, dtype=np.uint32)
    one = np.array([zlib.crc32(b"\0", int(v) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF for v in values], np.uint32)
    # Of the four bytes, only the lowest meets the table of the checksum; the others move down.
    tables = [np.stack([one, values, values << np.uint32(8), values << np.uint32(16)])]
    for _ in range(30):
        tables.append(np.stack([_look_up(tables[-1], column) for column in tables[-1]]))
    return np.stack(tables)


def _look_up(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24]


_SHIFTS = _shift_tables()
_SPACE = np.uint32(zlib.crc32(b" "))


def joined_checksums(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of texts made of two parts, from those of the parts and the second parts' lengths in bytes."""
    moved = first.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        held = np.flatnonzero(lengths >> k & 1)
        moved[held] = _look_up(_SHIFTS[k], moved[held])
    return moved ^ second


def _automaton(words: set[bytes]) -> ahocorasick.Automaton:
    """Finds words between spaces; each carries its checksum in the lower 32 bits and its length above."""
    automaton = ahocorasick.Automaton()
    for word in words:
        automaton.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) | len(word) << 32)
    automaton.make_automaton()
    return automaton


def _slices(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The texts, normalised, in groups of about ``SCANNED_CHARS`` characters."""
    group, size = [], 0
    for text in map(normalised, texts):
        group.append(text)
        size += len(text)
        if size > SCANNED_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def word_run_buckets(texts: list[bytes], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all runs of words in some normalised texts.

    Returns the buckets, the number of the text each is from, and the number of words of each text.
    """
    words = [text.split() for text in texts]
    counts = np.array([len(w) for w in words], np.int64)
    line = " ".join(["", *[b" ".join(w).decode("latin-1") for w in words if w], ""])
    found = _automaton(set().union(*words)).iter(line) if counts.any() else ()
    carried = np.fromiter((value for _, value in found), np.int64, counts.sum())
    sums, lengths = (carried & 0xFFFFFFFF).astype(np.uint32), carried >> 32
    owner = np.repeat(np.arange(len(counts)), counts)
    runs, owners, run = [sums], [owner], sums
    for more in range(1, RUN_WORDS):
        spaced = _look_up(_SHIFTS[0], run[:-1]) ^ _SPACE
        run = joined_checksums(spaced, sums[more:], lengths[more:])
        whole = owner[more:] == owner[: len(run)]
        runs.append(run[whole])
        owners.append(owner[more:][whole])
    return np.concatenate(runs) % buckets, np.concatenate(owners), counts


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts (the one column of ``texts``) fall into each bucket."""

    def count(batch) -> dict:
        found = np.zeros(buckets, np.int64)
        for texts in _slices(batch.column(0).to_pylist()):
            found += np.bincount(word_run_buckets(texts, buckets)[0], minlength=buckets)
        held = np.flatnonzero(found)
        return {"bucket": held, "n": found[held]}

    counted = map_rows(texts, count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of each bucket's share in the target over that in the corpus, one added to each count."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target))) for s, t in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def _noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the key. A null key counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def _placed(ordered: DataFrame, path: str) -> DataFrame:
    """Store rows in their global order, and add ``place``, from 1. No task sees more than its part of the order."""
    ordered.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = ordered.sparkSession.read.parquet(path)
    parts = stored.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each task that wrote.
    offsets = parts.select("part", (before - F.col("first") + 1).alias("offset"))
    return stored.join(F.broadcast(offsets), "part").withColumn("place", F.col("row") + F.col("offset")).drop("part", "row", "offset")


def resample(
    spark: SparkSession, documents: DataFrame, target: DataFrame, percent: int = 5, key: str = "doc_id", text: str = "text",
    target_text: str = "text", seed: int = SEED,
) -> DataFrame:
    """Weigh every document by its likeness to ``target``, and draw ``percent`` of those with ``LEAST_WORDS`` words.

    Returns one row per document: ``key``, ``n_features``, ``weight``, ``score`` and ``rank``, which counts
    the drawn ones from 1 by falling score (ties: smaller key) and is null for the others. Null and empty texts
    have weight 0 and are not drawn. Rows that share a key are ranked one by one. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(documents.select(text)), bucket_counts(target.select(target_text)))
    shared = Shared(spark, "bucket gains", gains, lambda value: value)

    def weigh(batch) -> dict:
        rows = []
        for texts in _slices(batch.column(1).to_pylist()):
            buckets, owners, counts = word_run_buckets(texts)
            weights = np.zeros(len(counts), np.int64)
            np.add.at(weights, owners, shared.get()[buckets])
            rows.append((counts, np.bincount(owners, minlength=len(counts)), weights))
        words, features, weights = map(np.concatenate, zip(*rows))
        return {"key": batch.column(0), "n_words": words, "n_features": features, "weight": weights}

    kind = documents.schema[key].dataType.simpleString()
    weighed = map_rows(documents.select(key, text), weigh, f"key {kind}, n_words bigint, n_features bigint, weight bigint")
    work = fresh_location(spark, "resampling")
    # Stored before sorting, which reads its rows twice.
    weighed.write.parquet(f"{work}/weights")
    scored = spark.read.parquet(f"{work}/weights").withColumn("score", F.col("weight") + _noise(F.col("key"), seed))
    ordered = scored.orderBy((F.col("n_words") < LEAST_WORDS), F.col("score").desc(), "key")
    placed = _placed(ordered, f"{work}/placed")
    drawn = placed.where(F.col("n_words") >= LEAST_WORDS).count() * percent // 100
    return placed.select(
        F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    )
