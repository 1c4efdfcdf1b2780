"""Token files: a tokenised corpus as Parquet list columns that can be read in parts.

Documents are stored in ascending key order, one row each, with their token ids as a list of
32-bit integers. Ids repeat a lot, so pages are dictionary-encoded with packed indexes, and
delta-encoded where a dictionary grows too large. Row groups and pages have set sizes and the
files carry page indexes, so a reader of a few documents, or of the metadata columns alone,
skips the rest.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm.bpe import read_definition
from martkit.llm.workers import Shared, map_rows

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
# Distinct space-separated pieces whose ids a worker keeps; beyond it, it starts afresh.
CACHED_PIECES = 800_000


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else the next free one."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in visible else next(free)) for b in range(256)]


class _Unsplit(Exception):
    """A text has several spaces in a row, so it cannot be cut at every space."""


class PieceIds(dict):
    """Ids (as bytes) of pieces of text that follow a space, encoded by the library when first met.

    Byte-level tokenizers never join a token across a space that follows and precedes visible
    characters, so a text's ids are those of its pieces in a row.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.letters = _byte_letters()
        self.marks = {mark: self.encode(mark) for mark in ".,!?"}

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise _Unsplit
        # Letters and the punctuation after them are always separate tokens.
        if piece[-1] in self.marks and piece[-2:-1].isalpha():
            ids = self[piece[:-1]] + self.marks[piece[-1]]
        elif piece.isalpha():  # one word, so the model can be asked directly
            word = "".join([self.letters[b] for b in b" " + piece.encode()])
            ids = array("I", [token.id for token in self.model.tokenize(word)]).tobytes()
        else:
            ids = self.encode(" " + piece)
        self[piece] = ids
        return ids


def encode_text(pieces: PieceIds, text: str) -> bytes:
    """The library's ids of a whole text, as little-endian 32-bit integers."""
    if not text:
        return b""
    first, *rest = text.split(" ")
    try:
        return (pieces.encode(first) if first else b"") + b"".join(map(pieces.__getitem__, rest))
    except _Unsplit:
        first, *rest = re.split(r" (?=\S)", text)
        return pieces.encode(first) + b"".join(map(pieces.__getitem__, rest))


def write_token_files(
    spark: SparkSession,
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenise ``documents`` and write them to ``path``, with ``end_id`` after each document.

    Columns: ``key``, ``n_tokens`` (with the end id), ``part``, ``offset`` (tokens before the
    document in its part) and ``ids``. Parts hold ascending ranges of keys. Null texts count as
    empty. Rows without a key come first, and rows that share one stand next to each other.
    """
    encoder = Shared(spark, "token ids", read_definition(tokenizer_file), lambda d: PieceIds(Tokenizer.from_str(d)))
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder.get()
        before = 0
        for batch in batches:
            if len(pieces) > CACHED_PIECES:
                pieces.clear()
            coded = [encode_text(pieces, t) + end for t in batch.column(1).to_pylist()]
            borders = np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded], dtype=np.int64)])
            ids = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            columns = [batch.column(0), pa.array(np.diff(borders)), pa.array(before + borders[:-1]), ids]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_tokens", "offset", "ids"])
            before += int(borders[-1])

    kind = documents.schema[key].dataType.simpleString()
    ordered = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key")
    (
        ordered.sortWithinPartitions("key")
        .mapInArrow(run, f"key {kind}, n_tokens bigint, offset bigint, ids array<int>")
        .select("key", "n_tokens", F.spark_partition_id().alias("part"), "offset", "ids")
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.enable.dictionary", "true")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``: the number of tokens in all documents before each.

    Starts come from the metadata columns alone: the sizes of the parts, one row for each, are
    added up and sent to the readers.
    """
    stored = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        stored.groupBy("part")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    )
    return stored.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("offset")).drop("part_start")


def ids_checksum(documents: DataFrame, kept: list[str]) -> DataFrame:
    """CRC-32 of each document's ids as little-endian unsigned 32-bit integers, next to ``kept`` columns."""

    def run(batch) -> dict:
        ids = batch.column(len(kept))
        values = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
        borders = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))])
        return {name: batch.column(i) for i, name in enumerate(kept)} | {
            "ids_crc32": [zlib.crc32(values[a:b].tobytes()) for a, b in zip(borders, borders[1:])]
        }

    kinds = ", ".join(f"{c} {documents.schema[c].dataType.simpleString()}" for c in kept)
    return map_rows(documents.select(*kept, "ids"), run, f"{kinds}, ids_crc32 bigint")
