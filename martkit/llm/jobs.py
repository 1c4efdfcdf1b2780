"""Runnable jobs over stored tables: each takes a session and the folder that holds them.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), as Parquet. Every job works on
all rows and whole texts, and returns digests where the full output is written to files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import bpe, contamination, lines, neardup, quality, resampling, rules, sharding, tokenfiles, toxicity
from martkit.llm import pages as web
from martkit.session import fresh_location
from martkit.sources.lines import read_table

SHARDS = 16
END_ID = 2


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def screen_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    screened = rules.screen_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return screened.select("doc_id", *counts, "base_failed", "kept")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, comments and other surroundings."""
    pages = read_table(spark, folder, "pages")
    return web.extract_pages(spark, pages, web.train_extractor(spark, pages))


def store_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token files of the corpus in document order, read back: start, length and checksum of each document."""
    path = fresh_location(spark, "tokens")
    file = _tokenizer("byte_bpe_50k.json", tokenizers)
    tokenfiles.write_token_files(spark, read_table(spark, folder, "documents"), path, file, END_ID)
    stored = tokenfiles.read_token_files(spark, path)
    return tokenfiles.ids_checksum(stored, ["key", "start", "n_tokens"]).withColumnRenamed("key", "doc_id")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat test items, which items, and whether that makes it contaminated."""
    found = contamination.find_contamination(
        spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.select(
        F.col("key").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus written as 16 shards of near equal bytes: shard, place and checksum of each document."""
    work = fresh_location(spark, "shards")
    documents = read_table(spark, folder, "documents")
    sharding.write_shards(spark, documents, f"{work}/shards", SHARDS, f"{work}/keys")
    return sharding.read_shards(spark, f"{work}/shards", documents).select(
        "row.doc_id",
        "size",
        F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document; the first of each component is kept."""
    documents = read_table(spark, folder, "documents")
    found = neardup.near_duplicates(spark, documents, fresh_location(spark, "near-duplicates"))
    return found.select(
        F.col("key").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("key").eqNullSafe(F.col("component")).alias("kept"),
    )


def encode_and_decode(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and decoded text of every document."""
    file = _tokenizer("word_bpe_49k.json", tokenizers)
    return bpe.coding_digests(spark, read_table(spark, folder, "documents"), file)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with later copies of repeated passages cut out, and the number of lines removed."""
    return lines.remove_repeated_lines(read_table(spark, folder, "documents"))


def held_out() -> Column:
    """Whether a document's label is kept from training: one in five, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    model = quality.train_quality(documents, read_table(spark, folder, "labels").where(~held_out()))
    score = quality.quality_score(spark, model)
    scored = documents.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPTED_SCORE).cast("int"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity(documents, read_table(spark, folder, "labels").where(~held_out()))
    score = toxicity.toxicity_score(spark, model)
    scored = documents.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int"))


def draw_benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Likeness of every document to the benchmark, and the twentieth drawn by it."""
    return resampling.resample(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
