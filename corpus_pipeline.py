"""Preparing a corpus for training: five stages from raw documents to token ids.

Each stage takes the session, the documents left by the stage before it, and the folder that
holds the stored tables (``documents``, ``labels``, ``benchmark``). All but the last return
documents with the same columns. Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import bpe, contamination, lines, neardup, quality
from martkit.llm.jobs import held_out
from martkit.session import fresh_location
from martkit.sources.lines import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null texts are judged as empty ones."""
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(quality.quality_score(spark, model)("text") >= quality.ACCEPTED_SCORE)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of repeated passages out of the texts. All documents stay, some with an empty text."""
    cut = lines.remove_repeated_lines(docs)
    changed = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Near duplicates share at least 0.8 of their five-word shingles.

    Documents without words have no duplicates and stay. Of rows equal in id and text, one stays.
    """
    found = neardup.near_duplicates(spark, docs, fresh_location(spark, "near-duplicates"), shingle_words=5)
    kept = found.where(F.col("key").eqNullSafe(F.col("component"))).select("key", F.col("copy").alias("_kept_copy"))
    marked = docs.withColumn("_kept_copy", F.xxhash64("doc_id", "text"))
    same = (marked["_kept_copy"] == kept["_kept_copy"]) & marked["doc_id"].eqNullSafe(kept["key"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_kept_copy"]).select(docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    found = contamination.find_contamination(spark, docs, benchmark, key=F.struct(*docs.columns))
    return found.where(~contamination.is_contaminated()).select("key.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document, with the text they decode to."""
    return bpe.encode_texts(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_passages),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("BPE encoding and decoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is stored before the next one reads it."""
    work = fresh_location(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/stage-{number}")
        docs = spark.read.parquet(f"{work}/stage-{number}")
    return docs
