"""Toxicity by compression distance: does a toxic dictionary shorten a text more than an ordinary one?

Two zstandard dictionaries are made from labelled documents, one for each class. Each holds the words
that the class uses and the other hardly does, the commonest last, where references to them are
shortest. Texts are compressed in windows of ``WINDOW_WORDS`` words with either dictionary. What the
toxic one saves over the ordinary one, on average over the windows, is the text's distance; the
threshold is where the labels are told apart best.

Words are compressed as codes of ``CODE_BYTES`` bytes. So a match is a whole word, never a syllable, and
words that neither dictionary holds cost the same with both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.contamination import normalised
from martkit.llm.workers import Shared, map_rows
from martkit.session import shared_dir

# Most labelled documents whose words are counted for the dictionaries. The threshold uses all labels.
TRAINING_DOCUMENTS = 20_000
DICTIONARY_WORDS = 256
# A word stands for a class if this many of its documents hold it, and this many times the other's share.
LEAST_DOCUMENTS = 3
TIMES_AS_OFTEN = 8
WINDOW_WORDS = 16
CODE_BYTES = 16
CACHED_WORDS = 200_000
# Distances are counted in steps of this part of a byte when the threshold is sought.
STEPS = 100
# From this score on, a text is called toxic.
TOXIC_SCORE = 0.5


class _Codes(dict):
    """The codes of words, each worked out once while there is room."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = code = hashlib.blake2b(word, digest_size=CODE_BYTES).digest()
        return code


def _compressor(words: list[str]) -> Callable[[bytes], bytes]:
    """Compresses short texts with a dictionary of these words' codes, and no header."""
    codes = _Codes()
    content = b"".join([codes[w.encode()] for w in words]) or bytes(CODE_BYTES)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        window_log=14, hash_log=12, chain_log=10, search_log=1, min_match=7, strategy=zstandard.STRATEGY_FAST,
        write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress


class Distance:
    """The distance of texts, from the words of both dictionaries."""

    def __init__(self, words: tuple[list[str], list[str]]):
        self.toxic, self.ordinary = map(_compressor, words)

    def of(self, texts: list[str | None]) -> list[float]:
        """Bytes saved per window. Texts without words have distance 0."""
        codes, found, size = _Codes(), [], WINDOW_WORDS * CODE_BYTES
        for text in texts:
            data = b"".join([codes[w] for w in normalised(text).split()])
            windows = [data[at : at + size] for at in range(0, len(data), size)]
            saved = [max(0, len(self.ordinary(w)) - len(self.toxic(w))) for w in windows]
            found.append(sum(saved) / max(1, len(windows)))
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """The words of both dictionaries, the commonest last, and the distance that scores ``TOXIC_SCORE``."""

    toxic: list[str]
    ordinary: list[str]
    threshold: float


def _distances(spark: SparkSession, documents: DataFrame, words: tuple[list[str], list[str]]) -> DataFrame:
    shared = Shared(spark, "toxicity dictionaries", words, Distance)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_rows(
        documents.select("doc_id", "text"),
        lambda batch: {"doc_id": batch.column(0), "distance": shared.get().of(batch.column(1).to_pylist())},
        f"doc_id {kind}, distance double",
    )


def _class_words(documents: DataFrame, labels: DataFrame, most: int) -> tuple[list[str], list[str]]:
    """The dictionary words of toxic and of ordinary documents."""
    chosen = labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(most)
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")

    def words(batch) -> dict:
        held = [{w.decode() for w in normalised(t).split()} for t in batch.column(1).to_pylist()]
        toxic = [t for t, ws in zip(batch.column(0).to_pylist(), held) for _ in ws]
        return {"toxic": toxic, "word": [w for ws in held for w in ws]}

    sizes = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    counts = map_rows(labelled, words, "toxic int, word string").groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("n1"), F.count_if(F.col("toxic") == 0).alias("n0")
    )
    counts = counts.where(F.greatest("n1", "n0") >= LEAST_DOCUMENTS).checkpoint()

    def typical(own: int) -> list[str]:
        here, there = F.col(f"n{own}"), F.col(f"n{1 - own}")
        often = here * sizes.get(1 - own, 0) >= TIMES_AS_OFTEN * there * sizes.get(own, 0)
        best = counts.where(often & (here >= LEAST_DOCUMENTS)).orderBy(here.desc(), "word").limit(DICTIONARY_WORDS)
        return [row.word for row in best.collect()][::-1]

    return typical(1), typical(0)


def _best_cut(counts: list[tuple[int, int, int]]) -> float:
    """Between the two steps where cutting makes fewest errors.

    ``counts`` has, for each step that occurs, the numbers of toxic and of ordinary documents.
    """
    counts = sorted(counts)
    errors = [sum(ordinary for _, _, ordinary in counts)]  # everything is called toxic
    for _, toxic, ordinary in counts:
        errors.append(errors[-1] + toxic - ordinary)
    # Distance 0 is never toxic, and the last cut calls nothing toxic.
    after = min(range(1, len(errors)), key=lambda i: (errors[i], i))
    low = counts[after - 1][0]
    return (low + (counts[after][0] if after < len(counts) else 2 * low + 2)) / 2


def train_toxicity(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Make the dictionaries from at most ``most`` labelled documents, and set the threshold by all of them.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Rows with a null id
    or label are ignored. Beyond ``most``, documents are chosen by a hash of the id. Without toxic
    labels, every text scores 0.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(
        "doc_id", (F.col("toxic") == 1).cast("int").alias("toxic")
    )
    words = _class_words(documents, known, most)
    # Texts are measured where they are read, so that only ids and distances move to their labels.
    measured = _distances(spark, documents, words).join(known, "doc_id")
    steps = measured.groupBy(F.round(F.col("distance") * STEPS).cast("int").alias("step")).agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    )
    counts = [tuple(row) for row in steps.collect()]
    return ToxicityModel(*words, _best_cut(counts) / STEPS if counts else 1.0)


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function: the toxicity of a text, from 0 to 1. Null and empty texts score 0."""
    shared = Shared(spark, "toxicity dictionaries", (model.toxic, model.ordinary), Distance)
    threshold = model.threshold

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        distance = pd.Series(shared.get().of(texts.tolist()), dtype=float)
        return distance / (distance + threshold)

    return score
