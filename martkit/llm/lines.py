"""Line de-duplication: passages that repeat anywhere in the corpus stay only where they come first.

Texts are laid out in lines of at most ``LINE_WORDS`` words: line breaks end a line, and a
longer line wraps. Two kinds of passages are compared:

* every three consecutive lines, which finds repeated lines whole, short ones too;
* runs of ``RUN_WORDS`` words that start at words chosen by the text itself: of any
  ``SPREAD_WORDS`` words in a row, the one with the smallest hash. Equal text has equal runs
  wherever it stands in its line, so any repeated passage of 50 words or more is found.

A passage that occurs more than once keeps its first occurrence, by document id and position;
what all other occurrences cover is removed. They overlap, so a longer passage goes as one
block. In the middle of a line, fewer than ``SPREAD_WORDS`` words may be left at either end of it.

A short line that many documents share is left alone unless its neighbours repeat with it.
The first copy of every line always stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_WORDS = 16
WINDOW_LINES = 3
RUN_WORDS = 35
SPREAD_WORDS = 16


def wrapped_lines(text: Column, words: int = LINE_WORDS) -> Column:
    """The text cut into lines of at most ``words`` words; joined again, they are the text."""
    pattern = rf"(?:\S++[^\S\n]*+){{1,{words}}}+\s*+|\s++"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _with_least_of_next(df: DataFrame, values: str, reach: int) -> DataFrame:
    """Replace each value of an array column by the least from there to ``reach`` places on (a power of two)."""
    step = 1
    while step < reach:
        # One column a step, so that each is worked out once.
        shifted = F.slice(values, F.lit(step + 1), F.size(values))
        df = df.withColumn(values, F.zip_with(values, shifted, lambda x, y: F.least(x, y)))
        step *= 2
    return df


def _passages(documents: DataFrame) -> DataFrame:
    """One row per passage to compare: its hash, and its place: ``key`` and the number ``place``.

    From the upper bits down, ``place`` consists of ``copy``, the line or word that the passage starts at, and one
    bit that is set for a run of words. So places are in the order of the text.
    """
    lines = F.transform(wrapped_lines(F.col("text")), lambda x: F.xxhash64(F.rtrim(F.translate(x, "\n\t\r", "   "))))
    words = F.transform(F.split("text", r"\s++"), lambda x: F.xxhash64(x))
    hashed = documents.select("key", "copy", lines.alias("lines"), words.alias("words"))
    # A word ranks by the upper half of its hash, then by its number. Only words that a whole run can follow count.
    possible = F.slice("words", F.lit(1), F.greatest(F.size("words") - RUN_WORDS + 1, F.lit(0)))
    ranks = F.transform(possible, lambda x, i: x.bitwiseAND(F.lit(-(2**32))).bitwiseOR(i.cast("bigint")))
    least = _with_least_of_next(hashed.withColumn("ranks", ranks), "ranks", SPREAD_WORDS)
    chosen = least.withColumn("chosen", F.array_distinct("ranks"))

    def passage(at: Column, size: int, hashes: str) -> Column:
        place = F.shiftleft(F.col("copy").cast("bigint"), 32) + 2 * at + F.lit(int(size == RUN_WORDS))
        return F.struct(place.alias("place"), F.xxhash64(F.slice(hashes, at + 1, F.lit(size))).alias("passage"))

    triples = F.transform(
        F.slice("lines", F.lit(WINDOW_LINES), F.size("lines")), lambda x, i: passage(i, WINDOW_LINES, "lines")
    )
    runs = F.transform("chosen", lambda x: passage(x.bitwiseAND(F.lit(2**32 - 1)).cast("int"), RUN_WORDS, "words"))
    return chosen.select("key", F.inline(F.concat(triples, runs)))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """The passages to remove from each document.

    ``documents`` has ``key``, ``copy`` (a whole number that tells rows with the same key apart) and ``text``,
    none of them null. Returns ``key``, ``copy`` and ``repeats``: structs of ``size`` (``WINDOW_LINES`` or
    ``RUN_WORDS``), and the numbers of the ``first`` and ``last`` line or word, from 0. Documents that
    keep everything have no row.
    """
    in_order = Window.partitionBy("passage").orderBy("key", "place")
    found = _passages(documents).select(
        "key", "place", F.first("key").over(in_order).alias("first_key"), F.first("place").over(in_order).alias("first_place")
    )
    found = found.where((F.col("key") != F.col("first_key")) | (F.col("place") != F.col("first_place")))

    def start(place: str) -> Column:
        return F.shiftright(F.col(place).bitwiseAND(F.lit(2**32 - 1)), 1).cast("int")

    copy, size = F.shiftright("place", 32).cast("int"), F.when(F.col("place") % 2 == 0, WINDOW_LINES).otherwise(RUN_WORDS)
    same_row = (F.col("key") == F.col("first_key")) & (copy == F.shiftright("first_place", 32))
    # Where a later occurrence overlaps the first one itself, the first stays whole.
    first = F.when(same_row, F.greatest(start("place"), start("first_place") + size)).otherwise(start("place"))
    repeat = F.struct(size.alias("size"), first.alias("first"), (start("place") + size - 1).alias("last"))
    return found.groupBy("key", copy.alias("copy")).agg(F.collect_set(repeat).alias("repeats"))


def remove_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with later copies of repeated passages cut out of ``text``.

    All rows and columns stay, and ``n_removed_lines`` is added, or replaced: the number of lines cut, in whole or
    in part. A text that repeats as a whole becomes empty. Null and empty texts and rows without a key are
    returned as they are. Rows equal in key and text are one place: what repeats between them stays in both.
    """
    named = documents.select(
        F.struct("*").alias("row"), F.col(key).alias("key"), F.hash(text).alias("copy"), F.col(text).alias("text")
    )
    places = named.where("key IS NOT NULL AND text IS NOT NULL").select("key", "copy", "text")
    lines = F.when(F.col("repeats").isNotNull(), wrapped_lines(F.col("text")))
    in_words = F.transform(lines, lambda x: F.regexp_extract_all(x, F.lit(r"\S++\s*+|\s++"), F.lit(0)))
    marked = named.join(repeated_passages(places), ["key", "copy"], "left").select("row", "repeats", in_words.alias("lines"))
    line_of = F.flatten(F.transform("lines", lambda x, i: F.array_repeat(i, F.size(x))))
    marked = marked.select("row", "repeats", F.flatten("lines").alias("words"), line_of.alias("line_of"))
    numbers = F.sequence(F.lit(0), F.size("words"))
    # The first word of each line, and the end of the text.
    starts = F.filter(numbers, lambda i: (i == 0) | ~F.get("line_of", i).eqNullSafe(F.get("line_of", i - 1)))
    marked = marked.withColumn("starts", F.when(F.col("repeats").isNotNull(), starts))

    def covered(repeat: Column) -> Column:
        of_lines = F.sequence(F.get("starts", repeat["first"]), F.get("starts", repeat["last"] + 1) - 1)
        return F.when(repeat["size"] == WINDOW_LINES, of_lines).otherwise(F.sequence(repeat["first"], repeat["last"]))

    marked = marked.withColumn("removed", F.array_distinct(F.flatten(F.transform("repeats", covered))))
    stay = F.array_except(F.sequence(F.lit(0), F.size("words") - 1), F.col("removed"))
    cut = F.array_join(F.transform(stay, lambda i: F.get("words", i)), "")
    cleaned = F.when(F.col("repeats").isNull(), F.col("row").getField(text)).otherwise(cut)
    removed = F.size(F.array_distinct(F.transform("removed", lambda i: F.get("line_of", i))))
    removed = F.when(F.col("repeats").isNull(), 0).otherwise(removed).cast("bigint")
    return marked.select("row", cleaned.alias("cleaned"), removed.alias("n_removed")).select(
        *[(F.col("cleaned") if c == text else F.col("row").getField(c)).alias(c) for c in documents.columns if c != "n_removed_lines"],
        F.col("n_removed").alias("n_removed_lines"),
    )
