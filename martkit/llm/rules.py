"""Quality rules as a short-circuit cascade.

Each rule is an expression that rejects a document. On a sample, every rule is timed and
its share of rejected documents counted; the cascade then runs the rules that reject most
per second first, and a rejected document skips the rest. The order changes the cost only:
a document is kept when no rule rejects it, whatever the order.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.session import shared_dir

SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8
UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{M}"
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """A named rule; ``rejects`` is a boolean column, where null counts as false."""

    name: str
    rejects: Column


def _joined(hashes: str, step: int) -> Column:
    """Hashes of runs twice ``step`` words long, from the hashes of runs of ``step`` words."""
    runs = F.zip_with(hashes, F.slice(hashes, step + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    return F.slice(runs, 1, F.greatest(F.size(hashes) - step, F.lit(0)))


def with_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of ``text`` (null counts as empty).

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines equal to an earlier line), ``n_lines`` (lines with a word) and ``n_repeat_words``
    (words within runs of eight words that occur at least twice in the text). Columns of
    these names are replaced. The text is worked on within its row; nothing is shuffled.
    """
    body = F.coalesce("text", F.lit(""))
    measured = (
        documents.select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text"))
        .select(
            "row",
            F.filter(F.split(body, SPACE), lambda w: w != "").alias("words"),
            F.filter(F.split(body, "\n"), lambda l: l.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
            F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        )
        .select(
            "row",
            "n_symbols",
            F.size("words").cast("bigint").alias("n_words"),
            F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
            F.size("lines").cast("bigint").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("runs"),
        )
    )
    for step in (1, 2, 4):
        measured = measured.withColumn("runs", _joined("runs", step))
    # Most texts repeat no run at all; only the others are sorted to find where runs repeat.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    measured = measured.withColumn(
        "runs",
        F.when(repeats, F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))),
    )

    def same(run: Column, other: Column) -> Column:
        return F.coalesce(run["h"] == F.get(F.col("runs"), other)["h"], F.lit(False))

    places = F.sort_array(
        F.transform(
            F.filter("runs", lambda r, i: same(r, i - 1) | same(r, i + 1)), lambda r: r["at"]
        )
    )
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda acc, at: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW_WORDS), at - acc["last"])).alias("n"), at.alias("last")
        ),
        lambda acc: acc["n"],
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    repeated = F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words")
    return measured.select("row", *counts, repeated).select(
        *[F.col("row").getField(c).alias(c) for c in documents.columns if c not in (*counts, "n_repeat_words")],
        *counts,
        "n_repeat_words",
    )


def in_order_of_gain(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by documents rejected per second of work, most first, as measured on ``sample``.

    ``sample`` is read once per rule, so pass a stored one. Rules that cost the same keep
    their order.
    """
    gains = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.avg(F.coalesce(rule.rejects, F.lit(False)).cast("double"))).first()[0] or 0.0
        gains[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -gains[rule.name])


def first_rejection(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects a document, or null; later rules are not evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(F.coalesce(rule.rejects, F.lit(False)), F.lit(rule.name)).otherwise(verdict)
    return verdict


def text_rules(text: str = "text") -> list[Rule]:
    """Rules for running prose, over a text and the columns of ``with_measures``.

    Shares are of words unless the name says otherwise. They leave ordinary prose of any
    length alone, and reject shouting, symbol runs, tables and lists of copies.
    """
    words = F.greatest("n_words", F.lit(1))

    def letters(kind: str) -> Column:
        return F.length(F.regexp_replace(text, rf"[^\p{{{kind}}}]+", ""))

    # Scripts that put no spaces between words have whole sentences as words.
    unspaced = F.length(F.regexp_replace(text, rf"[^{UNSPACED_SCRIPTS}]+", ""))
    return [
        Rule("symbols", F.col("n_symbols") > 0.3 * words),
        Rule("word_length", ~(F.col("word_chars") / words).between(2, 20) & (unspaced < 0.5 * F.col("word_chars"))),
        Rule("repeated_lines", F.col("n_dup_lines") > 0.5 * F.col("n_lines")),
        Rule("shouting", letters("Lu") > 0.5 * letters("L")),
        Rule("no_letters", letters("L") < 0.5 * F.col("word_chars")),
    ]


def screen_documents(documents: DataFrame, sample_rows: int = SAMPLE_ROWS, text: str = "text") -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every document.

    ``base_failed`` marks texts of fewer than 20 words and texts with over 30 percent of their
    words in repeated runs; others are kept unless a rule of :func:`text_rules` rejects them.
    About ``sample_rows`` documents are measured to order the rules.
    """
    shared_dir(documents.sparkSession)
    rules = text_rules(text)
    share = min(1.0, sample_rows / max(1, documents.count()))
    sample = with_measures(documents.sample(share, seed=1), text).checkpoint()
    ordered = in_order_of_gain(sample, rules)
    measured = with_measures(documents, text)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", base_failed).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(first_rejection(ordered).isNull())
    )
