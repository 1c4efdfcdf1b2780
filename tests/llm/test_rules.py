"""Text measures against counts by definition; the cascade's order changes no verdict."""

import re
from collections import Counter

from pyspark.sql import functions as F

from martkit.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None,
    "",
    " \n\t ",
    "one two\none two\n\none two ",
    "a b c d e f g h a b c d e f g h",
    "x " * 400,
    "no-break space # 5 % <b>\x1f",
    " ".join(f"w{i % 97}" for i in range(30_000)),
    "Plain prose with quite a few different words in it, which goes on until it has more than twenty of them.",
    "LOUD PROSE WITH QUITE A FEW DIFFERENT WORDS IN IT WHICH GOES ON UNTIL IT HAS MORE THAN TWENTY OF THEM",
]


def measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(runs)
    repeated = {j for i, run in enumerate(runs) if counts[run] > 1 for j in range(i, i + 8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_match_their_definition(spark):
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, runs string")
    rows = rules.with_measures(frame).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        found = row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words
        assert found == measures(TEXTS[row.doc_id])
        assert row.runs == "clash"


def test_verdicts(spark):
    frame = spark.createDataFrame(list(enumerate(TEXTS)) * 2, "doc_id long, text string")
    rows = rules.screen_documents(frame).collect()
    assert len(rows) == 2 * len(TEXTS)
    assert {row.doc_id for row in rows if row.kept} == {8}
    assert {row.doc_id for row in rows if not row.base_failed} == {8, 9}


def test_cheap_strict_rules_come_first_and_order_keeps_verdicts(spark):
    sample = spark.range(2000).checkpoint()
    slow = F.size(F.filter(F.sequence(F.lit(0), F.lit(3000)), lambda x: F.sin(x + F.col("id")) > 2)) > 0
    strict, loose = rules.Rule("strict", F.col("id") % 2 == 0), rules.Rule("loose", slow | (F.col("id") < 10))
    assert [r.name for r in rules.in_order_of_gain(sample, [loose, strict])] == ["strict", "loose"]
    both = [rules.first_rejection(order).isNull() for order in ([loose, strict], [strict, loose])]
    assert sample.where(both[0] != both[1]).count() == 0


def test_no_documents(spark):
    assert rules.screen_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prose_without_spaces_between_words_stays(spark):
    # Made up: sentences in scripts that separate no words.
    thai = " ".join(["\u0e20\u0e32\u0e29\u0e32\u0e44\u0e17\u0e22\u0e40\u0e1b\u0e47\u0e19\u0e20\u0e32\u0e29\u0e32\u0e17\u0e35\u0e48\u0e21\u0e35\u0e23\u0e30\u0e14\u0e31\u0e1a" + chr(0xE01 + i) for i in range(30)])
    junk = " ".join(f"{i}{'xyz' * 12}" for i in range(30))
    rows = spark.createDataFrame([(1, thai), (2, junk)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in rules.screen_documents(rows).collect()} == {1: True, 2: False}
