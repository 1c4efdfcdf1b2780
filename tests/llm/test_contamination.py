"""Benchmark passages against a search by definition."""

import re

from martkit.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [
    ("q1", " ".join(f"word{i}" for i in range(20))),
    ("q2", "Only Four words, here"),
    ("q2", "another text of the same item"),
    ("q3", "…"),
    ("q4", ""),
    ("q5", None),
    (None, "an item without an id"),
    ("q6", " ".join(f"word{i}" for i in range(3, 19))),
]
TEXTS = [
    None,
    "",
    "Über WORD3, word4 - word5 word6 word7 word8 word9 word10 word11 word12 word13 word14 word15 word16 ende",
    "only four\nwords here. ONLY four words here; only four words",
    "word1 word2 word3",
    "İ only four words here " + "filler " * 20_000,
    "an item without an id",
]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text):
    own, hit, found = words(text), set(), set()
    for item, item_text in ITEMS:
        other = words(item_text)
        for at in range(max(1, len(other) - 12)) if item and other else ():
            window = other[at : at + 13]
            for i in range(len(own) - len(window) + 1):
                if own[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item)
    return len(own), len(hit), sorted(found)


def check(spark):
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    rows = contamination.find_contamination(spark, documents, benchmark).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        assert (row.n_words, row.n_hit, row["items"]) == expected(TEXTS[row.key])
        spans = " ".join((TEXTS[row.key] or "")[s.start : s.end] for s in row.spans)
        assert len(words(spans)) == row.n_hit


def test_passages_match_their_definition(spark):
    check(spark)


def test_benchmark_in_several_parts(spark, monkeypatch):
    monkeypatch.setattr(contamination, "PART_CHARS", 60)
    check(spark)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id string, text string")
    some = spark.createDataFrame([(1, "a", "b c")], "doc_id long, item_id string, text string")
    assert contamination.find_contamination(spark, none, some).collect() == []
    assert contamination.find_contamination(spark, some, none).first().n_hit == 0


def test_only_one_part_is_held_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(contamination, "PART_CHARS", 60)
    documents = spark.createDataFrame([(1, TEXTS[0])], "doc_id long, text string")
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    found = contamination.find_contamination(spark, documents, benchmark)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
