"""Toxic texts are told from ordinary ones by two dictionaries, also those not trained on."""

import random

from martkit.llm import toxicity

SCHEMA = "doc_id long, text string, toxic string, distance string"
# Invented words stand in for insults.
INSULTS = ["grobnik", "flarp", "zunder", "mupfel"]


def corpus(size, seed=1):
    """Made-up prose, a quarter of it with an insult every thirty words."""
    random_ = random.Random(seed)
    rows = []
    for i in range(size):
        words = [f"w{int(random_.paretovariate(0.6)) % 3000}" for _ in range(random_.randrange(30, 400))]
        if i % 4 == 0:
            words[:: 30] = random_.choices(INSULTS, k=len(words[:: 30]))
        rows.append((i, " ".join(words), "x", "y"))
    return rows


def scores(spark, model, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    return {r.doc_id: r.score for r in frame.select("doc_id", toxicity.toxicity_score(spark, model)("text").alias("score")).collect()}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int, text string")


def test_held_out_texts_are_told_apart(spark):
    rows = corpus(600)
    known = [(i, int(i % 4 == 0), "x") for i in range(400)] + [(None, 1, "x"), (3, None, "x")]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, SCHEMA), labels(spark, known))
    assert set(INSULTS) <= set(model.toxic) and not set(INSULTS) & set(model.ordinary)
    held_out = {i: score for i, score in scores(spark, model, rows).items() if i >= 400}
    right = sum((score >= toxicity.TOXIC_SCORE) == (i % 4 == 0) for i, score in held_out.items())
    assert right >= 0.97 * len(held_out)


def test_threshold_covers_labels_beyond_the_dictionaries(spark):
    rows = corpus(400)
    known = labels(spark, [(i, int(i % 4 == 0), "x") for i in range(400)])
    model = toxicity.train_toxicity(spark.createDataFrame(rows, SCHEMA), known, most=100)
    assert 0 < model.threshold < 200


def test_odd_texts_and_missing_labels(spark):
    rows = corpus(80)
    model = toxicity.train_toxicity(spark.createDataFrame(rows, SCHEMA), labels(spark, [(i, int(i % 4 == 0), "x") for i in range(80)]))
    odd = [(0, None, "x", "y"), (1, "", "x", "y"), (2, "flarp " * 50_000, "x", "y"), (2, "flarp " * 50_000, "x", "y"), (None, "日本 \x00", "x", "y")]
    found = scores(spark, model, odd)
    assert found[0] == found[1] == found[None] == 0 and found[2] > toxicity.TOXIC_SCORE
    untrained = toxicity.train_toxicity(spark.createDataFrame(rows, SCHEMA), labels(spark, []))
    assert set(scores(spark, untrained, rows).values()) == {0.0}
    assert scores(spark, untrained, []) == {}
