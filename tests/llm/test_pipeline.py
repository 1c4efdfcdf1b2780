"""The corpus pipeline and each of its stages on made-up documents, odd rows among them."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = " ".join(f"question{i}" for i in range(20))
ODD = [None, "", " \n ", "one word", "日本語の文章です。"]


def prose(seed, words=120):
    """Made-up sentences; texts of different seeds share no run of words."""
    random_ = random.Random(seed)
    text = ["".join(random_.choice("aeinorst") for _ in range(random_.randint(3, 8))) for _ in range(words)]
    return ". ".join(" ".join(text[i : i + 12]).capitalize() for i in range(0, words, 12)) + "."


def noise(seed):
    random_ = random.Random(seed)
    return " ".join("".join(random_.choice("$%#|0123456789") for _ in range(9)) for _ in range(60))


def documents(spark, texts):
    rows = [(i, text, "en", "made-up", None if text is None else len(text)) for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def good_and_bad():
    return [(i, prose(i)) for i in range(60)] + [(100 + i, noise(i)) for i in range(60)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, good_and_bad):
    """Tables with labels for the good and bad documents, a benchmark, and all kinds of documents."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i < 100), 0) for i, _ in good_and_bad]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    special = [
        (200, prose(3) + " More."),  # nearly document 3
        (201, f"{prose(201)}\n{ITEM}"),
        (202, prose(202, 20_000)),
        (203, prose(203)),
        (203, prose(203)),
    ]
    documents(spark, good_and_bad + special + [(300 + i, t) for i, t in enumerate(ODD)]).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_run_keeps_clean_documents_once(spark, folder):
    ids = [r.doc_id for r in pipeline.run(spark, folder).collect() if r.doc_id < 300]
    # Of document 200, the sentence that it does not share is left.
    assert sorted(ids) == [*range(60), 200, 202, 203]


def test_quality_stage_drops_noise_only(spark, folder, good_and_bad):
    kept = pipeline.keep_good_documents(spark, documents(spark, good_and_bad), folder)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))


def test_line_stage_keeps_all_documents_and_counts_characters(spark, folder):
    passage = prose(900, 80)
    texts = [(i, f"{prose(i, 24)}\n{passage}") for i in range(3)] + [(10 + i, t) for i, t in enumerate(ODD)]
    kept = {r.doc_id: r for r in pipeline.cut_repeated_passages(spark, documents(spark, texts), folder).collect()}
    assert {i: r.text for i, r in kept.items()} == dict(texts) | {i: f"{prose(i, 24)}\n" for i in (1, 2)}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in kept.values())


def test_near_duplicate_stage_keeps_one_of_each_group(spark, folder):
    texts = [(5, prose(1)), (2, prose(1) + " More."), (7, prose(1)), (7, prose(1)), (8, prose(2))] + [(20 + i, t) for i, t in enumerate(ODD)]
    kept = pipeline.drop_near_duplicates(spark, documents(spark, texts), folder)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 8, *range(20, 20 + len(ODD))]


def test_contamination_stage_drops_documents_with_items(spark, folder):
    texts = [(1, f"{prose(1)}\n{ITEM}"), (2, prose(2)), (2, prose(2))] + [(20 + i, t) for i, t in enumerate(ODD)]
    kept = pipeline.drop_contaminated_documents(spark, documents(spark, texts), folder)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 2, *range(20, 20 + len(ODD))]


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_no_documents(spark, folder, name, stage):
    empty = documents(spark, [])
    left = stage(spark, empty, folder)
    assert left.count() == 0
    assert stage is pipeline.encode_documents or left.columns == empty.columns
