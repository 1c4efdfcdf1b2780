"""Near duplicates, shards, token files, BPE codes, page text and quality scores on small odd inputs."""

import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm import bpe, neardup, pages, quality, sharding, tokenfiles
from martkit.session import fresh_location

ODD = [None, "", " \n ", "one", "One", "a b c", "A  b\tc", "Ünï <|endoftext|> it's  two   spaces.\n x", "日本 " * 4000, "a\x00b \x1c c"]
SCHEMA = "doc_id long, text string, copy string, row string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def varied_copies():
    """Made-up texts: chains in which neighbours are similar and ends are not, copies, and loners."""
    random_ = random.Random(5)
    texts = []
    for _ in range(6):
        words = [f"w{random_.randrange(10_000)}" for _ in range(120)]
        for _ in range(12):
            texts.append(" ".join(words))
            for _ in range(random_.choice([0, 1, 2, 3])):
                words[random_.randrange(len(words))] = f"w{random_.randrange(10_000)}"
    return texts + ODD * 2


def components(texts, width=4):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 80 * (len(a) + len(sets[j]) - common):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_near_duplicates_match_all_pairs(spark):
    texts = varied_copies()
    rows = neardup.near_duplicates(spark, frame(spark, texts), fresh_location(spark, "test-near")).collect()
    assert {r.key: (r.n_shingles, r.component) for r in rows} == components(texts)
    assert neardup.near_duplicates(spark, frame(spark, []), fresh_location(spark, "test-near")).collect() == []


def test_near_duplicates_by_wider_shingles(spark):
    texts = varied_copies()
    rows = neardup.near_duplicates(spark, frame(spark, texts), fresh_location(spark, "test-near"), shingle_words=5).collect()
    assert {r.key: (r.n_shingles, r.component) for r in rows} == components(texts, 5) != components(texts)


def test_shards_are_even_and_gapless(spark):
    texts = ["copy " * 50] * 300 + [f"text {i} " * (i % 40) for i in range(600)] + ODD
    for given in (texts, []):
        work, documents = fresh_location(spark, "test-shards"), frame(spark, given)
        sharding.write_shards(spark, documents, f"{work}/out", 4, f"{work}/keys")
        rows = sharding.read_shards(spark, f"{work}/out", documents).collect()
        assert Counter((r.row.doc_id, r.row.text) for r in rows) == Counter(enumerate(given))
        for shard in {r.shard for r in rows}:
            assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
        if given:
            sizes = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
            assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)


def test_token_files_hold_the_library_ids(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, path = Tokenizer.from_file(file), fresh_location(spark, "test-tokens")
    tokenfiles.write_token_files(spark, frame(spark, ODD), path, file, 2)
    start = 0
    for row in tokenfiles.read_token_files(spark, path).orderBy("key").collect():
        expected = library.encode(ODD[row.key] or "", add_special_tokens=False).ids + [2]
        assert (row.ids, row.start, row.n_tokens) == (expected, start, len(expected))
        start += len(expected)


def test_codes_equal_those_of_the_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    rows = bpe.encode_texts(spark, frame(spark, ODD), file).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        expected = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (expected, library.decode(expected, skip_special_tokens=False))


def test_main_text_of_unseen_layouts(spark):
    prose = [" ".join(f"word{random.Random(i).randrange(500)}" for i in range(k, k + 60)) + "." for k in range(40)]
    given = spark.createDataFrame([(i, "u", f"<p>{p}</p>") for i, p in enumerate(prose)], "page_id long, url string, html string")
    trees = pages.train_extractor(spark, given)
    random_, right = random.Random(77), 0
    for _ in range(200):
        page = pages.parse_page(pages.training_page(random_, prose))
        kept = pages.main_blocks(page, trees.probability(pages.block_features(page)))
        right += all(kept[block] == page.blocks[block].main for block, _ in page.runs)
    assert right >= 170
    odd = spark.createDataFrame(
        [(1, None, None), (2, "u", ""), (3, "u", f"<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>{prose[0]}\n  end<script>x('</p>')</script></article>")],
        given.schema,
    )
    found = {r.page_id: r.text for r in pages.extract_pages(spark, odd, trees).collect()}
    assert found == {1: "", 2: "", 3: f"A & B\n\n{prose[0]} end"}


def test_open_head_ends_where_the_text_begins():
    for html in (
        "<html><head><title>Name</title><meta charset=utf-8><p>First</p><p>Second</p>",
        "<head><script>x</script><div><p>First</p><p>Second</p></div>",
        "<head><title>Name</title>First<p>Second</p>",
    ):
        assert [text for _, text in pages.parse_page(html).runs] == ["First", "Second"]


def test_quality_is_learned_from_preferences(spark):
    random_ = random.Random(3)
    good = [" ".join(random_.choice(["the", "cat", "sat", "on", "a", "mat."]) + str(i % 7) for i in range(60)) for _ in range(80)]
    bad = [" ".join(random_.choice(["$$$", "BUY!!", "###"]) for _ in range(60)) for _ in range(20)]
    texts = [t for pair in zip(good, bad * 4) for t in pair]
    documents = frame(spark, texts + ODD)
    labels = documents.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("quality"))
    score = quality.quality_score(spark, quality.train_quality(documents, labels))
    rows = documents.select("doc_id", score("text").alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 2 == 0) for r in rows if 100 <= r.doc_id < 160]) > 0.95
    unlabelled = quality.train_quality(documents, labels.limit(0))
    assert documents.where(quality.quality_score(spark, unlabelled)("text") < 0.3).count() == 0


def test_quality_threshold_covers_all_labels(spark):
    random_ = random.Random(4)
    texts = [" ".join(random_.choice(["the", "cat", "$$$", "BUY!!", f"w{i}"]) for _ in range(40 + i % 9)) for i in range(300)]
    documents = frame(spark, texts)
    labels = documents.select("doc_id", (F.crc32(F.col("text").cast("binary")) % 3 != 0).cast("int").alias("quality"))
    score = quality.quality_score(spark, quality.train_quality(documents, labels, most=40))
    assert documents.where(score("text") < quality.ACCEPTED_SCORE).count() == labels.where("quality = 0").count()


def test_broken_pages_are_read_on():
    """Made-up broken markup: no page may stop a job, and text after an open button stays."""

    def texts(html):
        return [text for _, text in pages.parse_page(html).runs]

    assert texts("<p>a<![foo[bar]]>b</p><![ x]><p>c</p>")[-1] == "c"
    assert texts("<div><button>Share</div><article><p>Story</p></article>") == ["Story"]
    random_ = random.Random(7)
    parts = ["<![", "<!", "<!--", "]]>", ">", "<", "</", "<p>", "</p>", "<div class=", '"', "'", "&#", "&amp", "&#x110000;", "<button>", "</div>",
             "<script>", "</script>", "<head>", "<body>", "text ", "<![CDATA[", "<![if", "<?", "\x00", "<a b=c>", "<title>", "é"]
    for _ in range(3000):
        pages.parse_page("".join(random_.choices(parts, k=random_.randrange(1, 25))))
