"""Weights, draws and checksums against plain versions on small odd inputs."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np

from martkit.llm import resampling

SCHEMA = "doc_id long, text string, weight string, rank string"
WORDS = "Alpha beta GAMMA delta épsilon zeta-eta theta 12 iota, kappa".split()


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return "".join(c if c.isascii() and c.isalnum() or ord(c) > 127 else " " for c in lowered).split(" ")


def features(text):
    words = [w for w in plain_words(text) if w]
    return [zlib.crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_checksums_of_joined_texts():
    for first, second in [(b"ab", b"c"), (b"", b"x"), (b"x" * 9, b"yz" * 70_000), (b"a", b"")]:
        joined = resampling.joined_checksums(
            np.array([zlib.crc32(first)], np.uint32), np.array([zlib.crc32(second)], np.uint32), np.array([len(second)])
        )
        assert joined[0] == zlib.crc32(first + second)


def test_draw_matches_a_plain_version(spark):
    texts = [" ".join(WORDS[(i * j) % len(WORDS)] for j in range(i % 45)) for i in range(120)]
    texts += [None, "", " \n ", "x" * 30_000, "word " * 50_000, texts[44], texts[44]]
    target = ["alpha beta gamma", "theta 12 iota", None]
    documents = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = resampling.resample(spark, documents, spark.createDataFrame([(t,) for t in target], "text string"), percent=20)

    own = [features(t) for t in texts]
    corpus, wanted = Counter(b for f in own for b in f), Counter(b for t in target for b in features(t))
    sizes = corpus.total() + 10_000, wanted.total() + 10_000
    expected = {}
    for i, f in enumerate(own):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((corpus[b] + 1) * sizes[1]))) for b in f)
        share = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[i] = len(f), weight, weight + math.floor(-1000 * math.log(-math.log(share)))
    long = [i for i, t in enumerate(texts) if sum(map(bool, plain_words(t))) >= 20]
    drawn = sorted(long, key=lambda i: (-expected[i][2], i))[: len(long) * 20 // 100]
    ranks = {i: rank for rank, i in enumerate(drawn, 1)}
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_features, row.weight, row.score, row["rank"]) == (*expected[row.doc_id], ranks.get(row.doc_id))


def test_no_documents_and_no_keys(spark):
    target = spark.createDataFrame([("alpha beta",)], "text string")
    assert resampling.resample(spark, spark.createDataFrame([], SCHEMA), target).collect() == []
    nameless = spark.createDataFrame([(None, "alpha " * 30, "x", "y")] * 2, SCHEMA)
    assert [r["rank"] for r in resampling.resample(spark, nameless, target, percent=50).collect()].count(1) == 1
