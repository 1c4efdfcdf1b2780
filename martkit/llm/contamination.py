"""Benchmark decontamination: passages of test questions and answers found inside documents.

Test items are cut into windows of 13 consecutive words (a shorter item is one window). One
Aho-Corasick automaton over all windows scans each document once, over its normalised words,
and the words found are mapped back to character offsets of the original text.

The windows are sent to the workers, so the benchmark is taken in parts of bounded size, one
automaton each; documents pass through the parts one after the other. What is found is stored
between parts, so only one part is held at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.llm.workers import Shared, map_rows
from martkit.session import fresh_location

WINDOW_WORDS = 13
# Characters of benchmark text in one automaton, which takes about a hundred times that in memory.
PART_CHARS = 2_000_000

# Lower-cases A-Z; digits, a-z and non-ASCII bytes stay; every other byte separates words.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def normalised(text: str | None) -> bytes:
    """The text's bytes, one for one, lower-cased and with a space wherever no word is."""
    return (text or "").encode().translate(_NORMAL)


def benchmark_windows(items: list[tuple[str, str | None]]) -> dict[str, tuple[int, list[str]]]:
    """Each window as its words between single spaces, with its word count and its items."""
    windows: dict[str, tuple[int, list[str]]] = {}
    for item, text in items:
        words = normalised(text).decode("latin-1").split(" ")
        words = [w for w in words if w]
        for at in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
            part = words[at : at + WINDOW_WORDS]
            holders = windows.setdefault(f" {' '.join(part)} ", (len(part), []))[1]
            if item not in holders:
                holders.append(item)
    return windows


def build_automaton(windows: dict[str, tuple[int, list[str]]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, (words, items) in windows.items():
        automaton.add_word(window, (len(window), words, items))
    automaton.make_automaton()
    return automaton


def find_windows(automaton: ahocorasick.Automaton, words: list[bytes]) -> tuple[list[int], set[str]]:
    """Word ranges (start, end, start, end, ...) of all windows in a text, and the items they are from."""
    if not len(automaton):
        return [], set()
    text = b" " + b" ".join(words) + b" "
    found = list(automaton.iter(text.decode("latin-1")))
    if not found:
        return [], set()
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    first = np.searchsorted(spaces, [end - size + 1 for end, (size, _, _) in found])
    last = first + [count for _, (_, count, _) in found]
    return np.column_stack([first, last]).ravel().tolist(), {i for _, (_, _, items) in found for i in items}


def _spans(text: str, ranges: list[int], words: int) -> tuple[int, list[tuple[int, int]]]:
    """Number of words in the ranges, and the character ranges of the original that they cover."""
    edges = np.zeros(words + 1, np.int64)
    np.add.at(edges, ranges[::2], 1)
    np.add.at(edges, ranges[1::2], -1)
    hit = np.cumsum(edges[:-1]) > 0
    change = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    body = np.frombuffer(normalised(text), np.uint8) != 32
    borders = np.flatnonzero(np.diff(np.concatenate([[0], body, [0]])))
    starts, ends = borders[::2], borders[1::2]
    characters = np.concatenate([[0], np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)])
    return int(hit.sum()), [
        (int(characters[starts[a]]), int(characters[ends[b - 1]])) for a, b in zip(change[::2], change[1::2])
    ]


def _benchmark_parts(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list[tuple[str, str | None]], bool]]:
    """The items in parts of about ``PART_CHARS`` characters, each collected when its turn comes, and whether it is the last."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where(
        "item IS NOT NULL AND text IS NOT NULL"
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // PART_CHARS
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    for k in range(parts):
        yield [tuple(row) for row in items.where(part == k).collect()], k == parts - 1


def find_contamination(
    spark: SparkSession,
    documents: DataFrame,
    benchmark: DataFrame,
    key: Column | str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Where each document repeats test items.

    Returns one row per row of ``documents``: ``key``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``items`` (the items found, sorted) and ``spans`` (start and end
    in characters of the original text, from 0). Null and empty texts have no words. Items
    without an id or text are ignored, and rows that share an item id are one item. ``key`` may be
    any column, such as a struct of the whole row.
    """
    key = F.col(key) if isinstance(key, str) else key
    state = documents.select(
        key.alias("key"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.array().cast("array<bigint>").alias("ranges"),
        F.array().cast("array<string>").alias("items"),
    )
    between = state.schema
    result = StructType.fromDDL("n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:bigint,end:bigint>>")
    result = StructType([between["key"], *result.fields])
    for part, last in _benchmark_parts(benchmark, item, item_text):
        automata = Shared(spark, "windows", benchmark_windows(part), build_automaton)

        def scan(batch, automata=automata, last=last) -> dict:
            automaton = automata.get()
            texts = batch.column(1).to_pylist()
            words = [normalised(t).split() for t in texts]
            found = [find_windows(automaton, w) for w in words]
            ranges = [old + new for old, (new, _) in zip(batch.column(2).to_pylist(), found)]
            items = [sorted({*old, *new}) for old, (_, new) in zip(batch.column(3).to_pylist(), found)]
            if not last:
                return {"key": batch.column(0), "text": batch.column(1), "ranges": ranges, "items": items}
            spans = [_spans(t, r, len(w)) if r else (0, []) for t, r, w in zip(texts, ranges, words)]
            return {
                "key": batch.column(0),
                "n_words": [len(w) for w in words],
                "n_hit": [hit for hit, _ in spans],
                "items": items,
                "spans": [[{"start": start, "end": end} for start, end in s] for _, s in spans],
            }

        state = map_rows(state, scan, result if last else between)
        if not last:
            path = fresh_location(spark, "contamination")
            state.write.parquet(path)
            state = spark.read.parquet(path)
    return state


def is_contaminated() -> Column:
    """Whether at least a twentieth of a document's words repeat test items."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
