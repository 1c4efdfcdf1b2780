"""Bounded-memory summaries: distinct-count sketches, approximate percentiles, heavy hitters."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The heavy-hitter summary runs in Python workers; ship this module's code with the task
# so the workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HLL sketch size (log2 of the number of buckets). 2^14 buckets give a relative standard
# error under 1%; small sets are held exactly by the sketch's list and set modes.
HLL_LG_K = 14


def approx_distinct(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated count of distinct non-null values (a mergeable HLL sketch per group)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_percentiles(col: Column | str, quantiles: list[float], accuracy: int = 10_000) -> Column:
    """Approximate percentiles; rank error at most ``1 / accuracy`` of the group size."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, quantiles, accuracy)


def _misra_gries(counts: dict, capacity: int) -> dict:
    """Shrink a counter table to ``capacity`` keys, Misra-Gries style.

    Subtracting the (capacity+1)-th largest count from every count and dropping the
    non-positive ones undercounts each key by at most total / (capacity + 1).
    """
    if len(counts) <= capacity:
        return counts
    cut = sorted(counts.values(), reverse=True)[capacity]
    return {k: v - cut for k, v in counts.items() if v > cut}


def heavy_hitters(df: DataFrame, column: str, capacity: int) -> DataFrame:
    """Frequent values of ``column`` with a lower-bound count, in bounded memory.

    Each task keeps at most ``capacity`` counters while it streams its Arrow batches
    (merging each batch's counts and shrinking Misra-Gries style), then emits its summary.
    Summaries are added up by value in an ordinary aggregate. Every reported count is
    below the true count by at most N / (capacity + 1) for N input rows, and every value
    more frequent than that appears.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        for batch in batches:
            for key, n in batch[column].value_counts(dropna=True).items():
                counters[key] = counters.get(key, 0) + int(n)
            counters = _misra_gries(counters, capacity)
        yield pd.DataFrame({column: list(counters.keys()), "count": list(counters.values())})

    schema = f"{column} string, count bigint"
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(summarize, schema)
    return summaries.groupBy(column).agg(F.sum("count").alias("count"))
