"""Helpers for code that runs in Spark's Python workers."""

from __future__ import annotations

import ctypes
import gc
import sys
import types
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _return_freed_memory() -> None:
    """Give memory that Python and Arrow have freed back to the system, where the C library can."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _kept(job: str | None = None) -> dict:
    """What this worker keeps between tasks. A task of another ``job`` first frees what earlier jobs left."""
    kept = sys.modules.setdefault("_martkit_worker_state", types.ModuleType("_martkit_worker_state")).__dict__
    if job and kept.get("job") != job:
        for name in [n for n in kept if not n.startswith("__")]:
            del kept[name]
        _return_freed_memory()
        kept["job"] = job
    return kept


class Shared:
    """A value sent once to each worker, and what the worker makes of it.

    Spark reuses workers for many tasks, so tokenizers, word caches and automata are made once
    per worker instead of once per task. A new worker (after a lost executor, say) makes its
    own. A worker keeps one result for each ``kind``: the latest. The value must consist of
    built-in types and arrays, which workers can read without this package.
    """

    def __init__(self, spark: SparkSession, kind: str, value: object, make: Callable[[object], object]):
        self.kind, self.version, self.make = kind, uuid.uuid4().hex, make
        self.value = spark.sparkContext.broadcast(value)

    def get(self) -> object:
        holder = _kept()
        if self.kind not in holder or holder[self.kind][0] != self.version:
            holder.pop(self.kind, None)
            holder[self.kind] = self.version, self.make(self.value.value)
        return holder[self.kind][1]


def map_rows(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str | StructType) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df``; it returns the output columns by name.

    Batches are bounded by Spark's Arrow settings, so a task holds a bounded part of its rows
    at a time. Word caches and models of earlier calls are freed when a worker starts on this one.
    """
    job = uuid.uuid4().hex
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _kept(job)
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(function(batch), schema=arrow)

    return df.mapInArrow(run, schema)


def fold_rows(df: DataFrame, start: Callable[[], object], schema: str | StructType) -> DataFrame:
    """Reduce the rows of each task to a few: ``start()`` makes an object that takes batches and has a result.

    Its ``add(batch)`` is called for each Arrow batch, and ``result()`` gives the output columns by name.
    """
    job = uuid.uuid4().hex
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _kept(job)
        fold = start()
        for batch in batches:
            if batch.num_rows:
                fold.add(batch)
        yield pa.RecordBatch.from_pydict(fold.result(), schema=arrow)

    return df.mapInArrow(run, schema)
