"""Streaming ingest with exactly-once appends, quarantine and restart.

Landed files (Parquet line tables, one file per landed extract or archive) are read as a
file stream. Each micro-batch is handled by ``foreachBatch``:

1. files that an earlier batch took in are left out, so a file delivered again changes nothing;
   the other lines are parsed once, by the batch rules of :mod:`martkit.hospital.ingest`;
2. bad lines go to a quarantine sink (unreadable archives to a dead-letter sink);
3. among the batch's good lines, each encounter id keeps its earliest line;
4. ids already appended by an *earlier* batch are dropped (an anti join on the id);
5. the rest is appended to the fact.

Every sink is written as a ``batch_id=<n>`` folder: first to a private staging folder,
then published by a rename that replaces any earlier attempt of the same batch (which is
moved to ``_retired/``). A batch
replayed after a stop (its id is not yet in the checkpoint's commit log) therefore
rewrites its own output instead of adding to it, and because step 4 only looks at
earlier batches, the replay makes the same decisions. Progress lives in the checkpoint
folder, so a restart - in a new session too - continues where the stream stopped.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.functions.text import utc_day
from martkit.hospital import ingest, staging
from martkit.hospital.schema import STAGED_NAMES
from martkit.operators.shaping import first_per_key, shuffled
from martkit.sources.archives import archive_errors, archive_members, expand_archives, member_lines, undecodable_members

ENCOUNTER_LINE_SCHEMA = "source_file string, line_no bigint, line string, landed_at timestamp"
ARCHIVE_SCHEMA = "archive_path string, landed_at timestamp, size_bytes bigint, content binary"


class _BatchSinks:
    """Per-batch sink folders under ``root``, published by rename."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._Path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, sink: str) -> str:
        return f"{self.root}/{sink}"

    def publish(self, df: DataFrame, sink: str, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id`` of ``sink``, replacing an earlier attempt."""
        staged = f"{self.root}/_staging/{sink}-{batch_id}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(staged)
        final = self._Path(f"{self.root}/{sink}/batch_id={batch_id}")
        if self._fs.exists(final):
            # An earlier attempt of this batch: move it aside, then publish the new one.
            retired = self._Path(f"{self.root}/_retired/{sink}-{batch_id}-{uuid.uuid4().hex}")
            self._fs.mkdirs(retired.getParent())
            self._fs.rename(final, retired)
        self._fs.mkdirs(final.getParent())
        if not self._fs.rename(self._Path(staged), final):
            raise OSError(f"could not publish batch {batch_id} of {sink}")

    def exists(self, sink: str) -> bool:
        return self._fs.exists(self._Path(self.path(sink)))

    def earlier(self, sink: str, batch_id: int) -> DataFrame | None:
        """Rows of ``sink`` published by batches before ``batch_id`` (None when none)."""
        if not self.exists(sink):
            return None
        return self.spark.read.parquet(self.path(sink)).where(F.col("batch_id") < batch_id)

    def read(self, sink: str) -> DataFrame:
        return self.spark.read.parquet(self.path(sink)).drop("batch_id")


def _append_new(candidates: DataFrame, sinks: _BatchSinks, batch_id: int, order: list[str]) -> DataFrame:
    """The earliest candidate per encounter id whose id no earlier batch appended."""
    first = first_per_key(candidates, ["encounter_id"], order)
    earlier = sinks.earlier("fact", batch_id)
    if earlier is not None:
        first = first.join(shuffled(earlier.select("encounter_id")), "encounter_id", "left_anti")
    return first


class _LandedFileStream:
    """A stream of landed Parquet files, whose batches are written to sinks under ``root``.

    Each landed extract or archive must arrive whole in one batch. A batch takes every file
    that landed since the last one; ``files_per_batch`` makes batches smaller.
    """

    SCHEMA: str

    def __init__(
        self, spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_batch: int | None = None
    ):
        self.spark = spark
        self.landing = landing
        self.sinks = _BatchSinks(spark, root)
        self.checkpoint = checkpoint
        self.files_per_batch = files_per_batch

    def _not_taken_in(self, batch: DataFrame, key: str, sink: str, batch_id: int) -> DataFrame:
        """Rows of ``batch`` whose ``key`` no earlier batch wrote to ``sink``."""
        earlier = self.sinks.earlier(sink, batch_id)
        return batch if earlier is None else batch.join(earlier.select(key).distinct(), key, "left_anti")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def start(self, available_now: bool = True, interval: str = "30 seconds") -> StreamingQuery:
        """Start the stream: one catch-up run, or a new batch every ``interval``."""
        stream = self.spark.readStream.schema(self.SCHEMA)
        if self.files_per_batch is not None:
            stream = stream.option("maxFilesPerTrigger", self.files_per_batch)
        writer = stream.parquet(self.landing).writeStream.foreachBatch(self._process)
        writer = writer.option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()


class EncounterStreamIngest(_LandedFileStream):
    """Stream encounter extract lines from ``landing`` into a fact, exactly once.

    Sinks under ``root``: ``fact`` (50 staged columns, ``load_ts`` and the line's
    ``landed_at``, ``source_file``, ``line_no``), ``quarantine`` (bad lines with reason)
    and ``file_stats`` (per landed file: lines, good and bad lines).
    """

    SCHEMA = ENCOUNTER_LINE_SCHEMA
    ORDER = ["landed_at", "source_file", "line_no"]

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        lines = self._not_taken_in(batch, "source_file", "file_stats", batch_id)
        per_line = ingest.classify_distinct_lines(lines)
        per_line.persist(StorageLevel.DISK_ONLY)
        self.sinks.publish(
            per_line.where(F.col("kind") == ingest.KIND_BAD).select("source_file", "line_no", "line", "reason", "bad_column"),
            "quarantine",
            batch_id,
        )
        self.sinks.publish(
            per_line.groupBy("source_file").agg(
                F.max("landed_at").alias("landed_at"),
                F.count(F.lit(1)).alias("lines"),
                F.count_if(F.col("kind") == ingest.KIND_GOOD).alias("good_lines"),
                F.count_if(F.col("kind") == ingest.KIND_BAD).alias("bad_lines"),
            ),
            "file_stats",
            batch_id,
        )
        good = staging.stage_patient_records(
            per_line.where(F.col("kind") == ingest.KIND_GOOD).drop("line", "kind", "reason", "bad_column")
        )
        new_rows = _append_new(good, self.sinks, batch_id, self.ORDER)
        self.sinks.publish(
            new_rows.select(*STAGED_NAMES, F.current_timestamp().alias("load_ts"), *self.ORDER),
            "fact",
            batch_id,
        )
        per_line.unpersist()

    def fact(self) -> DataFrame:
        """The fact as appended so far: one row per encounter id, its earliest version."""
        return self.sinks.read("fact").select(*STAGED_NAMES, "load_ts")

    def quarantine(self) -> DataFrame:
        return self.sinks.read("quarantine")


def daily_landing_volume(ingest_run: EncounterStreamIngest) -> DataFrame:
    """Per UTC landing day: files, lines, good and bad lines, and first-seen encounters.

    Built from the stream's per-file statistics and its fact (each id's earliest good
    line), so it is current as of the last completed batch.
    """
    stats = ingest_run.sinks.read("file_stats").withColumn("landing_day", utc_day(F.col("landed_at")))
    per_day = stats.groupBy("landing_day").agg(
        F.count_distinct("source_file").alias("files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("good_lines").cast("bigint").alias("good_lines"),
        F.sum("bad_lines").cast("bigint").alias("bad_lines"),
    )
    first_seen = (
        ingest_run.sinks.read("fact")
        .groupBy(utc_day(F.col("landed_at")).alias("landing_day"))
        .agg(F.count(F.lit(1)).alias("new_encounters"))
    )
    return per_day.join(first_seen, "landing_day", "left").select(
        "landing_day",
        "files",
        "lines",
        "good_lines",
        "bad_lines",
        F.coalesce("new_encounters", F.lit(0)).cast("bigint").alias("new_encounters"),
    )


class ArchiveStreamIngest(_LandedFileStream):
    """Stream landed zip archives: expand, parse CSV members, append new encounters once.

    Sinks under ``root``: ``dead_letter`` (unreadable archives and members with the error),
    ``quarantine`` (bad member lines), ``archives`` (those read without fault) and ``fact``
    (50 staged columns plus ``archive_path``, ``member_name``, ``line_no``). An archive with a
    fault is read again when it is delivered again.
    """

    SCHEMA = ARCHIVE_SCHEMA
    ORDER = ["landed_at", "archive_path", "member_name", "line_no"]
    MEMBER_PATTERN = r"(?i)\.csv\z"

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        archives = self._not_taken_in(batch, "archive_path", "archives", batch_id)
        expanded = expand_archives(archives).persist(StorageLevel.DISK_ONLY)
        members = archive_members(expanded)
        unreadable = archive_errors(expanded).union(undecodable_members(members, self.MEMBER_PATTERN)).distinct()
        self.sinks.publish(unreadable, "dead_letter", batch_id)
        sound = members.select("archive_path").distinct().join(unreadable, "archive_path", "left_anti")
        self.sinks.publish(sound, "archives", batch_id)
        landed = archives.groupBy("archive_path").agg(F.min("landed_at").alias("landed_at"))
        lines = member_lines(members, self.MEMBER_PATTERN).join(landed, "archive_path")
        keys = ("archive_path", "member_name", "line_no")
        classified = ingest.classify_encounter_lines(lines).dropDuplicates(list(keys)).persist(StorageLevel.DISK_ONLY)
        self.sinks.publish(
            classified.where(F.col("kind") == ingest.KIND_BAD).select(*keys, "line", "reason", "bad_column"),
            "quarantine",
            batch_id,
        )
        good = staging.stage_patient_records(
            classified.where(F.col("kind") == ingest.KIND_GOOD).drop("line", "kind", "reason", "bad_column")
        )
        new_rows = _append_new(good, self.sinks, batch_id, self.ORDER)
        self.sinks.publish(new_rows.select(*STAGED_NAMES, *self.ORDER), "fact", batch_id)
        classified.unpersist()
        expanded.unpersist()

    def fact(self) -> DataFrame:
        return self.sinks.read("fact").select(*STAGED_NAMES, "archive_path", "member_name", "line_no")

    def dead_letter(self) -> DataFrame:
        return self.sinks.read("dead_letter")
