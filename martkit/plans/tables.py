"""Stored tables on a shared file system, registered in the session catalog.

Every write goes to a private staging folder first and is then published by renaming
that folder into place, so readers never see a half-written table and a job stopped
mid-write leaves only an unpublished staging folder behind. Tables:

* ``create_if_absent`` - load once; later runs do nothing (raw tables).
* ``replace`` - rebuild in full on each run (dimensions, bridge, reports).
* ``append_new_keys`` - insert-only by key: each load becomes one ``load_id=...``
  folder published by a single rename, so a load is either fully visible or absent.
* ``merge_latest`` - keep the latest version per key: the table is split into
  ``bucket=...`` folders by a hash of the key and only buckets that receive changes are
  rewritten. ``rebuild_keys`` does the same with any rule for the rows of a key. A table that
  outgrows its buckets is spread over more of them.

The store lives under one root folder with a ``<namespace>.db/<table>`` layout, so a new
session finds every published table again with :meth:`TableStore.attach`. Replaced versions
are moved to ``_retired/`` rather than deleted, so a reader that started on the old version
can finish; clearing that folder is left to housekeeping outside the jobs.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.shaping import anti_join_new, deal_out, latest_per_key, shuffled

STAGING = "_staging"
RETIRED = "_retired"
LOAD = "load_id="
# Names the empty folder that keeps a merged table's number of buckets.
BUCKET_COUNT = "_buckets-"
ROWS_PER_BUCKET = 250_000


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class TableStore:
    """Published Parquet tables under ``root``, grouped in namespaces (catalog databases).

    ``prefix`` is prepended to namespace names in the catalog, so several stores can be
    attached to one session side by side.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        # Names in the catalog belong to one root, so stores with the same prefix never share tables.
        self.prefix = f"{prefix}{hashlib.sha256(self.root.encode()).hexdigest()[:10]}_"
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # ---- paths and file system ------------------------------------------------
    def path(self, namespace: str, table: str) -> str:
        return f"{self.root}/{namespace}.db/{table}"

    def _exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def _rename(self, src: str, dst: str) -> None:
        self._fs.mkdirs(self._Path(dst).getParent())
        if not self._fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not publish {src} as {dst}")

    def _delete_own(self, path: str) -> None:
        """Remove a staging folder this call created (never published data)."""
        if f"/{STAGING}/" in path:
            self._fs.delete(self._Path(path), True)

    def _staging_path(self, label: str) -> str:
        return f"{self.root}/{STAGING}/{label}-{uuid.uuid4().hex}"

    def _list_dirs(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path)) if s.isDirectory()]

    # ---- catalog -------------------------------------------------------------
    def qualified(self, namespace: str, table: str) -> str:
        return f"`{self.prefix}{namespace}`.`{table}`"

    def ensure_namespace(self, namespace: str) -> None:
        """Create the namespace (a catalog database) if it is missing."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{namespace}` LOCATION '{self.root}/{namespace}.db'"
        )

    def _register(self, namespace: str, table: str) -> None:
        self.ensure_namespace(namespace)
        name = self.qualified(namespace, table)
        if self.spark.catalog.tableExists(name.replace("`", "")):
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{self.path(namespace, table)}'")
        if any("=" in d for d in self._list_dirs(self.path(namespace, table))):
            self.spark.catalog.recoverPartitions(name)

    def publish_view(self, namespace: str, view: str, sql: str) -> None:
        """Expose a query over stored tables under a name, without storing rows."""
        self.ensure_namespace(namespace)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(namespace, view)} AS {sql}")

    def attach(self, namespaces: Sequence[str]) -> list[str]:
        """Register every published table of ``namespaces`` in this session; return their names."""
        found = []
        for namespace in namespaces:
            for table in self._list_dirs(f"{self.root}/{namespace}.db"):
                if self.exists(namespace, table):
                    self._register(namespace, table)
                    found.append(f"{namespace}.{table}")
        return found

    def exists(self, namespace: str, table: str) -> bool:
        """True when the table has been published (its folder holds a complete write)."""
        path = self.path(namespace, table)
        if not self._exists(path):
            return False
        if self._exists(f"{path}/_SUCCESS"):
            return True
        # Key-appended and merged tables are folders of published sub-folders.
        return any(self._exists(f"{path}/{d}/_SUCCESS") for d in self._list_dirs(path))

    def read(self, namespace: str, table: str) -> DataFrame:
        """The published table (partition columns of appended and merged tables dropped)."""
        df = self.spark.read.parquet(self.path(namespace, table))
        return df.drop("load_id", "bucket")

    # ---- writes --------------------------------------------------------------
    def _write_staged(self, df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> str:
        staged = self._staging_path(label)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staged)
        return staged

    def create_if_absent(self, df: DataFrame, namespace: str, table: str) -> bool:
        """Publish ``df`` unless the table exists; return True when it was written."""
        if self.exists(namespace, table):
            self._register(namespace, table)
            return False
        staged = self._write_staged(df, f"{namespace}.{table}")
        target = self.path(namespace, table)
        if self._exists(target):
            # A stopped earlier run left an unpublished folder in place; retire it.
            self._retire(target)
        self._rename(staged, target)
        self._register(namespace, table)
        return True

    def _retire(self, target: str, under: str | None = None) -> str:
        """Move a published folder aside; ``under`` files it by table so it can be put back."""
        if under:
            retired = f"{self.root}/{RETIRED}/{under}/{target.rsplit('/', 1)[1]}-{uuid.uuid4().hex}"
        else:
            retired = f"{self.root}/{RETIRED}/{uuid.uuid4().hex}"
        self._rename(target, retired)
        return retired

    def _restore_missing_buckets(self, namespace: str, table: str) -> list[str]:
        """Put back bucket folders a stopped merge had retired but not yet replaced."""
        retired_root = f"{self.root}/{RETIRED}/{namespace}.{table}"
        target = self.path(namespace, table)
        present = set(self._list_dirs(target))
        latest: dict[str, tuple[int, str]] = {}
        if self._exists(retired_root):
            for status in self._fs.listStatus(self._Path(retired_root)):
                name = status.getPath().getName()
                bucket = name.rsplit("-", 1)[0]
                if bucket not in present and status.getModificationTime() >= latest.get(bucket, (-1, ""))[0]:
                    latest[bucket] = (status.getModificationTime(), name)
        for bucket, (_, name) in latest.items():
            self._rename(f"{retired_root}/{name}", f"{target}/{bucket}")
        return sorted(latest)

    def replace(self, df: DataFrame, namespace: str, table: str) -> None:
        """Publish ``df`` as the table's full new content (written first, then swapped in)."""
        staged = self._write_staged(df, f"{namespace}.{table}")
        target = self.path(namespace, table)
        if self._exists(target):
            self._retire(target)
        self._rename(staged, target)
        self._register(namespace, table)

    def loads(self, namespace: str, table: str) -> set[str]:
        """Ids of the published loads of an appended table."""
        path = self.path(namespace, table)
        found = [d for d in self._list_dirs(path) if d.startswith(LOAD) and self._exists(f"{path}/{d}/_SUCCESS")]
        return {d.removeprefix(LOAD) for d in found}

    def append_load(self, df: DataFrame, namespace: str, table: str, load: str) -> None:
        """Publish ``df`` as one load of an appended table, under an id that the table does not have yet."""
        staged = self._write_staged(df, f"{namespace}.{table}")
        self._rename(staged, f"{self.path(namespace, table)}/{LOAD}{load}")
        self._register(namespace, table)

    def read_load(self, namespace: str, table: str, load: str) -> DataFrame:
        """The rows of one load of an appended table."""
        return self.spark.read.parquet(f"{self.path(namespace, table)}/{LOAD}{load}")

    def loads_holding(self, namespace: str, table: str, condition: Column) -> set[str]:
        """Ids of the loads of an appended table with a row that meets ``condition``."""
        rows = self.spark.read.parquet(self.path(namespace, table)).where(condition)
        load = F.regexp_extract(F.col("_metadata.file_path"), f"/{LOAD}([^/]+)/", 1)
        return {row.load for row in rows.select(load.alias("load")).distinct().collect()}

    def replace_load(self, df: DataFrame, namespace: str, table: str, load: str) -> None:
        """Publish ``df`` as the new content of a load; :meth:`restore_loads` mends a run that stopped in between."""
        staged = self._write_staged(df, f"{namespace}.{table}")
        target = f"{self.path(namespace, table)}/{LOAD}{load}"
        self._retire(target, under=f"{namespace}.{table}")
        self._rename(staged, target)
        self._register(namespace, table)

    def restore_loads(self, namespace: str, table: str) -> None:
        """Put back loads that a stopped run had retired but not yet replaced."""
        self._restore_missing_buckets(namespace, table)

    @contextmanager
    def work_table(self, df: DataFrame) -> Iterator[DataFrame]:
        """``df`` written once, for plans that read it several times; the copy goes when they are done."""
        path = self._write_staged(df, "work")
        try:
            yield self.spark.read.parquet(path)
        finally:
            self._delete_own(path)

    def withdraw_load(self, namespace: str, table: str, load: str) -> None:
        """Take a load out of an appended table."""
        self._retire(f"{self.path(namespace, table)}/{LOAD}{load}")

    def append_new_keys(self, df: DataFrame, namespace: str, table: str, key: str, load: str | None = None) -> int:
        """Insert the rows of ``df`` whose ``key`` the table does not hold yet (insert-only).

        ``NOT IN`` rules apply: a null key in the table blocks every insert, and a null
        key in ``df`` is inserted only into an empty table. Rows repeated within ``df``
        all stay. ``load`` may name the new load. Returns the number of rows inserted.
        """
        target = self.path(namespace, table)
        if self.exists(namespace, table):
            new_rows = anti_join_new(df, self.read(namespace, table), key)
        else:
            new_rows = df
        staged = self._write_staged(new_rows, f"{namespace}.{table}")
        inserted = self.spark.read.parquet(staged).count()
        if inserted == 0 and self.exists(namespace, table):
            self._delete_own(staged)
            return 0
        self._rename(staged, f"{target}/{LOAD}{load or uuid.uuid4().hex}")
        self._register(namespace, table)
        return inserted

    def _bucket_count(self, namespace: str, table: str) -> int:
        """The number of buckets of a merged table."""
        marks = [d for d in self._list_dirs(self.path(namespace, table)) if d.startswith(BUCKET_COUNT)]
        return int(marks[0].removeprefix(BUCKET_COUNT)) if marks else 16

    def _publish_buckets(self, rows: DataFrame, namespace: str, table: str, key: str, buckets: int) -> None:
        """Publish ``rows`` as the whole content of a table of ``buckets`` buckets, each written by one task."""
        rows = rows.withColumn("bucket", _bucket(key, buckets)).repartitionById(buckets, "bucket")
        staged = self._write_staged(rows, f"{namespace}.{table}", ["bucket"])
        self._fs.mkdirs(self._Path(f"{staged}/{BUCKET_COUNT}{buckets}"))
        target = self.path(namespace, table)
        if self._exists(target):
            self._retire(target, under=f"{namespace}.{table}.whole")
        self._rename(staged, target)
        self._register(namespace, table)

    def _swap_buckets(self, rows: DataFrame, namespace: str, table: str, buckets: int, touched: Sequence[int] = ()) -> None:
        """Replace the buckets that ``rows`` belong to (column ``bucket``), one after the other.

        Buckets in ``touched`` that have no rows any more are replaced by empty ones.
        """
        staged = self._write_staged(rows.repartitionById(buckets, "bucket"), f"{namespace}.{table}.buckets", ["bucket"])
        for name in {f"bucket={bucket}" for bucket in touched} - set(self._list_dirs(staged)):
            rows.drop("bucket").limit(0).write.parquet(f"{staged}/{name}")
        for name in self._list_dirs(staged):
            final = f"{self.path(namespace, table)}/{name}"
            if self._exists(final):
                self._retire(final, under=f"{namespace}.{table}")
            self._rename(f"{staged}/{name}", final)
        self._delete_own(staged)
        self._register(namespace, table)

    def _restore_missing_table(self, namespace: str, table: str) -> None:
        """Put back a merged table that a stopped run had retired but not yet replaced."""
        retired, target = f"{self.root}/{RETIRED}/{namespace}.{table}.whole", self.path(namespace, table)
        if not self._exists(target) and self._exists(retired):
            latest = max(self._fs.listStatus(self._Path(retired)), key=lambda status: status.getModificationTime())
            self._rename(f"{retired}/{latest.getPath().getName()}", target)

    def _ready_buckets(self, namespace: str, table: str, key: str, coming: int, buckets: int | None) -> int:
        """The number of buckets to merge ``coming`` rows into.

        What a stopped merge left is put right first. A table that outgrows twice its buckets gets
        more of them, and is then rewritten in full once; asking for another number is an error.
        """
        self._restore_missing_table(namespace, table)
        if not self.exists(namespace, table):
            return buckets or 1 + coming // ROWS_PER_BUCKET
        self._restore_missing_buckets(namespace, table)
        stored_buckets = self._bucket_count(namespace, table)
        if buckets not in (None, stored_buckets):
            raise ValueError(f"{namespace}.{table} has {stored_buckets} buckets, not {buckets}")
        stored = self.spark.read.parquet(self.path(namespace, table))
        wanted = 1 + (stored.count() + coming) // ROWS_PER_BUCKET
        if buckets or wanted <= 2 * stored_buckets:
            return stored_buckets
        self._publish_buckets(stored.drop("bucket"), namespace, table, key, wanted)
        return wanted

    def rebuild_keys(
        self, df: DataFrame, namespace: str, table: str, key: str, rebuild: Callable[[DataFrame], DataFrame], buckets: int | None = None
    ) -> None:
        """Add the rows of ``df``, and make all rows of their keys anew from the stored and the added ones.

        ``rebuild`` gets whole keys only, and must give its own result again when that is added to it, so that a
        stopped run can be repeated. Columns that ``df`` lacks are null in its rows.
        """
        with self.work_table(df) as rows:
            buckets = self._ready_buckets(namespace, table, key, rows.count(), buckets)
            if not self.exists(namespace, table):
                self._publish_buckets(rebuild(rows), namespace, table, key, buckets)
                return
            touched = rows.select(_bucket(key, buckets).alias("bucket")).distinct()
            stored = self.spark.read.parquet(self.path(namespace, table)).join(F.broadcast(touched), "bucket", "left_semi")
            rebuilt = rebuild(stored.drop("bucket").unionByName(rows, allowMissingColumns=True))
            rebuilt = rebuilt.withColumn("bucket", _bucket(key, buckets))
            self._swap_buckets(rebuilt, namespace, table, buckets, [row.bucket for row in touched.collect()])

    def merge_latest(
        self,
        df: DataFrame,
        namespace: str,
        table: str,
        key: str,
        version: Sequence[str],
        compare: Sequence[str],
        stamp: Column,
        stamp_name: str = "load_ts",
        buckets: int | None = None,
    ) -> int:
        """Merge ``df`` into the table so each key holds its latest version.

        ``df`` may hold several versions per key; the largest ``version`` tuple wins. A key
        not in the table is inserted; a stored row is replaced when the incoming version is
        newer and some ``compare`` column differs (null-safe), and then gets the new
        ``stamp``; otherwise it is left alone, stamp included. Only buckets (hash of the
        key) that receive a change are rewritten, each by retiring the old folder and renaming
        the new one into place; a bucket that a stopped merge retired without replacing is put
        back before the next merge starts. Each bucket is written by one task. By default there is a
        bucket for every ``ROWS_PER_BUCKET`` keys, and more are made as the table grows; a number that is
        asked for at the first merge is kept. Returns the number of changed keys.
        """
        # Stored first, so that the rows are worked out once.
        arrived = self._write_staged(latest_per_key(df, [key], list(version)), f"{namespace}.{table}.arrived")
        incoming = self.spark.read.parquet(arrived)
        n_incoming = incoming.count()
        buckets = self._ready_buckets(namespace, table, key, n_incoming, buckets)
        bucket = _bucket(key, buckets)
        target = self.path(namespace, table)
        vkey = F.struct(*[F.col(v) for v in version])
        if not self.exists(namespace, table):
            self._publish_buckets(incoming.withColumn(stamp_name, stamp.cast("timestamp")), namespace, table, key, buckets)
            self._delete_own(arrived)
            return n_incoming
        stored = self.spark.read.parquet(target)
        cols = [c for c in stored.columns if c != "bucket"]
        old = stored.select(*[F.col(c).alias(f"_old_{c}") for c in cols], "bucket")
        joined = deal_out(incoming, [key], n_incoming).withColumn("_bucket", bucket).join(
            shuffled(old), F.col(key) == F.col(f"_old_{key}"), "left"
        )
        old_vkey = F.struct(*[F.col(f"_old_{v}") for v in version])
        is_new = F.col(f"_old_{key}").isNull()
        newer = vkey > old_vkey
        differs = F.lit(False)
        for c in compare:
            differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        changed = joined.where(is_new | newer).select(
            *[
                F.when(is_new | differs, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c)
                if c not in version and c != stamp_name
                else (
                    F.col(c).alias(c)
                    if c in version
                    else F.when(is_new | differs, stamp.cast("timestamp")).otherwise(F.col(f"_old_{c}")).alias(c)
                )
                for c in cols
            ],
            F.col("_bucket").alias("bucket"),
        )
        # Materialize the changes before touching the table that produced them.
        change_path = self._write_staged(changed, f"{namespace}.{table}.changes")
        changes = self.spark.read.parquet(change_path)
        n_changed = changes.count()
        self._delete_own(arrived)
        if n_changed == 0:
            self._delete_own(change_path)
            return 0
        touched = changes.select("bucket").distinct()
        kept = deal_out(stored.join(F.broadcast(touched), "bucket", "left_semi"), [key], stored.count()).join(
            shuffled(changes.select(key)), key, "left_anti"
        )
        rewritten = kept.unionByName(changes.select(*cols, "bucket"))
        self._swap_buckets(rewritten, namespace, table, buckets)
        self._delete_own(change_path)
        return n_changed


def export_file(
    df: DataFrame,
    path: str,
    file_format: str = "csv",
    single_file: bool = False,
) -> str:
    """Write a result for an outside party and return the path written.

    CSV gets a header, double-quote quoting and escaping, and no space trimming. The
    output is a folder of part files; ``single_file=True`` funnels the rows into one task
    to write one file, for results known to be small. The folder appears when all of it is written. One that
    is there already stays until then, and is kept beside the new one under a hidden name.
    """
    out = df.coalesce(1) if single_file else df
    folder, slash, name = path.rstrip("/").rpartition("/")
    staged, retired = (f"{folder}{slash}_{state}-{name}-{uuid.uuid4().hex}" for state in ("staging", "retired"))
    if file_format == "csv":
        out.write.option("header", True).option("quote", '"').option("escape", '"').option(
            "ignoreLeadingWhiteSpace", False
        ).option("ignoreTrailingWhiteSpace", False).csv(staged)
    elif file_format == "parquet":
        out.write.parquet(staged)
    else:
        raise ValueError(f"unsupported export format {file_format!r}")
    new_path = df.sparkSession._jvm.org.apache.hadoop.fs.Path
    files = new_path(staged).getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    for source, target in ((path, retired), (staged, path)):
        if files.exists(new_path(source)) and not files.rename(new_path(source), new_path(target)):
            raise OSError(f"could not publish {source} as {target}")
    return path
