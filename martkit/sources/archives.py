"""Zip deliveries: expand landed archives into member files, on the executors.

Zip files cannot be split, so the work is parallel across archives. Each archive is
checked in full (every member decompressed, checksums verified) before any member is
emitted, so an archive either yields all its members or none; a failure becomes a row of
the side report instead. Members are emitted one at a time, so a task holds at most one
decompressed member besides the archive bytes it was given; Arrow input batches are capped
by ``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MiB by default), so a task never holds
more archives than that at once (a larger archive travels alone).
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The expansion runs in Python workers; ship this module's code with the task so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXPANDED_SCHEMA = (
    "archive_path string, member_name string, member_size bigint, content binary, error string"
)


def _check_archive(data: bytes) -> list[zipfile.ZipInfo]:
    """Open the archive and decompress every member once; raise on any fault."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        infos = [info for info in zf.infolist() if not info.is_dir()]
        for info in infos:
            with zf.open(info) as member:
                while member.read(1 << 20):
                    pass
        return infos


def _expand_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, data in zip(batch["archive_path"], batch["content"]):
            try:
                infos = _check_archive(bytes(data))
            except Exception as exc:  # any unreadable archive goes to the side report
                yield pd.DataFrame(
                    {
                        "archive_path": [path],
                        "member_name": [None],
                        "member_size": [None],
                        "content": [None],
                        "error": [f"{type(exc).__name__}: {exc}"],
                    }
                )
                continue
            with zipfile.ZipFile(io.BytesIO(bytes(data))) as zf:
                for info in infos:
                    body = zf.read(info)
                    yield pd.DataFrame(
                        {
                            "archive_path": [path],
                            "member_name": [info.filename],
                            "member_size": [len(body)],
                            "content": [body],
                            "error": [None],
                        }
                    )


def expand_archives(archives: DataFrame) -> DataFrame:
    """Expand ``(archive_path, content)`` rows into members and failures.

    Returns ``archive_path, member_name, member_size, content, error``: one row per file
    member of a readable archive (``error`` null), or one row per unreadable archive
    (member columns null, ``error`` set). Archives with no members give no row.
    """
    return archives.select("archive_path", "content").mapInPandas(_expand_batches, EXPANDED_SCHEMA)


def archive_members(expanded: DataFrame) -> DataFrame:
    """The member rows of :func:`expand_archives`."""
    return expanded.where(F.col("error").isNull()).drop("error")


def archive_errors(expanded: DataFrame) -> DataFrame:
    """The side report of :func:`expand_archives`: unreadable archives with their error."""
    return expanded.where(F.col("error").isNotNull()).select("archive_path", "error")


def undecodable_members(members: DataFrame, name_pattern: str) -> DataFrame:
    """Members matching ``name_pattern`` that are not UTF-8, as rows of the side report."""
    faulty = members.where(F.col("member_name").rlike(name_pattern) & ~F.is_valid_utf8(F.col("content").cast("string")))
    return faulty.select("archive_path", F.concat(F.lit("not UTF-8: "), "member_name").alias("error"))


def member_lines(members: DataFrame, name_pattern: str | None = None) -> DataFrame:
    """Split decoded UTF-8 member files into ``(archive_path, member_name, line_no, line)``.

    LF and CRLF endings are both accepted; a final line terminator does not start an
    empty line. ``name_pattern`` (a regex) restricts the members, e.g. to CSV files.
    Members that are not UTF-8 give no lines; :func:`undecodable_members` reports them.
    """
    if name_pattern is not None:
        members = members.where(F.col("member_name").rlike(name_pattern))
    members = members.where(F.is_valid_utf8(F.col("content").cast("string")))
    text = F.col("content").cast("string")
    body = F.regexp_replace(text, r"\r?\n\z", "")
    lines = F.split(body, r"\r?\n")
    return members.select(
        "archive_path",
        "member_name",
        F.posexplode(lines).alias("pos", "line"),
    ).select(
        "archive_path",
        "member_name",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "line",
    )
