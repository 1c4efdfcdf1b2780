"""Typed CSV files and fixed-width or encoded text files, read straight from landed files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import decode_latin1, trim_spaces
from martkit.sources.lines import read_lines


def read_typed_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str,
    null_token: str = "?",
    mode: str = "PERMISSIVE",
    bad_record_column: str | None = "_bad_record",
) -> DataFrame:
    """Read headed CSV files with declared column names and types; ``null_token`` is null.

    Fields may be double-quoted (a doubled quote inside is one quote). An unquoted empty
    field is null as well. With ``mode="PERMISSIVE"`` a line that does not fit the schema
    keeps its text in ``bad_record_column`` (all other columns null); ``"FAILFAST"``
    stops the read at the first such line instead. For line-level rules with a reason per
    rejected line, read the files with :func:`read_lines` and classify them instead.
    """
    reader = (
        spark.read.option("header", True)
        .option("nullValue", null_token)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", mode)
    )
    full_schema = schema
    if mode == "PERMISSIVE" and bad_record_column:
        reader = reader.option("columnNameOfCorruptRecord", bad_record_column)
        full_schema = f"{schema}, {bad_record_column} string"
    return reader.schema(full_schema).csv(path)


def read_encoded_lines(spark: SparkSession, path: str | list[str], charset: str = "ISO-8859-1") -> DataFrame:
    """Numbered lines of files in a single-byte legacy charset, decoded to text.

    Returns ``(source_file, line_no, line)``. The bytes of each line are kept from the
    read and decoded afterwards, because the text reader itself only knows UTF-8.
    """
    lines = read_lines(spark, path, binary=True)
    text = decode_latin1("line") if charset.upper() in ("ISO-8859-1", "LATIN1", "LATIN-1") else F.decode("line", charset)
    return lines.select("source_file", "line_no", text.alias("line"))


def split_fixed_width(line: Column, layout: Sequence[tuple[str, int, int]], trim: bool = True) -> list[Column]:
    """Cut a line at character positions: ``layout`` holds ``(name, start, length)``, 1-based.

    Each field is trimmed of spaces and no-break spaces unless ``trim`` is false.
    """
    fields = []
    for name, start, length in layout:
        part = F.substring(line, start, length)
        fields.append((trim_spaces(part) if trim else part).alias(name))
    return fields


def mark_headers(value: Column, names: Sequence[str]) -> Column:
    """The value when it is one of the section names, else null (for a forward fill)."""
    return F.when(value.isin(*names), value)
