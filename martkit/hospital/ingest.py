"""Ingest: landed line tables to raw tables.

* Encounter extract lines are classified as header, good or bad; good lines become typed
  rows, bad lines go to quarantine with a reason.
* The sectioned lookup file becomes ``(mapping_name, id, description)`` rows by carrying
  each section header down to the lines below it.
* The fixed-width, Latin-1 code dictionary becomes ``(diagnosis_id, diagnosis_name)`` rows.

Rules for encounter lines:

* Fields are comma-separated and may be enclosed in double quotes (a doubled quote inside
  quotes is one quote). A leading U+FEFF on a line is ignored.
* A line whose fields are exactly the 50 column names is a header, wherever it appears.
* A line that is not well-formed CSV (an unclosed quote, a stray quote) or does not have
  exactly 50 fields is bad: ``field_count``.
* An empty field and the token ``?`` are null. An integer field must otherwise be a plain
  decimal integer (optional minus sign, ASCII digits) that fits its declared type
  (``int`` or ``bigint``); ``' 3'``, ``'1.0'``, ``'15d'``, ``'N/A'`` and ``'2147483648'``
  in an ``int`` column make the line bad: ``bad_integer``, naming the first such column.
* A line whose ``encounter_id`` is null is bad: ``missing_key``.
* Copies of a line (same file and line number) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.text import (
    csv_fields_lenient,
    decode_latin1,
    field_after_first_comma,
    field_before_first_comma,
    is_digits,
    is_strict_integer,
    is_well_formed_csv,
    csv_fields,
)
from martkit.hospital.schema import (
    CODE_LENGTH,
    CODE_START,
    ENCOUNTER_COLUMNS,
    LOOKUP_SECTIONS,
    MISSING_TOKEN,
    NAME_LENGTH,
    NAME_START,
    RAW_NAMES,
)
from martkit.operators.shaping import forward_fill
from martkit.sources.delimited import mark_headers, split_fixed_width
from martkit.sources.lines import distinct_lines, spread_lines

BYTE_ORDER_MARK = "\ufeff"
FIELD_COUNT = len(ENCOUNTER_COLUMNS)
HEADER_LINE = ",".join(RAW_NAMES)
INTEGER_COLUMNS = [name for name, kind in ENCOUNTER_COLUMNS if kind in ("int", "bigint")]

# Reasons a line is quarantined, in the order they are tested.
REASON_FIELD_COUNT = "field_count"
REASON_BAD_INTEGER = "bad_integer"
REASON_MISSING_KEY = "missing_key"

KIND_HEADER, KIND_GOOD, KIND_BAD = "header", "good", "bad"


def _null_if_missing(value: Column) -> Column:
    return F.when(~value.isin("", MISSING_TOKEN), value)


def _first_bad_integer(fields: Column) -> Column:
    """Name of the first integer column whose field is no integer of its type, or null."""
    texts = F.array(
        *[
            F.struct(F.lit(name).alias("name"), F.lit(kind == "int").alias("is_int"), F.get(fields, F.lit(i)).alias("text"))
            for i, (name, kind) in enumerate(ENCOUNTER_COLUMNS)
            if name in INTEGER_COLUMNS
        ]
    )

    def is_bad(field: Column) -> Column:
        text = field["text"]
        fits = F.when(field["is_int"], is_strict_integer(text, "int")).otherwise(is_strict_integer(text, "bigint"))
        return text.isNotNull() & ~fits

    return F.get(F.filter(texts, is_bad), F.lit(0))["name"]


def classify_encounter_lines(lines: DataFrame) -> DataFrame:
    """Parse and classify every row of a line table (copies are not removed here).

    Keeps the input columns and adds ``kind`` (header, good or bad), ``reason``,
    ``bad_column`` and the 50 typed extract columns under their raw names (null unless
    ``kind`` is good).

    The split runs once per line and is emitted through a one-row ``inline`` generator:
    filters on the classification are then applied above the split instead of being
    pushed into the scan with the whole split expression copied into them. Fields stay one array
    until the line is judged; code generated for 50 columns at each step is too long for the JVM to compile.
    """
    body = F.regexp_replace(F.col("line"), f"^{BYTE_ORDER_MARK}", "")
    known = F.transform(csv_fields(body), _null_if_missing)
    split = lines.select(
        "*", F.inline(F.array(F.struct(is_well_formed_csv(body).alias("_well_formed"), known.alias("_fields"))))
    )
    fields = F.col("_fields")
    is_header = (
        (F.get(fields, F.lit(0)) == RAW_NAMES[0])
        & (F.concat_ws(",", fields) == HEADER_LINE)
        & ~F.exists(fields, lambda field: field.isNull())
    )
    judged = split.select(
        *lines.columns,
        "_fields",
        F.when(is_header, F.lit(KIND_HEADER))
        .when(~F.col("_well_formed") | (F.size(fields) != FIELD_COUNT), F.lit(REASON_FIELD_COUNT))
        .otherwise(F.coalesce(_first_bad_integer(fields), F.when(F.get(fields, F.lit(0)).isNull(), F.lit(REASON_MISSING_KEY))))
        .alias("_fault"),
    )
    fault = F.col("_fault")
    is_bad_integer = fault.isin(INTEGER_COLUMNS)
    labelled = judged.select(
        *lines.columns,
        F.when(fault.isNull(), F.lit(KIND_GOOD)).when(fault == KIND_HEADER, fault).otherwise(F.lit(KIND_BAD)).alias("kind"),
        F.when(is_bad_integer, F.lit(REASON_BAD_INTEGER)).when(fault != KIND_HEADER, fault).alias("reason"),
        F.when(is_bad_integer, fault).alias("bad_column"),
        F.when(fault.isNull(), fields).alias("_values"),
    )
    values = [F.get("_values", F.lit(i)) for i in range(FIELD_COUNT)]
    return labelled.select(
        *lines.columns,
        "kind",
        "reason",
        "bad_column",
        *[
            (value if kind == "string" else value.cast(kind)).alias(name)
            for value, (name, kind) in zip(values, ENCOUNTER_COLUMNS)
        ],
    )


def ingest_encounter_extracts(lines: DataFrame, keys: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Good encounter lines as typed rows: the 50 raw columns plus the line's other columns.

    Copies of a line count once; every good line gives one row, so an encounter id on
    several lines (a correction, a resend) appears once per line.
    """
    return good_records(classify_distinct_lines(lines, keys), lines.columns)


def classify_distinct_lines(
    lines: DataFrame, keys: tuple[str, ...] = ("source_file", "line_no"), rows: int | None = None
) -> DataFrame:
    """Every distinct line, parsed and classified. Copies go before the parse, while rows are small.

    ``rows`` is the number of lines or an upper bound of it; without it, they are counted.
    """
    return classify_encounter_lines(distinct_lines(spread_lines(lines, keys, rows), keys))


def good_records(classified: DataFrame, line_columns: list[str]) -> DataFrame:
    """Typed rows of the good lines of a classified line table."""
    extra = [c for c in line_columns if c != "line"]
    return classified.where(F.col("kind") == KIND_GOOD).select(*RAW_NAMES, *extra)


def quarantine_encounter_lines(lines: DataFrame, keys: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Bad encounter lines with the reason they were rejected, for repair and resubmission."""
    return bad_lines(classify_distinct_lines(lines, keys), keys)


def bad_lines(classified: DataFrame, keys: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Quarantine rows of the bad lines of a classified line table."""
    return classified.where(F.col("kind") == KIND_BAD).select(*keys, "line", "reason", "bad_column")


def ingest_lookup_mappings(lines: DataFrame, quote_aware: bool = False) -> DataFrame:
    """The sectioned lookup file as raw ``(source_file, line_no, mapping_name, id, description)``.

    A line whose first field is a section name is a header; every line takes the latest
    header at or before it in its file (null before the first). Lines whose first field is
    only ASCII digits are kept, with that number as ``id`` and the second field, untrimmed,
    as ``description``. By default fields are cut at commas and quotes mean nothing, so
    ``2,"Hospice, at home"`` gives ``"Hospice``; ``quote_aware=True`` reads the line as CSV
    instead (an unclosed quote closes at the end of the line).
    """
    line = F.col("line")
    if quote_aware:
        fields = csv_fields_lenient(line)
        first = F.coalesce(F.try_element_at(fields, F.lit(1)), F.lit(""))
        second = F.coalesce(F.try_element_at(fields, F.lit(2)), F.lit(""))
    else:
        first, second = field_before_first_comma(line), field_after_first_comma(line)
    split = lines.select(
        "source_file",
        "line_no",
        first.alias("field1"),
        second.alias("field2"),
    ).withColumn("header", mark_headers(F.col("field1"), LOOKUP_SECTIONS))
    filled = forward_fill(split, "header", order_by=["line_no"], partition_by=["source_file"])
    return filled.where(is_digits(F.col("field1"))).select(
        "source_file",
        "line_no",
        F.col("header").alias("mapping_name"),
        F.col("field1").try_cast("int").alias("id"),
        F.col("field2").alias("description"),
    )


def ingest_code_dictionary(lines: DataFrame) -> DataFrame:
    """The fixed-width dictionary as raw ``(source_file, line_no, diagnosis_id, diagnosis_name)``.

    Bytes are decoded as ISO-8859-1 and one trailing carriage return is dropped; blank
    lines are dropped. Characters 1-5 are the code and 6-1005 the name, each trimmed of
    spaces and no-break spaces. ``diagnosis_id`` here is the code as listed; staging
    renames it ``diagnosis_key``.
    """
    text = F.regexp_replace(decode_latin1("line"), r"\r\z", "")
    decoded = lines.select("source_file", "line_no", text.alias("text"))
    layout = [("diagnosis_id", CODE_START, CODE_LENGTH), ("diagnosis_name", NAME_START, NAME_LENGTH)]
    return decoded.where(~F.col("text").rlike(r"^ *\z")).select(
        "source_file", "line_no", *split_fixed_width(F.col("text"), layout)
    )
