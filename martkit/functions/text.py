"""Text expressions: trimming, Latin-1 decoding, quote-aware CSV splitting, strict integers.

Everything here is a composition of ``pyspark.sql.functions``, so it runs inside
whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two characters trimmed at both ends of lookup and dictionary text:
# the ASCII space (U+0020) and the no-break space (U+00A0).
TRIM_CHARACTERS = " \u00a0"

# One CSV field: either a double-quoted run (a doubled quote inside is one quote)
# or a run without commas and quotes. Possessive quantifiers keep Java's regex engine
# from recursing once per character on long free-text fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_PLAIN = r'[^,"]*+'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
# A whole line of such fields separated by commas; anything else (an unclosed quote,
# a quote inside a plain field) is malformed.
WELL_FORMED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# Each field, captured with the comma before it; lines are split with a comma put in front.
_FIELD_CAPTURE = rf",({_QUOTED}|{_PLAIN})"
# Lenient reading: an unclosed quote runs to the end of the line, and a plain field
# may hold quotes.
_LENIENT_QUOTED = r'"(?:[^"]++|"")*+(?:"|\z)'
_LENIENT_CAPTURE = rf',({_LENIENT_QUOTED}|[^,]*+)'


def trim_spaces(col: Column | str) -> Column:
    """Remove spaces and no-break spaces at both ends; tabs and inner spaces stay."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(TRIM_CHARACTERS))


def decode_latin1(col: Column | str) -> Column:
    """Decode bytes as ISO-8859-1, where every byte is one character."""
    return F.decode(F.col(col) if isinstance(col, str) else col, "ISO-8859-1")


def is_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return col.rlike(r"^[0-9]+\z")


def field_before_first_comma(line: Column) -> Column:
    """Text before the first comma, or the whole line when it has none. Quotes mean nothing."""
    return F.split_part(line, F.lit(","), F.lit(1))


def field_after_first_comma(line: Column) -> Column:
    """Text after the first comma up to the next comma or the end; '' without a comma."""
    return F.split_part(line, F.lit(","), F.lit(2))


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes of a quoted field and turn doubled quotes into one.

    A field that opens a quote without closing it loses only the opening quote.
    """
    closed = field.rlike(r'^"(?:[^"]++|"")*+"\z')
    inner = F.when(closed, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(
        F.substring(field, F.lit(2), F.length(field))
    )
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def raw_csv_fields(line: Column) -> Column:
    """The fields of a well-formed CSV line as ``array<string>``, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_CAPTURE), 1)


def _split(line: Column, capture: str) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(capture), 1), unquote_field)


def is_well_formed_csv(line: Column) -> Column:
    """True when the line splits cleanly into comma-separated, optionally quoted fields.

    Lines without any quote are well-formed by definition and skip the regex.
    """
    return F.when(F.instr(line, '"') == 0, F.lit(True)).otherwise(line.rlike(WELL_FORMED_LINE))


def csv_fields(line: Column) -> Column:
    """The fields of a well-formed CSV line, quotes removed, as ``array<string>``.

    Lines without quotes take a plain split; only quoted lines pay for the regex. Only
    meaningful where :func:`is_well_formed_csv` holds.
    """
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(_split(line, _FIELD_CAPTURE))


def csv_fields_lenient(line: Column) -> Column:
    """CSV fields where an unclosed quote closes at the end of the line."""
    return _split(line, _LENIENT_CAPTURE)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_instant(text: str) -> Column:
    """A timestamp literal for ``text`` ('YYYY-MM-DD HH:MM:SS') read as UTC, whatever the session zone."""
    return F.to_utc_timestamp(F.to_timestamp(F.lit(text)), F.current_timezone())


def is_strict_integer(text: Column, kind: str = "int") -> Column:
    """True when the text is a plain decimal integer (optional minus, digits) that fits."""
    return text.rlike(r"^-?[0-9]+\z") & text.try_cast(kind).isNotNull()


def strict_int(text: Column) -> Column:
    """The text as ``int`` when it is a plain decimal integer that fits, else null."""
    return F.when(is_strict_integer(text, "int"), text.try_cast("int"))


def strict_bigint(text: Column) -> Column:
    """The text as ``bigint`` when it is a plain decimal integer that fits, else null."""
    return F.when(is_strict_integer(text, "bigint"), text.try_cast("bigint"))
