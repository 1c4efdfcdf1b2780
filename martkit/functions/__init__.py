"""Column expressions built only from Spark's built-in functions (JVM-side, codegen-friendly)."""

from martkit.functions.codes import (
    conform_dictionary_code,
    conform_recorded_code,
    restore_leading_zeros,
    subcode_rank,
)
from martkit.functions.text import (
    csv_fields,
    csv_fields_lenient,
    decode_latin1,
    field_after_first_comma,
    field_before_first_comma,
    is_digits,
    is_well_formed_csv,
    strict_bigint,
    strict_int,
    is_strict_integer,
    trim_spaces,
)

__all__ = [
    "conform_dictionary_code",
    "conform_recorded_code",
    "restore_leading_zeros",
    "subcode_rank",
    "csv_fields",
    "csv_fields_lenient",
    "decode_latin1",
    "field_after_first_comma",
    "field_before_first_comma",
    "is_digits",
    "is_well_formed_csv",
    "strict_bigint",
    "strict_int",
    "is_strict_integer",
    "trim_spaces",
]
