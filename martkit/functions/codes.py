"""Diagnosis code conforming.

Codes roll up to their three-character category, padded to five characters with '0',
except under one detail prefix (diabetes, '250'), where all five characters count.
Dictionary codes come undotted ('25013', '4281', 'V08'); recorded codes come dotted
('250.13', '428'). Both conform to the same five-character id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The detail prefix: codes starting with it keep all five characters.
DIABETES_PREFIX = "250"
CONFORMED_WIDTH = 5
CATEGORY_WIDTH = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def conform_dictionary_code(code: Column | str, detail_prefix: str = DIABETES_PREFIX) -> Column:
    """Undotted dictionary code to its five-character id: 25013→25013, 4281→42800, V08→V0800."""
    c = _col(code)
    return F.when(c.startswith(detail_prefix), F.rpad(c, CONFORMED_WIDTH, "0")).otherwise(
        F.rpad(F.substring(c, 1, CATEGORY_WIDTH), CONFORMED_WIDTH, "0")
    )


def conform_recorded_code(code: Column | str, detail_prefix: str = DIABETES_PREFIX) -> Column:
    """Recorded (dotted) code to the dictionary's id: 250.13→25013, 250.1→25010, 428→42800.

    Codes are used as recorded: no trimming and no case change, so ' 428' gives ' 4200'.
    Short codes are padded on the right, so '38' gives '38000' (see
    :func:`restore_leading_zeros` for the variant that reads it as 038).
    """
    c = _col(code)
    return F.when(
        c.startswith(detail_prefix),
        F.rpad(F.replace(c, F.lit("."), F.lit("")), CONFORMED_WIDTH, "0"),
    ).otherwise(F.rpad(F.substring(c, 1, CATEGORY_WIDTH), CONFORMED_WIDTH, "0"))


def code_stem(code: Column | str) -> Column:
    """The part of a recorded code before its first '.', or the whole code."""
    return F.split_part(_col(code), F.lit("."), F.lit(1))


def restore_leading_zeros(code: Column | str, detail_prefix: str = DIABETES_PREFIX) -> Column:
    """Left-pad a one- or two-digit stem to three digits: '38'→'038', '8.1'→'008.1'.

    Codes under the detail prefix and all other codes are returned unchanged.
    """
    c = _col(code)
    stem = code_stem(c)
    short_numeric = ~c.startswith(detail_prefix) & stem.rlike(r"^[0-9]{1,2}\z")
    rest = F.substring(c, F.length(stem) + 1, 1 << 30)
    return F.when(short_numeric, F.concat(F.lpad(stem, CATEGORY_WIDTH, "0"), rest)).otherwise(c)


def subcode_rank(code: Column | str) -> Column:
    """The fourth character as a digit; 0 when it is missing or not 0-9."""
    fourth = F.substring(_col(code), 4, 1)
    return F.when(fourth.rlike(r"^[0-9]\z"), fourth.cast("int")).otherwise(F.lit(0))
