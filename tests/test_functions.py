from pyspark.sql import functions as F

from martkit.functions import (
    conform_dictionary_code,
    conform_recorded_code,
    csv_fields,
    csv_fields_lenient,
    is_well_formed_csv,
    restore_leading_zeros,
    strict_bigint,
    strict_int,
    subcode_rank,
    trim_spaces,
)


def _one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_conform_dictionary_code(spark):
    got = _one_column(spark, ["25013", "4281", "0380", "V08", "E8809", "250", "2501"], conform_dictionary_code)
    assert got == ["25013", "42800", "03800", "V0800", "E8800", "25000", "25010"]


def test_conform_recorded_code(spark):
    codes = ["250.13", "250.1", "250", "428", "38", "V45", "E888", " 428", "v45", "250.131"]
    expected = ["25013", "25010", "25000", "42800", "38000", "V4500", "E8800", " 4200", "v4500", "25013"]
    assert _one_column(spark, codes, conform_recorded_code) == expected


def test_restore_leading_zeros(spark):
    got = _one_column(spark, ["38", "8", "8.1", "428", "250", "V4", "25"], restore_leading_zeros)
    assert got == ["038", "008", "008.1", "428", "250", "V4", "025"]
    conformed = _one_column(spark, ["38", "8"], lambda c: conform_recorded_code(restore_leading_zeros(c)))
    assert conformed == ["03800", "00800"]


def test_subcode_rank(spark):
    assert _one_column(spark, ["4281", "V08", "E8809", "25x1", "428 "], subcode_rank) == [1, 0, 0, 1, 0]


def test_csv_fields_and_shape(spark):
    lines = ['a,"b,c",d', 'a,"x ""q"" y",', 'a,"open', 'a,b"c', "", "a,,b"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    rows = df.select(is_well_formed_csv(F.col("line")).alias("ok"), csv_fields(F.col("line")).alias("f")).collect()
    assert [r.ok for r in rows] == [True, True, False, False, True, True]
    assert rows[0].f == ["a", "b,c", "d"]
    assert rows[1].f == ["a", 'x "q" y', ""]
    assert rows[5].f == ["a", "", "b"]
    lenient = df.select(csv_fields_lenient(F.col("line")).alias("f")).collect()
    assert lenient[2].f == ["a", "open"]


def test_strict_integers(spark):
    values = ["3", " 3", "1.0", "-1", "15d", "N/A", "2147483648", "007", ""]
    assert _one_column(spark, values, strict_int) == [3, None, None, -1, None, None, None, 7, None]
    assert _one_column(spark, ["2147483648"], strict_bigint) == [2147483648]


def test_trim_spaces_keeps_tabs(spark):
    got = _one_column(spark, ["  a b \xa0", "\ta\t", "NULL  "], trim_spaces)
    assert got == ["a b", "\ta\t", "NULL"]


def test_quoted_lines_split_as_the_csv_module_splits_them(spark):
    import csv

    lines = [',"a",b', '"",x,"y,z"', '"a ""b"" c",,', ',,"d"', '"only"', '"",""']
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    for row in frame.select("line", csv_fields(F.col("line")).alias("fields")).collect():
        assert row.fields == next(csv.reader([row.line]))
