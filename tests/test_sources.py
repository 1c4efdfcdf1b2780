"""Readers: numbered lines from real files, and zip archives."""

import io
import zipfile

from martkit.functions import decode_latin1
from martkit.hospital.ingest import ingest_code_dictionary
from martkit.sources import archive_errors, archive_members, expand_archives, member_lines, read_lines


def test_read_lines_numbers_each_file_across_splits(spark, tmp_path):
    big = [f"line {i}" for i in range(20000)]
    (tmp_path / "a.txt").write_text("\n".join(big) + "\n")
    (tmp_path / "b.txt").write_text("x\r\ny\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_lines(spark, str(tmp_path))
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(r.source_file.rsplit("/", 1)[1], {})[r.line_no] = r.line
    assert [by_file["a.txt"][i + 1] for i in range(20000)] == big
    assert by_file["b.txt"] == {1: "x", 2: "y"}


def test_latin1_dictionary_file_round_trip(spark, tmp_path):
    text = "25013 Diabetes \xe9 variant\r\n\n4281  Heart\xa0failure  \n"
    (tmp_path / "dx.txt").write_bytes(text.encode("latin-1"))
    lines = read_lines(spark, str(tmp_path / "dx.txt"), binary=True)
    rows = sorted((r.diagnosis_id, r.diagnosis_name) for r in ingest_code_dictionary(lines).collect())
    assert rows == [("25013", "Diabetes \xe9 variant"), ("4281", "Heart\xa0failure")]
    assert lines.select(decode_latin1("line")).count() == 3


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, body in members:
            zf.writestr(name, body)
    return buf.getvalue()


def test_expand_archives(spark):
    good = _zip([("export/20250101/encounters_1.csv", "a,b\r\nc,d\r\n"), ("README.txt", "hello"), ("export/", "")])
    corrupt = bytearray(_zip([("export/x.csv", "1,2\n" * 100)]))
    corrupt[40] ^= 0xFF  # flipped byte inside the member data: made up for the test
    archives = spark.createDataFrame(
        [("good.zip", good), ("cut.zip", good[: len(good) // 2]), ("empty.zip", _zip([])), ("bad.zip", bytes(corrupt))],
        "archive_path string, content binary",
    )
    expanded = expand_archives(archives).cache()
    members = sorted((r.archive_path, r.member_name, r.member_size) for r in archive_members(expanded).collect())
    assert members == [("good.zip", "README.txt", 5), ("good.zip", "export/20250101/encounters_1.csv", 10)]
    assert sorted(r.archive_path for r in archive_errors(expanded).collect()) == ["bad.zip", "cut.zip"]
    lines = member_lines(archive_members(expanded), r"\.csv\z").collect()
    assert [(r.line_no, r.line) for r in lines] == [(1, "a,b"), (2, "c,d")]


def test_read_typed_csv_round_trip(spark, tmp_path):
    from martkit.sources import read_typed_csv

    (tmp_path / "a.csv").write_text('id,name,n\r\n1,"Smith, J",3\r\n2,?,?\r\n3,"say ""hi""",\r\nx,bad,1\r\n')
    df = read_typed_csv(spark, str(tmp_path / "a.csv"), "id int, name string, n int")
    rows = sorted((tuple(r) for r in df.collect()), key=repr)
    assert (1, "Smith, J", 3, None) in rows
    assert (2, None, None, None) in rows
    assert (3, 'say "hi"', None, None) in rows
    assert any(r[3] == "x,bad,1" for r in rows)


def test_read_encoded_lines_and_fixed_width(spark, tmp_path):
    from martkit.sources import read_encoded_lines, split_fixed_width

    (tmp_path / "codes.txt").write_bytes("V08   Caf\xe9 \xa0\n4281  Heart\n".encode("latin-1"))
    lines = read_encoded_lines(spark, str(tmp_path / "codes.txt"))
    cut = lines.select("line_no", *split_fixed_width(lines["line"], [("code", 1, 5), ("name", 6, 1000)]))
    assert sorted(tuple(r) for r in cut.collect()) == [(1, "V08", "Caf\xe9"), (2, "4281", "Heart")]


def test_worker_code_runs_outside_the_repository(tmp_path, smallest):
    """Python-worker steps must not need the package installed where the workers start."""
    import subprocess
    import sys
    from pathlib import Path

    repo = Path(__file__).resolve().parents[1]
    script = f"""
import sys
sys.path.insert(0, {str(repo)!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from martkit.sources import archive_members, expand_archives, read_table
from martkit.operators.sketches import heavy_hitters
members = archive_members(expand_archives(read_table(spark, {smallest!r}, "landed_archives")))
print("members", members.count())
print("hitters", heavy_hitters(spark.createDataFrame([("a",), ("b",), ("a",)], "v string"), "v", 5).count())
"""
    env = {k: v for k, v in __import__("os").environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "hitters 2" in done.stdout
