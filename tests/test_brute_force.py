"""Queries without reference SQL, checked against plain-Python versions on the given tables."""

import csv
import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest

from martkit.hospital import jobs

SECTIONS = {"admission_type_id", "discharge_disposition_id", "admission_source_id"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _quoted_lookup_rows(path):
    table = pq.read_table(path).to_pylist()
    rows = []
    by_file = {}
    for r in table:
        by_file.setdefault(r["source_file"], []).append(r)
    for source, lines in by_file.items():
        section = None
        for r in sorted(lines, key=lambda x: x["line_no"]):
            fields = next(csv.reader([r["line"]])) if r["line"] else [""]
            first = fields[0] if fields else ""
            second = fields[1] if len(fields) > 1 else ""
            if first in SECTIONS:
                section = first
            if first.isascii() and first.isdigit():
                rows.append((source, r["line_no"], section, int(first), second))
    return sorted(rows, key=repr)


def test_quoted_lookup_ingest_matches_python_csv(spark, folder):
    got = sorted((tuple(r) for r in jobs.ingest_lookup_mappings_quoted(spark, folder).collect()), key=repr)
    assert got == _quoted_lookup_rows(os.path.join(folder, "mapping_lines.parquet"))


def test_archive_expansion_matches_zipfile(spark, folder):
    expected = []
    for r in pq.read_table(os.path.join(folder, "landed_archives.parquet")).to_pylist():
        try:
            with zipfile.ZipFile(io.BytesIO(r["content"])) as zf:
                members = [(i.filename, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
        except Exception:  # unreadable archives give no member rows
            continue
        expected += [(r["archive_path"], name, len(body), body) for name, body in members]
    got = [(r.archive_path, r.member_name, r.member_size, bytes(r.content))
           for r in jobs.expand_landed_archives(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def test_readmission_model_beats_chance_on_later_encounters(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    metrics = jobs.readmission_risk_model(spark, folder).first()
    assert metrics.train_rows > 0 and metrics.test_rows > 0
    assert metrics.auc >= (0.60 if metrics.test_rows >= 5000 else 0.52)


def test_incremental_append_inserts_unseen_ids_only(spark, data_root):
    from pyspark.sql import functions as F

    from martkit.functions.text import utc_instant
    from martkit.hospital.layers import Layers
    from martkit.hospital.schema import STAGED_NAMES

    folder = os.path.join(data_root, "sf0.001")
    cutoff = jobs.DEFAULT_CUTOFF
    got = jobs.incremental_fact_append(spark, folder, cutoff)
    stamps = got.groupBy("load_ts").count().collect()
    assert 1 <= len(stamps) <= 2
    layers = Layers.from_folder(spark, folder)
    staged = layers.staged_records
    first = staged.where(F.col("landed_at") < utc_instant(cutoff)).select(*STAGED_NAMES)
    later = staged.join(first.select("encounter_id").distinct(), "encounter_id", "left_anti").select(*STAGED_NAMES)
    expected = first.unionByName(later)
    plain = got.drop("load_ts")
    assert plain.count() == expected.count()
    assert plain.exceptAll(expected).count() == 0 and expected.exceptAll(plain).count() == 0
