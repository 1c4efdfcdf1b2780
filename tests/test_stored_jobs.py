"""Jobs that store their result: found again by name, and equal to the plan they store."""

import io
import os
import zipfile

import pytest

from martkit.hospital import jobs
from martkit.hospital.layers import Layers
from martkit.session import fresh_location


@pytest.mark.parametrize(
    "job, layer, name",
    [
        (jobs.build_dim_diagnosis, "dim_diagnosis", "dim_diagnosis"),
        (jobs.stage_lookup_mappings, "staged_mappings", "stg_mappings"),
        (jobs.ingest_code_dictionary, "staged_diagnosis", "stg_diagnosis"),
    ],
)
def test_result_is_stored_under_its_name(spark, smallest, job, layer, name):
    location = fresh_location(spark, "test-stored")
    first, again = job(spark, smallest, location), job(spark, smallest, location)
    expected = getattr(Layers.from_folder(spark, smallest), layer)
    assert first.columns == expected.columns
    assert again.exceptAll(expected).isEmpty() and expected.exceptAll(again).isEmpty()
    databases = [d.name for d in spark.catalog.listDatabases()]
    assert any(spark.catalog.tableExists(f"{d}.{name}") for d in databases)


def test_build_from_archives_stores_what_it_could_not_read(spark, smallest, tmp_path):
    for table in ("mapping_lines", "code_lines"):
        os.symlink(f"{smallest}/{table}.parquet", tmp_path / f"{table}.parquet")
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("encounters.csv", b"caf\xe9,1\n")  # not UTF-8: made up for the test
    landed = spark.read.parquet(f"{smallest}/landed_archives.parquet").limit(1).selectExpr("archive_path", "landed_at", "content")
    faulty = landed.collect()[0].asDict() | {"archive_path": "faulty.zip", "content": packed.getvalue()}
    cut = faulty | {"archive_path": "cut.zip", "content": packed.getvalue()[:20]}
    rows = landed.union(spark.createDataFrame([tuple(r[c] for c in landed.columns) for r in (faulty, cut)], landed.schema))
    rows.write.parquet(str(tmp_path / "landed_archives.parquet"))
    counts = {r.table_name: r.row_count for r in jobs.warehouse_build_from_archives(spark, str(tmp_path)).collect()}
    assert counts["unreadable_archives"] >= 2
    errors = {r.archive_path: r.error for r in jobs.unreadable_archives(spark, str(tmp_path)).collect()}
    assert errors["faulty.zip"] == "not UTF-8: encounters.csv" and "cut.zip" in errors
