"""Every query with reference SQL returns the same rows as DuckDB on the landed tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from martkit.hospital import jobs
from martkit.hospital.reference_sql import WITHOUT_LOAD_TIME, reference_queries, reference_sql

TABLES = ("encounter_rows", "mapping_lines", "code_lines")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.mark.parametrize("name", reference_queries())
def test_query_matches_reference_sql(spark, folder, duck, name):
    result = duck.execute(reference_sql(name))
    columns = [d[0] for d in result.description]
    expected = _rows(result.fetchall())
    df = getattr(jobs, name)(spark, folder)
    if name in WITHOUT_LOAD_TIME:
        df = df.drop("load_ts")
    assert df.columns == columns
    assert _rows(df.collect()) == expected
