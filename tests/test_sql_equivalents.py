"""Jobs whose results SQL can state, compared with their SQL equivalents on the smallest data folder."""

import datetime as dt
import os

import duckdb
import pytest

from conftest import data_root
from xmlflux.plans import queries as q
from xmlflux.plans.sql_equivalents import QUERIES

TABLES = ["xml_messages", "committed_offsets", "job_properties", "schema_files", "schema_registry"]


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return (v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).timestamp()
    return v


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql_equivalents(spark, name):
    folder = os.path.join(data_root(), "sf0.001")
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    ours = sorted((tuple(_norm(x) for x in r) for r in getattr(q, name)(spark, folder).collect()), key=repr)
    theirs = sorted((tuple(_norm(x) for x in r) for r in con.sql(QUERIES[name]).fetchall()), key=repr)
    assert ours == theirs
