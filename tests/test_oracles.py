"""Store and directory jobs against their DuckDB reference SQL on the shipped tables."""

import datetime as dt
import decimal
import glob
import os

import duckdb
import pytest

from mailspark.oracles import ORACLE_SQL
from mailspark.plans import directory, store
from tests.conftest import data_dir

JOBS = {name: getattr(store, name, None) or getattr(directory, name) for name in ORACLE_SQL}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sf):
    base = data_dir(sf)
    got = _rows(tuple(r) for r in JOBS[name](spark, base).collect())
    want = _rows(duck(base, ORACLE_SQL[name]))
    assert len(got) == len(want)
    assert got == want
