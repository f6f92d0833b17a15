"""Shared fixtures: one local Spark session, test-data folders, DuckDB helpers."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from ordermart.session import local_session
from ordermart.schemas import FEEDS

TABLES = list(FEEDS)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="ordermart-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def odd_dir() -> str | None:
    """The small copy of the tables with extra nulls and repeats, if present."""
    p = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    alt = os.path.join(data_root(), "odd")
    for cand in (alt, p):
        if os.path.isdir(cand):
            return cand
    return None


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.000001"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows, ordered: bool = False):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def assert_same_rows(spark_df, sql_cols, sql_rows, ordered: bool = False):
    assert spark_df.columns == sql_cols, (spark_df.columns, sql_cols)
    got = normalized([tuple(r) for r in spark_df.collect()], ordered)
    want = normalized(sql_rows, ordered)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
