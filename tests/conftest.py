"""Shared fixtures: one local Spark session, the test-data folders and
DuckDB connections over their tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from lumicat.schemas import INPUT_TABLES
from lumicat.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_folder(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("lumicat-tests", master="local[4]",
                            extra={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalize(value):
    """Comparable plain values from Spark rows and DuckDB results."""
    if hasattr(value, "asDict"):
        return normalize(value.asDict(recursive=True))
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df) -> list:
    return sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list:
    return sorted((normalize(tuple(r)) for r in con.sql(sql).fetchall()), key=repr)


def assert_same(df, expected: list) -> None:
    got = spark_rows(df)
    want = sorted((normalize(tuple(r)) for r in expected), key=repr)
    missing = [r for r in want if r not in got][:3]
    extra = [r for r in got if r not in want][:3]
    assert got == want, f"missing={missing} extra={extra} ({len(got)} vs {len(want)} rows)"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
