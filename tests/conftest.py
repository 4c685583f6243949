"""Shared fixtures: one local Spark session, the test-table folders, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from loginlens.session import build_session

TABLES = ("login_attempts", "asn_registry", "text_lines")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"}
    session = build_session("loginlens-tests", master="local[4]", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loginlens-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(data_root: str, name: str) -> str:
    """A table folder in TEST_DATA_DIR: ``sf0.001``, ``sf0.01``, ``sf0.1``, or ``odd``,
    the small copy with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {path}")
    return path


def duck(folder_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder_path}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_sort_key)


def assert_same(df, con, sql: str) -> None:
    """``df`` equals the SQL result as a multiset, with the same column names."""
    columns, expected = sql_rows(con, sql)
    assert df.columns == columns
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
