"""Typed readers: binding by name, clear errors, lenient conversion of CSV text."""

from __future__ import annotations

import os
import tempfile

import pytest

from loginlens.sources import read_asn_registry, read_login_attempts, read_text_lines
from tests.conftest import folder


def _csv(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="loginlens-readers-"), "table.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_columns_bind_by_name_not_position(spark):
    # Made-up registry rows with the columns in another order.
    path = _csv("domain,name,asn\na.example,Acme,AS100\n")
    row = read_asn_registry(spark, path).first()
    assert (row["asn"], row["name"], row["domain"]) == ("AS100", "Acme", "a.example")


def test_missing_column_is_named(spark):
    path = _csv("asn,name\nAS100,Acme\n")
    with pytest.raises(ValueError, match="'domain' is missing"):
        read_asn_registry(spark, path)


def test_unconvertible_text_becomes_null(spark):
    path = _csv("line_id,text\nnot-a-number,hello\n7,world\n")
    rows = sorted((r["line_id"] is None, r["text"]) for r in read_text_lines(spark, path).collect())
    assert rows == [(False, "world"), (True, "hello")]


def test_parquet_tables_keep_their_types(spark, data_root):
    path = os.path.join(folder(data_root, "sf0.001"), "login_attempts.parquet")
    types = dict(read_login_attempts(spark, path).dtypes)
    assert types["login_ts"] == "timestamp_ntz" and types["asn"] == "bigint"
    assert types["round_trip_ms"] == "int" and types["is_attack_ip"] == "boolean"
