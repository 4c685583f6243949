"""Declared schemas and typed readers of the three raw tables.

Tables are read with their declared types, never inferred ones, and columns
are bound by name: Parquet input is selected and cast by name, and CSV input
is read as text with a header and then cast by name, because an explicit CSV
schema would bind by position.  CSV files exported with the original
spreadsheet-style headers (``Login Timestamp``, ``Is Attack IP``, ...) are
recognised too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOGIN_ATTEMPTS_SCHEMA = T.StructType([
    T.StructField("login_id", T.LongType()),
    T.StructField("login_ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("round_trip_ms", T.IntegerType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("asn", T.LongType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("login_successful", T.BooleanType()),
    T.StructField("is_attack_ip", T.BooleanType()),
    T.StructField("is_account_takeover", T.BooleanType()),
])

ASN_REGISTRY_SCHEMA = T.StructType([
    T.StructField("asn", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("domain", T.StringType()),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

LOGIN_TEXT_COLUMNS = tuple(
    f.name for f in LOGIN_ATTEMPTS_SCHEMA if isinstance(f.dataType, T.StringType))

# Column headers of login exports in the original spreadsheet layout, mapped
# to the names used here.
LOGIN_CSV_HEADERS = {
    "index": "login_id",
    "Login Timestamp": "login_ts",
    "User ID": "user_id",
    "Round-Trip Time [ms]": "round_trip_ms",
    "IP Address": "ip_address",
    "Country": "country",
    "Region": "region",
    "City": "city",
    "ASN": "asn",
    "User Agent String": "user_agent",
    "Browser Name and Version": "browser",
    "OS Name and Version": "os",
    "Device Type": "device_type",
    "Login Successful": "login_successful",
    "Is Attack IP": "is_attack_ip",
    "Is Account Takeover": "is_account_takeover",
}

# CSV reading options: quotes are doubled inside quoted fields, fields may
# span lines, and white space next to a delimiter is data.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


# Set to "false" in a session when no CSV field holds a line break: a large
# file is then read by many tasks instead of one.
MULTI_LINE_SETTING = "loginlens.csv.multiLine"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def format_of(path: str, fmt: str | None = None) -> str:
    """The given format, or the one that the path's ending tells: ``csv`` or else ``parquet``."""
    if fmt:
        return fmt
    return "csv" if path.rstrip("/").lower().endswith(".csv") else "parquet"


def cast_by_name(df: DataFrame, schema: T.StructType,
                 aliases: dict[str, str] | None = None) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types.

    A column missing from ``df`` is an error naming it.  Values that do not
    convert become null (``try_cast``), as they would in a lenient CSV read.
    """
    present = {}
    for name in df.columns:
        present[(aliases or {}).get(name, name).lower()] = name
    cols = []
    for field in schema:
        source = present.get(field.name.lower())
        if source is None:
            raise ValueError(f"column {field.name!r} is missing; found {df.columns}")
        c = F.col(f"`{source}`")
        dtype = dict(df.dtypes)[source]
        if dtype != field.dataType.simpleString():
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None,
          aliases: dict[str, str] | None = None) -> DataFrame:
    fmt = format_of(path, fmt)
    if fmt == "csv":
        raw = spark.read.options(**CSV_READ_OPTIONS).option(
            "multiLine", spark.conf.get(MULTI_LINE_SETTING, "true")).csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    return cast_by_name(raw, schema, aliases)


def read_login_attempts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The raw login attempts with their 16 declared columns, as stored (not cleaned)."""
    return _read(spark, path, LOGIN_ATTEMPTS_SCHEMA, fmt, LOGIN_CSV_HEADERS)


def read_asn_registry(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The raw ASN registry: ``asn`` text, ``name`` and ``domain``, as stored."""
    return _read(spark, path, ASN_REGISTRY_SCHEMA, fmt)


def read_text_lines(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Text lines: ``line_id`` and ``text``."""
    return _read(spark, path, TEXT_LINES_SCHEMA, fmt)


def check_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fail with an error naming the column when one is missing or has another type."""
    actual = {f.name: f.dataType for f in df.schema}
    for field in schema:
        if field.name not in actual:
            raise ValueError(f"column {field.name!r} is missing")
        if actual[field.name] != field.dataType:
            raise ValueError(
                f"column {field.name!r} has type {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    return df


# Schemas of the intermediate tables the normalisation jobs write.
SESSION_SCHEMA = T.StructType([
    T.StructField("login_id", T.LongType()),
    T.StructField("login_date", T.DateType()),
    T.StructField("login_time", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("login_successful", T.BooleanType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
])

SOURCE_SCHEMA = T.StructType([
    T.StructField("login_id", T.LongType()),
    T.StructField("asn", T.LongType()),
    T.StructField("is_attack_ip", T.BooleanType()),
    T.StructField("is_account_takeover", T.BooleanType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("browser_name", T.StringType()),
    T.StructField("os_name", T.StringType()),
])

ASN_DETAILS_SCHEMA = T.StructType([
    T.StructField("asn", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("domain", T.StringType()),
])

CLASSIFICATION_SCHEMA = T.StructType([
    T.StructField("login_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("asn", T.LongType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("login_successful", T.BooleanType()),
    T.StructField("is_attack_ip", T.BooleanType()),
    T.StructField("is_account_takeover", T.BooleanType()),
])
