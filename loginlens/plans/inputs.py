"""The raw tables of a folder and the cleaned and normalised frames built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginlens.operators import normalize, staging
from loginlens.sources import (
    read_asn_registry, read_login_attempts, read_text_lines, table_path,
)

LOGINS_TABLE = "login_attempts"
REGISTRY_TABLE = "asn_registry"
TEXT_TABLE = "text_lines"


def raw_logins(spark: SparkSession, folder: str) -> DataFrame:
    return read_login_attempts(spark, table_path(folder, LOGINS_TABLE))


def raw_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_asn_registry(spark, table_path(folder, REGISTRY_TABLE))


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_text_lines(spark, table_path(folder, TEXT_TABLE))


def logins(spark: SparkSession, folder: str) -> DataFrame:
    """Raw logins with every string cleaned (trimmed, empty as null)."""
    return staging.clean_logins(raw_logins(spark, folder))


def sessions(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_session(logins(spark, folder))


def sources(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_source(logins(spark, folder))


def asn_details(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_asn(raw_registry(spark, folder))


def named_registry(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.named_asn_details(asn_details(spark, folder))


def classification(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.ml_preprocess(logins(spark, folder))
