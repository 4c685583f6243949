"""Normalisation of raw logins and of the ASN registry into narrow tables.

Every function takes cleaned logins (see ``staging.clean_logins``) or the raw
registry and returns one row per input row, except ``named_asn_details`` and
``asn_registry_unique``, which filter and reduce the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.functions import clean_text, parse_asn, strip_version, time_of_day_text

SESSION_COLUMNS = ("login_id", "login_date", "login_time", "device_type",
                   "login_successful", "country", "region", "city")
SOURCE_COLUMNS = ("login_id", "asn", "is_attack_ip", "is_account_takeover",
                  "device_type", "browser_name", "os_name")
CLASSIFICATION_COLUMNS = ("login_id", "country", "asn", "device_type",
                          "login_successful", "is_attack_ip", "is_account_takeover")

# Text that replaces a missing country or device before the model sees it.
UNKNOWN_CATEGORY = "unknown"


def normalize_session(logins: DataFrame) -> DataFrame:
    """Session rows: calendar date and time-of-day text of ``login_ts``, device,
    success flag and location."""
    return logins.select(
        "login_id",
        F.to_date("login_ts").alias("login_date"),
        time_of_day_text(F.col("login_ts")).alias("login_time"),
        "device_type", "login_successful", "country", "region", "city")


def normalize_source(logins: DataFrame) -> DataFrame:
    """Source rows: ASN, attack and takeover flags, device, and browser and OS
    names without versions."""
    return logins.select(
        "login_id", "asn", "is_attack_ip", "is_account_takeover", "device_type",
        strip_version(F.col("browser")).alias("browser_name"),
        strip_version(F.col("os")).alias("os_name"))


def normalize_asn(registry: DataFrame) -> DataFrame:
    """Numeric ASN, cleaned organisation name and domain; nothing filtered or merged."""
    return registry.select(
        parse_asn(F.col("asn")).alias("asn"),
        clean_text(F.col("name")).alias("name"),
        clean_text(F.col("domain")).alias("domain"))


def named_asn_details(asn_details: DataFrame) -> DataFrame:
    """Registry rows whose cleaned name is present; repeated ASNs stay."""
    return asn_details.where(F.col("name").isNotNull())


def asn_registry_unique(named: DataFrame) -> DataFrame:
    """One row per parsed ASN, carrying the name and domain of one of its named rows.

    The row kept is the smallest ``(name, domain)`` pair, so the choice is the
    same on every run.  Name and domain always come from the same registry row.
    """
    best = F.min(F.struct("name", "domain")).alias("best")
    return (named.where(F.col("asn").isNotNull())
            .groupBy("asn").agg(best)
            .select("asn", "best.name", "best.domain"))


def ml_preprocess(logins: DataFrame, *more: str) -> DataFrame:
    """The five takeover predictors and the takeover flag of every login.

    A missing country or device becomes ``unknown``; flags and ASN are copied,
    nulls included, and so are the columns named in ``more``.
    """
    return logins.select(
        "login_id",
        F.coalesce("country", F.lit(UNKNOWN_CATEGORY)).alias("country"),
        "asn",
        F.coalesce("device_type", F.lit(UNKNOWN_CATEGORY)).alias("device_type"),
        "login_successful", "is_attack_ip", "is_account_takeover", *more)
