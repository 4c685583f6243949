"""Staging: cleaning, validation, de-duplication and sampling of raw logins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.functions import clean_text
from loginlens.sources.tables import LOGIN_TEXT_COLUMNS

# Columns every report or the model needs, in the order a missing one is named.
REQUIRED_LOGIN_COLUMNS = (
    "login_ts", "asn", "login_successful", "is_attack_ip", "is_account_takeover")


def clean_logins(logins: DataFrame) -> DataFrame:
    """Apply ``clean_text`` to every string column; other columns are unchanged."""
    return logins.select(*[
        clean_text(F.col(c)).alias(c) if c in LOGIN_TEXT_COLUMNS else F.col(c)
        for c in logins.columns])


def quarantine_reason(required=REQUIRED_LOGIN_COLUMNS):
    """The name of the first required column that is null, or null for a valid row."""
    reason = F.lit(None).cast("string")
    for c in reversed(required):
        reason = F.when(F.col(c).isNull(), F.lit(c)).otherwise(reason)
    return reason


def mark_invalid(logins: DataFrame) -> DataFrame:
    """Add ``reason``: null for a valid row, else the first required column that is null."""
    return logins.withColumn("reason", quarantine_reason())


def dedupe_logins(logins: DataFrame) -> DataFrame:
    """One row per ``login_id``; a repeated delivery repeats every column.

    Also works on a stream.  On a table, partition the rows by ``login_id``
    first: they are then sorted once, after the shuffle.
    """
    return logins.dropDuplicates(["login_id"])


def sample_rows(rows: DataFrame, place: tuple[str, ...], fraction: float = 0.01,
                seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, by a hash of its place and the seed.

    The columns ``place`` name the row's file and its number there, so the
    sample is the same however the files are split, and equal rows are drawn
    separately.
    """
    steps = 1_000_000_000
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(steps)) < int(fraction * steps))
