"""Small hand-made tables with the awkward cases the jobs must handle.

All rows are made up for the tests: a leap day, two calendar years, a null
timestamp, null flags, ties, an unmatched ASN, an ASN listed twice, a
registry row with an empty name, and a real organisation named ``Unknown``.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from loginlens.sources.tables import (
    ASN_REGISTRY_SCHEMA, LOGIN_ATTEMPTS_SCHEMA, TEXT_LINES_SCHEMA,
)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def login(login_id, when, country, asn, browser, os_name, device, ok, attack, takeover,
          user_id=1, ip="10.0.0.1", region="R", city="C"):
    return (login_id, ts(when) if when else None, user_id, None, ip, country, region, city,
            asn, "agent", browser, os_name, device, ok, attack, takeover)


EDGE_LOGINS = [
    login(1, "2020-02-29 00:05:10.770", "NO", 100, "Firefox 78.0", "iOS 13.4", "mobile",
          True, False, False),
    login(2, "2020-02-29 00:05:59.000", "NO", 100, "Opera 12 Mini", "iOS 7.1", "desktop",
          False, True, True),
    login(3, "2021-03-01 23:59:00.000", "US", 200, "Firefox 78.0", "Windows 10", "tablet",
          True, True, False),
    login(4, "2020-12-31 12:00:00.000", "NA", 300, "2345 Explorer 9.1", "Windows XP", "bot",
          True, True, True),
    login(5, None, None, 400, None, None, "mobile", False, None, True),
    login(6, "2020-03-01 12:00:30.000", "US", 500, "Firefox 78.0", "Mac OS X 10.14.6", None,
          None, False, False),
]

EDGE_REGISTRY = [
    ("AS100", "Acme", "a.example"),
    ("AS200", "Beta", "b1.example"),
    ("AS200", "Beta", "b2.example"),
    ("AS300", "", "c.example"),
    ("500", "Unknown", "d.example"),
]

# Lines made up for the word-splitting rules.
EDGE_LINES = [
    (1, ""),
    (2, "   "),
    (3, None),
    (4, " a  b "),
    (5, "a\tb A a,"),
    (6, "cafe\u0301 caf\u00e9"),
]


def write_tables(spark: SparkSession, logins=EDGE_LOGINS, registry=EDGE_REGISTRY,
                 lines=EDGE_LINES) -> str:
    """Write the three tables as Parquet into a new folder and return it."""
    root = tempfile.mkdtemp(prefix="loginlens-fixture-")
    spark.createDataFrame(logins, LOGIN_ATTEMPTS_SCHEMA).coalesce(1).write.parquet(
        os.path.join(root, "login_attempts.parquet"))
    spark.createDataFrame(registry, ASN_REGISTRY_SCHEMA).coalesce(1).write.parquet(
        os.path.join(root, "asn_registry.parquet"))
    spark.createDataFrame(lines, TEXT_LINES_SCHEMA).coalesce(1).write.parquet(
        os.path.join(root, "text_lines.parquet"))
    return root
