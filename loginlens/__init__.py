"""loginlens: login-risk analytics on Apache Spark.

Composable DataFrame transforms that clean raw login attempts, join them to
the organisations owning their networks, report activity by time, country,
device, organisation and operating system, train and score an
account-takeover classifier with Spark ML, count words in text, and keep
the same reports up to date over Structured Streaming.

Layout:

* ``functions``  – column expressions (text cleaning, version stripping,
  ASN parsing, time-of-day keys).
* ``sources``    – typed readers and CSV / Parquet writers.
* ``operators``  – DataFrame -> DataFrame transforms; they never trigger a
  Spark action.
* ``plans``      – named jobs that read the raw tables from a folder and
  return a DataFrame; the command line and the end-to-end runs live here.
* ``streaming``  – the same work as incremental Structured Streaming queries.
"""

__version__ = "0.1.0"
