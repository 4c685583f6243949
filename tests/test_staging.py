"""Staging jobs: sampling, de-duplication, validation."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from loginlens.plans import inputs, staging_jobs
from tests.conftest import folder, rows_of


def test_sample_is_repeatable_and_about_one_percent(spark, data_root):
    path = folder(data_root, "sf0.1")
    first = rows_of(staging_jobs.sample_logins(spark, path))
    second = rows_of(staging_jobs.sample_logins(spark, path))
    assert first == second
    n = inputs.raw_logins(spark, path).count()
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    raw = set(rows_of(inputs.raw_logins(spark, path)))
    assert all(row in raw for row in first)


def test_dedupe_keeps_one_row_per_login(spark, data_root):
    path = folder(data_root, "odd")
    deduped = staging_jobs.dedupe_logins(spark, path)
    ids = inputs.raw_logins(spark, path).select("login_id").distinct().count()
    assert deduped.count() == ids == deduped.select("login_id").distinct().count()


def test_validation_splits_every_row_once(spark, data_root):
    path = folder(data_root, "odd")
    out = tempfile.mkdtemp(prefix="loginlens-valid-")
    table = os.path.join(path, "login_attempts.parquet")
    staging_jobs.run_validate_logins(spark, table, out)
    valid = staging_jobs.read_valid(spark, out)
    quarantined = staging_jobs.read_quarantine(spark, out)
    raw = inputs.raw_logins(spark, path)
    assert valid.count() + quarantined.count() == raw.count()
    assert valid.columns == raw.columns
    required = ["login_ts", "asn", "login_successful", "is_attack_ip", "is_account_takeover"]
    complete = raw.where(" AND ".join(f"{c} IS NOT NULL" for c in required))
    assert rows_of(valid) == rows_of(complete)
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_sample_does_not_depend_on_how_files_are_split(spark, data_root):
    path = folder(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = rows_of(staging_jobs.sample_logins(spark, path))
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
        assert rows_of(staging_jobs.sample_logins(spark, path)) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_validation_of_empty_and_of_only_bad_rows(spark):
    from loginlens.sources.tables import LOGIN_ATTEMPTS_SCHEMA
    work = tempfile.mkdtemp(prefix="loginlens-valid-")
    names = [f.name for f in LOGIN_ATTEMPTS_SCHEMA]
    for name, rows in (("none", []), ("bad", [tuple([7] + [None] * (len(names) - 1))])):
        source, out = os.path.join(work, name), os.path.join(work, name + "-out")
        spark.createDataFrame(rows, LOGIN_ATTEMPTS_SCHEMA).write.parquet(source)
        staging_jobs.run_validate_logins(spark, source, out)
        assert [r.reason for r in staging_jobs.read_quarantine(spark, out).collect()] == ["login_ts"] * len(rows)
        valid = staging_jobs.read_valid(spark, out)
        assert valid.columns == names and valid.count() == 0
