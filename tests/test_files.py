"""Readers and writers: round trips, single-file reports, spreading, checks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loginlens.plans import staging_jobs
from loginlens.sources import (
    LOGIN_ATTEMPTS_SCHEMA, export_single_csv, read_csv_folder, read_login_attempts,
    read_single_csv, write_csv_folder, write_spread,
)
from tests.conftest import folder, rows_of

# Text values made up to exercise CSV quoting: commas, doubled quotes, line
# breaks, tabs and non-ASCII letters.
AWKWARD_TEXT = ['a,b', 'say "hi"', 'two\nlines', 'tab\tinside', 'Télécom', '"', ',']


def _awkward_logins(spark):
    rows = []
    for i, text in enumerate(AWKWARD_TEXT):
        rows.append((i, dt.datetime(2020, 2, 29, 1, 2, 3, 123456 * (i % 2)), i, None, text, text,
                     None, text, 4294967295 + i, text, text, text, "mobile", True, False, None))
    return spark.createDataFrame(rows, LOGIN_ATTEMPTS_SCHEMA)


def test_csv_folder_round_trip_keeps_values(spark):
    out = tempfile.mkdtemp(prefix="loginlens-csv-")
    table = _awkward_logins(spark)
    write_csv_folder(table, out)
    assert rows_of(read_csv_folder(spark, out, LOGIN_ATTEMPTS_SCHEMA)) == rows_of(table)
    for name in os.listdir(out):
        if name.startswith("part-") and os.path.getsize(os.path.join(out, name)):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                assert fh.readline().startswith("login_id,login_ts,")


def test_csv_folder_is_replaced(spark):
    out = tempfile.mkdtemp(prefix="loginlens-csv-")
    write_csv_folder(_awkward_logins(spark), out)
    write_csv_folder(_awkward_logins(spark).limit(2), out)
    assert read_csv_folder(spark, out, LOGIN_ATTEMPTS_SCHEMA).count() == 2


def test_export_single_file_keeps_report_order(spark):
    out = tempfile.mkdtemp(prefix="loginlens-report-")
    report = (spark.range(0, 3000, numPartitions=7)
              .select(F.col("id").cast("string").alias("country"),
                      (F.col("id") % 17).alias("login_count"),
                      (F.col("id") / 3.0).alias("percentage"))
              .orderBy(F.col("login_count").desc(), F.col("country")))
    path = export_single_csv(report, out, "ordered")
    assert path.endswith(os.path.join("tables", "ordered.csv"))
    assert os.path.isfile(path)
    assert sorted(os.listdir(os.path.join(out, "tables"))) == ["ordered.csv"]
    schema = T.StructType([T.StructField("country", T.StringType()),
                           T.StructField("login_count", T.LongType()),
                           T.StructField("percentage", T.DoubleType())])
    back = read_single_csv(spark, path, schema).orderBy("line_no").collect()
    assert [r["line_no"] for r in back] == list(range(1, 3001))
    assert [(r["country"], r["login_count"]) for r in back] == [
        (r["country"], r["login_count"]) for r in report.collect()]


def test_export_report_csv_job_in_file_order(spark, data_root):
    rows = staging_jobs.export_report_csv(spark, folder(data_root, "sf0.01")).orderBy("line_no").collect()
    counts = [r["login_count"] for r in rows]
    assert [r["line_no"] for r in rows] == list(range(1, len(rows) + 1))
    assert counts == sorted(counts, reverse=True) and len(rows) == 10


def test_spread_writes_n_files_and_keeps_rows(spark, data_root):
    src = folder(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="loginlens-spread-")
    staging_jobs.run_repartition(spark, 10, os.path.join(src, "login_attempts.parquet"), out)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 10
    back = read_login_attempts(spark, out, "parquet")
    assert rows_of(back) == rows_of(read_login_attempts(spark, os.path.join(src, "login_attempts.parquet")))


def test_spread_of_few_rows_gives_fewer_files(spark):
    out = tempfile.mkdtemp(prefix="loginlens-spread-")
    write_spread(_awkward_logins(spark).limit(3), out, 10)
    assert 1 <= len([f for f in os.listdir(out) if f.startswith("part-")]) <= 3


def test_health_check_names_missing_and_mistyped_columns(spark, data_root):
    path = os.path.join(folder(data_root, "sf0.001"), "login_attempts.parquet")
    assert staging_jobs.run_health_check(spark, path).count() == 20
    bad = tempfile.mkdtemp(prefix="loginlens-bad-")
    spark.read.parquet(path).drop("asn").write.mode("overwrite").parquet(os.path.join(bad, "a"))
    with pytest.raises(ValueError, match="'asn' is missing"):
        staging_jobs.run_health_check(spark, os.path.join(bad, "a"))
    (spark.read.parquet(path).withColumn("user_id", F.col("user_id").cast("string"))
     .write.mode("overwrite").parquet(os.path.join(bad, "b")))
    with pytest.raises(ValueError, match="'user_id' has type string"):
        staging_jobs.run_health_check(spark, os.path.join(bad, "b"))


def test_csv_input_with_spreadsheet_headers(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="loginlens-raw-"), "logins.csv")
    # A two-row export in the spreadsheet layout, made up for the test.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("index,Login Timestamp,User ID,Round-Trip Time [ms],IP Address,Country,Region,"
                 "City,ASN,User Agent String,Browser Name and Version,OS Name and Version,"
                 "Device Type,Login Successful,Is Attack IP,Is Account Takeover\n")
        fh.write('0,2020-02-03 12:43:30.772,1001,,192.0.2.10,NO,-,-,64512,'
                 '"Mozilla/5.0, like Gecko",Firefox 20.0.0.1618,Android 2.3.3.2672,mobile,'
                 'False,False,False\n')
        fh.write("1,2020-02-03 12:43:43.549,1001,,198.51.100.6,AU,-,-,64513,"
                 "agent,Chrome Mobile 46.0.2490,iOS 9.3.1,mobile,True,False,True\n")
    rows = read_login_attempts(spark, path).orderBy("login_id").collect()
    assert [r["login_id"] for r in rows] == [0, 1]
    assert rows[0]["login_ts"] == dt.datetime(2020, 2, 3, 12, 43, 30, 772000)
    assert rows[0]["user_agent"] == "Mozilla/5.0, like Gecko"
    assert rows[1]["is_account_takeover"] is True


def test_concurrent_exports_leave_only_report_files(spark):
    from concurrent.futures import ThreadPoolExecutor
    out = tempfile.mkdtemp(prefix="loginlens-report-")
    reports = {f"r{i}": spark.range(0, 50 + i).withColumnRenamed("id", "n") for i in range(12)}
    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(lambda item: export_single_csv(item[1], out, item[0]), reports.items()))
    assert sorted(os.listdir(os.path.join(out, "tables"))) == sorted(f"{n}.csv" for n in reports)


def test_csv_text_quotes_and_fraction_digits(spark):
    out = tempfile.mkdtemp(prefix="loginlens-csv-")
    write_csv_folder(_awkward_logins(spark).coalesce(1), out)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert '"say ""hi"""' in text
    assert '"a,b"' in text and '"two\nlines"' in text
    assert "2020-02-29 01:02:03.123456" in text and "2020-02-29 01:02:03.000000" in text


def test_exporting_again_replaces_the_report_file(spark):
    out = tempfile.mkdtemp(prefix="loginlens-report-")
    export_single_csv(spark.range(0, 5).withColumnRenamed("id", "n"), out, "again")
    path = export_single_csv(spark.range(0, 2).withColumnRenamed("id", "n"), out, "again")
    with open(path, encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["n", "0", "1"]
    assert os.listdir(os.path.join(out, "tables")) == ["again.csv"]
