"""Reading, checking, cleaning, copying and normalising the raw tables.

The ``run_*`` functions are the command-line jobs: they take input and output
paths.  The functions named like the jobs take ``(spark, folder)``, write to
a new folder under the shared checkpoint folder and return what was written,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loginlens.operators import normalize, session_reports, staging
from loginlens.plans import inputs
from loginlens.plans.session_jobs import TOP_COUNTRIES_SQL
from loginlens.plans.sql import ASN_DETAILS_SQL, CLEAN_LOGINS_SQL, SESSIONS_SQL, SOURCES_SQL
from loginlens.session import job_folder
from loginlens.sources import (
    LOGIN_ATTEMPTS_SCHEMA, check_columns, export_single_csv,
    read_asn_registry, read_csv_folder, read_login_attempts, read_single_csv, table_path,
    write_csv_folder, write_spread,
)
from loginlens.sources.tables import (
    ASN_DETAILS_SCHEMA, CLASSIFICATION_SCHEMA, CSV_READ_OPTIONS, SESSION_SCHEMA, SOURCE_SCHEMA, cast_by_name,
)

SESSION_VIEW = "session"
PREVIEW_ROWS = 20
SPREAD_FILES = 10


# --- command-line jobs ------------------------------------------------------

def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


def run_health_check(spark: SparkSession, input_path: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Check the 16 login columns and their types, then return a preview of ``rows`` rows.

    A Parquet table is checked against its stored types.  A CSV file has no
    types, so only its header is checked; it is then read with the declared
    types.
    """
    if _is_csv(input_path):
        table = read_login_attempts(spark, input_path, "csv")
    else:
        table = spark.read.parquet(input_path)
    check_columns(table, LOGIN_ATTEMPTS_SCHEMA)
    return table.select(*LOGIN_ATTEMPTS_SCHEMA.names).limit(rows)


def run_repartition(spark: SparkSession, n: int, input_path: str, output_path: str,
                    fmt: str = "parquet") -> None:
    """Spread a table over ``n`` files with no key, replacing ``output_path``.

    Every column is copied as stored (CSV input as text).
    """
    if _is_csv(input_path):
        source = spark.read.options(**CSV_READ_OPTIONS).csv(input_path)
    else:
        source = spark.read.parquet(input_path)
    write_spread(source, output_path, n, fmt)


def run_normalize_session(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write the sessions folder (CSV with a header) and register view ``session``."""
    sessions = normalize.normalize_session(
        staging.clean_logins(read_login_attempts(spark, input_path)))
    sessions.createOrReplaceTempView(SESSION_VIEW)
    write_csv_folder(sessions, output_path)
    return sessions


def run_normalize_source(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    sources = normalize.normalize_source(
        staging.clean_logins(read_login_attempts(spark, input_path)))
    write_csv_folder(sources, output_path)
    return sources


def run_normalize_asn(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    details = normalize.normalize_asn(read_asn_registry(spark, input_path))
    write_csv_folder(details, output_path)
    return details


def run_ml_preprocess(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    rows = normalize.ml_preprocess(staging.clean_logins(read_login_attempts(spark, input_path)))
    write_csv_folder(rows, output_path)
    return rows


def run_validate_logins(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Split logins into ``status=valid`` and ``status=<first missing column>`` folders.

    One scan and one write: the status is a partition column, so the valid
    folder holds the input rows unchanged and every quarantine folder is
    named by its reason.
    """
    marked = staging.mark_invalid(read_login_attempts(spark, input_path))
    (marked.withColumn("status", F.coalesce("reason", F.lit("valid"))).drop("reason")
     .write.mode("overwrite").partitionBy("status").parquet(output_path))


def _read_validated(spark: SparkSession, output_path: str) -> DataFrame:
    """All rows of a ``run_validate_logins`` folder, which has no files for an empty table."""
    schema = T.StructType([*LOGIN_ATTEMPTS_SCHEMA, T.StructField("status", T.StringType())])
    return spark.read.schema(schema).parquet(output_path)


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """Quarantined rows of a ``run_validate_logins`` folder: ``login_id`` and ``reason``."""
    return (_read_validated(spark, output_path).where(F.col("status") != "valid")
            .select("login_id", F.col("status").alias("reason")))


def read_valid(spark: SparkSession, output_path: str) -> DataFrame:
    """Valid rows of a ``run_validate_logins`` folder."""
    return _read_validated(spark, output_path).where(F.col("status") == "valid").drop("status")


# --- jobs over a folder of raw tables ---------------------------------------

def read_logins_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw logins with their declared types and every string cleaned."""
    return inputs.logins(spark, folder)


def health_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the login columns and types and preview 20 rows."""
    return run_health_check(spark, table_path(folder, inputs.LOGINS_TABLE))


def validate_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined logins (login_id, first missing required column); valid rows are written too."""
    out = job_folder(spark, "validate_logins")
    run_validate_logins(spark, table_path(folder, inputs.LOGINS_TABLE), out)
    return read_quarantine(spark, out)


def dedupe_logins(spark: SparkSession, folder: str) -> DataFrame:
    """One row per login_id, repeated deliveries dropped."""
    return staging.dedupe_logins(inputs.raw_logins(spark, folder).repartition("login_id"))


def sample_logins(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable Bernoulli sample of about 1% of the logins."""
    rows = spark.read.parquet(table_path(folder, inputs.LOGINS_TABLE))
    placed = rows.select("*", F.col("_metadata.file_name").alias("_file"),
                         F.col("_metadata.row_index").alias("_row"))
    return cast_by_name(staging.sample_rows(placed, ("_file", "_row")), LOGIN_ATTEMPTS_SCHEMA)


def export_logins_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned logins as CSV with headers and return them read back."""
    out = job_folder(spark, "export_logins_csv")
    write_csv_folder(inputs.logins(spark, folder), out)
    return read_csv_folder(spark, out, LOGIN_ATTEMPTS_SCHEMA)


REPORT_FILE_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("login_count", T.LongType()),
    T.StructField("percentage", T.DoubleType()),
])


def export_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the top-countries report as one ordered CSV file and return its lines."""
    out = job_folder(spark, "export_report_csv")
    report = session_reports.top_countries(inputs.sessions(spark, folder))
    path = export_single_csv(report, out, "top_countries")
    return read_single_csv(spark, path, REPORT_FILE_SCHEMA)


def sessions_sql_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register the sessions as SQL view ``session`` and select them back through SQL."""
    inputs.sessions(spark, folder).createOrReplaceTempView(SESSION_VIEW)
    return spark.sql(f"SELECT * FROM {SESSION_VIEW}")


def repartition_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the raw logins into 10 files without a key and return the copy."""
    out = job_folder(spark, "repartition_logins")
    run_repartition(spark, SPREAD_FILES, table_path(folder, inputs.LOGINS_TABLE), out)
    return read_login_attempts(spark, out, "parquet")


def repartition_asn_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the raw registry into 10 files without a key and return the copy."""
    out = job_folder(spark, "repartition_asn_registry")
    run_repartition(spark, SPREAD_FILES, table_path(folder, inputs.REGISTRY_TABLE), out)
    return read_asn_registry(spark, out, "parquet")


def normalize_session(spark: SparkSession, folder: str) -> DataFrame:
    """Write the session rows as CSV and return them read back."""
    out = job_folder(spark, "sessions")
    run_normalize_session(spark, table_path(folder, inputs.LOGINS_TABLE), out)
    return read_csv_folder(spark, out, SESSION_SCHEMA)


def normalize_source(spark: SparkSession, folder: str) -> DataFrame:
    """Write the source rows as CSV and return them read back."""
    out = job_folder(spark, "sources")
    run_normalize_source(spark, table_path(folder, inputs.LOGINS_TABLE), out)
    return read_csv_folder(spark, out, SOURCE_SCHEMA)


def normalize_asn(spark: SparkSession, folder: str) -> DataFrame:
    """Write the parsed registry rows as CSV and return them read back."""
    out = job_folder(spark, "asn_details")
    run_normalize_asn(spark, table_path(folder, inputs.REGISTRY_TABLE), out)
    return read_csv_folder(spark, out, ASN_DETAILS_SCHEMA)


def ml_preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Write the classification rows as CSV and return them read back."""
    out = job_folder(spark, "classification")
    run_ml_preprocess(spark, table_path(folder, inputs.LOGINS_TABLE), out)
    return read_csv_folder(spark, out, CLASSIFICATION_SCHEMA)


READ_LOGINS_TYPED_SQL = CLEAN_LOGINS_SQL
EXPORT_LOGINS_CSV_SQL = CLEAN_LOGINS_SQL
SESSIONS_SQL_VIEW_SQL = SESSIONS_SQL
NORMALIZE_SESSION_SQL = SESSIONS_SQL
NORMALIZE_SOURCE_SQL = SOURCES_SQL
NORMALIZE_ASN_SQL = ASN_DETAILS_SQL
REPARTITION_LOGINS_SQL = "SELECT * FROM login_attempts"
REPARTITION_ASN_REGISTRY_SQL = "SELECT * FROM asn_registry"
DEDUPE_LOGINS_SQL = "SELECT DISTINCT * FROM login_attempts"

ML_PREPROCESS_SQL = f"""
SELECT login_id, coalesce(country, 'unknown') AS country, asn,
       coalesce(device_type, 'unknown') AS device_type,
       login_successful, is_attack_ip, is_account_takeover
FROM ({CLEAN_LOGINS_SQL}) l
"""

VALIDATE_LOGINS_SQL = """
SELECT login_id,
       CASE WHEN login_ts IS NULL THEN 'login_ts' WHEN asn IS NULL THEN 'asn'
            WHEN login_successful IS NULL THEN 'login_successful'
            WHEN is_attack_ip IS NULL THEN 'is_attack_ip' ELSE 'is_account_takeover' END AS reason
FROM login_attempts
WHERE login_ts IS NULL OR asn IS NULL OR login_successful IS NULL OR is_attack_ip IS NULL
   OR is_account_takeover IS NULL
"""

# The exported top-countries file, numbered in report order.
EXPORT_REPORT_CSV_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY login_count DESC, country NULLS LAST) AS INT) AS line_no,
       country, login_count, percentage
FROM ({TOP_COUNTRIES_SQL}) t
"""
