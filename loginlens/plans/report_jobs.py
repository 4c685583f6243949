"""End-to-end runs: the four session reports, the five network reports, and the
whole flow from the two raw tables to intermediate tables, nine reports and the
model metrics.

Each run exports every report as one ordered CSV file under
``<output>/tables/`` and returns all reports as one long table: one row per
report cell that is not the report's first column, ``(report, row_key,
measure, value)``.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loginlens.operators import enrich, network_reports, normalize, session_reports, staging
from loginlens.plans import inputs, network_jobs, session_jobs
from loginlens.plans.model_jobs import takeover_report
from loginlens.session import job_folder
from loginlens.sources import (
    export_single_csv, read_asn_registry, read_login_attempts, read_single_csv, table_path,
    write_csv_folder,
)
from loginlens.sources.tables import format_of

SESSION_REPORTS = ("logins_per_minute", "logins_per_day", "top_countries", "device_usage_by_hour")
NETWORK_REPORTS = ("top_orgs_by_logins", "top_orgs_by_attacks", "top_orgs_by_takeovers",
                   "takeovers_by_os", "attacks_by_os")


def _long(report: str, table: DataFrame, value_type: str) -> DataFrame:
    """``report, row_key, measure, value`` cells of a report table."""
    first, *measures = table.columns
    cells = table.select(F.col(first).cast("string").alias("row_key"),
                         *[F.col(m).cast(value_type).alias(m) for m in measures])
    return (cells.unpivot("row_key", measures, "measure", "value")
            .select(F.lit(report).alias("report"), "row_key", "measure", "value"))


def _export_all(reports: dict[str, DataFrame], output: str, concurrent_jobs: int = 4) -> dict[str, str]:
    """Export every report as its own file; the small export jobs run side by side."""
    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        futures = {name: pool.submit(export_single_csv, df, output, name)
                   for name, df in reports.items()}
        return {name: future.result() for name, future in futures.items()}


def _read_exported(spark: SparkSession, files: dict[str, str], schemas: dict[str, T.StructType],
                   value_type: str) -> DataFrame:
    """The cells of every exported report file, read back from the files themselves."""
    parts = [_long(name, read_single_csv(spark, path, schemas[name]).drop("line_no"), value_type)
             for name, path in files.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def session_report_tables(sessions: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The four finished session reports over one aggregation of ``sessions``
    (session rows or cleaned logins).

    The grouping-set counts are small (one row per minute, day, country and
    hour) and are kept in memory while the four reports are written.
    """
    counts = session_reports.session_report_counts(sessions).persist()
    return counts, session_reports.session_reports_from_counts(counts)


def network_report_tables(sources: DataFrame, named: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The five network reports over one join of per-ASN, per-OS activity to the registry."""
    activity = enrich.org_activity(sources, named, ("os_name",)).persist()
    return activity, {
        "top_orgs_by_logins": network_reports.top_orgs_by_logins(activity),
        "top_orgs_by_attacks": network_reports.top_orgs_by_attacks(activity),
        "top_orgs_by_takeovers": network_reports.top_orgs_by_takeovers(activity),
        "takeovers_by_os": network_reports.takeovers_by_os(activity),
        "attacks_by_os": network_reports.attacks_by_os(activity),
    }


def _schemas(reports: dict[str, DataFrame]) -> dict[str, T.StructType]:
    return {name: df.schema for name, df in reports.items()}


def run_session_reports(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Command-line job: raw logins in, four report files out."""
    logins = staging.clean_logins(read_login_attempts(spark, input_path))
    return _session_reports_to(logins, output_path)


def _session_reports_to(sessions: DataFrame, output_path: str) -> DataFrame:
    counts, reports = session_report_tables(sessions)
    try:
        files = _export_all(reports, output_path)
    finally:
        counts.unpersist()
    return _read_exported(sessions.sparkSession, files, _schemas(reports), "double")


def run_network_reports(spark: SparkSession, source_path: str, asn_path: str,
                        output_path: str) -> DataFrame:
    """Command-line job: raw logins and registry in, five report files out."""
    sources = normalize.normalize_source(
        staging.clean_logins(read_login_attempts(spark, source_path)))
    named = normalize.named_asn_details(normalize.normalize_asn(read_asn_registry(spark, asn_path)))
    return _network_reports_to(sources, named, output_path)


def _network_reports_to(sources: DataFrame, named: DataFrame, output_path: str) -> DataFrame:
    activity, reports = network_report_tables(sources, named)
    try:
        files = _export_all(reports, output_path)
    finally:
        activity.unpersist()
    return _read_exported(sources.sparkSession, files, _schemas(reports), "bigint")


def _columnar(rows: DataFrame, path: str) -> DataFrame:
    """The rows read from ``path``; those of a CSV file are copied to Parquet first and read from there."""
    if format_of(path) != "csv":
        return rows
    copy = job_folder(rows.sparkSession, "columnar_input")
    rows.write.parquet(copy)
    return rows.sparkSession.read.schema(rows.schema).parquet(copy)


def run_full(spark: SparkSession, logins_path: str, asn_path: str, output_path: str,
             write_intermediates: bool = True, concurrent_jobs: int = 4,
             intermediate_format: str = "csv") -> DataFrame:
    """Both raw tables to the intermediate tables, nine report files and the model metrics.

    Intermediate tables go to ``<output>/sessions``, ``sources``, ``asn_details``
    and ``classification`` as CSV folders with headers, or as Parquet with
    ``intermediate_format="parquet"`` (columnar and typed, the better choice
    for large inputs).  Returns the nine reports' cells followed by the
    metrics (report ``takeover_model``).

    The parts do not depend on each other, so up to ``concurrent_jobs`` of
    them are submitted at once from separate threads; Spark schedules their
    tasks side by side, which keeps the cluster busy while any one part is
    in a narrow stage.  Each part reads the logins, so those in a CSV file are
    parsed once, into Parquet.
    """
    logins = staging.clean_logins(_columnar(read_login_attempts(spark, logins_path), logins_path))
    sessions = normalize.normalize_session(logins)
    sources = normalize.normalize_source(logins)
    details = normalize.normalize_asn(read_asn_registry(spark, asn_path))
    classification = normalize.ml_preprocess(logins)

    def write(name, table):
        target = os.path.join(output_path, name)
        if intermediate_format == "parquet":
            return lambda: table.write.mode("overwrite").parquet(target)
        return lambda: write_csv_folder(table, target)

    def metric_cells():
        metrics = takeover_report(classification)
        return _long("takeover_model", metrics.select(F.lit(None).cast("string").alias("row"),
                                                      *metrics.columns), "double")

    parts = {
        "session": lambda: _session_reports_to(logins, output_path),
        "network": lambda: _network_reports_to(sources, normalize.named_asn_details(details),
                                               output_path),
        "model": metric_cells,
    }
    if write_intermediates:
        for name, table in (("sessions", sessions), ("sources", sources),
                            ("asn_details", details), ("classification", classification)):
            parts[name] = write(name, table)
    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        futures = {name: pool.submit(part) for name, part in parts.items()}
        done = {name: future.result() for name, future in futures.items()}
    return (done["session"]
            .unionByName(done["network"].withColumn("value", F.col("value").cast("double")))
            .unionByName(done["model"]))


def session_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four session reports, export them, and return their cells."""
    return run_session_reports(spark, table_path(folder, inputs.LOGINS_TABLE),
                               job_folder(spark, "session_reports"))


def network_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the five network reports, export them, and return their cells."""
    return run_network_reports(spark, table_path(folder, inputs.LOGINS_TABLE),
                               table_path(folder, inputs.REGISTRY_TABLE),
                               job_folder(spark, "network_reports"))


def risk_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run everything from the two raw tables and return all report cells and metrics."""
    return run_full(spark, table_path(folder, inputs.LOGINS_TABLE),
                    table_path(folder, inputs.REGISTRY_TABLE), job_folder(spark, "risk_full_run"))


def _cells_sql(report: str, sql: str, key: str, measures: tuple[str, ...], value_type: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{report}' AS report, CAST({key} AS VARCHAR) AS row_key, '{m}' AS measure, "
        f"CAST({m} AS {value_type}) AS value FROM ({sql}) r" for m in measures)


def _session_reports_sql() -> str:
    s = session_jobs
    parts = [
        _cells_sql("logins_per_minute", s.LOGINS_PER_MINUTE_SQL, "minute_of_day",
                   ("successful", "unsuccessful"), "DOUBLE"),
        _cells_sql("logins_per_day", s.LOGINS_PER_DAY_SQL, "day_of_year",
                   ("successful", "unsuccessful"), "DOUBLE"),
        _cells_sql("top_countries", s.TOP_COUNTRIES_SQL, "country",
                   ("login_count", "percentage"), "DOUBLE"),
        _cells_sql("device_usage_by_hour", s.DEVICE_USAGE_BY_HOUR_SQL, "hour_of_day",
                   ("mobile", "desktop", "tablet"), "DOUBLE"),
    ]
    return "\nUNION ALL\n".join(parts)


def _network_reports_sql() -> str:
    n = network_jobs
    parts = [
        _cells_sql("top_orgs_by_logins", n.TOP_ORGS_BY_LOGINS_SQL, "name", ("logins",), "BIGINT"),
        _cells_sql("top_orgs_by_attacks", n.TOP_ORGS_BY_ATTACKS_SQL, "name",
                   ("total_logins", "attack_logins", "normal_logins"), "BIGINT"),
        _cells_sql("top_orgs_by_takeovers", n.TOP_ORGS_BY_TAKEOVERS_SQL, "name",
                   ("takeover_count",), "BIGINT"),
        _cells_sql("takeovers_by_os", n.TAKEOVERS_BY_OS_SQL, "os_name", ("takeover_count",), "BIGINT"),
        _cells_sql("attacks_by_os", n.ATTACKS_BY_OS_SQL, "os_name", ("attack_ip_count",), "BIGINT"),
    ]
    return "\nUNION ALL\n".join(parts)


# Every cell of the four session reports, and of the five network reports.
SESSION_REPORTS_SQL = _session_reports_sql()
NETWORK_REPORTS_SQL = _network_reports_sql()
