"""Streaming jobs run over a folder of raw tables until caught up.

Each job streams the folder's table file, keeps its checkpoint and output in
a new folder under the shared checkpoint folder, processes everything
available, and returns the current result read from its output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loginlens.plans import inputs
from loginlens.plans import network_jobs as _network, session_jobs as _session
from loginlens.plans import staging_jobs as _staging, word_jobs as _words
from loginlens.plans.model_jobs import fit_compact
from loginlens.session import job_folder
from loginlens.sources import table_path
from loginlens.streaming import jobs as streams


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = job_folder(spark, name)
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def _logins(folder: str) -> str:
    return table_path(folder, inputs.LOGINS_TABLE)


def _registry(folder: str) -> str:
    return table_path(folder, inputs.REGISTRY_TABLE)


def stream_logins_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute success counts kept up to date as logins stream in."""
    out, ckpt = _paths(spark, "stream_logins_per_minute")
    streams.run_to_end(streams.start_logins_per_minute(spark, _logins(folder), out, ckpt))
    return streams.logins_per_minute_result(spark, out)


def stream_logins_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day success counts kept up to date as logins stream in."""
    out, ckpt = _paths(spark, "stream_logins_per_day")
    streams.run_to_end(streams.start_logins_per_day(spark, _logins(folder), out, ckpt))
    return streams.logins_per_day_result(spark, out)


def stream_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest countries, republished after every micro-batch."""
    out, ckpt = _paths(spark, "stream_top_countries")
    streams.run_to_end(streams.start_top_countries(spark, _logins(folder), out, ckpt))
    return streams.top_countries_result(spark, out)


def stream_top_orgs_by_attacks(spark: SparkSession, folder: str) -> DataFrame:
    """The five organisations with most attack logins, republished after every micro-batch."""
    out, ckpt = _paths(spark, "stream_top_orgs_by_attacks")
    streams.run_to_end(streams.start_top_orgs_by_attacks(
        spark, _logins(folder), _registry(folder), out, ckpt))
    return streams.top_orgs_by_attacks_result(spark, out)


def stream_takeovers_by_os(spark: SparkSession, folder: str) -> DataFrame:
    """Takeover counts per OS name kept up to date as logins stream in."""
    out, ckpt = _paths(spark, "stream_takeovers_by_os")
    streams.run_to_end(streams.start_takeovers_by_os(
        spark, _logins(folder), _registry(folder), out, ckpt))
    return streams.takeovers_by_os_result(spark, out)


def stream_attacks_by_os(spark: SparkSession, folder: str) -> DataFrame:
    """Attack-login counts per OS name kept up to date as logins stream in."""
    out, ckpt = _paths(spark, "stream_attacks_by_os")
    streams.run_to_end(streams.start_attacks_by_os(
        spark, _logins(folder), _registry(folder), out, ckpt))
    return streams.attacks_by_os_result(spark, out)


def stream_hourly_org_attacks(spark: SparkSession, folder: str) -> DataFrame:
    """Attack logins per organisation and event-time hour, written once a window closes."""
    out, ckpt = _paths(spark, "stream_hourly_org_attacks")
    streams.run_to_end(streams.start_hourly_org_attacks(
        spark, _logins(folder), _registry(folder), out, ckpt))
    return streams.hourly_org_attacks_result(spark, out)


def stream_normalize_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Session rows appended as logins stream in, each delivery once."""
    out, ckpt = _paths(spark, "stream_normalize_sessions")
    streams.run_to_end(streams.start_normalize_sessions(spark, _logins(folder), out, ckpt))
    return spark.read.parquet(out)


def stream_dedupe_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Each login_id passed on once as logins stream in."""
    out, ckpt = _paths(spark, "stream_dedupe_logins")
    streams.run_to_end(streams.start_dedupe_logins(spark, _logins(folder), out, ckpt))
    return spark.read.parquet(out)


def success_after_failures_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Successful logins with the account's failed logins of the hour before, as they stream in."""
    out, ckpt = _paths(spark, "success_after_failures_stream")
    streams.run_to_end(streams.start_success_after_failures(spark, _logins(folder), out, ckpt))
    return spark.read.parquet(out)


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts kept up to date as text lines stream in."""
    out, ckpt = _paths(spark, "stream_word_count")
    streams.run_to_end(streams.start_word_count(
        spark, table_path(folder, inputs.TEXT_TABLE), out, ckpt))
    return streams.word_count_result(spark, out)


def stream_takeover_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the takeover model on the table, save it, then score the logins as a stream."""
    base = job_folder(spark, "stream_takeover_scoring")
    model_path = os.path.join(base, "model")
    fitted, compact = fit_compact(inputs.classification(spark, folder))
    compact.unpersist()
    fitted.write().overwrite().save(model_path)
    out, ckpt = os.path.join(base, "output"), os.path.join(base, "checkpoint")
    streams.run_to_end(streams.start_takeover_scoring(spark, _logins(folder), model_path, out, ckpt))
    return spark.read.parquet(out)


# After a stream has caught up, its result equals the batch job's over the
# whole table, so the batch statements state its expected result.

STREAM_LOGINS_PER_MINUTE_SQL = _session.LOGINS_PER_MINUTE_SQL
STREAM_LOGINS_PER_DAY_SQL = _session.LOGINS_PER_DAY_SQL
STREAM_TOP_COUNTRIES_SQL = _session.TOP_COUNTRIES_SQL
STREAM_TOP_ORGS_BY_ATTACKS_SQL = _network.TOP_ORGS_BY_ATTACKS_SQL
STREAM_TAKEOVERS_BY_OS_SQL = _network.TAKEOVERS_BY_OS_SQL
STREAM_ATTACKS_BY_OS_SQL = _network.ATTACKS_BY_OS_SQL
STREAM_NORMALIZE_SESSIONS_SQL = _staging.NORMALIZE_SESSION_SQL
STREAM_DEDUPE_LOGINS_SQL = _staging.DEDUPE_LOGINS_SQL
STREAM_WORD_COUNT_SQL = _words.WORD_COUNT_SQL

# All pairs of the whole table.
SUCCESS_AFTER_FAILURES_SQL = """
SELECT DISTINCT s.login_id, s.user_id, s.login_ts, s.ip_address, f.login_id AS failed_login_id,
       f.login_ts AS failed_login_ts, f.ip_address AS failed_ip_address
FROM login_attempts s JOIN login_attempts f ON s.user_id = f.user_id AND s.login_successful AND NOT f.login_successful
     AND f.login_ts < s.login_ts AND f.login_ts >= s.login_ts - INTERVAL 1 HOUR
"""
