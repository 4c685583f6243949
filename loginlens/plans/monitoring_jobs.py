"""Jobs that watch the model, the networks and the accounts over time, over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginlens.operators import monitoring, normalize
from loginlens.plans import inputs
from loginlens.session import job_folder


def _classification_by_month(spark: SparkSession, folder: str) -> DataFrame:
    logins = inputs.logins(spark, folder).withColumn("month", monitoring.month_of())
    return normalize.ml_preprocess(logins, "month")


def takeover_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """For each month, how well the model of all earlier months ranks its logins."""
    return monitoring.monthly_backtest(_classification_by_month(spark, folder))


def takeover_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """For each month, how far each model input has moved from the earlier months."""
    return monitoring.feature_drift(_classification_by_month(spark, folder))


def failure_rate_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a network's logins failed far more often than usual."""
    return monitoring.failure_rate_anomalies(inputs.raw_logins(spark, folder))


def attack_address_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The address ranges that attacks come from, each as narrow as the attacks allow."""
    return monitoring.attack_address_ranges(inputs.raw_logins(spark, folder))


def login_sketches_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Active accounts on each date and in the 7 and 30 days up to it, from one stored summary a day."""
    path = job_folder(spark, "daily_accounts")
    add_daily_accounts(inputs.raw_logins(spark, folder), path)
    return monitoring.rolling_accounts(spark.read.parquet(path))


def add_daily_accounts(logins: DataFrame, path: str, stored: str | None = None) -> None:
    """Write the daily summaries of ``logins`` to ``path``, merged with those ``stored`` before.

    Only the new logins are read.  They may be of any date, and late ones
    join the summary of their day.
    """
    summaries = monitoring.daily_accounts(logins)
    if stored:
        summaries = monitoring.merge_daily(logins.sparkSession.read.parquet(stored), summaries)
    summaries.write.parquet(path)


_CLASSIFIED_SQL = """
SELECT CAST(date_trunc('month', login_ts) AS DATE) AS month, coalesce(nullif(trim(country), ''), 'unknown') AS country,
       asn, coalesce(nullif(trim(device_type), ''), 'unknown') AS device_type, login_successful, is_attack_ip
FROM login_attempts WHERE login_ts IS NOT NULL
"""

# Every value of every input in every month but the first, with its share in the month and before.
TAKEOVER_FEATURE_DRIFT_SQL = f"""
WITH v AS (
    {" UNION ALL ".join(f"SELECT month, '{c}' AS feature, CAST({c} AS VARCHAR) AS value FROM ({_CLASSIFIED_SQL}) c" for c in monitoring.MODEL_INPUTS)}),
months AS (SELECT DISTINCT month FROM v WHERE month > (SELECT min(month) FROM v)),
counts AS (
    SELECT m.month, feature, value, count(*) FILTER (WHERE v.month = m.month) AS n,
           count(*) FILTER (WHERE v.month < m.month) AS n_before
    FROM months m JOIN v ON v.month <= m.month GROUP BY ALL),
shares AS (
    SELECT month, feature, n / sum(n) OVER w AS p, n_before / sum(n_before) OVER w AS q
    FROM counts WINDOW w AS (PARTITION BY month, feature))
SELECT month, feature, sum(abs(p - q)) / 2 AS drift, coalesce(sum(p) FILTER (WHERE q = 0), 0) AS new_share
FROM shares GROUP BY ALL
"""

# Every busy hour joined to the same hour of the eight weeks before.
FAILURE_RATE_ANOMALIES_SQL = """
WITH h AS (
    SELECT asn, date_trunc('hour', login_ts) AS hour_start, count(*) AS logins,
           count(*) FILTER (WHERE NOT login_successful) AS failed_logins, failed_logins / logins AS failure_rate
    FROM (SELECT DISTINCT login_id, asn, login_ts, login_successful FROM login_attempts WHERE login_ts IS NOT NULL) l
    GROUP BY ALL),
b AS (
    SELECT h.*, p.failure_rate AS rate FROM h JOIN h p ON p.asn = h.asn AND h.failed_logins >= 5
    JOIN range(1, 9) w(k) ON p.hour_start = h.hour_start - to_days(CAST(7 * k AS INT))),
m AS (SELECT *, median(rate) OVER (PARTITION BY asn, hour_start) AS usual_rate FROM b)
SELECT asn, hour_start, logins, failed_logins, failure_rate, usual_rate, median(abs(rate - usual_rate)) AS usual_deviation
FROM m GROUP BY ALL HAVING count(*) >= 4 AND failure_rate > usual_rate + 3 * 1.4826 * usual_deviation
"""
