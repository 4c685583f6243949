"""Session and login-level reports over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginlens.operators import session_reports as reports
from loginlens.operators import sketches
from loginlens.plans import inputs
from loginlens.plans.sql import CLEAN_LOGINS_SQL, SESSIONS_SQL


def logins_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Successful and failed logins per minute of the day (zero cells null), null minute first."""
    return reports.logins_per_minute(inputs.logins(spark, folder))


def logins_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Successful and failed logins per day of the year, years merged, missing times as day 0."""
    return reports.logins_per_day(inputs.logins(spark, folder))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten countries with most logins and each one's share of those ten."""
    return reports.top_countries(inputs.logins(spark, folder))


def device_usage_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mobile, desktop and tablet logins per hour of the day, zero-filled."""
    return reports.device_usage_by_hour(inputs.logins(spark, folder))


def logins_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Successful and failed logins per calendar date, years kept apart."""
    return reports.logins_per_date(inputs.logins(spark, folder))


def country_share_of_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every country's logins and its percentage of all logins."""
    return reports.country_share_of_all(inputs.logins(spark, folder))


def takeover_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Logins, confirmed takeovers and takeover rate per country."""
    return reports.takeover_rate_by_country(inputs.logins(spark, folder))


def attack_breakdown_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """All, attack-address and other logins per country."""
    return reports.attack_breakdown_by_country(inputs.logins(spark, folder))


def logins_by_country_device(spark: SparkSession, folder: str) -> DataFrame:
    """Logins per (country, device type) pair."""
    return reports.logins_by_country_device(inputs.logins(spark, folder))


def hourly_attack_share(spark: SparkSession, folder: str) -> DataFrame:
    """Logins, attack-address logins and their share per hour of the day."""
    return reports.hourly_attack_share(inputs.raw_logins(spark, folder))


def users_with_most_failures(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts with most failed logins, with their successful logins."""
    return reports.users_with_most_failures(inputs.raw_logins(spark, folder))


def approx_distinct_users_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct accounts per country, from mergeable HLL sketches."""
    return sketches.approx_distinct(inputs.logins(spark, folder), "country", "user_id",
                                    "users_estimate")


def approx_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest countries and their estimated counts, in one bounded-memory pass."""
    return sketches.approx_top_values(inputs.logins(spark, folder), "country", 10,
                                      alias="login_count_estimate")


def failure_bursts_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts with most failed logins within one clock hour, with that
    hour and their total failures: bursts point at password guessing against
    one account even when its total looks ordinary."""
    return reports.failure_bursts_by_account(inputs.raw_logins(spark, folder))


# Round-trip quantiles reported per country.
ROUND_TRIP_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def round_trip_percentiles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: logins, logins with a measured round-trip time, and its
    estimated 50th, 90th and 99th percentiles.  Round-trip times far from a
    country's usual ones point at proxies and anonymising networks."""
    quantiles = sketches.approx_quantiles(inputs.logins(spark, folder), "country",
                                          "round_trip_ms", ROUND_TRIP_QUANTILES)
    return quantiles.withColumnRenamed("rows", "logins").withColumnRenamed(
        "measured", "measured_logins")


LOGINS_PER_MINUTE_SQL = f"""
SELECT CAST(CAST(substr(login_time, 1, 2) AS INT) * 60 + CAST(substr(login_time, 4, 2) AS INT) AS INT)
         AS minute_of_day,
       nullif(count(*) FILTER (WHERE login_successful), 0) AS successful,
       nullif(count(*) FILTER (WHERE NOT login_successful), 0) AS unsuccessful
FROM ({SESSIONS_SQL}) s GROUP BY 1
"""

LOGINS_PER_DAY_SQL = f"""
SELECT CAST(coalesce(dayofyear(login_date), 0) AS INT) AS day_of_year,
       count(*) FILTER (WHERE login_successful) AS successful,
       count(*) FILTER (WHERE NOT login_successful) AS unsuccessful
FROM ({SESSIONS_SQL}) s GROUP BY dayofyear(login_date)
"""

TOP_COUNTRIES_SQL = f"""
SELECT country, login_count, login_count / sum(login_count) OVER () * 100 AS percentage
FROM (SELECT country, count(*) AS login_count FROM ({SESSIONS_SQL}) s GROUP BY 1
      ORDER BY 2 DESC, country NULLS LAST LIMIT 10) t
"""

DEVICE_USAGE_BY_HOUR_SQL = f"""
SELECT CAST(coalesce(CAST(substr(login_time, 1, 2) AS INT), 0) AS INT) AS hour_of_day,
       count(*) FILTER (WHERE device_type = 'mobile') AS mobile,
       count(*) FILTER (WHERE device_type = 'desktop') AS desktop,
       count(*) FILTER (WHERE device_type = 'tablet') AS tablet
FROM ({SESSIONS_SQL}) s GROUP BY substr(login_time, 1, 2)
"""

LOGINS_PER_DATE_SQL = f"""
SELECT login_date, count(*) FILTER (WHERE login_successful) AS successful,
       count(*) FILTER (WHERE NOT login_successful) AS unsuccessful
FROM ({SESSIONS_SQL}) s GROUP BY 1
"""

COUNTRY_SHARE_OF_ALL_SQL = f"""
SELECT country, count(*) AS login_count,
       count(*) / sum(count(*)) OVER () * 100 AS percentage
FROM ({CLEAN_LOGINS_SQL}) l GROUP BY 1
"""

TAKEOVER_RATE_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS logins, count(*) FILTER (WHERE is_account_takeover) AS takeovers,
       (count(*) FILTER (WHERE is_account_takeover)) / count(*) AS takeover_rate
FROM ({CLEAN_LOGINS_SQL}) l GROUP BY 1
"""

ATTACK_BREAKDOWN_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS total_logins, count(*) FILTER (WHERE is_attack_ip) AS attack_logins,
       count(*) FILTER (WHERE is_attack_ip IS NOT TRUE) AS other_logins
FROM ({CLEAN_LOGINS_SQL}) l GROUP BY 1
"""

LOGINS_BY_COUNTRY_DEVICE_SQL = f"""
SELECT country, device_type, count(*) AS logins FROM ({CLEAN_LOGINS_SQL}) l GROUP BY 1, 2
"""

HOURLY_ATTACK_SHARE_SQL = """
SELECT CAST(hour(login_ts) AS INT) AS hour_of_day, count(*) AS logins,
       count(*) FILTER (WHERE is_attack_ip) AS attack_logins,
       (count(*) FILTER (WHERE is_attack_ip)) / count(*) AS attack_share
FROM login_attempts WHERE login_ts IS NOT NULL GROUP BY 1
"""

USERS_WITH_MOST_FAILURES_SQL = """
SELECT user_id, count(*) FILTER (WHERE NOT login_successful) AS failed_logins,
       count(*) FILTER (WHERE login_successful) AS successful_logins
FROM login_attempts GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

FAILURE_BURSTS_BY_ACCOUNT_SQL = """
WITH per_hour AS (
  SELECT user_id, date_trunc('hour', login_ts) AS hour_start, count(*) AS failed
  FROM login_attempts WHERE NOT login_successful GROUP BY 1, 2),
totals AS (SELECT user_id, CAST(sum(failed) AS BIGINT) AS failed_logins FROM per_hour GROUP BY 1),
worst AS (
  SELECT user_id, hour_start, failed,
         row_number() OVER (PARTITION BY user_id ORDER BY failed DESC, hour_start) AS pick
  FROM per_hour WHERE hour_start IS NOT NULL)
SELECT t.user_id, w.hour_start AS burst_hour, coalesce(w.failed, 0) AS failed_in_hour,
       t.failed_logins
FROM totals t LEFT JOIN worst w ON w.user_id = t.user_id AND w.pick = 1
ORDER BY failed_in_hour DESC, t.user_id LIMIT 10
"""
