"""Logins against their account's history, over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginlens.operators import account_history as history
from loginlens.operators import campaigns
from loginlens.plans import inputs
from loginlens.plans.sql import CLEAN_LOGINS_SQL
from loginlens.session import job_folder


def login_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual every login's place, network and device are for its account."""
    rows = history.login_traits(inputs.logins(spark, folder))
    return history.risk_scores(rows).drop("is_account_takeover")


def risk_threshold_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Harmless logins that a check from each risk on would bother, and takeovers that it would catch."""
    rows = history.login_traits(inputs.logins(spark, folder))
    return history.threshold_tradeoff(history.risk_scores(rows))


def takeover_lead_up(spark: SparkSession, folder: str) -> DataFrame:
    """Failed logins in the day before each takeover, and the account's last undisputed login."""
    return history.takeover_lead_up(inputs.raw_logins(spark, folder))


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Successive successful logins of an account from two countries within an hour."""
    return history.impossible_travel(inputs.raw_logins(spark, folder))


def account_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's logins in sessions that end after 30 minutes without a login."""
    return history.activity_sessions(inputs.raw_logins(spark, folder))


def takeover_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Takeovers that share accounts or addresses within days, one row for each group of them.

    Every takeover is first written with its campaign, for the investigation of single cases.
    """
    path = job_folder(spark, "takeover_campaigns")
    campaigns.campaign_members(inputs.raw_logins(spark, folder)).write.parquet(path)
    return campaigns.takeover_campaigns(spark.read.parquet(path))


# Each login once, with the traits that risk scores compare.
LOGIN_TRAITS_SQL = f"""
SELECT DISTINCT login_id, user_id, login_ts, login_successful, is_account_takeover, upper(country) AS country, asn,
       device_type, regexp_replace(browser, '\\s\\d.*', '', 's') AS browser_name,
       regexp_replace(os, '\\s\\d.*', '', 's') AS os_name
FROM ({CLEAN_LOGINS_SQL}) l
"""

# Every login joined to all earlier successful logins of its account.
LOGIN_RISK_SQL = f"""
WITH t AS ({LOGIN_TRAITS_SQL}),
shares AS (
    {" UNION ALL ".join(f"SELECT '{c}' AS trait, CAST({c} AS VARCHAR) AS value, count(*) / (SELECT count(*) FROM t) AS g FROM t GROUP BY 2" for c in history.TRAITS)}),
counts AS (
    SELECT a.login_id, any_value(a.user_id) AS user_id, any_value(a.is_account_takeover) AS is_account_takeover,
           {", ".join(f"CAST(any_value(a.{c}) AS VARCHAR) AS {c}, count(b.login_id) FILTER (WHERE b.{c} IS NOT DISTINCT FROM a.{c}) AS {c}_n" for c in history.TRAITS)},
           count(b.login_id) AS n
    FROM t a LEFT JOIN t b ON b.user_id = a.user_id AND b.login_successful AND b.login_ts < a.login_ts
    GROUP BY a.login_id)
SELECT login_id, user_id, n AS history_logins,
       {" + ".join(f"ln({c}_s.g * (n + 1) / ({c}_n + {c}_s.g))" for c in history.TRAITS)} AS risk,
       is_account_takeover
FROM counts {" ".join(f"JOIN shares {c}_s ON {c}_s.trait = '{c}' AND {c}_s.value IS NOT DISTINCT FROM {c}" for c in history.TRAITS)}
"""

LOGIN_RISK_SCORES_SQL = f"SELECT login_id, user_id, history_logins, risk FROM ({LOGIN_RISK_SQL}) r"

RISK_THRESHOLD_TRADEOFF_SQL = f"""
WITH r AS ({LOGIN_RISK_SQL}),
steps AS (SELECT unnest(range(CAST(floor(min(risk)) AS BIGINT), CAST(floor(max(risk)) AS BIGINT) + 1)) AS threshold FROM r)
SELECT CAST(threshold AS INT) AS threshold,
       count(*) FILTER (WHERE risk >= threshold AND NOT is_account_takeover) AS harmless_challenged,
       count(*) FILTER (WHERE risk >= threshold AND is_account_takeover) AS takeovers_caught,
       count(*) FILTER (WHERE risk >= threshold AND NOT is_account_takeover)
         / nullif(count(*) FILTER (WHERE NOT is_account_takeover), 0) AS harmless_share,
       count(*) FILTER (WHERE risk >= threshold AND is_account_takeover)
         / nullif(count(*) FILTER (WHERE is_account_takeover), 0) AS takeover_share
FROM steps, r GROUP BY threshold
"""

# Each login once, with its country in upper case.
PLACED_LOGINS_SQL = """
SELECT DISTINCT login_id, user_id, login_ts, ip_address, login_successful, is_account_takeover,
       upper(nullif(trim(country), '')) AS country
FROM login_attempts
"""

TAKEOVER_LEAD_UP_SQL = f"""
WITH l AS ({PLACED_LOGINS_SQL}),
failed AS (
    SELECT t.login_id, count(f.login_id) AS failed_before, count(DISTINCT f.ip_address) AS addresses_before
    FROM l t LEFT JOIN l f ON f.user_id = t.user_id AND NOT f.login_successful
         AND f.login_ts >= t.login_ts - INTERVAL 24 HOUR AND f.login_ts < t.login_ts
    WHERE t.is_account_takeover GROUP BY 1),
previous AS (
    SELECT t.login_id, max(row(p.login_ts, p.login_id, p.country)) FILTER (WHERE p.login_id IS NOT NULL) AS p
    FROM l t LEFT JOIN l p ON p.user_id = t.user_id AND p.login_successful AND NOT p.is_account_takeover
         AND p.login_ts < t.login_ts
    WHERE t.is_account_takeover GROUP BY 1)
SELECT l.login_id, user_id, login_ts, country, failed_before, addresses_before,
       p[2] AS previous_login_id, p[1] AS previous_login_ts, p[3] AS previous_country
FROM l JOIN failed USING (login_id) JOIN previous USING (login_id)
"""

IMPOSSIBLE_TRAVEL_SQL = f"""
SELECT login_id, user_id, login_ts, country, previous_login_id, previous_login_ts, previous_country
FROM (SELECT *, lag(login_id) OVER w AS previous_login_id, lag(login_ts) OVER w AS previous_login_ts,
             lag(country) OVER w AS previous_country
      FROM ({PLACED_LOGINS_SQL}) l WHERE login_successful AND country IS NOT NULL AND login_ts IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY login_ts, login_id)) s
WHERE previous_country <> country AND login_ts - previous_login_ts < INTERVAL 1 HOUR
"""

ACCOUNT_ACTIVITY_SESSIONS_SQL = """
WITH l AS (SELECT DISTINCT login_id, user_id, login_ts, ip_address, login_successful FROM login_attempts
           WHERE login_ts IS NOT NULL),
b AS (SELECT *, coalesce(login_ts - lag(login_ts) OVER w > INTERVAL 30 MINUTE, true) AS begins
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY login_ts, login_id)),
n AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY user_id ORDER BY login_ts, login_id) AS number FROM b)
SELECT user_id, min(login_ts) AS session_start, max(login_ts) AS session_end, count(*) AS logins,
       count(*) FILTER (WHERE NOT login_successful) AS failed_logins, count(DISTINCT ip_address) AS addresses
FROM n GROUP BY user_id, number
"""

# Links are followed until no campaign has a lower login id to pass on.
TAKEOVER_CAMPAIGNS_SQL = """
WITH RECURSIVE t AS (
    SELECT DISTINCT login_id, user_id, login_ts, nullif(lower(trim(ip_address)), '') AS address
    FROM login_attempts WHERE is_account_takeover),
links AS (
    SELECT a.login_id AS a, b.login_id AS b FROM t a JOIN t b
    ON (a.user_id = b.user_id OR a.address = b.address) AND abs(epoch_us(a.login_ts) - epoch_us(b.login_ts)) <= 604800000000),
reached AS (SELECT login_id AS a, login_id AS b FROM t UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
leaders AS (SELECT a AS login_id, min(b) AS campaign_id FROM reached GROUP BY a)
SELECT campaign_id, count(*) AS takeovers, count(DISTINCT user_id) AS accounts, count(DISTINCT address) AS addresses,
       min(login_ts) AS first_ts, max(login_ts) AS last_ts
FROM t JOIN leaders USING (login_id) GROUP BY campaign_id
"""
