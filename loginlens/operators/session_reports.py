"""Reports on login activity by time of day, day, country and device.

Each report takes session rows (``normalize.normalize_session``) or cleaned
logins and returns a small ordered DataFrame.  With cleaned logins the time
keys come straight from ``login_ts`` (``hour``, ``minute``, ``dayofyear``);
with stored session rows they are read from the date and the time-of-day
text.  Both give the same keys; the first avoids formatting every timestamp
as text.

All counts are conditional aggregates evaluated in a single hash aggregation
with a map-side partial step, so a report costs one scan of the columns it
needs and one small shuffle, whatever the skew of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.functions import day_of_year, hour_from_time_text, minute_from_time_text
from loginlens.operators.aggregates import flag_breakdown, group_count, pivot_counts
from loginlens.operators.ranking import ranked, share_of_rows, top_k

# Devices counted by the device-usage report, in column order.
REPORT_DEVICES = ("mobile", "desktop", "tablet")


# Values of the success flag and the count column each one feeds.
SUCCESS_COLUMNS = ((True, "successful"), (False, "unsuccessful"))


def _ok():
    return F.col("login_successful")


def _success_counts():
    return [F.count_if(_ok()).alias("successful"), F.count_if(~_ok()).alias("unsuccessful")]


def _device_counts(devices=REPORT_DEVICES):
    return [F.count_if(F.col("device_type") == d).alias(d) for d in devices]


def _by_success(df: DataFrame, key) -> DataFrame:
    return pivot_counts(df, key, "login_successful", SUCCESS_COLUMNS)


def _minute_key(df: DataFrame):
    if "login_ts" in df.columns:
        return F.hour("login_ts") * 60 + F.minute("login_ts")
    return minute_from_time_text(F.col("login_time"))


def _hour_key(df: DataFrame):
    if "login_ts" in df.columns:
        return F.hour("login_ts")
    return hour_from_time_text(F.col("login_time"))


def _day_key(df: DataFrame):
    if "login_ts" in df.columns:
        return F.dayofyear("login_ts")
    return day_of_year(F.col("login_date"))


def _date_key(df: DataFrame):
    if "login_ts" in df.columns:
        return F.to_date("login_ts")
    return F.col("login_date")


def _zero_as_null(c: str):
    return F.nullif(F.col(c), F.lit(0)).alias(c)


def logins_per_minute(sessions: DataFrame) -> DataFrame:
    """Successful and failed logins per minute of the day; zero counts shown as null.

    A null time is its own row with a null minute, listed first.
    """
    return finish_logins_per_minute(minute_counts(sessions))


def minute_counts(sessions: DataFrame) -> DataFrame:
    """Unfinished counts per minute of the day (also maintained by the streaming job)."""
    return _by_success(sessions, _minute_key(sessions).alias("minute_of_day"))


def finish_logins_per_minute(counts: DataFrame) -> DataFrame:
    return (counts.orderBy(F.col("minute_of_day").asc_nulls_first())
            .select("minute_of_day", _zero_as_null("successful"), _zero_as_null("unsuccessful")))


def logins_per_day(sessions: DataFrame) -> DataFrame:
    """Successful and failed logins per day of the year, years merged, zero-filled.

    Rows without a date form one group shown as day 0, listed first.
    """
    return finish_logins_per_day(day_counts(sessions))


def day_counts(sessions: DataFrame) -> DataFrame:
    """Unfinished counts per day of the year; null for rows without a date."""
    return _by_success(sessions, _day_key(sessions).alias("day_of_year"))


def finish_logins_per_day(counts: DataFrame) -> DataFrame:
    return (counts.orderBy(F.col("day_of_year").asc_nulls_first())
            .select(F.coalesce("day_of_year", F.lit(0)).alias("day_of_year"),
                    "successful", "unsuccessful"))


def top_countries(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with most logins and each one's share of those ``k``.

    A null country competes like any other; ties go to the smaller country
    text, null last.  Shares are of the kept rows' total, unrounded.
    """
    return finish_top_countries(country_counts(sessions), k)


def country_counts(sessions: DataFrame) -> DataFrame:
    return group_count(sessions, "country", alias="login_count")


def finish_top_countries(counts: DataFrame, k: int = 10) -> DataFrame:
    kept = top_k(counts, "login_count", "country", k)
    return (kept.select("country", "login_count",
                        share_of_rows("login_count").alias("percentage"))
            .orderBy(*ranked("login_count", "country")))


def device_usage_by_hour(sessions: DataFrame, devices=REPORT_DEVICES) -> DataFrame:
    """Logins per hour of the day for each listed device, zero-filled.

    Other devices count nowhere, but their hour still gets a row.  Rows
    without a time form one group, listed first and then shown as hour 0, so
    two rows can have hour 0.
    """
    hour = _hour_key(sessions).alias("hour_of_day")
    counts = pivot_counts(sessions, hour, "device_type", [(d, d) for d in devices])
    return finish_device_usage(counts, devices)


def finish_device_usage(counts: DataFrame, devices=REPORT_DEVICES) -> DataFrame:
    return (counts.orderBy(F.col("hour_of_day").asc_nulls_first())
            .select(F.coalesce("hour_of_day", F.lit(0)).alias("hour_of_day"), *devices))


def session_report_counts(sessions: DataFrame, devices=REPORT_DEVICES) -> DataFrame:
    """All counts of the four session reports in one aggregation.

    Grouping sets over minute, day, country and hour let one scan and one
    shuffle feed every report; ``grouping_id`` tells the sets apart.
    """
    keyed = sessions.select(
        _minute_key(sessions).alias("minute_of_day"),
        _day_key(sessions).alias("day_of_year"),
        F.col("country"),
        _hour_key(sessions).alias("hour_of_day"),
        "login_successful", "device_type")
    keys = ["minute_of_day", "day_of_year", "country", "hour_of_day"]
    return keyed.groupingSets([[k] for k in keys], *keys).agg(
        F.grouping_id().alias("grouping_set"),
        F.count("*").alias("login_count"),
        *_success_counts(), *_device_counts(devices))


# grouping_id of each single-column set over (minute, day, country, hour):
# the bit of every column outside the set is 1, the first column highest.
GROUPING_SET_IDS = {"minute_of_day": 0b0111, "day_of_year": 0b1011,
                    "country": 0b1101, "hour_of_day": 0b1110}


def session_reports_from_counts(counts: DataFrame, k: int = 10,
                                devices=REPORT_DEVICES) -> dict[str, DataFrame]:
    """Split ``session_report_counts`` into the four finished reports."""
    def part(key):
        return counts.where(F.col("grouping_set") == GROUPING_SET_IDS[key])
    return {
        "logins_per_minute": finish_logins_per_minute(part("minute_of_day")),
        "logins_per_day": finish_logins_per_day(part("day_of_year")),
        "top_countries": finish_top_countries(part("country"), k),
        "device_usage_by_hour": finish_device_usage(part("hour_of_day"), devices),
    }


def logins_per_date(sessions: DataFrame) -> DataFrame:
    """Successful and failed logins per calendar date, years apart; null date first."""
    return (_by_success(sessions, _date_key(sessions).alias("login_date"))
            .orderBy(F.col("login_date").asc_nulls_first()))


def country_share_of_all(logins: DataFrame) -> DataFrame:
    """Every country's logins and its percentage of all logins, largest first."""
    counts = group_count(logins, "country", alias="login_count")
    return (counts.select("country", "login_count",
                          share_of_rows("login_count").alias("percentage"))
            .orderBy(*ranked("login_count", "country")))


def takeover_rate_by_country(logins: DataFrame) -> DataFrame:
    """Logins, confirmed takeovers and their ratio per country."""
    return (logins.groupBy("country")
            .agg(F.count("*").alias("logins"),
                 F.count_if(F.col("is_account_takeover")).alias("takeovers"))
            .withColumn("takeover_rate", F.col("takeovers") / F.col("logins")))


def attack_breakdown_by_country(logins: DataFrame) -> DataFrame:
    """All logins, attack-address logins and the rest per country (null flag is rest)."""
    return flag_breakdown(logins, "country", "is_attack_ip", "total_logins", "attack_logins",
                          "other_logins")


def logins_by_country_device(logins: DataFrame) -> DataFrame:
    """Logins per (country, device type) pair."""
    return group_count(logins, "country", "device_type", alias="logins")


def hourly_attack_share(logins: DataFrame) -> DataFrame:
    """Per hour of the day: logins, attack-address logins and their ratio; no-time rows left out."""
    return (logins.where(F.col("login_ts").isNotNull())
            .groupBy(F.hour("login_ts").alias("hour_of_day"))
            .agg(F.count("*").alias("logins"),
                 F.count_if(F.col("is_attack_ip")).alias("attack_logins"))
            .withColumn("attack_share", F.col("attack_logins") / F.col("logins"))
            .orderBy("hour_of_day"))


def users_with_most_failures(logins: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with most failed logins, with their successful logins."""
    counts = logins.groupBy("user_id").agg(
        F.count_if(~_ok()).alias("failed_logins"), F.count_if(_ok()).alias("successful_logins"))
    return top_k(counts, "failed_logins", "user_id", k)


def browser_os_name_counts(sources: DataFrame) -> DataFrame:
    """Logins per (browser name, OS name) pair, versions stripped."""
    return group_count(sources, "browser_name", "os_name", alias="logins")


def failure_bursts_by_account(logins: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with most failed logins within one clock hour.

    Per account: ``burst_hour`` (the start of its worst hour, the earliest on
    ties), ``failed_in_hour`` and ``failed_logins`` in total.  Failures are
    first counted per (account, hour) with a map-side partial step, so a
    heavily attacked account is summed inside each task; logins without a
    time belong to no hour but count in the total.
    """
    failed = logins.where(~_ok())
    per_hour = failed.groupBy(
        "user_id", F.date_trunc("hour", F.col("login_ts")).alias("hour_start")
    ).agg(F.count("*").alias("failed"))
    timed = F.col("hour_start").isNotNull()
    # The worst hour: most failures, the earliest hour on ties; hours are
    # compared only where a time is known.
    order = F.when(timed, F.struct((-F.col("failed")).alias("f"), F.col("hour_start").alias("h")))
    per_account = per_hour.groupBy("user_id").agg(
        F.sum("failed").alias("failed_logins"),
        F.min_by(F.when(timed, F.struct("failed", "hour_start")), order).alias("worst"))
    ranked_accounts = per_account.select(
        "user_id", F.col("worst.hour_start").alias("burst_hour"),
        F.coalesce(F.col("worst.failed"), F.lit(0)).cast("bigint").alias("failed_in_hour"),
        "failed_logins")
    return (ranked_accounts.orderBy(F.col("failed_in_hour").desc(), F.col("user_id").asc())
            .limit(k))
