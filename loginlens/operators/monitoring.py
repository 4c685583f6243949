"""Watching the takeover model, the networks and the accounts over time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginlens.functions import clean_text
from loginlens.operators import model
from loginlens.operators.account_history import spread
from loginlens.operators.sketches import DEFAULT_LG_K, DEFAULT_MERGE_BUCKETS
from loginlens.session import checkpoint_root

MODEL_INPUTS = ("country", "asn", "device_type", "login_successful", "is_attack_ip")


def month_of(ts: str = "login_ts") -> Column:
    """The first day of a timestamp's month."""
    return F.trunc(F.to_date(ts), "MM")


# --- the model, month by month ----------------------------------------------------

def monthly_backtest(rows: DataFrame, concurrent_months: int = 4) -> DataFrame:
    """How well the takeover model ranks each month's logins when it knows only the months before.

    Takes classification rows with their ``month``.  They are read once and
    reduced to distinct inputs by month with a weight; all months are fitted and
    scored from that table, a few at a time.  ``auc`` is null where the
    earlier months or the month itself hold one class only.  Rows without a
    month count for the category indexes alone.
    """
    inputs = (*model.INDEXED_COLUMNS, *model.NUMERIC_INPUTS, "label", "month")
    compact = model.with_label(rows).groupBy(*inputs).agg(F.count("*").cast("double").alias("weight")).persist()
    try:
        indexer = model.indexer_from(model.category_index(compact, weight="weight"))
        indexed = indexer.transform(compact)
        months = (compact.where("month is not null").groupBy("month")
                  .agg(F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("taken"))
                  .orderBy("month").collect())

        def backtest(i: int) -> tuple:
            now, before = months[i], months[:i]
            n, taken = sum(m.n for m in before), sum(m.taken for m in before)
            auc = None
            if 0 < taken < n and 0 < now.taken < now.n:
                fitted = model.fit_takeover_model(indexed.where(F.col("month") < now.month), indexer,
                                                  weight="weight", must_converge=False)
                month = compact.where(F.col("month") == now.month)
                auc = model.area_under_roc(model.score_compact(fitted, month), "weight")
            return now.month, int(n), int(now.n), int(now.taken), auc

        with ThreadPoolExecutor(concurrent_months) as pool:
            found = list(pool.map(backtest, range(1, len(months))))
    finally:
        compact.unpersist()
    return rows.sparkSession.createDataFrame(
        found, "month date, train_rows bigint, test_rows bigint, test_takeovers bigint, auc double").orderBy("month")


def feature_drift(rows: DataFrame) -> DataFrame:
    """How far each model input has moved in each month from all months before.

    Takes classification rows with their ``month``.  ``drift`` is half the sum
    of the differences between a value's share in the month and before.  The
    shares add up to 1 on both sides, so this equals what the growing values have gained,
    and values that no longer occur need no rows.  ``new_share`` is the part of
    the month's rows whose value never occurred before.
    """
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
                       for c in MODEL_INPUTS])
    counts = (rows.where("month is not null").select("month", F.explode(values).alias("v"))
              .groupBy("month", "v").agg(F.count("*").alias("n")).select("month", "v.*", "n"))
    same = Window.partitionBy("feature", "value").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("n_before", F.coalesce(F.sum("n").over(same), F.lit(0)))
    # There is one struct of totals for each month and feature, found from the counts of all its values.
    months = counts.groupBy("feature", "month").agg(F.sum("n").alias("rows"))
    earlier = Window.partitionBy("feature").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("rows_before", F.sum("rows").over(earlier)).where("rows_before > 0")
    now, before = F.col("n") / F.col("rows"), F.col("n_before") / F.col("rows_before")
    return (counts.join(months, ["feature", "month"]).groupBy("month", "feature").agg(
        F.sum(F.greatest(now - before, F.lit(0.0))).alias("drift"),
        F.sum(F.when(F.col("n_before") == 0, now).otherwise(0.0)).alias("new_share")).orderBy("month", "feature"))


# --- networks --------------------------------------------------------------------

def _median(values: Column) -> Column:
    """The middle of an array of numbers, or the mean of the two in the middle."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def failure_rate_anomalies(logins: DataFrame, weeks: int = 8, min_failed: int = 5, min_weeks: int = 4,
                           deviations: float = 3.0) -> DataFrame:
    """Hours in which far more of a network's logins failed than is usual for that hour of the week.

    The usual rate is the median of the same hour in the ``weeks`` weeks before,
    and 1.4826 times the median distance from it stands for its standard
    deviation.  Only hours with ``min_failed`` failed logins look up the hours
    before them, so the many quiet hours stay where they were counted.
    """
    rows = logins.where("login_ts is not null").select(
        "login_id", "asn", F.date_trunc("hour", "login_ts").cast("timestamp_ntz").alias("hour"), "login_successful")
    # Logins without a network are one of their own, in the join below too.
    network = ("asn", "unknown")
    # With the filter on the hour, both uses of the counts have the same plan, and Spark makes them once.
    hours = (spread(rows, logins.count(), "login_id").dropDuplicates(["login_id"]).where("hour is not null")
             .withColumn("unknown", F.col("asn").isNull()).fillna(0, "asn").groupBy(*network, "hour")
             .agg(F.count("*").alias("logins"), F.count_if(~F.col("login_successful")).alias("failed_logins")))
    earlier = hours.select(
        *network, "hour", F.col("logins").alias("logins_then"), F.col("failed_logins").alias("failed_then"))
    busy = hours.where(F.col("failed_logins") >= min_failed).withColumnRenamed("hour", "hour_start").withColumn(
        "week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    rates = (busy.withColumn("hour", F.col("hour_start") - F.make_dt_interval(F.col("week") * 7))
             .join(earlier, [*network, "hour"]).groupBy(*network, "hour_start", "logins", "failed_logins")
             .agg(F.collect_list(F.col("failed_then") / F.col("logins_then")).alias("rates"))
             .where(F.size("rates") >= min_weeks))
    rates = rates.withColumn("failure_rate", F.col("failed_logins") / F.col("logins")).withColumn(
        "usual_rate", _median(F.col("rates")))
    rates = rates.withColumn("usual_deviation", _median(
        F.transform("rates", lambda rate: F.abs(rate - F.col("usual_rate")))))
    return rates.select(
        F.when(~F.col("unknown"), F.col("asn")).alias("asn"), "hour_start", "logins", "failed_logins", "failure_rate",
        "usual_rate", "usual_deviation").where(
        F.col("failure_rate") > F.col("usual_rate") + deviations * 1.4826 * F.col("usual_deviation"))


# Lengths of the prefixes that attacks are summed up to, from the narrowest.
RANGE_BITS = {4: (32, 24, 16, 8), 6: (128, 64, 48, 32)}


def _prefixes(addresses: pd.Series) -> pd.Series:
    """The ranges of each address, from the narrowest; null for what is no address."""
    import ipaddress

    def ranges(text):
        try:
            address = ipaddress.ip_address(text)
        except ValueError:
            return None
        if getattr(address, "scope_id", None):
            return None
        kind, whole, size = type(address), int(address), address.max_prefixlen
        # Built from the number, so that an address inside an IPv6 one is written in hexadecimal too.
        out = []
        for bits in RANGE_BITS[address.version]:
            start = kind(whole >> (size - bits) << (size - bits))
            text = start.compressed
            if address.version == 6 and "." in text:
                low = int(start) & 0xFFFFFFFF
                text = f"::ffff:{low >> 16:x}:{low & 0xFFFF:x}"
            out.append(f"{text}/{bits}")
        return out

    return addresses.map(ranges)


def attack_address_ranges(logins: DataFrame, min_share: float = 0.01) -> DataFrame:
    """The narrowest address ranges that hold at least ``min_share`` of all attack logins each.

    A range counts only what no narrower range in the result explains.  Logins
    are counted by address first, and every wider range adds up the ones
    inside it: one aggregation for each of the four lengths.
    """
    checkpoint_root(logins.sparkSession)
    prefixes = F.pandas_udf(_prefixes, "array<string>")
    addresses = (logins.where("is_attack_ip").select("login_id", clean_text("ip_address").alias("address"))
                 .dropDuplicates(["login_id"]).groupBy("address").agg(F.count("*").alias("n")).where("address is not null")
                 .withColumn("ranges", prefixes("address")).where("ranges is not null").checkpoint())
    total = addresses.agg(F.sum("n")).first()[0] or 0
    level = addresses.select("ranges", F.col("n").alias("attacks"), F.col("n").alias("unexplained"),
                             F.array().cast("array<struct<address_range:string,attack_logins:bigint,"
                                            "unexplained_logins:bigint>>").alias("found"))
    for i in range(len(RANGE_BITS[4])):
        level = level.groupBy(F.get("ranges", F.lit(i)).alias("range")).agg(
            F.any_value("ranges").alias("ranges"), F.sum("attacks").alias("attacks"),
            F.sum("unexplained").alias("unexplained"), F.flatten(F.collect_list("found")).alias("found"))
        # At most 1 / min_share ranges are found in all, so the lists stay short.
        found = F.col("unexplained") >= min_share * total
        own = F.struct(F.col("range").alias("address_range"), F.col("attacks").alias("attack_logins"),
                       F.col("unexplained").alias("unexplained_logins"))
        level = level.select("ranges", "attacks", F.when(found, 0).otherwise(F.col("unexplained")).alias("unexplained"),
                             F.when(found, F.array_append("found", own)).otherwise(F.col("found")).alias("found"))
    return level.select(F.explode("found").alias("range")).select("range.*")


# --- active accounts by day -----------------------------------------------------

def daily_accounts(logins: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``login_date, accounts``: for each date a sketch of the accounts with a successful login."""
    bucket = F.pmod(F.spark_partition_id(), F.lit(DEFAULT_MERGE_BUCKETS)).alias("bucket")
    return merge_daily(
        logins.where("login_successful and login_ts is not null")
        .groupBy(F.to_date("login_ts").alias("login_date"), bucket)
        .agg(F.hll_sketch_agg("user_id", lg_k).alias("accounts")))


def merge_daily(*summaries: DataFrame) -> DataFrame:
    """One sketch per date from the sketches of several portions of logins, in any order."""
    rows = summaries[0].select("login_date", "accounts")
    for more in summaries[1:]:
        rows = rows.unionByName(more.select("login_date", "accounts"))
    return rows.groupBy("login_date").agg(F.hll_union_agg("accounts").alias("accounts"))


def accounts_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated accounts active on any date from ``first`` to ``last``, from the sketches alone."""
    chosen = summaries.where(F.col("login_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return chosen.groupBy().agg(F.hll_union_agg("accounts").alias("s")).select(
        F.coalesce(F.hll_sketch_estimate("s"), F.lit(0)).alias("accounts"))


def rolling_accounts(summaries: DataFrame, spans=(1, 7, 30)) -> DataFrame:
    """For each date, the estimated accounts active in the ``spans`` days that end with it."""
    ahead = summaries.withColumn("days", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))))
    merged = ahead.groupBy(F.date_add("login_date", F.col("days")).alias("login_date")).agg(
        F.min("days").alias("nearest"),
        *[F.hll_union_agg(F.when(F.col("days") < span, F.col("accounts"))).alias(f"_{span}") for span in spans])
    return merged.where("nearest = 0").select(
        "login_date", *[F.hll_sketch_estimate(f"_{span}").alias(f"accounts_{span}d") for span in spans])
