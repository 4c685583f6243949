"""Account takeovers that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginlens.functions import clean_text, micros_of
from loginlens.operators.account_history import DAY
from loginlens.operators.components import connected_components

WITHIN = 7 * DAY


def campaign_members(logins: DataFrame) -> DataFrame:
    """Every confirmed takeover with its ``campaign_id``, the lowest login id of its campaign.

    Takeovers of one account or from one address belong together when at most
    seven days lie between them, and so do those connected through others.  In the order of
    time it is enough to link each takeover to the one before it.  A takeover
    without a time is linked to none, and an empty address links none.
    """
    rows = (logins.where("is_account_takeover").dropDuplicates(["login_id"]).select(
        "login_id", "user_id", "login_ts", F.lower(clean_text("ip_address")).alias("address"),
        micros_of(F.col("login_ts")).alias("at")).checkpoint())

    def links(key: str) -> DataFrame:
        before = F.lag(F.struct("login_id", "at")).over(Window.partitionBy(key).orderBy("at", "login_id"))
        return (rows.where(F.col(key).isNotNull() & F.col("at").isNotNull()).withColumn("before", before)
                .where(F.col("at") - F.col("before.at") <= WITHIN)
                .select(F.col("login_id").alias("a"), F.col("before.login_id").alias("b")))

    leaders = connected_components(links("user_id").unionByName(links("address")))
    return rows.join(leaders, rows["login_id"] == leaders["node"], "left").select(
        "login_id", F.coalesce("leader", "login_id").alias("campaign_id"), "user_id", "address", "login_ts")


def takeover_campaigns(members: DataFrame) -> DataFrame:
    """One row per campaign of ``campaign_members``: its size, accounts, addresses and duration."""
    return members.groupBy("campaign_id").agg(
        F.count("*").alias("takeovers"), F.countDistinct("user_id").alias("accounts"),
        F.countDistinct("address").alias("addresses"), F.min("login_ts").alias("first_ts"),
        F.max("login_ts").alias("last_ts"))
