"""Logins seen against what their account did before.

An account's history is walked once, in the order of time.  No task has to take
a whole account for that: where an account is attacked day and night its logins
are cut by day, and what the earlier days add is summed beforehand.

Repeated deliveries of a login are dropped on the way; they equal each other in
every column, so they meet in the same task without a shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginlens.functions import clean_text, micros_of, strip_version
from loginlens.operators.enrich import fits_broadcast, salted_left_join
from loginlens.session import checkpoint_root

# What a login is compared by.
TRAITS = ("country", "asn", "device_type", "browser_name", "os_name")
# A task gets about so many logins, however many there are in all; accounts with more are cut by day.
TASK_LOGINS = 250_000
BUSY_LOGINS = TASK_LOGINS

HOUR = 3_600_000_000
DAY = 24 * HOUR


def _country() -> Column:
    return F.upper(clean_text("country"))


def _day(at: Column) -> Column:
    return F.floor(at / DAY)


# --- unusual logins -------------------------------------------------------------

def spread(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Rows with those of equal ``keys`` in one task, in so many tasks that none has to hold much more than ``TASK_LOGINS``."""
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, n_rows // 10_000 + 1)
    return rows.repartition(max(tasks, -(-n_rows // TASK_LOGINS)), *keys)


def _values(*more: Column) -> Column:
    """One row for each trait, with its value as text."""
    return F.explode(F.array(*more, *[
        F.struct(F.lit(t).alias("trait"), F.col(t).cast("string").alias("value")) for t in TRAITS]))


def _present(value: Column) -> Column:
    """Text that is equal for equal values and for missing ones, and never null."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _earlier_pieces(rows: DataFrame) -> DataFrame:
    """For busy accounts, the successful logins of all earlier days by trait value, as one row before each day.

    The trait "" stands for all logins of the account.
    """
    every = F.struct(F.lit("").alias("trait"), F.lit(None).cast("string").alias("value"))
    totals = (rows.where(F.col("piece").isNotNull())
              .select("user_id", "piece", "login_successful", _values(every).alias("v"))
              .groupBy("user_id", "piece", "v").agg(F.count_if("login_successful").alias("n")))
    before = Window.partitionBy("user_id", "v").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        "user_id", "piece", (F.col("piece") * DAY - 1).alias("at"), F.col("v.trait").alias("sums"),
        *[F.when(F.col("v.trait") == t, F.col("v.value")).cast(rows.schema[t].dataType).alias(t) for t in TRAITS],
        F.sum("n").over(before).alias("weight")).where(F.col("weight") > 0)


def _history(rows: DataFrame) -> DataFrame:
    """Adds ``history_logins``, the account's successful logins at earlier times, and for each trait how many had the same value.

    Sums of earlier pieces count, and are left out of the result.
    """
    def earlier(trait: str) -> Column:
        keys = [trait] if trait else []
        frame = (Window.partitionBy("user_id", "piece", *keys).orderBy("at")
                 .rangeBetween(Window.unboundedPreceding, -1))
        counted = F.when(F.col("sums").isNull() | (F.col("sums") == trait), F.col("weight"))
        return F.coalesce(F.sum(counted).over(frame), F.lit(0))

    rows = rows.withColumn("history_logins", earlier(""))
    for trait in TRAITS:
        rows = rows.withColumn(f"{trait}_before", earlier(trait))
    return rows.where(F.col("sums").isNull())


def login_traits(logins: DataFrame, busy_logins: int = BUSY_LOGINS) -> DataFrame:
    """One row per login of cleaned logins: its traits, and how many of the account's earlier logins had them.

    ``history_logins`` is the number of the account's successful logins at
    earlier times, and ``country_before`` how many of them had this login's
    country; so for every trait.  A missing value counts as a value.  A login
    without a time has no history and belongs to nobody's.

    ``piece`` is the day for accounts with more than ``busy_logins`` logins and
    null for the others.  Repeated deliveries are dropped and the history is
    counted in the same tasks, so the logins are shuffled once.  The rows are
    written to the checkpoint folder.
    """
    checkpoint_root(logins.sparkSession)
    busy = logins.groupBy("user_id").count().where(F.col("count") > busy_logins).select(
        "user_id", F.lit(True).alias("busy")).checkpoint()
    rows = logins.select(
        "login_id", "user_id", micros_of(F.col("login_ts")).alias("at"), "login_successful", "is_account_takeover",
        _country().alias("country"), "asn", "device_type", strip_version("browser").alias("browser_name"),
        strip_version("os").alias("os_name"))
    # There can't be more busy accounts than logins divided by the bound.
    rows = rows.join(F.broadcast(busy), "user_id", "left").withColumn(
        "piece", F.when(F.col("busy"), _day(F.col("at"))))
    total = logins.count()

    def once(rows: DataFrame) -> DataFrame:
        return spread(rows.drop("busy"), total, "user_id", "piece").dropDuplicates(["user_id", "piece", "login_id"])

    own = F.when(F.col("login_successful") & F.col("at").isNotNull(), 1).otherwise(0).cast("bigint")
    # Spread alike, the sums of earlier days meet their account's logins without another shuffle.
    sums = spread(_earlier_pieces(once(rows.where("busy"))), total, "user_id", "piece")
    walk = once(rows).withColumn("weight", own).withColumn("sums", F.lit(None).cast("string")).unionByName(
        sums, allowMissingColumns=True)
    return _history(walk).drop("at", "login_successful", "weight", "sums").checkpoint()


def risk_scores(rows: DataFrame) -> DataFrame:
    """How unusual each login is for its account: ``login_traits`` in, one row per login out.

    With n ``history_logins``, every trait adds ln(g (n + 1) / (c + g)) to
    ``risk``: c of the n logins have this login's value, and g is the value's
    share of all logins.  A value that is new to the account but common elsewhere adds
    most, one that the account always has lowers the risk, and without history
    it is 0.
    """
    shares = rows.select(_values().alias("v")).groupBy("v").agg(F.count("*").alias("n")).select("v.*", "n")
    shares = shares.checkpoint()
    few_values = fits_broadcast(shares)
    # Every login has one value of each trait.
    total = shares.where(F.col("trait") == TRAITS[0]).agg(F.sum("n")).first()[0] or 0

    scored, n, risk = rows, F.col("history_logins"), F.lit(0.0)
    for trait in TRAITS:
        share = shares.where(F.col("trait") == trait).select(
            _present(F.col("value")).alias("same"), (F.col("n") / float(max(total, 1))).alias(f"{trait}_share"))
        scored = scored.withColumn("same", _present(F.col(trait)))
        if few_values or fits_broadcast(share):
            scored = scored.join(F.broadcast(share), "same").drop("same")
        else:
            scored = salted_left_join(scored, share, "same").drop("same")
        g = F.col(f"{trait}_share")
        risk = risk + F.ln(g * (n + 1) / (F.col(f"{trait}_before") + g))
    return scored.select("login_id", "user_id", "history_logins", risk.alias("risk"), "is_account_takeover")


def threshold_tradeoff(scores: DataFrame) -> DataFrame:
    """What a check of all logins from a given risk on would cost and catch, in order of the threshold.

    There is one row for each whole number from the lowest risk to the highest.
    The scores are counted by whole numbers first, so only one row for each is sorted.
    """
    taken = F.col("is_account_takeover")
    counts = scores.groupBy(F.floor("risk").cast("int").alias("threshold")).agg(
        F.count_if(~taken).alias("harmless"), F.count_if(taken).alias("takeovers"))
    from_top = Window.orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy()
    below = F.lag("threshold").over(Window.orderBy("threshold"))
    counts = counts.select(
        # A threshold that no score falls on challenges what the next higher one does.
        F.sequence(F.coalesce(below + 1, F.col("threshold")), F.col("threshold")).alias("thresholds"),
        F.sum("harmless").over(from_top).alias("harmless_challenged"),
        F.sum("takeovers").over(from_top).alias("takeovers_caught"),
        F.sum("harmless").over(every).alias("all_harmless"), F.sum("takeovers").over(every).alias("all_takeovers"))
    return counts.select(
        F.explode("thresholds").alias("threshold"), "harmless_challenged", "takeovers_caught",
        F.try_divide("harmless_challenged", "all_harmless").alias("harmless_share"),
        F.try_divide("takeovers_caught", "all_takeovers").alias("takeover_share")).orderBy("threshold")


# --- before a takeover ------------------------------------------------------------

def takeover_lead_up(logins: DataFrame) -> DataFrame:
    """The evidence around each confirmed takeover, one row for each.

    ``failed_before`` counts the account's failed logins in the 24 hours before
    it, ``addresses_before`` their distinct addresses.  The ``previous_`` columns
    describe the account's last earlier successful login that was no takeover.
    A takeover without a time has no evidence.

    A day with a takeover is one group, with the failed logins of the day
    before.  Each failed login adds one at its time and takes it away 24 hours
    later; its address counts until then or until the address comes again.  The
    sums of these steps before a takeover are its counts, so no login is paired
    with another.
    """
    at, taken, ok = F.col("at"), F.col("is_account_takeover"), F.col("login_successful")
    undisputed = F.when(ok & ~taken, F.struct("at", "login_id", "login_ts", "country"))
    rows = logins.select("login_id", "user_id", "login_ts", micros_of(F.col("login_ts")).alias("at"),
                         _country().alias("country"), "ip_address", "login_successful", "is_account_takeover")
    timed = rows.where(at.isNotNull()).withColumn("day", _day(at))

    # Days with a takeover, with the last undisputed login of all days before.
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (timed.where(ok | taken).groupBy("user_id", "day")
            .agg(F.max(undisputed).alias("last"), F.max(taken).alias("taken"))
            .select("user_id", F.col("day").alias("piece"), "taken", F.max("last").over(earlier).alias("days_before"))
            .where("taken").drop("taken"))

    around = (timed.withColumn("piece", F.explode(F.when(ok, F.array("day")).otherwise(F.array("day", F.col("day") + 1))))
              .join(days, ["user_id", "piece"]).dropDuplicates(["user_id", "piece", "login_id"]))
    again = F.lead("at").over(Window.partitionBy("user_id", "piece", "login_successful", "ip_address")
                              .orderBy("at", "login_id"))
    gone = at + DAY

    def step(time: Column, failed: int, addresses: int) -> Column:
        return F.struct(time.alias("time"), F.lit(failed).alias("failed"), F.lit(addresses).alias("addresses"))

    steps = F.when(ok, F.array(step(at, 0, 0))).otherwise(F.array(
        step(at, 1, 1), step(gone, -1, 0), step(F.least(gone, F.coalesce(F.col("again"), gone)), 0, -1)))
    before = (Window.partitionBy("user_id", "piece").orderBy("step.time")
              .rangeBetween(Window.unboundedPreceding, -1))
    evidence = around.withColumn("again", again).select("*", F.posexplode(steps).alias("number", "step")).select(
        "*", F.sum("step.failed").over(before).alias("failed_before"),
        F.sum("step.addresses").over(before).alias("addresses_before"),
        F.max(F.when(F.col("number") == 0, undisputed)).over(before).alias("same_day"))
    targets = evidence.where(taken & (F.col("number") == 0) & (F.col("piece") == F.col("day"))).withColumn(
        "previous", F.coalesce("same_day", "days_before"))
    untimed = rows.where(taken & at.isNull()).dropDuplicates(["login_id"])
    return targets.unionByName(untimed, allowMissingColumns=True).select(
        "login_id", "user_id", "login_ts", "country",
        F.coalesce("failed_before", F.lit(0)).cast("bigint").alias("failed_before"),
        F.coalesce("addresses_before", F.lit(0)).cast("bigint").alias("addresses_before"),
        F.col("previous.login_id").alias("previous_login_id"),
        F.col("previous.login_ts").alias("previous_login_ts"),
        F.col("previous.country").alias("previous_country"))


# --- two places at once -------------------------------------------------------------

def impossible_travel(logins: DataFrame) -> DataFrame:
    """Successful logins whose account logged in from another country less than an hour before.

    Each login is compared with the one directly before it; logins without a
    country or time are left out first, and logins at the same time follow in
    the order of their ids.  An account's logins are compared day by day, and a
    day also gets the logins of the hour before it.
    """
    at = F.col("at")
    rows = (logins.where("login_successful").select(
        "login_id", "user_id", "login_ts", micros_of(F.col("login_ts")).alias("at"), _country().alias("country"))
        .where(at.isNotNull() & F.col("country").isNotNull()))
    days = F.array_distinct(F.array(_day(at), _day(at + HOUR)))
    rows = rows.withColumn("day", F.explode(days)).repartition("user_id", "day").dropDuplicates(
        ["user_id", "day", "login_id"])
    before = F.lag(F.struct("login_id", "login_ts", "country", "at")).over(
        Window.partitionBy("user_id", "day").orderBy("at", "login_id"))
    return rows.withColumn("previous", before).where(
        (_day(at) == F.col("day")) & (F.col("previous.country") != F.col("country"))
        & (at - F.col("previous.at") < HOUR)).select(
        "login_id", "user_id", "login_ts", "country", F.col("previous.login_id").alias("previous_login_id"),
        F.col("previous.login_ts").alias("previous_login_ts"), F.col("previous.country").alias("previous_country"))


# --- sessions of activity -------------------------------------------------------------

# A session ends when so long a time passes without a login.
SESSION_GAP = HOUR // 2


def _joined(pieces: DataFrame, addresses: Column, *keys: str) -> DataFrame:
    """Pieces of sessions put together wherever one begins within ``SESSION_GAP`` of the end of those before it."""
    ordered = Window.partitionBy(*keys).orderBy("start", "end")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") - before <= SESSION_GAP, 0).otherwise(1)
    numbered = pieces.withColumn("begins", begins).withColumn("number", F.sum("begins").over(
        ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("logins").alias("logins"),
        F.sum("failed_logins").alias("failed_logins"), addresses.alias("addresses")).drop("number")


def activity_sessions(logins: DataFrame) -> DataFrame:
    """Each account's logins in sessions that end after 30 minutes without a login, one row for each session.

    Logins without a time are left out.  Sessions are formed within each day
    first; then those of an account, far fewer than its logins, are joined over midnight.
    """
    at = micros_of(F.col("login_ts"))
    rows = logins.where("login_ts is not null").select(
        "login_id", "user_id", "ip_address", at.alias("start"), at.alias("end"), _day(at).alias("day"),
        F.lit(1).alias("logins"), F.when(F.col("login_successful"), 0).otherwise(1).alias("failed_logins"))
    rows = rows.repartition("user_id", "day").dropDuplicates(["user_id", "day", "login_id"])
    days = _joined(rows, F.collect_set("ip_address"), "user_id", "day")
    sessions = _joined(days, F.array_distinct(F.flatten(F.collect_list("addresses"))), "user_id")
    return as_sessions(sessions.withColumn("addresses", F.size("addresses")))


def as_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with their ends as timestamps instead of microseconds."""
    def time(micros: str) -> Column:
        return F.expr(f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ'1970-01-01 00:00:00')")

    return sessions.select("user_id", time("start").alias("session_start"), time("end").alias("session_end"),
                           "logins", "failed_logins", F.col("addresses").cast("bigint").alias("addresses"))
