"""Streaming jobs.

Each ``start_*`` function starts a query reading logins (or text lines) from
``input_path`` and returns the ``StreamingQuery``; ``trigger`` defaults to
processing everything available and stopping (``availableNow``), and a
``processingTime`` trigger keeps the job running (call ``release`` after
stopping it).  The matching ``*_result`` function reads the current result
from the output folder.

Aggregations keep their state in the checkpoint folder (RocksDB state store
when the session uses the library's settings), without a watermark, so a
login arriving days late still updates its minute, day or OS.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loginlens.operators import (
    account_history, enrich, model, network_reports, normalize, session_reports, staging, words,
)
from loginlens.sources import read_asn_registry
from loginlens.streaming.sinks import DEFAULT_COMPACT_EVERY, SnapshotLog, UpsertLog
from loginlens.streaming.sources import login_stream, text_stream

DEFAULT_TRIGGER = {"availableNow": True}
# Event-time lateness after which an hourly window is closed and written.
DEFAULT_LATENESS = "3 days"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _wall_clock(instant: str):
    """A timestamp read back as UTC wall-clock time without a zone."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({instant}), {_EPOCH_NTZ})")


def _event_time():
    """The login's wall-clock time as the zoned timestamp that watermarks need.

    It is read as UTC, whatever the session time zone, so windows follow
    wall-clock hours even in zones with daylight saving or half-hour offsets;
    times are turned back into wall-clock time the same way.
    """
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, login_ts)"))


# Tables a running query keeps in memory (the fixed registry), by query id.
_HELD: dict[str, list[DataFrame]] = {}


def _start(df: DataFrame, mode: str, checkpoint: str, trigger: dict | None,
           batch_writer=None, path: str | None = None, held=()) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    if batch_writer is not None:
        query = writer.foreachBatch(batch_writer).start()
    else:
        query = writer.format("parquet").option("path", path).start()
    if held:
        _HELD[query.id] = list(held)
    return query


def release(query: StreamingQuery) -> None:
    """Drop the tables a stopped query kept in memory (its fixed registry)."""
    for table in _HELD.pop(query.id, []):
        table.unpersist()


def _clean_stream(spark, path, max_files):
    return staging.clean_logins(login_stream(spark, path, max_files))


def _fixed_registry(spark: SparkSession, registry_path: str) -> DataFrame:
    """Named registry rows, read once and kept for every micro-batch."""
    named = normalize.named_asn_details(normalize.normalize_asn(
        read_asn_registry(spark, registry_path)))
    lookup = enrich.registry_lookup(named).persist()
    lookup.count()
    return lookup


def _enriched_stream(spark, logins_path, registry_path, max_files):
    """Enriched source rows and the fixed registry table they are joined to."""
    sources = normalize.normalize_source(_clean_stream(spark, logins_path, max_files))
    registry = _fixed_registry(spark, registry_path)
    return enrich.enrich_with_asn(sources, registry), registry


# --- session counts -----------------------------------------------------------

def start_logins_per_minute(spark, logins_path, output, checkpoint, trigger=None,
                            max_files_per_trigger=None,
                            compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    sessions = _clean_stream(spark, logins_path, max_files_per_trigger)
    log = UpsertLog(output, ["minute_of_day"], compact_every)
    return _start(session_reports.minute_counts(sessions), "update", checkpoint, trigger, log.write)


def logins_per_minute_result(spark: SparkSession, output: str) -> DataFrame:
    return session_reports.finish_logins_per_minute(
        UpsertLog(output, ["minute_of_day"]).current(spark))


def start_logins_per_day(spark, logins_path, output, checkpoint, trigger=None,
                         max_files_per_trigger=None) -> StreamingQuery:
    sessions = _clean_stream(spark, logins_path, max_files_per_trigger)
    log = UpsertLog(output, ["day_of_year"])
    return _start(session_reports.day_counts(sessions), "update", checkpoint, trigger, log.write)


def logins_per_day_result(spark: SparkSession, output: str) -> DataFrame:
    return session_reports.finish_logins_per_day(UpsertLog(output, ["day_of_year"]).current(spark))


def start_top_countries(spark, logins_path, output, checkpoint, trigger=None,
                        max_files_per_trigger=None, k: int = 10) -> StreamingQuery:
    """Country counts in complete mode; every batch publishes the finished top ``k``."""
    counts = session_reports.country_counts(_clean_stream(spark, logins_path, max_files_per_trigger))
    log = SnapshotLog(output, lambda batch: session_reports.finish_top_countries(batch, k))
    return _start(counts, "complete", checkpoint, trigger, log.write)


def top_countries_result(spark: SparkSession, output: str) -> DataFrame:
    return SnapshotLog(output, None).current(spark)


# --- organisations and operating systems ----------------------------------------

def start_top_orgs_by_attacks(spark, logins_path, registry_path, output, checkpoint,
                              trigger=None, max_files_per_trigger=None, k: int = 5) -> StreamingQuery:
    """Activity per organisation in complete mode (one row per name, a bounded set);
    every batch publishes the finished top ``k``."""
    enriched, registry = _enriched_stream(spark, logins_path, registry_path, max_files_per_trigger)
    activity = enrich.activity_from_enriched(enriched, keys=())
    log = SnapshotLog(output, lambda batch: network_reports.top_orgs_by_attacks(batch, k))
    return _start(activity, "complete", checkpoint, trigger, log.write, held=[registry])


def top_orgs_by_attacks_result(spark: SparkSession, output: str) -> DataFrame:
    return SnapshotLog(output, None).current(spark)


def _start_os_counts(spark, logins_path, registry_path, output, checkpoint, trigger,
                     max_files, flag, measure) -> StreamingQuery:
    enriched, registry = _enriched_stream(spark, logins_path, registry_path, max_files)
    counts = enriched.where(F.col(flag)).groupBy("os_name").agg(F.count("*").alias(measure))
    return _start(counts, "update", checkpoint, trigger, UpsertLog(output, ["os_name"]).write,
                  held=[registry])


def start_takeovers_by_os(spark, logins_path, registry_path, output, checkpoint, trigger=None,
                          max_files_per_trigger=None) -> StreamingQuery:
    return _start_os_counts(spark, logins_path, registry_path, output, checkpoint, trigger,
                            max_files_per_trigger, "is_account_takeover", "takeovers")


def takeovers_by_os_result(spark: SparkSession, output: str) -> DataFrame:
    return network_reports.takeovers_by_os(UpsertLog(output, ["os_name"]).current(spark))


def start_attacks_by_os(spark, logins_path, registry_path, output, checkpoint, trigger=None,
                        max_files_per_trigger=None) -> StreamingQuery:
    return _start_os_counts(spark, logins_path, registry_path, output, checkpoint, trigger,
                            max_files_per_trigger, "is_attack_ip", "attack_logins")


def attacks_by_os_result(spark: SparkSession, output: str) -> DataFrame:
    return network_reports.attacks_by_os(UpsertLog(output, ["os_name"]).current(spark))


def start_hourly_org_attacks(spark, logins_path, registry_path, output, checkpoint,
                             trigger=None, max_files_per_trigger=None,
                             lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Attack logins per organisation and hour of event time.

    A window is written once the watermark (latest event time seen minus
    ``lateness``) passes its end; rows arriving later than that for a closed
    window are not counted.  Rows without a time belong to no window.
    """
    logins = _clean_stream(spark, logins_path, max_files_per_trigger)
    attacks = (logins.withColumn("event_ts", _event_time())
               .withWatermark("event_ts", lateness).where(F.col("is_attack_ip"))
               .select("event_ts", "asn"))
    registry = _fixed_registry(spark, registry_path)
    lookup = registry.select("asn", "name")
    joined = attacks.join(enrich.bounded_broadcast(lookup), "asn", "left")
    counts = (joined.groupBy(F.window("event_ts", "1 hour").alias("w"), "name")
              .agg(F.count("*").alias("attack_logins"))
              .select(_wall_clock("w.start").alias("window_start"),
                      _wall_clock("w.end").alias("window_end"),
                      "name", "attack_logins"))
    return _start(counts, "append", checkpoint, trigger, path=output, held=[registry])


def hourly_org_attacks_result(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)


# --- logins that follow others ------------------------------------------------------

def start_success_after_failures(spark, logins_path, output, checkpoint, trigger=None,
                                 max_files_per_trigger=None, lateness: str = DEFAULT_LATENESS,
                                 within: str = "1 hour") -> StreamingQuery:
    """Append each successful login together with every failed one of its account ``within`` the time before.

    Either login may arrive first; the pair is written when the second one
    does, and once however often they are delivered.  A login is kept until the
    watermark (latest time seen minus ``lateness``) has passed all that it can
    pair with, so the state stays bounded.  Logins meet by account and by spans
    of time as long as ``within``, so that a login is not compared with all of a
    busy account: a failed one waits in every span that it can pair with.
    """
    def span(time: str) -> str:
        return f"unix_micros({time}) div unix_micros(timestamp_micros(0) + INTERVAL {within})"

    def side(successful: bool, prefix: str) -> DataFrame:
        logins = login_stream(spark, logins_path, max_files_per_trigger)
        rows = logins.where(F.col("login_successful") == successful).where("login_ts is not null").select(
            F.col("user_id").alias(f"{prefix}user_id"), _event_time().alias(f"{prefix}event_ts"),
            *[F.col(c).alias(prefix + c) for c in ("login_id", "login_ts", "ip_address")])
        # Copies have equal times, so what the watermark has passed needs no memory of its ids.
        return rows.withWatermark(f"{prefix}event_ts", lateness).dropDuplicates(
            [f"{prefix}login_id", f"{prefix}event_ts"])

    successes = side(True, "").withColumn("span", F.expr(span("event_ts")))
    failures = side(False, "failed_").withColumn("failed_span", F.explode(F.expr(
        f"sequence({span('failed_event_ts')}, {span(f'(failed_event_ts + INTERVAL {within})')})")))
    pairs = successes.join(failures, F.expr(f"""
        user_id = failed_user_id AND span = failed_span AND failed_event_ts < event_ts
        AND failed_event_ts >= event_ts - INTERVAL {within}"""))
    return _start(pairs.select("login_id", "user_id", "login_ts", "ip_address", "failed_login_id", "failed_login_ts",
                               "failed_ip_address"), "append", checkpoint, trigger, path=output)


_SESSION = "user_id bigint, start bigint, end bigint, logins bigint, failed_logins bigint, addresses bigint"


def _update_sessions(key, batches, state):
    """Join an account's new logins to its open sessions; gives every session that has changed.

    A session is start, end, logins, failed logins and addresses.  One that another has taken in is given
    without logins.  Sessions that no login in time can reach any more are forgotten.
    """
    held = json.loads(state.get[0]) if state.exists else []
    gap = account_history.SESSION_GAP
    closed = state.getCurrentWatermarkMs() * 1000 - gap
    new = [] if state.hasTimedOut else [
        [at, at, 1, int(failed), [ip]] for batch in batches
        for at, failed, ip in zip(batch["at"].tolist(), batch["failed"].tolist(), batch["ip_address"].tolist())]
    joined: list[list] = []
    for start, end, logins, failed, addresses in sorted(held + new):
        last = joined[-1] if joined else None
        if last and start - last[1] <= gap:
            last[1:] = [max(end, last[1]), last[2] + logins, last[3] + failed, sorted({*last[4], *addresses})]
        else:
            joined.append([start, end, logins, failed, addresses])
    open_ones = [s for s in joined if s[1] >= closed]
    if open_ones:
        state.update((json.dumps(open_ones),))
        state.setTimeoutTimestamp(max(s[1] for s in open_ones) // 1000 + gap // 1000 + 1)
    elif state.exists:
        state.remove()
    changed = [[*s[:4], len(s[4])] for s in joined if s not in held]
    starts = {s[0] for s in joined}
    changed += [[s[0], s[1], 0, 0, 0] for s in held if s[0] not in starts]
    yield pd.DataFrame([[*key, *s] for s in changed],
                       columns=["user_id", "start", "end", "logins", "failed_logins", "addresses"])


def start_activity_sessions(spark, logins_path, output, checkpoint, trigger=None, max_files_per_trigger=None,
                            lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Sessions of activity, as ``account_history.activity_sessions`` forms them, kept up to date as logins stream in.

    Open sessions are in the result, and a late login can join two of them.  An account's sessions stay in
    the state until the watermark (latest time seen minus ``lateness``) has passed them.
    """
    logins = login_stream(spark, logins_path, max_files_per_trigger).where("login_ts is not null").select(
        "user_id", "login_id", "ip_address", (~F.col("login_successful")).alias("failed"), _event_time().alias("event_ts"))
    once = logins.withWatermark("event_ts", lateness).dropDuplicates(["login_id", "event_ts"])
    sessions = once.withColumn("at", F.unix_micros("event_ts")).groupBy("user_id").applyInPandasWithState(
        _update_sessions, _SESSION, "sessions string", "append", "EventTimeTimeout")
    return _start(sessions, "append", checkpoint, trigger, UpsertLog(output, ["user_id", "start"]).write)


def activity_sessions_result(spark: SparkSession, output: str) -> DataFrame:
    return account_history.as_sessions(UpsertLog(output, ["user_id", "start"]).current(spark).where("logins > 0"))


# --- row-by-row jobs ----------------------------------------------------------------

def start_normalize_sessions(spark, logins_path, output, checkpoint, trigger=None,
                             max_files_per_trigger=None) -> StreamingQuery:
    """Append one session row per arriving login to a Parquet folder (exactly once)."""
    sessions = normalize.normalize_session(_clean_stream(spark, logins_path, max_files_per_trigger))
    return _start(sessions, "append", checkpoint, trigger, path=output)


def start_dedupe_logins(spark, logins_path, output, checkpoint, trigger=None,
                        max_files_per_trigger=None) -> StreamingQuery:
    """Pass each ``login_id`` on once, however late a repeat arrives.

    The set of ids already passed on is the query's state; it is kept in the
    state store (RocksDB on disk), not in executor memory.
    """
    logins = login_stream(spark, logins_path, max_files_per_trigger)
    return _start(staging.dedupe_logins(logins), "append", checkpoint, trigger, path=output)


def start_takeover_scoring(spark, logins_path, model_path, output, checkpoint, trigger=None,
                           max_files_per_trigger=None) -> StreamingQuery:
    """Score arriving logins with a saved pipeline model, loaded once; never refits."""
    fitted = PipelineModel.load(model_path)
    rows = normalize.ml_preprocess(_clean_stream(spark, logins_path, max_files_per_trigger))
    return _start(model.score_rows(fitted, rows), "append", checkpoint, trigger, path=output)


# --- words --------------------------------------------------------------------------

def start_word_count(spark, lines_path, output, checkpoint, trigger=None,
                     max_files_per_trigger=None) -> StreamingQuery:
    counts = words.word_count(text_stream(spark, lines_path, max_files_per_trigger))
    return _start(counts, "update", checkpoint, trigger, UpsertLog(output, ["word"]).write)


def word_count_result(spark: SparkSession, output: str) -> DataFrame:
    return UpsertLog(output, ["word"]).current(spark)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, release what it held in
    memory, and re-raise its failure."""
    try:
        query.awaitTermination()
    finally:
        release(query)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
