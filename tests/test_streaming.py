"""Streaming jobs: results after a stop and restart, and after a replayed batch,
equal the batch jobs over all rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from loginlens.plans import network_jobs, session_jobs, staging_jobs
from loginlens.streaming import jobs as streams
from tests.conftest import folder, rows_of

PARTS = 4


def _split_into_files(spark, source: str, target: str, table: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` files written one after another, oldest first,
    keeping arrival order; returns the file paths."""
    rows = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    ordered = rows.withColumn("_n", F.monotonically_increasing_id())
    total = ordered.count()
    files = []
    for i in range(parts):
        part_dir = os.path.join(target, f"_part{i}")
        (ordered.orderBy("_n").limit(total).where(
            (F.col("_n") % parts) == i).drop("_n").coalesce(1).write.parquet(part_dir))
        name = [f for f in os.listdir(part_dir) if f.endswith(".parquet")][0]
        files.append(os.path.join(part_dir, name))
    return files


@pytest.fixture(scope="module")
def parts(spark, data_root):
    base = tempfile.mkdtemp(prefix="loginlens-stream-input-")
    return base, _split_into_files(spark, folder(data_root, "odd"), base, "login_attempts", PARTS)


def _stage(paths: list[str], inbox: str) -> None:
    """Place files into the stream's input folder, one at a time."""
    os.makedirs(inbox, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(inbox, f"{len(os.listdir(inbox)):03d}.parquet"))
        time.sleep(0.01)


def _run_in_two_goes(start, inbox_files, workdir, **kw):
    inbox = os.path.join(workdir, "inbox")
    out, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    _stage(inbox_files[:2], inbox)
    streams.run_to_end(start(inbox, out, ckpt, max_files_per_trigger=1, **kw))
    _stage(inbox_files[2:], inbox)
    streams.run_to_end(start(inbox, out, ckpt, max_files_per_trigger=1, **kw))
    return inbox, out, ckpt


def _forget_last_commit(ckpt: str) -> None:
    """Drop the last batch's commit marker so that the restarted query replays it."""
    commits = os.path.join(ckpt, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_minute_counts_survive_restart_and_replay(spark, data_root, parts):
    _, files = parts
    work = tempfile.mkdtemp(prefix="loginlens-stream-")
    # compact after every second batch so that reads combine a snapshot and later batches
    start = lambda i, o, c, **kw: streams.start_logins_per_minute(spark, i, o, c, compact_every=2, **kw)
    inbox, out, ckpt = _run_in_two_goes(start, files, work)
    expected = rows_of(session_jobs.logins_per_minute(spark, folder(data_root, "odd")))
    assert rows_of(streams.logins_per_minute_result(spark, out)) == expected
    assert os.listdir(os.path.join(out, "compacted"))
    _forget_last_commit(ckpt)
    streams.run_to_end(start(inbox, out, ckpt, max_files_per_trigger=1))
    assert rows_of(streams.logins_per_minute_result(spark, out)) == expected


def test_top_countries_ranking_after_restart(spark, data_root, parts):
    _, files = parts
    work = tempfile.mkdtemp(prefix="loginlens-stream-")
    start = lambda i, o, c, **kw: streams.start_top_countries(spark, i, o, c, **kw)
    _, out, _ = _run_in_two_goes(start, files, work)
    got = [tuple(r) for r in streams.top_countries_result(spark, out).collect()]
    want = [tuple(r) for r in session_jobs.top_countries(spark, folder(data_root, "odd")).collect()]
    assert got == want


def test_dedupe_passes_each_login_once_across_restarts(spark, data_root, parts):
    _, files = parts
    work = tempfile.mkdtemp(prefix="loginlens-stream-")
    start = lambda i, o, c, **kw: streams.start_dedupe_logins(spark, i, o, c, **kw)
    inbox, out, ckpt = _run_in_two_goes(start, files, work)
    _forget_last_commit(ckpt)
    streams.run_to_end(start(inbox, out, ckpt, max_files_per_trigger=1))
    got = spark.read.parquet(out)
    assert got.count() == got.select("login_id").distinct().count()
    want = staging_jobs.dedupe_logins(spark, folder(data_root, "odd"))
    assert rows_of(got) == rows_of(want)


def test_session_rows_written_once_each(spark, data_root, parts):
    _, files = parts
    work = tempfile.mkdtemp(prefix="loginlens-stream-")
    start = lambda i, o, c, **kw: streams.start_normalize_sessions(spark, i, o, c, **kw)
    inbox, out, ckpt = _run_in_two_goes(start, files, work)
    _forget_last_commit(ckpt)
    streams.run_to_end(start(inbox, out, ckpt, max_files_per_trigger=1))
    got = spark.read.parquet(out)
    want = staging_jobs.sessions_sql_view(spark, folder(data_root, "odd"))
    assert rows_of(got) == rows_of(want)


def test_os_counts_with_registry_after_restart(spark, data_root, parts):
    _, files = parts
    odd = folder(data_root, "odd")
    registry = os.path.join(odd, "asn_registry.parquet")
    work = tempfile.mkdtemp(prefix="loginlens-stream-")
    start = lambda i, o, c, **kw: streams.start_takeovers_by_os(spark, i, registry, o, c, **kw)
    _, out, _ = _run_in_two_goes(start, files, work)
    assert rows_of(streams.takeovers_by_os_result(spark, out)) == rows_of(
        network_jobs.takeovers_by_os(spark, odd))


def test_hourly_windows_close_after_lateness(spark, data_root):
    odd = folder(data_root, "odd")
    work = tempfile.mkdtemp(prefix="loginlens-stream-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    streams.run_to_end(streams.start_hourly_org_attacks(
        spark, os.path.join(odd, "login_attempts.parquet"),
        os.path.join(odd, "asn_registry.parquet"), out, ckpt, lateness="0 seconds"))
    windows = spark.read.parquet(out)
    # One pass over a single file: every window ending before the watermark
    # (the last event time) is closed and written, each with positive counts.
    assert windows.where("attack_logins <= 0").count() == 0
    assert windows.where("window_end <= window_start").count() == 0
    assert windows.count() > 0


def test_hourly_windows_equal_batch_counts_of_closed_windows(spark, data_root):
    from loginlens.operators import enrich
    from loginlens.plans import inputs
    odd = folder(data_root, "odd")
    work = tempfile.mkdtemp(prefix="loginlens-stream-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    streams.run_to_end(streams.start_hourly_org_attacks(
        spark, os.path.join(odd, "login_attempts.parquet"),
        os.path.join(odd, "asn_registry.parquet"), out, ckpt, lateness="1 hour"))
    emitted = spark.read.parquet(out)
    logins = inputs.logins(spark, odd).where("is_attack_ip AND login_ts IS NOT NULL")
    named = inputs.named_registry(spark, odd)
    batch = (logins.select("login_ts", "asn")
             .join(enrich.registry_lookup(named, ("name",)), "asn", "left")
             .groupBy(F.window("login_ts", "1 hour").alias("w"), "name")
             .agg(F.count("*").alias("attack_logins"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "name", "attack_logins"))
    # A single micro-batch admits every row; the windows written are those
    # ending at or before the last event time minus the allowance.
    last = logins.agg(F.max("login_ts")).first()[0]
    closed = batch.where(F.col("window_end") <= F.lit(last - dt.timedelta(hours=1)))
    assert rows_of(emitted) == rows_of(closed)


def test_ranking_stream_keeps_published_order(spark, data_root):
    odd = folder(data_root, "odd")
    work = tempfile.mkdtemp(prefix="loginlens-stream-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    streams.run_to_end(streams.start_top_orgs_by_attacks(
        spark, os.path.join(odd, "login_attempts.parquet"),
        os.path.join(odd, "asn_registry.parquet"), out, ckpt))
    got = [tuple(r) for r in streams.top_orgs_by_attacks_result(spark, out).collect()]
    want = [tuple(r) for r in network_jobs.top_orgs_by_attacks(spark, odd).collect()]
    assert got == want


def test_hourly_windows_follow_wall_clock_in_any_session_zone(spark, data_root):
    odd = folder(data_root, "odd")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        work = tempfile.mkdtemp(prefix="loginlens-stream-")
        out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
        streams.run_to_end(streams.start_hourly_org_attacks(
            spark, os.path.join(odd, "login_attempts.parquet"),
            os.path.join(odd, "asn_registry.parquet"), out, ckpt))
        windows = spark.read.parquet(out)
        misaligned = windows.where((F.minute("window_start") != 0) | (F.second("window_start") != 0))
        assert windows.count() > 0 and misaligned.count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_result_before_any_batch_fails_clearly(spark):
    from loginlens.streaming.sinks import SnapshotLog, UpsertLog
    empty = tempfile.mkdtemp(prefix="loginlens-stream-")
    with pytest.raises(RuntimeError, match="no micro-batch"):
        UpsertLog(empty, ["k"]).current(spark)
    with pytest.raises(RuntimeError, match="no micro-batch"):
        SnapshotLog(empty, None).current(spark)


def _batch_equivalents(spark, odd):
    from loginlens.plans import word_jobs
    return {
        "logins_per_day": (lambda i, o, c, **kw: streams.start_logins_per_day(spark, i, o, c, **kw),
                           lambda o: streams.logins_per_day_result(spark, o),
                           lambda: session_jobs.logins_per_day(spark, odd)),
        "attacks_by_os": (lambda i, o, c, **kw: streams.start_attacks_by_os(
                              spark, i, os.path.join(odd, "asn_registry.parquet"), o, c, **kw),
                          lambda o: streams.attacks_by_os_result(spark, o),
                          lambda: network_jobs.attacks_by_os(spark, odd)),
        "top_orgs_by_attacks": (lambda i, o, c, **kw: streams.start_top_orgs_by_attacks(
                                    spark, i, os.path.join(odd, "asn_registry.parquet"), o, c, **kw),
                                lambda o: streams.top_orgs_by_attacks_result(spark, o),
                                lambda: network_jobs.top_orgs_by_attacks(spark, odd)),
        "word_count": (lambda i, o, c, **kw: streams.start_word_count(spark, i, o, c, **kw),
                       lambda o: streams.word_count_result(spark, o),
                       lambda: word_jobs.word_count(spark, odd)),
    }


@pytest.mark.parametrize("name", ["logins_per_day", "attacks_by_os", "top_orgs_by_attacks",
                                  "word_count"])
def test_every_count_stream_survives_restart_and_replay(spark, data_root, parts, name):
    odd = folder(data_root, "odd")
    start, result, batch = _batch_equivalents(spark, odd)[name]
    if name == "word_count":
        base = tempfile.mkdtemp(prefix="loginlens-stream-lines-")
        files = _split_into_files(spark, odd, base, "text_lines", PARTS)
    else:
        files = parts[1]
    work = tempfile.mkdtemp(prefix="loginlens-stream-")
    inbox, out, ckpt = _run_in_two_goes(start, files, work)
    _forget_last_commit(ckpt)
    streams.run_to_end(start(inbox, out, ckpt, max_files_per_trigger=1))
    assert rows_of(result(out)) == rows_of(batch())


def test_scoring_stream_writes_each_delivery_once(spark, data_root, parts):
    from loginlens.plans import inputs
    from loginlens.plans.model_jobs import fit_compact
    odd = folder(data_root, "odd")
    fitted, compact = fit_compact(inputs.classification(spark, odd))
    compact.unpersist()
    work = tempfile.mkdtemp(prefix="loginlens-stream-")
    model_path = os.path.join(work, "model")
    fitted.write().overwrite().save(model_path)
    start = lambda i, o, c, **kw: streams.start_takeover_scoring(spark, i, model_path, o, c, **kw)
    inbox, out, ckpt = _run_in_two_goes(start, parts[1], os.path.join(work, "run"))
    _forget_last_commit(ckpt)
    streams.run_to_end(start(inbox, out, ckpt, max_files_per_trigger=1))
    scored = spark.read.parquet(out)
    raw = inputs.raw_logins(spark, odd)
    assert rows_of(scored.select("login_id")) == rows_of(raw.select("login_id"))


def test_finished_stream_releases_its_fixed_registry(spark, data_root):
    odd = folder(data_root, "odd")
    work = tempfile.mkdtemp(prefix="loginlens-stream-")
    query = streams.start_attacks_by_os(spark, os.path.join(odd, "login_attempts.parquet"),
                                        os.path.join(odd, "asn_registry.parquet"),
                                        os.path.join(work, "out"), os.path.join(work, "ckpt"))
    held = list(streams._HELD.get(query.id, []))
    assert held and held[0].storageLevel.useMemory
    streams.run_to_end(query)
    assert query.id not in streams._HELD
    assert not held[0].storageLevel.useMemory


def test_results_ignore_folders_that_are_still_being_written(spark, tmp_path):
    from loginlens.streaming.sinks import SnapshotLog, UpsertLog
    counts = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int").coalesce(1)
    upserts = UpsertLog(str(tmp_path / "upserts"), ["k"], compact_every=2)
    for batch in range(3):
        upserts.write(counts.withColumn("n", counts.n + batch), batch)
    reports = SnapshotLog(str(tmp_path / "reports"), lambda df: df)
    reports.write(counts, 0)
    for unfinished in ("upserts/log/batch_id=3", "upserts/compacted/upto=4", "reports/batch_id=1"):
        (tmp_path / unfinished).mkdir(parents=True)
    assert rows_of(upserts.current(spark)) == [("a", 3), ("b", 4)]
    assert rows_of(reports.current(spark)) == [("a", 1), ("b", 2)]
