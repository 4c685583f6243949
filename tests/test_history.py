"""Accounts, networks and the model over time, on small tables; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import ipaddress
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loginlens.operators import account_history as history
from loginlens.operators import campaigns, model, monitoring, normalize, staging
from loginlens.plans import inputs, monitoring_jobs
from loginlens.session import job_folder
from loginlens.sources.tables import LOGIN_ATTEMPTS_SCHEMA
from loginlens.streaming import jobs as streams
from tests.conftest import folder, rows_of
from tests.fixtures import login

NOON = dt.datetime(2020, 3, 1, 12)


def at(**after) -> str:
    return (NOON + dt.timedelta(**after)).isoformat(" ")


def attempt(login_id, when, ok=True, taken=False, country="NO", user=1, ip="10.0.0.1", attack=False, asn=1):
    return login(login_id, when, country, asn, "Firefox 78.0", "iOS 13", "mobile", ok, attack, taken, user_id=user, ip=ip)


def table(spark, rows):
    return spark.createDataFrame(rows, LOGIN_ATTEMPTS_SCHEMA)


def test_risk_follows_its_formula_by_hand(spark):
    rows = [attempt(1, at()), attempt(2, at(), country=" no"), attempt(3, at(hours=1), country="US"),
            attempt(4, at(hours=2), ok=False), attempt(5, None), attempt(3, at(hours=1), country="US")]
    got = {r.login_id: r for r in history.risk_scores(history.login_traits(staging.clean_logins(table(spark, rows)))).collect()}
    assert {i: r.history_logins for i, r in got.items()} == {1: 0, 2: 0, 3: 2, 4: 3, 5: 0}
    assert got[1].risk == got[2].risk == got[5].risk == 0.0
    # Country NO has 4 of 5 logins and US one; the other traits never change.
    assert got[3].risk == pytest.approx(math.log(0.2 * 3 / 0.2) + 4 * math.log(3 / 3))
    assert got[4].risk == pytest.approx(math.log(0.8 * 4 / 2.8))


def test_accounts_cut_by_day_have_the_same_risk(spark, data_root):
    logins = inputs.logins(spark, folder(data_root, "sf0.001"))
    whole = rows_of(history.risk_scores(history.login_traits(logins)))
    cut = history.login_traits(logins, busy_logins=3)
    assert cut.where("piece is not null").count() > 100
    assert rows_of(history.risk_scores(cut)) == whole


def test_more_logins_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(history, "TASK_LOGINS", 50)
    rows = [attempt(i, at(minutes=i), country="NU"[i % 2], user=i // 5) for i in range(1000)]
    traits = history.login_traits(table(spark, rows))
    assert traits.rdd.getNumPartitions() == 20
    tasks = history.risk_scores(traits).withColumn("task", F.spark_partition_id()).groupBy("task").count()
    assert tasks.agg(F.max("count")).first()[0] <= 150


def test_scores_need_no_second_shuffle_by_account(spark):
    rows = [attempt(i, at(hours=7 * i), country=[None, "US"][i % 2], user=[None, 1][i // 10]) for i in range(20)]
    # Every login comes twice, and account 1 is cut by day; logins without an account share a history.
    traits = history.login_traits(table(spark, 2 * rows), busy_logins=15)
    assert traits.where("piece is not null").count() == 10
    scores = history.risk_scores(traits)
    assert "hashpartitioning(user_id" not in scores._jdf.queryExecution().executedPlan().toString()
    assert {r.login_id: r.history_logins for r in scores.collect()} == {i: i % 10 for i in range(20)}
    assert {r.login_id: r.country_before for r in traits.collect()} == {i: i % 10 // 2 for i in range(20)}


def test_networks_stay_numbers_until_their_shares_are_needed(spark):
    rows = [attempt(i, at(hours=7 * i), asn=[None, 7][i % 2]) for i in range(20)]
    whole, cut = (history.login_traits(table(spark, rows), busy_logins=n) for n in (99, 9))
    for traits in (whole, cut):
        assert dict(traits.dtypes)["asn"] == "bigint"
        assert {r.login_id: (r.asn, r.asn_before) for r in traits.collect()} == {
            i: ([None, 7][i % 2], i // 2) for i in range(20)}
    assert rows_of(history.risk_scores(cut)) == rows_of(history.risk_scores(whole))


def test_traits_with_too_many_values_to_broadcast_have_the_same_risk(spark, monkeypatch):
    rows = [attempt(i, at(minutes=i), country=[None, "", "US", "NO"][i % 4], user=i % 7, asn=i % 50) for i in range(200)]
    traits = history.login_traits(staging.clean_logins(table(spark, rows)))
    broadcast = rows_of(history.risk_scores(traits))
    monkeypatch.setattr(history, "fits_broadcast", lambda shares: shares.count() <= 3)
    assert rows_of(history.risk_scores(traits)) == broadcast and len(broadcast) == 200


def test_thresholds_without_logins_are_filled(spark):
    scores = spark.createDataFrame([(-1.5, False), (2.0, True), (2.5, False)], "risk double, is_account_takeover boolean")
    got = [tuple(r) for r in history.threshold_tradeoff(scores).collect()]
    assert got == [(-2, 2, 1, 1.0, 1.0), (-1, 1, 1, 0.5, 1.0), (0, 1, 1, 0.5, 1.0), (1, 1, 1, 0.5, 1.0), (2, 1, 1, 0.5, 1.0)]
    assert history.threshold_tradeoff(scores.where("risk > 9")).collect() == []
    harmless = history.threshold_tradeoff(scores.where("not is_account_takeover")).first()
    assert harmless.takeover_share is None


def test_lead_up_includes_the_start_of_the_day_before_but_not_the_takeover_itself(spark):
    rows = [attempt(1, at(days=-1), ok=False, ip="a"), attempt(2, at(days=-1, microseconds=-1), ok=False, ip="b"),
            attempt(3, at(hours=-1), ok=False, ip="a"), attempt(3, at(hours=-1), ok=False, ip="a"),
            attempt(4, at(), ok=False, ip="c"), attempt(5, at(days=-40), country=" us "),
            attempt(6, at(days=-40)), attempt(7, at(days=-2), taken=True), attempt(8, at(), taken=True),
            attempt(9, None, taken=True), attempt(10, at(hours=-1), ok=False, user=2)]
    got = {r.login_id: r for r in history.takeover_lead_up(table(spark, rows)).collect()}
    assert set(got) == {7, 8, 9}
    assert (got[8].failed_before, got[8].addresses_before, got[8].previous_login_id) == (2, 1, 6)
    assert (got[7].failed_before, got[7].previous_country) == (0, "NO")
    assert got[9][4:] == (0, 0, None, None, None)


def test_travel_within_an_hour_across_midnight(spark):
    rows = [attempt(1, at(hours=11, minutes=30)), attempt(2, at(hours=12, minutes=29), country="us"),
            attempt(3, at(hours=12, minutes=29), country="US"), attempt(4, at(hours=12, minutes=29), country="SE"),
            attempt(5, at(hours=12, minutes=40), country=None), attempt(6, at(hours=13, minutes=29), country="NO"),
            attempt(7, at(hours=13, minutes=30), ok=False, country="DE"), attempt(2, at(hours=12, minutes=29), country="us")]
    got = sorted((r.previous_login_id, r.login_id) for r in history.impossible_travel(table(spark, rows)).collect())
    assert got == [(1, 2), (3, 4)]


def test_backtest_equals_a_fit_on_the_earlier_months(spark, data_root):
    logins = inputs.logins(spark, folder(data_root, "sf0.01")).withColumn("month", monitoring.month_of())
    rows = normalize.ml_preprocess(logins, "month").where("month < '2020-05-01' or month is null").persist()
    got = monitoring.monthly_backtest(rows).collect()
    assert [str(r.month) for r in got] == ["2020-03-01", "2020-04-01"]
    assert got[0].train_rows + got[0].test_rows == got[1].train_rows
    indexer = model.indexer_from(model.category_index(rows))
    assembled = model.assemble(rows, indexer)
    fitted = model.fit_takeover_model(assembled.where("month < '2020-04-01'"), indexer)
    auc = model.area_under_roc(model.scored(fitted, assembled.where("month = '2020-04-01'")))
    assert got[1].auc == pytest.approx(auc, rel=0.01)
    none = monitoring.monthly_backtest(rows.where("not is_account_takeover")).collect()
    assert [(r.test_takeovers, r.auc) for r in none] == [(0, None), (0, None)]
    assert monitoring.monthly_backtest(rows.where("month is null")).collect() == []


def ranges_by_hand(addresses, share):
    """Widening one length after another, counting what no narrower range explains."""
    left, found = Counter(addresses), {}
    for i in range(4):
        bits = {v: monitoring.RANGE_BITS[v][i] for v in (4, 6)}
        every, rest = Counter(), Counter()
        for a in addresses:
            every[ipaddress.ip_network((a, bits[a.version]), strict=False)] += 1
        for a, n in left.items():
            rest[ipaddress.ip_network((a, bits[a.version]), strict=False)] += n
        for net, n in rest.items():
            if n >= share * len(addresses):
                found[str(net)] = (every[net], n)
                left = Counter({a: c for a, c in left.items() if a.version != net.version or a not in net})
    return found


def test_only_busy_hours_look_up_the_weeks_before(spark):
    ids = iter(range(1000))
    rows = [attempt(next(ids), at(weeks=week, minutes=i), ok=i > 0 or week % 2 > 0, asn=asn)
            for asn in (1, None, 0) for week in range(5) for i in range(10)]
    # The sixth week has too many failures, except in network 0; every login is delivered twice.
    rows += [attempt(next(ids), at(weeks=5, minutes=i), ok=i >= (0 if asn == 0 else 6), asn=asn)
             for asn in (1, None, 0) for i in range(10)]
    hours = monitoring.failure_rate_anomalies(table(spark, 2 * rows + [attempt(2000, None, ok=False)]))
    got = {r.asn: tuple(r)[1:] for r in hours.collect()}
    week = (NOON + dt.timedelta(weeks=5), 10, 6, 0.6, 0.1, 0.0)
    assert got == {1: week, None: week}
    plan = hours._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Quiet hours are gone before the weeks are multiplied, and both sides of the join read the same counts.
    assert re.search(r"Generate explode.*?Filter [^\n]*>= 5\)", plan, re.S) and "ReusedExchange" in plan


def test_address_ranges_equal_a_direct_count(spark):
    rng = random.Random(1)
    texts = ["10.%d.%d.%d" % (rng.choice([1, 1, 2, 3]), rng.choice([0, 0, 0, rng.randrange(99)]), rng.choice([7, rng.randrange(256)]))
             for _ in range(400)] + ["2001:db8::%x:1" % rng.randrange(40) for _ in range(50)] + ["::ffff:1.2.3.4"] * 20
    bad = ["10.01.0.1", "", " ", "300.1.1.1", "host", "fe80::1%eth0"]
    logins = table(spark, [attempt(i, at(), ip=f" {t}" if i % 2 else t.upper(), attack=True) for i, t in enumerate(texts + bad)]
                   + [attempt(0, at(), ip=texts[0], attack=True), attempt(999, at(), ip="9.9.9.9")])
    got = {r.address_range: (r.attack_logins, r.unexplained_logins)
           for r in monitoring.attack_address_ranges(logins, 0.05).collect()}
    want = ranges_by_hand([ipaddress.ip_address(t) for t in texts], 0.05)
    assert {str(ipaddress.ip_network(r)): n for r, n in got.items()} == {str(ipaddress.ip_network(r)): n for r, n in want.items()}
    assert not any("." in r for r in got if ":" in r)
    assert monitoring.attack_address_ranges(logins.where("login_id = 999")).collect() == []


def test_daily_summaries_take_late_logins_without_the_earlier_ones(spark, data_root):
    logins = inputs.raw_logins(spark, folder(data_root, "sf0.01"))
    base = job_folder(spark, "test_daily_accounts")
    early = F.xxhash64("login_id") % 3 == 0
    monitoring_jobs.add_daily_accounts(logins.where(early), os.path.join(base, "1"))
    monitoring_jobs.add_daily_accounts(logins.where(~early), os.path.join(base, "2"), stored=os.path.join(base, "1"))
    stored = spark.read.parquet(os.path.join(base, "2"))
    days = {}
    for r in logins.where("login_successful and login_ts is not null").select("user_id", "login_ts").collect():
        days.setdefault(r.login_ts.date(), set()).add(r.user_id)

    def exact(day, span):
        return len(set().union(*(days.get(day - dt.timedelta(i), ()) for i in range(span))))

    got = monitoring.rolling_accounts(stored).collect()
    assert {r.login_date for r in got} == set(days)
    for r in got:
        for span, estimate in zip((1, 7, 30), r[1:]):
            n = exact(r.login_date, span)
            assert estimate == n if n <= 100 else abs(estimate - n) <= 0.05 * n
    some = monitoring.accounts_between(stored, "2020-03-01", "2020-03-07").first().accounts
    assert abs(some - exact(dt.date(2020, 3, 7), 7)) <= 0.05 * some
    assert monitoring.accounts_between(stored, "1999-03-01", "1999-03-07").first().accounts == 0


def test_pairs_survive_a_restart_and_come_once(spark):
    base = job_folder(spark, "test_pairs")
    inbox, out, checkpoint = (os.path.join(base, p) for p in ("inbox", "out", "checkpoint"))
    first = [attempt(1, at(hours=-1), ok=False), attempt(2, at()), attempt(3, at(), ok=False),
             attempt(4, at(hours=-1, microseconds=-1), ok=False), attempt(5, at(), user=2), attempt(6, None, ok=False)]
    late = [attempt(2, at()), attempt(7, at(minutes=-5), ok=False), attempt(1, at(hours=-1), ok=False)]
    for rows in (first, late):
        table(spark, rows).coalesce(1).write.mode("append").parquet(inbox)
        streams.run_to_end(streams.start_success_after_failures(spark, inbox, out, checkpoint))
    got = sorted((r.login_id, r.failed_login_id) for r in spark.read.parquet(out).collect())
    assert got == [(2, 1), (2, 7)]


def test_pairs_of_a_busy_account_meet_by_time(spark, capsys):
    rng = random.Random(5)
    rows = [attempt(i, at(minutes=rng.randrange(0, 900, 15)), ok=i % 3 > 0) for i in range(200)]
    base = job_folder(spark, "test_busy_pairs")
    inbox, out, checkpoint = (os.path.join(base, p) for p in ("inbox", "out", "checkpoint"))
    table(spark, rows).write.parquet(inbox)
    query = streams.start_success_after_failures(spark, inbox, out, checkpoint)
    streams.run_to_end(query)
    logins = table(spark, rows).collect()
    assert sorted((r.login_id, r.failed_login_id) for r in spark.read.parquet(out).collect()) == sorted(
        (a.login_id, b.login_id) for a in logins for b in logins if a.login_successful and not b.login_successful
        and dt.timedelta() < a.login_ts - b.login_ts <= dt.timedelta(hours=1))
    query.explain()
    assert re.search(r"SymmetricHashJoin \[user_id#\d+L?, span#", capsys.readouterr().out)


def test_campaigns_follow_accounts_and_addresses(spark):
    rows = [attempt(9, at(), taken=True, user=1, ip="A"), attempt(3, at(days=7), taken=True, user=1, ip="b"),
            attempt(5, at(days=14), taken=True, user=2, ip=" B "), attempt(5, at(days=14), taken=True, user=2, ip=" B "),
            attempt(6, at(days=21, microseconds=1), taken=True, user=2, ip="c"), attempt(7, None, taken=True, user=2, ip="c"),
            attempt(8, at(days=14), taken=True, user=4, ip=" "), attempt(2, at(days=14), taken=True, user=5, ip=""),
            attempt(1, at(), user=1, ip="a")]
    members = campaigns.campaign_members(table(spark, rows))
    assert {r.login_id: r.campaign_id for r in members.collect()} == {9: 3, 3: 3, 5: 3, 6: 6, 7: 7, 8: 8, 2: 2}
    got = {r.campaign_id: tuple(r)[1:4] for r in campaigns.takeover_campaigns(members).collect()}
    assert got[3] == (3, 2, 2) and got[8] == (1, 1, 0)
    assert campaigns.campaign_members(table(spark, [])).collect() == []


def test_streamed_sessions_equal_the_batch_after_a_restart_and_late_logins(spark, data_root):
    base = job_folder(spark, "test_sessions")
    inbox, out, checkpoint = (os.path.join(base, p) for p in ("inbox", "out", "checkpoint"))
    first = [attempt(1, at()), attempt(2, at(minutes=30), ok=False), attempt(3, at(minutes=90), ip="b"),
             attempt(4, at(minutes=120, microseconds=1)), attempt(5, at(), user=2), attempt(6, None)]
    # The first of these joins two sessions; the others are a copy, an earlier beginning, and an account's next session.
    late = [attempt(7, at(minutes=60), ip="c"), attempt(1, at()), attempt(8, at(minutes=-20), user=2), attempt(9, at(days=1))]
    for rows in (first, late):
        table(spark, rows).coalesce(1).write.mode("append").parquet(inbox)
        streams.run_to_end(streams.start_activity_sessions(spark, inbox, out, checkpoint))
    got = rows_of(streams.activity_sessions_result(spark, out))
    assert got == rows_of(history.activity_sessions(table(spark, first + late)))
    assert sorted(r[3:] for r in got) == [(1, 0, 1), (1, 0, 1), (2, 0, 1), (4, 1, 3)]


def test_streamed_sessions_of_a_whole_table(spark, data_root):
    source = os.path.join(folder(data_root, "odd"), "login_attempts.parquet")
    base = job_folder(spark, "test_sessions")
    out = os.path.join(base, "out")
    streams.run_to_end(streams.start_activity_sessions(spark, source, out, os.path.join(base, "checkpoint")))
    want = history.activity_sessions(inputs.raw_logins(spark, folder(data_root, "odd")))
    assert rows_of(streams.activity_sessions_result(spark, out)) == rows_of(want)
