"""Hand-worked results on the small made-up tables, row order included."""

from __future__ import annotations

import pytest

from loginlens.plans import network_jobs, session_jobs, staging_jobs, word_jobs
from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def edge(spark):
    return write_tables(spark)


def ordered(df):
    return [tuple(r) for r in df.collect()]


def test_logins_per_minute_leaves_zero_cells_null(spark, edge):
    assert ordered(session_jobs.logins_per_minute(spark, edge)) == [
        (None, None, 1), (5, 1, 1), (720, 1, None), (1439, 1, None)]


def test_logins_per_day_merges_years_and_shows_day_zero(spark, edge):
    assert ordered(session_jobs.logins_per_day(spark, edge)) == [
        (0, 0, 1), (60, 2, 1), (61, 0, 0), (366, 1, 0)]


def test_top_countries_ties_and_null_country(spark, edge):
    rows = ordered(session_jobs.top_countries(spark, edge))
    assert [(c, n) for c, n, _ in rows] == [("NO", 2), ("US", 2), ("NA", 1), (None, 1)]
    assert [round(p, 2) for _, _, p in rows] == [33.33, 33.33, 16.67, 16.67]
    assert sum(p for _, _, p in rows) == pytest.approx(100.0)


def test_device_usage_has_two_hour_zero_rows(spark, edge):
    assert ordered(session_jobs.device_usage_by_hour(spark, edge)) == [
        (0, 1, 0, 0), (0, 1, 1, 0), (12, 0, 0, 0), (23, 0, 0, 1)]


def test_top_orgs_by_logins_two_unknown_rows(spark, edge):
    assert ordered(network_jobs.top_orgs_by_logins(spark, edge)) == [
        ("Acme", 2), ("Beta", 2), ("Unknown", 2), ("Unknown", 1)]


def test_top_orgs_by_attacks_null_flag_is_normal(spark, edge):
    assert ordered(network_jobs.top_orgs_by_attacks(spark, edge)) == [
        ("Beta", 2, 2, 0), ("Acme", 2, 1, 1), ("Unknown", 2, 1, 1), ("Unknown", 1, 0, 1)]


def test_top_orgs_by_takeovers_only_with_takeovers(spark, edge):
    assert ordered(network_jobs.top_orgs_by_takeovers(spark, edge)) == [
        ("Unknown", 2), ("Acme", 1)]


def test_takeovers_by_os_keeps_null_os(spark, edge):
    assert ordered(network_jobs.takeovers_by_os(spark, edge)) == [
        ("Windows XP", 1), ("iOS", 1), (None, 1)]


def test_attacks_by_os_counts_duplicate_registry_rows(spark, edge):
    assert ordered(network_jobs.attacks_by_os(spark, edge)) == [
        ("Windows", 2), ("Windows XP", 1), ("iOS", 1)]


def test_enrich_multiplies_and_keeps_unmatched(spark, edge):
    rows = network_jobs.enrich_with_asn(spark, edge).collect()
    assert len(rows) == 7
    by_login = {}
    for r in rows:
        by_login.setdefault(r["login_id"], []).append(r["domain"])
    assert sorted(by_login[3]) == ["b1.example", "b2.example"]
    assert by_login[4] == [None] and by_login[5] == [None]


def test_enrich_unique_never_multiplies(spark, edge):
    rows = network_jobs.enrich_with_asn_unique(spark, edge).collect()
    assert len(rows) == 6
    assert {r["login_id"]: r["domain"] for r in rows}[3] == "b1.example"


def test_session_text_of_time(spark, edge):
    rows = {r["login_id"]: r["login_time"] for r in staging_jobs.sessions_sql_view(spark, edge).collect()}
    assert rows[1] == "00:05:10.77"
    assert rows[2] == "00:05:59"
    assert rows[5] is None


def test_word_count_rules(spark, edge):
    counts = {r["word"]: r["n"] for r in word_jobs.word_count(spark, edge).collect()}
    assert counts == {"": 3, "a": 1, "b": 1, "a\tb": 1, "A": 1, "a,": 1,
                      "cafe\u0301": 1, "caf\u00e9": 1}
    stats = word_jobs.word_count_per_line_stats(spark, edge).first()
    assert tuple(stats) == (6, 1, 10, 3)


def test_validate_names_first_missing_column(spark, edge):
    rows = sorted(tuple(r) for r in staging_jobs.validate_logins(spark, edge).collect())
    assert rows == [(5, "login_ts"), (6, "login_successful")]


def test_salted_join_equals_broadcast_join(spark, data_root):
    from loginlens.operators import enrich
    from loginlens.plans import inputs
    from tests.conftest import folder, rows_of
    path = folder(data_root, "odd")
    sources, named = inputs.sources(spark, path), inputs.named_registry(spark, path)
    broadcast = enrich.enrich_with_asn(sources, named)
    salted = enrich.enrich_with_asn(sources, named, broadcast_rows=0, salts=7)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan or "_salt" in plan
    assert rows_of(salted) == rows_of(broadcast)


def test_salting_spreads_a_hot_asn_over_tasks(spark):
    from pyspark.sql import functions as F
    from loginlens.operators import enrich
    from tests.conftest import rows_of
    # Made-up skew: one ASN carries a third of 3,000 rows.
    sources = spark.range(0, 3000).select(
        F.col("id").alias("login_id"),
        F.when(F.col("id") % 3 == 0, F.lit(64512)).otherwise(F.col("id") % 50 + 64513).alias("asn"),
        (F.col("id") % 10 == 0).alias("is_attack_ip"), F.lit(False).alias("is_account_takeover"),
        F.lit("mobile").alias("device_type"), F.lit("Chrome").alias("browser_name"),
        F.lit("Android").alias("os_name"))
    named = spark.createDataFrame([(64512, "Hosting", "h.example"), (64513, "Telco", "t.example")],
                                  "asn bigint, name string, domain string")
    plain = enrich.enrich_with_asn(sources, named)
    # Keep the shuffle layout visible: no run-time coalescing or broadcast.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        salted = enrich.enrich_with_asn(sources, named, broadcast_rows=0, salts=8)
        assert rows_of(salted) == rows_of(plain)
        tasks = (salted.where(F.col("asn") == 64512)
                 .select(F.spark_partition_id().alias("task")).distinct().count())
        unsalted = (sources.join(named, "asn", "left").where(F.col("asn") == 64512)
                    .select(F.spark_partition_id().alias("task")).distinct().count())
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert unsalted == 1 and tasks > 1


def test_join_settings_come_from_the_session(spark, data_root):
    from loginlens.operators import enrich
    from loginlens.plans import inputs
    from tests.conftest import folder
    path = folder(data_root, "sf0.001")
    sources, named = inputs.sources(spark, path), inputs.named_registry(spark, path)
    spark.conf.set(enrich.BROADCAST_ROWS_SETTING, "0")
    try:
        plan = enrich.enrich_with_asn(sources, named)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(enrich.BROADCAST_ROWS_SETTING)
    assert "_salt" in plan


def test_failure_bursts_count_untimed_failures_only_in_total(spark, edge):
    import datetime as dt
    rows = ordered(session_jobs.failure_bursts_by_account(spark, edge))
    assert rows == [(1, dt.datetime(2020, 2, 29, 0, 0), 1, 2)]


def test_aggregated_join_without_broadcast_gives_same_reports(spark, data_root):
    from loginlens.operators import enrich, network_reports
    from loginlens.plans import inputs
    from tests.conftest import folder, rows_of
    path = folder(data_root, "odd")
    sources, named = inputs.sources(spark, path), inputs.named_registry(spark, path)
    broadcast = enrich.org_activity(sources, named, ("os_name",))
    shuffled = enrich.org_activity(sources, named, ("os_name",), broadcast_rows=0)
    for report in (network_reports.top_orgs_by_logins, network_reports.attacks_by_os,
                   network_reports.attack_rate_by_org):
        assert rows_of(report(shuffled)) == rows_of(report(broadcast))
