"""Laws that hold for any input: generated login rows, checked against each report."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loginlens.operators import enrich, network_reports, normalize, session_reports, staging, words
from loginlens.sources.tables import ASN_REGISTRY_SCHEMA, LOGIN_ATTEMPTS_SCHEMA
from tests.conftest import rows_of

text = st.one_of(st.none(), st.sampled_from(["", " ", "US", " us", "NA", "Unknown", "a\tb"]))
flag = st.one_of(st.none(), st.booleans())
moment = st.one_of(st.none(), st.datetimes(dt.datetime(2020, 1, 1), dt.datetime(2021, 12, 31)))
browser = st.one_of(st.none(), st.sampled_from(["Chrome 85.0", "Opera 12 Mini", "360 Browser 10.0",
                                                 "Safari\t13.1", "Edge"]))
device = st.one_of(st.none(), st.sampled_from(["mobile", "desktop", "tablet", "bot", "", "Mobile"]))

login_row = st.tuples(
    st.integers(1, 40), moment, st.integers(1, 5), st.none(), st.just("10.0.0.1"), text, text, text,
    st.sampled_from([64512, 64513, 64514, 70000]), st.none(), browser, browser, device,
    flag, flag, flag)

REGISTRY = [("AS64512", "Hosting", "h.example"), ("AS 64513", "Telco", "t1.example"),
            ("64513", "Telco", "t2.example"), ("as64514", "Lower", "l.example"),
            ("AS64514", "", "e.example")]

SETTINGS = settings(max_examples=8, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(login_row, min_size=1, max_size=40))
def test_report_laws(spark, rows):
    logins = staging.clean_logins(spark.createDataFrame(rows, LOGIN_ATTEMPTS_SCHEMA))
    n = len(rows)
    assert normalize.normalize_session(logins).count() == n
    # time keys from the timestamp equal those read back from session text
    sessions = normalize.normalize_session(logins)
    for report in (session_reports.logins_per_minute, session_reports.logins_per_day,
                   session_reports.device_usage_by_hour, session_reports.logins_per_date):
        assert [tuple(r) for r in report(logins).collect()] == [tuple(r) for r in report(sessions).collect()]
    shares = session_reports.top_countries(logins).agg(F.sum("percentage")).first()[0]
    assert abs(shares - 100.0) < 1e-9
    breakdown = session_reports.attack_breakdown_by_country(logins)
    assert breakdown.where("attack_logins + other_logins != total_logins").count() == 0
    assert breakdown.agg(F.sum("total_logins")).first()[0] == n


@SETTINGS
@given(st.lists(login_row, min_size=1, max_size=40))
def test_aggregate_first_join_equals_row_join(spark, rows):
    logins = staging.clean_logins(spark.createDataFrame(rows, LOGIN_ATTEMPTS_SCHEMA))
    sources = normalize.normalize_source(logins)
    named = normalize.named_asn_details(normalize.normalize_asn(
        spark.createDataFrame(REGISTRY, ASN_REGISTRY_SCHEMA)))
    fast = enrich.org_activity(sources, named, ("os_name",))
    slow = enrich.activity_from_enriched(enrich.enrich_with_asn(sources, named))
    for report in (network_reports.top_orgs_by_attacks, network_reports.top_orgs_by_logins,
                   network_reports.top_orgs_by_takeovers, network_reports.attacks_by_os,
                   network_reports.takeovers_by_os, network_reports.attack_rate_by_org):
        assert rows_of(report(fast)) == rows_of(report(slow))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" ab\t,", max_size=8)), min_size=1, max_size=30))
def test_word_counts_agree_with_python_split(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, text string")
    expected = {}
    for line in lines:
        if line is None:
            continue
        stripped = line.rstrip(" ")
        if stripped == "" and line != "":
            continue
        for word in stripped.split(" "):
            expected[word] = expected.get(word, 0) + 1
    got = {r["word"]: r["n"] for r in words.word_count(df).collect()}
    assert got == expected
    stats = words.word_split_stats(df).first()
    assert stats["words"] == sum(expected.values())
    assert stats["empty_words"] == expected.get("", 0)
    assert stats["null_lines"] == sum(1 for line in lines if line is None)


def test_reports_do_not_depend_on_partitioning(spark, data_root):
    from loginlens.operators import model
    from loginlens.plans import inputs
    from tests.conftest import folder
    path = folder(data_root, "odd")
    logins = inputs.logins(spark, path)
    named = inputs.named_registry(spark, path)
    layouts = [logins.coalesce(1), logins.repartition(7), logins.repartition(3, "country")]
    results = []
    for layout in layouts:
        sources = normalize.normalize_source(layout)
        activity = enrich.org_activity(sources, named, ("os_name",))
        results.append([
            rows_of(session_reports.logins_per_minute(layout)),
            rows_of(session_reports.top_countries(layout)),
            rows_of(network_reports.top_orgs_by_attacks(activity)),
            rows_of(network_reports.takeovers_by_os(activity)),
            rows_of(model.category_index(normalize.ml_preprocess(layout))),
        ])
    assert results[0] == results[1] == results[2]
