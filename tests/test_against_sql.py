"""Every job whose result SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from loginlens.plans import (
    history_jobs, model_jobs, monitoring_jobs, network_jobs, report_jobs, session_jobs, staging_jobs, stream_jobs, word_jobs,
)
from tests.conftest import assert_same, duck, folder

CASES = [
    (staging_jobs.read_logins_typed, staging_jobs.READ_LOGINS_TYPED_SQL),
    (staging_jobs.validate_logins, staging_jobs.VALIDATE_LOGINS_SQL),
    (staging_jobs.dedupe_logins, staging_jobs.DEDUPE_LOGINS_SQL),
    (staging_jobs.export_logins_csv, staging_jobs.EXPORT_LOGINS_CSV_SQL),
    (staging_jobs.sessions_sql_view, staging_jobs.SESSIONS_SQL_VIEW_SQL),
    (staging_jobs.repartition_logins, staging_jobs.REPARTITION_LOGINS_SQL),
    (staging_jobs.repartition_asn_registry, staging_jobs.REPARTITION_ASN_REGISTRY_SQL),
    (staging_jobs.normalize_session, staging_jobs.NORMALIZE_SESSION_SQL),
    (staging_jobs.normalize_source, staging_jobs.NORMALIZE_SOURCE_SQL),
    (staging_jobs.normalize_asn, staging_jobs.NORMALIZE_ASN_SQL),
    (staging_jobs.ml_preprocess, staging_jobs.ML_PREPROCESS_SQL),
    (session_jobs.logins_per_minute, session_jobs.LOGINS_PER_MINUTE_SQL),
    (session_jobs.logins_per_day, session_jobs.LOGINS_PER_DAY_SQL),
    (session_jobs.top_countries, session_jobs.TOP_COUNTRIES_SQL),
    (session_jobs.device_usage_by_hour, session_jobs.DEVICE_USAGE_BY_HOUR_SQL),
    (session_jobs.logins_per_date, session_jobs.LOGINS_PER_DATE_SQL),
    (session_jobs.country_share_of_all, session_jobs.COUNTRY_SHARE_OF_ALL_SQL),
    (session_jobs.takeover_rate_by_country, session_jobs.TAKEOVER_RATE_BY_COUNTRY_SQL),
    (session_jobs.attack_breakdown_by_country, session_jobs.ATTACK_BREAKDOWN_BY_COUNTRY_SQL),
    (session_jobs.logins_by_country_device, session_jobs.LOGINS_BY_COUNTRY_DEVICE_SQL),
    (session_jobs.hourly_attack_share, session_jobs.HOURLY_ATTACK_SHARE_SQL),
    (session_jobs.users_with_most_failures, session_jobs.USERS_WITH_MOST_FAILURES_SQL),
    (session_jobs.failure_bursts_by_account, session_jobs.FAILURE_BURSTS_BY_ACCOUNT_SQL),
    (network_jobs.named_asn_details, network_jobs.NAMED_ASN_DETAILS_SQL),
    (network_jobs.enrich_with_asn, network_jobs.ENRICH_WITH_ASN_SQL),
    (network_jobs.top_orgs_by_logins, network_jobs.TOP_ORGS_BY_LOGINS_SQL),
    (network_jobs.top_orgs_by_attacks, network_jobs.TOP_ORGS_BY_ATTACKS_SQL),
    (network_jobs.top_orgs_by_takeovers, network_jobs.TOP_ORGS_BY_TAKEOVERS_SQL),
    (network_jobs.takeovers_by_os, network_jobs.TAKEOVERS_BY_OS_SQL),
    (network_jobs.attacks_by_os, network_jobs.ATTACKS_BY_OS_SQL),
    (network_jobs.attack_rate_by_org, network_jobs.ATTACK_RATE_BY_ORG_SQL),
    (network_jobs.unmatched_asn_logins, network_jobs.UNMATCHED_ASN_LOGINS_SQL),
    (network_jobs.distinct_attack_ips_by_os, network_jobs.DISTINCT_ATTACK_IPS_BY_OS_SQL),
    (network_jobs.browser_os_name_counts, network_jobs.BROWSER_OS_NAME_COUNTS_SQL),
    (network_jobs.failed_logins_per_ip, network_jobs.FAILED_LOGINS_PER_IP_SQL),
    (network_jobs.takeover_rate_by_asn, network_jobs.TAKEOVER_RATE_BY_ASN_SQL),
    (word_jobs.word_count, word_jobs.WORD_COUNT_SQL),
    (word_jobs.word_count_top_words, word_jobs.WORD_COUNT_TOP_WORDS_SQL),
    (word_jobs.word_count_per_line_stats, word_jobs.WORD_COUNT_PER_LINE_STATS_SQL),
    (model_jobs.string_index, model_jobs.STRING_INDEX_SQL),
    (model_jobs.train_test_split, model_jobs.TRAIN_TEST_SPLIT_SQL),
    (network_jobs.asn_registry_unique, network_jobs.ASN_REGISTRY_UNIQUE_SQL),
    (network_jobs.enrich_with_asn_unique, network_jobs.ENRICH_WITH_ASN_UNIQUE_SQL),
    (staging_jobs.export_report_csv, staging_jobs.EXPORT_REPORT_CSV_SQL),
    (report_jobs.session_reports_job, report_jobs.SESSION_REPORTS_SQL),
    (report_jobs.network_reports_job, report_jobs.NETWORK_REPORTS_SQL),
    (history_jobs.login_risk_scores, history_jobs.LOGIN_RISK_SCORES_SQL),
    (history_jobs.risk_threshold_tradeoff, history_jobs.RISK_THRESHOLD_TRADEOFF_SQL),
    (history_jobs.takeover_lead_up, history_jobs.TAKEOVER_LEAD_UP_SQL),
    (history_jobs.account_activity_sessions, history_jobs.ACCOUNT_ACTIVITY_SESSIONS_SQL),
    (history_jobs.takeover_campaigns, history_jobs.TAKEOVER_CAMPAIGNS_SQL),
    (history_jobs.impossible_travel, history_jobs.IMPOSSIBLE_TRAVEL_SQL),
    (monitoring_jobs.takeover_feature_drift, monitoring_jobs.TAKEOVER_FEATURE_DRIFT_SQL),
    (monitoring_jobs.failure_rate_anomalies, monitoring_jobs.FAILURE_RATE_ANOMALIES_SQL),
]

# Rows with a null flag cannot be assembled, so only complete tables are used.
FEATURE_CASES = [(model_jobs.assemble_features, model_jobs.ASSEMBLE_FEATURES_SQL)]

STREAM_CASES = [
    (stream_jobs.stream_logins_per_minute, stream_jobs.STREAM_LOGINS_PER_MINUTE_SQL),
    (stream_jobs.stream_logins_per_day, stream_jobs.STREAM_LOGINS_PER_DAY_SQL),
    (stream_jobs.stream_top_countries, stream_jobs.STREAM_TOP_COUNTRIES_SQL),
    (stream_jobs.stream_top_orgs_by_attacks, stream_jobs.STREAM_TOP_ORGS_BY_ATTACKS_SQL),
    (stream_jobs.stream_takeovers_by_os, stream_jobs.STREAM_TAKEOVERS_BY_OS_SQL),
    (stream_jobs.stream_attacks_by_os, stream_jobs.STREAM_ATTACKS_BY_OS_SQL),
    (stream_jobs.stream_normalize_sessions, stream_jobs.STREAM_NORMALIZE_SESSIONS_SQL),
    (stream_jobs.stream_dedupe_logins, stream_jobs.STREAM_DEDUPE_LOGINS_SQL),
    (stream_jobs.stream_word_count, stream_jobs.STREAM_WORD_COUNT_SQL),
    (stream_jobs.success_after_failures_stream, stream_jobs.SUCCESS_AFTER_FAILURES_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, tables, job, sql):
    path = folder(data_root, tables)
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("job,sql", FEATURE_CASES, ids=["assemble_features"])
def test_features_match_sql(spark, data_root, job, sql):
    path = folder(data_root, "sf0.01")
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_matches_batch_sql(spark, data_root, job, sql):
    path = folder(data_root, "odd")
    assert_same(job(spark, path), duck(path), sql)
