"""Physical plans: work stays in the JVM, scans are pruned, joins and top-k are cheap."""

from __future__ import annotations

import pytest

from loginlens.plans import model_jobs, network_jobs, session_jobs, staging_jobs, word_jobs
from tests.conftest import folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    session_jobs.logins_per_minute, session_jobs.logins_per_day, session_jobs.top_countries,
    session_jobs.device_usage_by_hour, session_jobs.users_with_most_failures,
    network_jobs.enrich_with_asn, network_jobs.top_orgs_by_attacks, network_jobs.attacks_by_os,
    network_jobs.distinct_attack_ips_by_os, network_jobs.unmatched_asn_logins,
    staging_jobs.dedupe_logins, session_jobs.approx_top_countries, word_jobs.word_count,
    model_jobs.string_index, model_jobs.train_test_split,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_plan(spark, data_root, job):
    plan = plan_of(job(spark, folder(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_network_report_broadcasts_registry_after_aggregating(spark, data_root):
    df = network_jobs.top_orgs_by_attacks(spark, folder(data_root, "sf0.001"))
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "TakeOrderedAndProject" in plan
    # the logins are aggregated per ASN before the join
    assert plan.index("BroadcastHashJoin") < plan.rindex("HashAggregate")


def test_report_scan_reads_only_needed_columns(spark, data_root):
    df = session_jobs.logins_per_minute(spark, folder(data_root, "sf0.001"))
    plan = plan_of(df)
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "login_ts" in schema and "login_successful" in schema
    assert "user_agent" not in schema and "country" not in schema


def test_attack_filter_reaches_the_scan(spark, data_root):
    df = network_jobs.distinct_attack_ips_by_os(spark, folder(data_root, "sf0.001"))
    plan = plan_of(df)
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "is_attack_ip" in pushed


def test_session_reports_share_one_aggregation(spark, data_root):
    from loginlens.operators import session_reports
    from loginlens.plans import inputs
    counts = session_reports.session_report_counts(inputs.sessions(spark, folder(data_root, "sf0.001")))
    plan = plan_of(counts)
    assert plan.count("FileScan") == 1 and "Expand" in plan


def test_classifier_compaction_is_one_scan_and_one_aggregation(spark, data_root):
    from loginlens.operators import model
    from loginlens.plans import inputs
    compact = model.compact_rows(inputs.classification(spark, folder(data_root, "sf0.001")))
    plan = plan_of(compact)
    assert plan.count("FileScan") == 1
    assert "HashAggregate" in plan and "EvalPython" not in plan
    scan = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "user_agent" not in scan and "ip_address" not in scan


def _all_jobs():
    import inspect
    from loginlens.plans import (
        model_jobs, network_jobs, report_jobs, session_jobs, staging_jobs, stream_jobs, word_jobs,
    )
    jobs = {}
    for module in (session_jobs, network_jobs, staging_jobs, model_jobs, word_jobs,
                   report_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(inspect.signature(fn).parameters) == ["spark", "folder"]):
                jobs[name] = fn
    return jobs


ALL_JOBS = _all_jobs()


@pytest.mark.parametrize("name", sorted(ALL_JOBS))
def test_no_cross_join_or_python_anywhere(spark, data_root, name):
    df = ALL_JOBS[name](spark, folder(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "PythonUDF"):
        assert forbidden not in plan


def test_flags_reach_the_scan_and_deduplication_sorts_once(spark, data_root):
    path = folder(data_root, "sf0.001")
    for job, flag in ((network_jobs.top_orgs_by_takeovers, "is_account_takeover"),
                      (network_jobs.takeovers_by_os, "is_account_takeover"),
                      (network_jobs.attacks_by_os, "is_attack_ip")):
        plan = job(spark, path)._jdf.queryExecution().executedPlan().toString()
        assert f"EqualTo({flag},true)" in plan or f"IsNotNull({flag})" in plan
    plan = staging_jobs.dedupe_logins(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1
