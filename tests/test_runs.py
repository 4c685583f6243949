"""End-to-end runs: exported files, long tables, and agreement with single reports."""

from __future__ import annotations

import os
import tempfile

from loginlens.plans import network_jobs, report_jobs, session_jobs
from tests.conftest import folder


def _cells(report_df, name, value_type=float):
    first, *measures = report_df.columns
    out = []
    for row in report_df.collect():
        key = None if row[first] is None else str(row[first])
        for m in measures:
            out.append((name, key, m, None if row[m] is None else value_type(row[m])))
    return sorted(out, key=repr)


def test_session_reports_run(spark, data_root):
    path = folder(data_root, "odd")
    out = tempfile.mkdtemp(prefix="loginlens-run-")
    cells = report_jobs.run_session_reports(spark, os.path.join(path, "login_attempts.parquet"), out)
    assert sorted(os.listdir(os.path.join(out, "tables"))) == sorted(
        f"{n}.csv" for n in report_jobs.SESSION_REPORTS)
    got = sorted((tuple(r) for r in cells.collect()), key=repr)
    want = []
    for name in report_jobs.SESSION_REPORTS:
        want += _cells(getattr(session_jobs, name)(spark, path), name)
    assert got == sorted(want, key=repr)
    with open(os.path.join(out, "tables", "device_usage_by_hour.csv"), encoding="utf-8") as fh:
        assert fh.readline().strip() == "hour_of_day,mobile,desktop,tablet"


def test_network_reports_run(spark, data_root):
    path = folder(data_root, "odd")
    out = tempfile.mkdtemp(prefix="loginlens-run-")
    cells = report_jobs.run_network_reports(spark, os.path.join(path, "login_attempts.parquet"),
                                            os.path.join(path, "asn_registry.parquet"), out)
    got = sorted((tuple(r) for r in cells.collect()), key=repr)
    want = []
    for name in report_jobs.NETWORK_REPORTS:
        want += _cells(getattr(network_jobs, name)(spark, path), name, int)
    assert got == sorted(want, key=repr)
    with open(os.path.join(out, "tables", "top_orgs_by_attacks.csv"), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "name,total_logins,attack_logins,normal_logins"
    attacks = [int(line.rsplit(",", 2)[1]) for line in lines[1:]]
    assert attacks == sorted(attacks, reverse=True) and len(attacks) == 5


def test_full_run_writes_everything(spark, data_root):
    path = folder(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="loginlens-run-")
    cells = report_jobs.run_full(spark, os.path.join(path, "login_attempts.parquet"),
                                 os.path.join(path, "asn_registry.parquet"), out)
    reports = {r["report"] for r in cells.select("report").distinct().collect()}
    assert reports == set(report_jobs.SESSION_REPORTS) | set(report_jobs.NETWORK_REPORTS) | {"takeover_model"}
    for name in ("sessions", "sources", "asn_details", "classification"):
        assert any(f.startswith("part-") for f in os.listdir(os.path.join(out, name)))
    assert len(os.listdir(os.path.join(out, "tables"))) == 9
