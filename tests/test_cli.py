"""The command line, run in the test session."""

from __future__ import annotations

import os
import shutil
import tempfile

from loginlens import cli
from loginlens.sources import read_csv_folder
from loginlens.sources.tables import SESSION_SCHEMA
from tests.conftest import folder


def test_health_check_prints_preview(spark, data_root, capsys):
    path = os.path.join(folder(data_root, "sf0.001"), "login_attempts.parquet")
    assert cli.run(spark, ["health_check", path]) == 0
    out = capsys.readouterr().out
    assert "login_id" in out and "is_account_takeover" in out
    body = [l for l in out.splitlines() if l.startswith("|")]
    assert len(body) == 21


def test_repartition_and_normalize(spark, data_root):
    src = os.path.join(folder(data_root, "sf0.001"), "login_attempts.parquet")
    work = tempfile.mkdtemp(prefix="loginlens-cli-")
    cli.run(spark, ["repartition", "10", src, os.path.join(work, "spread"), "--csv"])
    parts = [f for f in os.listdir(os.path.join(work, "spread")) if f.startswith("part-")]
    assert len(parts) == 10
    cli.run(spark, ["normalize_session", src, os.path.join(work, "sessions")])
    sessions = read_csv_folder(spark, os.path.join(work, "sessions"), SESSION_SCHEMA)
    assert sessions.count() == spark.read.parquet(src).count()
    assert spark.sql("SELECT count(*) FROM session").first()[0] == sessions.count()


def test_takeover_model_prints_five_metrics(spark, data_root, capsys):
    src = os.path.join(folder(data_root, "sf0.01"), "login_attempts.parquet")
    cli.run(spark, ["takeover_model", src])
    printed = [l.split(" ") for l in capsys.readouterr().out.splitlines()][-5:]
    assert [p[0] for p in printed] == ["auc", "accuracy", "f1", "weighted_precision", "weighted_recall"]
    assert all(0.5 < float(p[1]) <= 1 for p in printed)


def test_word_count_prints_pairs(spark, data_root, capsys):
    src = os.path.join(folder(data_root, "sf0.001"), "text_lines.parquet")
    cli.run(spark, ["word_count", src])
    pairs = [l for l in capsys.readouterr().out.splitlines() if l.startswith("(")]
    assert pairs and all(l.endswith(")") and "," in l for l in pairs)


def test_stream_resumes_from_checkpoint(spark, data_root):
    work = tempfile.mkdtemp(prefix="loginlens-cli-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    src = os.path.join(folder(data_root, "sf0.001"), "login_attempts.parquet")
    shutil.copyfile(src, os.path.join(inbox, "a.parquet"))
    args = ["stream", "logins_per_day", inbox, os.path.join(work, "out"), os.path.join(work, "ckpt")]
    cli.run(spark, args)
    shutil.copyfile(os.path.join(folder(data_root, "odd"), "login_attempts.parquet"),
            os.path.join(inbox, "b.parquet"))
    cli.run(spark, args)
    commits = os.listdir(os.path.join(work, "ckpt", "commits"))
    assert sorted(c for c in commits if c.isdigit()) == ["0", "1"]


def test_saved_model_scores_a_stream(spark, data_root, capsys):
    src = os.path.join(folder(data_root, "sf0.01"), "login_attempts.parquet")
    work = tempfile.mkdtemp(prefix="loginlens-cli-")
    model_path = os.path.join(work, "model")
    cli.run(spark, ["takeover_model", src, "--save", model_path])
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    shutil.copyfile(src, os.path.join(inbox, "a.parquet"))
    cli.run(spark, ["stream", "takeover_scoring", inbox, os.path.join(work, "scores"),
                    os.path.join(work, "ckpt"), "--model", model_path])
    scores = spark.read.parquet(os.path.join(work, "scores"))
    assert scores.count() == spark.read.parquet(src).count()
    assert scores.where("probability <= 0 OR probability >= 1").count() == 0


def test_query_runs_named_jobs(spark, data_root, capsys):
    path = folder(data_root, "sf0.001")
    cli.run(spark, ["query", "top_orgs_by_attacks", path])
    out = capsys.readouterr().out
    assert "attack_logins" in out and len([l for l in out.splitlines() if l.startswith("|")]) == 6
    target = os.path.join(tempfile.mkdtemp(prefix="loginlens-cli-"), "countries")
    cli.run(spark, ["query", "session_reports", path, "--output", target])
    assert spark.read.parquet(target).select("report").distinct().count() == 4


def test_every_writing_command(spark, data_root):
    base = folder(data_root, "sf0.001")
    logins = os.path.join(base, "login_attempts.parquet")
    registry = os.path.join(base, "asn_registry.parquet")
    work = tempfile.mkdtemp(prefix="loginlens-cli-")
    runs = {
        "normalize_source": ["normalize_source", logins],
        "normalize_asn": ["normalize_asn", registry],
        "ml_preprocess": ["ml_preprocess", logins],
        "validate": ["validate", logins],
        "session_reports": ["session_reports", logins],
        "network_reports": ["network_reports", logins, registry],
        "full_run": ["full_run", logins, registry],
    }
    cli.run(spark, ["full_run", logins, registry, os.path.join(work, "columnar"), "--parquet"])
    assert spark.read.parquet(os.path.join(work, "columnar", "sessions")).count() == \
        spark.read.parquet(logins).count()
    for name, args in runs.items():
        out = os.path.join(work, name)
        assert cli.run(spark, args + [out]) == 0
        assert os.listdir(out), name
    assert sorted(os.listdir(os.path.join(work, "network_reports", "tables"))) == sorted(
        f"{n}.csv" for n in ("top_orgs_by_logins", "top_orgs_by_attacks", "top_orgs_by_takeovers",
                             "takeovers_by_os", "attacks_by_os"))
    assert len(os.listdir(os.path.join(work, "full_run", "tables"))) == 9


def test_full_run_from_spreadsheet_style_csv(spark, data_root):
    from pyspark.sql import functions as F
    from loginlens.sources.tables import LOGIN_CSV_HEADERS
    base = folder(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="loginlens-cli-")
    renamed = {ours: header for header, ours in LOGIN_CSV_HEADERS.items()}
    logins = spark.read.parquet(os.path.join(base, "login_attempts.parquet"))
    exported = logins.select(*[F.col(c).alias(renamed.get(c, c)) for c in logins.columns])
    exported.coalesce(1).write.option("header", True).option("escape", '"').csv(
        os.path.join(work, "logins_csv"))
    csv_file = [f for f in os.listdir(os.path.join(work, "logins_csv")) if f.endswith(".csv")][0]
    logins_csv = os.path.join(work, "logins.csv")
    shutil.copyfile(os.path.join(work, "logins_csv", csv_file), logins_csv)
    spark.read.parquet(os.path.join(base, "asn_registry.parquet")).coalesce(1).write.option(
        "header", True).csv(os.path.join(work, "asn_csv"))
    asn_file = [f for f in os.listdir(os.path.join(work, "asn_csv")) if f.endswith(".csv")][0]
    asn_csv = os.path.join(work, "asn.csv")
    shutil.copyfile(os.path.join(work, "asn_csv", asn_file), asn_csv)
    out = os.path.join(work, "out")
    assert cli.run(spark, ["full_run", logins_csv, asn_csv, out]) == 0
    assert len(os.listdir(os.path.join(out, "tables"))) == 9


def test_csv_input_is_parsed_once_and_by_many_tasks_if_allowed(spark):
    from loginlens.plans.report_jobs import _columnar
    from loginlens.sources.tables import MULTI_LINE_SETTING, read_text_lines
    work = tempfile.mkdtemp(prefix="loginlens-cli-")
    path = os.path.join(work, "lines.csv")
    with open(path, "w") as file:
        file.write("line_id,text\n" + "".join(f"{i},line number {i}\n" for i in range(20000)))
    split_size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split_size)
    try:
        spark.conf.set(split_size, "50000")
        assert read_text_lines(spark, path).rdd.getNumPartitions() == 1
        spark.conf.set(MULTI_LINE_SETTING, "false")
        lines = read_text_lines(spark, path)
        assert lines.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set(split_size, before)
        spark.conf.unset(MULTI_LINE_SETTING)
    stored = _columnar(lines, path)
    assert not any(f.endswith(".csv") for f in stored.inputFiles())
    assert stored.schema == lines.schema and stored.exceptAll(lines).count() == 0 and stored.count() == 20000


def test_registry_streams_need_and_use_the_registry(spark, data_root):
    import pytest
    base = folder(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="loginlens-cli-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    shutil.copyfile(os.path.join(base, "login_attempts.parquet"), os.path.join(inbox, "a.parquet"))
    args = ["stream", "attacks_by_os", inbox, os.path.join(work, "out"), os.path.join(work, "ckpt")]
    with pytest.raises(SystemExit, match="needs --asn"):
        cli.run(spark, args)
    cli.run(spark, args + ["--asn", os.path.join(base, "asn_registry.parquet")])
    from loginlens.streaming import jobs as streams
    from loginlens.plans import network_jobs
    from tests.conftest import rows_of
    assert rows_of(streams.attacks_by_os_result(spark, os.path.join(work, "out"))) == rows_of(
        network_jobs.attacks_by_os(spark, base))


def test_validate_prints_quarantine_reasons(spark, data_root, capsys):
    base = folder(data_root, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="loginlens-cli-"), "checked")
    cli.run(spark, ["validate", os.path.join(base, "login_attempts.parquet"), out])
    printed = capsys.readouterr().out
    assert "reason" in printed and "count" in printed
    assert os.path.isdir(os.path.join(out, "status=valid"))
