"""Command line: ``python -m loginlens <job> [arguments]``.

Jobs:

  health_check INPUT                       check columns and types, print 20 rows
  repartition N INPUT OUTPUT [--csv]       spread a table over N files without a key
  normalize_session INPUT OUTPUT           write the sessions folder (view ``session``)
  normalize_source INPUT OUTPUT            write the sources folder
  normalize_asn INPUT OUTPUT               write the asn_details folder
  ml_preprocess INPUT OUTPUT               write the classification folder
  validate INPUT OUTPUT                    split into valid rows and a quarantine
  session_reports INPUT OUTPUT             four report files under OUTPUT/tables
  network_reports INPUT ASN OUTPUT         five report files under OUTPUT/tables
  takeover_model INPUT [--save MODEL]      train, evaluate and print five metrics
  word_count INPUT [--output PATH]         print (word, count) pairs, or write them
  full_run INPUT ASN OUTPUT [--parquet]    intermediate tables, nine reports, metrics
  stream JOB INPUT OUTPUT CHECKPOINT       run a streaming job (see below)
  query NAME FOLDER [--rows N | --output PATH]
                                           run any named job over a folder holding
                                           login_attempts.parquet, asn_registry.parquet
                                           and text_lines.parquet; show N rows or write
                                           the whole result as Parquet

INPUT is a Parquet file or folder, or a CSV file with a header.

Streaming jobs read Parquet files added to the INPUT folder in arrival order
and keep their progress in CHECKPOINT; rerunning with the same CHECKPOINT
resumes where the last run stopped.  JOB is one of logins_per_minute,
logins_per_day, top_countries, top_orgs_by_attacks (needs --asn),
takeovers_by_os (--asn), attacks_by_os (--asn), hourly_org_attacks (--asn),
normalize_sessions, dedupe_logins, takeover_scoring (needs --model, a saved
pipeline model) and word_count (INPUT holds text lines).  By default a job
processes what is available and stops; --every "1 minute" keeps it running.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from loginlens.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loginlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    jobs = parser.add_subparsers(dest="job", required=True)
    jobs.add_parser("health_check").add_argument("input_path")
    rep = jobs.add_parser("repartition")
    rep.add_argument("partition_num", type=int)
    rep.add_argument("input_path")
    rep.add_argument("output_path")
    rep.add_argument("--csv", action="store_true", help="write CSV instead of Parquet")
    for name in ("normalize_session", "normalize_source", "normalize_asn", "ml_preprocess",
                 "validate", "session_reports"):
        p = jobs.add_parser(name)
        p.add_argument("input_path")
        p.add_argument("output_path")
    for name in ("network_reports", "full_run"):
        p = jobs.add_parser(name)
        p.add_argument("input_path")
        p.add_argument("asn_path")
        p.add_argument("output_path")
        if name == "full_run":
            p.add_argument("--parquet", action="store_true",
                           help="write the intermediate tables as Parquet instead of CSV")
    model = jobs.add_parser("takeover_model")
    model.add_argument("input_path")
    model.add_argument("--save", dest="model_path", help="save the fitted pipeline here")
    stream = jobs.add_parser("stream")
    stream.add_argument("stream_job")
    stream.add_argument("input_path")
    stream.add_argument("output_path")
    stream.add_argument("checkpoint_path")
    stream.add_argument("--asn", dest="asn_path")
    stream.add_argument("--model", dest="model_path")
    stream.add_argument("--every", help="processing-time trigger, e.g. '1 minute'")
    stream.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    word_count = jobs.add_parser("word_count")
    word_count.add_argument("input_path")
    word_count.add_argument("--output", help="write the counts there as CSV instead of printing them")
    query = jobs.add_parser("query")
    query.add_argument("name")
    query.add_argument("folder")
    query.add_argument("--rows", type=int, default=20)
    query.add_argument("--output", dest="output_path")
    return parser


def find_job(name: str):
    """The job ``name(spark, folder)`` from the plan modules."""
    from loginlens.plans import (
        history_jobs, model_jobs, monitoring_jobs, network_jobs, report_jobs, session_jobs, staging_jobs,
        stream_jobs, word_jobs,
    )
    candidates = {"session_reports": report_jobs.session_reports_job,
                  "network_reports": report_jobs.network_reports_job}
    if name in candidates:
        return candidates[name]
    for module in (session_jobs, network_jobs, staging_jobs, model_jobs, word_jobs,
                   report_jobs, stream_jobs, history_jobs, monitoring_jobs):
        job = getattr(module, name, None)
        if (callable(job) and not name.startswith("_")
                and list(inspect.signature(job).parameters) == ["spark", "folder"]):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"loginlens-{args.job}", master=args.master)
    try:
        return _run(spark, args)
    finally:
        spark.stop()


def run(spark, argv: list[str]) -> int:
    """Run one job in an existing session (the session is left open)."""
    return _run(spark, _parser().parse_args(argv))


def _run(spark, args) -> int:
    from loginlens.operators import words
    from loginlens.plans import model_jobs, report_jobs, staging_jobs
    from loginlens.sources import read_text_lines, write_csv_folder

    job = args.job
    if job == "health_check":
        staging_jobs.run_health_check(spark, args.input_path).show(
            staging_jobs.PREVIEW_ROWS, truncate=False)
    elif job == "repartition":
        staging_jobs.run_repartition(spark, args.partition_num, args.input_path,
                                     args.output_path, "csv" if args.csv else "parquet")
    elif job == "normalize_session":
        staging_jobs.run_normalize_session(spark, args.input_path, args.output_path).show()
    elif job == "normalize_source":
        staging_jobs.run_normalize_source(spark, args.input_path, args.output_path).show()
    elif job == "normalize_asn":
        staging_jobs.run_normalize_asn(spark, args.input_path, args.output_path).show()
    elif job == "ml_preprocess":
        staging_jobs.run_ml_preprocess(spark, args.input_path, args.output_path).show()
    elif job == "validate":
        staging_jobs.run_validate_logins(spark, args.input_path, args.output_path)
        staging_jobs.read_quarantine(spark, args.output_path).groupBy("reason").count().show()
    elif job == "session_reports":
        report_jobs.run_session_reports(spark, args.input_path, args.output_path)
    elif job == "network_reports":
        report_jobs.run_network_reports(spark, args.input_path, args.asn_path, args.output_path)
    elif job == "takeover_model":
        model_jobs.run_takeover_model(spark, args.input_path, args.model_path)
    elif job == "word_count":
        counts = words.word_count(read_text_lines(spark, args.input_path))
        if args.output:
            write_csv_folder(counts, args.output)
        else:
            for row in counts.toLocalIterator():
                print(f"({row['word']},{row['n']})")
    elif job == "full_run":
        fmt = "parquet" if args.parquet else "csv"
        report_jobs.run_full(spark, args.input_path, args.asn_path, args.output_path,
                             intermediate_format=fmt).show()
    elif job == "stream":
        return _run_stream(spark, args)
    elif job == "query":
        result = find_job(args.name)(spark, args.folder)
        if args.output_path:
            result.write.mode("overwrite").parquet(args.output_path)
        else:
            result.show(args.rows, truncate=False)
    return 0


def _run_stream(spark, args) -> int:
    from loginlens.streaming import jobs as streams

    trigger = {"processingTime": args.every} if args.every else None
    common = dict(trigger=trigger, max_files_per_trigger=args.max_files)
    paths = (args.input_path, args.output_path, args.checkpoint_path)
    with_registry = {"top_orgs_by_attacks", "takeovers_by_os", "attacks_by_os", "hourly_org_attacks"}
    name = args.stream_job
    if name in with_registry:
        if not args.asn_path:
            raise SystemExit(f"stream {name} needs --asn")
        start = getattr(streams, f"start_{name}")
        query = start(spark, args.input_path, args.asn_path, args.output_path,
                      args.checkpoint_path, **common)
    elif name == "takeover_scoring":
        if not args.model_path:
            raise SystemExit("stream takeover_scoring needs --model")
        query = streams.start_takeover_scoring(spark, args.input_path, args.model_path,
                                               args.output_path, args.checkpoint_path, **common)
    elif hasattr(streams, f"start_{name}"):
        query = getattr(streams, f"start_{name}")(spark, *paths, **common)
    else:
        raise SystemExit(f"unknown streaming job {name!r}")
    streams.run_to_end(query)
    return 0


if __name__ == "__main__":
    sys.exit(main())
