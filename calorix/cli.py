"""Run one job from the command line and write its result as Parquet.

    python -m calorix.cli band_anomalies_batch /data/tables /data/out/window_results
    python -m calorix.cli --list

Two kinds of job have commands of their own, one scheduled day and the live jobs:

    python -m calorix.cli daily /data/tables 2024-03-02 /data/daily
    python -m calorix.cli detect /data/incoming /data/live --trigger "5 seconds"
    python -m calorix.cli downsample broker:9092 /data/live --topic plant-temps

Jobs are the functions of :mod:`calorix.plans` and :mod:`calorix.streaming` that
take ``(spark, tables_dir)``. Under ``spark-submit`` the session comes from the
submit settings; ``--master`` is only needed for local runs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from calorix import streaming
from calorix.plans import daily, detection, faults, history, ingest, reports
from calorix.session import build_session
from calorix.streaming import live

MODULES = (ingest, detection, reports, history, daily, faults, streaming)


def jobs() -> dict:
    """Job name -> function, for every public function taking exactly ``(spark, tables_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "tables_dir"]:
                found[name.removesuffix("_job")] = fn
    return found


def run_daily(argv: list[str]) -> None:
    """Count one UTC day's outliers and replace that day in the daily table."""
    parser = argparse.ArgumentParser(prog="calorix daily", description=run_daily.__doc__)
    parser.add_argument("tables_dir", help="folder holding the per-second table")
    parser.add_argument("day", type=dt.date.fromisoformat, help="UTC day, yyyy-mm-dd")
    parser.add_argument("output", help="folder of the daily table")
    parser.add_argument("--master", default=None, help="Spark master for local runs")
    args = parser.parse_args(argv)
    daily.run_daily_job(build_session(args.master, "calorix-daily"), args.tables_dir, args.day, args.output)


def run_live(job: str, argv: list[str]) -> None:
    """Follow a topic, or a folder of captured records, until stopped."""
    parser = argparse.ArgumentParser(prog=f"calorix {job}", description=run_live.__doc__)
    parser.add_argument("source", help="folder of captured records, or the brokers of --topic")
    parser.add_argument("output", help="folder for results, rejected records and stream checkpoints")
    parser.add_argument("--topic", default=None, help="Kafka topic to read from the brokers")
    parser.add_argument("--trigger", default=None, help="time between micro-batches, e.g. '5 seconds'")
    parser.add_argument("--once", action="store_true", help="process what is there, then stop")
    parser.add_argument("--master", default=None, help="Spark master for local runs")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"calorix-{job}")
    records = (
        live.kafka_topic_stream(spark, args.source, args.topic) if args.topic else live.file_topic_stream(spark, args.source)
    )
    trigger = {"availableNow": True} if args.once else {"processingTime": args.trigger} if args.trigger else None
    if job == "detect":
        queries = live.run_band_detection(
            records, f"{args.output}/window_results", f"{args.output}/quarantine", f"{args.output}/checkpoints", trigger
        )
    else:
        queries = [live.run_downsampling(records, f"{args.output}/second_means", f"{args.output}/checkpoints", trigger)]
    for query in queries:
        query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    given = sys.argv[1:] if argv is None else argv
    if given[:1] == ["daily"]:
        return run_daily(given[1:])
    if given[:1] in (["detect"], ["downsample"]):
        return run_live(given[0], given[1:])
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(given)
    available = jobs()
    if args.list:
        for name in sorted(available):
            print(name)
        return
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master, f"calorix-{args.job}")
    available[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
