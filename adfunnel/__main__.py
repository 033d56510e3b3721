"""Command-line runner: ``python -m adfunnel ...`` or ``spark-submit adfunnel/__main__.py ...``.

    python -m adfunnel run JOB --folder WAREHOUSE [--output PATH] [--begin D --end D]
                                [--as-of-year Y] [--files-per-day N]
    python -m adfunnel backfill --folder WAREHOUSE --target PATH --begin D [--end D]
                                [--outputs a,b,...] [--as-of-year Y] [--files-per-day N]
    python -m adfunnel stream KIND --source PATH --target PATH --checkpoint PATH
                                [--max-files-per-trigger N] [--available-now]
    python -m adfunnel list

``run`` stores the job's result under ``--output``: partitioned by day (replacing the days it
holds) when it has a ``bdp_day`` column, else as a whole; without ``--output`` it prints a
preview.  The Spark session is the one the launcher configures.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from adfunnel.jobs import CATALOGUE, STREAMS
from adfunnel.plans import backfill
from adfunnel.sources import sink, tables
from adfunnel.streaming.jobs import log_stream


def _parameters(fn, args) -> dict:
    accepted = inspect.signature(fn).parameters
    given = {"begin": args.begin, "end": args.end, "as_of_year": args.as_of_year}
    return {k: v for k, v in given.items() if v is not None and k in accepted}


def _run(spark: SparkSession, args) -> None:
    fn = CATALOGUE[args.job]
    df = fn(spark, args.folder, **_parameters(fn, args))
    if not args.output:
        df.show(20, truncate=False)
        return
    if "bdp_day" in df.columns:
        # Kept until it is written, so that listing its days doesn't compute it twice.
        df = df.persist()
        days = [r[0] for r in df.select("bdp_day").distinct().collect()]
        sink.write_days(df, args.output, days, args.files_per_day)
        df.unpersist()
    else:
        df.write.mode("overwrite").parquet(args.output)


def _backfill(spark: SparkSession, args) -> None:
    outputs = args.outputs.split(",") if args.outputs else backfill.OUTPUTS
    log, payload = tables.read_log(spark, args.folder), tables.read_payload(spark, args.folder)
    counts = backfill.run_backfill(log, payload, args.target, args.begin, args.end, outputs, args.as_of_year, args.files_per_day)
    for row in counts.orderBy("output", "bdp_day").collect():
        print(row["output"], row["bdp_day"], row["row_count"])


def _stream(spark: SparkSession, args) -> None:
    stream = log_stream(spark, args.source, args.max_files_per_trigger)
    query = STREAMS[args.kind](stream, args.target, args.checkpoint, available_now=args.available_now)
    query.awaitTermination()


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="adfunnel")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(CATALOGUE))
    run.add_argument("--folder", required=True)
    run.add_argument("--output")
    run.add_argument("--begin")
    run.add_argument("--end")
    run.add_argument("--as-of-year", type=int)
    run.add_argument("--files-per-day", type=int)
    fill = sub.add_parser("backfill")
    fill.add_argument("--folder", required=True)
    fill.add_argument("--target", required=True)
    fill.add_argument("--begin", required=True)
    fill.add_argument("--end")
    fill.add_argument("--outputs")
    fill.add_argument("--as-of-year", type=int)
    fill.add_argument("--files-per-day", type=int)
    stream = sub.add_parser("stream")
    stream.add_argument("kind", choices=sorted(STREAMS))
    stream.add_argument("--source", required=True)
    stream.add_argument("--target", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--max-files-per-trigger", type=int)
    stream.add_argument("--available-now", action="store_true")
    sub.add_parser("list")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(CATALOGUE)))
        return 0
    spark = SparkSession.builder.appName(f"adfunnel-{args.command}").getOrCreate()
    {"run": _run, "backfill": _backfill, "stream": _stream}[args.command](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
