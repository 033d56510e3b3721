"""The command-line runner stores a job's result and runs backfills."""

import os

from pyspark.sql import functions as F

from adfunnel.__main__ import main
from adfunnel.jobs import CATALOGUE
from adfunnel.plans import reports
from adfunnel.sources import sink
from tests.conftest import data_root


def test_catalogue_lists_every_job():
    assert len(CATALOGUE) >= 100
    assert main(["list"]) == 0


def test_run_stores_a_report_by_day(spark, scratch):
    folder = os.path.join(data_root(), "sf0.01")
    out = f"{scratch}/summary"
    main(["run", "customer_summary", "--folder", folder, "--output", out, "--as-of-year", "2025"])
    want = reports.customer_summary(spark, folder, as_of_year=2025)
    got = sink.read_days(spark, out, want.schema).select(*want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_backfill_command(spark, scratch):
    folder = os.path.join(data_root(), "sf0.01")
    main(["backfill", "--folder", folder, "--target", scratch, "--begin", "20251002", "--end", "20251004",
          "--outputs", "exposure_detail,registration_cube"])
    stored = spark.read.parquet(f"{scratch}/exposure_detail").select(F.col("bdp_day").cast("string"))
    assert {r[0] for r in stored.distinct().collect()} == {"20251002", "20251003"}


def test_stream_command_processes_landed_files(spark, scratch):
    from adfunnel.sources import tables
    from adfunnel.streaming import jobs

    log = tables.read_log(spark, os.path.join(data_root(), "odd"))
    src = f"{scratch}/landing"
    log.repartition(3).write.parquet(src)
    main(["stream", "stage_counts", "--source", src, "--target", f"{scratch}/counts",
          "--checkpoint", f"{scratch}/ckpt", "--available-now", "--max-files-per-trigger", "1"])
    got = jobs.stage_counts_table(spark, f"{scratch}/counts")
    want = log.groupBy("bdp_day", "release_status").agg(F.count(F.lit(1)).alias("rows"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
