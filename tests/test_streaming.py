"""Streaming jobs end with exactly the batch results, across micro-batches and restarts."""

import datetime
import os

from pyspark.sql import functions as F

from adfunnel.plans import details, reports
from adfunnel.sources import tables
from adfunnel.streaming import jobs
from tests.conftest import data_root

YEAR = 2025


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def _landing(spark, scratch, log):
    """Split the log into two arrivals of three files each, the second landing later."""
    src = f"{scratch}/landing"
    first = log.where(F.pmod(F.xxhash64("release_session", "ct"), F.lit(2)) == 0)
    second = log.where(F.pmod(F.xxhash64("release_session", "ct"), F.lit(2)) != 0)
    first.repartition(3).write.mode("overwrite").parquet(src)
    return src, second


def _run_twice(spark, scratch, log, start):
    """Run a stream over the first arrival, stop, land the rest, restart from the checkpoint."""
    src, second = _landing(spark, scratch, log)
    ckpt, target = f"{scratch}/ckpt", f"{scratch}/out"
    start(jobs.log_stream(spark, src, max_files_per_trigger=1), target, ckpt).awaitTermination()
    second.repartition(3).write.mode("append").parquet(src)
    start(jobs.log_stream(spark, src, max_files_per_trigger=2), target, ckpt).awaitTermination()
    # A third run with nothing new changes nothing.
    start(jobs.log_stream(spark, src), target, ckpt).awaitTermination()
    return target


def test_stage_counts_survive_restart(spark, scratch):
    log = tables.read_log(spark, os.path.join(data_root(), "odd"))
    target = _run_twice(
        spark, scratch, log, lambda s, t, c: jobs.start_stage_counts(s, t, c, available_now=True)
    )
    want = log.groupBy("bdp_day", "release_status").agg(F.count(F.lit(1)).alias("rows"))
    assert _rows(jobs.stage_counts_table(spark, target)) == _rows(want)


def test_each_part_of_the_counts_state_has_its_own_task(spark, scratch):
    src, _ = _landing(spark, scratch, tables.read_log(spark, os.path.join(data_root(), "odd")))
    query = jobs.start_stage_counts(jobs.log_stream(spark, src), f"{scratch}/out", f"{scratch}/ckpt", available_now=True)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(i) for job in tracker.getJobIdsForGroup(str(query.runId)) for i in tracker.getJobInfo(job).stageIds]
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in [stage.numTasks for stage in stages]


def test_customer_detail_exactly_once(spark, scratch):
    log = tables.read_log(spark, os.path.join(data_root(), "odd"))
    target = _run_twice(
        spark, scratch, log, lambda s, t, c: jobs.start_customer_detail(s, t, c, YEAR, available_now=True)
    )
    assert _rows(jobs.customer_detail_table(spark, target)) == _rows(details.customers(log, YEAR))


def test_exposure_summary_pairs_in_any_order(spark, scratch):
    log = tables.read_log(spark, os.path.join(data_root(), "sf0.01"))
    target = _run_twice(
        spark, scratch, log, lambda s, t, c: jobs.start_exposure_summary(s, t, c, available_now=True)
    )
    want = reports.exposure_summary_of(details.exposures(log), details.customers(log))
    assert _rows(jobs.exposure_summary_table(spark, target)) == _rows(want)


def test_windowed_ctr_closes_hour_windows(spark, scratch):
    log = tables.read_log(spark, os.path.join(data_root(), "sf0.01"))
    target = _run_twice(
        spark, scratch, log, lambda s, t, c: jobs.start_windowed_ctr(s, t, c, available_now=True)
    )
    out = spark.read.parquet(target)
    rows = out.collect()
    assert rows
    for r in rows:
        assert (r.window_end - r.window_start).total_seconds() == 3600
        assert r.exposures >= 0 and r.clicks >= 0
    keys = out.groupBy("window_start", "channels").count().where("count > 1").count()
    assert keys == 0
    # Windows are emitted once closed, so emitted counts never exceed the batch counts.
    timed = log.where("release_status in ('03', '04') and ct is not null")
    total = timed.where("release_status = '03'").count()
    assert sum(r.exposures for r in rows) <= total


def test_windowed_ctr_equals_batch_windows_when_nothing_is_late(spark, scratch):
    """All files land before the stream starts: one data batch, so no row is late, and the
    closing batch emits exactly the windows that end by the watermark, with batch counts."""
    log = tables.read_log(spark, os.path.join(data_root(), "sf0.01"))
    src = f"{scratch}/landing"
    log.repartition(4).write.parquet(src)
    target = f"{scratch}/out"
    jobs.start_windowed_ctr(jobs.log_stream(spark, src), target, f"{scratch}/ckpt", available_now=True).awaitTermination()
    got = {(r.window_start, r.channels): (r.exposures, r.clicks) for r in spark.read.parquet(target).collect()}

    timed = log.where("release_status in ('03', '04') and ct is not null").withColumn(
        "event_time", F.timestamp_millis("ct")
    )
    watermark = timed.agg(F.max("event_time")).collect()[0][0] - datetime.timedelta(days=3)
    batch = (
        timed.groupBy(F.window("event_time", "1 hour").alias("w"), "channels")
        .agg(F.count(F.when(F.col("release_status") == "03", 1)).alias("e"), F.count(F.when(F.col("release_status") == "04", 1)).alias("c"))
        .collect()
    )
    want = {(r.w.start, r.channels): (r.e, r.c) for r in batch if r.w.end <= watermark}
    assert got == want


def test_impossible_times_lose_no_other_rows(spark, scratch):
    """Made-up rows: one time in microseconds arrives first, the next days' rows after it."""
    columns = "release_session string, release_status string, device_num string, device_type string, sources string, channels string, exts string, ct long, bdp_day string"
    hour = 3_600_000
    start = 1_759_276_800_000  # 2025-10-01
    row = lambda ct, day: ("s", "03", "d", "1", "a", "c", None, ct, day)
    source = f"{scratch}/landing"
    batches = [
        [row(start + hour, "20251001"), row((start + hour) * 1000, "20251001"), row((start + hour) * 1_000_000, "20251001"), row(None, "20251001")],
        [row(start + (24 * d + 5) * hour, f"202510{d + 1:02d}") for d in range(1, 9)],
        [row(start + 2 * hour, "20251009")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(source)
        query = jobs.start_windowed_ctr(jobs.log_stream(spark, source), f"{scratch}/out", f"{scratch}/ckpt", available_now=True)
        query.awaitTermination()
        if rows is batches[0]:
            assert jobs.left_out(query) == {"without_time": 1, "impossible_time": 2, "late": 0}
    assert jobs.left_out(query)["late"] == 1
    # Windows up to three days before the last event are closed.
    assert sum(r.exposures for r in spark.read.parquet(f"{scratch}/out").collect()) == 1 + 4
