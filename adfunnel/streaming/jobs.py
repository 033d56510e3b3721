"""Funnel jobs over the raw session log read as a stream of appended Parquet files.

Every query keeps its progress in a checkpoint folder, so it can be stopped at any point and
restarted without losing or double counting rows:

stage counts       a stateful aggregation; each micro-batch overwrites the published table
                   with the current counts, so a replayed batch rewrites the same content
customer detail    a stateless transform into Spark's file sink, whose commit log makes
                   appends exactly-once
exposure summary   each micro-batch stores per-session facts under its batch id (a replay
                   overwrites them), then recomputes only the summary days the batch can
                   change; exposures and customer rows pair whatever their arrival order
windowed CTR       event-time hourly windows with a watermark; a window is emitted once
                   when the watermark passes its end, and later rows for it are dropped;
                   rows with impossible times are kept out, and both are counted
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adfunnel import schema
from adfunnel.functions.days import day_number
from adfunnel.operators.funnel import at_stages
from adfunnel.operators.measures import count_if, ratio
from adfunnel.plans import details
from adfunnel.sources import sink, tables
from adfunnel.sources.workspace import scratch_path

G3 = list(schema.G3)


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``; lets a stream read a single file as well as a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw log as a stream of appended files, with its declared schema."""
    reader = spark.readStream.schema(schema.SESSION_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Stage counts ---------------------------------------------------------------------------------


def start_stage_counts(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep a table of log rows per (bdp_day, release_status) up to date."""
    counts = stream.groupBy("bdp_day", "release_status").agg(F.count(F.lit(1)).alias("rows"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Only the counts move to one task; each part of the state is updated in a task of its own.
        batch.repartition(1).write.mode("overwrite").parquet(target)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def stage_counts_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema("bdp_day string, release_status string, rows bigint").parquet(target)


# Customer detail ------------------------------------------------------------------------------


def start_customer_detail(
    stream: DataFrame, target: str, checkpoint: str, as_of_year=None, available_now: bool = False
) -> StreamingQuery:
    """Append stage-01 rows, transformed as the batch customer detail, to a day-partitioned
    Parquet table (Spark's file sink: exactly-once through its commit log)."""
    rows = details.customers(stream, as_of_year)
    writer = rows.writeStream.outputMode("append").format("parquet").partitionBy("bdp_day")
    writer = writer.option("path", target)
    return _start(writer, checkpoint, available_now)


def customer_detail_table(spark: SparkSession, target: str) -> DataFrame:
    """The stored stream output, read with its declared schema (the day stays a string)."""
    declared = details.customers(spark.createDataFrame([], schema.SESSION_LOG), 0).schema
    return spark.read.schema(declared).parquet(target).select(*schema.PROFILE_DETAIL_COLUMNS)


# Exposure summary -----------------------------------------------------------------------------

EXPOSURE_FACTS = "_exposure_facts"
CUSTOMER_FACTS = "_customer_facts"
EXPOSURE_FACT_SCHEMA = (
    "release_session string, bdp_day string, sources string, channels string, device_type string, "
    "_e bigint, _c bigint, batch long"
)
CUSTOMER_FACT_SCHEMA = "release_session string, _n bigint, batch long"
SUMMARY_SCHEMA = "sources string, channels string, device_type string, expl bigint, rate double, bdp_day string"


def summary_days(exposure_facts: DataFrame, customer_facts: DataFrame, days) -> DataFrame:
    """exposure_summary for ``days`` from stored session facts of every batch so far."""
    e = exposure_facts.where(F.col("bdp_day").isin(list(days))).groupBy("release_session", "bdp_day", *G3).agg(
        F.sum("_e").alias("_e"), F.sum("_c").alias("_c")
    )
    c = customer_facts.groupBy("release_session").agg(F.sum("_n").alias("_n"))
    pairs = e.join(c, "release_session")
    out = pairs.groupBy("bdp_day", *G3).agg(
        F.sum(F.col("_e") * F.col("_n")).alias("expl"), F.sum(F.col("_c") * F.col("_n")).alias("_clicks")
    )
    return out.select(*G3, "expl", ratio(F.col("_clicks"), F.col("expl")).alias("rate"), "bdp_day")


def start_exposure_summary(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep ``target`` (partitioned by day) equal to exposure_summary over all rows so far."""
    root = target.rstrip("/")
    e_path, c_path, s_path = f"{root}/{EXPOSURE_FACTS}", f"{root}/{CUSTOMER_FACTS}", f"{root}/summary"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        e_new = at_stages(batch, schema.EXPOSURE, schema.CLICK).groupBy("release_session", "bdp_day", *G3).agg(
            count_if(F.col("release_status") == schema.EXPOSURE).alias("_e"),
            count_if(F.col("release_status") == schema.CLICK).alias("_c"),
        )
        c_new = at_stages(batch, schema.TARGET_CUSTOMER).groupBy("release_session").agg(
            F.count(F.lit(1)).alias("_n")
        )
        # Facts of this batch live under its id: a replayed batch overwrites them.
        e_new.write.mode("overwrite").parquet(f"{e_path}/batch={batch_id}")
        c_new.write.mode("overwrite").parquet(f"{c_path}/batch={batch_id}")
        e_all = spark.read.schema(EXPOSURE_FACT_SCHEMA).parquet(e_path)
        c_all = spark.read.schema(CUSTOMER_FACT_SCHEMA).parquet(c_path)
        mine_e = e_all.where(F.col("batch") == batch_id)
        mine_c = c_all.where(F.col("batch") == batch_id).select("release_session").distinct()
        touched = mine_e.select("bdp_day").unionByName(
            e_all.join(mine_c, "release_session", "left_semi").select("bdp_day")
        ).distinct()
        days = sorted(r.bdp_day for r in touched.collect() if r.bdp_day is not None)
        if days:
            sink.write_days(summary_days(e_all, c_all, days), s_path, days, files_per_day=1)

    writer = stream.writeStream.foreachBatch(apply)
    return _start(writer, checkpoint, available_now)


def exposure_summary_table(spark: SparkSession, target: str) -> DataFrame:
    path = f"{target.rstrip('/')}/summary"
    return sink.read_days(spark, path, spark.createDataFrame([], SUMMARY_SCHEMA).schema).select(
        *G3, "expl", "rate", "bdp_day"
    )


# Event-time windowed click-through ------------------------------------------------------------


# Rows land up to two days after the day of their event.
LATENESS = "3 days"
TIMES = "event_times"


def windowed_ctr(stream: DataFrame, window: str = "1 hour", lateness: str = LATENESS) -> DataFrame:
    """Exposures, clicks and click-through per hourly event-time window and channel.

    A row can't arrive before its event.  Times later than the day after the arrival day, such as
    microseconds taken for milliseconds, would push the watermark past all other rows; these rows
    are left out and counted (see ``left_out``).
    """
    rows = at_stages(stream, schema.EXPOSURE, schema.CLICK)
    end = (day_number(F.col("bdp_day")).cast("long") + 2) * 86_400_000
    possible = F.coalesce(F.col("ct") < end, F.lit(False))
    missing = F.col("ct").isNull()
    rows = rows.observe(TIMES, count_if(missing).alias("without_time"), count_if(~missing & ~possible).alias("impossible_time"))
    timed = rows.where(possible).withColumn("event_time", F.when(possible, F.timestamp_millis(F.col("ct"))))
    grouped = timed.withWatermark("event_time", lateness).groupBy(
        F.window("event_time", window).alias("w"), "channels"
    )
    out = grouped.agg(
        count_if(F.col("release_status") == schema.EXPOSURE).alias("exposures"),
        count_if(F.col("release_status") == schema.CLICK).alias("clicks"),
    )
    return out.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "channels",
        "exposures",
        "clicks",
        ratio(F.col("clicks"), F.col("exposures")).alias("ctr"),
    )


def left_out(query: StreamingQuery) -> dict[str, int]:
    """Rows that the windows of a running or finished query don't count, by reason.

    ``late`` counts what arrived after its window had closed, one per window, channel and task.
    Spark keeps the figures of the last ``spark.sql.streaming.numRecentProgressUpdates`` batches.
    """
    counts = {"without_time": 0, "impossible_time": 0, "late": 0}
    for progress in query.recentProgress:
        times = (progress.observedMetrics or {}).get(TIMES)
        for name in ("without_time", "impossible_time") if times else ():
            counts[name] += times[name]
        counts["late"] += sum(s.numRowsDroppedByWatermark for s in progress.stateOperators)
    return counts


def start_windowed_ctr(
    stream: DataFrame, target: str, checkpoint: str, lateness: str = LATENESS, available_now: bool = False
) -> StreamingQuery:
    """Append each closed hourly window to a Parquet table (exactly-once file sink)."""
    writer = windowed_ctr(stream, lateness=lateness).writeStream.outputMode("append").format("parquet")
    return _start(writer.option("path", target), checkpoint, available_now)


# Jobs over a warehouse folder: process everything available, then read the published table ----


def _run(spark, folder, purpose):
    source = exact_glob(tables.table_path(folder, tables.SESSION_LOG))
    base = scratch_path(spark, purpose)
    return log_stream(spark, source), f"{base}/table", f"{base}/checkpoint"


def streaming_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows per day and stage, kept by a checkpointed stream over the folder's log."""
    stream, target, ckpt = _run(spark, folder, "stage-counts")
    start_stage_counts(stream, target, ckpt, available_now=True).awaitTermination()
    return stage_counts_table(spark, target)


def streaming_customer_detail(spark: SparkSession, folder: str, as_of_year=None) -> DataFrame:
    """Customer detail appended exactly once to a day-partitioned table by a stream."""
    stream, target, ckpt = _run(spark, folder, "customer-detail")
    start_customer_detail(stream, target, ckpt, as_of_year, available_now=True).awaitTermination()
    return customer_detail_table(spark, target)


def streaming_exposure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure summary kept current by a stream, pairing exposures and customers in any order."""
    stream, target, ckpt = _run(spark, folder, "exposure-summary")
    start_exposure_summary(stream, target, ckpt, available_now=True).awaitTermination()
    return exposure_summary_table(spark, target)


def streaming_windowed_ctr(spark: SparkSession, folder: str, lateness: str = LATENESS) -> DataFrame:
    """Hourly event-time click-through per channel, emitted as windows close after ``lateness``."""
    stream, target, ckpt = _run(spark, folder, "windowed-ctr")
    start_windowed_ctr(stream, target, ckpt, lateness, available_now=True).awaitTermination()
    return spark.read.parquet(target)
