"""The warehouse's primitives, each applied to the raw tables as a runnable job.

These are the building blocks the funnel jobs are made of: the scan, projections, day and
stage filters, stage flags, the session joins, grouped measures, the per-day cube, payload
and id-card enrichments, the age-band SQL function, the day-partitioned write and the
bounded-files rebalance.  Each job reads a warehouse folder, so its cost grows with the
tables, and each is small enough to read as an example of the primitive.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.functions import identity
from adfunnel.functions.bands import age_band, register_sql_functions
from adfunnel.functions.days import parse_day
from adfunnel.functions.payload import with_payload
from adfunnel.operators.funnel import at_stages, attach, for_days, with_stage_flags
from adfunnel.operators.measures import daily_cube, ratio
from adfunnel.operators.projection import project
from adfunnel.plans import details
from adfunnel.sources import sink, tables
from adfunnel.sources.workspace import scratch_path


def _latest_day(log: DataFrame) -> str:
    return log.agg(F.max("bdp_day")).collect()[0][0]


def _first_day(log: DataFrame) -> str:
    return log.agg(F.min("bdp_day")).collect()[0][0]


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The log's funnel columns, read with the declared schema (only those columns are read)."""
    return tables.read_log(spark, folder, list(schema.EXPOSURE_DETAIL_COLUMNS))


def project_exprs(spark: SparkSession, folder: str) -> DataFrame:
    """A projection from SQL strings: renamed, computed and reordered columns."""
    log = tables.read_log(spark, folder)
    return project(
        log,
        [
            "bdp_day",
            "release_session AS session",
            "release_status AS stage",
            "coalesce(sources, '') AS sources",
            "ct DIV 1000 AS ct_seconds",
        ],
    )


def filter_day(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """The log rows of one day (default: the latest day)."""
    log = tables.read_log(spark, folder)
    return for_days(log, day or _latest_day(log))


def filter_stage(spark: SparkSession, folder: str, code: str = schema.TARGET_CUSTOMER) -> DataFrame:
    """The log rows of one stage, compared exactly; NULL stages drop out."""
    return at_stages(tables.read_log(spark, folder), code)


def filter_stages(spark: SparkSession, folder: str, codes=(schema.EXPOSURE, schema.CLICK)) -> DataFrame:
    """The log rows of any of several stages."""
    return at_stages(tables.read_log(spark, folder), *codes)


def filter_day_range(spark: SparkSession, folder: str, begin: str | None = None, end: str | None = None) -> DataFrame:
    """The log rows of ``[begin, end)`` (default: the first seven days), or one day when equal."""
    log = tables.read_log(spark, folder)
    if begin is None:
        begin = _first_day(log)
        end = (parse_day(begin) + datetime.timedelta(days=7)).strftime("%Y%m%d")
    return for_days(log, begin, end)


def stage_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure-detail rows with their exposure and click flags."""
    return with_stage_flags(details.exposure_detail(spark, folder))


def join_using(spark: SparkSession, folder: str) -> DataFrame:
    """Registration rows joined by session to the session's customer rows (inner, repeats multiply)."""
    log = tables.read_log(spark, folder)
    regs = details.registrations(log).select("release_session", "user_id", "bdp_day")
    cust = at_stages(log, schema.TARGET_CUSTOMER).select("release_session", "device_num")
    return attach(regs, cust, "release_session", ["device_num"])


def join_click_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Click rows joined by session to every payload row's JSON text (the click's own is dropped)."""
    log, payload = tables.read_log(spark, folder), tables.read_payload(spark, folder)
    clicks = at_stages(log, schema.CLICK).drop("exts")
    return attach(clicks, payload, "release_session", ["exts"])


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and device-bearing rows per day and stage; NULL keys form their own groups."""
    log = tables.read_log(spark, folder)
    return log.groupBy("bdp_day", "release_status").agg(
        F.count(F.lit(1)).alias("rows"), F.count("device_num").alias("device_rows")
    )


def count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct devices and sessions per day."""
    log = tables.read_log(spark, folder)
    return log.groupBy("bdp_day").agg(
        F.count_distinct("device_num").alias("devices"), F.count_distinct("release_session").alias("sessions")
    )


def conditional_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Exposures and clicks per day as sums of the stage flags."""
    flagged = with_stage_flags(details.exposure_detail(spark, folder))
    return flagged.groupBy("bdp_day").agg(F.sum("expl").alias("expl"), F.sum("click").alias("click"))


def ratio_of_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks over exposures per day and channel, unrounded; NULL without exposures."""
    flagged = with_stage_flags(details.exposure_detail(spark, folder))
    out = flagged.groupBy("bdp_day", "channels").agg(F.sum("expl").alias("expl"), F.sum("click").alias("click"))
    return out.withColumn("rate", ratio(F.col("click"), F.col("expl")))


def group_max(spark: SparkSession, folder: str) -> DataFrame:
    """Latest day and latest event time per source and channel."""
    log = tables.read_log(spark, folder)
    return log.groupBy("sources", "channels").agg(F.max("bdp_day").alias("bdp_day"), F.max("ct").alias("ct"))


def cube(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows per day over every subset of source, channel and device type, with gid."""
    log = tables.read_log(spark, folder)
    fine = log.groupBy("bdp_day", *schema.G3).agg(F.count(F.lit(1)).alias("n"))
    out = daily_cube(fine, list(schema.G3), [F.sum("n").alias("rows")])
    return out.select(*schema.G3, "rows", "bdp_day", "gid")


def payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and registration rows with every payload key lifted into a column."""
    log = tables.read_log(spark, folder)
    rows = at_stages(log, schema.TARGET_CUSTOMER, schema.REGISTRATION)
    keys = schema.PROFILE_KEYS + (schema.REGISTER_KEY,)
    return with_payload(rows, keys).select("release_session", "release_status", "bdp_day", *keys)


def _ids(spark, folder):
    return details.customer_detail(spark, folder).select("release_session", "bdp_day", "idcard")


def id_age(spark: SparkSession, folder: str, as_of_year=None) -> DataFrame:
    """Customer ids with their age (reference year minus birth year)."""
    return _ids(spark, folder).withColumn("age", identity.id_age(F.col("idcard"), as_of_year))


def id_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids with the gender read from the sequence digit."""
    return _ids(spark, folder).withColumn("gender", identity.id_gender(F.col("idcard")))


def id_age_scaled(spark: SparkSession, folder: str, as_of_year=None) -> DataFrame:
    """Customer ids with the historical click-table age (scaled by 1/10,000)."""
    return _ids(spark, folder).withColumn("age", identity.id_age_scaled(F.col("idcard"), as_of_year))


def id_tail_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids with the historical click-table gender (check-digit parity)."""
    return _ids(spark, folder).withColumn("gender", identity.id_tail_parity(F.col("idcard")))


def age_band_of_customers(spark: SparkSession, folder: str, as_of_year=None) -> DataFrame:
    """Customer rows with their age and age band."""
    cust = details.customer_detail(spark, folder, as_of_year=as_of_year)
    return cust.select("release_session", "bdp_day", "age", age_band(F.col("age")).alias("age_range"))


def age_band_sql(spark: SparkSession, folder: str, as_of_year=None) -> DataFrame:
    """The age band computed in SQL through the registered ``age_band`` function."""
    register_sql_functions(spark)
    view = f"customers_{abs(hash(folder)) % 10**8}"
    details.customer_detail(spark, folder, as_of_year=as_of_year).createOrReplaceTempView(view)
    return spark.sql(f"SELECT release_session, bdp_day, age, age_band(age) AS age_range FROM {view}")


def partition_write(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the exposure detail partitioned by day, then read it back from storage."""
    df = details.exposure_detail(spark, folder)
    target = target or scratch_path(spark, "partition-write")
    sink.write_days(df, target)
    return sink.read_days(spark, target, df.schema).select(*df.columns)


def output_rebalance(spark: SparkSession, folder: str, target: str | None = None, files_per_day: int = 4) -> DataFrame:
    """Store the customer detail with at most ``files_per_day`` files per day; report files and rows per day."""
    df = details.customer_detail(spark, folder)
    target = target or scratch_path(spark, "rebalance")
    sink.write_days(df, target, files_per_day=files_per_day)
    stored = sink.read_days(spark, target, df.schema).select("bdp_day", F.col("_metadata.file_path").alias("file"))
    return stored.groupBy("bdp_day").agg(F.count_distinct("file").alias("files"), F.count(F.lit(1)).alias("rows"))
