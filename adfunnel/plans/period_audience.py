"""Exact audiences of weeks and months from stored daily summaries.

Devices that come back on another day must not count twice, so daily device counts can't be
added.  What is stored for a day is therefore its devices, each with the dimensions it was seen
with: a fraction of the log, without payloads.  Any set of days is answered from these alone, and
a rebuilt day replaces only its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.functions.days import from_date, is_valid_day, to_date
from adfunnel.operators.funnel import for_days
from adfunnel.plans import details, reports
from adfunnel.sources import sink, tables
from adfunnel.sources.workspace import scratch_path

_TYPES = {"gender": T.IntegerType(), "n": T.LongType()}
AUDIENCE = T.StructType([T.StructField(c, _TYPES.get(c, T.StringType())) for c in ("bdp_day", *reports.G6, "device_num", "n")])
PERIODS = {"week": "week", "month": "month"}


def store_daily_audience(customers: DataFrame, target: str, days=None) -> None:
    """Store each day's devices by dimensions under ``target``, replacing the days built.

    ``days`` names the days being rebuilt, so that one left without customers is emptied.  Rows
    whose day is no date are left out.
    """
    rows = customers.where(is_valid_day(F.col("bdp_day")))
    sink.write_days(reports.audience_rows(rows), target, days)


def period_audience(spark: SparkSession, target: str, begin: str | None = None, end: str | None = None) -> DataFrame:
    """The audience cube of every week (from Monday) and calendar month, from stored days alone.

    With ``begin`` and ``end``, only the days of ``[begin, end)`` count.
    """
    days = sink.read_days(spark, target, AUDIENCE)
    if begin is not None:
        days = for_days(days, begin, end)
    starts = [F.struct(F.lit(name).alias("period"), from_date(F.date_trunc(unit, to_date(F.col("bdp_day")))).alias("period_start")) for name, unit in PERIODS.items()]
    keys = ["period", "period_start"]
    rows = days.withColumn("_in", F.explode(F.array(*starts))).select("_in.*", *reports.G6, "device_num", "n")
    rows = rows.groupBy(*keys, *reports.G6, "device_num").agg(F.sum("n").alias("n"))
    return reports.audience_cube(rows, keys).select(*keys, "gid", *reports.G6, "user_count", "total_count")


def period_audience_cube(spark: SparkSession, folder: str, target: str | None = None, as_of_year=None) -> DataFrame:
    """Store the daily audience of the folder's log under ``target`` (default: a fresh folder in
    the shared checkpoint folder) and answer all weeks and months from it."""
    target = target or scratch_path(spark, "daily-audience")
    store_daily_audience(details.customers(tables.read_log(spark, folder), as_of_year), target)
    return period_audience(spark, target)
