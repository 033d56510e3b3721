"""Behavioural audience segments of devices, and a weekly registration forecast.

Segments are rules over each device's funnel activity, so every device's segment can be
explained and reproduced:

    suspect     more than ``suspect_sessions_per_day`` distinct sessions per active day
                (emulators and shared default ids span thousands of sessions)
    converter   registered with an account at least once
    clicker     clicked at least once
    viewer      was exposed at least once
    targeted    was a target customer, without exposure
    untargeted  none of the above

Activity is 'heavy' (at least 7 active days), 'regular' (2-6) or 'light' (1).  The device's
latest customer profile adds its age band and gender.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.functions.bands import age_band
from adfunnel.functions.days import day_number, from_date
from adfunnel.functions.payload import payload_field
from adfunnel.operators.measures import count_if
from adfunnel.plans import details
from adfunnel.plans.devices import device_profile_upsert_of
from adfunnel.sources import tables


def _status():
    return F.col("release_status")


def audience_segments_of(log: DataFrame, as_of_year=None, suspect_sessions_per_day: int = 20) -> DataFrame:
    """One row per device: segment, activity level, profile band and the counts behind them."""
    rows = log.where(F.col("device_num").isNotNull())
    registered = (_status() == schema.REGISTRATION) & payload_field("exts", schema.REGISTER_KEY).isNotNull()
    activity = rows.groupBy("device_num").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("bdp_day").alias("active_days"),
        F.count_distinct("release_session").alias("sessions"),
        count_if(_status() == schema.TARGET_CUSTOMER).alias("customer_rows"),
        count_if(_status() == schema.EXPOSURE).alias("exposures"),
        count_if(_status() == schema.CLICK).alias("clicks"),
        count_if(registered).alias("registrations"),
    )
    profile = device_profile_upsert_of(details.customers(log, as_of_year)).select(
        "device_num", age_band(F.col("age")).alias("age_range"), "gender"
    )
    out = activity.join(profile, "device_num", "left")
    segment = (
        F.when(F.col("sessions") > F.col("active_days") * suspect_sessions_per_day, F.lit("suspect"))
        .when(F.col("registrations") > 0, F.lit("converter"))
        .when(F.col("clicks") > 0, F.lit("clicker"))
        .when(F.col("exposures") > 0, F.lit("viewer"))
        .when(F.col("customer_rows") > 0, F.lit("targeted"))
        .otherwise(F.lit("untargeted"))
    )
    level = (
        F.when(F.col("active_days") >= 7, F.lit("heavy"))
        .when(F.col("active_days") >= 2, F.lit("regular"))
        .otherwise(F.lit("light"))
    )
    return out.select(
        "device_num",
        segment.alias("segment"),
        level.alias("activity"),
        F.coalesce(F.col("age_range"), F.lit(schema.NO_AGE_BAND)).alias("age_range"),
        "gender",
        "rows",
        "active_days",
        "sessions",
        "exposures",
        "clicks",
        "registrations",
    )


def audience_segments(spark: SparkSession, folder: str, as_of_year=None) -> DataFrame:
    return audience_segments_of(tables.read_log(spark, folder), as_of_year)


def registration_forecast_of(registrations: DataFrame, history_days: int = 28, horizon: int = 7) -> DataFrame:
    """Daily registration events per source and channel for the ``horizon`` days after the
    latest day, from a least-squares line over the last ``history_days`` calendar days.

    Days without registrations count as zero.  The line needs only grouped sums of y and
    x*y over the days present (the sums over x are fixed by the window), so no calendar grid
    is built; forecasts are floored at zero.
    """
    counted = registrations.groupBy("sources", "channels", "bdp_day").agg(F.count("user_id").alias("y"))
    counted = counted.withColumn("d", day_number(F.col("bdp_day")))
    last = counted.agg(F.max("d").alias("last")).collect()[0]["last"]
    if last is None:
        return registrations.sparkSession.createDataFrame(
            [], "sources string, channels string, bdp_day string, forecast double, trailing_mean double"
        )
    first = last - history_days + 1
    n = float(history_days)
    sx = sum(range(history_days)) * 1.0
    sxx = sum(i * i for i in range(history_days)) * 1.0
    # Days before the window add nothing, so a channel that has gone quiet is forecast at zero.
    recent = F.when(F.col("d") >= first, F.col("y")).otherwise(0)
    sums = counted.groupBy("sources", "channels").agg(
        F.sum(recent).cast("double").alias("sy"), F.sum((F.col("d") - F.lit(first)).cast("double") * recent).alias("sxy")
    )
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    fit = sums.select("sources", "channels", slope.alias("b"), intercept.alias("a"), (F.col("sy") / F.lit(n)).alias("trailing_mean"))
    ahead = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    x = F.lit(history_days - 1.0) + F.col("step")
    day = from_date(F.date_add(F.lit("1970-01-01").cast("date"), F.lit(last) + F.col("step")))
    return ahead.select(
        "sources",
        "channels",
        day.alias("bdp_day"),
        F.greatest(F.lit(0.0), F.col("a") + F.col("b") * x).alias("forecast"),
        "trailing_mean",
    )


def registration_forecast(spark: SparkSession, folder: str, history_days: int = 28, horizon: int = 7) -> DataFrame:
    return registration_forecast_of(details.registration_detail(spark, folder), history_days, horizon)
