"""Session-level analytics: one profile per ad-delivery session, funnel depth, durations,
time to click, the session's customer profile and a stable session sample.

All per-session values are plain aggregates grouped by release_session, combined map-side,
so the all-zero session id that collects sessionless rows never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.operators.measures import count_if
from adfunnel.operators.ranking import asc_nulls_high, first_row, unpack
from adfunnel.plans import details
from adfunnel.sources import tables



def _deepest_stage():
    """Largest of the seven stage codes compared exactly; other values are ignored."""
    return F.max(F.when(F.col("release_status").isin(*schema.STAGE_CODES), F.col("release_status")))


def session_summary_of(log: DataFrame) -> DataFrame:
    """Size, time range, days touched, deepest stage and devices of every session.

    Rows are first reduced to (session, day, device) with numeric measures, which Spark
    aggregates by hash; distinct days and devices are counted on that smaller result.
    """
    stages = F.array(*[F.lit(c) for c in sorted(schema.STAGE_CODES)])
    place = F.array_position(stages, F.col("release_status")).cast("int")
    parts = log.groupBy("release_session", "bdp_day", "device_num").agg(
        F.count(F.lit(1)).alias("n"), F.min("ct").alias("first_ct"), F.max("ct").alias("last_ct"), F.max(place).alias("stage")
    )
    return parts.groupBy("release_session").agg(
        F.sum("n").alias("row_count"),
        F.min("first_ct").alias("first_ct"),
        F.max("last_ct").alias("last_ct"),
        F.min("bdp_day").alias("first_day"),
        F.max("bdp_day").alias("last_day"),
        F.count_distinct("bdp_day").alias("day_count"),
        F.get(stages, F.max("stage") - 1).alias("deepest_stage"),
        F.count_distinct("device_num").alias("device_count"),
    )


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return session_summary_of(tables.read_log(spark, folder))


def session_funnel_depth_of(log: DataFrame) -> DataFrame:
    """Sessions per first day and deepest stage reached."""
    per_session = log.groupBy("release_session").agg(
        F.min("bdp_day").alias("first_day"), _deepest_stage().alias("deepest_stage")
    )
    return per_session.groupBy("first_day", "deepest_stage").agg(F.count(F.lit(1)).alias("sessions"))


def session_funnel_depth(spark: SparkSession, folder: str) -> DataFrame:
    return session_funnel_depth_of(tables.read_log(spark, folder, ["release_session", "release_status", "bdp_day"]))


def session_durations(log: DataFrame) -> DataFrame:
    """first_day and duration_ms of each session having a non-NULL event time."""
    per_session = log.groupBy("release_session").agg(
        F.min("bdp_day").alias("first_day"),
        (F.max("ct") - F.min("ct")).alias("duration_ms"),
    )
    return per_session.where(F.col("duration_ms").isNotNull())


def session_duration_stats_of(log: DataFrame) -> DataFrame:
    """Sessions, mean and longest duration, and single-instant sessions per first day."""
    return session_durations(log).groupBy("first_day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("duration_ms").cast("double").alias("mean_ms"),
        F.max("duration_ms").alias("max_ms"),
        count_if(F.col("duration_ms") == 0).alias("single_time"),
    )


def session_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return session_duration_stats_of(tables.read_log(spark, folder, ["release_session", "ct", "bdp_day"]))


def approx_session_duration_quantiles_of(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile session duration per first day.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose rank error is
    at most 1/accuracy of the group, and always returns a duration that occurs in the data.
    """
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    out = session_durations(log).groupBy("first_day").agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q")
    )
    return out.select(
        "first_day",
        "sessions",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p90_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
    )


def approx_session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_session_duration_quantiles_of(
        tables.read_log(spark, folder, ["release_session", "ct", "bdp_day"])
    )


def time_to_click_stats_of(log: DataFrame) -> DataFrame:
    """Time from first exposure to first click per session, summarized per first day."""
    timed = F.col("ct").isNotNull()
    per_session = log.groupBy("release_session").agg(
        F.min("bdp_day").alias("first_day"),
        F.min(F.when(timed & (F.col("release_status") == schema.EXPOSURE), F.col("ct"))).alias("_e"),
        F.min(F.when(timed & (F.col("release_status") == schema.CLICK), F.col("ct"))).alias("_c"),
    )
    ttc = per_session.where(F.col("_e").isNotNull() & F.col("_c").isNotNull()).withColumn(
        "ttc", F.col("_c") - F.col("_e")
    )
    return ttc.groupBy("first_day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("ttc").cast("double").alias("mean_ms"),
        F.min("ttc").alias("min_ms"),
        F.max("ttc").alias("max_ms"),
        count_if(F.col("ttc") < 0).alias("negative"),
    )


def time_to_click_stats(spark: SparkSession, folder: str) -> DataFrame:
    return time_to_click_stats_of(
        tables.read_log(spark, folder, ["release_session", "release_status", "ct", "bdp_day"])
    )


PROFILE_COLUMNS = ["device_num", "idcard", "age", "gender", "area_code", "aid", "ct", "bdp_day"]


def session_customer_profile_of(customers: DataFrame) -> DataFrame:
    """One customer profile per session: its earliest customer row, and the row count.

    Order: smallest ct (NULL last), then bdp_day, device_num, idcard, area_code, aid (NULL
    last each).  The pick is a min over a struct, a map-side-combined aggregate.
    """
    order = asc_nulls_high("ct") + asc_nulls_high("bdp_day")
    for c in ("device_num", "idcard", "area_code", "aid"):
        order += asc_nulls_high(c)
    counted = F.count(F.lit(1)).alias("customer_rows")
    out = first_row(customers, "release_session", order, PROFILE_COLUMNS, more=[counted])
    return out.select("release_session", *unpack(PROFILE_COLUMNS), "customer_rows")


def session_customer_profile(spark: SparkSession, folder: str, as_of_year=None) -> DataFrame:
    return session_customer_profile_of(details.customers(tables.read_log(spark, folder), as_of_year))


SAMPLE_SEED = "adfunnel-session-sample"


def session_sample_of(log: DataFrame, fraction: float = 0.01, seed: str = SAMPLE_SEED) -> DataFrame:
    """Every row of a stable pseudo-random ~``fraction`` of sessions.

    A session is kept when the 64-bit hash of (seed, release_session) falls in the lowest
    ``fraction`` of the hash range, so the choice depends on the session text alone: reruns,
    other days and any partitioning give the same sessions.  No shuffle is needed.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("release_session")), F.lit(buckets))
    return log.where(h < F.lit(int(round(fraction * buckets))))


def session_sample(spark: SparkSession, folder: str, fraction: float = 0.01) -> DataFrame:
    return session_sample_of(tables.read_log(spark, folder), fraction)
