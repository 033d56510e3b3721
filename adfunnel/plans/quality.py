"""Data-quality audits of the raw session log and payload table.

Replayed batches, late arrivals, missing fields, malformed ids and payloads, unknown
channels, abnormally busy devices, rows the funnel joins drop, and the difference between
the corrected and the historical click demographics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.functions import identity
from adfunnel.functions.days import day_number, event_day
from adfunnel.functions.payload import json_object_state, payload_field
from adfunnel.operators.funnel import at_stages, attach, is_named_session
from adfunnel.operators.measures import count_if, ratio
from adfunnel.plans import details
from adfunnel.sources import tables

LOG = list(schema.LOG_COLUMNS)
SC = ["sources", "channels"]


def _by_content(log: DataFrame) -> DataFrame:
    """The log's rows dealt out by their content, so that equal rows meet in one task.

    Few rows repeat, so looking for copies before this would only hold most rows of a large
    file in one task's memory.
    """
    return log.select(*LOG).repartition(*LOG)


def session_log_dedup_of(log: DataFrame) -> DataFrame:
    """One row per distinct log row over all nine columns (NULL equal to NULL)."""
    return _by_content(log).distinct()


def session_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return session_log_dedup_of(tables.read_log(spark, folder))


def duplicate_row_report_of(log: DataFrame) -> DataFrame:
    """Per day: rows, distinct rows, repeats and the most copies of one row."""
    copies = _by_content(log).groupBy(*LOG).agg(F.count(F.lit(1)).alias("_copies"))
    out = copies.groupBy("bdp_day").agg(
        F.sum("_copies").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("_copies").alias("max_copies"),
    )
    out = out.withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))
    return out.select("bdp_day", "total_rows", "distinct_rows", "duplicate_rows", "max_copies")


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_row_report_of(tables.read_log(spark, folder))


# Columns that a delivery and its targeting should agree on, with the names of their two values.
DELIVERY = {"device_num": "device", "device_type": "type", "sources": "source", "channels": "channel"}


def delivery_mismatches_of(exposures: DataFrame, customers: DataFrame) -> DataFrame:
    """Exposures and clicks whose device, type, source or channel differs from the one targeted.

    Both sides are reduced to their distinct rows before they meet, so replayed rows add nothing.
    """
    delivered = exposures.where(is_named_session()).select("release_session", "release_status", "ct", "bdp_day", *[F.col(c).alias(f"delivered_{n}") for c, n in DELIVERY.items()])
    targeted = customers.where(is_named_session()).select("release_session", *DELIVERY).distinct()
    pairs = attach(delivered.distinct(), targeted, "release_session", {f"targeted_{n}": c for c, n in DELIVERY.items()})
    differs = F.lit(False)
    for n in DELIVERY.values():
        differs = differs | F.coalesce(F.col(f"delivered_{n}") != F.col(f"targeted_{n}"), F.lit(False))
    both = [f"{side}_{n}" for n in DELIVERY.values() for side in ("delivered", "targeted")]
    return pairs.where(differs).select("release_session", "release_status", "ct", "bdp_day", *both)


def delivery_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    log = tables.read_log(spark, folder)
    return delivery_mismatches_of(details.exposures(log), at_stages(log, schema.TARGET_CUSTOMER))


def late_row_report_of(log: DataFrame) -> DataFrame:
    """Rows per arrival day and UTC event day, with the lag in days between them."""
    dated = log.where(F.col("ct").isNotNull()).withColumn("event_day", event_day(F.col("ct")))
    out = dated.groupBy("bdp_day", "event_day").agg(F.count(F.lit(1)).alias("rows"))
    lag = (day_number(F.col("bdp_day")) - day_number(F.col("event_day"))).cast("int")
    return out.select("bdp_day", "event_day", lag.alias("lag_days"), "rows")


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_row_report_of(tables.read_log(spark, folder, ["ct", "bdp_day"]))


def null_field_report_of(log: DataFrame) -> DataFrame:
    """Per day: rows, NULLs per column and empty session and device texts."""
    nulls = {
        "null_status": "release_status",
        "null_device": "device_num",
        "null_device_type": "device_type",
        "null_sources": "sources",
        "null_channels": "channels",
        "null_exts": "exts",
        "null_ct": "ct",
    }
    measures = [F.count(F.lit(1)).alias("rows")]
    measures += [count_if(F.col(c).isNull()).alias(name) for name, c in nulls.items()]
    measures += [
        count_if(F.col("release_session") == "").alias("empty_session"),
        count_if(F.col("device_num") == "").alias("empty_device"),
    ]
    return log.groupBy("bdp_day").agg(*measures)


def null_field_report(spark: SparkSession, folder: str) -> DataFrame:
    return null_field_report_of(tables.read_log(spark, folder))


def idcard_quality_report_of(customers: DataFrame) -> DataFrame:
    """Per day: customer rows by id shape (missing, 18-character, 15-digit, other)."""
    shape = identity.idcard_shape(F.col("idcard"))
    return customers.groupBy("bdp_day").agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_if(shape == "missing").alias("missing"),
        count_if(shape == "valid18").alias("valid18"),
        count_if(shape == "valid15").alias("valid15"),
        count_if(shape == "other").alias("other"),
    )


def idcard_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return idcard_quality_report_of(details.customer_detail(spark, folder))


def payload_parse_failures_of(log: DataFrame) -> DataFrame:
    """Per day and stage (01, 06): payloads missing, invalid, empty or parsed."""
    rows = at_stages(log, schema.TARGET_CUSTOMER, schema.REGISTRATION)
    state = json_object_state(F.col("exts"))
    return rows.groupBy("bdp_day", "release_status").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(state == "missing").alias("missing"),
        count_if(state == "invalid").alias("invalid"),
        count_if(state == "empty_object").alias("empty_object"),
        count_if(state == "parsed").alias("parsed"),
    )


def payload_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return payload_parse_failures_of(tables.read_log(spark, folder))


def payload_conflicts_of(payload: DataFrame) -> DataFrame:
    """Sessions whose payload table holds two or more distinct payload texts."""
    out = payload.groupBy("release_session").agg(
        F.count(F.lit(1)).alias("payload_rows"),
        F.count_distinct("exts").alias("distinct_payloads"),
        F.count_distinct(payload_field("exts", "aid")).alias("distinct_aids"),
    )
    return out.where(F.col("distinct_payloads") >= 2)


def payload_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return payload_conflicts_of(tables.read_payload(spark, folder))


def source_channel_validation_of(log: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Log rows per day, source and channel whose pair is not an active map entry.

    reason is 'inactive' when the pair is mapped only as retired, else 'unknown'.  Pairs are
    compared exactly; NULL matches nothing.
    """
    pairs = channel_map.groupBy(*SC).agg(F.max(F.col("is_active").cast("int")).alias("_active"))
    joined = log.select("bdp_day", *SC).join(pairs, on=SC, how="left")
    invalid = joined.where(F.coalesce(F.col("_active"), F.lit(0)) == 0)
    reason = F.when(F.col("_active") == 0, F.lit("inactive")).otherwise(F.lit("unknown"))
    out = invalid.withColumn("reason", reason).groupBy("bdp_day", *SC, "reason")
    return out.agg(F.count(F.lit(1)).alias("rows")).select("bdp_day", *SC, "rows", "reason")


def source_channel_validation(spark: SparkSession, folder: str) -> DataFrame:
    return source_channel_validation_of(tables.read_log(spark, folder), tables.read_channel_map(spark, folder))


def hot_device_detection_of(log: DataFrame, threshold: int = 1000) -> DataFrame:
    """Devices with more than ``threshold`` rows on a day, their sessions and share of the day."""
    per_device = (
        log.where(F.col("device_num").isNotNull())
        .groupBy("bdp_day", "device_num")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("release_session").alias("sessions"))
        .where(F.col("rows") > threshold)
    )
    per_day = log.groupBy("bdp_day").agg(F.count(F.lit(1)).alias("_day_rows"))
    out = per_device.join(per_day, "bdp_day")
    return out.select("bdp_day", "device_num", "rows", "sessions", ratio(F.col("rows"), F.col("_day_rows")).alias("share"))


def hot_device_detection(spark: SparkSession, folder: str, threshold: int = 1000) -> DataFrame:
    return hot_device_detection_of(tables.read_log(spark, folder), threshold)


def demographic_rule_diff_of(log: DataFrame, payload: DataFrame, as_of_year=None) -> DataFrame:
    """Per day: click-detail rows whose corrected and historical genders disagree.

    Click-detail rows are taken in counted form (see ``weighted_click_profiles``).
    """
    pairs = details.weighted_click_profiles(log, payload, ["idcard"], click_columns=())
    idcard = F.col("idcard")
    pairs = pairs.select(
        "bdp_day",
        "weight",
        identity.id_gender(idcard).alias("g_new"),
        identity.id_tail_parity(idcard).alias("g_old"),
        identity.id_age(idcard, as_of_year).alias("age"),
    )
    new, old = F.col("g_new"), F.col("g_old")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("weight"))), F.lit(0)).cast("bigint")

    return pairs.groupBy("bdp_day").agg(
        F.sum("weight").alias("rows"),
        weighted(new.isNotNull() & old.isNotNull() & (new != old)).alias("gender_differs"),
        weighted(new.isNull() != old.isNull()).alias("gender_null_one_side"),
        weighted(F.col("age").isNull()).alias("age_missing"),
    )


def demographic_rule_diff(spark: SparkSession, folder: str, as_of_year=None) -> DataFrame:
    return demographic_rule_diff_of(
        tables.read_log(spark, folder), tables.read_payload(spark, folder), as_of_year
    )


# Rows the funnel joins drop --------------------------------------------------------------------


def unmatched_exposures_of(log: DataFrame) -> DataFrame:
    """Exposure and click rows per day, source and channel, and those without a customer row.

    Rows are counted per (session, day, source, channel) before the lookup, so a session with
    a huge number of rows is one row in the join.
    """
    exposed = (
        at_stages(log, schema.EXPOSURE, schema.CLICK)
        .groupBy("release_session", "bdp_day", *SC)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    customers = at_stages(log, schema.TARGET_CUSTOMER).select("release_session").distinct()
    flagged = exposed.join(customers.withColumn("_m", F.lit(1)), "release_session", "left")
    return flagged.groupBy("bdp_day", *SC).agg(
        F.sum("_n").alias("exposure_rows"),
        F.coalesce(F.sum(F.when(F.col("_m").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
    )


def unmatched_exposures(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_exposures_of(tables.read_log(spark, folder))


def clicks_without_payload_of(log: DataFrame, payload: DataFrame) -> DataFrame:
    """Click rows per day and those whose session has no payload row (counted per session
    and day before the lookup)."""
    clicks = (
        at_stages(log, schema.CLICK).groupBy("release_session", "bdp_day").agg(F.count(F.lit(1)).alias("_n"))
    )
    sessions = payload.select("release_session").distinct().withColumn("_m", F.lit(1))
    flagged = clicks.join(sessions, "release_session", "left")
    return flagged.groupBy("bdp_day").agg(
        F.sum("_n").alias("click_rows"),
        F.coalesce(F.sum(F.when(F.col("_m").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
    )


def clicks_without_payload(spark: SparkSession, folder: str) -> DataFrame:
    return clicks_without_payload_of(tables.read_log(spark, folder), tables.read_payload(spark, folder))


def clicks_without_exposure_of(log: DataFrame) -> DataFrame:
    """Sessions with click rows and no exposure row on any day."""
    rows = at_stages(log, schema.EXPOSURE, schema.CLICK)
    is_click = F.col("release_status") == schema.CLICK
    out = rows.groupBy("release_session").agg(
        count_if(is_click).alias("click_rows"),
        count_if(F.col("release_status") == schema.EXPOSURE).alias("_expl"),
        F.min(F.when(is_click, F.col("bdp_day"))).alias("first_click_day"),
        F.min(F.when(is_click, F.col("device_num"))).alias("device_num"),
    )
    out = out.where((F.col("click_rows") > 0) & (F.col("_expl") == 0))
    return out.select("release_session", "click_rows", "first_click_day", "device_num")


def clicks_without_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return clicks_without_exposure_of(tables.read_log(spark, folder))


def cross_day_sessions_of(log: DataFrame) -> DataFrame:
    """Sessions stored under two or more days."""
    out = log.groupBy("release_session").agg(
        F.min("bdp_day").alias("first_day"),
        F.max("bdp_day").alias("last_day"),
        F.count_distinct("bdp_day").alias("day_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.max(F.col("release_status") == schema.TARGET_CUSTOMER), F.lit(False)).alias("has_customer"),
    )
    return out.where(F.col("day_count") >= 2)


def cross_day_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return cross_day_sessions_of(tables.read_log(spark, folder))
