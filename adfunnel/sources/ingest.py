"""Ingest of raw session-log files: declared schema, acceptance checks and a quarantine.

A row is accepted when its session id is non-empty, its stage is exactly one of the seven
codes (no trimming or repair) and its day is eight ASCII digits forming a real date.  Every
other row goes to the quarantine with the first failed check as its reason, so each input row
lands in exactly one of the two outputs.  Nothing else is checked or changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.functions.days import is_valid_day
from adfunnel.sources import sink, tables

EMPTY_SESSION = "empty_session"
BAD_STAGE = "bad_stage"
BAD_DAY = "bad_day"


def rejection_reason() -> Column:
    """The first failed check of a raw row, or NULL when the row is accepted."""
    session = F.col("release_session")
    status = F.col("release_status")
    return (
        F.when(session.isNull() | (session == ""), F.lit(EMPTY_SESSION))
        .when(status.isNull() | ~status.isin(*schema.STAGE_CODES), F.lit(BAD_STAGE))
        .when(~is_valid_day(F.col("bdp_day")), F.lit(BAD_DAY))
    )


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Rows fit for the funnel jobs, unchanged."""
    return raw.where(rejection_reason().isNull()).select(*schema.LOG_COLUMNS)


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Rejected rows, unchanged, with the reason for rejection."""
    with_reason = raw.withColumn("reason", rejection_reason())
    return with_reason.where(F.col("reason").isNotNull()).select(*schema.LOG_COLUMNS, "reason")


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw log files read with the declared nine-column schema, never inferred."""
    return tables.read_table(spark, path, schema.SESSION_LOG)


def ingest(spark: SparkSession, path: str, target: str, quarantine: str, files_per_day: int | None = None) -> dict:
    """Store accepted rows of the raw files at ``path`` partitioned by day under ``target``,
    and rejected rows with their reason under ``quarantine`` (also by day).

    A rerun replaces only the days present in the files read.  Returns the days stored.
    """
    raw = read_raw_log(spark, path)
    tagged = raw.withColumn("reason", rejection_reason())
    days = [r[0] for r in raw.select("bdp_day").distinct().collect()]
    good = tagged.where(F.col("reason").isNull()).select(*schema.LOG_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull()).select(*schema.LOG_COLUMNS, "reason")
    stored = sink.write_days(good, target, [d for d in days if d is not None], files_per_day)
    rejected = sink.write_days(bad, quarantine, [d for d in days if d is not None], files_per_day)
    return {"accepted_days": stored, "quarantined_days": rejected}


def session_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows of the folder's raw session log."""
    return accepted_rows(read_raw_log(spark, tables.table_path(folder, tables.SESSION_LOG)))


def session_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows of the folder's raw session log with their reason."""
    return quarantined_rows(read_raw_log(spark, tables.table_path(folder, tables.SESSION_LOG)))
