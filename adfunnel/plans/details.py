"""Detail tables built from the raw session log.

customers      stage-01 rows with profile and demographics from their own payload
exposures      stage-03 and stage-04 rows (clicks stay in: click-through needs them)
clicks         stage-04 rows paired with every payload row of their session
registrations  stage-06 rows with the account id from the payload
payload        the session payload table rebuilt from stage-01 rows
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.functions import identity
from adfunnel.functions.payload import payload_field, with_payload
from adfunnel.operators.funnel import at_stages, attach, for_days
from adfunnel.sources import tables

STANDARD = "standard"
AS_WRITTEN = "as_written"


def _profile(df: DataFrame, as_of_year: int | None, id_rule: str = STANDARD) -> DataFrame:
    df = with_payload(df, schema.PROFILE_KEYS)
    idcard = F.col("idcard")
    if id_rule == STANDARD:
        demo = {"age": identity.id_age(idcard, as_of_year), "gender": identity.id_gender(idcard)}
    elif id_rule == AS_WRITTEN:
        demo = {
            "age": identity.id_age_scaled(idcard, as_of_year),
            "gender": identity.id_tail_parity(idcard),
        }
    else:
        raise ValueError(f"unknown id rule {id_rule!r}")
    return df.withColumns(demo).select(*schema.PROFILE_DETAIL_COLUMNS)


def customers(log: DataFrame, as_of_year: int | None = None, begin=None, end=None) -> DataFrame:
    """Target-customer detail: stage-01 rows with the profile lifted from their own payload."""
    rows = at_stages(for_days(log, begin, end), schema.TARGET_CUSTOMER)
    return _profile(rows, as_of_year)


def customers_of_sessions(log: DataFrame, sessions: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Customer detail rows (of every day) of the given sessions only.

    The semi join runs on raw stage-01 rows, before payload parsing, so rebuilding a few days
    of exposure reports parses the payload of the sessions those days touch, not of every
    customer row ever logged.
    """
    rows = at_stages(log, schema.TARGET_CUSTOMER).join(sessions.select("release_session").distinct(), "release_session", "left_semi")
    return _profile(rows, as_of_year)


def exposures(log: DataFrame, begin=None, end=None) -> DataFrame:
    """Exposure detail: stage-03 and stage-04 rows without payload."""
    rows = at_stages(for_days(log, begin, end), schema.EXPOSURE, schema.CLICK)
    return rows.select(*schema.EXPOSURE_DETAIL_COLUMNS)


def clicks(
    log: DataFrame,
    payload: DataFrame,
    as_of_year: int | None = None,
    begin=None,
    end=None,
    id_rule: str = STANDARD,
) -> DataFrame:
    """Click detail: stage-04 rows paired with every payload row of the same session.

    The click's own payload is ignored; the profile comes from the payload table, which is
    not day-filtered.  JSON is parsed after the join, once per pair: click pairs are far
    fewer than payload rows.
    """
    rows = at_stages(for_days(log, begin, end), schema.CLICK).drop("exts")
    joined = attach(rows, payload, "release_session", ["exts"])
    return _profile(joined, as_of_year, id_rule)


def weighted_click_profiles(
    log: DataFrame, payload: DataFrame, keys, click_columns=("sources", "channels"), begin=None, end=None
) -> DataFrame:
    """Click-detail rows in counted form: one row per (click attributes, payload text) with
    ``weight`` = the number of click-detail rows it stands for, and the payload ``keys``.

    A click-detail row is a (click row, payload row) pair of a session, so the rows of a
    session number clicks x payload rows.  Counting clicks per (session, day, attributes) and
    payload rows per (session, text) before joining keeps the join to a few rows per session
    (a session with huge numbers of clicks is collapsed map-side) and parses each distinct
    payload text once instead of once per pair.
    """
    click_columns = list(click_columns)
    clicks = at_stages(for_days(log, begin, end), schema.CLICK).groupBy(
        "release_session", "bdp_day", *click_columns
    ).agg(F.count(F.lit(1)).alias("_clicks"))
    texts = payload.groupBy("release_session", "exts").agg(F.count(F.lit(1)).alias("_texts"))
    pairs = clicks.join(texts, "release_session")
    pairs = with_payload(pairs, keys).withColumn("weight", F.col("_clicks") * F.col("_texts"))
    return pairs.select("bdp_day", *click_columns, *keys, "weight")


def registrations(log: DataFrame, begin=None, end=None) -> DataFrame:
    """Registration detail: stage-06 rows with ``user_id`` from payload key user_register."""
    rows = at_stages(for_days(log, begin, end), schema.REGISTRATION)
    rows = rows.withColumn("user_id", payload_field("exts", schema.REGISTER_KEY))
    return rows.select(*schema.REGISTRATION_DETAIL_COLUMNS)


def payload_from_log(log: DataFrame) -> DataFrame:
    """The session payload table: release_session and exts of every stage-01 row, unchanged."""
    return at_stages(log, schema.TARGET_CUSTOMER).select("release_session", "exts")


# Jobs over a warehouse folder -------------------------------------------------------------


def customer_detail(spark: SparkSession, folder: str, begin=None, end=None, as_of_year=None) -> DataFrame:
    """Customer detail over the folder's session log."""
    return customers(tables.read_log(spark, folder), as_of_year, begin, end)


def exposure_detail(spark: SparkSession, folder: str, begin=None, end=None) -> DataFrame:
    """Exposure detail over the folder's session log."""
    return exposures(tables.read_log(spark, folder), begin, end)


def click_detail(spark: SparkSession, folder: str, begin=None, end=None, as_of_year=None) -> DataFrame:
    """Click detail over the folder's session log and session payload table."""
    return clicks(
        tables.read_log(spark, folder), tables.read_payload(spark, folder), as_of_year, begin, end
    )


def click_detail_as_written(
    spark: SparkSession, folder: str, begin=None, end=None, as_of_year=None
) -> DataFrame:
    """Click detail with the historical demographics: scaled age and check-digit parity."""
    return clicks(
        tables.read_log(spark, folder),
        tables.read_payload(spark, folder),
        as_of_year,
        begin,
        end,
        id_rule=AS_WRITTEN,
    )


def registration_detail(spark: SparkSession, folder: str, begin=None, end=None) -> DataFrame:
    """Registration detail over the folder's session log."""
    return registrations(tables.read_log(spark, folder), begin, end)


def session_payload_build(spark: SparkSession, folder: str) -> DataFrame:
    """The session payload table rebuilt from the folder's session log."""
    return payload_from_log(tables.read_log(spark, folder))


def store_session_payload(spark: SparkSession, folder: str, target_folder: str) -> DataFrame:
    """Rebuild the payload table from ``folder``'s log and store it in ``target_folder`` under
    the payload table's name, where ``click_detail`` reads it.  Returns the stored table."""
    payload = session_payload_build(spark, folder)
    payload.write.mode("overwrite").parquet(tables.table_path(target_folder, tables.SESSION_PAYLOAD))
    return tables.read_payload(spark, target_folder)
