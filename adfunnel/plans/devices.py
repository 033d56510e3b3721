"""Device- and account-level jobs: activity profiles, first touch, retention cohorts, visits
rebuilt from event times, latest profiles, profile history, account dimension, last-touch
attribution of registrations and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.functions import identity
from adfunnel.functions.days import day_number
from adfunnel.functions.payload import payload_field
from adfunnel.operators.components import component_labels
from adfunnel.operators.measures import count_if
from adfunnel.operators.ranking import asc_nulls_high, asc_nulls_low, first_row, unpack
from adfunnel.operators.timeline import (
    HOUR_MS,
    bucket_of,
    change_segments,
    gap_segments,
    next_segment_start,
)
from adfunnel.plans import details
from adfunnel.sources import sink, tables
from adfunnel.sources.workspace import ensure_checkpoint_dir

VISIT_GAP_MS = 30 * 60 * 1000
TOUCH_WINDOW_MS = 7 * 24 * 3600 * 1000


def _status():
    return F.col("release_status")


def device_active_days_of(log: DataFrame) -> DataFrame:
    """Activity of every device over the whole log."""
    rows = log.where(F.col("device_num").isNotNull())
    return rows.groupBy("device_num").agg(
        F.count_distinct("bdp_day").alias("active_days"),
        F.count_distinct("release_session").alias("sessions"),
        F.count(F.lit(1)).alias("rows"),
        count_if(_status() == schema.EXPOSURE).alias("exposures"),
        count_if(_status() == schema.CLICK).alias("clicks"),
        F.min("bdp_day").alias("first_day"),
        F.max("bdp_day").alias("last_day"),
    )


def device_active_days(spark: SparkSession, folder: str) -> DataFrame:
    return device_active_days_of(tables.read_log(spark, folder, ["device_num", "release_session", "release_status", "bdp_day"]))


FIRST_TOUCH = ["sources", "channels", "ct", "bdp_day"]


def first_touch_source_per_device_of(log: DataFrame) -> DataFrame:
    """The source and channel of each device's first row, and its first registration day."""
    rows = log.where(F.col("device_num").isNotNull())
    order = asc_nulls_high("ct") + asc_nulls_high("bdp_day")
    for c in ("release_session", "sources", "channels"):
        order += asc_nulls_high(c)
    registered = (_status() == schema.REGISTRATION) & payload_field("exts", schema.REGISTER_KEY).isNotNull()
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in FIRST_TOUCH]
    out = rows.groupBy("device_num").agg(
        F.min(F.struct(*fields)).alias("_pick"),
        F.min(F.when(registered, F.col("bdp_day"))).alias("first_registration_day"),
    )
    return out.select(
        "device_num",
        F.col("_pick.sources").alias("first_source"),
        F.col("_pick.channels").alias("first_channel"),
        F.col("_pick.ct").alias("first_ct"),
        F.col("_pick.bdp_day").alias("first_day"),
        "first_registration_day",
    )


def first_touch_source_per_device(spark: SparkSession, folder: str) -> DataFrame:
    return first_touch_source_per_device_of(tables.read_log(spark, folder))


def device_retention_cohorts_of(log: DataFrame) -> DataFrame:
    """Devices of each first-seen day that have rows again on each later calendar day."""
    active = log.where(F.col("device_num").isNotNull()).select("device_num", "bdp_day").distinct()
    cohort = F.min("bdp_day").over(Window.partitionBy("device_num"))
    active = active.withColumn("cohort_day", cohort)
    offset = (day_number(F.col("bdp_day")) - day_number(F.col("cohort_day"))).cast("int")
    out = active.withColumn("day_offset", offset).groupBy("cohort_day", "day_offset")
    return out.agg(F.count(F.lit(1)).alias("devices"))


def device_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return device_retention_cohorts_of(tables.read_log(spark, folder, ["device_num", "bdp_day"]))


def device_sessionization_of(log: DataFrame, gap_ms: int = VISIT_GAP_MS, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Visits per device rebuilt from event times with an inactivity gap.

    Rows are first reduced to distinct (device, ct, session) with their counts.  Visit
    boundaries are found on the distinct times of a device with hour-bucketed windows (see
    ``operators.timeline``): an hour holds at most 3.6 million of them, whatever the traffic.
    """
    rows = log.where(F.col("device_num").isNotNull() & F.col("ct").isNotNull())
    points = rows.groupBy("device_num", "ct", "release_session").agg(
        F.count(F.lit(1)).alias("_n"), count_if(_status() == schema.EXPOSURE).alias("_x")
    )
    times = gap_segments(points.select("device_num", "ct").distinct(), "device_num", "ct", gap_ms, bucket_ms)
    visits = points.join(times, ["device_num", "ct"]).groupBy("device_num", F.col("segment").alias("visit")).agg(
        F.min("ct").alias("start_ct"),
        F.max("ct").alias("end_ct"),
        F.sum("_n").alias("rows"),
        F.count_distinct("release_session").alias("release_sessions"),
        F.sum("_x").alias("exposures"),
    )
    return visits.select("device_num", "visit", "start_ct", "end_ct", "rows", "release_sessions", "exposures")


def device_sessionization(spark: SparkSession, folder: str) -> DataFrame:
    return device_sessionization_of(
        tables.read_log(spark, folder, ["device_num", "ct", "release_session", "release_status"])
    )


# Latest profile per device, merged day by day ------------------------------------------------

PROFILE = ["release_session", "idcard", "age", "gender", "area_code", "aid", "ct", "bdp_day"]


def _latest_profile_order():
    order = asc_nulls_low("ct") + asc_nulls_low("bdp_day")
    for c in ("release_session", "idcard", "area_code", "aid"):
        order += asc_nulls_low(c)
    return order


def device_profile_partials(customers: DataFrame) -> DataFrame:
    """Per (device, day): the day's latest profile row (as a struct) and the day's row count.

    These partials are what a device table stores per day, so merging a day again replaces
    that day's partials instead of adding to them.
    """
    rows = customers.where(F.col("device_num").isNotNull())
    counted = F.count(F.lit(1)).alias("rows_seen")
    return first_row(rows, ["device_num", "bdp_day"], _latest_profile_order(), PROFILE, largest=True, more=[counted])


def device_profiles_from_partials(partials: DataFrame) -> DataFrame:
    """Roll day partials up into one latest profile per device."""
    out = partials.groupBy("device_num").agg(
        F.max("_pick").alias("_pick"), F.sum("rows_seen").alias("rows_seen")
    )
    cols = unpack(PROFILE, {"ct": "last_ct", "bdp_day": "last_day"})
    return out.select("device_num", *cols, "rows_seen")


def device_profile_upsert_of(customers: DataFrame) -> DataFrame:
    """Latest known customer profile per device (largest ct, NULL lowest, then ties)."""
    return device_profiles_from_partials(device_profile_partials(customers))


def device_profile_upsert(spark: SparkSession, folder: str, as_of_year=None) -> DataFrame:
    return device_profile_upsert_of(details.customers(tables.read_log(spark, folder), as_of_year))


# Identity history per device (slowly changing dimension) -------------------------------------

HISTORY_ORDER = ["ct", "bdp_day", "release_session", "idcard", "area_code"]


def device_profile_history_of(customers: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Versions of (idcard, area_code) per device with validity intervals.

    The compact (device, ordering, profile) rows feed several branches of the timeline
    computation, so they are checkpointed once to the shared checkpoint folder: the payload
    JSON is parsed a single time and the lineage the branches share is cut.
    """
    ensure_checkpoint_dir(customers.sparkSession)
    rows = (
        customers.where(F.col("device_num").isNotNull() & F.col("ct").isNotNull())
        .select("device_num", *HISTORY_ORDER)
        .checkpoint()
    )
    seg = change_segments(rows, "device_num", "ct", HISTORY_ORDER, ["idcard", "area_code"], bucket_ms)
    versions = seg.groupBy("device_num", F.col("segment").alias("version")).agg(
        # Every row of a version carries the same (idcard, area_code).
        F.max("idcard").alias("idcard"),
        F.max("area_code").alias("area_code"),
        F.min("ct").alias("valid_from"),
        F.count(F.lit(1)).alias("rows"),
    )
    versions = next_segment_start(versions, "device_num", "version", "valid_from", bucket_ms)
    return versions.select(
        "device_num",
        "version",
        "idcard",
        "area_code",
        "valid_from",
        F.col("next_start").alias("valid_to"),
        "rows",
        F.col("next_start").isNull().alias("is_current"),
    )


def device_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    return device_profile_history_of(details.customer_detail(spark, folder))


# Account dimension ------------------------------------------------------------------------------

FIRST_SEEN = ["release_session", "device_num", "sources", "bdp_day", "ct"]


def registered_user_first_seen_of(registrations: DataFrame) -> DataFrame:
    """When, where and through which source each registered account first appeared."""
    rows = registrations.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    order = asc_nulls_high("ct") + asc_nulls_high("bdp_day") + asc_nulls_high("release_session")
    order += asc_nulls_high("device_num")
    counted = [F.count(F.lit(1)).alias("registrations"), F.count_distinct("release_session").alias("sessions")]
    out = first_row(rows, "user_id", order, FIRST_SEEN, more=counted)
    return out.select(
        "user_id",
        F.col("_pick.release_session").alias("first_session"),
        F.col("_pick.device_num").alias("first_device"),
        F.col("_pick.sources").alias("first_source"),
        F.col("_pick.bdp_day").alias("first_day"),
        F.col("_pick.ct").alias("first_ct"),
        "registrations",
        "sessions",
    )


def registered_user_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return registered_user_first_seen_of(details.registration_detail(spark, folder))


# Last-touch attribution -------------------------------------------------------------------------


def registration_last_touch_of(log: DataFrame, window_ms: int = TOUCH_WINDOW_MS, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Attribute each registration to its device's latest exposure at most ``window_ms`` earlier.

    An as-of lookup without pairing rows.  The times of a device's exposures and registrations
    form one line, with the greatest exposure (ct, session, source, channel) of each time.
    A running maximum inside each (device, hour) slice and one over earlier slices' summaries
    give the latest exposure up to each time, which is then checked against the window.  A slice
    has at most one row per millisecond, however many events a device logs.
    """
    user = payload_field("exts", schema.REGISTER_KEY)
    regs = log.where((_status() == schema.REGISTRATION) & user.isNotNull()).select(
        user.alias("user_id"), "release_session", "ct", "bdp_day", "device_num"
    )
    touch = F.struct(
        F.col("ct").alias("touch_ct"),
        F.col("release_session").alias("touch_session"),
        F.col("sources").alias("touch_source"),
        F.col("channels").alias("touch_channel"),
    )
    timed = F.col("device_num").isNotNull() & F.col("ct").isNotNull()
    exposures = log.where((_status() == schema.EXPOSURE) & timed).select("device_num", "ct", touch.alias("_touch"))
    nothing = F.lit(None).cast(exposures.schema["_touch"].dataType)
    line = exposures.unionByName(regs.where(timed).select("device_num", "ct", nothing.alias("_touch")))
    line = line.groupBy("device_num", "ct").agg(F.max("_touch").alias("_touch"))
    line = line.withColumn("_b", bucket_of(F.col("ct"), bucket_ms))
    slice_best = line.groupBy("device_num", "_b").agg(F.max("_touch").alias("_slice_best"))
    earlier = Window.partitionBy("device_num").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    slice_best = slice_best.withColumn("_before", F.max("_slice_best").over(earlier)).drop("_slice_best")
    within = Window.partitionBy("device_num", "_b").orderBy("ct").rowsBetween(Window.unboundedPreceding, 0)
    best = line.withColumn("_so_far", F.max("_touch").over(within)).join(slice_best, ["device_num", "_b"])
    best = best.withColumn("_best", F.greatest("_so_far", "_before"))
    in_window = F.col("_best.touch_ct") >= F.col("ct") - F.lit(window_ms)
    best = best.select("device_num", "ct", F.when(in_window, F.col("_best")).alias("_best"))
    # Registrations without a device or time have no row here and stay without a touch.
    out = regs.join(best, ["device_num", "ct"], "left")
    return out.select(
        "user_id", "release_session", "ct", "bdp_day",
        F.col("_best.touch_session").alias("touch_session"),
        F.col("_best.touch_source").alias("touch_source"),
        F.col("_best.touch_channel").alias("touch_channel"),
        F.col("_best.touch_ct").alias("touch_ct"),
    )


def registration_last_touch(spark: SparkSession, folder: str) -> DataFrame:
    return registration_last_touch_of(tables.read_log(spark, folder))


# Identity clusters -------------------------------------------------------------------------------


def identity_graph(customers: DataFrame, registrations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and edges linking devices ('d:'), accounts ('u:') and national ids ('i:')."""
    def present(c):
        return F.col(c).isNotNull() & (F.col(c) != "")

    dev = F.concat(F.lit("d:"), F.col("device_num"))
    acct = F.concat(F.lit("u:"), F.col("user_id"))
    idn = F.concat(F.lit("i:"), F.col("idcard"))
    c_dev, c_id = present("device_num"), identity.is_valid18(F.col("idcard"))
    r_dev, r_user = present("device_num"), present("user_id")
    nodes = (
        customers.where(c_dev).select(dev.alias("node"))
        .unionByName(customers.where(c_id).select(idn.alias("node")))
        .unionByName(registrations.where(r_dev).select(dev.alias("node")))
        .unionByName(registrations.where(r_user).select(acct.alias("node")))
        .distinct()
    )
    edges = customers.where(c_dev & c_id).select(dev.alias("a"), idn.alias("b")).unionByName(
        registrations.where(r_dev & r_user).select(dev.alias("a"), acct.alias("b"))
    )
    return nodes, edges


def identity_clusters_of(customers: DataFrame, registrations: DataFrame) -> DataFrame:
    """Every identity node with its cluster (smallest node text of its component) and size."""
    nodes, edges = identity_graph(customers, registrations)
    labels = component_labels(nodes, edges)
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster").select("node", "cluster", "cluster_size")


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    log = tables.read_log(spark, folder)
    return identity_clusters_of(details.customers(log), details.registrations(log))


# Stored dimension tables merged day by day ------------------------------------------------------
#
# Each store keeps compact per-day inputs partitioned by day, so merging a day replaces that
# day's inputs (merging it again changes nothing, late days can arrive in any order), and the
# dimension is rolled up from the stored inputs.


def merge_device_profiles(customers: DataFrame, store: str) -> DataFrame:
    """Merge customer rows (any days) into the device table stored under ``store``.

    Per (device, day) the day's latest profile and row count are stored; the device table is
    their roll-up, equal to ``device_profile_upsert_of`` over every merged day.
    """
    spark = customers.sparkSession
    partials = device_profile_partials(customers)
    days = [r.bdp_day for r in customers.select("bdp_day").distinct().collect()]
    sink.write_days(partials, f"{store}/device_days", days)
    stored = sink.read_days(spark, f"{store}/device_days", partials.schema)
    return device_profiles_from_partials(stored)


HISTORY_INPUT = ["device_num", "ct", "bdp_day", "release_session", "idcard", "area_code"]


def merge_profile_history(customers: DataFrame, store: str) -> DataFrame:
    """Merge customer rows into the stored history inputs and rebuild the versions.

    Late rows are placed by event time, so a merge can reopen or split earlier versions.
    """
    spark = customers.sparkSession
    rows = customers.where(F.col("device_num").isNotNull() & F.col("ct").isNotNull()).select(*HISTORY_INPUT)
    days = [r.bdp_day for r in customers.select("bdp_day").distinct().collect()]
    sink.write_days(rows, f"{store}/history_rows", days)
    stored = sink.read_days(spark, f"{store}/history_rows", rows.schema)
    return device_profile_history_of(stored)


FIRST_SEEN_INPUT = ["user_id", "release_session", "device_num", "sources", "ct", "bdp_day"]


def merge_registered_users(registrations: DataFrame, store: str) -> DataFrame:
    """Merge registration rows into the stored account inputs and rebuild the account table."""
    spark = registrations.sparkSession
    rows = registrations.where(F.col("user_id").isNotNull() & (F.col("user_id") != "")).select(*FIRST_SEEN_INPUT)
    days = [r.bdp_day for r in registrations.select("bdp_day").distinct().collect()]
    sink.write_days(rows, f"{store}/account_rows", days)
    stored = sink.read_days(spark, f"{store}/account_rows", rows.schema)
    return registered_user_first_seen_of(stored)
