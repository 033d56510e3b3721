"""Daily funnel reports over the detail tables.

customer_summary   audience per source, channel and device type
customer_cube      the audience over every subset of six dimensions
exposure_summary   exposures and click-through per source, channel and device type
exposure_cube      the same over every subset of six dimensions
click_summary      clicks per source, channel, clicker age band and ad
registration_cube  registration events over every subset of source, channel, device type

Exposures are matched to customer rows of *all* days by session (inner join: unmatched
exposures vanish, repeated customer rows multiply).  The click-through reports aggregate
both sides to one row per session and attribute values before joining, so the join moves a
few rows per session instead of every event, and a session with a very large number of rows
is collapsed map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.functions import identity
from adfunnel.functions.bands import age_band
from adfunnel.operators.funnel import stage_flag, with_stage_flags
from adfunnel.operators.measures import daily_cube, ratio, sums_cube
from adfunnel.plans import details
from adfunnel.sources import tables
from adfunnel.sources.workspace import stored

G3 = list(schema.G3)
G6 = list(schema.G6)
CUSTOMER_ATTRIBUTES = ["age_range", "gender", "area_code"]
# Most combinations of dimensions for which a device's groups are found within one row.
MANY_GROUPS = 64


def with_age_range(df: DataFrame) -> DataFrame:
    return df.withColumn("age_range", age_band(F.col("age")))


# Customer audience -------------------------------------------------------------------------


def customer_summary_of(customers: DataFrame) -> DataFrame:
    """Distinct devices and device-bearing rows per day, source, channel and device type."""
    out = customers.groupBy("bdp_day", *G3).agg(
        F.count_distinct("device_num").alias("user_count"),
        F.count("device_num").alias("total_count"),
    )
    return out.select(*G3, "user_count", "total_count", "bdp_day")


def audience_rows(customers: DataFrame) -> DataFrame:
    """Customer rows counted by day, the six dimensions and device: all that audience figures need.

    Rows of several days, or of the same day built in parts, can be put together and counted anew.
    """
    fine = with_age_range(customers).groupBy("bdp_day", *G6, "device_num")
    return fine.agg(F.count("device_num").alias("n"))


def audience_cube(rows: DataFrame, period=("bdp_day",)) -> DataFrame:
    """Distinct devices and device-bearing rows over all 64 subsets of the six dimensions, per period.

    ``rows`` has one row for each period, dimensions and device, with the count ``n``.

    Distinct devices do not add up across groups, but a device seen with a single combination
    of the six dimensions in a period belongs to exactly one group of every grouping set, so it
    can be counted additively, as can all rows.  In the sets that keep the area, the same holds for
    a device with a single combination in that area, whatever it has in others.  The rows of all
    other devices are gathered by device and, for the sets that keep it, area; only then are they
    reduced to the groups that they belong to, set by set.  Devices with more than ``MANY_GROUPS``
    combinations (emulator ids) are too large for that and keep their id until their groups are
    distinct.

    How many combinations a device has is counted once and stored with its rows.  A task gets at
    most one row per combination for a device; rows without a device are spread by area.
    """
    period = list(period)
    narrow = [d for d in G6 if d != "area_code"]
    device = Window.partitionBy(*period, "device_num", F.when(F.col("device_num").isNull(), F.col("area_code"))).orderBy("area_code")
    everywhere = device.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same_area = device.rangeBetween(Window.currentRow, Window.currentRow)
    combinations = F.count("device_num")
    rows = stored(rows.withColumns({"_k": combinations.over(everywhere), "_k_area": combinations.over(same_area)}), "audience")
    alone = [F.count(F.when(F.col(k) == 1, 1)).alias(u) for k, u in (("_k", "_u"), ("_k_area", "_u_area"))]
    additive = rows.groupBy(*period, *G6).agg(*alone, F.sum("n").alias("n"))

    def in_set(group):
        return F.struct(*[F.when(F.col("gid").bitwiseAND(F.lit(1 << i)) == 0, group(c)).alias(c) for i, c in zip(reversed(range(len(G6))), G6) if c in narrow])

    def users(ids, fixed, deal):
        k, sets = F.col("_k_area" if "area_code" in fixed else "_k"), F.explode(ids).alias("gid")
        few = deal(rows.where((k > 1) & (k <= MANY_GROUPS)).select(*fixed, *narrow, "device_num"))
        few = few.groupBy(*fixed, "device_num").agg(F.collect_set(F.struct(*narrow)).alias("_groups"))
        groups = few.select(*fixed, "_groups", sets).select(*fixed, "gid", F.explode(F.array_distinct(F.transform("_groups", lambda g: in_set(g.getField)))).alias("_group"))
        many = rows.where(k > MANY_GROUPS).select("*", sets).select(*fixed, "gid", in_set(F.col).alias("_group"), "device_num").distinct().drop("device_num")
        one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
        return groups.union(deal(many)).select(*fixed, "gid", "_group.*", one.alias("_u"), one.alias("_u_area"), none.alias("n"))

    cube = sums_cube(additive, G6, ["_u", "_u_area", "n"], "area_code", period, more=users)
    users_of_set = F.when(F.col("gid").bitwiseAND(F.lit(1)) == 0, F.col("_u_area")).otherwise(F.col("_u"))
    return cube.select(*period, "gid", *G6, users_of_set.alias("user_count"), F.col("n").alias("total_count"))


def customer_cube_of(customers: DataFrame) -> DataFrame:
    """The audience over all 64 subsets of the six dimensions, per day; customers are read once."""
    cube = audience_cube(audience_rows(customers))
    return cube.select(*G6, "user_count", "total_count", "bdp_day", "gid")


# Exposures matched to customers ------------------------------------------------------------


def exposure_customer_join_of(exposures: DataFrame, customers: DataFrame) -> DataFrame:
    """Exposure and click rows with the customer's age band, gender and area, and flags."""
    cust = with_age_range(customers).select("release_session", *CUSTOMER_ATTRIBUTES)
    joined = exposures.select("release_session", "release_status", *G3, "bdp_day").join(
        cust, "release_session"
    )
    return with_stage_flags(joined).select(*G3, *CUSTOMER_ATTRIBUTES, "expl", "click", "bdp_day")


def matched_counts(
    exposures: DataFrame, customers: DataFrame, exposure_dims, customer_dims
) -> DataFrame:
    """Exposure and click counts of every (exposure row, customer row) pair of a session,
    summed per day, exposure dimensions and customer dimensions.

    Equal to grouping the row-level join, but each side is first reduced to one row per
    session and attribute values (with counts), and the pair count is the product.
    """
    exposure_dims, customer_dims = list(exposure_dims), list(customer_dims)
    e = exposures.groupBy("release_session", "bdp_day", *exposure_dims).agg(
        F.sum(stage_flag(schema.EXPOSURE)).alias("_e"),
        F.sum(stage_flag(schema.CLICK)).alias("_c"),
    )
    c = customers.groupBy("release_session", *customer_dims).agg(F.count(F.lit(1)).alias("_n"))
    pairs = e.join(c, "release_session")
    return pairs.groupBy("bdp_day", *exposure_dims, *customer_dims).agg(
        F.sum(F.col("_e") * F.col("_n")).alias("expl"),
        F.sum(F.col("_c") * F.col("_n")).alias("clicks"),
    )


def exposure_summary_of(exposures: DataFrame, customers: DataFrame) -> DataFrame:
    """Matched exposures and click-through rate per day, source, channel and device type."""
    return _click_through(matched_counts(exposures, customers, G3, []))


def _click_through(counts: DataFrame) -> DataFrame:
    out = counts.withColumn("rate", ratio(F.col("clicks"), F.col("expl")))
    return out.select(*G3, "expl", "rate", "bdp_day")


def exposure_counts(exposures: DataFrame, customers: DataFrame) -> DataFrame:
    """Matched exposures and clicks per day and the six dimensions, stored: both reports are sums of these."""
    return stored(matched_counts(exposures, with_age_range(customers), G3, CUSTOMER_ATTRIBUTES), "exposure-counts")


def exposure_summary_from(counts: DataFrame) -> DataFrame:
    """The summary of ``exposure_counts``."""
    return _click_through(counts.groupBy("bdp_day", *G3).agg(F.sum("expl").alias("expl"), F.sum("clicks").alias("clicks")))


def exposure_cube_of(exposures: DataFrame, customers: DataFrame) -> DataFrame:
    """Matched exposures and click-through over all 64 subsets of the six dimensions.

    Sums are cubed at the finest grain and the rate is divided last.
    """
    return exposure_cube_from(exposure_counts(exposures, customers))


def exposure_cube_from(counts: DataFrame) -> DataFrame:
    """The cube of ``exposure_counts``."""
    cube = sums_cube(counts, G6, ["expl", "clicks"], wide="area_code")
    cube = cube.withColumn("rate", ratio(F.col("clicks"), F.col("expl")))
    return cube.select(*G6, "expl", "rate", "bdp_day", "gid")


# Clicks and registrations ------------------------------------------------------------------


def click_summary_of(clicks: DataFrame) -> DataFrame:
    """Click-detail rows per day, source, channel, clicker age band and ad."""
    out = with_age_range(clicks).groupBy("bdp_day", "sources", "channels", "age_range", "aid")
    out = out.agg(F.count(F.lit(1)).alias("click_count"))
    return out.select("sources", "channels", "age_range", "aid", "click_count", "bdp_day")


def click_summary_weighted(log: DataFrame, payload: DataFrame, as_of_year=None, begin=None, end=None) -> DataFrame:
    """click_summary computed from counted click profiles instead of materialized pairs."""
    w = details.weighted_click_profiles(log, payload, ["idcard", "aid"], begin=begin, end=end)
    w = w.withColumn("age_range", age_band(identity.id_age(F.col("idcard"), as_of_year)))
    out = w.groupBy("bdp_day", "sources", "channels", "age_range", "aid").agg(F.sum("weight").alias("click_count"))
    return out.select("sources", "channels", "age_range", "aid", "click_count", "bdp_day")


def registration_cube_of(registrations: DataFrame) -> DataFrame:
    """Registration events with an account id over all 8 subsets of source, channel, device."""
    fine = registrations.groupBy("bdp_day", *G3).agg(F.count("user_id").alias("n"))
    cube = daily_cube(fine, G3, [F.sum("n").alias("cnt")])
    return cube.select(*G3, "cnt", "bdp_day", "gid")


# Jobs over a warehouse folder -------------------------------------------------------------


def _customers(spark, folder, as_of_year, begin=None, end=None):
    return details.customers(tables.read_log(spark, folder), as_of_year, begin, end)


def customer_summary(spark: SparkSession, folder: str, begin=None, end=None, as_of_year=None) -> DataFrame:
    return customer_summary_of(_customers(spark, folder, as_of_year, begin, end))


def customer_cube(spark: SparkSession, folder: str, begin=None, end=None, as_of_year=None) -> DataFrame:
    return customer_cube_of(_customers(spark, folder, as_of_year, begin, end))


def exposure_customer_join(
    spark: SparkSession, folder: str, begin=None, end=None, as_of_year=None
) -> DataFrame:
    log = tables.read_log(spark, folder)
    return exposure_customer_join_of(
        details.exposures(log, begin, end), details.customers(log, as_of_year)
    )


def matched_inputs(log: DataFrame, begin=None, end=None, as_of_year=None) -> tuple[DataFrame, DataFrame]:
    """Exposures of the selected days and the customer rows (of every day) they can match.

    For a day range, customers are limited to the sessions exposed in it before their payload
    is parsed; for the whole log every customer row can match, so no semi join is added.
    """
    expo = details.exposures(log, begin, end)
    if begin is None:
        return expo, details.customers(log, as_of_year)
    return expo, details.customers_of_sessions(log, expo, as_of_year)


def exposure_summary(spark: SparkSession, folder: str, begin=None, end=None, as_of_year=None) -> DataFrame:
    return exposure_summary_of(*matched_inputs(tables.read_log(spark, folder), begin, end, as_of_year))


def exposure_cube(spark: SparkSession, folder: str, begin=None, end=None, as_of_year=None) -> DataFrame:
    return exposure_cube_of(*matched_inputs(tables.read_log(spark, folder), begin, end, as_of_year))


def click_summary(spark: SparkSession, folder: str, begin=None, end=None, as_of_year=None) -> DataFrame:
    return click_summary_weighted(
        tables.read_log(spark, folder), tables.read_payload(spark, folder), as_of_year, begin, end
    )


def registration_cube(spark: SparkSession, folder: str, begin=None, end=None) -> DataFrame:
    return registration_cube_of(details.registration_detail(spark, folder, begin, end))
