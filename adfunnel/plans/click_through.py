"""Click-through, ranking and funnel-volume reports.

The per-ad, per-creative and per-model reports reuse the session-level matching of
``reports.matched_counts``: exposures pair with customer rows of any day by session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.functions.days import day_number, event_hour
from adfunnel.functions.payload import payload_field
from adfunnel.operators.funnel import at_stages, is_named_session
from adfunnel.operators.measures import count_if, ratio
from adfunnel.operators.ranking import top_k
from adfunnel.plans import details
from adfunnel.plans.reports import matched_counts
from adfunnel.sources import tables

G3 = list(schema.G3)
SC = ["sources", "channels"]


# Click-through by customer profile attribute -----------------------------------------------


def click_through_by(exposures: DataFrame, customers: DataFrame, customer_dims) -> DataFrame:
    """Daily matched exposures, clicks and rate per customer-profile attributes."""
    m = matched_counts(exposures, customers, [], customer_dims)
    return m.select(
        "bdp_day", *customer_dims, "expl", "clicks", ratio(F.col("clicks"), F.col("expl")).alias("rate")
    )


def _log_pair(spark, folder):
    log = tables.read_log(spark, folder)
    return details.exposures(log), details.customers(log)


def ad_click_through(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and ad of the customer's profile."""
    return click_through_by(*_log_pair(spark, folder), ["aid"])


def creative_click_through(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and creative of the customer's profile."""
    return click_through_by(*_log_pair(spark, folder), ["matter_id"])


def model_version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, targeting model and model version of the customer's profile."""
    return click_through_by(*_log_pair(spark, folder), ["model_code", "model_version"])


# Rankings -----------------------------------------------------------------------------------


def _weight():
    """Rows a click row stands for: its ``weight`` in counted form, else 1."""
    return F.col("weight")


def _with_weight(clicks: DataFrame) -> DataFrame:
    return clicks if "weight" in clicks.columns else clicks.withColumn("weight", F.lit(1).cast("bigint"))


def top_ads_per_day_of(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The k ads with the most click-detail rows per day; ties go to the smaller ad id.

    ``clicks`` is click detail, row by row or in counted form (a ``weight`` column).
    """
    counts = _with_weight(clicks).where(F.col("aid").isNotNull()).groupBy("bdp_day", "aid").agg(
        F.sum(_weight()).alias("click_count")
    )
    ranked = top_k(counts, ["bdp_day"], [F.col("click_count").desc(), F.col("aid").asc()], k)
    return ranked.select("bdp_day", F.col("rank").cast("int"), "aid", "click_count")


def top_ads_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_ads_per_day_of(_ad_clicks(spark, folder), k)


def _ad_clicks(spark, folder):
    """Click-detail rows per (day, ad) in counted form (``weight``)."""
    log, payload = tables.read_log(spark, folder), tables.read_payload(spark, folder)
    return details.weighted_click_profiles(log, payload, ["aid"], click_columns=())


def approx_top_ads_of(clicks: DataFrame, support: float = 0.01) -> DataFrame:
    """Ads holding at least ``support`` of a day's click-detail rows, with their counts.

    Counting is a single aggregation pass with map-side combining; the number of distinct
    ads per day is small, so the counts are exact and well inside any heavy-hitter bound.
    The day total includes rows without an ad.  ``clicks`` is click detail, row by row or in
    counted form (a ``weight`` column).
    """
    per_ad = _with_weight(clicks).groupBy("bdp_day", "aid").agg(F.sum(_weight()).alias("c"))
    day_total = F.sum("c").over(Window.partitionBy("bdp_day"))
    out = per_ad.withColumn("n", day_total).where(
        F.col("aid").isNotNull() & (F.col("c") >= F.lit(support) * F.col("n"))
    )
    return out.select("bdp_day", "aid", F.col("c").alias("click_count_est"))


def approx_top_ads(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    return approx_top_ads_of(_ad_clicks(spark, folder), support)


def top_channels_by_ctr_of(exposures: DataFrame, customers: DataFrame, min_expl: int = 100, k: int = 5) -> DataFrame:
    """The k source and channel pairs with the best matched click-through each day."""
    m = matched_counts(exposures, customers, SC, [])
    m = m.where(F.col("expl") >= min_expl).withColumn("rate", ratio(F.col("clicks"), F.col("expl")))
    order = [
        F.col("rate").desc(),
        F.col("expl").desc(),
        F.col("sources").asc_nulls_last(),
        F.col("channels").asc_nulls_last(),
    ]
    ranked = top_k(m, ["bdp_day"], order, k)
    return ranked.select("bdp_day", F.col("rank").cast("int"), *SC, "expl", "rate")


def top_channels_by_ctr(spark: SparkSession, folder: str, min_expl: int = 100, k: int = 5) -> DataFrame:
    return top_channels_by_ctr_of(*_log_pair(spark, folder), min_expl=min_expl, k=k)


# Time series ----------------------------------------------------------------------------------


def rolling_7day_ctr_of(exposures: DataFrame, customers: DataFrame) -> DataFrame:
    """Matched exposures and clicks over the seven calendar days ending on each day.

    Rows are aggregated per day and pair before the window, so each window partition holds
    at most one row per day.
    """
    daily = matched_counts(exposures, customers, SC, []).withColumn("_d", day_number(F.col("bdp_day")))
    w = Window.partitionBy(*SC).orderBy("_d").rangeBetween(-6, 0)
    out = daily.select(
        "bdp_day",
        *SC,
        F.sum("expl").over(w).alias("expl_7d"),
        F.sum("clicks").over(w).alias("clicks_7d"),
    )
    return out.withColumn("rate_7d", ratio(F.col("clicks_7d"), F.col("expl_7d")))


def rolling_7day_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_7day_ctr_of(*_log_pair(spark, folder))


def day_over_day_exposure_change_of(log: DataFrame) -> DataFrame:
    """Stage-03 rows per day, source and channel against the previous calendar day."""
    daily = (
        at_stages(log, schema.EXPOSURE)
        .groupBy("bdp_day", *SC)
        .agg(F.count(F.lit(1)).alias("expl"))
        .withColumn("_d", day_number(F.col("bdp_day")))
    )
    prev = F.sum("expl").over(Window.partitionBy(*SC).orderBy("_d").rangeBetween(-1, -1))
    out = daily.withColumn("prev_expl", F.coalesce(prev, F.lit(0)).cast("bigint"))
    out = out.withColumn("change", F.col("expl") - F.col("prev_expl"))
    out = out.withColumn("change_rate", ratio(F.col("change"), F.col("prev_expl")))
    return out.select("bdp_day", *SC, "expl", "prev_expl", "change", "change_rate")


def day_over_day_exposure_change(spark: SparkSession, folder: str) -> DataFrame:
    return day_over_day_exposure_change_of(tables.read_log(spark, folder))


def hourly_exposure_profile_of(log: DataFrame) -> DataFrame:
    """Stage-03 rows and distinct devices per day and UTC hour of the event time."""
    rows = at_stages(log, schema.EXPOSURE).where(F.col("ct").isNotNull())
    rows = rows.withColumn("hour", event_hour(F.col("ct")))
    return rows.groupBy("bdp_day", "hour").agg(
        F.count(F.lit(1)).alias("exposures"), F.count_distinct("device_num").alias("devices")
    )


def hourly_exposure_profile(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_exposure_profile_of(tables.read_log(spark, folder))


# Shares and registration rates ----------------------------------------------------------------


def device_type_share_of(exposures: DataFrame) -> DataFrame:
    """Share of exposure-detail rows by device type within each day and source."""
    counts = exposures.groupBy("bdp_day", "sources", "device_type").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("bdp_day", "sources"))
    return counts.withColumn("share", ratio(F.col("rows"), total))


def device_type_share(spark: SparkSession, folder: str) -> DataFrame:
    return device_type_share_of(details.exposure_detail(spark, folder))


def channel_registration_rate_of(log: DataFrame) -> DataFrame:
    """Registrations with an account per stage-03 exposure row, per day, source, channel, device."""
    rows = at_stages(log, schema.EXPOSURE, schema.REGISTRATION)
    user = payload_field("exts", schema.REGISTER_KEY)
    out = rows.groupBy("bdp_day", *G3).agg(
        count_if(F.col("release_status") == schema.EXPOSURE).alias("exposures"),
        count_if((F.col("release_status") == schema.REGISTRATION) & user.isNotNull()).alias("registrations"),
    )
    out = out.where((F.col("exposures") > 0) | (F.col("registrations") > 0))
    return out.withColumn("rate", ratio(F.col("registrations"), F.col("exposures")))


def channel_registration_rate(spark: SparkSession, folder: str) -> DataFrame:
    return channel_registration_rate_of(tables.read_log(spark, folder))


def registration_distinct_users_of(registrations: DataFrame) -> DataFrame:
    """Registration events versus distinct accounts per day, source, channel and device type."""
    return registrations.groupBy("bdp_day", *G3).agg(
        F.count("user_id").alias("registrations"),
        F.count_distinct("user_id").alias("distinct_users"),
        count_if(F.col("user_id").isNull()).alias("missing_user"),
    )


def registration_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    return registration_distinct_users_of(details.registration_detail(spark, folder))


def cumulative_registrations_of(registrations: DataFrame) -> DataFrame:
    """Daily registration events and their running total per source and channel."""
    daily = registrations.groupBy(*SC, "bdp_day").agg(F.count("user_id").alias("registrations"))
    w = Window.partitionBy(*SC).orderBy("bdp_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative", F.sum("registrations").over(w))


def cumulative_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_registrations_of(details.registration_detail(spark, folder))


# Funnel volumes -------------------------------------------------------------------------------


def daily_kpi_overview_of(log: DataFrame) -> DataFrame:
    """One headline row per day: stage volumes, distinct devices and sessions, click-through."""
    user = payload_field("exts", schema.REGISTER_KEY)
    out = log.groupBy("bdp_day").agg(
        count_if(F.col("release_status") == schema.TARGET_CUSTOMER).alias("customers"),
        count_if(F.col("release_status") == schema.EXPOSURE).alias("exposures"),
        count_if(F.col("release_status") == schema.CLICK).alias("clicks"),
        count_if((F.col("release_status") == schema.REGISTRATION) & user.isNotNull()).alias("registrations"),
        F.count_distinct("device_num").alias("devices"),
        F.count_distinct("release_session").alias("sessions"),
    )
    return out.withColumn("ctr", ratio(F.col("clicks"), F.col("exposures")))


def daily_kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    return daily_kpi_overview_of(tables.read_log(spark, folder))


def daily_funnel_pivot_of(log: DataFrame) -> DataFrame:
    """Row counts of every stage per day, source and channel, side by side."""
    known = F.col("release_status").isin(*schema.STAGE_CODES)
    measures = [count_if(F.col("release_status") == code).alias(f"s{code}") for code in schema.STAGE_CODES]
    measures.append(count_if(~F.coalesce(known, F.lit(False))).alias("other_count"))
    return log.groupBy("bdp_day", *SC).agg(*measures)


def daily_funnel_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return daily_funnel_pivot_of(tables.read_log(spark, folder))


def funnel_conversion_rates_of(log: DataFrame) -> DataFrame:
    """Distinct sessions reaching exposure, click, arrival and registration, with step rates.

    Rows are first reduced to distinct (day, source, channel, stage, session), so each
    session counts once per stage and the four distinct counts share one shuffle.
    """
    stages = [schema.EXPOSURE, schema.CLICK, schema.ARRIVAL, schema.REGISTRATION]
    distinct = at_stages(log, *stages).select("bdp_day", *SC, "release_status", "release_session").distinct()
    out = distinct.groupBy("bdp_day", *SC).agg(
        count_if(F.col("release_status") == schema.EXPOSURE).alias("exposed"),
        count_if(F.col("release_status") == schema.CLICK).alias("clicked"),
        count_if(F.col("release_status") == schema.ARRIVAL).alias("arrived"),
        count_if(F.col("release_status") == schema.REGISTRATION).alias("registered"),
    )
    return out.withColumns(
        {
            "click_rate": ratio(F.col("clicked"), F.col("exposed")),
            "arrive_rate": ratio(F.col("arrived"), F.col("clicked")),
            "register_rate": ratio(F.col("registered"), F.col("arrived")),
        }
    )


def funnel_conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    return funnel_conversion_rates_of(tables.read_log(spark, folder))


def bid_win_rate_of(log: DataFrame) -> DataFrame:
    """Share of bidding sessions per day, source and channel that had an exposure on any day."""
    bids = at_stages(log, schema.BID).select("bdp_day", *SC, "release_session").distinct()
    won = at_stages(log, schema.EXPOSURE).select("release_session").distinct().withColumn("_won", F.lit(1))
    flagged = bids.join(won, "release_session", "left")
    out = flagged.groupBy("bdp_day", *SC).agg(
        F.count(F.lit(1)).alias("bid_sessions"), F.count("_won").alias("won_sessions")
    )
    return out.withColumn("win_rate", ratio(F.col("won_sessions"), F.col("bid_sessions")))


def bid_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    return bid_win_rate_of(tables.read_log(spark, folder))


def model_click_intervals_of(log: DataFrame) -> DataFrame:
    """Click-through per targeting model and version, with limits that hold in 95 of 100 repetitions.

    Sessions are the units, as the clicks of one session depend on each other.  The rate's error
    is the spread over sessions of clicks minus those the rate predicts; it comes from sums that
    one pass adds up, so reruns and any partitioning give the same limits.
    """
    named = at_stages(log, schema.TARGET_CUSTOMER, schema.EXPOSURE, schema.CLICK).where(is_named_session())
    customer = F.col("release_status") == schema.TARGET_CUSTOMER
    model = [payload_field("exts", k).alias(k) for k in ("model_code", "model_version")]
    known = named.withColumn("exts", F.when(customer, F.col("exts"))).select("release_session", "release_status", "ct", *model)
    # The earliest customer row decides; missing values come last.
    order = F.struct(*[x for c in ("ct", "model_code", "model_version") for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))])
    sessions = known.groupBy("release_session").agg(
        F.min(F.when(customer, order)).alias("_first"),
        count_if(F.col("release_status") == schema.EXPOSURE).cast("double").alias("e"),
        count_if(F.col("release_status") == schema.CLICK).cast("double").alias("c"),
    )
    sessions = sessions.where(F.col("_first").isNotNull() & (F.col("e") + F.col("c") > 0))
    sums = sessions.groupBy(F.col("_first.model_code").alias("model_code"), F.col("_first.model_version").alias("model_version")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("e").cast("long").alias("exposures"),
        F.sum("c").cast("long").alias("clicks"),
        F.sum(F.col("c") * F.col("c")).alias("_cc"),
        F.sum(F.col("c") * F.col("e")).alias("_ce"),
        F.sum(F.col("e") * F.col("e")).alias("_ee"),
    )
    rate = F.col("rate")
    spread = F.greatest(F.col("_cc") - 2 * rate * F.col("_ce") + rate * rate * F.col("_ee"), F.lit(0.0))
    half = ratio(F.lit(1.96) * F.sqrt(spread), F.col("exposures"))
    out = sums.withColumn("rate", ratio(F.col("clicks"), F.col("exposures"))).withColumns({"lower": rate - half, "upper": rate + half})
    return out.select("model_code", "model_version", "sessions", "exposures", "clicks", "rate", "lower", "upper")


def model_click_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return model_click_intervals_of(tables.read_log(spark, folder))
