"""What traffic sources cost and what they bring: spend on won bids, the devices that each
source adds, and each source's share of the registrations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.functions.payload import payload_field
from adfunnel.operators.funnel import at_stages
from adfunnel.operators.measures import count_if, ratio
from adfunnel.operators.timeline import HOUR_MS, bucket_of
from adfunnel.plans import details
from adfunnel.plans.quality import session_log_dedup_of
from adfunnel.sources import tables
from adfunnel.sources.workspace import ensure_checkpoint_dir

PRICE_KEY = "bid_price"
PAIR = ["sources", "channels"]


def acquisition_cost_of(log: DataFrame) -> DataFrame:
    """Spend on won bids per day, source and channel, with cost per click and registration.

    A bid is won when its session has an exposure on any day.  Repeated log rows count once.
    Bids are summed per session before they meet the won sessions, so that a session id which
    many rows share brings a few rows to the join.
    """
    won = at_stages(log, schema.EXPOSURE).select("release_session").distinct().withColumn("_won", F.lit(1))
    rows = session_log_dedup_of(at_stages(log, schema.BID, schema.CLICK, schema.REGISTRATION))
    status = F.col("release_status")
    text = F.when(status == schema.BID, payload_field("exts", PRICE_KEY))
    price = F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?\z"), text.cast("double"))
    user = F.when(status == schema.REGISTRATION, payload_field("exts", schema.REGISTER_KEY))
    sessions = (
        rows.select("bdp_day", *PAIR, "release_session", "release_status", price.alias("price"), user.alias("user_id"))
        .groupBy("bdp_day", *PAIR, "release_session")
        .agg(
            count_if(status == schema.BID).alias("bids"),
            F.count("price").alias("priced"),
            F.sum("price").alias("price"),
            count_if(status == schema.CLICK).alias("clicks"),
            F.count("user_id").alias("registrations"),
        )
    )
    of_won = lambda c: F.coalesce(F.sum(F.when(F.col("_won") == 1, c)), F.lit(0))
    out = sessions.join(won, "release_session", "left").groupBy("bdp_day", *PAIR).agg(
        of_won(F.col("bids")).alias("won_bids"),
        of_won(F.col("bids") - F.col("priced")).alias("unpriced_bids"),
        of_won(F.col("price")).cast("double").alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("registrations").alias("registrations"),
    )
    return out.withColumns(
        {
            "cost_per_click": ratio(F.col("spend"), F.col("clicks")),
            "cost_per_registration": ratio(F.col("spend"), F.col("registrations")),
        }
    )


def incremental_reach_ranking_of(log: DataFrame) -> DataFrame:
    """Sources and channels in the order in which each adds the most devices not reached yet.

    Devices are first counted by the set of pairs that reached them.  Each rank is then one
    aggregation over these counts, as it depends on the ranks before it; only the pairs with
    their counts come to the driver.  Ties go to the smaller source, then channel, NULL lowest.
    """
    spark = log.sparkSession
    ensure_checkpoint_dir(spark)
    exposed = at_stages(log, schema.EXPOSURE).where("device_num is not null").select("device_num", *PAIR).distinct()
    sets = (
        exposed.groupBy("device_num")
        .agg(F.sort_array(F.collect_set(F.struct(*PAIR))).alias("pairs"))
        .groupBy("pairs")
        .agg(F.count(F.lit(1)).alias("devices"))
        .checkpoint()
    )

    def added(left: DataFrame) -> list:
        counts = left.select(F.explode("pairs").alias("pair"), "devices").groupBy("pair").agg(F.sum("devices").alias("n"))
        return counts.orderBy(F.desc("n"), F.asc_nulls_first("pair.sources"), F.asc_nulls_first("pair.channels")).collect()

    counts = added(sets)
    devices = {tuple(r["pair"]): r["n"] for r in counts}
    in_order = sorted(devices, key=lambda p: [(v is not None, (v or "").encode()) for v in p])
    ranked, total = {}, 0
    while counts:
        pair, total = tuple(counts[0]["pair"]), total + counts[0]["n"]
        ranked[pair] = (counts[0]["n"], total)
        sets = sets.where(~F.array_contains("pairs", _pair(pair)))
        counts = added(sets)
    ranked |= {p: (0, total) for p in in_order if p not in ranked}
    rows = [(rank, *p, devices[p], *ranked[p]) for rank, p in enumerate(ranked, 1)]
    return spark.createDataFrame(
        rows, "reach_rank int, sources string, channels string, devices long, new_devices long, total_devices long"
    )


def _pair(values) -> F.Column:
    return F.struct(*[F.lit(v).cast("string").alias(c) for c, v in zip(PAIR, values, strict=True)])


def path_steps(touches: DataFrame, conversions: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """How often one state follows another on the devices' paths: (before, after, steps).

    ``touches`` has device_num, ct and sources, ``conversions`` device_num and ct, all distinct.
    A state is a touched source, or NULL: before a step that is a path's start, after one its
    conversion, and ``lost`` marks the ends without conversion.  Events are put in order within
    slices of time; a device's slices are then linked by their first and last events.
    """
    event = lambda touched, source: F.struct("ct", F.lit(not touched).alias("converts"), source.cast("string").alias("source"))
    events = touches.select("device_num", event(True, F.col("sources")).alias("e")).unionByName(
        conversions.select("device_num", event(False, F.lit(None)).alias("e"))
    )
    events = events.withColumn("slice", bucket_of(F.col("e.ct"), width_ms))
    inside = events.select(F.lag("e").over(Window.partitionBy("device_num", "slice").orderBy("e")).alias("a"), F.col("e").alias("b"))
    slices = events.groupBy("device_num", "slice").agg(F.min("e").alias("first"), F.max("e").alias("last"))
    line = Window.partitionBy("device_num").orderBy("slice")
    linked = slices.select(F.lag("last").over(line).alias("a"), F.col("first").alias("b"), "last", F.lead("slice").over(line).alias("next"))
    lost = linked.where("next is null and not last.converts").select(F.col("last").alias("a"), F.lit(None).cast(linked.schema["b"].dataType).alias("b"))
    steps = inside.where("a is not null").unionByName(linked.select("a", "b")).unionByName(lost)
    state = lambda e: F.when(~F.col(f"{e}.converts"), F.struct(F.col(f"{e}.source").alias("source")))
    return steps.groupBy(state("a").alias("before"), state("b").alias("after"), F.col("b").isNull().alias("lost")).agg(
        F.count(F.lit(1)).alias("steps")
    )


def removal_effects(steps: np.ndarray, converted: np.ndarray) -> np.ndarray:
    """For each source, the share of conversions lost when paths end at it.

    ``steps[i, j]`` is the chance that state j follows state i, ``converted[i]`` that a
    conversion does; state 0 is the start, the others are sources.  Paths that avoid a source
    lose what reaches it, which is the chance of a visit times that of a conversion from there.
    """
    visits = np.linalg.inv(np.eye(len(steps)) - steps)
    reach = visits @ converted
    if not reach[0]:
        return np.zeros(len(steps) - 1)
    return (visits[0] / np.diag(visits) * reach / reach[0])[1:]


def removal_effect_attribution_of(log: DataFrame) -> DataFrame:
    """Registrations credited to sources by what would be lost without each of them.

    The steps between sources, counted over all devices, form a Markov chain with a state for
    each source; only these counts come to the driver.
    """
    spark = log.sparkSession
    timed = log.where("device_num is not null and ct is not null")
    touches = at_stages(timed, schema.EXPOSURE).select("device_num", "ct", "sources").distinct()
    conversions = details.registrations(timed).where("user_id is not null").select("device_num", "ct").distinct()
    steps = path_steps(touches, conversions).collect()
    # Each touch is the end of one step, so these counts add up to the touches.
    touched: dict = {}
    for s in steps:
        if s["after"] is not None:
            touched[s["after"]["source"]] = touched.get(s["after"]["source"], 0) + s["steps"]
    place = {source: i for i, source in enumerate(touched, 1)}
    counts, converted, left = np.zeros((len(place) + 1,) * 2), np.zeros(len(place) + 1), np.zeros(len(place) + 1)
    for s in steps:
        i = place[s["before"]["source"]] if s["before"] is not None else 0
        left[i] += s["steps"]
        if s["after"] is not None:
            counts[i, place[s["after"]["source"]]] += s["steps"]
        elif not s["lost"]:
            converted[i] += s["steps"]
    leaving = np.maximum(left, 1)
    effects = removal_effects(counts / leaving[:, None], converted / leaving)
    shares = effects / effects.sum() if effects.sum() else effects
    rows = [(s, n, float(effects[place[s] - 1]), float(shares[place[s] - 1] * converted[1:].sum())) for s, n in touched.items()]
    return spark.createDataFrame(rows, "sources string, touches long, removal_effect double, credit double")


# Jobs over a warehouse folder -------------------------------------------------------------


def acquisition_cost(spark: SparkSession, folder: str) -> DataFrame:
    return acquisition_cost_of(tables.read_log(spark, folder))


def incremental_reach_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return incremental_reach_ranking_of(tables.read_log(spark, folder))


def removal_effect_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return removal_effect_attribution_of(tables.read_log(spark, folder))
