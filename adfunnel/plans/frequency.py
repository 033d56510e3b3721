"""What a daily cap on exposures per device would save, and the clicks it would cost.

Exposures are numbered within each device and day, and summed up over all numbers.  A busy
device, such as an emulator's shared id, has more exposures on a day than one task should sort,
so both steps work in slices: rows are ordered within a slice, and the sizes of the slices
before it are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.operators.funnel import at_stages, is_named_session
from adfunnel.plans import quality
from adfunnel.sources import tables
from adfunnel.sources.workspace import stored

SLICE_MS = 600_000
SLICE_CAPS = 100_000


def _before(rows: DataFrame, keys: list[str], total: Column) -> DataFrame:
    """``_before``: the ``total`` of all slices ahead of each one, among those with the same ``keys``."""
    ahead = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, "_slice").agg(total.alias("_total"))
    return sums.select(*keys, "_slice", F.coalesce(F.sum("_total").over(ahead), F.lit(0)).alias("_before"))


def numbered_exposures(log: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Session and ``number`` of each exposure among those of its device and day, by time (missing last), then session."""
    shown = at_stages(log, schema.EXPOSURE).where(is_named_session() & (F.col("device_num") != ""))
    last = F.lit(2**63 - 1)
    rows = shown.select("device_num", "bdp_day", "release_session", F.coalesce("ct", last).alias("_ct")).withColumn("_slice", F.floor(F.col("_ct") / slice_ms))
    keys = ["device_num", "bdp_day"]
    within = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy("_ct", "release_session"))
    placed = rows.withColumn("_within", within).join(_before(rows, keys, F.count(F.lit(1))), [*keys, "_slice"])
    return placed.select("release_session", (F.col("_before") + F.col("_within")).alias("number"))


def frequency_cap_curve_of(log: DataFrame, slice_ms: int = SLICE_MS, slice_caps: int = SLICE_CAPS) -> DataFrame:
    """For every daily cap: exposures shown and saved, and clicks kept and lost.

    ``log`` has no repeated rows.  A click is lost when all exposures of its session are above
    the cap.
    """
    exposures = stored(numbered_exposures(log, slice_ms), "numbered-exposures")
    first = exposures.groupBy("release_session").agg(F.min("number").alias("cap"))
    clicks = at_stages(log, schema.CLICK).groupBy("release_session").agg(F.count(F.lit(1)).alias("clicks")).join(first, "release_session")
    counts = exposures.groupBy(F.col("number").alias("cap")).agg(F.count(F.lit(1)).alias("exposures"), F.lit(0).cast("long").alias("clicks"))
    counts = counts.union(clicks.groupBy("cap").agg(F.lit(0).cast("long"), F.sum("clicks")))
    counts = stored(counts.groupBy("cap").agg(F.sum("exposures").alias("exposures"), F.sum("clicks").alias("clicks")), "cap-counts")
    rows = counts.withColumn("_slice", F.floor(F.col("cap") / slice_caps)).withColumn("_all", F.lit(0))
    upto = Window.partitionBy("_slice").orderBy("cap").rowsBetween(Window.unboundedPreceding, 0)
    out, totals = rows, counts.agg(F.coalesce(F.sum("exposures"), F.lit(0)), F.coalesce(F.sum("clicks"), F.lit(0))).first()
    for name in ("exposures", "clicks"):
        before = _before(rows, ["_all"], F.sum(name)).select("_slice", F.col("_before").alias(f"_{name}"))
        out = out.join(before, "_slice").withColumn(f"_{name}", F.col(f"_{name}") + F.sum(name).over(upto))
    return out.select(
        F.col("cap").cast("long").alias("cap"),
        F.col("_exposures").alias("exposures_shown"),
        (F.lit(totals[0]) - F.col("_exposures")).cast("long").alias("exposures_saved"),
        F.col("_clicks").alias("clicks_kept"),
        (F.lit(totals[1]) - F.col("_clicks")).cast("long").alias("clicks_lost"),
    )


def frequency_cap_curve(spark: SparkSession, folder: str) -> DataFrame:
    log = quality.session_log_dedup_of(tables.read_log(spark, folder))
    return frequency_cap_curve_of(stored(log, "distinct-log"))
