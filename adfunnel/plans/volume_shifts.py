"""Days on which a channel's volume at a funnel stage lastingly rose or fell.

Each series of daily row counts is cut where the days before and after differ most clearly in
rank, as long as chance would rarely explain it (Pettitt's test); both parts are then treated
alike.  Ranks make the test indifferent to single outlying days.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.days import EPOCH, day_number, from_date, is_valid_day
from adfunnel.sources import tables

CHANCE = 0.01
SERIES = ["sources", "channels", "release_status"]


def steady_stretches(volumes: Sequence[int], chance: float = CHANCE) -> list[tuple[int, int]]:
    """First and last index of each stretch of the series that holds no lasting shift."""
    values = np.asarray(volumes)
    rises = np.sign(values[None, :] - values[:, None])  # +1 where a later day (column) is higher
    open_parts, steady = [(0, len(values))], []
    while open_parts:
        a, b = open_parts.pop()
        n = b - a
        part = rises[a:b, a:b]
        balance = np.abs([part[:cut, cut:].sum() for cut in range(1, n)])
        if n > 1 and 2 * exp(-6 * int(balance.max()) ** 2 / (n**3 + n**2)) < chance:
            cut = a + 1 + int(balance.argmax())
            open_parts += [(cut, b), (a, cut)]
        else:
            steady.append((a, b - 1))
    return steady


def stage_volume_shifts_of(log: DataFrame, chance: float = CHANCE) -> DataFrame:
    """Steady stretches of the daily row count per source, channel and stage.

    Days without rows count as 0, from the log's first day to its last; rows whose day is no
    date are left out.  Only daily counts are brought together, one number per day and series.
    """
    counts = log.where(is_valid_day(F.col("bdp_day"))).groupBy(*SERIES, "bdp_day").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("_day", day_number(F.col("bdp_day")))
    first, last = log.where(is_valid_day(F.col("bdp_day"))).agg(F.min(day_number(F.col("bdp_day"))), F.max(day_number(F.col("bdp_day")))).first()

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        volumes = np.zeros(last - first + 1, np.int64)
        volumes[rows["_day"] - first] = rows["n"]
        parts = steady_stretches(volumes, chance)
        means = [float(volumes[a : b + 1].sum()) / (b - a + 1) for a, b in parts]
        out = pd.DataFrame({"_from": [first + a for a, _ in parts], "_to": [first + b for _, b in parts], "mean_rows": means})
        out["change"] = [None, *[m / before if before else None for before, m in zip(means, means[1:], strict=False)]]
        for c in SERIES:
            out[c] = rows[c].iloc[0]
        return out[[*SERIES, "_from", "_to", "mean_rows", "change"]]

    types = ", ".join(f"{c} string" for c in SERIES)
    found = counts.groupBy(*SERIES).applyInPandas(cut, f"{types}, _from int, _to int, mean_rows double, change double")
    day = lambda c: from_date(F.date_add(F.lit(EPOCH), F.col(c)))
    return found.select(*SERIES, day("_from").alias("start_day"), day("_to").alias("end_day"), "mean_rows", "change")


def stage_volume_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return stage_volume_shifts_of(tables.read_log(spark, folder, [*SERIES, "bdp_day"]))
