"""Day and stage selection, stage flags and the equi-join used by the funnel jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.functions import days


def for_days(df: DataFrame, begin: str | None, end: str | None = None, day: str = "bdp_day") -> DataFrame:
    """Keep the days of ``[begin, end)``, or just ``begin`` when ``end`` is None or equal.

    ``begin=None`` keeps every day.  The predicate compares the bare day column, so Parquet
    partition pruning and filter pushdown apply.
    """
    if begin is None:
        return df
    return df.where(days.day_in_range(F.col(day), begin, end))


def at_stages(df: DataFrame, *codes: str) -> DataFrame:
    """Keep rows whose stage code equals one of ``codes`` exactly; NULL stages drop out."""
    if len(codes) == 1:
        return df.where(F.col("release_status") == F.lit(codes[0]))
    return df.where(F.col("release_status").isin(*codes))


def is_named_session(session: str = "release_session"):
    """Whether a session id names one session: neither empty nor all zeros, as sessionless rows have."""
    return ~F.col(session).rlike(r"^0*\z")


def stage_flag(code: str, status: str = "release_status"):
    """1 when the stage equals ``code``, else 0 (also for NULL)."""
    return F.when(F.col(status) == F.lit(code), F.lit(1)).otherwise(F.lit(0))


def with_stage_flags(df: DataFrame) -> DataFrame:
    """Add ``expl`` (stage 03) and ``click`` (stage 04) integer flags."""
    return df.withColumns(
        {"expl": stage_flag(schema.EXPOSURE), "click": stage_flag(schema.CLICK)}
    )


def attach(left: DataFrame, right: DataFrame, keys, columns=None) -> DataFrame:
    """Inner equi-join on same-named keys, keeping ``columns`` of the right side.

    ``columns`` is a list of names, or a mapping of new names to the right side's own where both
    sides have columns of the same name.

    NULL keys never match and repeated right rows multiply the left row.  No side is forced
    to broadcast: both sides of the funnel joins grow with traffic, so the choice is left to
    the optimizer and adaptive execution (which also splits skewed keys).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if isinstance(columns, Mapping):
        right = right.select(*keys, *[F.col(old).alias(new) for new, old in columns.items()])
    elif columns is not None:
        right = right.select(*keys, *[c for c in columns if c not in keys])
    return left.join(right, on=keys, how="inner")
