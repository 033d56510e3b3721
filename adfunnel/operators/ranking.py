"""Top-k rows per group and first-row picks by an ordering, without collecting groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, partition_by, order_by, k: int, rank: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each partition under ``order_by``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before the shuffle,
    so only k candidates per group and map task travel.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def asc_nulls_high(c: str) -> list[Column]:
    """Struct fields that sort ``c`` ascending with NULL after every value."""
    return [F.col(c).isNull(), F.col(c)]


def asc_nulls_low(c: str) -> list[Column]:
    """Struct fields that sort ``c`` ascending with NULL before every value."""
    return [F.col(c).isNotNull(), F.col(c)]


def first_row(df: DataFrame, keys, order: list[Column], columns, largest: bool = False, more=()) -> DataFrame:
    """Per key, the values of ``columns`` from the row that sorts first under ``order``.

    ``order`` is a list of struct fields compared left to right (see ``asc_nulls_high``).
    With ``largest`` the row that sorts last is taken.  This is a plain aggregate (min or max
    of a struct), so it combines map-side and a hot key never gathers in one task.  ``more``
    are further aggregates of the same pass.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in columns]
    packed = F.struct(*fields)
    pick = (F.max if largest else F.min)(packed).alias("_pick")
    return df.groupBy(*keys).agg(pick, *more)


def unpack(columns, renames: dict | None = None) -> list[Column]:
    """Columns of a ``first_row`` pick, optionally renamed."""
    renames = renames or {}
    return [F.col(f"_pick.{c}").alias(renames.get(c, c)) for c in columns]
