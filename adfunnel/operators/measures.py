"""Grouped measures, ratios and per-day cubes.

Cubes are expressed as GROUPING SETS in which the day is part of every set, so the day is
never rolled up and days never mix.  ``gid`` is the grouping id over the cube dimensions:
a set bit means the dimension is rolled up (and NULL), the first dimension being the highest
bit, so a day total has ``gid = 2**len(dims) - 1``.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded double quotient; NULL when the denominator is 0 or NULL (never an error)."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a bigint (0 for none)."""
    return F.count(F.when(cond, F.lit(1)))


def grouping_sets(dims, fixed=()) -> list[list[str]]:
    """Every subset of ``dims``, each with the ``fixed`` columns always present."""
    sets = []
    for mask in product((True, False), repeat=len(dims)):
        sets.append(list(fixed) + [d for d, keep in zip(dims, mask) if keep])
    return sets


def daily_cube(df: DataFrame, dims, measures, day="bdp_day", gid: str = "gid") -> DataFrame:
    """Aggregate ``measures`` over every subset of ``dims`` for each day.

    ``day`` names the column or columns that are part of every set.  Each input row is expanded once per grouping set, so callers should pre-aggregate to the
    finest grain first wherever the measures add up.
    """
    dims = list(dims)
    day = [day] if isinstance(day, str) else list(day)
    grouped = df.groupingSets(grouping_sets(dims, day), *day, *dims)
    # The day is in every set, so its grouping bit is always 0 and the id equals the id over
    # the cube dimensions alone.
    return grouped.agg(*measures, F.grouping_id().cast("bigint").alias(gid))


def sums_cube(fine: DataFrame, dims, sums, wide: str, day="bdp_day", gid: str = "gid", more=None) -> DataFrame:
    """``daily_cube`` of columns that add up, for rows at the finest grain that are read twice.

    ``wide`` is the dimension with the most values.  Sets that keep it are built where the rows of
    a day and value lie together, so their cells, many times the rows, need no shuffle; the
    others start from rows already summed over it.  ``more(ids, fixed, deal)`` gives further cells of
    the sets ``ids`` (an array column), which all keep the columns ``fixed``.  It passes its rows to
    ``deal`` before it makes cells of them, so that these lie with the others.
    """
    dims, sums, day = list(dims), list(sums), [day] if isinstance(day, str) else list(day)
    narrow = [d for d in dims if d != wide]
    added = [F.sum(c).alias(c) for c in sums]
    bit = {d: 1 << i for i, d in enumerate(reversed(dims))}

    def summed(rows, kept, deal=lambda df: df):
        ids = F.array(*[F.lit(i).cast("bigint") for i in range(1 << len(dims)) if bool(i & bit[wide]) != kept])
        fixed = [*day, wide] if kept else day
        group = [F.when(F.col(gid).bitwiseAND(F.lit(bit[d])) == 0, F.col(d)).alias(d) for d in narrow]
        cells = deal(rows).select("*", F.explode(ids).alias(gid)).select(*fixed, gid, *group, *sums)
        if more is not None:
            cells = cells.unionByName(more(ids, fixed, deal).select(*fixed, gid, *narrow, *sums))
        return cells.groupBy(*fixed, gid, *narrow).agg(*added)

    # A fixed number of partitions: Spark would size them by the rows, not by the cells made of them.
    partitions = int(fine.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = summed(fine, True, lambda df: df.repartition(partitions, *day, wide))
    rest = summed(fine.groupBy(*day, *narrow).agg(*added), False)
    return whole.unionByName(rest.withColumn(wide, F.lit(None).cast(fine.schema[wide].dataType)))
