"""Checksums of a table's content that don't depend on the order of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checksums(rows: DataFrame, *keys: str) -> DataFrame:
    """Number of rows and checksum of the other columns, per value of ``keys``.

    Repeated rows count, so adding or removing a copy changes both.
    """
    content = F.xxhash64(*[c for c in rows.columns if c not in keys]).cast("decimal(38,0)")
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum(content).alias("checksum"))
