"""Reading the corpus tables: ``<folder>/<name>.parquet``, a file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sampled(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """About ``size`` rows, or all of fewer, chosen by a hash of ``key``; the same for the same rows."""
    share = min(1.0, size / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(*key), F.lit(1 << 40)) < int(share * (1 << 40)))
