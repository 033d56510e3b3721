"""Customer detail that can leave the warehouse: tokens for devices, no ids, rare groups withheld."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.plans import details
from adfunnel.plans.reports import CUSTOMER_ATTRIBUTES, with_age_range
from adfunnel.sources import tables

MIN_DEVICES = 20


def keyed_token(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, as lower-case hex; NULL for NULL."""
    if len(secret) > 64:
        raise ValueError("secret is longer than 64 bytes")
    key = secret.ljust(64, b"\0")
    inner, outer = (F.lit(bytes(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def deidentified_customers_of(customers: DataFrame, secret: bytes, min_devices: int = MIN_DEVICES) -> DataFrame:
    """Customer rows without national ids, sessions and coordinates.

    Age band, gender and area stay together only where at least ``min_devices`` devices share
    them over all days; elsewhere all three are NULL and ``suppressed`` is true.  ``secret``
    shows in the plan, so keep plans of this job as private as the ids.
    """
    rows = with_age_range(customers)
    shared = (
        rows.select(*CUSTOMER_ATTRIBUTES, "device_num")
        .groupBy(*CUSTOMER_ATTRIBUTES)
        .agg(F.count_distinct("device_num").alias("_devices"))
        .where(F.col("_devices") >= min_devices)
        .select(*[F.col(c).alias(f"_{c}") for c in CUSTOMER_ATTRIBUTES], F.lit(True).alias("_published"))
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CUSTOMER_ATTRIBUTES]
    joined = rows.join(shared, same, "left")
    published = {c: F.when(F.col("_published"), F.col(c)) for c in CUSTOMER_ATTRIBUTES}
    return joined.select(
        keyed_token(F.col("device_num"), secret).alias("device_token"),
        "sources",
        "channels",
        "device_type",
        *[c.alias(n) for n, c in published.items()],
        F.col("_published").isNull().alias("suppressed"),
        "matter_id",
        "model_code",
        "model_version",
        "aid",
        "bdp_day",
    )


def deidentified_customer_export(
    spark: SparkSession, folder: str, secret: bytes | None = None, min_devices: int = MIN_DEVICES, as_of_year=None
) -> DataFrame:
    """The export over the folder's log.  Without a ``secret``, a random one makes tokens that
    match within this export only."""
    customers = details.customers(tables.read_log(spark, folder), as_of_year)
    return deidentified_customers_of(customers, secret or secrets.token_bytes(32), min_devices)
