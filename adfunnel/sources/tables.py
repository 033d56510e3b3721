"""Readers for the warehouse's raw tables.

Each raw table is stored as Parquet under ``<folder>/<name>.parquet`` (a file or a folder of
files).  Readers always pass the declared schema, so nothing is inferred: ``bdp_day`` stays a
string even where a folder layout would suggest an integer partition value.

Where a job takes a folder, ``catalog:<database>`` names a database of the session's catalog
instead, whose tables have the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel import schema

CATALOG = "catalog:"
SESSION_LOG = "release_session_log"
SESSION_PAYLOAD = "session_payload"
SOURCE_CHANNEL_MAP = "source_channel_map"

_SCHEMAS = {
    SESSION_LOG: schema.SESSION_LOG,
    SESSION_PAYLOAD: schema.SESSION_PAYLOAD,
    SOURCE_CHANNEL_MAP: schema.SOURCE_CHANNEL_MAP,
}


def table_path(folder: str, name: str) -> str:
    """Location of raw table ``name`` inside a warehouse folder or ``catalog:`` database."""
    if folder.startswith(CATALOG):
        return member(folder, name)
    return f"{folder.rstrip('/')}/{name}.parquet"


def member(root: str, name: str) -> str:
    """Location of a stored output inside a folder or ``catalog:`` database."""
    return f"{root}.{name}" if root.startswith(CATALOG) else f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, path: str, table_schema, columns=None) -> DataFrame:
    """Read a Parquet or catalog table with an explicit schema; optionally keep only ``columns``.

    Selecting columns here lets the scan read only those columns (the plan's ReadSchema).
    """
    if path.startswith(CATALOG):
        df = spark.table(path.removeprefix(CATALOG))
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table_schema])
    else:
        df = spark.read.schema(table_schema).parquet(path)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_log(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """The raw session log: one row per logged event, day-partitioned by ``bdp_day``."""
    return read_table(spark, table_path(folder, SESSION_LOG), schema.SESSION_LOG, columns)


def read_payload(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """The session payload table: profile JSON per target-customer session."""
    return read_table(spark, table_path(folder, SESSION_PAYLOAD), schema.SESSION_PAYLOAD, columns)


def read_channel_map(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """The source-to-channel dimension table."""
    return read_table(
        spark, table_path(folder, SOURCE_CHANNEL_MAP), schema.SOURCE_CHANNEL_MAP, columns
    )


def read_named(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """Read one of the raw tables by its name."""
    return read_table(spark, table_path(folder, name), _SCHEMAS[name], columns)
