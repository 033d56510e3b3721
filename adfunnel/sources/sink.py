"""Day-partitioned storage for the warehouse's outputs, in folders or catalog tables.

Each output is partitioned by ``bdp_day``.  Writes replace exactly the days they are asked to
build; days that recompute to no rows are emptied, so stale rows never survive a rebuild.
Columns are stored by name, so a reordered DataFrame can never shift values between columns.

A target ``catalog:<database>.<table>`` is a table of the session's catalog.  Its new days are
written to a folder of their own, then each day's partition is pointed there in one catalog
update: readers see a day's old rows or its new rows, never a part.  Replaced files stay on
storage, where running queries may still read them, until the table's owner removes them.

Any other target is a folder of Parquet files.  Spark's dynamic partition overwrite swaps its
days in by renaming, during which a reader can briefly miss a day.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager, nullcontext
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.sources.tables import CATALOG, read_table

DAY = "bdp_day"
# Day values stored under their own text in partition paths (Spark escapes other characters).
_PATH_SAFE = re.compile(r"[0-9A-Za-z._-]+")
# What partition paths have for rows without a day.
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def spread(df: DataFrame, files_per_day: int | None = None) -> DataFrame:
    """Deal rows to writer tasks by day.

    By default Spark sizes the tasks as the data is shuffled: a large day is split and small
    ones share a task, near ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each.
    ``files_per_day`` bounds the tasks, and so the files, of a day instead.  With 0, rows aren't
    moved: each task writes a file for every day it has, which suits rows that lie by day.
    """
    if files_per_day == 0:
        return df
    if files_per_day is None:
        return df.hint("rebalance", DAY)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_day))
    return df.repartition(F.col(DAY), salt)


@contextmanager
def _unsorted(spark: SparkSession):
    """Let a task keep the files of several days open instead of sorting its rows by day."""
    before = spark.conf.get(OPEN_FILES, None)
    spark.conf.set(OPEN_FILES, "40")
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES) if before is None else spark.conf.set(OPEN_FILES, before)


def write_days(df: DataFrame, target: str, days=None, files_per_day: int | None = None) -> list[str] | None:
    """Store ``df`` in ``target`` partitioned by day, replacing the days it covers.

    ``days`` lists the days being rebuilt; those that receive no rows from ``df`` are
    emptied.  Returns the rebuilt days that received rows (None when ``days`` is not given).

    Dynamic overwrite replaces every file of a day it writes, so a selected day whose file
    listing is unchanged after the write received no rows and still holds stale data.  Only
    day values stored under their own text are listed and cleared; others (a malformed day
    in a quarantine, say) are replaced when they receive rows.
    """
    if target.startswith(CATALOG):
        return publish_days(df, target.removeprefix(CATALOG), days, files_per_day)
    spark = df.sparkSession
    days = [d for d in days if d is not None and _PATH_SAFE.fullmatch(d)] if days is not None else None
    before = day_files(spark, target, days) if days else set()
    with _unsorted(spark) if files_per_day == 0 else nullcontext():
        (
            spread(df, files_per_day)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY)
            .parquet(target)
        )
    if days is None:
        return None
    if not days:
        return []
    after = day_files(spark, target, days)
    written = sorted({day for day, path in after - before})
    for day in sorted(set(days) - set(written)):
        clear_day(spark, target, day, df.schema)
    return written


def create_table(df: DataFrame, table: str) -> None:
    """Create the catalog table for rows like ``df``'s, partitioned by day, where it is missing."""
    if not df.sparkSession.catalog.tableExists(table):
        df.limit(0).write.format("parquet").partitionBy(DAY).saveAsTable(table)


def as_stored(df: DataFrame, table: str) -> DataFrame:
    """``df`` with its columns in the table's order and types; a column that the table lacks raises."""
    schema = df.sparkSession.table(table).schema
    if unknown := set(df.columns) - set(schema.names):
        raise ValueError(f"columns that {table} lacks: {sorted(unknown)}")
    return df.to(schema)


def append_rows(df: DataFrame, target: str, files_per_day: int | None = None) -> None:
    """Add rows to the stored days of a folder or ``catalog:`` table, keeping what they hold."""
    if not target.startswith(CATALOG):
        spread(df, files_per_day).write.mode("append").partitionBy(DAY).parquet(target)
        return
    table = target.removeprefix(CATALOG)
    create_table(df, table)
    spread(as_stored(df, table), files_per_day).write.insertInto(table)


def publish_days(df: DataFrame, table: str, days=None, files_per_day: int | None = None) -> list[str] | None:
    """Replace days of a catalog table, each in one catalog update.

    A stop before the updates changes nothing; a stop between them leaves every day whole, old
    or new.  Days need text that is safe in a path; others raise before anything is replaced.
    """
    spark = df.sparkSession
    create_table(df, table)
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    folder = f"{details.first()['data_type']}/_days/{uuid.uuid4().hex}"
    df = as_stored(df, table)
    with _unsorted(spark) if files_per_day == 0 else nullcontext():
        spread(df, files_per_day).write.partitionBy(DAY).parquet(folder)
    written = written_days(spark, folder)
    unsafe = [d for d in written | set(days or []) if d is None or not _PATH_SAFE.fullmatch(d)]
    if unsafe:
        raise ValueError(f"days that can't be published: {unsafe[:5]}")
    known = {r["partition"].removeprefix(f"{DAY}=") for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for day in sorted((set(days or []) & known) - written):
        clear_day(spark, folder, day, df.schema)
    for day in sorted(written | (set(days or []) & known)):
        point_day(spark, table, day, f"{folder}/{DAY}={day}", day in known)
    spark.catalog.refreshTable(table)
    return None if days is None else sorted(written & set(days))


def point_day(spark: SparkSession, table: str, day: str, location: str, known: bool) -> None:
    """Let a day's partition of a catalog table hold the files at ``location``."""
    partition = f"PARTITION ({DAY} = '{day}')"
    change = f"{partition} SET LOCATION" if known else f"ADD {partition} LOCATION"
    spark.sql(f"ALTER TABLE {table} {change} '{location}'")


def _listing(spark: SparkSession, target: str) -> DataFrame:
    """(path, day) of the data files under ``target``, the day as its path has it; no file is read."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(target)
    )
    return files.select("path", F.regexp_extract("path", f"/{DAY}=([^/]+)/", 1).alias("day"))


def written_days(spark: SparkSession, folder: str) -> set[str | None]:
    """The days that have files in a folder just written, None for rows without a day."""
    days = {r["day"] for r in _listing(spark, folder).select("day").distinct().collect()}
    return {None if d == _NO_DAY else unquote(d) for d in days if d}


def day_files(spark: SparkSession, target: str, days) -> set[tuple[str, str]]:
    """(day, file path) of the data files stored for ``days``; a listing, no file is read."""
    try:
        rows = _listing(spark, target).where(F.col("day").isin(list(days))).collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return set()
        raise
    return {(r.day, r.path) for r in rows}


def clear_day(spark: SparkSession, target: str, day: str, schema: T.StructType) -> None:
    """Replace one stored day with an empty one (Spark's overwrite of that day's folder)."""
    fields = [f for f in schema.fields if f.name != DAY]
    empty = spark.createDataFrame([], T.StructType(fields))
    empty.coalesce(1).write.mode("overwrite").parquet(f"{target.rstrip('/')}/{DAY}={day}")


def read_days(spark: SparkSession, target: str, schema: T.StructType, days=None) -> DataFrame:
    """Read a stored output with its schema (``bdp_day`` stays a string); optionally some days."""
    df = read_table(spark, target, schema)
    if days is not None:
        df = df.where(F.col(DAY).isin(list(days)))
    return df
