"""Erasing people who asked for deletion from the log, the payloads and the stored outputs.

A device is erased when its registrations name accounts and all of these asked for deletion.
Marked are all rows of erased devices and the registrations of the accounts; every row of a
marked row's session goes with it, except through the ids that rows without a session share.
People who share a device with someone else thus keep that device's other sessions.

What was found is stored until the end of the run, so a stopped run is simply repeated: the
rows that lead from an account to its devices may be gone by then.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.functions.days import is_valid_day, parse_day
from adfunnel.functions.payload import payload_field
from adfunnel.operators.funnel import at_stages, is_named_session
from adfunnel.operators.measures import count_if
from adfunnel.plans import details
from adfunnel.plans.backfill import OUTPUTS, run_backfill
from adfunnel.sources import sink, tables
from adfunnel.sources.workspace import stored

MARKS = "erasure_marks"


def _named(column: Column) -> Column:
    return F.coalesce(column != "", F.lit(False))


def _person(log: DataFrame) -> DataFrame:
    """``log`` with ``mark``: the account that a registration names, else the row's device.

    One key is enough: an erased device has no registration of an account that stays.
    """
    user = F.when(F.col("release_status") == schema.REGISTRATION, payload_field("exts", schema.REGISTER_KEY))
    device = F.when(_named(F.col("device_num")), F.concat(F.lit("device:"), "device_num"))
    return log.withColumn("mark", F.when(_named(user), F.concat(F.lit("account:"), user)).otherwise(device))


def _session() -> Column:
    return F.concat(F.lit("session:"), F.col("release_session"))


def marks(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """(mark): the accounts of ``accounts`` (user_id), their devices and all sessions of both."""
    asked = accounts.select("user_id").where(_named(F.col("user_id"))).distinct()
    owners = details.registrations(log).where(_named(F.col("user_id")) & _named(F.col("device_num"))).select("device_num", "user_id").distinct()
    owners = owners.join(asked.withColumn("asked", F.lit(True)), "user_id", "left")
    devices = owners.groupBy("device_num").agg(F.count("asked").alias("asked"), F.count(F.lit(1)).alias("owners")).where("asked = owners")
    people = asked.select(F.concat(F.lit("account:"), "user_id").alias("mark")).union(devices.select(F.concat(F.lit("device:"), "device_num")))
    people = stored(people, "erased-people")
    rows = _person(log.where(is_named_session()).select("release_session", "release_status", "device_num", "exts"))
    sessions = rows.where("mark is not null").join(people, "mark", "left_semi").select(_session().alias("mark")).distinct()
    return people.union(sessions)


def with_erased(log: DataFrame, found: DataFrame) -> DataFrame:
    """``log`` with ``erased``: whether the row's session or, for rows without one, its person is marked."""
    keyed = _person(log).withColumn("mark", F.when(is_named_session(), _session()).otherwise(F.col("mark")))
    flagged = keyed.join(found.withColumn("erased", F.lit(True)), "mark", "left")
    return flagged.select(*log.columns, F.coalesce("erased", F.lit(False)).alias("erased"))


def _affected_days(rows: DataFrame) -> list[str]:
    """Days whose outputs change: those with erased rows, and those whose exposures lose customer rows
    that they matched through a shared session id."""
    lost = at_stages(rows.where("erased"), schema.TARGET_CUSTOMER).where(~is_named_session()).select("release_session").distinct()
    exposed = at_stages(rows, schema.EXPOSURE, schema.CLICK).where(~is_named_session()).join(lost, "release_session", "left_semi")
    days = rows.where("erased").select("bdp_day").union(exposed.select("bdp_day")).distinct()
    return sorted(r.bdp_day for r in days.where(is_valid_day(F.col("bdp_day"))).collect())


def day_ranges(days: list[str]) -> list[tuple[str, str]]:
    """Ranges [begin, end) that cover exactly the sorted ``days``."""
    ranges: list[tuple[str, str]] = []
    for day in days:
        after = (parse_day(day) + datetime.timedelta(days=1)).strftime("%Y%m%d")
        begin = ranges.pop()[0] if ranges and ranges[-1][1] == day else day
        ranges.append((begin, after))
    return ranges


def load(spark: SparkSession, folder: str, database: str) -> None:
    """Store a folder's raw log, by day, and its payloads as tables of a ``catalog:`` database."""
    sink.write_days(tables.read_log(spark, folder), tables.member(database, tables.SESSION_LOG), files_per_day=0)
    payload = tables.member(database, tables.SESSION_PAYLOAD).removeprefix(tables.CATALOG)
    tables.read_payload(spark, folder).write.format("parquet").saveAsTable(payload)


def _replace_payload(spark: SparkSession, database: str, rows: DataFrame) -> None:
    """Point the payload table at new files in one catalog update."""
    name = database.removeprefix(tables.CATALOG)
    folder = f"{spark.catalog.getDatabase(name).locationUri.rstrip('/')}/_payload/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    table = f"{name}.{tables.SESSION_PAYLOAD}"
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def erase_accounts(spark: SparkSession, database: str, accounts: DataFrame, outputs=OUTPUTS, as_of_year=None) -> DataFrame:
    """Erase the people behind ``accounts`` (user_id) from a ``catalog:`` database.

    Only days of the log with erased rows are rewritten, and ``outputs`` are rebuilt for the
    days whose figures change.  Ids compare exactly; null and empty ones name nobody.  Returns
    rows_before and rows_erased per table and day; payloads have no day.  Raises if a row of an
    erased person is left.

    Queries that are running keep reading the replaced files, which stay until the storage's
    owner removes them; ``replaced_files`` lists them.
    """
    name = f"{database.removeprefix(tables.CATALOG)}.{MARKS}"
    log, payload = tables.read_log(spark, database), tables.read_payload(spark, database)
    fresh = stored(marks(log, accounts), "erasure-marks")
    if spark.catalog.tableExists(name):
        fresh = stored(fresh.union(spark.table(name)).distinct(), "erasure-marks")
        spark.sql(f"DROP TABLE {name}")
    fresh.write.format("parquet").saveAsTable(name)

    # Of the session ids, only those that rows without a session share are needed below; there are few.
    shared = F.when(~is_named_session(), F.col("release_session")).alias("release_session")
    counts = [F.count(F.lit(1)).alias("rows_before"), count_if(F.col("erased")).alias("rows_erased")]
    rows = stored(with_erased(log, fresh).groupBy("bdp_day", shared, "release_status", "erased").agg(*counts), "erased-rows")
    by_day = rows.groupBy("bdp_day").agg(*[F.sum(c).alias(c) for c in ("rows_before", "rows_erased")])
    sessions = fresh.where(F.col("mark").startswith("session:")).select(F.substring("mark", len("session:") + 1, 1 << 30).alias("release_session"))
    erased_payloads = payload.join(sessions, "release_session", "left_semi").count()
    payloads = spark.createDataFrame([(payload.count(), erased_payloads)], "rows_before long, rows_erased long")
    payloads = payloads.select(F.lit(None).cast("string").alias("bdp_day"), "rows_before", "rows_erased")

    touched = [r.bdp_day for r in by_day.where("rows_erased > 0").collect()]
    affected = _affected_days(rows)
    if erased_payloads:
        _replace_payload(spark, database, payload.join(sessions, "release_session", "left_anti").select(*payload.columns))
    if touched:
        kept = with_erased(log.where(F.col("bdp_day").isin(touched)), fresh).where("not erased").drop("erased")
        sink.write_days(kept, tables.member(database, tables.SESSION_LOG), touched, files_per_day=0)
    log, payload = tables.read_log(spark, database), tables.read_payload(spark, database)
    if not with_erased(log, fresh).where("erased").isEmpty() or not payload.join(sessions, "release_session", "left_semi").isEmpty():
        raise RuntimeError("rows of erased people are left")
    for begin, end in day_ranges(affected):
        run_backfill(log, payload, database, begin, end, outputs, as_of_year, resume=False)
    spark.sql(f"DROP TABLE {name}")
    tagged = [df.select(F.lit(t).alias("table_name"), "bdp_day", "rows_before", "rows_erased") for t, df in ((tables.SESSION_LOG, by_day), (tables.SESSION_PAYLOAD, payloads))]
    return tagged[0].union(tagged[1])


def replaced_files(spark: SparkSession, table: str) -> DataFrame:
    """(path, length) of the files that days of a catalog table were published in and that none of them uses now.

    Running queries may still read them, so wait for these before removing any.
    """
    name = table.removeprefix(tables.CATALOG)
    where = lambda text: spark.sql(f"DESCRIBE TABLE EXTENDED {name}{text}").where("col_name = 'Location'").first()["data_type"]
    partitions = [r["partition"].removeprefix(f"{sink.DAY}=") for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    plain = lambda path: F.regexp_replace(path, "^file:/+", "/")
    used = spark.createDataFrame([(where(f" PARTITION ({sink.DAY} = '{day}')"),) for day in partitions], "folder string").select(plain("folder").alias("folder"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(f"{where('')}/_days")
    files = files.select("path", "length", plain(F.regexp_replace("path", "/[^/]*$", "")).alias("folder"))
    return files.join(used, "folder", "left_anti").select("path", "length")
