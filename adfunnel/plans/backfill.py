"""Rebuild and store the ten funnel outputs for a range of days.

One entry point takes the output names and the day range.  Each output is computed for the
selected days as one Spark job (the day is a grouping key, not a driver loop) and stored in
its own day-partitioned folder, replacing exactly those days; days that became empty are
cleared.  Exposures match customer rows of every day, so the click-through reports read the
whole log on the customer side.  Detail tables are written first and the customer, click and
registration reports read them back for the selected days, so payload JSON is parsed once.

A run records each finished output in a progress table inside the target folder.  Resumed with
the same arguments and input after a stop, it skips what that run had finished and rebuilds the
rest; a checksum of the log and the payload table tells whether the input has changed.  Only
the last run can be resumed, and only until it completes: any other run rebuilds every selected
day, so days whose input has changed are never kept.  A rebuild overwrites whole days, so
nothing is ever appended twice.
"""

from __future__ import annotations

import datetime
import hashlib
import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel import schema
from adfunnel.functions.days import check_range, days_in_range, parse_day
from adfunnel.operators.checksums import checksums
from adfunnel.operators.funnel import at_stages
from adfunnel.plans import details, reports
from adfunnel.sources import sink, tables
from adfunnel.sources.workspace import freed_shuffles, scratch_path

OUTPUTS = (
    "customer_detail",
    "exposure_detail",
    "click_detail",
    "registration_detail",
    "customer_summary",
    "customer_cube",
    "exposure_summary",
    "exposure_cube",
    "click_summary",
    "registration_cube",
)
DETAILS = OUTPUTS[:4]
EXPOSURE_REPORTS = ("exposure_summary", "exposure_cube")
# Outputs whose rows stay as the log has them, by day.
IN_LOG_ORDER = ("customer_detail", "exposure_detail", "registration_detail")
PROGRESS = "_progress"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("output", T.StringType()),
        T.StructField("bdp_day", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def _of_days(days) -> Column:
    return F.coalesce(F.col("bdp_day").isin(list(days)), F.lit(False))


class Funnel:
    """The inputs of one backfill: the raw log, the payload table and the reporting year.

    With ``stored_details``, reports read the details that earlier runs stored under
    ``target`` instead of computing them from the log.
    """

    def __init__(self, log: DataFrame, payload: DataFrame, target: str, as_of_year=None, stored_details: bool = False):
        self.stored_details = stored_details
        self.log, self.payload, self.target, self.as_of_year = log, payload, target, as_of_year
        self._schemas: dict[str, T.StructType] = {}
        self._counts: DataFrame | None = None
        self._other_rows: bool | None = None

    def content(self, days) -> list[str]:
        """Checksums of the log's rows of ``days``, of its other rows, and of the payload table."""
        log = checksums(self.log.withColumn("_selected", _of_days(days)), "_selected").collect()
        self._other_rows = any(not r["_selected"] for r in log)
        return [*sorted(map(str, log)), str(checksums(self.payload).first())]

    def location(self, output: str) -> str:
        return tables.member(self.target, output)

    def stored(self, output: str, days) -> DataFrame:
        spark = self.log.sparkSession
        return sink.read_days(spark, self.location(output), self._schemas[output], days)

    def build(self, output: str, begin: str, end: str | None, days) -> DataFrame:
        """The rows of ``output`` for the selected days."""
        log, payload, year = self.log, self.payload, self.as_of_year
        if output == "customer_detail":
            return details.customers(log, year, begin, end)
        if output == "exposure_detail":
            return details.exposures(log, begin, end)
        if output == "click_detail":
            # Exposures hold the click rows as the log has them: once stored, the log isn't read again.
            rows = self.stored("exposure_detail", None) if "exposure_detail" in self._schemas else log
            return details.clicks(rows, payload, year, begin, end)
        if output == "registration_detail":
            return details.registrations(log, begin, end)
        if output in ("customer_summary", "customer_cube"):
            customers = self._detail("customer_detail", begin, end, days)
            fn = reports.customer_summary_of if output == "customer_summary" else reports.customer_cube_of
            return fn(customers)
        if output in EXPOSURE_REPORTS:
            if self._counts is None:
                exposures = self._detail("exposure_detail", begin, end, days)
                self._counts = reports.exposure_counts(exposures, self._customers_of(exposures, days))
            fn = reports.exposure_summary_from if output == "exposure_summary" else reports.exposure_cube_from
            return fn(self._counts)
        if output == "click_summary":
            return reports.click_summary_of(self._detail("click_detail", begin, end, days))
        if output == "registration_cube":
            return reports.registration_cube_of(self._detail("registration_detail", begin, end, days))
        raise ValueError(f"unknown output {output!r}")

    def _customers_of(self, exposures: DataFrame, days) -> DataFrame:
        """Customer rows of every day that the exposures can match.

        Days whose customer detail this run has stored are read from there, so their payload isn't
        parsed again; the log gives the exposed sessions' rows of all other days.
        """
        if "customer_detail" not in self._schemas:
            return details.customers_of_sessions(self.log, exposures, self.as_of_year)
        customers = self.stored("customer_detail", days)
        others = self.log.where(~_of_days(days))
        if self._other_rows is None:
            self._other_rows = not others.isEmpty()
        if not self._other_rows:
            return customers
        return customers.unionByName(details.customers_of_sessions(others, exposures, self.as_of_year))

    def _detail(self, output, begin, end, days):
        if self.stored_details and output not in self._schemas:
            self.remember(output, self.build(output, begin, end, days))
        # Read the stored detail when this run or an earlier one built it; otherwise compute it.
        if output in self._schemas:
            return self.stored(output, days)
        return self.build(output, begin, end, days)

    def remember(self, output: str, df: DataFrame) -> None:
        self._schemas[output] = df.schema


def _run_key(outputs, begin, end, as_of_year, content=()) -> str:
    text = json.dumps([list(outputs), begin, end, as_of_year, list(content)])
    return hashlib.sha256(text.encode()).hexdigest()[:16]


PROGRESS_SCHEMA = "number long, run string, event string, output string"


def progress_path(spark: SparkSession, target: str) -> str:
    """The progress folder inside the target folder or the ``catalog:`` database's own folder."""
    if target.startswith(tables.CATALOG):
        target = spark.catalog.getDatabase(target.removeprefix(tables.CATALOG)).locationUri
    return f"{target.rstrip('/')}/{PROGRESS}"


class Progress:
    """The runs of one target folder: a row when a run begins, stores an output, and ends.

    ``finished`` has the outputs that an earlier, stopped attempt of this run has stored.
    """

    def __init__(self, spark: SparkSession, target: str, key: str, resume: bool):
        self.spark, self.path, self.key = spark, progress_path(spark, target), key
        # Appending no rows creates the progress folder on a first run and changes nothing later.
        spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("append").json(self.path)
        rows = spark.read.schema(PROGRESS_SCHEMA).json(self.path)
        last = rows.agg(F.max("number").alias("number")).first()["number"] or 0
        events = rows.where(F.col("number") == last).collect()
        is_open = bool(events) and all(r["run"] == key and r["event"] != "end" for r in events)
        if resume and is_open:
            self.number, self.finished = last, {r["output"] for r in events if r["event"] == "stored"}
        else:
            self.number, self.finished = last + 1, set()
            self.record("begin")

    def record(self, event: str, output: str | None = None) -> None:
        row = self.spark.createDataFrame([(self.number, self.key, event, output)], PROGRESS_SCHEMA)
        row.coalesce(1).write.mode("append").json(self.path)


def run_backfill(
    log: DataFrame,
    payload: DataFrame,
    target: str,
    begin: str,
    end: str | None = None,
    outputs=OUTPUTS,
    as_of_year=None,
    files_per_day: int | None = None,
    resume: bool = True,
    stored_details: bool = False,
) -> DataFrame:
    """Rebuild ``outputs`` for the days of ``[begin, end)`` (or the day ``begin``) under
    ``target``/<output>, replacing exactly those days.  ``target`` is a folder, or
    ``catalog:<database>`` for tables of that database, whose days are replaced without a gap.

    A reversed range, an invalid date or an unknown output raises before anything is
    written.  Returns (output, bdp_day, row_count) for every output and selected day, counted
    from storage.
    """
    begin, end = check_range(begin, end)
    outputs = list(outputs)
    unknown = [o for o in outputs if o not in OUTPUTS]
    if unknown:
        raise ValueError(f"unknown outputs: {unknown}")
    days = days_in_range(begin, end)
    spark = log.sparkSession
    funnel = Funnel(log, payload, target, as_of_year, stored_details)
    key = _run_key(outputs, begin, end, as_of_year, funnel.content(days) if resume else [])
    progress = Progress(spark, target, key, resume)
    # Details first: the customer, click and registration reports read them back.
    ordered = [o for o in OUTPUTS if o in outputs]
    for output in ordered:
        df = funnel.build(output, begin, end, days)
        funnel.remember(output, df)
        if output in progress.finished:
            continue
        as_read = files_per_day is None and output in IN_LOG_ORDER
        with freed_shuffles(spark):
            sink.write_days(df, funnel.location(output), days, 0 if as_read else files_per_day)
        progress.record("stored", output)
    progress.record("end")
    return stored_counts(funnel, ordered, days)


def stored_counts(funnel: Funnel, outputs, days) -> DataFrame:
    """Rows stored per output and selected day, with 0 for empty days."""
    spark = funnel.log.sparkSession
    grid = spark.createDataFrame([(o, d) for o in outputs for d in days], "output string, bdp_day string")
    rows = [funnel.stored(output, days).select(F.lit(output).alias("output"), "bdp_day") for output in outputs]
    counts = reduce(DataFrame.union, rows).groupBy("output", "bdp_day").agg(F.count(F.lit(1)).alias("row_count"))
    out = grid.join(counts, ["output", "bdp_day"], "left")
    return out.select("output", "bdp_day", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


def log_day_span(log: DataFrame) -> tuple[str, str]:
    """[first day, day after the last day] of the log, for a backfill of everything."""
    row = log.agg(F.min("bdp_day").alias("lo"), F.max("bdp_day").alias("hi")).collect()[0]
    after = parse_day(row.hi) + datetime.timedelta(days=1)
    return row.lo, after.strftime("%Y%m%d")


def funnel_backfill(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    begin: str | None = None,
    end: str | None = None,
    outputs=OUTPUTS,
    as_of_year=None,
    files_per_day: int | None = None,
) -> DataFrame:
    """Rebuild all outputs of the folder's log for a day range (default: every day) and store
    them under ``target`` (default: a fresh folder under the shared checkpoint folder)."""
    log, payload = tables.read_log(spark, folder), tables.read_payload(spark, folder)
    if begin is None:
        begin, end = log_day_span(log)
    target = target or scratch_path(spark, "funnel-backfill")
    return run_backfill(log, payload, target, begin, end, outputs, as_of_year, files_per_day, resume=False)


def funnel_resume_after_stop(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    begin: str | None = None,
    end: str | None = None,
    outputs=OUTPUTS,
    as_of_year=None,
    files_per_day: int | None = None,
) -> DataFrame:
    """The same backfill, restartable: what the last run had stored when it was stopped is skipped."""
    log, payload = tables.read_log(spark, folder), tables.read_payload(spark, folder)
    if begin is None:
        begin, end = log_day_span(log)
    target = target or scratch_path(spark, "funnel-backfill")
    return run_backfill(log, payload, target, begin, end, outputs, as_of_year, files_per_day, resume=True)


def days_to_refresh(log: DataFrame, new_day: str) -> DataFrame:
    """Stored output days to recompute when arrival day ``new_day`` of the log lands.

    Every output is rebuilt for the new day.  The click-through reports also pair exposures
    of other days with customer rows of the new day, so each day holding an exposure of a
    session with a customer row on the new day is rebuilt too.
    """
    spark = log.sparkSession
    fresh = spark.createDataFrame([(o, new_day, "new_day") for o in OUTPUTS], "output string, bdp_day string, reason string")
    new_sessions = at_stages(log.where(F.col("bdp_day") == new_day), schema.TARGET_CUSTOMER).select(
        "release_session"
    ).distinct()
    exposed_days = (
        at_stages(log, schema.EXPOSURE, schema.CLICK)
        .select("release_session", "bdp_day")
        .join(new_sessions, "release_session", "left_semi")
        .select("bdp_day")
        .distinct()
        .where(F.col("bdp_day") != new_day)
    )
    out = fresh
    for output in EXPOSURE_REPORTS:
        matched = exposed_days.select(F.lit(output).alias("output"), "bdp_day", F.lit("session_match").alias("reason"))
        out = out.unionByName(matched)
    return out


def incremental_day_refresh(spark: SparkSession, folder: str, new_day: str | None = None) -> DataFrame:
    """Days to recompute for ``new_day`` (default: the log's latest arrival day)."""
    log = tables.read_log(spark, folder)
    if new_day is None:
        new_day = log.agg(F.max("bdp_day")).collect()[0][0]
    return days_to_refresh(log, new_day)
