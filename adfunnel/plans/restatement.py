"""Correcting a published click-through report when days of the log have changed.

Beside the report, the job stores what each session did on each log day: exposures and clicks by
source, channel and device type, and customer rows.  An exposure counts once for each customer
row of its session, whatever that row's day, so one changed day can move the figures of others.

Days are corrected one after the other.  Their new session facts are first compared with the
stored ones, all at once.  For the sessions that differ, their share of the report before and
after each day tells by how much that day moves which figures, so no day needs the whole log's
facts again.  Then each day's report figures are replaced, and last its facts: as the figures
always start from the stored facts, a run that stops in between is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel import schema
from adfunnel.operators.checksums import checksums
from adfunnel.operators.funnel import at_stages
from adfunnel.operators.measures import count_if, ratio
from adfunnel.plans import quality
from adfunnel.sources import sink, tables
from adfunnel.sources.workspace import scratch_path, stored

G3 = list(schema.G3)
COUNTS = ["expl", "clicks", "customers"]


def _fields(texts, numbers) -> T.StructType:
    return T.StructType([*(T.StructField(c, T.StringType()) for c in texts), *(T.StructField(c, T.LongType()) for c in numbers)])


FACTS = _fields(["bdp_day", "release_session", *G3], COUNTS)
REPORT = _fields(["bdp_day", *G3], ["expl", "clicks"])


def changed_days(before: DataFrame, after: DataFrame) -> list[str]:
    """Days whose rows differ between two versions of a table, in order."""
    both = checksums(before, "bdp_day").union(checksums(after, "bdp_day")).groupBy("bdp_day", "rows", "checksum").agg(F.count(F.lit(1)).alias("versions"))
    return sorted(r.bdp_day for r in both.where("versions = 1 and bdp_day is not null").select("bdp_day").distinct().collect())


def session_facts(log: DataFrame) -> DataFrame:
    """What each session did on each log day."""
    customer = F.col("release_status") == schema.TARGET_CUSTOMER
    rows = at_stages(log, schema.TARGET_CUSTOMER, schema.EXPOSURE, schema.CLICK)
    group = [F.when(~customer, F.col(c)).alias(c) for c in G3]
    return rows.groupBy("bdp_day", "release_session", *group).agg(
        count_if(F.col("release_status") == schema.EXPOSURE).alias("expl"),
        count_if(F.col("release_status") == schema.CLICK).alias("clicks"),
        count_if(customer).alias("customers"),
    )


def report_of(facts: DataFrame, versions=()) -> DataFrame:
    """Matched exposures and clicks per day, source, channel and device type.

    ``versions`` names columns that tell several versions of the facts apart.
    """
    session = [*versions, "release_session"]
    matching = facts.groupBy(*session).agg(F.sum("customers").alias("_n")).where("_n <> 0")
    delivered = facts.where("expl <> 0 or clicks <> 0").drop("customers").join(matching, session)
    return delivered.groupBy(*versions, "bdp_day", *G3).agg(F.sum(F.col("expl") * F.col("_n")).alias("expl"), F.sum(F.col("clicks") * F.col("_n")).alias("clicks"))


def difference(after: DataFrame, before: DataFrame, keys, counts) -> DataFrame:
    """Rows of ``keys`` whose counts differ, with the signed differences."""
    minus = before.select(*keys, *[(-F.col(c)).alias(c) for c in counts])
    both = after.select(*keys, *counts).union(minus).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])
    return both.where(" or ".join(f"{c} <> 0" for c in counts))


def report_moves(facts: DataFrame, changes: DataFrame, days) -> DataFrame:
    """By how much each step of correcting ``days`` in order moves the report: (step, figures).

    ``changes`` has the signed differences of the days' facts.  Only sessions in it are compared,
    each as it was before and after the steps that change it.
    """
    day_steps = F.create_map(*[F.lit(x) for i, day in enumerate(days) for x in (day, i)])
    changes = changes.withColumn("_at", day_steps[F.col("bdp_day")])
    steps = changes.select("release_session", F.col("_at").alias("step")).distinct()
    columns = ["step", *FACTS.names]
    before = facts.join(steps, "release_session").select(columns).union(changes.join(steps, "release_session").where("_at < step").select(columns))
    after = before.union(changes.withColumnRenamed("_at", "step").select(columns))
    return difference(report_of(after, ["step"]), report_of(before, ["step"]), ["step", "bdp_day", *G3], ["expl", "clicks"])


class Restatement:
    """A stored report and the session facts behind it, in folders under ``target`` or tables of ``catalog:<database>``."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.facts_at, self.report_at = spark, tables.member(target, "session_facts"), tables.member(target, "click_through")

    def facts(self) -> DataFrame:
        return sink.read_days(self.spark, self.facts_at, FACTS).select(FACTS.names)

    def report(self) -> DataFrame:
        return sink.read_days(self.spark, self.report_at, REPORT).select(REPORT.names)

    def publish(self, log: DataFrame) -> None:
        """Build and store the whole report."""
        sink.write_days(session_facts(log), self.facts_at)
        sink.write_days(report_of(self.facts()), self.report_at)

    def correct_day(self, day: str, facts: DataFrame) -> list[str]:
        """Bring the report in line with a log day's new session facts; returns the report days that changed."""
        return self.correct_days([day], facts)[day]

    def correct_days(self, days, facts: DataFrame) -> dict[str, list[str]]:
        """Correct different log days in the given order; returns the report days that each of them changed."""
        moved: dict[str, list[str]] = {day: [] for day in days}
        days, old = list(moved), self.facts()
        new = facts.where(F.col("bdp_day").isin(days)).select(FACTS.names)
        changes = stored(difference(new, old.where(F.col("bdp_day").isin(days)), ["bdp_day", "release_session", *G3], COUNTS), "fact-changes")
        changed = {r.bdp_day for r in changes.select("bdp_day").distinct().collect()}
        if not changed:
            return moved
        moves = stored(report_moves(old, changes, days), "report-changes")
        for r in moves.select("step", "bdp_day").distinct().orderBy("step", "bdp_day").collect():
            moved[days[r.step]].append(r.bdp_day)
        touched = sorted({d for report_days in moved.values() for d in report_days})
        before = stored(report_of(old).where(F.col("bdp_day").isin(touched)), "report-days")
        for step, day in enumerate(days):
            if moved[day]:
                figures = before.union(moves.where(F.col("step") <= step).select(before.columns)).where(F.col("bdp_day").isin(moved[day]))
                figures = figures.groupBy("bdp_day", *G3).agg(F.sum("expl").alias("expl"), F.sum("clicks").alias("clicks"))
                sink.write_days(figures.where("expl <> 0 or clicks <> 0"), self.report_at, moved[day])
            if day in changed:
                sink.write_days(new.where(F.col("bdp_day") == day), self.facts_at, [day])
        return moved


def log_digest(log: DataFrame) -> DataFrame:
    """What session facts need of each log row, and a hash of the whole row in place of its payload."""
    return log.select("bdp_day", "release_session", "release_status", *G3, F.xxhash64(*schema.LOG_COLUMNS).alias("content"))


def exposure_restatement(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the folder's click-through report, correct it for replayed log rows day by day, and
    list every figure that changed.  ``target`` defaults to a fresh folder in the shared checkpoint folder."""
    log = tables.read_log(spark, folder)
    store = Restatement(spark, target or scratch_path(spark, "restatement"))
    store.publish(log)
    published = stored(store.report(), "published")
    corrected = stored(log_digest(quality.session_log_dedup_of(log)), "corrected-log")
    facts = scratch_path(spark, "corrected-facts")
    sink.write_days(session_facts(corrected), facts)
    store.correct_days(changed_days(log_digest(log), corrected), sink.read_days(spark, facts, FACTS))
    versions = {"published": published, "corrected": store.report()}
    values = [df.select("bdp_day", *G3, F.lit(v).alias("_v"), F.struct("expl", ratio(F.col("clicks"), F.col("expl")).alias("rate")).alias("_x")) for v, df in versions.items()]
    sides = [F.any_value(F.when(F.col("_v") == v, F.col("_x")), True).alias(v) for v in versions]
    both = values[0].union(values[1]).groupBy("bdp_day", *G3).agg(*sides).where(~F.col("published").eqNullSafe(F.col("corrected")))
    return both.select("bdp_day", *G3, *[F.col(f"{v}.{c}").alias(f"{v}_{c}") for c in ("expl", "rate") for v in versions])
