"""The exposure cube stored in part: only combinations of dimensions that pay off.

A part of the cube holds the figures for one set of kept dimensions, named by its grouping id
(a set bit is a dimension rolled up).  Any part can be added up from one that keeps at least its
dimensions, at the cost of reading that one's rows.  The finest part is always stored.  Others
follow one at a time, each time the one that saves the most reading over all parts, as long as
together they hold no more rows than the finest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.operators.funnel import for_days
from adfunnel.operators.measures import daily_cube, ratio
from adfunnel.plans import reports
from adfunnel.sources import sink, tables
from adfunnel.sources.workspace import scratch_path, stored

G6 = reports.G6
PARTS = 1 << len(G6)
_TYPES = {"gender": T.IntegerType(), "gid": T.LongType(), "expl": T.LongType(), "clicks": T.LongType()}
STORED = T.StructType([T.StructField(c, _TYPES.get(c, T.StringType())) for c in ("bdp_day", "gid", *G6, "expl", "clicks")])


def sources_of(rows: Mapping[int, int], kept: set[int]) -> dict[int, int]:
    """For each part, the stored part with the fewest rows that it can be added up from."""
    return {part: min((k for k in kept if k & part == k), key=lambda k: (rows[k], k != part, k)) for part in rows}


def chosen_parts(rows: Mapping[int, int]) -> set[int]:
    """Parts worth storing, given each part's number of rows."""
    kept = {0}
    cost = lambda parts: sum(rows[s] for s in sources_of(rows, parts).values())
    while True:
        room = rows[0] - sum(rows[k] for k in kept - {0})
        costs = {p: cost(kept | {p}) for p in sorted(set(rows) - kept) if rows[p] <= room}
        best = min(costs, key=lambda p: (costs[p], p), default=None)
        if best is None or costs[best] >= cost(kept):
            return kept
        kept.add(best)


def _kept(part: int) -> list[str]:
    return [d for i, d in enumerate(reversed(G6)) if not part >> i & 1][::-1]


def _parts_of(fine: DataFrame, parts) -> DataFrame:
    """The chosen parts of the cube over ``fine``, each day apart."""
    sets = [["bdp_day", *_kept(p)] for p in sorted(parts)]
    counts = [F.sum("expl").alias("expl"), F.sum("clicks").alias("clicks")]
    return fine.groupingSets(sets, "bdp_day", *G6).agg(*counts, F.grouping_id().cast("long").alias("gid")).select(STORED.names)


class StoredCube:
    """A partly stored exposure cube under ``target``, a folder or ``catalog:<database>.<table>``."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target

    def build(self, exposures: DataFrame, customers: DataFrame) -> dict[int, int]:
        """Choose and store parts by day; returns every part's number of rows."""
        fine = stored(reports.matched_counts(exposures, reports.with_age_range(customers), reports.G3, reports.CUSTOMER_ATTRIBUTES), "finest-part")
        sizes = daily_cube(fine, G6, []).groupBy("gid").agg(F.count(F.lit(1)).alias("rows"))
        rows = dict.fromkeys(range(PARTS), 0) | {r.gid: r.rows for r in sizes.collect()}
        sink.write_days(_parts_of(fine, chosen_parts(rows)), self.target)
        return rows

    def part(self, gid: int, source: int, begin: str | None = None, end: str | None = None) -> DataFrame:
        """One part of the exposure cube, added up from the stored part ``source``."""
        rows = for_days(sink.read_days(self.spark, self.target, STORED), begin, end).where(F.col("gid") == source)
        sums = rows.groupBy("bdp_day", *_kept(gid)).agg(F.sum("expl").alias("expl"), F.sum("clicks").alias("_clicks"))
        rolled = {d: F.lit(None).cast(STORED[d].dataType) for d in G6 if d not in _kept(gid)}
        out = sums.withColumns({**rolled, "rate": ratio(F.col("_clicks"), F.col("expl")), "gid": F.lit(gid).cast("long")})
        return out.select(*G6, "expl", "rate", "bdp_day", "gid")


def exposure_cube_storage(spark: SparkSession, folder: str, target: str | None = None, as_of_year=None) -> DataFrame:
    """Store the folder's exposure cube in part under ``target`` (default: a fresh folder in the
    shared checkpoint folder); one row per part: its size, whether it is stored, and what answers it."""
    inputs = reports.matched_inputs(tables.read_log(spark, folder), as_of_year=as_of_year)
    rows = StoredCube(spark, target or scratch_path(spark, "exposure-cube")).build(*inputs)
    kept = chosen_parts(rows)
    answers = sources_of(rows, kept)
    return spark.createDataFrame([(p, n, p in kept, answers[p]) for p, n in rows.items()], "gid long, rows long, stored boolean, answered_from long")
