"""How document filters interact: what each one removes in every order of applying them.

A document's failures form a set of filters.  Counting documents by that set is enough to know
how many any coalition of filters removes, and two coalitions that differ by one filter give
what that filter removes at its step of an order.

A filter's fair share of all removals is its Shapley value.  It solves a least-squares problem:
fit one number per filter so that their sums match what each coalition removes, weighted by the
Shapley kernel, while all of them add up to what the full set removes.  The normal equations are
solved in rational numbers, so shares are exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.tables import read
from adfunnel.sources.workspace import ensure_checkpoint_dir

GAP = r"[\x20\x09-\x0D]+"


def shapley_coefficients(players: int) -> list[list[Fraction]]:
    """For each player, the factor of every coalition's value in its Shapley value.

    Coalitions are numbered by their bits.  The equations are the same for every game, so they
    are solved once, with each coalition's value as a column of the right-hand side.
    """
    full = (1 << players) - 1
    rows = [[Fraction(0)] * (players + 1 + full + 1) for _ in range(players + 1)]
    value = players + 1  # the first column of the right-hand side
    for coalition in range(1, full):
        size = coalition.bit_count()
        weight = Fraction(players - 1, comb(players, size) * size * (players - size))
        members = [i for i in range(players) if coalition >> i & 1]
        for i in members:
            rows[i][value + coalition] += weight
            for j in members:
                rows[i][j] += weight
    for i in range(players):  # the multiplier of the constraint, and the constraint itself
        rows[i][players] = rows[players][i] = Fraction(1)
    rows[players][value + full] = Fraction(1)
    for i in range(players + 1):
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(players + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [row[value:] for row in rows[:players]]


def audit(failures: DataFrame, filters: Sequence[str], part: str, marks: Sequence[str] = ()) -> DataFrame:
    """What every filter removes at every step of every order, for each value of ``part``.

    ``failures`` has a row for each document, with a boolean column for each filter (null: passes)
    and a 0/1 column for each of ``marks`` (null: 0).  Filters have names of one letter; the
    result has n! * n rows for each part, so n should stay small.

    Columns: ``part``, ``filter_order``, ``step``, then counts of documents: ``kept`` after this
    step, ``removed`` here, ``redundant`` (failing here, removed earlier), ``unique_fails``
    (failing this filter only), ``<mark>_lost`` (marked ones removed here), and ``shapley``, the
    filter's removals summed over all orders.  An empty table gives no rows.
    """
    n = len(filters)
    full, bit = (1 << n) - 1, {f: 1 << i for i, f in enumerate(filters)}
    flagged = sum((F.when(F.col(f), b).otherwise(0) for f, b in bit.items()), F.lit(0))
    sums = [F.sum(F.coalesce(m, F.lit(0)).cast("long")).alias(f"_{i}") for i, m in enumerate(marks)]
    counts = failures.groupBy(F.col(part).alias("part"), flagged.alias("_fails")).agg(F.count(F.lit(1)).alias("_all"), *sums)
    # One row for each part, holding its at most 2^n counts.
    parts = counts.groupBy("part").agg(F.sum("_all").alias("_total"), F.collect_list(F.struct("_fails", "_all", *[f"_{i}" for i in range(len(marks))])).alias("_counts"))

    def removed_by_coalition(measure: str) -> Column:
        def removed(coalition):
            return F.aggregate(
                F.filter("_counts", lambda c: c["_fails"].bitwiseAND(coalition) != 0), F.lit(0).cast("long"), lambda total, c: total + c[measure]
            )

        return F.transform(F.sequence(F.lit(0), F.lit(full)), removed)

    measures = ["_all", *[f"_{i}" for i in range(len(marks))]]
    tables = parts.select("part", "_total", *[removed_by_coalition(m).alias(m) for m in measures])
    orders = F.explode(F.array(*[F.lit("".join(p)) for p in permutations(filters)]))
    ordered = tables.withColumn("filter_order", orders)
    steps = ordered.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))

    def coalition(letters: Column) -> Column:
        return sum((F.when(letters.contains(f), b).otherwise(0) for f, b in bit.items()), F.lit(0))

    steps = steps.withColumns(
        {
            "_before": coalition(F.substring("filter_order", F.lit(1), F.col("step") - 1)),
            "_own": coalition(F.substring("filter_order", F.col("step"), F.lit(1))),
        }
    )
    at = lambda measure, members: F.get(measure, members)
    gain = lambda measure: at(measure, F.col("_before") + F.col("_own")) - at(measure, F.col("_before"))
    shares = F.lit(None).cast("long")
    for f, row in zip(filters, shapley_coefficients(n), strict=True):
        terms = [F.lit(int(c * factorial(n))) * at("_all", F.lit(s)) for s, c in enumerate(row) if c]
        shares = F.when(F.col("_own") == bit[f], sum(terms[1:], terms[0])).otherwise(shares)
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("_total") - at("_all", F.col("_before") + F.col("_own"))).alias("kept"),
        gain("_all").alias("removed"),
        (at("_all", F.col("_own")) - gain("_all")).alias("redundant"),
        (at("_all", F.lit(full)) - at("_all", F.lit(full) - F.col("_own"))).alias("unique_fails"),
        *[gain(f"_{i}").alias(f"{m}_lost") for i, m in enumerate(marks)],
        shares.alias("shapley"),
    )


def text_failures(text: Column) -> Mapping[str, Column]:
    """Failure conditions that a text decides alone: short, repetitive, shouting, or with markup signs."""
    words = F.filter(F.split(text, GAP), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def document_failures(docs: DataFrame) -> DataFrame:
    """doc_id, part (the source) and failures A to E; E is a text that a smaller doc_id has too.

    A null text counts as empty, a null source as the empty string.  A document without an id is
    never a repeat, and rows that share id and text aren't repeats of each other.  Texts are read
    once; only their digests are shuffled.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), *[c.alias(f) for f, c in text_failures(text).items()])
    rows = rows.checkpoint()
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeat = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(firsts, ["doc_id", "digest"], "left").withColumn("E", repeat).drop("first", "digest")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of five quality filters on every document, by source, with what it costs in good and toxic ones."""
    labels = read(spark, folder, "labels").groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    failures = document_failures(read(spark, folder, "documents")).join(labels, "doc_id", "left")
    return audit(failures, "ABCDE", "part", ["good", "toxic"])
