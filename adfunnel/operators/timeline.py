"""Ordered per-key computations that stay distributed when one key holds a huge share of rows.

A window partitioned by device alone would send all rows of a hot device (an emulator id
can hold a tenth of the log) to one task.  These operators partition windows by
(key, time bucket) instead and stitch neighbouring buckets through small per-bucket
summaries, which are themselves windowed per key (a key has at most one summary row per
bucket).  Results are exact for any bucket width; the width only bounds the task size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def bucket_of(ct: Column, width_ms: int) -> Column:
    return F.floor(ct / F.lit(width_ms)).cast("long")


def gap_segments(points: DataFrame, key: str, t: str, gap_ms: int, width_ms: int = HOUR_MS) -> DataFrame:
    """Number consecutive runs ("segments") of each key's times.

    ``points`` has rows with a key and a non-NULL time ``t`` (equal times may repeat; they
    always share a segment).  A segment starts at a key's first time and at every time more
    than ``gap_ms`` after the previous time.  Returns ``points`` with a ``segment`` column
    counted from 1 in time order.
    """
    p = points.withColumn("_b", bucket_of(F.col(t), width_ms))
    # The last time of the previous non-empty bucket of the same key.
    buckets = p.groupBy(key, "_b").agg(F.max(t).alias("_bmax"))
    per_key = Window.partitionBy(key).orderBy("_b")
    buckets = buckets.withColumn("_prev_bmax", F.lag("_bmax").over(per_key)).drop("_bmax")
    p = p.join(buckets, [key, "_b"])
    in_bucket = Window.partitionBy(key, "_b").orderBy(t)
    prev = F.coalesce(F.lag(t).over(in_bucket), F.col("_prev_bmax"))
    p = p.withColumn("_start", F.when(prev.isNull() | (F.col(t) - prev > gap_ms), 1).otherwise(0))
    p = p.withColumn(
        "_run", F.sum("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )
    # Segments started in earlier buckets of the same key.
    starts = p.groupBy(key, "_b").agg(F.sum("_start").alias("_bstarts"))
    starts = starts.withColumn(
        "_offset",
        F.coalesce(F.sum("_bstarts").over(per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_bstarts")
    p = p.join(starts, [key, "_b"])
    return p.withColumn("segment", (F.col("_offset") + F.col("_run")).cast("int")).drop(
        "_b", "_prev_bmax", "_start", "_run", "_offset"
    )


def change_segments(
    rows: DataFrame, key: str, t: str, order: list[str], value: list[str], width_ms: int = HOUR_MS
) -> DataFrame:
    """Number runs of equal ``value`` columns in each key's rows ordered by ``order``.

    ``order`` starts with the time column ``t`` (non-NULL); later columns break ties with
    NULL lowest.  A run starts at a key's first row and wherever any ``value`` column differs
    from the previous row's (NULL equal to NULL).  Adds ``segment`` (from 1) and
    ``segment_start`` (1 on the first row of a run).
    """
    r = rows.withColumn("_b", bucket_of(F.col(t), width_ms))
    sort_fields = []
    for i, c in enumerate(order):
        sort_fields += [F.col(c).isNotNull().alias(f"_n{i}"), F.col(c).alias(f"_k{i}")]
    last = F.max(F.struct(*sort_fields, *[F.col(v).alias(v) for v in value]))
    buckets = r.groupBy(key, "_b").agg(last.alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_b")
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(per_key)).drop("_last")
    r = r.join(buckets, [key, "_b"])
    in_bucket = Window.partitionBy(key, "_b").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    changed = None
    for v in value:
        prev_v = F.when(
            F.lag(F.lit(1)).over(in_bucket).isNull(), F.col(f"_prev_last.{v}")
        ).otherwise(F.lag(v).over(in_bucket))
        diff = ~prev_v.eqNullSafe(F.col(v))
        changed = diff if changed is None else (changed | diff)
    first_of_key = F.lag(F.lit(1)).over(in_bucket).isNull() & F.col("_prev_last").isNull()
    r = r.withColumn("segment_start", F.when(first_of_key | changed, 1).otherwise(0))
    r = r.withColumn(
        "_run", F.sum("segment_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )
    starts = r.groupBy(key, "_b").agg(F.sum("segment_start").alias("_bstarts"))
    starts = starts.withColumn(
        "_offset",
        F.coalesce(F.sum("_bstarts").over(per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_bstarts")
    r = r.join(starts, [key, "_b"])
    return r.withColumn("segment", (F.col("_offset") + F.col("_run")).cast("int")).drop(
        "_b", "_prev_last", "_run", "_offset"
    )


def next_segment_start(segments: DataFrame, key: str, segment: str, start: str, width_ms: int = HOUR_MS) -> DataFrame:
    """Add ``next_start``: the ``start`` of the key's next segment (NULL for the last one).

    ``segments`` has one row per (key, segment) with its start time; segments of a key are
    numbered in start order.  Neighbours are found inside (key, bucket of start) and, for a
    bucket's last segment, from the next bucket's summary.
    """
    s = segments.withColumn("_b", bucket_of(F.col(start), width_ms))
    per_key = Window.partitionBy(key).orderBy("_b")
    firsts = s.groupBy(key, "_b").agg(F.min(start).alias("_bmin"))
    firsts = firsts.withColumn("_next_bmin", F.lead("_bmin").over(per_key)).drop("_bmin")
    s = s.join(firsts, [key, "_b"])
    in_bucket = Window.partitionBy(key, "_b").orderBy(segment)
    nxt = F.coalesce(F.lead(start).over(in_bucket), F.col("_next_bmin"))
    return s.withColumn("next_start", nxt).drop("_b", "_next_bmin")
