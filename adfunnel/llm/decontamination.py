"""Finding benchmark items that training texts contain, also edited or paraphrased.

Rare word n-grams of the items are seeds.  One scan of the texts cuts out the passages around
seeds, with a bitmap of fixed size as a first filter and an exact join after it.  Each distinct
passage is then aligned with the items whose seeds it holds by the Smith-Waterman algorithm
over words; the alignment's score as a share of the item's words is the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.tables import read
from adfunnel.llm.words import chunks, mix, shingles_of, words_of
from adfunnel.sources.workspace import ensure_checkpoint_dir

SEED_WORDS = 4
THRESHOLD = 0.5
COMMON_SHARE = 0.05
_BITS = np.uint64(1 << 24)


def _seeds(items: DataFrame, n: int) -> DataFrame:
    """item_id, seed, words: the n-grams of each item that few other items have.

    An n-gram is common when more than ``COMMON_SHARE`` of the items hold it; an item made of
    common n-grams keeps its rarest ones.  Items of fewer words than n have no seeds.
    """

    def cut(batches):
        for batch in batches:
            words = words_of([t or "" for t in batch.column(1).to_pylist()])
            counts = np.bincount(words.owner, minlength=batch.num_rows)
            seeds, of = shingles_of(words, n)
            long = counts[of] >= n
            seeds, of = seeds[long], of[long]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), pa.array(seeds.view(np.int64)), pa.array(counts[of])], ["item_id", "seed", "words"]
            )

    seeds = items.select("item_id", "text").mapInArrow(cut, "item_id long, seed long, words long").distinct()
    shares = seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("items"))
    counted = seeds.join(shares, "seed")
    rarest = counted.groupBy("item_id").agg(F.min("items").alias("rarest"))
    common = max(1.0, COMMON_SHARE * items.count())
    return counted.join(rarest, "item_id").where((F.col("items") <= common) | (F.col("items") == F.col("rarest"))).select("item_id", "seed", "words")


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """Two bits for each seed in a map of fixed size, filled by the tasks."""

    def fill(batches):
        bits = np.zeros(int(_BITS), bool)
        for batch in batches:
            for places in _places(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)):
                bits[places] = True
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(bits))], ["bit"])

    bits = np.zeros(int(_BITS), bool)
    bits[seeds.select("seed").mapInArrow(fill, "bit long").distinct().toArrow()["bit"].to_numpy()] = True
    return np.packbits(bits, bitorder="little")


def _places(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (seeds % _BITS).astype(np.int64), (mix(seeds) % _BITS).astype(np.int64)


def _passages(texts: DataFrame, bitmap, n: int, reach: int) -> DataFrame:
    """id, passage, seeds: parts of texts around possible seeds, ``reach`` words to either side.

    Overlapping parts are one passage, so their total length stays in proportion to the text.
    """
    has = lambda places: (bitmap.value[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1

    def cut(batches):
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = []
            for first, part in chunks(batch.column(1).to_pylist()):
                words = words_of(part)
                if len(words.hashes) < n:
                    continue
                seeds, at = _whole(words, n)
                one, other = _places(seeds)
                found = has(one)
                found[found] = has(other[found])
                seeds, at = seeds[found], at[found]
                if not len(at):
                    continue
                owner = words.owner[at]
                low = np.maximum(at - reach, np.searchsorted(words.owner, owner, "left"))
                high = np.minimum(at + n + reach, np.searchsorted(words.owner, owner, "right"))
                new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (low[1:] > np.maximum.accumulate(high)[:-1])])
                for a, b in zip(new, np.r_[new[1:], len(at)], strict=True):
                    passage = words.buffer[words.start[low[a]] : words.end[high[b - 1] - 1]].decode("utf-8", "replace")
                    rows.append((ids[first + owner[a]], passage, np.unique(seeds[a:b]).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.list_(pa.int64()))],
                ["id", "passage", "seeds"],
            )

    return texts.mapInArrow(cut, "id long, passage string, seeds array<long>")


def _whole(words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of texts with at least n words, and the place of their first word."""
    seeds, of = shingles_of(words, n)
    counts = np.bincount(words.owner)
    long = counts[of] >= n
    at = np.flatnonzero(words.owner[: len(words.owner) - n + 1] == words.owner[n - 1 :])
    return seeds[long], at


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score of two word sequences: 1 for a match, -1 for an edit or a gap."""
    steps = np.arange(1, len(passage) + 1)
    above, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        row = np.zeros(len(passage) + 1)
        row[1:] = np.maximum(np.maximum(above[:-1] + np.where(passage == word, 1, -1), above[1:] - 1), 0)
        row[1:] = np.maximum.accumulate(row[1:] + steps) - steps
        best, above = max(best, row.max()), row
    return best


def contaminated(texts: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of a text and a benchmark item that it contains: (id, item_id, similarity).

    ``similarity`` is the best alignment's score over the item's words, 1 for a literal copy
    and at least ``threshold``.  ``items`` has columns item_id and text.  Null and empty texts
    contain nothing; rows that share an id count as one text with all their passages.
    """
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    seeds = _seeds(items, SEED_WORDS).checkpoint()
    reach = seeds.agg(F.max("words")).first()[0] or 0
    bitmap = spark.sparkContext.broadcast(_bitmap(seeds))
    passages = _passages(texts.select(F.col(id_column).cast("long"), text_column), bitmap, SEED_WORDS, int(reach))
    passages = passages.withColumn("digest", F.unhex(F.md5(F.col("passage").cast("binary")))).checkpoint()
    distinct = passages.groupBy("digest").agg(F.first("passage").alias("passage"), F.first("seeds").alias("seeds"))
    pairs = distinct.select("digest", F.explode("seeds").alias("seed")).join(seeds, "seed").select("digest", "item_id").distinct()
    both = pairs.join(distinct.select("digest", "passage"), "digest").join(items, "item_id")

    def align(batches):
        for batch in batches:
            ones, others = batch.column("text").to_pylist(), batch.column("passage").to_pylist()
            scores = []
            for one, other in zip(ones, others, strict=True):
                item = words_of([one]).hashes
                scores.append(alignment(item, words_of([other]).hashes) / len(item))
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), batch.column("item_id"), pa.array(scores, pa.float64())], ["digest", "item_id", "similarity"]
            )

    scored = both.select("digest", "item_id", "passage", "text").mapInArrow(align, "digest binary, item_id long, similarity double")
    return (
        passages.select(F.col("id").alias(id_column), "digest")
        .join(scored.where(F.col("similarity") >= threshold), "digest")
        .groupBy(id_column, "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item: doc_id, item_id, similarity."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id has no contaminated text; rows with a null id stay."""
    return docs.join(contaminated(docs.where("doc_id is not null"), items).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
