"""Near-duplicate classes by consistent weighted sampling over TF-IDF word shingles.

1. Every text becomes a weighted set of word shingles.  Document frequencies are counted in a
   fixed number of hashed slots, so the table stays the same size for any corpus.
2. Improved consistent weighted sampling draws a signature: shingles are dealt to bins by their
   hash and each bin keeps its sample, so one draw per shingle fills the whole signature.
   Bins without shingles borrow from others.
3. Signatures are cut into bands.  Texts that share a band are put in the order of further
   samples, and each is compared with the next few.  This joins most copies at a cost in
   proportion to their number, and no bucket has to fit in one task.
4. Compared pairs are verified by their exact weighted Jaccard similarity; connected texts form
   a class.
5. Where a longer bucket still holds several classes, all its texts of different classes are
   compared, block by block, and classes with a similar pair are joined.

Term and inverse document frequency are damped (``IDF_SHARE``): a large group of copies makes its
own shingles common, and with the full range a small edit would then outweigh all that the
copies share.  A weighted similarity stays close to the plain one, so the threshold keeps its
meaning.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.llm.tables import read
from adfunnel.llm.words import chunks, counted_shingles, mix
from adfunnel.operators.components import component_labels
from adfunnel.sources.workspace import ensure_checkpoint_dir

SLOTS = 1 << 17
BANDS, ROWS = 20, 5
DEPTH = 6
REACH = 4
# The most texts and characters, on average, in each of the two blocks that a task compares.
BLOCK, BLOCK_CHARS = 512, 1 << 23
IDF_SHARE = 0.05


def document_frequencies(texts: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Texts per shingle slot (``SLOTS`` numbers, whatever the corpus), and the text count."""

    def count(batches):
        found, n = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for _, part in chunks(batch.column(0).to_pylist()):
                hashes, _, _ = counted_shingles(part, width)
                found += np.bincount((hashes % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
                n += len(part)
        slots = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(slots, -1)), pa.array(np.append(found[slots], n))], ["slot", "n"]
        )

    counts = texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    slots, n = table["slot"].to_numpy(), table["n"].to_numpy()
    frequencies = np.zeros(SLOTS, np.int64)
    frequencies[slots[slots >= 0]] = n[slots >= 0]
    return frequencies, int(n[slots < 0].sum())


def shingle_weights(frequencies: np.ndarray, n_texts: int) -> np.ndarray:
    """Damped inverse document frequency of each slot, from ``1 - IDF_SHARE`` to 1.

    Rare shingles that happen to share a slot would look common, so only what exceeds the
    usual load of a slot counts.
    """
    load = np.median(frequencies)
    excess = np.maximum(frequencies - load - 4 * math.sqrt(load + 1), 1)
    idf = np.log(max(n_texts, 2) / np.minimum(excess, max(n_texts, 1))) / math.log(max(n_texts, 2))
    return 1 - IDF_SHARE + IDF_SHARE * idf


def weighted_shingles(texts: list[str], width: int, weights: np.ndarray):
    hashes, of, counts = counted_shingles(texts, width)
    return hashes, of, (1 + IDF_SHARE * np.log(counts)) * weights[(hashes % np.uint64(SLOTS)).astype(np.int64)]


def _uniform(keys: np.ndarray, draw: int) -> np.ndarray:
    seed = np.uint64(draw * 0x632BE59BD9B4E019 % 2**64)
    return ((mix(keys + seed) >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def signatures(texts: list[str], width: int, weights: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` samples for each text; texts without words have zeros."""
    hashes, of, weight = weighted_shingles(texts, width, weights)
    out = np.zeros((len(texts), bins), np.uint32)
    if not len(hashes):
        return out
    # Consistent weighted sampling: r and c from Gamma(2, 1), a shift from U(0, 1).
    r = -np.log(_uniform(hashes, 1) * _uniform(hashes, 2))
    c = -np.log(_uniform(hashes, 3) * _uniform(hashes, 4))
    shift = _uniform(hashes, 5)
    level = np.floor(np.log(weight) / r + shift)
    rank = (c / np.exp(r * (level - shift + 1))).astype(np.float32).view(np.uint32)
    place = of.astype(np.uint64) * np.uint64(bins) + mix(hashes) % np.uint64(bins)
    least = np.sort(place << np.uint64(32) | rank.astype(np.uint64))
    places = (least >> np.uint64(32)).astype(np.int64)
    first = np.r_[True, places[1:] != places[:-1]]
    out.reshape(-1)[places[first]] = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    full = out != 0
    empty = full.any(axis=1)[:, None] & ~full
    filled, attempt = out.copy(), 0
    while empty.any():
        attempt += 1
        row, column = np.nonzero(empty)
        source = (mix(column.astype(np.uint64) * np.uint64(65537) + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        filled[row, column] = out[row, source]
        empty[row, column] = out[row, source] == 0
    return filled


def _signed(texts: DataFrame, width: int, weights) -> DataFrame:
    """digest, id, length and signature of every distinct text that has words."""
    bins = BANDS * ROWS

    def sign(batches):
        for batch in batches:
            for first, part in chunks(batch.column("text").to_pylist()):
                rows = signatures(part, width, weights.value, bins)
                has_words = rows.any(axis=1)
                held = batch.slice(first, len(part)).filter(pa.array(has_words))
                sizes = pc.cast(pc.utf8_length(held.column("text")), pa.int64())
                flat = pa.array(rows[has_words].reshape(-1).view(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [held.column("digest"), held.column("id"), sizes, pa.FixedSizeListArray.from_arrays(flat, bins).cast(pa.list_(pa.int32()))],
                    ["digest", "id", "chars", "signature"],
                )

    rows = texts.select("digest", "id", "text").mapInArrow(sign, "digest binary, id long, chars long, signature array<int>")
    return rows.groupBy("digest").agg(F.min("id").alias("id"), F.first("chars").alias("chars"), F.first("signature").alias("signature"))


def _neighbours(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of digests that stand close to each other within a band's bucket, and the
    (band, key, digest) of all texts that share a bucket."""
    from_band = lambda i: F.struct(
        i.cast("int").alias("band"),
        F.xxhash64(i, F.slice("signature", i * ROWS + 1, ROWS)).alias("key"),
        F.slice(F.concat("signature", "signature"), (i + 1) * ROWS + 1, DEPTH).alias("deep"),
    )
    rows = signed.select("digest", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), from_band)).alias("r"))
    order = ["band", "key", "deep", "digest"]
    rows = rows.select("r.*", "digest").repartitionByRange(*order).sortWithinPartitions(*order)

    def compare(batches):
        held, seen = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            if not seen:
                yield from edge(table.slice(0, REACH))
            known = held.num_rows if seen else 0
            table, seen = pa.concat_tables([held, table]).combine_chunks() if seen else table, True
            for step in range(1, REACH + 1):
                left, right = table.slice(max(0, known - step), max(0, table.num_rows - max(step, known))), table.slice(max(step, known))
                same = pc.and_(pc.equal(left["band"], right["band"]), pc.equal(left["key"], right["key"]))
                left, right = left.filter(same), right.filter(same)
                yield from left.append_column("other", right["digest"]).to_batches()
            held = table.slice(max(0, table.num_rows - REACH))
        if seen:
            yield from edge(held)

    def edge(table):
        return table.append_column("other", pa.nulls(table.num_rows, pa.binary())).to_batches()

    near = rows.mapInArrow(compare, "band int, key long, deep array<int>, digest binary, other binary").checkpoint()
    # The first and last rows of each partition meet here: a few rows per partition.
    edges = near.where("other is null").select(*order).distinct()
    line = Window.orderBy(*order)
    across = [
        edges.select("band", "key", "digest", F.lead(F.struct("band", "key", "digest"), k).over(line).alias("next"))
        .where("band = next.band and key = next.key")
        .select("digest", F.col("next.digest").alias("other"))
        for k in range(1, REACH + 1)
    ]
    pairs = near.where("other is not null").select("digest", "other")
    for more in across:
        pairs = pairs.unionByName(more)
    members = near.select("band", "key", F.explode(F.array("digest", "other")).alias("digest")).where("digest is not null").distinct()
    return pairs.select(F.least("digest", "other").alias("a"), F.greatest("digest", "other").alias("b")).distinct(), members


def _texts_of(members: DataFrame, texts: DataFrame, signed: DataFrame) -> DataFrame:
    """digest and text of the members, each once."""
    chosen = members.select("digest").distinct().join(signed.select("digest", F.col("id").alias("_id")), "digest")
    one_row = (texts["digest"] == chosen["digest"]) & texts["id"].eqNullSafe(chosen["_id"])
    return texts.join(chosen, one_row).select(texts["digest"], "text").groupBy("digest").agg(F.first("text").alias("text"))


def _verified(pairs: DataFrame, texts: DataFrame, signed: DataFrame, width: int, threshold: float, weights) -> DataFrame:
    """The pairs whose weighted Jaccard similarity reaches the threshold."""
    held = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("digest")), texts, signed)
    both = pairs.join(held.select(F.col("digest").alias("a"), F.col("text").alias("text_a")), "a").join(
        held.select(F.col("digest").alias("b"), F.col("text").alias("text_b")), "b"
    )

    def verify(batches):
        for batch in batches:
            ones, others = batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()
            keep = []
            for one, other in zip(ones, others, strict=True):
                keep.append(similarity(one, other, width, weights.value) >= threshold)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a binary, b binary")


def similarity(one: str, other: str, width: int, weights: np.ndarray) -> float:
    """Weighted Jaccard similarity: shared weight over joint weight."""
    hashes, of, weight = weighted_shingles([one, other], width, weights)
    cut = int(np.searchsorted(of, 1))
    _, left, right = np.intersect1d(hashes[:cut], hashes[cut:], assume_unique=True, return_indices=True)
    shared = np.minimum(weight[:cut][left], weight[cut:][right]).sum()
    joint = weight.sum() - shared
    return float(shared / joint) if joint else 1.0


def _blocks(members: DataFrame, signed: DataFrame, labels: DataFrame) -> DataFrame:
    """Where the texts of long buckets with several classes meet: digest, label, band, key, row, column, asks.

    Texts of a bucket's largest class need no comparison with each other.  The others ask, a
    row of blocks for each part of them, and all texts of the bucket answer, a column for each part.
    """
    known = signed.select("digest", "chars").join(labels.select(F.col("node").alias("digest"), "cluster"), "digest", "left")
    rows = members.join(known.select("digest", "chars", F.coalesce("cluster", "digest").alias("label")), "digest")
    classes = rows.groupBy("band", "key", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars"))
    buckets = classes.groupBy("band", "key").agg(
        F.sum("n").alias("n"), F.sum("chars").alias("all_chars"), F.max(F.struct("n", "label", "chars")).alias("most")
    )
    parts = lambda n, chars: F.ceil(F.greatest(n / BLOCK, chars / BLOCK_CHARS)).cast("int")
    buckets = buckets.where((F.col("n") > REACH + 1) & (F.col("n") > F.col("most.n"))).select(
        "band",
        "key",
        F.col("most.label").alias("largest"),
        parts(F.col("n") - F.col("most.n"), F.col("all_chars") - F.col("most.chars")).alias("n_rows"),
        parts(F.col("n"), F.col("all_chars")).alias("n_columns"),
    )
    part = lambda n: F.pmod(F.xxhash64("digest"), F.col(n)).cast("int")
    place = lambda row, column, asks: F.struct(row.alias("row"), column.alias("column"), F.lit(asks).alias("asks"))
    answers = F.transform(F.sequence(F.lit(0), F.col("n_rows") - 1), lambda i: place(i, part("n_columns"), False))
    asks = F.transform(F.sequence(F.lit(0), F.col("n_columns") - 1), lambda i: place(part("n_rows"), i, True))
    places = F.when(F.col("label") == F.col("largest"), answers).otherwise(F.concat(answers, asks))
    return rows.join(buckets, ["band", "key"]).select("digest", "label", "band", "key", F.explode(places).alias("at")).select("digest", "label", "band", "key", "at.*")


def joined_classes(asking: list[str], answering: list[str], labels: list, width: int, threshold: float, weights: np.ndarray) -> list[tuple]:
    """Pairs of labels that a similar pair of texts joins, without those that earlier pairs imply.

    ``labels`` has the classes of the asking texts and then of the answering ones; every text has words.
    """
    names, label = np.unique(np.array(labels, object), return_inverse=True)
    parts = [(first, weighted_shingles(part, width, weights)) for first, part in chunks(asking + answering)]
    hashes = np.concatenate([h for _, (h, _, _) in parts])
    of = np.concatenate([o + first for first, (_, o, _) in parts])
    weight = np.concatenate([w for _, (_, _, w) in parts])
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    starts = np.searchsorted(of, np.arange(len(labels) + 1))
    total = np.add.reduceat(weight, starts[:-1])
    n, cut = len(asking), starts[len(asking)]
    own, joined = np.zeros(len(vocabulary)), []
    for i in range(n):
        if (label[n:] == label[i]).all():
            continue
        span = slice(starts[i], starts[i + 1])
        own[codes[span]] = weight[span]
        shared = np.add.reduceat(np.minimum(own[codes[cut:]], weight[cut:]), starts[n:-1] - cut)
        own[codes[span]] = 0
        for j in n + np.flatnonzero(shared >= threshold * (total[i] + total[n:] - shared)):
            if label[j] != label[i]:
                joined.append((names[label[i]], names[label[j]]))
                label[label == label[j]] = label[i]
    return joined


def _joined(blocks: DataFrame, held: DataFrame, width: int, threshold: float, weights) -> DataFrame:
    """Pairs (a, b) of classes that hold a similar pair of texts in one of the blocks."""

    def compare(table):
        asks = table["asks"]
        asking, answering = table.filter(asks), table.filter(pc.invert(asks))
        found = []
        if asking.num_rows and answering.num_rows:
            labels = asking["label"].to_pylist() + answering["label"].to_pylist()
            found = joined_classes(asking["text"].to_pylist(), answering["text"].to_pylist(), labels, width, threshold, weights.value)
        return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})

    met = blocks.join(held, "digest").select("band", "key", "row", "column", "asks", "label", "text")
    return met.groupBy("band", "key", "row", "column").applyInArrow(compare, "a binary, b binary").distinct()


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """``docs`` with ``class_id``, the least id among texts linked by near-duplicate pairs.

    Returns (id, digest, class_id, class_digest), one row per input row.  Equal texts share a
    class.  Texts without words belong with equal texts only, and a null text is a class of
    its own.  The text with ``class_digest`` is the one that stands for its class.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text"),
        F.unhex(F.md5(F.col(text_column).cast("binary"))).alias("digest"),
    )
    weights = spark.sparkContext.broadcast(shingle_weights(*document_frequencies(texts.select("text"), width)))
    signed = _signed(texts.where("text is not null"), width, weights).checkpoint()
    pairs, members = _neighbours(signed)
    links = _verified(pairs, texts, signed, width, threshold, weights).checkpoint()
    ends = lambda edges: edges.select(F.explode(F.array("a", "b")).alias("node"))
    near = component_labels(ends(links), links).checkpoint()
    blocks = _blocks(members, signed, near).checkpoint()
    more = _joined(blocks, _texts_of(blocks, texts, signed), width, threshold, weights).checkpoint()
    # A text that had no class yet stands for itself among the joined classes.
    wider = component_labels(ends(more), more).select(F.col("node").alias("label"), F.col("cluster").alias("wider"))
    every = near.unionByName(ends(more).distinct().join(near, "node", "left_anti").withColumn("cluster", F.col("node")))
    labels = every.join(wider, every["cluster"] == wider["label"], "left").select("node", F.coalesce("wider", "cluster").alias("cluster"))
    labels = labels.join(signed.select(F.col("digest").alias("node"), "id"), "node")
    leaders = labels.groupBy("cluster").agg(F.min(F.struct(F.col("id").isNull(), "id", "node")).alias("leader"))
    linked = labels.join(leaders, "cluster").select(
        F.col("node").alias("digest"), F.col("leader.id").alias("class_id"), F.col("leader.node").alias("class_digest")
    )
    equal = texts.where("text is not null").groupBy("digest").agg(F.min("id").alias("least"))
    classes = equal.join(linked, "digest", "left").select(
        "digest", F.coalesce("class_id", "least").alias("class_id"), F.coalesce("class_digest", "digest").alias("class_digest")
    )
    return texts.select("id", "digest").join(classes, "digest", "left").select(
        F.col("id").alias(id_column), "digest", F.coalesce("class_id", "id").alias("class_id"), "class_digest"
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document: doc_id, class_id."""
    return near_duplicate_classes(read(spark, folder, "documents")).select("doc_id", "class_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, the one with the least id; nulls stay.

    Rows that repeat the same id and text count as copies, so one of them stays.
    """
    classes = near_duplicate_classes(docs)
    kept = (
        classes.where("digest = class_digest and doc_id <=> class_id")
        .groupBy("digest", "doc_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    keyed = docs.withColumn("_digest", F.unhex(F.md5(F.col("text").cast("binary"))))
    kept = kept.select(F.col("digest").alias("_digest"), F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    chosen = keyed.join(kept, (keyed["_digest"] == kept["_digest"]) & keyed["doc_id"].eqNullSafe(kept["_id"])).drop(kept["_digest"])
    once = chosen.where("_copies = 1").unionByName(chosen.where("_copies > 1").dropDuplicates(["_digest", "_id"]))
    return once.select(*docs.columns).unionByName(docs.where("text is null"))
