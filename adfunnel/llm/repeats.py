"""Passages that repeat within a corpus, to the byte, and documents without them.

Every string of ``LEAST`` bytes has an anchor: of the runs of bytes inside it, the one with the
smallest hash.  Equal strings have equal anchors, so strings need to be compared only with those
of the same anchor.  Neighbouring strings mostly share theirs; together they form a stretch of
text.  Anchors that only one document has are dropped before any text moves.

The stretches of an anchor are compared through an enhanced suffix array: their suffixes in
order, with the lengths of the prefixes that neighbours share.  One scan with a stack visits
every interval of suffixes with a common prefix.  Where the bytes to the left differ, or the
stretch begins, the prefix can't be extended and is a maximal repeat of the stretches, given
with all of its occurrences.  A repeat that is longer than a stretch comes as overlapping ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.tables import read
from adfunnel.llm.words import mix
from adfunnel.sources.workspace import stored

LEAST = 50
# Lengths of anchors.  An anchor with too many different stretches is split by longer ones; the
# last are the strings themselves, so their stretches are all alike.
ANCHORS = (24, 37, LEAST)
CROWD = 100_000
STRETCH = 64  # most strings in a stretch
CHUNK = 1 << 17  # bytes hashed at once, few enough for a processor's cache
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _pieces(owners: Sequence[int], texts: Sequence[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Groups of (owner, offset, bytes) of about ``CHUNK`` bytes.  Longer texts are cut with an overlap that keeps every string whole."""
    held, size = [], 0
    for owner, text in zip(owners, texts, strict=True):
        for at in range(0, max(len(text) - LEAST + 1, 0), CHUNK):
            piece = text[at : at + CHUNK + LEAST - 1]
            held.append((owner, at, piece))
            size += len(piece)
            if size >= CHUNK:
                yield held
                held, size = [], 0
    if held:
        yield held


def stretches(pieces: list[bytes], anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same anchor: its hash, the piece, the first byte in it, and the number of strings."""
    sizes = np.array([len(p) for p in pieces])
    raw = np.frombuffer(b"".join(pieces) + bytes(LEAST), np.uint8).astype(np.uint64)
    hashes, width = mix(raw + np.uint64(1)), 1
    while width * 2 <= anchor:
        hashes = hashes[:-width] * _FACTOR + hashes[width:]
        hashes, width = hashes ^ (hashes >> np.uint64(29)), width * 2
    rest = anchor - width
    hashes = mix(hashes[: len(hashes) - rest] * _FACTOR + hashes[rest:])
    spread, reach = LEAST - anchor + 1, 1
    while reach * 2 <= spread:
        hashes, reach = np.minimum(hashes[:-reach], hashes[reach:]), reach * 2
    rest = spread - reach
    hashes = np.minimum(hashes[: len(hashes) - rest], hashes[rest:])
    strings = sizes - LEAST + 1
    begins = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(pieces)), strings)
    at = np.arange(len(piece)) - np.repeat(np.cumsum(strings) - strings, strings)
    keys = hashes[begins[piece] + at]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (piece[1:] != piece[:-1])]
    starts = np.flatnonzero(new)
    since = np.arange(len(keys)) - np.repeat(starts, np.diff(np.r_[starts, len(keys)]))
    starts = np.flatnonzero(since % STRETCH == 0)
    return keys[starts], piece[starts], at[starts], np.diff(np.r_[starts, len(keys)])


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.to_pylist()]


def _anchors(batches):
    """(key, doc) for every anchor of every document."""
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for group in _pieces(range(len(docs)), _texts(batch.column(1))):
            keys, piece, _, _ = stretches([p for _, _, p in group], ANCHORS[0])
            owner = docs[np.array([o for o, _, _ in group])][piece]
            order = np.lexsort((owner, keys))
            keys, owner = keys[order], owner[order]
            new = np.r_[True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64)), pa.array(owner[new])], ["key", "doc"])


def _short(keys: np.ndarray) -> np.ndarray:
    """Half of each hash: enough to tell one document's anchors apart, or to bring equal ones together."""
    return (keys.view(np.uint64) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _shared(batches):
    """From rows sorted by key: those whose key occurs again, with half of the key."""
    keys, docs, told = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in batches:
        keys, docs = np.r_[keys, batch.column(0).to_numpy()], np.r_[docs, batch.column(1).to_numpy()]
        if not len(keys):
            continue
        same = keys[1:] == keys[:-1]
        shared = np.r_[same, False] | np.r_[told, same]
        ready = np.flatnonzero(shared[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(_short(keys[ready])), pa.array(docs[ready])], ["key", "doc"])
        keys, docs, told = keys[-1:], docs[-1:], bool(shared[-1])
    if told:
        yield pa.RecordBatch.from_arrays([pa.array(_short(keys)), pa.array(docs)], ["key", "doc"])


def _owned(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """One number for each pair of a halved key and its document."""
    return mix(keys.view(np.uint32).astype(np.uint64) + owner.astype(np.uint64) * _FACTOR)


STRETCH_SCHEMA = "key int, text binary, doc long, start int"


def _stretch_batch(group, keys, piece, at, strings, docs) -> pa.RecordBatch:
    pieces = [p for _, _, p in group]
    texts = [pieces[p][a : a + n + LEAST - 1] for p, a, n in zip(piece.tolist(), at.tolist(), strings.tolist(), strict=True)]
    owner = np.array([o for o, _, _ in group])[piece]
    start = np.array([offset for _, offset, _ in group])[piece] + at
    columns = [pa.array(_short(keys)), pa.array(texts, pa.binary()), pa.array(docs[owner]), pa.array(start.astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, ["key", "text", "doc", "start"])


def _shared_stretches(batches):
    """The stretches of each document whose anchors it shares with others."""
    for batch in batches:
        docs, lists = batch.column(0).to_numpy(), batch.column(2)
        owner = np.repeat(np.arange(len(docs)), np.diff(lists.offsets.to_numpy()))
        wanted = np.sort(_owned(lists.flatten().to_numpy(), owner))
        for group in _pieces(range(len(docs)), _texts(batch.column(1))):
            keys, piece, at, strings = stretches([p for _, _, p in group], ANCHORS[0])
            owner = np.array([o for o, _, _ in group])[piece]
            own = _owned(_short(keys), owner)
            held = wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)] == own
            yield _stretch_batch(group, keys[held], piece[held], at[held], strings[held], docs)


def _split(anchor: int):
    """Stretches of a crowded anchor, cut up by a longer one."""

    def split(batches):
        for batch in batches:
            docs, offsets = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for group in _pieces(range(len(docs)), _texts(batch.column(0))):
                moved = [(o, at + int(offsets[o]), p) for o, at, p in group]
                yield _stretch_batch(moved, *stretches([p for _, _, p in group], anchor), docs)

    return split


def common_prefixes(suffixes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of suffixes, given as rows of bytes padded with zeros, and the prefix each shares with the one before it."""
    width = suffixes.shape[1]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    ordered, lengths = suffixes[order], lengths[order]
    differ = np.c_[ordered[1:] != ordered[:-1], np.ones(max(len(order) - 1, 0), bool)]
    return order, np.r_[0, np.minimum(differ.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))]


def maximal_repeats(shared: Sequence[int], left: Sequence[int], least: int = LEAST) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of each interval of suffixes whose common prefix is a maximal repeat.

    ``shared`` is the prefix that each suffix shares with the one before it.  ``left`` is the
    byte to its left, or -1 where anything may stand there.
    """
    # Open intervals: length, first suffix, and the byte left of all their suffixes (-1: they differ).
    stack: list[list[int]] = []
    for i in range(1, len(shared) + 1):
        length = shared[i] if i < len(shared) and shared[i] >= least else 0
        first, byte = i - 1, left[i - 1]
        while stack and stack[-1][0] > length:
            size, first, others = stack.pop()
            byte = byte if byte == others else -1
            if byte == -1:
                yield size, first, i - 1
        if stack and stack[-1][0] == length:
            stack[-1][2] = byte if byte == stack[-1][2] else -1
        elif length:
            stack.append([length, first, byte])


def repeats_of(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The maximal repeats of the stretches: length and number of occurrences, then text and first byte of each occurrence."""
    none = np.zeros(0, np.int64)
    if len(texts) < 2:
        return none, none, none, none
    sizes = np.array([len(t) for t in texts])
    raw = np.frombuffer(b"".join(texts) + bytes(STRETCH + LEAST), np.uint8)
    strings = sizes - LEAST + 1
    text = np.repeat(np.arange(len(texts)), strings)
    at = np.arange(len(text)) - np.repeat(np.cumsum(strings) - strings, strings)
    position = (np.cumsum(sizes) - sizes)[text] + at
    # Only strings that occur twice can begin a repeat, and only where what stands left of them differs.
    hashes, width = mix(raw.astype(np.uint64) + np.uint64(1)), 1
    while width * 2 <= LEAST:
        hashes = hashes[:-width] * _FACTOR + hashes[width:]
        hashes, width = hashes ^ (hashes >> np.uint64(29)), width * 2
    hashes = mix(hashes[position] * _FACTOR + hashes[position + LEAST - width])
    order = np.argsort(hashes, kind="stable")
    hashes, position, text, at = hashes[order], position[order], text[order], at[order]
    left = np.where(at == 0, -1, raw[position - 1].astype(np.int64))
    groups = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    sizes_of = np.diff(np.r_[groups, len(hashes)])
    low, high = np.minimum.reduceat(left, groups), np.maximum.reduceat(left, groups)
    held = np.repeat((sizes_of > 1) & ((low != high) | (low == -1)), sizes_of)
    if not held.any():
        return none, none, none, none
    position, text, at, left = position[held], text[held], at[held], left[held]
    lengths = sizes[text] - at
    suffixes = np.where(np.arange(lengths.max()) < lengths[:, None], raw[position[:, None] + np.arange(lengths.max())], 0).astype(np.uint8)
    order, shared = common_prefixes(suffixes, lengths)
    text, at = text[order], at[order]
    length, first, last = np.array([*maximal_repeats(shared.tolist(), left[order].tolist())]).T
    sizes = last - first + 1
    members = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
    return length, sizes, text[members], at[members]


FOUND_SCHEMA = "first_doc long, first_start int, doc long, start int, length int, text binary"
FOUND = ["first_doc", "first_start", "doc", "start", "length", "text"]


def _found(first_doc, first_start, doc, start, length, text=None) -> pa.RecordBatch:
    columns = [pa.array(np.asarray(c)) for c in (first_doc, np.int32(first_start), doc, np.int32(start), np.int32(length))]
    return pa.RecordBatch.from_arrays([*columns, pa.array(text or [None] * len(columns[0]), pa.binary())], FOUND)


def _changes(texts: list[bytes]) -> np.ndarray:
    """Whether each text differs from the one before it."""
    return np.array([True, *[a != b for a, b in zip(texts[1:], texts[:-1], strict=True)]][: len(texts)], bool)


def _compared(texts: list[bytes], docs: np.ndarray, starts: np.ndarray, longest: bool) -> Iterator[pa.RecordBatch]:
    """The maximal repeats of different stretches: each occurrence beside the first one.

    Equal stretches stand together and belong to one document; they are compared once.
    """
    begins = np.flatnonzero(_changes(texts))
    length, sizes, text, at = repeats_of([texts[i] for i in begins])
    if not len(length):
        return
    doc, start, length = docs[begins][text], starts[begins][text] + at, np.repeat(length, sizes)
    group = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((start, doc, group))
    first = np.repeat(order[np.cumsum(sizes) - sizes], sizes)
    rows = np.arange(len(doc)) != first
    if longest:
        rows &= doc > doc[first]
        order = np.lexsort((length, rows, start, doc))
        last = np.r_[(doc[order][1:] != doc[order][:-1]) | (start[order][1:] != start[order][:-1]), True]
        rows &= np.isin(np.arange(len(doc)), order[last])
    rows = np.flatnonzero(rows)
    equal = np.diff(np.r_[begins, len(texts)])[text[rows]]
    each = np.repeat(rows, equal)
    copy = np.arange(len(each)) - np.repeat(np.cumsum(equal) - equal, equal)
    yield _found(doc[first][each], start[first][each], doc[each], starts[begins[text[each]] + copy] + at[each], length[each])


def _scan(crowd: int, longest: bool):
    """Repeats among stretches that come sorted by key, text, document and place.

    Stretches that equal one of an earlier document repeat as a whole; only the others are
    compared.  A key's different stretches are held together, up to ``crowd``; beyond that they
    are returned as they are, in ``text``.
    """

    def scan(batches):
        keys, texts, docs, starts = np.zeros(0, np.int32), [], np.zeros(0, np.int64), np.zeros(0, np.int32)
        crowded = None
        for batch in batches:
            seen = len(keys)
            keys = np.r_[keys, batch.column(0).to_numpy()]
            texts = texts + batch.column(1).to_pylist()
            docs, starts = np.r_[docs, batch.column(2).to_numpy()], np.r_[starts, batch.column(3).to_numpy()]
            if not len(keys):
                continue
            new = _changes(texts)
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            later = docs > docs[first]
            again = np.flatnonzero(later if longest else ~new)
            again = again[again >= seen]
            if len(again):
                yield _found(docs[first[again]], starts[first[again]], docs[again], starts[again], [len(texts[i]) for i in again])
            kept = np.flatnonzero(~later)
            keys, texts, docs, starts, new = keys[kept], [texts[i] for i in kept], docs[kept], starts[kept], new[kept]
            ready = int(np.searchsorted(keys, keys[-1]))
            if crowded is not None:
                # The first row only tells whether the next one equals it; it has been returned.
                over = int(np.searchsorted(keys, crowded, side="right"))
                yield from _returned(texts[1:over], docs[1:over], starts[1:over])
                if over == len(keys):
                    keys, texts, docs, starts = keys[-1:], texts[-1:], docs[-1:], starts[-1:]
                    continue
                keys, texts, docs, starts, new, ready, crowded = keys[over:], texts[over:], docs[over:], starts[over:], new[over:], ready - over, None
            yield from _compared(texts[:ready], docs[:ready], starts[:ready], longest)
            keys, texts, docs, starts = keys[ready:], texts[ready:], docs[ready:], starts[ready:]
            if new[ready:].sum() > crowd:
                yield from _returned(texts, docs, starts)
                keys, texts, docs, starts, crowded = keys[-1:], texts[-1:], docs[-1:], starts[-1:], keys[-1]
        if crowded is None:
            yield from _compared(texts, docs, starts, longest)

    return scan


def _returned(texts, docs, starts) -> Iterator[pa.RecordBatch]:
    if texts:
        yield _found(docs, starts, docs, starts, [len(t) for t in texts], texts)


def repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", crowd: int = CROWD, longest: bool = False
) -> list[DataFrame]:
    """Every passage of ``LEAST`` bytes or more that occurs in several documents, with all its occurrences.

    Each row has an occurrence (``doc``, ``start``, ``length``, in UTF-8 bytes) and the passage's
    first one (``first_doc``, ``first_start``), by document id and place.  Stretches that are
    equal as a whole are one passage; in others, those of the first document stand for all.  Ids are
    whole numbers; rows with the same one count as one document, those without are left out.  The
    rows come in several tables: one, and more where anchors are crowded.

    With ``longest``, of the passages that begin at the same place only the longest one that an
    earlier document has is returned.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("binary").alias("text"))
    anchors = texts.mapInArrow(_anchors, "key long, doc long").repartition("key").sortWithinPartitions("key")
    shared = stored(anchors.mapInArrow(_shared, "key int, doc long").groupBy("doc").agg(F.collect_list("key").alias("keys")), "anchors")
    rows = texts.join(shared, "doc").select("doc", "text", "keys").mapInArrow(_shared_stretches, STRETCH_SCHEMA)
    tables = []
    for anchor in [*ANCHORS[1:], None]:
        ordered = rows.repartition("key").sortWithinPartitions("key", "text", "doc", "start")
        found = stored(ordered.mapInArrow(_scan(crowd, longest), FOUND_SCHEMA), "repeats")
        tables.append(found.where("text is null").drop("text"))
        crowded = found.where("text is not null").select("text", "doc", "start")
        if anchor is None or crowded.isEmpty():
            return tables
        rows = crowded.mapInArrow(_split(anchor), STRETCH_SCHEMA)
    return tables


def cut(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """``text`` without the given spans, and the number of separate runs taken out."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > ends[:-1]]
    starts, ends = starts[new], ends[np.r_[np.flatnonzero(new)[1:] - 1, len(ends) - 1]]
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)), len(starts)


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", crowd: int = CROWD) -> DataFrame:
    """Every document's text in UTF-8 without the passages that a document with a smaller id has too.

    Columns: the id, ``n_bytes`` before, ``kept`` (the rest), ``n_spans`` (separate runs taken
    out).  Passages are judged on the texts as they came.  Null texts count as empty; rows
    without an id stay whole.
    """
    tables = repeated_passages(docs, id_column, text_column, crowd, longest=True)
    spans = [t.where("doc > first_doc").select("doc", F.struct("start", (F.col("start") + F.col("length")).alias("end")).alias("span")) for t in tables]
    for more in spans[1:]:
        spans[0] = spans[0].union(more)
    spans = spans[0].groupBy("doc").agg(F.collect_list("span").alias("spans"))
    texts = docs.select(F.col(id_column).alias("_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("_text"))

    def remove(batches):
        for batch in batches:
            whole, lists = batch.column(1).to_pylist(), batch.column(2)
            at, flat = lists.offsets.to_numpy(), lists.flatten()
            first = at[0] if len(at) else 0
            starts, ends = flat.field(0).to_numpy(), flat.field(1).to_numpy()
            parts = [cut(t, starts[a - first : b - first], ends[a - first : b - first]) if b > a else (t, 0) for t, a, b in zip(whole, at, at[1:])]
            columns = [batch.column(0), pa.array([len(t) for t in whole], pa.int64()), pa.array([p[0] for p in parts], pa.binary()), pa.array([p[1] for p in parts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "n_bytes", "kept", "n_spans"])

    joined = texts.join(spans, texts["_id"] == spans["doc"], "left").select("_id", "_text", F.coalesce("spans", F.array()).alias("spans"))
    return joined.mapInArrow(remove, f"`{id_column}` {texts.schema['_id'].dataType.simpleString()}, n_bytes long, kept binary, n_spans long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones: sizes and a digest."""
    rest = without_repeats(read(spark, folder, "documents"))
    return rest.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
