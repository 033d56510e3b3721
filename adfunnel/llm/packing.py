"""Packing documents into training sequences of several permitted lengths.

Documents are taken from the longest to the shortest, each into the open sequence that it fits
best.  When it fits none, a new one opens in the length that costs least per token, looking
ahead at the documents still to place.  At the end each sequence shrinks to the smallest
permitted length that holds its contents.

Packing runs within each partition over windows of documents, so it needs no shuffle, and a
task holds the lengths of one window only.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.tables import read

CAPACITIES = (2048, 4096, 8192, 16384, 32768)
WINDOW = 50_000


def cost(capacity: int) -> float:
    """Relative cost of one training sequence: linear layers, and attention that grows with its square."""
    return capacity * (1 + capacity / 65536)


def pack_lengths(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of each length, and the final capacity of each bin.

    Lengths are between 1 and the largest capacity.  Equal lengths keep their order.
    """
    capacities = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    descending = [-lengths[i] for i in order]
    bins, offsets, used, opened = [0] * len(lengths), [0] * len(lengths), [], []
    rooms: list[tuple[int, int]] = []
    for rank, i in enumerate(order):
        size = lengths[i]
        fit = bisect_left(rooms, (size, -1))
        if fit < len(rooms):
            room, target = rooms.pop(fit)
        else:
            room = min((c for c in capacities if c >= size), key=lambda c: cost(c) / _filled(descending, rank, c))
            target = len(used)
            used.append(0)
            opened.append(room)
        bins[i], offsets[i] = target, used[target]
        used[target] += size
        if room > size:
            insort(rooms, (room - size, target))
    return bins, offsets, [next(c for c in capacities if c >= u) for u in used]


def _filled(descending: list[int], rank: int, capacity: int) -> int:
    """Tokens that a new sequence would hold if the next documents that fit went into it."""
    room = capacity
    while rank < len(descending) and room > 0:
        room += descending[rank]
        rank = max(rank + 1, bisect_left(descending, -room, rank + 1))
    return capacity - room


def pack(docs: DataFrame, length: F.Column, id_column: str = "doc_id", capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Place every document: (id, piece, start, tokens, sequence, capacity, position).

    ``length`` gives a document's tokens; null and less than 1 count as 1.  Longer documents
    than the largest capacity are cut into pieces of that size and a rest; ``start`` is the
    piece's first token within its document, ``position`` its place in the sequence.  A row
    that occurs twice is placed twice.
    """
    largest = max(capacities)

    def place(batches):
        following = TaskContext.get().partitionId() << 40  # the next free sequence number
        ids, lengths = [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            lengths += batch.column(1).to_pylist()
            if len(ids) >= WINDOW:
                rows, opened = packed(ids, lengths, following)
                yield rows
                ids, lengths, following = [], [], following + opened
        yield packed(ids, lengths, following)[0]

    def packed(ids, lengths, first):
        pieces = [(i, k, at, min(largest, n - at)) for i, n in zip(ids, lengths, strict=True) for k, at in enumerate(range(0, n, largest))]
        bins, offsets, sizes = pack_lengths([p[3] for p in pieces], capacities)
        columns = [*zip(*pieces, strict=True)] if pieces else [[]] * 4
        rows = [*columns, [first + b for b in bins], [sizes[b] for b in bins], offsets]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in rows], names), len(sizes)

    names = ["id", "piece", "start", "tokens", "sequence", "capacity", "position"]
    sized = docs.select(F.col(id_column).cast("long"), F.greatest(F.coalesce(length, F.lit(1)), F.lit(1)).cast("long"))
    return sized.mapInArrow(place, ", ".join(f"{n} long" for n in names)).withColumnRenamed("id", id_column)


def byte_tokens(text: str = "text") -> F.Column:
    """Tokens of a text for a byte-level model: its UTF-8 bytes and an end-of-text token."""
    return F.coalesce(F.octet_length(text), F.lit(0)) + 1


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences for a byte-level model."""
    return pack(read(spark, folder, "documents"), byte_tokens())
