"""Document fingerprints that add up: a homomorphic multiset hash over paragraphs.

Each line of a text is hashed to a wide vector; a text's fingerprint is the sum of its lines'
vectors modulo 2^32 in each lane.  The order of lines doesn't matter, and a line can be added
to or taken from a fingerprint without the rest of the text.

The first lanes come from a cryptographic hash of the line and decide equality.  The others add
up random signs of the line's word shingles, so the angle between two fingerprints tells how much
of their texts is shared.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from adfunnel.llm.words import chunks, shingles_of, words_of

EXACT_LANES = 16
SIGN_LANES = 64
SHINGLE_WORDS = 3


def fingerprint_texts(texts: list[str | None]) -> np.ndarray:
    """One row of uint32 lanes for each text; null counts as empty."""
    out = np.zeros((len(texts), EXACT_LANES + SIGN_LANES), np.uint32)
    for first, part in chunks(texts):
        lines = [t.split("\n") for t in part]
        counts = np.array([len(x) for x in lines])
        flat = [line for x in lines for line in x]
        digests = b"".join(blake2b(line.encode("utf-8", "surrogatepass")).digest() for line in flat)
        exact = np.frombuffer(digests, "<u4").reshape(-1, EXACT_LANES)
        rows = out[first : first + len(part)]
        rows[:, :EXACT_LANES] = np.add.reduceat(exact, np.cumsum(counts) - counts, dtype=np.uint32)
        hashes, line = shingles_of(words_of(flat), SHINGLE_WORDS)
        if len(hashes):
            of = np.repeat(np.arange(len(part)), counts)[line]
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
            owners, start, sizes = np.unique(of, return_index=True, return_counts=True)
            ones = np.add.reduceat(bits, start, dtype=np.int64)
            rows[owners, EXACT_LANES:] = (2 * ones - sizes[:, None]).astype(np.uint32)
    return out


def _lanes(fingerprint: bytes) -> np.ndarray:
    return np.frombuffer(fingerprint, "<u4")


def insert(fingerprint: bytes, lines: bytes) -> bytes:
    """The fingerprint after adding lines whose own fingerprint is ``lines``."""
    return (_lanes(fingerprint) + _lanes(lines)).astype("<u4").tobytes()


def delete(fingerprint: bytes, lines: bytes) -> bytes:
    """The fingerprint after taking out lines whose own fingerprint is ``lines``."""
    return (_lanes(fingerprint) - _lanes(lines)).astype("<u4").tobytes()


def fingerprints(texts: DataFrame, keep: list[str], of: dict[str, str]) -> DataFrame:
    """Columns ``keep``, and a fingerprint for each text column: ``of`` maps new names to texts."""
    schema = StructType([*(texts.schema[c] for c in keep), *(StructField(name, BinaryType()) for name in of)])

    def sign(batches):
        for batch in batches:
            signed = [[row.astype("<u4").tobytes() for row in fingerprint_texts(batch.column(c).to_pylist())] for c in of.values()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *(pa.array(x, pa.binary()) for x in signed)], [*keep, *of])

    return texts.select(*dict.fromkeys([*keep, *of.values()])).mapInArrow(sign, schema)


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Estimated share of common text, from 0 to 1; exactly 1 for equal fingerprints."""
    return pd.Series([_likeness(a, b) for a, b in zip(one, other, strict=True)], dtype=float)


def _likeness(one: bytes, other: bytes) -> float:
    if one == other:
        return 1.0
    a, b = (_lanes(x)[EXACT_LANES:].view("<i4").astype(float) for x in (one, other))
    norm = np.sqrt((a @ a) * (b @ b))
    return float(np.clip(a @ b / norm, 0, 1)) if norm else 0.0
