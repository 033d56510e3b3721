"""Token counts for the sections of documents, from encoding each document once.

Encoding sections on their own gives other tokens at their edges than the model will see.
Here the whole text is encoded; token spans are then joined to section spans.  A token that
crosses a boundary belongs to the section that holds most of its bytes, the earlier one if equal.
"""

from __future__ import annotations

import os
from base64 import b64decode

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.tables import read

# How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a byte-level vocabulary: a line each, in base64."""
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}


def attribute(tokens: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """Tokens per section, given the byte lengths of both, in order and of equal sum."""
    token_ends, ends = np.cumsum(tokens), np.cumsum(sections)
    first = np.searchsorted(ends, token_ends - tokens, side="right")
    last = np.searchsorted(ends, token_ends - 1, side="right")
    for i in np.flatnonzero(first != last):
        a, b = first[i], last[i] + 1
        inside = np.minimum(ends[a:b], token_ends[i]) - np.maximum(ends[a:b] - sections[a:b], token_ends[i] - tokens[i])
        first[i] = a + np.argmax(inside)
    return np.bincount(first, minlength=len(sections))


def section_tokens(docs: DataFrame, ranks: dict[bytes, int], sections: F.Column, id_column: str = "doc_id") -> DataFrame:
    """(id, section, n_bytes, tokens) for each element of ``sections``, an array of strings.

    A document is its sections put together.  The tokens of its sections add up to those of the document.
    A null array has no rows; null and empty sections have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches):
        encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        lengths = np.zeros(max(shared.value.values()) + 1, np.int64)
        for token, rank in shared.value.items():
            lengths[rank] = len(token)
        for batch in batches:
            ids, numbers, sizes, counts = [], [], [], []
            for i, (doc, parts) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                parts = [p or "" for p in parts or []]
                if not parts:
                    continue
                tokens = lengths[encoding.encode_to_numpy("".join(parts), disallowed_special=())]
                size = np.array([len(p.encode()) for p in parts])
                ids += [doc] * len(parts)
                numbers.append(np.arange(len(parts)))
                sizes.append(size)
                counts.append(attribute(tokens, size))
            join = lambda x: pa.array(np.concatenate(x) if x else [], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), join(numbers), join(sizes), join(counts)], names)

    names = ["id", "section", "n_bytes", "tokens"]
    rows = docs.select(F.col(id_column).cast("long"), sections)
    return rows.mapInArrow(count, ", ".join(f"{n} long" for n in names)).withColumnRenamed("id", id_column)


def lines(text: str = "text") -> F.Column:
    """A text's lines, each with its line break."""
    return F.split(F.coalesce(text, F.lit("")), r"(?<=\n)")


def line_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every line of every document: doc_id, section, n_bytes, tokens."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return section_tokens(read(spark, folder, "documents"), load_ranks(path), lines())
