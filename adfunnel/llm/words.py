"""Hashing the words and word shingles of many texts at once with numpy.

A word is a run of ASCII letters and digits and of characters outside ASCII, in lower case.
Texts are handled in chunks of bounded size, so memory does not grow with a batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

CHUNK_CHARS = 1 << 17
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit keys so that every bit of the result depends on every bit of the key."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random value for each byte at each of 64 places of a word; longer words start over.
_CODES = mix(np.arange(1, 64 * 256 + 1, dtype=np.uint64) * _FACTOR)
_IN_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


class Words(NamedTuple):
    """Words in text order: hash, index of their text, and byte span in ``buffer``."""

    hashes: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    buffer: bytes


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Split texts into lists of about ``CHUNK_CHARS`` characters, each with its first index."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1])
        if size >= CHUNK_CHARS:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def words_of(texts: Sequence[str]) -> Words:
    encoded = [t.lower().encode("utf-8", "replace") for t in texts]
    buffer = b"\n" + b"\n".join(encoded) + b"\n"
    raw = np.frombuffer(buffer, np.uint8)
    inside = _IN_WORD[raw]
    turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = turns[0::2], turns[1::2]
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none, buffer)
    at = np.flatnonzero(inside)
    lengths = end - start
    place = (at - np.repeat(start, lengths)) & 63
    sums = np.add.reduceat(_CODES[place * 256 + raw[at]], np.cumsum(lengths) - lengths)
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    owner = np.searchsorted(text_ends, start - 1, side="right")
    return Words(mix(sums), owner, start, end, buffer)


def shingles_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every run of ``width`` words of a text.

    A text of fewer words has one shingle, made of all of them; a text without words has none.
    """
    hashes, owner = words.hashes, words.owner
    n = len(hashes) - width + 1
    if n > 0:
        joined = np.zeros(n, np.uint64)
        for k in range(width):
            joined = joined * _FACTOR + hashes[k : k + n]
        whole = owner[:n] == owner[width - 1 :]
        joined, of = joined[whole], owner[:n][whole]
    else:
        joined, of = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    texts, first, counts = np.unique(owner, return_index=True, return_counts=True)
    short = counts < width
    if short.any():
        extra = []
        for i, c in zip(first[short], counts[short], strict=True):
            h = np.zeros(1, np.uint64)
            for word in hashes[i : i + c]:
                h = h * _FACTOR + word
            extra.append(h[0])
        joined, of = np.append(joined, np.array(extra, np.uint64)), np.append(of, texts[short])
        order = np.argsort(of, kind="stable")
        joined, of = joined[order], of[order]
    return mix(joined), of


def counted_shingles(texts: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash, text index (ascending) and number of occurrences."""
    hashes, of = shingles_of(words_of(texts), width)
    if not len(hashes):
        return hashes, of, np.zeros(0, np.int64)
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])])
    return hashes[new], of[new], np.diff(np.r_[new, len(hashes)])
