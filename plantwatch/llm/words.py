"""Words of many texts at once, as flat numpy arrays.

The Python-side operators all start from the same step: cut every text into
words and give each word a 64-bit hash.  Doing that with Python strings costs
an object per word; here the UTF-8 bytes of a whole Arrow batch are handled as
one array.  White space is ASCII (space and ``\\t`` to ``\\r``), so bytes are
enough to find word ends, and lower-casing touches A to Z only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text is a slice of its own.
SLICE_BYTES = 1 << 21
_BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words in text order: ``doc`` is the row of each word's text in the slice."""

    doc: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the n+1 offsets of its texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of ``column``, whole texts only."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans ascend and do not overlap."""
    out = np.empty(len(start), np.uint64)
    first = 0
    while first < len(start):
        lo = start[first]
        last = max(first + 1, int(np.searchsorted(end, lo + _BLOCK, "right")))
        hi = end[last - 1]
        power = np.full(hi - lo + 1, _BASE)
        power[0] = 1
        np.multiply.accumulate(power, out=power)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_LETTERS[data[lo:hi]] * power[:-1], out=sums[1:])
        s, e = start[first:last] - lo, end[first:last] - lo
        out[first:last] = (sums[e] - sums[s]) * power[hi - lo - s]
        # the factor moves every span to the same power of the base, which depends on the block
        out[first:last] *= _inverse_power(int(hi - lo))
        first = last
    return mix(out ^ (end - start).astype(np.uint64))


def _inverse_power(n: int) -> np.uint64:
    return np.uint64(pow(pow(int(_BASE), -1, 1 << 64), n, 1 << 64))


def words_of(texts: pa.Array, lower: bool = True) -> Words:
    """The words of every text, runs of characters other than ASCII white space."""
    data, at = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, np.zeros(0, np.uint64), none, none)
    if lower:
        data = _LOWER[data]
    letter = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    before = np.concatenate(([False], letter[:-1]))
    after = np.concatenate((letter[1:], [False]))
    start = np.flatnonzero(letter & (~before | cut[:-1]))
    end = np.flatnonzero(letter & (~after | cut[1:])) + 1
    doc = np.searchsorted(at, start, "right") - 1
    return Words(doc, span_hashes(data, start, end), start, end)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles per text, as (row, hash) sorted by both.

    A text with fewer words has its whole word sequence as its one shingle.
    """
    doc, h = words.doc, words.hash
    n = len(doc)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    count = np.bincount(doc)
    first = np.cumsum(count) - count
    place = np.arange(n) - first[doc]
    whole = (place == 0) & (count[doc] < size)
    keep = np.flatnonzero((place + size <= count[doc]) | whole)
    out = np.zeros(len(keep), np.uint64)
    for k in range(size):
        there = place[keep] + k < count[doc[keep]]
        out = mix(out + np.where(there, h[np.minimum(keep + k, n - 1)], np.uint64(k + 1)))
    rows = doc[keep]
    order = np.lexsort((out, rows))
    rows, out = rows[order], out[order]
    new = np.concatenate(([True], (rows[1:] != rows[:-1]) | (out[1:] != out[:-1])))
    return rows[new], out[new]


def members(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All members of the ranges ``first .. first + size``, one range after another, and each one's range."""
    which = np.repeat(np.arange(len(size)), size)
    return np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size) + first[which], which
