"""Vectorised word splitting and 64-bit hashing, shared by the text operators.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; the letters A-Z count as a-z.  Texts arrive as an
Arrow column and are hashed together as one byte array, so the cost is a few
array passes per batch, not a Python call per word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = b" \t\n\x0b\x0c\r"

_IS_WHITE = np.zeros(256, dtype=bool)
_IS_WHITE[list(WHITE)] = True
_IS_MARK = np.zeros(256, dtype=bool)
_IS_MARK[list(string.punctuation.encode())] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (the SplitMix64 output step)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def numbered_keys(n: int, salt: int) -> np.ndarray:
    """``n`` odd 64-bit multipliers; the same salt always gives the same sequence."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt)) | np.uint64(1)


_BYTE_KEYS = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_BYTE_KEYS[ord("A") : ord("Z") + 1] = _BYTE_KEYS[ord("a") : ord("z") + 1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, one white byte after each text, and the n+1 text starts.

    Null texts count as empty.
    """
    texts = [b"" if x is None else x for x in column.cast(pa.large_binary()).to_pylist()]
    joined = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    lengths = np.fromiter((len(x) + 1 for x in texts), dtype=np.int64, count=len(texts))
    return joined, np.concatenate(([0], np.cumsum(lengths)))


@dataclass
class Words:
    """The words of a batch of texts: hashes, byte spans, and where each text's words begin."""

    hashes: np.ndarray  # uint64, one per word, in text order
    starts: np.ndarray  # first byte of each word in ``data``
    ends: np.ndarray  # byte after the last one
    bounds: np.ndarray  # n+1 positions into ``hashes``, one slice per text
    data: np.ndarray  # the bytes themselves

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def split_words(column: pa.Array, trim: bool = False) -> Words:
    """Split and hash every word of a text column (null texts have no words).

    With ``trim``, ASCII punctuation at a word's edges doesn't count for its hash,
    and words of nothing else are left out; the spans keep it.
    """
    data, text_starts = text_bytes(column)
    if not len(column):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(1, dtype=np.int64), data)
    inside = np.concatenate(([False], ~_IS_WHITE[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    hashed = starts
    lengths = ends - starts
    if trim and len(starts):
        core = np.flatnonzero(inside[1:] & ~_IS_MARK[data])
        a, b = np.searchsorted(core, starts), np.searchsorted(core, ends)
        kept = a < b
        starts, ends, hashed = starts[kept], ends[kept], core[a[kept]]
        lengths = core[b[kept] - 1] + 1 - hashed
    if len(starts):
        letters = np.repeat(hashed - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        place = np.arange(len(letters)) - np.repeat(first, lengths)
        values = _BYTE_KEYS[data[letters]] * numbered_keys(int(lengths.max()), 1)[place]
        hashes = mix64(np.add.reduceat(values, first) + lengths.astype(np.uint64))
    else:
        hashes = np.zeros(0, dtype=np.uint64)
    return Words(hashes, starts, ends, np.searchsorted(starts, text_starts), data)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``max_bytes`` (a longer text comes alone).

    Keeps the working arrays small whatever the length of the texts; every row
    comes out once and whole.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        start = 0
        ends = np.cumsum(sizes)
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
