"""Whole-column text work on UTF-8 bytes with NumPy.

Python functions that run inside Spark tasks get Arrow batches of documents.  They cut
each batch into chunks of about a megabyte and find and hash the words of a chunk with
a few array operations, so a task's memory follows the longest document, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

#: Byte to word class: 0 separates words, other classes are parts of words.
SPACE_CLASSES = np.ones(256, np.uint8)
SPACE_CLASSES[list(SPACES)] = 0

#: Byte to byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets into them) for runs of rows of about ``limit`` bytes.

    A null is an empty text.  A text over the limit is a chunk of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Words:
    """The words of a chunk: start and end byte, row, and 64-bit hash of each.

    A word is a longest run of bytes of one class other than 0 within a row.
    ``counts`` has the number of words of each row and ``first`` the index of its first.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = SPACE_CLASSES):
        kinds = classes[data]
        inside = kinds != 0
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = kinds[1:] != kinds[:-1]
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        begins = edges[:-1][inside[edges[:-1]]] if len(data) else edges[:0]
        self.starts = begins
        self.ends = edges[1:][inside[edges[:-1]]] if len(data) else begins
        self.first = np.searchsorted(begins, offsets)
        self.counts = np.diff(self.first)
        lengths = self.ends - begins
        self.hashes = np.empty(0, np.uint64)
        if len(begins):
            body = data[inside]
            heads = np.cumsum(lengths) - lengths
            powers = np.cumprod(np.full(int(lengths.max()), MULTIPLIER))
            place = np.arange(len(body)) - np.repeat(heads, lengths)
            self.hashes = mix(np.add.reduceat((body.astype(np.uint64) + np.uint64(1)) * powers[place], heads))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of every run of ``size`` words of one row."""
        n = len(self.starts) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * MULTIPLIER + self.hashes[i : i + n]
        row = np.repeat(np.arange(len(self.counts)), self.counts)
        whole = np.flatnonzero(row[:n] == row[size - 1 :])
        return whole, mix(total[whole])
