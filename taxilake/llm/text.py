"""Vectorised words and hashes over Arrow text columns.

All work runs on the UTF-8 bytes of many texts at once. Lower-casing touches A-Z
only, and words are maximal runs of bytes that a 256-entry table accepts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words are what white space (space, tab to carriage return) separates.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, *range(9, 14)]] = False

#: Words are ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end and the offsets between them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about ``limit`` bytes.

    Yields the first row, the bytes and the offsets of each run. A longer text
    makes a run by itself.
    """
    data, ends = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


@lru_cache(maxsize=4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (BASE, BASE_INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix: entry i covers the first i bytes."""
    total = np.zeros(len(data) + 1, np.uint64)
    up, _ = powers(1 << max(20, int(len(data)).bit_length()))
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], dtype=np.uint64, out=total[1:])
    return total


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``starts`` to ``ends``, whatever their position."""
    _, down = powers(1 << max(20, int(len(prefixes) - 1).bit_length()))
    return (prefixes[ends] - prefixes[starts]) * down[starts]


def words(data: np.ndarray, ends: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of each word of the lower-cased texts; no word crosses texts."""
    inside = table[data]
    if not inside.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    cut = np.zeros(len(data) + 1, bool)
    cut[ends] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | cut[1:-1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return starts, stops, mix(span_hashes(prefix_hashes(LOWER[data]), starts, stops))


def shingle_sets(data: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sets of the hashes of ``width`` consecutive words, text after text, and the offsets between them.

    A text of fewer words has one member, its whole sequence; one without words has none.
    Members are sorted and distinct, and hold 48 bits.
    """
    starts, _, hashes = words(data, ends, SPACED)
    bounds = np.searchsorted(starts, ends)
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = bounds[1:][owner] - np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    for step in range(width):
        there = np.flatnonzero(left > step)
        total[there] += mix(hashes[there + step] + np.uint64(step + 1))
    chosen = (left >= width) | (np.arange(len(hashes)) == bounds[:-1][owner])
    packed = np.empty(0, np.uint64)
    parts = []
    # 16 bits hold the text's place in the block, so each block sorts in one go.
    for block in range(0, len(counts), 1 << 16):
        here = np.flatnonzero(chosen & (owner >= block) & (owner < block + (1 << 16)))
        key = (owner[here] - block).astype(np.uint64) << np.uint64(48) | mix(total[here]) >> np.uint64(16)
        key = np.unique(key)
        parts.append((key & np.uint64((1 << 48) - 1), (key >> np.uint64(48)).astype(np.int64) + block))
    if parts:
        packed = np.concatenate([p[0] for p in parts])
        sizes = np.bincount(np.concatenate([p[1] for p in parts]), minlength=len(counts))
    else:
        sizes = np.zeros(len(counts), np.int64)
    return packed, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def add_column(docs: DataFrame, column: str, kind: T.DataType, compute: Callable) -> DataFrame:
    """Add ``column`` of Spark type ``kind``, computed from the column ``text`` in bounded slices.

    ``compute(data, ends)`` gets the bytes and offsets of a run of texts and
    returns one value per text. Other columns pass through unchanged; one that is
    called ``column`` already, in any case, is replaced.
    """
    names = [c for c in docs.columns if c.lower() != column.lower()]
    docs, text = docs.select(names), [c.lower() for c in names].index("text")
    out = T.StructType([*docs.schema.fields, T.StructField(column, kind)])

    def run(batches):
        for batch in batches:
            for first, data, ends in slices(batch.column(text)):
                part = batch.slice(first, len(ends) - 1)
                yield pa.RecordBatch.from_arrays([*part.columns, compute(data, ends)], names=[*names, column])
    return docs.mapInArrow(run, out)
