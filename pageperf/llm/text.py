"""Arrow helpers shared by the text operators: views on UTF-8 bytes and hashes of byte spans.

Tasks work on the bytes of many texts at once.  A batch is first cut into
slices of bounded size, so memory does not depend on how long texts are,
except that one text is always held whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20

# Odd multiplier of the rolling hash; all arithmetic is modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240805).integers(1, 2**63, 256, dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def with_fields(schema: StructType, more: str) -> StructType:
    """``schema`` followed by the fields that ``more`` declares (``name type, ...``)."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])


def utf8_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a string column, and the offset of each text
    (one more than there are texts).  NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    if len(column) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts together stay under ``limit`` bytes, or hold one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, total = 0, 0
        for i, size in enumerate(sizes):
            if i > start and total + size > limit:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += int(size)
        if start < len(sizes):
            yield batch.slice(start)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class SpanHasher:
    """Hashes of any spans ``[start, end)`` of an array of bytes or 64-bit hashes, from one pass over it."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_BYTE_CODES[data] if data.dtype == np.uint8 else data) * _powers(_BASE, n), out=self._sums[1:])
        self._inverse = _powers(pow(_BASE, -1, 2**64), n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts begin and end; they end at ASCII white space."""
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~space & (np.concatenate([[True], space[:-1]]) | edge[:-1]))
    return starts, np.flatnonzero(~space & (np.concatenate([space[1:], [True]]) | edge[1:])) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words; A-Z count as a-z."""
    return SpanHasher(_LOWER[data])(starts, ends)


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and where each text's words
    begin.  Words end at ASCII white space; A-Z count as a-z."""
    data, offsets = utf8_view(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_spans(data, offsets)
    return word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes that start at each position (``len(data) - size + 1`` values)."""
    count = len(data) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    block, width, power = _BYTE_CODES[data], 1, _BASE
    out, done, rest = np.zeros(count, np.uint64), 0, size
    while rest:
        if rest & 1:
            out = out * np.uint64(power) + block[done: done + count]
            done += width
        rest >>= 1
        if rest:
            block = block[:-width] * np.uint64(power) + block[width:]
            width, power = width * 2, power * power % 2**64
    return mix(out)
