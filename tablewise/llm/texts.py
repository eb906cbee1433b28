"""Words, lines and rolling hashes of many texts at once.

A batch of texts is one buffer of UTF-8 bytes with offsets, as Arrow keeps
it.  All functions here work on that buffer with NumPy, so a task spends no
Python step per word or byte.

A word is a maximal run of bytes other than ASCII white space (space and
0x09 to 0x0D).  Hashes are 64-bit polynomials of the bytes (or of the word
hashes), finished by a bit mixer.  Some regular patterns of 512 values or more
have equal polynomials, so such long ranges are hashed by xxHash.  Equal content
gives equal hashes in every task and every run.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Both are 5 modulo 8, which keeps short regular patterns apart.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xC2B2AE3D27D4EB4D
LONG_RANGE = 512
BATCH_BYTES = 1_000_000

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i from 0 to at least ``n - 1``."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        table = np.full(max(n, BATCH_BYTES * 5 // 4), base, dtype=np.uint64)
        table[0] = 1
        known = np.multiply.accumulate(table)
        # Longer tables, for single long texts, are not kept.
        if len(known) <= BATCH_BYTES * 5 // 4:
            _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """Hash of ``values[s:e]`` for each pair of ``starts`` and ``ends``."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    inverse = powers(pow(base, -1, 1 << 64), len(values) + 1)
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    for at in np.flatnonzero(ends - starts >= LONG_RANGE).tolist():
        hashes[at] = xxhash.xxh3_64_intdigest(values[starts[at]:ends[at]].tobytes(), base)
    return hashes


def release_memory() -> None:
    """Give back what only a running task needs.  Idle Python workers live on
    beside those of later stages."""
    _powers.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def small_batches(batch: pa.RecordBatch, text: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text; a
    longer text is a part of its own.  What the parts took is given back after
    the last one."""
    sizes = np.diff(text_buffer(batch.column(text))[1])
    part = (np.cumsum(sizes) - sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges[:-1], edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)
    release_memory()


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each; a null text is empty."""
    wide = pa.large_binary()
    column = column.cast(pa.large_string()).cast(wide) if pa.types.is_string(column.type) else column.cast(wide)
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if not len(column):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values[s:e]`` for each pair of ``starts`` and ``ends``."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[ends] - total[starts]


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie within ``length`` after distinct ``starts``."""
    edges = np.zeros(n + 1, dtype=np.int32)
    edges[starts] += 1
    edges[starts + length] -= 1
    return np.cumsum(edges[:-1]) > 0


class Words:
    """The words of a column of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; ``first[i]`` is
    the number of words before text i, so its words are
    ``first[i]:first[i + 1]``.
    """

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_buffer(column)
        n = len(self.data)
        ink = np.ones(n + 2, dtype=bool)
        ink[0] = ink[-1] = False
        body = ink[1:-1]
        np.logical_not((self.data == 32) | (self.data - np.uint8(9) <= 4), out=body)
        self.ink = body
        starts, ends = body & ~ink[:-2], body & ~ink[2:]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        starts[inner] = body[inner]
        ends[inner - 1] = body[inner - 1]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)

    def windows(self, length: int) -> np.ndarray:
        """First word of every run of ``length`` words of one text."""
        first = np.arange(len(self.starts))
        return first[first + length <= np.repeat(self.first[1:], self.counts)]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def packed(values: np.ndarray) -> list[bytes]:
    """Each value as its own bytes, for binary columns."""
    raw, width = values.tobytes(), values.dtype.itemsize
    return [raw[i:i + width] for i in range(0, len(raw), width)]
