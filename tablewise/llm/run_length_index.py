"""Long repeats inside a block of texts, from a run-length compressed
Burrows-Wheeler transform.

The transform of a repetitive collection has few runs of equal symbols.  Only
at the ends of runs does the longest match of a text position differ from
that of the position before it, less one symbol.  So matches are measured at
run ends alone, and streamed over all other positions.
"""

from __future__ import annotations

import numpy as np

from tablewise.llm.texts import BASE, powers

_FIRST_SYMBOLS = 7


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, by prefix
    doubling.  ``symbols`` are from 0 to 256."""
    n = len(symbols)
    padded = np.zeros(n + _FIRST_SYMBOLS, dtype=np.int64)
    padded[:n] = symbols.astype(np.int64) + 1
    key = np.zeros(n, dtype=np.int64)
    for i in range(_FIRST_SYMBOLS):
        key = (key << 9) | padded[i:i + n]
    order, slots, rank, length = np.arange(n), np.arange(n), np.zeros(n, dtype=np.int64), _FIRST_SYMBOLS
    while len(slots):
        # ``slots`` are the places in the order that are still tied.
        sort = np.argsort(key)
        at, key = order[slots][sort], key[sort]
        order[slots] = at
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[at] = slots[new][np.cumsum(new) - 1]
        tied = ~new | ~np.concatenate([new[1:], [True]])
        slots = slots[tied]
        at = order[slots]
        after = np.full(len(at), -1, dtype=np.int64)
        inside = at + length < n
        after[inside] = rank[at[inside] + length]
        key = rank[at] * (n + 1) + after + 1
        length *= 2
    return order


class RunLengthIndex:
    """The ends of the runs of a collection's transform, with the length of
    the match between the two suffixes that meet there."""

    def __init__(self, symbols: np.ndarray, shortest: int):
        self.size = len(symbols)
        order = suffix_order(symbols)
        transform = symbols.astype(np.int32)[order - 1]
        transform[order == 0] = -1
        ends = np.flatnonzero(transform[1:] != transform[:-1])
        self.above, self.below = order[ends], order[ends + 1]
        self.match = self._common(symbols, shortest)

    def _common(self, symbols: np.ndarray, shortest: int) -> np.ndarray:
        """Length of the common prefix at each run end; 0 if below ``shortest``."""
        total = np.zeros(self.size + 1, dtype=np.uint64)
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * powers(BASE, self.size), out=total[1:])
        inverse = powers(pow(BASE, -1, 1 << 64), self.size)

        def equal(a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
            return (total[a + length] - total[a]) * inverse[a] == (total[b + length] - total[b]) * inverse[b]

        match = np.zeros(len(self.above), dtype=np.int64)
        room = self.size - np.maximum(self.above, self.below)
        rows = np.flatnonzero(room >= shortest)
        rows = rows[equal(self.above[rows], self.below[rows], shortest)]
        low, high = np.full(len(rows), shortest), room[rows]
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = equal(self.above[rows], self.below[rows], middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        match[rows] = low
        return match

    def longest_matches(self) -> np.ndarray:
        """For each position, how long a string from there also starts
        elsewhere; right where that is at least ``shortest``."""
        reach = np.zeros(self.size, dtype=np.int64)
        np.maximum.at(reach, self.above, self.above + self.match)
        np.maximum.at(reach, self.below, self.below + self.match)
        return np.maximum.accumulate(reach) - np.arange(self.size)


def repeated_windows(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece and offset of every string of ``length`` bytes inside one piece
    that starts at two or more places of the collection."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(sizes + 1)
    # Symbol 0 closes each piece, so no match of text bytes runs over an end.
    symbols = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8).astype(np.int16) + np.int16(1)
    symbols[ends - 1] = 0
    matches = RunLengthIndex(symbols, length).longest_matches()
    piece = np.repeat(np.arange(len(pieces)), sizes + 1)
    found = np.flatnonzero((matches >= length) & (np.arange(len(symbols)) + length < ends[piece]))
    return piece[found], found - (ends - sizes - 1)[piece[found]]
