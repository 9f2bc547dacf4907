"""An FM-index over a sequence of symbols, for many searches at once.

The symbols' Burrows-Wheeler transform lies in a wavelet matrix.  Backward
search narrows the suffixes that start with each phrase by ranks in it, and
suffix positions kept for every few symbols tell where the matches stand.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes, sorted, by prefix doubling on what is still tied."""
    n = len(symbols)
    bits = max(1, int(symbols.max(initial=0)).bit_length())
    depth = 62 // bits
    padded = np.concatenate((symbols.astype(np.int64), np.zeros(depth, np.int64)))
    key = np.zeros(n, np.int64)
    for k in range(depth):
        key = (key << bits) | padded[k : k + n]
    order = np.argsort(key)
    slots, held = np.arange(n), key[order]
    rank = np.empty(n, np.int64)
    while True:
        new = np.concatenate(([True], held[1:] != held[:-1]))
        heads = slots[new]
        rank[order[slots]] = np.repeat(heads, np.diff(np.append(np.flatnonzero(new), len(slots))))
        tied = ~(new & np.append(new[1:], True))
        slots = slots[tied]
        if not len(slots):
            return order
        at = order[slots]
        beyond = at + depth
        follows = np.where(beyond < n, rank[np.minimum(beyond, n - 1)], n - beyond - 1)  # a shorter suffix comes first
        held = rank[at] * (2 * n + depth + 1) + follows + n + depth
        by = np.argsort(held)
        order[slots], held = at[by], held[by]
        depth *= 2


class Bits:
    """Bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate((packed, np.zeros(16 - len(packed) % 8, np.uint8))).view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0


class WaveletMatrix:
    """Ranks of any symbol before any place, one level for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, top: int):
        self.levels = []
        for shift in reversed(range(max(1, int(top).bit_length()))):
            bit = (symbols >> shift) & 1 != 0
            zeros = symbols[~bit]
            self.levels.append((shift, Bits(bit), len(zeros)))
            symbols = np.concatenate((zeros, symbols[bit]))
        every = np.arange(top + 1)
        self.base = self._down(every, np.zeros(top + 1, np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((symbol >> shift) & 1 != 0, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place."""
        return self._down(symbol, at) - self.base[symbol]

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place and its rank there."""
        symbol = np.zeros(len(at), np.int64)
        for _, bits, zeros in self.levels:
            bit, ones = bits[at], bits.ones(at)
            symbol = symbol * 2 + bit
            at = np.where(bit, zeros + ones, at - ones)
        return symbol, at - self.base[symbol]


class FMIndex:
    """Find and locate phrases in symbols 1 to top; 0 separates texts and is part of no phrase."""

    def __init__(self, symbols: np.ndarray, top: int, every: int = 8):
        order = suffix_order(symbols)
        self.size = len(symbols)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=top + 1))))
        before = symbols[order - 1]  # of the first suffix, the last symbol: a separator
        self.transform = WaveletMatrix(before, top)
        kept = (order % every == 0) | (before == 0)  # so no walk passes a separator
        self.kept, self.positions = Bits(kept), order[kept]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase; rows of phrases are right-aligned."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for k in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= k) & (high > low))
            if not len(live):
                break
            symbol = phrases[live, -k]
            low[live] = self.smaller[symbol] + self.transform.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.transform.rank(symbol, high[live])
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each suffix row, by stepping back to a kept one."""
        out, left, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(left):
            kept = self.kept[rows]
            out[left[kept]] = self.positions[self.kept.ones(rows[kept])] + steps
            left, rows = left[~kept], rows[~kept]
            symbol, rank = self.transform.read(rows)
            rows, steps = self.smaller[symbol] + rank, steps + 1
        return out
