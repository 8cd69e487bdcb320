"""A full-text index (Ferragina and Manzini, 2000) over a sequence of word numbers.

Symbol 0 is a break: it ends every comparison, so no match runs over it. Breaks
are ordered by position, which makes all suffixes distinct within one stretch
of searchable words and keeps sorting short even when whole texts repeat.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in order. ``symbols`` must end with a break."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    first = np.r_[True, (ranked[1:] != ranked[:-1]) | (ranked[1:] == 0)]
    at = np.arange(n)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, at, 0))
    open_ = at[~(first & np.r_[first[1:], True])]
    width = 1
    while len(open_):
        # Groups lie side by side in the order, so sorting all open ones at once keeps each in its place.
        suffixes = order[open_]
        keys = (rank[suffixes] << 32) | rank[suffixes + width]
        by_key = np.argsort(keys)
        suffixes, keys = suffixes[by_key], keys[by_key]
        order[open_] = suffixes
        first = np.r_[True, keys[1:] != keys[:-1]]
        rank[suffixes] = open_[np.maximum.accumulate(np.where(first, np.arange(len(open_)), 0))]
        open_ = open_[~(first & np.r_[first[1:], True])]
        width *= 2
    return order


class WaveletMatrix:
    """Symbols of a sequence by position, and counts of a symbol before a position, one bit plane per level."""

    def __init__(self, values: np.ndarray, bits: int):
        self.planes = []
        for shift in range(bits - 1, -1, -1):
            bit = ((values >> shift) & 1).astype(bool)
            packed = np.packbits(bit, bitorder="little")
            blocks = np.zeros(len(values) // 64 + 1, np.uint64)
            blocks.view(np.uint8)[:len(packed)] = packed
            before = np.r_[0, np.cumsum(np.bitwise_count(blocks), dtype=np.int64)[:-1]]
            self.planes.append((shift, blocks, before, len(values) - int(bit.sum())))
            values = np.concatenate([values[~bit], values[bit]])

    @staticmethod
    def _ones(blocks: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        block, offset = at >> 6, (at & 63).astype(np.uint64)
        return before[block] + np.bitwise_count(blocks[block] & ((np.uint64(1) << offset) - np.uint64(1)))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each position."""
        start = np.zeros_like(at)
        for shift, blocks, before, zeros in self.planes:
            one = (symbol >> shift) & 1 == 1
            ones_at, ones_start = self._ones(blocks, before, at), self._ones(blocks, before, start)
            at = np.where(one, zeros + ones_at, at - ones_at)
            start = np.where(one, zeros + ones_start, start - ones_start)
        return at - start

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        value = np.zeros_like(at)
        for _, blocks, before, zeros in self.planes:
            one = (blocks[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            ones = self._ones(blocks, before, at)
            at = np.where(one, zeros + ones, at - ones)
            value = value * 2 + one
        return value


class FMIndex:
    """Finds patterns by backward search and their places by walking back to sampled positions."""

    SAMPLE_EVERY = 8

    def __init__(self, symbols: np.ndarray, alphabet: int):
        """``symbols`` are 0 (break) to ``alphabet``; a break is appended."""
        symbols = np.r_[symbols, 0].astype(np.int64)
        order = suffix_array(symbols)
        previous = symbols[order - 1]  # that of the first suffix is the appended break
        self.starts = np.r_[0, np.cumsum(np.bincount(symbols, minlength=alphabet + 1))]
        self.wavelet = WaveletMatrix(previous, max(1, int(alphabet).bit_length()))
        # A walk back never has to cross a break: the position after one is always sampled.
        self.sampled = (order % self.SAMPLE_EVERY == 0) | (previous == 0)
        self.sample_no = np.cumsum(self.sampled, dtype=np.int64) - 1
        self.positions = order[self.sampled]
        self.length = len(symbols)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pattern (a row of symbols, padded on the right) its range of suffixes."""
        low, high = np.zeros(len(lengths), np.int64), np.full(len(lengths), self.length, np.int64)
        live = np.arange(len(lengths))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            live = live[(lengths[live] >= step) & (low[live] < high[live])]
            symbol = patterns[live, lengths[live] - step]
            low[live] = self.starts[symbol] + self.wavelet.rank(symbol, low[live])
            high[live] = self.starts[symbol] + self.wavelet.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences in the given ranges: the number of the range and the position of each."""
        counts = high - low
        which = np.repeat(np.arange(len(low)), counts)
        row = np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(len(which))
        steps = np.zeros(len(row), np.int64)
        walking = np.flatnonzero(~self.sampled[row])
        while len(walking):
            symbol = self.wavelet.symbol(row[walking])
            row[walking] = self.starts[symbol] + self.wavelet.rank(symbol, row[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[row[walking]]]
        return which, self.positions[self.sample_no[row]] + steps
