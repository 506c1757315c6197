"""A compressed full-text index over word sequences, searched many patterns at a time."""

from __future__ import annotations

import numpy as np


class _Bits:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.words), np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])
        self.zeros = len(bits) - int(bits.sum())

    def rank(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class _WaveletTree:
    """Counts how often a symbol occurs before a position, one bit level after the other."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.levels = []
        for shift in reversed(range(max(1, (kinds - 1).bit_length()))):
            bits = (symbols >> shift) & 1
            self.levels.append((shift, _Bits(bits)))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        self.origin = self._descend(np.arange(kinds), np.zeros(kinds, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits in self.levels:
            ones = bits.rank(at)
            at = np.where((symbol >> shift) & 1, bits.zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._descend(symbol, at) - self.origin[symbol]


class FMIndex:
    """Index of a sequence of symbols from 1 up; 0 separates its parts.

    Answers for patterns of up to ``depth`` symbols, for which it is enough to
    sort the suffixes by that many.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self.symbols, n = symbols.astype(np.int64), len(symbols)
        kinds = int(self.symbols.max(initial=0)) + 1
        rank, step = self.symbols, 1
        while step < depth:
            following = np.zeros(n, np.int64)
            following[:-step] = rank[step:] + 1
            distinct, rank = np.unique(rank * (n + kinds + 2) + following, return_inverse=True)
            step *= 2
            if len(distinct) == n:
                break
        order = np.argsort(rank, kind="stable")
        self.tree = _WaveletTree(self.symbols[order - 1], kinds)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(self.symbols, minlength=kinds))])

    def matching_statistics(self, ends: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each end, the length (up to ``most``) of the longest run of
        symbols before it that also occurs elsewhere, by backward search."""
        lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(most > 0)
        low, high = np.zeros(len(active), np.int64), np.full(len(active), len(self.symbols))
        while len(active):
            symbol = self.symbols[ends[active] - lengths[active] - 1]
            low = self.smaller[symbol] + self.tree.count(symbol, low)
            high = self.smaller[symbol] + self.tree.count(symbol, high)
            again = high - low > 1
            lengths[active[again]] += 1
            again &= lengths[active] < most[active]
            active, low, high = active[again], low[again], high[again]
        return lengths


def repeated_windows(index: FMIndex, starts: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """Which windows inside the given parts occur elsewhere, as a mark on each one's start."""
    marks = np.zeros(len(index.symbols) + 1, np.int64)

    def mark(first: np.ndarray, last: np.ndarray) -> None:
        np.add.at(marks, first, 1)
        np.add.at(marks, last + 1, -1)

    # one search from a part's end settles all windows inside its longest match
    ends = starts + lengths
    found = index.matching_statistics(ends, lengths)
    long = found >= window
    mark((ends - found)[long], (ends - window)[long])
    stop = np.where(long, ends - found, ends - window)  # window starts from here on are settled
    at = starts.copy()
    while len(left := np.flatnonzero(at < stop)):
        found = index.matching_statistics(at[left] + window, np.full(len(left), window))
        full = found == window
        mark(at[left][full], at[left][full])
        # a window that holds the run one longer than the match occurs only here
        at[left] += np.where(full, 1, window - found)
    return np.cumsum(marks)[:-1] > 0
