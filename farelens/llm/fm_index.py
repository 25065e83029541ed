"""A compressed full-text index over words, searched for many patterns at once.

The index holds the Burrows-Wheeler transform of a text in a wavelet tree, stored as one packed bit
vector per bit of the symbols. A backward search narrows a range of suffixes by one word to the left
at a time; here every step is taken for a whole array of searches.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0


class Bits:
    """A packed bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))[:-1]
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of a cyclic text, ordered by at least the ``depth`` symbols that start there."""
    # As many symbols as fit into one number are compared at once; then each pass doubles the length.
    bits = int(text.max()).bit_length() + 1
    have = min(62 // bits, depth)
    rank = np.zeros(len(text), dtype=np.int64)
    for i in range(have):
        rank = (rank << bits) | np.roll(text, -i)
    while True:
        order = np.argsort(rank, kind="stable")
        if have >= depth:
            return order
        ordered = rank[order]
        dense = np.empty(len(text), dtype=np.int64)
        dense[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
        if dense[order[-1]] == len(text) - 1:
            return order
        rank = dense * len(text) + np.roll(dense, -have)
        have *= 2


class FMIndex:
    """Index of a text of symbols from 0 (the separator) up, for patterns of up to ``depth`` symbols.

    Every place of the text has an owner; a range of suffixes can be asked for its smallest owner.
    """

    def __init__(self, text: np.ndarray, owner: np.ndarray, depth: int):
        order = suffix_order(text, depth)
        self.size = len(text)
        symbols = int(text.max()) + 1
        column = text[order - 1]
        self.levels = []
        bottom = np.zeros(symbols, dtype=np.int64)
        for shift in reversed(range(max(1, (symbols - 1).bit_length()))):
            bit = (column >> shift) & 1
            level = Bits(bit)
            self.levels.append((shift, level))
            column = np.concatenate((column[bit == 0], column[bit == 1]))
            bottom = self._down(level, (np.arange(symbols) >> shift) & 1, bottom)
        # From a symbol's block in the lowest level to its block in the order of suffixes.
        self.shift = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))[:-1])) - bottom
        self.least = [owner[order]]
        while 2 ** len(self.least) <= self.size:
            last, half = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _down(level: Bits, bit: np.ndarray, at: np.ndarray) -> np.ndarray:
        ones = level.ones(at)
        return np.where(bit == 1, level.zeros + ones, at - ones)

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that start with a symbol followed by what each range starts with."""
        both, twice = np.concatenate((low, high)), np.concatenate((symbol, symbol))
        for shift, level in self.levels:
            both = self._down(level, (twice >> shift) & 1, both)
        both += self.shift[twice]
        return both[: len(low)], both[len(low) :]

    def least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest owner in each range; ranges must not be empty."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(low), dtype=self.least[0].dtype)
        for k in np.unique(level):
            some = level == k
            found[some] = np.minimum(self.least[k][low[some]], self.least[k][high[some] - 2**k])
        return found


def first_windows(text: np.ndarray, owner: np.ndarray, begin: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """For every piece of a text, its first window that a smaller owner holds too; -1 if there is none.

    Piece i has ``windows[i]`` windows of ``width`` symbols, the first of them at ``begin[i]``. The
    search of a window runs from its end to the left for as long as a smaller owner matches. Where it
    stops short, no window with the stretch searched can match, so the next one starts behind that place.
    """
    found = np.full(len(begin), -1)
    if not len(begin):
        return found
    index = FMIndex(text, owner, width)
    piece = np.arange(len(begin))
    at = np.zeros(len(begin), dtype=np.int64)
    left = np.full(len(begin), width)
    low, high = np.zeros(len(begin), dtype=np.int64), np.full(len(begin), index.size)
    while len(piece):
        low, high = index.extend(low, high, text[begin[piece] + at + left - 1])
        # A range is never empty, since each piece is part of the indexed text.
        matches = index.least_owner(low, high) < owner[begin[piece]]
        at = np.where(matches, at, at + left)
        left = np.where(matches, left - 1, width)
        low, high = np.where(matches, low, 0), np.where(matches, high, index.size)
        found[piece[left == 0]] = at[left == 0]
        on = (left > 0) & (at < windows[piece])
        piece, at, left, low, high = piece[on], at[on], left[on], low[on], high[on]
    return found


def repeated_parts(
    text: np.ndarray, owner: np.ndarray, begin: np.ndarray, windows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of every piece that a smaller owner holds too; -1 if there is none.

    The last one is the first of the text read backwards.
    """
    first = first_windows(text, owner, begin, windows, width)
    some = np.flatnonzero(first >= 0)
    last = np.full(len(begin), -1)
    mirrored = len(text) - begin[some] - windows[some] - width + 1
    last[some] = windows[some] - 1 - first_windows(text[::-1], owner[::-1], mirrored, windows[some], width)
    return first, last
