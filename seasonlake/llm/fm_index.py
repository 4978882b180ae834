"""A compressed full-text index of word sequences: the Burrows-Wheeler transform in a wavelet tree.

The index keeps the tree alone, not the text or its sorted suffixes. It answers,
for many patterns at once, which range of the suffixes begins with a pattern: a backward search that takes the pattern's words from last to first,
each narrowing a range of the sorted suffixes by two rank queries per level of
the tree.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes; every separator counts as different from the others, in order of place."""
    n = len(text)
    ends = np.flatnonzero(text == SEPARATOR)
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    step = 1
    while True:
        behind = np.zeros(n, np.int64)
        behind[:-step] = rank[step:] + 1
        both = rank * (int(rank.max()) + 2) + behind
        order = np.argsort(both, kind="stable")
        rank[order] = np.cumsum(np.diff(both[order], prepend=both[order[0]]) != 0)
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class Bits:
    """A packed row of bits that counts its ones up to any place."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))[:-1]
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    """Index of a text of small positive integers, in which zeros separate sequences."""

    def __init__(self, text: np.ndarray) -> None:
        suffixes = sorted_suffixes(text)
        self.size = len(text)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text))))
        last = text[suffixes - 1]
        self.levels: list[tuple[int, Bits]] = []
        for shift in range(max(1, int(text.max()).bit_length()) - 1, -1, -1):
            bits = (last >> shift) & 1
            self.levels.append((shift, Bits(bits)))
            last = np.concatenate((last[bits == 0], last[bits == 1]))

    def step(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that begin with a word followed by what the given ranges begin with."""
        start, a, b = np.zeros(len(words), np.int64), low, high
        for shift, bits in self.levels:
            one = ((words >> shift) & 1).astype(bool)
            ones = [bits.ones(x) for x in (start, a, b)]
            start, a, b = (np.where(one, bits.zeros + n, x - n) for x, n in zip((start, a, b), ones))
        base = self.smaller[words]
        return base + a - start, base + b - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of words, the range of suffixes that begin with it.

        The search of a row ends early once a single suffix is left; as far as
        it came, that suffix is the only candidate.
        """
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        open_ = np.arange(len(patterns))
        for k in range(patterns.shape[1] - 1, -1, -1):
            low[open_], high[open_] = self.step(patterns[open_, k], low[open_], high[open_])
            open_ = open_[high[open_] - low[open_] > 1]
        return low, high
