"""FM-index over a sequence of word numbers: where does a phrase occur?

The suffixes of the sequence are sorted once.  A phrase is then searched from its
last word to its first, each word costing two ranks in a wavelet tree over the
Burrows-Wheeler transform (Ferragina and Manzini, 2000; Grossi et al., 2003).  Only
some suffix positions are kept; others are found by walking back to a kept one.
"""

from __future__ import annotations

import numpy as np

#: Stands between pieces of text; no phrase contains it.
SEPARATOR = 0


def sorted_suffixes(s: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling.  Every separator counts as a letter of its own, in
    the order of position, so a comparison ends at the first one."""
    n = len(s)
    apart = s == SEPARATOR
    letters = s.astype(np.int64) + np.count_nonzero(apart)
    letters[apart] = np.arange(np.count_nonzero(apart))
    order = np.argsort(letters, kind="stable")
    heads = np.concatenate(([True], np.diff(letters[order]) != 0))
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    length = 1
    while True:
        tied = np.flatnonzero(~(heads & np.append(heads[1:], True)))
        if not len(tied):
            return order
        suffix = order[tied]
        key = rank[suffix] * (n + 1) + rank[np.minimum(suffix + length, n)] + 1
        by_key = np.argsort(key, kind="stable")
        order[tied], key = suffix[by_key], key[by_key]
        heads[tied] = np.concatenate(([True], np.diff(key) != 0))
        rank[order[tied]] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))[tied]
        length *= 2


class WaveletTree:
    """Ranks of letters in a sequence; each level keeps one bit of every letter."""

    def __init__(self, letters: np.ndarray):
        self.bits = max(1, int(letters.max(initial=0)).bit_length())
        self.levels = []
        for b in reversed(range(self.bits)):
            bit = (letters >> b) & 1
            ones = np.concatenate(([0], np.cumsum(bit, dtype=np.int32)))
            self.levels.append((ones, len(letters) - int(ones[-1])))
            letters = np.concatenate((letters[bit == 0], letters[bit == 1]))
        self.first = self._down(np.arange(1 << self.bits), 0)

    def _down(self, letter: np.ndarray, at):
        at = np.zeros(len(letter), np.int64) + at
        for b, (ones, zeros) in zip(reversed(range(self.bits)), self.levels):
            before = ones[at]
            at = np.where((letter >> b) & 1, zeros + before, at - before)
        return at

    def rank(self, letter: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each letter occurs before each position."""
        return self._down(letter, at) - self.first[letter]

    def letter_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The letter at each position and how often it occurs before."""
        letter = np.zeros(len(at), np.int64)
        for ones, zeros in self.levels:
            before = ones[at]
            bit = ones[at + 1] - before
            letter = 2 * letter + bit
            at = np.where(bit, zeros + before, at - before)
        return letter, at - self.first[letter]


class FMIndex:
    """Index of a sequence that starts and ends with a separator."""

    def __init__(self, s: np.ndarray, every: int = 8):
        order = sorted_suffixes(s)
        before = s[order - 1]
        self.size = len(s)
        self.tree = WaveletTree(before)
        counts = np.bincount(s, minlength=1 << self.tree.bits)
        self.smaller = np.concatenate(([0], np.cumsum(counts)))[:-1]
        kept = (order % every == 0) | (before == SEPARATOR)
        self.kept_before = np.concatenate(([0], np.cumsum(kept)))
        self.positions = order[kept]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of words, the range of sorted suffixes that start with it."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size)
        known = (phrases < len(self.smaller)).all(axis=1)
        for word in np.where(known[:, None], phrases, 0).T[::-1]:
            low = self.smaller[word] + self.tree.rank(word, low)
            high = self.smaller[word] + self.tree.rank(word, high)
        return low, np.where(known, np.maximum(high, low), low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the given sorted suffixes."""
        found = np.empty(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            at = self.kept_before[rows]
            done = self.kept_before[rows + 1] > at
            found[open_[done]] = self.positions[at[done]] + steps
            open_, rows = open_[~done], rows[~done]
            letter, rank = self.tree.letter_and_rank(rows)
            rows = self.smaller[letter] + rank
            steps += 1
        return found
