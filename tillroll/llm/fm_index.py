"""FM-index over word numbers, built with numpy for one shard of texts.

The indexed sequence is a list of runs. Every run ends in a terminator of its
own, so suffixes compare up to the end of their run and no phrase is found
across two runs.
"""

from __future__ import annotations

import numpy as np


def suffix_order(rank: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    ``rank`` holds one small non-negative number per position; the numbers of
    terminators must be unique, which bounds the rounds by the logarithm of
    the longest run.
    """
    n, width = len(rank), 1
    while True:
        following = np.zeros(n, np.int64)
        following[:-width] = rank[width:] + 1
        key = rank * (max(n, int(rank.max()) + 1) + 1) + following
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order]) != 0
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(steps)))
        if steps.all():
            return order
        width *= 2


class WaveletRanks:
    """Counts of a symbol in any prefix of a sequence, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for shift in reversed(range(max(1, int(largest).bit_length()))):
            bits = (symbols >> shift) & 1
            ones = np.concatenate(([0], np.cumsum(bits, dtype=np.int32))).astype(np.int32)
            zeros = len(symbols) - int(ones[-1])
            self.levels.append((shift, ones, zeros))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``end``."""
        start = np.zeros_like(end)
        for shift, ones, zeros in self.levels:
            bit = (symbol >> shift) & 1 == 1
            start = np.where(bit, zeros + ones[start], start - ones[start])
            end = np.where(bit, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Finds phrases in runs of word numbers.

    ``runs`` is one array of numbers from 1 up, where 0 ends a run; its last
    element must be 0. Every ``step``-th position and the first of each run
    keep their place in the text; the others are reached from there.
    """

    def __init__(self, runs: np.ndarray, step: int = 8):
        ends = runs == 0
        terminators, largest = int(ends.sum()), int(runs.max())
        order = suffix_order(np.where(ends, np.cumsum(ends) - 1, runs.astype(np.int64) + terminators - 1))
        self.before = runs[order - 1].astype(np.int64)
        self.ranks = WaveletRanks(self.before, largest)
        counts = np.bincount(runs, minlength=largest + 1)
        self.first = np.concatenate(([0], np.cumsum(counts)[:-1])).astype(np.int64)
        kept = (order % step == 0) | (self.before == 0)
        self.kept_rows = np.flatnonzero(kept)
        self.kept_positions = order[kept]
        self.size, self.largest = len(runs), largest

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backward search of all phrases at once.

        ``phrases`` has a row per phrase, padded on the right. Returns the
        numbers of the phrases that occur and the index rows [low, high) of
        their occurrences.
        """
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        done = []
        for back in range(1, phrases.shape[1] + 1):
            symbol = phrases[which, lengths[which] - back].astype(np.int64)
            known = symbol <= self.largest
            which, low, high, symbol = which[known], low[known], high[known], symbol[known]
            low = self.first[symbol] + self.ranks.rank(symbol, low)
            high = self.first[symbol] + self.ranks.rank(symbol, high)
            found = low < high
            whole = found & (lengths[which] == back)
            done.append((which[whole], low[whole], high[whole]))
            rest = found & ~whole
            which, low, high = which[rest], low[rest], high[rest]
        return tuple(np.concatenate(part) for part in zip(*done))

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of index rows: step back to the nearest kept one."""
        position = np.empty(len(rows), np.int64)
        open_, at, steps = np.arange(len(rows)), rows, 0
        while len(open_):
            slot = np.minimum(np.searchsorted(self.kept_rows, at), len(self.kept_rows) - 1)
            kept = self.kept_rows[slot] == at
            position[open_[kept]] = self.kept_positions[slot[kept]] + steps
            open_, at = open_[~kept], at[~kept]
            symbol = self.before[at]
            at = self.first[symbol] + self.ranks.rank(symbol, at)
            steps += 1
        return position
