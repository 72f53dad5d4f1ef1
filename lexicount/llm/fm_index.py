"""A compressed full-text index over word codes, searched backwards for many texts at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """How often a symbol occurs before a place, from one bit per symbol bit and place.

    The levels are kept as in a wavelet matrix: zeros of a level come first on the next.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view("<u8")
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each place."""
        start = np.zeros(len(places), np.int64)
        for bit, packed, before, zeros in self.levels:
            both = np.concatenate([start, places])
            block = both >> 6
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (both & 63).astype(np.uint64)) - np.uint64(1)))
            both = np.where(np.tile((symbols >> bit) & 1 == 1, 2), zeros + ones, both - ones)
            start, places = both[: len(start)], both[len(start) :]
        return places - start


class FmIndex:
    """Passages of word codes, indexed for matches of up to ``depth`` words.

    ``labels`` gives each passage a number; a match is told the least number
    among all passages that hold it. Codes are above zero.
    """

    def __init__(self, passages: list[np.ndarray], labels: np.ndarray, depth: int):
        self.depth = depth
        gap = np.zeros(1, np.int64)
        text = np.concatenate([part for p in passages for part in (p, gap)] + [np.zeros(depth, np.int64)])
        self.codes, symbols = np.unique(text, return_inverse=True)
        order, same_tail, same = self._sorted(symbols)
        self.counts = np.cumsum(np.bincount(symbols, minlength=len(self.codes))) - np.bincount(symbols, minlength=len(self.codes))
        self.tree = WaveletTree(symbols[order - 1], max(1, int(len(self.codes) - 1).bit_length()))
        # Matches of depth - 1 words: where the group of each place begins and ends.
        begins = np.flatnonzero(same_tail)
        self.group = np.cumsum(same_tail) - 1
        self.begins = np.append(begins, len(text))
        # Matches of depth words: the least label of each group.
        owner = np.append(np.repeat(labels, [len(p) + 1 for p in passages]), np.full(depth, np.iinfo(np.int64).max))
        self.match = np.cumsum(same) - 1
        self.least = np.minimum.reduceat(owner[order], np.flatnonzero(same))

    def _sorted(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places by their next ``depth`` words, and where those, less one and all, first occur."""

        def joined(ranks: np.ndarray, step: int) -> np.ndarray:
            second = np.append(ranks[step:], np.zeros(step, np.int64))
            return np.unique(ranks * (int(ranks.max()) + 1) + second, return_inverse=True)[1]

        ranks, length = symbols, 1
        while length * 2 < self.depth:
            ranks, length = joined(ranks, length), length * 2
        tails = joined(ranks, self.depth - 1 - length) if self.depth - 1 > length else ranks
        whole = joined(ranks, self.depth - length) if self.depth > length else ranks
        order = np.argsort(whole, kind="stable")
        return order, *(np.append(True, np.diff(r[order]) != 0) for r in (tails, whole))

    def matches(self, passages: list[np.ndarray]) -> list[np.ndarray]:
        """For each start of ``depth`` words in each passage, the least label that has them too.

        Reads all passages from their ends, one word a step. A match of full
        depth gives up its last word before it takes in the next one in front.
        The passages must be among the indexed ones, so a match never breaks off.
        """
        lengths = np.array([len(p) for p in passages])
        flat = np.searchsorted(self.codes, np.concatenate(passages))
        ends = np.cumsum(lengths)
        low, high = np.zeros(len(passages), np.int64), np.full(len(passages), len(self.match))
        matched = np.zeros(len(passages), np.int64)
        found = np.zeros(len(flat), np.int64)
        alive = np.arange(len(passages))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            alive = alive[lengths[alive] >= step]
            full = alive[matched[alive] == self.depth]
            group = self.group[low[full]]
            low[full], high[full] = self.begins[group], self.begins[group + 1]
            at = ends[alive] - step
            word = flat[at]
            both = self.tree.rank(np.tile(word, 2), np.concatenate([low[alive], high[alive]])) + np.tile(self.counts[word], 2)
            low[alive], high[alive] = both[: len(alive)], both[len(alive) :]
            matched[alive] = np.minimum(matched[alive] + 1, self.depth)
            hit = matched[alive] == self.depth
            found[at[hit]] = self.least[self.match[low[alive][hit]]]
        return [f[: max(0, len(f) - self.depth + 1)] for f in np.split(found, ends[:-1])]
