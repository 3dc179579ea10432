"""A compressed full-text index over words, for backward search of many texts at once.

The Burrows-Wheeler transform of the indexed texts stands in a wavelet tree, whose levels
are bit vectors with a count per 64 bits. Suffixes are in order of their first ``depth``
words, which is enough to find any sequence of up to that many words.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts a symbol before a place, for arrays of symbols and places."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for shift in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            bits = ((symbols >> shift) & 1).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.zeros(len(packed), np.int64)
            np.cumsum(np.bitwise_count(packed[:-1]), out=before[1:])
            self.levels.append((shift, packed, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where each place comes to lie on the lowest level, on its symbol's path."""
        for shift, packed, before, zeros in self.levels:
            block = places >> 6
            mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & mask)
            places = np.where((symbols >> shift) & 1, zeros + ones, places - ones)
        return places


class WordIndex:
    """Index of texts given as one array of word hashes and the bounds of each text."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, depth: int):
        self.depth = depth
        # Symbol 0 ends each text, so that no sequence of words reaches over an end.
        ends = bounds[1:]
        vocabulary, numbers = np.unique(words, return_inverse=True)
        self.bounds, self.numbers = bounds, numbers + 1
        text = np.insert(self.numbers, ends, 0)
        below, rank = self._prefix_ranks(text, depth)
        self.order = order = np.argsort(rank, kind="stable")
        self.block = rank[order]
        shorter = below[order]
        edges = np.flatnonzero(np.append(True, shorter[1:] != shorter[:-1]))
        lengths = np.diff(np.append(edges, len(order)))
        self.parent_low, self.parent_high = np.repeat(edges, lengths), np.repeat(edges + lengths, lengths)
        n_symbols = len(vocabulary) + 1
        self.tree = WaveletTree(text[order - 1], n_symbols)
        every = np.arange(n_symbols)
        first = np.append(0, np.cumsum(np.bincount(text, minlength=n_symbols)))[:-1]
        self.shift = first - self.tree.descend(every, np.zeros(n_symbols, np.int64))

    @staticmethod
    def _prefix_ranks(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of all suffixes by their first ``depth - 1`` and first ``depth`` words."""

        def joined(head: np.ndarray, tail: np.ndarray, step: int) -> np.ndarray:
            after = np.zeros_like(tail)
            after[: len(tail) - step] = tail[step:] + 1
            return np.unique(head * (len(text) + 2) + after, return_inverse=True)[1]

        ranks, length = text, 1
        while 2 * length < depth:
            ranks, length = joined(ranks, ranks, min(length, len(text))), 2 * length
        return tuple(joined(ranks, ranks, min(total - length, len(text))) for total in (depth - 1, depth))

    def matches(self) -> np.ndarray:
        """For each word of each text, the suffix interval of the ``depth`` words from it on.

        The value is the interval's first place in ``order``, or -1 where the text ends
        before. All texts stream through the index in step, from their last word back. A
        match of full depth first gives up its last word, which is a step to the enclosing
        interval, and then takes the next word to its left.
        """
        found = np.full(self.bounds[-1], -1)
        sizes = np.diff(self.bounds)
        streams = np.argsort(-sizes, kind="stable")
        falling = -sizes[streams]
        low, high = np.zeros(len(streams), np.int64), np.full(len(streams), len(self.order))
        for step in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(falling, -step, side="left"))
            low, high = low[:live], high[:live]
            if step >= self.depth:
                low, high = self.parent_low[low], self.parent_high[low]
            place = self.bounds[streams[:live] + 1] - 1 - step
            symbols = self.numbers[place]
            low, high = (self.shift[symbols] + self.tree.descend(symbols, at) for at in (low, high))
            if step + 1 >= self.depth:
                found[place] = low
        return found
