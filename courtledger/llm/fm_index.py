"""FM-index over a single shard (Ferragina and Manzini, 2000). All queries are vectorized."""

from __future__ import annotations

import numpy as np

from courtledger.llm.arrays import lengths_to_offsets, ranges, run_start_mask
from courtledger.llm.suffixes import build_suffix_array

# Sentinels in a phrase: a word missing from the shard's vocabulary, and left padding.
ABSENT, PADDING = -1, -2


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & low_mask
        )


class WaveletTree:
    """A wavelet tree stored as one bit vector per level (Claude and Navarro, 2012)."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[int, BitVector]] = []
        max_symbol = int(symbols.max())
        for bit in reversed(range(max_symbol.bit_length())):
            is_right = symbols & (1 << bit) != 0
            self._levels.append((bit, BitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_start = np.zeros(max_symbol + 1, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for bit, level in self._levels:
            positions = self._descend(level, positions, symbols & (1 << bit) != 0)
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            is_right = level.get(positions)
            symbols = symbols << 1 | is_right
            positions = self._descend(level, positions, is_right)
        return symbols, positions - self._leaf_start[symbols]

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(is_right, level.zeros + ones, positions - ones)


class FMIndex:
    """A Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array.

    Every ``stride``-th text position is sampled.
    """

    def __init__(self, symbols: np.ndarray, stride: int = 8) -> None:
        suffix_array = build_suffix_array(symbols)
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._smaller = lengths_to_offsets(np.bincount(symbols))
        is_sampled = suffix_array % stride == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match, given one phrase per row."""
        phrase_indices, (low, high) = self._search(phrases)
        return np.repeat(phrase_indices, high - low), self._locate(
            ranges(low, high - low)
        )

    def _search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search and return the matching phrase indices and their suffix array ranges."""
        active = np.flatnonzero((phrases != ABSENT).all(axis=1))
        bounds = np.tile([[0], [self._size]], len(active))
        for column in reversed(range(phrases.shape[1])):
            has_symbol = phrases[active, column] != PADDING
            symbols = phrases[active[has_symbol], column]
            ranks = self._transform.rank(symbols, bounds[:, has_symbol])
            bounds[:, has_symbol] = self._smaller[symbols] + ranks
            has_match = bounds[0] < bounds[1]
            active = active[has_match]
            bounds = bounds[:, has_match]
        return active, bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by applying the LF mapping until a sample is reached."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._smaller[symbols] + ranks
            steps = steps + 1
        return positions
