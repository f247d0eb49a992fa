"""Per-shard r-index (Gagie, Navarro and Prezza, 2018) for computing matching statistics.

The Burrows-Wheeler transform (BWT) of repetitive text has few, long runs. The index stores each
run's symbol and length, and samples the suffix array only at run boundaries.
"""

from __future__ import annotations

import numpy as np

from courtledger.llm.arrays import lengths_to_offsets, run_start_mask
from courtledger.llm.suffixes import join_with_separators, build_suffix_array
from courtledger.llm.texts import Texts


class RunLengthIndex:
    """A run-length encoded BWT of a set of texts, with suffix array samples at run boundaries."""

    def __init__(self, texts: Texts) -> None:
        self._offsets = texts.offsets
        alphabet_mask = np.bincount(texts.data, minlength=256) > 0
        symbol_codes = (np.cumsum(alphabet_mask) - 1).astype(np.uint8)[texts.data]
        self._symbols = join_with_separators(symbol_codes, texts.offsets, np.uint16)
        suffix_array = build_suffix_array(self._symbols)
        bwt = self._symbols[suffix_array - 1]
        self._firsts = np.flatnonzero(run_start_mask(bwt))
        self._lasts = np.append(self._firsts[1:], len(suffix_array)) - 1
        self._run_symbols = bwt[self._firsts]
        self._first_samples, self._last_samples = (
            suffix_array[self._firsts],
            suffix_array[self._lasts],
        )
        # Suffixes that start with a separator sort immediately after the terminator.
        self._end_rows = np.argsort(suffix_array[1 : len(texts.offsets)]) + 1

    @property
    def runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._firsts)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte.

        All texts are traversed backwards through the index in lockstep. A suffix's longest common
        prefix (LCP) is with its predecessor or successor in sorted order. Within a run, that
        neighbour has the same preceding symbol, so the LCP grows by one. At a run boundary the
        neighbour changes, and the LCP resets to the value computed from the run's sample.
        """
        lf_targets, boundary_lcp_above, boundary_lcp_below = self._run_moves()
        run_table = np.column_stack(
            [
                self._firsts,
                self._lasts,
                lf_targets,
                boundary_lcp_above,
                boundary_lcp_below,
            ]
        )
        row_to_run = np.repeat(
            np.arange(self.runs, dtype=np.int32), self._lasts - self._firsts + 1
        )
        sizes = np.diff(self._offsets)
        longest_first = np.argsort(-sizes)
        rows = self._end_rows[longest_first]
        ends = self._offsets[1:][longest_first]
        active_counts = np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        )
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        lengths = np.zeros(self._offsets[-1], np.int32)
        for step, n_active in enumerate(active_counts.tolist(), start=1):
            rows = rows[:n_active]
            current_runs = run_table.take(row_to_run.take(rows), axis=0)
            first, last, target, reset_above, reset_below = current_runs.T
            lcp_above = np.where(rows == first, reset_above, lcp_above[:n_active] + 1)
            lcp_below = np.where(rows == last, reset_below, lcp_below[:n_active] + 1)
            rows = rows - first + target
            lengths[ends[:n_active] - step] = np.minimum(
                np.maximum(lcp_above, lcp_below), step
            )
        return lengths

    def _run_moves(self) -> np.ndarray:
        """Return the LF mapping of each run's first row and the LCPs at both run boundaries.

        The LF mapping places runs contiguously in symbol order, so the new predecessor of a run's
        first row is the last row of the previous run in that order.
        """
        by_symbol = np.argsort(self._run_symbols, kind="stable")
        prev_runs = by_symbol[:-1]
        next_runs = by_symbol[1:]
        moves = np.zeros((3, self.runs), np.int64)
        moves[0, by_symbol] = lengths_to_offsets(
            (self._lasts - self._firsts + 1)[by_symbol]
        )[:-1]
        moves[1, next_runs] = moves[2, prev_runs] = _common_prefix_lengths(
            self._symbols,
            self._last_samples[prev_runs] - 1,
            self._first_samples[next_runs] - 1,
        )
        return moves


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of distinct positions, comparing four symbols at a time."""
    padded = np.append(symbols, np.zeros(3, symbols.dtype)).astype("<u2", copy=False)
    packed = np.ndarray(len(symbols), "<u8", padded, strides=padded.strides).copy()
    lengths = np.zeros(len(left), np.int64)
    pairs, n_matched = np.arange(len(left)), 0
    while len(pairs):
        difference = packed[left] ^ packed[right]
        equal_bits = np.bitwise_count((difference - 1) & ~difference)
        lengths[pairs] = n_matched + (equal_bits >> 4).astype(np.int64)
        equal = np.flatnonzero(difference == 0)
        pairs = pairs[equal]
        left = left[equal] + 4
        right = right[equal] + 4
        n_matched = n_matched + 4
    return lengths
