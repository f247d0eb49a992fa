"""Split texts into passages so that identical byte windows always get the same anchor.

The *anchor* of a window is its minimizer: the minimum hash over its fixed-length substrings
(winnowing; Schleimer, Wilkerson and Aiken, 2003). It depends only on the window's bytes. A
*passage* is a run of consecutive windows with the same anchor, so every window belongs to exactly
one passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from courtledger.llm.arrays import ranges, run_start_mask, tally
from courtledger.llm.texts import Texts

# Number of windows hashed per chunk, small enough to fit in the CPU cache.
_STRIDE = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15


class Passages(NamedTuple):
    """Byte ranges with their anchors. Only ``periodic`` passages can contain duplicate windows."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def split_passages(texts: Texts, window_size: int, max_anchor_offset: int) -> Passages:
    """Split texts into passages, each shorter than ``2 * window_size`` bytes.

    Anchors are hashes of substrings of ``window_size - max_anchor_offset`` bytes.
    """
    run_starts, anchors, is_periodic = _find_anchor_runs(
        texts.data, window_size, max_anchor_offset
    )
    window_start_limits = np.maximum(
        texts.offsets[1:] - window_size + 1, texts.offsets[:-1]
    )
    boundaries, _ = tally(
        np.concatenate([run_starts, texts.offsets, window_start_limits])
    )
    has_full_window = (
        boundaries[:-1] < window_start_limits[texts.owner(boundaries[:-1])]
    )
    segment_starts = boundaries[:-1][has_full_window]
    segment_ends = boundaries[1:][has_full_window]

    passage_counts = -(-(segment_ends - segment_starts) // window_size)
    starts = np.repeat(segment_starts, passage_counts) + window_size * ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    ends = (
        np.minimum(starts + window_size, np.repeat(segment_ends, passage_counts))
        + window_size
        - 1
    )
    run_indices = np.searchsorted(run_starts, starts, side="right") - 1
    return Passages(
        starts, ends, anchors[run_indices].view(np.int64), is_periodic[run_indices]
    )


def _find_anchor_runs(
    data: np.ndarray, window_size: int, max_anchor_offset: int
) -> tuple[np.ndarray, ...]:
    """Return the start, anchor and anchor-repeats flag of each run of same-anchor windows."""
    chunk_runs = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    for chunk_start in range(0, len(data) - window_size + 1, _STRIDE):
        # Chunks overlap by one window so that every pair of adjacent windows is compared.
        hashes = data[chunk_start : chunk_start + _STRIDE + window_size] * np.uint64(
            _HASH_BASE
        )
        for step in _doubling_steps(window_size - max_anchor_offset):
            hashes = (
                hashes[:-step] * np.uint64(pow(_HASH_BASE, step, 2**64)) + hashes[step:]
            )
        min_hashes = hashes
        for step in _doubling_steps(max_anchor_offset + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        is_run_start = run_start_mask(min_hashes)
        # If the anchor slides out of the window but the minimum is unchanged, it occurs again.
        anchor_repeats = np.append(
            (hashes[: len(min_hashes) - 1] == min_hashes[:-1]) & ~is_run_start[1:],
            False,
        )
        starts = np.flatnonzero(is_run_start)
        chunk_runs.append(
            (
                chunk_start + starts,
                min_hashes[starts],
                np.logical_or.reduceat(anchor_repeats, starts),
            )
        )
    starts, anchors, anchor_repeats = map(np.concatenate, zip(*chunk_runs))
    is_run_start = np.flatnonzero(run_start_mask(anchors))
    return (
        starts[is_run_start],
        anchors[is_run_start],
        np.logical_or.reduceat(anchor_repeats, is_run_start),
    )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a one-element range to ``width``, at most doubling it each step."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2
