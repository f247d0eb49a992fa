"""Find the token boundaries shared by two tokenisations of the same bytes, by divide and conquer.

Each interval starts and ends at a shared boundary. It is split recursively at the shared boundary
nearest its midpoint. An interval with no interior shared boundary is a leaf: one token group.
Each recursion level is vectorised over all intervals of all texts.
"""

from __future__ import annotations

import numpy as np

from courtledger.llm.arrays import ranges, run_start_mask


def find_group_ends(
    ends_a: np.ndarray, ends_b: np.ndarray, offsets_a: np.ndarray
) -> np.ndarray:
    """Return the end byte offset of each token group, in ascending order.

    ``ends_a`` and ``ends_b`` hold each tokenizer's token end offsets in the concatenated texts.
    ``offsets_a`` delimits each text's tokens in ``ends_a``.
    """
    is_group_end = np.zeros(len(ends_a), bool)
    has_tokens = np.diff(offsets_a) > 0
    # An interval is represented by the indices of its first and last tokens in A.
    first_idx = offsets_a[:-1][has_tokens]
    last_idx = offsets_a[1:][has_tokens] - 1
    while len(first_idx):
        boundaries = _find_middle_boundary(ends_a, ends_b, first_idx, last_idx)
        is_group_end[last_idx[boundaries < 0]] = True
        to_split = np.flatnonzero(boundaries >= 0)
        boundaries = boundaries[to_split]
        first_idx = np.column_stack([first_idx[to_split], boundaries + 1]).ravel()
        last_idx = np.column_stack([boundaries, last_idx[to_split]]).ravel()
    return ends_a[is_group_end]


def _find_middle_boundary(
    ends_a: np.ndarray, ends_b: np.ndarray, first_idx: np.ndarray, last_idx: np.ndarray
) -> np.ndarray:
    """Return the A token ending at each interval's most central shared boundary, or -1 if none.

    Interior boundaries are checked from the midpoint outwards, by binary search in ``ends_b``. The
    candidate count doubles each round, so a long interval with no shared boundary takes few rounds.
    """
    boundaries = np.full(len(first_idx), -1)
    num_interior = last_idx - first_idx
    midpoints = (first_idx + last_idx - 1) >> 1
    active = np.flatnonzero(num_interior)
    num_checked = 0
    while len(active):
        if num_checked == 0:
            interval_idx = active
            candidates = midpoints[active]
        else:
            counts = np.minimum(num_interior[active] - num_checked, num_checked + 1)
            interval_idx = np.repeat(active, counts)
            steps = ranges(np.full(len(counts), num_checked), counts)
            candidates = (
                midpoints[interval_idx] + np.where(steps & 1, steps + 1, -steps) // 2
            )
        candidate_ends = ends_a[candidates]
        shared = np.flatnonzero(
            ends_b[np.searchsorted(ends_b, candidate_ends)] == candidate_ends
        )
        nearest = shared[run_start_mask(interval_idx[shared])]
        boundaries[interval_idx[nearest]] = candidates[nearest]
        num_checked += num_checked + 1
        active = active[(boundaries[active] < 0) & (num_interior[active] > num_checked)]
    return boundaries
