"""Patience diff: align two sequences on the elements that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Match = tuple[int, int]


def find_common_blocks(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[range]:
    """Return the index ranges in ``new`` of aligned runs that are contiguous in both sequences."""
    blocks: list[range] = []
    expected_next = None
    for match in align(old, new):
        start = blocks.pop().start if match == expected_next else match[1]
        expected_next = match[0] + 1, match[1] + 1
        blocks.append(range(start, expected_next[1]))
    return blocks


def align(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching elements, ascending in both sequences.

    The common prefix and suffix are matched first. Between them, the longest common subsequence of
    unique elements provides anchors, and each gap between anchors is aligned in the same way.
    """
    matches: list[Match] = []
    gaps = [(range(len(old)), range(len(new)))]
    while gaps:
        left, right = gaps.pop()
        for edge, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while left and right and old[left[edge]] == new[right[edge]]:
                matches.append((left[edge], right[edge]))
                left, right = left[rest], right[rest]
        if not (left and right):
            continue
        unique_old, unique_new = _unique_positions(old, left), _unique_positions(
            new, right
        )
        candidates = [
            (index, unique_new[item])
            for item, index in unique_old.items()
            if item in unique_new
        ]
        if anchors := _longest_increasing_subsequence(candidates):
            matches += anchors
            boundaries = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(boundaries)
            ]
    return sorted(matches)


def _unique_positions(items: Sequence[Hashable], indices: range) -> dict[Hashable, int]:
    counts = Counter(items[indices.start : indices.stop])
    return {items[index]: index for index in indices if counts[items[index]] == 1}


def _longest_increasing_subsequence(candidates: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing second indices, using patience sorting."""
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for match in candidates:
        pile = bisect_left(pile_tops, match[1], key=lambda top: top[1])
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and (previous := predecessors[subsequence[-1]]):
        subsequence.append(previous)
    return subsequence[::-1]
