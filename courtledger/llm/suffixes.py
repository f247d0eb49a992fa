"""Suffix array construction for per-shard indexes, by prefix doubling (Larsson and Sadakane, 2007)."""

from __future__ import annotations

import numpy as np

from courtledger.llm.arrays import run_start_mask

TERMINATOR, SEPARATOR, FIRST_LETTER = 0, 1, 2


def join_with_separators(
    data: np.ndarray, offsets: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Concatenate texts into one symbol array, with a separator after each and a final terminator.

    The separators shift each symbol of text ``t`` right by ``t`` positions.
    """
    symbols = np.insert(data.astype(dtype) + FIRST_LETTER, offsets[1:], SEPARATOR)
    return np.append(symbols, np.array([TERMINATOR], dtype))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order. ``symbols`` must end with a unique terminator.

    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_len = min(max((63 - position_bits) // symbol_bits, 1), size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]

    rank = np.empty(size, np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys, suffixes = _sort_by_key(keys, suffixes, position_bits)
        is_group_start = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(slots * is_group_start)
        rank[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ranks[tied] << position_bits | rank[prefix_len:][suffixes]
        prefix_len *= 2
    suffix_array = np.empty(size, np.int64)
    suffix_array[rank] = np.arange(size)
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and positions by key, packed into one int64 if they fit (several times faster)."""
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys)
        return keys[order], positions[order]
    packed = keys << position_bits | positions
    packed.sort()
    return packed >> position_bits, packed & (1 << position_bits) - 1
