"""Bloom filters built with Spark, and filter cascades that are exact on a known set of keys.

A cascade (Larisch et al., IEEE S&P 2017) starts with a filter of the members. The second filter
holds the false positives of the first, the third holds the members that are false positives of the
second, and so on until a filter has no false positives.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.llm.arrays import splitmix64
from courtledger.llm.frames import workspace

# Size cap per filter. A filter that would need more space gets a higher false positive rate.
MAX_FILTER_BYTES = 1 << 25
# A broadcast filter with this many keys still fits within the cap at this false positive rate.
SIEVE_KEYS, _SIEVE_ERROR = 12_000_000, 1e-4
_MAX_HASHES = 16
_SLICE_WORDS = 1 << 8
_FINGERPRINT_COLUMNS = ["slice", "low", "high"]


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set that may return false positives but never false negatives.

    ``words`` has one row per slice, and all the bits of a key fall in the same slice.
    """

    words: np.ndarray
    hashes: int
    seed: int

    def admits(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a mask of possible members, given the output of :func:`compute_fingerprints`."""
        might_contain, (num_slices, width) = (
            np.ones(len(fingerprints), bool),
            self.words.shape,
        )
        slice_offsets = _slice_indices(fingerprints, num_slices) * width
        for word_indices, bit_masks in _probe_positions(
            fingerprints, width, self.hashes, self.seed
        ):
            might_contain &= (
                self.words.take(slice_offsets + word_indices) & bit_masks != 0
            )
        return might_contain


@dataclass(frozen=True)
class FilterCascade:
    """Bloom filters whose levels alternate between holding members and false positives."""

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. A member passes an odd number of consecutive levels."""
        fingerprints = compute_fingerprints(keys)
        is_member = np.zeros(len(keys), bool)
        candidate_indices = np.arange(len(keys))
        for level in self.levels:
            candidate_indices = candidate_indices[
                level.admits(fingerprints[candidate_indices])
            ]
            is_member[candidate_indices] ^= True
        return is_member


def compute_fingerprints(keys: pa.Array) -> np.ndarray:
    """Return a 128-bit hash of each string as a row of two unsigned 64-bit integers."""
    digests = map(
        xxhash.xxh3_128_digest, keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def build_filter(keys: DataFrame, error: float, seed: int = 0) -> BloomFilter:
    """Build a Bloom filter of the string column ``key`` with a false positive rate near ``error``.

    Each slice is built by a single task, and only the filter itself is collected to the driver.
    """
    num_keys = max(keys.count(), 1)
    num_bits = min(-num_keys * math.log(error) / math.log(2) ** 2, 8 * MAX_FILTER_BYTES)
    num_hashes = min(math.ceil(num_bits / num_keys * math.log(2)), _MAX_HASHES)
    num_slices = math.ceil(num_bits / 64 / _SLICE_WORDS)
    words = np.zeros((num_slices, math.ceil(num_bits / 64 / num_slices)), np.int64)
    for slice_index, slice_bytes in _build_slices(
        keys, *words.shape, num_hashes, seed
    ).collect():
        words[slice_index] = np.frombuffer(slice_bytes, np.int64)
    return BloomFilter(words, num_hashes, seed)


def broadcast_bloom_filter(df: DataFrame, column: str) -> Broadcast[BloomFilter]:
    """Broadcast a Bloom filter of a column's values, cast to strings, to prefilter an exact join."""
    keys = df.select(F.col(column).cast("string").alias("key")).distinct()
    return df.sparkSession.sparkContext.broadcast(build_filter(keys, _SIEVE_ERROR))


def split_into_filter_blocks(df: DataFrame, column: str) -> list[DataFrame]:
    """Hash-partition ``df`` by ``column`` into blocks that each fit in one broadcast filter."""
    num_blocks = df.select(column).distinct().count() // SIEVE_KEYS + 1
    return [
        df.filter(F.pmod(F.xxhash64(column), num_blocks) == block_index)
        for block_index in range(num_blocks)
    ]


def build_cascade(
    members: DataFrame, universe: DataFrame, error: float = 1 / 64
) -> FilterCascade:
    """Build a cascade that is exact for every ``key`` in ``members`` and ``universe``.

    The universe is streamed through the first level and never shuffled. That level is sized to
    produce no more false positives than it has members, so the whole cascade takes a few bytes per
    member and grows only logarithmically with the universe. Later levels use the false positive
    rate ``error``.
    """
    with workspace(members.sparkSession) as scratch:
        members = scratch.pin(members.distinct())
        levels = [
            build_filter(
                members, min(error, (members.count() + 1) / (universe.count() + 1))
            )
        ]
        false_positives = scratch.pin(
            _apply_bloom_filter(universe, levels[0]).distinct().subtract(members)
        )
        previous_keys = members
        while not false_positives.isEmpty():
            levels.append(build_filter(false_positives, error, seed=len(levels)))
            false_positives, previous_keys = (
                scratch.pin(_apply_bloom_filter(previous_keys, levels[-1])),
                false_positives,
            )
    return FilterCascade(tuple(levels))


def _build_slices(
    keys: DataFrame, num_slices: int, width: int, num_hashes: int, seed: int
) -> DataFrame:
    """Shuffle fingerprints by slice and return ``(slice, words)`` for each non-empty slice."""

    def assign_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = compute_fingerprints(batch["key"])
            yield pa.record_batch(
                [
                    _slice_indices(fingerprints, num_slices),
                    *fingerprints.view(np.int64).T,
                ],
                _FINGERPRINT_COLUMNS,
            )

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_by_slice: dict[int, np.ndarray] = defaultdict(
            lambda: np.zeros(width, np.int64)
        )
        for batch in batches:
            slice_indices, *fingerprint_halves = (
                column.to_numpy() for column in batch.columns
            )
            fingerprints = np.column_stack(fingerprint_halves).view(np.uint64)
            for slice_index in np.unique(slice_indices).tolist():
                for word_indices, bit_masks in _probe_positions(
                    fingerprints[slice_indices == slice_index], width, num_hashes, seed
                ):
                    np.bitwise_or.at(
                        words_by_slice[slice_index], word_indices, bit_masks
                    )
        for slice_index, words in words_by_slice.items():
            yield pa.record_batch({"slice": [slice_index], "words": [words.tobytes()]})

    fingerprints_df = keys.mapInArrow(
        assign_slices, ", ".join(f"{name} bigint" for name in _FINGERPRINT_COLUMNS)
    )
    return fingerprints_df.repartition("slice").mapInArrow(
        set_bits, "slice bigint, words binary"
    )


def _apply_bloom_filter(keys: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    broadcast_filter = keys.sparkSession.sparkContext.broadcast(bloom_filter)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_keys = batch["key"].unique()
            might_contain = broadcast_filter.value.admits(
                compute_fingerprints(distinct_keys)
            )
            yield pa.record_batch({"key": distinct_keys.filter(might_contain)})

    return keys.mapInArrow(filter_batches, "key string")


def _slice_indices(fingerprints: np.ndarray, num_slices: int) -> np.ndarray:
    return (fingerprints[:, 1] % np.uint64(num_slices)).astype(np.int64)


def _probe_positions(
    fingerprints: np.ndarray, size: int, num_hashes: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and bit mask of every key, once per hash function."""
    for hash_index in range(1, num_hashes + 1):
        hash_values = splitmix64(
            fingerprints[:, 0] + np.uint64(hash_index) * fingerprints[:, 1], seed
        )
        bit_positions = (hash_values % np.uint64(64 * size)).astype(np.int64)
        yield bit_positions >> 6, 1 << (bit_positions & 63)
