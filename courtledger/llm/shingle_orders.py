"""Global orderings of a corpus's shingles for prefix filtering, with frequent shingles last.

Prefix filtering is correct under any ordering. Sorting frequent shingles last only keeps them out
of the prefixes, so approximate counts from a fixed-size table of hashed counters are sufficient.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtledger.llm.arrays import splitmix64, run_start_mask
from courtledger.llm.texts import WHITESPACE_SPLIT_TABLE, Words, map_chunks

NUM_COUNTERS = 1 << 20
_COUNTER_SLICES = 256
# A token packs a 4-bit frequency grade in the high bits and the shingle hash in the low bits.
_HASH_BITS, _MAX_GRADE = 59, 15


@dataclass(frozen=True)
class ShingleOrders:
    """Orderings of ``width``-word shingles: by frequency grade, then by a per-ordering hash."""

    width: int
    grades: np.ndarray

    @classmethod
    def of(cls, texts_df: DataFrame, width: int) -> ShingleOrders:
        """Count the shingles in the ``text`` column and grade unusually high counts on a log scale."""
        counts = _count_shingles(texts_df, width)
        median, p85 = np.quantile(counts, [0.5, 0.85])
        excess = np.maximum(counts - median, 0) // (4 * (p85 - median + 1))
        return cls(width, np.minimum(np.frexp(excess)[1], _MAX_GRADE).astype(np.uint8))

    def token_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct tokens of each text, sorted by the first ordering."""
        text_idx, hashes = Words(texts, WHITESPACE_SPLIT_TABLE).shingles(self.width)
        tokens = _pack_tokens(
            self.grades[_counter_index(hashes)].astype(np.int64), hashes
        )
        per_text = map(
            np.sort, np.split(tokens, np.searchsorted(text_idx, range(1, len(texts))))
        )
        return [
            sorted_tokens[run_start_mask(sorted_tokens)] for sorted_tokens in per_text
        ]

    @staticmethod
    def reordered(tokens: np.ndarray, order: int) -> np.ndarray:
        """Rehash and sort ``tokens`` for another ordering, preserving their frequency grades."""
        return np.sort(
            _pack_tokens(
                tokens >> _HASH_BITS, splitmix64(tokens.view(np.uint64), order)
            )
        )


def _pack_tokens(grades: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return grades << _HASH_BITS | (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (NUM_COUNTERS - 1)


def _count_shingles(texts_df: DataFrame, width: int) -> np.ndarray:
    """Count shingles into per-task hashed counters, then sum them by slice across the cluster."""

    def to_batches(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for slice_id, counts in slices.items():
            yield pa.record_batch({"slice": [slice_id], "counts": [counts.tobytes()]})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                _counter_index(
                    Words(batch["text"], WHITESPACE_SPLIT_TABLE).shingles(width)[1]
                ),
                1,
            )
        yield from to_batches(dict(enumerate(np.split(counts, _COUNTER_SLICES))))

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = defaultdict(int)
        for batch in batches:
            for slice_id, counts in zip(*batch.to_pydict().values()):
                sums[slice_id] += np.frombuffer(counts, np.int64)
        yield from to_batches(sums)

    schema = "slice bigint, counts binary"
    partial_counts_df = map_chunks(texts_df.select("text"), count_partition, schema)
    totals = np.zeros((_COUNTER_SLICES, NUM_COUNTERS // _COUNTER_SLICES), np.int64)
    for slice_id, counts in (
        partial_counts_df.repartition("slice").mapInArrow(sum_slices, schema).collect()
    ):
        totals[slice_id] += np.frombuffer(counts, np.int64)
    return totals.ravel()
