"""Exact distributed counts of high-volume integer codes, such as bucket ids or token id pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtledger.llm.arrays import make_list_array, splitmix64, run_start_mask
from courtledger.session import ship_library, task_slots

# Parallel arrays of distinct codes and their counts.
CodeCounts = tuple[np.ndarray, np.ndarray]

# A task merges its buffer after this many new entries, and flushes it at this many distinct codes.
MAX_BUFFERED_CODES = 1 << 21
_PARTIAL_COUNTS_SCHEMA = "lane int, codes array<bigint>, counts array<bigint>"


def count_codes(
    df: DataFrame, count_batch: Callable[[pa.RecordBatch], Iterable[CodeCounts]]
) -> DataFrame:
    """Return ``(code, count)``, summing the results of ``count_batch`` over all batches of ``df``.

    Each task pre-aggregates its counts and emits one row of arrays per target partition. A hot code
    therefore costs one count per task, and codes are never shuffled as individual rows.
    """
    ship_library(df.sparkSession)
    num_partitions = task_slots(df.sparkSession)

    def aggregate_partial(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            code_counts for batch in batches for code_counts in count_batch(batch)
        )
        for codes, counts in _aggregate_counts(
            batch_counts, flush_from=MAX_BUFFERED_CODES
        ):
            partition_ids = (
                splitmix64(codes.view(np.uint64)) % np.uint64(num_partitions)
            ).astype(np.int32)
            target_ids, row_idx = np.unique(partition_ids, return_inverse=True)
            order = np.argsort(row_idx, kind="stable")
            list_arrays = (
                make_list_array(values[order], row_idx[order], len(target_ids))
                for values in (codes, counts)
            )
            yield pa.record_batch(
                [target_ids, *list_arrays], ["lane", "codes", "counts"]
            )

    def aggregate_final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            (batch["codes"].flatten().to_numpy(), batch["counts"].flatten().to_numpy())
            for batch in batches
        )
        for codes, counts in _aggregate_counts(partial_counts):
            yield pa.record_batch({"code": codes, "count": counts})

    shuffled_df = df.mapInArrow(
        aggregate_partial, _PARTIAL_COUNTS_SCHEMA
    ).repartitionById(num_partitions, "lane")
    return shuffled_df.mapInArrow(aggregate_final, "code bigint, count bigint")


def _aggregate_counts(
    partial_counts: Iterable[CodeCounts], flush_from: float = np.inf
) -> Iterator[CodeCounts]:
    """Sum counts by code, flushing early whenever a merge reaches ``flush_from`` distinct codes."""
    buffer: list[CodeCounts] = []
    num_pending = 0
    for code_counts in partial_counts:
        buffer.append(code_counts)
        num_pending += len(code_counts[0])
        if num_pending >= MAX_BUFFERED_CODES:
            buffer, num_pending = [_merge_counts(buffer)], 0
            if len(buffer[0][0]) >= flush_from:
                yield buffer.pop()
    if any(len(codes) for codes, _ in buffer):
        yield _merge_counts(buffer)


def _merge_counts(partial_counts: list[CodeCounts]) -> CodeCounts:
    codes, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(codes, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(codes[order]))
    return codes[order[group_starts]], np.add.reduceat(counts[order], group_starts)
