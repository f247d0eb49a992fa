"""Partition an ordered corpus into shards, minimising the size of the largest shard.

Identical texts form a group that is never split across shards. Groups are ordered by their first
document, and a binary search finds the minimum capacity at which greedy packing fits within the
requested number of shards. Spark computes the byte offsets. The search collects only the groups
near candidate boundaries, so driver memory depends on the shard count and not on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.llm.frames import join_outputs, row_key, text_digest, workspace
from courtledger.operators.keyed import join_lookup
from courtledger.operators.ordering import Ordering
from courtledger.storage.scratch import pin

_CORPUS_ORDER = Ordering([], ["first_id", "digest", "id", "row_no"])


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    probe_bytes: int = 1 << 22,
) -> DataFrame:
    """Return ``(id_col, key, size, text_crc32, shard, slot)`` per document, without shuffling text.

    ``size`` is the UTF-8 byte length plus one, and ``slot`` is the zero-based position within the
    shard. Among the boundaries that achieve the minimum capacity, those closest to an even split
    are chosen. Each probe collects the groups covering about ``probe_bytes`` of the corpus,
    regardless of the number of shards.

    Null texts are treated as empty. Null ids sort first, and duplicate rows get consecutive slots.
    A group larger than an even share determines the capacity, and shards may be empty if there are
    few groups. Texts are never split, and empty input returns no rows. Other columns are ignored.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    text_bytes = F.coalesce(text_col, F.lit("")).cast("binary")
    with workspace(docs.sparkSession) as scratch:
        metadata_df = scratch.pin(
            docs.select(
                F.col(id_col).alias("id"),
                row_key(id_col, text_col).alias("key"),
                text_digest(text_col).alias("digest"),
                (F.length(text_bytes).cast("bigint") + 1).alias("size"),
                F.crc32(text_bytes).alias("text_crc32"),
                F.monotonically_increasing_id().alias("row_no"),
            )
        )
        first_ids = metadata_df.groupBy("digest").agg(F.min("id").alias("first_id"))
        sliced_df = _CORPUS_ORDER.sliced(
            scratch.pin(join_lookup(metadata_df, first_ids, ["digest"]))
        )
        offsets_df = _CORPUS_ORDER.running_total(sliced_df, "end", F.col("size"))
        ranked_df = pin(_CORPUS_ORDER.running_total(offsets_df, "rank", F.lit(1)))
        groups = ranked_df.groupBy("digest").agg(
            F.expr("min(end - size) AS start"), F.expr("max(end) AS end")
        )
        boundaries = _find_shard_boundaries(
            scratch.pin(groups.drop("digest")), shards, max(probe_bytes // shards, 1)
        )

    preceding_boundaries = F.filter(
        F.lit(boundaries).cast("array<bigint>"),
        lambda boundary: boundary < F.col("end"),
    )
    assignments = ranked_df.withColumn("shard", F.size(preceding_boundaries))
    first_ranks = assignments.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    return assignments.join(F.broadcast(first_ranks), "shard").select(
        F.col("id").alias(id_col),
        *("key", "size", "text_crc32", "shard"),
        (F.col("rank") - F.col("first_rank")).alias("slot"),
    )


def write_shards(
    docs: DataFrame,
    assignments: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write ids, texts and slots as Parquet, partitioned by shard, to a new ``path``.

    Multiple tasks can write to one shard. Each file contains a sorted range of consecutive slots.
    """
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    joined_df = join_outputs(
        assignments,
        F.col("key"),
        texts.dropDuplicates(["key"]),
        lambda row: {text_col: row["text"]},
    )
    sorted_df = joined_df.select(id_col, text_col, "shard", "slot").orderBy(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _find_shard_boundaries(
    groups: DataFrame, shards: int, page_bytes: int
) -> list[int]:
    """Return the byte offsets of the shard boundaries.

    Ranges whose groups have not been loaded are treated as splittable anywhere, which can only
    lower the capacity. Once all boundaries fall on loaded pages, they are both valid and optimal.
    """
    total = groups.agg(F.max("end")).first()[0] or 0
    page_expr = (
        f"explode(sequence(start DIV {page_bytes}, (end - 1) DIV {page_bytes})) AS page"
    )
    paged_df = groups.selectExpr("start", "end", page_expr)
    loaded_groups: dict[int, int] = {}
    loaded_pages: set[int] = set()
    while True:
        layout = _ByteLayout(total, loaded_groups)
        boundaries = layout.even_cuts(shards, layout.least_capacity(shards))
        missing_pages = {
            boundary // page_bytes for boundary in boundaries if boundary < total
        } - loaded_pages
        if not missing_pages:
            return boundaries
        loaded_groups.update(
            map(
                tuple,
                paged_df.filter(F.col("page").isin(missing_pages))
                .drop("page")
                .collect(),
            )
        )
        loaded_pages |= missing_pages


class _ByteLayout:
    """A range of ``total`` bytes in which ``groups`` (start to end offset) cannot be split."""

    def __init__(self, total: int, groups: Mapping[int, int]) -> None:
        self._total, self._ends = total, groups
        self._starts = sorted(groups)
        self._largest_first = sorted(groups, key=lambda start: start - groups[start])

    def least_capacity(self, shards: int) -> int:
        """Return the minimum shard capacity at which greedy packing covers all bytes."""

        def is_feasible(capacity: int) -> bool:
            offset = 0
            for _ in range(shards):
                offset = self._borders(offset + capacity)[0]
            return offset == self._total

        return bisect_left(range(self._total), True, key=is_feasible)

    def even_cuts(self, shards: int, capacity: int) -> list[int]:
        """Return boundaries as close to an even split as ``capacity`` allows."""
        lower_bounds = [self._total]
        for _ in range(shards - 1):
            lower_bounds.append(self._borders(lower_bounds[-1] - capacity)[1])
        boundaries, offset = [], 0
        for remaining_shards in range(shards, 1, -1):
            target = offset + max(self._equal_share(offset, remaining_shards), 1)
            before, after = self._borders(target)
            nearest = (
                before
                if offset < before and target - before <= after - target
                else after
            )
            offset = min(
                max(nearest, lower_bounds[remaining_shards - 1]),
                self._borders(offset + capacity)[0],
            )
            boundaries.append(offset)
        return boundaries

    def _borders(self, offset: int) -> tuple[int, int]:
        """Return the nearest valid split points at or before ``offset`` and at or after it."""
        offset = min(max(offset, 0), self._total)
        n_preceding = bisect_right(self._starts, offset - 1)
        if n_preceding and offset < self._ends[self._starts[n_preceding - 1]]:
            return (
                self._starts[n_preceding - 1],
                self._ends[self._starts[n_preceding - 1]],
            )
        return offset, offset

    def _equal_share(self, offset: int, shards: int) -> int:
        """Return the target shard size from ``offset`` on, reserving a shard per oversized group."""
        remaining_bytes = self._total - offset
        for start in (start for start in self._largest_first if start >= offset):
            size = self._ends[start] - start
            if size * shards <= remaining_bytes:
                break
            remaining_bytes = remaining_bytes - size
            shards = shards - 1
        return remaining_bytes // shards
