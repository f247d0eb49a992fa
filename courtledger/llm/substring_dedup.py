"""Remove long duplicate substrings from a corpus using run-length indexes.

A corpus-wide index is too large for one task, and arbitrary sharding misses cross-shard duplicates.
Texts are therefore split into anchored passages, which are sharded by anchor:

1. A passage with a unique anchor cannot match, so its text is never shuffled to a shard.
2. Identical passages are deduplicated before the shuffle, and their representative is indexed twice.
3. Each shard builds a run-length index of its passages and streams their matching statistics.
4. Passages of a skewed anchor, which would overload a shard, are split again with longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm import arrays
from courtledger.llm.anchors import split_passages
from courtledger.llm.frames import join_outputs, row_key, workspace
from courtledger.llm.run_length_index import RunLengthIndex
from courtledger.llm.texts import (
    WHITESPACE_SPLIT_TABLE,
    Texts,
    Words,
    chunked_udf,
    cut_spans,
    map_chunks,
)
from courtledger.operators.keyed import join_lookup
from courtledger.session import task_slots
from courtledger.storage.scratch import ScratchDir, pin

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
# An anchor's passages all go to one task, so each group must be small relative to a shard to avoid skew.
_MIN_ANCHORS_PER_SHARD = 8
_WORD_CODE_BYTES = 3


@dataclass(frozen=True)
class _DedupPlan:
    window: int
    slack: int
    shard_passages: int

    @classmethod
    def of(cls, window: int, shard_passages: int) -> _DedupPlan:
        """Create the initial plan, with anchors a quarter of the window length."""
        return cls(window, 3 * window // 4, shard_passages)


def remove_duplicate_substrings(
    docs_df: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 400,
    shard_passages: int = 1024,
) -> DataFrame:
    """Add ``removed_spans`` (maximal ``(start, end)`` UTF-8 byte ranges) and ``kept`` (the rest).

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs at another position,
    in the same document or another. All occurrences are removed, including overlapping ones. A span
    may split a multi-byte character, so ``kept`` is binary. Regardless of text length or substring
    frequency, an index holds under ``2 * shard_passages`` passages, each under ``2 * min_bytes``.

    Null text is treated as empty. Ids may be null or duplicated, and duplicate rows match each other.
    Empty input yields no rows. Columns named like an output are replaced; others are preserved.
    """
    key = row_key(id_col, text_col)
    text_bytes = F.coalesce(text_col, F.lit("")).cast("binary")
    plan = _DedupPlan.of(min_bytes, shard_passages)
    with workspace(docs_df.sparkSession) as scratch:
        ranges_df = _find_repeated_ranges(
            docs_df.select(key, text_bytes).toDF("key", "text"), plan, scratch
        )
        spans_df = pin(_ranges_to_spans(ranges_df))

    def build_outputs(row: Column) -> dict[str, Column]:
        deduplicated = chunked_udf(cut_spans, "binary")(
            F.when(row.isNotNull(), text_bytes), row["spans"]
        )
        return {
            "removed_spans": F.coalesce(row["spans"], F.array().cast(_SPANS_SCHEMA)),
            "kept": F.coalesce(deduplicated, text_bytes),
        }

    return join_outputs(docs_df, key, spans_df, build_outputs)


def find_repeated_passages(
    docs_df: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 51,
    shard_passages: int = 1024,
) -> DataFrame:
    """Add ``repeated_words``: the maximal zero-based ``(start, end)`` ranges of repeated words.

    A word is repeated if it lies in a sequence of ``min_words`` that also occurs at another position.
    Text is split on ASCII whitespace, with A-Z lower-cased. Each word is encoded as a 24-bit hash and
    the hashes are indexed as bytes, so matching is independent of word length and whitespace.

    Text may be binary. Nulls, duplicates and name clashes follow :func:`remove_duplicate_substrings`.
    """
    key = row_key(id_col, text_col)
    width = _WORD_CODE_BYTES
    word_codes = chunked_udf(_encode_words, "binary")(text_col)
    with workspace(docs_df.sparkSession) as scratch:
        encoded_df = scratch.pin(docs_df.select(key, word_codes).toDF("key", "text"))
        ranges_df = _find_repeated_ranges(
            encoded_df, _DedupPlan.of(width * min_words, shard_passages), scratch
        )
        word_range_exprs = (
            f"(start + {width - 1}) DIV {width} AS start",
            f"end DIV {width} AS end",
        )
        spans_df = pin(_ranges_to_spans(ranges_df.selectExpr("key", *word_range_exprs)))

    def build_outputs(row: Column) -> dict[str, Column]:
        return {
            "repeated_words": F.coalesce(row["spans"], F.array().cast(_SPANS_SCHEMA))
        }

    return join_outputs(docs_df, key, spans_df, build_outputs)


def _encode_words(texts: pa.Array) -> pa.BinaryArray:
    words = Words(texts, WHITESPACE_SPLIT_TABLE)
    codes = words.shingles(1)[1].view(np.uint8).reshape(-1, 8)[:, :_WORD_CODE_BYTES]
    return Texts(codes.ravel(), _WORD_CODE_BYTES * words.offsets).to_arrow()


def _find_repeated_ranges(
    texts: DataFrame, plan: _DedupPlan, scratch: ScratchDir
) -> DataFrame:
    """Return ``(key, start, end)`` covering exactly the repeated windows of ``texts (key, text)``."""
    with ScratchDir(texts.sparkSession) as temp_scratch:
        passages = temp_scratch.pin(_fingerprint_passages(texts, plan))
        anchor_counts_df = passages.groupBy("anchor").agg(
            F.expr("sum(IF(periodic, 2, 1)) AS uses")
        )
        candidates_df = scratch.pin(
            join_lookup(
                passages, anchor_counts_df.filter("uses > 1"), ["anchor"], "semi"
            )
        )
    distinct_df = scratch.pin(
        candidates_df.groupBy("anchor", "digest")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("key", "start", "end")).alias("example"),
        )
        .selectExpr("anchor", "digest", "int(least(copies, 2)) AS entries", "example.*")
    )
    loads_df = distinct_df.groupBy("anchor").agg(F.sum("entries").alias("load"))
    with_text_df = scratch.pin(
        _with_passage_text(
            join_lookup(distinct_df, loads_df, ["anchor"], "inner"), texts
        )
    )
    # With zero slack an anchor spans the whole window, so its passages differ only in run length.
    is_large = F.col("load") > max(plan.shard_passages // _MIN_ANCHORS_PER_SHARD, 2)
    needs_split = is_large & F.lit(plan.slack > 0)

    matches_df = _long_matches(with_text_df.filter(~needs_split), plan)
    if not with_text_df.filter(needs_split).isEmpty():
        skewed_df = _build_index_entries(with_text_df.filter(needs_split)).selectExpr(
            "digest AS key", "text"
        )
        finer_plan = replace(plan, slack=plan.slack // 6)
        matches_df = matches_df.union(
            _find_repeated_ranges(skewed_df, finer_plan, scratch)
        )
    # Merge each passage's ranges before joining them back to all of its duplicates.
    passage_spans_df = _ranges_to_spans(matches_df.toDF("key", "start", "end")).toDF(
        "digest", "spans"
    )
    return (
        join_lookup(candidates_df, scratch.pin(passage_spans_df), ["digest"], "inner")
        .selectExpr("key", "start", "inline(spans) AS (low, high)")
        .selectExpr("key", "start + low AS start", "start + high AS end")
    )


def _ranges_to_spans(ranges_df: DataFrame) -> DataFrame:
    """Merge ``(key, start, end)`` ranges into maximal spans per key, returning ``(key, spans)``."""
    grouped_df = ranges_df.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )
    return grouped_df.select(
        "key", chunked_udf(_merge_range_lists, _SPANS_SCHEMA)("ranges").alias("spans")
    )


def _fingerprint_passages(texts: DataFrame, plan: _DedupPlan) -> DataFrame:
    """Return the location, anchor and 128-bit digest of every passage, without its text."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_texts = Texts.of(batch["text"])
            passages = split_passages(flat_texts, plan.window, plan.slack)
            text_idx = flat_texts.owner(passages.starts)
            digests = map(
                xxhash.xxh3_128_digest,
                flat_texts.excerpts(passages.starts, passages.ends),
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_idx),
                    "start": passages.starts - flat_texts.offsets[text_idx],
                    "end": passages.ends - flat_texts.offsets[text_idx],
                    "anchor": passages.anchors,
                    "digest": pa.array(digests, pa.binary()),
                    "periodic": passages.periodic,
                }
            )

    location_schema = f"key {dict(texts.dtypes)['key']}, start bigint, end bigint"
    return map_chunks(
        texts,
        fingerprint_batches,
        f"{location_schema}, anchor bigint, digest binary, periodic boolean",
    )


def _with_passage_text(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace each passage's location with its ``text``, joining each document only once."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_texts = Texts.of(batch["text"])
            passage_lists = batch["wanted"]
            text = pa.array(
                flat_texts.excerpts(*flat_texts.placed(passage_lists)), pa.binary()
            )
            metadata = pa.RecordBatch.from_struct_array(passage_lists.flatten())
            yield metadata.drop_columns(["start", "end"]).append_column("text", text)

    passage_list = F.collect_list(
        F.struct("anchor", "digest", "entries", "load", "start", "end")
    )
    doc_passages_df = passages.groupBy("key").agg(passage_list.alias("wanted"))
    joined_df = join_lookup(texts, doc_passages_df, ["key"], "inner").select(
        "text", "wanted"
    )
    schema = "anchor bigint, digest binary, entries int, load bigint, text binary"
    return map_chunks(joined_df, extract_passages, schema).distinct()


def _long_matches(passages: DataFrame, plan: _DedupPlan) -> DataFrame:
    """Return ``(digest, low, high)``: passage ranges covered by matches of at least ``plan.window``."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, plan.shard_passages):
            _, digests, contents = zip(*shard)
            texts = Texts.of(pa.array(contents, pa.binary()))
            match_lengths = RunLengthIndex(texts).matching_statistics()
            starts = np.flatnonzero(match_lengths >= plan.window)
            passage_idx = texts.owner(starts)
            lows = starts - texts.offsets[passage_idx]
            passage_idx, lows, highs = _merge_intervals_by_group(
                passage_idx, lows, lows + match_lengths[starts]
            )
            yield pa.record_batch(
                {
                    "digest": pa.array(digests, pa.binary()).take(passage_idx),
                    "low": lows,
                    "high": highs,
                }
            )

    return (
        passages.repartition(task_slots(passages.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .transform(_build_index_entries)
        .mapInArrow(find_matches, "digest binary, low bigint, high bigint")
    )


def _build_index_entries(passages: DataFrame) -> DataFrame:
    """Return ``(anchor, digest, text)`` rows, emitting a passage twice if it has duplicates."""
    return passages.select(
        "anchor", "digest", F.expr("explode(array_repeat(text, entries)) text")
    )


def _iter_shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[tuple]]:
    """Group anchor-sorted rows into shards of about ``size`` rows, never splitting an anchor."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    shard: list[tuple] = []
    for _, group in groupby(rows, key=itemgetter(0)):
        shard += group
        if len(shard) >= size:
            yield shard
            shard = []
    if shard:
        yield shard


def _merge_range_lists(range_lists: pa.ListArray) -> pa.ListArray:
    flat_ranges, offsets = arrays.unnest(range_lists)
    row_idx, starts, ends = _merge_intervals_by_group(
        arrays.offsets_to_parent_indices(offsets),
        flat_ranges.field("start").to_numpy(),
        flat_ranges.field("end").to_numpy(),
    )
    return arrays.make_list_array(
        arrays.make_struct_array(start=starts, end=ends), row_idx, len(range_lists)
    )


def _merge_intervals_by_group(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the intervals within each group; the result is sorted by group id and start."""
    starts, ends = arrays.merge_intervals(
        group_ids << 32 | starts, group_ids << 32 | ends
    )
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
