"""Remove blocks of lines that a document shares with an earlier document.

The result equals a patience diff against every earlier document, but only a few pairs are aligned.
A line can only be removed as part of a *passage*: a minimal run of lines long enough to count as a
block. Each document is first aligned with the earliest document containing each of its passages.
Remaining lines are then checked against progressively more of the other documents containing them,
until all candidates are exhausted. No pair is aligned twice.

A document's *signature* is its shared lines, with a gap marker for each run of unshared lines.
Documents with the same signature align identically, so only the earliest is tried, no matter how
many pages were generated from the same template.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm import arrays
from courtledger.llm.frames import (
    skew_aware_join,
    join_outputs,
    row_key,
    text_digest,
    workspace,
)
from courtledger.llm.patience import find_common_blocks
from courtledger.llm.texts import chunked_udf
from courtledger.operators.keyed import semi_join, join_lookup
from courtledger.storage.scratch import ScratchDir, pin

_MAX_RANK = 2**63 - 1
# The number of candidate documents tried per passage grows by this factor on each pass.
_WIDTH_GROWTH_FACTOR = 16
_PASSAGES_SCHEMA = "array<struct<place: int, passage: bigint>>"


@dataclass(frozen=True)
class DuplicateBlockRule:
    """Treat aligned blocks of at least ``min_chars`` characters as duplicates, however frequent."""

    min_chars: int = 40


def remove_common_blocks(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    rule: DuplicateBlockRule = DuplicateBlockRule(),
) -> DataFrame:
    """Remove duplicate blocks from the text and add ``n_lines`` and ``removed_lines``.

    Both columns refer to the original text, and line indices are zero-based. Lines are split on
    line feeds and compared exactly. Documents are ordered by integer id, so the first occurrence of
    a line is always kept. A document that loses all its lines is kept with an empty text.

    Null or empty texts have no lines and are left unchanged. Long texts are not truncated. Null ids
    sort last. Rows with the same id, including duplicate rows, are not aligned with each other.
    Empty input produces empty output. Existing columns with the same names as the added ones are
    overwritten; all others are preserved.
    """
    key = row_key(id_col, text_col)
    lines = F.split(F.nullif(F.col(text_col), F.lit("")), "\n")
    with workspace(docs.sparkSession) as scratch:
        hashed_docs = scratch.pin(
            docs.filter(F.col(text_col) != "")
            .select(
                key.alias("key"),
                F.coalesce(F.col(id_col).cast("bigint"), F.lit(_MAX_RANK)).alias(
                    "rank"
                ),
                text_digest(text_col).alias("digest"),
                F.transform(lines, lambda line: F.xxhash64(line)).alias("hashes"),
                F.transform(lines, lambda line: F.length(line)).alias("lengths"),
            )
            .distinct()
        )
        first_ranks = hashed_docs.groupBy("digest").agg(F.min("rank").alias("first"))
        ranked = scratch.pin(join_lookup(hashed_docs, first_ranks, ["digest"]))
        line_indices = F.sort_array(F.collect_set("place")).alias("lines")
        removed = pin(
            _find_duplicate_lines(ranked, rule, scratch)
            .groupBy("key")
            .agg(line_indices)
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "n_lines": F.coalesce(F.array_size(lines), F.lit(0)),
            "removed_lines": F.coalesce(result["lines"], F.array().cast("array<int>")),
            text_col: F.coalesce(_drop_lines(lines, result["lines"]), text_col),
        }

    return join_outputs(docs, key, removed, build_output_columns)


def _find_duplicate_lines(
    ranked: DataFrame, rule: DuplicateBlockRule, scratch: ScratchDir
) -> DataFrame:
    """Return ``(key, place)`` for each line to remove. The result may contain repeated rows."""
    # An exact duplicate aligns as one block, and later texts only need to check its original.
    total_chars = F.aggregate("lengths", F.lit(0), lambda acc, length: acc + length)
    duplicates = ranked.filter(
        F.expr("rank > first") & (total_chars >= rule.min_chars)
    ).selectExpr("key", "explode(sequence(0, size(hashes) - 1)) AS place")
    originals = ranked.filter("rank = first")
    shared_passages = scratch.pin(_find_shared_passages(originals, rule))
    later_occurrences = shared_passages.filter("rank > first")
    tried_pairs = later_occurrences.selectExpr("key", "first AS rank").distinct()
    matched = scratch.pin(_aligned_lines(originals, tried_pairs, rule))
    duplicates = duplicates.unionByName(matched)
    remaining = scratch.pin(
        later_occurrences.join(matched, ["key", "place"], "left_anti")
    )
    if remaining.isEmpty():
        return duplicates
    postings = _deduplicate_postings(
        semi_join(shared_passages, remaining, ["passage"]), originals, scratch
    )
    width = _WIDTH_GROWTH_FACTOR
    while not remaining.isEmpty():
        new_pairs = scratch.pin(
            _find_alignment_candidates(remaining, postings, width).subtract(tried_pairs)
        )
        matched = scratch.pin(_aligned_lines(originals, new_pairs, rule))
        duplicates = duplicates.unionByName(matched)
        tried_pairs = tried_pairs.union(new_pairs)
        unresolved = semi_join(
            remaining, postings.filter(F.col("holdings") > width), ["passage"]
        )
        remaining = scratch.pin(unresolved.join(matched, ["key", "place"], "left_anti"))
        width *= _WIDTH_GROWTH_FACTOR
    return duplicates


def _find_shared_passages(originals: DataFrame, rule: DuplicateBlockRule) -> DataFrame:
    """Return a row per line and shared passage, with the passage's lowest rank as ``first``."""
    passages_udf = chunked_udf(
        lambda *columns: _fingerprint_passages(*columns, rule.min_chars),
        _PASSAGES_SCHEMA,
        1 << 16,
    )
    doc_passages = originals.select(
        "key", "rank", passages_udf("hashes", "lengths").alias("passages")
    )
    lines = doc_passages.selectExpr("key", "rank", "inline(passages)")
    rank_ranges = lines.groupBy("passage").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    return join_lookup(
        lines, rank_ranges.filter("first < last").drop("last"), ["passage"], "inner"
    )


def _deduplicate_postings(
    postings: DataFrame, originals: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Keep the postings of the earliest document with each signature.

    Returns ``(passage, rank, holdings)``, where ``holdings`` counts the postings kept per passage.
    """
    postings = scratch.pin(postings.select("passage", "key", "rank").distinct())
    lines = scratch.pin(
        originals.join(postings, "key", "left_semi").selectExpr(
            "key", "rank", "size(hashes) AS size", "posexplode(hashes) AS (place, line)"
        )
    )
    is_shared = (F.min("rank") < F.max("rank")).alias("shared")
    line_stats = lines.groupBy("line").agg(F.count("*").alias("uses"), is_shared)
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line"))).alias(
        "lines"
    )
    gaps = "transform(lines, (one, no) -> one.place > nvl(get(lines, no - 1).place, -1) + 1)"
    signature = F.expr(
        f"to_json(struct(lines.line, {gaps}, element_at(lines, -1).place < size - 1))"
    )
    first_ranks = (
        skew_aware_join(lines, scratch.pin(line_stats.filter("shared")), "line", "uses")
        .groupBy("key", "rank", "size")
        .agg(sorted_lines)
        .groupBy(text_digest(signature))
        .agg(F.min("rank").alias("rank"))
    )
    deduplicated = postings.join(first_ranks, "rank", "left_semi").select(
        "passage", "rank"
    )
    posting_counts = deduplicated.groupBy("passage").agg(F.count("*").alias("holdings"))
    return scratch.pin(join_lookup(deduplicated, posting_counts, ["passage"]))


def _fingerprint_passages(
    hashes: pa.ListArray, lengths: pa.ListArray, min_chars: int
) -> pa.ListArray:
    """Return each text's line indices, paired with the fingerprints of their passages.

    Every run of ``min_chars`` characters that contains a line also contains one of its passages:
    either the shortest one ending at that line, or one ending where the run reaches ``min_chars``.
    """
    flat_hashes, offsets = arrays.unnest(hashes)
    lines = np.arange(len(flat_hashes))
    parent_indices = arrays.offsets_to_parent_indices(offsets)
    char_offsets = arrays.lengths_to_offsets(lengths.flatten().to_numpy())
    forward_stops = np.maximum(
        np.searchsorted(char_offsets, char_offsets[:-1] + min_chars), lines + 1
    )
    backward_starts = np.minimum(
        np.searchsorted(char_offsets, char_offsets[1:] - min_chars, side="right") - 1,
        lines,
    )

    # When runs share an end, each is assigned only its first line; shorter runs cover the rest.
    # This keeps the number of passages per line small, even among thousands of blank lines.
    line_counts = np.where(
        forward_stops == np.append(forward_stops[1:], -1), 1, forward_stops - lines - 1
    )
    positions = np.concatenate([lines, arrays.ranges(lines, line_counts)])
    starts = np.concatenate([backward_starts, np.repeat(lines, line_counts)])
    stops = np.concatenate([lines + 1, np.repeat(forward_stops, line_counts)])
    text_ids = parent_indices[positions]
    valid = np.flatnonzero(
        (starts >= offsets[text_ids]) & (stops <= offsets[text_ids + 1])
    )
    valid = valid[np.argsort(text_ids[valid], kind="stable")]
    positions = positions[valid]
    starts = starts[valid]
    stops = stops[valid]
    text_ids = text_ids[valid]

    # Sum the line hashes with weights 1, 3, 5, ... A collision only adds an extra candidate pair.
    values = flat_hashes.to_numpy()
    sums = arrays.lengths_to_offsets(values)
    weighted_sums = arrays.lengths_to_offsets(values * (2 * lines + 1))
    fingerprints = (
        weighted_sums[stops]
        - weighted_sums[starts]
        - 2 * starts * (sums[stops] - sums[starts])
    )
    columns = [(positions - offsets[text_ids]).astype(np.int32), fingerprints]
    passages = pa.StructArray.from_arrays(columns, ["place", "passage"])
    return arrays.make_list_array(passages, text_ids, len(hashes))


def _find_alignment_candidates(
    remaining: DataFrame, postings: DataFrame, width: int
) -> DataFrame:
    """Return ``(key, rank)`` pairs of texts and earlier documents sharing a remaining passage.

    If a passage has more than ``width`` postings, they are hashed into ``width`` buckets and only
    the earliest in each bucket is used.
    """
    bucket = F.expr(f"IF(holdings > {width}, pmod(xxhash64(rank), {width}), rank)")
    candidates = (
        semi_join(postings, remaining, ["passage"])
        .groupBy("passage", bucket.alias("lot"))
        .agg(F.min("rank").alias("holder"))
    )
    pairs = join_lookup(remaining, candidates.drop("lot"), ["passage"], "inner")
    return pairs.filter("holder < rank").selectExpr("key", "holder AS rank").distinct()


def _aligned_lines(
    outlines: DataFrame, partners: DataFrame, rule: DuplicateBlockRule
) -> DataFrame:
    """Align each pair in ``partners`` and return ``(key, place)`` for lines in duplicate blocks."""

    def find_duplicate_indices(
        old: list[int], new: list[int], lengths: list[int]
    ) -> list[int]:
        indices = []
        for block in find_common_blocks(old, new):
            if sum(lengths[block.start : block.stop]) >= rule.min_chars:
                indices += block
        return indices

    def align_batch(*columns: pa.ListArray) -> pa.ListArray:
        pairs = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [find_duplicate_indices(*pair) for pair in pairs], pa.list_(pa.int32())
        )

    later_docs = partners.join(outlines.select("key", "hashes", "lengths"), "key")
    pairs = join_lookup(
        later_docs, outlines.selectExpr("rank", "hashes AS earlier"), ["rank"], "inner"
    )
    line_indices = chunked_udf(align_batch, "array<int>", limit=1 << 16)(
        "earlier", "hashes", "lengths"
    )
    return (
        pairs.select("key", line_indices.alias("places"))
        .selectExpr("key", "explode(places) AS place")
        .distinct()
    )


def _drop_lines(lines: Column, places: Column) -> Column:
    """Drop the lines at the sorted indices in ``places`` and join the rest, in linear time."""

    def build_mask_segment(position: Column, index: Column) -> Column:
        num_kept = position - F.coalesce(F.get(places, index - 1), F.lit(-1)) - 1
        return F.array_append(F.array_repeat(F.lit(False), num_kept), True)

    drop_mask = F.flatten(F.transform(places, build_mask_segment))
    kept_lines = F.zip_with(
        drop_mask,
        lines,
        lambda is_dropped, line: F.when(~is_dropped.eqNullSafe(True), line),
    )
    return F.array_join(kept_lines, "\n")
