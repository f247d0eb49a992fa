"""Detect benchmark contamination in a training corpus, using one FM-index per shard.

A shard is a batch of whole documents in the order a task reads them, so the corpus is never
shuffled. The benchmark is broadcast in size-bounded blocks, with one corpus pass per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm import arrays
from courtledger.llm.fm_index import ABSENT, PADDING, FMIndex
from courtledger.llm.frames import reduce_over_blocks, with_outputs
from courtledger.llm.suffixes import FIRST_LETTER, join_with_separators
from courtledger.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    CHUNK_BYTES,
    Words,
    chunked_udf,
    cut_spans,
)

_SPANS_SCHEMA = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_SEARCH_RESULT_SCHEMA = f"struct<n_words: bigint, spans: {_SPANS_SCHEMA}, item_ids: array<string>, rest: binary>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    window_words: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = CHUNK_BYTES,
    benchmark_block_bytes: int = 1 << 22,
) -> DataFrame:
    """Flag the words in each document that match a window of ``benchmark (item_id, text)``.

    Text is split on every non-alphanumeric ASCII character, and A-Z is lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. Adds:

    - ``n_words`` and ``n_hit``: the total word count and the count covered by a matching window;
    - ``hit_spans``: the maximal runs of matched words, as word indices and UTF-8 byte offsets;
    - ``without_hits``: the text with those spans removed, or null if there are none;
    - ``item_ids``: the distinct ids of the matched items, sorted as strings;
    - ``contaminated``: whether at least one word, and at least ``min_hit_percent`` of all, matched.

    Null or empty text has no words, and text longer than ``shard_bytes`` enlarges its shard.
    Duplicate documents get the same result, and duplicate items count once. An item with a null id
    still matches but is omitted from ``item_ids``. An empty benchmark matches nothing, and empty
    ``docs`` returns no rows. Existing columns with an output name are replaced; all others are
    preserved.
    """

    def search_block(df: DataFrame, block: DataFrame) -> DataFrame:
        windows = df.sparkSession.sparkContext.broadcast(
            _BenchmarkWindows(block.toArrow(), window_words)
        )
        search_udf = chunked_udf(
            lambda texts, spans: _search_shard(texts, spans, windows.value),
            _SEARCH_RESULT_SCHEMA,
            shard_bytes,
        )
        return with_outputs(df, search_udf(text_col, "hit_spans"), _accumulate_hits)

    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    initial_df = docs.withColumns(
        {
            "hit_spans": F.array().cast(_SPANS_SCHEMA),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    result_df = reduce_over_blocks(
        initial_df, items, F.octet_length("text"), benchmark_block_bytes, search_block
    )
    n_hit = F.expr(
        "aggregate(hit_spans, 0L, (n, span) -> n + span.end_word - span.first_word)"
    )
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
    return result_df.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})


def decontaminate(flagged_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop documents flagged by :func:`find_contamination` and remove matched spans from the rest."""
    cleaned_text = F.coalesce("without_hits", text_col)
    return flagged_df.filter("NOT contaminated").withColumn(text_col, cleaned_text)


class _BenchmarkWindows:
    """The distinct windows of a benchmark block, with an inverted index from window to items."""

    def __init__(self, items: pa.Table, width: int) -> None:
        words = Words(items["text"].combine_chunks(), PUNCTUATION_SPLIT_TABLE)
        item_lengths = np.diff(words.offsets)
        window_counts = np.where(
            item_lengths > 0, np.maximum(item_lengths - width + 1, 1), 0
        )
        item_indices = np.repeat(np.arange(len(items)), window_counts)
        window_ends = arrays.ranges(
            words.offsets[1:] - window_counts + 1, window_counts
        )
        codes = np.full((len(window_ends), width), len(words.vocabulary), np.int32)
        for offset in range(1, width + 1):
            in_bounds = item_lengths[item_indices] >= offset
            codes[in_bounds, -offset] = words.codes[window_ends[in_bounds] - offset]
        self._vocabulary = words.vocabulary
        self._codes, window_ids = np.unique(codes, axis=0, return_inverse=True)
        self._holders = item_indices[np.argsort(window_ids)]
        self._holder_offsets = arrays.lengths_to_offsets(np.bincount(window_ids))
        self._item_ids = items["item_id"].combine_chunks()
        self.lengths = (self._codes < len(words.vocabulary)).sum(axis=1)

    def spelled_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode the windows as FM-index symbols, using a shard's ``vocabulary``."""
        benchmark_codes = (
            pc.index_in(vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        symbols = np.full(len(self._vocabulary) + 1, ABSENT, np.int32)
        symbols[benchmark_codes[benchmark_codes >= 0]] = (
            np.flatnonzero(benchmark_codes >= 0) + FIRST_LETTER
        )
        symbols[-1] = PADDING
        return symbols[self._codes]

    def item_ids(
        self, window_ids: np.ndarray, doc_indices: np.ndarray, n_docs: int
    ) -> pa.ListArray:
        """Return, for each of ``n_docs`` documents, the ids of the items with a matching window."""
        pairs, _ = arrays.tally(doc_indices << 32 | window_ids)
        doc_indices = pairs >> 32
        window_ids = pairs & 0xFFFFFFFF
        starts = self._holder_offsets[window_ids]
        counts = self._holder_offsets[window_ids + 1] - starts
        item_indices = self._holders[arrays.ranges(starts, counts)]
        pairs, _ = arrays.tally(np.repeat(doc_indices, counts) << 32 | item_indices)
        return arrays.make_list_array(
            self._item_ids.take(pairs & 0xFFFFFFFF), pairs >> 32, n_docs
        )


def _search_shard(
    texts: pa.Array, prior_spans: pa.ListArray, windows: _BenchmarkWindows
) -> pa.StructArray:
    """Index the texts, locate the windows, and merge the matches with ``prior_spans``."""
    words = Words(texts, PUNCTUATION_SPLIT_TABLE)
    symbol_dtype = np.min_scalar_type(len(words.vocabulary) + FIRST_LETTER)
    index = FMIndex(join_with_separators(words.codes, words.offsets, symbol_dtype))
    window_ids, positions = index.occurrences(windows.spelled_in(words.vocabulary))

    doc_starts = words.offsets + np.arange(len(texts) + 1)
    prior_spans, prior_offsets = arrays.unnest(prior_spans)
    prior_doc_starts = doc_starts[arrays.offsets_to_parent_indices(prior_offsets)]
    starts, ends = arrays.merge_intervals(
        np.append(
            positions, prior_doc_starts + prior_spans.field("first_word").to_numpy()
        ),
        np.append(
            positions + windows.lengths[window_ids],
            prior_doc_starts + prior_spans.field("end_word").to_numpy(),
        ),
    )
    span_docs = np.searchsorted(doc_starts, starts, side="right") - 1
    spans = arrays.make_struct_array(
        first_word=starts - doc_starts[span_docs],
        end_word=ends - doc_starts[span_docs],
        start=words.byte_spans(starts - span_docs)[0],
        end=words.byte_spans(ends - span_docs - 1)[1],
    )
    match_docs = np.searchsorted(doc_starts, positions, side="right") - 1
    spans = arrays.make_list_array(spans, span_docs, len(texts))
    return arrays.make_struct_array(
        n_words=np.diff(words.offsets),
        spans=spans,
        item_ids=windows.item_ids(window_ids, match_docs, len(texts)),
        rest=cut_spans(texts, spans),
    )


def _accumulate_hits(found: Column) -> dict[str, Column]:
    item_ids = F.array_sort(
        F.array_compact(F.array_union("item_ids", found["item_ids"]))
    )
    return {
        "n_words": found["n_words"],
        "hit_spans": found["spans"],
        "without_hits": found["rest"].cast("string"),
        "item_ids": item_ids,
    }
