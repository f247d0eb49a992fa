"""Test that benchmark contamination detection matches a brute-force sliding-window scan."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from courtledger.llm import queries
from courtledger.llm.decontamination import decontaminate, find_contamination
from courtledger.llm.fm_index import PADDING, FMIndex
from courtledger.llm.suffixes import build_suffix_array
from tests.llm import corpus
from tests.llm.corpus import numbered, random_text, records

SYMBOL_SEQUENCES = st.lists(st.integers(1, 4), max_size=200).map(
    lambda symbols: [*symbols, 0]
)


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts, items, window_words=13):
    """Yield each text's word count, matched word count and sorted matching benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window_words + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window_words])].add(
                str(item_id)
            )
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        hit_positions, item_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield len(words), len(hit_positions), sorted(item_ids)


def summary(rows):
    return [(row["n_words"], row["n_hit"], row["item_ids"]) for row in rows]


@settings(deadline=None)
@given(SYMBOL_SEQUENCES)
def test_suffix_array_is_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.uint8)).tolist() == expected


def test_suffix_array_is_sorted_when_packed_rank_and_position_would_overflow():
    symbols = np.append(np.random.default_rng(0).integers(1, 3, 2_200_000), 0).astype(
        np.uint8
    )
    suffix_array = build_suffix_array(symbols)
    text = symbols.tobytes()
    prefixes = [text[start : start + 80] for start in suffix_array[::7]]
    assert prefixes == sorted(prefixes)


@settings(deadline=None)
@given(SYMBOL_SEQUENCES, st.lists(st.integers(1, 4), min_size=1, max_size=4))
def test_fm_index_locates_all_occurrences(symbols, pattern):
    symbols = [1, 2, 3, 4, *symbols]
    padded_pattern = np.array([[PADDING] * (4 - len(pattern)) + pattern])
    _, positions = FMIndex(np.array(symbols, np.uint8)).occurrences(padded_pattern)
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(positions) == expected


def test_query_matches_brute_force(spark, sample):
    texts = [doc["text"] for doc in corpus.read_sample_rows(sample, "documents")]
    items = [
        tuple(item.values()) for item in corpus.read_sample_rows(sample, "benchmark")
    ]
    rows = records(queries.benchmark_contamination(spark, str(sample)), "doc_id")
    assert any(row["contaminated"] for row in rows)
    for row, (n_words, n_hit, item_ids) in zip(
        rows, brute_force_contamination(texts, items), strict=True
    ):
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (
            n_words,
            n_hit,
            len(item_ids),
        )
        assert (
            row["items_sha256"]
            == hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        )
        assert row["contaminated"] == (n_hit > 0 and 20 * n_hit >= n_words)


def test_results_are_independent_of_shard_and_block_sizes(spark):
    rng = random.Random(1)
    words = ["a", "B", "é,", "d"]
    random_texts = [
        " ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(72)
    ]
    texts = random_texts[:60]
    items = [text[:16] for text in random_texts[60:]] + ["d d"]
    result_df = find_contamination(
        numbered(spark, texts),
        numbered(spark, items, "item_id"),
        window_words=5,
        shard_bytes=300,
        benchmark_block_bytes=80,
    )
    assert summary(records(result_df, "doc_id")) == list(
        brute_force_contamination(texts, enumerate(items), 5)
    )


def test_windows_do_not_cross_document_boundaries(spark):
    docs_df = spark.createDataFrame(
        [(0, "one two"), (1, "three")], "doc_id long, text string"
    )
    result_df = find_contamination(
        docs_df.coalesce(1), numbered(spark, ["two three"], "item_id")
    )
    assert [row["n_hit"] for row in records(result_df)] == [0, 0]


def test_drops_contaminated_documents_and_removes_spans_below_threshold(spark):
    item = random_text("item", 13)
    at_threshold = f"{item} {random_text(1, 247)}"
    below_threshold = f"né {item} {random_text(2, 247)}"
    docs_df = numbered(spark, [at_threshold, below_threshold, "clean", None])
    clean_df = decontaminate(
        find_contamination(docs_df, numbered(spark, [item], "item_id"))
    )
    texts = [row["text"] for row in records(clean_df, "doc_id")]
    assert texts == [f"né  {random_text(2, 247)}", "clean", None]


def test_handles_edge_case_rows(spark):
    long_text = "la " * 400_000 + "Needle-THREAD"
    docs = [
        (1, None),
        (2, ""),
        (3, "needle thread"),
        (3, "needle thread"),
        (4, long_text),
    ]
    items = [
        (10, "needle thread"),
        (10, "needle thread"),
        (9, "thread"),
        (None, "x"),
        (5, None),
    ]
    result_df = find_contamination(
        corpus.with_colliding_columns(
            corpus.table(spark, [*docs, (None, "x y")]), "n_hit", "hit_spans"
        ),
        corpus.table(spark, [*items, (6, "?!")], "item_id"),
    )
    rows = records(result_df, "doc_id")
    matched_ids = ["10", "9"]
    assert summary(rows) == [(0, 0, [])] * 2 + [(2, 2, matched_ids)] * 2 + [
        (400_002, 2, matched_ids),
        (2, 1, []),
    ]
    assert corpus.are_colliding_columns_preserved(rows)


def test_handles_empty_inputs(spark):
    assert find_contamination(
        numbered(spark, []), numbered(spark, ["a"], "item_id")
    ).isEmpty()
    result_df = find_contamination(
        numbered(spark, ["a b"]), numbered(spark, [], "item_id")
    )
    assert summary(records(result_df)) == [(2, 0, [])]
