"""Tests that substring deduplication removes exactly the bytes covered by repeated windows."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from courtledger.llm import queries, substring_dedup
from courtledger.llm.anchors import split_passages
from courtledger.llm.run_length_index import RunLengthIndex
from courtledger.llm.substring_dedup import (
    find_repeated_passages,
    remove_duplicate_substrings,
)
from courtledger.llm.texts import Texts
from tests.llm import corpus
from tests.llm.corpus import numbered, random_text, records

TEXTS = st.lists(st.text("ab\0", max_size=40), min_size=1, max_size=5)


def brute_force_substring_dedup(texts, width):
    """Yield the removed spans and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]

    def hash_windows(content):
        return (
            hash(content[pos : pos + width]) for pos in range(len(content) - width + 1)
        )

    counts = Counter(window for content in contents for window in hash_windows(content))
    for content in contents:
        duplicate_mask = bytearray(len(content))
        for pos, window in enumerate(hash_windows(content)):
            if counts[window] > 1:
                duplicate_mask[pos : pos + width] = b"x" * width
        kept_bytes = b"".join(
            content[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        yield [run.span() for run in re.finditer(b"x+", duplicate_mask)], kept_bytes


def brute_force_repeated_word_ranges(contents, width):
    """Yield the word ranges covered by repeated n-grams for each byte string."""
    tokenized_texts = [content.lower().split() for content in contents]

    def hash_ngrams(words):
        return [
            hash(tuple(words[pos : pos + width]))
            for pos in range(len(words) - width + 1)
        ]

    counts = Counter(ngram for words in tokenized_texts for ngram in hash_ngrams(words))
    for words in tokenized_texts:
        duplicate_mask = bytearray(len(words))
        for pos, ngram in enumerate(hash_ngrams(words)):
            if counts[ngram] > 1:
                duplicate_mask[pos : pos + width] = b"x" * width
        yield [match.span() for match in re.finditer(b"x+", duplicate_mask)]


def outcome(rows):
    return [
        ([tuple(span.values()) for span in row["removed_spans"]], row["kept"])
        for row in rows
    ]


def assert_equal_windows_colocated(texts, width, slack):
    batch = Texts.of(pa.array(texts))
    data = batch.data.tobytes()
    seen_positions = []
    anchor_by_window = {}
    for start, end, anchor, is_periodic in zip(*split_passages(batch, width, slack)):
        positions = range(start, end - width + 1)
        windows = [data[pos : pos + width] for pos in positions]
        assert 0 < len(positions) <= width and (
            is_periodic or len(set(windows)) == len(windows)
        )
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        seen_positions += positions
    bounds = zip(batch.offsets, batch.offsets[1:])
    assert seen_positions == [
        pos for start, end in bounds for pos in range(start, end - width + 1)
    ]


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_matching_statistics_equal_longest_repeated_prefix_lengths(texts):
    suffixes = [text[pos:] for text in texts for pos in range(len(text))]
    prefix_counts = Counter(
        suffix[: n + 1] for suffix in suffixes for n in range(len(suffix))
    )
    expected = [
        sum(prefix_counts[suffix[: n + 1]] > 1 for n in range(len(suffix)))
        for suffix in suffixes
    ]
    assert (
        RunLengthIndex(Texts.of(pa.array(texts))).matching_statistics().tolist()
        == expected
    )


def test_duplicate_texts_add_few_index_runs():
    single_copy_runs, many_copy_runs = (
        RunLengthIndex(Texts.of(pa.array([random_text(0, 100)] * n))).runs
        for n in (1, 50)
    )
    assert many_copy_runs <= single_copy_runs + 2


@settings(deadline=None, max_examples=200)
@given(TEXTS, st.integers(0, 5))
def test_equal_windows_get_equal_anchors(texts, slack):
    assert_equal_windows_colocated(texts, 6, slack)


def test_anchors_are_consistent_across_long_text():
    noise = "".join(random.Random(0).choices("ab", k=60_000))
    assert_equal_windows_colocated([noise + "abc" * 20_000], 12, 9)


def test_query_matches_brute_force(spark, sample):
    texts = [doc["text"] for doc in corpus.read_sample_rows(sample, "documents")]
    rows = records(queries.substring_dedup(spark, str(sample)), "doc_id")
    expected = list(brute_force_substring_dedup(texts, 400))
    passage_counts = [
        len(ranges)
        for ranges in brute_force_repeated_word_ranges(list(zip(*expected))[1], 51)
    ]
    assert [row["n_passages"] for row in rows] == passage_counts and any(passage_counts)
    for row, text, (spans, kept_bytes) in zip(rows, texts, expected, strict=True):
        assert row["n_repeats"] == row["n_spans"] + row["n_passages"]
        size = len(text.encode())
        assert (row["n_bytes"], row["n_removed"]) == (size, size - len(kept_bytes))
        assert row["n_spans"] == len(spans)
        assert row["kept_sha256"] == hashlib.sha256(kept_bytes).hexdigest()


def test_skewed_anchor_split_across_shards_finds_all_matches(spark):
    rng = random.Random(0)

    def generate_noise():
        return "".join(rng.choices("abé", k=rng.randint(0, 30)))

    texts = [
        generate_noise() + "the common middle" + generate_noise() for _ in range(200)
    ]
    result_df = remove_duplicate_substrings(
        numbered(spark, texts), min_bytes=24, shard_passages=8
    )
    assert outcome(records(result_df, "doc_id")) == list(
        brute_force_substring_dedup(texts, 24)
    )


def test_exact_duplicates_are_removed_only_via_index_matches(spark, monkeypatch):
    original_long_matches = substring_dedup._long_matches
    monkeypatch.setattr(
        substring_dedup,
        "_long_matches",
        lambda *args: original_long_matches(*args).limit(0),
    )
    rows = records(
        remove_duplicate_substrings(numbered(spark, [random_text(0, 300)] * 3))
    )
    assert [row["removed_spans"] for row in rows] == [[]] * 3


def test_edge_case_rows(spark):
    shared_text = random_text(1, 100).replace("é", "e")
    long_text = f"{random_text(2, 150_000)}<{shared_text[:400]}>"
    docs = [
        (1, None),
        (2, ""),
        (3, random_text(3, 90)),
        (3, random_text(3, 90)),
        (4, shared_text[:400]),
    ]
    docs += [(5, shared_text[:399]), (6, "a" * 400), (7, "b" * 401)]
    docs += [(8, long_text), (None, "xy" * 50_000)]
    input_df = corpus.with_colliding_columns(
        corpus.table(spark, docs), "kept", "removed_spans"
    )
    rows = records(remove_duplicate_substrings(input_df), "doc_id")
    assert outcome(rows) == list(
        brute_force_substring_dedup([text for _, text in docs], 400)
    )
    assert [len(row["kept"]) for row in rows[:8]] == [0, 0, 0, 0, 0, 399, 400, 0]
    assert corpus.are_colliding_columns_preserved(rows)


def test_finds_repeated_passages_of_short_words_by_word_ngrams(spark):
    words = [f"w{n}" for n in range(51)]
    docs = [
        (1, " ".join(words)),
        (2, f"{random_text(2, 9)} " + "\n ".join(words).upper() + " end"),
    ]
    docs += [(3, " ".join(["other", *words[1:]])), (4, None), (5, ""), (6, "la " * 52)]
    docs += [
        (7, random_text(7, 60)),
        (7, random_text(7, 60)),
        (None, f"{random_text(8, 100_000)} {docs[0][1]}"),
    ]
    input_df = corpus.with_colliding_columns(
        corpus.table(spark, docs), "repeated_words"
    )
    rows = records(find_repeated_passages(input_df), "doc_id")
    actual = [[tuple(span.values()) for span in row["repeated_words"]] for row in rows]
    assert actual == list(
        brute_force_repeated_word_ranges(
            [(text or "").encode() for _, text in docs], 51
        )
    )
    assert actual[:3] == [
        [(0, 51)],
        [(9, 60)],
        [],
    ] and corpus.are_colliding_columns_preserved(rows)


def test_empty_input(spark):
    assert records(find_repeated_passages(numbered(spark, []))) == []
    assert records(remove_duplicate_substrings(numbered(spark, []))) == []
