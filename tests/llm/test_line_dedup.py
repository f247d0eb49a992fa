"""Tests that line deduplication removes duplicate blocks from later documents and nothing else."""

import random
from itertools import groupby, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtledger.llm import line_dedup, queries
from courtledger.llm.line_dedup import DuplicateBlockRule, remove_common_blocks
from courtledger.llm.patience import align, find_common_blocks
from tests.llm import corpus
from tests.llm.corpus import numbered, random_text, records


def text_of(*seeds):
    """Build a text with one line of about 70 characters per seed."""
    return "\n".join(random_text(seed, 11) for seed in seeds)


def get_cleaned_texts(spark, texts):
    return [
        row["text"]
        for row in records(remove_common_blocks(numbered(spark, texts)), "doc_id")
    ]


def reference_alignment(old, new, old_offset=0, new_offset=0):
    """Compute a patience diff recursively, using a quadratic search for the longest chain."""
    if not (old and new):
        return []
    if old[0] == new[0]:
        return [
            (old_offset, new_offset),
            *reference_alignment(old[1:], new[1:], old_offset + 1, new_offset + 1),
        ]
    if old[-1] == new[-1]:
        return [
            *reference_alignment(old[:-1], new[:-1], old_offset, new_offset),
            (old_offset + len(old) - 1, new_offset + len(new) - 1),
        ]
    chains = []
    for i, item in enumerate(old):
        if old.count(item) == new.count(item) == 1:
            candidates = (chain for chain in chains if chain[-1][1] < new.index(item))
            # Break ties between equally long chains in favour of the one that ends later.
            chains.insert(
                0, [*max(candidates, key=len, default=[]), (i, new.index(item))]
            )
    matches, i, j = [], 0, 0
    for k, m in [*max(chains, key=len), (len(old), len(new))] if chains else []:
        matches += [
            *reference_alignment(old[i:k], new[j:m], old_offset + i, new_offset + j),
            (old_offset + k, new_offset + m),
        ]
        i, j = k + 1, m + 1
    return matches[:-1]


def reference_matching_blocks(old, new):
    matches = enumerate(reference_alignment(old, new) if set(old) & set(new) else [])
    runs = groupby(
        matches, key=lambda entry: (entry[1][0] - entry[0], entry[1][1] - entry[0])
    )
    return [[pos for _, (_, pos) in run] for _, run in runs]


def brute_force_line_dedup(texts, rule=DuplicateBlockRule()):
    """Apply the dedup rule to the raw lines, aligning each document with all earlier ones."""
    documents = [text.split("\n") for text in texts]
    for doc_index, lines in enumerate(documents):
        removed_positions = {
            pos
            for earlier_doc in documents[:doc_index]
            for block in reference_matching_blocks(earlier_doc, lines)
            if sum(len(lines[pos]) for pos in block) >= rule.min_chars
            for pos in block
        }
        yield "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed_positions
        )


@given(st.text("abcdefgh"), st.text("abcdefgh"))
def test_alignment_pairs_equal_elements_in_order(old, new):
    matches = align(old, new)
    assert all(old[a] == new[b] for a, b in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert len(align(old, old)) == len(old)
    assert matches == reference_alignment(old, new)


def test_alignment_prefers_unique_line_anchors_over_longer_match():
    assert align("x...Uy", "zU...w") == [(4, 1)]
    assert find_common_blocks("xA..BCyD", "zA..BwCD") == [
        range(1, 5),
        range(6, 7),
        range(7, 8),
    ]


def test_query_matches_brute_force_and_keeps_every_distinct_line(spark, sample):
    texts = [doc["text"] for doc in corpus.read_sample_rows(sample, "documents")]
    actual = [
        row["text"] for row in records(queries.line_dedup(spark, str(sample)), "doc_id")
    ]
    assert actual == list(brute_force_line_dedup(texts)) != texts
    assert set("\n".join(actual).split("\n")) >= set("\n".join(texts).split("\n"))


def test_removes_blocks_copied_from_multiple_earlier_documents(spark):
    texts = [
        text_of(1, 2, 3),
        text_of(4, 5),
        text_of(6, 2, 3, 7, 4, 5),
        text_of(1, 2, 3),
    ]
    assert get_cleaned_texts(spark, texts) == [*texts[:2], text_of(6, 7), ""]


def test_keeps_coincidental_matches_unless_inside_duplicate_block(spark):
    texts = [f"{text_of(seed)}\nOh well." for seed in (30, 31)]
    assert get_cleaned_texts(spark, [*texts, f"{texts[0]}\n{text_of(40)}"]) == [
        *texts,
        text_of(40),
    ]


@pytest.mark.parametrize("holders", [16, 17, 21])
def test_removes_short_block_regardless_of_document_frequency(spark, holders):
    texts = [text_of("footer", seed) for seed in range(holders - 1)]
    expected = [
        texts[0],
        *(text_of(seed) for seed in range(1, holders - 1)),
        text_of(40),
    ]
    assert get_cleaned_texts(spark, [*texts, text_of("footer", 7, 40)]) == expected


def test_removes_passage_with_high_document_frequency(spark):
    texts = [text_of(seed, *"abcde") for seed in range(300)]
    assert get_cleaned_texts(spark, texts) == [
        texts[0],
        *(text_of(seed) for seed in range(1, 300)),
    ]


def test_removes_adjacent_common_passages_from_different_documents(spark):
    originals = [text_of(*"abcde"), text_of(*"fghij")]
    texts = [text_of(seed, *"abcdefghij") for seed in range(30)]
    assert get_cleaned_texts(spark, originals + texts) == originals + [
        text_of(seed) for seed in range(30)
    ]


def test_removes_passage_when_earliest_occurrences_cannot_be_aligned(spark):
    passage = random_text("passage", 60)
    unalignable = [
        f"\n{passage}\n".join(text_of(f"{part}{n}") for part in "abc")
        for n in range(20)
    ]
    texts = [f"{text_of(n)}\n{passage}\n{text_of(n + 100)}" for n in range(30)]
    expected = [*unalignable, texts[0], *(text_of(n, n + 100) for n in range(1, 30))]
    assert (
        get_cleaned_texts(spark, unalignable + texts)
        == expected
        == list(brute_force_line_dedup(unalignable + texts))
    )


def test_removes_passage_whose_lines_first_appear_in_separate_documents(spark):
    halves = ["the first half of a passage", "and the second half of it"]
    texts = ["\n".join([text_of(seed), *halves]) for seed in range(5)]
    assert get_cleaned_texts(spark, halves + texts) == [
        *halves,
        texts[0],
        *map(text_of, range(1, 5)),
    ]


def test_repeated_and_shuffled_lines_match_brute_force(spark):
    rng = random.Random(0)
    lines = [
        letter * size for letter in "abc" for size in (0, 1, 12, 20, 27, 39, 40, 70)
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(300)]
    assert get_cleaned_texts(spark, texts) == list(brute_force_line_dedup(texts))


@pytest.mark.parametrize("count", [200, 800])
def test_line_repeated_in_every_document_needs_one_alignment_per_document(
    spark, monkeypatch, count
):
    pair_counts = []
    original_aligned_lines = line_dedup._aligned_lines

    def count_and_align(outlines, candidate_pairs, rule):
        pair_counts.append(candidate_pairs.count())
        return original_aligned_lines(outlines, candidate_pairs, rule)

    monkeypatch.setattr(line_dedup, "_aligned_lines", count_and_align)
    unique_seeds = [
        [f"{n}{part}" for part in "abcde"[: 3 + n % 3]] for n in range(count)
    ]
    texts = [
        text_of(first, "frame", *middle, "frame", last)
        for first, *middle, last in unique_seeds
    ]
    assert (
        get_cleaned_texts(spark, texts) == texts
        and list(brute_force_line_dedup(texts[:50])) == texts[:50]
    )
    assert sum(pair_counts) == count - 1


def test_edge_case_rows(spark):
    long_text = text_of(*range(100, 20_100))
    cases = [
        ((1, None), None),
        ((2, ""), ""),
        ((3, text_of(1, 2)), text_of(1, 2)),
        ((3, text_of(1, 2)), text_of(1, 2)),
        ((4, text_of(2, 3)), text_of(3)),
        ((4, text_of(2, 3)), text_of(3)),
        ((5, long_text), long_text),
        ((6, f"new\n{long_text}\nend"), "new\nend"),
        ((None, text_of(4, 3)), text_of(4)),
    ]
    input_df = corpus.with_colliding_columns(
        corpus.table(spark, [doc for doc, _ in cases]), "n_lines"
    )
    rows = records(remove_common_blocks(input_df), "doc_id")
    assert [row["text"] for row in rows] == [expected for _, expected in cases]
    assert [row["n_lines"] for row in rows] == [0, 0, 2, 2, 2, 2, 20_000, 20_002, 2]
    assert corpus.are_colliding_columns_preserved(rows)


def test_empty_input(spark):
    assert get_cleaned_texts(spark, []) == []
