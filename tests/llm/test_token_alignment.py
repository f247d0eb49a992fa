"""Tests for token alignment against a byte-level reference.

The reference encodes whole texts with the tokenizers and sentencepiece libraries.
"""

import hashlib
import json
import os
import re
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from courtledger.llm import queries, token_alignment
from courtledger.llm.shared_cuts import find_group_ends
from courtledger.llm.subwords import ByteLevelTokenizer, SentencePieceTokenizer
from courtledger.llm.token_alignment import (
    align_tokens,
    count_links,
    with_token_groups,
    with_link_support,
)
from courtledger.storage.scratch import pin
from tests.llm.corpus import (
    are_colliding_columns_preserved,
    numbered,
    random_text,
    records,
    read_sample_rows,
    table,
    with_colliding_columns,
)
from tests.plans import get_physical_plan

METRIC_COLUMNS = (
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
)
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  two  spaces   ",
        "ends in one ",
        "\n \n\t x",
        "it's 2024, isn't it?",
    ),
    *("<|endoftext|> <s></s><unk> <0x41>", "a \u2581 piece", "nul\x00 \ufffd \ufb01"),
    *(
        "no\xa0 break\u2003 em\u3000 wide\x85 next",
        "日本語のテキスト 🙂🙂",
        "é à ê  é",
        "a" * 5001,
    ),
]


@cache
def pair():
    tokenizer_a = ByteLevelTokenizer.read(queries.BYTE_LEVEL_FILE)
    return tokenizer_a, SentencePieceTokenizer.read(queries.PIECES_FILE)


@cache
def libraries():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    tokenizer_a = tokenizers.Tokenizer.from_file(
        str(tokenizer_dir / queries.BYTE_LEVEL_FILE)
    )
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.PIECES_FILE)
    )


def piece_to_bytes(piece):
    if re.fullmatch("<0x..>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("\u2581", " ").encode()


def reference_groups_and_links(text):
    """Derive token groups and links from the tokens that cover each byte.

    Vocabulary entries of tokenizer A have one character per byte.
    """
    tokenizer_a, tokenizer_b = libraries()
    ids_b = tokenizer_b.encode(text or "")
    pieces = [piece_to_bytes(tokenizer_b.id_to_piece(token_id)) for token_id in ids_b]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], []
    ids_a = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    tokens_by_side = [tokenizer_a.id_to_token(token_id) for token_id in ids_a], pieces
    byte_to_token = (
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in tokens_by_side
    )
    links = [
        (ids_a[i], ids_b[j]) for i, j in dict.fromkeys(zip(*byte_to_token, strict=True))
    ]
    ends = [list(accumulate(map(len, tokens))) for tokens in tokens_by_side]
    shared_ends = set(ends[0]) & set(ends[1])
    groups = [([], []) for _ in shared_ends]
    for side, ids in enumerate((ids_a, ids_b)):
        group_index = 0
        for token_id, end in zip(ids, ends[side]):
            groups[group_index][side].append(token_id)
            group_index += end in shared_ends
    return groups, links


def brute_force_metrics(texts):
    alignments = [reference_groups_and_links(text) for text in texts]
    counts = Counter(link for _, links in alignments for link in set(links))
    max_counts = Counter()
    for (id_a, _), count in counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    for groups, links in alignments:
        serialised = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[0]] for link in links),
            sum(counts[link] for link in links),
            serialised and hashlib.sha256(serialised.encode()).hexdigest(),
        )


def collect_query_metrics(spark, data_dir):
    result_df = queries.tokenizer_alignment(spark, str(data_dir))
    bigint_dtypes = [(name, "bigint") for name in ("doc_id", *METRIC_COLUMNS[:-1])]
    assert result_df.dtypes == [*bigint_dtypes, ("groups_sha256", "string")]
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    return [
        tuple(row[name] for name in METRIC_COLUMNS)
        for row in records(result_df, "doc_id")
    ]


@given(st.lists(st.lists(st.sampled_from("ab=.."), max_size=60), max_size=4))
def test_group_ends_equal_shared_token_boundaries(texts):
    texts = ["".join(markers) + "=" * bool(markers) for markers in texts]
    markers = np.array(list("".join(texts)), str)
    ends_a, ends_b = (
        np.flatnonzero((markers == side) | (markers == "=")) + 1 for side in "ab"
    )
    offsets = np.array(
        [0, *accumulate(text.count("a") + text.count("=") for text in texts)]
    )
    assert np.array_equal(
        find_group_ends(ends_a, ends_b, offsets), np.intersect1d(ends_a, ends_b)
    )


def test_million_tokens_without_shared_boundary_form_one_group():
    ends_a = np.arange(2, 2_000_001, 2)
    ends_b = np.append(np.arange(1, 2_000_000, 2), 2_000_000)
    assert find_group_ends(ends_a, ends_b, np.array([0, len(ends_a)])).tolist() == [
        2_000_000
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("the's 1.é語   \n\t\xa0\u2009\x1c") | st.text(), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    actual = token_alignment._align(pa.array(texts, pa.string()), *pair()).to_pylist()
    for text, row in zip(texts, actual, strict=True):
        groups, links = reference_groups_and_links(text)
        for side, name in enumerate(("ids_a", "ids_b")):
            assert row[name] == [
                token_id for group in groups for token_id in group[side]
            ]
        assert (len(row["path"]), row["path"].count("=")) == (len(links), len(groups))


def test_query_matches_brute_force(spark, sample):
    texts = [row["text"] for row in read_sample_rows(sample, "documents")]
    assert collect_query_metrics(spark, sample) == list(brute_force_metrics(texts))


def test_edge_case_and_long_texts_match_brute_force(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[3:6], random_text("long", 90_000)]
    numbered(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_query_metrics(spark, tmp_path)
    assert actual == list(brute_force_metrics(texts))
    assert {actual[i] for i in (0, 1, 8)} == {(0, 0, 0, 0, 0, 0, "")}


def test_token_groups_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, random_text("long", 90_000), *EDGE_CASE_TEXTS[:6]]
    input_df = with_colliding_columns(numbered(spark, texts), "groups")
    rows = records(with_token_groups(align_tokens(input_df, *pair())), "doc_id")
    actual = [[tuple(group.values()) for group in row["groups"]] for row in rows]
    assert actual == [
        reference_groups_and_links(text)[0] for text in texts
    ] and are_colliding_columns_preserved(rows)
    assert records(with_token_groups(align_tokens(numbered(spark, []), *pair()))) == []


def test_link_support_sums_across_blocks_and_preserves_other_columns(spark):
    rows = [
        (1, random_text(1, 40)),
        (1, random_text(1, 40)),
        (2, random_text(2, 40)),
        (None, random_text(3, 40)),
    ]
    input_df = with_colliding_columns(table(spark, rows), "path", "n_best")
    aligned_df = pin(align_tokens(input_df, *pair()))
    actual = records(
        with_link_support(aligned_df, count_links(aligned_df), block_pairs=150),
        "doc_id",
    )
    expected = [
        metrics[4:6] for metrics in brute_force_metrics(text for _, text in rows)
    ]
    assert [(row["n_best"], row["count_sum"]) for row in actual] == expected
    assert are_colliding_columns_preserved(actual)


def test_link_support_is_zero_with_empty_corpus_counts(spark):
    empty_df, single_doc_df = (
        align_tokens(numbered(spark, texts), *pair()) for texts in ([], ["words"])
    )
    assert with_link_support(empty_df, count_links(empty_df)).count() == 0
    (row,) = records(with_link_support(single_doc_df, count_links(empty_df)))
    assert (row["path"], row["n_best"], row["count_sum"]) == ("=", 0, 0)


def test_rejects_tokenizer_that_merges_across_word_boundaries():
    config = json.loads(libraries()[0].to_str())
    config["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError, match="each word apart"):
        ByteLevelTokenizer(json.dumps(config).encode())
