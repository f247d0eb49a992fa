"""Test that the backtracking BPE encoder matches tiktoken and that decoding round-trips."""

import base64
import hashlib
import itertools
import os
import sys
import time
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from courtledger.llm import bpe, queries
from courtledger.llm.pieces import piece_pattern
from tests.llm import corpus
from tests.llm.corpus import records

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    return build_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@settings(deadline=None, max_examples=400)
@given(
    st.text() | st.text("ae nt'sl\n\t0.-=é\x1c\x85\xa0\u1680\u2003\u3000", max_size=120)
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, text):
    ids = vocabulary.encode(pa.array([text]))
    assert ids.to_pylist() == [expected_ids(text)]
    assert vocabulary.decode(ids).to_pylist() == [text.encode()]


@pytest.mark.parametrize(
    ("kind", "member"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken(kind, member):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    expected = bytes(encoding.encode_ordinary("".join(characters))).decode()
    is_single_piece = piece_pattern().fullmatch
    assert {char for char in characters if is_single_piece(member + char)} == set(
        expected
    )


def test_piece_boundaries_match_tiktoken_for_recent_unicode_characters(
    vocabulary, expected_ids
):
    texts = [
        f"a{character}'s" for character in "\u0558\u1c89\U00010d40\U00011de0\U000323b0"
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_equal_rank_merges_apply_left_to_right():
    merged_tokens = [b"aa", b"ab", b"aaa", b"ba", b"aaaa", b"aba", b"bb", b"abab"]
    ranks = BYTE_RANKS | {token: 256 + i for i, token in enumerate(merged_tokens)}
    texts = [
        "".join(chars)
        for length in range(11)
        for chars in itertools.product("ab", repeat=length)
    ]
    actual = bpe.Vocabulary(ranks).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(build_tiktoken_encoder(ranks), texts))


def test_encodes_million_byte_piece_in_linear_time(vocabulary):
    start_time = time.process_time()
    ids = vocabulary.encode(pa.array(["a" * 1_000_001]))
    assert time.process_time() - start_time < 30
    assert vocabulary.decode(ids).to_pylist() == [b"a" * 1_000_001]


def test_texts_without_spaces_are_not_retained_in_memory(vocabulary, expected_ids):
    texts = pa.array(["山川" * length for length in range(1000, 1050)])
    vocabulary.encode(texts[:1])
    tracemalloc.start()
    ids = vocabulary.encode(texts)
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 100_000
    assert ids.to_pylist() == list(map(expected_ids, texts.to_pylist()))


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_RANKS | {b"abc": 256}])
def test_rejects_invalid_merge_ranks(ranks):
    with pytest.raises(ValueError):
        bpe.Vocabulary(ranks)


def test_query_matches_tiktoken(spark, sample, expected_ids):
    rows = records(queries.bpe_round_trip(spark, str(sample)), "doc_id")
    for row, doc in zip(
        rows, corpus.read_sample_rows(sample, "documents"), strict=True
    ):
        ids = expected_ids(doc["text"])
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(doc["text"].encode()).hexdigest()


def test_handles_edge_case_rows(spark, vocabulary, expected_ids):
    long_text = corpus.random_text(0, 100) * 4000
    docs = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (3, "<|endoftext|>"),
        (None, long_text),
    ]
    docs_df = corpus.with_colliding_columns(
        corpus.table(spark, docs), "token_ids", "decoded"
    )
    rows = records(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary), "doc_id")
    assert [row["token_ids"] for row in rows] == [
        expected_ids(text or "") for _, text in docs
    ]
    assert [row["decoded"].decode() for row in rows] == [text or "" for _, text in docs]
    assert corpus.are_colliding_columns_preserved(rows)


def test_decode_skips_null_and_unknown_ids(vocabulary):
    (letter_ids,) = vocabulary.encode(pa.array(["a"])).to_pylist()
    ids = pa.array([None, [], [None, -1, *letter_ids, 10**6]], pa.list_(pa.int32()))
    assert vocabulary.decode(ids).to_pylist() == [b"", b"", b"a"]


def test_handles_empty_input(spark, vocabulary):
    assert (
        records(
            bpe.decode(bpe.encode(corpus.numbered(spark, []), vocabulary), vocabulary)
        )
        == []
    )
