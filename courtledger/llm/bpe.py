"""Encode texts and decode token ids with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtledger.llm.arrays import make_struct_array, unnest
from courtledger.llm.frames import with_outputs
from courtledger.llm.merges import BacktrackingEncoder, MergeTable
from courtledger.llm.pieces import piece_pattern
from courtledger.llm.texts import Texts, chunked_udf

# Limits of the per-worker word cache (about 60 MB). In a writing system without spaces a "word" may
# be an entire text, so longer words bypass the cache.
MEMOISED_WORDS, MEMOISED_WORD_BYTES = 1 << 18, 48
_CHUNK_BYTES, _CHUNK_IDS = 1 << 20, 1 << 18

# Bit flags for character properties that can be determined from a single UTF-8 byte.
_LETTER, _NO_LETTER, _NO_WHITE_SPACE = 1, 2, 4
_WHITE_SPACE_STARTS = b" \t\n\v\f\r\xc2\xe1\xe2\xe3"
_BYTE_KINDS = bytes(
    (_LETTER if bytes([byte]).isalpha() else _NO_LETTER * (byte < 128))
    | _NO_WHITE_SPACE * (byte not in _WHITE_SPACE_STARTS)
    for byte in range(256)
)


class Vocabulary:
    """A BPE vocabulary of ranked tokens.

    Only the merge table and split pattern are pickled; each process builds its own encoder.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._merges = MergeTable(ranks)
        self._pieces = piece_pattern()

    def __getstate__(self) -> dict:
        return {"_merges": self._merges, "_pieces": self._pieces}

    @classmethod
    def read(cls, file_name: str, directory: str | None = None) -> Vocabulary:
        """Load one base64 token and rank per line. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], file_name)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word only once."""
        words, offsets = _split_into_words(Texts.of(texts))
        words = words.to_arrow().dictionary_encode()
        packed_ids = map(
            self._word_encoder, words.dictionary.to_numpy(zero_copy_only=False)
        )
        ids = Texts.of(pa.array(packed_ids, pa.binary()).take(words.indices))
        offsets = (ids.offsets[offsets] // 4).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids.data.view(np.int32))

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids, offsets = unnest(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self._token_bytes))
        tokens = Texts.of(self._token_bytes.take(pa.array(ids, mask=is_unknown)))
        return Texts(tokens.data, tokens.offsets[offsets]).to_arrow()

    @cached_property
    def _token_bytes(self) -> pa.BinaryArray:
        return pa.array(
            [token.encode("latin-1") for token in self._merges.tokens], pa.binary()
        )

    @cached_property
    def _word_encoder(self) -> Callable[[bytes], bytes]:
        encode_uncached = partial(
            _encode_word, BacktrackingEncoder(self._merges), self._pieces
        )
        encode_cached = lru_cache(MEMOISED_WORDS)(encode_uncached)
        return lambda word: (
            encode_cached(word)
            if len(word) <= MEMOISED_WORD_BYTES
            else encode_uncached(word)
        )


def _encode_word(
    encoder: BacktrackingEncoder, pieces: re.Pattern[str], word: bytes
) -> bytes:
    """Pre-tokenize and encode a word, returning its token ids as packed 32-bit integers."""
    if word.removeprefix(b" ").isalpha():
        return array("i", encoder.encode(word)).tobytes()
    ids = array("i")
    for piece in pieces.findall(word.decode(errors="replace")):
        ids.fromlist(encoder.encode(piece.encode()))
    return ids.tobytes()


def _split_into_words(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split texts at pre-token boundaries evident from two adjacent bytes, to reduce regex work.

    Splits occur before a space followed by non-whitespace, and at the end of a run of letters.
    Returns the words and the offsets that delimit the words of each text.
    """
    byte_flags = np.frombuffer(texts.data.tobytes().translate(_BYTE_KINDS), np.uint8)
    is_boundary = np.zeros(len(byte_flags) + 1, bool)
    is_boundary[:-2] = (texts.data[:-1] == ord(" ")) & (
        byte_flags[1:] & _NO_WHITE_SPACE != 0
    )
    is_boundary[1:-1] |= (byte_flags[:-1] & _LETTER != 0) & (
        byte_flags[1:] & _NO_LETTER != 0
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Texts(texts.data, boundaries), np.searchsorted(boundaries, texts.offsets)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of each text, without special tokens.

    Null or empty texts produce no tokens, and invalid UTF-8 is read as U+FFFD. Rows are encoded
    independently, so there is no shuffle and duplicate rows get the same ids. Letters and numerals
    are classified using PyArrow's Unicode version in the process that loaded the vocabulary. Texts
    are never truncated, empty input produces no rows, and an existing ``token_ids`` is overwritten.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    encode_udf = chunked_udf(
        lambda texts: broadcast_vocab.value.encode(texts), "array<int>", _CHUNK_BYTES
    )
    return docs.withColumn("token_ids", encode_udf(text_col))


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a binary ``decoded`` column from token ids. Null lists and unknown ids yield no bytes."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    decode_udf = chunked_udf(
        lambda ids: broadcast_vocab.value.decode(ids), "binary", _CHUNK_IDS
    )
    return df.withColumn("decoded", decode_udf(ids_col))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one UDF, so the ids are serialized only once."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = broadcast_vocab.value.encode(texts)
        return make_struct_array(ids=ids, decoded=broadcast_vocab.value.decode(ids))

    round_trip_udf = chunked_udf(
        encode_and_decode, "struct<ids: array<int>, decoded: binary>", _CHUNK_BYTES
    )
    return with_outputs(
        docs,
        round_trip_udf(text_col),
        lambda result: {"token_ids": result["ids"], "decoded": result["decoded"]},
    )
