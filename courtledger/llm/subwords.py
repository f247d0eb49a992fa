"""Published tokenizers inside a task, with the bytes that each of their tokens stands for.

Neither kind lets a token reach from one word into the space after it. So texts are cut into words,
and the libraries see only those that a worker has not encoded before.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable
from functools import cached_property
from itertools import batched, chain, islice
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from courtledger.llm.arrays import lengths_to_offsets
from courtledger.llm.texts import Texts

# A worker remembers the ids of so many words, in about 40 MB, if they are no longer than this.
REMEMBERED_WORDS = 1 << 18
REMEMBERED_WORD_BYTES = 48
_WORDS_PER_CALL = 64
_SENTENCEPIECE_SPACE = "\u2581"
_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256),
    [chr(point).encode()[-1] for point in range(0x3001) if chr(point).isspace()],
)


class Tokenizer(ABC):
    """A tokenizer that travels as the content of its file, and is loaded once by each process."""

    def __init__(self, model: bytes) -> None:
        self._model = model
        if not self._encodes_word_by_word():
            raise ValueError(
                "This tokenizer does not encode each word apart from the next."
            )

    def __getstate__(self) -> dict:
        return {"_model": self._model}

    @classmethod
    def read(cls, file_name: str, folder: str | None = None) -> Self:
        """Read a tokenizer's file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_bytes())

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        """The bytes of every id."""
        return pa.array(self._spellings(), pa.binary())

    @cached_property
    def token_lengths(self) -> np.ndarray:
        """The number of bytes of every id."""
        return pc.binary_length(self.token_bytes).to_numpy()

    def encode(self, words: pa.BinaryArray) -> tuple[pa.ListArray, np.ndarray]:
        """The ids of distinct words from :func:`cut_words`, and whether they spell their word."""
        spelled = words.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self._remembered.get, spelled), object, len(spelled))
        new = np.flatnonzero(np.equal(packed, None))
        if len(new):
            packed[new] = np.fromiter(self._packed_ids(spelled[new]), object, len(new))
            pairs = zip(spelled[new], packed[new])
            short = (pair for pair in pairs if len(pair[0]) <= REMEMBERED_WORD_BYTES)
            self._remembered.update(
                islice(short, REMEMBERED_WORDS - len(self._remembered))
            )
        flat = Texts.of(pa.array(packed, pa.binary()))
        ids = flat.data.view(np.int32)
        offsets = flat.offsets // 4
        tokens = Texts.of(self.token_bytes.take(ids))
        faithful = pc.equal(
            Texts(tokens.data, tokens.offsets[offsets]).to_arrow(), words
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids), np.asarray(
            faithful
        )

    @cached_property
    def _remembered(self) -> dict[bytes, bytes]:
        return {}

    @abstractmethod
    def _encodes_word_by_word(self) -> bool:
        """Whether a text's ids are those of its words, one after another."""

    @abstractmethod
    def _spellings(self) -> list[bytes]:
        """The bytes of every id, in order."""

    @abstractmethod
    def _packed_ids(self, words: np.ndarray) -> Iterable[bytes]:
        """The ids of each word as 32-bit integers, without special tokens."""


class ByteLevelTokenizer(Tokenizer):
    """A byte-level BPE in the JSON format of the ``tokenizers`` library."""

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        loaded = tokenizers.Tokenizer.from_buffer(self._model)
        # The string of a special token is then ordinary text.
        loaded.encode_special_tokens = True
        loaded.no_truncation()
        loaded.no_padding()
        return loaded

    def _encodes_word_by_word(self) -> bool:
        settings = json.loads(self._model)
        cutter = settings["pre_tokenizer"] or {}
        by_pattern = cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True)
        return by_pattern and settings["normalizer"] is None

    def _spellings(self) -> list[bytes]:
        # Visible Latin-1 characters stand for their own byte. The other bytes follow from U+0100.
        hidden = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        restored = dict(enumerate(hidden, start=256))
        entries = map(self._library.id_to_token, range(self._library.get_vocab_size()))
        return [
            (entry or "").translate(restored).encode("latin-1", "replace")
            for entry in entries
        ]

    def _packed_ids(self, words: np.ndarray) -> Iterable[bytes]:
        # A call costs more than a word does, so words go in together and are parted by length.
        runs = (b"".join(run).decode() for run in batched(words, _WORDS_PER_CALL))
        encoded = (
            self._library.encode(run, add_special_tokens=False).ids for run in runs
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        word_starts = lengths_to_offsets(np.fromiter(map(len, words), int, len(words)))
        offsets = np.searchsorted(
            lengths_to_offsets(self.token_lengths[ids]), word_starts
        )
        return (
            Texts(ids.view(np.uint8), 4 * offsets)
            .to_arrow()
            .to_numpy(zero_copy_only=False)
        )


class SentencePieceTokenizer(Tokenizer):
    """A SentencePiece model that puts a space before each text."""

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    def _encodes_word_by_word(self) -> bool:
        return not any(b" " in token.lstrip(b" ") for token in self._spellings())

    def _spellings(self) -> list[bytes]:
        def spelling(number: int) -> bytes:
            piece = self._library.id_to_piece(number)
            if self._library.is_byte(number):
                return bytes.fromhex(piece[3:5])
            return piece.replace(_SENTENCEPIECE_SPACE, " ").encode()

        return list(map(spelling, range(self._library.get_piece_size())))

    def _packed_ids(self, words: np.ndarray) -> Iterable[bytes]:
        encoded = self._library.encode(
            [word[1:].decode() for word in words], num_threads=1
        )
        return (array("i", ids).tobytes() for ids in encoded)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Put a space before each text, and cut it before every space that clearly ends a word.

    Returns the words, which all start with a space and hold more than that, and the offsets that
    delimit those of each text. A null or empty text has none.
    """
    texts = texts.cast(pa.binary())
    spaced = pc.binary_join_element_wise(b" ", texts, b"")
    whole = Texts.of(pc.if_else(pc.equal(texts, b""), texts, spaced))
    cut = np.zeros(len(whole.data) + 1, bool)
    cut[1:-1] = (whole.data[1:] == ord(" ")) & ~_MAY_END_WHITE_SPACE[whole.data[:-1]]
    cut[whole.offsets - 1] = False
    cut[whole.offsets] = True
    cuts = np.flatnonzero(cut)
    words = Texts(whole.data, cuts).to_arrow().dictionary_encode()
    return words, np.searchsorted(cuts, whole.offsets)
