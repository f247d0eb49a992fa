"""Hashed word n-gram features, either within single lines or across line breaks.

N-gram strings are never materialized. CRC-32 is linear, so an n-gram's checksum can be derived from
the checksum of its first n - 1 words and the checksum and length of its last word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from courtledger.llm.arrays import make_struct_array
from courtledger.llm.texts import PUNCTUATION_SPLIT_TABLE, Texts, Words


@dataclass(frozen=True)
class HashedNgrams:
    """Hash space-joined n-grams of 1 to ``longest`` words into ``buckets`` buckets with CRC-32.

    Text is split on non-alphanumeric ASCII characters, with A-Z lowercased. Each text's features
    are *packed*: its bucket indices, including repeats, are stored in a single binary value.
    """

    longest: int = 3
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 0 < self.buckets < 2**32:
            raise ValueError(
                "Features need at least one word, and from 1 to 2**32 - 1 buckets."
            )

    @property
    def dtype(self) -> np.dtype:
        """The dtype of a packed bucket index."""
        return np.min_scalar_type(self.buckets - 1).newbyteorder("<")

    def within(self, lines: pa.Array) -> pa.BinaryArray:
        """Return the packed features of each line."""
        return self._packed(Words(lines, PUNCTUATION_SPLIT_TABLE))

    def across(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_words`` and the ``features`` that span a line break.

        Only the words at the start and end of each line are hashed.
        """
        batch = Texts.of(texts, suffix=b"\n")
        margin = self.longest - 1
        normalized = np.frombuffer(
            batch.data.tobytes().translate(PUNCTUATION_SPLIT_TABLE), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(normalized != ord(" "), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2]
        line_stops = np.searchsorted(starts, np.flatnonzero(batch.data == ord("\n")))
        word_counts = np.diff(line_stops, prepend=0)
        is_long = word_counts > 2 * margin
        trimmed = batch.without(
            starts[(line_stops - word_counts)[is_long] + margin],
            ends[line_stops[is_long] - margin - 1],
        )
        line_ids = np.repeat(
            np.arange(len(word_counts)), np.minimum(word_counts, 2 * margin)
        )
        return make_struct_array(
            n_words=np.diff(np.searchsorted(starts, batch.offsets)),
            features=self._packed(
                Words(trimmed.to_arrow(), PUNCTUATION_SPLIT_TABLE), line_ids
            ),
        )

    def unpacked(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack features into a flat array of bucket indices and per-row offsets."""
        packed = Texts.of(features)
        return packed.data.view(self.dtype), packed.offsets // self.dtype.itemsize

    def _packed(
        self, words: Words, line_ids: np.ndarray | None = None
    ) -> pa.BinaryArray:
        """Pack each text's features. With per-word ``line_ids``, keep only cross-line n-grams."""
        bucket_ids = np.zeros((len(words.codes), self.longest), self.dtype)
        mask = np.zeros(bucket_ids.shape, bool)
        for shift, checksums in enumerate(self._checksums(words)):
            starts = slice(len(checksums))
            bucket_ids[starts, shift] = checksums % self.buckets
            mask[starts, shift] = words.owners[starts] == words.owners[shift:]
            if line_ids is not None:
                mask[starts, shift] &= line_ids[starts] != line_ids[shift:]
        indices = np.flatnonzero(mask)
        offsets = (
            np.searchsorted(indices, words.offsets * self.longest) * self.dtype.itemsize
        )
        return Texts(bucket_ids.ravel()[indices].view(np.uint8), offsets).to_arrow()

    def _checksums(self, words: Words) -> Iterator[np.ndarray]:
        """For each n from 1 to ``longest``, yield the CRC-32 of the n-gram starting at each word."""
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        if len(vocabulary) == 0:
            return
        word_crcs = np.fromiter(
            map(zlib.crc32, vocabulary), np.uint32, len(vocabulary)
        )[words.codes]
        lengths, length_ids = np.unique(
            np.fromiter(map(len, vocabulary), int), return_inverse=True
        )
        tables = np.stack(
            [_crc_extension_table(length) for length in lengths.tolist()], axis=1
        )
        table_offsets = (length_ids << 8)[words.codes]
        ngram_crcs = word_crcs
        yield ngram_crcs
        for shift in range(1, self.longest):
            prefix_crcs = ngram_crcs[:-1]
            ngram_crcs = word_crcs[shift:].copy()
            for byte, table in enumerate(tables):
                ngram_crcs ^= table.take(
                    table_offsets[shift:] + (prefix_crcs >> 8 * byte & 0xFF)
                )
            yield ngram_crcs


@lru_cache(1024)
def _crc_extension_table(length: int) -> np.ndarray:
    """Build the per-byte XOR lookup table that extends a CRC-32 by a space and ``length`` bytes."""
    padding = b" " + bytes(length)
    base_crc = zlib.crc32(padding)
    bit_deltas = np.array(
        [zlib.crc32(padding, 1 << bit) ^ base_crc for bit in range(32)], np.uint32
    )
    table = np.zeros((4, 1), np.uint32)
    table[0] = base_crc ^ zlib.crc32(padding[1:])
    for delta in bit_deltas.reshape(4, 8).T:
        table = np.hstack([table, table ^ delta[:, None]])
    return table
