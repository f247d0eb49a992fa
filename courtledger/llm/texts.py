"""Process text in Spark tasks as bounded chunks of whole documents, using flat byte or word arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_start_mask,
    unnest,
)
from courtledger.session import ship_library

CHUNK_BYTES = 1 << 21
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPACE = 0x20
_SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    table = bytearray(bytes(range(256)).lower())
    for byte in separators:
        table[byte] = _SPACE
    return bytes(table)


# Translation tables for word splitting. Each lower-cases A-Z and maps its separators to spaces.
WHITESPACE_SPLIT_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


@dataclass(frozen=True)
class Texts:
    """Texts as concatenated UTF-8 bytes: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, suffix: bytes = b"") -> Texts:
        """Wrap an Arrow string or binary array, treating nulls as empty and appending ``suffix``."""
        texts = texts.cast(pa.binary())
        if suffix or texts.null_count:
            texts = pc.binary_join_element_wise(
                texts, suffix, b"", null_handling="replace"
            )
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(
            offsets, np.int32, len(texts) + 1, 4 * texts.offset
        ).astype(int)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def to_arrow(self) -> pa.BinaryArray:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return an iterator over the bytes of each range."""
        data = self.data.tobytes()
        return (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Return the texts minus the byte ranges, which must be sorted, disjoint and each in one text."""
        boundaries = np.column_stack([starts, ends]).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.data[keep_mask], self.offsets - removed_before)

    def placed(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert each text's relative ``(start, end)`` spans to absolute offsets in :attr:`data`."""
        flat_spans, offsets = unnest(spans)
        base = self.offsets[offsets_to_parent_indices(offsets)]
        return (
            base + flat_spans.field("start").to_numpy(),
            base + flat_spans.field("end").to_numpy(),
        )


class Words:
    """The words of a batch of texts, in order, dictionary-encoded as ``codes`` into ``vocabulary``.

    The words of text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        self._texts = Texts.of(texts, suffix=b" ")
        normalised = self._texts.data.tobytes().translate(translation_table)
        is_word_byte = np.frombuffer(normalised, np.uint8) != _SPACE
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self._starts = boundaries[0::2].copy()
        self._ends = boundaries[1::2].copy()
        self.lengths = self._ends - self._starts
        self.offsets = np.searchsorted(self._starts, self._texts.offsets)
        word_bytes = np.frombuffer(normalised.translate(None, b" "), np.uint8)
        encoded = (
            Texts(word_bytes, lengths_to_offsets(self.lengths))
            .to_arrow()
            .dictionary_encode()
        )
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.vocabulary: pa.BinaryArray = encoded.dictionary

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_parent_indices(self.offsets)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and 64-bit hash of every ``width``-word shingle, in order.

        A text with at least one but fewer than ``width`` words yields one shingle of all its words.
        """
        vocab_words = self.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_words), np.uint64, len(vocab_words)
        )
        # Zero-pad after each text so that shingles never cross a text boundary.
        pad_offsets = (width - 1) * np.arange(len(self.offsets))
        padded = np.zeros(len(self.codes) + pad_offsets[-1] + width, np.uint64)
        padded[np.arange(len(self.codes)) + pad_offsets[self.owners]] = hashes[
            self.codes
        ]
        shingle_hashes = padded[:-width].copy()
        for offset in range(1, width):
            shingle_hashes *= _SHINGLE_BASE
            shingle_hashes += padded[offset : offset - width]
        word_counts = np.diff(self.offsets)
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        starts = ranges((self.offsets + pad_offsets)[:-1], shingle_counts)
        return np.repeat(np.arange(len(word_counts)), shingle_counts), splitmix64(
            shingle_hashes[starts]
        )

    def byte_spans(self, word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of the given words within their texts."""
        base = self._texts.offsets[self.owners[word_idx]]
        return self._starts[word_idx] - base, self._ends[word_idx] - base

    def character_spans(self, word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of the given words within their texts."""
        continuations = np.flatnonzero(self._texts.data & 0xC0 == 0x80)
        byte_offsets = (
            self._texts.offsets[self.owners[word_idx]],
            self._starts[word_idx],
            self._ends[word_idx],
        )
        base, starts, ends = (
            offsets - np.searchsorted(continuations, offsets)
            for offsets in byte_offsets
        )
        return starts - base, ends - base


def iter_chunks(values: pa.Array, limit: int) -> Iterator[slice]:
    """Split an array of texts or lists into consecutive slices of about ``limit`` bytes or elements."""
    lengths = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(starts // limit)).tolist(),
        len(values),
    ]
    return map(slice, boundaries, boundaries[1:])


def chunked_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    limit: int = CHUNK_BYTES,
    alone: bool = True,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on chunks whose first column has about ``limit`` bytes.

    If ``alone`` is true, the UDF is marked non-deterministic so the optimiser never evaluates it twice.
    Otherwise it can share a Python worker, and one copy of the input, with adjacent UDFs.
    """
    _prepare_workers(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunks(columns[0], limit)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    udf = F.arrow_udf(apply, return_type)
    return udf.asNondeterministic() if alone else udf


def streamed_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = CHUNK_BYTES
) -> Callable[[Column], Column]:
    """Create a single-column :func:`chunked_udf` variant for outputs much larger than the input.

    Each chunk's result is yielded immediately instead of being buffered for the whole batch.
    """
    _prepare_workers(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(batch[chunk])
            for batch in batches
            for chunk in iter_chunks(batch, limit)
        )

    return F.arrow_udf(apply, return_type).asNondeterministic()


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` over batches whose ``text`` column has about ``limit`` bytes."""
    _prepare_workers(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[chunk]
            for batch in batches
            for chunk in iter_chunks(batch["text"], limit)
        )

    return df.mapInArrow(apply, schema)


def cut_spans(texts: pa.Array, spans: pa.ListArray) -> pa.BinaryArray:
    """Remove each text's sorted, disjoint ``spans``. Return null for texts with no spans."""
    flat_texts = Texts.of(texts)
    remaining = flat_texts.without(*flat_texts.placed(spans)).to_arrow()
    return pc.if_else(pc.greater(spans.value_lengths(), 0), remaining, None)


def _prepare_workers(spark: SparkSession) -> None:
    ship_library(spark)
    # Spark's default Arrow batch size suits short rows. With documents, it dominates worker memory.
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * CHUNK_BYTES)
