"""Align the output of two tokenizers and count co-occurring token id pairs in a corpus.

Cross-tokenizer distillation needs both *groups* (token sequences that cover the same bytes in
both tokenizations) and *links* (pairs of tokens whose byte spans overlap).

A text's alignment is encoded as a ``path`` with one character per link, in order. Each character
marks which of the link's two tokens ends first: ``a``, ``b``, or ``=`` if they end together and
close a group. For example, ``to|ken|s`` against ``tok|en|s`` is ``ab==``: four links in two groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.llm import arrays
from courtledger.llm.frames import reduce_over_blocks, with_outputs
from courtledger.llm.shared_cuts import find_group_ends
from courtledger.llm.subwords import Tokenizer, split_words
from courtledger.llm.tallies import CodeCounts, count_codes
from courtledger.llm.texts import Texts, chunked_udf, iter_chunks, streamed_udf
from courtledger.storage.scratch import pin

ALIGNMENT_COLUMNS = ("path", "ids_a", "ids_b")
_A_ENDS, _B_ENDS, _BOTH_END = b"ab="
_SEPARATORS = (",", "|", ";")
# Sized so that two token ids and a text's index within its chunk pack into one int64.
_ID_BITS = 21
_CHUNK_BYTES = 1 << 19
_CHUNK_LINKS = 1 << 18
_ROW_GROUP_BYTES = 1 << 21


def align_tokens(
    docs: DataFrame,
    tokenizer_a: Tokenizer,
    tokenizer_b: Tokenizer,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text with both tokenizers and add ``ids_a``, ``ids_b`` and their ``path``.

    The whole text is encoded with a leading space. No special tokens are added, and special token
    strings are treated as plain text. A text that is null, empty, or not encoded losslessly by both
    tokenizers gets no tokens and an empty path. Invalid UTF-8 is replaced with U+FFFD.

    Rows are processed independently, without a shuffle. Duplicate rows get identical results, and
    empty input returns no rows. Existing columns with the output names are overwritten.
    """
    if max(len(tokenizer_a.token_bytes), len(tokenizer_b.token_bytes)) > 1 << _ID_BITS:
        raise ValueError(f"A vocabulary may have up to 2**{_ID_BITS} ids.")
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast((tokenizer_a, tokenizer_b))
    return_type = "struct<path: string, ids_a: array<int>, ids_b: array<int>>"
    align_udf = streamed_udf(
        lambda texts: _align(texts, *tokenizers_bc.value), return_type, _CHUNK_BYTES
    )
    alignment = align_udf(F.make_valid_utf8(text_col))
    return with_outputs(
        docs, alignment, lambda row: {name: row[name] for name in ALIGNMENT_COLUMNS}
    )


def materialize_alignment(aligned: DataFrame, *columns: str) -> DataFrame:
    """Materialize the alignment and the given ``columns`` to avoid tokenizing the texts again."""
    return pin(aligned.select(*columns, *ALIGNMENT_COLUMNS), _ROW_GROUP_BYTES)


def with_token_groups(aligned: DataFrame) -> DataFrame:
    """Add ``groups``, an ordered array of ``(ids_a, ids_b)`` that cover the same bytes of the text.

    Groups are the units over which two models' probabilities can be compared. They are larger than
    the path, so store the path and add them last. A row without tokens has no groups.
    """
    return_type = "array<struct<ids_a: array<int>, ids_b: array<int>>>"
    groups_udf = chunked_udf(
        lambda *columns: _TokenLinks.of(*columns).groups(),
        return_type,
        _CHUNK_LINKS,
        alone=False,
    )
    return aligned.withColumn("groups", groups_udf(*ALIGNMENT_COLUMNS))


def count_links(aligned: DataFrame) -> DataFrame:
    """Return ``(id_a, id_b, documents, is_best)`` for every linked id pair in ``aligned``.

    ``documents`` is the number of rows containing the pair, including duplicate rows. ``is_best``
    marks the most frequent pair for each ``id_a``, including ties. The output size is bounded by
    the vocabulary sizes.
    """

    def count_document_frequencies(batch: pa.RecordBatch) -> Iterator[CodeCounts]:
        for chunk in iter_chunks(batch["path"], _CHUNK_LINKS):
            links = _TokenLinks.of(*batch[chunk].columns)
            doc_pairs, _ = arrays.tally(
                arrays.offsets_to_parent_indices(links.offsets) << 2 * _ID_BITS
                | links.pairs()
            )
            yield arrays.tally(doc_pairs & (1 << 2 * _ID_BITS) - 1)

    pair_counts = count_codes(
        aligned.select(*ALIGNMENT_COLUMNS), count_document_frequencies
    ).selectExpr(
        f"int(code >> {_ID_BITS}) AS id_a",
        f"int(code % {1 << _ID_BITS}) AS id_b",
        "count AS documents",
    )
    max_documents = F.max("documents").over(Window.partitionBy("id_a"))
    return pair_counts.withColumn("is_best", F.col("documents") == max_documents)


def with_link_support(
    aligned: DataFrame, counts: DataFrame, *, block_pairs: int = 1 << 22
) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` by looking up each row's links in ``counts``.

    ``n_best`` is the number of links marked ``is_best``, and ``count_sum`` is the sum of the
    document counts of all links. Pairs missing from ``counts`` contribute nothing, and a row
    without tokens gets zeros.

    ``counts`` is the output of :func:`count_links` for this or another corpus. It is sized and then
    broadcast in blocks of about ``block_pairs`` pairs (16 bytes each), so links are never shuffled.
    """

    def add_block_support(df: DataFrame, block: DataFrame) -> DataFrame:
        table = block.toArrow().sort_by("pair")
        # Append a sentinel so that searchsorted stays in bounds for pairs above the block's maximum.
        lookup = np.append(table["pair"], 1 << 2 * _ID_BITS), np.append(
            table["support"], 0
        )
        lookup_bc = df.sparkSession.sparkContext.broadcast(lookup)

        def look_up_support(*columns: pa.Array) -> pa.StructArray:
            (pairs, supports), links = lookup_bc.value, _TokenLinks.of(*columns)
            encoded = pa.array(links.pairs()).dictionary_encode()
            distinct_pairs = encoded.dictionary.to_numpy()
            indices = np.searchsorted(pairs, distinct_pairs)
            support = (supports[indices] * (pairs[indices] == distinct_pairs))[
                encoded.indices.to_numpy()
            ]
            is_best, doc_counts = support & 1, support >> 1
            return arrays.make_struct_array(
                n_best=links.sums(is_best), count_sum=links.sums(doc_counts)
            )

        return_type = "struct<n_best: bigint, count_sum: bigint>"
        support_udf = chunked_udf(
            look_up_support, return_type, _CHUNK_LINKS, alone=False
        )
        return with_outputs(
            df,
            support_udf(*ALIGNMENT_COLUMNS),
            lambda row: {name: row[name] + F.col(name) for name in initial_totals},
        )

    initial_totals = dict.fromkeys(("n_best", "count_sum"), F.lit(0).cast("bigint"))
    packed_counts = counts.selectExpr(
        f"bigint(id_a) << {_ID_BITS} | id_b AS pair",
        "documents << 1 | int(is_best) AS support",
    )
    return reduce_over_blocks(
        aligned.withColumns(initial_totals),
        pin(packed_counts),
        F.lit(1),
        block_pairs,
        add_block_support,
    )


def group_count() -> Column:
    """Return the number of groups in an aligned row."""
    without_group_ends = F.replace("path", F.lit(chr(_BOTH_END)))
    return (F.octet_length("path") - F.octet_length(without_group_ends)).cast("bigint")


def groups_digest() -> Column:
    """Return the SHA-256 of an aligned row's groups, serialized as ``a1,a2|b1;a3|b2,b3``.

    A row without tokens gets an empty string.
    """

    def hash_groups(*columns: pa.Array) -> pa.StringArray:
        serialized = _TokenLinks.of(*columns).spelled_groups()
        texts = serialized.excerpts(serialized.offsets[:-1], serialized.offsets[1:])
        digests = [
            hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in texts
        ]
        return pa.array(digests, pa.string())

    return chunked_udf(hash_groups, "string", _CHUNK_LINKS, alone=False)(
        *ALIGNMENT_COLUMNS
    )


def _align(
    texts: pa.Array, tokenizer_a: Tokenizer, tokenizer_b: Tokenizer
) -> pa.StructArray:
    words, offsets = split_words(texts)
    (encoded_a, lossless_a), (encoded_b, lossless_b) = tokenizer_a.encode(
        words.dictionary
    ), tokenizer_b.encode(words.dictionary)
    word_indices, word_counts = words.indices.to_numpy(), np.diff(offsets)
    is_lossless = (
        np.diff(
            arrays.lengths_to_offsets(~(lossless_a & lossless_b)[word_indices])[offsets]
        )
        == 0
    )
    word_indices, offsets = word_indices[
        np.repeat(is_lossless, word_counts)
    ], arrays.lengths_to_offsets(word_counts * is_lossless)

    def gather_tokens(
        encoded_words: pa.ListArray, tokenizer: Tokenizer
    ) -> tuple[pa.ListArray, np.ndarray]:
        word_tokens = encoded_words.take(word_indices)
        ends = np.cumsum(
            tokenizer.token_lengths[word_tokens.values.to_numpy()], dtype=np.int32
        )
        return (
            pa.ListArray.from_arrays(
                word_tokens.offsets.take(offsets), word_tokens.values
            ),
            ends,
        )

    (ids_a, ends_a), (ids_b, ends_b) = gather_tokens(
        encoded_a, tokenizer_a
    ), gather_tokens(encoded_b, tokenizer_b)
    text_ends = np.append(0, ends_a)[ids_a.offsets.to_numpy()]
    end_markers = np.zeros(text_ends[-1] + 1, np.uint8)
    end_markers[ends_a], end_markers[ends_b] = _A_ENDS, _B_ENDS
    end_markers[find_group_ends(ends_a, ends_b, ids_a.offsets.to_numpy())] = _BOTH_END
    positions = np.flatnonzero(end_markers > 0)
    path = Texts(
        end_markers[positions], np.searchsorted(positions, text_ends, side="right")
    ).to_arrow()
    return arrays.make_struct_array(
        path=path.cast(pa.string()), ids_a=ids_a, ids_b=ids_b
    )


@dataclass(frozen=True)
class _TokenLinks:
    """Flattened links for a batch of texts.

    ``offsets`` delimits the texts. ``at_a`` and ``at_b`` hold the indices of each link's tokens in
    ``ids_a`` and ``ids_b``.
    """

    steps: np.ndarray
    offsets: np.ndarray
    at_a: np.ndarray
    at_b: np.ndarray
    ids_a: np.ndarray
    ids_b: np.ndarray

    @classmethod
    def of(
        cls, paths: pa.Array, ids_a: pa.ListArray, ids_b: pa.ListArray
    ) -> _TokenLinks:
        """Decode paths into links. ``at_a`` and ``at_b`` each get a trailing end offset."""
        path = Texts.of(paths)
        at_a, at_b = (
            arrays.lengths_to_offsets(path.data != other_ends)
            for other_ends in (_B_ENDS, _A_ENDS)
        )
        flat_ids = (ids.flatten().to_numpy() for ids in (ids_a, ids_b))
        return cls(path.data, path.offsets, at_a, at_b, *flat_ids)

    def pairs(self) -> np.ndarray:
        """Pack each link's two token ids into one integer."""
        high_bits = self.ids_a.astype(np.int64) << _ID_BITS
        return high_bits[self.at_a[:-1]] | self.ids_b[self.at_b[:-1]]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-link ``values`` for each text."""
        return np.diff(arrays.lengths_to_offsets(values)[self.offsets])

    def groups(self) -> pa.ListArray:
        """Return each text's groups as a list of ``(ids_a, ids_b)`` structs."""
        is_group_end = self.steps == _BOTH_END
        boundaries = np.append(0, np.flatnonzero(is_group_end) + 1)

        def to_list_array(
            offsets: np.ndarray, values: np.ndarray | pa.Array
        ) -> pa.ListArray:
            return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

        group_structs = arrays.make_struct_array(
            ids_a=to_list_array(self.at_a[boundaries], self.ids_a),
            ids_b=to_list_array(self.at_b[boundaries], self.ids_b),
        )
        return to_list_array(
            arrays.lengths_to_offsets(is_group_end)[self.offsets], group_structs
        )

    def spelled_groups(self) -> Texts:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3;``."""
        boundaries = np.append(0, np.flatnonzero(self.steps == _BOTH_END) + 1)
        offsets_a = self.at_a[boundaries]
        offsets_b = self.at_b[boundaries]
        pipe_positions = offsets_a[1:] + offsets_b[:-1]
        semicolon_positions = offsets_a[1:] + offsets_b[1:]
        is_side_switch = np.zeros(len(self.ids_a) + len(self.ids_b) + 1, bool)
        is_side_switch[pipe_positions] = is_side_switch[semicolon_positions] = True
        is_b = np.logical_xor.accumulate(is_side_switch[:-1])
        entries = np.empty(len(is_b), np.int32)
        entries[np.flatnonzero(~is_b)], entries[np.flatnonzero(is_b)] = (
            self.ids_a,
            self.ids_b,
        )
        id_strings = _build_id_strings(int(entries.max(initial=0)).bit_length())
        entries *= len(_SEPARATORS)
        entries[pipe_positions - 1] += _SEPARATORS.index("|")
        entries[semicolon_positions - 1] += _SEPARATORS.index(";")
        serialized = Texts.of(id_strings.take(entries))
        text_starts = self.at_a[self.offsets] + self.at_b[self.offsets]
        return Texts(serialized.data, serialized.offsets[text_starts])


@lru_cache
def _build_id_strings(bits: int) -> pa.StringArray:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(1 << bits)
            for separator in _SEPARATORS
        ]
    )
