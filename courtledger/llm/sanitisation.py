"""Redact personal identifiers and the terms that disclose them (Sánchez and Batet, JASIST 2016).

Each detected identifier is a protected entity ``c`` with information content
``IC(c) = -log p(c)``. A term ``t`` discloses ``PMI(c; t) = log p(c, t) / (p(c) p(t))`` of it, where
``p`` is the fraction of documents that contain the entity, the term, or the term near the
entity. A term that exceeds the disclosure threshold for any entity is redacted everywhere: it is
generalised to its prefix, or removed if the prefix also exceeds the threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm import arrays
from courtledger.llm.bloom import (
    broadcast_bloom_filter,
    compute_fingerprints,
    split_into_filter_blocks,
)
from courtledger.llm.frames import join_outputs, row_key, workspace
from courtledger.llm.identifiers import PII_DETECTORS, Detector
from courtledger.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    chunked_udf,
    map_chunks,
)
from courtledger.operators.keyed import join_lookup
from courtledger.storage.scratch import ScratchDir, pin

GENERALISED, REMOVED = "generalised", "removed"
# A generalised word keeps this many letters, followed by "*", which never occurs in a word.
STEM_LETTERS = 3
# Each task pre-aggregates counts for this many terms before flushing them.
_MAX_BUFFERED_TERMS = 1 << 19
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def sanitise(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    detectors: Sequence[Detector] = PII_DETECTORS,
    context_words: int = 8,
    prior_documents: float = 1 / 3,
    max_disclosure: float = 0.95,
) -> DataFrame:
    """Add ``spans`` of ``(kind, start, end)`` in code points, and the ``sanitised`` text.

    A term co-occurs with an entity if it is within ``context_words`` words of it, and is redacted
    if it discloses more than the fraction ``max_disclosure`` of the entity's information content.
    All entities are evaluated, however rare. To smooth low counts, each term is treated as also
    occurring in ``prior_documents`` documents that contain the entity only by chance. Spans are
    sorted by start, then in ``detectors`` order, with redacted terms last. Spans of different
    kinds may overlap.

    Null or empty texts have no spans and are unchanged, and long texts are never truncated. Ids
    may be null or duplicated. Duplicate rows each count as a document and get identical results.
    Empty input returns no rows. Existing columns with an output's name are overwritten; all others
    are preserved.
    """
    kinds = [*(detector.kind for detector in detectors), GENERALISED, REMOVED]
    key = row_key(id_col, text_col)
    text = F.make_valid_utf8(text_col)
    texts = docs.select(key.alias("key"), text.alias("text"))
    with workspace(docs.sparkSession) as scratch:
        mentions = scratch.pin(_find_mentions(texts, detectors, context_words))
        disclosive_terms = _find_disclosive_terms(
            texts, mentions, prior_documents, max_disclosure, scratch
        )
        term_spans = (
            _find_term_occurrences(texts, block)
            for block in split_into_filter_blocks(disclosive_terms, "term")
        )
        all_spans = reduce(
            DataFrame.union, term_spans, mentions.select("key", "kind", "start", "end")
        )
        sort_key = F.struct("start", F.array_position(F.lit(kinds), F.col("kind")))
        entry = F.struct(
            sort_key.alias("place"), F.struct("kind", "start", "end").alias("span")
        )
        sorted_spans = F.sort_array(F.collect_set(entry))["span"]
        spans = pin(all_spans.groupBy("key").agg(sorted_spans.alias("spans")))

    annotated_df = join_outputs(
        docs,
        key,
        spans,
        lambda row: {"spans": F.coalesce(row["spans"], F.array().cast(_SPANS_SCHEMA))},
    )
    has_spans = F.size("spans") > 0
    sanitised_text = chunked_udf(_replace_spans, "string")(
        F.when(has_spans, text), "spans"
    )
    return annotated_df.withColumn("sanitised", F.coalesce(sanitised_text, text_col))


def _find_mentions(
    texts: DataFrame, detectors: Sequence[Detector], context_words: int
) -> DataFrame:
    """Return one row per detector match, with its entity and context words."""

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [
                (row, detector.kind, match.start(), match.end(), match[0].lower())
                for row, text in enumerate(batch["text"].fill_null("").to_pylist())
                for detector in detectors
                for match in detector.find(text)
            ]
            if matches:
                rows, kinds, starts, ends, entities = map(list, zip(*matches))
                context = _extract_context_words(
                    batch["text"], rows, starts, ends, context_words
                )
                source = batch.select(["key", "row_no"]).take(rows)
                yield pa.record_batch(
                    [*source.columns, kinds, starts, ends, entities, context],
                    ["key", "row_no", "kind", "start", "end", "entity", "context"],
                )

    schema = (
        f"key {dict(texts.dtypes)['key']}, row_no bigint, kind string, start bigint, end bigint, "
        "entity string, context array<string>"
    )
    return map_chunks(
        texts.withColumn("row_no", F.monotonically_increasing_id()), detect, schema
    )


def _extract_context_words(
    texts: pa.Array,
    rows: list[int],
    starts: list[int],
    ends: list[int],
    context_words: int,
) -> pa.ListArray:
    """Return up to ``context_words`` words on either side of each code point span."""
    unique_rows, doc_indices = np.unique(rows, return_inverse=True)
    words = Words(texts.take(unique_rows), PUNCTUATION_SPLIT_TABLE)
    word_starts, word_ends = words.character_spans(np.arange(len(words.codes)))
    before = np.searchsorted(
        words.owners << 32 | word_ends, doc_indices << 32 | starts, side="right"
    )
    after = np.searchsorted(words.owners << 32 | word_starts, doc_indices << 32 | ends)
    n_available = np.column_stack(
        [before - words.offsets[doc_indices], words.offsets[doc_indices + 1] - after]
    )
    counts = np.minimum(n_available, context_words)
    context_indices = arrays.ranges(
        np.column_stack([before - counts[:, 0], after]).ravel(), counts.ravel()
    )
    word_strings = words.vocabulary.take(words.codes[context_indices]).cast(pa.string())
    return arrays.make_list_array(
        word_strings, np.repeat(np.arange(len(rows)), counts.sum(axis=1)), len(rows)
    )


def _find_disclosive_terms(
    texts: DataFrame,
    mentions: DataFrame,
    prior: float,
    max_disclosure: float,
    scratch: ScratchDir,
) -> DataFrame:
    """Return ``(term, kind)`` for each word that must be generalised or removed."""
    entity_counts = mentions.groupBy("entity").agg(
        F.count_distinct("row_no").alias("with_entity")
    )
    words_and_stems = F.explode(F.array_union("context", F.transform("context", _stem)))
    cooccurrences = scratch.pin(
        join_lookup(mentions, entity_counts, ["entity"], "inner")
        .select("entity", "with_entity", "row_no", words_and_stems.alias("term"))
        .groupBy("entity", "with_entity", "term")
        .agg(F.count_distinct("row_no").alias("with_both"))
    )
    information_content = F.log(F.lit(float(texts.count())) / F.col("with_entity"))
    p_entity_given_term = (F.col("with_both") + prior * F.exp(-information_content)) / (
        F.col("with_term") + prior
    )
    pmi = information_content + F.log(p_entity_given_term)
    blocks_with_frequencies = (
        join_lookup(block, _document_frequencies(texts, block), ["term"], "inner")
        for block in split_into_filter_blocks(cooccurrences, "term")
    )
    disclosive_terms = scratch.pin(
        reduce(DataFrame.union, blocks_with_frequencies)
        .filter(pmi > max_disclosure * information_content)
        .select("term")
        .distinct()
    )
    words = disclosive_terms.filter("NOT endswith(term, '*')").withColumn(
        "stem", _stem(F.col("term"))
    )
    stems = disclosive_terms.selectExpr("term AS stem", "true AS stem_reveals")
    can_generalise = F.col("stem_reveals").isNull() & (F.length("term") > STEM_LETTERS)
    kind = F.when(can_generalise, GENERALISED).otherwise(REMOVED)
    return scratch.pin(
        join_lookup(words, stems, ["stem"]).select("term", kind.alias("kind"))
    )


def _document_frequencies(texts: DataFrame, candidate_terms: DataFrame) -> DataFrame:
    """Count the documents containing each candidate word or stem.

    The result may include a few other terms because of Bloom filter false positives.
    """
    bloom_filter = broadcast_bloom_filter(candidate_terms, "term")

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[str] = Counter()
        for batch in batches:
            for terms, counts in _terms_with_counts(batch["text"]):
                mask = bloom_filter.value.admits(compute_fingerprints(terms))
                totals.update(
                    dict(zip(terms.filter(mask).to_pylist(), counts[mask].tolist()))
                )
            if len(totals) >= _MAX_BUFFERED_TERMS:
                yield pa.record_batch(
                    {"term": list(totals), "documents": list(totals.values())}
                )
                totals.clear()
        if totals:
            yield pa.record_batch(
                {"term": list(totals), "documents": list(totals.values())}
            )

    partial_counts = map_chunks(
        texts.select("text"), count_terms, "term string, documents bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("with_term"))


def _terms_with_counts(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the distinct words of the texts, then their stems, with their document frequencies."""
    words = Words(texts, PUNCTUATION_SPLIT_TABLE)
    word_strings = words.vocabulary.cast(pa.string())
    prefixes = pc.utf8_slice_codeunits(word_strings, 0, STEM_LETTERS)
    stems = pc.binary_join_element_wise(prefixes, "*", "").dictionary_encode()
    stem_codes = stems.indices.to_numpy()[words.codes]
    for terms, codes in ((word_strings, words.codes), (stems.dictionary, stem_codes)):
        doc_term_keys, _ = arrays.tally(words.owners << 32 | codes)
        yield terms, np.bincount(doc_term_keys & 0xFFFFFFFF, minlength=len(terms))


def _find_term_occurrences(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``(key, kind, start, end)`` for every occurrence of ``terms (term, kind)``."""
    bloom_filter = broadcast_bloom_filter(terms, "term")

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch["text"], PUNCTUATION_SPLIT_TABLE)
            hits = np.flatnonzero(
                bloom_filter.value.admits(compute_fingerprints(words.vocabulary))[
                    words.codes
                ]
            )
            word_strings = words.vocabulary.take(words.codes[hits]).cast(pa.string())
            keys = batch["key"].take(words.owners[hits])
            starts, ends = words.character_spans(hits)
            yield pa.record_batch(
                [keys, word_strings, starts, ends], ["key", "term", "start", "end"]
            )

    schema = f"key {dict(texts.dtypes)['key']}, term string, start bigint, end bigint"
    candidates = map_chunks(texts, find_candidates, schema)
    return join_lookup(candidates, terms, ["term"], "inner").select(
        "key", "kind", "start", "end"
    )


def _stem(word: Column) -> Column:
    return F.concat(F.substring(word, 1, STEM_LETTERS), F.lit("*"))


def _replace_spans(texts: pa.Array, span_lists: pa.ListArray) -> pa.StringArray:
    def iter_segments(text: str, spans: list[dict]) -> Iterator[str]:
        cursor = 0
        for kind, start, end in map(dict.values, spans):
            if end > cursor:
                yield text[cursor:start]
                keep_prefix = kind == GENERALISED and start >= cursor
                yield (
                    f"{text[start : start + STEM_LETTERS]}*"
                    if keep_prefix
                    else f"[{kind.upper()}]"
                )
                cursor = end
        yield text[cursor:]

    pairs = zip(texts.to_pylist(), span_lists.to_pylist())
    return pa.array(
        [text and "".join(iter_segments(text, spans)) for text, spans in pairs],
        pa.string(),
    )
