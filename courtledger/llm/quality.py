"""Score document quality with gradient-boosted trees trained on text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm.arrays import tally
from courtledger.llm.boosting import BoostingParams, Forest, fit_forest
from courtledger.llm.texts import WHITESPACE_SPLIT_TABLE, Texts, Words, chunked_udf
from courtledger.storage.scratch import pin

MAX_TRAINING_ROWS = 100_000
# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+=@\\^_|~",
    "non_ascii": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "bytes",
    "byte_entropy",
    "words",
    "word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "stutters",
    "repeated_trigrams",
)


def text_statistics(text_col: str = "text") -> Column:
    """Compute the :data:`FEATURE_NAMES` features of each full text, or zeros if null or empty."""
    return chunked_udf(_compute_statistics, "array<float>")(text_col)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``statistics`` column computed by :func:`text_statistics`."""
    return docs.withColumn("statistics", text_statistics(text_col))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Check whether a document is in the held-out fold. Returns false for a null id."""
    return (F.crc32(doc_id.cast("string")) % folds).eqNullSafe(0)


def build_training_examples(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Join statistics to ``labels (doc_id, quality)``, excluding the held-out fold."""
    training_labels = labels.filter(~held_out(F.col("doc_id"))).selectExpr(
        "doc_id", "quality AS label"
    )
    return features.select("doc_id", "statistics").join(
        training_labels.distinct(), "doc_id"
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return the documents for up to ``max_training_rows`` labelled ids outside the held-out fold.

    The ids are sampled by hash and broadcast, so training never shuffles or featurizes other texts.
    """
    training_labels = labels.filter(
        ~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)
    )
    ids = training_labels.join(docs, "doc_id", "left_semi").select("doc_id").distinct()
    sampled_ids = ids.orderBy(F.xxhash64("doc_id")).limit(max_training_rows)
    return docs.join(F.broadcast(pin(sampled_ids)), "doc_id", "left_semi")


def train(
    examples: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a forest to ``examples (statistics, label)``.

    Uses at most ``max_training_rows`` examples (about 10 MB by default), sampled by content hash.
    Labels other than 0 and 1, including null, are ignored. Duplicate and conflicting examples are
    all kept. With no examples, the model always predicts 0.5.
    """
    sample = (
        examples.filter(F.col("label").isin(0, 1))
        .orderBy(F.xxhash64(*examples.columns))
        .limit(max_training_rows)
        .select("statistics", "label")
        .toArrow()
    )
    features = _to_feature_matrix(sample["statistics"].combine_chunks())
    return fit_forest(features, sample["label"].to_numpy().astype(float), boosting)


def with_score(
    df: DataFrame,
    forest: Forest,
    statistics: Column | str = "statistics",
    min_score: float = 0.3,
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``accepted`` (``score >= min_score``).

    Only ``statistics`` is read, so identical texts get the same score. Pass :func:`text_statistics`
    to compute features and scores in one worker. Null and empty texts get the same score, and long
    texts are not truncated. Empty input produces empty output. Existing columns with the same names
    as the added ones are overwritten.
    """
    score_udf = chunked_udf(
        lambda vectors: pa.array(forest.probability(_to_feature_matrix(vectors))),
        "double",
        limit=1 << 16,
    )
    scored = df.withColumn("score", score_udf(statistics))
    return scored.withColumn("accepted", F.col("score") >= min_score)


def _to_feature_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES)).astype(float)


def _compute_statistics(texts: pa.Array) -> pa.ListArray:
    features = _byte_statistics(Texts.of(texts)) | _word_statistics(
        Words(texts, WHITESPACE_SPLIT_TABLE)
    )
    values = np.column_stack([features[name] for name in FEATURE_NAMES]).astype(
        np.float32
    )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURE_NAMES)
    return pa.ListArray.from_arrays(offsets, values.ravel())


def _byte_statistics(texts: Texts) -> dict[str, np.ndarray]:
    sizes = np.diff(texts.offsets)
    byte_arrays = np.split(texts.data, texts.offsets[1:-1])
    counts = [np.bincount(text, minlength=256) for text in byte_arrays]
    frequencies = np.array(counts) / np.maximum(sizes, 1)[:, None]
    return {
        **{
            name: frequencies[:, list(members)].sum(axis=1)
            for name, members in _BYTE_CLASSES.items()
        },
        "bytes": sizes,
        "byte_entropy": (
            frequencies * np.log2(1 / np.where(frequencies > 0, frequencies, 1))
        ).sum(axis=1),
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    word_counts = np.diff(words.offsets)
    doc_indices = words.owners
    divisor = np.maximum(word_counts, 1)

    def mean_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(word_counts)) / divisor

    doc_word_keys = doc_indices << 32 | words.codes
    distinct_keys, term_counts = tally(doc_word_keys)
    max_term_counts = np.zeros(len(word_counts), np.int64)
    np.maximum.at(max_term_counts, distinct_keys >> 32, term_counts)
    trigram_doc_indices, trigrams = words.shingles(3)
    trigrams, trigram_counts = tally(
        trigram_doc_indices << 40 | (trigrams >> np.uint64(24)).astype(np.int64)
    )
    return {
        "words": word_counts,
        "word_length": mean_per_word(doc_indices, words.lengths),
        "short_words": mean_per_word(doc_indices, words.lengths <= 3),
        "distinct_words": mean_per_word(distinct_keys >> 32),
        "commonest_word": max_term_counts / divisor,
        "stutters": mean_per_word(
            doc_indices[1:][doc_word_keys[1:] == doc_word_keys[:-1]]
        ),
        "repeated_trigrams": mean_per_word(trigrams >> 40, trigram_counts - 1),
    }
