"""Select documents similar to a target corpus by importance resampling (Xie et al., NeurIPS 2023).

Both corpora are modeled as bags of hashed n-grams. A document's weight is its log-likelihood ratio
of target to source. Taking the top weights after adding Gumbel noise samples without replacement.

Corpora contain many duplicate lines, so features are computed once per distinct line and weighted
by its frequency. The few n-grams that span a line break are added per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm.arrays import lengths_to_offsets
from courtledger.llm.frames import (
    skew_aware_join,
    join_outputs,
    row_key,
    text_digest,
    workspace,
)
from courtledger.llm.ngram_features import HashedNgrams
from courtledger.llm.tallies import count_codes
from courtledger.llm.texts import chunked_udf
from courtledger.operators.ordering import Ordering
from courtledger.storage.scratch import ScratchDir, pin

# Logarithms are stored as integer thousandths so that sums are exact and order-independent.
FIXED_POINT_SCALE = 1000


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    ngrams: HashedNgrams = HashedNgrams(),
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight``, ``score`` and, for sampled documents, ``rank``.

    ``weight`` sums :func:`compute_bucket_log_ratios` over a document's features, comparing ``target``
    with all of ``docs``. ``score`` adds noise that depends only on ``seed`` and the id. Among
    documents with at least ``min_words`` words, the top ``percent`` by score (rounded down) are
    sampled and ranked from 1, with ties going to the smaller id.

    Null or empty text has no features and a weight of 0, and long text is never truncated. A row
    with a null id has a weight but no score, and is excluded from sampling. Duplicate rows each
    contribute to the corpus counts, but are sampled as one and share a rank. Empty ``docs`` returns
    no rows, and an empty ``target`` is treated as a uniform distribution over buckets. Existing
    columns with an output name are replaced; all others are preserved.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The share to draw is a percentage from 0 to 100.")
    key = row_key(id_col, text_col)
    text = F.make_valid_utf8(text_col).alias("text")
    with workspace(docs.sparkSession) as scratch:
        target_corpus = _SegmentedCorpus.of(
            target.select(F.lit(0).alias("key"), text), ngrams, scratch
        )
        corpus = _SegmentedCorpus.of(
            docs.select(key.alias("key"), text), ngrams, scratch
        )
        weights = corpus.weights(
            compute_bucket_log_ratios(target_corpus.counts(), corpus.counts()), scratch
        )
        score = F.col("weight") + _gumbel_noise(F.col("key.id"), seed)
        ranked_df = pin(
            _with_sample_rank(
                scratch.pin(weights.withColumn("score", score)), percent, min_words
            )
        )

    output_cols = ("n_words", "n_features", "weight", "score", "rank")
    return join_outputs(
        docs, key, ranked_df, lambda row: {name: row[name] for name in output_cols}
    )


def compute_bucket_log_ratios(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return each bucket's log ratio of target to source probability, in thousandths.

    Add-one (Laplace) smoothing keeps every log ratio finite.
    """
    target, source = target + 1, source + 1
    ratios = (target * float(source.sum())) / (source * float(target.sum()))
    return np.floor(FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)


@dataclass(frozen=True)
class _SegmentedCorpus:
    """A corpus stored as deduplicated ``lines`` and per-document ``outlines`` that reference them.

    Both tables have packed ``features`` and an ``occurrences`` count. Each outline lists the digests
    of a document's lines, and its own features are the n-grams that span line boundaries.
    """

    lines: DataFrame
    outlines: DataFrame
    ngrams: HashedNgrams

    @classmethod
    def of(
        cls, texts: DataFrame, ngrams: HashedNgrams, scratch: ScratchDir
    ) -> _SegmentedCorpus:
        """Split ``texts (key, text)`` into lines. Duplicates are pre-aggregated before the shuffle."""
        text_lines = F.array_remove(F.split("text", "\n"), "")
        occurrences = F.count("*").alias("occurrences")
        line_counts = (
            texts.select(F.explode(text_lines).alias("text"))
            .groupBy("text")
            .agg(occurrences)
        )
        lines = line_counts.select(
            text_digest("text").alias("line"),
            "occurrences",
            chunked_udf(ngrams.within, "binary")("text").alias("features"),
        )
        cross_line_udf = chunked_udf(
            ngrams.across, "struct<n_words: bigint, features: binary>"
        )
        outlines = (
            texts.select(
                "key", F.transform(text_lines, text_digest), cross_line_udf("text")
            )
            .toDF("key", "lines", "seams")
            .groupBy("key", "lines", "seams.n_words", "seams.features")
            .agg(occurrences)
        )
        return cls(scratch.pin(lines), scratch.pin(outlines), ngrams)

    def counts(self) -> np.ndarray:
        """Return the feature count per hash bucket. Only these counts are collected to the driver."""
        ngrams = self.ngrams

        def count_buckets(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            buckets, offsets = ngrams.unpacked(batch["features"])
            totals = np.zeros(ngrams.buckets, np.int64)
            np.add.at(
                totals,
                buckets,
                np.repeat(batch["occurrences"].to_numpy(), np.diff(offsets)),
            )
            yield np.flatnonzero(totals), totals[totals > 0]

        line_features, cross_line_features = (
            df["features", "occurrences"] for df in (self.lines, self.outlines)
        )
        sparse_counts = count_codes(
            line_features.union(cross_line_features), count_buckets
        ).toArrow()
        counts = np.zeros(ngrams.buckets, np.int64)
        counts[sparse_counts["code"].to_numpy()] = sparse_counts["count"].to_numpy()
        return counts

    def weights(self, log_ratios: np.ndarray, scratch: ScratchDir) -> DataFrame:
        """Return ``(key, n_words, n_features, weight)``, summed over lines and cross-line n-grams."""
        ngrams = self.ngrams
        broadcast_ratios = self.lines.sparkSession.sparkContext.broadcast(log_ratios)

        def sum_log_ratios(features: pa.Array) -> pa.Array:
            buckets, offsets = ngrams.unpacked(features)
            return pa.array(
                np.diff(lengths_to_offsets(broadcast_ratios.value[buckets])[offsets])
            )

        metric_cols = (
            F.expr(f"length(features) DIV {ngrams.dtype.itemsize} AS n_features"),
            chunked_udf(sum_log_ratios, "bigint")("features").alias("weight"),
        )
        line_weights = scratch.pin(
            self.lines.select("line", "occurrences", *metric_cols)
        )
        doc_lines = self.outlines.select("key", F.explode("lines").alias("line"))
        doc_line_weights = skew_aware_join(
            doc_lines, line_weights, "line", "occurrences"
        )
        return (
            self.outlines.select("key", "n_words", *metric_cols)
            .unionByName(
                doc_line_weights.selectExpr(
                    "key", "0L AS n_words", "n_features", "weight"
                )
            )
            .groupBy("key")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_words", "n_features", "weight")
                )
            )
        )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / float(
        2**32
    )
    return F.floor(-FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))


def _with_sample_rank(scored_df: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Add ``rank``. The ordering is range-partitioned, so no single task ranks every document."""
    is_eligible = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    eligible_df = scored_df.filter(is_eligible).selectExpr(
        "*", "-score AS shortfall", "key.*"
    )
    sample_size = eligible_df.count() * percent // 100
    numbered_df = Ordering([], ["shortfall", "id", "content"]).numbered(
        eligible_df, "place"
    )
    rank = F.when(F.col("place") <= sample_size, F.col("place")).alias("rank")
    ranked_df = numbered_df.select(*scored_df.columns, rank)
    return ranked_df.unionByName(
        scored_df.filter(~is_eligible), allowMissingColumns=True
    )
