"""Turn raw documents into token ids: filter, deduplicate, decontaminate and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory holding the
corpus tables. All but the last return the ``documents`` schema. Every stage handles texts of any
length without truncation, ignores extra columns regardless of name, and returns no rows for empty
input.

Run it with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.llm import bpe, quality
from courtledger.llm.decontamination import decontaminate, find_contamination
from courtledger.llm.frames import text_digest, workspace
from courtledger.llm.jaccard_join import find_jaccard_duplicates
from courtledger.llm.line_dedup import remove_common_blocks
from courtledger.llm.queries import VOCABULARY_FILE
from courtledger.llm.tables import load
from courtledger.session import build_session
from courtledger.storage.scratch import LoopState, pin

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by a classifier trained on ``labels``.

    Null and empty texts are scored normally, with all-zero features. Duplicate rows are kept or
    dropped together. If there are no labels, all documents are kept.
    """
    labels = load(spark, sf_dir, "labels")
    features_df = quality.with_statistics(quality.sample_labelled_docs(docs, labels))
    model = quality.train(quality.build_training_examples(features_df, labels))
    scored_df = quality.with_score(docs, model, quality.text_statistics("text"))
    return scored_df.filter("accepted").select(*DOCUMENT_COLUMNS)


def drop_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks found in an earlier document, and drop documents that become blank.

    Texts that were already null or blank are kept, as are rows with duplicate ids.
    """
    cleaned_df = remove_common_blocks(docs)
    is_changed = F.size("removed_lines") > 0
    return _update_char_counts(
        cleaned_df.filter(~is_changed | F.col("text").rlike(r"\S")), is_changed
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster, using 80% Jaccard similarity on five-word shingles.

    The document with the smallest id is kept, once even if its row is duplicated. Texts without
    words and rows with a null id never match, and are kept.

    Line dedup reduces a near duplicate to its edited lines, which no longer resemble the original.
    Documents are therefore also clustered on their original text, and must rank first in both
    clusters.
    """

    def find_duplicate_ids(texts_df: DataFrame) -> DataFrame:
        clusters_df = find_jaccard_duplicates(texts_df, shingle_words=5, min_percent=80)
        return pin(clusters_df.filter("NOT kept").select("doc_id"))

    docs = docs.select(*DOCUMENT_COLUMNS)
    with workspace(spark) as scratch:
        duplicate_ids = find_duplicate_ids(
            scratch.pin(_restore_original_text(docs, load(spark, sf_dir, "documents")))
        )
    retained_df = docs.join(
        duplicate_ids.union(find_duplicate_ids(docs)), "doc_id", "left_anti"
    )
    hashed_df = retained_df.withColumn("content", text_digest("text"))
    return hashed_df.dropDuplicates(
        [name for name in hashed_df.columns if name != "text"]
    ).drop("content")


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by ``benchmark``, and remove smaller overlaps from the rest.

    Null and empty texts never match, and are kept. Duplicate rows are kept or dropped together.
    """
    cleaned_df = decontaminate(
        find_contamination(docs, load(spark, sf_dir, "benchmark"))
    )
    return _update_char_counts(cleaned_df, F.col("n_hit") > 0)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to its text.

    A null or empty text has no tokens. Duplicate rows are kept and encoded identically.
    """
    return bpe.round_trip(docs, bpe.Vocabulary.read(VOCABULARY_FILE)).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = binary(coalesce(text, '')) AS round_trip",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", drop_copied_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each to Parquet in the shared directory."""
    (_, first_stage), *remaining_stages = STAGES
    state = LoopState(first_stage(spark, load(spark, sf_dir, "documents"), sf_dir))
    for _, stage in remaining_stages:
        state.advance(stage(spark, state.rows, sf_dir))
    return state.rows


def main() -> None:
    """Run the pipeline on a corpus, and write its token ids as Parquet to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus")
    parser.add_argument("output")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)


def _restore_original_text(docs: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Return the original ``(doc_id, text)`` of the ``docs`` whose lines all occur in that text."""
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    remaining_df = (
        docs.filter(F.col("text").rlike(r"\S"))
        .select("doc_id", line_hashes)
        .toDF("id", "left")
    )
    is_source = (F.col("doc_id") == F.col("id")) & (
        F.size(F.array_except("left", line_hashes)) == 0
    )
    return corpus_df.select("doc_id", "text").join(
        remaining_df.hint("shuffle_hash"), is_source, "left_semi"
    )


def _update_char_counts(docs: DataFrame, is_changed: Column) -> DataFrame:
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
