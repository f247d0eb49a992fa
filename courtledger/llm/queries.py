"""Queries that run each corpus operator on its full table, reducing long outputs to digests."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.llm import bpe, decontamination, quality, token_alignment
from courtledger.llm.credential_parts import CREDENTIAL_PATTERNS
from courtledger.llm.embedding_dedup import find_embedding_duplicates
from courtledger.llm.identifiers import PII_DETECTORS
from courtledger.llm.importance import resample
from courtledger.llm.jaccard_join import find_jaccard_duplicates
from courtledger.llm.line_dedup import remove_common_blocks
from courtledger.llm.sanitisation import sanitise
from courtledger.llm.secret_scan import find_secrets
from courtledger.llm.sharding import assign_shards
from courtledger.llm.substring_dedup import (
    find_repeated_passages,
    remove_duplicate_substrings,
)
from courtledger.llm.subwords import ByteLevelTokenizer, SentencePieceTokenizer
from courtledger.llm.tables import load
from courtledger.llm.url_filter import ALLOW, BLOCK, classify_urls
from courtledger.storage.scratch import pin

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
# Each rule is a (verdict, host, path) tuple.
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.9."""
    components_df = find_embedding_duplicates(
        load(spark, data_dir, "embeddings"), min_cosine=0.9
    )
    return components_df.select(
        "vec_id", "n_links", "component_id", "kept", "audited_recall"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with an earlier document."""
    return remove_common_blocks(load(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        F.col("n_lines").cast("bigint"),
        _count("removed_lines").alias("n_removed_lines"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on the labels outside the held-out fold."""
    docs = load(spark, data_dir, "documents")
    features_df = pin(quality.with_statistics(docs).select("doc_id", "statistics"))
    forest = quality.train(
        quality.build_training_examples(features_df, load(spark, data_dir, "labels"))
    )
    return quality.with_score(features_df, forest).select(
        "doc_id",
        quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.col("accepted").cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        _list_digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(VOCABULARY_FILE)
    return bpe.round_trip(load(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using :data:`URL_RULES`. Pages that match no rule are allowed."""
    rules_df = spark.createDataFrame(
        URL_RULES, "verdict string, host string, path string"
    )
    classified_df = classify_urls(load(spark, data_dir, "pages"), rules_df)
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and summarise the remaining text.

    Fifty short words can fall below that threshold, so ``n_passages`` counts the passages of over
    50 words that still repeat afterwards. ``n_repeats`` is that count plus the removed spans.
    """
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes")
    deduped_df = remove_duplicate_substrings(
        load(spark, data_dir, "documents"), min_bytes=400
    )
    remaining_df = pin(
        deduped_df.select(
            "doc_id", n_bytes, _count("removed_spans").alias("n_spans"), "kept"
        )
    )
    return find_repeated_passages(remaining_df, text_col="kept", min_words=51).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        _count("repeated_words").alias("n_passages"),
        (F.col("n_spans") + _count("repeated_words")).alias("n_repeats"),
    )


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, keeping identical texts together."""
    return assign_shards(load(spark, data_dir, "documents"), shards=16).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 85%."""
    components_df = find_jaccard_duplicates(
        load(spark, data_dir, "documents"), shingle_words=4, min_percent=85
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of each document's PII and of the terms that disclose it."""
    kinds = [detector.kind for detector in PII_DETECTORS]
    return _build_span_report(sanitise(load(spark, data_dir, "documents")), kinds)


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark and its rank in a 5% sample."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    resampled_df = resample(docs, benchmark, percent=5, min_words=20, seed=42)
    return resampled_df.select("doc_id", "n_features", "weight", "score", "rank")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and report the corpus support for its links."""
    tokenizers = ByteLevelTokenizer.read(BYTE_LEVEL_FILE), SentencePieceTokenizer.read(
        PIECES_FILE
    )
    aligned_df = token_alignment.align_tokens(
        load(spark, data_dir, "documents"), *tokenizers
    )
    aligned_df = token_alignment.materialize_alignment(aligned_df, "doc_id")
    return token_alignment.with_link_support(
        aligned_df, token_alignment.count_links(aligned_df)
    ).select(
        "doc_id",
        _count("ids_a").alias("n_a"),
        _count("ids_b").alias("n_b"),
        token_alignment.group_count().alias("n_groups"),
        F.octet_length("path").cast("bigint").alias("n_links"),
        "n_best",
        "count_sum",
        token_alignment.groups_digest().alias("groups_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of each document's secrets and of weak matches that complete a credential."""
    kinds = [pattern.kind for pattern in CREDENTIAL_PATTERNS if pattern.strong]
    return _build_span_report(find_secrets(load(spark, data_dir, "documents")), kinds)


def get_duckdb_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query."""
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def _build_span_report(docs: DataFrame, kinds: list[str]) -> DataFrame:
    """Return span counts and a digest for the given ``kinds``, plus all spans as one string."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return docs.select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in kinds),
        _list_digest(format_spans(filter_spans(*kinds))).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def _count(values: Column | str) -> Column:
    return F.size(values).cast("bigint")


def _list_digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
