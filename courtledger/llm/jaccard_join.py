"""Group documents by the exact Jaccard similarity of their word shingles.

Uses prefix filtering: under *any* global token ordering, the prefixes of two similar sets share a
token. Candidate pairs are generated from one ordering and must also pass the prefix filters of
several others before their full sets are compared (Rong et al., IEEE TKDE 2013).

Large near-duplicate clusters are never expanded into all pairs. Identical sets are deduplicated
first. Each posting of a token is then compared with a single leader, and after that only with
postings outside its connected component, so skipping an edge never changes the components.

Postings of a hot token, such as one from a template, are bucketed by their overlap bounds. Whole
bucket pairs are pruned, and the remaining comparisons are partitioned by bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.llm.arrays import make_struct_array
from courtledger.llm.bloom import broadcast_bloom_filter, compute_fingerprints
from courtledger.llm.frames import (
    skew_aware_join,
    join_outputs,
    row_key,
    find_connected_components,
    with_component_columns,
    workspace,
)
from courtledger.llm.shingle_orders import ShingleOrders
from courtledger.llm.texts import chunked_udf
from courtledger.operators.graph import connected_components, with_component
from courtledger.operators.keyed import first_per_key, join_lookup
from courtledger.session import task_slots
from courtledger.storage.scratch import ScratchDir, pin

# Extend the first ordering's prefix by this percentage of the set size. Similar sets then share
# that many more prefix tokens, so the most frequent ones can be skipped during the search.
PREFIX_SLACK_PERCENT = 3
# Size of a set's parity bitmap. Each bit records whether a hash bucket has an odd token count.
PARITY_BITS = 1024
# A token with more postings is hot. Its bucket size is the larger of this and sqrt(postings).
POSTINGS_PER_BUCKET = 256
_TOKEN_LIST_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class _JaccardThreshold:
    """Filters for a Jaccard similarity of at least ``percent``, in exact integer arithmetic."""

    percent: int

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that guarantees a shared token with every similar set."""
        return size - -(-size * self.percent // 100) + 1

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with these sizes and this overlap meet the threshold."""
        return (100 + self.percent) * overlap.cast("bigint") >= self.percent * (
            size + other_size
        )

    def possible(self, left: Column, right: Column) -> Column:
        """Check whether two postings can match, given this is their rarest common prefix token."""
        prefix_bound = F.least(left["ahead"], right["ahead"])
        suffix_bound = F.greatest(left["beyond"], right["beyond"])
        overlap = F.least(prefix_bound + suffix_bound, left["reach"], right["reach"])
        return self.reached(overlap, left["size"], right["size"])

    def bounds(self, posting: Column) -> Column:
        """Return a posting's ``size`` and the largest matching set size for each overlap bound."""

        def max_match_size(overlap: Column) -> Column:
            return (
                F.floor((100 + self.percent) * overlap / self.percent) - posting["size"]
            )

        return F.struct(
            posting["size"].alias("size"),
            max_match_size(posting["reach"]).alias("by_reach"),
            max_match_size(posting["ahead"] + posting["beyond"]).alias("by_place"),
        )

    def possible_by_parities(self, left: Column, right: Column) -> Column:
        """Apply the bitmap filter: each differing parity bit implies a token in only one set."""
        words = range(PARITY_BITS // 64)
        hamming = sum(
            F.bit_count(left["parities"][i].bitwiseXOR(right["parities"][i]))
            for i in words
        )
        return self.reached(
            (left["size"] + right["size"] - hamming) / 2, left["size"], right["size"]
        )


def find_jaccard_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    min_percent: int = 80,
    orders: int = 3,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept``, which is true for a group's smallest id.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by the set
    of its ``shingle_words``-word shingles as 59-bit hashes, or by a single shingle if it has fewer
    words. Two documents match if their intersection is at least ``min_percent`` of their union.

    Null or wordless texts have an empty set and match nothing. Long texts are not truncated. Rows
    with a null id match nothing and get a null component. Rows with the same id, including
    duplicate rows, share their matches and component. Empty input produces empty output. Existing
    columns with the same names as the added ones are overwritten; all others are preserved.
    """
    if not 0 < min_percent <= 100 or orders < 2:
        raise ValueError(
            "The join needs a percentage from 1 to 100 and at least two orders."
        )
    threshold = _JaccardThreshold(min_percent)
    key = row_key(id_col, text_col)
    texts = docs.select(
        key.alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )
    with workspace(docs.sparkSession) as scratch:
        orders_bc = docs.sparkSession.sparkContext.broadcast(
            ShingleOrders.of(texts, shingle_words)
        )
        with ScratchDir(docs.sparkSession) as sketch_scratch:
            sketches = sketch_scratch.pin(_build_sketches(texts, orders_bc, threshold))
            sizes = pin(sketches.select("key", "size")).dropDuplicates(["key"])
            eligible = sketches.filter("size > 0 AND id IS NOT NULL").drop("key")
            unique_sets = sketch_scratch.pin(
                first_per_key(eligible, ["digest"], ["id"])
            )
            duplicates = join_lookup(
                eligible, unique_sets.selectExpr("digest", "id AS first"), ["digest"]
            )
            duplicates = scratch.pin(
                duplicates.filter("id != first").selectExpr("id AS a", "first AS b")
            )
            postings = _holders(unique_sets, threshold, sketch_scratch)
            postings = scratch.pin(_with_leader(postings, threshold))
        profiles = scratch.pin(
            _build_profiles(
                _lookup_texts(postings, texts), orders_bc, threshold, orders
            )
        )

        edges = _verify_pairs(
            _leader_candidate_pairs(postings, threshold), profiles, threshold
        )
        initial_components = connected_components(edges.union(duplicates))
        clustered = scratch.pin(
            with_component(_with_parities(postings, profiles), "id", initial_components)
        )
        pairs = _filter_cross_component_pairs(
            _generate_candidates(clustered, threshold, scratch), threshold
        )
        edges = _verify_pairs(pairs, profiles, threshold)
        components = pin(find_connected_components(edges.union(initial_components)))

    docs_with_sizes = join_outputs(
        docs, key, sizes, lambda result: {"n_shingles": result["size"]}
    )
    return with_component_columns(docs_with_sizes, id_col, components)


def _build_sketches(
    texts: DataFrame, orders_bc: Broadcast, threshold: _JaccardThreshold
) -> DataFrame:
    """Compute each row's set size, set digest and extended prefix under the first ordering."""

    def compute_sketches(chunk: pa.Array) -> pa.StructArray:
        sets = orders_bc.value.token_sets(chunk)
        sizes = np.fromiter(map(len, sets), np.int64)
        lengths = threshold.prefix_length(sizes) + sizes * PREFIX_SLACK_PERCENT // 100
        return make_struct_array(
            size=sizes,
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            prefix=pa.array(
                [tokens[:length] for tokens, length in zip(sets, lengths)],
                _TOKEN_LIST_TYPE,
            ),
        )

    sketch_udf = chunked_udf(
        compute_sketches, "struct<size: bigint, digest: binary, prefix: array<bigint>>"
    )
    return texts.select("key", "id", sketch_udf("text").alias("found")).select(
        "key", "id", "found.*"
    )


def _holders(
    sets: DataFrame, threshold: _JaccardThreshold, scratch: ScratchDir
) -> DataFrame:
    """Build ``(token, id, holder)`` postings for tokens that occur in more than one prefix.

    The ``holder`` struct bounds the overlap with any other set. ``ahead`` counts the shared prefix
    tokens from this one to the most frequent, ``beyond`` the tokens after the prefix, and ``reach``
    the tokens from the first shared one onward. ``rarer`` is the set's next rarer shared token, or
    a hash of its id if there is none.
    """
    entries = sets.selectExpr(
        "id",
        "size",
        "size - size(prefix) AS beyond",
        "posexplode(prefix) AS (place, token)",
    )
    counts = scratch.pin(entries.groupBy("token").count().filter("count > 1"))
    doc_window = Window.partitionBy("id", "size")
    frequency_window = doc_window.orderBy(F.desc("count"), F.desc("token"))
    posting = F.struct(
        "id",
        "size",
        "beyond",
        F.row_number().over(frequency_window).alias("ahead"),
        F.coalesce(F.lead("token").over(frequency_window), F.xxhash64("id")).alias(
            "rarer"
        ),
        (F.col("size") - F.min("place").over(doc_window)).alias("reach"),
    )
    num_skipped = F.expr(
        f"holder.size * {threshold.percent * PREFIX_SLACK_PERCENT} DIV 10000"
    )
    return scratch.pin(
        join_lookup(entries, counts, ["token"], "inner")
        .select("token", "id", posting.alias("holder"))
        .filter(F.col("holder.ahead") > num_skipped)
    )


def _with_leader(postings: DataFrame, threshold: _JaccardThreshold) -> DataFrame:
    """Add each token's ``leader``, the posting whose set has the fewest unshared tokens.

    Two sets only need to be paired on their rarest common token, so a token is dropped if all its
    postings have the same next rarer token. Postings whose overlap bound is too low to match even
    the token's smallest set are dropped too.
    """
    leader_sort_key = F.expr("struct(holder.size - holder.reach, id)")
    token_stats = postings.groupBy("token").agg(
        F.min_by("holder", leader_sort_key).alias("leader"),
        F.min("holder.size").alias("least_size"),
        (F.min("holder.rarer") != F.max("holder.rarer")).alias("needed"),
    )
    return (
        join_lookup(postings, token_stats.filter("needed"), ["token"], "inner")
        .filter(
            threshold.reached(
                F.col("holder.reach"), F.col("holder.size"), F.col("least_size")
            )
        )
        .select("token", "id", "holder", "leader")
    )


def _leader_candidate_pairs(
    postings: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    is_candidate = threshold.possible(F.col("holder"), F.col("leader"))
    return (
        postings.filter(is_candidate)
        .selectExpr("id AS a", "leader.id AS b")
        .filter("a != b")
    )


def _with_parities(postings: DataFrame, profiles: DataFrame) -> DataFrame:
    joined = join_lookup(
        postings, profiles.select("id", "profile.parities"), ["id"], "inner"
    )
    posting = F.col("holder").withField("parities", F.col("parities"))
    return joined.select("token", "id", posting.alias("holder"))


def _generate_candidates(
    clustered: DataFrame, threshold: _JaccardThreshold, scratch: ScratchDir
) -> DataFrame:
    """Pair each posting outside its token's largest component (``stray``) with other postings."""
    token_stats = (
        clustered.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            F.max(F.struct("count", "component")).alias("most"),
            F.sum("count").alias("holders"),
        )
        .filter("most.count < holders")
        .selectExpr("token", "most.component AS largest", "holders")
    )
    postings = scratch.pin(
        skew_aware_join(clustered, scratch.pin(token_stats), "token", "holders")
    )
    is_hot = F.col("holders") > POSTINGS_PER_BUCKET
    cold_postings = postings.filter(~is_hot)
    hot_postings = postings.filter(is_hot)
    candidates = cold_postings.join(
        _outside_largest_component(cold_postings, "token"), "token"
    )
    if hot_postings.isEmpty():
        return candidates

    bucketed = scratch.pin(_assign_buckets(hot_postings, threshold, scratch))
    loosest_bounds = F.struct(
        F.min("bounds.size").alias("size"),
        *(F.max(f"bounds.{name}").alias(name) for name in ("by_reach", "by_place")),
    )
    buckets = scratch.pin(
        bucketed.groupBy("token", "lot").agg(loosest_bounds.alias("theirs"))
    )
    source_buckets = buckets.toDF("token", "home", "ours")
    bucket_pairs = buckets.join(source_buckets, "token").filter(
        _bounds_may_match("ours", "theirs")
    )
    probes = (
        _outside_largest_component(bucketed, "token", "lot AS home", "bounds")
        .join(bucket_pairs, ["token", "home"])
        .filter(_bounds_may_match("bounds", "theirs"))
    )
    # Buckets are small but expensive to compare, so partitions must not be coalesced by size.
    num_partitions = task_slots(clustered.sparkSession)
    build_side, probe_side = (
        side.repartition(num_partitions, "token", "lot") for side in (bucketed, probes)
    )
    return candidates.union(
        build_side.join(probe_side, ["token", "lot"]).select(*candidates.columns)
    )


def _outside_largest_component(postings: DataFrame, *columns: str) -> DataFrame:
    outside = postings.filter("component != largest")
    return outside.selectExpr(*columns, "holder AS stray", "component AS own")


def _assign_buckets(
    postings: DataFrame, threshold: _JaccardThreshold, scratch: ScratchDir
) -> DataFrame:
    """Add ``bounds`` and a bucket id (``lot``), sorting bands of equal bounds, not postings."""
    postings = postings.withColumn("bounds", threshold.bounds(F.col("holder")))
    slack = F.least("bounds.by_reach", "bounds.by_place") - F.col("bounds.size")
    banded = postings.withColumn(
        "band", F.struct("token", slack.alias("slack"), "bounds")
    )
    band_window = Window.partitionBy("band.token").orderBy("band")
    bands = (
        banded.groupBy("band")
        .count()
        .withColumn("up_to", F.sum("count").over(band_window))
    )
    position = F.col("up_to") - 1 - F.pmod(F.xxhash64("id"), F.col("count"))
    bucket = F.floor(
        position / F.greatest(F.sqrt("holders"), F.lit(POSTINGS_PER_BUCKET))
    ).alias("lot")
    return skew_aware_join(banded, scratch.pin(bands), "band", "count").select(
        *postings.columns, bucket
    )


def _bounds_may_match(left: str, right: str) -> Column:
    """Check whether two sets within these bounds could pass :meth:`_JaccardThreshold.possible`."""
    return F.expr(
        f"{left}.size <= {right}.by_reach AND {right}.size <= {left}.by_reach"
        f" AND ({left}.size <= {right}.by_place OR {right}.size <= {left}.by_place)"
    )


def _filter_cross_component_pairs(
    candidates: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Return the candidate pairs that span two components and pass all overlap filters."""
    return (
        candidates.filter(
            "(component = largest OR component < own) AND holder.rarer != stray.rarer"
        )
        .filter(threshold.possible(F.col("holder"), F.col("stray")))
        .filter(threshold.possible_by_parities(F.col("holder"), F.col("stray")))
        .selectExpr("id AS a", "stray.id AS b")
    )


def _lookup_texts(postings: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the postings' distinct ``(id, text)``, using a Bloom filter to reduce the shuffle."""
    bloom_filter = broadcast_bloom_filter(postings, "id")
    might_contain = chunked_udf(
        lambda ids: pa.array(bloom_filter.value.admits(compute_fingerprints(ids))),
        "boolean",
    )
    prefiltered = (
        texts.select("id", "text")
        .dropna()
        .filter(might_contain(F.col("id").cast("string")))
    )
    return prefiltered.join(
        postings.select("id").distinct(), "id", "left_semi"
    ).distinct()


def _build_profiles(
    texts: DataFrame, orders_bc: Broadcast, threshold: _JaccardThreshold, orders: int
) -> DataFrame:
    """Return ``(id, profile)`` with the token set, parity bitmap and other orderings' prefixes."""

    def compute_prefixes(tokens: np.ndarray) -> list[np.ndarray]:
        length = threshold.prefix_length(len(tokens))
        return [
            ShingleOrders.reordered(tokens, order)[:length]
            for order in range(1, orders)
        ]

    def compute_parities(tokens: np.ndarray) -> np.ndarray:
        counts = np.bincount(tokens % PARITY_BITS, minlength=PARITY_BITS)
        return np.packbits(counts & 1).view(np.int64)

    def compute_profiles(chunk: pa.Array) -> pa.StructArray:
        sets = orders_bc.value.token_sets(chunk)
        return make_struct_array(
            tokens=pa.array(sets, _TOKEN_LIST_TYPE),
            parities=pa.array(map(compute_parities, sets), _TOKEN_LIST_TYPE),
            prefixes=pa.array(map(compute_prefixes, sets), pa.list_(_TOKEN_LIST_TYPE)),
        )

    fields = (
        "tokens: array<bigint>, parities: array<bigint>, prefixes: array<array<bigint>>"
    )
    profile_udf = chunked_udf(compute_profiles, f"struct<{fields}>")
    return texts.select("id", profile_udf("text").alias("profile"))


def _verify_pairs(
    pairs: DataFrame, profiles: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Return the ``(a, b)`` pairs that pass every prefix filter and meet the exact threshold."""

    def join_profile_field(pairs: DataFrame, field: str) -> DataFrame:
        for side in "ab":
            lookup = profiles.selectExpr(
                f"id AS {side}", f"profile.{field} AS of_{side}"
            )
            pairs = join_lookup(pairs, lookup, [side], "inner")
        return pairs

    # Join the full token sets only for pairs that pass the prefix filter of every ordering.
    all_prefixes_overlap = F.array_min(F.zip_with("of_a", "of_b", F.arrays_overlap))
    candidates = (
        join_profile_field(pairs.distinct(), "prefixes")
        .filter(all_prefixes_overlap)
        .select("a", "b")
    )
    left, right = F.col("of_a"), F.col("of_b")
    sizes = (
        F.size(tokens).cast("bigint")
        for tokens in (F.array_intersect(left, right), left, right)
    )
    return (
        join_profile_field(candidates, "tokens")
        .filter(threshold.reached(*sizes))
        .select("a", "b")
    )
