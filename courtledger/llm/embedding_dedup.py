"""Cluster near-duplicate embeddings by cosine similarity, using one HNSW index per shard.

Identical vectors are deduplicated and the rest are hash-partitioned into shards, which also spreads
out large clusters of near duplicates. Every shard's vectors then query every shard's index. Shard
pairs are scheduled round-robin, so only one copy of the data is shuffled at a time. Each task
counts its links and emits only a spanning forest, so it never outputs all pairs of a cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm import arrays
from courtledger.llm.frames import (
    join_outputs,
    find_connected_components,
    with_component_columns,
    workspace,
)
from courtledger.llm.hnsw import MAX_NEIGHBORS, HnswGraph
from courtledger.llm.shard_links import RecallAudit, Shard, find_similar_pairs
from courtledger.operators.keyed import join_lookup
from courtledger.session import task_slots
from courtledger.storage.scratch import ScratchDir, pin

MIN_SHARDS = 4


def find_embedding_duplicates(
    df: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = 0.9,
    shard_values: int = 1 << 22,
    audit: RecallAudit = RecallAudit(),
) -> DataFrame:
    """Add ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` (the minimum over audits).

    Two rows are linked if the index search finds the pair and their double-precision cosine
    similarity is at least ``min_cosine``. A shard holds up to about ``shard_values`` vector elements,
    and each task loads two shards. Search cost scales with rows times shards, so make shards as
    large as task memory allows.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, are never
    linked, nor are vectors of different lengths. A row with a null id has no links and a null
    component. Duplicate rows link to each other, and rows with the same id share a component.
    Empty input returns no rows. Existing columns with an output name are replaced; all others are
    preserved.
    """
    vector = F.col(vector_col).cast("array<double>")
    is_valid = _is_finite_nonzero(vector) & F.col(id_col).isNotNull()
    key = F.when(
        is_valid,
        F.struct(*(F.xxhash64(F.lit(salt), vector).alias(salt) for salt in "xy")),
    )
    # Casting float to double is lossless, so keep single precision until a task needs the values.
    stored_vector = (
        F.col(vector_col) if dict(df.dtypes)[vector_col] == "array<float>" else vector
    )
    vectors_df = df.select(
        key.alias("key"), F.col(id_col).alias("id"), stored_vector.alias("vector")
    )
    vectors_df = vectors_df.filter("key IS NOT NULL")
    with workspace(df.sparkSession) as scratch:
        by_vector = vectors_df.groupBy("key", "vector")
        with ScratchDir(df.sparkSession) as build_scratch:
            distinct_df = build_scratch.pin(
                by_vector.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
            )
            graphs = scratch.pin(
                _build_shard_indexes(
                    _assign_vector_shards(distinct_df, shard_values), min_cosine
                )
            )
        matches = _search_in_rounds(graphs, min_cosine, audit, scratch.path("found"))
        recall = matches.agg(F.min("recall")).first()[0]

        link_counts = matches.filter("links > 0").select("key", "links")
        link_counts = link_counts.union(
            graphs.selectExpr("key", "copies - 1").filter("copies > 1")
        )
        link_counts = pin(link_counts.groupBy("key").agg(F.sum("links").alias("links")))
        representatives = graphs.filter("copies > 1").selectExpr("key", "id AS root")
        duplicate_edges = join_lookup(
            vectors_df, representatives, ["key"], "inner"
        ).select("id", "root")
        edges = (
            matches.select("id", "root")
            .union(duplicate_edges)
            .filter("id != root")
            .toDF("a", "b")
        )
        components = pin(find_connected_components(edges))

    counted_df = join_outputs(
        df, key, link_counts, lambda row: {"n_links": F.zeroifnull(row["links"])}
    )
    clustered_df = with_component_columns(counted_df, id_col, components)
    return clustered_df.withColumn("audited_recall", F.lit(recall).cast("double"))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _assign_vector_shards(distinct_df: DataFrame, shard_values: int) -> DataFrame:
    """Add ``width`` (vector dimension), ``shards`` (shard count for that width) and ``shard``."""
    sized_df = distinct_df.withColumn("width", F.size("vector"))
    required_shards = F.ceil(F.sum("width") / shard_values)
    shard_counts = sized_df.groupBy("width").agg(
        F.greatest(required_shards, F.lit(MIN_SHARDS)).alias("shards")
    )
    return join_lookup(sized_df, shard_counts, ["width"]).withColumn(
        "shard", F.expr("pmod(key.x, shards)")
    )


def _build_shard_indexes(sharded_df: DataFrame, min_cosine: float) -> DataFrame:
    """Build an HNSW index per shard and store it as columns on each vector's row.

    Adds ``place`` (position in the shard), ``hub`` (representative node) and ``links`` (neighbor
    lists, concatenated by layer).
    """

    def build_index(shard: pa.Table) -> pa.Table:
        shard = shard.take(
            np.argsort(shard["key"].combine_chunks().field("y").to_numpy())
        )
        graph = HnswGraph.build(_unit_vectors(shard), follow_from=min_cosine)
        node_ids = np.concatenate([np.arange(len(layer)) for layer in graph.layers])
        order = np.argsort(node_ids, kind="stable")
        links = np.concatenate(graph.layers)[order].ravel()
        links = arrays.make_list_array(
            links, np.repeat(node_ids[order], 2 * MAX_NEIGHBORS), len(shard)
        )
        index_columns = {
            "place": np.arange(len(shard)),
            "hub": graph.hubs,
            "links": links,
        }
        return pa.table(dict(zip(shard.column_names, shard.columns)) | index_columns)

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in sharded_df.dtypes)
    return (
        sharded_df.repartition(task_slots(sharded_df.sparkSession), "width", "shard")
        .groupBy("width", "shard")
        .applyInArrow(
            build_index, f"{input_schema}, place bigint, hub int, links array<int>"
        )
    )


def _search_in_rounds(
    graphs: DataFrame, min_cosine: float, audit: RecallAudit, folder: str
) -> DataFrame:
    """Run :func:`_search` for every round, append the results to ``folder``, and read them back."""
    for round_no in range(graphs.agg(F.max("shards")).first()[0] or 1):
        matches = _search(
            graphs.filter(F.col("shards") > round_no), round_no, min_cosine, audit
        )
        matches.write.mode("append").parquet(folder)
    return graphs.sparkSession.read.schema(matches.schema).parquet(folder)


def _search(
    graphs: DataFrame, round_no: int, min_cosine: float, audit: RecallAudit
) -> DataFrame:
    """Return each linked vector's ``links`` count and union-find ``root`` within its shard pair.

    Each pair of shards, including a shard paired with itself, is searched in exactly one round: the
    sum of their shard numbers modulo the shard count.
    """

    def search_shard_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("shard", "ascending"), ("place", "ascending")])
        offsets = [*np.flatnonzero(table["place"].to_numpy() == 0), len(table)]
        shards = [
            _deserialize_shard(table[start:end], min_cosine)
            for start, end in zip(offsets, offsets[1:])
        ]
        pair_batches, recall = find_similar_pairs(shards, audit)
        copies = table["copies"].to_numpy()
        link_counts = np.zeros(len(table), np.int64)
        parents = np.arange(len(table))
        for left, right in pair_batches:
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            _union_pairs(parents, left, right)
        # Always emit the first row so that recall is reported even when there are no links.
        output_rows = np.union1d(np.flatnonzero(link_counts), [0])
        return pa.table(
            {
                "key": table["key"].take(output_rows),
                "id": table["id"].take(output_rows),
                "root": table["id"].take(_find_roots(parents, output_rows)),
                "links": link_counts[output_rows],
                "recall": np.full(len(output_rows), recall),
            }
        )

    key_type, id_type = (dtype for _, dtype in graphs.select("key", "id").dtypes)
    schema = (
        f"key {key_type}, id {id_type}, root {id_type}, links bigint, recall double"
    )
    return (
        graphs.withColumn("other", F.expr(f"pmod({round_no} - shard, shards)"))
        .withColumns(
            {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
        )
        .repartition(task_slots(graphs.sparkSession), "width", "low", "high")
        .groupBy("width", "low", "high")
        .applyInArrow(search_shard_pair, schema)
    )


def _unit_vectors(shard: pa.Table) -> np.ndarray:
    vectors = (
        shard["vector"].combine_chunks().flatten().to_numpy().reshape(len(shard), -1)
    )
    vectors = vectors.astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _deserialize_shard(shard: pa.Table, min_cosine: float) -> Shard:
    links, offsets = arrays.unnest(shard["links"].combine_chunks())
    links, offsets = links.to_numpy().reshape(-1, 2 * MAX_NEIGHBORS), offsets // (
        2 * MAX_NEIGHBORS
    )
    layer_counts = np.diff(offsets)
    layers = [
        links[offsets[:-1][layer_counts > layer] + layer]
        for layer in range(layer_counts.max())
    ]
    vectors = _unit_vectors(shard)
    graph = HnswGraph(vectors.astype(np.float32), shard["hub"].to_numpy(), layers)
    return Shard(vectors, graph, min_cosine)


def _union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each ``(left, right)`` pair in the union-find forest, in place."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[parents[nodes]] != parents[nodes]).any():
        parents[nodes] = parents[parents[nodes]]
    return parents[nodes]
