"""Test that HNSW deduplication has high recall and no false positives against brute force."""

import numpy as np
import pyarrow as pa

from courtledger.llm import embedding_dedup, queries
from courtledger.llm.embedding_dedup import find_embedding_duplicates
from courtledger.llm.hnsw import HnswGraph
from courtledger.llm.shard_links import INITIAL_BEAM_WIDTH, RecallAudit, Shard
from tests.llm import corpus
from tests.llm.corpus import records
from tests.plans import get_physical_plan


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table(spark, rows):
    rows = list(rows)
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))


def get_links_and_components(rows):
    return [(row["n_links"], row["component_id"]) for row in rows]


def test_hnsw_finds_nearest_neighbours_in_clustered_data():
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, 24))
    points = l2_normalise(
        centres[rng.integers(0, 40, 3200)] + 0.6 * rng.standard_normal((3200, 24))
    )
    indexed_vectors = points[:3000]
    query_vectors = points[3000:]
    graph = HnswGraph.build(indexed_vectors, follow_from=0.999)
    nodes, similarities = graph.search(query_vectors, 32)
    assert len(graph.layers) == 3
    assert (
        np.mean(nodes[:, 0] == (query_vectors @ indexed_vectors.T).argmax(axis=1))
        > 0.97
    )
    assert np.allclose(
        similarities[:, 0],
        np.vecdot(query_vectors, indexed_vectors[nodes[:, 0]]),
        atol=1e-5,
    )


def test_beam_width_increases_until_recall_audit_passes():
    vectors = l2_normalise(np.random.default_rng(0).standard_normal((1500, 64)))
    graph = HnswGraph.build(vectors, follow_from=0.9)
    graph.layers[0][:, 4:] = -1
    beam_width, recall = Shard(vectors, graph, 0.9).audited_beam(
        vectors, RecallAudit(queries=64)
    )
    assert beam_width > INITIAL_BEAM_WIDTH and recall >= 0.95


def test_links_and_components_approximate_brute_force(spark):
    rng = np.random.default_rng(1)
    originals = rng.standard_normal((3000, 48))
    near_threshold = originals[rng.integers(0, 600, 1200)]
    near_threshold += 0.45 * rng.standard_normal((1200, 48))
    dense_cluster = originals[-1] + 0.3 * rng.standard_normal((1000, 48))
    vectors = rng.permutation(
        np.vstack([originals, near_threshold, dense_cluster, dense_cluster[[0] * 800]])
    )
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)

    rows = records(
        find_embedding_duplicates(table(spark, enumerate(vectors))), "vec_id"
    )
    n_links, components = np.array(get_links_and_components(rows)).T
    true_n_links = adjacency.sum(axis=1)
    is_low_degree = adjacency.sum(axis=1) < 20
    assert (n_links <= true_n_links).all() and n_links.sum() % 2 == 0
    assert n_links.sum() > 0.99 * true_n_links.sum()
    assert (
        n_links[is_low_degree].sum() > 0.98 * true_n_links[is_low_degree].sum() > 1000
    )
    true_components = np.arange(len(vectors))
    for _ in range(8):
        true_components = np.where(
            adjacency, true_components, true_components[:, None]
        ).min(axis=1)
    assert (true_components[components] == true_components).all()
    assert np.mean(components == true_components) > 0.995
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in rows)
    assert rows[0]["audited_recall"] >= 0.95


def generate_near_duplicate_vectors(count):
    """Return float32-rounded vectors in similar pairs, and brute-force link counts and components."""
    rng = np.random.default_rng(2)
    vectors = np.tile(rng.standard_normal((count // 2, 32)), (2, 1))
    vectors = (
        (vectors + 0.3 * rng.standard_normal(vectors.shape))
        .astype(np.float32)
        .astype(float)
    )
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9
    components = corpus.find_component_ids(
        range(count), np.argwhere(adjacency).tolist()
    )
    return vectors, list(zip((adjacency.sum(axis=1) - 1).tolist(), components))


def test_query_matches_brute_force(spark, tmp_path):
    vectors, expected = generate_near_duplicate_vectors(400)
    embeddings_df = table(spark, enumerate(vectors))
    embeddings_df = embeddings_df.withColumn(
        "embedding", embeddings_df["embedding"].cast("array<float>")
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = records(queries.embedding_near_duplicates(spark, str(tmp_path)), "vec_id")
    assert get_links_and_components(rows) == expected
    assert 50 < sum(not row["kept"] for row in rows) < 150


def test_shuffles_each_vector_once_per_round_and_covers_all_shard_pairs(
    spark, monkeypatch
):
    round_stats = []
    original_search = embedding_dedup._search

    def search_spy(graphs_df, *args):
        search_df = original_search(graphs_df, *args)
        round_stats.append(
            ("Generate" in get_physical_plan(search_df), graphs_df.count())
        )
        return search_df

    monkeypatch.setattr(embedding_dedup, "_search", search_spy)
    vectors, expected = generate_near_duplicate_vectors(350)
    result_df = find_embedding_duplicates(
        table(spark, enumerate(vectors)), shard_values=50 * 32
    )
    assert get_links_and_components(records(result_df, "vec_id")) == expected
    assert round_stats == [(False, 350)] * 7


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    def unit_vector_with_cosine(cosine):
        return [cosine, (1 - cosine**2) ** 0.5]

    cases = [
        ((1, None), (0, 1)),
        ((2, []), (0, 2)),
        ((3, [0.0, 0.0]), (0, 3)),
        ((4, [0.0, 0.0]), (0, 4)),
        ((5, [1.0, None]), (0, 5)),
        ((6, [1.0, float("nan")]), (0, 6)),
        ((7, [float("inf"), 0.0]), (0, 7)),
        ((8, [1e300, 0.0]), (1, 8)),
        ((9, unit_vector_with_cosine(0.9 + 1e-12)), (1, 8)),
        ((10, [1e-300, 0.0, 0.0]), (0, 10)),
        ((11, [*unit_vector_with_cosine(0.9 - 1e-12), 0.0]), (0, 11)),
        ((12, [-2.0]), (2, 12)),
        ((13, [-1.0]), (2, 12)),
        ((13, [-1.0]), (2, 12)),
        ((None, [-1.0]), (0, None)),
    ]
    input_df = corpus.with_colliding_columns(
        table(spark, [row for row, _ in cases]), "n_links", "kept"
    )
    rows = records(find_embedding_duplicates(input_df), "vec_id")
    assert get_links_and_components(rows) == [expected for _, expected in cases]
    assert corpus.are_colliding_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert records(find_embedding_duplicates(table(spark, []))) == []
