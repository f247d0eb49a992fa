"""Find similar vector pairs across shards with recall-audited HNSW search and exact verification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from courtledger.llm.arrays import lengths_to_offsets
from courtledger.llm.hnsw import BATCH_SIZE, HnswGraph

INITIAL_BEAM_WIDTH = 16
# Tolerance for the graph's single-precision rounding. Pairs are verified in double precision.
_ANGLE_MARGIN = 0.005

PairBlocks = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class RecallAudit:
    """Require ``min_recall`` against brute force on two samples of up to ``queries`` vectors each.

    One sample comes from the real queries. The other consists of the shard's own vectors, rotated
    to just within the similarity threshold, so borderline pairs are tested even if the data has none.
    """

    min_recall: float = 0.95
    queries: int = 256


class Shard:
    """Double-precision unit vectors and their graph. A *cell* is a node plus its assigned vectors."""

    def __init__(
        self, vectors: np.ndarray, graph: HnswGraph, min_cosine: float
    ) -> None:
        self.vectors = vectors
        self.graph = graph
        self.min_cosine = min_cosine
        self._by_cell = np.argsort(graph.hubs, kind="stable")
        self._cell_offsets = lengths_to_offsets(
            np.bincount(graph.hubs, minlength=len(vectors))
        )
        radius = np.zeros(len(vectors))
        hub_cosines = np.vecdot(vectors, vectors[graph.hubs])
        np.maximum.at(radius, graph.hubs, np.arccos(np.clip(hub_cosines, -1, 1)))
        # By the triangle inequality, a query below this cosine to a node matches nothing in its cell.
        self._in_reach = np.cos(
            np.minimum(np.arccos(min_cosine) + radius + _ANGLE_MARGIN, np.pi)
        )

    def cell(self, node: int) -> np.ndarray:
        """Return the indices of the vectors in a node's cell."""
        return self._by_cell[self._cell_offsets[node] : self._cell_offsets[node + 1]]

    def cells_near(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Search the graph and return ``(query, node)`` rows for each query's candidate cells."""
        candidates = []
        for start in range(0, len(queries), BATCH_SIZE):
            nodes, cosines = self.graph.search(
                queries[start : start + BATCH_SIZE], beam_width
            )
            rows, ranks = np.nonzero(cosines >= self._in_reach[nodes])
            candidates.append(np.column_stack([start + rows, nodes[rows, ranks]]))
        return np.concatenate(candidates)

    def audited_beam(
        self, queries: np.ndarray, audit: RecallAudit
    ) -> tuple[int, float]:
        """Widen the beam until the audit passes or it covers the shard; return its width and recall."""
        samples = [
            queries[-audit.queries :],
            self._turned_away(self.vectors[-audit.queries :]),
        ]
        ground_truths = [self._cells_by_brute_force(sample) for sample in samples]
        beam_width = INITIAL_BEAM_WIDTH
        while True:
            candidates = (self.cells_near(sample, beam_width) for sample in samples)
            recall = min(map(_recall, candidates, ground_truths))
            if recall >= audit.min_recall or beam_width >= len(self.vectors):
                return beam_width, recall
            beam_width += beam_width // 2

    def _turned_away(self, vectors: np.ndarray) -> np.ndarray:
        orthogonal = np.random.default_rng(0).standard_normal(vectors.shape)
        orthogonal -= vectors * np.vecdot(orthogonal, vectors)[:, None]
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9
        )
        angle = 0.999 * np.arccos(self.min_cosine)
        return np.cos(angle) * vectors + np.sin(angle) * orthogonal

    def _cells_by_brute_force(self, queries: np.ndarray) -> set[tuple[int, int]]:
        matches = set()
        for rows, columns in _pairs_above_threshold(
            queries, self.vectors, self.min_cosine
        ):
            matches.update(zip(rows.tolist(), self.graph.hubs[columns].tolist()))
        return matches


def find_similar_pairs(
    shards: list[Shard], audit: RecallAudit
) -> tuple[PairBlocks, float]:
    """Return blocks of similar pairs within one shard or between two, and the lowest audited recall.

    Each vector queries the other shard's graph. Candidate cell pairs from both directions are
    deduplicated before verification, so each pair is emitted once. Indices in the second shard are
    offset by the size of the first.
    """
    left_shard, right_shard = shards[0], shards[-1]
    candidate_blocks, recalls = [], []
    for query_shard, index_shard in zip(shards, reversed(shards)):
        beam_width, recall = index_shard.audited_beam(query_shard.vectors, audit)
        candidates = index_shard.cells_near(query_shard.vectors, beam_width)
        candidates[:, 0] = query_shard.graph.hubs[candidates[:, 0]]
        candidate_blocks.append(
            candidates if query_shard is left_shard else candidates[:, ::-1]
        )
        recalls.append(recall)
    cell_pairs = np.concatenate(candidate_blocks)
    if left_shard is right_shard:
        multi_vector_cells = np.flatnonzero(np.bincount(left_shard.graph.hubs) > 1)
        cross_cell_pairs = np.sort(cell_pairs[cell_pairs[:, 0] != cell_pairs[:, 1]])
        cell_pairs = np.concatenate(
            [
                cross_cell_pairs,
                np.column_stack([multi_vector_cells, multi_vector_cells]),
            ]
        )
    return _verify_cell_pairs(
        left_shard, right_shard, np.unique(cell_pairs, axis=0)
    ), min(recalls)


def _recall(found: np.ndarray, true: set[tuple[int, int]]) -> float:
    return 1 - len(true - set(map(tuple, found.tolist()))) / max(len(true), 1)


def _verify_cell_pairs(
    left_shard: Shard, right_shard: Shard, cell_pairs: np.ndarray
) -> PairBlocks:
    for left_node, right_node in cell_pairs.tolist():
        left = left_shard.cell(left_node)
        right = right_shard.cell(right_node)
        for rows, columns in _pairs_above_threshold(
            left_shard.vectors[left], right_shard.vectors[right], left_shard.min_cosine
        ):
            if left_shard is not right_shard:
                yield left[rows], len(left_shard.vectors) + right[columns]
            else:
                dedup_mask = (rows < columns) | (left_node != right_node)
                yield left[rows[dedup_mask]], right[columns[dedup_mask]]


def _pairs_above_threshold(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> PairBlocks:
    """Yield the row and column indices with cosine >= ``min_cosine``, about 1M comparisons at a time."""
    batch_size = max((1 << 20) // len(right), 1)
    for start in range(0, len(left), batch_size):
        rows, columns = np.nonzero(
            left[start : start + batch_size] @ right.T >= min_cosine
        )
        yield start + rows, columns
