"""HNSW index over a single shard (Malkov and Yashunin, 2016), using cosine similarity.

Inserts and searches are batched so that every step is vectorized. A near duplicate of an existing
node is not added to the graph; it is assigned to that node, its *hub*. This prevents large clusters
of duplicates from trapping a search or overflowing its beam.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from courtledger.llm.arrays import run_start_mask

# Number of links a new node creates per layer (M in the paper). A node's maximum degree is twice
# this, and each layer is smaller than the one below by this factor.
MAX_NEIGHBORS = 16
EF_CONSTRUCTION = 48
BATCH_SIZE = 512
NO_NODE = -1

# A beam entry packs distance, node and an "expanded" bit into one integer, so it sorts by distance.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass
class HnswGraph:
    """An HNSW graph over unit ``vectors`` stored in random order.

    ``layers`` holds the adjacency lists, bottom layer first, each covering a prefix of the vectors.
    ``hubs`` maps each vector to its representative node: itself, or the node it nearly duplicates.
    """

    vectors: np.ndarray
    hubs: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, follow_from: float) -> HnswGraph:
        """Build an index over one or more vectors.

        A vector whose cosine similarity to a node is at least ``follow_from`` is assigned to it.
        """
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > MAX_NEIGHBORS:
            layer_sizes.append(layer_sizes[-1] // MAX_NEIGHBORS)
        layers = [
            np.full((size, 2 * MAX_NEIGHBORS), NO_NODE, np.int32)
            for size in layer_sizes
        ]
        graph = cls(
            vectors.astype(np.float32), np.arange(len(vectors), dtype=np.int32), layers
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            batch = np.arange(
                n_inserted, min(n_inserted + min(n_inserted, BATCH_SIZE), len(vectors))
            )
            graph._insert(batch, follow_from)
            n_inserted += len(batch)
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's approximate nearest nodes, nearest first, and their cosine similarities.

        Falls back to brute force when ``beam_width`` covers all nodes, so widening the beam
        eventually gives exact results.
        """
        queries = queries.astype(np.float32)
        nodes = np.flatnonzero(self.hubs == np.arange(len(self.hubs)))
        if beam_width >= len(nodes):
            cosines = queries @ self.vectors[nodes].T
            return nodes[np.argsort(-cosines)], -np.sort(-cosines)
        entry_points = np.zeros((len(queries), 1), np.int32)
        for links in reversed(self.layers[1:]):
            entry_points, _ = self._explore(queries, entry_points, links, 1)
        return self._explore(queries, entry_points, self.layers[0], beam_width)

    def _explore(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        links: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search on one layer until every entry of every beam has been expanded."""
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[active[:, None], entry_points] = True
        beams = np.full((len(queries), beam_width + links.shape[1]), _EMPTY_ENTRY)
        beams[:, : entry_points.shape[1]] = np.sort(
            self._entries(queries, entry_points)
        )
        results = np.empty((len(queries), beam_width), np.int64)
        while len(active):
            nearest_unexpanded = np.arange(len(active)), (
                beams[:, :beam_width] & 1
            ).argmin(axis=1)
            current = beams[nearest_unexpanded]
            beams[nearest_unexpanded] |= 1
            if (done := current & 1 == 1).any():
                results[active[done]] = beams[done, :beam_width]
                active, queries = active[~done], queries[~done]
                beams, current = beams[~done], current[~done]
            neighbors = links[current.astype(np.int32) >> 1]
            unvisited = np.where(
                visited[active[:, None], neighbors], NO_NODE, neighbors
            )
            visited[active[:, None], neighbors] = True
            beams[:, beam_width:] = self._entries(queries, unvisited)
            beams.sort()
        return _unpack(results)

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        distances = (2 - cosines).view(np.int32).astype(np.int64)
        return np.where(nodes == NO_NODE, _EMPTY_ENTRY, distances << 32 | nodes << 1)

    def _insert(self, batch: np.ndarray, follow_from: float) -> None:
        queries = self.vectors[batch]
        entry_points = np.zeros((len(batch), 1), np.int32)
        layer_candidates = []
        for links in reversed(self.layers):
            beam_width = EF_CONSTRUCTION if batch[0] < len(links) else 1
            entry_points, cosines = self._explore(
                queries, entry_points, links, beam_width
            )
            layer_candidates.append((links, entry_points))

        self.hubs[batch] = np.where(
            cosines[:, 0] >= follow_from, entry_points[:, 0], batch
        )
        # The batch is not in the graph yet, so compare its vectors pairwise.
        batch_cosines = queries @ queries.T
        is_similar = np.tril(batch_cosines >= follow_from, -1)
        for row in np.flatnonzero(is_similar.any(axis=1) & (self.hubs[batch] == batch)):
            similar_nodes = batch[is_similar[row] & (self.hubs[batch] == batch)]
            self.hubs[batch[row]] = similar_nodes.min(initial=batch[row])

        np.fill_diagonal(batch_cosines, -np.inf)
        for links, candidates in layer_candidates:
            rows = np.flatnonzero((self.hubs[batch] == batch) & (batch < len(links)))
            if len(rows):
                nearest = np.argsort(-batch_cosines[np.ix_(rows, rows)])[
                    :, : min(len(rows) - 1, MAX_NEIGHBORS)
                ]
                self._link(
                    links,
                    batch[rows],
                    np.hstack([candidates[rows], batch[rows][nearest]]),
                )

    def _link(
        self, links: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Link new nodes to neighbors selected from ``candidates``, and add the reverse links."""
        links[nodes, :MAX_NEIGHBORS] = neighbors = self._select(
            nodes, candidates, MAX_NEIGHBORS
        )
        ranks, rows = np.nonzero(neighbors.T != NO_NODE)
        order = np.argsort(neighbors[rows, ranks], kind="stable")
        sources = nodes[rows][order]
        targets = neighbors[rows, ranks][order]
        is_run_start = run_start_mask(targets)
        row = np.cumsum(is_run_start) - 1
        slot = np.arange(len(targets)) - np.flatnonzero(is_run_start)[row]
        incoming = np.full((is_run_start.sum(), MAX_NEIGHBORS), NO_NODE)
        incoming[row[slot < MAX_NEIGHBORS], slot[slot < MAX_NEIGHBORS]] = sources[
            slot < MAX_NEIGHBORS
        ]

        targets = targets[is_run_start]
        merged = -np.sort(-np.hstack([links[targets], incoming]))
        merged[:, 1:][merged[:, 1:] == merged[:, :-1]] = NO_NODE
        merged = -np.sort(-merged)
        links[targets] = merged[:, : 2 * MAX_NEIGHBORS]
        overflow_rows = np.flatnonzero(merged[:, 2 * MAX_NEIGHBORS] != NO_NODE)
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            chunk = overflow_rows[start : start + BATCH_SIZE]
            links[targets[chunk]] = self._select(
                targets[chunk], merged[chunk], 2 * MAX_NEIGHBORS
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, n_neighbors: int
    ) -> np.ndarray:
        """Select neighbors, preferring candidates closer to the node than to any already selected."""
        candidates, cosines = _unpack(
            np.sort(self._entries(self.vectors[nodes], candidates))
        )
        candidate_vectors = self.vectors.take(candidates, axis=0)
        occludes = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > cosines[:, None, :]
        )
        is_pruned = candidates == NO_NODE
        for i in range(candidates.shape[1]):
            is_pruned[:, i + 1 :] |= occludes[:, i, i + 1 :] & ~is_pruned[:, i, None]
        selected = np.argsort(is_pruned, kind="stable")[:, :n_neighbors]
        return np.take_along_axis(candidates, selected, axis=1)


def _unpack(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nodes = entries.astype(np.int32) >> 1
    distances = (entries >> 32).astype(np.int32).view(np.float32)
    return nodes, 2 - np.where(nodes == NO_NODE, np.inf, distances)
