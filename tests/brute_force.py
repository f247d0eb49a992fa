"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def group_by_label(labelled_items: Iterable[tuple]) -> set[frozenset]:
    """Group ``(item, label)`` pairs into sets of items with the same label."""
    items_by_label = defaultdict(set)
    for item, label in labelled_items:
        items_by_label[label].add(item)
    return set(map(frozenset, items_by_label.values()))


def solve_ridge(samples: list[tuple[dict, float]], penalty: float) -> dict:
    """Return the closed-form ridge regression weights for ``({term: x}, target)`` samples."""
    terms = sorted({term for features, _ in samples for term in features})
    x = np.array(
        [[features.get(term, 0.0) for term in terms] for features, _ in samples]
    )
    y = np.array([target for _, target in samples])
    return dict(
        zip(terms, np.linalg.solve(x.T @ x + penalty * np.eye(len(terms)), x.T @ y))
    )


def pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix of the rows, with infinity on the diagonal."""
    distances = np.sqrt(sum((column[:, None] - column) ** 2 for column in vectors.T))
    np.fill_diagonal(distances, np.inf)
    return distances
