"""All-pairs comparison of the sets in a tile, using matrices with one row and column per set."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MAX_CELLS_PER_CHUNK = 2**22


def count_pairwise_matches(sketches: np.ndarray) -> np.ndarray:
    """Count the matching positions for each pair of sketches."""
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // sketches.size)
    return np.concatenate(
        [
            (sketches[start : start + chunk_size, None] == sketches).sum(
                axis=2, dtype=np.uint8
            )
            for start in range(0, len(sketches), chunk_size)
        ]
    )


def count_pairwise_intersections(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the intersection size for each pair of sets. Diagonal entries are not meaningful."""
    elements = np.concatenate(sets)
    sort_order = np.argsort(elements)
    set_indices = np.repeat(np.arange(len(sets)), [len(row) for row in sets])[
        sort_order
    ]
    is_duplicate = np.zeros(len(elements) + 1, bool)
    is_duplicate[1:-1] = np.diff(elements[sort_order]) == 0
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)), np.int32)
    num_columns = columns[-1] + 1 if len(columns) else 0
    chunk_size = _MAX_CELLS_PER_CHUNK // len(sets)
    for start in range(0, num_columns, chunk_size):
        chunk = slice(*columns.searchsorted([start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts


def find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
