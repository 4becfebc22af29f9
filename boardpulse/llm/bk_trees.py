"""Vectorized construction and search of Burkhard-Keller (BK) trees over 64-bit fingerprints.

A node has at most one child per Hamming distance, and every node in that child's subtree is at that
distance from it. By the triangle inequality, a query at distance ``d`` from a node can only have
matches within ``radius`` in the subtrees with edge distances from ``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

import numpy as np

from boardpulse.llm.batches import RaggedArray, concat_ranges

# Distances range from 0 to 64. An edge is encoded as ``parent * DISTANCES + distance``.
DISTANCES = 65
NO_EDGE = -1


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(trees: RaggedArray) -> RaggedArray:
    """Build one tree per row of distinct fingerprints and return each node's incoming edge.

    A row's first element is the root. Other nodes descend one level per iteration to a free edge.
    """
    roots = trees.offsets[trees.owners]
    edges = np.full(len(roots), NO_EDGE, np.int32)
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    parents = roots[pending]
    while len(pending):
        keys = parents * DISTANCES + hamming(
            trees.values[pending], trees.values[parents]
        )
        unique_keys, first_idx, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        inserted = pending[first_idx]
        edges[inserted] = unique_keys - roots[inserted] * DISTANCES
        parents = inserted[inverse]
        pending, parents = pending[pending != parents], parents[pending != parents]
    return RaggedArray(edges, trees.offsets)


def search(
    trees: RaggedArray, edges: RaggedArray, queries: RaggedArray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search tree ``i`` for row ``i`` of ``queries``; return flat indices of the matching pairs."""
    children = np.flatnonzero(edges.values != NO_EDGE)
    keys = (edges.values + trees.offsets[trees.owners] * DISTANCES)[children]
    order = np.argsort(keys)
    children, keys = children[order], keys[order]

    query = np.arange(len(queries.values))
    node = trees.offsets[queries.owners]
    matches = [(query[:0], node[:0])]
    while len(query):
        distance = hamming(queries.values[query], trees.values[node])
        matches.append((query[distance <= radius], node[distance <= radius]))
        min_key = node * DISTANCES + np.maximum(distance - radius, 0)
        max_key = node * DISTANCES + np.minimum(distance + radius, DISTANCES - 1)
        starts = np.searchsorted(keys, min_key)
        child_counts = np.searchsorted(keys, max_key, side="right") - starts
        query = np.repeat(query, child_counts)
        node = children[concat_ranges(starts, child_counts)]
    matched_queries, matched_nodes = zip(*matches)
    return np.concatenate(matched_queries), np.concatenate(matched_nodes)
