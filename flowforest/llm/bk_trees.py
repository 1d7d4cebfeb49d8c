"""Array-backed BK-trees over 64-bit fingerprints, so a task can build and search many trees at once.

Each edge is keyed by the Hamming distance between parent and child. By the triangle inequality, if a query
is d bits from a node, any descendant within r bits of the query is under an edge in the range [d - r, d + r]
(Burkhard and Keller, "Some Approaches to Best-Match File Searching", CACM 1973).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from flowforest.llm.words import concat_ranges

_NUM_DISTANCES = 65
_QUERY_BATCH_SIZE = 1024


class BKTrees(NamedTuple):
    """One BK-tree per key. Nodes are indexed in level order, starting with the roots in sorted ``keys`` order.

    ``edges`` stores parent * 65 + distance for each non-root node. It is sorted, so children are found by
    binary search.
    """

    keys: np.ndarray
    nodes: np.ndarray
    edges: np.ndarray


def build_trees(keys: np.ndarray, fingerprints: np.ndarray) -> BKTrees:
    """Build one BK-tree per key from the corresponding fingerprints."""
    levels, slots, offset = [], keys, 0
    while len(fingerprints):
        # The first fingerprint in each slot becomes its node; the rest descend to that node's child slots.
        unique_slots, first_idx, node_idx = np.unique(
            slots, return_index=True, return_inverse=True
        )
        nodes = fingerprints[first_idx]
        levels.append((unique_slots, nodes))
        slots = np.delete(
            (offset + node_idx) * _NUM_DISTANCES
            + distance(fingerprints, nodes[node_idx]),
            first_idx,
        )
        fingerprints = np.delete(fingerprints, first_idx)
        offset += len(nodes)
    all_slots, all_nodes = map(np.concatenate, zip(*levels, strict=True))
    num_roots = len(levels[0][0])
    return BKTrees(all_slots[:num_roots], all_nodes, all_slots[num_roots:])


def search_trees(
    trees: BKTrees, keys: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query indices, node indices) for matches within Hamming distance ``radius``.

    Each query searches only the tree for its key.
    """
    searchable_idx = np.flatnonzero(np.isin(keys, trees.keys))
    for batch_start in range(0, len(searchable_idx), _QUERY_BATCH_SIZE):
        query_idx = searchable_idx[batch_start : batch_start + _QUERY_BATCH_SIZE]
        node_idx = np.searchsorted(trees.keys, keys[query_idx])
        while len(query_idx):
            dist = distance(queries[query_idx], trees.nodes[node_idx])
            yield query_idx[dist <= radius], node_idx[dist <= radius]
            lo = np.searchsorted(
                trees.edges, node_idx * _NUM_DISTANCES + np.maximum(dist - radius, 0)
            )
            hi = np.searchsorted(
                trees.edges,
                node_idx * _NUM_DISTANCES
                + np.minimum(dist + radius + 1, _NUM_DISTANCES),
            )
            query_idx = np.repeat(query_idx, hi - lo)
            node_idx = len(trees.keys) + concat_ranges(lo, hi - lo)


def distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two fingerprint arrays."""
    return np.bitwise_count((one ^ other).view(np.uint64)).astype(np.int64)
