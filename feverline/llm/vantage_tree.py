"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search over one shard of vectors.

The tree is complete and stored as a heap: node n has the inner child 2n + 1 and the outer child 2n + 2. Every vector
belongs to a leaf, and the leaves are equal-sized slices of the stored vectors.
"""

from typing import NamedTuple

import numpy as np

# Floating-point tolerance for the bounds that prune vectors before their exact distance is computed.
_TOLERANCE = 1e-9
_VALUES_PER_STEP = 1 << 20


class VantageTree(NamedTuple):
    """``ids`` and ``vectors`` in leaf order, plus the vantage point row and median distance of each internal node."""

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
    """Split vectors at the median distance until no leaf exceeds ``leaf_size``. Input order does not matter."""
    depth = ((len(ids) - 1) // leaf_size).bit_length()
    order, vantages, radii = np.argsort(ids), [], []
    for level in range(depth):
        bounds = _partition_bounds(len(ids), 2 << level)
        for low, middle, high in zip(bounds[::2], bounds[1::2], bounds[2::2]):
            # Use the point farthest from the parent's vantage point: distances vary most from the periphery.
            node_rows = order[low:high]
            vantages.append(node_rows[-1])
            distances = _euclidean_distances(vectors[node_rows], vectors[node_rows[-1]])
            by_distance = np.argsort(distances, kind="stable")
            radii.append(distances[by_distance[middle - low]])
            order[low:high] = node_rows[by_distance]
    return VantageTree(
        ids[order],
        vectors[order],
        np.argsort(order)[np.array(vantages, int)],
        np.array(radii, float),
    )


def search_tree(
    tree: VantageTree, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query id, vector id and distance of up to ``k`` neighbours per query, excluding the query's own id.

    Each query scans its own leaf first. Any other subtree is pruned if its triangle-inequality lower bound, multiplied
    by ``factor``, exceeds the distance to the query's current k-th neighbour.
    """
    top_k = _TopKNeighbours(tree, query_ids, queries, k)
    n_internal = len(tree.radii)
    leaf_bounds = _partition_bounds(len(tree.ids), n_internal + 1)

    def compute_margin(nodes: np.ndarray | int, query_rows: np.ndarray) -> np.ndarray:
        return (
            _euclidean_distances(
                queries[query_rows], tree.vectors[tree.vantages[nodes]]
            )
            - tree.radii[nodes]
        )

    def scan_leaf(leaf: int, query_rows: np.ndarray) -> None:
        top_k.offer(
            query_rows,
            leaf_bounds[leaf - n_internal],
            leaf_bounds[leaf - n_internal + 1],
        )

    all_query_rows = np.arange(len(queries))
    initial_leaf = np.zeros(len(queries), int)
    for _ in range(n_internal.bit_length()):
        initial_leaf = (
            2 * initial_leaf + 1 + (compute_margin(initial_leaf, all_query_rows) >= 0)
        )
    for leaf in np.unique(initial_leaf):
        scan_leaf(leaf, all_query_rows[initial_leaf == leaf])

    stack = [(0, all_query_rows, np.zeros(len(queries)))]
    while stack:
        node, query_rows, lower_bounds = stack.pop()
        in_range = ~(
            lower_bounds * factor > top_k.distances[query_rows, -1] * (1 + _TOLERANCE)
        )
        query_rows, lower_bounds = query_rows[in_range], lower_bounds[in_range]
        if node >= n_internal:
            scan_leaf(node, query_rows[initial_leaf[query_rows] != node])
        elif len(query_rows):
            margin = compute_margin(node, query_rows)
            tolerance = _TOLERANCE * tree.radii[node]
            stack.append(
                (
                    2 * node + 2,
                    query_rows,
                    np.maximum(lower_bounds, -margin - tolerance),
                )
            )
            stack.append(
                (2 * node + 1, query_rows, np.maximum(lower_bounds, margin - tolerance))
            )

    query_idx, rank = np.nonzero(top_k.rows >= 0)
    return (
        query_ids[query_idx],
        tree.ids[top_k.rows[query_idx, rank]],
        top_k.distances[query_idx, rank],
    )


class _TopKNeighbours:
    """The current k nearest rows for each query, ordered by distance and then id. Row -1 marks an empty slot."""

    def __init__(
        self, tree: VantageTree, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> None:
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._squares, self._query_squares = (
            np.square(values).sum(axis=1) for values in (tree.vectors, queries)
        )
        self.rows = np.full((len(queries), k), -1)
        self.distances = np.full((len(queries), k), np.inf)

    def offer(self, query_rows: np.ndarray, low: int, high: int) -> None:
        """Prefilter a leaf with one matrix product, then merge the remaining candidates by exact distance."""
        squared_norms = (
            self._query_squares[query_rows, None] + self._squares[low:high]
        ) * (1 - _TOLERANCE)
        lower_bounds_sq = (
            squared_norms
            - 2 * self._queries[query_rows] @ self._tree.vectors[low:high].T
        )
        not_self = self._query_ids[query_rows, None] != self._tree.ids[low:high]
        query_idx, vector_idx = np.nonzero(
            not_self & ~(lower_bounds_sq > np.square(self.distances[query_rows, -1:]))
        )
        step = max(1, _VALUES_PER_STEP // self._queries.shape[1])
        for start in range(0, len(vector_idx), step):
            self._merge(
                query_rows[query_idx[start : start + step]],
                low + vector_idx[start : start + step],
            )

    def _merge(self, query_rows: np.ndarray, rows: np.ndarray) -> None:
        affected = np.unique(query_rows)
        distances = np.append(
            self.distances[affected],
            _euclidean_distances(self._queries[query_rows], self._tree.vectors[rows]),
        )
        query_rows = np.append(np.repeat(affected, self._k), query_rows)
        rows = np.append(self.rows[affected], rows)
        order = np.lexsort((self._tree.ids[rows], distances, rows < 0, query_rows))
        top_k = order[
            np.searchsorted(query_rows[order], affected)[:, None] + np.arange(self._k)
        ]
        self.rows[affected], self.distances[affected] = rows[top_k], distances[top_k]


def _partition_bounds(size: int, n_partitions: int) -> np.ndarray:
    return np.arange(n_partitions + 1) * size // n_partitions


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=-1))
