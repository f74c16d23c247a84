"""K-d trees over small integer vectors, supporting range search by L1 distance.

One tree is built per block of points. Construction and search are vectorized across all trees.
"""

from collections.abc import Iterator

import numpy as np

from modelyard.llm.batches import lengths_to_offsets
from modelyard.llm.runs import expand_ranges

LEAF_SIZE = 6
MAX_CELLS_PER_BATCH = 1 << 20


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix.astype(np.float32) @ np.ones(matrix.shape[1], np.float32)


class KdForest:
    """A k-d forest where tree ``i`` holds ``points[starts[i]:starts[i + 1]]`` and is rooted at node ``i``.

    ``points`` must be ``uint8``. Each node stores the minimum bounding box of its points and is
    split at the mean of the dimension with the highest variance.
    """

    def __init__(self, points: np.ndarray, starts: np.ndarray):
        self._points = points
        self._order = np.arange(len(points))
        points_by_dim = np.ascontiguousarray(points.T)
        node_start = starts[:-1]
        size = np.diff(starts)
        levels = []
        n_nodes = 0
        while len(node_start):
            n_nodes += len(node_start)
            positions = expand_ranges(node_start, size)
            node = np.repeat(np.arange(len(node_start)), size)
            values = points_by_dim.take(self._order[positions], axis=1)
            offsets = lengths_to_offsets(size)[:-1]
            lower = np.minimum.reduceat(values, offsets, axis=1)
            upper = np.maximum.reduceat(values, offsets, axis=1)
            mean = np.add.reduceat(values, offsets, axis=1, dtype=np.int64) / size
            squares = np.square(values, dtype=np.uint16)
            variance = (
                np.add.reduceat(squares, offsets, axis=1, dtype=np.int64) / size
                - mean**2
            )
            split_axis = np.where(upper > lower, variance, -1).argmax(axis=0)
            should_split = (size > LEAF_SIZE) & (upper > lower).any(axis=0)
            goes_right = (
                values[split_axis[node], np.arange(len(node))]
                > mean[split_axis[node], node]
            )
            partition_order = np.argsort(2 * node + goes_right, kind="stable")
            self._order[positions] = self._order[positions[partition_order]]
            left_child = np.where(
                should_split, n_nodes + 2 * (np.cumsum(should_split) - 1), -1
            )
            levels.append((lower.T, upper.T, node_start, size, left_child))
            n_left = (size - np.add.reduceat(goes_right, offsets, dtype=np.int64))[
                should_split
            ]
            node_start = np.column_stack(
                [node_start[should_split], node_start[should_split] + n_left]
            ).ravel()
            size = np.column_stack([n_left, size[should_split] - n_left]).ravel()
        columns = (
            np.ascontiguousarray(np.concatenate(column)) for column in zip(*levels)
        )
        self._lower, self._upper, self._first, self._size, self._child = columns

    def within(
        self, queries: np.ndarray, trees: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, point) indices for points within ``radius`` in each query's tree.

        A subtree is pruned if its bounding box is more than ``radius`` away from the query.
        """
        batch_size = max(1, MAX_CELLS_PER_BATCH // queries.shape[1])
        stack = [(np.arange(len(queries)), trees)]
        while stack:
            query, node = stack.pop()
            cost = np.where(self._child[node] < 0, self._size[node], 1)
            if len(query) > 1 and cost.sum() > batch_size:
                stack += zip(np.array_split(query, 2), np.array_split(node, 2))
                continue
            query_coords = queries.take(query, axis=0)
            box_distances = np.maximum(self._lower.take(node, axis=0), query_coords)
            box_distances -= np.minimum(self._upper.take(node, axis=0), query_coords)
            box_in_range = _row_sums(box_distances) <= radius
            is_leaf = self._child[node] < 0

            internal_nodes = np.flatnonzero(box_in_range & ~is_leaf)
            if len(internal_nodes):
                children = (
                    self._child[node[internal_nodes], None] + np.arange(2)
                ).ravel()
                stack.append((np.repeat(query[internal_nodes], 2), children))

            leaves = np.flatnonzero(box_in_range & is_leaf)
            sizes = self._size[node[leaves]]
            query = np.repeat(query[leaves], sizes)
            point = self._order[expand_ranges(self._first[node[leaves]], sizes)]
            query_coords = queries.take(query, axis=0)
            point_coords = self._points.take(point, axis=0)
            in_range = (
                _row_sums(
                    np.maximum(query_coords, point_coords)
                    - np.minimum(query_coords, point_coords)
                )
                <= radius
            )
            yield query[in_range], point[in_range]
