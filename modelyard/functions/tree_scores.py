"""Vectorized batch inference for decision tree ensembles.

As a Spark expression, a hundred trees would generate a method too large for the JVM to compile.
Instead, all rows of an Arrow batch traverse a tree together, level by level, so the cost scales
with tree depth rather than node count. Small trees evaluate each split on a whole column instead.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows stay on a leaf once they reach it, so it is cheaper to filter them out only every few levels.
LEVELS_PER_STEP = 4

# Comparing a column with one threshold is far cheaper than looking up the split for each row. This
# pays off when the tree is small and the batch has enough rows to amortize the per-node overhead.
SMALL_TREE_NODES, MIN_ROWS_PER_NODE = 64, 50


class TreeEnsemble:
    """The decision trees of one model. ``columns`` holds one array per feature, in model order."""

    def __init__(self, nodes: pa.Table, boosted: bool, intercept: float):
        nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])

        def get_column(name: str) -> np.ndarray:
            return nodes[name].fill_null(0).to_numpy()

        tree_ids = get_column("tree").astype(np.int64)
        node_keys = tree_ids << 32 | get_column("node")
        node_idx = np.arange(len(nodes))
        self.is_leaf = nodes["feature"].is_null().to_numpy()
        child_idx = [
            np.searchsorted(node_keys, tree_ids << 32 | get_column(f"{side}_node"))
            for side in ("left", "right")
        ]
        self.children = (
            np.where(self.is_leaf, node_idx, child_idx).T.ravel().astype(np.int32)
        )
        self.features = get_column("feature")
        self.thresholds = get_column("threshold")
        self.roots = np.flatnonzero(get_column("node") == 0)
        self.sizes = np.diff(self.roots, append=len(nodes))
        leaf_values = pc.list_flatten(nodes["leaf"].filter(self.is_leaf)).to_numpy()
        self.leaves = leaf_values.reshape(np.count_nonzero(self.is_leaf), -1)
        self.leaf_numbers = (np.cumsum(self.is_leaf) - 1).astype(np.int32)
        self.boosted = boosted
        self.intercept = intercept

    def _descend(self, root: int, values: np.ndarray) -> np.ndarray:
        """Traverse the tree from ``root`` and return the leaf index for each row of ``values``."""
        flat_values = values.ravel()
        current_nodes = np.full(len(values), root)
        active_rows = np.arange(len(values))
        while len(active_rows):
            node = current_nodes[active_rows]
            row_offsets = active_rows * values.shape[1]
            for _ in range(LEVELS_PER_STEP):
                value = flat_values.take(row_offsets + self.features.take(node))
                node = self.children.take(
                    2 * node + (value > self.thresholds.take(node))
                )
                node = node.astype(np.intp)
            current_nodes[active_rows] = node
            active_rows = active_rows[~self.is_leaf.take(node)]
        return self.leaf_numbers.take(current_nodes)

    def _try_splits(
        self, node: int, columns: Sequence[np.ndarray]
    ) -> np.ndarray | np.int32:
        """Return each row's leaf index under ``node`` by evaluating every split on all rows."""
        if self.is_leaf[node]:
            return self.leaf_numbers[node]
        left = self._try_splits(self.children[2 * node], columns)
        right = self._try_splits(self.children[2 * node + 1], columns)
        goes_right = columns[self.features[node]] > self.thresholds[node]
        # np.where would branch on every row, which takes over twice as long.
        return left + goes_right * (right - left)

    def running_totals(self, columns: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """After each tree, yield every row's cumulative sum of leaf values plus the intercept."""
        values = np.column_stack(columns)
        total = np.full((len(values), self.leaves.shape[1]), self.intercept)
        small_tree_mask = self.sizes <= min(
            SMALL_TREE_NODES, len(values) // MIN_ROWS_PER_NODE
        )
        for root, is_small in zip(self.roots, small_tree_mask):
            leaf_idx = (
                self._try_splits(root, columns)
                if is_small
                else self._descend(root, values)
            )
            total += self.leaves.take(leaf_idx, axis=0)
            yield total

    def classify(self, columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and class probabilities. Ties pick the lowest class."""
        *_, total = self.running_totals(columns)
        if not self.boosted:
            return total.argmax(axis=1), total / len(self.roots)
        margin = total[:, 0]
        with np.errstate(over="ignore"):
            positive_prob = 1 / (1 + np.exp(-margin))
        return margin > 0, np.column_stack([1 - positive_prob, positive_prob])
