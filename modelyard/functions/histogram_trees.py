"""Histogram-based second-order gradient boosting (Chen and Guestrin, 2016).

``BinnedBlock`` aggregates the gradients and Hessians of a block of rows by node, feature and bin.
``TreeBuilder`` builds the next tree level from the merged histograms, without accessing any rows.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gradients are quantized to integer multiples of 1 / SCALE. This makes per-block sums exact, so
# the model does not depend on how the rows are partitioned.
BLOCK_ROWS = 2**16
SCALE = 2.0**36
GRADIENT, COVER, COUNT = range(3)

# A node's children are at indices ``left`` and ``left + 1``. A leaf's ``left`` is its own index.
NODE = np.dtype(
    [("feature", "i8"), ("bin", "i8"), ("left", "i8"), ("gain", "f8"), ("sums", "3f8")]
)
LAST_BIN = 255
BYTE_NODES = 256


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters.

    A leaf adds ``-learning_rate * G / (H + l2)`` to the log-odds of class 1, where ``G`` and ``H``
    (the cover) are the sums of the logistic loss gradients and Hessians over its rows. A split must
    increase the total ``G ** 2 / (H + l2)`` by more than ``min_gain`` and give each child a cover
    of at least ``min_cover``. Candidate thresholds come from ``max_bins`` quantiles per feature.
    """

    estimators: int = 128
    max_depth: int = 7
    learning_rate: float = 1.0
    l2: float = 1.0
    min_cover: float = 1.0
    min_gain: float = 1e-6
    max_bins: int = 64

    def __post_init__(self) -> None:
        if min(self.estimators, self.max_depth, self.learning_rate, self.l2) <= 0:
            raise ValueError(
                "estimators, max_depth, learning_rate and l2 must be positive."
            )
        if not 2 <= self.max_bins <= LAST_BIN + 1:
            raise ValueError(
                f"max_bins is from 2 to {LAST_BIN + 1}, not {self.max_bins}."
            )

    def leaf_values(self, tree: np.ndarray) -> np.ndarray:
        return (
            -self.learning_rate
            * tree["sums"][:, GRADIENT]
            / (tree["sums"][:, COVER] + self.l2)
        )


def _create_leaf_nodes(start_id: int, n: int) -> np.ndarray:
    nodes = np.zeros(n, NODE)
    nodes["bin"], nodes["left"] = LAST_BIN, np.arange(start_id, start_id + n)
    return nodes


class TreeBuilder:
    """Builds ``tree`` level by level until ``asked``, the nodes that need a histogram, is empty.

    Uses histogram subtraction: only the smaller sibling's histogram is requested, and the other is
    derived by subtracting it from the parent's.
    """

    def __init__(self, settings: Boosting):
        self.settings = settings
        self.tree = _create_leaf_nodes(0, 1)
        self.asked = np.array([0])
        self._siblings = self._parents = None

    def grow(self, histograms: np.ndarray) -> None:
        """Grow one level from merged histograms indexed by (statistic, node, feature, bin).

        The node axis follows the order of ``asked``.
        """
        settings, nodes = self.settings, self.asked
        histograms = histograms / np.array([SCALE, SCALE, 1]).reshape(3, 1, 1, 1)
        if self._parents is None:
            self.tree["sums"], self._depth = histograms[:, 0, 0].sum(axis=1), 0
        else:
            nodes = np.concatenate([nodes, self._siblings])
            histograms = np.concatenate(
                [histograms, self._parents - histograms], axis=1
            )
        can_split = self.tree["sums"][nodes, COVER] >= 2 * settings.min_cover
        nodes = nodes[can_split]
        histograms = histograms[:, can_split]

        def score(sums: np.ndarray) -> np.ndarray:
            return sums[GRADIENT] ** 2 / (sums[COVER] + settings.l2)

        totals = self.tree["sums"][nodes].T[:, :, None]
        left = histograms.cumsum(axis=3).reshape(
            3, len(nodes), np.prod(histograms.shape[2:])
        )
        right = totals - left
        meets_min_cover = np.minimum(left[COVER], right[COVER]) >= settings.min_cover
        gains = np.where(meets_min_cover, score(left) + score(right) - score(totals), 0)
        split_idx = np.flatnonzero(gains.max(axis=1) > max(settings.min_gain, 0))
        best_split = gains[split_idx].argmax(axis=1)
        nodes = nodes[split_idx]

        tree = self.tree
        left_ids = len(self.tree) + 2 * np.arange(len(nodes))
        tree["feature"][nodes], tree["bin"][nodes] = np.divmod(
            best_split, settings.max_bins
        )
        tree["left"][nodes], tree["gain"][nodes] = (
            left_ids,
            gains[split_idx, best_split],
        )
        left = left[:, split_idx, best_split]
        right = right[:, split_idx, best_split]
        children = _create_leaf_nodes(len(tree), 2 * len(nodes))
        children["sums"][::2], children["sums"][1::2] = left.T, right.T
        self.tree, self._depth = np.concatenate([tree, children]), self._depth + 1

        can_grow = np.maximum(left[COVER], right[COVER]) >= 2 * settings.min_cover
        can_grow &= self._depth < settings.max_depth
        right_is_smaller = right[COUNT] < left[COUNT]
        self.asked, self._siblings = (left_ids + right_is_smaller)[can_grow], (
            left_ids + ~right_is_smaller
        )[can_grow]
        self._parents = histograms[:, split_idx[can_grow]]


def concat_binned_chunks(
    bins: Sequence[bytes], labels: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate row-major byte chunks into the bin and label arrays of a ``BinnedBlock``."""
    bins, labels = (
        np.frombuffer(b"".join(chunks), np.uint8) for chunks in (bins, labels)
    )
    return bins.reshape(len(labels), -1).T.copy(), labels


def _add_up(
    slot: np.ndarray, bins: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> list[np.ndarray]:
    """Return histograms of summed ``values`` and row counts, indexed by (feature, slot, bin)."""
    n_cells = shape[0] * shape[1]
    slot_offsets = (slot * shape[1]).astype(np.min_scalar_type(n_cells))
    sums = np.zeros((len(bins), n_cells), complex)
    counts = np.empty((len(bins), n_cells))
    for feature, feature_bins in enumerate(bins):
        cells = (slot_offsets + feature_bins).astype(np.intp)
        np.add.at(sums[feature], cells, values)
        counts[feature] = np.bincount(cells, minlength=n_cells)
    return [hist.reshape(-1, *shape) for hist in (sums, counts)]


def _build_pairwise_histograms(
    slot: np.ndarray, bins: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> list[np.ndarray]:
    """Compute the same result as ``_add_up`` by marginalizing joint histograms of feature pairs.

    This halves the work when rows outnumber histogram cells.
    """
    (n_slots, n_bins), n_pairs = shape, (len(bins) + 1) // 2
    pair_bins = bins[:n_pairs].astype(np.uint16)
    pair_bins *= n_bins
    pair_bins += bins[-n_pairs:]
    joint_hists = _add_up(slot, pair_bins, values, (n_slots, n_bins**2))
    hists_2d = (hist.reshape(n_pairs, n_slots, n_bins, n_bins) for hist in joint_hists)
    return [
        np.vstack([hist[: len(bins) - n_pairs].sum(axis=3), hist.sum(axis=2)])
        for hist in hists_2d
    ]


class BinnedBlock:
    """Up to ``BLOCK_ROWS`` binned rows, with their log-odds from one model's completed trees.

    ``bins`` is stored feature-major so that every step works on arrays that fit in the CPU cache.
    """

    def __init__(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        margins: np.ndarray,
        settings: Boosting,
    ):
        self.bins = bins
        self.labels = labels
        self.margins = margins
        self.settings = settings

    def _descend(self, tree: np.ndarray) -> np.ndarray:
        """Return the leaf node id for each row.

        While node ids fit in a byte, comparing a whole feature column per split is several times
        faster than looking up the split for each row. Only larger trees need per-row lookups.
        """
        feature, split_bins, left = (
            tree[name].copy() for name in ("feature", "bin", "left")
        )
        nodes = np.zeros(len(self.labels), np.uint8)
        top_nodes = np.flatnonzero(
            (left > np.arange(len(tree))) & (left < BYTE_NODES - 1)
        )
        splits = np.column_stack(
            [top_nodes, feature[top_nodes], split_bins[top_nodes], left[top_nodes]]
        )
        for node, split_feature, split_bin, left_child in splits.tolist():
            offset = (self.bins[split_feature] > split_bin).view(np.uint8) + (
                left_child - node
            )
            offset *= (nodes == node).view(np.uint8)
            nodes += offset
        nodes = nodes.astype(np.intp)
        while len(tree) > BYTE_NODES and not np.array_equal(
            left_ids := left.take(nodes), nodes
        ):
            row_bins = self.bins.take(
                feature.take(nodes) * len(nodes) + np.arange(len(nodes))
            )
            nodes = left_ids + (row_bins > split_bins.take(nodes))
        return nodes

    def add_tree(self, tree: np.ndarray) -> None:
        self.margins = self.margins + self.settings.leaf_values(tree).take(
            self._descend(tree)
        )

    def histograms(self, tree: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Return this block's partial histograms, to be summed for ``TreeBuilder.grow``."""
        node_to_slot = np.full(len(tree), -1)
        node_to_slot[node_ids] = np.arange(len(node_ids))
        slot, columns = node_to_slot.take(self._descend(tree)), (
            self.bins,
            self.labels,
            self.margins,
        )
        if len(tree) > 1:
            row_idx = np.flatnonzero(slot >= 0)
            # All indices are in bounds; mode="wrap" is used because it makes take() twice as fast.
            slot, *columns = (
                arr.take(row_idx, axis=-1, mode="wrap") for arr in (slot, *columns)
            )
        bins, labels, margins = columns

        # Pack the gradient and Hessian into a complex number to accumulate both in one pass.
        p = 0.5 + 0.5 * np.tanh(margins / 2)
        derivatives = np.empty(len(p), complex)
        derivatives.real = np.rint((p - labels) * SCALE)
        derivatives.imag = np.rint(p * (1 - p) * SCALE)
        shape = len(node_ids), self.settings.max_bins
        histogram_fn = (
            _build_pairwise_histograms
            if len(p) >= shape[0] * shape[1] ** 2
            else _add_up
        )
        sums, counts = histogram_fn(slot, bins, derivatives, shape)
        return np.stack([sums.real, sums.imag, counts]).swapaxes(1, 2)


def trees_to_record_batch(
    trees: Sequence[np.ndarray], thresholds: np.ndarray, settings: Boosting
) -> pa.RecordBatch:
    """Return one row per tree node, with nulls in columns that don't apply to its node type."""
    nodes = np.concatenate(trees)
    node_ids = np.concatenate([np.arange(len(tree)) for tree in trees])
    is_leaf = nodes["left"] == node_ids
    threshold = thresholds[nodes["feature"], np.where(is_leaf, 0, nodes["bin"])]
    return pa.record_batch(
        {
            "tree": pa.array(np.cumsum(node_ids == 0) - 1, pa.int32()),
            "node": pa.array(node_ids, pa.int32()),
            "feature": pa.array(nodes["feature"], pa.int32(), is_leaf),
            "threshold": pa.array(threshold, mask=is_leaf),
            "left_node": pa.array(nodes["left"], pa.int32(), is_leaf),
            "right_node": pa.array(nodes["left"] + 1, pa.int32(), is_leaf),
            "gain": pa.array(nodes["gain"], mask=is_leaf),
            "leaf_value": pa.array(settings.leaf_values(nodes), mask=~is_leaf),
            "n": nodes["sums"][:, COUNT].astype(np.int64),
            "cover": nodes["sums"][:, COVER].copy(),
        }
    )
