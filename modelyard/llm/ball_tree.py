"""A ball tree for exact k-means, built middle-out from an anchors hierarchy (Moore, 2000).

About sqrt(n) points are selected as anchors, and each point is assigned to its nearest anchor. The
anchor nodes are merged bottom-up into one root, and each is recursively split in the same way.
Every node caches the sum and count of its points, so traversal can stop at any node whose points
all belong to one centroid.
"""

import io
from dataclasses import asdict, dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np

from modelyard.llm.runs import expand_ranges, find_run_offsets

LEAF_SIZE = 64
# Distances to nodes are floating-point. This tolerance prevents rounding errors from pruning ties.
TOLERANCE_FACTOR = 1 + 1e-9


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return exact row-wise squared distances, as Python integers if int64 could overflow."""
    deltas = points - centroids
    if deltas.size and int(np.abs(deltas).max()) ** 2 * deltas.shape[1] >= 2**63:
        return (deltas.astype(object) ** 2).sum(axis=1)
    return np.einsum("ij,ij->i", deltas, deltas)


def _select_anchors(
    points: np.ndarray, n_anchors: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's anchor index, and the anchors' pivots and radii.

    Uses farthest-first traversal, so duplicate points share an anchor. By the triangle inequality,
    a point can only be reassigned if its distance to its anchor exceeds half the distance from that
    anchor to the new one. All other points are skipped.
    """
    pivots = [0]
    labels = np.zeros(len(points), np.int64)
    distance = _norms(points - points[0])
    while len(pivots) < n_anchors and distance[farthest := distance.argmax()] > 0:
        thresholds = _norms(points[pivots] - points[farthest]) / 2
        candidates = np.flatnonzero(distance > thresholds[labels])
        new_distance = _norms(points[candidates] - points[farthest])
        is_nearer = new_distance < distance[candidates]
        labels[candidates[is_nearer]], distance[candidates[is_nearer]] = (
            len(pivots),
            new_distance[is_nearer],
        )
        pivots.append(farthest)
    radii = np.zeros(len(pivots))
    np.maximum.at(radii, labels, distance)
    return labels, points[pivots], radii


def _agglomerate(centers: np.ndarray, radii: np.ndarray, nodes: list) -> tuple:
    """Merge ``nodes`` into nested pairs, starting with the smallest enclosing balls."""
    while len(nodes) > 2:
        distances = _norms(centers[:, None] - centers)
        merged_radii = np.maximum(
            (distances + np.add.outer(radii, radii)) / 2, np.maximum.outer(radii, radii)
        )
        np.fill_diagonal(merged_radii, np.inf)
        indices = np.arange(len(nodes))
        nearest = merged_radii.argmin(axis=1)
        a = np.flatnonzero((nearest[nearest] == indices) & (indices < nearest))
        b = nearest[a]
        fraction = np.minimum(
            (merged_radii[a, b] - radii[a]) / np.maximum(distances[a, b], 1e-9), 1
        )
        centers[a] += fraction[:, None] * (centers[b] - centers[a])
        radii[a] = merged_radii[a, b]
        for left, right in zip(a, b):
            nodes[left] = (nodes[left], nodes[right])
        remaining = np.delete(indices, b)
        centers, radii, nodes = (
            centers[remaining],
            radii[remaining],
            [nodes[i] for i in remaining],
        )
    return tuple(nodes)


def _build_subtree(points: np.ndarray, indices: np.ndarray) -> tuple | np.ndarray:
    """Partition ``indices`` by anchor into nested pairs, or return them unchanged for a leaf."""
    if len(indices) <= LEAF_SIZE:
        return indices
    n_anchors = min(isqrt(len(indices)), 2 * len(indices) // LEAF_SIZE)
    labels, pivots, radii = _select_anchors(points[indices], n_anchors)
    if len(pivots) == 1:
        return indices
    order = np.argsort(labels, kind="stable")
    return _agglomerate(
        pivots, radii, np.split(indices[order], find_run_offsets(labels[order])[1:-1])
    )


class CentroidAssignment(NamedTuple):
    """Nearest centroids for whole nodes (``balls``) and for the remaining ``points``."""

    balls: np.ndarray
    ball_entries: np.ndarray
    points: np.ndarray
    point_entries: np.ndarray


@dataclass(frozen=True)
class BallTree:
    """An array-backed ball tree, stored in preorder with the root at node 0.

    Node ``i`` covers ``counts[i]`` rows of ``points`` starting at ``first[i]``, and is centered on
    their mean. Its left child is ``i + 1`` and its right child is ``second[i]``, which is 0 for a
    leaf. ``order`` maps each point to its original input row.
    """

    points: np.ndarray
    order: np.ndarray
    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "BallTree":
        """Build a tree from an integer matrix with at least one row."""
        float_points, leaves, starts, right_children, offset = (
            points.astype(np.float64),
            [],
            [],
            [],
            0,
        )
        stack = [(np.arange(len(points)), None)]
        while stack:
            node, parent = stack.pop()
            if parent is not None:
                right_children[parent] = len(starts)
            if not isinstance(node, tuple):
                node = _build_subtree(float_points, node)
            if isinstance(node, tuple):
                stack += [(node[1], len(starts)), (node[0], None)]
            starts.append(offset)
            right_children.append(0)
            if not isinstance(node, tuple):
                leaves.append(node)
                offset += len(node)

        ends = [*starts[1:], offset]
        for node in reversed(np.flatnonzero(right_children)):
            ends[node] = ends[right_children[node]]
        order, starts, counts = (
            np.concatenate(leaves),
            np.array(starts),
            np.subtract(ends, starts),
        )
        prefix_sums = np.cumsum(np.insert(points[order], 0, 0, axis=0), axis=0)
        sums, float_points = (
            prefix_sums[ends] - prefix_sums[starts],
            float_points[order],
        )
        nodes = zip(starts, ends, sums / counts[:, None])
        radii = np.array(
            [_norms(float_points[a:b] - center).max() for a, b, center in nodes]
        )
        return cls(
            points[order], order, starts, np.array(right_children), counts, sums, radii
        )

    def to_bytes(self) -> bytes:
        downcast = {
            "points": self.points.astype(
                np.min_scalar_type(-np.abs(self.points).max() - 1)
            ),
            "order": self.order.astype(np.min_scalar_type(len(self.order))),
        }
        buffer = io.BytesIO()
        np.savez(buffer, **(asdict(self) | downcast))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "BallTree":
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(**(arrays | {"points": arrays["points"].astype(np.int64)}))

    def ownership(self, centroids: np.ndarray) -> CentroidAssignment:
        """Assign nodes and points to centroids, passing each node's candidates to its children.

        A candidate is pruned when the lower bound on its distance to the node's points exceeds the
        upper bound for the nearest candidate. Ties are broken by the lowest centroid index.
        """
        centers = self.sums / self.counts[:, None]
        nodes = np.zeros(len(centroids), np.int64)
        candidates = np.arange(len(centroids))
        resolved, unresolved = [], []
        while len(nodes):
            distance = _norms(centers[nodes] - centroids[candidates])
            offsets = find_run_offsets(nodes)
            min_distance = np.repeat(
                np.minimum.reduceat(distance, offsets[:-1]), np.diff(offsets)
            )
            keep = distance <= (min_distance + 2 * self.radii[nodes]) * TOLERANCE_FACTOR
            pairs = np.stack([nodes[keep], candidates[keep]])
            is_resolved = np.bincount(pairs[0])[pairs[0]] == 1
            is_leaf = self.second[pairs[0]] == 0
            resolved.append(pairs[:, is_resolved])
            unresolved.append(pairs[:, ~is_resolved & is_leaf])
            nodes, candidates = pairs[:, ~is_resolved & ~is_leaf]
            nodes = np.concatenate([nodes + 1, self.second[nodes]])
            candidates = np.tile(candidates, 2)
        return CentroidAssignment(
            *np.hstack(resolved), *self._settle(*np.hstack(unresolved), centroids)
        )

    def _settle(
        self, leaf_ids: np.ndarray, candidates: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the point indices in the given leaves and each point's nearest candidate."""
        offsets = find_run_offsets(leaf_ids)
        by_count_desc = np.argsort(-np.diff(offsets), kind="stable")
        leaves = leaf_ids[offsets[by_count_desc]]
        point_indices = expand_ranges(self.first[leaves], self.counts[leaves])
        candidate_starts = np.repeat(offsets[by_count_desc], self.counts[leaves])
        n_candidates = np.repeat(np.diff(offsets)[by_count_desc], self.counts[leaves])
        points = self.points[point_indices]
        nearest = candidates[candidate_starts]
        min_distance = squared_distances(points, centroids.take(nearest, axis=0))
        for i in range(1, n_candidates.max(initial=0)):
            n = np.count_nonzero(n_candidates > i)
            candidate = candidates[candidate_starts[:n] + i]
            distance = squared_distances(points[:n], centroids.take(candidate, axis=0))
            improved = np.flatnonzero(distance < min_distance[:n])
            nearest[improved], min_distance[improved] = (
                candidate[improved],
                distance[improved],
            )
        return point_indices, nearest

    def totals(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum and count of the points assigned to each centroid."""
        assignment = self.ownership(centroids)
        sums = np.zeros_like(centroids)
        counts = np.zeros(len(centroids), np.int64)
        np.add.at(sums, assignment.ball_entries, self.sums[assignment.balls])
        np.add.at(counts, assignment.ball_entries, self.counts[assignment.balls])
        np.add.at(sums, assignment.point_entries, self.points[assignment.points])
        np.add.at(counts, assignment.point_entries, 1)
        return sums, counts

    def assign(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid and the squared distance to it for each input row."""
        assignment = self.ownership(centroids)
        nearest = np.empty(len(self.points), np.int64)
        sizes = self.counts[assignment.balls]
        nearest[expand_ranges(self.first[assignment.balls], sizes)] = np.repeat(
            assignment.ball_entries, sizes
        )
        nearest[assignment.points] = assignment.point_entries
        inverse_order = np.argsort(self.order)
        return (
            nearest[inverse_order],
            squared_distances(self.points, centroids[nearest])[inverse_order],
        )
