"""A signature tree for set similarity joins between two batches, without comparing every pair.

Each leaf is one set, stored as a bitmap of its tokens. Each node holds the OR of its children's
bitmaps and the range of their set sizes. The number of bits that two nodes share is an upper bound
on the overlap of any two sets below them, so a single AND can prune a whole pair of subtrees.
"""

from dataclasses import dataclass

import numpy as np

FAN_OUT = 4
MAX_WORDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Level:
    bitmaps: np.ndarray
    min_sizes: np.ndarray
    max_sizes: np.ndarray

    def parents(self) -> "Level":
        starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.min_sizes, starts),
            np.maximum.reduceat(self.max_sizes, starts),
        )


def build_bitmaps(
    n_sets: int, set_ids: np.ndarray, bits: np.ndarray, n_bits: int
) -> np.ndarray:
    """Build one row of 64-bit words per set, with bit ``bits[i]`` set in row ``set_ids[i]``."""
    bitmaps = np.zeros((n_sets, n_bits // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_ids, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitmaps


def _may_meet_threshold(
    left: Level, right: Level, a: np.ndarray, b: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Check each node pair's Jaccard upper bound against the threshold. Exact for two leaves."""
    batch_size = max(1, MAX_WORDS_PER_BATCH // left.bitmaps.shape[1])
    shared_bits = np.zeros(len(a), np.int64)
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        shared_bits[batch] = np.bitwise_count(
            left.bitmaps[a[batch]] & right.bitmaps[b[batch]]
        ).sum(axis=1)
    overlap = np.minimum(shared_bits, np.minimum(left.max_sizes[a], right.max_sizes[b]))
    size_sum = np.maximum(left.min_sizes[a], overlap) + np.maximum(
        right.min_sizes[b], overlap
    )
    return (overlap > 0) & (100 * overlap >= threshold_pct * (size_sum - overlap))


def find_similar_pairs(
    left: Level, right: Level, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf index pairs whose Jaccard similarity is at least ``threshold_pct`` percent.

    Both trees are traversed together, level by level. The bitmaps need a bit for every token that
    the two sides share, and may omit all others. Pruning works best on leaves sorted by size.
    """
    levels = [(left, right)]
    while max(len(side.bitmaps) for side in levels[-1]) > FAN_OUT:
        levels.append(tuple(side.parents() for side in levels[-1]))
    a = b = np.zeros(1, np.int64)
    child_a, child_b = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for left_level, right_level in reversed(levels):
        a = (a[:, None] * FAN_OUT + child_a).ravel()
        b = (b[:, None] * FAN_OUT + child_b).ravel()
        in_bounds = (a < len(left_level.bitmaps)) & (b < len(right_level.bitmaps))
        a, b = a[in_bounds], b[in_bounds]
        is_candidate = _may_meet_threshold(left_level, right_level, a, b, threshold_pct)
        a, b = a[is_candidate], b[is_candidate]
    return a, b
