"""An FM-index over a shard of passages, used to compute matching statistics for query texts.

The index stores the Burrows-Wheeler transform of the passages in a wavelet tree, using about
``log2(number of distinct words)`` bits per word (Ferragina and Manzini, 2000). Matching statistics
follow Ohlebusch, Gog and Kügel (2010). The search is vectorized across texts, one word per step.
"""

import numpy as np

SEPARATOR = 0


class WaveletTree:
    """A pointerless wavelet tree that stores a symbol sequence as one packed bit vector per level.

    The nodes of a level are stored contiguously, with all left children before all right children.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = []
        for level in range(max(n_symbols - 1, 1).bit_length()):
            bits = (symbols & (1 << level)) != 0
            words = np.zeros(len(bits) // 64 + 1, "<u8")
            packed = np.packbits(bits, bitorder="little")
            words.view(np.uint8)[: len(packed)] = packed
            popcounts = np.bitwise_count(words)
            left = symbols.compress(~bits)
            self._levels.append(
                (words, np.cumsum(popcounts, dtype=np.int64) - popcounts, len(left))
            )
            symbols = np.concatenate([left, symbols.compress(bits)])

    def last_to_first(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Apply the LF mapping: the count of smaller symbols plus the symbol's rank at its position.

        Levels run from the least to the most significant bit, so the leaves are in symbol order.
        """
        for level, (words, ones_before, n_left) in enumerate(self._levels):
            word_index = positions >> 6
            lower_bits_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
            n_ones = ones_before.take(word_index)
            n_ones += np.bitwise_count(words.take(word_index) & lower_bits_mask)
            positions = positions - n_ones
            positions += ((symbols >> level) & 1) * (n_ones - positions + n_left)
        return positions


class _RangeMinimumTree:
    """A segment tree for range minimum queries."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``values[low:high]`` contains a value below its bound."""
        found = np.zeros(len(low), bool)
        active = np.flatnonzero(low < high)
        low, high = low[active], high[active]
        for level in self._levels:
            is_below = np.minimum(level.take(low), level.take(high - 1)) < bounds.take(
                active
            )
            found[active] = is_below
            low, high = (low + 1) >> 1, high >> 1
            unresolved = np.flatnonzero(~is_below & (low < high))
            if not len(unresolved):
                break
            active = active[unresolved]
            low = low[unresolved]
            high = high[unresolved]
        return found


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the longest common prefix (LCP) array.

    Each separator is treated as a unique symbol, so no common prefix spans a separator.
    """
    size, is_separator = len(text), text == SEPARATOR
    ranks = [np.where(is_separator, np.cumsum(is_separator), text + is_separator.sum())]
    while True:
        rank, step = ranks[-1], 1 << (len(ranks) - 1)
        rank_pairs = rank.astype(np.int64) << 32
        rank_pairs[: size - step] |= rank[step:]
        suffix_array = np.argsort(rank_pairs)
        dense_ranks = np.cumsum(
            np.diff(rank_pairs.take(suffix_array), prepend=-1) != 0, dtype=np.int32
        )
        if dense_ranks[-1] == size:
            break
        ranks.append(np.empty(size, np.int32))
        ranks[-1][suffix_array] = dense_ranks
    lcp = np.zeros(size - 1, np.int64)
    for power, rank in reversed(list(enumerate(ranks))):
        same_rank = rank.take(suffix_array[:-1] + lcp) == rank.take(
            suffix_array[1:] + lcp
        )
        lcp += same_rank * (1 << power)
    return suffix_array, np.concatenate([[0], lcp, [0]]).astype(np.int32)


def _find_nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """For each positive value, return the index of the nearest smaller value in ``direction``.

    The first and last values must be zero.
    """
    nearest = np.arange(direction, len(values) + direction, dtype=np.int32)
    active = np.flatnonzero(values)
    while len(active):
        active = active.compress(
            values.take(nearest.take(active)) >= values.take(active)
        )
        nearest[active] = nearest.take(nearest.take(active))
    return nearest


class FmIndex:
    """An FM-index of the passages ``symbols[starts[i]:starts[i + 1]]``. Requires at least one passage.

    Symbols are non-negative integers below ``n_symbols``. Matches never cross passage boundaries.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, n_symbols: int):
        text = np.insert(symbols.astype(np.int32) + 1, starts[1:], SEPARATOR)
        suffix_array, self._shared = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], n_symbols + 1)
        positions = np.cumsum(text != SEPARATOR, dtype=np.int32) - 1
        self._places = _RangeMinimumTree(positions.take(suffix_array))
        self._wider = np.stack(
            [_find_nearest_smaller(self._shared, direction) for direction in (-1, 1)]
        )

    def matching_statistics(
        self, symbols: np.ndarray, starts: np.ndarray, position_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each symbol of the query texts.

        A match counts only if its indexed position is below the symbol's ``position_limits`` entry.
        Each text is scanned right to left. A symbol extends the match by one backward search step.
        If that fails, the match is truncated on the right until its suffix array interval widens.
        """
        statistics = np.zeros(len(symbols), np.int32)
        non_empty = np.flatnonzero(np.diff(starts))
        text_start = starts[non_empty]
        cursor = starts[non_empty + 1] - 1
        match_length = np.zeros(len(cursor), np.int64)
        full_interval = np.array([[0], [self._size]])
        intervals = np.repeat(full_interval, len(cursor), axis=1)
        while len(cursor):
            extended = self._transform.last_to_first(
                symbols.take(cursor).astype(np.int64) + 1, intervals
            )
            failed = np.flatnonzero(
                ~self._places.any_below(*extended, position_limits.take(cursor))
            )
            unmatched = match_length[failed] == 0
            low, high = intervals[:, failed]
            boundary = np.where(self._shared[low] >= self._shared[high], low, high)
            match_length += 1
            match_length[failed] = self._shared[boundary]
            intervals = extended
            intervals[:, failed] = np.where(
                match_length[failed] > 0, self._wider[:, boundary], full_interval
            )
            statistics[cursor] = match_length
            # Retry a failed symbol against the truncated match, unless the match was already empty.
            cursor -= 1
            cursor[failed[~unmatched]] += 1
            active = np.flatnonzero(cursor >= text_start)
            if len(active) < len(cursor):
                text_start = text_start[active]
                cursor = cursor[active]
                match_length = match_length[active]
                intervals = intervals.take(active, axis=1)
        return statistics
