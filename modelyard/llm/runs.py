"""Helpers for index ranges and runs of equal keys in NumPy arrays and sorted Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from modelyard.llm.batches import lengths_to_offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` to about ``target_bytes``, splitting only at key boundaries.

    Unlike a grouped map, this lets many small groups be processed in one vectorized pass.
    """
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while buffer.nbytes > target_bytes:
            keys = buffer[key].to_numpy()
            last_key = keys[len(keys) * target_bytes // buffer.nbytes]
            end = int(np.searchsorted(keys, last_key, side="right"))
            if end == len(keys):
                break
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer is not None and len(buffer):
        yield buffer
