"""Index arithmetic for ragged arrays: variable-length lists stored in one flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose total weight, excluding the last element, is below ``limit``."""
    boundaries = np.flatnonzero(
        np.diff(start_offsets(weights) // limit, prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(weights)]))
