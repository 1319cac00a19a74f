"""Word and shingle (word n-gram) hashing with NumPy."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh32_intdigest, xxh64_intdigest

WORD_HASH = np.dtype("<u4")


def word_hashes(text: bytes) -> np.ndarray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    words = text.lower().split()
    return np.fromiter(map(xxh32_intdigest, words), WORD_HASH, len(words))


class ShingleHasher:
    """Hashes each word n-gram to 64 bits as a weighted sum, with a random factor per position."""

    def __init__(self, shingle_size: int) -> None:
        factors = [
            xxh64_intdigest(b"", seed=position) | 1 for position in range(shingle_size)
        ]
        self.factors = np.array(factors, np.uint64)

    def __call__(self, words: np.ndarray) -> np.ndarray:
        if len(words) < len(self.factors):
            return np.empty(0, np.int64)
        return np.correlate(words.astype(np.uint64), self.factors).view(np.int64)


def minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index in ``hashes`` of the leftmost minimum of each sliding window."""
    if len(hashes) < window_size:
        return np.empty(0, np.int64)
    if window_size == 1:
        return np.arange(len(hashes))
    offsets = sliding_window_view(hashes, window_size).argmin(axis=1)
    return offsets + np.arange(len(offsets))


def all_in_window(flags: np.ndarray, window_size: int) -> np.ndarray:
    """Return whether all flags are set in each sliding window."""
    prefix_sums = np.concatenate([[0], np.cumsum(flags)])
    return prefix_sums[window_size:] - prefix_sums[:-window_size] == window_size


def next_set_index(flags: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the first set flag at or after each position, else ``len(flags)``."""
    set_indices = np.append(np.flatnonzero(flags), len(flags))
    return set_indices[np.searchsorted(set_indices, positions)]


def expand_ranges(
    starts: np.ndarray | int, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    counts = np.maximum(ends - starts, 0)
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts + counts - np.cumsum(counts))[range_indices],
    )
