"""NumPy helpers for flat arrays that hold the concatenated values of many documents."""

import numpy as np

# The odd number nearest to 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at index 0 and wherever any column differs from its previous value."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def find_in_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_values, values).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, so that every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for shift in (32, 29):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= GOLDEN_RATIO_64
    return mixed ^ mixed >> np.uint64(32)


def sequence_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of `window_size` already hashed values."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        hashes *= GOLDEN_RATIO_64
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges in order, returning parallel arrays of (range index, value)."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of integers below 2^31."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
