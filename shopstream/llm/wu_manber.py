"""Multi-pattern matching over symbol sequences (Wu and Manber 1994).

The search looks up the last block of a sliding window in a shift table, which gives how far the window can move
before that block could be part of a pattern. Only when the shift is zero is the window compared directly with
the bucket of patterns ending in that block. This implementation splits the text into segments and advances one
window per segment in lockstep, so every step is vectorised.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shopstream.llm.arrays import GOLDEN_RATIO_64, expand_ranges, mix64

_SEGMENT_LENGTH = 128
_MAX_BLOCK_LENGTH = 3
_SLOTS_PER_BLOCK = 6


@dataclass(frozen=True)
class Patterns:
    """Distinct patterns of equal length, one per row, sorted by `keys`.

    The upper bits of a key are the hash slot of the pattern's last block, so a bucket is a contiguous range of
    rows. The lower bits hash the prefix before that block, which avoids comparing all patterns with the same suffix.
    """

    symbols: np.ndarray
    keys: np.ndarray
    shifts: np.ndarray
    block: int

    @classmethod
    def of(cls, symbols: np.ndarray) -> tuple["Patterns", np.ndarray]:
        """Build the lookup tables and return them with the pattern ID of each row of `symbols`."""
        distinct, inverse_indices = np.unique(symbols, axis=0, return_inverse=True)
        length = symbols.shape[1]
        block_length = min(_MAX_BLOCK_LENGTH, (length + 1) // 2)
        max_shift = length - block_length + 1
        bits = (_SLOTS_PER_BLOCK * max_shift * len(distinct)).bit_length()
        shifts = np.full(1 << bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            shifts[
                _hash_to_slots(
                    distinct[:, length - block_length - shift : length - shift], bits
                )
            ] = shift
        keys = _keys(distinct, block_length, bits)
        order = np.argsort(keys)
        return (
            cls(distinct[order], keys[order], shifts, block_length),
            np.argsort(order)[inverse_indices],
        )

    @property
    def length(self) -> int:
        return self.symbols.shape[1]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern ID of every match, including overlapping matches."""
        if len(text) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = sliding_window_view(text, self.length)
        candidate_starts = self._stops(windows)
        keys = _keys(windows[candidate_starts], self.block, self._bits)
        candidate_indices, pattern_ids = expand_ranges(
            np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        )
        is_match = (
            windows[candidate_starts[candidate_indices]] == self.symbols[pattern_ids]
        ).all(axis=1)
        return candidate_starts[candidate_indices[is_match]], pattern_ids[is_match]

    @property
    def _bits(self) -> int:
        return len(self.shifts).bit_length() - 1

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows, where the shift is zero."""
        positions = np.arange(0, len(windows), _SEGMENT_LENGTH)
        ends = np.minimum(positions + _SEGMENT_LENGTH, len(windows))
        candidate_starts = []
        while len(positions):
            shifts = self.shifts[
                _hash_to_slots(windows[positions, -self.block :], self._bits)
            ]
            candidate_starts.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            positions, ends = positions[positions < ends], ends[positions < ends]
        return np.concatenate(candidate_starts)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes + column.astype(np.uint64)) * GOLDEN_RATIO_64
    return mix64(hashes)


def _hash_to_slots(blocks: np.ndarray, bits: int) -> np.ndarray:
    return _hash_rows(blocks) >> np.uint64(64 - bits)


def _keys(rows: np.ndarray, block_length: int, bits: int) -> np.ndarray:
    return _hash_to_slots(rows[:, -block_length:], bits) << np.uint64(
        64 - bits
    ) | _hash_rows(rows[:, :-block_length]) >> np.uint64(bits)
