"""Determine which pieces of a BPE model can be adjacent in an encoding.

BPE repeatedly merges the highest-scoring adjacent pair, taking the leftmost on ties, until no merge applies. A
sequence of pieces is the encoding of its text if and only if every adjacent pair is the encoding of its own text
(Berglund et al. 2024). This reduces BPE to a path search in which each step depends only on the previous piece.
"""

from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np

from shopstream.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, find_in_sorted

_MEMO_BITS = 20


class MergeOrder:
    """The merge history of each piece. `texts` is indexed by id, with an empty string for ids that never merge."""

    def __init__(self, texts: list[str], scores: Mapping[str, float]):
        self._size = len(texts)
        ids = {text: piece_id for piece_id, text in enumerate(texts)}
        histories = [list(_iter_merge_steps(text, scores)) for text in texts]
        self._reachable = np.array(
            [
                history[-1][0] == text
                for text, history in zip(texts, histories, strict=True)
            ]
        )
        self._first_stage = lengths_to_offsets([len(history) for history in histories])
        heads, tails, next_scores = zip(
            *(step for history in histories for step in history), strict=True
        )
        self._heads, self._tails = (
            np.array([ids[part] for part in parts]) for parts in (heads, tails)
        )
        self._next_scores = np.array(next_scores)

        splits = (
            (text[:index], text[index:])
            for text in scores
            for index in range(1, len(text))
        )
        merges = sorted(
            (ids[a] * self._size + ids[b], scores[a + b])
            for a, b in splits
            if a in ids and b in ids
        )
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._pair_scores = np.array([*(score for _, score in merges), -np.inf])

    @cached_property
    def _memo(self) -> np.ndarray:
        return np.full(1 << _MEMO_BITS, -1)

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check whether BPE encodes each pair's concatenated text as the same two pieces. Caches recent results."""
        pairs = left_ids.astype(np.int64) * self._size + right_ids
        slots = (
            pairs.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        results = self._memo.take(slots)
        if (cache_misses := results >> 1 != pairs).any():
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            results[cache_misses] = (
                new_pairs << 1 | self._replayed(*np.divmod(new_pairs, self._size))
            )[inverse]
            self._memo[slots[cache_misses]] = results[cache_misses]
        return results & 1 == 1

    def _replayed(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in score order, returning True where no cross-boundary merge takes priority."""
        is_valid = self._reachable[left_ids] & self._reachable[right_ids]
        pending = np.flatnonzero(is_valid)
        left = self._first_stage[left_ids[pending]]
        right = self._first_stage[right_ids[pending]]
        while len(pending):
            cross = self._pair_scores[
                find_in_sorted(
                    self._pairs, self._tails[left] * self._size + self._heads[right]
                )
            ]
            left_scores = self._next_scores[left]
            right_scores = self._next_scores[right]
            crosses_boundary = (cross > left_scores) & (cross >= right_scores)
            is_valid[pending[crosses_boundary]] = False
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            pending = pending[active]
            left = left[active]
            right = right[active]
        return is_valid


def _iter_merge_steps(
    text: str, scores: Mapping[str, float]
) -> Iterator[tuple[str, str, float]]:
    """Yield (first part, last part, next merge score) for each step of applying BPE to `text`."""
    parts = list(text) or [""]
    while True:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(parts)
        ]
        best_score = max(pair_scores, default=-np.inf)
        yield parts[0], parts[-1], best_score
        if best_score == -np.inf:
            return
        index = pair_scores.index(best_score)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
