"""A finite automaton that accepts exactly the piece sequences that BPE merging can produce.

BPE scores are merge priorities, not path weights, so the shortest path by score often differs from
the BPE output. However, a sequence is a valid BPE output if and only if every adjacent pair, when
encoded in isolation, yields the same two pieces. This defines a finite automaton whose state is the
previous piece; see Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA"
(2024). It has a billion possible arcs, so they are computed lazily.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from shelfspark.llm.arrays import KeyIndex, dense_ranks

_MEMO_BITS = 21


class MergeOrder:
    """BPE automaton built from normal pieces' ``ids`` (by text) and all ``scores`` (by id)."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self._size = len(scores)
        merges = sorted(
            (ids[text[:split]] * self._size + ids[text[split:]], scores[piece_id])
            for text, piece_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        )
        self._pairs = KeyIndex(np.array([pair for pair, _ in merges], np.int64))
        self._pair_scores = np.array(
            [*(score for _, score in merges), -np.inf], np.float32
        )

        # Per piece and merge step: the first symbol, the last symbol and the next merge's score.
        shape = self._size, max(map(len, ids))
        self._firsts = np.zeros(shape, np.int32)
        self._lasts = np.zeros(shape, np.int32)
        self._upcoming = np.full(shape, -np.inf, np.float32)
        self.producible = np.zeros(self._size, bool)
        scores_by_text = {text: scores[piece_id] for text, piece_id in ids.items()}
        for text, piece_id in ids.items():
            self.producible[piece_id] = self._replay(
                piece_id, list(text), ids, scores_by_text
            )

        self._memo = np.full(
            1 << _MEMO_BITS, -1, np.min_scalar_type(-2 * self._size**2)
        )

    def allows(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Return a mask of valid transitions. Pairs with a non-producible id are always valid."""
        pairs = prev_ids.astype(np.int64, copy=False) * self._size + next_ids
        cached = self._memo.take(_memo_slots(pairs))
        misses = np.flatnonzero(cached >> 1 != pairs)
        if len(misses):
            new_pairs, inverse = dense_ranks(pairs.take(misses))
            entries = new_pairs << 1 | self._stay_apart(
                *np.divmod(new_pairs, self._size)
            )
            self._memo[_memo_slots(new_pairs)], cached[misses] = (
                entries,
                entries[inverse],
            )
        return cached & 1 == 1

    def _replay(
        self,
        piece_id: int,
        symbols: list[str],
        ids: Mapping[str, int],
        scores: Mapping[str, float],
    ) -> bool:
        """Run BPE on a piece's characters, record each step and return whether it is produced."""
        for step in range(len(symbols)):
            self._firsts[piece_id, step], self._lasts[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            pair_scores = [
                scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
            ]
            best_score = self._upcoming[piece_id, step] = max(
                pair_scores, default=-np.inf
            )
            if best_score == -np.inf:
                break
            pos = pair_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return len(symbols) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Interleave both pieces' merges and return whether no merge crosses their boundary.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        is_valid = np.ones(len(left), bool)
        pending = np.flatnonzero(self.producible[left] & self.producible[right])
        i, j = (side[pending] * self._upcoming.shape[1] for side in (left, right))
        while len(pending):
            boundary_pairs = self._lasts.take(i).astype(
                np.int64
            ) * self._size + self._firsts.take(j)
            cross_scores = self._pair_scores[self._pairs.find(boundary_pairs)]
            left_scores = self._upcoming.take(i)
            right_scores = self._upcoming.take(j)
            is_merged = (cross_scores > left_scores) & (cross_scores >= right_scores)
            is_valid[pending[is_merged]] = False
            active = np.flatnonzero(
                ~is_merged & (np.maximum(left_scores, right_scores) > -np.inf)
            )
            left_first = left_scores >= right_scores
            pending, i, j = (
                pending[active],
                (i + left_first)[active],
                (j + ~left_first)[active],
            )
        return is_valid


def _memo_slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - _MEMO_BITS).view(
        np.int64
    )
