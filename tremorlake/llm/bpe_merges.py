"""Apply BPE merges to words, lowest rank first, breaking ties by leftmost position."""

import heapq
from collections.abc import Mapping
from functools import cached_property

import numpy as np

from tremorlake.llm.arrays import lengths_to_offsets, concat_ranges

# Scanning a rank array is quadratic in word length, but is the fastest approach up to about this length.
SHORT_WORD_THRESHOLD = 256

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table from token id pairs to their merge rank and merged token id."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        rows = np.array(
            sorted(
                (left << 32 | right, *merge) for (left, right), merge in merges.items()
            ),
            np.int64,
        )
        pairs, ranks, merged_ids = rows.reshape(-1, 3).T
        self._pairs = np.append(pairs, np.iinfo(np.int64).max)
        self._ranks = np.append(ranks, _NO_MERGE).astype(np.int32)
        self._made = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._made[ranks] = merged_ids

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge a batch of words, given as flat symbol ids and word lengths, and return tokens in the same format."""
        tokens = symbols.astype(np.int32)
        counts = lengths.copy()
        starts = lengths_to_offsets(lengths)[:-1]
        self._merge_short_words(tokens, counts, starts)
        for word in np.flatnonzero(lengths > SHORT_WORD_THRESHOLD):
            merged = self._merge_long_word(tokens[starts[word] :][: lengths[word]])
            tokens[starts[word] :][: len(merged)], counts[word] = merged, len(merged)
        return tokens[concat_ranges(starts, counts)], counts

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)

    def _merge_short_words(
        self, tokens: np.ndarray, counts: np.ndarray, starts: np.ndarray
    ) -> None:
        """Merge short words in place. Each word is a contiguous row of `parts`; `ranks` holds its adjacent-pair ranks.

        Each iteration merges the lowest-ranked pair in every row and recomputes the two neighbouring ranks. The rows
        are then one part shorter, and are batched with the words of that original length in the next iteration.
        """
        lengths = counts.copy()
        max_len = lengths[lengths <= SHORT_WORD_THRESHOLD].max(initial=0)
        words, parts, ranks = (
            np.empty(0, np.int64),
            np.empty((0, max_len), np.int32),
            np.empty((0, max_len), np.int32),
        )
        for width in range(max_len, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_parts = tokens[starts[new_words, None] + np.arange(width)]
            new_ranks = np.full_like(new_parts, _NO_MERGE)
            new_ranks[:, :-1] = self._rank(new_parts[:, :-1], new_parts[:, 1:])
            words = np.append(words, new_words)
            parts, ranks = np.vstack([parts, new_parts]), np.vstack([ranks, new_ranks])

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(words)), pos]
            done = min_ranks == _NO_MERGE
            (
                tokens[starts[words[done], None] + np.arange(width)],
                counts[words[done]],
            ) = (parts[done], width)
            words, parts, ranks, pos, min_ranks = (
                values[~done] for values in (words, parts, ranks, pos, min_ranks)
            )

            parts[np.arange(len(words)), pos] = self._made[min_ranks]
            columns = np.arange(width)
            shape = (len(words), width - 1)
            parts = parts[columns != pos[:, None] + 1].reshape(shape)
            ranks = ranks[columns != pos[:, None]].reshape(shape)
            for left in (pos - 1, pos):
                rows = np.flatnonzero((left >= 0) & (left < width - 2))
                ranks[rows, left[rows]] = self._rank(
                    parts[rows, left[rows]], parts[rows, left[rows] + 1]
                )

    def _merge_long_word(self, symbols: np.ndarray) -> list[int]:
        """Apply merges in the same order as `_merge_short_words`, using a heap to scale to words of any length."""
        parts, end = symbols.tolist(), len(symbols)
        ranks = [*self._rank(symbols[:-1], symbols[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            right = next_pos[pos]
            parts[pos], parts[right], ranks[pos], ranks[right] = (
                int(self._made[rank]),
                None,
                _NO_MERGE,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    ranks[left] = self._rank_by_pair.get(
                        parts[left] << 32 | parts[next_pos[left]], _NO_MERGE
                    )
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return [part for part in parts if part is not None]
