"""Byte-pair encoding (BPE) merges that turn characters into vocabulary pieces.

A priority queue holds every pair of adjacent symbols that forms a piece. The highest-scoring pair
is merged (leftmost on ties) and the new symbol's two pairs are enqueued, until the queue is empty.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

# Sentinel ids for an out-of-vocabulary character and a symbol merged into its neighbour.
UNKNOWN, GONE = -1, -2

# Segments are bucketed by length using these widths, and each bucket is merged as one batch.
_WIDTHS = (1, 4, 8, 12, 16, 24, 48)


class MergeTable:
    """Maps pairs of pieces to their merged piece and its score rank, where 0 is the best."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self._pieces = {
            ids[piece[:split]] << 32 | ids[piece[split:]]: merged_id
            for piece, merged_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pair_index = pd.Index(list(self._pieces), dtype=np.int64)
        # Both arrays end with a sentinel for lookup misses (index -1): UNKNOWN and the worst rank.
        self._pair_pieces = np.array([*self._pieces.values(), UNKNOWN])
        ranks = np.unique(np.negative(scores), return_inverse=True)[1]
        self._ranks = np.append(ranks, len(ranks)).astype(np.int32)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges per segment. Each piece replaces its first symbol; the rest become GONE."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        for prev_width, width in pairwise(_WIDTHS):
            segment_indices = np.flatnonzero(
                (lengths > prev_width) & (lengths <= width)
            )
            is_used = np.arange(width + 1) < lengths[segment_indices, None]
            positions = (offsets[segment_indices, None] + np.arange(width + 1))[is_used]
            batch = np.full(is_used.shape, GONE, np.int64)
            batch[is_used] = symbols[positions]
            self._merge_rows(batch)
            symbols[positions] = batch[is_used]
        for index in np.flatnonzero(lengths > _WIDTHS[-1]):
            segment = slice(offsets[index], offsets[index + 1])
            symbols[segment] = self._merge_with_heap(symbols[segment].tolist())
        return symbols

    def _spelled_by(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_pieces[self._pair_index.get_indexer(left << 32 | right)]

    def _merge_rows(self, batch: np.ndarray) -> None:
        """Run vectorised merges on short segments in place. Each row must end with GONE."""
        symbols, width = batch.reshape(-1), batch.shape[1]
        prev_pos, next_pos = (
            np.roll(np.arange(len(symbols)), shift) for shift in (1, -1)
        )
        pieces = self._spelled_by(symbols, np.roll(symbols, -1))
        pair_ranks = self._ranks[pieces]
        active_rows = np.arange(len(batch))
        while len(active_rows):
            left = active_rows * width + pair_ranks.reshape(batch.shape).take(
                active_rows, axis=0
            ).argmin(axis=1)
            has_pair = pieces[left] != UNKNOWN
            active_rows = active_rows[has_pair]
            left = left[has_pair]
            right = next_pos[left]
            symbols[left], symbols[right] = pieces[left], GONE
            pair_ranks[right] = self._ranks[UNKNOWN]
            next_pos[left] = successor = next_pos[right]
            prev_pos[successor] = left
            changed = np.concatenate([prev_pos[left], left])
            pieces[changed] = new_pieces = self._spelled_by(
                symbols[changed], symbols[next_pos[changed]]
            )
            pair_ranks[changed] = self._ranks[new_pieces]

    def _merge_with_heap(self, segment: list[int]) -> list[int]:
        """Merge one long segment in O(n log n) time using a heap."""
        symbols = [*segment, GONE]
        prev_pos = list(range(-1, len(segment)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left] << 32 | symbols[right]
            if pair in self._pieces:
                heapq.heappush(
                    heap, (self._ranks.item(self._pieces[pair]), left, right, pair)
                )

        for position in range(len(segment)):
            push_candidate(position, position + 1)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            if pair == symbols[left] << 32 | symbols[right]:
                symbols[left], symbols[right] = self._pieces[pair], GONE
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return symbols[:-1]
