"""Vectorized segmentation of many short strings.

The strings are concatenated and indexed with a suffix array. Binary search finds the range of occurrences of each
piece, and these occurrences form the edges of a lattice. The edges are sorted by position and relaxed for all strings
in lockstep.
"""

from collections.abc import Sequence

import numpy as np

from dockside.llm.arrays import (
    lower_bounds,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from dockside.llm.pieces.merges import MergeHistories
from dockside.llm.pieces.vocabulary import NORMAL, Vocabulary
from dockside.llm.tokens import code_points


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix positions, sorted by at least their first ``depth`` symbols using prefix doubling.

    Suffixes are treated as zero-padded past the end of the input.
    """
    is_present = np.zeros(int(symbols.max()) + 1, bool)
    is_present[symbols] = is_present[0] = True
    keys = (np.cumsum(is_present) - 1)[symbols]
    prefix_len = 1
    while prefix_len < depth:
        if keys.max() >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1] + (keys.min() > 0)
        next_keys = keys * (keys.max() + 1)
        next_keys[:-prefix_len] += keys[prefix_len:]
        keys, prefix_len = next_keys, 2 * prefix_len
    return np.argsort(keys)


class Segmenter:
    """Segments strings into the same pieces as SentencePiece.

    For a unigram model, each position selects the incoming edge with the highest cumulative score (Viterbi). For a BPE
    model, it selects the edge that can validly follow the piece selected at that edge's start; exactly one edge can.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._merges = MergeHistories(vocabulary) if vocabulary.by_merging else None
        pieces = self._merges.buildable if self._merges else vocabulary.ids_of(NORMAL)
        self._unknown = vocabulary.unknown
        self._ids = np.array(list(pieces.values()), np.int32)
        self._lengths = np.ones(len(vocabulary.pieces), np.int32)
        self._lengths[self._ids] = [len(piece) for piece in pieces]
        self._symbols, self._spelled_at = (
            code_points("".join(pieces)) + 1,
            sizes_to_offsets(self._lengths[self._ids])[:-1],
        )
        self._scores = np.array(vocabulary.scores)
        # Apply SentencePiece's penalty for unknown characters.
        self._scores[self._unknown] = self._scores[self._ids].min() - 10

    def segment(
        self, strings: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segment non-empty strings, returning per-string offsets, piece IDs and each piece's first code point."""
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        bounds = sizes_to_offsets(sizes + 1)
        symbols = code_points(" ".join(strings) + " ") + 1
        symbols[bounds[1:] - 1] = 0
        starts, pieces = self._edges(symbols)
        positions = (
            np.arange(len(symbols)) - np.repeat(bounds[:-1], sizes + 1)
        ).astype(np.min_scalar_type(sizes.max()))
        best_ids = self._relax(starts, pieces, positions)
        is_end = np.zeros(len(symbols), bool)
        cursors = bounds[1:] - 1
        while len(cursors):
            is_end[cursors] = True
            cursors = cursors - self._lengths[best_ids[cursors]]
            cursors = cursors[positions[cursors] > 0]
        ends = np.flatnonzero(is_end)
        return (
            np.searchsorted(ends, bounds),
            best_ids[ends],
            symbols[ends - self._lengths[best_ids[ends]]] - 1,
        )

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and piece ID of every match, narrowing each piece's suffix range one symbol at a time."""
        lengths = self._lengths[self._ids]
        suffixes = suffix_array(symbols, lengths.max())
        low = np.zeros(len(lengths), np.int64)
        high = np.full(len(lengths), len(suffixes))
        for depth in range(lengths.max()):
            active = np.flatnonzero((lengths > depth) & (low < high))
            targets = self._symbols[self._spelled_at[active] + depth]
            low[active], high[active] = [
                lower_bounds(
                    lambda rank: symbols[suffixes[rank] + depth],
                    low[active],
                    high[active],
                    targets + delta,
                )
                for delta in (0, 1)
            ]
        starts = suffixes[concat_ranges(low, high - low)]
        pieces = np.repeat(self._ids, high - low)
        is_unknown = symbols != 0
        is_unknown[starts[np.repeat(lengths == 1, high - low)]] = False
        unknown_idx = np.flatnonzero(is_unknown)
        return np.append(starts, unknown_idx), np.append(
            pieces, np.full(len(unknown_idx), self._unknown, np.int32)
        )

    def _relax(
        self, starts: np.ndarray, pieces: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the last piece ID on the best path to each position. ``positions`` are relative to each string."""
        end_positions = positions[starts + self._lengths[pieces]]
        sort_idx = np.argsort(end_positions, kind="stable")
        best_ids = np.full(len(positions), self._unknown, np.int32)
        best_scores = np.where(positions == 0, 0, -np.inf)
        best_lengths = np.zeros(len(positions), np.int32)
        group_offsets = run_offsets(end_positions[sort_idx]).tolist()
        for group_start, group_end in zip(group_offsets, group_offsets[1:]):
            start = starts[sort_idx[group_start:group_end]]
            piece = pieces[sort_idx[group_start:group_end]]
            length = self._lengths[piece]
            end = start + length
            if self._merges:
                is_best = self._merges.stay_apart(best_ids[start], piece)
            else:
                path_score = best_scores[start] + self._scores[piece]
                np.maximum.at(best_scores, end, path_score)
                np.maximum.at(
                    best_lengths, end, length * (path_score == best_scores[end])
                )
                is_best = length == best_lengths[end]
            best_ids[end[is_best]] = piece[is_best]
        return best_ids
