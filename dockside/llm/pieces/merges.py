"""Check which pieces can be adjacent in a BPE encoding.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair re-encodes to the same pair (Berglund
and van der Merwe, "Formalizing BPE Tokenization", 2023). This reduces BPE to finding a path through a lattice.
"""

from functools import cached_property

import numpy as np

from dockside.llm.pieces.vocabulary import NORMAL, Vocabulary

_CACHE_BITS = 21


class MergeHistories:
    """The merge history of each piece: the rank of every merge, and the leftmost and rightmost pieces before it."""

    def __init__(self, vocabulary: Vocabulary):
        piece_ids = vocabulary.ids_of(NORMAL)
        self._size = self._never = len(vocabulary.pieces)
        rank_by_id = np.unique(-np.array(vocabulary.scores), return_inverse=True)[
            1
        ].tolist()
        ranks = {piece: rank_by_id[piece_id] for piece, piece_id in piece_ids.items()}
        shape = (self._size, max(map(len, piece_ids)))
        dtype = np.min_scalar_type(self._size)
        self._steps = np.full(shape, self._never, dtype)
        self._leftmost, self._rightmost = np.full(
            (2, *shape), vocabulary.unknown, dtype
        )
        self.buildable, merge_ranks = {}, {}
        for piece, piece_id in piece_ids.items():
            for split in range(1, len(piece)):
                if piece[:split] in piece_ids and piece[split:] in piece_ids:
                    merge_ranks[
                        piece_ids[piece[:split]] * self._size + piece_ids[piece[split:]]
                    ] = ranks[piece]
            if history := self._history(piece, piece_ids, ranks):
                self.buildable[piece] = piece_id
                for table, values in zip(
                    (self._steps, self._leftmost, self._rightmost), zip(*history)
                ):
                    table[piece_id, : len(values)] = values
        self._joins, self._join_ranks = np.array(
            [*sorted(merge_ranks.items()), (self._size**2, self._never)]
        ).T.copy()

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the piece pairs whose boundary no merge would cross. Results are cached."""
        pair_keys = left.astype(np.int64) * self._size + right
        slots = (pair_keys * 0x9E3779B1 >> 8) & ((1 << _CACHE_BITS) - 1)
        cached = self._cache[slots]
        misses = np.flatnonzero(cached >> 1 != pair_keys)
        if len(misses):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            new_entries = new_keys << 1 | self._replay(*np.divmod(new_keys, self._size))
            cached[misses] = self._cache[slots[misses]] = new_entries[inverse]
        return (cached & 1).astype(bool)

    @cached_property
    def _cache(self) -> np.ndarray:
        return np.full(1 << _CACHE_BITS, -1)

    def _history(
        self, piece: str, piece_ids: dict[str, int], ranks: dict[str, int]
    ) -> list[tuple[int, int, int]]:
        """Return the merge steps that build a piece from its characters, or an empty list if it is unreachable."""
        if not all(character in piece_ids for character in piece):
            raise ValueError(f"The piece {piece!r} has a character that is no piece")
        parts, history = list(piece), []
        while len(parts) > 1:
            rank, index = min(
                (ranks.get(parts[i] + parts[i + 1], self._never), i)
                for i in range(len(parts) - 1)
            )
            if rank == self._never:
                return []
            history.append((rank, piece_ids[parts[0]], piece_ids[parts[-1]]))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*history, (self._never, piece_ids[piece], piece_ids[piece])]

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both merge histories in rank order, leftmost first, and return True where no boundary merge occurs."""
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        left = left * self._steps.shape[1]
        right = right * self._steps.shape[1]
        while len(active):
            boundary_keys = self._rightmost.take(left).astype(
                np.int64
            ) * self._size + self._leftmost.take(right)
            merge_idx = np.searchsorted(self._joins, boundary_keys)
            boundary_rank = np.where(
                self._joins[merge_idx] == boundary_keys,
                self._join_ranks[merge_idx],
                self._never,
            )
            left_rank = self._steps.take(left)
            right_rank = self._steps.take(right)
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_compatible[active[crosses_boundary]] = False
            still_active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < self._never
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            active = active[still_active]
            left = left[still_active]
            right = right[still_active]
        return is_compatible
