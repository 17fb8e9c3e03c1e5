"""NumPy building blocks for the work inside one task: hashing, ragged arrays and batched binary search."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# The constants of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each integer. Different integers get different hashes."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_RATIO_64)
    for shift, factor in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= factor
    return mixed ^ (mixed >> np.uint64(31))


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of each ordered pair of hashes."""
    return mix_hash(first * _MIX_MULTIPLIERS[0] + second)


class RollingHash:
    """Polynomial prefix sums, from which any slice of ``values`` is hashed in constant time, wherever it lies."""

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._powers = np.full(self._size + 1, _GOLDEN_RATIO_64, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._sums = np.zeros(self._size + 1, np.uint64)
        np.multiply(values, self._powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._unshift = np.uint64(pow(_GOLDEN_RATIO_64, -self._size, 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each ``values[start:end]``."""
        return mix_hash(
            (self._sums[ends] - self._sums[starts])
            * self._powers[self._size - starts]
            * self._unshift
        )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where consecutive groups of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of its group for every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All ``range(start, start + size)``, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about ``limit``, and never twice that. A larger element stands alone."""
    cuts = run_offsets(
        sizes_to_offsets(sizes)[:-1] // limit * 2 + (sizes > limit)
    ).tolist()
    return map(slice, cuts, cuts[1:])


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position of each distinct key, and for every key the index of that entry. Nothing is sorted."""
    codes, distinct = pd.factorize(keys)
    positions = np.empty(len(distinct), np.int64)
    positions[codes] = np.arange(len(keys))
    return positions, codes


def search_sorted_hashes(
    table: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which ``hashes`` occur in the sorted ``table``, and where. A bitmap spares most of the others the search."""
    bits = min(24, len(table).bit_length() + 6)
    occupied = np.zeros(1 << bits, bool)
    occupied[table >> np.uint64(64 - bits)] = True
    likely = np.flatnonzero(occupied[(hashes >> np.uint64(64 - bits)).view(np.int64)])
    places = np.searchsorted(table, hashes[likely])
    found = table.take(places, mode="clip") == hashes[likely]
    return likely[found], places[found]


def lower_bounds(
    value_at: Callable, starts: np.ndarray, ends: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """For each sorted range, the first position whose ``value_at`` is at least ``wanted``, or the range's end.

    All ranges are bisected in step. For an empty range ``value_at`` is asked about the position before it.
    """
    below, last = starts - 1, ends - 1
    for power in reversed(range(int((ends - starts).max(initial=0)).bit_length())):
        probe = np.minimum(below + (1 << power), last)
        below += (probe - below) * (value_at(probe) < wanted)
    return below + 1


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """An Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the values of an Arrow column of lists. A null list is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return sizes_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    ), column.flatten().to_numpy(zero_copy_only=False)
