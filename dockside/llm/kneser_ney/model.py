"""Storage format of an n-gram model: entry hashes, shard assignment, and corpus statistics.

Each entry has four count fields, whose meaning depends on the entry type:

======== ===================================================================================================
n-gram   its raw count at the highest order; otherwise its continuation count (distinct preceding words)
context  the sum of its n-grams' counts, and the number of its n-grams with count 1, 2, and 3 or more
word     its continuation count and its raw count
======== ===================================================================================================
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from dockside.llm.arrays import (
    chain,
    search_sorted_hashes,
    mix_hash,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from dockside.llm.tokens import hash_ascii_words
from dockside.sources.folder import Folder

COUNTS_PER_ENTRY = 4

_START, _END = mix_hash(np.array([-1, -2]))
_METADATA_FILE = "model.json"


def token_windows(texts: Sequence[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of sliding token windows and the column offsets of each text.

    There is one column per token: row 0 holds the token and row ``k`` the token ``k`` positions earlier. Each text is
    followed by an end token and left-padded with start tokens, which are never predicted.
    """
    words, offsets = hash_ascii_words(texts)
    word_counts = np.diff(offsets)
    padded_offsets = sizes_to_offsets(word_counts + order)
    tokens = np.full(padded_offsets[-1], _START)
    tokens[concat_ranges(padded_offsets[:-1] + order - 1, word_counts)] = words
    tokens[padded_offsets[1:] - 1] = _END
    target_idx = concat_ranges(padded_offsets[:-1] + order - 1, word_counts + 1)
    return np.stack(
        [tokens[target_idx - lag] for lag in range(order)]
    ), sizes_to_offsets(word_counts + 1)


def entry_hashes(windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the context hashes and n-gram hashes of the windows for each order, starting at 2."""
    context = np.zeros(windows.shape[1], np.uint64)
    for lagged_tokens in windows[1:]:
        context = chain(context, lagged_tokens)
        yield context, chain(~context, windows[0])


@dataclass(frozen=True)
class ShardLayout:
    """Partitioning scheme that maps model entries to shards.

    The first ``shards`` shards hold n-grams, partitioned by their *pivot*, the last word of their context. This
    co-locates everything needed for continuation counts and context sums at every order. To limit skew, the n-grams of
    each ``frequent`` pivot are salted across the number of shards given in ``spreads``. The contexts of those pivots,
    and all words, are aggregated across shards and stored in additional, dedicated shards.
    """

    order: int
    shards: int
    frequent: Sequence[int] = ()
    spreads: Sequence[int] = ()

    @property
    def word_shards(self) -> range:
        """The shards that hold words."""
        return range(self.shards, self.shards + math.ceil(self.shards / 4))

    @property
    def context_shards(self) -> range:
        """The shards that hold the contexts of frequent pivots."""
        return range(
            self.word_shards.stop, self.word_shards.stop + len(self.word_shards)
        )

    def of_ngrams(self, words: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return the shard of each n-gram, given its last word and its pivot."""
        frequent, start_offsets, spreads = self._frequent
        salted, frequent_idx = search_sorted_hashes(frequent, pivots)
        shard_keys = pivots >> np.uint64(1)
        shard_keys[salted] = (
            start_offsets[frequent_idx] + words[salted] % spreads[frequent_idx]
        )
        return (shard_keys % np.uint64(self.shards)).view(np.int64)

    def of_contexts(self, contexts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return the shard of each context, given its pivot."""
        shards = ((pivots >> np.uint64(1)) % np.uint64(self.shards)).view(np.int64)
        salted, _ = search_sorted_hashes(self._frequent[0], pivots)
        shards[salted] = _hash_to_shard(contexts[salted], self.context_shards)
        return shards

    def of_words(self, words: np.ndarray) -> np.ndarray:
        """Return the shard of each word."""
        return _hash_to_shard(words, self.word_shards)

    @cached_property
    def _frequent(self) -> list[np.ndarray]:
        """The frequent pivots, their start offsets for round-robin shard assignment, and their shard counts."""
        return [
            np.array(values, np.uint64)
            for values in (self.frequent, sizes_to_offsets(self.spreads), self.spreads)
        ]


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored as shard files in ``folder``, totaling ``size`` bytes.

    ``tokens``, ``vocabulary`` and ``bigrams`` are the numbers of training tokens, distinct tokens and distinct bigrams.
    ``frequencies`` holds the counts of counts: for each order, the number of entries with count 1, 2, 3 and 4.
    """

    folder: str
    layout: ShardLayout
    size: int
    tokens: int
    vocabulary: int
    bigrams: int
    frequencies: Sequence[Sequence[int]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a trained model from ``folder``."""
        source = Folder(spark, folder)
        metadata = json.loads(source.read_text(_METADATA_FILE))
        return cls(
            **metadata
            | {"folder": source.address, "layout": ShardLayout(**metadata["layout"])}
        )

    def publish(self, spark: SparkSession) -> None:
        """Finalize the model folder by writing the metadata file that :meth:`load` reads."""
        Folder(spark, self.folder).publish_text(
            _METADATA_FILE, json.dumps(asdict(self)), f".{_METADATA_FILE}"
        )

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2, and 3 or more.

        The last three fall back to 0.5, 1 and 1.5 if there is too little data to estimate them.
        """
        freqs = np.array(self.frequencies[order - 1], float)
        counts = np.arange(1, 4)
        if freqs.all():
            estimate = (
                counts
                - (counts + 1)
                * freqs[0]
                / (freqs[0] + 2 * freqs[1])
                * freqs[1:]
                / freqs[:-1]
            )
            if (estimate > 0).all():
                return np.append(0, estimate)
        return np.append(0, counts / 2)


def shard_path(folder: str, shard: int) -> str:
    """Return the path of a shard file."""
    return f"{folder}/shard-{shard:08d}.arrow"


def by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard ID with the indices where it occurs, in ascending order."""
    sort_idx = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(shards[sort_idx]).tolist()
    for start, end in zip(offsets, offsets[1:]):
        yield int(shards[sort_idx[start]]), sort_idx[start:end]


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Serialize a matrix of hashes or counts into one compressed value, to reduce shuffled rows and bytes."""
    downcast = np.ascontiguousarray(matrix, np.min_scalar_type(matrix.max(initial=0)))
    header = np.array([downcast.itemsize, *downcast.shape], np.int64)
    return header.tobytes() + pa.compress(downcast.ravel(), "zstd", asbytes=True)


def unpack_matrix(packed: bytes) -> np.ndarray:
    """Deserialize the output of :func:`pack_matrix` into a matrix of unsigned 64-bit integers."""
    header = np.frombuffer(packed, np.int64, 3)
    content = pa.decompress(memoryview(packed)[header.nbytes :], header.prod(), "zstd")
    return (
        np.frombuffer(content, f"u{header[0]}")
        .reshape(header[1:])
        .astype(np.uint64, copy=False)
    )


def _hash_to_shard(hashes: np.ndarray, shards: range) -> np.ndarray:
    return shards.start + (hashes % np.uint64(len(shards))).view(np.int64)
