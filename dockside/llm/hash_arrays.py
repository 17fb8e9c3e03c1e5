"""Read-only files that map 64-bit hashes to a few counts, designed to be memory-mapped and searched in place.

The hashes are sorted. Their leading bits index a bucket directory and only the next 32 bits are stored, while the
counts are dictionary-encoded. An entry therefore takes about six bytes, and lookups of absent hashes have a false
positive rate of about two in a billion.
"""

import numpy as np
import pyarrow as pa

from dockside.llm import files
from dockside.llm.arrays import (
    chain,
    factorize,
    to_list_array,
    lower_bounds,
    sizes_to_offsets,
)

_BUCKET_BITS = 4


def write_hash_array(path: str, hashes: np.ndarray, counts: np.ndarray) -> int:
    """Write distinct ``hashes``, each with its column of ``counts``, and return the file size in bytes."""
    digests = np.zeros(len(hashes), np.uint64)
    for row in counts:
        digests = chain(digests, row.view(np.uint64))
    unique_indices, codes = factorize(digests)
    dictionary = np.hstack(
        [np.zeros((len(counts), 1), np.int64), counts[:, unique_indices]]
    )
    order = np.argsort(hashes)
    prefix_bits = max(1, len(hashes).bit_length() - _BUCKET_BITS)
    buckets, remainders = _split_hashes(hashes[order], prefix_bits)
    # Append a sentinel entry so that searching for a hash greater than all stored hashes stays in bounds.
    arrays = {
        "directory": sizes_to_offsets(
            np.bincount(buckets, minlength=1 << prefix_bits)
        ).astype(np.uint32),
        "remainders": np.append(remainders, np.uint32(0)),
        "codes": np.append(codes[order] + 1, 0).astype(
            np.min_scalar_type(len(unique_indices))
        ),
        "palette": dictionary.ravel(),
        "shape": np.array(dictionary.shape),
    }
    sink = pa.BufferOutputStream()
    batch = pa.record_batch(
        {
            name: to_list_array([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    size = sink.tell()
    files.publish(path, sink.getvalue())
    return size


class HashArray:
    """Reader for a hash array file. Its arrays are views of the memory map, so workers on a host share one copy."""

    def __init__(self, path: str):
        batch = pa.ipc.open_file(files.read_buffer(path)).get_batch(0)
        self._directory, self._remainders, self._codes, dictionary, shape = (
            c.values.to_numpy() for c in batch.columns
        )
        self._palette = dictionary.reshape(shape).T.copy()
        self._bits = (len(self._directory) - 1).bit_length() - 1

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return a column of counts for each hash, or zeros if the hash is absent."""
        buckets, remainders = _split_hashes(hashes, self._bits)
        starts, ends = (
            self._directory[buckets + offset].astype(np.int64) for offset in (0, 1)
        )
        positions = lower_bounds(self._remainders.take, starts, ends, remainders)
        found = (positions < ends) & (self._remainders[positions] == remainders)
        return self._palette.take(self._codes[positions] * found, axis=0).T


def _split_hashes(
    hashes: np.ndarray, prefix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> np.uint64(64 - prefix_bits)).view(np.int64), (
        hashes >> np.uint64(32 - prefix_bits)
    ).astype(np.uint32)
