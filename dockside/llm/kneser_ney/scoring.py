"""Score texts against the memory-mapped shards of a model.

Each block of texts deduplicates its hashes and makes one batched lookup per shard. If the whole model fits in a
machine's page cache, every worker maps all shards and no shuffle is needed. Otherwise lookup requests are shuffled to
the task that maps the shard, and the responses are shuffled back. Both strategies give identical results.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockside.llm import files
from dockside.llm.arrays import factorize, sizes_to_offsets
from dockside.llm.frames import iter_blocks, column_to_bytes, apply_with_passthrough
from dockside.llm.hash_arrays import HashArray
from dockside.llm.kneser_ney.model import (
    COUNTS_PER_ENTRY,
    ShardLayout,
    NgramModel,
    by_shard,
    entry_hashes,
    pack_matrix,
    shard_path,
    unpack_matrix,
    token_windows,
)
from dockside.session import SizeThreshold, materialize_as_parquet, transient_table

MAX_MAPPED_BYTES = SizeThreshold("spark.dockside.llm.mappedBytes", 8 << 30)

_BLOCK_SIZE = 1 << 22
_RESULT_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"


def score_texts(docs: DataFrame, model: NgramModel, waves: int = 8) -> DataFrame:
    """Replace ``text`` with its ``score`` (the log10 probability of the full text) and its ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, a baseline from a unigram model
    with add-0.5 smoothing. All out-of-vocabulary words share one extra vocabulary entry. A null text is treated as
    empty, so only its end token is scored.

    A model larger than ``spark.dockside.llm.mappedBytes``, or on a file system that is not mounted, is queried through
    a shuffle. The texts are then scored in ``waves`` passes, each of which rescans the input for its own hash bucket.
    More waves need less scratch space.
    """
    use_map_side = files.is_local_file(
        model.folder
    ) and model.size <= MAX_MAPPED_BYTES.of(docs)

    def add_scores(df: DataFrame) -> DataFrame:
        schema = StructType(
            df.drop("text").schema.toNullable().fields
            + StructType.fromDDL(_RESULT_SCHEMA).fields
        )
        if use_map_side:
            return _score_map_side(df, model, schema)
        wave_dfs = (
            df.where(F.pmod(F.xxhash64("text"), F.lit(waves)) == wave)
            for wave in range(waves)
        )
        return reduce(
            DataFrame.union,
            (_score_by_shuffle(wave_df, model, schema) for wave_df in wave_dfs),
        )

    return apply_with_passthrough(docs, ["text"], add_scores)


class _EntryLookups:
    """The distinct entries needed to score a block: words, then the contexts and n-grams of each order."""

    def __init__(self, block: pa.RecordBatch, layout: ShardLayout):
        chunks = [
            token_windows(column_to_bytes(chunk), layout.order)
            for chunk in iter_blocks([block])
        ]
        windows = np.hstack([chunk_windows for chunk_windows, _ in chunks])
        self.offsets = sizes_to_offsets(
            np.concatenate([np.diff(offsets) for _, offsets in chunks])
        )
        words, pivots = windows[:2]
        self.codes, hashes, shards = [], [], []

        def add_lookups(
            entries: np.ndarray, get_shards: Callable[[np.ndarray], np.ndarray]
        ) -> None:
            unique_idx, codes = factorize(entries)
            self.codes.append(codes)
            hashes.append(entries[unique_idx])
            shards.append(get_shards(unique_idx))

        add_lookups(words, lambda idx: layout.of_words(words[idx]))
        for contexts, ngrams in entry_hashes(windows):
            add_lookups(
                contexts, lambda idx: layout.of_contexts(contexts[idx], pivots[idx])
            )
            add_lookups(ngrams, lambda idx: layout.of_ngrams(words[idx], pivots[idx]))
        self.kinds = sizes_to_offsets([len(kind_hashes) for kind_hashes in hashes])
        self.hashes = np.concatenate(hashes)
        self.by_shard = list(by_shard(np.concatenate(shards)))

    def answered(
        self, lookup_fn: Callable[[int, np.ndarray], np.ndarray]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, per entry type, the counts from ``lookup_fn(shard, hashes)`` and each token's column index."""
        counts = np.empty((len(self.hashes), COUNTS_PER_ENTRY))
        count_idx = np.empty(len(self.hashes), np.int32)
        start = 0
        for shard, indices in self.by_shard:
            counts[start : start + len(indices)] = lookup_fn(
                shard, self.hashes[indices]
            ).T
            count_idx[indices] = np.arange(start, start + len(indices))
            start += len(indices)
        idx_by_kind = np.split(count_idx, self.kinds[1:-1])
        return [
            (counts.take(idx, axis=0).T, codes)
            for idx, codes in zip(idx_by_kind, self.codes)
        ]


def _score_block(
    block: pa.RecordBatch, model: NgramModel, lookup_fn: Callable, names: Sequence[str]
) -> pa.RecordBatch:
    lookups = _EntryLookups(block, model.layout)
    (words, word_idx), *higher_orders = lookups.answered(lookup_fn)
    probs = _unigram_probability(words[0], model)[word_idx]
    for order, ((contexts, context_idx), (ngrams, ngram_idx)) in enumerate(
        zip(higher_orders[::2], higher_orders[1::2]), 2
    ):
        discounts = model.discounts(order)
        is_unseen = contexts[0] == 0
        total = contexts[0] + is_unseen
        backoff_mass = sum(map(np.multiply, discounts[1:], contexts[1:])) + is_unseen
        probs = (
            _apply_discounts(ngrams[0], discounts)[ngram_idx]
            + backoff_mass[context_idx] * probs
        ) / total[context_idx]
    base_log_probs = np.log10(
        (words[1] + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
    )
    per_token = (
        (words[1] > 0).astype(np.int64)[word_idx],
        base_log_probs[word_idx],
        np.log10(probs),
    )
    n_known, base_score, score = (
        np.add.reduceat(values, lookups.offsets[:-1]) for values in per_token
    )
    n_tokens = np.diff(lookups.offsets)
    results = (n_tokens, n_known, base_score, score, 10 ** (-score / n_tokens))
    return pa.record_batch(
        [*block.drop_columns("text").columns, *map(pa.array, results)], names
    )


def _unigram_probability(
    continuation_counts: np.ndarray, model: NgramModel
) -> np.ndarray:
    """Return unigram probabilities, spreading the discounted mass evenly over the vocabulary and the unknown word."""
    if not model.bigrams:
        return np.ones(len(continuation_counts))
    discounts, (n1, n2, *_) = model.discounts(1), model.frequencies[0]
    backoff_mass = discounts[1:] @ [n1, n2, model.vocabulary - n1 - n2]
    return (
        _apply_discounts(continuation_counts, discounts)
        + backoff_mass / (model.vocabulary + 1)
    ) / model.bigrams


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts.take(counts.astype(np.int64), mode="clip")


def _score_map_side(df: DataFrame, model: NgramModel, schema: StructType) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_cache = {}

        def lookup_counts(shard: int, hashes: np.ndarray) -> np.ndarray:
            if shard not in shard_cache:
                shard_cache[shard] = HashArray(shard_path(model.folder, shard))
            return shard_cache[shard].lookup(hashes)

        for block in iter_blocks(batches, _BLOCK_SIZE):
            yield _score_block(block, model, lookup_counts, schema.names)

    return df.mapInArrow(score_partition, schema)


def _score_by_shuffle(
    df: DataFrame, model: NgramModel, schema: StructType
) -> DataFrame:
    """Score texts by shuffling lookup requests to the shards and cogrouping the responses with their blocks.

    Blocks are serialized and materialized first, so each one yields the same lookups when its responses are joined.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _BLOCK_SIZE):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write_batch(block)
            yield pa.record_batch({"sealed": [sink.getvalue().to_pybytes()]})

    def deserialize_block(serialized: pa.BinaryScalar) -> pa.RecordBatch:
        return pa.ipc.open_stream(serialized.as_py()).read_next_batch()

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, serialized in zip(
                batch["block"].to_pylist(), batch["sealed"]
            ):
                lookups = _EntryLookups(deserialize_block(serialized), model.layout)
                parcels = [
                    pack_matrix(lookups.hashes[None, indices])
                    for _, indices in lookups.by_shard
                ]
                shards = [shard for shard, _ in lookups.by_shard]
                yield pa.record_batch(
                    {
                        "block": [block_id] * len(shards),
                        "shard": shards,
                        "parcel": parcels,
                    }
                )

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = hash_array = None
        for batch in iter_blocks(batches, _BLOCK_SIZE, "parcel"):
            responses = []
            for shard, parcel in zip(
                batch["shard"].to_pylist(), batch["parcel"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    hash_array = HashArray(shard_path(model.folder, shard))
                responses.append(
                    pack_matrix(hash_array.lookup(unpack_matrix(parcel)[0]))
                )
            yield batch.drop_columns("parcel").append_column(
                "parcel", pa.array(responses)
            )

    def score_group(block: pa.Table, responses: pa.Table) -> pa.Table:
        parcels = dict(
            zip(responses["shard"].to_pylist(), responses["parcel"].to_pylist())
        )
        return pa.table(
            _score_block(
                deserialize_block(block["sealed"][0]),
                model,
                lambda shard, _: unpack_matrix(parcels[shard]),
                schema.names,
            )
        )

    message_schema = "block bigint, shard bigint, parcel binary"
    serialized_df = df.mapInArrow(serialize_blocks, "sealed binary").withColumn(
        "block", F.monotonically_increasing_id()
    )
    with transient_table(serialized_df) as blocks_df:
        requests_df = (
            blocks_df.mapInArrow(build_requests, message_schema)
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
        )
        responses_df = requests_df.mapInArrow(serve_requests, message_schema)
        return materialize_as_parquet(
            blocks_df.groupBy("block")
            .cogroup(responses_df.groupBy("block"))
            .applyInArrow(score_group, schema)
        )
