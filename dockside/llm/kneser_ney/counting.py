"""Count the n-grams of a corpus and write them as a sharded model.

Map tasks count the n-grams in each block of text and emit one *parcel* (a compressed matrix of partial counts) per
shard. Each shard's task sums its parcels, derives all lower orders, and writes the shard file. Only entries that must
be aggregated across shards are shuffled again: words, and the contexts of frequent pivots.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.llm.arrays import factorize
from dockside.llm.frames import iter_blocks, column_to_bytes
from dockside.llm.hash_arrays import write_hash_array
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
from dockside.session import (
    SizeThreshold,
    create_scratch_folder,
    materialize_as_parquet,
)
from dockside.sources.folder import Folder

TOKENS_PER_SHARD = SizeThreshold("spark.dockside.llm.tokensPerShard", 1_000_000)

_BLOCK_SIZE = 1 << 21
_PIVOTS_PER_SHARD = 4
_SAMPLES_PER_PIVOT = 50
_TOTAL_KEYS = ("size", "tokens", "vocabulary", "bigrams")
_SHARD_RESULT_SCHEMA = "shard bigint, parcel binary, summary map<string, bigint>"


def train_model(
    docs: DataFrame, order: int = 3, folder: str | None = None, waves: int = 3
) -> NgramModel:
    """Train an n-gram model on the full ``text`` of every row and write it to ``folder``, which must not exist.

    If no folder is given, the model is stored until the application ends. Shards are built in up to ``waves`` passes.
    Each pass rescans the texts but shuffles only its own shards' n-grams, so more waves need less scratch space.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Null texts are treated as
    empty and rows are not deduplicated. An empty input yields a model that assigns probability 1 to every token.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = docs.sparkSession
    target = Folder(spark, folder or f"{create_scratch_folder(spark)}/model")
    if target.exists(""):
        raise FileExistsError(target.path)
    texts = docs.select("text")
    layout = _plan_layout(texts, order)
    waves = min(waves, math.ceil(layout.shards / spark.sparkContext.defaultParallelism))
    wave_dfs = []
    for shards in (range(wave, layout.shards, waves) for wave in range(waves)):
        parcels = texts.mapInArrow(
            partial(_count_blocks, layout, shards), "shard bigint, parcel binary"
        )
        wave_dfs.append(
            _map_shards(
                parcels, shards, partial(_build_ngram_shard, layout, target.address)
            )
        )
    counts_df = reduce(DataFrame.union, wave_dfs)
    cross_shard_df = counts_df.where("parcel IS NOT NULL").select("shard", "parcel")
    shards = range(layout.shards, layout.context_shards.stop)
    sums_df = _map_shards(
        cross_shard_df, shards, partial(_build_sum_shard, layout, target.address)
    )
    totals = dict(
        counts_df.union(sums_df)
        .select(F.explode("summary"))
        .groupBy("key")
        .sum("value")
        .collect()
    )
    frequencies = [
        [totals[f"{n}-grams with count {count}"] for count in range(1, 5)]
        for n in range(1, order + 1)
    ]
    model = NgramModel(
        target.address, layout, *(totals[name] for name in _TOTAL_KEYS), frequencies
    )
    model.publish(spark)
    return model


def _plan_layout(texts: DataFrame, order: int) -> ShardLayout:
    """Plan the shard layout from a random sample of tokens. The layout affects load balance, never probabilities.

    A pivot is frequent if it would fill a quarter of a shard, so at most four per shard are collected to the driver.
    """
    tokens_per_shard = TOKENS_PER_SHARD.of(texts)
    rate = min(1.0, _SAMPLES_PER_PIVOT * _PIVOTS_PER_SHARD / tokens_per_shard)

    def sample_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for block in iter_blocks(batches):
            pivots = token_windows(column_to_bytes(block), 2)[0][1]
            yield pa.record_batch(
                {"pivot": pivots[rng.random(len(pivots)) < rate].view(np.int64)}
            )

    sample_df = materialize_as_parquet(texts.mapInArrow(sample_pivots, "pivot bigint"))
    num_shards = max(1, math.ceil(sample_df.count() / rate / tokens_per_shard))
    spread = F.least(
        F.ceil(F.count("*") * _PIVOTS_PER_SHARD / rate / tokens_per_shard),
        F.lit(num_shards),
    )
    frequent = (
        sample_df.groupBy("pivot")
        .agg(spread.alias("spread"))
        .where("spread > 1")
        .toArrow()
    )
    pivots = frequent["pivot"].to_numpy().view(np.uint64)
    return ShardLayout(
        order,
        num_shards,
        np.sort(pivots).tolist(),
        frequent["spread"].take(np.argsort(pivots)).to_pylist(),
    )


def _count_blocks(
    layout: ShardLayout, wave: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield parcels of distinct token windows for the shards in ``wave``, with their counts in the last row."""
    for block in iter_blocks(batches, _BLOCK_SIZE):
        wave_windows = []
        for chunk in iter_blocks([block]):
            windows, _ = token_windows(column_to_bytes(chunk), layout.order)
            wave_windows.append(
                windows.compress(
                    layout.of_ngrams(*windows[:2]) % wave.step == wave.start, axis=1
                )
            )
        windows = np.hstack(wave_windows)
        *_, (_, highest_order_hashes) = entry_hashes(windows)
        unique_idx, codes = factorize(highest_order_hashes)
        window_counts = np.vstack(
            [windows[:, unique_idx], np.bincount(codes).astype(np.uint64)]
        )
        parcels = _pack_by_shard(window_counts, layout.of_ngrams(*window_counts[:2]))
        yield pa.RecordBatch.from_pylist(
            parcels, pa.schema({"shard": pa.int64(), "parcel": pa.binary()})
        )


def _map_shards(parcels: DataFrame, shards: range, build_fn: Callable) -> DataFrame:
    """Run ``build_fn`` in one task per shard, including shards with no parcels, and materialize the results."""
    schema = pa.schema(
        {
            "shard": pa.int64(),
            "parcel": pa.binary(),
            "summary": pa.map_(pa.string(), pa.int64()),
        }
    )

    def build_shard(group: pa.Table) -> pa.Table:
        matrices = (
            unpack_matrix(parcel.as_py())
            for parcel in group["parcel"]
            if parcel.is_valid
        )
        output_parcels, summary = build_fn(group["shard"][0].as_py(), matrices)
        return pa.Table.from_pylist(
            [*output_parcels, {"summary": list(summary.items())}], schema
        )

    all_shards_df = parcels.sparkSession.range(
        shards.start, shards.stop, shards.step, 1
    ).toDF("shard")
    partition_id = ((F.col("shard") - shards.start) / shards.step).cast("int")
    keyed_df = parcels.unionByName(all_shards_df, allowMissingColumns=True).withColumn(
        "task", partition_id
    )
    return materialize_as_parquet(
        keyed_df.repartitionById(len(shards), "task")
        .groupBy("task")
        .applyInArrow(build_shard, _SHARD_RESULT_SCHEMA)
    )


def _build_ngram_shard(
    layout: ShardLayout, folder: str, shard: int, parcels: Iterable[np.ndarray]
) -> tuple[list, dict]:
    records = np.hstack([np.zeros((layout.order + 1, 0), np.uint64), *parcels])
    windows = records[:-1]
    raw_counts = records[-1].view(np.int64)
    indices = np.arange(len(raw_counts))
    weights = raw_counts
    entries, output_parcels, summary = [], [], {}
    for order, (contexts, ngrams) in reversed(
        list(enumerate(entry_hashes(windows), 2))
    ):
        # Deduplicate to one record per n-gram, so the next lower order counts distinct predecessors.
        unique_idx, codes = factorize(ngrams[indices])
        indices, counts, weights = indices[unique_idx], _sums(codes, weights), None
        entries.append(_stack_entries(ngrams[indices], counts))
        summary |= _counts_of_counts(order, counts)
        unique_idx, codes = factorize(contexts[indices])
        sums = (
            _sums(codes, values)
            for values in (counts, counts == 1, counts == 2, counts > 2)
        )
        totals = _stack_entries(contexts[indices[unique_idx]], *sums)
        target_shards = layout.of_contexts(totals[0], windows[1, indices[unique_idx]])
        entries.append(totals[:, target_shards == shard])
        output_parcels += _pack_by_shard(
            totals[:, target_shards != shard], target_shards[target_shards != shard]
        )
    unique_idx, codes = factorize(windows[0])
    word_entries = _stack_entries(
        windows[0, unique_idx], _sums(codes[indices], None), _sums(codes, raw_counts)
    )
    output_parcels += _pack_by_shard(word_entries, layout.of_words(word_entries[0]))
    entries = np.hstack(entries)
    return output_parcels, summary | _write(folder, shard, entries)


def _build_sum_shard(
    layout: ShardLayout, folder: str, shard: int, parcels: Iterable[np.ndarray]
) -> tuple[list, dict]:
    partials = np.hstack([np.zeros((1 + COUNTS_PER_ENTRY, 0), np.uint64), *parcels])
    unique_idx, codes = factorize(partials[0])
    sums = [_sums(codes, counts.view(np.int64)) for counts in partials[1:]]
    summary = _write(folder, shard, _stack_entries(partials[0, unique_idx], *sums))
    if shard in layout.word_shards:
        continuation_counts, raw_counts = sums[:2]
        summary |= {
            "tokens": raw_counts.sum(),
            "vocabulary": len(raw_counts),
            "bigrams": continuation_counts.sum(),
        }
        summary |= _counts_of_counts(1, continuation_counts)
    return [], summary


def _stack_entries(hashes: np.ndarray, *counts: np.ndarray) -> np.ndarray:
    """Build a matrix with one column per entry: its hash followed by its counts, padded with zeros."""
    entries = np.zeros((1 + COUNTS_PER_ENTRY, len(hashes)), np.uint64)
    for row, values in enumerate([hashes, *counts]):
        entries[row] = values
    return entries


def _sums(codes: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
    return np.bincount(codes, weights).astype(np.int64)


def _counts_of_counts(order: int, counts: np.ndarray) -> dict[str, int]:
    return {
        f"{order}-grams with count {count}": np.count_nonzero(counts == count)
        for count in range(1, 5)
    }


def _pack_by_shard(matrix: np.ndarray, shards: np.ndarray) -> list[dict]:
    return [
        {"shard": shard, "parcel": pack_matrix(matrix.take(columns, axis=1))}
        for shard, columns in by_shard(shards)
    ]


def _write(folder: str, shard: int, entries: np.ndarray) -> dict[str, int]:
    return {
        "size": write_hash_array(
            shard_path(folder, shard), entries[0], entries[1:].view(np.int64)
        )
    }
