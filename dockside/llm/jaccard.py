"""Similarity self-join of documents on the Jaccard similarity of their word n-grams, with Bayesian candidate pruning.

Candidate pairs are texts that share a MinHash LSH band. Their signatures are compared incrementally, and a pair is
pruned as soon as the posterior probability that it reaches the threshold falls below a tolerance. The remaining pairs
are verified on their exact shingle sets (BayesLSH-Lite in Satuluri and Parthasarathy, "Bayesian Locality Sensitive
Hashing for Fast Similarity Search", 2012).

Exact duplicates are collapsed first. Buckets that are still large are split into blocks, and each pair of blocks forms
a *tile* that one task processes. Pairs are only enumerated within a task, which emits one row per text.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.llm.arrays import (
    chain,
    flatten_list_array,
    to_list_array,
    mix_hash,
    sizes_to_offsets,
    offsets_to_group_ids,
    chunk_slices,
    concat_ranges,
    run_offsets,
)
from dockside.llm.frames import (
    DOCUMENT_COLUMNS,
    add_batch_columns,
    apply_preserving_columns,
    column_to_strings,
    iter_grouped_blocks,
)
from dockside.llm.tokens import Tokens, hash_ngrams, spaced
from dockside.operators.components import label_components, local_connected_components
from dockside.operators.skew import lookup
from dockside.session import SizeThreshold, materialize_as_parquet

TEXTS_PER_BLOCK = SizeThreshold("spark.dockside.llm.textsPerBlock", 192)

_SHINGLES_PER_BLOCK = 500_000
_PAIR_BATCH_SIZE = 50_000
_BITMAP_CHUNK_BITS = 512
_SIGNATURE_VALUE_BYTES = 2

# Within a tile, _OWN texts are compared with each other, and _LEFT texts are compared with _RIGHT texts.
_OWN, _LEFT, _RIGHT = range(3)


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    A signature has ``bands * band_size`` values, compared ``step`` at a time. With the defaults, the false negative
    rate is about four in a million for pairs exactly at the threshold, and negligible at a similarity of 0.85.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    step: int = 32
    tolerance: float = 1e-7

    @property
    def values(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_size

    def posterior(self, matches: int, compared: int) -> float:
        """Return P(similarity >= threshold) under a uniform prior: a beta tail, computed as a binomial sum."""
        trials, p = compared + 1, self.threshold
        return sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(matches + 1)
        )

    def schedule(self) -> list[tuple[slice, int]]:
        """Return, for each step, the signature slice to compare and the cumulative matches needed to avoid pruning."""
        steps = [
            slice(start, min(start + self.step, self.values))
            for start in range(0, self.values, self.step)
        ]
        return [
            (
                step,
                sum(
                    self.posterior(m, step.stop) < self.tolerance
                    for m in range(step.stop)
                ),
            )
            for step in steps
        ]


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``is_duplicate`` for each input row.

    ``n_links`` counts the other rows linked to this row, including exact duplicates. A cluster is a connected component
    of the link graph. Its ``class_id`` is its smallest ``doc_id``, and its other documents are marked as duplicates.

    Text is lowercased and split on whitespace. A text shorter than one shingle forms a single shingle, and null or
    blank texts have no links. Repeated rows count as exact duplicates and get identical results. A null ``doc_id``
    sorts last. Other columns are ignored.
    """
    return _assign_clusters(docs, config).drop("row")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per :func:`cluster_near_duplicates` cluster, that with the smallest ``doc_id``, with all columns."""

    def deduplicate(df: DataFrame) -> DataFrame:
        canonical_keys = (
            _assign_clusters(df, config).where(~F.col("is_duplicate")).select("row")
        )
        canonical_df = df.withColumn("row", _row_key()).join(
            canonical_keys.hint("shuffle_hash"), "row", "left_semi"
        )
        return canonical_df.dropDuplicates(["row"])

    return apply_preserving_columns(docs, DOCUMENT_COLUMNS, deduplicate)


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return similar pairs of distinct texts as ``doc_a``, ``doc_b`` and ``jaccard``.

    Each text is identified by its smallest ``doc_id``. Unlike :func:`cluster_near_duplicates`, the output grows
    quadratically with the size of a group of near-duplicates.
    """

    def emit_verified_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in iter_grouped_blocks(batches, "tile", "text"):
            a, b, jaccard = _verify_pairs(tiles, config)
            yield pa.record_batch(
                {
                    "a": tiles["doc_id"].take(a),
                    "b": tiles["doc_id"].take(b),
                    "jaccard": jaccard,
                }
            )

    candidates = _generate_candidates(
        docs, _distinct_texts(_compute_sketches(docs, config)), config
    )
    pairs = candidates.mapInArrow(
        emit_verified_pairs, "a bigint, b bigint, jaccard double"
    )
    larger_id = F.when(
        F.col("a").isNotNull() & F.col("b").isNotNull(), F.greatest("a", "b")
    )
    return pairs.select(
        F.least("a", "b").alias("doc_a"), larger_id.alias("doc_b"), "jaccard"
    )


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def summarize_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each linked text's number of linked rows in these tiles and the root of its local component."""
        for tiles in iter_grouped_blocks(batches, "tile", "text"):
            a, b, _ = _verify_pairs(tiles, config)
            nodes = tiles["node"].to_numpy()
            copies = tiles["copies"].to_numpy()
            links = np.zeros(len(tiles), np.int64)
            np.add.at(links, np.concatenate([a, b]), copies[np.concatenate([b, a])])
            roots = nodes[local_connected_components(len(tiles), a, b)]
            yield pa.record_batch(
                {"node": nodes, "root": roots, "links": links}
            ).filter(links > 0)

    sketches = materialize_as_parquet(_compute_sketches(docs, config))
    texts = _distinct_texts(sketches)
    candidates = _generate_candidates(docs, texts, config)
    star_edges = materialize_as_parquet(
        candidates.mapInArrow(summarize_links, "node bigint, root bigint, links bigint")
    )
    degrees = star_edges.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    linked_texts = texts.join(degrees.hint("shuffle_hash"), "node", "left").withColumn(
        "n_links", n_links
    )
    linked_texts = linked_texts.where("n_links > 0").select(
        "node", "digest", "first", "copies", "n_links"
    )
    members = materialize_as_parquet(
        label_components(linked_texts, "node", star_edges.select("node", "root"))
    )
    clusters = members.groupBy("component").agg(
        F.min("first").alias("head"), F.sum("copies").alias("class_size")
    )
    clusters_by_digest = lookup(members, clusters, ["component"]).select(
        "digest", "head", "class_size", "n_links"
    )
    return lookup(
        sketches.select("doc_id", "row", "digest"),
        clusters_by_digest,
        ["digest"],
        "left",
    ).select(
        "doc_id",
        F.coalesce("head.doc_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("head.row") != F.col("row"), F.lit(False)).alias(
            "is_duplicate"
        ),
        "row",
    )


def _row_key() -> Column:
    """Build a join key that identifies a row even if its ``doc_id`` is null or shared with a different text."""
    return F.struct(
        F.xxhash64(F.col("doc_id").cast("long")).alias("id"),
        F.xxhash64("text").alias("text"),
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's token ``digest``, ``shingles`` count and MinHash ``signature``."""
    multipliers = mix_hash(np.arange(config.values)).astype(np.uint32) | np.uint32(1)

    def sketch_block(block: pa.RecordBatch) -> tuple:
        tokens = Tokens(column_to_strings(block), spaced)
        digests = [
            blake2b(hashes, digest_size=16).digest()
            for hashes in np.split(tokens.hashes, tokens.offsets[1:-1])
        ]
        shingles, offsets = hash_ngrams(tokens.hashes, tokens.offsets, config.words)
        shingles, nonempty = shingles.astype(np.uint32), np.flatnonzero(
            np.diff(offsets)
        )
        signatures = np.zeros((len(block), config.values), np.uint16)
        signatures[nonempty] = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, offsets[nonempty])
                for multiplier in multipliers
            ]
        ).T
        return (
            digests,
            np.diff(offsets),
            [signature.tobytes() for signature in signatures],
        )

    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), _row_key().alias("row"), "text"
    )
    return add_batch_columns(
        keyed_docs, "digest binary, shingles bigint, signature binary", sketch_block
    ).drop("text")


def _distinct_texts(sketches: DataFrame) -> DataFrame:
    """Deduplicate non-blank texts, giving each a ``node`` ID, its ``first`` row and its number of ``copies``."""
    first_row = F.min(
        F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    ).alias("first")
    sketch_cols = [
        F.first(column).alias(column) for column in ("shingles", "signature")
    ]
    texts = (
        sketches.where("shingles > 0")
        .groupBy("digest")
        .agg(first_row, F.count("*").alias("copies"), *sketch_cols)
    )
    return materialize_as_parquet(
        texts.withColumn("node", F.monotonically_increasing_id())
    )


def _generate_candidates(
    docs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the texts of unpruned pairs, sorted by tile, with ``partners`` as offsets to later rows in the tile."""
    tile_assignments = (
        _assign_tiles(texts, config)
        .repartition("tile")
        .sortWithinPartitions("tile", "side", "node")
    )
    passthrough_cols = ["tile", "side", "node", "copies", "doc_id", "row"]
    schema = tile_assignments.select(
        *passthrough_cols, F.lit(None).cast("array<int>").alias("partners")
    ).schema
    schedule = config.schedule()

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in iter_grouped_blocks(batches, "tile", "signature"):
            a, b = np.concatenate(list(_prune_pairs(tiles, config, schedule)), axis=1)
            paired_rows = np.union1d(a, b)
            a = np.searchsorted(paired_rows, a)
            b = np.searchsorted(paired_rows, b)
            partners = to_list_array(
                sizes_to_offsets(np.bincount(a, minlength=len(paired_rows))),
                (b - a).astype(np.int32),
            )
            yield tiles.select(passthrough_cols).take(paired_rows).append_column(
                "partners", partners
            )

    candidates = materialize_as_parquet(tile_assignments.mapInArrow(prune, schema))
    with_text = (
        docs.select(_row_key().alias("row"), "text")
        .join(candidates.hint("shuffle_hash"), "row")
        .drop("row")
    )
    return (
        with_text.dropDuplicates(["tile", "node"])
        .repartition("tile")
        .sortWithinPartitions("tile", "side", "node")
    )


def _assign_tiles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per text and assigned tile. Signatures are shuffled only to buckets with more than one text."""
    band_bytes = config.band_size * _SIGNATURE_VALUE_BYTES
    bucket_keys = [
        F.xxhash64(F.lit(n), F.substring("signature", n * band_bytes + 1, band_bytes))
        for n in range(config.bands)
    ]
    members = texts.select(
        "node", "shingles", F.posexplode(F.array(*bucket_keys)).alias("band", "bucket")
    )
    load_factor = F.greatest(
        F.count("*") / TEXTS_PER_BLOCK.of(texts),
        F.sum("shingles") / _SHINGLES_PER_BLOCK,
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.ceil(load_factor).alias("blocks")
    )
    collisions = lookup(
        members.drop("shingles"), buckets.where("size > 1").drop("size"), ["bucket"]
    )
    with_signatures = texts.select(
        "node", "copies", "first.doc_id", "first.row", "signature"
    ).join(collisions.hint("merge"), "node")
    own_block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other_block = F.col("other")
    return (
        with_signatures.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket",
                F.least(own_block, other_block),
                F.greatest(own_block, other_block),
            ),
        )
        .withColumn(
            "side",
            F.when(own_block < other_block, _LEFT)
            .when(own_block > other_block, _RIGHT)
            .otherwise(_OWN),
        )
        .drop("bucket", "blocks", "other")
    )


def _prune_pairs(
    tiles: pa.RecordBatch, config: SimilarityConfig, schedule: Sequence
) -> Iterator[np.ndarray]:
    """Yield the row index pairs that remain after pruning.

    Near-duplicates collide in most bands, so each pair is evaluated only in its first matching band and is dropped
    from the others before any signature values are compared.
    """
    signatures = np.frombuffer(
        b"".join(tiles["signature"].to_pylist()), np.uint16
    ).reshape(len(tiles), -1)
    band_keys = reduce(
        chain,
        signatures.reshape(len(tiles), config.bands, -1).T.astype(np.uint64, order="C"),
    )
    sides = tiles["side"].to_numpy()
    bands = tiles["band"].to_numpy()
    rows = np.arange(len(tiles))
    offsets = run_offsets(tiles["tile"].to_numpy())
    tile_ids = offsets_to_group_ids(offsets)
    tile_ends = offsets[1:][tile_ids]
    right_starts = (
        tile_ends
        - np.bincount(tile_ids[sides == _RIGHT], minlength=len(offsets))[tile_ids]
    )
    partner_starts = np.choose(sides, [rows + 1, right_starts, tile_ends])
    partner_counts = tile_ends - partner_starts
    for chunk in chunk_slices(partner_counts, _PAIR_BATCH_SIZE):
        a = np.repeat(rows[chunk], partner_counts[chunk])
        b = concat_ranges(partner_starts[chunk], partner_counts[chunk])
        for band, keys in enumerate(band_keys[: bands[chunk].max()]):
            no_earlier_collision = (keys[a] != keys[b]) | (bands <= band)[a]
            a = a[no_earlier_collision]
            b = b[no_earlier_collision]
        matches = np.zeros(len(a), np.int64)
        for signature_slice, min_matches in schedule:
            matches += np.count_nonzero(
                signatures[a, signature_slice] == signatures[b, signature_slice], axis=1
            )
            is_candidate = matches >= min_matches
            a = a[is_candidate]
            b = b[is_candidate]
            matches = matches[is_candidate]
        yield np.stack([a, b])


def _verify_pairs(
    tiles: pa.RecordBatch, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and exact Jaccard similarity of the candidate pairs that meet the threshold."""
    shingle_sets = []
    texts = column_to_strings(tiles)
    for chunk in chunk_slices(
        np.array([len(text) for text in texts]), _SHINGLES_PER_BLOCK
    ):
        tokens = Tokens(texts[chunk], spaced)
        shingles, offsets = hash_ngrams(tokens.hashes, tokens.offsets, config.words)
        sorted_shingles = map(np.sort, np.split(shingles, offsets[1:-1]))
        shingle_sets += [values[run_offsets(values)[:-1]] for values in sorted_shingles]
    sizes = np.array([len(values) for values in shingle_sets])
    offsets, partner_deltas = flatten_list_array(tiles["partners"])
    a = offsets_to_group_ids(offsets)
    b = a + partner_deltas
    intersections = _intersection_sizes(shingle_sets, a, b)
    jaccard = intersections / (sizes[a] + sizes[b] - intersections)
    is_similar = jaccard >= config.threshold
    return a[is_similar], b[is_similar], jaccard[is_similar]


def _intersection_sizes(
    shingle_sets: Sequence[np.ndarray], a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size using bitmaps with one bit per shingle that occurs in multiple sets."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    set_ids = offsets_to_group_ids(
        sizes_to_offsets([len(values) for values in shingle_sets])
    )[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    offsets = sizes_to_offsets(doc_freqs[doc_freqs > 1])
    bit_positions = offsets_to_group_ids(offsets) % _BITMAP_CHUNK_BITS
    intersections = np.zeros(len(a), np.int64)
    for start, end in pairwise([*offsets[:-1:_BITMAP_CHUNK_BITS], offsets[-1]]):
        bitmaps = np.zeros((len(shingle_sets), _BITMAP_CHUNK_BITS), bool)
        bitmaps[set_ids[start:end], bit_positions[start:end]] = True
        for packed_bits in np.packbits(bitmaps, axis=1).view(np.uint64).T:
            intersections += np.bitwise_count(packed_bits[a] & packed_bits[b])
    return intersections
