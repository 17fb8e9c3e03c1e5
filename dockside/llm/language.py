"""Language identification with hyperdimensional profiles.

Each letter is assigned a random vector of +1 and -1. An n-gram's vector is the elementwise product of its letter
vectors, each rotated by its position (binding). A text's profile is the sum of its n-gram vectors (bundling), and a
language's prototype is the sum of its text profiles
(Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016).
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.llm.arrays import factorize, mix_hash, sizes_to_offsets, concat_ranges
from dockside.llm.frames import add_batch_columns, iter_blocks, column_to_strings
from dockside.llm.tokens import GAP, WORD, code_points, classify_characters

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_TEXT_BATCH_SIZE = 48
_NGRAM_BATCH_SIZE = 512
_TRAINING_BLOCK_SIZE = 1 << 21
_CODE_POINT_BASE = np.uint64(0x110001)


@dataclass(frozen=True)
class VectorSpace:
    """A vector space with ``dimensions`` dimensions (a multiple of 64) over n-grams of ``letters`` characters."""

    dimensions: int = 1024
    letters: int = 3

    def __post_init__(self):
        if self.dimensions <= 0 or self.dimensions % 64 or self.letters < 1:
            raise ValueError(
                "dimensions must be a positive multiple of 64, and letters at least 1"
            )

    def profiles(self, texts: Sequence[str], pooled: bool = False) -> np.ndarray:
        """Return one profile vector per text, or a single profile for all texts if ``pooled``.

        Each distinct n-gram is encoded once and weighted by its count.
        """
        chars, starts, text_idx = self._windows(texts)
        num_profiles, text_idx = (
            (1, np.zeros_like(text_idx)) if pooled else (len(texts), text_idx)
        )
        keys = np.zeros(len(chars) - self.letters + 1, np.uint64)
        for position in range(self.letters):
            keys *= _CODE_POINT_BASE
            keys += chars[position : len(keys) + position]
        unique_idx, ngram_codes = factorize(keys[starts])
        sign_bits = self._bound(
            chars[starts[unique_idx, None] + np.arange(self.letters)]
        )
        flat_idx = ngram_codes.astype(np.int64) * num_profiles + text_idx
        counts = np.bincount(
            flat_idx, minlength=len(unique_idx) * num_profiles
        ).reshape(-1, num_profiles)
        negatives = np.zeros((num_profiles, self.dimensions))
        for start in range(0, len(unique_idx), _NGRAM_BATCH_SIZE):
            batch = slice(start, start + _NGRAM_BATCH_SIZE)
            negatives += counts[batch].T.astype(np.float32) @ np.unpackbits(
                sign_bits[batch], axis=1
            ).astype(np.float32)
        return counts.sum(axis=0)[:, None] - 2 * negatives

    def _windows(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts normalized to lowercase letters and single spaces, and each n-gram's start and text index."""
        padding = " " * self.letters
        char_types, normalized = classify_characters(
            code_points("".join(f" {text}{padding}" for text in texts)),
            _classify_character,
        )
        bounds = sizes_to_offsets([1 + len(text) + len(padding) for text in texts])
        keep_mask = char_types != GAP
        keep_mask[:-1] |= char_types[1:] != GAP
        keep_mask[
            concat_ranges(bounds[1:] - len(padding), np.full(len(texts), len(padding)))
        ] = True
        offsets = sizes_to_offsets(
            np.add.reduceat(keep_mask, bounds[:-1], dtype=np.int64)
        )
        sizes = np.diff(offsets) - len(padding)
        counts = np.maximum(sizes + 2 - self.letters, 1) * (sizes > 0)
        return (
            normalized[keep_mask],
            concat_ranges(offsets[:-1], counts),
            np.repeat(np.arange(len(texts)), counts),
        )

    def _bound(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the n-gram vectors as packed sign bits, a representation in which multiplication is XOR."""
        alphabet, codes = np.unique(ngrams, return_inverse=True)
        words_per_vector = self.dimensions // 64
        hashes = mix_hash(
            alphabet.astype(np.int64)[:, None] * words_per_vector
            + np.arange(words_per_vector)
        )
        bits = np.unpackbits(hashes.view(np.uint8), axis=1)
        vectors = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for position, column in enumerate(codes.reshape(ngrams.shape).T):
            vectors ^= np.packbits(
                np.roll(bits, self.letters - 1 - position, axis=1), axis=1
            )[column]
        return vectors


@dataclass(frozen=True)
class LanguagePrototypes:
    """One prototype vector per language, sorted by language name."""

    space: VectorSpace
    languages: Sequence[str]
    vectors: np.ndarray


def train_prototypes(
    docs: DataFrame, space: VectorSpace = VectorSpace()
) -> LanguagePrototypes:
    """Train one prototype per ``lang`` from the full ``text`` of its documents, skipping rows where either is null.

    Each task pre-aggregates to one vector per language, so a dominant language causes no skew. The sums are integers
    and do not depend on the partitioning. More than :data:`MAX_LANGUAGES` labels is assumed to be a mistake and raises
    ``ValueError``.
    """

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(space.dimensions, np.int64))
        for block in iter_blocks(batches, _TRAINING_BLOCK_SIZE):
            by_language = defaultdict(list)
            for language, text in zip(
                column_to_strings(block, "lang"), column_to_strings(block)
            ):
                by_language[language].append(text)
            for language, texts in by_language.items():
                sums[language] += space.profiles(texts, pooled=True)[0].astype(np.int64)
        for language, vector in sums.items():
            yield pa.record_batch({"lang": [language], "vector": [vector]})

    labeled_df = docs.select(F.col("lang").cast("string"), "text").dropna()
    partial_df = labeled_df.mapInArrow(
        sum_profiles, "lang string, vector array<bigint>"
    )
    sums_df = (
        partial_df.select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )
    table = sums_df.limit(MAX_LANGUAGES * space.dimensions + 1).toArrow()
    if len(table) > MAX_LANGUAGES * space.dimensions:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    table = table.sort_by([("lang", "ascending"), ("pos", "ascending")])
    languages = table["lang"][:: space.dimensions].to_pylist()
    return LanguagePrototypes(
        space, languages, table["value"].to_numpy().reshape(-1, space.dimensions)
    )


def identify_language(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Add ``lang_pred``, the language whose prototype is nearest to the full text, and ``score``, the cosine similarity.

    Negative similarities are clipped to 0, and ties go to the first language by name. Texts that are null or contain
    no letters get ``und`` with a score of 0, as do all texts if there are no prototypes. No shuffle is required.
    """
    space = prototypes.space
    unit_vectors = _l2_normalize(prototypes.vectors.astype(float))
    labels = np.array([*prototypes.languages, UNDETERMINED], object)

    def predict(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        texts = column_to_strings(block)
        label_idx = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        valid_rows = [
            row
            for row, text in enumerate(texts)
            if len(unit_vectors) and any(map(str.isalpha, text))
        ]
        for start in range(0, len(valid_rows), _TEXT_BATCH_SIZE):
            rows = valid_rows[start : start + _TEXT_BATCH_SIZE]
            similarities = (
                _l2_normalize(space.profiles([texts[row] for row in rows]))
                @ unit_vectors.T
            ).round(12)
            label_idx[rows], scores[rows] = similarities.argmax(
                axis=1
            ), similarities.max(axis=1).clip(0, 1)
        return labels[label_idx], scores

    return add_batch_columns(docs, "lang_pred string, score double", predict)


def _classify_character(character: str) -> tuple[int, str]:
    return (
        (WORD, character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else (GAP, " ")
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
