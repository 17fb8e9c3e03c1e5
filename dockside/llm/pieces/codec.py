"""Encode and decode DataFrames without a shuffle. Each task holds one block of text in memory at a time."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dockside.llm.arrays import (
    flatten_list_array,
    to_list_array,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
)
from dockside.llm.frames import add_batch_columns, column_to_strings
from dockside.llm.pieces.lattice import Segmenter
from dockside.llm.pieces.vocabulary import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    Vocabulary,
)

_BLOCK_SIZE = 1 << 23
_IDS_PER_BLOCK = 1 << 18
_INDEX_BATCH_SIZE = 1 << 18
_ENCODED_SCHEMA = "ids array<int>, n_tokens bigint"
_UTF8_LIMITS = (0x80, 0x800, 0x10000)


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the SentencePiece token IDs of the full ``text`` without BOS or EOS, and their count ``n_tokens``.

    A null or empty text produces no IDs. Out-of-vocabulary characters fall back to their UTF-8 bytes if the model has
    byte pieces; otherwise each run of them becomes one unknown ID. Texts are never truncated, but a very long span with
    no safe split point, such as one repeated letter, takes about 30 microseconds per character.
    """
    return add_batch_columns(
        docs, _ENCODED_SCHEMA, _Encoder(vocabulary), block_size=_BLOCK_SIZE
    )


def decode_pieces(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a new ``decoded`` text column.

    With byte pieces and no normalization this is the inverse of :func:`encode_pieces`, except that U+2581, the
    SentencePiece whitespace marker, decodes to a space. Null ``ids`` decode to an empty string, control IDs are
    skipped, null or out-of-range IDs are treated as unknown, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = _Decoder(vocabulary)
    return add_batch_columns(
        df,
        "decoded string",
        lambda block: [decoder(block["ids"])],
        ["ids"],
        _IDS_PER_BLOCK,
    )


def encode_verified(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode like :func:`encode_pieces` and add ``round_trip``, which is true if the IDs decode back to the text.

    Null texts are treated as empty. Encoding and decoding run in the same worker, which avoids transferring the IDs and
    the decoded text between steps.
    """
    encoder = _Encoder(vocabulary)
    decoder = _Decoder(vocabulary)

    def encode_and_verify(block: pa.RecordBatch) -> tuple:
        ids, counts = encoder(block)
        matches = []
        for chunk in chunk_slices(counts + 1, _IDS_PER_BLOCK):
            matches += map(
                str.__eq__, decoder(ids[chunk]), column_to_strings(block[chunk])
            )
        return ids, counts, matches

    return add_batch_columns(
        docs,
        f"{_ENCODED_SCHEMA}, round_trip boolean",
        encode_and_verify,
        block_size=_BLOCK_SIZE,
    )


class _Decoder:
    """Concatenates the bytes of the pieces and strips the leading space added during encoding."""

    def __init__(self, vocabulary: Vocabulary):
        self._surfaces = pa.array(
            map(_surface_bytes, vocabulary.pieces, vocabulary.kinds), pa.binary()
        )
        self._kinds = np.array(vocabulary.kinds, np.uint8)
        self._unknown = vocabulary.unknown
        self._prefix = b" " * vocabulary.adds_space

    def __call__(self, id_lists: pa.ListArray) -> list[str]:
        offsets, ids = flatten_list_array(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self._kinds)), ids, self._unknown
        ).astype(np.int32)
        joined = pc.binary_join(
            to_list_array(offsets, self._surfaces.take(ids)), b""
        ).to_pylist()
        kinds = np.append(self._kinds[ids], UNKNOWN)
        non_control_idx = np.flatnonzero(kinds != CONTROL)
        has_prefix = (
            kinds[non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])]]
            == NORMAL
        )
        texts = (
            text.removeprefix(self._prefix) if strip else text
            for text, strip in zip(joined, has_prefix)
        )
        return [text.decode(errors="replace") for text in texts]


class _Encoder:
    """Splits a block at boundaries that no piece can span, so each distinct fragment is segmented only once."""

    def __init__(self, vocabulary: Vocabulary):
        self._segmenter = Segmenter(vocabulary)
        self._unknown = vocabulary.unknown
        self._normalizer_model = vocabulary.normalizer
        self._prefix = " " * vocabulary.adds_space
        self._byte_ids = np.array(
            [piece_id for _, piece_id in sorted(vocabulary.ids_of(BYTE).items())],
            np.int32,
        )
        # Splitting between two bytes is safe unless it falls inside a UTF-8 character or a piece contains that pair.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for pair in {
            pair
            for piece in map(str.encode, vocabulary.ids_of(NORMAL))
            for pair in zip(piece, piece[1:])
        }:
            self._separable[pair] = False

    def __call__(self, block: pa.RecordBatch) -> tuple[pa.ListArray, np.ndarray]:
        fragments, text_offsets = self._fragments(
            self._normalized(column_to_strings(block))
        )
        distinct = fragments.dictionary
        chunks = chunk_slices(pc.binary_length(distinct).to_numpy(), _INDEX_BATCH_SIZE)
        encoded = [
            pa.array([], pa.list_(pa.int32())),
            *(self._encoded(distinct[chunk]) for chunk in chunks),
        ]
        fragment_ids = pa.concat_arrays(encoded).take(fragments.indices)
        offsets = fragment_ids.offsets.to_numpy()[text_offsets]
        ids = fragment_ids.values.to_numpy()
        if not len(self._byte_ids):
            is_repeated_unknown = (ids == self._unknown) & (
                np.roll(ids, 1) == self._unknown
            )
            is_repeated_unknown[offsets[offsets < len(ids)]] = False
            offsets = sizes_to_offsets(~is_repeated_unknown)[offsets]
            ids = ids[~is_repeated_unknown]
        return to_list_array(offsets, ids), np.diff(offsets)

    def _normalized(self, texts: Sequence[str]) -> list[bytes]:
        if self._normalizer_model:
            return [
                self._normalizer.normalize(text).replace(SPACE_MARK, " ").encode()
                for text in texts
            ]
        return [
            (self._prefix + text.replace(SPACE_MARK, " ")).encode() if text else b""
            for text in texts
        ]

    @cached_property
    def _normalizer(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self._normalizer_model)

    def _fragments(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        content = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = sizes_to_offsets([len(text) for text in texts])
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._separable.ravel()[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        fragments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
        )
        return fragments.dictionary_encode(), np.searchsorted(offsets, text_starts)

    def _encoded(self, fragments: pa.Array) -> pa.ListArray:
        offsets, ids, first_chars = self._segmenter.segment(
            fragments.to_numpy(zero_copy_only=False)
        )
        unknown_idx = np.flatnonzero(ids == self._unknown)
        if len(self._byte_ids) and len(unknown_idx):
            widths = np.ones(len(ids), np.int64)
            widths[unknown_idx] += np.searchsorted(
                _UTF8_LIMITS, first_chars[unknown_idx], side="right"
            )
            utf8_bytes = first_chars[unknown_idx].tobytes().decode("utf-32-le").encode()
            positions = sizes_to_offsets(widths)
            ids = np.repeat(ids, widths)
            ids[concat_ranges(positions[unknown_idx], widths[unknown_idx])] = (
                self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
            )
            offsets = positions[offsets]
        return to_list_array(offsets, ids)


def _surface_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece.strip("<>"), 16)])
    return {CONTROL: "", UNKNOWN: " ⁇ "}.get(kind, piece).encode()
