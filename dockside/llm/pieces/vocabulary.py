"""Parse SentencePiece model files."""

import os
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

# Enum values and field numbers from the public SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_FIXED_WIDTHS = {1: 8, 5: 4}

SPACE_MARK = "▁"


def default_model_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the 32,000-piece model in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary's ``pieces``, ``scores`` and ``kinds``, indexed by id. Space markers are replaced with spaces.

    If ``by_merging`` is set, the scores rank merges (BPE); otherwise they are log probabilities (unigram).
    ``normalizer`` holds the serialized model if it maps characters or collapses whitespace, since that normalization is
    delegated to the sentencepiece package.
    """

    pieces: Sequence[str]
    scores: Sequence[float]
    kinds: Sequence[int]
    by_merging: bool
    adds_space: bool
    normalizer: bytes | None

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a BPE or unigram model. The file only needs to exist on the driver."""
        content = Path(model_file).read_bytes()
        sections = list(_fields(content))
        entries = [
            dict(_fields(value)) for field, value in sections if field == _PIECES
        ]
        trainer, normalizer = (
            dict(_fields(dict(sections).get(field, b"")))
            for field in (_TRAINER, _NORMALIZER)
        )
        kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or {USER_DEFINED, UNUSED} & set(kinds)
        ):
            raise ValueError(
                "Only BPE and unigram models with leading spaces and without user symbols are supported"
            )
        return cls(
            pieces=[
                entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            by_merging=model_type == _BPE,
            adds_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
            normalizer=(
                content
                if normalizer.get(_CHARACTER_MAP)
                or normalizer.get(_SQUEEZE_SPACES, True)
                else None
            ),
        )

    @property
    def unknown(self) -> int:
        """The id of the unknown piece."""
        return self.kinds.index(UNKNOWN)

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the pieces of the given kind."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = _FIXED_WIDTHS.get(wire_type) or read_varint()
            offset += length
            yield field_number, message[offset - length : offset]
