"""Vectorized tokenization and n-gram hashing for blocks of texts, with no per-token Python loop."""

import unicodedata
from collections.abc import Callable, Sequence
from hashlib import blake2b

import numpy as np

from dockside.llm.arrays import (
    RollingHash,
    chain,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)

# Character classes. A token is a run of WORD characters, a run of SYMBOL characters, or a single ALONE character.
GAP, WORD, SYMBOL, ALONE = range(4)

# Maps a character to its class and the normalized character used for hashing.
CharClassifier = Callable[[str], tuple[int, str]]

_LATIN_1 = 256
_CHUNKED_BYTES = 40

# Much longer tokens can be crafted to collide under any polynomial hash modulo a power of two.
_SAFE_LENGTH = 128


def spaced(character: str) -> tuple[int, str]:
    """Classify for lowercased, whitespace-delimited tokens. Each wide East Asian character is a separate token."""
    return (
        GAP if character.isspace() else ALONE if _is_wide(character) else WORD
    ), character.lower()[0]


def words_and_symbols(character: str) -> tuple[int, str]:
    """Like :func:`spaced`, but runs of punctuation are separate tokens."""
    char_class, normalized = spaced(character)
    return (
        SYMBOL if char_class == WORD and not _is_alphanumeric(character) else char_class
    ), normalized


def words_only(character: str) -> tuple[int, str]:
    """Like :func:`spaced`, but punctuation is treated as whitespace."""
    return spaced(character if _is_alphanumeric(character) else " ")


class Tokens:
    """The tokens of a block of texts, which are concatenated with a newline after each.

    ``points`` holds the code points of all texts, and ``text_starts`` the start offset of each text. ``starts``,
    ``ends`` and ``hashes`` have one entry per token, and ``offsets`` delimits the tokens of each text.
    """

    def __init__(self, texts: Sequence[str], classifier: CharClassifier):
        self.points = code_points("\n".join([*texts, ""]))
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        char_classes, normalized = classify_characters(self.points, classifier)
        boundaries = np.flatnonzero(
            (char_classes != np.roll(char_classes, 1)) | (char_classes == ALONE)
        )
        start_indices = np.flatnonzero(char_classes[boundaries] != GAP)
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.characters = RollingHash(normalized + 1)
        self.hashes = self.characters.of(self.starts, self.ends)
        for i in np.flatnonzero(self.ends - self.starts > _SAFE_LENGTH):
            self.hashes[i] = _digest(normalized[self.starts[i] : self.ends[i]])

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return offsets_to_group_ids(self.offsets)


def hash_ascii_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and their per-text offsets, splitting on ASCII whitespace and lowercasing A to Z.

    This requires no decoding, so words are hashed eight bytes at a time.
    """
    content = np.frombuffer(b" ".join([*texts, b" " * 8]).lower(), np.uint8)
    in_word = (content != ord(" ")) & ((content < ord("\t")) | (content > ord("\r")))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=1)

    def read_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return uint64_view[start] << (8 * np.maximum(start + 8 - end, 0)).view(
            np.uint64
        )

    lengths = ends - starts
    hashes, pending = chain(
        lengths.view(np.uint64), read_chunk(starts, ends)
    ), np.flatnonzero(lengths > 8)
    for offset in range(8, _CHUNKED_BYTES, 8):
        hashes[pending] = chain(
            hashes[pending], read_chunk(starts[pending] + offset, ends[pending])
        )
        pending = pending[lengths[pending] > offset + 8]
    hashes[pending] = [_digest(content[starts[i] : ends[i]]) for i in pending]
    return hashes, np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and their per-text offsets. A non-empty text of under ``n`` tokens yields one n-gram."""
    sizes = np.diff(offsets)
    counts = np.maximum(sizes - n + 1, sizes > 0)
    starts = concat_ranges(offsets[:-1], counts)
    return RollingHash(hashes).of(
        starts, starts + np.repeat(np.minimum(sizes, n), counts)
    ), sizes_to_offsets(counts)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text as an array."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def classify_characters(
    points: np.ndarray, classifier: CharClassifier
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's class and normalized code point, calling ``classifier`` once per distinct character."""
    distinct_points = [
        *range(_LATIN_1),
        *np.unique(points[points >= _LATIN_1]).tolist(),
    ]
    lookup_table = np.zeros(distinct_points[-1] + 1, np.uint32)
    lookup_table[distinct_points] = [
        ord(normalized) << 8 | char_class
        for char_class, normalized in map(classifier, map(chr, distinct_points))
    ]
    packed = lookup_table.take(points)
    return packed.astype(np.uint8), packed >> 8


def _digest(values: np.ndarray) -> np.uint64:
    return np.uint64(int.from_bytes(blake2b(values, digest_size=8).digest()))


def _is_wide(character: str) -> bool:
    return unicodedata.east_asian_width(character) in "WF"


def _is_alphanumeric(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"
