"""Tests for the tokenization, hashing and array kernels against pure-Python references."""

import bisect
import itertools
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dockside.llm import arrays, frames
from dockside.llm.hash_arrays import HashArray, write_hash_array
from dockside.llm.tokens import (
    Tokens,
    hash_ascii_words,
    hash_ngrams,
    spaced,
    words_and_symbols,
    words_only,
)

hypothesis_settings = settings(deadline=None, max_examples=60)


def is_same_clustering(left, right):
    return len(left) == len(right) and len(set(left)) == len(set(right)) == len(
        set(zip(left, right))
    )


@hypothesis_settings
@given(st.lists(st.text("aAbéÉ \n\t\x00 🙂", max_size=25), min_size=1, max_size=5))
def test_token_and_ngram_hashes_match_iff_lowercased_text_matches(texts):
    expected = [text.lower().replace("🙂", " 🙂 ").split() for text in texts]
    tokens = Tokens(texts, spaced)
    assert tokens.counts.tolist() == [len(words) for words in expected]
    assert is_same_clustering(tokens.hashes.tolist(), sum(expected, []))
    ngrams = [
        tuple(words[i : i + 3])
        for words in expected
        if words
        for i in range(max(1, len(words) - 2))
    ]
    assert is_same_clustering(
        hash_ngrams(tokens.hashes, tokens.offsets, 3)[0].tolist(), ngrams
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [b"a", b"A", b"\0", b"\xff", b"\x1f", b"b" * 7, b"c" * 19, b" ", b"\v"]
            )
        )
    )
)
def test_ascii_word_hashes_match_iff_lowercased_bytes_match(fragment_lists):
    texts = [b"".join(fragments) for fragments in fragment_lists] + [
        b"x" * size + suffix for size in range(50) for suffix in (b"y", b"Y", b"z")
    ]
    expected = [re.findall(rb"[^ \t-\r]+", text.lower()) for text in texts]
    hashes, offsets = hash_ascii_words(texts)
    assert np.diff(offsets).tolist() == [len(words) for words in expected]
    assert is_same_clustering(hashes.tolist(), sum(expected, []))


def test_thue_morse_words_do_not_collide():
    # Long Thue-Morse strings are a known source of collisions for polynomial hashes.
    parities = [i.bit_count() % 2 for i in range(2048)]
    hashes = Tokens(
        ["".join(letters[bit] for bit in parities) for letters in ("ab", "ba", "AB")],
        spaced,
    ).hashes
    assert hashes[1] != hashes[0] == hashes[2]


def test_oversized_element_gets_its_own_chunk():
    sizes = np.array([1, 1, 50, 11, 4, 4, 4, 4])
    assert [sizes[chunk].tolist() for chunk in arrays.chunk_slices(sizes, 10)] == [
        [1, 1],
        [50],
        [11],
        [4, 4],
        [4, 4],
    ]


def test_tokenizer_modes_differ_on_punctuation_and_split_cjk_characters():
    def tokenize(mode, text="Hi, you!! 日本"):
        tokens = Tokens([text], mode)
        return [text[start:end] for start, end in zip(tokens.starts, tokens.ends)]

    assert tokenize(words_and_symbols) == ["Hi", ",", "you", "!!", "日", "本"]
    assert tokenize(words_only) == ["Hi", "you", "日", "本"]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 9)).map(sorted), st.integers(0, 10)),
        min_size=1,
    )
)
def test_batched_binary_search(cases):
    offsets = arrays.sizes_to_offsets([len(values) for values, _ in cases])
    flat_values = np.array([value for values, _ in cases for value in values] + [0])
    positions = arrays.lower_bounds(
        flat_values.take,
        offsets[:-1],
        offsets[1:],
        np.array([target for _, target in cases]),
    )
    assert (positions - offsets[:-1]).tolist() == [
        bisect.bisect_left(*case) for case in cases
    ]


def test_groups_spanning_batches_are_not_split():
    keys = [1] * 5 + [2] + [3] * 9 + [4, 5]
    table = pa.table({"key": keys, "text": ["x" * 100_000] * len(keys)})
    blocks = [
        block["key"].to_pylist()
        for block in frames.iter_grouped_blocks(table.to_batches(4), "key", "text")
    ]
    assert sum(blocks, []) == keys and len(blocks) > 2
    assert all(left[-1] != right[0] for left, right in itertools.pairwise(blocks))


def test_hash_array_round_trips_counts_at_any_size(tmp_path):
    for size in (0, 1, 17, 70_000):
        hashes = arrays.mix_hash(np.arange(size + 500))
        counts = np.stack([np.arange(size) + 1, np.arange(size) % 3])
        write_hash_array(
            path := str(tmp_path / f"with space {size}"), hashes[:size], counts
        )
        assert np.array_equal(
            HashArray(path).lookup(hashes), np.hstack([counts, np.zeros((2, 500))])
        )
