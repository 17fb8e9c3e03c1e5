"""Tests for tokenizer encoding and decoding, using the sentencepiece package as the reference."""

import random
import struct

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from dockside.llm.pieces import (
    Vocabulary,
    decode_pieces,
    default_model_file,
    encode_pieces,
    encode_verified,
)
from dockside.llm.pieces.lattice import suffix_array
from dockside.llm.pieces.vocabulary import CONTROL, NORMAL, UNKNOWN, USER_DEFINED
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(default_model_file())


def write_model(path, pieces, model_type, squeeze_spaces=False):
    """Write a synthetic model file with the given (text, score, type) pieces and no byte pieces."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    special_pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    options = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, bytes([0x20, squeeze_spaces])
    )
    path.write_bytes(
        b"".join(encode_piece(*piece) for piece in special_pieces + pieces) + options
    )
    return str(path)


def assert_ids_match_sentencepiece(spark, model_file, texts):
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    encoded = collect_by_id(
        encode_pieces(
            make_documents_df(spark, texts), Vocabulary.load(model_file)
        ).drop("text")
    )
    for doc_id, text in enumerate(texts):
        assert encoded[doc_id].ids == processor.encode(text or ""), repr(text)[:200]
        assert encoded[doc_id].n_tokens == len(encoded[doc_id].ids)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 2, 500, 70_000]), min_size=1, max_size=90),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted(symbols, depth):
    order = suffix_array(np.array(symbols), depth).tolist()
    prefixes = [(symbols + [0] * depth)[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(symbols))) and prefixes == sorted(prefixes)


def test_default_model_ids_match_sentencepiece(spark, vocabulary):
    rng = random.Random(0)
    pieces = list(vocabulary.ids_of(NORMAL))
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        make_prose(0, 6_000),
        "ab" * 3_000,
        *(" " * n + "x" + "=" * n for n in range(70)),
    ]
    texts += [
        "".join(rng.choices(pieces[: rng.choice([300, 3_000, None])], k=40))
        for _ in range(1_500)
    ]
    assert_ids_match_sentencepiece(spark, default_model_file(), texts)


@pytest.mark.parametrize(
    "model_type, squeeze_spaces", [(1, False), (1, True), (2, False)]
)
def test_unigram_and_bpe_ids_match_sentencepiece_with_random_and_tied_scores(
    spark, tmp_path, model_type, squeeze_spaces
):
    rng = random.Random(model_type)
    piece_texts = sorted(
        {
            *"abé▁",
            *("".join(rng.choices("abé▁", k=rng.randint(2, 5))) for _ in range(150)),
        }
    )
    pieces = [(piece_text, -rng.randint(1, 12), NORMAL) for piece_text in piece_texts]
    texts = [
        "".join(rng.choices("aaabbbéé  ?日", k=rng.randrange(50))) for _ in range(600)
    ]
    assert_ids_match_sentencepiece(
        spark,
        write_model(tmp_path / "model", pieces, model_type, squeeze_spaces),
        texts,
    )


def test_round_trip_fails_only_for_whitespace_marker(spark, vocabulary):
    verified_df = encode_verified(
        make_documents_df(spark, ["a▁b", make_prose(1, 6_000), *EDGE_CASE_TEXTS]),
        vocabulary,
    )
    assert [row.text for row in verified_df.collect() if not row.round_trip] == ["a▁b"]


def test_decodes_special_invalid_and_null_ids(spark, vocabulary):
    processor = sentencepiece.SentencePieceProcessor(model_file=default_model_file())
    hello_ids = processor.encode("hello there")
    valid_ids = [
        [],
        [1, *hello_ids, 2],
        [0, *hello_ids],
        [processor.piece_to_id("<0xE2>"), *hello_ids],
        [processor.piece_to_id("<0x20>")],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*valid_ids, None, [None, -1, 10**6]]], "ids array<int>"
    )
    assert [row.decoded for row in decode_pieces(ids_df, vocabulary).collect()] == [
        *map(processor.decode, valid_ids),
        "",
        " ⁇ " * 3,
    ]


def test_rejects_unsupported_models(tmp_path):
    with pytest.raises(ValueError, match="supported"):
        Vocabulary.load(
            write_model(tmp_path / "model", [("<tag>", 0, USER_DEFINED)], 1)
        )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, vocabulary):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, None)] * 2), "decoded", "ids", "round_trip"
    )
    assert_columns_preserved(
        verified_df := encode_verified(docs_df, vocabulary), "decoded"
    )
    assert [(row.ids, row.round_trip) for row in verified_df.collect()] == [
        ([], True)
    ] * 2
    assert encode_verified(make_documents_df(spark, []), vocabulary).isEmpty()
