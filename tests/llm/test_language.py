"""Tests for hyperdimensional language identification, using synthetic languages."""

import random

import numpy as np
import pytest

from dockside.llm.arrays import mix_hash
from dockside.llm.language import VectorSpace, identify_language, train_prototypes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df

# "fwd" and "rev" use the same letters in a different order, so only positional binding distinguishes them.
SYLLABLES = {
    "fwd": ["abc", "def", "ghi"],
    "rev": ["cba", "fed", "ihg"],
    "cyr": ["да", "нет", "ми"],
}


def make_text(language, seed, count=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(count)
    )


def make_labelled_df(spark, rows):
    return make_df(spark, "text string, lang string", rows).coalesce(2)


@pytest.fixture(scope="module")
def prototypes(spark):
    rows = [
        (make_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(10)
    ]
    return train_prototypes(
        make_labelled_df(spark, [*rows, (None, "ghost"), ("no label", None)])
    )


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    def encode_letter(character):
        return 1 - 2 * np.unpackbits(
            mix_hash(np.arange(2) + 2 * ord(character)).view(np.uint8)
        ).astype(int)

    def encode_text(text):
        trigrams = zip(text, text[1:], text[2:])
        return sum(
            np.roll(encode_letter(a), 2)
            * np.roll(encode_letter(b), 1)
            * encode_letter(c)
            for a, b, c in trigrams
        )

    texts = ["Ab,  7 ça ab!", "x", "  42"]
    expected = [encode_text(" ab ça ab "), encode_text(" x "), np.zeros(128)]
    assert np.array_equal(VectorSpace(128).profiles(texts), expected)
    assert np.array_equal(
        VectorSpace(128).profiles(texts, pooled=True)[0], sum(expected)
    )


def test_identifies_language_of_unseen_texts(spark, prototypes):
    expected = [language for language in SYLLABLES for _ in range(40)]
    texts = [
        make_text(language, 100 + seed, count=4)
        for seed, language in enumerate(expected)
    ]
    actual = collect_by_id(
        identify_language(make_documents_df(spark, texts), prototypes)
    )
    assert prototypes.languages == sorted(SYLLABLES)
    assert [actual[doc_id].lang_pred for doc_id in range(len(expected))] == expected


def test_long_text_is_not_truncated(spark, prototypes):
    text = make_text("fwd", 1, 30_000) + " " + make_text("rev", 2, 70_000)
    assert (
        identify_language(make_documents_df(spark, [text]), prototypes)
        .first()
        .lang_pred
        == "rev"
    )


def test_only_texts_without_letters_are_undetermined(spark, prototypes):
    for row in identify_language(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, "́"]), prototypes
    ).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (SYLLABLES if has_letter else ["und"])
            and 0 <= row.score <= has_letter
        )


def test_ties_are_broken_alphabetically(spark):
    tied_prototypes = train_prototypes(
        make_labelled_df(
            spark, [("same text", "b"), ("same text", "a"), ("same text", "b")]
        )
    )
    row = identify_language(
        make_documents_df(spark, ["Same text"]), tied_prototypes
    ).first()
    assert (row.lang_pred, row.score) == ("a", 1.0)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, prototypes):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, make_text("cyr", 0))] * 2), "lang", "score"
    )
    assert_columns_preserved(
        result_df := identify_language(docs_df, prototypes), "lang"
    )
    assert [row.lang_pred for row in result_df.collect()] == ["cyr"] * 2
    assert identify_language(make_documents_df(spark, []), prototypes).isEmpty()
    assert (
        identify_language(docs_df, train_prototypes(make_labelled_df(spark, [])))
        .first()
        .lang_pred
        == "und"
    )
