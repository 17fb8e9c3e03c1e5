"""Tests for span deduplication, using a sequential scan of the documents as the reference."""

import random

from dockside.llm.sentence_spans import (
    SpanRule,
    remove_repeated_spans,
    find_repeated_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
    words,
)

PASSAGE = make_prose("passage", 6)


def deduplicated_texts(spark, texts):
    return [
        row.text
        for row in remove_repeated_spans(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


def reference_remove_spans(corpus, rule):
    def is_span(window):
        word_count = len(" ".join(window).split())
        return word_count >= rule.enough_words or (
            len(window) >= rule.sentences and word_count >= rule.least_words
        )

    seen = set()
    for sentences in corpus:
        spans = {
            (start, end)
            for end in range(len(sentences) + 1)
            for start in range(end)
            if is_span(sentences[start:end])
        }
        removed_indices = set()
        for start, end in sorted(
            span
            for span in spans
            if not {(span[0] + 1, span[1]), (span[0], span[1] - 1)} <= spans
        ):
            if tuple(sentences[start:end]) in seen:
                removed_indices.update(range(start, end))
            seen.add(tuple(sentences[start:end]))
        yield " ".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        ), len(sentences), len(removed_indices)


def test_matches_reference_on_random_documents_from_small_sentence_pool(
    spark, any_limits
):
    rng, rule = random.Random(0), SpanRule(3, 8, 14)
    sentence_pool = [
        make_prose(length, 1, length) for length in (1, 2, 3, 4, 5, 7, 9, 15)
    ]
    corpus = [
        rng.choices(sentence_pool, k=rng.randrange(14))
        + sentence_pool[3:6] * (doc_id % 3 == 0)
        for doc_id in range(90)
    ]
    results = collect_by_id(
        remove_repeated_spans(make_documents_df(spark, map(" ".join, corpus)), rule)
    )
    for doc_id, expected in enumerate(reference_remove_spans(corpus, rule)):
        row, original = results[doc_id], " ".join(corpus[doc_id])
        assert (row.text, row.n_sentences, row.n_removed_sentences) == expected
        assert row.text == "".join(
            c
            for i, c in enumerate(original)
            if not any(start <= i < end for start, end in row.removed)
        )
        assert row.n_removed_chars == len(original) - len(row.text)


def test_keeps_first_occurrence_and_preserves_line_breaks(spark):
    texts = [
        f"Early. {PASSAGE}",
        f"Öne 🙂. {PASSAGE.upper()}\n\nTwo.",
        f"Title\n{PASSAGE.replace(' ', '  ')} Three.",
        f'He said "stop!" {PASSAGE}\n',
        f"  {PASSAGE}",
    ]
    assert deduplicated_texts(spark, texts) == [
        texts[0],
        "Öne 🙂.\n\nTwo.",
        "Title\nThree.",
        'He said "stop!"',
        "",
    ]


def test_keeps_short_phrases_and_removes_repeated_long_sentence(spark):
    short_phrases = "Yes. No. Thank you. All rights reserved."
    long_sentence = make_prose(1, 1, 55)
    cjk_text = (
        "这是为了测试而编造的第一句话。这是为了测试而编造的第二句话。这是第三句话。"
    )
    texts = [
        short_phrases,
        short_phrases,
        f"A. {long_sentence}",
        f"B. {long_sentence} C.",
        cjk_text,
        f"你好。{cjk_text}",
    ]
    assert deduplicated_texts(spark, texts) == [
        short_phrases,
        short_phrases,
        texts[2],
        "B. C.",
        cjk_text,
        "你好。",
    ]


def test_deduplicates_51_word_passage_regardless_of_punctuation_and_position(spark):
    rng = random.Random(1)

    def make_punctuated_words(seed, count, rate):
        return [word + "." * (rng.random() < rate) for word in words(seed, count)]

    rates = [0, 0.02, 0.05, 0.1, 0.3] * 40
    passages = [
        make_punctuated_words(seed, 51, rate) for seed, rate in enumerate(rates)
    ]
    parts = [
        (
            make_punctuated_words(f"before {n}", rng.randrange(40), 0.05),
            passage,
            make_punctuated_words(f"after {n}", rng.randrange(40), 0.05),
        )
        for n, passage in enumerate(passages * 2)
    ]
    texts = [
        " ".join([*prefix, *passage, *suffix]) for prefix, passage, suffix in parts
    ]
    actual = deduplicated_texts(spark, texts)
    assert actual[: len(passages)] == texts[: len(passages)]
    for text, (prefix, passage, suffix) in list(zip(actual, parts))[len(passages) :]:
        assert " ".join(passage) not in text
        assert text.startswith(" ".join(prefix)) and text.endswith(" ".join(suffix))


def test_removes_repeated_clauses_but_no_sentences_from_unpunctuated_text(spark):
    shared_words = words("shared", 2_000)
    clause_words = SpanRule().clause_words
    texts = [
        " ".join([*words(seed, 100), *shared_words, *words(seed + 2, 100)])
        for seed in (1, 2)
    ]
    first, second = (
        remove_repeated_spans(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        first.text == texts[0]
        and 200 <= len(second.text.split()) < 200 + 3 * clause_words
    )
    assert (second.n_sentences, second.n_removed_sentences, len(second.removed)) == (
        1,
        0,
        1,
    )


def test_preserves_edge_case_texts_and_deduplicates_within_long_document(spark):
    long_text = f"{PASSAGE} {make_prose(2, 12_000)}"
    assert deduplicated_texts(
        spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, f"{long_text} {PASSAGE}"]
    ) == [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text]


def test_tracks_repeats_per_text_when_doc_id_is_shared(spark):
    passages = [make_prose(seed, 3) for seed in range(40)]
    docs_df = make_documents_df(
        spark,
        [
            *enumerate(passages),
            *((99, f"Copy {n}. {text}") for n, text in enumerate(passages)),
        ],
    )
    assert [
        (row.doc_id, len(row.repeats)) for row in find_repeated_spans(docs_df).collect()
    ] == [(99, 1)] * 40
    remaining = {row.text for row in remove_repeated_spans(docs_df).collect()}
    assert remaining == {*passages, *(f"Copy {n}." for n in range(40))}


def test_handles_ties_null_ids_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, PASSAGE),
        (1, PASSAGE),
        (2, PASSAGE),
        (2, "Other."),
        (None, f"{PASSAGE} {PASSAGE}"),
    ]
    deduplicated_df = remove_repeated_spans(
        with_conflicting_columns(
            make_documents_df(spark, rows), "span", "first", "repeats", "removed"
        )
    )
    assert_columns_preserved(deduplicated_df, "span", "first", "repeats")
    expected = [(None, PASSAGE), (1, PASSAGE), (1, PASSAGE), (2, ""), (2, "Other.")]
    assert [
        (row.doc_id, row.text)
        for row in deduplicated_df.orderBy("doc_id", "text").collect()
    ] == expected
    assert remove_repeated_spans(make_documents_df(spark, [])).isEmpty()
