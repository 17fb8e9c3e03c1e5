"""Tests for the quality rules, using pure-Python counts as the reference."""

import random
import re
from collections import Counter

import pytest

from dockside.llm.quality import evaluate_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    make_documents_df,
    get_physical_plan,
    with_conflicting_columns,
    words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_WORDS = [word for filler in words(1, 60) for word in ("the", filler)]


def reference_counts(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        len("".join(tokens)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c 1 a b c",
        " ".join(words(2, 60_000) * 2),
    ]
    texts += [
        "".join(rng.choices("a1#\x01  \n", k=rng.randrange(120))) for _ in range(150)
    ]
    results = collect_by_id(
        evaluate_quality(make_documents_df(spark, texts)).select(
            "doc_id", *COUNT_COLUMNS
        )
    )
    assert [tuple(results[doc_id])[1:] for doc_id in range(len(texts))] == [
        reference_counts(text or "") for text in texts
    ]


def test_each_rule_rejects_only_its_violating_text(spark):
    lines = [
        " ".join(CLEAN_WORDS[start : start + 10])
        for start in range(0, len(CLEAN_WORDS), 10)
    ]
    failing_text_by_rule = {
        "n_words": " ".join(CLEAN_WORDS[:49]),
        "mean_word_length": " ".join(
            word * (1 if word == "the" else 5) for word in CLEAN_WORDS
        ),
        "symbol_ratio": " ".join(CLEAN_WORDS) + "#" * 13,
        "capital_ratio": " ".join(CLEAN_WORDS).upper(),
        "letterless_word_ratio": " ".join(
            CLEAN_WORDS + [str(number) for number in range(1000, 1040)]
        ),
        "stop_word_ratio": " ".join(words(3, 80)),
        "repeat_word_ratio": " ".join(CLEAN_WORDS * 2),
        "dup_line_ratio": "\nMenu\n".join(lines),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "... \n".join(lines),
    }
    passing_texts = [
        "\n".join(lines),
        " ".join(CLEAN_WORDS[:50]),
        " ".join(CLEAN_WORDS) + "#" * 12,
    ]
    results = (
        evaluate_quality(
            make_documents_df(spark, [*failing_text_by_rule.values(), *passing_texts])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in results] == [
        ([rule], False) for rule in failing_text_by_rule
    ] + [([], True)] * 3


def test_custom_thresholds(spark):
    docs_df = make_documents_df(spark, [None, "one two", "one two three"])
    assert [
        row.kept for row in evaluate_quality(docs_df, [("n_words", 1, 2)]).collect()
    ] == [False, True, False]
    assert all(row.kept for row in evaluate_quality(docs_df, []).collect())
    with pytest.raises(ValueError, match="colour"):
        evaluate_quality(docs_df, [("colour", 0, 1)])


def test_physical_plan_is_projection_only(spark):
    plan = get_physical_plan(
        evaluate_quality(spark.range(9).selectExpr("string(id) AS text"))
    )
    assert not re.search("Exchange|Python|Arrow|Generate|Join", plan)


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "x y")] * 2), "verdict", "N_Words"
    )
    assert_columns_preserved(result_df := evaluate_quality(docs_df), "verdict")
    assert [(row.n_words, row.kept) for row in result_df.collect()] == [(2, False)] * 2
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()
