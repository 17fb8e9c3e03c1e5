"""Tests for retrieval against brute-force scoring, and for benchmark leak detection in synthetic documents."""

import math
from collections import Counter

import numpy as np
import pytest

from dockside.llm.arrays import mix_hash
from dockside.llm.decontamination import WORDS_PER_INDEX, find_leaks
from dockside.llm.wand import BlockMaxIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, settings

BENCHMARK_ITEMS = [
    words(f"item {item_id}", length)
    for item_id, length in enumerate([14, 30, 60, 200, 40, 40])
]


def make_benchmark_df(spark, extra_items=()):
    return make_df(
        spark,
        "item_id bigint, text string",
        [*enumerate(map(" ".join, BENCHMARK_ITEMS)), *extra_items],
    )


def make_contaminated_text(*passages, before=70):
    return " ".join(
        words("before", before)
        + [word for passage in passages for word in passage + words("after", 90)]
    )


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.01, 0.6, 1.5])
def test_block_max_wand_matches_brute_force_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    weights = (
        rng.integers(1, 33, (40, 300))
        / 64
        * (rng.random((40, 300)) < 1 / np.arange(1, 41)[:, None])
    )
    query_matrix = rng.random((80, 45)) < 0.3
    terms, items = np.nonzero(weights)
    index = BlockMaxIndex(mix_hash(terms), items, weights[terms, items], block_size)
    queries, query_terms = np.nonzero(query_matrix)
    known, term_ids = index.known(mix_hash(query_terms))
    scores = query_matrix[:, :40] @ weights
    expected = [
        (query, item, scores[query, item])
        for query, item in zip(*np.nonzero(scores >= threshold))
    ]
    assert (
        expected
        and sorted(index.search(queries[known], term_ids, threshold)) == expected
    )


@pytest.mark.parametrize("words_per_index", [150, 10_000])
def test_finds_leaks_regardless_of_position_formatting_and_small_edits(
    spark, words_per_index
):
    edited = [
        word if i % 12 else "changed" for i, word in enumerate(BENCHMARK_ITEMS[2])
    ]
    contaminated = [
        (make_contaminated_text(BENCHMARK_ITEMS[i % 4], before=i * 17), [i % 4])
        for i in range(40)
    ] + [
        (
            make_contaminated_text(
                [f"{word.upper()}!!\n" for word in BENCHMARK_ITEMS[1]]
            ),
            [1],
        ),
        (make_contaminated_text(edited), [2]),
        (make_contaminated_text(BENCHMARK_ITEMS[4][:15]), [4]),
        (
            make_contaminated_text(
                BENCHMARK_ITEMS[5],
                BENCHMARK_ITEMS[0],
                BENCHMARK_ITEMS[5],
                before=120_000,
            ),
            [0, 5],
        ),
        (" ".join(BENCHMARK_ITEMS[0]), [0]),
        ("DIE GROSSE STRASSE IST WEISS", [7]),
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        make_contaminated_text(BENCHMARK_ITEMS[4][:11]),
        make_contaminated_text(BENCHMARK_ITEMS[2][::-1]),
        "yes it is",
        " ".join(BENCHMARK_ITEMS[0][:3]),
    ]
    extra_items = [
        (0, " ".join(BENCHMARK_ITEMS[0])),
        (6, None),
        (7, "Die große Straße ist weiß."),
        (8, "Yes it is"),
        (9, ""),
    ]
    docs_df = make_documents_df(spark, [*(text for text, _ in contaminated), *clean])
    with settings(spark, {WORDS_PER_INDEX.setting: words_per_index}):
        actual = (
            find_leaks(docs_df, make_benchmark_df(spark, extra_items))
            .drop("text")
            .orderBy("doc_id")
            .collect()
        )
    assert [row.item_ids for row in actual] == [
        item_ids for _, item_ids in contaminated
    ] + [[]] * len(clean)
    assert all(
        row.contaminated == bool(row.leaks) and len(row.leaks) == len(row.item_ids)
        for row in actual
    )


def test_score_is_normalized_by_item_bm25_self_score(spark):
    items = ["a b c d e f a b g h".split(), "a b c x y z".split(), "p q r s".split()]
    term_counts = [Counter(zip(item, item[1:])) for item in items]

    def bm25_weight(term, tf):
        doc_freq = sum(term in counts for counts in term_counts)
        return (
            math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            * tf
            * 2.2
            / (tf + 1.2 * (0.25 + 0.75 * 9 / (17 / 3)))
        )

    weights = {term: bm25_weight(term, tf) for term, tf in term_counts[0].items()}
    benchmark_df = make_df(
        spark, "item_id bigint, text string", enumerate(map(" ".join, items))
    )
    (leak,) = (
        find_leaks(make_documents_df(spark, ["a b c d e f a b"]), benchmark_df)
        .first()
        .leaks
    )
    expected_score = 1 - (weights["b", "g"] + weights["g", "h"]) / sum(weights.values())
    assert tuple(leak) == pytest.approx((0, expected_score, 1.0, 0.6, 8), abs=1e-6)


def test_short_question_is_flagged_only_with_its_answer(spark):
    question = words("question", 10)
    answer = words("answer", 2)
    rows = [
        (1, " ".join(question), " ".join(answer)),
        (2, " ".join(BENCHMARK_ITEMS[0][:8]), None),
        (None, None, None),
    ]
    benchmark_df = with_conflicting_columns(
        make_df(spark, "item_id bigint, question string, answer string", rows),
        "words",
        "item",
    )
    texts = [
        make_contaminated_text(question + answer),
        make_contaminated_text(question),
        make_contaminated_text(answer),
        make_contaminated_text(BENCHMARK_ITEMS[0][:8]),
    ]
    actual = collect_by_id(find_leaks(make_documents_df(spark, texts), benchmark_df))
    assert [actual[doc_id].item_ids for doc_id in range(4)] == [[1], [], [], [2]]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(None, make_contaminated_text(BENCHMARK_ITEMS[1]))] * 2
        ),
        "more",
        "item_id",
        "leaks",
    )
    assert_columns_preserved(
        result_df := find_leaks(docs_df, make_benchmark_df(spark)), "more", "item_id"
    )
    assert [row.item_ids for row in result_df.collect()] == [[1], [1]]
    assert find_leaks(make_documents_df(spark, []), make_benchmark_df(spark)).isEmpty()
    assert [
        row.contaminated
        for row in find_leaks(docs_df, make_benchmark_df(spark).limit(0)).collect()
    ] == [False, False]
