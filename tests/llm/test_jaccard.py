"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import math
import random

import numpy as np
import pytest

from dockside.llm.jaccard import (
    TEXTS_PER_BLOCK,
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support import (
    SMALL_TASK_SETTINGS,
    assert_same_rows,
    settings,
    collect_tuples,
)


def shingles(text):
    tokens = (text or "").lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def expected_links(texts):
    shingle_sets = [shingles(text) for text in texts]
    pairs = (
        (a, b)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if shingle_sets[a] and shingle_sets[b]
    )
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    scored_pairs = (
        (a, b, overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap))
        for a, b, overlap in overlaps
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def expected_clusters(texts):
    edges, labels = expected_links(texts), list(range(len(texts)))
    for a, b, _ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    degrees = [
        sum(doc_id in edge[:2] for edge in edges) for doc_id in range(len(texts))
    ]
    return [
        (n, labels[n], labels.count(labels[n]), degrees[n], labels[n] != n)
        for n in range(len(texts))
    ]


def make_corpus():
    """Build a corpus of near duplicates around the threshold, exact duplicates, a transitive chain and boundary cases."""
    rng = random.Random(0)
    base_words = words(1, 120)
    chain_words = words(2, 200)
    long_words = words(3, 40_000)
    near_duplicates = [
        [f"x{n}" if rng.random() < 0.015 else word for word in base_words]
        for n in range(60)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 100, 8)]
    boundary_cases = [words(4, 104), words(4, 84), words(5, 104), words(5, 83)]
    texts = [
        " ".join(tokens)
        for tokens in [
            *near_duplicates,
            *chain,
            *boundary_cases,
            *[words(6, 30)] * 50,
            long_words,
            long_words[2_000:],
        ]
    ]
    texts += [
        "Two words",
        "two  WORDS",
        "two",
        "ha " * 9,
        "ha " * 70,
        *EDGE_CASE_TEXTS[:5],
        *EDGE_CASE_TEXTS[:5],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "limits",
    [{}, SMALL_TASK_SETTINGS | {TEXTS_PER_BLOCK.setting: 7}],
    ids=["one tile", "many tiles"],
)
def test_clusters_and_degrees_match_brute_force(spark, limits):
    with settings(spark, limits):
        assert_same_rows(
            cluster_near_duplicates(make_documents_df(spark, make_corpus())),
            expected_clusters(make_corpus()),
        )


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark):
    texts = list(
        {" ".join((text or "").lower().split()): None for text in make_corpus()}
    )
    with settings(spark, {TEXTS_PER_BLOCK.setting: 7}):
        assert_same_rows(
            find_similar_pairs(make_documents_df(spark, texts)), expected_links(texts)
        )


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**20 * (1 - grid) ** 12
    assert SimilarityConfig().posterior(20, 32) == pytest.approx(
        density[grid > 0.8].sum() / density.sum(), rel=1e-4
    )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs_early():
    def survival_probability(jaccard, steps):
        match_pmf = np.ones(1)
        step_pmf = [
            math.comb(32, k) * jaccard**k * (1 - jaccard) ** (32 - k) for k in range(33)
        ]
        for _, min_matches in SimilarityConfig().schedule()[:steps]:
            match_pmf = np.convolve(match_pmf, step_pmf)
            match_pmf[:min_matches] = 0
        return match_pmf.sum()

    assert 1 - survival_probability(0.8, 5) + (1 - 0.8**5) ** 32 < 4e-6
    assert (
        survival_probability(0.25, 2) < 0.001 and survival_probability(0.5, 5) < 0.002
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids_and_conflicting_columns(
    spark,
):
    a, b, c = (" ".join(words(seed, 40)) for seed in "abc")
    rows = [
        (None, a),
        (5, a),
        (5, a),
        (6, a + " more"),
        (5, b),
        (None, c),
        (None, c),
        (7, None),
        (8, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "row", "digest", "is_duplicate"
    )
    assert_columns_preserved(
        deduplicated_df := drop_near_duplicates(docs_df),
        "row",
        "digest",
        "is_duplicate",
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, a), (5, b), (None, c), (7, None), (8, None)],
    )
    assert (6, 5, 4, 3, True) in collect_tuples(cluster_near_duplicates(docs_df))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert_same_rows(
        cluster_near_duplicates(make_documents_df(spark, texts)),
        expected_clusters(texts),
    )
