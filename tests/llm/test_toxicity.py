"""Tests for the toxicity classifier chain. The abusive terms are made up."""

import random

import numpy as np
import pytest

from dockside.llm.toxicity import TrainingConfig, score_toxicity, train_chain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support import make_df

CATEGORIES = ["insult", "threat", "toxic"]
INSULTS = ["gribble", "snarfer", "plonk"]
THREATS = ["zapyou", "squishy", "wallop"]
HARMLESS_WORDS = words(0, 300)


def example(seed):
    rng = random.Random(seed)
    has_insult = rng.random() < 0.2
    has_threat = rng.random() < 0.1
    tokens = (
        rng.choices(HARMLESS_WORDS, k=60)
        + rng.choices(INSULTS, k=3 * has_insult)
        + rng.choices(THREATS, k=3 * has_threat)
    )
    return " ".join(rng.sample(tokens, len(tokens))), (
        seed,
        int(has_insult),
        int(has_threat),
        int(has_insult or has_threat),
    )


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, insult int, threat int, toxic int", rows)


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = zip(*map(example, range(500)))
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*texts, (3, texts[3]), (None, "x"), (600, None)]),
        "fold",
        "toxic",
    )
    edge_case_labels = [
        labels[4],
        (None, 1, 1, 1),
        (600, 1, 1, 1),
        (9_999, 1, 1, 1),
        (5, None, None, None),
    ]
    return train_chain(
        docs_df, make_labels_df(spark, [*labels, *edge_case_labels]), CATEGORIES
    )


def test_predicts_every_category_on_held_out_documents(spark, chain):
    texts, labels = zip(*map(example, range(1_000, 1_300)))
    scored = collect_by_id(
        score_toxicity(make_documents_df(spark, texts), chain, reject=["threat"])
    )
    for doc_id, (_, *expected) in enumerate(labels):
        assert [
            scored[doc_id][f"p_{category}"] > 0.5 for category in CATEGORIES
        ] == expected
        assert scored[doc_id].rejected == expected[1]


def test_last_classifier_uses_earlier_predictions_as_features(chain):
    assert [len(weights) - len(chain.terms) for weights in chain.links] == [1, 2, 3]
    assert (chain.links[-1][-2:] > 3).all()


def test_overfit_classifier_gets_low_downstream_weight(spark):
    """A classifier can memorize random labels; only out-of-fold predictions reveal that it does not generalize."""
    rng = random.Random(0)
    labels = [
        (doc_id, label, 0, label)
        for doc_id in range(200)
        for label in [rng.randrange(2)]
    ]
    texts = [" ".join(rng.sample(words(1, 2_000), 40)) for _ in labels]
    model = train_chain(
        make_documents_df(spark, texts),
        make_labels_df(spark, labels),
        ["insult", "toxic"],
        TrainingConfig(least_evidence=1),
    )
    assert np.array_equal(
        model.probabilities(texts)[0] > 0.5, [label_row[1] for label_row in labels]
    )
    assert model.links[-1][-1] < 2


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    texts, labels = zip(*map(example, range(400)))
    rows = list(enumerate(texts))

    def train(doc_rows, max_documents):
        return train_chain(
            make_documents_df(spark, doc_rows),
            make_labels_df(spark, labels),
            ["toxic"],
            TrainingConfig(max_documents=max_documents),
        )

    forward_model = train(rows, 150)
    reversed_model = train(rows[::-1], 150)
    assert np.array_equal(forward_model.links[0], reversed_model.links[0]) and len(
        forward_model.terms
    )
    assert not len(train(rows, 5).terms)


def test_accepts_edge_case_texts_and_detects_abuse_at_end_of_long_text(spark, chain):
    long_text = " ".join(HARMLESS_WORDS * 300)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_text} gribble",
        f"{long_text} " + "GRIBBLE, snarfer! Plonk. " * 2_000,
    ]
    scored_df = score_toxicity(make_documents_df(spark, texts), chain)
    assert [
        row.doc_id for row in scored_df.where("rejected").select("doc_id").collect()
    ] == [len(texts) - 1]


def test_handles_duplicate_rows_conflicting_columns_and_empty_inputs(spark, chain):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "gribble plonk")] * 2),
        "term",
        "rejected",
        "p_toxic",
    )
    assert_columns_preserved(scored_df := score_toxicity(docs_df, chain), "term")
    assert [row.rejected for row in scored_df.collect()] == [True, True]
    assert score_toxicity(make_documents_df(spark, []), chain).isEmpty()
    row = score_toxicity(
        docs_df, train_chain(docs_df, make_labels_df(spark, []), CATEGORIES)
    ).first()
    assert (row.p_toxic, row.rejected) == (0.5, False)
