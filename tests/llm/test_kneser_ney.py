"""Tests for the sharded Kneser-Ney n-gram model against a recursive, dictionary-based reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from dockside.llm.kneser_ney import NgramModel, score_texts, train_model
from dockside.llm.kneser_ney.counting import TOKENS_PER_SHARD
from dockside.llm.kneser_ney.scoring import MAX_MAPPED_BYTES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support import settings

START, END = 0, 1


def tokens(text):
    return [
        *re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        ),
        END,
    ]


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.plain = Counter(token for text in texts for token in tokens(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts, estimates = Counter(counts.values()), [0]
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                estimates = [
                    k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[n] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = [START] * (self.order - 1) + tokens(text)
        return list(zip(*(padded[i:] for i in range(self.order))))

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.plain) + 1)
        )
        follower_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not follower_counts:
            return lower_order_prob
        count = follower_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(freq, 3)] for freq in follower_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(follower_counts.values())

    def scores(self, text):
        counts = [self.plain[token] for token in tokens(text)]
        smoothed_total = self.plain.total() + 0.5 * (len(self.plain) + 1)
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in counts)
        score = sum(
            freq * math.log10(self.chance(ngram))
            for ngram, freq in Counter(self.grams(text)).items()
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


def make_corpus(seed, count):
    """Generate skewed texts in which one word accounts for about a third of all tokens."""
    rng = random.Random(seed)
    vocabulary = ["The", *words(0, 900)]
    weights = [4, *(1 / rank for rank in range(1, 901))]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(60)))
        for _ in range(count)
    ]


TRAINING_TEXTS = [*make_corpus(1, 150), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4]]
SCORING_TEXTS = [
    *TRAINING_TEXTS[:10],
    *make_corpus(2, 30),
    *EDGE_CASE_TEXTS,
    "never seen before",
    "the end " * 100_000,
]


def assert_scores_match_reference(scored_df, order):
    reference = ReferenceKneserNey(TRAINING_TEXTS, order)
    actual = collect_by_id(scored_df)
    assert len(actual) == len(SCORING_TEXTS)
    for doc_id, text in enumerate(SCORING_TEXTS):
        assert tuple(actual[doc_id])[1:] == pytest.approx(
            reference.scores(text), rel=1e-9
        )


@pytest.fixture(scope="module")
def sharded(spark):
    with settings(spark, {TOKENS_PER_SHARD.setting: 200}):
        return train_model(make_documents_df(spark, TRAINING_TEXTS))


@pytest.mark.parametrize("order", [2, 4])
def test_single_shard_matches_reference(spark, order):
    model = train_model(make_documents_df(spark, TRAINING_TEXTS), order)
    assert_scores_match_reference(
        score_texts(make_documents_df(spark, SCORING_TEXTS), model), order
    )


def test_hot_word_split_across_shards_matches_reference(spark, sharded):
    assert sharded.layout.shards > 15 and max(sharded.layout.spreads) > 15
    assert sharded.discounts(2).tolist() != [0, 0.5, 1, 1.5]
    assert_scores_match_reference(
        score_texts(make_documents_df(spark, SCORING_TEXTS), sharded), 3
    )


def test_model_exceeding_memory_map_limit_matches_reference(spark, sharded):
    with settings(spark, {MAX_MAPPED_BYTES.setting: 0}):
        assert_scores_match_reference(
            score_texts(make_documents_df(spark, SCORING_TEXTS), sharded, waves=2), 3
        )
        assert score_texts(make_documents_df(spark, []), sharded, waves=1).isEmpty()


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey(TRAINING_TEXTS, 3)
    for context in [
        (START, START),
        ("the", "the"),
        ("unseen", "the"),
        ("unseen", "unseen"),
    ]:
        assert sum(
            model.chance((*context, word)) for word in [*model.plain, "unseen"]
        ) == pytest.approx(1)


def test_saved_model_loads_and_cannot_be_overwritten(spark, out):
    model = train_model(make_documents_df(spark, ["a b", "a c"]), folder=out)
    assert NgramModel.load(spark, out) == model and (
        model.tokens,
        model.vocabulary,
    ) == (6, 4)
    with pytest.raises(FileExistsError):
        train_model(make_documents_df(spark, ["a"]), folder=out)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, sharded):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "the the")] * 2), "shard", "block", "score"
    )
    assert_columns_preserved(
        scored_df := score_texts(docs_df, sharded), "shard", "block"
    )
    assert scored_df.count() == 2 and scored_df.distinct().count() == 1
    assert score_texts(make_documents_df(spark, []), sharded).isEmpty()
    row = score_texts(docs_df, train_model(docs_df.limit(0))).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
