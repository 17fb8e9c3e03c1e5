"""Toxicity scoring with a classifier chain.

Each category has a logistic regression model over a text's terms and the predicted probabilities of the preceding
categories (Read et al., "Classifier Chains for Multi-label Classification", 2011). Training uses out-of-fold
predictions for those probabilities, so later models learn how reliable the earlier ones are on unseen text.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockside.llm.arrays import (
    chain,
    factorize,
    search_sorted_hashes,
    flatten_list_array,
    to_list_array,
    sizes_to_offsets,
    offsets_to_group_ids,
)
from dockside.llm.frames import add_batch_columns, iter_blocks, column_to_strings
from dockside.llm.tokens import Tokens, words_and_symbols
from dockside.session import materialize_as_parquet

_STEM_LENGTHS = (4, 6)
_PRIOR_TOKENS = 20
_INTERCEPT_PENALTY = 1e-3
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a classifier chain.

    At most ``max_documents`` labelled documents are sampled by a hash of their id. Each model selects up to
    ``max_features`` terms whose association with its category has a G statistic of at least ``least_evidence``.
    These limits bound the data fitted in a single process. ``penalty`` is the L2 regularization strength.
    """

    max_documents: int = 20_000
    folds: int = 4
    max_features: int = 1_000
    least_evidence: float = 15.0
    penalty: float = 0.003


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


@dataclass(frozen=True)
class ClassifierChain:
    """A trained classifier chain.

    ``links`` holds one weight vector per category, in chain order. Each has the weights of the sorted ``terms``,
    then the intercept, then the weights of the preceding categories' probabilities.
    """

    categories: Sequence[str]
    terms: np.ndarray
    links: Sequence[np.ndarray]

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return predicted probabilities with one row per category and one column per text."""
        features = _extract_features(texts, self.terms)
        chain_inputs = np.ones((1, len(texts)))
        for weights in self.links:
            chain_inputs = np.vstack(
                [chain_inputs, _sigmoid(_margins(features, chain_inputs, weights))]
            )
        return chain_inputs[1:]


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Train a chain over ``categories``, which are 0/1 or boolean columns of ``labels``, joined on ``doc_id``.

    Conflicting labels resolve to positive, and documents with a missing id, text or label are dropped. Documents are
    deduplicated by id, and identical texts are assigned to the same fold. With no training examples, every probability
    is 0.5. Term counting and feature selection run in Spark, separately for each held-out fold.
    """
    examples = _build_training_examples(docs, labels, categories, config)
    selected = _select_terms(examples, len(categories), config)
    hashes = selected["term"].to_numpy().view(np.uint64)
    terms = np.unique(hashes)
    features, folds, targets = _training_matrix(examples, terms, len(categories))
    chain_inputs, links = np.ones((1, features.height)), []
    for category, target in enumerate(targets):

        def fit_excluding_fold(fold: int) -> np.ndarray:
            model_terms = hashes[
                (selected["category"].to_numpy() == category)
                & (selected["left_out"].to_numpy() == fold)
            ]
            return _fit_logistic_regression(
                features,
                np.isin(terms, model_terms),
                chain_inputs,
                target,
                folds != fold,
                config.penalty,
            )

        links.append(fit_excluding_fold(config.folds))
        if len(links) < len(categories):
            margins = np.array(
                [
                    _margins(features, chain_inputs, fit_excluding_fold(fold))
                    for fold in range(config.folds)
                ]
            )
            chain_inputs = np.vstack(
                [chain_inputs, _sigmoid(margins[folds, np.arange(features.height)])]
            )
    return ClassifierChain(tuple(categories), terms, links)


def score_toxicity(
    docs: DataFrame,
    model: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``p_<category>`` per category and ``rejected``, true if any category in ``reject`` exceeds ``threshold``.

    ``reject`` defaults to all categories. Texts are not truncated. A null text is treated as empty, so it scores the
    same as a text with none of the model's terms. No shuffle is required.
    """
    reject_indices = [
        model.categories.index(category)
        for category in (model.categories if reject is None else reject)
    ]

    def score_block(block: pa.RecordBatch) -> list[np.ndarray]:
        probabilities = model.probabilities(column_to_strings(block))
        return [*probabilities, (probabilities[reject_indices] > threshold).any(axis=0)]

    return add_batch_columns(
        docs,
        "".join(f"`p_{name}` double, " for name in model.categories)
        + "rejected boolean",
        score_block,
    )


def _terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term hashes, the text index of each term, and the token count of each text.

    Terms are the tokens plus prefixes of longer tokens, which act as stems shared by inflected forms.
    """
    tokens = Tokens(texts, words_and_symbols)
    hashes = [tokens.hashes]
    text_indices = [tokens.owners]
    for stem_length in _STEM_LENGTHS:
        long_tokens = np.flatnonzero(tokens.ends - tokens.starts > stem_length)
        hashes.append(
            ~tokens.characters.of(
                tokens.starts[long_tokens], tokens.starts[long_tokens] + stem_length
            )
        )
        text_indices.append(text_indices[0][long_tokens])
    return np.concatenate(hashes), np.concatenate(text_indices), tokens.counts


def _extract_features(texts: Sequence[str], terms: np.ndarray) -> SparseMatrix:
    """Return the square root of each term's smoothed relative frequency, so an isolated word has little weight."""
    hashes, text_indices, token_counts = _terms(texts)
    matched, columns = search_sorted_hashes(terms, hashes)
    flat_indices, counts = np.unique(
        text_indices[matched] * len(terms) + columns, return_counts=True
    )
    rows, columns = np.divmod(flat_indices, len(terms))
    return SparseMatrix(
        rows,
        columns,
        np.sqrt(counts / (token_counts[rows] + _PRIOR_TOKENS)),
        len(texts),
    )


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> DataFrame:
    targets = F.array(
        *(F.max((F.col(name).cast("int") > 0).cast("int")) for name in categories)
    )
    labelled_df = (
        labels.groupBy("doc_id")
        .agg(targets.alias("targets"))
        .where(~F.exists("targets", F.isnull))
    )
    matched_df = labelled_df.join(
        docs.select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    sample_df = materialize_as_parquet(
        matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(config.max_documents)
    )
    joined_df = (
        docs.select("doc_id", "text").dropna().join(F.broadcast(sample_df), "doc_id")
    )
    deduplicated_df = joined_df.groupBy("doc_id", "targets").agg(
        F.max("text").alias("text")
    )
    return materialize_as_parquet(
        deduplicated_df.withColumn(
            "fold", F.pmod(F.xxhash64("text"), F.lit(config.folds))
        )
    )


def _select_terms(
    examples: DataFrame, num_categories: int, config: TrainingConfig
) -> pa.Table:
    """Select the top terms by G statistic for each ``category`` and held-out fold (``left_out``).

    ``left_out == config.folds`` means that no fold is held out.
    """

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            hashes, text_indices, _ = _terms(column_to_strings(block))
            unique_indices, _ = factorize(chain(hashes, text_indices.view(np.uint64)))
            rows = block.select(["fold", "targets"]).take(text_indices[unique_indices])
            yield rows.append_column(
                "term", pa.array(hashes[unique_indices].view(np.int64))
            )

    held_out_folds = range(config.folds + 1)
    model_keys = [
        (category, fold)
        for category in range(num_categories)
        for fold in held_out_folds
    ]
    count_aggs = [
        F.count_if(F.col("fold") != fold).alias(f"all_{fold}")
        for fold in held_out_folds
    ] + [
        F.count_if((F.col("fold") != fold) & (F.col("targets")[category] == 1)).alias(
            f"positive_{category}_{fold}"
        )
        for category, fold in model_keys
    ]
    totals = examples.agg(*count_aggs).first()

    def build_candidate(category: int, fold: int) -> Column:
        positive_col = f"positive_{category}_{fold}"
        total_col = f"all_{fold}"
        g_statistic = _g_statistic(
            F.col(positive_col),
            F.col(total_col),
            totals[positive_col],
            totals[total_col],
        )
        return F.struct(
            F.lit(category).alias("category"),
            F.lit(fold).alias("left_out"),
            g_statistic.alias("evidence"),
        )

    by_term = examples.mapInArrow(
        explode_terms, "fold bigint, targets array<int>, term bigint"
    ).groupBy("term")
    term_counts_df = by_term.agg(*count_aggs).where(F.col(f"all_{config.folds}") > 1)
    candidates_df = term_counts_df.select(
        "term", F.inline(F.array(*(build_candidate(*key) for key in model_keys)))
    )
    rank = F.row_number().over(
        Window.partitionBy("category", "left_out").orderBy(F.desc("evidence"), "term")
    )
    significant_df = candidates_df.where(F.col("evidence") >= config.least_evidence)
    return (
        significant_df.withColumn("rank", rank)
        .where(F.col("rank") <= config.max_features)
        .toArrow()
    )


def _g_statistic(
    positive_freq: Column, doc_freq: Column, positives: int, total: int
) -> Column:
    """Return the G statistic of a term found in ``doc_freq`` documents, of which ``positive_freq`` are positive.

    The result is 0 unless the term is positively associated with the label.
    """

    def sum_xlogx(*counts: Column | int) -> Column:
        return sum(
            F.lit(count) * F.log(F.greatest(F.lit(count), F.lit(1))) for count in counts
        )

    cells = sum_xlogx(
        positive_freq,
        doc_freq - positive_freq,
        positives - positive_freq,
        total - positives - doc_freq + positive_freq,
        total,
    )
    marginals = sum_xlogx(doc_freq, total - doc_freq, positives, total - positives)
    return F.when(
        positive_freq * total > doc_freq * positives, 2 * (cells - marginals)
    ).otherwise(0.0)


def _training_matrix(
    examples: DataFrame, terms: np.ndarray, num_categories: int
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Collect the feature matrix, fold assignments and per-category targets, ordered by ``doc_id``."""

    def featurize_block(block: pa.RecordBatch) -> tuple:
        features = _extract_features(column_to_strings(block), terms)
        offsets = sizes_to_offsets(np.bincount(features.rows, minlength=len(block)))
        return to_list_array(offsets, features.columns), to_list_array(
            offsets, features.values
        )

    table = (
        add_batch_columns(
            examples, "columns array<int>, values array<double>", featurize_block
        )
        .drop("text")
        .toArrow()
    )
    table = table.sort_by("doc_id")
    (offsets, columns), (_, values) = flatten_list_array(
        table["columns"]
    ), flatten_list_array(table["values"])
    targets = flatten_list_array(table["targets"])[1].reshape(-1, num_categories).T
    return (
        SparseMatrix(offsets_to_group_ids(offsets), columns, values, len(table)),
        table["fold"].to_numpy(),
        targets,
    )


def _margins(
    features: SparseMatrix, chain_inputs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return features.times(weights) + weights[-len(chain_inputs) :] @ chain_inputs


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _fit_logistic_regression(
    features: SparseMatrix,
    term_mask: np.ndarray,
    chain_inputs: np.ndarray,
    target: np.ndarray,
    row_mask: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression on the selected rows, using the selected terms and ``chain_inputs``."""
    entry_mask = row_mask[features.rows] & term_mask[features.columns]
    features = SparseMatrix(
        features.rows[entry_mask],
        features.columns[entry_mask],
        features.values[entry_mask],
        features.height,
    )
    penalties = np.full(len(term_mask) + len(chain_inputs), penalty)
    penalties[len(term_mask)] = _INTERCEPT_PENALTY

    def sum_by_feature(sparse: np.ndarray, dense: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.bincount(features.columns, sparse, len(term_mask)), dense.sum(axis=1)]
        )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = _margins(features, chain_inputs, weights)
        errors = (_sigmoid(margins) - target) * row_mask
        loss = (
            np.logaddexp(0, margins) - target * margins
        ) @ row_mask + penalties @ weights**2 / 2
        return (
            loss,
            sum_by_feature(
                features.values * errors[features.rows], chain_inputs * errors
            )
            + penalties * weights,
        )

    return _minimize_lbfgs(
        objective,
        sum_by_feature(features.values**2, chain_inputs**2 * row_mask) / 4 + penalties,
    )


def _minimize_lbfgs(objective: Callable, hessian_diag: np.ndarray) -> np.ndarray:
    """Minimize a strictly convex function with L-BFGS from the origin, preconditioned by a Hessian diagonal estimate."""
    point, history = np.zeros(len(hessian_diag)), []
    loss, gradient = objective(point)
    while True:
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        direction /= hessian_diag
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ (grad_diff / hessian_diag))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        if gradient @ direction <= 1e-7 * (1 + loss):
            return point
        while (trial := objective(point - direction))[0] > loss - 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        history = [
            *history[1 - _LBFGS_HISTORY_SIZE :],
            (-direction, trial[1] - gradient),
        ]
        point, (loss, gradient) = point - direction, trial
