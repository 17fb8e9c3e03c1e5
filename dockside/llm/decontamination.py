"""Benchmark decontamination: find training documents that contain benchmark items.

The items are indexed with BM25, and every passage of every document is run as a query against the index. Each item
that scores above a threshold is then verified by measuring how much of its question and answer the document contains.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.llm.arrays import (
    flatten_list_array,
    to_list_array,
    sizes_to_offsets,
    offsets_to_group_ids,
    run_offsets,
)
from dockside.llm.frames import (
    add_batch_columns,
    apply_with_passthrough,
    column_to_strings,
)
from dockside.llm.tokens import Tokens, hash_ngrams, words_only
from dockside.llm.wand import BlockMaxIndex
from dockside.session import SizeThreshold, materialize, materialize_as_parquet

WORDS_PER_INDEX = SizeThreshold("spark.dockside.llm.wordsPerIndex", 4_000_000)

_BLOCK_SIZE = 1 << 19
_LEAKS_SCHEMA = "array<struct<item_id: bigint, bm25: double, question_overlap: double, answer_overlap: double, run: bigint>>"


@dataclass(frozen=True)
class LeakRule:
    """Parameters that determine when a benchmark item counts as leaked.

    Terms are n-grams of ``term_words`` words, weighted by BM25 with ``k1`` and ``b``. An item is retrieved if a passage
    scores at least ``least_score`` times the item's score against itself. An item's word is *matched* if it is part of
    an n-gram of ``match_words`` words that also occurs in the document. The item has leaked if at least
    ``least_overlap`` of both its question and its answer are matched, or if the document quotes ``quoted_words``
    consecutive words from it.
    """

    term_words: int = 2
    k1: float = 1.2
    b: float = 0.75
    passage_words: int = 128
    least_score: float = 0.2
    match_words: int = 4
    least_overlap: float = 0.5
    quoted_words: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add ``leaks`` (the items found in ``text``, with match metrics), sorted ``item_ids`` and a ``contaminated`` flag.

    ``benchmark`` has an integer ``item_id`` and either ``question`` and ``answer``, or a ``text`` whose two halves are
    treated as question and answer. Case, punctuation and whitespace are ignored. Passages overlap by half and are at
    least twice as long as any item, so an item fits entirely in one passage regardless of its position or text length.

    Null text is treated as empty and uncontaminated. A missing question or answer counts as fully matched, items
    shorter than ``rule.match_words`` never match, and duplicate items count once.

    The documents are never shuffled. Each index is shipped with the tasks and holds roughly
    ``spark.dockside.llm.wordsPerIndex`` words. A larger benchmark is sharded into several indexes that share global
    statistics, and each shard takes one pass over the documents.
    """

    def add_leak_columns(df: DataFrame) -> DataFrame:
        df = df.withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))
        for shard_id, searcher in enumerate(_build_searchers(benchmark, rule)):
            df = add_batch_columns(
                materialize(df) if shard_id else df,
                f"more {_LEAKS_SCHEMA}",
                searcher,
                block_size=_BLOCK_SIZE,
            )
            df = df.withColumn("leaks", F.sort_array(F.concat("leaks", "more"))).drop(
                "more"
            )
        return df.withColumns(
            {
                "item_ids": F.array_distinct("leaks.item_id"),
                "contaminated": F.size("leaks") > 0,
            }
        )

    return apply_with_passthrough(docs, ["text"], add_leak_columns)


class _LeakSearcher:
    """Retrieves and verifies candidate items from one index shard, one block of documents at a time."""

    def __init__(self, items: pa.Table, stride: int, rule: LeakRule):
        self._rule, self._stride = rule, stride
        self._ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_numpy()
        self._offsets, words = flatten_list_array(items["words"])
        self._words = words.view(np.uint64)
        offsets, terms = flatten_list_array(items["terms"])
        self._index = BlockMaxIndex(
            terms.view(np.uint64),
            offsets_to_group_ids(offsets),
            flatten_list_array(items["weights"])[1],
        )

    def __call__(self, block: pa.RecordBatch) -> list:
        tokens = _words(column_to_strings(block))
        leaks = [[] for _ in range(len(block))]
        for row, scores in self._retrieved(tokens).items():
            ngram_index = _NgramIndex(
                tokens.hashes[tokens.offsets[row] : tokens.offsets[row + 1]],
                self._rule.match_words,
            )
            for item, score in scores.items():
                matched, longest_run = ngram_index.matches(
                    self._words[self._offsets[item] : self._offsets[item + 1]]
                )
                overlaps = [
                    part.mean() if len(part) else 1.0
                    for part in np.split(matched, [self._question_words[item]])
                ]
                if (
                    min(overlaps) >= self._rule.least_overlap
                    or longest_run >= self._rule.quoted_words
                ):
                    leaks[row].append(
                        (self._ids[item], round(score, 6), *overlaps, longest_run)
                    )
        return [leaks]

    def _retrieved(self, tokens: Tokens) -> dict[int, dict[int, float]]:
        """Return the best passage score by document and item. Passage ``p`` spans strides ``p`` and ``p + 1``."""
        terms, offsets = hash_ngrams(
            tokens.hashes, tokens.offsets, self._rule.term_words
        )
        positions, terms = self._index.known(terms)
        rows = np.searchsorted(offsets, positions, side="right") - 1
        passage_offsets = sizes_to_offsets(np.diff(offsets) // self._stride + 1)
        stride_ids = (positions - offsets[rows]) // self._stride
        passages = np.tile(passage_offsets[rows], 2) + np.concatenate(
            [stride_ids, np.maximum(stride_ids - 1, 0)]
        )
        passage_to_row = offsets_to_group_ids(passage_offsets)
        best_scores = defaultdict(dict)
        for passage, item, score in self._index.search(
            passages, np.tile(terms, 2), self._rule.least_score
        ):
            best_scores[passage_to_row[passage]][item] = max(
                score, best_scores[passage_to_row[passage]].get(item, 0)
            )
        return best_scores


class _NgramIndex:
    """A document's word n-gram hashes, sorted for binary search."""

    def __init__(self, words: np.ndarray, n: int):
        self._n = n
        self._runs = np.sort(self._runs_of(words))

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, int]:
        """Return a mask of ``words`` covered by shared n-grams, and the word count of the longest consecutive match."""
        ngrams = self._runs_of(words)
        is_shared = (
            self._runs.take(np.searchsorted(self._runs, ngrams), mode="clip") == ngrams
        )
        run_bounds = run_offsets(is_shared)
        longest_run = (
            np.diff(run_bounds)[is_shared[run_bounds[:-1]]] + self._n - 1
        ).max(initial=0)
        return np.convolve(is_shared, np.ones(self._n)) > 0, int(longest_run)

    def _runs_of(self, words: np.ndarray) -> np.ndarray:
        return hash_ngrams(words, np.array([0, len(words)]), self._n)[0]


def _build_searchers(benchmark: DataFrame, rule: LeakRule) -> Iterator[_LeakSearcher]:
    """Compute BM25 weights in Spark, then collect the postings to the driver one bounded-size shard at a time."""
    items = materialize_as_parquet(
        _tokenize_items(benchmark, rule).withColumn(
            "item", F.monotonically_increasing_id()
        )
    )
    num_items, total_words, max_words, avg_terms = items.agg(
        F.count("*"),
        F.sum(F.size("words")),
        F.max(F.size("words")),
        F.avg(F.size("terms")),
    ).first()
    if not num_items:
        return
    occurrences = items.select(
        "item", F.size("terms").alias("length"), F.explode("terms").alias("term")
    )
    postings = occurrences.groupBy("item", "length", "term").agg(
        F.count("*").alias("tf")
    )
    term_stats = postings.groupBy("term").agg(F.count("*").alias("df"))
    term_freq, doc_freq = F.col("tf"), F.col("df")
    saturation = (
        term_freq
        * (rule.k1 + 1)
        / (term_freq + rule.k1 * (1 - rule.b + rule.b * F.col("length") / avg_terms))
    )
    weight = F.log1p((num_items - doc_freq + 0.5) / (doc_freq + 0.5)) * saturation
    entries = F.sort_array(
        F.collect_list(F.struct("term", weight.alias("weight")))
    ).alias("entries")
    term_vectors = (
        postings.join(term_stats.hint("merge"), "term")
        .groupBy("item")
        .agg(entries, F.sum(weight).alias("own_score"))
    )
    normalized_weights = F.transform(
        "entries.weight", lambda value: value / F.col("own_score")
    )
    term_vectors = term_vectors.select(
        "item",
        F.col("entries.term").alias("terms"),
        normalized_weights.alias("weights"),
    )
    weighted_items = materialize_as_parquet(
        items.drop("terms").join(term_vectors.hint("merge"), "item")
    )
    num_shards = math.ceil(total_words / WORDS_PER_INDEX.of(benchmark))
    for shard_id in range(num_shards):
        shard = weighted_items.where(
            F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard_id
        )
        yield _LeakSearcher(
            shard.toArrow(), max(rule.passage_words // 2, max_words), rule
        )


def _tokenize_items(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the distinct items with their hashed ``words`` and ``terms`` and their ``question_words`` count."""
    has_answers = {"question", "answer"} <= set(benchmark.columns)

    def tokenize(block: pa.RecordBatch) -> tuple:
        tokens = _words(column_to_strings(block))
        question_words = (
            _words(column_to_strings(block, "question")).counts
            if has_answers
            else (tokens.counts + 1) // 2
        )
        terms, offsets = hash_ngrams(tokens.hashes, tokens.offsets, rule.term_words)
        return (
            to_list_array(tokens.offsets, tokens.hashes.view(np.int64)),
            to_list_array(offsets, terms.view(np.int64)),
            question_words,
        )

    text_cols = (
        [F.concat_ws(" ", "question", "answer").alias("text"), "question"]
        if has_answers
        else ["text"]
    )
    distinct_items = benchmark.select(
        F.col("item_id").cast("long"), *text_cols
    ).distinct()
    output_ddl = "words array<bigint>, terms array<bigint>, question_words bigint"
    items = add_batch_columns(
        distinct_items, output_ddl, tokenize, ["text", "question"]
    ).drop("text", "question")
    return items.where(F.size("words") >= max(rule.match_words, rule.term_words))


def _words(texts: list[str]) -> Tokens:
    return Tokens([text.replace("ß", "ss") for text in texts], words_only)
