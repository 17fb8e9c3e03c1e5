"""Deduplicate passages using a sliding window of sentences.

Implements the deduplication from Raffel et al., "Exploring the Limits of Transfer Learning with a Unified Text-to-Text
Transformer" (2020), with spans that adapt to very short and very long sentences. Long sentences are split as in
Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.llm.arrays import (
    RollingHash,
    chain,
    factorize,
    search_sorted_hashes,
    flatten_list_array,
    sizes_to_offsets,
    offsets_to_group_ids,
)
from dockside.llm.frames import (
    DOCUMENT_COLUMNS,
    add_batch_columns,
    iter_blocks,
    apply_with_passthrough,
    column_to_strings,
)
from dockside.llm.tokens import Tokens, code_points, spaced
from dockside.operators.skew import lookup
from dockside.session import materialize_as_parquet, transient_table

_SENTENCE_TERMINATORS = code_points(".!?…。！？؟।")
_CLOSING_PUNCTUATION = code_points("\"')]»”’")
_TEXT_KEY = ["doc_id", "text_hash"]
_RESULT_SCHEMA = (
    "text string, n_sentences bigint, n_removed_sentences bigint, n_removed_chars bigint, "
    "removed array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class SpanRule:
    """Span size settings. A span is normally ``sentences`` consecutive sentences.

    It is extended until it has ``least_words`` words, because a few short sentences can repeat by chance. It ends
    early once it has ``enough_words`` words, so that passages of one or two long sentences are also detected.

    A passage that starts or ends mid-sentence may contain no such span. Sentences are therefore split into *clauses* of
    up to ``clause_words`` words at content-defined boundaries, and the ``enough_words`` words from the start of each
    clause also form a span. As a result, no exact duplicate of ``clause_words + enough_words`` words (51 by default) is
    left intact.
    """

    sentences: int = 3
    least_words: int = 25
    enough_words: int = 30
    clause_words: int = 21


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove from ``text`` every sentence that is part of a previously seen span.

    Sentences end at a word with a trailing period, question mark or exclamation mark, and at line breaks. Spans are
    compared by their lowercased words. The first occurrence, by ``doc_id`` and then by position, is kept unless it
    overlaps a duplicate. If a sentence is only partly duplicated, only its fully duplicated clauses are removed. Adds
    ``n_sentences``, ``n_removed_sentences`` (fully removed ones), ``n_removed_chars`` and ``removed``, the half-open
    code point ranges in the original text. All other characters are unchanged.

    Null text stays null, and fully removed text becomes an empty string. Rows with the same ``doc_id`` are not
    deduplicated against each other. A row with a null ``doc_id`` is only deduplicated within its own text.

    The texts are shuffled once, to join them with the output of :func:`find_repeated_spans`.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        repeats_df = find_repeated_spans(df, rule).hint("shuffle_hash")
        joined_df = (
            df.withColumn("text_hash", F.xxhash64("text"))
            .join(repeats_df, _TEXT_KEY, "left")
            .drop("text_hash")
        )
        return add_batch_columns(
            joined_df,
            _RESULT_SCHEMA,
            lambda block: _remove_block_repeats(block, rule),
            ["text", "repeats"],
        ).drop("repeats")

    return apply_with_passthrough(docs, DOCUMENT_COLUMNS, deduplicate)


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return ``repeats`` per ``doc_id`` and ``text_hash``: the hashes of spans that also occur under a lower id.

    Each list covers a single text, so it stays small however many rows share an id. Only hashes and ids are shuffled,
    and hot keys, such as a span found in a third of all documents, are pre-aggregated and salted. Rows with a null id
    or text are skipped. Each step is materialized so that its shuffle files are freed before the next step runs.
    """

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            spans = _Spans(column_to_strings(block), rule)
            unique_indices, _ = factorize(spans.keys)
            text_keys = block.select(_TEXT_KEY).take(spans.owners[unique_indices])
            yield text_keys.append_column(
                "span", pa.array(spans.hashes[unique_indices].view(np.int64))
            )

    valid_df = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .dropna()
        .withColumn("text_hash", F.xxhash64("text"))
    )
    with transient_table(
        valid_df.mapInArrow(
            extract_spans, "doc_id bigint, text_hash bigint, span bigint"
        )
    ) as spans_df:
        id_ranges_df = spans_df.groupBy("span").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        shared_spans_df = materialize_as_parquet(
            id_ranges_df.where("first < last").drop("last")
        )
        duplicates_df = lookup(spans_df, shared_spans_df, ["span"]).where(
            "doc_id > first"
        )
        return materialize_as_parquet(
            duplicates_df.groupBy(*_TEXT_KEY).agg(
                F.collect_set("span").alias("repeats")
            )
        )


class _Spans:
    """The sorted spans of a block of texts. Span bounds, ``sentences`` and ``clauses`` are all word offsets."""

    def __init__(self, texts: Sequence[str], rule: SpanRule):
        self.words = Tokens(texts, spaced)
        is_sentence_end = _ends_sentence(self.words)
        self.sentences = _ends_to_offsets(is_sentence_end)
        self.clauses = _ends_to_offsets(
            _ends_clause(self.words.hashes, is_sentence_end, rule.clause_words)
        )
        clause_starts = self.clauses[:-1]
        spans = np.hstack(
            [
                _sentence_span_offsets(self.sentences, rule),
                [clause_starts, clause_starts + rule.enough_words],
            ]
        )
        starts, ends = spans[:, np.lexsort(spans[::-1])]
        text_indices = self.text_at(starts)
        is_distinct = (np.diff(starts, prepend=-1) != 0) | (
            np.diff(ends, prepend=-1) != 0
        )
        is_valid = is_distinct & (ends <= self.words.offsets[text_indices + 1])
        self.starts = starts[is_valid]
        self.ends = ends[is_valid]
        self.owners = text_indices[is_valid]
        self.hashes = RollingHash(self.words.hashes).of(self.starts, self.ends)
        self.keys = chain(self.hashes, self.owners.view(np.uint64))

    def text_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.words.offsets, word_indices, side="right") - 1

    def repeated_clauses(self, repeats: pa.Array) -> np.ndarray:
        """Return a mask of clauses in spans that are listed in their text's ``repeats`` or occur earlier in it."""
        offsets, hashes = flatten_list_array(repeats)
        repeat_keys = np.sort(
            chain(hashes.view(np.uint64), offsets_to_group_ids(offsets).view(np.uint64))
        )
        is_repeated = np.ones(len(self.keys), bool)
        is_repeated[np.unique(self.keys, return_index=True)[1]] = False
        is_repeated[search_sorted_hashes(repeat_keys, self.keys)[0]] = True
        start_clauses = np.searchsorted(self.clauses, self.starts[is_repeated])
        end_clauses = (
            np.searchsorted(self.clauses, self.ends[is_repeated], side="right") - 1
        )
        n_starts, n_ends = (
            np.bincount(idx, minlength=len(self.clauses))
            for idx in (start_clauses, end_clauses)
        )
        return np.cumsum(n_starts - n_ends)[:-1] > 0

    def sentence_counts(self, clause_mask: np.ndarray) -> np.ndarray:
        """Count, per text, the sentences whose clauses are all selected by ``clause_mask``."""
        unselected_offsets = sizes_to_offsets(~clause_mask)[
            np.searchsorted(self.clauses, self.sentences)
        ]
        return np.diff(
            np.searchsorted(
                self.sentences[:-1][np.diff(unselected_offsets) == 0],
                self.words.offsets,
            )
        )


def _ends_to_offsets(is_end: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(is_end) + 1])


def _ends_sentence(words: Tokens) -> np.ndarray:
    last_char = words.points[words.ends - 1]
    prev_char = words.points[np.maximum(words.ends - 2, words.starts)]
    is_end = np.isin(last_char, _SENTENCE_TERMINATORS) | (
        np.isin(last_char, _CLOSING_PUNCTUATION)
        & np.isin(prev_char, _SENTENCE_TERMINATORS)
    )
    line_starts = np.searchsorted(
        words.starts, np.flatnonzero(words.points == ord("\n"))
    )
    is_end[line_starts[line_starts > 0] - 1] = True
    return is_end


def _ends_clause(
    hashes: np.ndarray, is_sentence_end: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of clause ends: sentence ends, plus the first minimum-hash word of each window without one."""
    sentence_ids = sizes_to_offsets(is_sentence_end)
    window_starts = np.flatnonzero(
        sentence_ids[window_size:] == sentence_ids[:-window_size]
    )
    is_end = is_sentence_end.copy()
    if len(window_starts):
        is_end[
            window_starts
            + sliding_window_view(hashes.astype(np.uint16), window_size)[
                window_starts
            ].argmin(axis=1)
        ] = True
    return is_end


def _sentence_span_offsets(offsets: np.ndarray, rule: SpanRule) -> np.ndarray:
    """Return the word offsets, as rows [starts, ends], of the shortest spans starting and ending at each sentence."""
    n_sentences = len(offsets) - 1
    indices = np.arange(n_sentences)
    reversed_offsets = offsets[-1] - offsets[::-1]
    ranges = np.hstack(
        [
            [indices, _span_ends(offsets, rule)],
            [n_sentences - _span_ends(reversed_offsets, rule), n_sentences - indices],
        ]
    )
    return offsets[ranges[:, (ranges[0] >= 0) & (ranges[1] <= n_sentences)]]


def _span_ends(offsets: np.ndarray, rule: SpanRule) -> np.ndarray:
    """Return the end index of the shortest span starting at each sentence, given the sentences' word offsets."""
    min_ends, max_ends = (
        np.searchsorted(offsets, offsets[:-1] + n)
        for n in (rule.least_words, rule.enough_words)
    )
    return np.minimum(
        np.maximum(np.arange(len(min_ends)) + rule.sentences, min_ends), max_ends
    )


def _remove_block_repeats(block: pa.RecordBatch, rule: SpanRule) -> tuple:
    texts = column_to_strings(block)
    spans = _Spans(texts, rule)
    is_repeated = spans.repeated_clauses(block["repeats"])
    removed_clauses = np.flatnonzero(is_repeated)
    text_indices = spans.text_at(spans.clauses[removed_clauses])
    is_range_start = (np.diff(removed_clauses, prepend=-2) > 1) | (
        np.diff(text_indices, prepend=-1) > 0
    )
    text_starts = spans.words.text_starts[text_indices[is_range_start]]
    starts = (
        spans.words.starts[spans.clauses[removed_clauses[is_range_start]]] - text_starts
    )
    ends = (
        spans.words.ends[
            spans.clauses[removed_clauses[np.roll(is_range_start, -1)] + 1] - 1
        ]
        - text_starts
    )
    removed_ranges = [[] for _ in texts]
    for row, start, end in zip(
        text_indices[is_range_start].tolist(), starts.tolist(), ends.tolist()
    ):
        removed_ranges[row].append(_extend_over_whitespace(texts[row], start, end))
    not_null = block["text"].is_valid().to_pylist()
    cleaned_texts = [
        _remove_ranges(text, ranges) if is_valid else None
        for text, ranges, is_valid in zip(texts, removed_ranges, not_null)
    ]
    n_removed_chars = [
        sum(end - start for start, end in ranges) for ranges in removed_ranges
    ]
    return (
        cleaned_texts,
        spans.sentence_counts(np.ones_like(is_repeated)),
        spans.sentence_counts(is_repeated),
        n_removed_chars,
        removed_ranges,
    )


def _extend_over_whitespace(text: str, start: int, end: int) -> tuple[int, int]:
    """Extend a removal range over the whitespace on one side, preserving the side with more line breaks."""
    left, right = start, end
    while left and text[left - 1].isspace():
        left -= 1
    while right < len(text) and text[right].isspace():
        right += 1
    if left == 0 or right == len(text):
        return left, right
    return (
        (left, end)
        if text.count("\n", end, right) > text.count("\n", left, start)
        else (start, right)
    )


def _remove_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    offsets = [0, *(offset for bounds in ranges for offset in bounds), len(text)]
    return "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
