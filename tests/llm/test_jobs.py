"""Tests for the jobs and the pipeline, using the sample tables and a synthetic corpus that exercises every stage."""

import zlib

import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from dockside.llm import __main__ as command_line
from dockside.llm import jobs
from dockside.llm.pieces import default_model_file
from dockside.session import materialize_as_parquet
from tests.llm.support import (
    assert_columns_preserved,
    collect_by_id,
    make_prose,
    with_conflicting_columns,
)
from tests.llm.test_jaccard import expected_clusters
from tests.llm.test_kneser_ney import ReferenceKneserNey
from tests.llm.test_quality import reference_counts
from tests.support import make_arrow_table, assert_same_rows, read_distinct_records

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(input_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            f"{input_dir}/{name}.parquet",
        )
    return str(input_dir)


def read_documents(input_dir):
    return sorted(
        read_distinct_records(input_dir, "documents"), key=lambda row: row["doc_id"]
    )


def test_quality_verdicts_match_reference_counts_and_labels(spark, larger_sample_dir):
    actual = collect_by_id(jobs.quality_verdicts(spark, larger_sample_dir))
    for doc in read_documents(larger_sample_dir):
        row, counts = actual[doc["doc_id"]], reference_counts(doc["text"])
        assert tuple(row)[1:7] == (*counts, counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (row.base_failed and row.kept)
    labels = [
        row
        for row in read_distinct_records(larger_sample_dir, "labels")
        if not actual[row["doc_id"]].base_failed
    ]
    assert sum(
        actual[row["doc_id"]].kept == row["quality"] for row in labels
    ) > 0.98 * len(labels)


def test_perplexity_model_uses_only_training_fold(spark, sample_dir):
    docs = read_documents(sample_dir)
    actual = collect_by_id(jobs.perplexity_scores(spark, sample_dir))
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1 for doc in docs]
    model = ReferenceKneserNey(
        [doc["text"] for doc, is_held_out in zip(docs, held_out) if not is_held_out], 3
    )
    assert len(actual) == len(docs)
    for doc, is_held_out in list(zip(docs, held_out))[::5]:
        n_tokens, n_known, *scores = model.scores(doc["text"])
        row = tuple(actual[doc["doc_id"]])
        assert row[1:5] == (
            is_held_out,
            n_tokens,
            n_known,
            model.plain.total(),
        ) and row[5:] == pytest.approx(scores)


def test_language_accuracy_on_held_out_documents(spark, larger_sample_dir):
    docs = read_documents(larger_sample_dir)
    actual = collect_by_id(jobs.predicted_languages(spark, larger_sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in actual.items()
    )
    is_correct = [
        actual[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in docs
        if actual[doc["doc_id"]].held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_toxicity_rejection_rates_on_held_out_documents(spark, largest_sample_dir):
    docs_df, labels_df = (
        jobs.read_table(spark, largest_sample_dir, name)
        for name in ("documents", "labels")
    )
    scored_df = jobs.with_toxicity(docs_df, labels_df.where("doc_id % 4 > 0")).join(
        labels_df.where("doc_id % 4 = 0"), "doc_id"
    )
    rejection_rates = dict(
        scored_df.selectExpr("toxic", "int(rejected) AS share")
        .groupBy("toxic")
        .avg("share")
        .collect()
    )
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01


def test_near_duplicate_clusters_match_brute_force_on_sample(spark, larger_sample_dir):
    texts = [doc["text"] for doc in read_documents(larger_sample_dir)]
    assert_same_rows(
        jobs.near_duplicate_classes(spark, larger_sample_dir), expected_clusters(texts)
    )


def test_benchmark_leaks_match_substring_search_on_sample(spark, larger_sample_dir):
    actual = collect_by_id(jobs.benchmark_leaks(spark, larger_sample_dir))
    items = read_distinct_records(larger_sample_dir, "benchmark")
    for doc in read_documents(larger_sample_dir):
        text = doc["text"].casefold()
        assert actual[doc["doc_id"]].item_ids == [
            item["item_id"] for item in items if item["text"].casefold() in text
        ]


def test_cli_writes_job_output(spark, sample_dir, out, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["piece_round_trips", "--input", sample_dir, "--output", out])
    actual = collect_by_id(spark.read.parquet(out))
    reference_tokenizer = sentencepiece.SentencePieceProcessor(default_model_file())
    for doc in read_documents(sample_dir):
        assert actual[doc["doc_id"]].round_trip and actual[
            doc["doc_id"]
        ].ids == reference_tokenizer.encode(doc["text"])


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    passage = make_prose("passage", 6)
    item = make_prose("item", 3)
    clean = {doc_id: make_prose(doc_id, 8) for doc_id in range(60)} | {
        60: None,
        61: "",
        62: make_prose("long", 9_000),
    }
    # Nonsense words stand in for abusive language.
    toxic = {
        doc_id: f"{make_prose(doc_id, 4)} Gribble snarfer gribble!"
        for doc_id in range(100, 121)
    }
    special_cases = {
        200: clean[1],
        201: f"{clean[2]} More.",
        202: f"{make_prose(202, 9)} {passage}",
        203: f"{passage} {make_prose(203, 9)}",
        204: passage,
        205: f"{make_prose(205, 9)} {item}",
        None: make_prose("no id", 8),
    }
    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in (clean | toxic | special_cases).items()
    ]
    labels = [(doc_id, None, int(doc_id in toxic)) for doc_id in [*clean, *toxic][:-1]]
    input_dir = write_corpus(
        tmp_path, documents=rows + rows[:1], labels=labels, benchmark=[(1, item)]
    )

    conflicting_names = ("rejected", "p_toxic", "row", "removed", "contaminated")
    docs_df = input_df = with_conflicting_columns(
        jobs.read_table(spark, input_dir, "documents"), *conflicting_names
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows_before = collect_by_id(docs_df)
        docs_df = materialize_as_parquet(stage(spark, docs_df, input_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(rows_before.keys() - collect_by_id(docs_df).keys())
    assert dropped_ids == [set(toxic), {200, 201}, {204}, {205}]
    assert_columns_preserved(
        tokenized_df := corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir),
        *conflicting_names,
    )
    expected = clean | {
        202: special_cases[202],
        203: make_prose(203, 9),
        None: special_cases[None],
    }
    assert_same_rows(
        tokenized_df.select("doc_id", "text", "n_chars", "round_trip"),
        [(doc_id, text, len(text or ""), True) for doc_id, text in expected.items()],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
