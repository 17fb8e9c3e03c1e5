"""Corpus preprocessing pipeline: toxicity filtering, near-duplicate and substring dedup, decontamination, tokenization.

Each stage consumes the output of the previous one, and all but the last preserve the input columns regardless of
their names. Empty input produces empty output at every stage. The input directory contains ``documents``, ``labels``
and ``benchmark``, as described in :mod:`dockside.llm.jobs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockside.llm import decontamination, jaccard, pieces, sentence_spans
from dockside.llm.frames import DOCUMENT_COLUMNS, apply_preserving_columns
from dockside.llm.jobs import read_table, with_toxicity
from dockside.session import materialize_as_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier chain trained on the labelled documents.

    Null and empty texts are scored as having no informative words, and duplicate rows get the same result. If there
    are no labels, all documents are kept.
    """
    labels = read_table(spark, sf_dir, "labels")
    return apply_preserving_columns(
        docs,
        DOCUMENT_COLUMNS,
        lambda df: with_toxicity(df, labels).where("NOT rejected"),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the lowest id in each cluster.

    Null and blank texts never match other documents, so they are kept. Duplicate rows are reduced to one.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans after their first occurrence, and drop documents that become empty as a result.

    If ``n_chars`` is present, it is recomputed for modified texts. Texts that were already null or empty are unchanged,
    and rows with the same id are not treated as duplicates of each other.
    """

    def transform(df: DataFrame) -> DataFrame:
        was_modified = F.col("n_removed_chars") > 0
        deduped_df = sentence_spans.remove_repeated_spans(df).where(
            ~was_modified | (F.col("text") != "")
        )
        if "n_chars" not in df.columns:
            return deduped_df
        text_length = F.length("text").cast(df.schema["n_chars"].dataType)
        return deduped_df.withColumn(
            "n_chars", F.when(was_modified, text_length).otherwise(F.col("n_chars"))
        )

    return apply_preserving_columns(docs, [*DOCUMENT_COLUMNS, "n_chars"], transform)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicate rows get the same result."""

    def transform(df: DataFrame) -> DataFrame:
        return decontamination.find_leaks(
            df, read_table(spark, sf_dir, "benchmark")
        ).where("NOT contaminated")

    return apply_preserving_columns(docs, DOCUMENT_COLUMNS, transform)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model_file: str | None = None
) -> DataFrame:
    """Add SentencePiece ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text).

    Null and empty texts produce no ids. Existing columns with these names are overwritten.
    """
    return pieces.encode_verified(
        docs, pieces.Vocabulary.load(model_file or pieces.default_model_file())
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
