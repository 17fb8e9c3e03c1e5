"""Jobs that run each operator over the tables in an input directory, using production settings.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html), each stored as a Parquet file or directory named ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockside.llm import (
    capture_index,
    decontamination,
    jaccard,
    kneser_ney,
    language,
    pieces,
    quality,
    sentence_spans,
    toxicity,
    warc,
)
from dockside.sources.folder import Folder

_REPARTITION_SIZE_RANGE = range(4 << 20, 128 << 20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. A single file small enough to be one row group is repartitioned across all cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    file_size = Folder(spark, data_dir).file_size(f"{name}.parquet")
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if (file_size or 0) in _REPARTITION_SIZE_RANGE
        else df
    )


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` with a classifier chain (spam, then toxicity) trained on the labeled ones. Reject on toxicity only."""
    targets = labels.select(
        "doc_id", F.col("quality").eqNullSafe(0).alias("spam"), "toxic"
    )
    return toxicity.score_toxicity(
        docs, toxicity.train_chain(docs, targets, ["spam", "toxic"]), reject=["toxic"]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities and its predicted toxicity label."""
    scored = with_toxicity(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return scored.select(
        "doc_id", F.col("rejected").alias("toxic"), "p_toxic", "p_spam"
    )


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on 80% of the documents."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(1, of=5))
    model = kneser_ney.train_model(docs.where("NOT held_out"))
    scored = kneser_ney.score_texts(docs, model).withColumn(
        "train_tokens", F.lit(model.tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on each document. ``base_failed`` flags those too short or mostly repetitive."""
    base_failed = (F.col("n_words") < 50) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    )
    evaluated = quality.evaluate_quality(_read_texts(spark, data_dir)).withColumn(
        "base_failed", base_failed
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report what was removed."""
    return sentence_spans.remove_repeated_spans(_read_texts(spark, data_dir))


def piece_round_trips(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece IDs and check that decoding them reproduces the text."""
    vocabulary = pieces.Vocabulary.load(model_file or pieces.default_model_file())
    return pieces.encode_verified(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens", "ids", "round_trip"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and build the capture history of each URL."""
    records = warc.read_records(
        warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    )
    metadata_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    histories = capture_index.build_capture_histories(
        records.select(*metadata_cols, "url", "date")
    )
    return histories.select(
        *metadata_cols, "url_key", "timestamp", "capture_number", "position"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near-duplicates, and its link count."""
    return jaccard.cluster_near_duplicates(_read_texts(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with their match metrics."""
    with_leaks = decontamination.find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return with_leaks.select("doc_id", "contaminated", "item_ids", "leaks")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    prototypes = language.train_prototypes(docs.where("NOT held_out"))
    return language.identify_language(
        docs.select("doc_id", "held_out", "text"), prototypes
    ).drop("text")


JOBS = {
    job.__name__: job
    for job in (
        toxicity_scores,
        perplexity_scores,
        quality_verdicts,
        deduplicated_passages,
        piece_round_trips,
        archived_pages,
        near_duplicate_classes,
        benchmark_leaks,
        predicted_languages,
    )
}


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
