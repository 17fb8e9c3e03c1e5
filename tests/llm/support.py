"""Synthetic data and helpers for the text operator tests."""

import random

from pyspark.sql import functions as F

from tests.support import make_df

_SYLLABLES = "ka lo mi nu re sa ti vo ze bra dor fen gul hin".split()

# Synthetic texts that cover tokenization edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "12 34 !?",
    "ÉCOLE École école İstanbul STRASSE straße",
    "non breaking space\x0bvertical\x0cfeed\x1funit\x00nul\x85next",
    "日本語の文章です。中文也在这里！🙂🙂 𝔘𝔫𝔦 é",
    "line\r\nline\r\nline\n\n  \nline\r\n",
    "  two  spaces   three    and " + " " * 40 + "many ",
    "<s> </s> <unk> <0x41>",
]


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_prose(seed, num_sentences, sentence_length=10):
    all_words = words(seed, num_sentences * sentence_length)
    return " ".join(
        " ".join(all_words[i : i + sentence_length]).capitalize() + "."
        for i in range(0, len(all_words), sentence_length)
    )


def make_documents_df(spark, rows):
    """Build a multi-partition documents DataFrame from texts or (doc_id, text) pairs."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, "doc_id bigint, text string", pairs).coalesce(2)


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def with_conflicting_columns(df, *names):
    """Add the given columns and a few with edge-case names, each holding its own name as its value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*names, "_0", "a.b", "c `d`"))
    )


def assert_columns_preserved(result_df, *names):
    """Assert that the columns added by :func:`with_conflicting_columns` are intact and all column names are unique."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    row = result_df.collect()[0]
    assert all(row[name] == name for name in (*names, "_0", "a.b", "c `d`"))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
