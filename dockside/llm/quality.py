"""Heuristic quality filters, defined as a table of thresholds and compiled into one projection of built-in functions.

The rules follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher" (2021).
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.llm.frames import apply_with_passthrough


class Threshold(NamedTuple):
    """Inclusive lower and upper bounds for a metric. ``None`` means unbounded on that side."""

    measure: str
    least: float | None
    most: float | None


THRESHOLDS = (
    Threshold("n_words", 50, 100_000),
    Threshold("mean_word_length", 3, 10),
    Threshold("symbol_ratio", None, 0.1),
    Threshold("capital_ratio", None, 0.4),
    Threshold("letterless_word_ratio", None, 0.2),
    Threshold("stop_word_ratio", 0.05, None),
    Threshold("repeat_word_ratio", None, 0.5),
    Threshold("dup_line_ratio", None, 0.3),
    Threshold("bullet_line_ratio", None, 0.9),
    Threshold("ellipsis_line_ratio", None, 0.3),
)

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the be to of and that have with a in is it for as on was".split(),
    *"der die das und den von zu mit sich auf für ist nicht ein eine".split(),
    *"le la les de des du et un une en que dans pour sur".split(),
    *"el los las del y se no por con para una es".split(),
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WINDOW_WORDS = 3


def evaluate_quality(
    docs: DataFrame,
    thresholds: Iterable[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add columns for each text's counts, :data:`RATIOS`, failed metrics (``failed_rules``) and ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_symbols`` counts the characters
    ``#*$%&|<>``, ``n_dup_lines`` the lines that duplicate an earlier one, and ``n_repeat_words`` the words covered by
    any trigram that occurs more than once. ``thresholds`` are (measure, least, most) rows for any count or ratio, and
    can come from a small config table, for example.

    Null text is treated as empty: all its counts and ratios are 0, so the default rules reject it. A text of ``n``
    words takes ``O(n log n)`` time however repetitive it is. Rows are evaluated independently, with no shuffle or
    Python UDF.
    """
    rules = [Threshold(*threshold) for threshold in thresholds]
    metric_names = {
        *RATIOS,
        *(count_name for pair in RATIOS.values() for count_name in pair),
    }
    if unknown := {rule.measure for rule in rules} - metric_names:
        raise ValueError(
            f"Unknown measures {sorted(unknown)}; choose from {sorted(metric_names)}"
        )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words_and_lines = F.struct(
        F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]"), "").alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ).alias("lines"),
    )
    stop_word_variants = {
        to_case(word)
        for word in stop_words
        for to_case in (str.lower, str.title, str.upper)
    }
    count_fns = _count_expressions(text, sorted(stop_word_variants))

    def compute_counts(parts: Column) -> Column:
        return F.struct(
            *(
                fn(parts.words, parts.lines).cast("long").alias(name)
                for name, fn in count_fns.items()
            )
        )

    def apply_rules(counts: Column) -> Column:
        values = {name: counts[name] for name in count_fns}
        values |= {
            name: counts[num] / F.greatest(counts[denom], F.lit(1))
            for name, (num, denom) in RATIOS.items()
        }
        violations = [
            F.when(_violates_threshold(values[rule.measure], rule), rule.measure)
            for rule in rules
        ]
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        values |= {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0}
        return F.struct(*(value.alias(name) for name, value in values.items()))

    result = _let(_let(words_and_lines, compute_counts), apply_rules)
    return apply_with_passthrough(
        docs,
        ["text"],
        lambda df: df.withColumn("verdict", result).select(*df.columns, "verdict.*"),
    )


def _count_expressions(
    text: Column, stop_words: list[str]
) -> dict[str, Callable[[Column, Column], Column]]:
    """Map each count's name to a function that builds its expression from the text's words and lines."""

    def count_if(values: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(values, predicate))

    def has_no_letters(word: Column) -> Column:
        return ~word.between("a", "zz") & ~word.rlike(r"\p{L}")

    return {
        "n_words": lambda words, lines: F.size(words),
        "word_chars": lambda words, lines: F.length(F.concat_ws("", words)),
        "n_symbols": lambda words, lines: F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": lambda words, lines: F.size(lines)
        - F.size(F.array_distinct(lines)),
        "n_repeat_words": lambda words, lines: _count_repeated_words(words),
        "n_lines": lambda words, lines: F.size(lines),
        "n_capitals": lambda words, lines: F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letterless_words": lambda words, lines: count_if(words, has_no_letters),
        "n_stop_words": lambda words, lines: count_if(
            words, lambda word: word.isin(stop_words)
        ),
        "n_bullet_lines": lambda words, lines: count_if(
            lines, lambda line: line.rlike(r"\A\s*[-*•‣◦]\s")
        ),
        "n_ellipsis_lines": lambda words, lines: count_if(lines, _ends_with_ellipsis),
    }


def _ends_with_ellipsis(line: Column) -> Column:
    return _let(
        F.rtrim(line, F.lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Each is encoded as its words plus its index, so duplicates sort together."""

    def encode_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ",
            *(F.get(words, start + i) for i in range(_WINDOW_WORDS)),
            start.cast("string"),
        )

    def count_covered_words(entries: Column) -> Column:
        def filter_duplicates(ngrams: Column) -> Column:
            return F.filter(
                entries,
                lambda _, i: ngrams[i].isin(F.get(ngrams, i - 1), F.get(ngrams, i + 1)),
            )

        duplicates = _let(
            F.transform(
                entries, lambda entry: F.substring_index(entry, " ", _WINDOW_WORDS)
            ),
            filter_duplicates,
        )
        starts = F.transform(
            duplicates, lambda entry: F.substring_index(entry, " ", -1).cast("int")
        )
        word_indices = F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
            )
        )
        return F.size(F.array_distinct(word_indices))

    encoded_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), encode_ngram
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS,
        _let(F.sort_array(encoded_ngrams), count_covered_words),
    ).otherwise(0)


def _violates_threshold(value: Column, rule: Threshold) -> Column:
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once. The optimizer could inline a plain alias into a loop."""
    return F.transform(F.array(value), body)[0]
