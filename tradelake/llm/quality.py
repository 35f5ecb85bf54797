"""Quality filtering with cutoffs calibrated on labelled documents, using only built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tradelake.arguments import require_fraction
from tradelake.llm.risk_control import Rule, broken_rules, calibrate_cutoffs
from tradelake.llm.rows import document_key, unwrap_rows, wrap_rows
from tradelake.llm.skew import lookup
from tradelake.llm.text import WORD_PATTERN, indexes, let, lines, null_to_empty, words
from tradelake.staging import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.02, 2.0),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.95),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.1, 0.95),
    Rule("word_length", "try_divide(word_chars, n_words)", 8.0, 40.0),
)


class QualityAssessment(NamedTuple):
    verdicts: DataFrame
    """One row per document: its key ``doc``, its ``text_counts``, ``base_failed``, ``broken_rules`` and ``kept``."""
    cutoffs: DataFrame
    """The calibrated cutoffs for each stratum, with their test statistics."""
    kept: DataFrame
    """The input rows that pass all rules."""


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    holdout_share: float = 0.7,
) -> QualityAssessment:
    """Evaluate each document against two fixed rules, then against ``rules`` with cutoffs calibrated per stratum.

    The fixed rules reject texts with fewer than ten words (including null and empty texts) and texts with over 20%
    of their words in repeated five-word windows. Among good documents that pass them, the calibrated rules reject a
    fraction of at most ``max_false_rejection`` in every stratum, with probability ``confidence``. If a stratum has
    too few labels to guarantee this, only the fixed rules apply. Null is treated as its own stratum.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Null labels are ignored, a document is good if any of
    its labels is good, and duplicate texts count as one example. Duplicate rows get the same verdict.
    """
    require_fraction(holdout_share=holdout_share)
    key = document_key(stratum)
    columns = key, struct(stratum).alias("stratum"), xxhash64("text").alias("text_hash")
    doc_counts = materialize(docs.select(*columns, text_counts("text").alias("counts")))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    metrics = doc_counts.select("doc", "stratum", "text_hash", "counts.*")
    metrics = metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )

    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("good"))
    )
    labelled = metrics.filter("NOT base_failed").join(
        doc_labels, col("doc.id") == col("doc_id")
    )
    held_out = pmod("text_hash", lit(1_000)) < 1_000 * holdout_share
    examples = (
        labelled.drop("doc", "doc_id").distinct().withColumn("held_out", held_out)
    )
    cutoffs = calibrate_cutoffs(examples, rules, max_false_rejection, confidence)

    verdicts = lookup(metrics, cutoffs, ["stratum"], "n_good", "left").select(
        *metrics.drop("stratum", "text_hash").columns,
        broken_rules(rules, col("cutoffs")).alias("broken_rules"),
    )
    verdicts = verdicts.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )
    return QualityAssessment(
        verdicts,
        cutoffs,
        unwrap_rows(
            wrap_rows(docs, key).join(verdicts.filter("NOT kept"), "doc", "left_anti")
        ),
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts over the whole text. All counts are 0 for null text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier line), and ``n_repeat_words``
    (words covered by any five-word window that occurs more than once in the text).
    """
    text = null_to_empty(text)

    def build_counts(tokens: Column, text_lines: Column) -> Column:
        values = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(text_lines),
            "n_dup_lines": size(text_lines) - size(array_distinct(text_lines)),
            "n_repeat_words": when(
                _has_duplicate_window_hash(tokens), _count_repeated_words(tokens)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    nonblank_lines = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda tokens: let(
            nonblank_lines, lambda text_lines: build_counts(tokens, text_lines)
        ),
    )


def _map_windows(
    tokens: Column, func: Callable[[Column, list[Column]], Column]
) -> Column:
    """Apply ``func`` to each window's start index and words. Avoids ``slice``, which copies all words on every call."""
    starts = indexes(size(tokens) - (REPEAT_WINDOW - 1))
    return transform(
        starts,
        lambda start: func(
            start, [tokens[start + offset] for offset in range(REPEAT_WINDOW)]
        ),
    )


def _has_duplicate_window_hash(tokens: Column) -> Column:
    """Check whether any two windows share a hash. Most texts have no duplicates and can skip the sort."""
    window_hashes = _map_windows(tokens, lambda _, window: xxhash64(*window))
    return let(
        window_hashes, lambda hashes: size(array_distinct(hashes)) < size(hashes)
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate windows, found by sorting the windows and comparing adjacent entries."""

    def build_entry(start: Column, window: list[Column]) -> Column:
        return struct(concat_ws(" ", *window).alias("words"), start.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                get(sorted_windows, i - 1)["words"], get(sorted_windows, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(word_counts, lit(0), lambda total, count: total + count)

    return let(
        let(sort_array(_map_windows(tokens, build_entry)), find_duplicate_starts),
        count_covered_words,
    )
