import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.support import documents, edge_case_rows, random_text, sample, split
from tests.support import evaluate_column, frame, collect_sorted_tuples, values
from tradelake.llm.quality import assess_quality, text_counts
from tradelake.llm.queries import quality_rules
from tradelake.llm.risk_control import Rule, binomial_cdf, calibrate_cutoffs


def reference_quality_counts(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def exact_binomial_cdf(successes: int, trials: int, probability: float) -> float:
    def log_pmf(count: int) -> float:
        return (
            math.log(math.comb(trials, count))
            + count * math.log(probability)
            + (trials - count) * math.log(1 - probability)
        )

    return sum(math.exp(log_pmf(count)) for count in range(successes + 1))


def test_text_counts_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "\n", "#| ", "\r\n", "É "], k=n % 60))
        for n in range(200)
    ]
    texts += [text for _, text in edge_case_rows()] + [
        "a " * 5,
        "a " * 6,
        "spam " * 30_000,
    ]
    actual = evaluate_column(
        spark,
        "text string",
        zip(texts),
        text_counts("text").dropFields("n_capitals", "n_lines"),
    )
    assert actual == [reference_quality_counts(text) for text in texts]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 86), (3, 200), (10, 10), (900, 20_000)]
    actual = evaluate_column(
        spark, "k long, n long", cases, binomial_cdf(col("k"), col("n"), 0.05)
    )
    assert actual == pytest.approx(
        [exact_binomial_cdf(*case, 0.05) for case in cases], rel=1e-9
    )


def test_calibration_selects_strictest_cutoffs_within_risk_bound(spark):
    rng = random.Random(7)
    scales = {"narrow": 1, "wide": 3, "scarce": 1}
    examples = [
        (stratum, n % 2 == 0, n % 3 > 0, rng.expovariate(1 / scale) + n % 2 * scale)
        for stratum, scale in scales.items()
        for n in range(60 if stratum == "scarce" else 3_000)
    ]
    examples_df = frame(
        spark, "stratum string, good boolean, held_out boolean, value double", examples
    )
    calibrations = calibrate_cutoffs(
        examples_df, [Rule("high", "value", 0.5, 50)], max_risk=0.05, confidence=0.95
    ).collect()
    assert {row.stratum for row in calibrations} == {"narrow", "wide"}
    for row in calibrations:
        holdout = [
            value
            for stratum, good, held_out, value in examples
            if stratum == row.stratum and good and held_out
        ]
        cutoff = row.cutoffs.high
        assert (row.n_good, row.n_rejected) == (
            len(holdout),
            sum(value > cutoff for value in holdout),
        )
        assert (
            row.p_value
            == pytest.approx(exact_binomial_cdf(row.n_rejected, row.n_good, 0.05))
            and row.p_value <= 0.05 / 3
        )
        next_stricter_cutoff = cutoff / 100 ** (1 / 23)
        assert (
            exact_binomial_cdf(
                sum(value > next_stricter_cutoff for value in holdout), row.n_good, 0.05
            )
            > 0.05 / 3
        )
        assert math.exp(-cutoff / scales[row.stratum]) <= 0.05


def test_quality_is_assessed_per_stratum(spark):
    def make_text(n: int, language: str | None) -> str:
        return random_text(n, 30).replace(
            " ", " | " if n % 5 == 0 or language == "table" else " "
        )

    rows = [
        (n, make_text(n, language), language)
        for n, language in enumerate([None, "table"] * 250 + ["rare"] * 10)
    ]
    labels = [
        (n, int(n % 5 > 0 or language == "table")) for n, _, language in rows[20:]
    ] + [(1, None), (None, 0)]
    docs_df = documents(spark, rows + edge_case_rows() + [(950, "word " * 50)])
    assessment = assess_quality(
        docs_df, frame(spark, "doc_id long, quality int", labels * 2)
    )
    expected_ids = [n for n, _, language in rows if n % 5 or language]
    assert values(assessment.kept, "doc_id") == [
        None,
        *expected_ids,
        905,
        906,
        906,
        907,
        907,
    ]
    assert assessment.kept.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(
        assessment.verdicts.filter("doc.id = 0"), "base_failed", "broken_rules"
    ) == [(False, ["symbols"])]


def test_empty_input_returns_no_verdicts(spark):
    assert (
        assess_quality(
            documents(spark, []), frame(spark, "doc_id long, quality int", [])
        ).verdicts.collect()
        == []
    )


def test_query_keeps_good_documents_and_rejects_bad_ones(spark, data_root):
    data_dir = data_root / "sf0.01"
    texts = dict(sample(data_dir, "documents", "doc_id", "text"))
    labels = dict(sample(data_dir, "labels", "doc_id", "quality"))
    verdicts = quality_rules(spark, str(data_dir)).collect()
    assert {row.doc_id: row[1:6] for row in verdicts} == {
        n: reference_quality_counts(text) for n, text in texts.items()
    }
    for row in verdicts:
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and not row.broken_rules)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in verdicts if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > 0
    )
