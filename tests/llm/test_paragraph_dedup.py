import random
import re
from collections import Counter
from itertools import groupby

import pytest

from tests.llm.support import (
    brute_force_components,
    documents,
    lower_ascii,
    edge_case_rows,
    random_text,
    sample,
    shingles,
    split,
)
from tests.support import assert_same_rows, collect_sorted_tuples
from tradelake.llm.minhash import Banding
from tradelake.llm.paragraph_dedup import deduplicate_paragraphs
from tradelake.llm.queries import paragraph_dedup


def reference_paragraph_dedup(rows: list[tuple]) -> list[tuple]:
    occurrences = {}
    for doc_id, text in rows:
        for line_no, line in enumerate((text or "").split("\n")):
            if split(line):
                occurrences.setdefault(line, []).append(
                    (doc_id is not None, doc_id, line_no)
                )
    shingle_sets = {line: set(shingles(split(line.lower()), 5)) for line in occurrences}

    def is_near_duplicate(left: str, right: str) -> bool:
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        return 5 * n_shared >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        )

    canonical = {
        line: min(min(occurrences[member]) for member in cluster)[1:]
        for line, cluster in brute_force_components(
            shingle_sets, is_near_duplicate
        ).items()
    }
    results = []
    for doc_id, text in rows:
        lines, removed = list(enumerate((text or "").split("\n"))), []
        paragraphs = [
            (line_no, len(split(line)), *canonical[line])
            for line_no, line in lines
            if split(line)
        ]
        short_runs, copied_words = [], Counter()
        for is_duplicate, run in groupby(
            paragraphs,
            lambda paragraph, current_id=doc_id: paragraph[2:]
            != (current_id, paragraph[0]),
        ):
            run = list(run)
            if is_duplicate and (
                sum(paragraph[1] for paragraph in run) >= 50 or run == paragraphs
            ):
                removed += run
            elif is_duplicate:
                short_runs.append(run)
                for _, n_words, source_id, _ in run:
                    copied_words[source_id] += n_words
        for run in short_runs:
            if any(copied_words[source_id] >= 20 for _, _, source_id, _ in run):
                removed = sorted(removed + run)
        cleaned_text = "\n".join(
            line
            for line_no, line in lines
            if line_no not in [paragraph[0] for paragraph in removed]
        )
        results.append((doc_id, text, text and cleaned_text, removed))
    return remove_repeated_windows(results)


def remove_repeated_windows(rows: list[tuple]) -> list[tuple]:
    first_doc_by_window, results = {}, []
    for doc_id, original_text, text, removed in sorted(
        rows, key=lambda row: (row[0] is not None, row[0])
    ):
        remaining_words, spans = re.finditer(r"[^ \t-\r]+", lower_ascii(text)), []
        words, removed_lines = split(lower_ascii(original_text)), {
            paragraph[0] for paragraph in removed
        }
        lines = enumerate((original_text or "").split("\n"))
        word_matches = [
            None if line_no in removed_lines else next(remaining_words)
            for line_no, line in lines
            for _ in split(line)
        ]
        for start in range(len(words) - 49):
            is_duplicate = (
                first_doc_by_window.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            )
            if is_duplicate and (
                window_matches := [
                    match for match in word_matches[start : start + 50] if match
                ]
            ):
                overlaps = spans and window_matches[0].start() < spans[-1][1]
                spans.append(
                    (
                        spans.pop()[0] if overlaps else window_matches[0].start(),
                        window_matches[-1].end(),
                    )
                )
        passages = [text[start:end] for start, end in spans]
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        results.append((doc_id, text, removed, passages))
    return results


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.8, 0.95, 1])
def test_banding_uses_minimum_bands_for_target_recall(similarity):
    banding = Banding.for_recall(similarity, 0.999)
    assert banding.collision_probability(similarity) >= 0.999
    assert (
        banding._replace(bands=banding.bands - 1).collision_probability(similarity)
        < 0.999
    )


def test_dedup_matches_brute_force_with_skewed_buckets(spark):
    hot_paragraph = random_text("hot", 100)
    boilerplate = random_text("stock", 12)
    chain_words = random_text("chain", 200).split()
    short_lines = "\n\n".join(random_text(f"short {n}", 20) for n in range(3))
    rows = [
        (
            n,
            f"{boilerplate}\n{random_text(n, 30)}\n{apply_random_edits(hot_paragraph, n, n % 5)}\n",
        )
        for n in range(70)
    ]
    rows += [(100 + n, " ".join(chain_words[10 * n : 10 * n + 94])) for n in range(8)]
    rows += [
        (120, short_lines),
        (121, f"{random_text(121, 9)}\n{short_lines.upper()}"),
        (122, f"{random_text(122, 50)}\n" * 3),
    ]
    shared_passage = (
        f"{random_text('first half', 25)}\n{random_text('second half', 25)}"
    )
    too_short = random_text("too short", 49)
    rows += [
        (
            n,
            f"{random_text(n, 60)} {shared_passage} {random_text(-n - 900, 60)} {too_short} {n}",
        )
        for n in range(130, 134)
    ]
    rows += edge_case_rows()
    docs = documents(spark, rows)
    cleaned = deduplicate_paragraphs(docs, recall=0.99999, block_size=16)
    assert cleaned.columns == [*docs.columns, "removed", "passages"]
    actual = collect_sorted_tuples(cleaned, "doc_id", "text", "removed", "passages")
    assert_same_rows(actual, reference_paragraph_dedup(rows))
    texts = {doc_id: text for doc_id, text, *_ in actual}
    assert (
        shared_passage in texts[130]
        and shared_passage not in texts[131]
        and too_short in texts[131]
    )
    assert (
        texts[5] == f"{boilerplate}\n{random_text(5, 30)}\n"
        and texts[107] == ""
        and texts[121] == f"{random_text(121, 9)}\n\n"
    )


def test_deduplicates_short_and_edited_copies_but_keeps_isolated_boilerplate(spark):
    head = random_text("head", 15)
    middle = random_text("middle", 48)
    tail = random_text("tail", 13)
    boilerplate = random_text("stock", 12)
    short_doc = f"{random_text('title', 3)}\n{random_text('body', 8)}"
    paragraph = random_text("paragraph", 20)
    edited = apply_random_edits(middle, 1, 6)
    originals = [
        f"{head}\n{middle}\n{tail}",
        short_doc,
        f"{paragraph}\n{random_text(1, 30)}\n{boilerplate}",
    ]
    cases = [
        (text, text) for text in [*originals, f"{random_text(2, 30)}\n{boilerplate}"]
    ]
    cases += [
        (f"{head}\n{edited}\n{tail}", edited),
        (short_doc, ""),
        (f"{random_text(3, 30)}\n{paragraph}", random_text(3, 30)),
    ]
    cleaned = deduplicate_paragraphs(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert_same_rows(
        collect_sorted_tuples(cleaned, "doc_id", "text"),
        [(n, expected_text) for n, (_, expected_text) in enumerate(cases)],
    )


def test_removes_entire_duplicate_passage_that_starts_and_ends_mid_line(spark):
    head = random_text("head", 30)
    tail = random_text("tail", 49)
    rows = [
        (
            n,
            f"{random_text(n, 40)} {head}\n{random_text('middle', 60)}\n{tail} {random_text(n + 10, 40)}",
        )
        for n in (1, 2)
    ]
    actual = collect_sorted_tuples(
        deduplicate_paragraphs(documents(spark, rows)),
        "doc_id",
        "text",
        "removed",
        "passages",
    )
    expected_text = f"{random_text(2, 40)} \n {random_text(12, 40)}"
    assert_same_rows(
        actual, [(*rows[0], [], []), (2, expected_text, [(1, 60, 1, 1)], [head, tail])]
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_paragraphs(documents(spark, [])).collect() == []


def test_query_reports_removal_counts(spark, corpus_dir):
    texts = dict(sample(corpus_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(removed) + len(passages),
            len(split(texts[doc_id])) - len(split(text)),
            text,
        )
        for doc_id, text, removed, passages in reference_paragraph_dedup(
            list(texts.items())
        )
    ]
    assert_same_rows(paragraph_dedup(spark, corpus_dir).collect(), expected)
