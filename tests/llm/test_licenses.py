import random

import numpy as np
import pytest

from tests.llm.support import documents, edge_case_rows, random_text, sample
from tests.support import assert_same_rows, physical_plan, collect_sorted_tuples
from tradelake.llm.license_notices import NOTICES
from tradelake.llm.licenses import TemplateIndex, scan_licenses
from tradelake.llm.queries import license_scan


def test_lsh_bands_retrieve_all_windows_meeting_containment_threshold():
    rng = random.Random(1)

    def random_hashes(count: int) -> list[int]:
        return [rng.getrandbits(63) for _ in range(count)]

    templates = [random_hashes(size) for size in (1, 5, 9, 33, 64)]
    texts = [[], templates[0]]
    for prefix_length in [*range(0, 130, 7), *range(8_100, 8_200, 33)]:
        corrupted = [
            value
            for template in templates
            for value in template[: -(len(template) // 5) or None] + random_hashes(3)
        ]
        texts.append(
            random_hashes(prefix_length) + corrupted + random_hashes(prefix_length % 3)
        )
    index = TemplateIndex.of(templates, containment=0.8, recall=0.9999)
    candidates = index.candidates(
        np.array([value for text in texts for value in text]),
        np.cumsum([0, *map(len, texts)]),
    )
    for text, windows in zip(texts, candidates.to_pylist(), strict=True):
        retrieved = {
            (window["template"], window["start"]): window["shingles"]
            for window in windows
        }
        for template_id, (template, stride) in enumerate(
            zip(templates, index.strides.tolist(), strict=True)
        ):
            for start in range(
                max(0, len(text) - 400) // stride * stride, len(text), stride
            ):
                window = text[start : start + 2 * stride]
                if len(set(window) & set(template)) >= 0.8 * len(template):
                    assert retrieved[template_id, start] == window
        assert all(
            set(window) & set(templates[template_id])
            for (template_id, _), window in retrieved.items()
        )


def test_detects_notices_at_any_position_without_false_positives(spark):
    notices = [
        (name, wording) for name, wordings in NOTICES.items() for wording in wordings
    ]
    cases = [
        (f"{random_text(n, n * 3)} {text.upper()}\n{random_text(-n, n % 4)}", [key])
        for n, (key, text) in enumerate(notices)
    ]
    two_notices = "Released under the “MIT License”. All rights reserved."
    cases += [
        (
            f"{random_text('long', 20_000)} {two_notices}",
            ["LicenseRef-All-Rights-Reserved", "MIT"],
        ),
        (
            NOTICES["BSD-2-Clause"][0].replace("modification", "changes"),
            ["BSD-2-Clause"],
        ),
        (f"{NOTICES['GPL-2.0'][0]} {NOTICES['GPL-3.0'][0]}", ["GPL-2.0", "GPL-3.0"]),
        ("All rights reserved. " * 2_000, ["LicenseRef-All-Rights-Reserved"]),
        ("They studied at MIT, where all rights were reserved under the license.", []),
        (f"Released under the MIT {random_text(1, 40)} the MIT License", []),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)] + edge_case_rows()
    scanned = scan_licenses(documents(spark, rows))
    expected = [(n, names) for n, (_, names) in enumerate(cases)] + [
        (doc_id, []) for doc_id, _ in edge_case_rows()
    ]
    assert_same_rows(collect_sorted_tuples(scanned, "doc_id", "licenses"), expected)
    assert "Exchange" not in physical_plan(scanned)


def test_match_reports_span_and_containment(spark):
    custom_notices = {"House": ["one two three four five six seven"]}
    (row,) = scan_licenses(
        documents(spark, [(1, "so: One, two three four five six eight")]),
        custom_notices,
    ).collect()
    assert row.matches == [("House", 0.8, 1, 6)]
    assert scan_licenses(documents(spark, []), custom_notices).collect() == []
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), {"Short": ["two words"]})


def test_detects_variant_wordings_and_full_notice_with_one_word_changed(spark):
    words = (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License."
    ).split()
    # The corrupted notices are synthetic test data.
    texts = [
        " ".join([*words[:n], "changed", *words[n + 1 :]]) for n in range(len(words))
    ]
    texts += [
        "Licensed under the Apache License, v2.0",
        "Released under the Apache 2.0 license",
    ]
    scanned = scan_licenses(
        documents(
            spark, enumerate([*texts, "Licensed under the House License, Version 2.0"])
        )
    )
    expected = [(n, ["Apache-2.0"]) for n in range(len(texts))] + [(len(texts), [])]
    assert_same_rows(collect_sorted_tuples(scanned, "doc_id", "licenses"), expected)


def test_reports_each_notice_occurrence_once(spark):
    rows = [
        (gap, f"Released under the MIT License. {random_text(gap, gap)} " * 5)
        for gap in (0, 1, 2, 40)
    ]
    expected = [
        (gap, [("MIT", 1, n * (5 + gap), n * (5 + gap) + 4) for n in range(5)])
        for gap, _ in rows
    ]
    assert (
        collect_sorted_tuples(
            scan_licenses(documents(spark, rows)), "doc_id", "matches"
        )
        == expected
    )


def test_query_detects_declared_licenses(spark, corpus_dir):
    def find_declared_licenses(text: str) -> list[str]:
        return sorted(
            name
            for name, wordings in NOTICES.items()
            if any(wording in text for wording in wordings)
        )

    expected = [
        (doc_id, find_declared_licenses(text))
        for doc_id, text in sample(corpus_dir, "documents", "doc_id", "text")
    ]
    assert any(names for _, names in expected)
    assert_same_rows(
        collect_sorted_tuples(license_scan(spark, corpus_dir), "doc_id", "licenses"),
        expected,
    )
