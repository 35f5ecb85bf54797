import hashlib
import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest

from tests.llm.support import documents, edge_case_rows, random_text, sample
from tests.support import assert_same_rows, collect_sorted_tuples
from tradelake.llm.bwt import build_index
from tradelake.llm.queries import suffix_array_dedup
from tradelake.llm.suffix_dedup import mark_repeats, remove_repeats


def reference_suffix_dedup(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + min_bytes]
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = [False] * len(text)
        for start in range(len(text) - min_bytes + 1):
            if window_counts[text[start : start + min_bytes]] > 1:
                duplicate_mask[start : start + min_bytes] = [True] * min_bytes
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], kept_bytes)
        )
    return results


@pytest.mark.parametrize(
    ("block_rows", "limit"), [(1, 4), (5, 4), (64, 300), (1 << 18, 255)]
)
@pytest.mark.parametrize("seed", range(4))
def test_index_matches_naive_suffix_sort(tmp_path, seed, block_rows, limit):
    rng = random.Random(seed)
    strings = [
        bytes(rng.choices(b"\x00ab\xff", k=rng.randrange(14))) for _ in range(3 * seed)
    ] * 2
    offsets = np.cumsum([0, *map(len, strings)])
    index = build_index(
        np.frombuffer(b"".join(strings), np.uint8),
        offsets,
        limit,
        f"file:{tmp_path}",
        block_rows,
    )
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    assert sorted(index.suffix_array) == list(range(len(suffixes)))
    assert [suffixes[start] for start in index.suffix_array] == sorted(suffixes)
    adjacent_pairs = pairwise([b"", *sorted(suffixes)])
    assert list(index.common_prefix) == [
        min(limit, len(commonprefix(pair))) for pair in adjacent_pairs
    ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(("length", "bucket_segments"), [(200, 3), (9, 2)])
def test_duplicate_spans_match_reference_with_split_anchors(
    spark, length, bucket_segments
):
    passage = random_text("passage", 70)
    line = random_text("line", 25)
    boundary_text = "".join(
        random.Random(0).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=2 * length)
    )
    rows = [
        (
            n,
            f"{random_text(n, 45)} {passage} {random_text(n % 7, 9)} {line} {random_text(-n, 40)}",
        )
        for n in range(30)
    ]
    rows += [
        (40, "a" * 3_000),
        (41, "xyz " * 300 + "end"),
        (42, "b" * length),
        (43, "c" * (length + 1)),
    ]
    rows += [
        (44, f"1{boundary_text[:length]}2"),
        (45, f"3{boundary_text[:length]}4"),
        (46, boundary_text[length + 1 :]),
        (47, boundary_text[length:]),
    ]
    rows += edge_case_rows(12_000 if length == 200 else 300)
    marked_df = mark_repeats(documents(spark, rows), length, bucket_segments)
    actual = collect_sorted_tuples(
        marked_df, "doc_id", "n_bytes", "spans", "kept_bytes"
    )
    assert_same_rows(actual, reference_suffix_dedup(rows, length))


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    shared_text = "0123456789"
    docs_df = documents(
        spark,
        [
            (1, f"aé{shared_text}éb"),
            (2, f"cĩ{shared_text}èd"),
            (3, None),
            (4, "01234"),
            (5, "56789"),
        ],
    )
    deduped_df = remove_repeats(docs_df, min_bytes=10)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (1, "ab"),
        (2, "cd"),
        (3, None),
        (4, "01234"),
        (5, "56789"),
    ]
    assert set(collect_sorted_tuples(deduped_df, "bytes", "row", "`a.b`")) == {
        ("theirs",) * 3
    }


def test_mark_repeats_handles_empty_input_and_validates_min_bytes(spark):
    assert mark_repeats(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 8"):
        mark_repeats(documents(spark, []), 7)


def test_query_returns_sha256_of_kept_bytes(spark, corpus_dir):
    reference_rows = reference_suffix_dedup(
        sample(corpus_dir, "documents", "doc_id", "text"), 200
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_rows
    ]
    assert_same_rows(suffix_array_dedup(spark, corpus_dir).collect(), expected)
