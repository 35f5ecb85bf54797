import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    brute_force_components,
    documents,
    lower_ascii,
    edge_case_rows,
    random_text,
    sample,
    shingles,
    split,
    count_text_shuffles,
)
from tests.support import assert_same_rows, frame, collect_sorted_tuples
from tradelake.llm.bit_planes import find_hamming_pairs
from tradelake.llm.components import connected_components
from tradelake.llm.queries import simhash_near_dedup
from tradelake.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def reference_fingerprint(text: str | None) -> int:
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), seed=42)
        for shingle in shingles(split(lower_ascii(text)), 4)
    ]
    values = np.array(hashes, np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(values >> bit & 1) > len(values)
    )


def reference_simhash_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprinted_rows = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    ]
    components = brute_force_components(
        fingerprinted_rows, lambda left, right: (left[1] ^ right[1]).bit_count() <= 4
    )
    return [
        (
            *row,
            min(
                (doc_id for doc_id, _ in components[row] if doc_id is not None),
                default=None,
            ),
        )
        for row in fingerprinted_rows
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8, 20, 63])
def test_bit_sliced_hamming_pairs_match_brute_force(radius):
    rng = random.Random(radius)
    offsets = [0, 1, 65, 67, 200, 328]
    base_fingerprint = rng.getrandbits(64)
    fingerprints = [
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(14)))
        for _ in range(328)
    ]
    right_indices, left_indices = find_hamming_pairs(
        np.array(fingerprints, np.uint64).view(np.int64), np.array(offsets), radius
    )
    candidate_pairs = [
        pair
        for start, end in pairwise(offsets)
        for pair in combinations(range(start, end), 2)
    ]
    expected = [
        (left, right)
        for left, right in candidate_pairs
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= radius
    ]
    assert (
        sorted(zip(left_indices.tolist(), right_indices.tolist(), strict=True))
        == expected
    )


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(0, 5), (10**8, 15), (3 * 10**10, 35)]
)
def test_fingerprints_within_radius_share_a_bucket_at_every_corpus_size(
    fingerprints, tables
):
    rng = random.Random(1)
    masks = bucket_masks(4, fingerprints)
    assert len(masks) == tables
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_connected_components_handles_path_and_star_graphs_across_tasks(spark):
    rng = random.Random(3)
    edges = (
        list(pairwise(rng.sample(range(-60, 60), 120)))
        + [(999, leaf) for leaf in range(200, 400)]
        + [(70, 70)]
    )
    components_df = connected_components(
        frame(spark, "low long, high long", edges * 2), links_per_task=90
    )
    assert collect_sorted_tuples(components_df) == [
        (node, -60) for node in range(-60, 60)
    ] + [(node, 200) for node in [*range(200, 400), 999]]


def test_clusters_match_brute_force_with_skewed_buckets(spark):
    base_text = random_text("base", 150)
    rows = [(n, f"{base_text} {random_text(n, n % 14)}") for n in range(150)] + [
        (200 + n, base_text.upper()) for n in range(120)
    ]
    rows += [(400 + n, random_text(n, 40)) for n in range(30)] + edge_case_rows()
    clusters_df = cluster_near_duplicates(documents(spark, rows), block_size=8)
    unsigned_rows = [
        (row.doc.id, row.fingerprint % 2**64, row.representative.id)
        for row in clusters_df.collect()
    ]
    assert_same_rows(unsigned_rows, reference_simhash_clusters(rows))


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = documents(
        spark,
        [
            (5, "a b c d e"),
            (3, "A  b\nc d E"),
            (3, "A  b\nc d E"),
            (None, "x"),
            (8, None),
            (9, ""),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "doc") == [
        (None, "theirs"),
        (3, "theirs"),
        (8, "theirs"),
    ]
    assert count_text_shuffles(deduped_df) == 1


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_returns_hex_fingerprints(spark, corpus_dir):
    expected = reference_simhash_clusters(
        sample(corpus_dir, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert_same_rows(simhash_near_dedup(spark, corpus_dir).collect(), expected_hex)
