import numpy as np
import pytest

from tests.llm.support import sample, with_conflicting_columns
from tests.support import INF, NAN, assert_same_rows, frame
from tradelake.llm.centroids import PostingListRouter, find_nearest
from tradelake.llm.neighbours import build_vector_index, measure_recall, search
from tradelake.llm.queries import nearest_neighbours


def embeddings(spark, rows):
    return with_conflicting_columns(
        frame(spark, "vec_id long, embedding array<double>", rows)
    )


def brute_force_neighbours(
    vectors: dict, query_ids: list[int], k: int = 10
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbours = []
    for query_id in query_ids:
        distances = np.sqrt(((matrix - vectors[query_id]) ** 2).sum(axis=1))
        top_k = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def compute_recall(actual: list, expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, 8))[rng.integers(40, size=count)] * 4 + rng.normal(
        size=(count, 8)
    )


def test_posting_lists_are_balanced_and_queries_probe_few_including_nearest():
    vectors = make_clustered_vectors(8_000)
    router = PostingListRouter.fit(
        vectors,
        lists=800,
        max_replicas=4,
        replica_ratio=1.05,
        neighbours=10,
        recall=0.95,
    )
    list_ids, is_assigned = router.postings(vectors)
    assert np.bincount(list_ids[:, 0]).max() < 5 * len(vectors) / 800
    assert is_assigned[:, 0].all() and 1 < is_assigned.sum(axis=1).mean() < 2
    probe_ids, is_probed = router.probes(vectors[:200])
    assert (
        np.mean(
            probe_ids[:, 0] == find_nearest(vectors[:200], router.centroids, 1)[0][:, 0]
        )
        > 0.97
    )
    assert is_probed.sum(axis=1).mean() < router.max_probes < 50


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = {
        5: [1.0, 0.0],
        3: [0.0, 1.0],
        4: [0.0, -1.0],
        2: [0.0, 1.0],
        7: [1e9, 1.0],
        8: [1e9, 1.000001],
    }
    invalid = [
        (10, None),
        (11, [0.0, -0.0]),
        (12, [1.0, None]),
        (13, [NAN, 1.0]),
        (14, [1.0, -INF]),
        (15, []),
        (16, [1.0]),
    ]
    df = embeddings(
        spark, [*valid.items(), (5, [1.0, 0.0]), (None, [1.0, 1.0]), *invalid]
    )
    assert_same_rows(
        search(build_vector_index(df), df).collect(),
        brute_force_neighbours(valid, list(valid)),
    )


def test_recall_is_preserved_when_a_third_of_vectors_are_duplicates(spark):
    points = make_clustered_vectors(1_500)
    points[::3] = points[0]
    points[1::6] = points[1] + np.random.default_rng(1).normal(size=(250, 8)) * 1e-7
    vectors = dict(enumerate(points.tolist()))
    df = embeddings(spark, vectors.items())
    index = build_vector_index(df, sample_size=400)
    queries = df.filter("vec_id % 25 = 0")
    actual = search(index, queries, block_size=40).collect()
    expected = brute_force_neighbours(vectors, list(range(0, 1_500, 25)))
    assert compute_recall(actual, expected) >= 0.9
    assert measure_recall(index, queries, block_size=300) == pytest.approx(
        compute_recall(actual, expected)
    )
    assert_same_rows(
        *(
            [row for row in result if row[0] % 6 in (0, 1, 3)]
            for result in (actual, expected)
        )
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    assert search(build_vector_index(empty_df), empty_df).collect() == []


def test_query_meets_recall_target_with_exact_distances(spark, data_root):
    vectors = dict(sample(data_root / "sf0.1", "embeddings", "vec_id", "embedding"))
    actual = nearest_neighbours(spark, str(data_root / "sf0.1")).collect()
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.linalg.norm(np.subtract(vectors[query_id], vectors[vec_id])), rel=1e-12
        )
