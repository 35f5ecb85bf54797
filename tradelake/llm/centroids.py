"""The small, in-memory part of a vector index: balanced centroids and a nearest-neighbour graph to search them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ROWS_PER_BATCH = 256

_SPLIT_ITERATIONS = 6
_GRAPH_DEGREE = 24
_EXPANSIONS_PER_STEP = 4
_MIN_PROBES = 4
_EXTRA_BEAM_WIDTH = 16
_CALIBRATION_QUERIES = 512


class PostingListRouter(NamedTuple):
    """Assigns vectors to posting lists and selects the lists to probe for each query."""

    centroids: np.ndarray
    graph: np.ndarray
    max_replicas: int
    replica_ratio: float
    max_probes: int
    probe_ratio: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        lists: int,
        max_replicas: int,
        replica_ratio: float,
        neighbours: int,
        recall: float,
    ) -> PostingListRouter:
        """Cluster the sample and calibrate the probe limits to just reach ``recall`` on queries drawn from it."""
        centroids = np.array(_fit_balanced_centroids(sample, lists))
        router = cls(
            centroids,
            _build_neighbour_graph(centroids),
            max_replicas,
            replica_ratio,
            lists,
            np.inf,
        )
        if lists <= _MIN_PROBES:
            return router
        ranks, ratios = router._effort_to_find(sample, neighbours)
        quantile = (1 + recall) / 2
        return router._replace(
            max_probes=max(
                _MIN_PROBES, int(np.quantile(ranks, quantile, method="higher")) + 1
            ),
            probe_ratio=float(np.quantile(ratios, quantile, method="higher")),
        )

    def postings(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest posting lists and a mask of those it is assigned to.

        A vector is assigned to the nearest list and to those within ``replica_ratio`` times that distance.
        """
        list_ids, distances = find_nearest(vectors, self.centroids, self.max_replicas)
        return list_ids, distances <= self.replica_ratio * distances[:, :1]

    def probes(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's candidate lists from the graph search and a mask of those close enough to probe."""
        list_ids, distances = (
            values[:, : self.max_probes] for values in self._search_graph(queries)
        )
        return list_ids, (_ratio_to_min(distances) <= self.probe_ratio) | (
            np.arange(list_ids.shape[1]) < _MIN_PROBES
        )

    def _search_graph(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched beam search, expanding the closest centroids until the whole beam has been expanded."""
        rows = np.arange(len(queries))[:, None]
        beam_width = min(self.max_probes + _EXTRA_BEAM_WIDTH, len(self.centroids))
        visited = np.zeros((len(queries), len(self.centroids)), bool)
        beam, distances, is_open = (
            np.empty((len(queries), 0), dtype) for dtype in (np.int64, np.float64, bool)
        )
        frontier = np.tile(
            np.arange(beam_width) * len(self.centroids) // beam_width, (len(queries), 1)
        )
        while True:
            is_new = ~visited[rows, frontier] & (np.diff(frontier, prepend=-1) != 0)
            visited[rows, frontier] = True
            new_dists = np.full(frontier.shape, np.inf)
            new_dists[is_new] = np.linalg.norm(
                queries[is_new.nonzero()[0]] - self.centroids[frontier[is_new]], axis=1
            )
            merged = [
                np.hstack(pair)
                for pair in (
                    (beam, frontier),
                    (distances, new_dists),
                    (is_open, is_new),
                )
            ]
            top_k = np.argsort(merged[1], kind="stable")[:, :beam_width]
            beam, distances, is_open = (values[rows, top_k] for values in merged)
            if not is_open.any():
                return beam, distances
            expanded = np.argsort(~is_open, kind="stable")[:, :_EXPANSIONS_PER_STEP]
            is_open[rows, expanded] = False
            frontier = np.sort(
                self.graph[beam[rows, expanded]].reshape(len(queries), -1)
            )

    def _effort_to_find(
        self, sample: np.ndarray, neighbours: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank and distance ratio of the closest list containing each true neighbour of sampled queries."""
        queries = sample[:: len(sample) // _CALIBRATION_QUERIES + 1]
        ground_truth = find_nearest(queries, sample, neighbours + 1)[0][:, 1:]
        ratios = _ratio_to_min(np.sqrt(squared_distances(queries, self.centroids)))
        ranks = ratios.argsort().argsort()
        list_ids, is_assigned = self.postings(sample[ground_truth.ravel()])
        query_idx = np.repeat(np.arange(len(queries)), ground_truth.shape[1])[:, None]
        assigned_lists = np.where(is_assigned, list_ids, list_ids[:, :1])
        return ranks[query_idx, assigned_lists].min(axis=1), ratios[
            query_idx, assigned_lists
        ].min(axis=1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Precision is limited by the squared norms."""
    return np.maximum(
        np.vecdot(left, left)[:, None] + np.vecdot(right, right) - 2 * left @ right.T, 0
    )


def find_nearest(
    vectors: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and distances of each vector's ``k`` nearest ``candidates``, nearest first."""
    k = min(k, len(candidates))
    indexes = np.empty((len(vectors), k), np.int64)
    distances = np.empty((len(vectors), k))
    for start in range(0, len(vectors), ROWS_PER_BATCH):
        batch = slice(start, start + ROWS_PER_BATCH)
        squared = squared_distances(vectors[batch], candidates)
        rows = np.arange(len(squared))[:, None]
        top_k = np.argpartition(squared, k - 1)[:, :k]
        indexes[batch] = top_k[rows, np.argsort(squared[rows, top_k])]
        distances[batch] = np.sqrt(squared[rows, indexes[batch]])
    return indexes, distances


def _ratio_to_min(distances: np.ndarray) -> np.ndarray:
    min_distance = distances.min(axis=1, keepdims=True)
    return np.divide(
        distances, min_distance, out=np.ones_like(distances), where=min_distance > 0
    )


def _fit_balanced_centroids(points: np.ndarray, k: int) -> list[np.ndarray]:
    """Fit ``k`` centroids by bisecting k-means, with fixed cluster sizes at each split."""
    if k == 1:
        return [points.mean(axis=0)]
    split_idx = len(points) * (k // 2) // k
    direction = points[0] - points.mean(axis=0)
    for _ in range(_SPLIT_ITERATIONS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _fit_balanced_centroids(left, k // 2) + _fit_balanced_centroids(
        right, k - k // 2
    )


def _build_neighbour_graph(centroids: np.ndarray) -> np.ndarray:
    """Build a k-NN graph of the centroids, with ring edges added to keep it connected."""
    ring = [np.roll(np.arange(len(centroids)), step) for step in (1, -1)]
    return np.column_stack(
        [find_nearest(centroids, centroids, _GRAPH_DEGREE + 1)[0], *ring]
    )
