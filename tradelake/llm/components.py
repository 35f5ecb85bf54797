"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from tradelake.llm.arrays import Batches
from tradelake.llm.skew import lookup
from tradelake.staging import materialize, release

EDGE_SCHEMA = "low long, high long"


def connected_components(edges: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Label each ``node`` in ``edges`` (``low``, ``high``) with its ``component``, the smallest reachable node.

    Each iteration reduces every partition's edges to stars, then uses joins to redirect all edges towards smaller
    nodes (following Liu and Tarjan, 2019), which at least halves long paths. It converges when only stars remain.
    """
    edges = materialize(_normalize_edges(edges))
    while True:
        partitioned = edges.repartitionByRange(
            edges.count() // links_per_task + 1, "low", "high"
        )
        stars = materialize(partitioned.mapInArrow(_reduce_to_stars, EDGE_SCHEMA))
        nodes = materialize(_find_min_neighbours(stars))
        release(edges)
        if nodes.filter((col("parent") < col("node")) & (col("degree") > 1)).isEmpty():
            release(stars)
            return nodes.select("node", col("parent").alias("component"))
        edges = materialize(_normalize_edges(_shortcut_edges(stars, nodes)))
        release(stars, nodes)


def merge_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components joined by the given edges. ``labels`` maps each index to the smallest reachable so far."""
    left, right = labels[left], labels[right]
    while (needs_merge := left != right).any():
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        left, right = labels[left], labels[right]
    return labels


def build_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    leaves = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.record_batch({"low": nodes[labels[leaves]], "high": nodes[leaves]})


def _reduce_to_stars(batches: Batches) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.column_stack([batch["low"].to_numpy(), batch["high"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_idx = np.unique(np.concatenate(endpoints), return_inverse=True)
        yield build_star_edges(
            nodes,
            merge_component_labels(np.arange(len(nodes)), *node_idx.reshape(-1, 2).T),
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("low", "high").alias("low"), greatest("low", "high").alias("high")
    )
    return ordered.filter("low < high").distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    endpoints = edges.select("low", explode(array("low", "high")).alias("node"))
    return endpoints.groupBy("node").agg(
        F.min("low").alias("parent"), count("*").alias("degree")
    )


def _shortcut_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node to its grandparent, and replace each remaining edge with one between its endpoints' parents."""
    low_parents = nodes.select(
        col("node").alias("low"), col("parent").alias("above_low"), "degree"
    )
    high_parents = nodes.select(
        col("node").alias("high"), col("parent").alias("above_high")
    )
    joined = lookup(edges, low_parents, ["low"], "degree").join(high_parents, "high")
    new_high = when(col("low") == col("above_high"), col("high")).otherwise(
        col("above_high")
    )
    return joined.select(col("above_low").alias("low"), new_high.alias("high"))
