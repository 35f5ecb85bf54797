"""Approximate nearest neighbour search over balanced posting lists, based on SPANN (Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are replicated to other
lists. A query finds nearby centroids by graph search, prunes those much farther than the nearest, and probes the
remaining lists. Only the centroids and graph are held in memory; the posting lists are stored in a DataFrame, and
queries are shuffled to them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tradelake.arguments import require_positive, require_fraction
from tradelake.llm.arrays import Batches
from tradelake.llm.centroids import ROWS_PER_BATCH, PostingListRouter, squared_distances
from tradelake.llm.skew import deal
from tradelake.staging import materialize

_SAMPLES_PER_LIST = 16
_ROUNDING_MARGIN = 1e-12
_PAIRS_PER_BATCH = 1 << 14


class VectorIndex(NamedTuple):
    router: Broadcast
    """The ``PostingListRouter`` fields, broadcast as a tuple."""
    postings: DataFrame
    """One row per ``list`` and distinct ``vector``, with the smallest ``ids`` that share that vector."""
    dimensions: int
    neighbours: int


def build_vector_index(
    embeddings: DataFrame,
    neighbours: int = 10,
    recall: float = 0.96,
    sample_size: int = 32_768,
    max_replicas: int = 4,
    replica_ratio: float = 1.05,
) -> VectorIndex:
    """Build an index over (``vec_id``, ``embedding``) rows for top-k search, where k is ``neighbours``.

    The centroids and the number of probes needed to reach ``recall`` are fitted on at most ``sample_size`` distinct
    vectors. Duplicate vectors share one entry. Ties are broken by smallest ID, so each entry stores only its
    ``neighbours + 1`` smallest IDs. A row is excluded if its ID is null, or if its vector is null, is all zeros,
    contains a null or non-finite value, or differs from the most common length. Duplicate rows count once.
    """
    require_positive(
        neighbours=neighbours, sample_size=sample_size, max_replicas=max_replicas
    )
    require_fraction(recall=recall)
    if not replica_ratio >= 1:
        raise ValueError(f"replica_ratio must be at least 1, got {replica_ratio!r}")
    ranked_df = _filter_valid_embeddings(embeddings).withColumn(
        "rank", dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    )
    entries = ranked_df.filter(col("rank") <= neighbours + 1).groupBy("vector")
    entries = materialize(entries.agg(sort_array(collect_set("id")).alias("ids")))
    length_counts = entries.groupBy(size("vector").alias("length")).count()
    dimensions, n_vectors = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    entries = entries.filter(size("vector") == dimensions)

    sample_table = (
        entries.orderBy(xxhash64("vector"))
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    sample = (
        _to_matrix(sample_table["vector"].combine_chunks())
        if n_vectors
        else np.zeros((1, dimensions))
    )
    n_lists = max(
        1,
        min(
            math.isqrt(n_vectors), len(sample) // max(_SAMPLES_PER_LIST, neighbours + 1)
        ),
    )
    router = PostingListRouter.fit(
        sample, n_lists, max_replicas, replica_ratio, neighbours, recall
    )
    router_broadcast = embeddings.sparkSession.sparkContext.broadcast(tuple(router))
    postings = _assign_posting_lists(
        entries,
        lambda vectors: PostingListRouter(*router_broadcast.value).postings(vectors),
    )
    return VectorIndex(router_broadcast, materialize(postings), dimensions, neighbours)


def search(
    index: VectorIndex, queries: DataFrame, block_size: int = 4_096
) -> DataFrame:
    """Find approximate nearest neighbours for ``queries`` (``vec_id``, ``embedding``), excluding each query's own ID.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact Euclidean ``distance`` in double precision.
    Ties are broken by smallest ID. Queries that fail the index's validation return no rows, and queries that share
    an ID are treated as one. Posting lists and their queries are split into blocks of about ``block_size`` rows,
    which does not affect the results.
    """
    router_broadcast = index.router
    probes = _assign_posting_lists(
        _prepare_queries(queries, index.dimensions),
        lambda vectors: PostingListRouter(*router_broadcast.value).probes(vectors),
    )
    return _search_posting_lists(
        index.postings, materialize(probes), index.neighbours, block_size
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, block_size: int = 4_096
) -> float:
    """Return the fraction of true neighbours found by ``search``, using blockwise brute force as the ground truth."""
    all_postings = materialize(index.postings.withColumn("list", lit(0)).distinct())
    probes = _prepare_queries(queries, index.dimensions).withColumn("list", lit(0))
    ground_truth = _search_posting_lists(
        all_postings, probes, index.neighbours, block_size
    ).select("query_id", "vec_id")
    joined_df = ground_truth.join(
        search(index, queries, block_size), ["query_id", "vec_id"], "left"
    )
    n_found, n_expected = joined_df.select(count("rank"), count("*")).first()
    return n_found / n_expected if n_expected else 1.0


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _prepare_queries(queries: DataFrame, dimensions: int) -> DataFrame:
    return (
        _filter_valid_embeddings(queries)
        .filter(size("vector") == dimensions)
        .select("vector", array("id").alias("ids"))
    )


def _assign_posting_lists(
    entries: DataFrame, route: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    def assign_lists(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                chunk = batch.slice(start, ROWS_PER_BATCH)
                list_ids, is_selected = route(_to_matrix(chunk["vector"]))
                yield chunk.take(is_selected.nonzero()[0]).append_column(
                    "list", list_ids[is_selected]
                )

    vector_type = entries.schema["vector"].dataType.simpleString()
    return entries.mapInArrow(
        assign_lists, f"vector {vector_type}, ids array<long>, list long"
    )


def _search_posting_lists(
    postings: DataFrame, probes: DataFrame, neighbours: int, block_size: int
) -> DataFrame:
    """Search every pair of posting and query blocks within each list, then merge into the top results per query."""
    combined_df = postings.withColumn("is_query", lit(False)).unionByName(
        probes.withColumn("is_query", lit(True))
    )
    is_query = col("is_query")
    # Small enough to broadcast: one row per list, and there are fewer lists than sampled vectors.
    block_counts = combined_df.groupBy("list").agg(
        ceil(count_if(~is_query) / block_size).alias("posting_blocks"),
        ceil(count_if(is_query) / block_size).alias("query_blocks"),
    )
    combined_df = combined_df.join(
        broadcast(block_counts.filter("posting_blocks > 0 AND query_blocks > 0")),
        "list",
    )
    combined_df = combined_df.withColumn(
        "posting_block", _salt_or_replicate("posting_blocks", ~is_query)
    )
    combined_df = combined_df.withColumn(
        "query_block", _salt_or_replicate("query_blocks", is_query)
    )
    tile_keys = "list", "posting_block", "query_block"

    def find_candidates(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_tile(tile.combine_chunks().to_batches()[0], neighbours + 1)
        )

    candidates = (
        deal(combined_df, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            find_candidates, "query_id long, ids array<long>, distance double"
        )
    )
    pairs = candidates.select(
        "query_id", explode("ids").alias("vec_id"), "distance"
    ).filter("vec_id != query_id")
    rank = (
        dense_rank()
        .over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
        .alias("rank")
    )
    return (
        pairs.select("query_id", rank, "vec_id", "distance")
        .filter(col("rank") <= neighbours)
        .distinct()
    )


def _salt_or_replicate(block_count_col: str, should_salt: Column) -> Column:
    salt = array(pmod(xxhash64("ids", "vector"), col(block_count_col)))
    return explode(
        when(should_salt, salt).otherwise(sequence(lit(0), col(block_count_col) - 1))
    )


def _search_tile(tile: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    """Find each query's ``k`` nearest entries by matrix multiplication, plus any within rounding error of the cutoff.
    Then compute exact distances for those candidates.
    """
    is_query = tile["is_query"].to_numpy(zero_copy_only=False)
    entries = tile.filter(~is_query)
    queries = tile.filter(is_query)
    entry_vectors = _to_matrix(entries["vector"])
    kth = min(k, len(entries)) - 1
    for start in range(0, len(queries), ROWS_PER_BATCH):
        query_batch = queries.slice(start, ROWS_PER_BATCH)
        query_vectors = _to_matrix(query_batch["vector"])
        sq_distances = squared_distances(query_vectors, entry_vectors)
        cutoff = np.partition(sq_distances, kth)[:, kth]
        candidates = np.argwhere(
            sq_distances
            <= (
                cutoff
                + _ROUNDING_MARGIN * (cutoff + np.vecdot(query_vectors, query_vectors))
            )[:, None]
        )
        for pairs in np.split(
            candidates, range(_PAIRS_PER_BATCH, len(candidates), _PAIRS_PER_BATCH)
        ):
            query_idx, entry_idx = pairs.T
            yield pa.record_batch(
                {
                    "query_id": query_batch["ids"].flatten().take(query_idx),
                    "ids": entries["ids"].take(entry_idx),
                    "distance": np.linalg.norm(
                        query_vectors[query_idx] - entry_vectors[entry_idx], axis=1
                    ),
                }
            )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
