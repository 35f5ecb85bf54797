"""Cluster similar items from candidate buckets without materializing all pairs or losing connectivity.

Buckets are compared in *tiles* of bounded size, and each tile emits only the edges needed to connect its similar
members. Most buckets fit in one tile. Larger buckets are first split into blocks, with the most duplicated member
(the hub) replicated to every block, which merges most near-duplicates into one component. Members outside that
component are then compared with every block of the bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tradelake.llm.arrays import Batches, flatten_lists, chunk_ranges
from tradelake.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    merge_component_labels,
    build_star_edges,
)
from tradelake.llm.skew import deal, lookup, filter_duplicate_keys
from tradelake.staging import materialize, release

Matcher = Callable[[pa.Array, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]
"""Takes the payloads and offsets of a batch of tiles and yields the indices of similar pairs within each tile."""

_MEMBERS_PER_BATCH = 2_048
_NODES_PER_SAMPLED_NODE = 32


def cluster_bucket_members(
    members: DataFrame,
    matcher: Matcher,
    block_weight: int,
    with_payload: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that is similar to another node in any of its buckets.

    ``members`` has one row per ``bucket`` and ``node`` (a 64-bit hash), with the node's number of ``copies`` and
    its ``weight``. Each block has a total weight of about ``block_weight``. The matcher compares the ``payload``
    column. For large payloads, use ``with_payload`` to attach them only to rows that share a bucket.
    """
    collisions = materialize(
        filter_duplicate_keys(
            members, "bucket", col("node") % _NODES_PER_SAMPLED_NODE == 0
        )
    )
    buckets = materialize(_distinct_candidate_buckets(collisions, block_weight))
    candidates = materialize(
        lookup(collisions, buckets, ["bucket"], "size").drop("size")
    )
    payload_df = with_payload(candidates)
    is_hub = col("node") == col("hub")
    block_ids = when(is_hub, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(_assign_block("blocks"))
    )
    blocks = _collect_members(
        payload_df.withColumn("block", explode(block_ids)), "bucket", "block"
    )
    components = connected_components(_find_edges(blocks, matcher))

    if not buckets.filter("blocks > 1").isEmpty():
        known_edges = components.select(
            col("component").alias("low"), col("node").alias("high")
        )
        tiles = _build_unresolved_tiles(
            payload_df.filter("blocks > 1"), components, block_weight
        )
        components = connected_components(
            known_edges.unionByName(_find_edges(tiles, matcher))
        )
    release(collisions, buckets, candidates)
    return components


def _distinct_candidate_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Aggregate to one row per bucket and deduplicate buckets with identical members."""
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"),
        bit_xor("node").alias("membership"),
        max_by("node", "copies").alias("hub"),
        ceil(F.sum("weight") / block_weight).alias("blocks"),
    )
    return buckets.dropDuplicates(["size", "membership"]).drop("membership")


def _build_unresolved_tiles(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles that pair each member outside its bucket's highest-weight component with every other member."""
    label = coalesce("component", "node")
    labeled_df = materialize(
        members.join(components, "node", "left").withColumn("label", label)
    )
    component_stats = labeled_df.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight"), count("*").alias("size")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        max_by("label", "weight").alias("main"),
        ceil(F.max("weight") / block_weight).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("other_blocks"),
    )
    unresolved_df = lookup(
        labeled_df, materialize(buckets.filter("other_blocks > 0")), ["bucket"], "size"
    )

    # Blocks of the main component get negative IDs and are never compared with each other.
    block = when(
        col("label") == col("main"), -1 - _assign_block("main_blocks")
    ).otherwise(_assign_block("other_blocks"))
    blocks = _collect_members(
        unresolved_df.withColumn("block", block),
        "bucket",
        "block",
        "main_blocks",
        "other_blocks",
    )
    first_partner = when(col("block") < 0, 0).otherwise(-col("main_blocks"))
    block_pairs = blocks.withColumn(
        "partner", explode(sequence(first_partner, col("other_blocks") - 1))
    )
    block_pairs = block_pairs.filter("partner != block").withColumn(
        "tile", sort_array(array("block", "partner"))
    )
    tiles = deal(block_pairs, "bucket", "tile").groupBy("bucket", "tile")
    return tiles.agg(flatten(collect_list("members")).alias("members"))


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("bucket", "node"), col(block_count_col))


def _collect_members(df: DataFrame, *keys: str) -> DataFrame:
    return (
        deal(df, *keys)
        .groupBy(*keys)
        .agg(collect_list(struct("node", "payload")).alias("members"))
    )


def _find_edges(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    def compare_members(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_ranges(
                flatten_lists(batch["members"])[1], _MEMBERS_PER_BATCH
            ):
                members, offsets = flatten_lists(batch["members"][start:end])
                nodes, payloads = members.flatten()
                labels = np.arange(len(members))
                for left, right in matcher(payloads, offsets):
                    labels = merge_component_labels(labels, left, right)
                yield build_star_edges(nodes.to_numpy(), labels)

    return tiles.select("members").mapInArrow(compare_members, EDGE_SCHEMA)
