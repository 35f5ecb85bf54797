"""Near-duplicate document detection using SimHash fingerprints and bit-sliced comparison.

Fingerprints are split into more parts than the maximum Hamming distance, so near duplicates match exactly on some
parts (Manku, Jain and Das Sarma, 2007). Each combination of parts defines buckets that ``bit_planes`` searches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, xxhash64

from tradelake.arguments import require_positive
from tradelake.llm.arrays import map_texts, lengths_to_offsets, spread
from tradelake.llm.bit_planes import BITS, find_hamming_pairs
from tradelake.llm.linking import cluster_bucket_members
from tradelake.llm.rows import document_key, unwrap_rows, wrap_distinct_rows
from tradelake.llm.shingles import shingles
from tradelake.llm.skew import hint_shuffle_hash, lookup
from tradelake.staging import materialize

_MAX_COLLISIONS_PER_BUCKET = 256
_BYTE_COUNTER_LIMIT = 255


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each document's ``doc`` key and 64-bit SimHash, the bitwise strict majority of its shingle hashes."""

    def compute_simhash(texts: pa.Array) -> pa.Array:
        hashes, offsets, _ = shingles(pc.ascii_lower(texts), shingle_words)
        return _majority_bits(hashes, offsets)

    return map_texts(
        docs.select(document_key(), "text"),
        "text",
        "fingerprint",
        "long",
        compute_simhash,
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 1_024,
) -> DataFrame:
    """Return one row per document with its ``doc`` key, ``fingerprint`` and cluster ``representative`` key.

    Documents match if their fingerprints are within Hamming distance ``max_distance``, and clusters are the connected
    components. The representative has the smallest id, with nulls last. Null, empty and blank texts have fingerprint
    zero and therefore share one cluster. ``block_size`` does not affect the result.
    """
    require_positive(shingle_words=shingle_words, block_size=block_size)
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"max_distance must lie between 0 and {BITS - 1}, got {max_distance!r}"
        )
    hashed_docs = materialize(fingerprints(docs, shingle_words))
    first_doc = F.min(struct(col("doc.id").isNull().alias("nameless"), "doc")).alias(
        "first"
    )
    grouped = hashed_docs.groupBy("fingerprint").agg(
        count("*").alias("copies"), first_doc
    )
    distinct = materialize(grouped.withColumn("node", xxhash64("fingerprint")))

    def find_pairs(
        values: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield find_hamming_pairs(values.to_numpy(), offsets, max_distance)

    masks = bucket_masks(max_distance, distinct.count())
    members = distinct.withColumn(
        "mask", explode(lit(masks).cast("array<long>"))
    ).select(
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket"),
        "node",
        "copies",
        lit(1).alias("weight"),
        col("fingerprint").alias("payload"),
    )
    matched = materialize(
        distinct.join(cluster_bucket_members(members, find_pairs, block_size), "node")
    )
    clusters = materialize(
        matched.groupBy("component").agg(
            F.min("first").alias("leader"), count("*").alias("size")
        )
    )
    leaders = lookup(matched, clusters, ["component"], "size").select("node", "leader")
    representative = coalesce("leader.doc", "first.doc").alias("representative")
    by_fingerprint = materialize(
        distinct.join(leaders, "node", "left").select(
            "fingerprint", "copies", representative
        )
    )
    return lookup(hashed_docs, by_fingerprint, ["fingerprint"], "copies").select(
        "doc", "fingerprint", "representative"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the input row of each cluster's representative, keeping one copy if that row is duplicated."""
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    representatives = clusters.select(col("representative").alias("doc")).distinct()
    return unwrap_rows(
        wrap_distinct_rows(docs).join(hint_shuffle_hash(representatives), "doc")
    )


def bucket_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``max_distance`` match under at least one mask.

    More parts give wider masks but more of them. Uses the fewest parts that keep random collisions rare.
    """
    n_parts = max_distance + 1
    while (
        n_parts < BITS
        and n_fingerprints >> (BITS * (n_parts - max_distance) // n_parts)
        > _MAX_COLLISIONS_PER_BUCKET
    ):
        n_parts += 1
    part_masks = [
        sum(1 << bit for bit in range(part, BITS, n_parts)) for part in range(n_parts)
    ]
    masks = [sum(subset) for subset in combinations(part_masks, n_parts - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute each text's bitwise majority using eight byte counters per 64-bit word, in chunks to avoid overflow."""
    lengths = np.diff(offsets)
    n_chunks = -(-lengths // _BYTE_COUNTER_LIMIT)
    text_idx, chunk_idx = spread(n_chunks)
    starts = offsets[text_idx] + chunk_idx * _BYTE_COUNTER_LIMIT
    counts = np.zeros((len(starts) + 1, 8, 8), np.int64)
    for bit in range(8):
        counts[1:, :, bit] = (
            np.add.reduceat(hashes >> bit & 0x0101010101010101, starts)
            .view(np.uint8)
            .reshape(-1, 8)
        )
    counts_per_text = np.diff(
        counts.reshape(-1, BITS).cumsum(axis=0)[lengths_to_offsets(n_chunks)], axis=0
    )
    return pa.array(
        np.packbits(2 * counts_per_text > lengths[:, None], bitorder="little").view(
            np.int64
        )
    )
