"""A byte-level context-mixing language model based on the PAQ compressors (Mahoney, 2005).

Several predictors estimate the odds of the next bit, each from its own context, using exact counts over the whole
training corpus. During scoring, a logistic mixer learns the weight of each predictor online (see ``bit_models``).

A context is only a few bytes, far less than Spark's per-row overhead. Contexts are therefore hash-partitioned into
*shards*, and the data a block of texts sends to or receives from a shard is shuffled as one row of arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    length,
    lit,
    log2,
    pmod,
    shiftleft,
    size,
    spark_partition_id,
    zeroifnull,
)

from tradelake.arguments import require_non_negative
from tradelake.llm.arrays import (
    Batches,
    group_into_lists,
    by_bytes,
    coalesce_batches,
    build_list_column,
    release_unused_memory,
    sum_shard_counts,
    chunk_ranges,
    explode_lists,
)
from tradelake.llm.bit_models import (
    HISTORY,
    ContextLookupTable,
    compute_code_lengths,
    compute_context_odds,
    count_bytes,
    distinct_contexts,
    distinct_histories,
    merged,
)
from tradelake.llm.rows import document_key, key_type
from tradelake.llm.skew import shard_count
from tradelake.llm.text import null_to_empty
from tradelake.staging import materialize, release, small_batches

# Sized so that a batch, including the separators between its texts, fills about one ``count_bytes`` chunk.
_PIECE_BYTES = 2_050_000
_BLOCK_BYTES = 32 << 20
_BLOCK_HISTORIES = 1 << 20
_BUNDLED_BYTES = 8 << 20
_ODDS_AT_ONCE = 1 << 13
_LOOKUPS_PER_SHARD = 1 << 18
_SHARD_PRIME = 1_000_003
_PREDICTOR = "context", "highs", "odds"


class ContextModel(NamedTuple):
    orders: tuple[int, ...]
    contexts: DataFrame
    """One row per ``context`` in the training texts, with its frequency (``uses``), ``highs`` and ``odds``."""


def train_context_model(
    docs: DataFrame, orders: tuple[int, ...] = (2, 4)
) -> ContextModel:
    """Train a model by counting bytes per context: the last ``order`` bytes for each order, and the word prefix.

    The model has one row per context, so it grows with the corpus.
    """
    if not orders or not all(0 <= order <= HISTORY for order in orders):
        raise ValueError(f"orders must be numbers from 0 to {HISTORY}, got {orders!r}")
    n_shards = shard_count(docs)

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(
            by_bytes(batches, "text", _PIECE_BYTES), _BLOCK_BYTES
        ):
            for block_counts in coalesce_batches(
                count_bytes(block["text"], orders), _BUNDLED_BYTES
            ):
                yield from _group_by_shard(block_counts, n_shards)
        release_unused_memory()

    texts = docs.select(null_to_empty("text").alias("text"))
    counts = texts.mapInArrow(
        count_partition,
        "shard long, context array<long>, byte array<int>, count array<long>",
    )
    contexts = counts.groupBy("shard").applyInArrow(
        _compute_shard_odds, "context long, uses long, highs int, odds binary"
    )
    with small_batches(docs.sparkSession):
        return ContextModel(tuple(orders), materialize(contexts))


def score_texts(
    docs: DataFrame, model: ContextModel, broadcast_bytes: int = 15 << 20
) -> DataFrame:
    """Return each document's key (``doc``), the log10 probability of its text (``score``) and ``bits_per_byte``.

    Text is read as UTF-8 with ASCII letters lower-cased, plus a terminator byte. A null text has only the terminator.
    The mixer is reset for each text, so scores are independent of other rows and duplicate rows score the same.
    A model trained on an empty corpus yields eight bits per byte.

    The most frequent contexts, with up to ``broadcast_bytes`` of odds, are broadcast to avoid skew. Each block of
    texts fetches the remaining contexts it needs with a join, so ``broadcast_bytes`` does not affect the results.
    """
    require_non_negative(broadcast_bytes=broadcast_bytes)
    orders, contexts = model
    is_frequent = col("uses") > _broadcast_frequency_threshold(
        contexts, broadcast_bytes
    )
    frequent = (
        contexts.filter(is_frequent).select(*_PREDICTOR).toArrow().sort_by("context")
    )
    frequent_bc = docs.sparkSession.sparkContext.broadcast(frequent)

    def assign_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block_id, (block, histories) in enumerate(
            _iter_scoring_blocks(batches, orders)
        ):
            rare = np.setdiff1d(
                distinct_contexts(histories, orders),
                frequent_bc.value["context"],
                assume_unique=True,
            )
            # The rare contexts apply to the whole block. Split them evenly across its rows to avoid oversized rows.
            rare_column = build_list_column(
                rare, np.diff(len(rare) * np.arange(len(block) + 1) // len(block))
            )
            with_block_id = block.append_column(
                "block", pa.array(np.full(len(block), block_id))
            )
            yield from with_block_id.append_column("rare", rare_column).to_batches()

    def score(block: pa.Table, rare: pa.Table) -> pa.Table:
        release_unused_memory()
        bits = compute_code_lengths(
            block["text"],
            orders,
            ContextLookupTable(frequent_bc.value, explode_lists(rare, "block")),
        )
        n_bytes = pc.binary_length(block["text"]).to_numpy() + 1
        return pa.table(
            {
                "doc": block["doc"],
                "score": -math.log10(2) * bits,
                "bits_per_byte": bits / n_bytes,
            }
        )

    texts = docs.select(document_key(), null_to_empty("text").alias("text"))
    blocks = texts.mapInArrow(
        assign_blocks,
        f"doc {key_type(texts)}, text string, block long, rare array<long>",
    )
    with small_batches(docs.sparkSession):
        blocks = materialize(
            blocks.withColumn("block", shiftleft("block", 32) + spark_partition_id())
        )
        rare_contexts = _fetch(
            blocks.select("block", "rare"), contexts.filter(~is_frequent)
        )
        cogrouped = (
            blocks.drop("rare").groupBy("block").cogroup(rare_contexts.groupBy("block"))
        )
        scores = materialize(
            cogrouped.applyInArrow(
                score, f"doc {key_type(texts)}, score double, bits_per_byte double"
            )
        )
    release(blocks)
    return scores


def _iter_scoring_blocks(
    batches: Batches, orders: tuple[int, ...]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield blocks of rows, each with its distinct histories.

    Scoring keeps all of a block's contexts in memory, so diverse texts produce smaller blocks. A text is never split.
    """
    buffer = []
    n_bytes = 0
    histories = np.empty(0, np.uint64)
    for batch in by_bytes(batches, "text", _BLOCK_HISTORIES):
        batch_histories = distinct_histories(batch["text"], orders)
        merged_histories = merged(histories, batch_histories)
        if buffer and (
            n_bytes + batch.nbytes > _BLOCK_BYTES
            or len(merged_histories) > _BLOCK_HISTORIES
        ):
            yield pa.Table.from_batches(buffer), histories
            buffer = []
            n_bytes = 0
            merged_histories = batch_histories
        buffer.append(batch)
        n_bytes = n_bytes + batch.nbytes
        histories = merged_histories
    if buffer:
        yield pa.Table.from_batches(buffer), histories


def _group_by_shard(table: pa.Table, n_shards: int) -> list[pa.RecordBatch]:
    shard_ids = table["context"].to_numpy() % _SHARD_PRIME % n_shards
    return group_into_lists(
        table, "shard", shard_ids.astype(np.min_scalar_type(n_shards))
    ).to_batches()


def _compute_shard_odds(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    context, byte, count = (
        column.to_numpy()
        for column in sum_shard_counts(shard).sort_by("context").columns
    )
    keys, starts = np.unique(context, return_index=True)
    frequencies = np.add.reduceat(count, starts)
    offsets = np.append(starts, len(context))
    for start, end in chunk_ranges(offsets, _ODDS_AT_ONCE):
        rows = slice(offsets[start], offsets[end])
        odds = compute_context_odds(
            byte[rows], count[rows], offsets[start : end + 1] - rows.start
        )
        yield pa.record_batch(
            {"context": keys[start:end], "uses": frequencies[start:end], **odds}
        )


def _fetch(blocks: DataFrame, contexts: DataFrame) -> DataFrame:
    """Look up the ``rare`` contexts of each ``block`` in ``contexts`` and return the matches as arrays.

    The shard count scales with the number of lookups, so shards stay small regardless of the number of blocks.
    """
    n_shards = (
        1
        + blocks.select(zeroifnull(F.sum(size("rare")))).first()[0]
        // _LOOKUPS_PER_SHARD
    )

    def build_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].take(pc.list_parent_indices(batch["rare"]))
            yield from _group_by_shard(
                pa.table({"block": block_ids, "context": batch["rare"].flatten()}),
                n_shards,
            )

    def join_shard(shard_requests: pa.Table, shard_contexts: pa.Table) -> pa.Table:
        lookups = explode_lists(shard_requests, "shard")
        match_idx = pc.index_in(lookups["context"], shard_contexts["context"])
        block_ids = lookups["block"].filter(match_idx.is_valid()).to_numpy()
        return group_into_lists(
            shard_contexts.select(_PREDICTOR).take(match_idx.drop_null()),
            "block",
            block_ids,
        )

    requests = blocks.mapInArrow(
        build_requests, "shard long, block array<long>, context array<long>"
    )
    sharded = contexts.select(
        (pmod("context", lit(_SHARD_PRIME)) % n_shards).alias("shard"), *_PREDICTOR
    )
    cogrouped = requests.groupBy("shard").cogroup(sharded.groupBy("shard"))
    return cogrouped.applyInArrow(
        join_shard,
        "block long, context array<long>, highs array<int>, odds array<binary>",
    )


def _broadcast_frequency_threshold(contexts: DataFrame, broadcast_bytes: int) -> int:
    """Return a frequency threshold such that the odds of all contexts above it fit in ``broadcast_bytes``."""
    histogram = contexts.groupBy(floor(8 * log2("uses"))).agg(
        F.max("uses"), F.sum(length("odds"))
    )
    for _, max_frequency, n_bytes in sorted(histogram.collect(), reverse=True):
        broadcast_bytes -= n_bytes
        if broadcast_bytes < 0:
            return max_frequency
    return 0
