"""A word-level unigram language model with additive smoothing and exact counts for any vocabulary size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
    zeroifnull,
)

from tradelake.arguments import require_non_negative, require_positive
from tradelake.llm.arrays import (
    Batches,
    Texts,
    group_into_lists,
    by_bytes,
    flatten_bytes,
    flatten_lists,
    coalesce_batches,
    build_list_column,
    lengths_to_offsets,
    pieces,
    release_unused_memory,
    mix64,
    sum_shard_counts,
)
from tradelake.llm.rows import document_key, key_type
from tradelake.llm.skew import hint_shuffle_hash, shard_count
from tradelake.llm.text import null_to_empty
from tradelake.staging import materialize, small_batches

_END = ""
_PIECE_BYTES = 1 << 20
_COUNTED_BYTES = 32 << 20
_SCORED_BYTES = 20 << 20
_LONGEST_BROADCAST_WORD = 64


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token``. Tokens are ASCII-lowercased words plus an empty end token per text."""
    num_shards = shard_count(docs)

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(
            by_bytes(batches, "text", _PIECE_BYTES), _COUNTED_BYTES
        ):
            counts = _token_counts(block["text"])
            shard_ids = np.concatenate(
                [
                    _assign_shards(tokens, num_shards)
                    for tokens in pieces(counts["token"], _PIECE_BYTES)
                ]
            )
            yield from group_into_lists(counts, "shard", shard_ids).to_batches()
        release_unused_memory()

    def merge_counts(
        shard_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from sum_shard_counts(shard_batches).to_batches()

    texts = docs.select(null_to_empty("text").alias("text"))
    partial_counts = texts.mapInArrow(
        count_partition, "shard long, token array<string>, count array<long>"
    )
    with small_batches(docs.sparkSession):
        return materialize(
            partial_counts.groupBy("shard").applyInArrow(
                merge_counts, "token string, count long"
            )
        )


def score_unigrams(
    docs: DataFrame,
    counts: DataFrame,
    smoothing: float = 0.1,
    broadcast_words: int = 500_000,
) -> DataFrame:
    """Return each document's key ``doc``, ``n_tokens``, ``n_known``, the model's ``train_tokens`` and log10 ``score``.

    ``smoothing`` is added to every count, including that of a single unknown token. A null or blank text has only the
    end token, and duplicate rows get identical results. The ``broadcast_words`` most frequent tokens are broadcast
    to avoid skew and the rest are looked up with a join, so that setting does not affect the result.
    """
    require_positive(smoothing=smoothing)
    require_non_negative(broadcast_words=broadcast_words)
    total_tokens, vocab_size = counts.select(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    short_token_counts = counts.filter(octet_length("token") <= _LONGEST_BROADCAST_WORD)
    frequent_counts = materialize(
        short_token_counts.orderBy(desc("count")).limit(broadcast_words)
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        frequent_counts.toArrow().combine_chunks()
    )

    def score_frequent_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(
            by_bytes(batches, "text", _PIECE_BYTES), _SCORED_BYTES
        ):
            yield from _partial_scores(
                block.to_batches(), broadcast_counts.value, smoothing
            )
        release_unused_memory()

    texts = docs.select(document_key(), null_to_empty("text").alias("text"))
    partial_scores = texts.mapInArrow(
        score_frequent_tokens,
        f"doc {key_type(texts)}, n_tokens long, logs double, rare array<string>",
    )
    partial_scores = partial_scores.withColumns(
        {"row_id": monotonically_increasing_id(), "n_rare": size("rare")}
    )
    with small_batches(docs.sparkSession):
        partial_scores = materialize(partial_scores)
    rare_stats = partial_scores.select("row_id", explode("rare").alias("token")).join(
        hint_shuffle_hash(counts), "token", "left"
    )
    rare_log_sum = F.sum(log10(zeroifnull("count") + smoothing))
    rare_stats = rare_stats.groupBy("row_id").agg(
        count("count").alias("rare_known"), rare_log_sum.alias("rare_logs")
    )
    log_total = log10(lit(total_tokens + smoothing * (vocab_size + 1)))
    return partial_scores.join(rare_stats, "row_id", "left").select(
        "doc",
        "n_tokens",
        (col("n_tokens") - col("n_rare") + zeroifnull("rare_known")).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (col("logs") + zeroifnull("rare_logs") - col("n_tokens") * log_total).alias(
            "score"
        ),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and each text's offset into them.

    A space is appended to the trimmed text so that splitting yields a trailing empty string, which is the end token.
    """
    trimmed = pc.ascii_lower(pc.ascii_trim_whitespace(texts)).cast(pa.string())
    terminated = pc.binary_join_element_wise(
        trimmed, _END, pc.if_else(pc.equal(trimmed, ""), "", " ")
    )
    return flatten_lists(pc.ascii_split_whitespace(terminated))


def _token_counts(texts: Texts) -> pa.Table:
    tokens = pa.chunked_array(
        [_tokenize(chunk)[0] for chunk in pieces(texts, _PIECE_BYTES)]
    )
    counts = (
        pa.table({"token": tokens})
        .group_by("token", use_threads=False)
        .aggregate([([], "count_all")])
    )
    return pa.table({"token": counts["token"], "count": counts["count_all"]})


def _assign_shards(tokens: pa.Array, num_shards: int) -> np.ndarray:
    """Assign each token to a shard by summing the hashes of its bytes."""
    data, offsets = flatten_bytes(tokens)
    byte_hashes = mix64(mix64(np.arange(256, dtype=np.uint64))).astype(np.uint16)
    return (
        np.diff(lengths_to_offsets(byte_hashes[data])[offsets]) % num_shards
    ).astype(np.min_scalar_type(num_shards))


def _partial_scores(
    batches: list[pa.RecordBatch], frequent_counts: pa.Table, smoothing: float
) -> Iterator[pa.RecordBatch]:
    """Yield each text's summed log counts of frequent tokens (``logs``) and its remaining tokens (``rare``).

    All batches are looked up together so that ``frequent_counts`` is hashed only once.
    """
    tokenized = [_tokenize(batch["text"]) for batch in batches]
    vocab_indices = pc.index_in(
        pa.chunked_array([tokens for tokens, _ in tokenized]), frequent_counts["token"]
    )
    log_counts = np.append(np.log10(frequent_counts["count"].to_numpy() + smoothing), 0)
    for batch, (tokens, offsets) in zip(batches, tokenized, strict=True):
        batch_vocab_indices = vocab_indices[: len(tokens)].fill_null(-1).to_numpy()
        vocab_indices = vocab_indices[len(tokens) :]
        rare_positions = np.flatnonzero(batch_vocab_indices < 0)
        scores = {
            "n_tokens": np.diff(offsets),
            "logs": np.add.reduceat(log_counts.take(batch_vocab_indices), offsets[:-1]),
            "rare": build_list_column(
                tokens.take(rare_positions),
                np.diff(np.searchsorted(rare_positions, offsets)),
            ),
        }
        yield pa.record_batch({"doc": batch["doc"], **scores})
