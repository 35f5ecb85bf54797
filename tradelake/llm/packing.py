"""Pack documents into nearly full training sequences with balanced compute cost."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from os import PathLike
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, make_valid_utf8, substring

from tradelake.arguments import require_non_negative, require_positive
from tradelake.llm.arrays import (
    Batches,
    by_bytes,
    build_binary_column,
    build_list_column,
    lengths_to_offsets,
)
from tradelake.llm.text import null_to_empty
from tradelake.llm.tokens import ColumnEncoder

ID_BYTES = 4


class AttentionCost(NamedTuple):
    """Cost model for a chunk that attends only to itself. Defaults assume a transformer with hidden size 768."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 768)

    def of(self, n_tokens: int | np.ndarray) -> float | np.ndarray:
        return n_tokens * (self.linear + self.quadratic * n_tokens)


class DocumentChunk(NamedTuple):
    sequence: int
    offset: int
    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | PathLike,
    capacity: int = 1_024,
    end_id: int = 0,
    cost_model: AttentionCost = AttentionCost(),
    group_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per sequence: a unique ``sequence_id``, ``n_tokens``, ``cost``, ``token_ids`` encoded as
    little-endian uint32, and its ordered chunks as ``pieces``. Each chunk has ``doc_id``, ``start`` (its token
    offset in the document), ``length``, ``doc_tokens`` and its ``offset`` in the sequence.

    Each task packs its own partition in groups of up to ``group_bytes`` of text, so no shuffle is required. Unused
    capacity is less than one sequence per group. Task retries produce the same output regardless of row order.
    Null or empty text produces only ``end_id``, and duplicate rows are packed separately. ``tokenizer_path`` points
    to a ``tokenizers`` JSON file, which only needs to exist on the driver.
    """
    require_positive(capacity=capacity, group_bytes=group_bytes)
    require_non_negative(end_id=end_id, **cost_model._asdict())
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = ColumnEncoder(tokenizer_broadcast.value)
        next_id = TaskContext.get().partitionId() << 32
        for group in by_bytes(batches, "text", group_bytes):
            token_ids, offsets = encoder.encode(group["text"])
            ids_with_eos = np.insert(token_ids, offsets[1:], end_id)
            sequences = _build_sequence_batch(
                group["doc_id"],
                ids_with_eos,
                np.diff(offsets) + 1,
                capacity,
                cost_model,
                next_id,
            )
            next_id += len(sequences)
            yield sequences

    id_type = docs.select("doc_id").schema[0].dataType.simpleString()
    chunk_type = f"struct<doc_id: {id_type}, start: long, length: long, doc_tokens: long, offset: long>"
    texts = docs.select("doc_id", make_valid_utf8(null_to_empty("text")).alias("text"))
    texts = texts.sortWithinPartitions("doc_id", "text")
    schema = f"sequence_id long, n_tokens long, cost double, token_ids binary, pieces array<{chunk_type}>"
    return texts.mapInArrow(pack_partition, schema)


def unpack_chunks(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per chunk, with its ``sequence_id`` and its slice of ``token_ids``."""
    chunks = sequences.select("sequence_id", "token_ids", inline("pieces"))
    start = (col("offset") * ID_BYTES + 1).cast("int")
    length = (col("length") * ID_BYTES).cast("int")
    return chunks.withColumn("token_ids", substring("token_ids", start, length))


def balance(
    doc_lengths: list[int], capacity: int, cost_model: AttentionCost
) -> list[DocumentChunk]:
    """Assign documents, longest first, to the lowest-cost sequence they fit in, using the fewest sequences possible.

    Documents longer than ``capacity`` are split into full chunks and a remainder. If a chunk fits nowhere, it fills
    the sequence with the most free space and its remainder is requeued. Ties are broken by lowest index.
    """
    pending = [
        (-min(capacity, length - start), doc_idx, start)
        for doc_idx, length in enumerate(doc_lengths)
        for start in range(0, length, capacity)
    ]
    heapify(pending)
    cost_heap = [
        (0.0, seq_idx, capacity) for seq_idx in range(-(-sum(doc_lengths) // capacity))
    ]
    deferred_heap: list[tuple[int, float, int]] = []
    chunks = []
    while pending:
        neg_size, doc_idx, start = heappop(pending)
        required_space = -neg_size
        while cost_heap and cost_heap[0][2] < required_space:
            seq_cost, seq_idx, free_space = heappop(cost_heap)
            heappush(deferred_heap, (-free_space, seq_cost, seq_idx))
        while deferred_heap and (
            -deferred_heap[0][0] >= required_space or not cost_heap
        ):
            neg_size, seq_cost, seq_idx = heappop(deferred_heap)
            heappush(cost_heap, (seq_cost, seq_idx, -neg_size))
        seq_cost, seq_idx, free_space = heappop(cost_heap)
        length = min(required_space, free_space)
        chunks.append(
            DocumentChunk(seq_idx, capacity - free_space, doc_idx, start, length)
        )
        if length < free_space:
            heappush(
                cost_heap,
                (seq_cost + cost_model.of(length), seq_idx, free_space - length),
            )
        if length < required_space:
            heappush(pending, (length - required_space, doc_idx, start + length))
    return sorted(chunks)


def _build_sequence_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    capacity: int,
    cost_model: AttentionCost,
    first_id: int,
) -> pa.RecordBatch:
    seq_idx, offset, doc_idx, start, length = np.array(
        balance(doc_lengths.tolist(), capacity, cost_model)
    ).T
    token_starts = lengths_to_offsets(doc_lengths)[doc_idx] + start
    packed_ids = np.concatenate(
        [
            token_ids[begin:end]
            for begin, end in zip(token_starts, token_starts + length, strict=True)
        ]
    )
    n_tokens = np.bincount(seq_idx, length).astype(np.int64)
    chunks = pa.StructArray.from_arrays(
        [doc_ids.take(doc_idx), start, length, doc_lengths[doc_idx], offset],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(n_tokens)),
            "n_tokens": n_tokens,
            "cost": np.bincount(seq_idx, cost_model.of(length)),
            "token_ids": build_binary_column(
                packed_ids.astype("<u4", copy=False),
                lengths_to_offsets(n_tokens) * ID_BYTES,
            ),
            "pieces": build_list_column(chunks, np.bincount(seq_idx)),
        }
    )
