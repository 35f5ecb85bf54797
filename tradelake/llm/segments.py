"""Split texts into short, overlapping segments so identical byte windows can be shuffled to the same partition.

A window's *anchor* is its minimizer: the half-length substring with the smallest hash.
It depends only on the window's bytes, so identical windows have identical anchors. A *segment* is a run
of consecutive windows with the same anchor, and every window belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradelake.llm.arrays import (
    Batches,
    uint64_windows,
    flatten_bytes,
    rolling_hashes,
    mix64,
    sliding_minimum,
)
from tradelake.llm.rows import key_type

_WINDOWS_PER_CHUNK = 1 << 16


def anchor_length(length: int) -> int:
    return max(8, length // 2)


def split_into_segments(texts: DataFrame, length: int) -> DataFrame:
    """Split ``texts`` (``doc``, ``bytes``) into segments using windows of ``length`` bytes.

    A segment covers ``windows`` windows from byte offset ``start``, with its ``anchor`` at relative offset ``lead``.
    ``digest`` is a hash of its bytes. In periodic text, one row represents ``repeats`` consecutive identical segments.
    """

    def segment_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["bytes"])
            for start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
                text_idx, columns = _compute_segments(
                    data[start : start + _WINDOWS_PER_CHUNK + length - 1],
                    offsets - start,
                    length,
                )
                yield pa.record_batch({"doc": batch["doc"].take(text_idx), **columns})

    segment_schema = (
        "anchor long, digest long, start int, windows int, lead int, repeats int"
    )
    return texts.mapInArrow(segment_batches, f"doc {key_type(texts)}, {segment_schema}")


def _compute_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the text index and output columns for each segment in a chunk of concatenated texts."""
    anchor_bytes = anchor_length(length)
    hashes = rolling_hashes(mix64(mix64(uint64_windows(data))), 8, anchor_bytes)
    anchor_pos = _sliding_argmin(hashes, length - anchor_bytes + 1)
    is_start = np.concatenate([[True], anchor_pos[1:] != anchor_pos[:-1]])
    for boundaries in (offsets, offsets - length + 1):
        is_start[
            boundaries[slice(*np.searchsorted(boundaries, [0, len(is_start)]))]
        ] = True
    start = np.flatnonzero(is_start)
    n_windows = np.diff(start, append=len(is_start))
    text_idx = np.searchsorted(offsets, start, "right") - 1
    in_one_text = start + length <= offsets[text_idx + 1]
    start = start[in_one_text]
    n_windows = n_windows[in_one_text]
    text_idx = text_idx[in_one_text]

    digest = mix64(n_windows.astype(np.uint64))
    last_hash_pos = start + n_windows - 1 + length - anchor_bytes
    for offset in range(0, 2 * length - anchor_bytes, anchor_bytes):
        digest = mix64(digest + hashes[np.minimum(start + offset, last_hash_pos)])

    is_run_start = np.ones(len(start), bool)
    is_run_start[1:] = (digest[1:] != digest[:-1]) | (text_idx[1:] != text_idx[:-1])
    run_starts = np.flatnonzero(is_run_start)
    start = start[run_starts]
    text_idx = text_idx[run_starts]
    return text_idx, {
        "anchor": hashes[anchor_pos[start]].view(np.int64),
        "digest": digest[run_starts].view(np.int64),
        "start": (start - offsets[text_idx]).astype(np.int32),
        "windows": n_windows[run_starts].astype(np.int32),
        "lead": (anchor_pos[start] - start).astype(np.int32),
        "repeats": np.diff(run_starts, append=len(is_run_start)).astype(np.int32),
    }


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` values, comparing only the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = sliding_minimum(
        values & ~index_mask | np.arange(len(values), dtype=np.uint64), width
    )
    return (minima & index_mask).view(np.int64)
