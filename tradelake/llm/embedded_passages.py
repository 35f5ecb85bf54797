"""Detect duplicate passages embedded within a paragraph, which paragraph-level LSH bands miss.

Each sliding window of words gets its own single-row band: the MinHash of its long shingles. Identical windows
always collide, and adjacent windows usually share a value, so the bands are run-length encoded. Only colliding
windows are hashed in full and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct, when

from tradelake.llm.arrays import (
    Batches,
    by_bytes,
    flatten_lists,
    lengths_to_offsets,
    rolling_hashes,
    sliding_minimum,
    spread,
)
from tradelake.llm.rows import key_type
from tradelake.llm.shingles import shingles, word_spans
from tradelake.llm.skew import hint_shuffle_hash, lookup, filter_duplicate_keys
from tradelake.llm.spans import merge_spans
from tradelake.staging import materialize, release

_BYTES_PER_BATCH = 1 << 20
_ROWS_PER_SAMPLED_ROW = 32


class _TokenizedBatch(NamedTuple):
    """A batch of texts tokenized into lines and words."""

    lines: pa.Array
    line_offsets: np.ndarray
    is_line_kept: np.ndarray
    line_words: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    """Offset of each text's first word."""
    kept_before: np.ndarray
    """Exclusive prefix count of the words in kept lines: one entry per word, followed by the total."""

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _TokenizedBatch:
        lines, line_offsets = flatten_lists(pc.split_pattern(batch["text"], "\n"))
        dropped, dropped_offsets = flatten_lists(batch["dropped"])
        is_kept = np.ones(len(lines), bool)
        is_kept[
            np.repeat(line_offsets[:-1], np.diff(dropped_offsets)) + dropped.to_numpy()
        ] = False
        hashes, offsets, n_words = shingles(pc.ascii_lower(lines), 1)
        kept_before = lengths_to_offsets(np.repeat(is_kept, n_words))
        return cls(
            lines,
            line_offsets,
            is_kept,
            n_words,
            hashes,
            offsets[line_offsets],
            kept_before,
        )

    def kept_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each kept word, relative to its text with dropped lines removed."""
        byte_offsets = lengths_to_offsets(
            (pc.binary_length(self.lines).to_numpy() + 1) * self.is_line_kept
        )
        line_starts = byte_offsets[:-1] - np.repeat(
            byte_offsets[self.line_offsets[:-1]], np.diff(self.line_offsets)
        )
        shift = np.repeat(line_starts, self.line_words * self.is_line_kept).astype(
            np.int32
        )
        starts, ends = word_spans(self.lines.filter(self.is_line_kept))
        return starts + shift, ends + shift


def find_embedded_duplicates(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the byte ``spans`` covered by windows of ``window_size`` words that also occur in a lower-keyed ``doc``.

    Duplicates are detected in the full ``text``, but spans refer to the text without the lines listed in ``dropped``.
    Matching ignores whitespace and ASCII case. Documents without a duplicate span are omitted.
    """
    texts = texts.dropna(subset="text")
    bands = materialize(_compute_window_bands(texts, window_size))
    collisions = materialize(
        filter_duplicate_keys(
            bands, "band", F.hash("doc", "first") % _ROWS_PER_SAMPLED_ROW == 0
        )
    )
    release(bands)

    # A band only has text to remove if a document other than its first keeps some of the band's words.
    is_candidate = F.max(when(col("keeps_words"), col("doc"))) > F.min("doc")
    band_stats = collisions.groupBy("band").agg(
        is_candidate.alias("may_cut"), count("*").alias("uses")
    )
    candidate_bands = materialize(band_stats.filter("may_cut"))
    runs = lookup(collisions, candidate_bands, ["band"], "uses")
    runs_by_doc = runs.groupBy("doc").agg(
        collect_set(struct("first", "windows")).alias("wanted")
    )
    windows = materialize(
        _hash_candidate_windows(
            hint_shuffle_hash(runs_by_doc).join(texts, "doc"), window_size
        )
    )
    release(collisions, candidate_bands)

    hash_stats = windows.groupBy("hash").agg(
        F.min("doc").alias("original"), count("*").alias("uses")
    )
    dup_hashes = materialize(hash_stats.filter("uses > 1"))
    duplicates = lookup(
        windows.filter(col("start") < col("end")), dup_hashes, ["hash"], "uses"
    ).filter("doc != original")
    spans = materialize(merge_spans(duplicates))
    release(windows, dup_hashes)
    return spans


def _compute_window_bands(texts: DataFrame, window_size: int) -> DataFrame:
    """Return one row per run of windows sharing a ``band``, with its start word (``first``) and size (``windows``)."""
    shingle_size = max(1, 2 * window_size // 5)

    def compute_bands(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", _BYTES_PER_BATCH):
            words = _TokenizedBatch.of(batch)
            doc_idx, position = spread(
                np.maximum(np.diff(words.offsets) - window_size + 1, 0)
            )
            word_idx = words.offsets[doc_idx] + position
            hashes = rolling_hashes(words.hashes.view(np.uint64), 1, shingle_size)
            band = sliding_minimum(hashes, window_size - shingle_size + 1)[
                word_idx
            ].view(np.int64)
            run = np.flatnonzero((position == 0) | (band != np.roll(band, 1)))
            n_windows = np.diff(run, append=len(band))
            any_kept = (
                words.kept_before[word_idx[run] + n_windows - 1 + window_size]
                > words.kept_before[word_idx[run]]
            )
            columns = {
                "band": band[run],
                "first": position[run],
                "windows": n_windows,
                "keeps_words": any_kept,
            }
            yield pa.record_batch({"doc": batch["doc"].take(doc_idx[run]), **columns})

    return texts.mapInArrow(
        compute_bands,
        f"doc {key_type(texts)}, band long, first long, windows long, keeps_words boolean",
    )


def _hash_candidate_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return each ``wanted`` window's ``hash`` and the byte range (``start``, ``end``) of its kept words, if any."""

    def hash_windows(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", _BYTES_PER_BATCH):
            words = _TokenizedBatch.of(batch)
            starts, ends = (
                np.append(bounds, np.int32(0)) for bounds in words.kept_spans()
            )
            runs, run_offsets = flatten_lists(batch["wanted"])
            run_idx, position_in_run = spread(runs.field("windows").to_numpy())
            doc_idx = spread(np.diff(run_offsets))[0][run_idx]
            word_idx = (
                words.offsets[doc_idx]
                + runs.field("first").to_numpy()[run_idx]
                + position_in_run
            )
            hashes = rolling_hashes(words.hashes.view(np.uint64), 1, window_size).view(
                np.int64
            )
            start = words.kept_before[word_idx]
            stop = words.kept_before[word_idx + window_size]
            columns = {
                "hash": hashes[word_idx],
                "start": starts[start],
                "end": ends[stop - 1] * (start < stop),
            }
            yield pa.record_batch({"doc": batch["doc"].take(doc_idx), **columns})

    return texts.mapInArrow(
        hash_windows, f"doc {key_type(texts)}, hash long, start int, end int"
    )
