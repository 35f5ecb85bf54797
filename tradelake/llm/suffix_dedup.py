"""Exact substring deduplication using suffix arrays.

Building a single suffix array for the corpus would take one iteration per byte of its longest text. Texts are
instead split into short segments, keyed by anchors that co-locate identical windows (see ``segments``). A segment
with a unique anchor contains no duplicates, and identical segments are indexed once, with a count. Each task builds
the Burrows-Wheeler transform and longest common prefix (LCP) array of its segments column by column (see ``bwt``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    lpad,
    overlay,
    sequence,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tradelake.arguments import require_positive
from tradelake.llm.arrays import (
    Batches,
    by_bytes,
    flatten_bytes,
    lengths_to_offsets,
    spread,
)
from tradelake.llm.bwt import build_index
from tradelake.llm.rows import document_key, unwrap_rows, wrap_rows
from tradelake.llm.segments import anchor_length, split_into_segments
from tradelake.llm.skew import deal, hint_shuffle_hash, lookup
from tradelake.llm.spans import merge_spans, without
from tradelake.llm.text import null_to_empty
from tradelake.sources.paths import Location
from tradelake.staging import materialize, release, make_scratch_path

_SEGMENT_KEY = ["anchor", "digest"]
_BATCH_BYTES = 1 << 22
_HASH_BYTES = 8
_SPLIT_WIDTHS = (16, 4, 1)


def mark_repeats(
    docs: DataFrame, min_bytes: int = 200, max_bucket_size: int = 1_000
) -> DataFrame:
    """Mark every byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere in the corpus.

    Texts are compared as UTF-8. Matches never cross text boundaries, but may occur within one text and may overlap.
    All occurrences are marked, so a duplicate row is marked in full unless it is shorter than
    ``min_bytes``. Returns the input rows with:

    - ``n_bytes``, the size of the text, or 0 if it is null;
    - ``spans``, the maximal marked byte ranges as ``(start, end)``, in ascending order;
    - ``kept_bytes``, exactly the bytes outside those ranges.

    Anchors with more than ``max_bucket_size`` distinct segments are split further. This does not affect the result.
    """
    data, spans = col("bytes"), col("spans")
    return unwrap_rows(
        _with_spans(docs, min_bytes, max_bucket_size),
        n_bytes=length(data).cast("long"),
        spans=spans,
        kept_bytes=without(data, spans["start"], spans["end"]).cast("binary"),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, max_bucket_size: int = 1_000
) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from each row's ``text``.

    Spans are widened to character boundaries so texts remain valid UTF-8. No rows are dropped, and nulls stay null.
    """
    data, spans = col("bytes"), col("spans")
    starts = transform(spans["start"], lambda start: _utf8_boundary(data, start, -1))
    ends = transform(spans["end"], lambda end: _utf8_boundary(data, end, 1))
    text = when(col("row.text").isNotNull(), without(data, starts, ends))
    return unwrap_rows(_with_spans(docs, min_bytes, max_bucket_size), text=text)


def _with_spans(docs: DataFrame, min_bytes: int, max_bucket_size: int) -> DataFrame:
    joined = wrap_rows(docs, document_key()).join(
        hint_shuffle_hash(_find_repeated_spans(docs, min_bytes, max_bucket_size)),
        "doc",
        "left",
    )
    return joined.select(
        "row",
        _utf8("row.text").alias("bytes"),
        coalesce("spans", array()).alias("spans"),
    )


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, max_bucket_size: int
) -> DataFrame:
    require_positive(bucket_segments=max_bucket_size)
    if min_bytes < 8:
        raise ValueError(f"min_bytes must be at least 8, got {min_bytes!r}")
    texts = docs.select(document_key(), _utf8("text").alias("bytes"))
    segments = materialize(split_into_segments(texts, min_bytes))
    repeated_anchors = materialize(
        segments.groupBy("anchor")
        .agg(F.sum("repeats").alias("uses"))
        .filter("uses > 1")
    )
    candidates = materialize(
        lookup(segments, repeated_anchors, ["anchor"], "uses").drop("uses")
    )
    release(segments, repeated_anchors)

    distinct_segments = materialize(_deduplicate_segments(candidates, texts, min_bytes))
    window_size = min_bytes - anchor_length(min_bytes) + _HASH_BYTES
    repeated_windows = _find_repeated_windows(
        distinct_segments, window_size, max_bucket_size, _SPLIT_WIDTHS
    )
    runs = lookup(candidates, repeated_windows, _SEGMENT_KEY, "copies").withColumn(
        "run", explode("runs")
    )
    last_segment_start = col("start") + (col("repeats") - 1) * col("windows")
    byte_ranges = runs.select(
        "doc",
        (col("start") + col("run.first")).alias("start"),
        (last_segment_start + col("run.last") + min_bytes).alias("end"),
    )
    spans = materialize(merge_spans(byte_ranges))
    release(candidates, distinct_segments, repeated_windows)
    return spans


def _deduplicate_segments(
    candidates: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Return one row per distinct segment, with its ``bytes`` and its number of ``copies``.

    Every window of a segment contains the anchor, so the anchor can be replaced by its hash. This eliminates a
    third of the Burrows-Wheeler transform's iterations and shortens the rest.
    """
    distinct_segments = candidates.groupBy(*_SEGMENT_KEY, "lead", "windows").agg(
        F.sum("repeats").alias("copies"), F.min(struct("doc", "start")).alias("origin")
    )
    segments_by_doc = distinct_segments.groupBy("origin.doc").agg(
        collect_list(
            struct(*_SEGMENT_KEY, "lead", "copies", "windows", "origin.start")
        ).alias("wanted")
    )

    def with_bytes(segment: Column) -> Column:
        segment_bytes = substring(
            "bytes", segment["start"] + 1, segment["windows"] + window_size - 1
        )
        anchor_hash = unhex(lpad(F.hex(segment["anchor"]), 2 * _HASH_BYTES, "0"))
        return segment.withField(
            "bytes",
            overlay(
                segment_bytes,
                anchor_hash,
                segment["lead"] + 1,
                anchor_length(window_size),
            ),
        )

    extracted = (
        hint_shuffle_hash(segments_by_doc)
        .join(texts, "doc")
        .select(inline(transform("wanted", with_bytes)))
    )
    return extracted.drop("windows", "start")


def _find_repeated_windows(
    segments: DataFrame, window_size: int, max_bucket_size: int, widths: tuple[int, ...]
) -> DataFrame:
    """Return the ``runs`` of repeated windows, as ``(first, last)``, for each segment that has any.

    Boilerplate causes skew: a line shared by a third of all documents gives one anchor that many distinct segments.
    These are split into parts of ``widths[0]`` windows, which spread over many anchors and are processed recursively.
    """
    hot_anchors = materialize(
        segments.groupBy("anchor").count().filter(col("count") > max_bucket_size)
    )
    if not widths or hot_anchors.isEmpty():
        runs = _index_and_match(segments, window_size)
    else:
        with_counts = lookup(segments, hot_anchors, ["anchor"], "count", "left")
        parts = materialize(
            _split_by_anchor_distance(
                with_counts.filter(col("count").isNotNull()), window_size, widths[0]
            )
        )
        distinct_parts = materialize(
            parts.groupBy(*_SEGMENT_KEY, "lead", "bytes").agg(
                F.sum("whole.copies").alias("copies")
            )
        )
        repeated_windows = _find_repeated_windows(
            distinct_parts, window_size, max_bucket_size, widths[1:]
        )
        part_runs = lookup(parts, repeated_windows, _SEGMENT_KEY, "copies").select(
            "whole.*", "shift", inline("runs")
        )
        segment_runs = part_runs.withColumns(
            {bound: col(bound) + col("shift") for bound in ("first", "last")}
        )
        runs = _index_and_match(
            with_counts.filter(col("count").isNull()), window_size
        ).unionByName(segment_runs.drop("shift"))
    return materialize(
        runs.groupBy(*_SEGMENT_KEY, "copies").agg(
            collect_set(struct("first", "last")).alias("runs")
        )
    )


def _split_by_anchor_distance(
    segments: DataFrame, window_size: int, width: int
) -> DataFrame:
    """Split each segment into parts by binning its windows by distance to the anchor, in steps of ``width``.

    A part's new anchor is the substring common to all windows in its bin. Identical windows are the same distance
    from their anchor, so they still share an anchor after the split.
    """
    anchor_offset = col("lead")
    min_distance = col("step") * width
    last_window = length("bytes") - window_size
    steps = sequence(
        ((anchor_offset - last_window) / width).cast("int"),
        (anchor_offset / width).cast("int"),
    )
    first = greatest(anchor_offset - min_distance - (width - 1), lit(0))
    last = least(anchor_offset - min_distance, last_window)
    common_bytes = substring(
        "bytes", anchor_offset - min_distance + 1, lit(window_size - width + 1)
    )
    part_bytes = substring("bytes", first + 1, last - first + window_size)
    return segments.withColumn("step", explode(steps)).select(
        struct(*_SEGMENT_KEY, "copies").alias("whole"),
        first.alias("shift"),
        xxhash64("anchor", "step", common_bytes).alias("anchor"),
        xxhash64(part_bytes).alias("digest"),
        (anchor_offset - first).alias("lead"),
        part_bytes.alias("bytes"),
    )


def _index_and_match(segments: DataFrame, window_size: int) -> DataFrame:
    scratch_uri = Location(
        segments.sparkSession, make_scratch_path(segments.sparkSession, "transforms")
    ).uri

    def match_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(batches):
            yield _find_repeated_runs(batch, window_size, scratch_uri)

    partitioned = deal(
        segments.select(*_SEGMENT_KEY, "copies", "bytes"), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        match_partition, "anchor long, digest long, copies long, first int, last int"
    )


def _rebatch_by_anchor(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by anchor into batches of a few megabytes, keeping each anchor in a single batch."""
    buffer = None
    for batch in by_bytes(batches, "bytes", _BATCH_BYTES // 4):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchors = buffer["anchor"].to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_anchor_start and buffer["bytes"].nbytes >= _BATCH_BYTES:
            yield buffer.slice(0, last_anchor_start)
            buffer = buffer.slice(last_anchor_start)
    if buffer is not None:
        yield buffer


def _find_repeated_runs(
    segments: pa.RecordBatch, window_size: int, scratch_uri: str
) -> pa.RecordBatch:
    """Find runs of windows that are a prefix of an adjacent suffix array entry or belong to a duplicated segment."""
    data, offsets = flatten_bytes(segments["bytes"])
    lengths = np.diff(offsets)
    _, bucket_ids, bucket_sizes = np.unique(
        segments["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    shares_anchor = bucket_sizes[bucket_ids] > 1
    indexed_positions = np.flatnonzero(np.repeat(shares_anchor, lengths))
    index = build_index(
        data[indexed_positions],
        lengths_to_offsets(lengths[shares_anchor]),
        window_size,
        scratch_uri,
    )
    matches = np.flatnonzero(index.common_prefix >= window_size)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[
        indexed_positions[index.suffix_array[np.concatenate([matches - 1, matches])]]
    ] = True
    duplicate_indices, window_offsets = spread(
        (lengths - window_size + 1) * (segments["copies"].to_numpy() > 1)
    )
    is_repeated[offsets[duplicate_indices] + window_offsets] = True

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    segment_indices = np.searchsorted(offsets, run_starts, "right") - 1
    segment_columns = {
        name: segments[name].take(segment_indices) for name in (*_SEGMENT_KEY, "copies")
    }
    bounds = {
        "first": run_starts - offsets[segment_indices],
        "last": run_ends - 1 - offsets[segment_indices],
    }
    return pa.record_batch(
        segment_columns
        | {name: bound.astype(np.int32) for name, bound in bounds.items()}
    )


def _utf8(text_col: str) -> Column:
    return null_to_empty(text_col).cast("binary")


def _utf8_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the UTF-8 character boundary nearest to ``position`` in the given ``direction``."""
    candidates = [position + direction * step for step in range(4)]
    boundaries = [
        when(
            ~substring(data, candidate + 1, lit(1)).between(b"\x80", b"\xbf"), candidate
        )
        for candidate in candidates
    ]
    return coalesce(*boundaries, position)
