"""Exact and near-duplicate paragraph removal using MinHash LSH."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    make_valid_utf8,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tradelake.arguments import require_positive
from tradelake.llm.arrays import (
    flatten_lists,
    build_list_column,
    map_texts,
    spread,
    chunk_ranges,
)
from tradelake.llm.embedded_passages import find_embedded_duplicates
from tradelake.llm.linking import cluster_bucket_members
from tradelake.llm.minhash import Banding, shingle_codes
from tradelake.llm.rows import document_key, unwrap_rows, wrap_rows
from tradelake.llm.shingles import shingles
from tradelake.llm.skew import hint_shuffle_hash, lookup
from tradelake.llm.spans import without
from tradelake.llm.text import WORD_PATTERN, indexes, let, lines
from tradelake.staging import materialize, release

_BLOCK_WORDS_PER_PARAGRAPH = 64
_PARAGRAPHS_PER_BATCH = 64
_COLUMNS_PER_BATCH = 4_096


def deduplicate_paragraphs(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    min_words: int = 50,
    recall: float = 0.999,
    block_size: int = 512,
    phrase_words: int = 20,
) -> DataFrame:
    """Remove paragraphs that duplicate an earlier paragraph, keeping isolated common phrases.

    A paragraph is a line with at least one word. Two paragraphs match if the Jaccard similarity of their lowercase
    shingle sets is at least ``similarity``. A pair exactly at the threshold is found with probability ``recall``,
    and every match is verified exactly. The first paragraph in each cluster, by ``doc_id`` and line, is the original.

    A run of consecutive duplicates is removed if it covers the whole document or has at least ``min_words`` words.
    Edits split a copy into shorter runs, so their word counts are summed per original document, and runs that
    contribute to a total of at least ``phrase_words`` are also removed. Line-level matching misses passages pasted
    inside a paragraph, so any ``min_words`` consecutive input words that also occur in an earlier document are
    removed from the remaining lines. Returns the input rows with:

    - ``text``, the deduplicated text. Null text stays null;
    - ``removed``, a list of ``(line, n_words, original_id, original_line)`` with zero-based line numbers;
    - ``passages``, the substrings removed from the remaining lines.

    Null ids sort first. Rows with the same id and text count as one document and get the same result.
    ``block_size`` limits the number of paragraphs compared at once and does not affect the result.
    """
    require_positive(
        shingle_words=shingle_words,
        min_words=min_words,
        block_size=block_size,
        phrase_words=phrase_words,
    )
    banding = Banding.for_recall(similarity, recall)
    texts = docs.select(document_key(), make_valid_utf8("text").alias("text"))
    distinct = materialize(
        _distinct_paragraphs(_split_paragraphs(texts), shingle_words, banding)
    )
    weight = (col("n_words") + _BLOCK_WORDS_PER_PARAGRAPH).alias("weight")
    components = cluster_bucket_members(
        distinct.select(explode("bands").alias("bucket"), "node", "copies", weight),
        partial(_find_similar_pairs, similarity=similarity),
        block_size * _BLOCK_WORDS_PER_PARAGRAPH,
        partial(
            _with_shingles, distinct=distinct, texts=texts, shingle_words=shingle_words
        ),
    )
    originals = materialize(_find_canonical_paragraphs(distinct, components))
    release(distinct)
    duplicates = lookup(
        materialize(_split_paragraphs(texts).drop("paragraph")),
        originals,
        ["node"],
        "copies",
    )
    duplicates = duplicates.filter(struct("doc", "line") != col("original"))
    removals = materialize(_find_duplicate_runs(duplicates, min_words, phrase_words))

    rows = wrap_rows(docs, document_key()).join(
        hint_shuffle_hash(removals), "doc", "left"
    )
    text = when(col("removed").isNull(), col("row.text")).otherwise(
        make_valid_utf8("row.text")
    )
    rows = rows.withColumns(
        {
            "row": col("row").withField("text", text),
            "removed": coalesce("removed", array()),
        }
    )
    return _remove_duplicate_spans(materialize(rows), min_words)


def _remove_duplicate_spans(rows: DataFrame, min_words: int) -> DataFrame:
    texts = rows.select("doc", "row.text", col("removed.line").alias("dropped"))
    with_spans = rows.join(
        hint_shuffle_hash(find_embedded_duplicates(texts, min_words)), "doc", "left"
    )
    remaining_text = let(
        lines("row.text"),
        lambda all_lines: _remove_lines(all_lines, col("removed.line")),
    )
    text = when(size("removed") == 0, col("row.text")).otherwise(remaining_text)
    data = col("bytes")
    spans = coalesce("spans", array())
    passages = transform(
        spans,
        lambda span: substring(data, span["start"] + 1, span["end"] - span["start"]),
    )
    return unwrap_rows(
        with_spans.withColumn("bytes", text.cast("binary")),
        "removed",
        text=when(data.isNotNull(), without(data, spans["start"], spans["end"])),
        passages=passages.cast("array<string>"),
    )


def _split_paragraphs(texts: DataFrame) -> DataFrame:
    """Return one row per ``paragraph`` with its ``line``, index ``place`` out of ``places``, and hash ``node``."""
    numbered = transform(
        lines("text"),
        lambda text, line: struct(line.alias("line"), text.alias("paragraph")),
    )
    nonblank = F.filter(numbered, lambda entry: entry["paragraph"].rlike(WORD_PATTERN))
    counted = let(
        nonblank,
        lambda items: transform(
            items, lambda entry: entry.withField("places", size(items))
        ),
    )
    exploded = texts.select("doc", posexplode(counted).alias("place", "entry"))
    return exploded.select("doc", "place", "entry.*").withColumn(
        "node", xxhash64("paragraph")
    )


def _distinct_paragraphs(
    paragraphs: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def build_sketch(texts: pa.Array) -> pa.Array:
        hashes, offsets, n_words = shingles(pc.utf8_lower(texts), shingle_words)
        codes = shingle_codes(hashes)
        minhashes = [
            np.minimum.reduceat(codes * multiplier, offsets[:-1])
            for multiplier in banding.multipliers()
        ]
        bands = build_list_column(
            banding.keys(np.column_stack(minhashes)).ravel(),
            np.full(len(texts), banding.bands),
        )
        return pa.StructArray.from_arrays([n_words, bands], ["n_words", "bands"])

    sketches = map_texts(
        paragraphs,
        "paragraph",
        "sketch",
        "struct<n_words: long, bands: array<long>>",
        build_sketch,
    )
    return sketches.groupBy("node", "sketch.n_words", "sketch.bands").agg(
        count("*").alias("copies"), F.min(struct("doc", "line")).alias("first")
    )


def _with_shingles(
    members: DataFrame, distinct: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Attach shingles to the LSH candidates, reading each paragraph from the first document that contains it."""
    candidates = distinct.join(members, "node", "left_semi")
    by_doc = candidates.groupBy("first.doc").agg(
        collect_list(struct("node", "first.line")).alias("wanted")
    )

    def attach_text(all_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda entry: entry.withField("paragraph", get(all_lines, entry["line"])),
        )

    def hash_shingles(paragraphs: pa.Array) -> pa.Array:
        hashes, offsets, _ = shingles(pc.utf8_lower(paragraphs), shingle_words)
        return build_list_column(hashes, np.diff(offsets))

    candidate_texts = (
        hint_shuffle_hash(by_doc)
        .join(texts, "doc")
        .select(inline(let(lines("text"), attach_text)))
    )
    hashed = map_texts(
        candidate_texts, "paragraph", "shingles", "array<long>", hash_shingles
    )
    payloads = hashed.select(
        "node", array_distinct("shingles").alias("payload")
    ).distinct()
    return members.join(materialize(payloads), "node")


def _find_similar_pairs(
    sets: pa.Array, tiles: np.ndarray, similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching pairs within each tile by exact Jaccard similarity. Small tiles share one matrix product."""
    for first, end in chunk_ranges(tiles, _PARAGRAPHS_PER_BATCH):
        values, offsets = flatten_lists(sets[tiles[first] : tiles[end]])
        sizes = np.diff(offsets)
        tile_ids = spread(np.diff(tiles[first : end + 1]))[0]
        intersections = _intersection_sizes(values.to_numpy(), sizes)
        left, right = np.nonzero(
            intersections >= np.floor(similarity * sizes).astype(np.int32)
        )
        shared = intersections[left, right]
        is_match = (tile_ids[left] == tile_ids[right]) & (
            shared / (sizes[left] + sizes[right] - shared) >= similarity
        )
        yield left[is_match] + tiles[first], right[is_match] + tiles[first]


def _intersection_sizes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size for each pair of different sets. Values that occur once need no matrix column."""
    _, value_ids, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts[value_ids] > 1
    row = spread(sizes)[0][is_shared]
    column = (np.cumsum(counts > 1) - 1)[value_ids[is_shared]]
    n_columns = np.count_nonzero(counts > 1)
    intersections = np.zeros((len(sizes), len(sizes)), np.int32)
    for start in range(0, n_columns, _COLUMNS_PER_BATCH):
        incidence = np.zeros(
            (len(sizes), min(_COLUMNS_PER_BATCH, n_columns - start)), np.float32
        )
        in_batch = (column >= start) & (column < start + _COLUMNS_PER_BATCH)
        incidence[row[in_batch], column[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _find_canonical_paragraphs(distinct: DataFrame, components: DataFrame) -> DataFrame:
    """Map each paragraph with an exact or near duplicate to the document and line of its cluster's ``original``."""
    duplicates = (
        distinct.drop("bands")
        .join(components, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
    )
    members = materialize(
        duplicates.withColumn("component", coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.min("first").alias("original"), count("*").alias("size")
    )
    return lookup(members, materialize(clusters), ["component"], "size").select(
        "node", "n_words", "copies", "original"
    )


def _find_duplicate_runs(
    duplicates: DataFrame, min_words: int, phrase_words: int
) -> DataFrame:
    run_id = col("place") - row_number().over(
        Window.partitionBy("doc").orderBy("place")
    )
    runs = duplicates.distinct().withColumn("run", run_id)
    run_window = Window.partitionBy("doc", "run")
    original_window = Window.partitionBy("doc", "original.doc")
    is_long = (F.sum("n_words").over(run_window) >= min_words) | (
        count("*").over(run_window) == col("places")
    )
    scattered_words = F.sum(when(col("is_long"), 0).otherwise(col("n_words"))).over(
        original_window
    )
    run_stats = runs.withColumn("is_long", is_long).withColumn(
        "scattered_words", scattered_words
    )
    is_copied = col("is_long") | (
        F.max("scattered_words").over(run_window) >= phrase_words
    )
    original_cols = col("original.doc.id").alias("original_id"), col(
        "original.line"
    ).alias("original_line")
    removed = sort_array(collect_list(struct("line", "n_words", *original_cols))).alias(
        "removed"
    )
    return (
        run_stats.withColumn("is_copied", is_copied)
        .filter("is_copied")
        .groupBy("doc")
        .agg(removed)
    )


def _remove_lines(all_lines: Column, removed: Column) -> Column:
    return array_join(
        transform(
            array_except(indexes(size(all_lines)), removed), lambda i: all_lines[i]
        ),
        "\n",
    )
