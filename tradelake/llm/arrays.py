"""Arrow columns as flat NumPy arrays, for code that runs inside tasks.

A column of texts or lists becomes ``values`` and ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

Batches = Iterable[pa.RecordBatch]
Texts = pa.Array | pa.ChunkedArray

_TEXT_BYTES_PER_BATCH = 2 << 20
_CACHE_LINE = 64


def map_texts(
    rows: DataFrame,
    source: str,
    target: str,
    data_type: str,
    function: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """Replace the text column ``source`` by ``target``, computed a few megabytes at a time. Nulls count as empty."""

    def replace(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, source, _TEXT_BYTES_PER_BATCH):
            yield batch.drop_columns(source).append_column(
                target, function(batch[source])
            )

    schema = rows.drop(source).withColumn(target, lit(None).cast(data_type)).schema
    return rows.fillna({source: ""}).mapInArrow(replace, schema)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements and offsets of a list column without nulls."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten(), offsets - offsets[0]


def build_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_column(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def group_into_lists(rows: pa.Table, name: str, keys: np.ndarray) -> pa.Table:
    """One row for each different key, in column ``name``, with a list of its rows' values in every other column."""
    distinct, sizes = np.unique(keys, return_counts=True)
    rows = rows.take(np.argsort(keys, kind="stable"))
    lists = {
        column: build_list_column(rows[column].combine_chunks(), sizes)
        for column in rows.column_names
    }
    return pa.table({name: distinct.astype(np.int64), **lists})


def explode_lists(bundles: pa.Table | pa.RecordBatch, name: str) -> pa.Table:
    """The reverse of ``bundled``."""
    return pa.table(
        {
            column: pc.list_flatten(bundles[column])
            for column in bundles.column_names
            if column != name
        }
    )


def sum_counts(counts: pa.Table) -> pa.Table:
    """The total ``count`` of the rows that are equal in all other columns."""
    keys = counts.drop_columns("count").column_names
    totals = counts.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    return totals.select(keys).append_column("count", totals["count_sum"])


def sum_shard_counts(bundles: Batches) -> pa.Table:
    """Add up the counts that are bundled under one ``shard`` as they arrive, so that only the totals are held."""
    totals: list[pa.Table] = []
    for batch in bundles:
        totals = [
            sum_counts(pa.concat_tables([*totals, explode_lists(batch, "shard")]))
        ]
    return totals[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of rows of these lengths, its row and its place in that row."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(len(rows)) - lengths_to_offsets(lengths)[rows]


def chunk_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``size`` elements. A larger row is a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        end = max(
            first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        )
        yield first, end
        first = end


def by_bytes(batches: Batches, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have at most ``size`` bytes, or that are one longer text."""
    for batch in batches:
        for first, end in chunk_ranges(flatten_bytes(batch[column])[1], size):
            yield batch.slice(first, end - first)


def pieces(texts: Texts, size: int) -> Iterator[pa.Array]:
    """The texts in arrays of at most ``size`` bytes, or of one longer text, without copying."""
    for batch in by_bytes(pa.table({"text": texts}).to_batches(), "text", size):
        yield batch["text"]


def coalesce_batches(batches: Batches, size: int) -> Iterator[pa.Table]:
    """The same rows, without copying, in tables of at most ``size`` bytes or of one larger batch."""
    held, n_bytes = [], 0
    for batch in batches:
        if held and n_bytes + batch.nbytes > size:
            yield pa.Table.from_batches(held)
            held, n_bytes = [], 0
        held.append(batch)
        n_bytes += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)


def release_unused_memory() -> None:
    """Hand back what Arrow has freed. A Python worker outlives its task, and NumPy cannot reuse that memory."""
    pa.default_memory_pool().release_unused()


def aligned_zeros(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Zeros that begin at a cache line, where the processor reads and writes them fastest."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    space = np.zeros(n_bytes + _CACHE_LINE, np.uint8)
    return (
        space[-space.ctypes.data % _CACHE_LINE :][:n_bytes].view(dtype).reshape(shape)
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one little-endian number, without copying."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """A cheap one-to-one mix of unsigned 64-bit numbers."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def rolling_hashes(hashes: np.ndarray, covered: int, width: int) -> np.ndarray:
    """From a hash of the ``covered`` items at every position, one of the ``width`` items there."""
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step] + np.uint64(covered)) + hashes[step:]
        covered += step
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
