"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Implements the algorithm of Bauer, Cox and Rosone (2013), with the longest common prefix (LCP) extension of Cox,
Garofalo, Rosone and Sciortino (2016). Each row represents one suffix, in sorted order, and stores the preceding
symbol and the LCP with the previous row. Each round inserts the next longer suffix of every string, reading the
previous round's file sequentially while writing the next, one block at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

_ALPHABET_SIZE = 256
_POSITION_BITS = 24
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NONE = -1


class SuffixIndex(NamedTuple):
    """Suffix and LCP arrays over all non-empty suffixes, in ascending order. Suffixes stop at string boundaries."""

    suffix_array: np.ndarray
    """Start offset of each suffix in the concatenated strings."""
    common_prefix: np.ndarray
    """LCP with the previous suffix in bytes, capped at the requested limit."""


class _Insertions(NamedTuple):
    """The suffixes inserted in one round, sorted by row."""

    string: np.ndarray
    row: np.ndarray
    shared_above: np.ndarray
    shared_below: np.ndarray


def build_index(
    data: np.ndarray,
    offsets: np.ndarray,
    max_lcp: int,
    folder: str,
    block_rows: int = 1 << 18,
) -> SuffixIndex:
    """Build a suffix index of the strings ``data[offsets[i]:offsets[i + 1]]``, capping LCP values at ``max_lcp``.

    Intermediate files go into a temporary subfolder of ``folder``, a qualified Hadoop path, and are deleted afterwards.
    """
    lengths = np.diff(offsets)
    row_type = np.min_scalar_type(max_lcp << 8 | 0xFF)
    inserts = _Insertions(*np.empty((4, 0), np.int64))
    n_rows = 0
    with _round_files(folder) as files:
        for column in range(int(lengths.max(initial=0)), -1, -1):
            inserts = _with_empty_suffixes(inserts, np.flatnonzero(lengths == column))
            symbols = (
                data[offsets[inserts.string] + column - 1]
                if column
                else np.zeros(len(inserts.row), np.uint8)
            )
            n_rows += len(symbols)
            scan = _ScanState(symbols)
            with files.rewrite() as (source, sink):
                for start in range(0, n_rows, block_rows):
                    block = _merge_block(
                        source,
                        inserts,
                        symbols,
                        start,
                        min(start + block_rows, n_rows),
                        row_type,
                    )
                    sink.write(block[:-1])
                    scan.read(block, inserts.row, start)
            if column:
                inserts = scan.longer_suffixes(inserts.string, max_lcp)
        rows = np.frombuffer(files.read(), row_type)
    return SuffixIndex(
        _build_suffix_array(rows, inserts, offsets), rows[len(lengths) :] >> 8
    )


def _with_empty_suffixes(inserts: _Insertions, string_ids: np.ndarray) -> _Insertions:
    """Add the empty suffixes of the strings that end in this column, after those of the strings already in progress."""
    zero_lcp = np.zeros(len(string_ids), np.int64)
    empty_suffixes = (
        string_ids,
        len(inserts.row) + np.arange(len(string_ids)),
        zero_lcp,
        zero_lcp,
    )
    shifted = inserts._replace(row=inserts.row + len(string_ids))
    return _Insertions(*map(np.concatenate, zip(empty_suffixes, shifted, strict=True)))


def _merge_block(
    source: pa.NativeFile,
    inserts: _Insertions,
    symbols: np.ndarray,
    start: int,
    end: int,
    row_type: np.dtype,
) -> np.ndarray:
    """Build rows ``start:end`` of the next file, packed as ``lcp << 8 | symbol``, followed by a max-value sentinel."""
    block = np.full(end - start + 1, np.iinfo(row_type).max, row_type)
    in_block = slice(*np.searchsorted(inserts.row, [start, end]))
    positions = inserts.row[in_block] - start
    is_existing = np.ones(end - start, bool)
    is_existing[positions] = False
    block[:-1][is_existing] = np.frombuffer(
        source.read((end - start - len(positions)) * row_type.itemsize), row_type
    )
    block[positions] = inserts.shared_above[in_block] << 8 | symbols[in_block]

    predecessors = slice(*np.searchsorted(inserts.row, [start - 1, end - 1]))
    positions = inserts.row[predecessors] + 1 - start
    block[positions] = inserts.shared_below[predecessors] << 8 | block[positions] & 0xFF
    return block


class _ScanState:
    """State collected in one scan for each inserted row: its symbol's rank (the number of earlier occurrences), and
    its LCP with the nearest rows above and below that have the same symbol. These determine the row and LCP values
    of the string's next suffix, formed by prepending the symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.rank, self.above, self.below = np.full((3, len(symbols)), _NONE)
        self.seen = np.zeros(_ALPHABET_SIZE, np.int64)
        # Per symbol: the minimum LCP since its last occurrence, and that row's index among the inserted rows.
        self.least_since, self.last_new = np.full((2, _ALPHABET_SIZE), _NONE)

    def read(self, block: np.ndarray, new_rows: np.ndarray, start: int) -> None:
        n_rows = len(block) - 1
        keys = np.left_shift(block[:-1], _POSITION_BITS, dtype=np.uint32)
        keys |= np.arange(n_rows, dtype=np.uint32)
        insert_idx = np.arange(*np.searchsorted(new_rows, [start, start + n_rows]))
        position = new_rows[insert_idx] - start
        symbol = self.symbols[insert_idx]
        insert_keys = keys[position]
        keys.sort()
        starts = np.searchsorted(
            keys, np.arange(_ALPHABET_SIZE, dtype=np.uint32) << _POSITION_BITS
        )
        ends = np.append(starts[1:], n_rows)
        present = np.flatnonzero(ends > starts)

        lcp_to_first = self.least_since.copy()
        leading_lcp = _range_min_lcp(
            block, 0, (keys[starts[present]] & _POSITION_MASK) + 1
        )
        lcp_to_first[present] = np.minimum(lcp_to_first[present], leading_lcp)
        pending = present[self.last_new[present] != _NONE]
        self.below[self.last_new[pending]] = lcp_to_first[pending]

        key_idx = np.searchsorted(keys, insert_keys)
        is_first = key_idx == starts[symbol]
        is_last = key_idx + 1 == ends[symbol]
        prev_pos = keys[key_idx - ~is_first] & _POSITION_MASK
        next_pos = keys[key_idx + ~is_last] & _POSITION_MASK
        self.rank[insert_idx] = self.seen[symbol] + key_idx - starts[symbol]
        self.above[insert_idx] = np.where(
            is_first,
            lcp_to_first[symbol],
            _range_min_lcp(block, prev_pos + 1, position + 1),
        )
        self.below[insert_idx] = np.where(
            is_last, _NONE, _range_min_lcp(block, position + 1, next_pos + 1)
        )

        self.seen += ends - starts
        self.least_since = np.minimum(self.least_since, block.min() >> 8)
        self.least_since[present] = _range_min_lcp(
            block, (keys[ends[present] - 1] & _POSITION_MASK) + 1, n_rows
        )
        self.last_new[present] = _NONE
        self.last_new[symbol[is_last]] = insert_idx[is_last]

    def longer_suffixes(self, string_ids: np.ndarray, max_lcp: int) -> _Insertions:
        symbol_offsets = np.cumsum(self.seen) - self.seen
        rows = len(string_ids) + symbol_offsets[self.symbols] + self.rank
        lcp_above = np.minimum(self.above + 1, max_lcp)
        lcp_below = np.minimum(self.below + 1, max_lcp)
        order = np.argsort(self.symbols, kind="stable")
        return _Insertions(
            string_ids[order], rows[order], lcp_above[order], lcp_below[order]
        )


def _range_min_lcp(
    block: np.ndarray, starts: np.ndarray | int, ends: np.ndarray | int
) -> np.ndarray:
    """Return the minimum LCP in each range. Ranges are reversed so that ``reduceat`` skips the gaps between them."""
    bounds = np.empty((np.broadcast(starts, ends).size, 2), np.int64)
    bounds[::-1, 0], bounds[::-1, 1] = starts, ends
    return np.minimum.reduceat(block, bounds.ravel())[-2::-2].astype(np.int64) >> 8


def _build_suffix_array(
    rows: np.ndarray, full_strings: _Insertions, offsets: np.ndarray
) -> np.ndarray:
    """Recover the suffix array by traversing the final BWT from each string's full-length suffix to its last byte."""
    n_strings = len(full_strings.row)
    symbols = (rows & 0xFF).astype(np.int16)
    symbols[full_strings.row] = _NONE
    next_row = np.argsort(symbols, kind="stable")
    suffix_array = np.empty(len(rows), np.min_scalar_type(offsets[-1]))
    row = full_strings.row
    start = offsets[full_strings.string]
    while len(row):
        suffix_array[row] = start
        has_next = row >= n_strings
        row = next_row[row[has_next]]
        start = start[has_next] + 1
    return suffix_array[n_strings:]


class _RoundFiles:
    """Manages a spill file that is only read sequentially and is replaced by a new file in each round."""

    def __init__(self, filesystem: FileSystem, folder: str):
        self.filesystem = filesystem
        self.folder = folder
        self.number = 0
        filesystem.open_output_stream(self.path).close()

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.number}"

    @contextmanager
    def rewrite(self) -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
        previous_path = self.path
        self.number += 1
        with (
            self.filesystem.open_input_stream(previous_path) as source,
            self.filesystem.open_output_stream(self.path) as sink,
        ):
            yield source, sink
        self.filesystem.delete_file(previous_path)

    def read(self) -> bytes:
        with self.filesystem.open_input_stream(self.path) as source:
            return source.read()


@contextmanager
def _round_files(parent: str) -> Iterator[_RoundFiles]:
    """Yield spill files in a unique temporary folder, so that attempts of the same task never collide."""
    uri = quote(parent.replace("s3a://", "s3://", 1), safe="/:@")
    filesystem, folder = FileSystem.from_uri(f"{uri}/{uuid.uuid4().hex}")
    filesystem.create_dir(folder)
    try:
        yield _RoundFiles(filesystem, folder)
    finally:
        filesystem.delete_dir(folder)
