"""Vectorized shingle hashing for a text column, run inside a Spark task.

Produces the same hashes as Spark's ``xxhash64`` on each shingle, but is several times faster because it does not
allocate a string per word.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tradelake.llm.arrays import (
    uint64_windows,
    flatten_bytes,
    lengths_to_offsets,
    spread,
    chunk_ranges,
)

# The seed that Spark uses, and the five primes of XXH64.
_SEED = 42
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_STRIPE_BYTES = 32
_MAX_VECTORIZED_BYTES = 8 * _STRIPE_BYTES
_CHUNK_BYTES = 1 << 17


class Shingles(NamedTuple):
    hashes: np.ndarray
    offsets: np.ndarray
    """Start offset of each text in ``hashes``."""
    n_words: np.ndarray


def not_white_space(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def letters_and_digits(data: np.ndarray) -> np.ndarray:
    """Flag alphanumeric bytes. Non-ASCII characters count as letters, except U+0080-U+00BF and U+2000-U+2FFF."""
    is_symbol = (data == 0xC2) | (data == 0xE2)
    is_symbol[1:] |= is_symbol[:-1].copy()
    is_symbol[2:] |= data[:-2] == 0xE2
    return (
        ((data | 0x20) - ord("a") < 26)
        | (data - ord("0") < 10)
        | ((data >= 0x80) & ~is_symbol)
    )


def shingles(
    texts: pa.Array,
    size: int,
    in_word: Callable[[np.ndarray], np.ndarray] = not_white_space,
) -> Shingles:
    """Hash each space-joined ``size``-word shingle with XXH64. Shorter texts yield one, or none if they lack words."""
    hashes = [np.empty(0, np.uint64)]
    n_words = [np.empty(0, np.int64)]
    for first, end in chunk_ranges(flatten_bytes(texts)[1], _CHUNK_BYTES):
        normalized, word_starts, first_word = _normalize_whitespace(
            *flatten_bytes(texts[first:end]), in_word
        )
        n_words.append(np.diff(first_word))
        text_idx, shingle_idx = spread(_shingle_counts(n_words[-1], size))
        word_idx = first_word[text_idx] + shingle_idx
        starts = word_starts[word_idx]
        ends = word_starts[np.minimum(word_idx + size, first_word[text_idx + 1])] - 1
        for i in range(0, len(word_idx), _CHUNK_BYTES):
            hashes.append(
                xxh64(
                    normalized, starts[i : i + _CHUNK_BYTES], ends[i : i + _CHUNK_BYTES]
                )
            )
    counts = np.concatenate(n_words)
    return Shingles(
        np.concatenate(hashes).view(np.int64),
        lengths_to_offsets(_shingle_counts(counts, size)),
        counts,
    )


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of every word, relative to the text that contains it."""
    data, offsets = flatten_bytes(texts)
    edges = np.flatnonzero(
        np.diff(not_white_space(np.insert(data, offsets[1:], ord(" "))), prepend=False)
    )
    text_starts = offsets + np.arange(len(offsets))
    relative_offsets = (
        edges - text_starts[np.searchsorted(text_starts, edges, "right") - 1]
    ).astype(np.int32)
    return relative_offsets[::2], relative_offsets[1::2]


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each byte range. ``data`` must have 32 bytes of padding after the last range."""
    lengths = ends - starts
    words = uint64_windows(data)
    state = np.full(len(starts), _P5 + _SEED)
    striped = np.flatnonzero(
        (lengths >= _STRIPE_BYTES) & (lengths <= _MAX_VECTORIZED_BYTES)
    )
    state[striped] = _hash_stripes(
        words, starts[striped], lengths[striped] // _STRIPE_BYTES
    )
    state += lengths.astype(np.uint64)

    tail_len = lengths & (_STRIPE_BYTES - 1)
    for offset in (0, 8, 16):
        idx = np.flatnonzero(tail_len >= offset + 8)
        state[idx] = (
            _rotate_left(
                state[idx] ^ _step(0, words[ends[idx] - tail_len[idx] + offset]), 27
            )
            * _P1
            + _P4
        )
    idx = np.flatnonzero(tail_len & 4)
    state[idx] = (
        _rotate_left(
            state[idx] ^ (words[ends[idx] - (tail_len[idx] & 7)] & 0xFFFFFFFF) * _P1, 23
        )
        * _P2
        + _P3
    )
    for remaining in (3, 2, 1):
        idx = np.flatnonzero(tail_len & 3 >= remaining)
        state[idx] = (
            _rotate_left(state[idx] ^ data[ends[idx] - remaining] * _P5, 11) * _P1
        )

    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    state ^= state >> 32
    for i in np.flatnonzero(lengths > _MAX_VECTORIZED_BYTES):
        state[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]], _SEED)
    return state


def _shingle_counts(n_words: np.ndarray, size: int) -> np.ndarray:
    return np.maximum(n_words - size + 1, np.minimum(n_words, 1))


def _normalize_whitespace(
    data: np.ndarray, offsets: np.ndarray, in_word: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of words each followed by one space, the word offsets, and each text's first word index."""
    spaced = np.insert(data, offsets[1:], ord(" "))
    is_word = in_word(spaced)
    starts, ends = np.flatnonzero(np.diff(is_word, prepend=False)).reshape(-1, 2).T
    spaced[ends], is_word[ends] = ord(" "), True
    first_word = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return (
        np.concatenate([spaced[is_word], np.zeros(_STRIPE_BYTES, np.uint8)]),
        lengths_to_offsets(ends - starts + 1),
        first_word,
    )


def _hash_stripes(
    words: np.ndarray, starts: np.ndarray, stripe_counts: np.ndarray
) -> np.ndarray:
    """Hash the complete stripes of each range in four lanes and return the merged state."""
    initial = (
        np.array([_P1, 0, 0, ~_P1], np.uint64)
        + np.array([_P2, _P2, 0, 1], np.uint64)
        + _SEED
    )
    lanes = np.repeat(initial[:, None], len(starts), axis=1)
    for stripe in range(stripe_counts.max(initial=0)):
        idx = np.flatnonzero(stripe_counts > stripe)
        for lane_idx, lane in enumerate(lanes):
            lane[idx] = _step(
                lane[idx], words[starts[idx] + stripe * _STRIPE_BYTES + 8 * lane_idx]
            )
    state = sum(
        _rotate_left(lane, bits)
        for lane, bits in zip(lanes, (1, 7, 12, 18), strict=True)
    )
    for lane in lanes:
        state = (state ^ _step(0, lane)) * _P1 + _P4
    return state


def _step(state: np.ndarray | int, word: np.ndarray) -> np.ndarray:
    return _rotate_left(state + word * _P2, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
