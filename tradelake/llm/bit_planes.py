"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time.

A *block* stores 64 fingerprints transposed: bit plane ``b`` is one word holding bit ``b`` of each fingerprint. The 64
distance counters are also bit-sliced, one word per counter bit, and are updated with carry-save adders.
"""

from __future__ import annotations

import numpy as np

from tradelake.llm.arrays import lengths_to_offsets, spread

BITS = 64
_ALL_ONES = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8


def find_hamming_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (later, earlier) indexes of all pairs within a group that differ in at most ``radius`` bits."""
    group_sizes = np.diff(offsets)
    group, position = spread(group_sizes)
    block_offsets = lengths_to_offsets(-(-group_sizes // BITS))
    padded = np.zeros(block_offsets[-1] * BITS, np.int64)
    padded[block_offsets[group] * BITS + position] = fingerprints

    query, block_in_group = spread(-(-position // BITS))
    n_earlier = np.minimum(position[query] - block_in_group * BITS, BITS)
    masks = _ALL_ONES >> (BITS - n_earlier).astype(np.uint64)
    blocks = block_offsets[group[query]] + block_in_group
    matched_idx, masks = _find_within_radius(
        _to_bit_planes(padded), blocks, fingerprints[query], masks, radius
    )

    mask_idx, lane = np.nonzero(_unpack_bits(masks))
    matches = matched_idx[mask_idx]
    return (
        query[matches],
        offsets[group[query[matches]]] + block_in_group[matches] * BITS + lane,
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64-bit words indexed by ``[plane, block]``."""
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(fingerprints).T), axis=1, bitorder="little"
    ).view(np.uint64)


def _find_within_radius(
    planes: np.ndarray,
    blocks: np.ndarray,
    queries: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the lanes of its block selected by ``masks``.

    Returns the indexes of the comparisons with a match within ``radius``, and the masks of their matching lanes.
    """
    n_digits = radius.bit_length()
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    bias = (1 << n_digits) - 1 - radius
    counters = [
        np.full(len(masks), _ALL_ONES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(n_digits)
    ]
    active_idx = np.arange(len(masks))
    for first_bit in range(0, BITS, _PLANES_BETWEEN_CHECKS):
        block, query = blocks[active_idx], queries[active_idx]
        carries = [
            planes[bit][block] ^ (-(query >> bit & 1)).view(np.uint64)
            for bit in range(first_bit, first_bit + _PLANES_BETWEEN_CHECKS)
        ]
        for digit in range(n_digits):
            counters[digit], carries = _carry_save_add(counters[digit], carries)
        for overflow in carries:
            masks = masks & ~overflow
        nonzero = np.flatnonzero(masks)
        active_idx, masks, counters = (
            active_idx[nonzero],
            masks[nonzero],
            [counter[nonzero] for counter in counters],
        )
    return active_idx, masks


def _carry_save_add(
    digit: np.ndarray, addends: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add ``addends`` to one counter digit, two at a time. Returns the updated digit and the carries into the next."""
    if len(addends) == 1:
        return digit ^ addends[0], [digit & addends[0]]
    carries = []
    for left, right in zip(addends[::2], addends[1::2], strict=True):
        partial_sum = digit ^ left
        carries.append(digit & left | partial_sum & right)
        digit = partial_sum ^ right
    return digit, carries
