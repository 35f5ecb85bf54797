"""Context mixing primitives, vectorized over batches of texts.

Each byte is coded as two 4-bit nibbles. Every context has one *slot* for the high nibble, plus a low-nibble slot for
each high nibble that followed it in training. A slot has 16 *cells*, one per nibble value. For each of its four bits,
a cell holds the log-odds of that bit's value given the context and the preceding bits, so a single lookup returns
four predictions.

All contexts of a byte are suffixes of the longest one, its *history*. Most histories in a text are repeats, so
contexts are computed once per distinct history rather than once per byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tradelake.llm.arrays import (
    Texts,
    sum_counts,
    aligned_zeros,
    build_binary_column,
    uint64_windows,
    flatten_bytes,
    coalesce_batches,
    lengths_to_offsets,
    pieces,
    spread,
    chunk_ranges,
)

SLOT_CELLS = 16
HISTORY = 8

_END = 0xFF
_PRIOR = 0.2
_ODDS_SCALE = 12
_COUNTED_AT_ONCE = 1 << 21
_HELD_COUNT_BYTES = 80 << 20
_LOTS = 32
_PREDICTED_AT_ONCE = 1 << 16
_REMEMBERED_BITS = 21
_STEP_BYTES = 128
_LANES = 48
_KNOTS = (1.0, 3.0)
_MIXER_RATE, _REFINER_RATE = 1.5e-3, 5e-4
_ODDS_LIMIT = 30.0
_STRETCH_COUNTS = pa.schema(
    {"context": pa.uint64(), "byte": pa.uint8(), "count": pa.int32()}
)
_TOTALS = pa.schema({"context": pa.int64(), "byte": pa.int32(), "count": pa.int64()})
_SIGNS = (1 - 2 * (np.arange(SLOT_CELLS)[:, None] >> [3, 2, 1, 0] & 1)).astype(np.int8)


class ContextLookupTable:
    """Prediction lookup table built from ``context``, ``highs`` and ``odds`` rows. Unknown contexts yield zero log-odds."""

    def __init__(self, *tables: pa.Table):
        batches = [
            batch for table in tables for batch in table.to_batches() if len(batch)
        ]
        keys = np.concatenate(
            [np.empty(0, np.int64), *(batch["context"].to_numpy() for batch in batches)]
        )
        self.keys = _KeyIndex(keys.view(np.uint64))
        # Append a sentinel row with an empty slot for unknown contexts.
        self.highs = np.concatenate(
            [*(batch["highs"].to_numpy() for batch in batches), [0]]
        ).astype(np.uint16)
        self.first_slots = lengths_to_offsets(1 + np.bitwise_count(self.highs[:-1]))
        odds = [
            *(flatten_bytes(batch["odds"])[0] for batch in batches),
            np.zeros(SLOT_CELLS - 1, np.uint8),
        ]
        self.odds = np.concatenate(odds).view(np.int8)
        self._remembered: dict[tuple[int, ...], np.ndarray] = {}

    def predict_all(
        self, histories: np.ndarray, target_bytes: np.ndarray, orders: Sequence[int]
    ) -> np.ndarray:
        """Return the packed cells for ``target_bytes``, indexed by position and then by context and nibble.

        Results are stored in a direct-mapped cache, tagged by history and evicted on collision. Different bytes
        with the same history map to different entries, so a matching history guarantees a valid hit.
        """
        cache = self._answers(tuple(orders))
        cache_indices = _hash_slots(histories, _REMEMBERED_BITS)
        cache_indices ^= target_bytes
        entries = cache.take(cache_indices, axis=0)
        misses = np.flatnonzero(entries[:, 0] != histories)
        entry_dtype = np.dtype((np.void, entries.strides[0]))
        new_entries = self._answer(
            histories[misses], target_bytes[misses], orders
        ).view(entry_dtype)
        entries.view(entry_dtype).put(misses, new_entries)
        cache.view(entry_dtype).put(cache_indices[misses], new_entries)
        return entries.view(np.uint32)[:, 2:]

    def predict(self, keys: np.ndarray, target_bytes: np.ndarray) -> np.ndarray:
        """Return the packed cells for each target byte in its context, indexed by nibble and position."""
        rows = self.keys.rows_of(keys.view(np.uint64))
        high_slots = self.first_slots[rows]
        highs = self.highs[rows]
        high, low = target_bytes >> 4, target_bytes & 15
        mask = np.uint16(1) << high
        low_slots = np.where(
            highs & mask,
            high_slots + 1 + np.bitwise_count(highs & (mask - 1)),
            self.first_slots[-1],
        )
        return pack_cells(
            self.odds, np.stack([high_slots, low_slots]), np.stack([high, low])
        )

    def _answer(
        self, histories: np.ndarray, target_bytes: np.ndarray, orders: Sequence[int]
    ) -> np.ndarray:
        entries = np.empty((len(histories), len(orders) + 2), np.uint64)
        entries[:, 0] = histories
        cells = self.predict(
            np.concatenate([*_iter_context_keys(histories, orders)]),
            np.tile(target_bytes, len(orders) + 1),
        )
        for index, context_cells in enumerate(
            np.split(cells, len(orders) + 1, axis=1), 1
        ):
            (
                entries.view(np.uint32)[:, 2 * index],
                entries.view(np.uint32)[:, 2 * index + 1],
            ) = context_cells
        return entries

    def _answers(self, orders: tuple[int, ...]) -> np.ndarray:
        if orders not in self._remembered:
            cache = self._remembered[orders] = aligned_zeros(
                (1 << _REMEMBERED_BITS, len(orders) + 2), np.uint64
            )
            # Empty entries look like cache hits for history 0, so prepopulate the entries for that history.
            cache[:256] = self._answer(
                np.zeros(256, np.uint64), np.arange(256, dtype=np.uint8), orders
            )
        return self._remembered[orders]


def as_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the ASCII-lowercased texts and return the byte stream, start offsets and lengths.

    Each text is terminated by a byte that never occurs in UTF-8. Zero padding keeps contexts from spanning texts.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    separator = np.array([_END] + [0] * HISTORY, np.uint8)
    parts = [
        part for text in np.split(data, offsets[1:-1]) for part in (text, separator)
    ]
    stream = np.concatenate([separator[1:], *parts, np.zeros(_STEP_BYTES, np.uint8)])
    return (
        stream,
        HISTORY + offsets[:-1] + len(separator) * np.arange(len(texts)),
        np.diff(offsets) + 1,
    )


def count_bytes(texts: Texts, orders: Sequence[int]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of each ``byte`` after each ``context``, for the caller to aggregate.

    Histories with different last bytes share almost no contexts, so they are aggregated in buckets by that byte.
    """
    partial_counts = (
        batch
        for chunk in _iter_byte_histories(texts, orders)
        for batch in _count_bytes_by_history(*chunk).to_batches()
    )
    for buffered in coalesce_batches(partial_counts, _HELD_COUNT_BYTES):
        buckets = np.concatenate(
            [
                chunk.to_numpy().view(np.uint8)[7::8] % _LOTS
                for chunk in buffered["context"].chunks
            ]
        )
        for bucket in pc.unique(buckets).to_pylist():
            counts = sum_counts(buffered.filter(pc.equal(buckets, np.uint8(bucket))))
            for keys in _iter_context_keys(counts["context"].to_numpy(), orders):
                yield from sum_counts(
                    counts.set_column(0, "context", pa.array(keys))
                ).cast(_TOTALS).to_batches()
        del buffered, buckets


def distinct_histories(texts: Texts, orders: Sequence[int]) -> np.ndarray:
    """Return the distinct byte histories in ``texts``, in ascending order."""
    return reduce(
        merged,
        (_distinct(histories) for histories, _ in _iter_byte_histories(texts, orders)),
    )


def distinct_contexts(histories: np.ndarray, orders: Sequence[int]) -> np.ndarray:
    """Return the distinct context keys for ``histories``, in ascending order."""
    return reduce(merged, map(_distinct, _iter_context_keys(histories, orders)))


def merged(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Merge two sorted arrays into one sorted, deduplicated array."""
    return _distinct(np.concatenate([some, others]), "stable")


def compute_context_odds(
    byte: np.ndarray, count: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Compute each context's ``highs`` (a bitmask of observed high nibbles) and slot ``odds`` from its byte counts."""
    rows = spread(np.diff(offsets))[0]
    high = byte >> 4
    low = byte & 15
    highs = np.bitwise_or.reduceat(1 << high, offsets[:-1])
    slot_offsets = lengths_to_offsets(1 + np.bitwise_count(highs))
    high_slots = slot_offsets[rows]
    low_slots = high_slots + 1 + np.bitwise_count(highs[rows] & ((1 << high) - 1))
    counts = np.zeros(SLOT_CELLS * slot_offsets[-1], np.int64)
    np.add.at(counts, SLOT_CELLS * high_slots + high, count)
    np.add.at(counts, SLOT_CELLS * low_slots + low, count)
    odds = build_binary_column(
        compute_log_odds(counts).ravel(), (SLOT_CELLS - 1) * slot_offsets
    )
    return {"highs": highs.astype(np.int32), "odds": odds}


def compute_log_odds(counts: np.ndarray) -> np.ndarray:
    """Compute each slot's log-odds of a 0 bit after each of the 15 nibble prefixes, quantized to int8."""
    odds = []
    for bit in reversed(range(4)):
        zeros, ones = counts.reshape(-1, 2).T
        odds.insert(0, np.log((zeros + _PRIOR) / (ones + _PRIOR)).reshape(-1, 1 << bit))
        counts = zeros + ones
    return np.clip(np.rint(_ODDS_SCALE * np.hstack(odds)), -127, 127).astype(np.int8)


def pack_cells(odds: np.ndarray, slots: np.ndarray, nibbles: np.ndarray) -> np.ndarray:
    """Pack each nibble's cell into a uint32 from the ``compute_log_odds`` output. Slots with no counts yield 0."""
    cells = _SIGNS.take(nibbles, axis=0)
    starts = (SLOT_CELLS - 1) * slots
    for bit in range(4):
        cells[..., bit] *= odds.take(starts + ((1 << bit) - 1 + (nibbles >> (4 - bit))))
    return cells.view(np.uint32)[..., 0]


def compute_code_lengths(
    texts: Texts, orders: Sequence[int], table: ContextLookupTable
) -> np.ndarray:
    """Return each text's code length in bits. Texts are batched by length, each in its own lane with its own mixer."""
    texts = pa.table({"text": texts})["text"]
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    longest_first = np.argsort(-lengths, kind="stable")
    bits = np.zeros(len(texts))
    for batch_indices in np.split(longest_first, range(_LANES, len(texts), _LANES)):
        mixers = _Mixers(len(batch_indices), len(orders) + 1)
        batch_bits = np.zeros(len(batch_indices))
        # Avoid Arrow's ``take``, which would first copy all chunks into one array.
        batch_texts = pa.concat_arrays(
            [texts.slice(index, 1).chunk(0) for index in batch_indices]
        )
        for predictions in _iter_step_predictions(
            *as_stream(batch_texts), orders, table
        ):
            batch_bits[: predictions.shape[2]] += mixers.code(predictions)
        bits[batch_indices] = batch_bits
    # Subtract the trailing padding. It has zero log-odds, so it costs exactly 8 bits per byte and has no gradient.
    return bits - 8 * (-lengths % _STEP_BYTES)


def _iter_step_predictions(
    stream: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    orders: Sequence[int],
    table: ContextLookupTable,
) -> Iterator[np.ndarray]:
    """Yield each step's ``_look_up_predictions`` output for the unfinished texts. Texts must be sorted longest first."""
    windows = sliding_window_view(stream, HISTORY + _STEP_BYTES)
    byte_offsets = np.arange(0, lengths[0], _STEP_BYTES)
    row_offsets = lengths_to_offsets(np.searchsorted(-lengths, -byte_offsets))
    for start, end in chunk_ranges(row_offsets, _PREDICTED_AT_ONCE // _STEP_BYTES):
        step, lane = spread(np.diff(row_offsets[start : end + 1]))
        predictions = _look_up_predictions(
            windows[starts[lane] + byte_offsets[start + step] - HISTORY], orders, table
        )
        remaining_bytes = lengths[lane] - byte_offsets[start + step]
        for row in np.flatnonzero(remaining_bytes < _STEP_BYTES):
            predictions[:, :, row, remaining_bytes[row] :] = 0
        yield from np.split(
            predictions, row_offsets[start + 1 : end] - row_offsets[start], axis=2
        )


def _iter_byte_histories(
    texts: Texts, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(histories, target_bytes)`` arrays covering every byte of ``texts``, one chunk at a time."""
    for stream, starts, lengths in map(as_stream, pieces(texts, _COUNTED_AT_ONCE)):
        end = starts[-1] + lengths[-1]
        is_text = np.ones(end, bool)
        is_text[starts[:, None] - 1 - np.arange(HISTORY)] = False
        for start in range(HISTORY, end, _COUNTED_AT_ONCE):
            stop = min(start + _COUNTED_AT_ONCE, end)
            text_mask = is_text[start:stop]
            yield _extract_histories(stream[start - HISTORY : stop], orders)[
                text_mask
            ], stream[start:stop][text_mask]


def _count_bytes_by_history(
    histories: np.ndarray, target_bytes: np.ndarray
) -> pa.Table:
    """Count each (history, byte) pair. Most pairs pack into a single uint64 and are counted by sorting."""
    is_full = histories.astype(np.uint8) != 0
    full_indices = np.flatnonzero(is_full)
    pairs, counts = np.unique((histories | target_bytes)[~is_full], return_counts=True)
    short_counts = pa.table(
        {"context": pairs >> 8 << 8, "byte": pairs.astype(np.uint8), "count": counts}
    )
    full_counts = pa.table(
        {
            "context": histories[full_indices],
            "byte": target_bytes[full_indices],
            "count": np.ones_like(full_indices),
        }
    )
    return pa.concat_tables([short_counts, sum_counts(full_counts)]).cast(
        _STRETCH_COUNTS
    )


def _distinct(values: np.ndarray, kind: str | None = None) -> np.ndarray:
    """Sort ``values`` in place and return the distinct values."""
    values.sort(kind=kind)
    return np.concatenate([values[:1], values[1:].compress(values[1:] != values[:-1])])


def _extract_histories(stream: np.ndarray, orders: Sequence[int]) -> np.ndarray:
    """Return the 8-byte history of every byte after the first eight, zeroing the bytes that no context uses."""
    is_word_byte = stream > ord(" ")
    size = len(stream) - HISTORY
    in_word = np.ones(size, bool)
    unused_bytes = np.full(size, HISTORY - max(orders), np.uint8)
    for lag in range(1, HISTORY + 1):
        in_word &= is_word_byte[HISTORY - lag : -lag]
        if lag > max(orders):
            unused_bytes -= in_word.view(np.uint8)
    histories = ~np.uint64(0) << 8 * unused_bytes
    histories &= uint64_windows(stream)[:-1]
    return histories


def _iter_context_keys(
    histories: np.ndarray, orders: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield one array of 64-bit keys per context type, with a key for each history.

    The contexts are the last ``order`` bytes for each order, plus up to eight bytes of the current word. A key is
    the raw context bytes plus a large per-type offset that separates the key ranges.
    """
    non_word_mask = (histories.view(np.uint8) <= ord(" ")).view(np.uint64)
    for shift in (8, 16, 32):
        non_word_mask |= non_word_mask >> shift
    for index, unused_bytes in enumerate(
        [*(HISTORY - order for order in orders), np.bitwise_count(non_word_mask)]
    ):
        keys = histories >> 8 * unused_bytes
        keys += np.uint64((index + 1) * 0x0123456789ABCDEF)
        yield keys.view(np.int64)


def _look_up_predictions(
    windows: np.ndarray, orders: Sequence[int], table: ContextLookupTable
) -> np.ndarray:
    """Return packed cells indexed by context, nibble, window and position. Each window is prefixed with its history."""
    stream = np.concatenate([np.zeros(HISTORY, np.uint8), windows.ravel()])
    histories = _extract_histories(stream, orders).reshape(windows.shape)
    cells = table.predict_all(
        histories[:, HISTORY:].ravel(), windows[:, HISTORY:].ravel(), orders
    )
    return cells.T.reshape(len(orders) + 1, 2, len(windows), -1)


def _hash_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """Hash each key into one of ``2 ** bits`` buckets."""
    buckets = keys * np.uint64(0x9E3779B97F4A7C15)
    buckets >>= np.uint64(64 - bits)
    return buckets.view(np.int64)


class _KeyIndex:
    """Vectorized hash index from keys to rows. The few keys that collide fall back to binary search."""

    def __init__(self, keys: np.ndarray):
        self.bits = len(keys).bit_length() + 2
        buckets = _hash_slots(keys, self.bits)
        rows = np.arange(len(keys), dtype=np.int32)
        self.rows = np.full(1 << self.bits, -1, np.int32)
        self.rows[buckets] = rows
        displaced = np.flatnonzero(self.rows.take(buckets) != rows)
        displaced = displaced[np.argsort(keys[displaced])]
        self.displaced_keys = keys[displaced]
        self.displaced_rows = np.append(displaced, -1)
        self.keys = np.append(keys, np.uint64(0))

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if it is not found."""
        rows = self.rows.take(_hash_slots(keys, self.bits)).astype(np.int64)
        misses = np.flatnonzero(self.keys.take(rows) != keys)
        candidate_rows = self.displaced_rows.take(
            self.displaced_keys.searchsorted(keys[misses])
        )
        rows[misses] = np.where(
            self.keys.take(candidate_rows) == keys[misses], candidate_rows, -1
        )
        return rows


class _Mixers:
    """One online logistic mixer per lane, followed by an adaptive map that refines its log-odds.

    Each mixer has four weight sets, gated by the nibble (high or low) and by whether the current word prefix was seen
    in training. The adaptive map is piecewise linear with fixed knots and is initialized to the identity. Both are
    updated by gradient descent on the code length after each step, so a prediction depends only on earlier bytes.
    """

    def __init__(self, n_lanes: int, n_inputs: int):
        unknown_word_weights = [1 / (n_inputs - 1)] * (n_inputs - 1) + [0.0]
        known_word_weights = [0.45 / (n_inputs - 1)] * (n_inputs - 1) + [0.55]
        self.weights = np.tile(
            np.array([unknown_word_weights, known_word_weights], np.float32),
            (2, n_lanes, 1, 1),
        )
        self.bends = np.zeros((len(_KNOTS), 2, n_lanes, 1), np.float32)
        self.space = aligned_zeros(
            (n_inputs + 3 + len(_KNOTS), n_lanes * 8 * _STEP_BYTES), np.float32
        )

    def code(self, predictions: np.ndarray) -> np.ndarray:
        """Return one step's code length in bits for each active (leading) lane, and update those lanes' mixers."""
        n_lanes = predictions.shape[2]
        weights = self.weights[:, :n_lanes]
        slopes = self.bends[:, :, :n_lanes]
        predictions = np.ascontiguousarray(predictions)
        odds = predictions.view(np.int8)

        # Reuse buffers in place so that each step's working set stays in the CPU cache.
        buffers = self.space[:, : odds[0].size].reshape(-1, *odds.shape[1:])
        gated = buffers[:2]
        is_known_word = buffers[2]
        ramps = buffers[3 : -len(odds)]
        inputs = buffers[-len(odds) :]
        inputs[:], is_known_word[:] = odds, (
            (predictions[-1] != 0) * np.uint32(0x01010101)
        ).view(np.uint8)
        inputs = inputs.transpose(1, 2, 0, 3)
        np.matmul(weights / _ODDS_SCALE, inputs, out=gated.transpose(1, 2, 0, 3))
        logits, scratch = gated
        scratch -= logits
        scratch *= is_known_word
        logits += scratch
        for knot, ramp in zip(_KNOTS, ramps, strict=True):
            logits.clip(-knot, knot, out=ramp)
        for slope, ramp in zip(slopes, ramps, strict=True):
            logits += np.multiply(slope, ramp, out=scratch)
        logits.clip(-_ODDS_LIMIT, _ODDS_LIMIT, out=logits)
        inverse_probability = np.exp(np.negative(logits, out=logits), out=logits)
        inverse_probability += 1
        code_lengths = (
            np.log2(inverse_probability, out=scratch)
            .sum(axis=2)
            .sum(axis=0, dtype=np.float64)
        )

        error = np.subtract(
            1, np.divide(1, inverse_probability, out=logits), out=logits
        )
        for slope, ramp in zip(slopes, ramps, strict=True):
            slope[..., 0] += _REFINER_RATE * np.vecdot(error, ramp)
        # Propagate the error only to the weight set selected by the gate.
        error -= np.multiply(error, is_known_word, out=scratch)
        weights += gated.transpose(1, 2, 0, 3) @ inputs.mT * (_MIXER_RATE / _ODDS_SCALE)
        return code_lengths
