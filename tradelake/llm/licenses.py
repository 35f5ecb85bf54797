"""Detect license notices anywhere in a text, including common variants and lightly edited copies of long notices.

Each template is matched against sliding windows that overlap by 50% and are at least twice its length, so every
occurrence falls entirely within some window. MinHash LSH retrieves candidate templates for each window, and
candidates are verified by exact shingle containment. No shuffle is required.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, make_valid_utf8, sort_array

from tradelake.arguments import require_positive, require_fraction
from tradelake.llm.arrays import build_list_column, map_texts, spread, chunk_ranges
from tradelake.llm.license_notices import NOTICES
from tradelake.llm.minhash import Banding, shingle_codes
from tradelake.llm.shingles import Shingles, letters_and_digits, shingles

_SHINGLES_PER_BATCH = 1 << 13
_FILTER_SIZE = 1 << 19
_MATCH_FIELDS = {
    "license": pa.string(),
    "containment": pa.float64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
}


class _Match(NamedTuple):
    license: str
    containment: float
    first_word: int
    last_word: int

    @property
    def words(self) -> range:
        return range(self.first_word, self.last_word + 1)


class TemplateIndex(NamedTuple):
    """LSH index that maps band keys to license templates."""

    banding: Banding
    strides: np.ndarray
    """Window stride for each template: half the window length, always a power of two."""
    keys: np.ndarray
    owners: np.ndarray
    """Template ID for each of the sorted keys."""
    may_start_band: np.ndarray
    """Prefilter bitmap, indexed by the low bits of the first MinHash value in each template band."""

    @classmethod
    def of(
        cls, templates: Sequence[Sequence[int]], containment: float, recall: float
    ) -> TemplateIndex:
        """Build an index tuned to the lowest possible Jaccard similarity between a template and a matching window."""
        strides = np.array(
            [1 << (len(template) - 1).bit_length() for template in templates]
        )
        sizes = np.array([len(set(template)) for template in templates])
        banding = Banding.for_recall(
            min(containment * sizes / (2 * strides + (1 - containment) * sizes)), recall
        )
        signatures = np.array(
            [
                _apply_minhash_permutations(np.array(template), banding).min(axis=0)
                for template in templates
            ]
        )
        may_start_band = np.zeros(_FILTER_SIZE, bool)
        may_start_band[_filter_slots(signatures, banding.rows)] = True
        keys = banding.keys(signatures).ravel()
        order = np.argsort(keys)
        return cls(
            banding, strides, keys[order], order // banding.bands, may_start_band
        )

    def candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return ``(template, start, shingles)`` for every window that collides with a template, grouped by text.

        Long texts are processed in chunks that are aligned to every window stride and overlap by the largest one.
        """
        lengths = np.diff(offsets)
        max_stride = int(self.strides.max())
        step = max(_SHINGLES_PER_BATCH, max_stride)
        text_idx, chunk_numbers = spread(-(-lengths // step))
        chunk_sizes = np.minimum(
            lengths[text_idx] - chunk_numbers * step, step + max_stride
        )
        collisions = [np.empty((0, 3), np.int64)]
        for batch_start, batch_end in chunk_ranges(
            np.cumsum([0, *chunk_sizes]), _SHINGLES_PER_BATCH
        ):
            chunk_idx, positions = spread(chunk_sizes[batch_start:batch_end])
            rows = text_idx[batch_start + chunk_idx]
            starts = chunk_numbers[batch_start + chunk_idx] * step + positions
            for hit_idx, template_ids in self._collisions(
                hashes[offsets[rows] + starts], positions
            ):
                collisions.append(
                    np.column_stack([rows[hit_idx], template_ids, starts[hit_idx]])
                )
        rows, template_ids, starts = np.unique(np.concatenate(collisions), axis=0).T
        widths = np.minimum(2 * self.strides[template_ids], lengths[rows] - starts)
        window_idx, positions = spread(widths)
        window_hashes = build_list_column(
            hashes[(offsets[rows] + starts)[window_idx] + positions], widths
        )
        windows = pa.StructArray.from_arrays(
            [template_ids, starts, window_hashes], ["template", "start", "shingles"]
        )
        return build_list_column(windows, np.bincount(rows, minlength=len(lengths)))

    def _collisions(
        self, hashes: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets of colliding windows and the corresponding template IDs.

        Signatures are built bottom-up: a window's signature is the element-wise minimum of two adjacent cells,
        and every second window becomes a cell at the next level.
        """
        cells = _apply_minhash_permutations(hashes, self.banding)
        starts = np.arange(len(hashes))
        stride = 1
        while stride <= self.strides.max():
            signatures = np.empty_like(cells)
            np.minimum(cells[:-1], cells[1:], out=signatures[:-1])
            last_cells = np.flatnonzero(positions[starts] == 0) - 1
            signatures[last_cells] = cells[last_cells]
            if stride in self.strides:
                window_idx, template_ids = self._templates_of(signatures)
                matches_stride = self.strides[template_ids] == stride
                yield starts[window_idx[matches_stride]], template_ids[matches_stride]
            stride *= 2
            aligned_idx = np.flatnonzero(positions[starts] & (stride - 1) == 0)
            cells = signatures.take(aligned_idx, axis=0)
            starts = starts[aligned_idx]

    def _templates_of(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bands, rows = self.banding
        window_idx, band_idx = np.divmod(
            np.flatnonzero(self.may_start_band.take(_filter_slots(signatures, rows))),
            bands,
        )
        keys = self.banding.keys(signatures[window_idx])[
            np.arange(len(window_idx)), band_idx
        ]
        match_starts = np.searchsorted(self.keys, keys)
        key_idx, offsets = spread(
            np.searchsorted(self.keys, keys, "right") - match_starts
        )
        return window_idx[key_idx], self.owners[match_starts[key_idx] + offsets]


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.8,
    shingle_words: int = 3,
    recall: float = 0.9999,
) -> DataFrame:
    """Return each ``doc_id`` with the sorted names of the ``licenses`` whose ``notices`` appear in its text.

    Matching ignores case and punctuation. A notice matches if a window contains at least ``min_containment`` of its
    shingles, and such a window is retrieved with probability at least ``recall``. ``matches`` lists the
    ``(license, containment, first_word, last_word)`` of every occurrence in text order. When matches overlap, as
    with two versions of a license, only those with the highest containment are kept.

    Null and empty texts have no licenses, and duplicate rows get identical results. A notice must have at least
    ``shingle_words`` words. With the defaults, it needs 17 words to tolerate any single-word change; in a shorter
    notice, the changed word could well identify a different license.
    """
    require_positive(min_containment=min_containment, shingle_words=shingle_words)
    require_fraction(min_containment=min_containment)
    license_names = [name for name, variants in notices.items() for _ in variants]

    def compute_shingles(texts: pa.Array) -> Shingles:
        return shingles(pc.utf8_lower(texts), shingle_words, letters_and_digits)

    notice_shingles = compute_shingles(
        pa.array(
            [text for variants in notices.values() for text in variants], pa.string()
        )
    )
    if not license_names or notice_shingles.n_words.min() < shingle_words:
        raise ValueError(
            f"there must be notices, each of at least {shingle_words} words"
        )
    templates = [
        template.tolist()
        for template in np.split(notice_shingles.hashes, notice_shingles.offsets[1:-1])
    ]
    index = TemplateIndex.of(templates, min_containment, recall)

    shingle_counts = [Counter(template) for template in templates]

    def verify_candidates(windows: list[dict]) -> Iterator[_Match]:
        for window in windows:
            template_id = window["template"]
            start = window["start"]
            for containment, first, last in _find_template_matches(
                window["shingles"], shingle_counts[template_id], min_containment
            ):
                yield _Match(
                    license_names[template_id],
                    containment,
                    start + first,
                    start + last + shingle_words - 1,
                )

    def find_matches(texts: pa.Array) -> pa.Array:
        hashes, offsets, _ = compute_shingles(texts)
        matches = [
            _suppress_overlapping_matches(set(verify_candidates(windows)))
            for windows in index.candidates(hashes, offsets).to_pylist()
        ]
        return pa.array(matches, pa.list_(pa.struct(_MATCH_FIELDS)))

    sanitized_df = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    match_type = "struct<license: string, containment: double, first_word: long, last_word: long>"
    matches_df = map_texts(
        sanitized_df, "text", "matches", f"array<{match_type}>", find_matches
    )
    return matches_df.select(
        "doc_id",
        sort_array(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def _filter_slots(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return prefilter indices from the low bits of each band's first value, skipping bit 0, which is always set."""
    return signatures[:, ::rows_per_band] >> 1 & (_FILTER_SIZE - 1)


def _apply_minhash_permutations(hashes: np.ndarray, banding: Banding) -> np.ndarray:
    return shingle_codes(hashes)[:, None] * banding.multipliers()


def _find_template_matches(
    window: Sequence[int], template_counts: Counter, min_containment: float
) -> Iterator[tuple[float, int, int]]:
    """Yield the containment and the first and last position of each window span that meets ``min_containment``.

    A span that meets the threshold ends once a shingle occurs more often than it does in the template, since this
    marks the start of another occurrence.
    """
    hits = [
        (position, shingle)
        for position, shingle in enumerate(window)
        if shingle in template_counts
    ]
    for hit_idx, (first, _) in enumerate(hits):
        seen, last = Counter(), first
        for position, shingle in hits[hit_idx:]:
            if seen[shingle] < template_counts[shingle]:
                seen[shingle] += 1
                last = position
            elif len(seen) / len(template_counts) >= min_containment:
                break
        if len(seen) / len(template_counts) < min_containment:
            return
        yield len(seen) / len(template_counts), first, last


def _suppress_overlapping_matches(matches: set[_Match]) -> list[_Match]:
    """Drop matches that overlap a selected match with higher containment. Same-license ties keep the shortest span."""
    selected, matches_by_word = [], defaultdict(list)
    for match in sorted(
        matches, key=lambda match: (-match.containment, len(match.words), match)
    ):
        overlapping = (other for word in match.words for other in matches_by_word[word])
        if not any(
            other.containment > match.containment or other.license == match.license
            for other in overlapping
        ):
            selected.append(match)
            for word in match.words:
                matches_by_word[word].append(match)
    return sorted(selected, key=lambda match: (match.first_word, match))
