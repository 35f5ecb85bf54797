"""MinHash LSH banding and parameter selection for a target recall."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tradelake.llm.arrays import mix64


class Banding(NamedTuple):
    """LSH parameters. Two sets collide if all ``rows`` MinHash values match in at least one of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, similarity: float, recall: float, max_hashes: int = 64
    ) -> Banding:
        """Return the most selective banding that achieves ``recall`` for sets with the given Jaccard similarity.

        Uses at most ``max_hashes`` hash functions, unless even single-row bands require more.
        """
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                f"similarity must lie in (0, 1] and recall in (0, 1), got {similarity!r} and {recall!r}"
            )
        if similarity == 1:
            return cls(1, max_hashes)

        def build_banding(rows: int) -> Banding:
            return cls(
                math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows))), rows
            )

        best = build_banding(1)
        while (candidate := build_banding(best.rows + 1)).hashes <= max_hashes:
            best = candidate
        return best

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def multipliers(self) -> np.ndarray:
        """Return one odd multiplier per MinHash value. Each defines a permutation of the ``shingle_codes`` values."""
        return mix64(mix64(np.arange(1, self.hashes + 1, dtype=np.uint64))).astype(
            np.uint32
        ) | np.uint32(1)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per signature and band. Different bands produce different keys."""
        keys = np.arange(self.bands, dtype=np.uint64) << np.uint64(32)
        for row in range(self.rows):
            keys = mix64(keys + signatures[:, row :: self.rows])
        return keys.view(np.int64)


def shingle_codes(hashes: np.ndarray) -> np.ndarray:
    """Convert well-mixed 64-bit shingle hashes to odd 32-bit codes."""
    return hashes.astype(np.uint32) | np.uint32(1)
