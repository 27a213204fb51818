"""MinHash LSH banding (Broder, 1997) for paragraphs and sliding windows of text."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from gangway.llm.words import combine_hashes, sliding_minima


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets collide if all ``rows`` MinHash values match in any of the ``bands`` bands."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls,
        threshold: float,
        recall: float,
        max_hashes: int,
        max_rows: int | None = None,
    ) -> "Banding":
        """Return the most selective banding with at most ``max_hashes`` hashes reaching ``recall`` at ``threshold``."""
        for rows in range(max_rows or max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def collision_chance(self, jaccard: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - jaccard**self.rows) ** self.bands

    def keys(
        self, shingles: np.ndarray, offsets: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        """Return a row of bucket keys per non-empty segment of shingle hashes. Collisions require equal salts."""
        return self._keys(
            shingles, lambda hashes: np.minimum.reduceat(hashes, offsets[:-1]), salts
        )

    def window_keys(self, shingles: np.ndarray, width: int) -> np.ndarray:
        """Return a row of bucket keys per sliding window of ``width`` shingles. Adjacent windows mostly share keys."""
        return self._keys(
            shingles,
            lambda hashes: sliding_minima(hashes, width),
            np.zeros(1, np.uint64),
        )

    def _keys(
        self,
        shingles: np.ndarray,
        min_fn: Callable[[np.ndarray], np.ndarray],
        salts: np.ndarray,
    ) -> np.ndarray:
        multipliers = (
            combine_hashes(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64), 0)
            | 1
        )
        keys = []
        for band, band_multipliers in enumerate(
            multipliers.reshape(self.bands, self.rows)
        ):
            key = combine_hashes(salts, band)
            for multiplier in band_multipliers:
                key = combine_hashes(key, min_fn(shingles * multiplier))
            keys.append(key)
        return np.column_stack(keys).view(np.int64)
