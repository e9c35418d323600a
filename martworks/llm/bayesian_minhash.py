"""MinHash signatures and Bayesian pruning of candidate pairs.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012): a pair's hash values are
compared incrementally, and the pair is pruned as soon as the posterior probability that its
similarity reaches the threshold falls below the tolerance.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from martworks.llm.shingles import SHINGLE_WORDS, deterministic_random_values, mix64

VALUES_PER_STEP = 32
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class BayesianMinHash:
    """MinHash LSH configured from a similarity `threshold` and a false negative `tolerance`.

    The band count is chosen so that a pair exactly at the threshold matches in no band with
    probability at most `tolerance`. This probability drops sharply for more similar pairs.
    """

    threshold: float = 0.8
    tolerance: float = 1e-6
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError("The threshold and the tolerance must lie between 0 and 1")

    @cached_property
    def band_values(self) -> int:
        """Hash values per band, chosen so a pair at the threshold matches in about 25% of bands."""
        return max(1, int(math.log(0.25) / math.log(self.threshold)))

    @cached_property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.tolerance) / math.log1p(-self.threshold**self.band_values)
        )

    @cached_property
    def value_type(self) -> np.dtype:
        """Smallest dtype giving at least 48 bits per band. Hash collisions only reduce pruning."""
        return np.dtype(
            f"<u{next(n for n in (1, 2, 4, 8) if n * self.band_values >= 6)}"
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches to pass each pruning step, keyed by the total values compared so far."""
        num_hashes = self.bands * self.band_values
        steps = [*range(VALUES_PER_STEP, num_hashes, VALUES_PER_STEP), num_hashes]
        return {
            n: int(np.searchsorted(self.posteriors(n), self.tolerance)) for n in steps
        }

    def posteriors(self, num_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold | m matches) under a uniform prior, indexed by m.

        The tail of Beta(m + 1, num_compared - m + 1) is computed as the CDF of
        Binomial(num_compared + 1, threshold) at m.
        """
        matches = np.arange(num_compared + 1)
        log_binom = np.append(
            0, np.cumsum(np.log((num_compared + 2 - matches[1:]) / matches[1:]))
        )
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        return np.cumsum(
            np.exp(log_binom + matches * log_p + (num_compared + 1 - matches) * log_q)
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers, each defining a permutation of the odd 32-bit integers."""
        return deterministic_random_values(self.bands * self.band_values).astype(
            np.uint32
        ) | np.uint32(1)

    @cached_property
    def _band_mixers(self) -> np.ndarray:
        return deterministic_random_values(self.band_values) | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> bytes:
        odd_hashes = shingles.astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(len(self._multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
            permuted = (
                odd_hashes[start : start + _SHINGLES_PER_BATCH, None]
                * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return mix64(min_hashes.astype(np.uint64)).astype(self.value_type).tobytes()

    def matrix(self, signatures: tuple[bytes, ...]) -> np.ndarray:
        """Decode signatures into a matrix with one row per signature."""
        return np.frombuffer(b"".join(signatures), self.value_type).reshape(
            len(signatures), -1
        )

    def band_keys(self, matrix: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash for each band of each row."""
        return (
            matrix.reshape(len(matrix), self.bands, -1).astype(np.uint64)
            @ self._band_mixers
        )

    def prune(
        self, matrix: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of candidate pairs that may still reach the threshold."""
        matches, start = np.zeros(len(left), np.int64), 0
        for num_compared, min_matches in self.least_matches.items():
            if not len(left):
                break
            chunk = matrix[:, start:num_compared]
            matches += np.count_nonzero(chunk[left] == chunk[right], axis=1)
            mask = matches >= min_matches
            left = left[mask]
            right = right[mask]
            matches = matches[mask]
            start = num_compared
        return left, right
