"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to a bin, which keeps its minimum hash (Li, Owen and Zhang,
2012). Empty bins are filled by optimal densification (Shrivastava, 2017). Only a few low-order bits
of each bin are stored (b-bit MinHash), and the similarity estimate is corrected for the resulting
random collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from martworks.llm.shingles import (
    SHINGLE_WORDS,
    deterministic_random_values,
    mix64,
    shingle_set,
)
from martworks.workers import map_values


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Computes fingerprints of `bins` values, each `bits` bits wide, packed into an array of longs.

    Fingerprints depend only on the text, so they are stable across runs. Null, empty and blank
    texts share a fingerprint. Computing and comparing fingerprints requires no shuffle.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "Bins must have 1, 2, 4, 8 or 16 bits and fill whole 64-bit words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        return map_values(self.of_text, text, "array<long>")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = F.lit(int(np.uint64(lowest_bits).view(np.int64)))

        def count_mismatches(word: Column, other: Column) -> Column:
            shifted = [
                F.shiftrightunsigned(word.bitwiseXOR(other), n)
                for n in range(self.bits)
            ]
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(mask)
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, n: acc + n
        )
        collision_prob = 0.5**self.bits
        return 1 - F.least(mismatches / self.bins / (1 - collision_prob), F.lit(1.0))

    def of_text(self, text: str | None) -> np.ndarray:
        hashes = shingle_set(text, self.shingle_words)
        # The hashes and their bin ids are sorted, so the first hash in each bin is its minimum.
        bin_ids = ((hashes >> 32) * np.uint64(self.bins) >> 32).astype(np.intp)
        is_bin_min = np.append(True, bin_ids[1:] != bin_ids[:-1])
        nonempty_bins = bin_ids[is_bin_min]
        minima = hashes[is_bin_min]
        source_indices = _probe_order(self.bins)[nonempty_bins].argmin(axis=0)
        # Mix in the bin id so collisions are independent across bins filled from the same source.
        values = mix64(minima[source_indices] + np.arange(self.bins, dtype=np.uint64))
        bit_fields = (values & np.uint64(2**self.bits - 1)).reshape(-1, 64 // self.bits)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(bit_fields << shifts, axis=1).view(np.int64)


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    words = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(words, ""))


@cache
def _probe_order(bins: int) -> np.ndarray:
    """Return the densification probe ranks, indexed by [source bin, target bin].

    Each bin probes itself first, then the others in its own pseudorandom order, and takes the value
    of the first non-empty one. The order is the same for all texts.
    """
    priorities = deterministic_random_values(bins * bins).reshape(bins, bins)
    np.fill_diagonal(priorities, 0)
    return (
        priorities.argsort(axis=0).argsort(axis=0).astype(np.min_scalar_type(bins - 1))
    )
