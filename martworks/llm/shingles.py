"""Word shingle hashing for the text similarity operators."""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5
CHUNK_CHARS = 1 << 20

_WHITE_SPACE = re.compile(r"[\x20\x09-\x0D]")
# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where every input bit affects every output bit."""
    values = values + _INCREMENT
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def deterministic_random_values(count: int) -> np.ndarray:
    """Return pseudorandom 64-bit values that are stable across processes and releases."""
    return mix64(np.arange(count, dtype=np.uint64) * _INCREMENT)


def iter_lowercase_chunks(text: str) -> Iterator[bytes]:
    """Yield the text as lowercase UTF-8 chunks, split at word boundaries to limit memory use."""
    start = 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + CHUNK_CHARS)
        end = separator.end() if separator else len(text)
        yield text[start:end].lower().encode()
        start = end


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of `width` words.

    The text is lowercased and split on ASCII whitespace. A text with fewer than `width` words
    yields one shingle containing all of them; null, empty and blank texts share the empty shingle.
    """
    words = chain.from_iterable(map(bytes.split, iter_lowercase_chunks(text or "")))
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
    hashes = np.zeros(max(1, len(word_hashes) - width + 1), np.uint64)
    for offset in range(min(width, len(word_hashes))):
        hashes *= _INCREMENT
        hashes += word_hashes[offset : offset + len(hashes)]
    hashes = np.sort(mix64(hashes))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]
