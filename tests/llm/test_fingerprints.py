"""Test MinHash fingerprint estimates against exact Jaccard similarity."""

from statistics import fmean

import pytest

from martworks.llm.fingerprints import OnePermutationMinHash, as_hex
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_df,
    jaccard,
    generate_text,
    word_shingles,
)


def _estimation_errors(
    spark, minhash: OnePermutationMinHash, pairs: list[tuple]
) -> list[float]:
    similarity = minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))
    rows = (
        make_df(spark, "a string, b string", pairs)
        .select("a", "b", similarity)
        .collect()
    )
    assert all(0 <= estimate <= 1 for *_, estimate in rows)
    return [
        estimate - jaccard(word_shingles(a), word_shingles(b))
        for a, b, estimate in rows
    ]


@pytest.mark.parametrize("bits", [1, 4, 16])
@pytest.mark.parametrize("words", [20, 2000])
def test_similarity_estimate_is_unbiased_for_sparse_and_dense_bins(spark, bits, words):
    pairs = [
        (
            generate_text(n, words),
            replace_random_words(generate_text(n, words), n, words // 20),
        )
        for n in range(150)
    ]
    errors = _estimation_errors(spark, OnePermutationMinHash(bits=bits), pairs)
    assert abs(fmean(errors)) < 0.015 and max(map(abs, errors)) < 0.2


def test_distinct_single_shingle_texts_have_low_similarity(spark):
    pairs = [(f"a{i}", f"b{i}") for i in range(300)]
    assert max(_estimation_errors(spark, OnePermutationMinHash(), pairs)) < 0.1


def test_edge_case_texts_have_self_similarity_of_one(spark):
    pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [(None, ""), ("One", "one")]
    assert set(_estimation_errors(spark, OnePermutationMinHash(), pairs)) == {0}


def test_fingerprint_does_not_truncate_long_text(spark):
    prefix = generate_text(1, 200_000)
    suffix = generate_text(2, 200_000)
    (error,) = _estimation_errors(
        spark, OnePermutationMinHash(), [(prefix, f"{prefix} {suffix}")]
    )
    assert abs(error) < 0.1


def test_fingerprint_is_fixed_length_and_deterministic(spark):
    hex_fingerprint = as_hex(OnePermutationMinHash(bins=64, bits=2).fingerprint("text"))
    fingerprints = [
        value
        for (value,) in documents(spark, [(1, "a b")] * 2)
        .select(hex_fingerprint)
        .collect()
    ]
    assert fingerprints[0] == fingerprints[1] and len(fingerprints[0]) == 32
    assert documents(spark, []).select(hex_fingerprint).isEmpty()
