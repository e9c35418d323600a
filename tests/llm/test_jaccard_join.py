"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martworks.llm.bayesian_minhash import BayesianMinHash
from martworks.llm.corpus import read_corpus_table
from martworks.llm.jaccard_join import JaccardJoin, drop_near_copies, near_copy_classes
from martworks.llm.queries import near_copies
from martworks.llm.shingles import CHUNK_CHARS, shingle_set
from tests.compare import assert_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    jaccard,
    generate_text,
    word_shingles,
)


def _brute_force_clusters(
    texts: dict[int, str | None], threshold: float = 0.8
) -> list[tuple]:
    shingles = {doc_id: word_shingles(text) for doc_id, text in texts.items()}
    clusters, degrees = {i: {i} for i in texts}, dict.fromkeys(texts, 0)
    for a, b in combinations(texts, 2):
        if (
            not shingles[a].isdisjoint(shingles[b])
            and jaccard(shingles[a], shingles[b]) >= threshold
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts]


def _make_near_duplicate_texts() -> dict[int, str | None]:
    """Generate near-duplicate test texts, keyed by document ID.

    Includes a large cluster near the similarity threshold, exact duplicates, a chain of
    overlapping texts, texts that share a passage, and edge cases.
    """
    base_text = generate_text(1, 150)
    passage = generate_text(2, 60)
    chain_words = generate_text(3, 400).split()
    texts = [
        *(replace_random_words(base_text, seed, seed % 4) for seed in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{passage} {generate_text(seed, seed)}" for seed in range(4, 40)),
        *EDGE_CASE_TEXTS,
    ]
    return {(i * 7919) % 1009 - 500: text for i, text in enumerate(texts)}


@pytest.mark.parametrize(
    "threshold, block_shingles", [(0.8, 1_000_000), (0.8, 1500), (0.5, 4000)]
)
def test_clusters_and_link_counts_match_brute_force(spark, threshold, block_shingles):
    texts = _make_near_duplicate_texts()
    join = JaccardJoin(
        documents(spark, texts.items()), BayesianMinHash(threshold), block_shingles
    )
    expected = _brute_force_clusters(texts, threshold)
    assert_rows(join.classes().drop("representative_id"), expected)
    assert_rows(join.class_ids(), [row[:2] for row in expected])


def test_clusters_merge_across_blocks_without_broadcasting_ids(spark, monkeypatch):
    monkeypatch.setattr("martworks.llm.corpus.MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(
        "martworks.llm.jaccard_join._block", lambda n: F.pmod("doc_id", n)
    )
    texts = _make_near_duplicate_texts()
    clusters_df = JaccardJoin(
        documents(spark, texts.items()), block_shingles=150
    ).class_ids()
    assert_rows(clusters_df, [row[:2] for row in _brute_force_clusters(texts)])


@pytest.fixture
def crowded_seats(monkeypatch) -> list[int]:
    """Record the number of rows assigned to tiles of skewed buckets in each verification round."""
    row_counts = []
    original_verify = JaccardJoin._verify

    def count_and_verify(join, assignments_df, *args):
        row_counts.append(assignments_df.filter("blocks > 1").count())
        return original_verify(join, assignments_df, *args)

    monkeypatch.setattr(JaccardJoin, "_verify", count_and_verify)
    return row_counts


def test_counts_links_in_large_cluster_without_pairwise_comparison(
    spark, crowded_seats
):
    base_text = generate_text(1, 120)
    cluster_size = 1500
    texts = [
        (n, replace_random_words(base_text, n % 1400, 1)) for n in range(cluster_size)
    ]
    clusters_df = JaccardJoin(documents(spark, texts), block_shingles=6000).classes()
    assert_rows(
        clusters_df.drop("representative_id"),
        [(n, 0, cluster_size - 1) for n in range(cluster_size)],
    )
    assert crowded_seats == [0]


def test_shared_passage_does_not_trigger_pairwise_comparison(spark, crowded_seats):
    passage = " ".join(f"w{i}" for i in range(84))

    def append_unique_words(doc_id: int, count: int) -> str:
        return " ".join([passage, *(f"d{doc_id}x{i}" for i in range(count))])

    # The passage has 80 shingles, so adding 20 words puts the similarity exactly at the threshold.
    texts = {n: append_unique_words(n, {0: 0, 1: 20}.get(n, 21)) for n in range(600)}
    clusters_df = JaccardJoin(
        documents(spark, texts.items()), block_shingles=400
    ).classes()
    assert_rows(clusters_df.drop("representative_id"), _brute_force_clusters(texts))
    assert_rows(clusters_df.filter("n_links > 0").select("doc_id"), [(0,), (1,)])
    assert crowded_seats == [0]


def test_links_between_representatives_are_unique_with_exact_similarity(spark):
    texts = _make_near_duplicate_texts()
    join = JaccardJoin(documents(spark, texts.items()), block_shingles=1500)
    shingles = {i: word_shingles(text) for i, text in texts.items()}
    representative_ids = {
        frozenset(shingles[i]): i for i in sorted(texts, reverse=True)
    }
    pairs = [
        (a, b, jaccard(shingles[a], shingles[b]))
        for a, b in combinations(sorted(representative_ids.values()), 2)
    ]
    assert_rows(join.links(), [pair for pair in pairs if pair[2] >= 0.8])
    assert_rows(
        join.membership().drop("copies"),
        [(i, representative_ids[frozenset(shingles[i])]) for i in texts],
    )


def test_sample_corpus_matches_brute_force(spark, medium_dir):
    texts = dict(
        read_corpus_table(spark, medium_dir, "documents")["doc_id", "text"].collect()
    )
    clusters_df = near_copies(spark, medium_dir).drop("representative_id")
    assert_rows(clusters_df, _brute_force_clusters(texts))


def test_links_pair_at_threshold_but_not_below(spark):
    words = [f"w{i}" for i in range(300)]
    word_lists = [words[:104], words[:84], words[150:254], words[150:233]]
    clusters_df = near_copy_classes(
        documents(spark, enumerate(map(" ".join, word_lists)))
    )
    assert_rows(clusters_df["doc_id", "class_id"], [(0, 0), (1, 0), (2, 2), (3, 3)])


def test_duplicate_rows_count_once_and_null_ids_have_no_links(spark):
    text = generate_text(1, 50)
    docs_df = documents(
        spark, [(1, text), (1, text), (2, f"{text} more"), (None, text)]
    )
    expected = [(1, 1, 1, 1), (2, 1, 1, 2), (None, None, 0, None)]
    assert_rows(near_copy_classes(docs_df), expected)
    assert_rows(
        drop_near_copies(docs_df),
        docs_df.filter("NOT doc_id <=> 2").distinct().collect(),
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_copy_classes(documents(spark, [])).isEmpty()


def test_shingles_span_chunk_boundaries():
    text = " ".join(f"word{i}" for i in range(CHUNK_CHARS // 4))
    assert len(shingle_set(text)) == CHUNK_CHARS // 4 - 4


def test_posterior_matches_beta_tail_probability():
    similarities = np.linspace(0, 1, 200_001)
    for matches in (10, 25, 32):
        likelihood = similarities**matches * (1 - similarities) ** (32 - matches)
        tail_probability = likelihood[similarities >= 0.8].sum() / likelihood.sum()
        assert math.isclose(
            BayesianMinHash().posteriors(32)[matches], tail_probability, rel_tol=1e-3
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    minhash, num_pairs = BayesianMinHash(), 300
    hashes = (
        np.random.default_rng(0)
        .integers(2**63, size=(num_pairs, 200))
        .astype(np.uint64)
    )
    shingles = [*hashes[:, :100], *hashes[:, :80], *hashes[:, 40:140]]
    matrix = minhash.matrix(tuple(map(minhash.signature, shingles)))
    row_indices = np.arange(num_pairs)
    assert (
        len(minhash.prune(matrix, row_indices, row_indices + num_pairs)[0]) == num_pairs
    )
    assert len(minhash.prune(matrix, row_indices, row_indices + 2 * num_pairs)[0]) == 0
