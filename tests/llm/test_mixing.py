"""Test source mixing against reference targets and check the splitting tree's distribution."""

import math
import random
from collections import Counter, defaultdict
from itertools import cycle
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from martworks.llm.mixing import Mixture, MixtureConfig
from martworks.llm.splitting_tree import assign_slots_to_shards, sample_hypergeometric
from tests.compare import assert_rows
from tests.llm.builders import documents, make_df, uses_python_workers

RECIPE = MixtureConfig((5, 2, 1), block_documents=8, shard_blocks=10)
SOURCE_DOCUMENT_COUNTS = {
    "Z": 3,
    "a": 700,
    "b": 150,
    "c": 60,
    "ｚ": 90,
    "\U0001f600": 200,
    None: 80,
}


def _rows() -> list[tuple]:
    rng = random.Random(0)
    sources = [
        source for source, count in SOURCE_DOCUMENT_COUNTS.items() for _ in range(count)
    ]
    rows = [
        (n, "w\xa0w\x0b" * rng.randint(0, 40), None, s) for n, s in enumerate(sources)
    ]
    return [*rows, (-1, None, None, "a"), (-2, " ", None, ""), (None, "x y", None, "b")]


def _expected_target_sizes(
    source_sizes: dict[str | None, int],
) -> dict[str | None, float]:
    weights = dict(
        zip(sorted(source_sizes, key=lambda s: (s is None, s)), cycle((5, 2, 1)))
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (sum(source_sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            s: 3.0 * source_sizes[s]
            for s, weight in uncapped_weights.items()
            if weight * scale > 3 * source_sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def mixture(spark) -> Mixture:
    return Mixture(documents(spark, _rows()), RECIPE)


def test_each_source_is_within_half_a_document_of_target_size(mixture):
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text, *_ in _rows()
    }
    source_by_id = {row[0]: row[3] for row in _rows()}
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, size in word_counts.items():
        source_sizes[source_by_id[doc_id]] += size
    targets = _expected_target_sizes(source_sizes)
    report_df = mixture.report()
    assert not uses_python_workers(report_df) and targets["Z"] == 3 * source_sizes["Z"]
    assert_rows(
        report_df.drop("taken", "shards"),
        [
            (i, size, source_sizes[source_by_id[i]], targets[source_by_id[i]])
            for i, size in word_counts.items()
        ],
    )
    for row in report_df.collect():
        passes = row.target / (row.source_size or 1)
        assert row.taken in (
            math.floor(passes) * row.size,
            math.ceil(passes) * row.size,
        )
        sampled_sizes[source_by_id[row.doc_id]] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )


def test_mixture_depends_on_seed_but_not_row_order_or_duplicates(spark, mixture):
    samples = mixture.draws().collect()
    reordered_df = documents(spark, _rows()[::-1] + _rows()[:50])
    assert_rows(Mixture(reordered_df, RECIPE).draws(), samples)
    reseeded_config = MixtureConfig(
        (5, 2, 1), block_documents=8, shard_blocks=10, seed=1
    )
    assert set(Mixture(reordered_df, reseeded_config).draws().collect()) != set(samples)


def test_returns_one_unmodified_document_per_sample(spark, mixture):
    rows_by_id = {row.doc_id: row for row in documents(spark, _rows()).collect()}
    samples = mixture.draws().collect()
    positions_by_shard = defaultdict(list)
    assert_rows(mixture.documents(), [rows_by_id[sample.doc_id] for sample in samples])
    for sample in samples:
        positions_by_shard[sample.shard].append(sample.position)
    assert len(positions_by_shard) > 10
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_named_weights_exclude_other_sources_and_respect_max_passes(spark):
    docs_df = documents(
        spark, [(1, "a b", None, "x"), (2, "c", None, None), (3, "d", None, "y")]
    )
    mix = Mixture(docs_df, MixtureConfig({"x": 1, None: 1}, budget=100, max_passes=2))
    assert_rows(mix.report()["doc_id", "taken"], [(1, 4), (2, 2), (3, 0)])


def test_empty_input_returns_empty_mixture(spark):
    mix = Mixture(documents(spark, []), RECIPE)
    assert mix.report().isEmpty() and mix.documents().isEmpty()


def test_samples_follow_hypergeometric_distribution(spark):
    def collect_samples(*params: int, num_samples: int) -> list[int]:
        sample_col = sample_hypergeometric(
            *(F.lit(n).cast("long") for n in params), F.col("id")
        )
        return [
            count for (count,) in spark.range(num_samples).select(sample_col).collect()
        ]

    frequencies = Counter(collect_samples(20, 7, 15, num_samples=20_000))
    for count in range(8):
        probability = (
            math.comb(7, count) * math.comb(13, 15 - count) / math.comb(20, 15)
        )
        assert abs(frequencies[count] / 20_000 - probability) < 0.01
    large_population_samples = collect_samples(
        10**9, 2 * 10**8, 5 * 10**8, num_samples=40
    )
    assert (
        abs(fmean(large_population_samples) - 10**8) < 4000
        and 0.4 < pvariance(large_population_samples) / (4 * 10**7) < 2
    )


def test_splitting_tree_randomly_assigns_each_slot_once_to_balanced_shards(spark):
    quotas = {0: 12_000, 1: 1, 2: 0, 3: 8_006}
    num_shards = 203
    quotas_df = make_df(spark, "source_number long, quota long", quotas.items())
    assignments = assign_slots_to_shards(
        quotas_df, sum(quotas.values()), num_shards, seed=0
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (s, n) for s in quotas for n in range(quotas[s])
    ]
    shard_sizes = Counter(row.shard for row in assignments)
    assert len(shard_sizes) == num_shards and set(shard_sizes.values()) == {98, 99}
    first_source_counts = Counter(
        row.shard for row in assignments if row.source_number == 0
    ).values()
    assert 0.7 < pvariance(first_source_counts) / (98.5 * 0.6 * 0.4) < 1.3


def test_splitting_tree_mixes_one_large_source_with_many_small_sources(spark):
    num_sources = 6_000
    large_quota = 3_000
    num_shards = 100
    quota = F.when(F.col("id") == 77, large_quota).otherwise(1).cast("long")
    quotas_df = spark.range(num_sources).select(
        F.col("id").alias("source_number"), quota.alias("quota")
    )
    assignments = assign_slots_to_shards(
        quotas_df, num_sources + large_quota - 1, num_shards, seed=0
    ).collect()
    assert (
        len({row[:2] for row in assignments})
        == len(assignments)
        == num_sources + large_quota - 1
    )
    assert set(Counter(row.shard for row in assignments).values()) == {89, 90}
    for source_filter in (lambda source: source == 77, lambda source: source % 2 == 0):
        counts_per_shard = Counter(
            row.shard for row in assignments if source_filter(row.source_number)
        ).values()
        assert 0.6 < pvariance(counts_per_shard) / (90 * 2 / 9) < 1.5
