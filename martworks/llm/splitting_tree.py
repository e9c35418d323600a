"""Assign blocks from multiple sources to shards using a tree of multivariate hypergeometric draws.

Per-source shard counts are distributed as if all blocks had been shuffled and split evenly, but
only counts are processed. Each tree node covers a range of shards and holds one run of consecutive
slots per source. The node samples how many slots of each run go to its lower half and assigns the
rest to the upper half, so every slot ends up in exactly one shard.

A node's sample is split recursively between halves of the sources. Each run is a row that stores
the slot `counts` of the nested groups containing its source, starting with its own count. Sampling
is deterministic given the seed, so all rows of a node compute the same draws independently and no
task needs to hold all sources.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns
from martworks.llm.corpus import (
    evaluate_once,
    get_shuffle_partitions,
    deterministic_uniform,
)
from martworks.operators.skew import skew_aware_join

# Number of tree levels to process before repartitioning the runs.
LEVELS_PER_STAGE = 7
# The probability of this many consecutive rejections is below double precision.
MAX_TRIALS = 160
# Width parameters that make the proposal envelope cover every hypergeometric distribution.
_HAT_SLOPE = 2 * math.sqrt(2 / math.e)
_HAT_MARGIN = 3 - 2 * math.sqrt(3 / math.e)


def assign_slots_to_shards(
    quotas: DataFrame, num_slots: int, shards: int, seed: int
) -> DataFrame:
    """Assign a `shard` to each `slot` in [0, `quota`) for every `source_number`.

    `num_slots` is the sum of the quotas. Shard sizes differ by at most one slot.
    """
    runs = _root_runs(quotas.filter("quota > 0"), shards)
    levels = (shards - 1).bit_length()

    def descend(parts: Column, _level: Column) -> Column:
        return F.flatten(
            F.transform(parts, lambda run: _split_run(run, num_slots, shards, seed))
        )

    for start_level in range(0, levels, LEVELS_PER_STAGE):
        steps = F.array_repeat(F.lit(0), min(LEVELS_PER_STAGE, levels - start_level))
        parts = F.aggregate(
            steps, F.expr("array(struct(low, high, first, counts))"), descend
        )
        repartitioned = runs.repartition(
            get_shuffle_partitions(runs.sparkSession), "low", "source_number"
        )
        runs = repartitioned.select("source_number", F.inline(parts))
    return runs.selectExpr(
        "source_number",
        "explode(sequence(first, first + counts[0] - 1)) AS slot",
        "low AS shard",
    )


def sample_hypergeometric(
    population: Column, marked: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of marked items in `draws` draws from `population` without replacement.

    Uses the ratio-of-uniforms method (Stadlober, 1990), which needs only a few trials at any size.
    """
    min_count = F.greatest(F.lit(0), draws + marked - population)
    max_count = F.least(marked, draws)
    fraction = marked / population
    variance = (
        draws * fraction * (1 - fraction) * (population - draws) / (population - 1)
    )
    mode = F.floor((draws + 1) / (population + 2) * (marked + 1))
    # Contingency table (marked/unmarked by drawn/not drawn) when no marked item is drawn.
    cells = F.array(F.lit(0), population - marked - draws, marked, draws)
    urn = alias_columns(
        least=min_count,
        most=max_count,
        cells=cells,
        peak=_log_weight(cells, mode),
        centre=draws * fraction + 0.5,
        width=_HAT_SLOPE * F.sqrt(variance + 0.5) + _HAT_MARGIN,
        seed=seed,
    )
    sample = F.coalesce(evaluate_once(F.struct(*urn), _rejection_sample), mode)
    return F.when(min_count == max_count, min_count).otherwise(sample)


def _rejection_sample(urn: Column) -> Column:
    def run_trial(accepted: Column, trial: Column) -> Column:
        u = 1 - deterministic_uniform(urn.seed, trial)
        v = deterministic_uniform(urn.seed, -trial) - 0.5

        def accept_or_reject(candidate: Column) -> Column:
            is_accepted = 2 * F.log(u) <= _log_weight(urn.cells, candidate) - urn.peak
            return F.when(
                candidate.between(urn.least, urn.most) & is_accepted, candidate
            )

        return F.coalesce(
            accepted,
            evaluate_once(F.floor(urn.centre + urn.width * v / u), accept_or_reject),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_TRIALS)), F.lit(None).cast("long"), run_trial
    )


def _log_weight(cells: Column, count: Column) -> Column:
    """Approximate the unnormalized log probability of `count` marked draws (Stirling's series)."""

    def subtract_log_factorial(acc: Column, n: Column) -> Column:
        z = F.greatest(n, F.lit(1)) + 1.0
        return acc - (z - 0.5) * F.log(z) + z - (1 / 12 - 1 / (360 * z * z)) / z

    cell_counts = F.transform(
        cells, lambda cell, i: cell + F.when(i < 2, 1).otherwise(-1) * count
    )
    return F.aggregate(cell_counts, F.lit(0.0), subtract_log_factorial)


def _root_runs(quotas: DataFrame, shards: int) -> DataFrame:
    """Build one root run per source, covering its full quota.

    `counts[h]` is the total quota of the sources whose numbers differ only in the lowest h bits.
    """
    max_source = quotas.agg(F.max("source_number")).first()[0] or 1
    memberships = quotas.selectExpr(
        "source_number",
        "quota",
        f"explode(sequence(0, {max_source.bit_length()})) AS height",
    ).withColumn("group", F.expr("shiftright(source_number, height)"))
    group_totals = memberships.groupBy("height", "group").agg(
        F.sum("quota").alias("slots")
    )
    return (
        skew_aware_join(memberships, group_totals, ["height", "group"])
        .groupBy("source_number")
        .agg(F.expr("sort_array(collect_list(struct(height, slots))).slots AS counts"))
        .selectExpr(
            "source_number", "0L AS low", f"{shards}L AS high", "0L AS first", "counts"
        )
    )


def _split_run(run: Column, num_slots: int, shards: int, seed: int) -> Column:
    """Split a run between its node's two children, dropping empty parts."""
    source = F.col("source_number")
    low = run.low
    high = run.high
    counts = run.counts
    middle = F.shiftright(low + high + 1, 1)

    def count_slots_before(shard: Column) -> Column:
        return F.call_function("div", shard * num_slots, F.lit(shards))

    def split_draws(drawn: Column, height: Column) -> Column:
        population = counts[height + 1]
        subgroup_size = counts[height]
        draws = drawn[0]
        is_marked = F.bit_get(source, height) == 0
        group = F.call_function("shiftright", source, height + 1)
        marked = F.when(is_marked, subgroup_size).otherwise(population - subgroup_size)
        group_seed = F.xxhash64(F.lit(seed), low, high, height, group)
        return evaluate_once(
            sample_hypergeometric(population, marked, draws, group_seed),
            lambda count: F.array_prepend(
                drawn, F.when(is_marked, count).otherwise(draws - count)
            ),
        )

    def build_children(drawn: Column) -> Column:
        remaining = F.zip_with(
            counts, drawn, lambda count, num_drawn: count - num_drawn
        )
        lower = alias_columns(low=low, high=middle, first=run.first, counts=drawn)
        upper = alias_columns(
            low=middle, high=high, first=run.first + drawn[0], counts=remaining
        )
        return F.filter(
            F.array(F.struct(*lower), F.struct(*upper)), lambda r: r.counts[0] > 0
        )

    heights = F.sequence(F.size(counts) - 2, F.lit(0))
    lower_slots = count_slots_before(middle) - count_slots_before(low)
    return evaluate_once(
        F.aggregate(heights, F.array(lower_slots), split_draws), build_children
    )
