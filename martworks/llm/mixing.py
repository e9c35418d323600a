"""Weighted mixing of data sources, using only Spark built-in functions.

Each source's documents are hashed into blocks, and each pass over the source reads the blocks in a
different permutation. A slot is one read of one block, and a source's quota is the number of slots
needed to reach its target. A splitting tree assigns the slots of all sources to output shards, and
documents are shuffled within each shard. This avoids sorting or numbering an entire source.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.llm.corpus import (
    attach_documents,
    deduplicate_by_doc_id,
    coalesce_empty,
    get_shuffle_partitions,
)
from martworks.llm.splitting_tree import assign_slots_to_shards
from martworks.operators.skew import skew_aware_join, with_position
from martworks.sources.tables import from_records
from martworks.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Primes larger than any block count, so modular multiplication by one of them permutes the blocks.
_STRIDES = [2147483587, 2147483629, 2147483647, 2147483659, 2147483693]


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a `Mixture`.

    `weights` maps sources to weights. Omitted sources get zero weight, and the key None matches a
    null source. A sequence is instead cycled over the sources in code point order, nulls last.
    The mixture's word count is `budget` times that of the corpus. Each source is capped at
    `max_passes` passes, and any shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_passes: int = 3
    block_documents: int = 64
    shard_blocks: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget < 0:
            raise ValueError(
                "There must be weights, and neither they nor the budget negative"
            )
        if min(self.max_passes, self.block_documents, self.shard_blocks) < 1:
            raise ValueError("Passes, blocks and shards must have a positive size")


class Mixture:
    """A weighted mixture of whole documents (`doc_id`, `source`, `text`), measured in words.

    Each source ends within half a document of its target. A null text counts as zero words, and a
    source with no words has a zero target. Rows are deduplicated by id, including null ids. The
    result depends only on the rows and the config, not on row order or partitioning.
    """

    def __init__(self, docs: DataFrame, config: MixtureConfig):
        self._docs, self._recipe = docs, config
        doc_sizes = docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            # Wrap the source in a struct to get a null-safe join and grouping key.
            F.struct(F.isnull("source").alias("is_null"), "source").alias("origin"),
            F.regexp_count(coalesce_empty("text"), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
        self._sized = materialize(
            deduplicate_by_doc_id(doc_sizes, F.col("text_hash")).drop("text_hash")
        )
        targets = _with_targets(self._weighted_sources(), config)
        self._sources = materialize(self._with_quotas(targets))

    def draws(self) -> DataFrame:
        """Return one row each time a document is sampled: `doc_id`, `size`, `shard`, `position`."""
        config = self._recipe
        num_slots = self._sources.agg(F.sum("quota")).first()[0] or 0
        num_shards = max(1, math.ceil(num_slots / config.shard_blocks))
        shard_assignments = assign_slots_to_shards(
            self._sources, num_slots, num_shards, config.seed
        )
        shard_window = Window.partitionBy("shard").orderBy(
            F.xxhash64(F.lit(config.seed), "pass", "doc_id"), "doc_id", "pass"
        )
        return (
            self._in_blocks(self._sources)
            .withColumn("pass", F.explode(F.sequence(F.lit(0), "whole_passes")))
            .withColumn("slot", self._slot(F.col("pass")))
            .filter("slot < quota")
            .filter(
                "slot < quota - 1 OR last_lots IS NULL OR array_contains(last_lots, lot)"
            )
            .join(shard_assignments, ["source_number", "slot"])
            .withColumn("position", F.row_number().over(shard_window) - 1)
            .select("doc_id", "size", "shard", "position")
        )

    def report(self) -> DataFrame:
        """Return one row per document, whether or not it was sampled.

        Columns are `doc_id`, `size`, the source's `source_size` and `target`, `taken` (total words
        sampled from the document) and `shards` (its output shards, one entry per occurrence).
        """
        columns = ["doc_id", "size", "source_size", "target"]
        documents = skew_aware_join(self._sized, self._sources, "origin").select(
            *columns
        )
        return (
            documents.unionByName(
                self.draws().drop("position"), allowMissingColumns=True
            )
            .groupBy("doc_id")
            .agg(
                *(F.max(name).alias(name) for name in columns[1:]),
                (F.count("shard") * F.max("size")).alias("taken"),
                F.array_join(F.sort_array(F.collect_list("shard")), ",").alias(
                    "shards"
                ),
            )
        )

    def documents(self) -> DataFrame:
        """Return the input rows, repeated as often as sampled and shuffled within each shard."""
        sampled = attach_documents(self.draws(), self._docs)
        partitioned = sampled.repartitionById(
            get_shuffle_partitions(sampled.sparkSession), F.expr("int(shard)")
        )
        return partitioned.sortWithinPartitions("shard", "position").select(
            "document.*"
        )

    def _weighted_sources(self) -> DataFrame:
        weights = self._recipe.weights
        sources = self._sized.groupBy("origin").agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / self._recipe.block_documents).alias("blocks"),
        )
        numbered = with_position(sources, [], ["origin"], "source_number")
        if isinstance(weights, Mapping):
            records = [
                {"name": name, "weight": float(w)} for name, w in weights.items()
            ]
            weight_lookup = from_records(
                numbered.sparkSession, records, "name string, weight double"
            )
            weighted = numbered.join(
                weight_lookup, F.expr("origin.source <=> name"), "left"
            )
            return materialize(weighted.drop("name").fillna({"weight": 0.0}))
        weight_index = (F.col("source_number") % len(weights)).cast("int")
        return materialize(
            numbered.withColumn(
                "weight", F.lit(list(map(float, weights)))[weight_index]
            )
        )

    def _with_quotas(self, sources: DataFrame) -> DataFrame:
        """Add each source's `quota` and `last_lots`, the id hashes kept in a partial last slot."""
        last_pass = self._in_blocks(sources).withColumn(
            "slot", self._slot(F.col("whole_passes"))
        )
        slot_key = ["source_number", "slot"]
        word_counts = last_pass.groupBy(*slot_key, "remainder").agg(
            F.sum("size").alias("words")
        )
        last_slots = (
            with_position(
                word_counts, ["source_number"], ["slot"], "before", F.col("words")
            )
            .filter("before < remainder AND remainder <= before + words")
            .selectExpr(*slot_key, "remainder - before AS room")
        )
        members = F.sort_array(F.collect_list(F.struct("lot", "size")))
        trimmed = (
            last_pass.join(last_slots, slot_key)
            .groupBy(*slot_key, "room")
            .agg(members.alias("members"))
            .select(
                *slot_key,
                _select_within_budget(F.col("members"), F.col("room")).alias(
                    "last_lots"
                ),
            )
        )
        quota = "coalesce(slot + 1, whole_passes * blocks) AS quota"
        return (
            sources.join(trimmed, "source_number", "left")
            .selectExpr("*", quota)
            .drop("slot")
        )

    def _in_blocks(self, sources: DataFrame) -> DataFrame:
        id_hash = F.xxhash64(F.lit(self._recipe.seed), "doc_id")
        block_columns = {"lot": id_hash, "block": F.pmod(id_hash, "blocks")}
        return skew_aware_join(self._sized, sources, "origin").withColumns(
            block_columns
        )

    def _slot(self, pass_number: Column) -> Column:
        """Return a block's slot in the given pass, numbered across all passes of its source."""
        num_blocks = F.col("blocks")
        pass_hash = F.xxhash64(F.lit(self._recipe.seed), "source_number", pass_number)
        stride = F.lit(_STRIDES)[F.pmod(F.hash(pass_hash), len(_STRIDES))]
        return (
            pass_number * num_blocks
            + (F.col("block") * stride + F.pmod(pass_hash, num_blocks)) % num_blocks
        )


def _with_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's `target` word count, split into `whole_passes` and a `remainder` of words.

    Targets are proportional to the weights. Sources that exceed their limit are capped, and the
    remaining budget is redistributed until no other source exceeds its limit (water-filling).
    """
    limit = F.col("source_size") * config.max_passes
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale > limit
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38,18)"))),
        ).first()
        next_scale = (
            (config.budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            break
        scale = next_scale
    whole_passes = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    return (
        sources.withColumn("target", F.least(F.col("weight") * scale, limit))
        .withColumn("whole_passes", whole_passes)
        .withColumn("remainder", F.expr("target - whole_passes * source_size"))
    )


def _select_within_budget(members: Column, budget: Column) -> Column:
    """Greedily select, in order, the members that fit in `budget` and return their id hashes.

    The smallest skipped member is also included if that brings the total closer to the budget.
    """

    def make_state(
        remaining: Column, id_hashes: Column, smallest_skipped: Column
    ) -> Column:
        return F.struct(
            remaining.alias("room"),
            id_hashes.alias("lots"),
            smallest_skipped.alias("spare"),
        )

    def add_if_fits(acc: Column, member: Column) -> Column:
        by_size = F.struct(member.size.alias("size"), member.lot.alias("lot"))
        selected = make_state(
            acc.room - member.size, F.array_append(acc.lots, member.lot), acc.spare
        )
        skipped = make_state(acc.room, acc.lots, F.least(acc.spare, by_size))
        return F.when(member.size <= acc.room, selected).otherwise(skipped)

    def round_to_nearest(acc: Column) -> Column:
        is_closer = acc.spare.size < 2 * acc.room
        return F.when(is_closer, F.array_append(acc.lots, acc.spare.lot)).otherwise(
            acc.lots
        )

    none_skipped = F.lit(None).cast("struct<size: long, lot: long>")
    initial_state = make_state(budget, F.array().cast("array<long>"), none_skipped)
    return F.aggregate(members, initial_state, add_if_fits, round_to_nearest)
