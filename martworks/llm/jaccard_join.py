"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative per set.
2. Hash representatives into one LSH bucket per MinHash band. A bucket too large for one task is
   split into blocks, and each pair of blocks forms a tile, so no bucket is ever capped or skipped.
   Members that collide only on boilerplate and provably have no match there are filtered out first.
3. Prune each tile's candidate pairs by signature. A pair is handled only in its first shared band.
4. Join texts only to the tiles where they still have a candidate, and compute exact similarity.

Candidate pairs exist only inside a task. For connected components, a tile returns one row per
member, with its match count and a spanning tree edge, so a large group of near-duplicates is never
output as pairs. Members close to the same centroid skip pairwise comparison: Jaccard distance is a
metric, so the triangle inequality guarantees that they all match. When only component ids are
needed, pairs that are already connected are skipped too.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from martworks.functions.columns import union_all
from martworks.llm.bayesian_minhash import BayesianMinHash
from martworks.llm.corpus import (
    IdSet,
    attach_documents,
    drop_documents,
    deduplicate_by_doc_id,
    get_shuffle_partitions,
)
from martworks.llm.shingles import shingle_set
from martworks.operators.lineage.graph import find_component_roots
from martworks.operators.skew import skew_aware_join
from martworks.storage.scratch import materialize, releases_scratch
from martworks.workers import map_rows

# Target shingles per block. Each document counts as at least a thousandth of this.
SHINGLES_PER_BLOCK = 1_000_000
PAIRS_PER_BATCH = 32_768
SHINGLES_PER_ROW = 512
# Texts sampled per group to compute its centroid. A poor centroid costs time but loses no matches.
CENTROID_SAMPLE_SIZE = 15

_BUCKET_KEY = ("bucket", "band")
_TILE_KEY = (*_BUCKET_KEY, "first_block", "second_block")
_TILE_MEMBER_SCHEMA = (
    "bucket long, band int, first_block long, second_block long, "
    "block long, doc_id long, root long, copies long, signature binary"
)
_TileProcessor = Callable[["_Tile"], Iterator[tuple]]


class JaccardJoin:
    """Matches documents (`doc_id`, `text`) whose Jaccard similarity meets the threshold.

    Shingles come from `shingle_set` and are compared by their 64-bit hashes. Texts shorter than a
    shingle match only if they have the same words; null and blank texts are duplicates of each
    other. Rows are deduplicated by id. A document with a null id has no matches.
    """

    def __init__(
        self,
        docs: DataFrame,
        minhash: BayesianMinHash = BayesianMinHash(),
        block_shingles: int = SHINGLES_PER_BLOCK,
    ):
        self._docs = docs.select("doc_id", "text")
        self._minhash = minhash
        self._block_shingles = block_shingles
        hashed = self._docs.withColumn("text_hash", F.xxhash64("text"))
        schema = "doc_id long, text_hash long, set_key binary, shingles long, signature binary"
        signatures = map_rows(
            hashed, partial(_compute_signatures, minhash=minhash), schema
        )
        self._signed = materialize(
            deduplicate_by_doc_id(signatures, F.col("text_hash"))
        )
        self._sets = materialize(
            self._signed.filter("doc_id IS NOT NULL")
            .groupBy("set_key", "shingles", "signature")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )

    def membership(self) -> DataFrame:
        """Map each `doc_id` to its shingle set's `representative_id` (minimum id) and `copies`."""
        sets = self._sets.selectExpr("set_key", "doc_id AS representative_id", "copies")
        members = skew_aware_join(
            self._signed.select("doc_id", "set_key"), sets, "set_key", "left"
        )
        return members.drop("set_key").fillna({"copies": 1})

    def links(self) -> DataFrame:
        """Return each matching representative pair once: `left_id` < `right_id`, `similarity`."""
        schema = "left_id long, right_id long, similarity double"
        return self._verify(
            _replicate_to_all_tiles(self._bucket_members()), _emit_similar_pairs, schema
        )

    def classes(self) -> DataFrame:
        """Return one row per document: `doc_id`, `class_id`, `n_links` and `representative_id`.

        A class is a connected component of the match graph, identified by its minimum id. `n_links`
        counts the other documents that match this one, including exact duplicates.
        """
        members = self._bucket_members()
        oversized = members.filter("blocks > 1")
        if oversized.isEmpty():
            edges = self._spanning_links(_replicate_to_all_tiles(members))
        else:
            cliques = self._cliques(oversized)
            single_block = _replicate_to_all_tiles(
                _with_roots(members.filter("blocks = 1"), cliques)
            )
            tiled = union_all(
                [single_block, self._in_undecided_tiles(oversized, cliques)]
            )
            edges = self._spanning_links(tiled).unionByName(cliques)
        return self._per_document(self._connected(edges)).selectExpr(
            "doc_id",
            "class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "representative_id",
        )

    def class_ids(self) -> DataFrame:
        """Return `doc_id` and `class_id` as in `classes`, in near-linear time for any class size.

        The first pass compares documents only within their blocks. The second compares members of
        each oversized bucket's largest component with the rest of the bucket, but not each other.
        """
        members = self._bucket_members()
        diagonal_tiles = _replicate_to_tiles(
            members, _block("blocks"), F.array("block")
        )
        edges = self._spanning_links(diagonal_tiles)
        components = self._connected(edges)
        oversized = members.filter("blocks > 1")
        if not oversized.isEmpty():
            new_edges = self._spanning_links(
                self._in_undecided_tiles(oversized, components)
            )
            if not new_edges.isEmpty():
                components = self._connected(components.unionByName(new_edges))
        return self._per_document(components).select("doc_id", "class_id")

    def _bucket_members(self) -> DataFrame:
        """Return one row per representative and shared bucket, with the bucket's `blocks` count.

        Members with the same `root` are never compared. Each `root` starts as the member's own id.
        """
        band_bytes = self._minhash.band_values * self._minhash.value_type.itemsize
        offsets = range(1, 1 + self._minhash.bands * band_bytes, band_bytes)
        buckets = F.array(
            *(F.xxhash64(F.substring("signature", pos, band_bytes)) for pos in offsets)
        )
        weight = F.greatest("shingles", F.lit(self._block_shingles // 1000)).alias(
            "weight"
        )
        banded = self._sets.select(
            "doc_id", weight, F.posexplode(buckets).alias("band", "bucket")
        )
        members = self._in_shared_buckets(banded)
        oversized = members.filter("blocks > 1").select(*banded.columns)
        if oversized.isEmpty():
            return members
        pruned = oversized.join(self._loners(oversized), "doc_id", "left_anti")
        return members.filter("blocks = 1").unionByName(self._in_shared_buckets(pruned))

    def _in_shared_buckets(self, banded: DataFrame) -> DataFrame:
        shared_buckets = (
            banded.groupBy(*_BUCKET_KEY)
            .agg(
                F.count("*").alias("members"),
                self._blocks_for(F.col("weight")).alias("blocks"),
            )
            .filter("members > 1")
        )
        return materialize(
            skew_aware_join(banded, shared_buckets, _BUCKET_KEY).withColumn(
                "root", F.col("doc_id")
            )
        )

    def _loners(self, members: DataFrame) -> DataFrame:
        """Return each `doc_id` that cannot meet the threshold with any other member.

        The fraction of a document's shingles found in other members is an upper bound on its
        similarity to any of them.
        """
        texts = self._with_texts(members.select("doc_id").distinct())
        emit_shingles = partial(_emit_shingle_chunks, words=self._minhash.shingle_words)
        unique_counts = (
            map_rows(texts, emit_shingles, "doc_id long, hashes array<long>")
            .selectExpr("doc_id", "explode(hashes) AS shingle")
            .groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("private"))
        )
        is_isolated = (
            F.expr("(shingles - private) / shingles") < self._minhash.threshold
        )
        return materialize(
            unique_counts.join(self._sets, "doc_id")
            .filter(is_isolated)
            .select("doc_id")
        )

    def _cliques(self, members: DataFrame) -> DataFrame:
        """Group members that are close to the same centroid into cliques.

        Each `node` gets its clique's minimum id as `root` and its in-clique match count as `links`.
        """
        min_similarity = (1 + self._minhash.threshold) / 2
        sizes = self._sets.select("doc_id", "shingles", "copies")
        pivot_members = materialize(_with_pivots(members).join(sizes, "doc_id"))
        candidates = (
            skew_aware_join(
                self._with_texts(pivot_members), self._centres(pivot_members), "pivot"
            )
            .filter(
                F.least("size", "shingles") / F.greatest("size", "shingles")
                > min_similarity
            )
            .select("doc_id", "pivot", "copies", "text", "centre")
        )
        compute_similarity = partial(
            _compare_with_centroids, words=self._minhash.shingle_words
        )
        schema = "node long, pivot long, copies long, similarity double"
        scored = map_rows(candidates, compute_similarity, schema)
        clique_members = materialize(
            scored.filter(F.col("similarity") > min_similarity)
        )
        totals = clique_members.groupBy("pivot").agg(
            F.expr("min(node) root"), F.expr("sum(copies) total")
        )
        return skew_aware_join(clique_members, totals, "pivot").selectExpr(
            "node", "root", "total - copies AS links"
        )

    def _centres(self, pivot_members: DataFrame) -> DataFrame:
        """Return the centroid (`centre`) per `pivot`: the shingles in most of its sampled texts."""
        sample_rank = F.row_number().over(
            Window.partitionBy("pivot").orderBy(F.xxhash64("doc_id"))
        )
        ranked = pivot_members.select("pivot", "doc_id", sample_rank.alias("turn"))
        sampled = self._with_texts(
            ranked.filter(f"turn <= {CENTROID_SAMPLE_SIZE}")
        ).select("pivot", "text")
        compute_centroids = partial(
            _compute_centroids, words=self._minhash.shingle_words
        )
        by_pivot = sampled.repartition("pivot").sortWithinPartitions("pivot")
        return materialize(
            map_rows(
                by_pivot, compute_centroids, "pivot long, size long, centre binary"
            )
        )

    def _blocks_for(self, weight: Column) -> Column:
        return F.least(F.count(weight), F.ceil(F.sum(weight) / self._block_shingles))

    def _in_undecided_tiles(
        self, members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Give each bucket's largest component its own blocks, paired only with the other blocks."""
        with_roots = materialize(_with_roots(members, components))
        largest = (
            with_roots.groupBy(*_BUCKET_KEY, "root")
            .count()
            .groupBy(*_BUCKET_KEY)
            .agg(F.expr("max(struct(count, root)).root AS largest"))
        )
        with_largest = skew_aware_join(with_roots, largest, _BUCKET_KEY)
        is_other = F.col("root") != F.col("largest")
        block_counts = with_largest.groupBy(*_BUCKET_KEY).agg(
            self._blocks_for(F.when(is_other, F.col("weight"))).alias("others"),
            self._blocks_for(F.when(~is_other, F.col("weight"))).alias("own"),
        )
        block = F.when(is_other, _block("others")).otherwise(
            F.col("others") + _block("own")
        )
        paired_blocks = F.expr("sequence(0, others - 1 + if(root <> largest, own, 0))")
        return _replicate_to_tiles(
            skew_aware_join(
                with_largest, block_counts.filter("others > 0"), _BUCKET_KEY
            ),
            block,
            paired_blocks,
        )

    def _spanning_links(self, tiled: DataFrame) -> DataFrame:
        schema = "node long, root long, links long"
        return materialize(self._verify(tiled, _summarise_components, schema))

    @staticmethod
    def _connected(edges: DataFrame) -> DataFrame:
        """Return each matched `node` with its component's `root` and the sum of its `links`."""
        roots = find_component_roots(
            edges.selectExpr("root AS upstream", "node AS downstream")
        )
        return (
            edges.unionByName(roots, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("root").alias("root"), F.sum("links").alias("links"))
        )

    def _per_document(self, components: DataFrame) -> DataFrame:
        renamed = components.withColumnRenamed("node", "representative_id")
        documents = skew_aware_join(
            self.membership(), renamed, "representative_id", "left"
        )
        return documents.withColumn("class_id", F.coalesce("root", "representative_id"))

    def _verify(
        self, tiled: DataFrame, process_tile: _TileProcessor, schema: str
    ) -> DataFrame:
        columns = [*_TILE_KEY, "block", "doc_id", "root", "copies", "signature"]
        tile_members = tiled.join(self._sets, "doc_id").select(*columns)
        candidates = materialize(
            self._per_tile(tile_members, _filter_candidates, _TILE_MEMBER_SCHEMA)
        )
        return self._per_tile(self._with_texts(candidates), process_tile, schema)

    def _with_texts(self, rows: DataFrame) -> DataFrame:
        texts = IdSet(rows.select("doc_id")).inside(self._docs)
        return attach_documents(rows, texts).select(*rows.columns, "document.text")

    def _per_tile(
        self, tile_members: DataFrame, process_tile: _TileProcessor, schema: str
    ) -> DataFrame:
        minhash = self._minhash

        def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for _, members in groupby(rows, itemgetter(*range(len(_TILE_KEY)))):
                yield from process_tile(_Tile(list(members), minhash))

        # An explicit count stops Spark from coalescing these small but compute-heavy partitions.
        num_partitions = get_shuffle_partitions(tile_members.sparkSession)
        tiles = tile_members.repartition(
            num_partitions, *_TILE_KEY
        ).sortWithinPartitions(*_TILE_KEY, "block")
        return map_rows(tiles, process_partition, schema)


@releases_scratch
def near_copy_classes(
    docs: DataFrame, minhash: BayesianMinHash = BayesianMinHash()
) -> DataFrame:
    """Compute and materialize `JaccardJoin.classes` for the documents."""
    return materialize(JaccardJoin(docs, minhash).classes())


@releases_scratch
def drop_near_copies(
    docs: DataFrame, minhash: BayesianMinHash = BayesianMinHash()
) -> DataFrame:
    """Drop near-duplicates, keeping each component's minimum-id document with all its columns."""
    duplicates = JaccardJoin(docs, minhash).class_ids().filter("doc_id <> class_id")
    return drop_documents(docs, materialize(duplicates))


def _with_roots(members: DataFrame, components: DataFrame) -> DataFrame:
    known_roots = components.selectExpr("node AS doc_id", "root")
    joined = skew_aware_join(members.drop("root"), known_roots, "doc_id", "left")
    return joined.withColumn("root", F.coalesce("root", "doc_id"))


def _with_pivots(members: DataFrame) -> DataFrame:
    """Assign each `doc_id` a `pivot`: the member of its buckets with the most LSH collisions."""
    collision_counts = members.groupBy("doc_id").agg(F.sum("members").alias("meetings"))
    bucket_pivots = (
        members.join(collision_counts, "doc_id")
        .groupBy(*_BUCKET_KEY)
        .agg(F.expr("max(struct(meetings, doc_id)) AS central"))
    )
    pivot_candidates = skew_aware_join(members, bucket_pivots, _BUCKET_KEY)
    return pivot_candidates.groupBy("doc_id").agg(
        F.expr("max(central).doc_id AS pivot")
    )


def _block(num_blocks_col: str) -> Column:
    """Hash a member to a block. The hash includes the band so that blocks overlap across bands."""
    return F.pmod(F.xxhash64("doc_id", "band"), num_blocks_col)


def _replicate_to_tiles(
    members: DataFrame, block: Column, paired_blocks: Column
) -> DataFrame:
    """Replicate each member to every tile formed by its `block` and one of `paired_blocks`."""
    return (
        members.withColumn("block", block)
        .withColumn("partner", F.explode(paired_blocks))
        .withColumn("first_block", F.least("block", "partner"))
        .withColumn("second_block", F.greatest("block", "partner"))
    )


def _replicate_to_all_tiles(members: DataFrame) -> DataFrame:
    return _replicate_to_tiles(
        members, _block("blocks"), F.expr("sequence(0, blocks - 1)")
    )


def _compute_signatures(
    rows: Iterator[tuple], minhash: BayesianMinHash
) -> Iterator[tuple]:
    for doc_id, text, text_hash in rows:
        shingles = shingle_set(text, minhash.shingle_words)
        set_key = None if doc_id is None else xxh3_128_digest(shingles)
        yield doc_id, text_hash, set_key, len(shingles), minhash.signature(shingles)


def _emit_shingle_chunks(rows: Iterator[tuple], words: int) -> Iterator[tuple]:
    for doc_id, text in rows:
        hashes = shingle_set(text, words).view(np.int64)
        for start in range(0, len(hashes), SHINGLES_PER_ROW):
            yield doc_id, hashes[start : start + SHINGLES_PER_ROW]


def _compute_centroids(rows: Iterator[tuple], words: int) -> Iterator[tuple]:
    for pivot, samples in groupby(rows, itemgetter(0)):
        sets = [shingle_set(text, words) for _, text in samples]
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        centroid = shingles[2 * counts > len(sets)]
        yield pivot, len(centroid), centroid.tobytes()


def _compare_with_centroids(rows: Iterator[tuple], words: int) -> Iterator[tuple]:
    for *passthrough, text, centroid_bytes in rows:
        shingles = shingle_set(text, words)
        centroid = np.frombuffer(centroid_bytes, np.uint64)
        overlap = len(np.intersect1d(shingles, centroid, assume_unique=True))
        yield *passthrough, overlap / (len(shingles) + len(centroid) - overlap)


class _Tile:
    """The member rows of one tile, sorted by block. Pairs are parallel arrays of row indices."""

    def __init__(self, members: list[tuple], minhash: BayesianMinHash):
        self.seats, self._minhash = members, minhash
        _, self._band, first_block, second_block = members[0][: len(_TILE_KEY)]
        columns = list(zip(*members))[len(_TILE_KEY) :]
        blocks, self.doc_ids, roots, self.copies, self._signatures, *self._texts = (
            columns
        )
        self._roots = np.array(roots)
        self._first = np.arange(blocks.count(first_block))
        self._second = np.arange(
            len(members) - blocks.count(second_block), len(members)
        )

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of pairs that first collide in this band and survive pruning."""
        matrix = self._minhash.matrix(self._signatures)
        keys = self._minhash.band_keys(matrix).T[: self._band + 1]
        second_keys = keys.take(self._second, axis=1)[:, None]
        batch_size = 1 + PAIRS_PER_BATCH // (len(self._second) + 1)
        for start in range(0, len(self._first), batch_size):
            first = self._first[start : start + batch_size, None]
            band_matches = keys.take(first, axis=1) == second_keys
            unresolved = (first < self._second) & (
                self._roots[first] != self._roots[self._second]
            )
            rows, columns = np.nonzero(
                unresolved & band_matches[-1] & ~band_matches[:-1].any(axis=0)
            )
            left, right = self._minhash.prune(
                matrix, start + rows, self._second[columns]
            )
            if len(left):
                yield left, right

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the candidate pairs that meet the threshold, with their exact similarity."""
        sets = [
            shingle_set(text, self._minhash.shingle_words) for text in self._texts[0]
        ]
        sizes = np.array(list(map(len, sets)))
        vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        sets, mask = np.split(shingle_ids, np.cumsum(sizes)[:-1]), np.zeros(
            len(vocabulary), bool
        )
        for left, right in self.candidates():
            members, starts = np.unique(left, return_index=True)
            counts = []
            for member, neighbours in zip(members, np.split(right, starts[1:])):
                mask[sets[member]] = True
                hits = mask[
                    np.concatenate(
                        [sets[neighbour] for neighbour in neighbours.tolist()]
                    )
                ]
                mask[sets[member]] = False
                offsets = np.cumsum(sizes[neighbours]) - sizes[neighbours]
                counts.append(np.add.reduceat(hits, offsets, dtype=np.int64))
            overlap = np.concatenate(counts)
            similarity = overlap / (sizes[left] + sizes[right] - overlap)
            is_match = similarity >= self._minhash.threshold
            yield left[is_match], right[is_match], similarity[is_match]


def _filter_candidates(tile: _Tile) -> Iterator[tuple]:
    has_candidate = np.zeros(len(tile.seats), bool)
    for left, right in tile.candidates():
        has_candidate[left] = has_candidate[right] = True
    return (tile.seats[member] for member in np.flatnonzero(has_candidate))


def _emit_similar_pairs(tile: _Tile) -> Iterator[tuple]:
    for batch in tile.links():
        for left, right, similarity in zip(*batch):
            yield *sorted((tile.doc_ids[left], tile.doc_ids[right])), similarity


def _summarise_components(tile: _Tile) -> Iterator[tuple]:
    """Yield each matched member's id, its component's minimum id and its match count in the tile."""
    copies = np.array(tile.copies)
    roots = np.arange(len(copies))
    match_counts = np.zeros(len(copies), np.int64)
    for left, right, _ in tile.links():
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        _union_components(roots, left, right)
    min_ids = np.array(tile.doc_ids)
    np.minimum.at(min_ids, roots, tile.doc_ids)
    for member in np.flatnonzero(match_counts):
        yield tile.doc_ids[member], min_ids[roots[member]], match_counts[member]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's components in place, using union-find with full path compression."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots[:] = roots[roots]
