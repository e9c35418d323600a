"""Exact deduplication using an extendible hash index on shared storage.

The index stores each distinct text once, in the page of the bucket selected by its hash key prefix.
A directory maps prefixes to buckets (Fagin et al., 1979). Buckets that would overflow are split
before each load, and the directory doubles when a split needs another bit. One task per bucket then
merges existing and incoming entries, resolving hash collisions by chaining and byte comparison.
Pages unaffected by a load are neither read nor written.
"""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from martworks.llm.corpus import drop_documents, coalesce_empty
from martworks.operators.skew import skew_aware_join
from martworks.storage import files
from martworks.storage.scratch import materialize, create_scratch_folder
from martworks.workers import map_rows

WHITE_SPACE = b" \t\n\x0b\x0c\r"
KEY_BITS = 63
BUCKET_BYTES = 32 * 1024**2
# Caps the broadcast directory at 64 MB. Buckets at this depth grow instead of splitting.
MAX_DEPTH = 24
# Per-entry overhead excluding text, and the flush threshold for the map-side combiner.
ENTRY_BYTES = 128
COMBINER_BYTES = 32 * 1024**2

_MEMBER_SCHEMA = "doc_id long, key long, bytes long, digest binary"
_ENTRY_SCHEMA = "content binary, keep_id long, keep_chars long, group_size long"
_PAGE_SCHEMA = f"key long, digest binary, {_ENTRY_SCHEMA}"


def find_exact_duplicates(
    docs_df: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return `HashIndex.groups` for the documents, using a temporary index."""
    folder = create_scratch_folder(docs_df.sparkSession, "hash_index")
    index = HashIndex(docs_df.sparkSession, folder.location, bucket_bytes)
    index.add(docs_df)
    groups_df = materialize(index.groups())
    folder.remove()
    return groups_df


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, from each group of exact duplicates."""
    return drop_documents(docs_df, find_exact_duplicates(docs_df).filter("NOT kept"))


class BucketDirectory:
    """Extendible hashing directory that maps each `depth`-bit key prefix to a bucket.

    A bucket id is a leading 1 bit followed by the bucket's own, possibly shorter, prefix, so
    bucket b splits into 2b and 2b + 1.
    """

    def __init__(self, buckets: Iterable[int]):
        buckets = list(buckets)
        self.depth = max(buckets).bit_length() - 1
        self.slots = np.empty(1 << self.depth, np.int32)
        for bucket in buckets:
            self.slots[_bucket_prefix_slice(bucket, self.depth)] = bucket

    def buckets(self) -> list[int]:
        return np.unique(self.slots).tolist()

    def split_overfull(self, prefix_bytes: np.ndarray, capacity: int) -> None:
        """Split buckets until they fit or reach the depth of `prefix_bytes` (bytes per prefix)."""
        max_depth = len(prefix_bytes).bit_length() - 1
        pending = self.buckets()
        while pending:
            bucket = pending.pop()
            if (
                bucket.bit_length() <= max_depth
                and prefix_bytes[_bucket_prefix_slice(bucket, max_depth)].sum()
                > capacity
            ):
                pending += self._split(bucket)

    def _split(self, bucket: int) -> list[int]:
        if bucket.bit_length() > self.depth:
            self.slots, self.depth = np.repeat(self.slots, 2), self.depth + 1
        children = [2 * bucket, 2 * bucket + 1]
        for child in children:
            self.slots[_bucket_prefix_slice(child, self.depth)] = child
        return children


def _bucket_prefix_slice(bucket: int, depth: int) -> slice:
    """Return the range of `depth`-bit key prefixes covered by a bucket."""
    local_depth = bucket.bit_length() - 1
    prefix = bucket - (1 << local_depth)
    extra_bits = depth - local_depth
    return slice(prefix << extra_bits, (prefix + 1) << extra_bits)


class HashIndex:
    """An incremental index of distinct document texts, persisted under `location`.

    Texts are compared with ASCII whitespace removed; null is treated as empty. A load is committed
    when its directory file is created, so a failed load leaves the index unchanged. Concurrent
    writers are not supported. `key_bits` must not change over the life of an index; fewer bits
    produce longer collision chains but the same groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ):
        self._spark, self._location = spark, location
        self._bucket_bytes = bucket_bytes
        self._key_bits = key_bits
        names = [
            n for n in files.list_files(spark, location) if n.startswith("directory-")
        ]
        state = (
            json.loads(files.read_text(spark, f"{location}/{names[-1]}"))
            if names
            else {}
        )
        self._loads: list[str] = state.get("loads", [])
        # Maps each bucket to the load that wrote its page, or None if the bucket is empty.
        self.pages: dict[int, str | None] = dict(state.get("pages", [(1, None)]))

    def add(self, docs_df: DataFrame) -> None:
        """Add documents to the index. `docs_df` must have `doc_id` and `text` columns."""
        load = files.ManagedFolder(self._spark, self._location, "load")
        incoming_df = docs_df.select(
            coalesce_empty("text").cast("binary").alias("content"),
            F.col("doc_id").cast("long").alias("keep_id"),
            F.length(coalesce_empty("text")).cast("long").alias("keep_chars"),
            F.lit(1).cast("long").alias("group_size"),
        )
        _compute_document_keys(incoming_df, self._key_bits).write.parquet(
            f"{load.location}/members"
        )
        members_df = self._read(_MEMBER_SCHEMA, [f"{load.name}/members"])

        directory = BucketDirectory(self.pages)
        slots = (
            members_df.select(_key_prefix(directory.depth))
            .distinct()
            .toArrow()["prefix"]
        )
        affected_buckets = set(directory.slots[slots.to_numpy()].tolist())
        existing_df = self._read_pages(affected_buckets)
        sizes_df = members_df.select("key", "bytes").union(
            existing_df.select("key", F.length("content"))
        )
        directory.split_overfull(
            self._loads_by_prefix(sizes_df, directory), self._bucket_bytes
        )

        pages = {
            b: load_name
            for b, load_name in self.pages.items()
            if b not in affected_buckets
        }
        target_buckets = [
            bucket for bucket in directory.buckets() if bucket not in pages
        ]
        entries_df = incoming_df.union(existing_df.select(*incoming_df.columns))
        merged_df = _merge_entries_by_bucket(
            entries_df, directory, target_buckets, self._key_bits
        )
        merged_df.write.partitionBy("bucket").parquet(
            f"{load.location}/pages", compression="zstd"
        )
        written_folders = set(files.list_folders(self._spark, f"{load.location}/pages"))
        pages |= {
            b: load.name if f"bucket={b}" in written_folders else None
            for b in target_buckets
        }

        loads = [*self._loads, load.name]
        state = json.dumps({"loads": loads, "pages": list(pages.items())})
        files.create_text_file(
            self._spark, self._location, f"directory-{len(loads):08}.json", state
        )
        self._loads, self.pages = loads, pages

    def groups(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each added row.

        Each duplicate group keeps the document with the most characters, with ties broken by the
        smallest id (nulls last). Repeated rows count toward `group_size` and get identical results.
        The digest is computed over the text with whitespace removed.
        """
        members_df = self._read(
            _MEMBER_SCHEMA, [f"{load}/members" for load in self._loads]
        )
        entries_df = self._read_pages(self.pages)
        return skew_aware_join(members_df, entries_df, ["key", "digest"]).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def _loads_by_prefix(
        self, sizes_df: DataFrame, directory: BucketDirectory
    ) -> np.ndarray:
        """Sum distinct entry sizes per key prefix, using a few more bits than splitting needs."""
        total_bytes = F.sum(F.col("bytes") + ENTRY_BYTES).alias("bytes")
        max_buckets = math.ceil(
            (sizes_df.agg(total_bytes).first()[0] or 0) / self._bucket_bytes
        )
        depth = min(
            MAX_DEPTH, self._key_bits, directory.depth + max_buckets.bit_length() + 2
        )
        totals = (
            sizes_df.distinct().groupBy(_key_prefix(depth)).agg(total_bytes).toArrow()
        )
        prefix_bytes = np.zeros(1 << depth, np.int64)
        prefix_bytes[totals["prefix"].to_numpy()] = totals["bytes"].to_numpy()
        return prefix_bytes

    def _read_pages(self, buckets: Iterable[int]) -> DataFrame:
        folders = [
            f"{self.pages[b]}/pages/bucket={b}" for b in buckets if self.pages[b]
        ]
        return self._read(_PAGE_SCHEMA, folders)

    def _read(self, schema: str, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._location}/{f}" for f in folders)
        )


@dataclass(slots=True)
class _Entry:
    content: bytes
    keep_id: int | None
    keep_chars: int
    group_size: int

    def absorb(self, other: "_Entry") -> None:
        self.group_size += other.group_size
        if other.claim() < self.claim():
            self.keep_id, self.keep_chars = other.keep_id, other.keep_chars

    def claim(self) -> tuple[int, float]:
        return -self.keep_chars, math.inf if self.keep_id is None else self.keep_id

    def fields(self) -> tuple:
        return self.content, self.keep_id, self.keep_chars, self.group_size


def _upsert_entry(chain: list[_Entry], entry: _Entry) -> bool:
    """Upsert an entry into a collision chain, matching on content. Return True if inserted."""
    for existing in chain:
        if existing.content == entry.content:
            existing.absorb(entry)
            return False
    chain.append(entry)
    return True


def _key(content: bytes, key_bits: int) -> int:
    return xxh3_64_intdigest(content) >> (64 - key_bits) << (KEY_BITS - key_bits)


def _key_prefix(depth: int) -> Column:
    return F.shiftright("key", KEY_BITS - depth).alias("prefix")


def _compute_document_keys(incoming_df: DataFrame, key_bits: int) -> DataFrame:
    """Compute the hash key and digest used to look up each document's index entry."""

    def hash_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            content = text.translate(None, WHITE_SPACE)
            yield doc_id, _key(content, key_bits), len(content), hashlib.sha256(
                content
            ).digest()

    return map_rows(
        incoming_df.select("keep_id", "content"), hash_documents, _MEMBER_SCHEMA
    )


def _merge_entries_by_bucket(
    entries_df: DataFrame,
    directory: BucketDirectory,
    target_buckets: list[int],
    key_bits: int,
) -> DataFrame:
    """Repartition entries by bucket and merge duplicates within each key.

    A map-side combine runs first, so a frequent text is shuffled only once per combiner flush.
    """
    slot_to_partition = np.searchsorted(target_buckets, directory.slots).astype(
        np.int32
    )
    routing_table = entries_df.sparkSession.sparkContext.broadcast(
        (slot_to_partition, target_buckets)
    )
    shift = KEY_BITS - directory.depth

    def flush_chains(chains: dict[int, list[_Entry]]) -> Iterator[tuple]:
        partition_ids, buckets = routing_table.value
        while chains:
            key, chain = chains.popitem()
            partition = int(partition_ids[key >> shift])
            yield from (
                (partition, buckets[partition], key, *entry.fields()) for entry in chain
            )

    def combine_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        chains, buffered_bytes = {}, 0
        for text, *metadata in rows:
            content = text.translate(None, WHITE_SPACE)
            if _upsert_entry(
                chains.setdefault(_key(content, key_bits), []),
                _Entry(content, *metadata),
            ):
                buffered_bytes += len(content) + ENTRY_BYTES
            if buffered_bytes >= COMBINER_BYTES:
                yield from flush_chains(chains)
                buffered_bytes = 0
        yield from flush_chains(chains)

    def reduce_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (bucket, key), key_rows in groupby(rows, itemgetter(0, 1)):
            chain = []
            for _, _, *fields in key_rows:
                _upsert_entry(chain, _Entry(*fields))
            for entry in chain:
                yield bucket, key, hashlib.sha256(
                    entry.content
                ).digest(), *entry.fields()

    combined_df = map_rows(
        entries_df,
        combine_partition,
        f"owner int, bucket int, key long, {_ENTRY_SCHEMA}",
    )
    shuffled_df = combined_df.repartitionById(
        max(1, len(target_buckets)), "owner"
    ).sortWithinPartitions("key")
    return map_rows(
        shuffled_df.drop("owner"), reduce_partition, f"bucket int, {_PAGE_SCHEMA}"
    )
