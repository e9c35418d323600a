"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old files before the new ones are complete. Here each
write is staged in a new folder under `data/` and committed by a manifest file under `versions/`.
A job that fails midway therefore leaves the previous version readable, and a table can be
overwritten by a query that reads from it. Appends and compactions may run concurrently. Any other
write fails if another writer has committed since this instance last loaded the current version.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martworks.storage import files
from martworks.storage.scratch import cached

MAX_FOLDERS = 16
NULL_PARTITION = "none"
_PARTITION = "partition"
_PIECE_SEPARATOR = "@"


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema, data folders by partition and last committed batch ID."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_batch: int | None = None

    def has_batch(self, batch: int | None) -> bool:
        return (
            batch is not None
            and self.last_batch is not None
            and batch <= self.last_batch
        )

    def folders_of(self, partitions: Collection[str] | None = None) -> list[str]:
        names = self.folders if partitions is None else sorted(set(partitions))
        return [folder for name in names for folder in self.folders.get(name, [])]


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write: the (partition, folder) pairs it adds and the folders it replaces."""

    schema: StructType
    added: list[tuple[str, str]]
    replaced: Collection[str] = ()


class VersionedTable:
    """A table at `location`, partitioned by the `partition_by` expression.

    Data is read, replaced and dropped by partition. Use at most a few thousand partitions, such
    as one per day; each may hold any amount of data. Every file is sorted by `sort_by` to enable
    data skipping for filters on those columns.

    If `schema` is given, rows are cast to it and a table that was never written reads as empty.
    Writes may pass an increasing `batch` ID. Batches that are already committed are skipped,
    which makes replay after a crash idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | None = None,
        partition_by: Column | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self._schema = StructType.fromDDL(schema) if schema else None
        self._sort_by = list(sort_by)
        self._partition = None
        if partition_by is not None:
            self._partition = F.coalesce(
                partition_by.cast("string"), F.lit(NULL_PARTITION)
            )
        self._latest: Version | None = None
        self._written: dict[str, tuple[files.ManagedFolder, str | None]] = {}

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the current one. Version 0 is the table before any write."""
        if number is not None:
            return self._load(number)
        if self._latest is None:
            names = files.list_files(self.spark, f"{self.location}/versions")
            numbers = [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]
            self._latest = self._load(max(numbers, default=0))
        while files.exists(self.spark, self._version_file(self._latest.number + 1)):
            self._latest = self._load(self._latest.number + 1)
        return self._latest

    def has_batch(self, batch: int | None) -> bool:
        return self.version().has_batch(batch)

    def partitions(self) -> list[str]:
        return sorted(self.version().folders)

    def last_changed(self) -> list[str]:
        """Return the partitions added, modified or dropped by the latest commit."""
        current = self.version()
        previous = self._load(max(current.number - 1, 0)).folders
        names = current.folders.keys() | previous.keys()
        return sorted(
            name for name in names if current.folders.get(name) != previous.get(name)
        )

    def schema(self, version: int | None = None) -> StructType:
        schema_json = self.version(version).schema
        if schema_json is None and self._schema is None:
            raise FileNotFoundError(f"No table has been written to {self.location}")
        return StructType.fromJson(schema_json) if schema_json else self._schema

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that the rows of `df` map to."""
        existing = self.partitions()
        if not existing or self._partition is None:
            return existing
        partition_rows = df.select(self._partition).distinct().collect()
        return sorted({name for (name,) in partition_rows}.intersection(existing))

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot, optionally limited to `partitions`. Later writes don't affect it."""
        return self._read_folders(self.version(version).folders_of(partitions), version)

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        self.replace_partitions(df, self.partitions(), batch)

    def draft_replacement(self, df: DataFrame) -> StagedWrite:
        """Stage a full overwrite of the table. Call `publish` to commit it."""
        return self._draft(df, self.version().folders_of())

    def publish(self, staged: StagedWrite, batch: int | None = None) -> None:
        base = self._latest or self.version()
        replaced, folders = set(staged.replaced), {}
        if not replaced <= set(base.folders_of()):
            raise RuntimeError(f"Another writer has replaced rows of {self.location}")
        retained = [
            (n, f)
            for n, paths in base.folders.items()
            for f in paths
            if f not in replaced
        ]
        for name, folder in [*retained, *staged.added]:
            folders.setdefault(name, []).append(folder)
        last_batch = base.last_batch if batch is None else batch
        self._commit(
            Version(base.number + 1, staged.schema.jsonValue(), folders, last_batch)
        )

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows without a shuffle. Works best on input roughly clustered by partition."""
        if not self.has_batch(batch):
            self._publish_beside_others(self._draft(df, cluster=False), batch)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], batch: int | None = None
    ) -> None:
        """Atomically drop `partitions` and append `df`, whose rows may be in any partition."""
        base = self._latest or self.version()
        if not base.has_batch(batch):
            self.publish(self._draft(df, base.folders_of(partitions)), batch)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Upsert `df`, which must have one row per key, rewriting only the affected partitions.

        `combine` receives the union of existing and new rows and reduces it to one row per key.
        """
        if self.has_batch(batch):
            return
        if not self.partitions():
            self.replace_partitions(df, [], batch)
            return
        with cached(self._conform(df)) as updates_df:
            affected_partitions = self.partitions_of(updates_df)
            merged_df = combine(self.read(affected_partitions).unionByName(updates_df))
            self.replace_partitions(merged_df, affected_partitions, batch)

    def drop_partitions(self, partitions: Collection[str]) -> None:
        """Drop partitions as a metadata-only operation."""
        base = self.version()
        retained = {
            name: paths
            for name, paths in base.folders.items()
            if name not in partitions
        }
        if retained != base.folders:
            self._commit(replace(base, number=base.number + 1, folders=retained))

    def compact(
        self,
        max_folders: int = MAX_FOLDERS,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact the small folders of each partition that has more than `max_folders` folders.

        A folder larger than all smaller ones combined is skipped, so a row is rewritten about once
        each time the table doubles in size.
        """
        to_compact = []
        for folders in self.version().folders.values():
            if len(folders) > max_folders:
                by_size = sorted(
                    (sum(self._file_sizes(folder)), folder) for folder in folders
                )
                for _ in range(min(max_folders // 2, len(folders) - 2)):
                    if by_size[-1][0] > sum(size for size, _ in by_size[:-1]):
                        by_size.pop()
                to_compact += [folder for _, folder in by_size]
        if to_compact:
            self.rewrite(combine, to_compact)

    def rewrite(
        self, func: Callable[[DataFrame], DataFrame], folders: Collection[str]
    ) -> None:
        """Rewrite `folders` by applying `func` to their data, preserving concurrent appends."""
        self._publish_beside_others(
            self._draft(func(self._read_folders(folders)), folders)
        )

    def is_readable(self, number: int) -> bool:
        """Return whether a version and all of its data folders exist."""
        if not 1 <= number <= self.version().number:
            return False
        folders = self.version(number).folders_of()
        return all(
            files.exists(self.spark, f"{self.location}/{folder}") for folder in folders
        )

    def restore(self, number: int) -> None:
        """Restore the table to an earlier version without copying data."""
        if not self.is_readable(number):
            raise FileNotFoundError(f"{self.location} has no readable version {number}")
        self._commit(replace(self.version(number), number=self.version().number + 1))

    def discard_superseded(self, keep_versions: int = 1) -> None:
        """Delete folders written by this instance that recent versions no longer reference."""
        referenced = self._recent_folders(keep_versions)
        unused = [
            self._written.pop(folder) for folder in self._written.keys() - referenced
        ]
        live_roots = {root for root, _ in self._written.values()}
        for root, subfolder in {
            (root, sub if root in live_roots else None) for root, sub in unused
        }:
            root.remove(subfolder)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List data folders that recent versions don't reference, for storage-level cleanup.

        Folders of in-progress writes are included, so call this only when no writer is running.
        """
        active = self._recent_folders(keep_versions)
        unused = []
        for name in files.list_folders(self.spark, f"{self.location}/data"):
            subfolders = files.list_folders(self.spark, f"{self.location}/data/{name}")
            folders = [f"data/{name}/{subfolder}" for subfolder in subfolders] or [
                f"data/{name}"
            ]
            unused += [
                f"{self.location}/{folder}"
                for folder in folders
                if folder not in active
            ]
        return unused

    def _recent_folders(self, num_versions: int) -> set[str]:
        current = self.version()
        earlier = range(max(current.number - num_versions + 1, 1), current.number)
        return {
            f
            for version in (current, *map(self._load, earlier))
            for f in version.folders_of()
        }

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self._schema.names).to(self._schema) if self._schema else df

    def _read_folders(
        self, folders: Collection[str], version: int | None = None
    ) -> DataFrame:
        paths = [f"{self.location}/{folder}" for folder in folders]
        df = self.spark.read.schema(self.schema(version)).parquet(*paths)
        # limit(0) marks the relation as empty, so the optimizer can eliminate joins with it.
        return df if paths else df.limit(0)

    def _file_sizes(self, folder: str) -> list[int]:
        return files.data_file_sizes(self.spark, f"{self.location}/{folder}")

    def _publish_beside_others(
        self, staged: StagedWrite, batch: int | None = None
    ) -> None:
        """Commit a staged write on top of any concurrent commits, retrying on version conflicts."""
        while not self.has_batch(batch):
            base = self._latest
            try:
                self.publish(staged, batch)
                return
            except FileExistsError:
                if self.version() == base:
                    raise

    def _draft(
        self,
        df: DataFrame,
        replaced: Collection[str] = (),
        cluster: bool = True,
        piece: Column | None = None,
        prefix: str = "rows",
    ) -> StagedWrite:
        """Stage `df` without committing: one folder per partition, or per `piece` subpartition."""
        df = self._conform(df)
        root = files.ManagedFolder(self.spark, f"{self.location}/data", prefix)
        if self._partition is None:
            sorted_df = df.sortWithinPartitions(*self._sort_by) if self._sort_by else df
            sorted_df.write.parquet(root.location)
            self._written[f"data/{root.name}"] = (root, None)
            return StagedWrite(
                df.schema, [(NULL_PARTITION, f"data/{root.name}")], replaced
            )

        partition_cols = (
            [self._partition] if piece is None else [self._partition, piece]
        )
        output_df = df.withColumn(
            _PARTITION, F.concat_ws(_PIECE_SEPARATOR, *partition_cols)
        )
        if cluster:
            # Rebalancing coalesces a small partition into one file and splits a large one into many.
            output_df = output_df.hint("rebalance", _PARTITION)
        sorted_df = output_df.sortWithinPartitions(_PARTITION, *self._sort_by)
        sorted_df.write.partitionBy(_PARTITION).parquet(root.location)
        added = []
        for subfolder in files.list_folders(self.spark, root.location):
            folder = f"data/{root.name}/{subfolder}"
            self._written[folder] = (root, subfolder)
            name = unquote(subfolder.removeprefix(f"{_PARTITION}="))
            added.append(
                (
                    name if piece is None else name.rpartition(_PIECE_SEPARATOR)[0],
                    folder,
                )
            )
        return StagedWrite(df.schema, added, replaced)

    def _version_file(self, number: int) -> str:
        return f"{self.location}/versions/{number:010d}.json"

    def _load(self, number: int) -> Version:
        if number == 0:
            return Version()
        return Version(
            **json.loads(files.read_text(self.spark, self._version_file(number)))
        )

    def _commit(self, snapshot: Version) -> None:
        folder, name = self._version_file(snapshot.number).rsplit("/", 1)
        files.create_text_file(self.spark, folder, name, json.dumps(asdict(snapshot)))
        self._latest = snapshot
