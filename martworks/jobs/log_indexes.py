"""Log storage with one index per day of event time."""

import math
import re
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns
from martworks.functions.measures import coalesce_zero
from martworks.functions.text import wildcard_regex
from martworks.operators.logs.events import parse_index_date, log_index
from martworks.operators.logs.search import sample_indexes, count_rows_per_index
from martworks.sources.schemas import SCHEMAS
from martworks.sources.tables import from_records
from martworks.storage.scratch import materialize
from martworks.storage.versioned import VersionedTable

TARGET_FILE_BYTES = 128 * 1024**2
_MERGED = "merged"
_FILE_STATS_SCHEMA = (
    "log_index STRING, appends BIGINT, files BIGINT, bytes BIGINT, largest BIGINT"
)


class LogIndexes(VersionedTable):
    """Table of complete log events. Each partition is an index named `logs-YYYY.MM.DD`."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark, location, SCHEMAS["log_events"], log_index(), ["event_id"]
        )

    def matching(self, pattern: str) -> DataFrame:
        """Read events from the indexes matching a `*` wildcard, pruning all other partitions."""
        return self.read(
            [n for n in self.partitions() if re.match(wildcard_regex(pattern), n)]
        )

    def inspect(self, pattern: str, sample_size: int = 1) -> DataFrame:
        """Return the size and earliest events of each index matching a wildcard."""
        samples = sample_indexes(self.matching(pattern), sample_size)
        return samples.select(F.lit(pattern).alias("pattern"), "*")

    def append_by_hour(self, events: DataFrame) -> None:
        """Backfill events in one job, with a separate append for each `received_at` hour."""
        hour = F.concat_ws(
            "T", F.col("received_at").cast("date"), F.hour("received_at")
        )
        self._publish_beside_others(self._draft(events, piece=hour))

    def merge_small_files(self, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Compact files to about `target_bytes` each and return the names of the changed indexes.

        All indexes switch to their compacted files atomically. Only then are the old files written
        by this instance deleted. Concurrently appended rows are preserved.
        """
        old_folders, allocations, total_tasks = [], [], 0
        for name, folders in self.version().folders.items():
            if bytes_by_folder := self._unfit_folders(folders, target_bytes):
                old_folders += bytes_by_folder
                task_count = math.ceil(sum(bytes_by_folder.values()) / target_bytes)
                allocations.append(
                    {"log_index": name, "first_task": total_tasks, "tasks": task_count}
                )
                total_tasks += task_count
        if old_folders:
            plan = from_records(
                self.spark, allocations, "log_index STRING, first_task INT, tasks INT"
            )
            # Distribute blocks of adjacent rows across tasks so frequent values cannot cause skew.
            block_hash = F.expr(
                "hash(_metadata.file_path, _metadata.row_index DIV 64) AS stretch"
            )
            df = self._read_folders(old_folders).select(
                "*", block_hash, log_index().alias("log_index")
            )
            partition_id = F.expr("first_task + pmod(stretch, tasks)")
            repartitioned = df.join(F.broadcast(plan), "log_index").repartitionById(
                total_tasks, partition_id
            )
            self._publish_beside_others(
                self._draft(repartitioned, old_folders, cluster=False, prefix=_MERGED)
            )
            self.discard_superseded()
        return sorted(allocation["log_index"] for allocation in allocations)

    def _unfit_folders(self, folders: list[str], target_bytes: int) -> dict[str, int]:
        """Return total bytes per folder with undersized or oversized files worth rewriting."""
        file_sizes = {folder: self._file_sizes(folder) for folder in folders}
        undersized = [
            f
            for f, sizes in file_sizes.items()
            if 2 * sum(sizes) < len(sizes) * target_bytes
        ]
        oversized = [
            f for f, sizes in file_sizes.items() if max(sizes) > 4 * target_bytes
        ]
        small_sizes = [size for folder in undersized for size in file_sizes[folder]]
        too_few_to_compact = len(small_sizes) <= math.ceil(
            2 * sum(small_sizes) / target_bytes
        )
        if too_few_to_compact or (
            len(undersized) == 1 and undersized[0].startswith(f"data/{_MERGED}")
        ):
            undersized = []
        return {folder: sum(file_sizes[folder]) for folder in undersized + oversized}

    def file_figures(self) -> DataFrame:
        """Return each index's append count, file count, total bytes and largest file size."""
        records = []
        for name, folders in self.version().folders.items():
            sizes = [size for folder in folders for size in self._file_sizes(folder)]
            stats = {"files": len(sizes), "bytes": sum(sizes), "largest": max(sizes)}
            records.append({"log_index": name, "appends": len(folders), **stats})
        return from_records(self.spark, records, _FILE_STATS_SCHEMA)

    def merge_with_report(self, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact small files and report before/after file stats and content metrics per index."""
        before = self.file_figures().selectExpr(
            "log_index",
            "appends AS append_count",
            "files AS files_before",
            "bytes AS bytes_before",
        )
        self.merge_small_files(target_bytes)
        after = self.file_figures().selectExpr(
            "log_index", "files AS files_after", "largest AS largest_file_bytes"
        )
        events_by_index = self.read().groupBy(log_index().alias("log_index"))
        measures = alias_columns(
            row_count=F.count("*"),
            event_count=F.count_distinct("event_id"),
            pod_count=F.count_distinct("kubernetes.pod_name"),
            message_bytes=coalesce_zero(F.sum(F.octet_length("message"))),
        )
        return before.join(after, "log_index").join(
            events_by_index.agg(*measures), "log_index"
        )

    def expire(self, as_of: date, retention: timedelta) -> list[str]:
        """Drop entire indexes older than the retention period and return their names.

        Other indexes are neither read nor rewritten. Files written by this instance are deleted
        immediately; files from earlier runs are listed by `unused_folders`.
        """
        expired = [
            name
            for name in self.partitions()
            if parse_index_date(name) < as_of - retention
        ]
        self.drop_partitions(expired)
        self.discard_superseded()
        return expired

    def expire_with_report(self, as_of: date, retention: timedelta) -> DataFrame:
        """Expire indexes and report each index's stored row count before and after."""
        before = materialize(count_rows_per_index(rows_before=self.read()))
        expired = self.expire(as_of, retention)
        action = F.when(F.col("log_index").isin(expired), "dropped").otherwise("kept")
        return (
            before.join(
                count_rows_per_index(rows_after=self.read()), "log_index", "left"
            )
            .select("log_index", action.alias("action"), "rows_before", "rows_after")
            .fillna(0)
        )
