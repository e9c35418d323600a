"""Streaming sinks, deduplication and error monitoring for log events."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martworks.functions.columns import alias_columns, union_all
from martworks.functions.measures import safe_divide
from martworks.functions.times import utc_now
from martworks.jobs.log_indexes import LogIndexes
from martworks.operators.logs import monitoring
from martworks.operators.logs.events import (
    deduplicate_events,
    from_json_lines,
    log_index,
    to_json_lines,
)
from martworks.storage.keyed import KeyedTable, build_key_pushdown_filter
from martworks.storage.ledger import KeyLedger
from martworks.storage.scratch import cached, checkpointed
from martworks.storage.versioned import VersionedTable
from martworks.streaming.base import StreamingJob, with_trigger


class JsonLineSink:
    """Writes events as JSON lines using Spark's exactly-once file sink."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        writer = to_json_lines(events).writeStream.format("text")
        writer = writer.option("checkpointLocation", f"{self.location}/checkpoint")
        return with_trigger(writer, interval).start(f"{self.location}/lines")

    def read(self) -> DataFrame:
        """Return the parsed events, each with its raw `json_line`."""
        return from_json_lines(self.spark.read.text(f"{self.location}/lines"))


class IndexSink(StreamingJob):
    """Appends every event, including duplicates, to its daily index.

    The sink compacts an index once it has accumulated too many appends. If `retention` is set, it
    also expires old indexes, so no separate maintenance writer is needed.
    """

    def __init__(
        self, spark: SparkSession, location: str, retention: timedelta | None = None
    ):
        self._retention = retention
        self.indexes = LogIndexes(spark, f"{location}/indexes")
        super().__init__(spark, location, self.indexes)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.indexes.append(batch_df, batch_id)

    def tidy(self) -> None:
        if self._retention is not None:
            self.indexes.expire(utc_now().date(), self._retention)
        self.indexes.compact()
        super().tidy()

    def read(self) -> DataFrame:
        return self.indexes.read()


class DeduplicatingIndexSink(IndexSink):
    """Indexes deduplicated events, keeping the earliest received record for each event ID.

    The indexes serve as the deduplication state, so duplicates may arrive any time apart. New
    events are appended. An index is rewritten only when one of its events is superseded by an
    out-of-order duplicate with an earlier `received_at`.
    """

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.indexes.has_batch(batch_id):
            return
        deduplicated_df = deduplicate_events(batch_df)
        if not self.indexes.partitions():
            self.indexes.replace_partitions(deduplicated_df, [], batch_id)
            return

        # Checkpointing gives Spark the batch's size. If it is small, Spark broadcasts its IDs and
        # filters the existing events without a shuffle.
        with checkpointed(deduplicated_df) as incoming_df:
            self._admit(incoming_df, batch_id)

    def _admit(self, incoming_df: DataFrame, batch_id: int) -> None:
        existing_df = (
            self.indexes.read()
            .filter(build_key_pushdown_filter(incoming_df, "event_id"))
            .join(incoming_df.select("event_id"), "event_id", "left_semi")
            .select(
                "event_id",
                *alias_columns(stored_at=F.col("received_at"), stored_in=log_index()),
            )
        )
        joined_df = incoming_df.join(existing_df, "event_id", "left")
        with cached(
            joined_df.filter("stored_at IS NULL OR received_at < stored_at")
        ) as upserts_df:
            stale_indexes_df = upserts_df.select("stored_in").dropna().distinct()
            stale_indexes = [name for (name,) in stale_indexes_df.collect()]
            retained_df = self.indexes.read(stale_indexes).join(
                upserts_df, "event_id", "left_anti"
            )
            merged_df = retained_df.unionByName(upserts_df.select(*incoming_df.columns))
            self.indexes.replace_partitions(merged_df, stale_indexes, batch_id)


class LogAggregator:
    """Unions the producer streams and writes every event to the JSON lines and daily index sinks.

    Each sink has its own checkpoint, so a slow or unavailable sink doesn't block the other.
    """

    def __init__(
        self, spark: SparkSession, location: str, retention: timedelta | None = None
    ):
        self.json_sink = JsonLineSink(spark, f"{location}/json")
        self.index_sink = IndexSink(spark, f"{location}/index", retention)

    def start(
        self, producers: Iterable[DataFrame], interval: str | None = None
    ) -> list[StreamingQuery]:
        events = union_all(producers)
        return [
            sink.start(events, interval) for sink in (self.json_sink, self.index_sink)
        ]

    def catch_up(self, producers: Iterable[DataFrame]) -> None:
        """Process all events available since the last checkpoint. Stop both sinks if one fails."""
        queries = self.start(producers)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class StreamingErrorRates(StreamingJob):
    """Tracks log volume and error rate per container in sliding one-hour windows.

    Each micro-batch's counts are merged into the stored windows of the affected days. Without a
    watermark, Spark's state store would just hold a second copy of that table indefinitely.
    """

    WINDOWS = """
        window_start TIMESTAMP_NTZ, container_name STRING, row_count BIGINT, error_count BIGINT
    """

    def __init__(self, spark: SparkSession, location: str):
        start_day = F.col("window_start").cast("date")
        self._windows = VersionedTable(
            spark, f"{location}/windows", self.WINDOWS, start_day
        )
        super().__init__(spark, location, self._windows)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("ts", "received_at", "severity", "kubernetes")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = monitoring.count_errors_by_window(batch_df)
        self._windows.merge(counts_df, monitoring.add_window_counts, batch_id)

    def read(self) -> DataFrame:
        return self._windows.read().withColumn(
            "error_rate", safe_divide("error_count", "row_count")
        )


class StreamingErrorBursts(StreamingJob):
    """Sessionizes each pod's errors into bursts separated by an inactivity gap.

    Spark's session windows need a watermark to emit results, so they would drop late errors.
    Instead, new errors are merged with the stored bursts, which they may extend or bridge. Bursts
    below the reporting threshold are stored as well. Only changed bursts are rewritten.
    """

    ERRORS = "pod_name STRING, ts TIMESTAMP_NTZ, event_id BIGINT"
    BURST = ["pod_name", "burst_start"]
    BURSTS = """
        pod_name STRING, burst_start TIMESTAMP_NTZ, burst_end TIMESTAMP_NTZ, error_count BIGINT
    """

    def __init__(self, spark: SparkSession, location: str, min_errors: int = 3):
        self._min_errors = min_errors
        self._seen = KeyLedger(spark, f"{location}/seen", self.ERRORS, "event_id")
        self._bursts = KeyedTable(spark, f"{location}/bursts", self.BURSTS, self.BURST)
        super().__init__(spark, location, self._bursts.changes)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return monitoring.select_pod_errors(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_errors = self._seen.admit(batch_df.distinct(), batch_id)
        cutoff = new_errors.select(
            F.min("ts") - F.lit(monitoring.BURST_SESSION_GAP)
        ).scalar()
        existing_df = self._bursts.read(new_errors.select("pod_name")).filter(
            F.col("burst_end") >= cutoff
        )
        merged_df = monitoring.merge_bursts(
            existing_df.unionByName(monitoring.aggregate_partial_bursts(new_errors))
        )
        deletes_df = existing_df.join(merged_df, self.BURST, "left_anti")
        self._bursts.upsert(
            merged_df.join(existing_df, merged_df.columns, "left_anti"),
            batch_id,
            deletes_df,
        )

    def read(self) -> DataFrame:
        return self._bursts.read().filter(F.col("error_count") >= self._min_errors)
