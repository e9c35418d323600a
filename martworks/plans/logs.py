"""Queries for log ingestion, retention, search and analysis."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.columns import union_all
from martworks.jobs.log_indexes import LogIndexes
from martworks.jobs.log_templates import TemplateStore
from martworks.operators.logs import monitoring, patterns, search
from martworks.operators.logs.events import deduplicate_events, flatten_events
from martworks.sources.tables import read_table, stream_table
from martworks.storage.scratch import checkpointed, scratch_location
from martworks.streaming.logs import IndexSink, JsonLineSink, LogAggregator

SAMPLE_REQUESTS = (("logs-*", 1), ("logs-2024.03.*", 100))
INSPECTED_PATTERNS = ("logs-*", "logs-2024.03.06", "logs-2023.*")
BASELINE_LOAD = "received_at < TIMESTAMP_NTZ '2024-03-05 00:00:00'"
SEARCH_WORDS = ("connection", "timeout")
RETENTION = timedelta(days=7)
RETENTION_AS_OF = date(2024, 3, 7)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_events")


def log_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream task pod and service logs to the index and JSON sinks, and return the indexed rows."""
    streams = [
        stream_table(spark, data_dir, "log_events").filter(
            f"kubernetes.task_id {null_check}"
        )
        for null_check in ("IS NOT NULL", "IS NULL")
    ]
    aggregator = LogAggregator(spark, scratch_location(spark, "log_sinks"))
    aggregator.catch_up(streams)
    return flatten_events(aggregator.index_sink.read())


def log_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events to a JSON Lines sink and return each raw line with its parsed fields."""
    sink = JsonLineSink(spark, scratch_location(spark, "log_lines"))
    sink.start(stream_table(spark, data_dir, "log_events")).awaitTermination()
    lines = sink.read()
    return lines.select(
        *lines.drop("kubernetes", "json_line").columns, "kubernetes.*", "json_line"
    )


def log_retention(
    spark: SparkSession, data_dir: str, as_of: date = RETENTION_AS_OF
) -> DataFrame:
    """Write events to daily indexes, drop expired indexes, and count rows before and after."""
    indexes = LogIndexes(spark, scratch_location(spark, "log_indexes"))
    indexes.append(_events(spark, data_dir))
    return indexes.expire_with_report(as_of, RETENTION)


def log_store_inspect(
    spark: SparkSession, data_dir: str, wildcards: Collection[str] = INSPECTED_PATTERNS
) -> DataFrame:
    """Stream events to daily indexes, then count and sample each index matching a wildcard."""
    location = scratch_location(spark, "log_indexes")
    IndexSink(spark, location).catch_up(stream_table(spark, data_dir, "log_events"))
    indexes = IndexSink(spark, location).indexes
    return union_all(indexes.inspect(wildcard) for wildcard in wildcards)


def log_index_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append events in hourly batches, compact each index, and report stats before and after."""
    indexes = LogIndexes(spark, scratch_location(spark, "log_indexes"))
    indexes.append_by_hour(_events(spark, data_dir))
    return indexes.merge_with_report()


def log_index_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct events, late arrivals and null timestamps per daily index."""
    return search.compute_index_stats(_events(spark, data_dir))


def log_sample(
    spark: SparkSession,
    data_dir: str,
    requests: Collection[tuple[str, int]] = SAMPLE_REQUESTS,
) -> DataFrame:
    """Return the earliest events in the matching indexes for each (wildcard, limit) request."""
    events = _events(spark, data_dir)
    return union_all(
        search.sample(events, pattern, limit) for pattern, limit in requests
    )


def log_search(
    spark: SparkSession, data_dir: str, words: Collection[str] = SEARCH_WORDS
) -> DataFrame:
    """Return events whose message contains all of the given words."""
    return search.search(_events(spark, data_dir), words)


def log_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message pattern frequencies per container, with numbers and IDs masked."""
    return patterns.summarize_message_patterns(_events(spark, data_dir))


def log_pattern_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a learned template to each event, flagging templates not in the baseline load."""
    location = scratch_location(spark, "log_templates")
    with checkpointed(deduplicate_events(_events(spark, data_dir))) as events:
        baseline = TemplateStore(spark, location).assign(
            events.filter(BASELINE_LOAD), 0
        )
        latest = TemplateStore(spark, location).assign(
            events.filter(f"NOT {BASELINE_LOAD}"), 1
        )
    return baseline.withColumn("is_new", F.lit(False)).union(latest)


def log_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than six hours between a pod's consecutive events."""
    return monitoring.find_inactivity_gaps(_events(spark, data_dir))


def log_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a pod's error count spiked above its rolling baseline."""
    return monitoring.detect_error_spikes(_events(spark, data_dir))


def log_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag quantiles per container and day."""
    return monitoring.compute_lag_quantiles(_events(spark, data_dir))


def log_noisy_pods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pods that each produce at least 1% of the log volume."""
    return monitoring.find_noisy_pods(_events(spark, data_dir))


def failed_task_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed task with the first error in its logs."""
    uploads = read_table(spark, data_dir, "run_shards")
    return monitoring.summarize_failed_task_logs(uploads, _events(spark, data_dir))
