"""Run each streaming job until it has processed all available data in its source table."""

from pyspark.sql import DataFrame, SparkSession

from martworks.operators.logs.events import flatten_events
from martworks.operators.warehouse.models import (
    CUSTOMERS,
    LINES,
    NATIONS,
    ORDERS,
    REGIONS,
)
from martworks.plans.inputs import read_staged, stream_staged
from martworks.sources.tables import stream_table
from martworks.storage.scratch import scratch_location
from martworks.streaming.logs import (
    DeduplicatingIndexSink,
    StreamingErrorBursts,
    StreamingErrorRates,
)
from martworks.streaming.marts import (
    StreamingRevenueByRegion,
    StreamingShippingAnalysis,
)
from martworks.streaming.metadata import (
    StreamingCatalog,
    StreamingIngestionOutcomes,
    StreamingRunProgress,
)


def stream_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the regional revenue mart from a stream of order lines."""
    dimensions = read_staged(spark, data_dir, ORDERS, CUSTOMERS, NATIONS, REGIONS)
    job = StreamingRevenueByRegion(scratch_location(spark, "live_revenue"), *dimensions)
    return job.catch_up(stream_staged(spark, data_dir, LINES))


def stream_shipping_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the shipping mart from a stream of order lines."""
    dimensions = read_staged(spark, data_dir, ORDERS, CUSTOMERS, NATIONS, REGIONS)
    job = StreamingShippingAnalysis(
        scratch_location(spark, "live_shipping"), *dimensions
    )
    return job.catch_up(stream_staged(spark, data_dir, LINES))


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the progress of each run from a stream of uploads."""
    job = StreamingRunProgress(spark, scratch_location(spark, "live_runs"))
    return job.catch_up(stream_table(spark, data_dir, "run_shards"))


def stream_catalog_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the catalog from a stream of crawl listings, retaining deleted relations."""
    job = StreamingCatalog(spark, scratch_location(spark, "live_catalog"))
    return job.catch_up(stream_table(spark, data_dir, "catalog_crawls"))


def stream_ingestion_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trigger to its first terminal status in a stream of ingestion events."""
    job = StreamingIngestionOutcomes(spark, scratch_location(spark, "live_ingestions"))
    return job.catch_up(stream_table(spark, data_dir, "ingestion_events"))


def stream_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of log events and write them to daily indexes."""
    job = DeduplicatingIndexSink(spark, scratch_location(spark, "live_indexes"))
    return flatten_events(job.catch_up(stream_table(spark, data_dir, "log_events")))


def stream_log_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log stream volume and error rate per product over one-hour sliding windows."""
    job = StreamingErrorRates(spark, scratch_location(spark, "live_error_rates"))
    return job.catch_up(stream_table(spark, data_dir, "log_events"))


def stream_log_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more errors per pod in a stream of log events."""
    job = StreamingErrorBursts(spark, scratch_location(spark, "live_error_bursts"))
    return job.catch_up(stream_table(spark, data_dir, "log_events"))
