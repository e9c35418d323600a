"""Store, merge and report on the result files of model runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.jobs.artifacts import ArtifactStore
from martworks.jobs.quarantine import Quarantine
from martworks.jobs.run_records import RunResultStore, ShardStore
from martworks.operators.runs import artifacts, documents, reports
from martworks.operators.runs.shards import (
    SHARD_KEY,
    get_latest_runs,
    object_key,
    with_upload_errors,
)
from martworks.operators.skew import first_per_key
from martworks.sources.tables import read_table, read_tables
from martworks.storage.scratch import materialize, scratch_location


def _list_shards(shards: DataFrame) -> DataFrame:
    return shards.select(
        *SHARD_KEY, object_key().alias("object_key"), "upload_id", "body"
    )


def run_shards_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each task's first upload, upsert its retries, and list the resulting shards."""
    uploads = read_table(spark, data_dir, "run_shards")
    first_upload_ids = uploads.groupBy(*SHARD_KEY).agg(
        F.min("upload_id").alias("upload_id")
    )
    store = ShardStore(spark, scratch_location(spark, "shards"))
    store.put(first_per_key(uploads, SHARD_KEY, "upload_id"))
    store.put(uploads.join(first_upload_ids, "upload_id", "left_anti"))
    return _list_shards(store.read())


def run_shards_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all uploads and read back the shards of each project's latest run."""
    uploads = read_table(spark, data_dir, "run_shards")
    store = ShardStore(spark, scratch_location(spark, "shards"))
    store.put(uploads)
    return _list_shards(store.read(materialize(get_latest_runs(uploads))))


def run_results_finalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a merged document per valid, successful run, delete its shards, and report on all runs."""
    shard_store = ShardStore(spark, scratch_location(spark, "shards"))
    result_store = RunResultStore(spark, scratch_location(spark, "run_results"))
    shard_store.put(read_table(spark, data_dir, "run_shards"))
    result_store.finalize(shard_store)
    return documents.build_finalization_report(result_store.parts(), shard_store.read())


def run_artifacts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each project's three artifacts and report their record counts."""
    store = ArtifactStore(spark, scratch_location(spark, "artifacts"))
    nodes, crawls = read_tables(spark, data_dir, "manifest_nodes", "catalog_crawls")
    store.publish(read_table(spark, data_dir, "run_shards"), nodes, crawls)
    return artifacts.build_artifact_report(store.read())


def run_shards_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate uploads and return the quarantined ones with their rejection reasons."""
    quarantine = Quarantine(spark, scratch_location(spark, "checked_uploads"), "reason")
    quarantine.add(with_upload_errors(read_table(spark, data_dir, "run_shards")))
    return quarantine.quarantined().select("upload_id", *SHARD_KEY, "reason")


def run_results_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the results of all runs into one table, numbered within each run."""
    return reports.merge_results(read_table(spark, data_dir, "run_shards"))


def run_results_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's shard and result counts, execution time and invocation metadata."""
    return reports.summarize_runs(read_table(spark, data_dir, "run_shards"))


def model_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each model and test in every run of its project."""
    nodes = read_table(spark, data_dir, "manifest_nodes")
    return reports.get_node_statuses(read_table(spark, data_dir, "run_shards"), nodes)


def task_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each task was retried and how often it recovered from a failure."""
    return reports.summarize_task_retries(read_table(spark, data_dir, "run_shards"))


def model_runtime_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model builds that took more than twice the rolling median of previous builds."""
    return reports.detect_runtime_regressions(read_table(spark, data_dir, "run_shards"))


def model_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each model as fresh, stale (older than its inputs) or never built."""
    nodes = read_table(spark, data_dir, "manifest_nodes")
    return reports.classify_model_staleness(
        read_table(spark, data_dir, "run_shards"), nodes
    )
