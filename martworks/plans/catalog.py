"""Queries that maintain the data catalog and report on its entries and ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns
from martworks.functions.text import list_length
from martworks.jobs.artifacts import ArtifactStore
from martworks.jobs.catalog import Catalog
from martworks.operators.catalog import crawls, ingestion, model_docs
from martworks.sources.tables import read_table, read_tables
from martworks.storage.scratch import scratch_location

FIRST_REFRESH = "crawled_at < TIMESTAMP_NTZ '2024-03-06 00:00:00'"


def _create_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    entries = read_table(spark, data_dir, "catalog_entries")
    return Catalog(spark, scratch_location(spark, "catalog"), entries)


def _read_entries_and_nodes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "catalog_entries", "manifest_nodes")


def catalog_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest crawls into the catalog and return each entry with its merge action."""
    catalog = _create_catalog(spark, data_dir)
    catalog.sync(read_table(spark, data_dir, "catalog_crawls"))
    count_cols = alias_columns(
        column_count=list_length("column_list"), tag_count=list_length("tags")
    )
    return catalog.entries().select(
        "service", "fqn", "kind", "description", *count_cols, "deleted", "action"
    )


def catalog_model_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import model descriptions, tags and lineage, and return the resulting entries."""
    catalog = _create_catalog(spark, data_dir)
    catalog.import_models(read_table(spark, data_dir, "manifest_nodes"))
    tags = F.array_join("tags", ",").alias("tags")
    return catalog.entries().select(
        "fqn", "deleted", "description", tags, "matched_nodes"
    )


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog, refresh it with two successive crawl batches, and return its overview."""
    location = scratch_location(spark, "catalog")
    entries, listings, nodes, uploads = read_tables(
        spark,
        data_dir,
        "catalog_entries",
        "catalog_crawls",
        "manifest_nodes",
        "run_shards",
    )
    Catalog(spark, location).load(entries)
    for crawl_filter in (FIRST_REFRESH, f"NOT {FIRST_REFRESH}"):
        Catalog(spark, location).refresh(listings.filter(crawl_filter), nodes, uploads)
    return Catalog(spark, location).overview()


def catalog_artifact_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and import project artifacts, and return the nodes linked to each entry."""
    artifact_root = scratch_location(spark, "artifacts")
    location = scratch_location(spark, "catalog")
    inputs = read_tables(
        spark, data_dir, "run_shards", "manifest_nodes", "catalog_crawls"
    )
    ArtifactStore(spark, artifact_root).publish(*inputs)
    Catalog(spark, location).load(read_table(spark, data_dir, "catalog_entries"))
    Catalog(spark, location).import_artifacts(artifact_root)
    return Catalog(spark, location).node_links().drop("service")


def catalog_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the catalog's inverted index and return its postings."""
    catalog = _create_catalog(spark, data_dir)
    catalog.rebuild_search_index()
    return catalog.search_index().drop("service")


def catalog_search(
    spark: SparkSession, data_dir: str, words: str = "price date"
) -> DataFrame:
    """Index the catalog and return entries matching all search terms, with a relevance score."""
    catalog = _create_catalog(spark, data_dir)
    catalog.rebuild_search_index()
    return catalog.search(words).drop("service")


def catalog_column_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description of each cataloged column, preferring the model's if it has one."""
    return model_docs.column_docs(*_read_entries_and_nodes(spark, data_dir)).drop(
        "service"
    )


def catalog_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct lineage edges between cataloged relations."""
    edges = model_docs.lineage_edges(*_read_entries_and_nodes(spark, data_dir))
    return edges.select(
        "upstream_fqn", "downstream_fqn", "model_count", "crosses_service"
    )


def catalog_doc_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documentation coverage per service and the gaps a model import would fill."""
    return model_docs.doc_coverage(*_read_entries_and_nodes(spark, data_dir))


def catalog_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relation's data tests with their latest status and failed run count."""
    uploads, nodes = read_tables(spark, data_dir, "run_shards", "manifest_nodes")
    return model_docs.data_test_outcomes(uploads, nodes)


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every crawled version of each relation with its validity interval (SCD Type 2)."""
    return crawls.relation_history(read_table(spark, data_dir, "catalog_crawls"))


def catalog_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added columns, dropped columns and type changes between consecutive crawls."""
    return crawls.detect_schema_drift(read_table(spark, data_dir, "catalog_crawls"))


def ingestion_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and wait time a polling run would see for each triggered ingestion."""
    return ingestion.polled_outcomes(read_table(spark, data_dir, "ingestion_events"))


def ingestion_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each ingestion as of ten minutes after its trigger."""
    return ingestion.latest_statuses(read_table(spark, data_dir, "ingestion_events"))


def ingestion_schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule intervals that an ingestion missed or did not complete successfully."""
    return ingestion.find_schedule_gaps(read_table(spark, data_dir, "ingestion_events"))
