"""Lineage queries over the cross-project model dependency graph."""

from pyspark.sql import DataFrame, SparkSession

from martworks.operators.lineage import models
from martworks.sources.tables import read_table, read_tables


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all direct and transitive dependencies with their shortest-path distance."""
    return models.build_model_lineage(read_table(spark, data_dir, "manifest_nodes"))


def model_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's topological build level, flagging nodes in or blocked by a cycle."""
    return models.build_order(read_table(spark, data_dir, "manifest_nodes"))


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components, which can be scheduled or migrated independently."""
    return models.components(read_table(spark, data_dir, "manifest_nodes"))


def lineage_tag_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and inherited tags of each source and model, with their origin node."""
    return models.inherited_tags(read_table(spark, data_dir, "manifest_nodes"))


def run_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all nodes downstream of a model that failed in its project's latest run."""
    uploads, nodes = read_tables(spark, data_dir, "run_shards", "manifest_nodes")
    return models.failure_impact(models.find_failed_models(uploads, nodes), nodes)


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's total execution time and critical path duration."""
    nodes = read_table(spark, data_dir, "manifest_nodes")
    return models.compute_critical_paths(
        read_table(spark, data_dir, "run_shards"), nodes
    )
