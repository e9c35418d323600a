"""Idempotent storage provisioning through the API or a directory of SQL scripts."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from martworks.jobs.sql_scripts import run_scripts
from martworks.sources.tables import read_table, table_location
from martworks.storage import files
from martworks.storage.metastore import Schema

LINE_STATUS_SCRIPTS = resources.files("martworks.plans") / "line_status_scripts"
LOGGER_ACTIVITY_COLUMNS = "id BIGINT, name STRING, created_at TIMESTAMP_NTZ"
IN_FIRST_LOAD = "received_at < TIMESTAMP_NTZ '2024-03-01 00:00:00'"


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw line items with their declared schema, failing on a missing column."""
    return read_table(spark, data_dir, "src_lineitem")


def storage_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a typed logger activity table in two batches, running the setup DDL before each."""
    events = read_table(spark, data_dir, "log_events")
    schema = Schema.scratch(spark, "activity")
    for batch in (events.filter(IN_FIRST_LOAD), events.filter(f"NOT {IN_FIRST_LOAD}")):
        schema.create()
        schema.create_table("loggers", LOGGER_ACTIVITY_COLUMNS)
        schema.append(
            "loggers", batch.selectExpr("event_id id", "logger name", "ts created_at")
        )
    return schema.read("loggers")


def sql_script_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bundled SQL scripts, which load the line items and aggregate them by status."""
    schema = Schema.scratch(spark, "line_status")
    parameters = {
        "schema": schema.name,
        "schema_location": schema.location,
        "source_location": files.qualify_path(
            spark, table_location(data_dir, "src_lineitem")
        ),
    }
    with resources.as_file(LINE_STATUS_SCRIPTS) as script_dir:
        return run_scripts(spark, f"file:{script_dir}", parameters, restarts=1)
