"""Helpers for building test data and inspecting results."""

import json
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.sources.schemas import SCHEMAS
from martworks.sources.tables import from_records

NOON = datetime(2024, 3, 1, 12)


def table(spark: SparkSession, name: str, *records: dict[str, Any]) -> DataFrame:
    """Create a DataFrame with the named raw table's schema; omitted fields are null."""
    return from_records(spark, records, SCHEMAS[name])


def result(unique_id: str, status: str = "success", **fields: Any) -> dict[str, Any]:
    return {"unique_id": unique_id, "status": status, **fields}


def make_upload(
    upload_id: int, run_id: str, task_id: str, *results: Any, **overrides: Any
) -> dict[str, Any]:
    body = {
        "metadata": {"invocation_id": f"i{upload_id}"},
        "args": {},
        "results": results,
    }
    keys = {
        "upload_id": upload_id,
        "project": "p",
        "run_id": run_id,
        "task_id": task_id,
    }
    return keys | {"uploaded_at": NOON, "body": json.dumps(body)} | overrides


def fail_on_read(df: DataFrame) -> DataFrame:
    """Wrap the DataFrame so that any task that reads a row fails."""
    return df.filter(F.raise_error(F.lit("failure made up for the test")).isNull())


def count_rows_per_file(directory: Path) -> dict[Path, int]:
    """Return the row count of each Parquet file under `directory`."""
    paths = directory.rglob("*.parquet")
    return {path: pyarrow.parquet.read_metadata(path).num_rows for path in paths}


def explain_plan(df: DataFrame) -> str:
    query_execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )
