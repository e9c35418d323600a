"""Readers for a data directory, where table `t` is the Parquet file or directory `t.parquet`.

Pass `catalog:<schema>` instead of a directory to read from a schema in any configured catalog.
Catalog tables can use any format that Spark supports and are cast to the declared types.
"""

from collections.abc import Iterable, Mapping
from functools import lru_cache
from typing import Any

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martworks.sources.schemas import SCHEMAS
from martworks.storage import files

CATALOG_PREFIX = "catalog:"
MICRO_BATCH_BYTES = 64 * 1024**3


class MissingColumnsError(ValueError):
    """Raised when a stored table is missing columns from its declared schema."""


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def catalog_table_name(data_dir: str, name: str) -> str | None:
    """Return the qualified catalog table name, or None if `data_dir` is a directory."""
    in_catalog = str(data_dir).startswith(CATALOG_PREFIX)
    return f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}" if in_catalog else None


def build_cast_exprs(schema: StructType) -> list[str]:
    """Build select expressions that cast each column in `schema` to its declared type."""
    return [
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    ]


def get_validated_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """Return the declared schema after validating that the stored table has all its columns.

    Without this check, Spark would silently read columns missing from Parquet files as nulls.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    if source := catalog_table_name(data_dir, name):
        stored_columns = spark.table(source).columns
    else:
        source = table_location(data_dir, name)
        stored_columns = _read_stored_columns(
            spark, source, files.get_modification_time(spark, source)
        )
    missing = [
        column
        for column in schema.names
        if column not in map(str.lower, stored_columns)
    ]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the declared columns {', '.join(missing)}"
        )
    return schema


@lru_cache(maxsize=256)
def _read_stored_columns(
    spark: SparkSession, location: str, _modified_at: int
) -> tuple[str, ...]:
    """Return column names, cached until the table changes since footer reads run a Spark job."""
    return tuple(spark.read.parquet(location).columns)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    schema = get_validated_schema(spark, data_dir, name)
    if table := catalog_table_name(data_dir, name):
        return spark.table(table).selectExpr(*build_cast_exprs(schema))
    return spark.read.schema(schema).parquet(table_location(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Stream a raw table as files arrive, processing any backlog in size-limited micro-batches."""
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    if table := catalog_table_name(data_dir, name):
        return reader.table(table).selectExpr(
            *build_cast_exprs(get_validated_schema(spark, data_dir, name))
        )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.schema(SCHEMAS[name]).parquet(table_location(data_dir, f"{{{name}}}"))


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side records; missing fields are null.

    Records are sent to the JVM through Arrow, so reading the DataFrame starts no Python workers.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pyarrow.Table.from_pylist(
        list(records), schema=to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema)
