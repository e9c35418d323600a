"""Helpers for running this package's Python code on executors, using Arrow for data transfer."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import martworks
from martworks.storage import files
from martworks.storage.scratch import get_checkpoint_dir

# Limits on the data a task materializes as Python objects at once, unless a single row is larger.
SLICE_ROWS = 2048
SLICE_BYTES = 4 * 1024**2
# Lower than Spark's 64 MB default, because several copies of each batch are held off-heap.
BATCH_BYTES = 2 * 1024**2
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors that don't have it installed."""
    package = Path(martworks.__file__).parent
    if spark.sparkContext in _contexts_with_package or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    # Store the archive outside the scratch folders, since executors added later also fetch it.
    folder = files.ManagedFolder(spark, get_checkpoint_dir(spark), "code")
    files.create_file(
        spark, folder.location, f"{folder.name}.zip", zip_buffer.getvalue()
    )
    spark.sparkContext.addPyFile(
        files.qualify_path(spark, f"{folder.location}/{folder.name}.zip")
    )
    _contexts_with_package.add(spark.sparkContext)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and set the Arrow batch size limit, unless one is already configured."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `transform` to each partition, passing its rows in order as an iterator of tuples."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_rows(transform(_batches_to_tuples(batches))):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(map_partition, spark_schema)


def map_values(
    func: Callable[[Any], Any], column: Column | str, result_type: str
) -> Column:
    """Apply `func` to each value of a column, including nulls."""
    _prepare_session(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in batch], arrow_type)

    return F.arrow_udf(map_batch, spark_type)(column)


def _release_unused_memory() -> None:
    """Return unused memory to the OS, so reused workers don't retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _batches_to_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        step = min(SLICE_ROWS, 1 + batch.num_rows * SLICE_BYTES // (batch.nbytes + 1))
        for start in range(0, batch.num_rows, step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def _chunk_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, estimated_bytes = [], 0
    for row in rows:
        chunk.append(row)
        estimated_bytes += sum(
            [len(value) for value in row if isinstance(value, (str, bytes))]
        )
        if len(chunk) == SLICE_ROWS or estimated_bytes >= SLICE_BYTES:
            yield chunk
            chunk, estimated_bytes = [], 0
    if chunk:
        yield chunk
