"""Shared streaming job logic: checkpointing, triggers and idempotent micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martworks.storage.versioned import VersionedTable


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger such as '1 minute', or `availableNow` if none is given."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


class StreamingJob(ABC):
    """Base class for jobs that update `tables` from a stream and checkpoint under `location`.

    On restart, Spark replays the last micro-batch with the same batch ID, and tables skip IDs they
    have already committed. No data is lost or duplicated, even if the job stopped between writes
    to two tables. Jobs don't set a watermark, because late rows must never be dropped.
    """

    # Retain superseded files for this many versions, since readers may still be using them.
    keep_versions = 3

    def __init__(self, spark: SparkSession, location: str, *tables: VersionedTable):
        self.spark = spark
        self.location = location
        self._tables = tables

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream. Only filters and projections made here push down to the scan."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one prepared micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last micro-batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the last checkpoint."""
        writer = self.prepare(stream).writeStream.foreachBatch(self._process)
        writer = writer.option("checkpointLocation", f"{self.location}/checkpoint")
        return with_trigger(writer, interval).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data available since the last checkpoint and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def tidy(self) -> None:
        """Clean up superseded data files after each micro-batch."""
        for table in self._tables:
            table.discard_superseded(self.keep_versions)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id)
        self.tidy()
