"""Quarantine rows that fail validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.storage.versioned import VersionedTable


class Quarantine:
    """Validated rows, partitioned into accepted (`reason_column` is null) and quarantined.

    Both partitions are written by one job and published atomically, so each row is in exactly one.
    """

    def __init__(self, spark: SparkSession, location: str, reason_column: str):
        self._reason = reason_column
        status = F.when(F.isnull(reason_column), "accepted").otherwise("quarantined")
        self._table = VersionedTable(spark, location, partition_by=status)

    def add(self, validated_df: DataFrame, batch: int | None = None) -> None:
        self._table.append(validated_df, batch)

    def accepted(self) -> DataFrame:
        return self._table.read(["accepted"]).drop(self._reason)

    def quarantined(self) -> DataFrame:
        return self._table.read(["quarantined"])
