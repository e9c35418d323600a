"""Cross-batch key deduplication for exact incremental distinct counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.storage.keyed import build_key_pushdown_filter
from martworks.storage.scratch import Checkpoint
from martworks.storage.versioned import VersionedTable


class KeyLedger:
    """An append-only set of keys, stored as a table so that it is not limited by memory.

    Files are sorted by the key column `sort_by`, so each batch scans only the key ranges that
    overlap its own.
    """

    def __init__(self, spark: SparkSession, location: str, keys: str, sort_by: str):
        self._sort_by = sort_by
        self._table = VersionedTable(
            spark, location, f"{keys}, batch BIGINT", sort_by=[sort_by]
        )

    def admit(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Record distinct, non-null keys and return those not seen in an earlier batch.

        Idempotent: replaying a batch, for example after a crash, returns the same result.
        """
        if not self._table.has_batch(batch_id):
            self._record(keys, batch_id)
        return self._table.read().filter(F.col("batch") == batch_id).drop("batch")

    def _record(self, keys: DataFrame, batch_id: int) -> None:
        batch_keys = keys.withColumn("batch", F.lit(batch_id))
        if not self._table.partitions():
            self._table.append(batch_keys, batch_id)
            return
        self._table.compact()
        self._table.discard_superseded()
        # Checkpoint the batch to get accurate size statistics. Spark can then broadcast a small
        # batch and filter the ledger without shuffling it.
        checkpoint = Checkpoint(batch_keys)
        seen_keys = self._table.read().filter(
            build_key_pushdown_filter(checkpoint.rows, self._sort_by)
        )
        duplicates = seen_keys.join(checkpoint.rows, keys.columns, "left_semi")
        self._table.append(
            checkpoint.rows.join(duplicates, keys.columns, "left_anti"), batch_id
        )
        checkpoint.release()


class DistinctCounter:
    """Exact distinct counts per group that are additive across batches.

    `counts` maps each output name to the column it counts. Groups and values must be integers.
    The ledger is sorted and pruned by group if `many_groups` is set, and by value otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        group: str,
        counts: Mapping[str, str],
        many_groups: bool = False,
    ):
        self._group = group
        self._counts = counts
        key_schema = f"{group} BIGINT, counted INT, value BIGINT"
        self._ledger = KeyLedger(
            spark, location, key_schema, group if many_groups else "value"
        )

    def count_new(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Count the distinct values in `df` that each group has not seen in an earlier batch."""
        exploded = F.posexplode(F.array(*self._counts.values())).alias(
            "counted", "value"
        )
        distinct_values = df.select(self._group, exploded).dropna().distinct()
        new_values = self._ledger.admit(distinct_values, batch_id)
        return new_values.groupBy(self._group).agg(
            *(
                F.count_if(F.col("counted") == i).alias(name)
                for i, name in enumerate(self._counts)
            )
        )
