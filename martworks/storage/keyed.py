"""Primary-key tables whose write cost is roughly proportional to the size of the change."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from martworks.functions.columns import union_all
from martworks.operators.skew import skew_aware_join
from martworks.storage.versioned import VersionedTable

# Limits on the number of ranges and IN-list values in a key pushdown filter.
MAX_FILTER_RANGES = 32
MAX_FILTER_VALUES = 256


def build_key_pushdown_filter(df: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown predicate that covers all non-null values of `key` in `df`.

    Integer keys use multiple ranges so that a single outlier does not defeat data skipping.
    """
    if not isinstance(df.schema[key].dataType, IntegralType):
        values = df.select(key).distinct().take(MAX_FILTER_VALUES + 1)
        if len(values) <= MAX_FILTER_VALUES:
            return F.col(key).isin([value for (value,) in values])
        return F.col(key).between(*df.agg(F.min(key), F.max(key)).first())
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.shiftright(key, ((max_key - min_key) // MAX_FILTER_RANGES).bit_length())
    ranges = df.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return reduce(or_, (F.col(key).between(low, high) for _, low, high in ranges))


class KeyedTable:
    """A merge-on-read table that appends changes in files sorted by `keys`.

    Reads return the latest row per key by `sequence_by`, with ties going to the last write. Small
    appends are compacted periodically; large files only once newer data reaches a comparable size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        sequence_by: Sequence[str] = (),
    ):
        self._keys = list(keys)
        self._age = [*sequence_by, "_written"]
        changelog_schema = f"{schema}, _written BIGINT, _removed BOOLEAN"
        self.changes = VersionedTable(spark, location, changelog_schema, sort_by=keys)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Atomically upsert `df` and delete the keys in `removed`; each key may appear only once."""
        if self.changes.has_batch(batch_id):
            return
        changes = df.withColumn("_removed", F.lit(False))
        if removed is not None:
            tombstones = removed.select(
                *self._keys, *self._age[:-1], F.lit(True).alias("_removed")
            )
            changes = union_all([changes, tombstones])
        self.changes.compact(combine=self._newest)
        write_version = F.lit(self.changes.version().number)
        self.changes.append(changes.withColumn("_written", write_version), batch_id)

    def remove(self, removed: DataFrame) -> None:
        """Delete keys with tombstones, or rewrite the table if they are at least 25% of its rows."""
        stored_df = self.changes.read()
        join_keys = [*self._keys, *self._age[:-1]]
        if 4 * removed.count() < stored_df.count():
            self.upsert(stored_df.limit(0), removed=removed)
        else:
            self.changes.rewrite(
                lambda df: self._current(df).join(removed, join_keys, "left_anti"),
                self.changes.version().folders_of(),
            )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return all current rows, or those matching `keys_df`, whose columns are a key prefix.

        Key filters are pushed down to the files for data skipping.
        """
        df = self.changes.read()
        if keys_df is not None and self.changes.partitions():
            for key in keys_df.columns:
                df = df.filter(build_key_pushdown_filter(keys_df, key))
            df = skew_aware_join(df, keys_df, keys_df.columns, "left_semi").select(
                *df.columns
            )
        return self._current(df).drop("_written", "_removed")

    def last_upserted(self) -> DataFrame:
        """Return the rows inserted or updated by the latest `upsert`."""
        changes = self.changes.read().filter(
            F.col("_written") == self.changes.version().number - 1
        )
        return changes.filter("NOT _removed").drop("_written", "_removed")

    def _current(self, df: DataFrame) -> DataFrame:
        has_history = len(self.changes.version().folders_of()) > 1
        return (self._newest(df) if has_history else df).filter("NOT _removed")

    def _newest(self, df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self._keys).orderBy(*map(F.desc, self._age))
        ranked_df = df.withColumn("_rank", F.row_number().over(newest_first))
        return ranked_df.filter("_rank = 1").drop("_rank")
