"""Corpus table access and shared helpers for document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.sources.tables import catalog_table_name, table_location
from martworks.storage.scratch import materialize

# A broadcast hash table with this many ids takes about 100 MB.
MAX_BROADCAST_IDS = 2_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages` or `conversations` table with all of its columns."""
    if table := catalog_table_name(data_dir, name):
        return spark.table(table)
    return spark.read.parquet(table_location(data_dir, name))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def coalesce_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def deduplicate_by_doc_id(
    docs_df: DataFrame, text_hash: Column | None = None
) -> DataFrame:
    """Keep one row per `doc_id`, treating null ids as equal.

    If the texts differ, the row with the smallest text hash is kept, so every step selects the same
    text. Pass a precomputed `text_hash` if the `text` column has been dropped.
    """
    sort_key = F.xxhash64("text") if text_hash is None else text_hash
    is_first = F.row_number().over(Window.partitionBy("doc_id").orderBy(sort_key)) == 1
    flagged_df = docs_df.select(
        F.struct("*").alias("document"), is_first.alias("first")
    )
    return flagged_df.filter("first").select("document.*")


class IdSet:
    """Distinct integer ids from a single-column DataFrame, for filtering by semi or anti join.

    The ids are counted eagerly. A small enough set is broadcast to avoid a shuffle; otherwise the
    rows being filtered are shuffled. Matching is null-safe.
    """

    def __init__(self, ids: DataFrame):
        (self._name,) = ids.columns
        distinct_df = materialize(ids.distinct().toDF("member"))
        self.size = distinct_df.count()
        self._ids = (
            F.broadcast(distinct_df) if self.size <= MAX_BROADCAST_IDS else distinct_df
        )

    def inside(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi") if self.size else df.limit(0)

    def outside(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti") if self.size else df

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self._ids, df[self._name].eqNullSafe(self._ids["member"]), how)


def attach_documents(selected_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Join `selected_df` to `docs_df` on `doc_id`, adding the matching row as a `document` struct.

    Nesting avoids column name collisions. `docs_df` is deduplicated by id, as in
    `deduplicate_by_doc_id`. The texts are shuffled only once.
    """
    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("_key")
    nested_df = docs_df.select(join_key, F.struct("*").alias("document"))
    rank = F.row_number().over(
        Window.partitionBy("_key").orderBy(F.xxhash64("document.text"))
    )
    deduped_df = nested_df.withColumn("_rank", rank).filter("_rank = 1")
    return (
        selected_df.select("*", join_key).join(deduped_df, "_key").drop("_key", "_rank")
    )


def drop_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents in `excluded_df` and deduplicate the rest by `doc_id`, keeping all columns."""
    excluded_df = excluded_df.select("doc_id")
    duplicate_ids_df = (
        docs_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    unique_df = IdSet(excluded_df.union(duplicate_ids_df)).outside(docs_df)
    return unique_df.union(
        deduplicate_by_doc_id(
            IdSet(duplicate_ids_df.subtract(excluded_df)).inside(docs_df)
        )
    )


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash `cols` to a pseudorandom number in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if reused or used inside lambdas."""
    return F.transform(F.array(value), func)[0]
