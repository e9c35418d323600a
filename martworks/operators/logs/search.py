"""Queries over the daily log indexes: counts, samples and keyword search."""

import re
from collections.abc import Collection
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns, union_all
from martworks.functions.text import count_word, wildcard_regex
from martworks.operators.logs.events import (
    INDEX_PREFIX,
    event_time,
    deduplicate_and_filter_events,
    log_index,
)

SAMPLE_COLUMNS = [
    "event_id",
    "ts",
    "received_at",
    "message",
    "kubernetes.pod_name",
    "kubernetes.container_name",
]


def compute_index_stats(events: DataFrame) -> DataFrame:
    """Count documents, distinct events, late arrivals and undated documents per daily index."""
    arrived_late = F.col("received_at").cast("date") > event_time().cast("date")
    return events.groupBy(log_index().alias("log_index")).agg(
        *alias_columns(
            doc_count=F.count("*"),
            event_count=F.count_distinct("event_id"),
            late_docs=F.count_if(arrived_late),
            undated_docs=F.count_if(F.isnull("ts")),
        )
    )


def count_rows_per_index(**stores: DataFrame) -> DataFrame:
    """Count each DataFrame's rows per daily index, in a column named after its keyword argument."""
    tagged = union_all(
        events.select(*alias_columns(log_index=log_index(), store=F.lit(name)))
        for name, events in stores.items()
    )
    return tagged.groupBy("log_index").pivot("store", list(stores)).count().fillna(0)


def _event_sort_order() -> list[Column | str]:
    return [event_time(), "event_id", "received_at"]


def _event_time_filter(condition: str) -> Column:
    """Expand a `{time}` condition for both `ts` and `received_at` to allow predicate pushdown."""
    ts_filter, received_filter = (
        condition.format(time=time_col) for time_col in ("ts", "received_at")
    )
    return F.expr(f"({ts_filter}) OR (ts IS NULL AND {received_filter})")


def _index_pattern_time_filter(pattern: str) -> Column:
    """Build an event time filter from an index pattern's year, month or day prefix, if any."""
    date_match = re.match(
        rf"{INDEX_PREFIX}(\d{{4}})(?:\.(\d\d))?(?:\.(\d\d))?", pattern, re.ASCII
    )
    if not date_match:
        return F.lit(True)
    period_start = f"try_cast('{'-'.join(date_match.groups('01'))}' AS TIMESTAMP_NTZ)"
    period = ("YEAR", "MONTH", "DAY")[date_match.lastindex - 1]
    return _event_time_filter(
        f"{{time}} >= {period_start} AND {{time}} < {period_start} + INTERVAL 1 {period}"
    )


def sample(events: DataFrame, pattern: str, count: int) -> DataFrame:
    """Return the earliest `count` documents across indexes matching a wildcard, numbered by `hit`.

    A first scan reads only timestamps to find a cutoff, which then bounds the scan of messages.
    """
    matching = events.filter(
        _index_pattern_time_filter(pattern) & log_index().rlike(wildcard_regex(pattern))
    )
    earliest_times = (
        matching.select(event_time().alias("time")).orderBy("time").limit(count)
    )
    (cutoff,) = earliest_times.agg(F.max("time").cast("string")).first()
    within_cutoff = (
        _event_time_filter(f"{{time}} <= TIMESTAMP_NTZ '{cutoff}'")
        if cutoff
        else F.lit(False)
    )
    hit = F.row_number().over(Window.orderBy(*_event_sort_order()))
    return (
        matching.filter(within_cutoff)
        .orderBy(*_event_sort_order())
        .limit(count)
        .select(
            *alias_columns(pattern=F.lit(pattern), hit=hit, log_index=log_index()),
            *SAMPLE_COLUMNS,
        )
    )


def sample_indexes(events: DataFrame, count: int) -> DataFrame:
    """Return the earliest `count` documents of each index, along with its document counts.

    `attributed_docs` counts documents with both a pod and a container name. Each task shuffles only
    its own earliest documents.
    """
    is_attributed = F.isnotnull("kubernetes.pod_name") & F.isnotnull(
        "kubernetes.container_name"
    )
    indexed = events.withColumn("log_index", log_index())
    doc_counts = indexed.groupBy("log_index").agg(
        *alias_columns(
            doc_count=F.count("*"), attributed_docs=F.count_if(is_attributed)
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("log_index").orderBy(*_event_sort_order())
    )
    earliest = indexed.withColumn("rank", rank).filter(F.col("rank") <= count)
    return doc_counts.join(earliest.select("log_index", *SAMPLE_COLUMNS), "log_index")


def search(events: DataFrame, words: Collection[str]) -> DataFrame:
    """Find events whose message contains all `words`, ignoring order and case, and count `hits`."""
    if not words:
        raise ValueError("A search needs at least one word")
    word_counts = [
        count_word("message", word) for word in sorted({word.lower() for word in words})
    ]
    return deduplicate_and_filter_events(
        events,
        reduce(and_, (count > 0 for count in word_counts)),
        *alias_columns(log_index=log_index(), event_time=event_time()),
        F.col("kubernetes.pod_name").alias("pod_name"),
        "severity",
        "message",
        reduce(add, word_counts).alias("hits"),
    )
