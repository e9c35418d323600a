"""Streaming jobs that maintain run progress, the catalog and ingestion outcomes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.text import list_length
from martworks.functions.times import floor_div, millis
from martworks.operators.catalog import crawls, ingestion
from martworks.operators.catalog.crawls import RELATION_KEY
from martworks.operators.runs import reports
from martworks.operators.runs.shards import RUN_KEY, SHARD_KEY
from martworks.sources.schemas import SCHEMAS
from martworks.storage.keyed import KeyedTable
from martworks.storage.scratch import cached
from martworks.storage.versioned import VersionedTable
from martworks.streaming.base import StreamingJob


class StreamingRunProgress(StreamingJob):
    """Tracks the progress of each run from a stream of uploads.

    Progress is stored per shard, so a retry replaces the earlier upload in any arrival order.
    """

    TASKS = """
        project STRING, run_id STRING, task_id STRING, upload_id BIGINT, uploaded_at TIMESTAMP_NTZ,
        failed BOOLEAN, result_count BIGINT, elapsed_time DOUBLE
    """
    RUNS = """
        project STRING, run_id STRING, task_count BIGINT, failed_tasks BIGINT, result_count BIGINT,
        elapsed_time DOUBLE, last_upload_at TIMESTAMP_NTZ
    """

    def __init__(self, spark: SparkSession, location: str):
        self._tasks = KeyedTable(
            spark, f"{location}/tasks", self.TASKS, SHARD_KEY, ["upload_id"]
        )
        self._runs = KeyedTable(spark, f"{location}/runs", self.RUNS, RUN_KEY)
        super().__init__(spark, location, self._tasks.changes, self._runs.changes)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tasks.upsert(reports.compute_task_progress(batch_df), batch_id)
        affected_runs_df = self._tasks.last_upserted().select(*RUN_KEY)
        self._runs.upsert(
            reports.run_progress(self._tasks.read(affected_runs_df)), batch_id
        )

    def read(self) -> DataFrame:
        return self._runs.read()


class StreamingCatalog(StreamingJob):
    """Maintains a catalog of every relation seen in a stream of crawl listings.

    A micro-batch upserts only the relations it lists. The `deleted` flag is computed at read time,
    because one listing can flag every other relation in its service until their listings arrive.
    """

    RELATIONS = """
        service STRING, fqn STRING, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ,
        listing_id BIGINT, kind STRING, description STRING,
        column_list ARRAY<STRUCT<name: STRING, data_type: STRING>>
    """

    def __init__(self, spark: SparkSession, location: str):
        self._relations = KeyedTable(
            spark, f"{location}/relations", self.RELATIONS, RELATION_KEY
        )
        super().__init__(spark, location, self._relations.changes)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(crawls.summarize_listings(batch_df)) as incoming_df:
            existing_df = self._relations.read(incoming_df.select(*RELATION_KEY))
            self._relations.upsert(
                crawls.merge_listing_summaries(incoming_df.unionByName(existing_df)),
                batch_id,
            )

    def read(self) -> DataFrame:
        return crawls.with_deleted_flag(self._relations.read()).select(
            *RELATION_KEY,
            "kind",
            "description",
            list_length("column_list").alias("column_count"),
            "first_seen",
            "last_seen",
            "deleted",
        )


def _epoch_day(epoch_millis_col: str) -> Column:
    return floor_div(F.col(epoch_millis_col), millis(timedelta(days=1)))


class StreamingIngestionOutcomes(StreamingJob):
    """Tracks the outcome of each ingestion trigger from a stream of trigger and status events.

    A trigger is reported as timed out until its status arrives. Events are partitioned by day, and
    a micro-batch recomputes only the days whose triggers it can affect.
    """

    OUTCOMES = """
        trigger_id BIGINT, ingestion STRING, trigger_ms BIGINT, outcome STRING, status_id BIGINT,
        duration_ms BIGINT
    """

    def __init__(self, spark: SparkSession, location: str):
        self._events = VersionedTable(
            spark,
            f"{location}/events",
            SCHEMAS["ingestion_events"],
            _epoch_day("ts_ms"),
        )
        self._outcomes = VersionedTable(
            spark, f"{location}/outcomes", self.OUTCOMES, _epoch_day("trigger_ms")
        )
        super().__init__(spark, location, self._events, self._outcomes)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(ingestion.is_trigger() | ingestion.is_final_status())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._events.has_batch(batch_id):
            self._events.compact()
            self._events.append(batch_df, batch_id)
        # The timeout window can span midnight, so a status may match the previous day's triggers.
        changed_days = {int(day) for day in self._events.last_changed()}
        affected_days = changed_days | {day - 1 for day in changed_days}
        events = self._events.read(
            [str(day + offset) for day in affected_days for offset in (0, 1)]
        )
        relevant_df = events.filter(
            ~ingestion.is_trigger() | _epoch_day("ts_ms").isin(affected_days)
        )
        outcomes_df = ingestion.first_final_statuses(relevant_df)
        self._outcomes.replace_partitions(
            outcomes_df, [str(day) for day in affected_days], batch_id
        )

    def read(self) -> DataFrame:
        return self._outcomes.read().drop("trigger_ms")
