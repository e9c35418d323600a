"""Store result shards and publish the result documents merged from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.operators.runs import documents
from martworks.operators.runs.shards import (
    RUN_KEY,
    SHARD_KEY,
    get_latest_uploads,
    extract_typed_results,
)
from martworks.sources.schemas import SCHEMAS
from martworks.storage.keyed import KeyedTable
from martworks.storage.scratch import checkpointed


class RunNotFoundError(LookupError):
    """Raised when the store has no shards for the requested run."""


class ShardStore:
    """Store for the latest upload of each shard. A load writes only its own rows, sorted by run."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._table = KeyedTable(
            spark, location, SCHEMAS["run_shards"], SHARD_KEY, ["upload_id"]
        )

    def put(self, uploads: DataFrame) -> None:
        """Upsert uploads by shard key, replacing a shard only if the new `upload_id` is greater."""
        self._table.upsert(get_latest_uploads(uploads))
        self._table.changes.discard_superseded(keep_versions=2)

    def read(self, runs: DataFrame | None = None) -> DataFrame:
        """Read all shards, or only those of the given runs."""
        return self._table.read(None if runs is None else runs.select(*RUN_KEY))

    def read_run(
        self, project: str, run_id: str, missing_ok: bool = False
    ) -> DataFrame:
        """Read one run's shards, relying on data skipping to avoid scanning other runs."""
        shards = self.read().filter(
            (F.col("project") == project) & (F.col("run_id") == run_id)
        )
        if not missing_ok and shards.isEmpty():
            raise RunNotFoundError(
                f"No shard of run {run_id!r} of project {project!r} is stored"
            )
        return shards

    def remove(self, uploads: DataFrame) -> None:
        """Delete the shards for these uploads, unless a newer upload has replaced them."""
        self._table.remove(uploads)
        self._table.changes.discard_superseded()

    def unused_folders(self) -> list[str]:
        """List folders written by earlier processes that the store no longer needs."""
        return self._table.changes.unused_folders()


class RunResultStore:
    """Store for each finalized run's merged result document, using `documents.RUN_PARTS_SCHEMA`.

    Concatenating the `text` of a run's parts in `task_id` order yields a single JSON document.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = KeyedTable(spark, location, documents.RUN_PARTS_SCHEMA, SHARD_KEY)

    def finalize(
        self, shards: ShardStore, run_key: tuple[str, str] | None = None
    ) -> None:
        """Merge and publish all valid runs, or one (project, run ID), then delete their shards.

        An interruption between the two steps leaves the shards in place, and a rerun republishes
        the same documents. Late-arriving shards are merged into their run's published document,
        with a retry replacing only its own task's results. Blocked and unreadable runs keep their
        shards for a retry, along with any existing document.
        """
        uploads = shards.read_run(*run_key) if run_key else shards.read()
        with checkpointed(documents.prepare_shards_for_merge(uploads)) as incoming:
            latest = incoming
            if self._table.changes.partitions():
                published = documents.get_merged_shards(
                    self._table.read(incoming.select(*RUN_KEY))
                )
                latest = get_latest_uploads(incoming.unionByName(published))
            self._table.upsert(
                documents.build_run_parts(latest).repartitionByRange(*SHARD_KEY)
            )
            self._table.changes.discard_superseded(keep_versions=2)
            shards.remove(
                incoming.join(self._table.last_upserted(), SHARD_KEY, "left_semi")
            )

    def parts(self) -> DataFrame:
        return self._table.read()

    def document(self, project: str, run_id: str) -> DataFrame:
        """Return a run's `text` in order, for `write.text` to save as the parts of a JSON file."""
        run_parts = self.parts().filter(
            (F.col("project") == project) & (F.col("run_id") == run_id)
        )
        return run_parts.orderBy("task_id").select("text")

    def results(self) -> DataFrame:
        """Return the `unique_id` and `status` of every result in the documents."""
        shards = documents.get_merged_shards(self.parts())
        parsed = shards.withColumn("results", documents.parse_results_array())
        return parsed.select(F.inline(extract_typed_results("unique_id", "status")))

    def unused_folders(self) -> list[str]:
        """List folders written by earlier processes that the store no longer needs."""
        return self._table.changes.unused_folders()
