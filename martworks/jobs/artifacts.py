"""Publish each project's run result, manifest and column catalog to a fixed path.

Documents are stored at `<root>/project=<name>/document=<manifest.json, ...>`, where the name is
percent-encoded with `~` in place of `%`. Each publish adds a `publication=<number>` partition, and
the highest number is current. Its files, concatenated in name order, form a single JSON document.
"""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.text import percent_encoded
from martworks.operators.runs import artifacts, documents
from martworks.operators.runs.shards import get_latest_uploads
from martworks.operators.skew import last_per_key, skew_aware_join
from martworks.sources.tables import from_records
from martworks.storage import files, mounted
from martworks.storage.keyed import KeyedTable, build_key_pushdown_filter
from martworks.storage.scratch import checkpointed, materialize

_PARTITION_COLUMNS = ["project", "document", "publication"]
_LINES_SCHEMA = "line STRING, project STRING, document STRING, publication BIGINT"


class InvalidArtifactError(ValueError):
    """Raised when a published project's document is missing, incomplete or invalid JSON."""


def _project_partition_value() -> Column:
    """Encode the project name as a partition value that Spark neither escapes nor reads as null."""
    escaped = F.replace(percent_encoded("project"), F.lit("~"), F.lit("%7E"))
    return F.when(F.col("project") == "", "~").otherwise(F.translate(escaped, "%", "~"))


def _folder(project_partition: Column | str) -> Column:
    """Build the partition path for a `document` and `publication`, relative to the root."""
    path_template = "/".join(f"{column}=%s" for column in _PARTITION_COLUMNS)
    return F.format_string(
        path_template, project_partition, "document", "publication"
    ).alias("folder")


class ArtifactStore:
    """Artifact storage under `root`, with a small metadata table of committed publications."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._current = KeyedTable(
            spark, f"{root}/_current", "project STRING, publication BIGINT", ["project"]
        )

    def publish(self, uploads: DataFrame, nodes: DataFrame, crawls: DataFrame) -> None:
        """Publish all three documents for each project's latest publishable run.

        The commit is atomic across projects. Those with no publishable run in `uploads` are unchanged.
        """
        publication = F.lit(time.time_ns() // 1000)
        with (
            checkpointed(
                get_latest_uploads(documents.prepare_shards_for_merge(uploads))
            ) as shards,
            checkpointed(self._newest_good_runs(shards)) as runs,
        ):
            lines = artifacts.build_artifact_lines(runs, shards, nodes, crawls)
            output_lines = lines.withColumns(
                {"project": _project_partition_value(), "publication": publication}
            )
            # Checkpoint so that sampling the sort's range boundaries does not recompute the lines.
            with checkpointed(output_lines) as unsorted_lines:
                self._write(
                    unsorted_lines.orderBy(*_PARTITION_COLUMNS, *artifacts.LINE_ORDER)
                )
            self._current.upsert(runs.withColumn("publication", publication))
        self._current.changes.discard_superseded(keep_versions=2)

    def projects(self) -> DataFrame:
        """Return each published `project` with its current `publication`."""
        return self._current.read()

    def read(self) -> DataFrame:
        """Parse the current documents with `artifacts.parse_lines`, raising if any is invalid."""
        contents = materialize(artifacts.parse_lines(self._current_lines()))
        if invalid_documents := artifacts.find_invalid_documents(
            contents, self.projects()
        ).take(5):
            names = ", ".join(
                f"{document} of {project!r}" for project, document in invalid_documents
            )
            raise InvalidArtifactError(f"Missing or broken under {self._root}: {names}")
        return contents

    def unused_folders(self) -> DataFrame:
        """Return the `folder` of each superseded or uncommitted publication for storage cleanup."""
        file_listing = self._spark.read.load(
            f"{self._root}/project=*/*/*", "binaryFile"
        )
        folders = file_listing.selectExpr(
            "regexp_replace(path, '/[^/]*$', '') AS folder"
        ).distinct()
        join_key = F.expr(
            "regexp_replace(folder, '.*/project=(.*)/document=.*=', '$1/') AS place"
        )
        current_keys = self.projects().select(
            F.concat_ws("/", _project_partition_value(), "publication")
        )
        return (
            folders.select("*", join_key)
            .join(current_keys.toDF("place"), "place", "anti")
            .drop("place")
        )

    @staticmethod
    def _newest_good_runs(shards: DataFrame) -> DataFrame:
        return last_per_key(
            documents.get_publishable_runs(shards), ["project"], "last_upload_id"
        )

    def _write(self, sorted_lines: DataFrame) -> None:
        if path := mounted.mount_path(self._spark, self._root):
            mounted.write_lines(sorted_lines.select(_folder("project"), "line"), path)
        else:
            writer = sorted_lines.select(*_PARTITION_COLUMNS, "line").write.partitionBy(
                *_PARTITION_COLUMNS
            )
            writer.mode("append").text(self._root)

    def _current_lines(self) -> DataFrame:
        if path := mounted.mount_path(self._spark, self._root):
            document_names = F.explode(F.lit(list(artifacts.DOCUMENTS)))
            current_documents = self.projects().withColumn("document", document_names)
            folders = current_documents.select(
                "project", "document", _folder(_project_partition_value())
            )
            return mounted.read_lines(folders, path)
        return self._scanned_lines()

    def _scanned_lines(self) -> DataFrame:
        projects = self.projects()
        folders = files.list_folders(self._spark, self._root)
        if not any(name.startswith("project=") for name in folders):
            return from_records(self._spark, [], f"{_LINES_SCHEMA}, place BIGINT")
        line_position = F.struct(
            F.regexp_extract("_metadata.file_name", r"\d+", 0)
            .try_cast("long")
            .alias("part"),
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("line"),
        )
        lines = self._spark.read.schema(_LINES_SCHEMA).text(self._root)
        lines = lines.filter(
            build_key_pushdown_filter(projects, "publication")
        ).withColumn("place", line_position)
        current_publications = projects.select(
            "*", _project_partition_value().alias("folder")
        )
        # Cap the partition count: Spark otherwise starts a task for every few files, however small.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        coalesced_lines = lines.withColumnRenamed("project", "folder").coalesce(
            num_partitions
        )
        return skew_aware_join(
            coalesced_lines, current_publications, ["folder", "publication"]
        )
