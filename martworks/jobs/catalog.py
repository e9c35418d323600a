"""Persistent data catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns, union_all
from martworks.functions.text import has_text, list_length
from martworks.jobs.artifacts import ArtifactStore
from martworks.operators.catalog import crawls, model_docs, search
from martworks.operators.catalog.crawls import RELATION_KEY
from martworks.operators.runs.artifacts import extract_published_nodes
from martworks.operators.runs.shards import FAILING_STATUSES
from martworks.session import run_concurrently
from martworks.sources.schemas import SCHEMAS
from martworks.storage.scratch import checkpointed
from martworks.storage.versioned import VersionedTable

# Each entry also records the last sync action and the number of nodes matched by the last import.
ENTRIES_SCHEMA = f"{SCHEMAS['catalog_entries']}, action STRING, matched_nodes BIGINT"
LINEAGE_SCHEMA = """
    upstream_service STRING, upstream_fqn STRING, downstream_service STRING, downstream_fqn STRING,
    model_count BIGINT, crosses_service BOOLEAN
"""
TEST_OUTCOMES_SCHEMA = """
    service STRING, fqn STRING, test_id STRING, status STRING, failures BIGINT,
    tested_at TIMESTAMP_NTZ, runs BIGINT, failed_runs BIGINT
"""
NODE_LINKS_SCHEMA = """
    service STRING, fqn STRING, unique_id STRING, kind STRING, project STRING, run_id STRING,
    status STRING, failures BIGINT, cataloged_columns BIGINT
"""
POSTINGS_SCHEMA = """
    term STRING, service STRING, fqn STRING, occurrences BIGINT, in_name BOOLEAN, entry_count BIGINT
"""


class Catalog:
    """Catalog entries, lineage, test outcomes, node links and a search index under `location`.

    Each job starts from the persisted state, including across processes. It stages all its tables
    before committing any, so the previous catalog stays readable if it fails. Until the first
    write, entries default to `initial_entries`, or are empty if none are given.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        initial_entries: DataFrame | None = None,
    ):
        self.spark = spark
        self._initial_entries = initial_entries
        self._entries = VersionedTable(spark, f"{location}/entries", ENTRIES_SCHEMA)
        self._lineage = VersionedTable(spark, f"{location}/lineage", LINEAGE_SCHEMA)
        self._tests = VersionedTable(
            spark, f"{location}/test_outcomes", TEST_OUTCOMES_SCHEMA
        )
        self._links = VersionedTable(spark, f"{location}/node_links", NODE_LINKS_SCHEMA)
        self._index = VersionedTable(
            spark, f"{location}/search_index", POSTINGS_SCHEMA, sort_by=["term"]
        )

    def entries(self) -> DataFrame:
        stored_entries = self._entries.read()
        if self._initial_entries is None or self._entries.version().number:
            return stored_entries
        return union_all([stored_entries, self._initial_entries])

    def lineage(self) -> DataFrame:
        return self._lineage.read()

    def test_outcomes(self) -> DataFrame:
        return self._tests.read()

    def node_links(self) -> DataFrame:
        """Return each entry's models, sources and tests, with their status in the published run."""
        return self._links.read()

    def search_index(self) -> DataFrame:
        return self._index.read()

    def load(self, entries: DataFrame) -> None:
        """Replace the entries with those of another catalog."""
        self._entries.replace(union_all([self._entries.read().limit(0), entries]))

    def sync(self, listings: DataFrame) -> None:
        """Sync the entries with each service's latest crawl."""
        self._entries.replace(crawls.sync_entries(self.entries(), listings))

    def import_models(self, nodes: DataFrame, uploads: DataFrame | None = None) -> None:
        """Import descriptions, column descriptions, tags and lineage from a full manifest.

        If run `uploads` are provided, also replace the data test outcomes.
        """
        updates = self._documented(nodes)
        if uploads is not None:
            outcomes = model_docs.data_test_outcomes(uploads, nodes)
            updates[self._tests] = model_docs.join_active_entries(
                outcomes, self.entries()
            )
        self._replace_together(updates)

    def import_artifacts(self, root: str) -> None:
        """Import the manifests published under `root`, and link their nodes to the entries."""
        with checkpointed(
            extract_published_nodes(ArtifactStore(self.spark, root).read())
        ) as nodes:
            links = model_docs.node_links(self.entries(), nodes)
            self._replace_together(self._documented(nodes) | {self._links: links})

    def rebuild_search_index(self) -> None:
        self._index.replace(
            search.search_index(self.entries()).repartitionByRange("term", "fqn")
        )

    def refresh(
        self, listings: DataFrame, nodes: DataFrame, uploads: DataFrame
    ) -> None:
        """Sync, import and reindex, stopping at the first failure."""
        self.sync(listings)
        self.import_models(nodes, uploads)
        self.rebuild_search_index()

    def search(self, query: str) -> DataFrame:
        """Return the entries that match every query term, with a relevance `score`."""
        return search.find_entries(self.search_index(), query)

    def overview(self) -> DataFrame:
        """Summarize each entry's documentation, lineage, test and search index coverage."""
        entry_references = [
            self.lineage().selectExpr(
                "downstream_service service", "downstream_fqn fqn", "1 edge"
            ),
            self.test_outcomes().select(*RELATION_KEY, "test_id", "status"),
            self.search_index().select(*RELATION_KEY, "term"),
        ]
        counts = (
            union_all(entry_references)
            .groupBy(*RELATION_KEY)
            .agg(
                *alias_columns(
                    upstream_count=F.count("edge"),
                    test_count=F.count("test_id"),
                    failing_tests=F.count_if(F.col("status").isin(FAILING_STATUSES)),
                    term_count=F.count("term"),
                )
            )
        )
        described_columns = F.filter(
            "column_list", lambda column: has_text(column["description"])
        )
        entries = self.entries().select(
            *RELATION_KEY,
            "deleted",
            "description",
            F.concat_ws(",", "tags").alias("tags"),
            list_length(described_columns).cast("long").alias("described_columns"),
        )
        return entries.join(counts, RELATION_KEY, "left").fillna(0)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List the data folders of old versions that storage cleanup can expire."""
        tables = (self._entries, self._lineage, self._tests, self._links, self._index)
        return [
            folder for table in tables for folder in table.unused_folders(keep_versions)
        ]

    def _documented(self, nodes: DataFrame) -> dict[VersionedTable, DataFrame]:
        entries = self.entries()
        return {
            self._entries: model_docs.apply_docs(entries, nodes),
            self._lineage: model_docs.lineage_edges(entries, nodes),
        }

    def _replace_together(self, updates: Mapping[VersionedTable, DataFrame]) -> None:
        staged_versions = run_concurrently(
            self.spark, lambda t: t.draft_replacement(updates[t]), updates
        )
        for table, staged_version in zip(updates, staged_versions):
            table.publish(staged_version)
