"""Scheduled job that builds the models, publishes their artifacts and updates the data catalog."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns, union_all
from martworks.functions.text import list_length
from martworks.functions.times import utc_now
from martworks.jobs.artifacts import ArtifactStore
from martworks.jobs.catalog import Catalog
from martworks.jobs.model_run import PROJECT, model_id, run_models
from martworks.jobs.run_records import ShardStore
from martworks.jobs.warehouse import Warehouse
from martworks.operators.warehouse import glossary
from martworks.operators.warehouse.models import MARTS
from martworks.operators.warehouse.staging import STAGING_MODELS
from martworks.session import run_concurrently
from martworks.sources.schemas import SCHEMAS
from martworks.sources.tables import from_records
from martworks.storage.metastore import Schema

LAYER_TAGS = SOURCE, STAGING, MART = ["source", "staging", "mart"]


class SchemaMissingError(RuntimeError):
    """Raised when the target schema for the models does not exist."""


@dataclass(frozen=True)
class _Node:
    unique_id: str
    schema: Schema
    name: str
    layer: str
    depends_on: tuple[str, ...] = ()


class DailyRun:
    """Daily build of `warehouse` that stores shards, artifacts and the catalog under `location`.

    The warehouse's relations are registered in the catalog under `service`.
    """

    def __init__(self, warehouse: Warehouse, location: str, service: str = "warehouse"):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.service = service
        self.shards = ShardStore(self.spark, f"{location}/shards")
        self._artifact_root = f"{location}/artifacts"
        self.artifacts = ArtifactStore(self.spark, self._artifact_root)
        self.catalog = Catalog(self.spark, f"{location}/catalog")

    def run(self, run_id: str) -> None:
        """Run all stages in order, raising on the first failure.

        Reusing a failed run's ID resumes it without rebuilding the completed models.
        """
        if not self.warehouse.schema.exists():
            raise SchemaMissingError(
                f"The schema {self.warehouse.schema.name} does not exist"
            )
        self.warehouse.sources.create()

        run_models(
            self.warehouse.build_model,
            self.shards,
            run_id,
            reuse=self.warehouse.register,
        )

        uploads = self.shards.read_run(PROJECT, run_id)
        listings = self.crawl()
        self.artifacts.publish(uploads, self.manifest(), listings)
        self.shards.remove(uploads)

        self.catalog.sync(listings)
        self.catalog.import_artifacts(self._artifact_root)
        self.catalog.rebuild_search_index()

    def crawl(self) -> DataFrame:
        """List the tables and views currently in the warehouse's schemas."""
        crawled_at = utc_now()
        schemas = (self.warehouse.sources, self.warehouse.schema)
        relations = [
            (schema, name) for schema in schemas for name in schema.relations()
        ]

        def build_listing(listing_id: int) -> dict[str, Any]:
            schema, name = relations[listing_id]
            return {
                "listing_id": listing_id,
                "service": self.service,
                "crawled_at": crawled_at,
                "fqn": self._fqn(schema, name),
                "kind": schema.kind(name),
                "column_list": [
                    {"name": n, "data_type": t} for n, t in schema.read(name).dtypes
                ],
            }

        listings = run_concurrently(self.spark, build_listing, range(len(relations)))
        return from_records(self.spark, listings, SCHEMAS["catalog_crawls"])

    def manifest(self) -> DataFrame:
        """Return the warehouse's sources and models, with their dependencies and documentation."""

        def build_record(node: _Node) -> dict[str, Any]:
            return {
                "unique_id": node.unique_id,
                "project": PROJECT,
                "kind": "source" if node.layer == SOURCE else "model",
                "materialization": {STAGING: "view", MART: "table"}.get(node.layer),
                "fqn": self._fqn(node.schema, node.name),
                "description": glossary.RELATIONS[node.name],
                "tags": [node.layer],
                "depends_on": list(node.depends_on),
                "column_docs": [
                    {
                        "name": column,
                        "description": glossary.describe_column(node.name, column),
                    }
                    for column in node.schema.read(node.name).columns
                ],
            }

        records = run_concurrently(self.spark, build_record, self._nodes())
        return from_records(self.spark, records, SCHEMAS["manifest_nodes"])

    def overview(self) -> DataFrame:
        """Return the catalog metadata and row count for each warehouse relation."""

        def get_short_name(fqn: str) -> Column:
            return F.substring_index(fqn, ".", -1)

        def count_rows(node: _Node) -> DataFrame:
            fqn = F.lit(self._fqn(node.schema, node.name))
            return node.schema.read(node.name).agg(
                *alias_columns(fqn=fqn, row_count=F.count("*"))
            )

        row_counts = union_all(map(count_rows, self._nodes()))
        upstream_names = (
            self.catalog.lineage()
            .groupBy(F.col("downstream_fqn").alias("fqn"))
            .agg(
                F.sort_array(F.collect_list(get_short_name("upstream_fqn"))).alias(
                    "inputs"
                )
            )
        )
        return (
            self.catalog.entries()
            .filter((F.col("service") == self.service) & ~F.col("deleted"))
            .join(row_counts, "fqn", "left")
            .join(upstream_names, "fqn", "left")
            .join(self.catalog.node_links().select("fqn", "status"), "fqn", "left")
            .select(
                *alias_columns(
                    name=get_short_name("fqn"),
                    layer=F.get(F.array_intersect("tags", F.lit(LAYER_TAGS)), 0),
                    kind=F.col("kind"),
                    row_count=F.col("row_count"),
                    column_count=list_length("column_list"),
                    status=F.col("status"),
                    upstream=F.concat_ws(",", "inputs"),
                    description=F.col("description"),
                )
            )
        )

    def _fqn(self, schema: Schema, name: str) -> str:
        return f"{self.service}.spark_catalog.{schema.name}.{name}"

    def _nodes(self) -> list[_Node]:
        model_schema = self.warehouse.schema
        source_schema = self.warehouse.sources
        nodes = []
        for name, staging_model in STAGING_MODELS.items():
            source_id = f"source.{PROJECT}.{staging_model.source}"
            nodes.append(_Node(source_id, source_schema, staging_model.source, SOURCE))
            nodes.append(
                _Node(model_id(name), model_schema, name, STAGING, (source_id,))
            )
        for name, mart in MARTS.items():
            upstream_ids = tuple(map(model_id, mart.reads))
            nodes.append(_Node(model_id(name), model_schema, name, MART, upstream_ids))
        return nodes
