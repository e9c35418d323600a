"""Build the warehouse: staging views from raw tables, then mart tables from those views."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martworks.functions.columns import alias_columns, union_all
from martworks.functions.measures import sum_net_amounts
from martworks.operators.warehouse import glossary, quality
from martworks.operators.warehouse.models import (
    LAYERS,
    MARTS,
    MODELS,
    SHARED_AGGREGATES,
    get_model_dependencies,
)
from martworks.operators.warehouse.staging import STAGING_MODELS
from martworks.session import run_concurrently
from martworks.sources.tables import (
    build_cast_exprs,
    catalog_table_name,
    table_location,
    get_validated_schema,
)
from martworks.storage.metastore import Schema
from martworks.storage.scratch import checkpointed
from martworks.storage.versioned import VersionedTable


class Warehouse:
    """The models in `schema`, built from the raw tables in `source_dir`.

    The raw tables are registered in a companion schema, `<name>_sources`. A mart is replaced by
    writing a new version and then pointing its catalog table at it, so the swap is atomic for
    readers and the mart can be rolled back to an earlier version.
    """

    def __init__(self, source_dir: str, schema: Schema):
        self.spark = schema.spark
        self.source_dir = source_dir
        self.schema = schema
        self.sources = Schema(
            self.spark, f"{schema.name}_sources", f"{schema.location}/sources"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        """Create an empty warehouse with new schemas in the shared scratch folder."""
        warehouse = cls(source_dir, Schema.scratch(spark, "warehouse"))
        warehouse.create_schemas()
        return warehouse

    def create_schemas(self) -> None:
        """Create both schemas if they do not exist. Every build requires them."""
        self.schema.create()
        self.sources.create()

    def build(self, *models: str) -> None:
        """Build the given models and their dependencies, or all models if none are given."""
        unknown = set(models) - set(MODELS)
        if unknown:
            raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
        selected = {
            name
            for model in models or MODELS
            for name in (model, *get_model_dependencies(model))
        }
        for layer in LAYERS:
            run_concurrently(
                self.spark,
                self.build_model,
                [name for name in layer if name in selected],
            )

    def build_marts(self, overrides: Mapping[str, DataFrame] | None = None) -> None:
        """Build all marts from the staging views, substituting any DataFrames in `overrides`.

        Shared aggregates are computed once and checkpointed in the scratch folder during the build.
        """
        inputs = dict(overrides or {})
        with ExitStack() as stack:
            for name in SHARED_AGGREGATES:
                inputs[name] = stack.enter_context(
                    checkpointed(self.compute(name, inputs))
                )
            run_concurrently(
                self.spark, lambda mart: self.build_model(mart, inputs), MARTS
            )

    def build_model(
        self, name: str, overrides: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Build a single model. Its dependencies must already exist."""
        if name in MARTS:
            self.publish(name, self.compute(name, overrides))
        else:
            self.register(name)

    def compute(
        self, name: str, overrides: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Compute a mart or shared aggregate. `overrides` replaces input views and aggregates."""
        spec = (MARTS | SHARED_AGGREGATES)[name]
        inputs = {model: self.read(model) for model in spec.reads} | dict(
            overrides or {}
        )
        aggregate_kwargs = (
            {spec.subtotal: inputs.get(spec.subtotal)} if spec.subtotal else {}
        )
        return spec.compute(*map(inputs.get, spec.reads), **aggregate_kwargs)

    def publish(self, mart: str, df: DataFrame) -> None:
        """Publish `df` as a mart's next version. No version is added if the write or swap fails."""
        table = self._versions(mart)
        draft = table.draft_replacement(df)
        ((_, folder),) = draft.added
        self._point_mart(mart, folder, draft.schema)
        try:
            table.publish(draft)
        except FileExistsError:
            self._register_mart(mart)
            raise

    def register(self, name: str) -> None:
        """Register a view or a mart's current version in the catalog without writing data.

        This also restores a built model in a new session that has no persistent metastore.
        """
        if name in MARTS:
            self._register_mart(name)
        else:
            self._register_view(name)

    def read(self, model: str) -> DataFrame:
        return self.schema.read(model)

    def read_version(self, mart: str, version: int) -> DataFrame:
        return self._versions(mart).read(version=version)

    def changes(self, mart: str, old_version: int, new_version: int) -> DataFrame:
        """Return the rows that differ between two stored mart versions, without reading sources."""
        old_df, new_df = (
            self.read_version(mart, version) for version in (old_version, new_version)
        )
        changed_df = quality.find_changed_rows(old_df, new_df, MARTS[mart].key)
        return changed_df.select(F.lit(mart).alias("mart"), "*")

    def roll_back(self, mart: str, version: int) -> None:
        """Republish an earlier version of a mart."""
        self._versions(mart).restore(version)
        self._register_mart(mart)

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List the data folders of older mart versions for the storage system to clean up."""
        return [
            f
            for mart in MARTS
            for f in self._versions(mart).unused_folders(keep_versions)
        ]

    def export(self, namespace: str, table_format: str) -> None:
        """Create or replace the marts in a namespace of a catalog plugin, such as a REST catalog.

        The catalog must be configured on the session and support `REPLACE TABLE AS SELECT`.
        """

        def export_mart(mart: str) -> None:
            self.read(mart).writeTo(f"{namespace}.{mart}").using(
                table_format
            ).createOrReplace()

        run_concurrently(self.spark, export_mart, MARTS)

    def summary(self) -> DataFrame:
        """Read each model and report its materialization and size, plus net revenue for marts."""

        def summarize(model: str) -> DataFrame:
            df = self.read(model)
            measures = alias_columns(
                model=F.lit(model),
                materialization=F.lit(self.schema.kind(model)),
                row_count=F.count("*"),
                column_count=F.lit(len(df.columns)),
            )
            if model in MARTS:
                measures += alias_columns(
                    net_revenue=sum_net_amounts(MARTS[model].revenue_column)
                )
            return df.agg(*measures)

        return union_all(map(summarize, MODELS))

    def history(self) -> DataFrame:
        """Return the row count and net revenue of every readable version of each mart."""
        summaries = []
        for name, mart in MARTS.items():
            table = self._versions(name)
            current_version = table.version().number
            for version in filter(table.is_readable, range(1, current_version + 1)):
                measures = alias_columns(
                    mart=F.lit(name),
                    version=F.lit(version),
                    is_current=F.lit(version == current_version),
                    row_count=F.count("*"),
                    net_revenue=sum_net_amounts(mart.revenue_column),
                )
                df = (
                    self.read(name)
                    if version == current_version
                    else table.read(version=version)
                )
                summaries.append(df.agg(*measures))
        return union_all(summaries)

    def _register_source(self, source: str) -> None:
        source_schema = get_validated_schema(self.spark, self.source_dir, source)
        description = glossary.RELATIONS[source]
        if table := catalog_table_name(self.source_dir, source):
            query = f"SELECT {', '.join(build_cast_exprs(source_schema))} FROM {table}"
            comments = {
                column: glossary.describe_column(source, column)
                for column in source_schema.names
            }
            self.sources.replace_view(source, query, description, comments)
        else:
            location = table_location(self.source_dir, source)
            commented_schema = glossary.add_column_comments(source, source_schema)
            self.sources.point_table(source, location, commented_schema, description)

    def _register_view(self, name: str) -> None:
        model = STAGING_MODELS[name]
        source = model.source
        self._register_source(source)
        self.schema.replace_view(
            name,
            f"SELECT {', '.join(model.select_list())} FROM {self.sources.identifier(source)}",
            glossary.RELATIONS[name],
            {
                column: glossary.describe_column(name, column)
                for column in model.columns
            },
        )

    def _versions(self, mart: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.schema.location}/{mart}")

    def _register_mart(self, mart: str) -> None:
        table = self._versions(mart)
        (folder,) = table.version().folders_of()
        self._point_mart(mart, folder, table.schema())

    def _point_mart(self, mart: str, folder: str, table_schema: StructType) -> None:
        location = f"{self._versions(mart).location}/{folder}"
        commented_schema = glossary.add_column_comments(mart, table_schema)
        self.schema.point_table(
            mart, location, commented_schema, glossary.RELATIONS[mart]
        )
