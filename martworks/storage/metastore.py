"""Schemas, tables and views in the session catalog."""

from collections.abc import Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martworks.storage import files
from martworks.storage.scratch import create_scratch_folder


def quote_identifier(*parts: str) -> str:
    """Quote and escape a multi-part identifier for safe use in a SQL statement."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _copy_with_fields(record: JavaObject, **overrides: JavaObject) -> JavaObject:
    """Copy a catalog record (a Scala case class), overriding the given fields."""
    names = map(record.productElementName, range(record.productArity()))
    fields = {name: record.productElement(index) for index, name in enumerate(names)}
    return record.copy(*(fields | overrides).values())


class Schema:
    """A schema in the session catalog whose tables are stored under `location`.

    All tables are external, so redefining one never deletes files.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = files.qualify_path(spark, location)

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Schema":
        """Return a uniquely named schema located in the shared scratch folder."""
        folder = create_scratch_folder(spark, prefix)
        return cls(spark, folder.name, folder.location)

    def identifier(self, relation: str) -> str:
        return quote_identifier(self.name, relation)

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(quote_identifier(self.name))

    def create(self) -> None:
        """Create the schema if it does not exist."""
        statement = f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(self.name)} LOCATION :location"
        self.spark.sql(statement, args={"location": self.location})

    def create_table(self, table: str, schema_ddl: str) -> None:
        """Create a Parquet table if it does not exist, preserving any data at its location."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier(table)} ({schema_ddl})"
            " USING parquet LOCATION :location",
            args={"location": f"{self.location}/{table}"},
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name."""
        df.select(*self.read(table).columns).write.insertInto(self.identifier(table))

    def point_table(
        self, table: str, location: str, schema: StructType, description: str
    ) -> None:
        """Create or update an external table to point to the Parquet data at `location`.

        An existing table is never dropped. Its location, schema and description change in a single
        catalog update, so readers see either the old table or the new one.
        """
        catalog = self.spark.catalog
        name = self.identifier(table)
        location = files.qualify_path(self.spark, location)
        if not catalog.tableExists(name):
            catalog.createTable(name, location, "parquet", schema, description)
        elif catalog.getTable(name).tableType == "EXTERNAL":
            self._redefine(table, location, schema.toNullable(), description)
            catalog.refreshTable(name)
        else:
            raise ValueError(f"{name} exists and is not an external table")

    def _redefine(
        self, table: str, location: str, schema: StructType, description: str
    ) -> None:
        """Set location, schema and comment in one `alterTable` call; SQL needs three statements."""
        jvm = self.spark._jvm
        state = self.spark._jsparkSession.sessionState()
        name = state.sqlParser().parseTableIdentifier(self.identifier(table))
        metadata = state.catalog().getTableMetadata(name)
        uri = jvm.scala.Some(
            getattr(jvm, "org.apache.hadoop.fs.Path")(location).toUri()
        )
        jvm_schema = self.spark._jsparkSession.parseDataType(schema.json())
        storage = _copy_with_fields(metadata.storage(), locationUri=uri)
        changes = {
            "storage": storage,
            "schema": jvm_schema,
            "comment": jvm.scala.Some(description),
        }
        state.catalog().alterTable(_copy_with_fields(metadata, **changes))
        # The Hive metastore requires a separate call for schema changes.
        if not state.catalog().getTableMetadata(name).schema().equals(jvm_schema):
            state.catalog().alterTableSchema(name, jvm_schema)

    def replace_view(
        self, view: str, query: str, description: str, column_docs: Mapping[str, str]
    ) -> None:
        """Create or replace a view with the column names and comments in `column_docs`, in order."""
        comments = {f"doc_{i}": text for i, text in enumerate(column_docs.values())}
        columns = ", ".join(
            f"{quote_identifier(c)} COMMENT :{p}" for c, p in zip(column_docs, comments)
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.identifier(view)} ({columns})"
            f" COMMENT :description AS {query}",
            args={"description": description, **comments},
        )

    def kind(self, relation: str) -> str:
        """Return the relation type: 'view' or 'table'."""
        metadata = self.spark.catalog.getTable(self.identifier(relation))
        return "view" if metadata.tableType == "VIEW" else "table"

    def relations(self) -> list[str]:
        tables = self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.name)}"
        ).collect()
        return [row.tableName for row in tables if not row.isTemporary]

    def read(self, relation: str) -> DataFrame:
        return self.spark.table(self.identifier(relation))
