"""Tests for building, rebuilding, resuming and incrementally loading the warehouse."""

import uuid
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark import TaskContext

from martworks.jobs.daily_run import DailyRun, SchemaMissingError
from martworks.jobs.incremental_marts import (
    IncrementalCustomerValue,
    IncrementalOrderSummary,
)
from martworks.jobs.model_run import PROJECT, RunFailedError, run_models
from martworks.jobs.run_records import ShardStore
from martworks.jobs.warehouse import Warehouse
from martworks.operators.warehouse import glossary
from martworks.operators.warehouse.models import MODELS, SALES_INPUTS
from martworks.plans import warehouse_sql
from martworks.plans.inputs import read_staged
from martworks.sources.tables import MissingColumnsError, read_table
from martworks.storage.keyed import KeyedTable
from martworks.storage.metastore import Schema
from tests import awkward
from tests.builders import fail_on_read
from tests.compare import assert_matches_sql, assert_rows, connect_duckdb


@pytest.fixture
def schema(spark, tmp_path) -> Schema:
    return Schema(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "target folder"))


def _build_warehouse(source_dir, schema) -> Warehouse:
    warehouse = Warehouse(str(source_dir), schema)
    warehouse.create_schemas()
    return warehouse


def test_view_writes_no_data_files_and_has_column_comments(small_dir, schema, tmp_path):
    warehouse = _build_warehouse(small_dir, schema)
    warehouse.build("stg_orders")
    assert schema.kind("stg_orders") == "view"
    assert not list(tmp_path.rglob("*.parquet"))
    assert all(
        field.metadata["comment"] for field in warehouse.read("stg_orders").schema
    )


def test_rebuild_replaces_all_data_and_supports_rollback(
    small_dir, awkward_dir, schema
):
    _build_warehouse(small_dir, schema).build()
    warehouse = _build_warehouse(awkward_dir, schema)
    warehouse.build()
    assert_matches_sql(warehouse.summary(), warehouse_sql.WAREHOUSE_BUILD, awkward_dir)
    assert len(warehouse.unused_folders(keep_versions=1)) == 6

    warehouse.roll_back("order_summary", 1)
    assert_matches_sql(
        warehouse.read("order_summary"), warehouse_sql.ORDER_SUMMARY, small_dir
    )
    version_2_df = warehouse.read_version("order_summary", 2)
    assert_matches_sql(version_2_df, warehouse_sql.ORDER_SUMMARY, awkward_dir)
    versions_df = (
        warehouse.history()
        .filter("mart = 'order_summary'")
        .select("version", "is_current")
    )
    assert_rows(versions_df, [(1, False), (2, False), (3, True)])


def test_publish_applies_schema_and_description_changes_atomically(
    spark, small_dir, schema, monkeypatch
):
    mart = "revenue_by_region"
    warehouse = _build_warehouse(small_dir, schema)
    warehouse.build(mart)
    old_rows = warehouse.read(mart).collect()
    old_description = glossary.RELATIONS[mart]
    new_df = warehouse.read(mart).selectExpr(
        "nation_name", "string(order_count)", "net_revenue"
    )
    monkeypatch.setitem(glossary.RELATIONS, mart, "Changed.")

    def get_description() -> str:
        return spark.catalog.getTable(schema.identifier(mart)).description

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Schema, "_redefine", lambda *_: 1 / 0)
        warehouse.publish(mart, new_df)
    assert_rows(warehouse.read(mart), old_rows)
    assert get_description() == old_description and warehouse.history().count() == 1

    new_rows = new_df.collect()
    monkeypatch.setattr(
        spark.catalog, "createTable", lambda *_: pytest.fail("It was dropped")
    )
    warehouse.publish(mart, new_df)
    assert_rows(warehouse.read(mart), new_rows)
    assert get_description() == "Changed."
    assert_rows(warehouse.read_version(mart, 1), old_rows)


def test_version_diff_matches_null_keys_and_tolerates_rounding_error(spark, schema):
    mart = "revenue_by_region"
    warehouse = _build_warehouse("no sources", schema)
    schema_ddl = (
        "region_name STRING, nation_name STRING, order_count BIGINT, net_revenue DOUBLE"
    )
    old_rows = [
        (None, "a", 1, 1e12),
        ("r", "b", 1, None),
        ("r", None, 1, 0.0),
        ("r", "gone", 1, 1.0),
    ]
    new_rows = [
        (None, "a", 1, 1e12 + 999),
        ("r", "b", 2, 0.0),
        ("r", None, 1, 2e-9),
        ("r", "c", 1, 1.0),
    ]
    for rows in (old_rows, new_rows):
        warehouse.publish(mart, spark.createDataFrame(rows, schema_ddl))
    changed_rows = [
        ("r|b", "changed", "net_revenue,order_count"),
        ("r|<null>", "changed", "net_revenue"),
    ]
    for versions, added_key, removed_key in (
        ((1, 2), "r|c", "r|gone"),
        ((2, 1), "r|gone", "r|c"),
    ):
        expected = [
            *changed_rows,
            (added_key, "added", None),
            (removed_key, "removed", None),
        ]
        assert_rows(warehouse.changes(mart, *versions).drop("mart"), expected)
    assert warehouse.changes(mart, 2, 2).isEmpty()


def test_models_completed_before_crash_are_recorded(spark, tmp_path):
    def build(model):
        if model == "stg_parts":
            raise SystemExit

    shard_store = ShardStore(spark, str(tmp_path))
    with pytest.raises(SystemExit):
        run_models(build, shard_store, "run")
    assert shard_store.read().count() == 7


def test_build_fails_on_missing_source_column(small_dir, schema, tmp_path):
    orders = pyarrow.parquet.read_table(Path(small_dir, "src_orders.parquet"))
    pyarrow.parquet.write_table(
        orders.drop_columns("clerk"), tmp_path / "src_orders.parquet"
    )
    with pytest.raises(MissingColumnsError, match="clerk"):
        _build_warehouse(tmp_path, schema).build("stg_orders")


def test_build_supports_non_parquet_catalog_sources(spark, awkward_dir, schema):
    raw_schema = Schema.scratch(spark, "raw")
    raw_schema.create()
    for table_name in ("src_part", "src_partsupp", "src_lineitem"):
        source_df = read_table(spark, awkward_dir, table_name)
        downcast_df = source_df.withColumn("partkey", source_df.partkey.cast("int"))
        downcast_df.write.saveAsTable(raw_schema.identifier(table_name), format="orc")

    warehouse = _build_warehouse(f"catalog:{raw_schema.name}", schema)
    warehouse.build("part_pricing_analysis")
    mart_df = warehouse.read("part_pricing_analysis")
    assert_matches_sql(mart_df, warehouse_sql.PART_PRICING_ANALYSIS, awkward_dir)
    line_items_df = read_table(spark, warehouse.source_dir, "src_lineitem")
    assert_matches_sql(line_items_df, "FROM src_lineitem", awkward_dir)


def test_build_does_not_overwrite_managed_table_with_same_name(
    spark, small_dir, schema
):
    warehouse = _build_warehouse(small_dir, schema)
    spark.range(3).write.saveAsTable(warehouse.sources.identifier("region"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.build("stg_regions")
    assert warehouse.sources.read("region").count() == 3


def test_model_succeeds_on_retry_after_transient_failure(spark, tmp_path):
    calls = []

    def build(model):
        calls.append(model)
        if model == "stg_parts" and calls.count(model) == 1:
            raise OSError("failure made up for the test")

    outcomes = run_models(build, ShardStore(spark, str(tmp_path)), "run")
    assert {o.model: o.attempts for o in outcomes} == dict.fromkeys(MODELS, 1) | {
        "stg_parts": 2
    }


def test_daily_run_fails_fast_when_schema_is_missing(small_dir, schema, tmp_path):
    with pytest.raises(SchemaMissingError):
        DailyRun(Warehouse(small_dir, schema), str(tmp_path / "state")).run("first")
    assert not (tmp_path / "state").exists()


def test_daily_run_resumes_after_failure_and_reruns_with_same_result(schema, tmp_path):
    tables = awkward.make_tables(seed=2)
    orders = {"src_orders": tables.pop("src_orders")}
    source_dir = tmp_path / "raw"
    state_dir = str(tmp_path / "state")
    awkward.write_tables(source_dir, tables)
    warehouse = _build_warehouse(source_dir, schema)

    failed_run = DailyRun(warehouse, state_dir)
    with pytest.raises(RunFailedError, match="stg_orders"):
        failed_run.run("first")
    assert failed_run.shards.read_run(PROJECT, "first").count() == 10
    assert (
        failed_run.artifacts.read().isEmpty() and failed_run.catalog.entries().isEmpty()
    )

    awkward.write_tables(source_dir, orders)
    # Simulate a restart without a persistent metastore, which loses completed models' definitions.
    schema.spark.sql(f"DROP VIEW {schema.identifier('stg_customers')}")
    schema.spark.sql(f"DROP TABLE {schema.identifier('supplier_performance')}")
    daily_run = DailyRun(warehouse, state_dir)
    daily_run.run("first")
    assert warehouse.history().filter("version > 1").isEmpty()
    assert daily_run.shards.read().isEmpty()

    overview = daily_run.overview().collect()
    rows_by_name = {row.name: row for row in overview}
    assert len(overview) == 22 and all(row.description for row in overview)
    assert rows_by_name["src_orders"][1:7] == ("source", "table", 120, 9, None, "")
    assert rows_by_name["stg_orders"][1:7] == (
        "staging",
        "view",
        120,
        9,
        "success",
        "src_orders",
    )
    pricing_row = rows_by_name["part_pricing_analysis"]
    assert pricing_row.layer == "mart"
    assert pricing_row.upstream == "stg_line_items,stg_part_suppliers,stg_parts"
    for model, *expected_stats, _ in (
        connect_duckdb(source_dir).sql(warehouse_sql.WAREHOUSE_BUILD).fetchall()
    ):
        assert rows_by_name[model][2:6] == (*expected_stats, "success")
    columns_df = daily_run.catalog.entries().selectExpr("inline(column_list)")
    assert columns_df.filter("description IS NULL").isEmpty()
    assert not daily_run.catalog.search("pricing").isEmpty()

    daily_run.run("second")
    assert_rows(daily_run.overview(), overview)


def test_order_summary_recovers_from_failed_merge_and_skips_replayed_batch(
    spark, awkward_dir, tmp_path
):
    line_items_df, *dimension_dfs = read_staged(spark, awkward_dir, *SALES_INPUTS)
    initial_filter = "ship_date < DATE '2023-12-01'"
    incremental_df = line_items_df.filter(f"({initial_filter}) IS NOT TRUE")
    mart = IncrementalOrderSummary(str(tmp_path), *dimension_dfs)
    mart.merge(line_items_df.filter(initial_filter), batch=1)
    initial_rows = mart.read().collect()

    with pytest.raises(Exception, match="made up for the test"):
        mart.merge(fail_on_read(incremental_df), batch=2)
    reopened_mart = IncrementalOrderSummary(str(tmp_path), *dimension_dfs)
    assert_rows(reopened_mart.read(), initial_rows)

    reopened_mart.merge(incremental_df, batch=2)
    reopened_mart.merge(incremental_df, batch=2)
    assert_matches_sql(
        reopened_mart.read(), warehouse_sql.ORDER_SUMMARY_UPSERT, awkward_dir
    )


def test_task_retries_do_not_double_count_rows(spark, awkward_dir, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    line_items_df, *dimension_dfs = read_staged(spark, awkward_dir, *SALES_INPUTS)
    mart = IncrementalOrderSummary(str(tmp_path), *dimension_dfs)
    for batch_id, predicate in enumerate(("IS NULL", "IS NOT NULL")):
        batch_df = line_items_df.filter(f"ship_date {predicate}")
        mart.merge(
            batch_df.mapInArrow(fail_at_end_of_first_attempt, batch_df.schema), batch_id
        )
    assert_matches_sql(
        mart.read().drop("action"), warehouse_sql.ORDER_SUMMARY, awkward_dir
    )


def test_customer_value_recovers_from_failure_between_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    line_items_df, orders_df, *dimension_dfs = read_staged(
        spark, awkward_dir, *SALES_INPUTS
    )
    initial_filter = "order_date < DATE '2023-12-01'"
    incremental_df = orders_df.filter(f"({initial_filter}) IS NOT TRUE")
    mart = IncrementalCustomerValue(str(tmp_path), *dimension_dfs)
    mart.merge(line_items_df, orders_df.filter(initial_filter), batch=1)
    initial_rows = mart.read().collect()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        mart.merge(line_items_df, incremental_df, batch=2)
    reopened_mart = IncrementalCustomerValue(str(tmp_path), *dimension_dfs)
    assert_rows(reopened_mart.read(), initial_rows)

    reopened_mart.merge(line_items_df, incremental_df, batch=2)
    reopened_mart.merge(line_items_df, incremental_df, batch=2)
    assert_matches_sql(
        reopened_mart.read(), warehouse_sql.CUSTOMER_VALUE_UPSERT, awkward_dir
    )
