"""Tests that marts built together reuse shared aggregates and match standalone builds."""

import re

from martworks.jobs.warehouse import Warehouse
from martworks.operators.warehouse.models import MARTS, SHARED_AGGREGATES
from martworks.operators.warehouse.staging import STAGING_MODELS
from martworks.plans.warehouse import mart_change_audit, mart_publish_versioned
from martworks.plans.warehouse_sql import MART_PUBLISH_VERSIONED
from martworks.session import run_concurrently
from tests import awkward
from tests.compare import assert_matches_sql, assert_rows


def test_each_version_aggregates_orders_once_and_cleans_up_shared_aggregates(
    spark, small_dir, written
):
    mart_change_audit(spark, small_dir)
    plans = "".join(written.values())
    assert len(re.findall(r"keys=\[order_id#\d+L\], functions=\[partial_", plans)) == 2
    deleted_folders = [folder for folder in written if not folder.exists()]
    assert (
        len(deleted_folders)
        == len(written) - 2 * len(MARTS)
        == 2 * len(SHARED_AGGREGATES)
    )


def test_publish_scans_line_items_six_times_per_version(spark, awkward_dir, written):
    history = mart_publish_versioned(spark, awkward_dir)
    scanned_tables = re.findall(
        r"FileScan parquet \S+\.(src_\w+)\[", "".join(written.values())
    )
    assert (
        scanned_tables.count("src_lineitem"),
        scanned_tables.count("src_orders"),
    ) == (2 * 6, 2 * 3)
    assert_matches_sql(history, MART_PUBLISH_VERSIONED, awkward_dir)


def test_shared_build_matches_standalone_with_null_or_duplicate_keys(spark, tmp_path):
    tables = awkward.make_tables(seed=2)
    for name in (
        "src_lineitem",
        "src_orders",
        "src_customer",
        "src_partsupp",
        "src_supplier",
    ):
        rows = tables[name]
        null_keys = {column: None for column in rows[0] if column.endswith("key")}
        tables[name] = [*rows, *rows[::3], rows[0] | null_keys]
    awkward.write_tables(tmp_path, tables)
    warehouse = Warehouse.scratch(spark, str(tmp_path))
    warehouse.build(*STAGING_MODELS)
    warehouse.build_marts()

    def assert_matches_standalone(mart: str) -> None:
        shared_df = warehouse.read(mart)
        standalone_df = warehouse.compute(mart)
        assert shared_df.dtypes == standalone_df.dtypes
        assert_rows(shared_df, standalone_df.collect())

    run_concurrently(spark, assert_matches_standalone, MARTS)
