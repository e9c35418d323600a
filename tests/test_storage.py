"""Tests for versioned tables, the key ledger, scratch storage and the SQL script runner."""

import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from martworks.jobs.sql_scripts import ScriptError, run_scripts
from martworks.storage import files
from martworks.storage.keyed import KeyedTable, build_key_pushdown_filter
from martworks.storage.ledger import KeyLedger
from martworks.storage.metastore import Schema
from martworks.storage.scratch import (
    Checkpoint,
    materialize,
    releases_scratch,
    get_checkpoint_dir,
    temporary_scratch,
)
from martworks.storage.versioned import MAX_FOLDERS, VersionedTable
from tests.builders import fail_on_read
from tests.compare import assert_rows


def _ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def _make_partitioned_table(spark, table_dir) -> VersionedTable:
    return VersionedTable(spark, str(table_dir), "id BIGINT", F.expr("id DIV 10"))


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    assert _ids(_make_partitioned_table(spark, tmp_path).read()) == []
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = _make_partitioned_table(spark, tmp_path)
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made up for the test"):
        table.replace(spark.range(5, 9).union(fail_on_read(spark.range(1))))
    assert _ids(_make_partitioned_table(spark, tmp_path).read()) == [0, 1, 2]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = _make_partitioned_table(spark, tmp_path)
    table.replace(spark.range(8, 12))
    unaffected_files = table.read(["0"]).inputFiles()
    table.merge(spark.range(11, 13), lambda df: df.distinct())
    assert _ids(table.read()) == [8, 9, 10, 11, 12]
    assert table.last_changed() == ["1"]
    assert table.read(["0"]).inputFiles() == unaffected_files


def test_batch_append_is_idempotent_across_restarts(spark, tmp_path):
    for batch_id in (0, 0, 1, 0, 1):
        _make_partitioned_table(spark, tmp_path).append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    assert _ids(_make_partitioned_table(spark, tmp_path).read()) == [0, 1]


def test_partition_values_support_special_characters_and_null(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "name STRING", F.col("name"))
    names = ["a/b=c", "50% *", "[ü]{x}", None]
    table.replace(spark.createDataFrame([(name,) for name in names], "name STRING"))
    assert_rows(table.read(), [(name,) for name in names])
    assert_rows(table.read(["50% *"]), [("50% *",)])


def test_discard_superseded_removes_only_folders_written_by_same_instance(
    spark, tmp_path
):
    _make_partitioned_table(spark, tmp_path).replace(spark.range(1))
    table = _make_partitioned_table(spark, tmp_path)
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    table.discard_superseded()
    assert [table.is_readable(version) for version in (1, 2, 3)] == [True, False, True]
    assert len(table.unused_folders()) == 1
    with pytest.raises(FileNotFoundError):
        table.restore(2)
    table.restore(1)
    assert _ids(table.read()) == [0]


def test_managed_folder_rejects_removal_outside_its_root(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        files.ManagedFolder(spark, str(tmp_path), "test").remove("..")
    assert tmp_path.exists()


def test_conflicting_write_fails_and_preserves_concurrent_commit(spark, tmp_path):
    table = _make_partitioned_table(spark, tmp_path)
    table.replace(spark.range(1))

    def combine_with_concurrent_write(df):
        _make_partitioned_table(spark, tmp_path).append(spark.range(2, 3))
        return df

    with pytest.raises(FileExistsError):
        table.merge(spark.range(1, 2), combine_with_concurrent_write)
    assert _ids(table.read()) == [0, 2]


def test_compaction_preserves_rows_and_batch_id(spark, tmp_path):
    table = _make_partitioned_table(spark, tmp_path)
    for batch_id in range(3):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    table.compact(max_folders=2)
    assert len(table.version().folders_of()) == 1
    assert _ids(table.read()) == [0, 1, 2] and table.has_batch(2)


def test_keyed_table_compacts_small_upserts_without_rewriting_base_files(
    spark, tmp_path
):
    def make_df(start: int, end: int, value: int):
        return spark.range(start, end, 1, 1).selectExpr("id", f"{value} AS value")

    table = KeyedTable(spark, str(tmp_path), "id BIGINT, value INT", ["id"])
    table.upsert(make_df(0, 50_000, 0))
    base_files = set(table.read().inputFiles())
    for i in range(1, MAX_FOLDERS + 2):
        table.upsert(make_df(0, 2, i), removed=make_df(100 + i, 101 + i, 0))
    assert len(table.changes.version().folders_of()) == 3
    assert base_files < set(table.read().inputFiles())
    assert table.read().count() == 50_000 - MAX_FOLDERS - 1
    lookup_keys_df = spark.range(1, 202, 100)
    assert_rows(table.read(lookup_keys_df), [(1, MAX_FOLDERS + 1), (201, 0)])


@pytest.mark.parametrize("count", [1, 9], ids=["marked", "rewritten"])
def test_removing_keys_preserves_concurrently_inserted_row(
    spark, tmp_path, monkeypatch, count
):
    table, concurrent_writer = (
        KeyedTable(spark, str(tmp_path), "id BIGINT", ["id"]) for _ in range(2)
    )
    table.upsert(spark.range(10))
    original_draft = table.changes._draft

    def draft_with_concurrent_write(*args, **kwargs):
        concurrent_writer.upsert(spark.range(10, 11))
        return original_draft(*args, **kwargs)

    monkeypatch.setattr(table.changes, "_draft", draft_with_concurrent_write)
    table.remove(spark.range(count))
    assert _ids(table.read()) == list(range(count, 11))


def test_outlier_key_does_not_widen_pushdown_filter(spark):
    batch_df = spark.range(99_000, 99_500).union(spark.range(7, 8))
    assert (
        spark.range(100_000).filter(build_key_pushdown_filter(batch_df, "id")).count()
        == 501
    )


def test_releases_scratch_deletes_intermediates_not_referenced_by_result(spark):
    intermediate_dfs = []

    @releases_scratch
    def double_ids():
        intermediate_dfs.append(materialize(spark.range(3, numPartitions=1)))
        return materialize(intermediate_dfs[0].selectExpr("2 * id AS id"))

    assert _ids(double_ids()) == [0, 2, 4]
    assert not files.exists(spark, intermediate_dfs[0].inputFiles()[0])


def test_ledger_deduplicates_keys_and_returns_same_keys_on_replay(spark, tmp_path):
    ledger = KeyLedger(spark, str(tmp_path), "id BIGINT", sort_by="id")
    assert _ids(ledger.admit(spark.range(3), 0)) == [0, 1, 2]
    assert _ids(ledger.admit(spark.range(1, 5), 1)) == [3, 4]
    assert _ids(ledger.admit(spark.range(1, 5), 1)) == [3, 4]


def test_checkpoint_is_stored_in_checkpoint_dir_until_released(spark):
    checkpoint = Checkpoint(spark.range(5, numPartitions=1))
    assert _ids(checkpoint.rows) == [0, 1, 2, 3, 4]
    (file,) = checkpoint.rows.inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file
    checkpoint.release()
    assert not files.exists(spark, file)


def test_temporary_scratch_removes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(1, numPartitions=1))
    with temporary_scratch():
        (scoped_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert not files.exists(spark, scoped_file) and _ids(outer_df) == [0]


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_create_table_is_idempotent_and_uses_schema_location(spark, tmp_path):
    schema = Schema(spark, f"test_{uuid.uuid4().hex}", str(tmp_path))
    for start in (0, 1):
        schema.create()
        schema.create_table("numbers", "id BIGINT")
        schema.append("numbers", spark.range(start, start + 1))
    assert _ids(schema.read("numbers")) == [0, 1]
    assert all(str(tmp_path) in file for file in schema.read("numbers").inputFiles())


@pytest.fixture
def script_parameters(tmp_path) -> dict[str, str]:
    (tmp_path / "1_setup.sql").write_text(
        "CREATE TABLE IF NOT EXISTS IDENTIFIER(:t) (id BIGINT) USING parquet;\n ; \n"
        "INSERT INTO IDENTIFIER(:t) SELECT count(*) FROM IDENTIFIER(:t);"
    )
    return {"t": f"test_{uuid.uuid4().hex}"}


def test_scripts_run_in_filename_order_and_non_sql_files_are_ignored(
    spark, tmp_path, script_parameters
):
    (tmp_path / "2_report.sql").write_text("SELECT id + 7 AS id FROM IDENTIFIER(:t)")
    (tmp_path / "0_notes.txt").write_text("not SQL")
    assert _ids(run_scripts(spark, str(tmp_path), script_parameters)) == [7]


def test_failed_query_aborts_run_and_restart_reruns_from_first_script(
    spark, tmp_path, script_parameters
):
    (tmp_path / "2_check.sql").write_text(
        "SELECT assert_true(count(*) = 3) FROM IDENTIFIER(:t)"
    )
    (tmp_path / "3_mark.sql").write_text("INSERT INTO IDENTIFIER(:t) VALUES (99)")
    with pytest.raises(ScriptError, match="2_check.sql"):
        run_scripts(spark, str(tmp_path), script_parameters)
    assert _ids(spark.table(script_parameters["t"])) == [0]
    run_scripts(spark, str(tmp_path), script_parameters, restarts=1)
    assert _ids(spark.table(script_parameters["t"])) == [0, 1, 2, 99]


def test_run_scripts_raises_when_no_scripts_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_scripts(spark, str(tmp_path))
