"""Tests for writing many small text partitions to a mounted file system."""

import pytest
from pyspark.sql import DataFrameWriter

from martworks.jobs.artifacts import ArtifactStore
from martworks.storage import mounted
from tests.builders import fail_on_read, result, table, make_upload
from tests.compare import assert_rows


def _lines(spark):
    ids_df = spark.range(900, numPartitions=4)
    return ids_df.selectExpr(
        "concat('f=', id DIV 300) AS folder", "concat('ü ', id) AS line"
    )


def test_part_files_preserve_order_and_pass_spark_checksum_validation(spark, tmp_path):
    mounted.write_lines(_lines(spark), tmp_path)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["f=0", "f=1", "f=2"]
    assert len(list(tmp_path.glob("*/.part-*.crc"))) == 6
    text = b"".join(
        part.read_bytes() for part in sorted(tmp_path.glob("*/part-*"))
    ).decode()
    assert text == "".join(f"ü {number}\n" for number in range(900))
    actual_df = spark.read.text(str(tmp_path)).selectExpr("concat('f=', f)", "value")
    assert_rows(actual_df, _lines(spark).collect())


def test_no_part_files_are_committed_if_a_task_fails(spark, tmp_path):
    with pytest.raises(Exception, match="made up for the test"):
        mounted.write_lines(_lines(spark).union(fail_on_read(_lines(spark))), tmp_path)
    assert not list(tmp_path.glob("f=*"))


def test_publish_bypasses_spark_text_writer_to_avoid_per_file_subprocesses(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(DataFrameWriter, "text")
    uploads = [
        make_upload(n, "r", "a", result("m"), project=f"p{n}") for n in range(50)
    ]
    nodes = table(spark, "manifest_nodes")
    crawls = table(spark, "catalog_crawls")
    ArtifactStore(spark, str(tmp_path)).publish(
        table(spark, "run_shards", *uploads), nodes, crawls
    )
    assert len({part.parent for part in tmp_path.glob("project=*/*/*/part-*")}) == 150
