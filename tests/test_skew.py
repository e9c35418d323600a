"""Tests that the skew helpers return exact results and distribute hot keys across tasks."""

import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martworks.operators import skew
from martworks.operators.warehouse.models import MARTS
from martworks.plans import quality
from martworks.plans.inputs import read_staged
from martworks.storage.scratch import materialize
from tests.builders import explain_plan
from tests.compare import assert_rows

# Make Spark plan a few thousand rows as if the table were too large to broadcast.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
ROW_COUNT = 12_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key -1."""
    session = spark.newSession()
    for name, value in LARGE_TABLE_SETTINGS.items():
        session.conf.set(name, value)
    return session.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, -1, pmod(xxhash64(id), 2000)) AS key",
        "CAST(xxhash64(id, 1) % 3000 / 4 AS DECIMAL(12,2)) AS value",
    )


def _max_partition_size(df) -> int:
    rows_with_partition = df.withColumn("task", F.spark_partition_id()).collect()
    partition_sizes = defaultdict(int)
    for row in rows_with_partition:
        partition_sizes[row.task] += 1
    return max(partition_sizes.values())


def test_skew_aware_join_splits_hot_key_unlike_plain_join(rows):
    counts = rows.groupBy("key").count()
    assert _max_partition_size(rows.join(counts, "key")) >= ROW_COUNT / 3
    assert (
        _max_partition_size(skew.skew_aware_join(rows, counts, "key")) < ROW_COUNT / 8
    )
    assert_rows(
        skew.skew_aware_join(rows, counts, "key"), rows.join(counts, "key").collect()
    )


@pytest.mark.parametrize(
    "name", ["order_summary", "customer_lifetime_value", "shipping_analysis"]
)
def test_marts_use_skew_join_for_hot_order_or_customer(rows, medium_dir, capsys, name):
    lines, orders, *other_inputs = read_staged(
        rows.sparkSession, medium_dir, *MARTS[name].reads
    )
    hot_order = orders.filter("customer_id IS NOT NULL").first()

    def inject_skew(df, key):
        is_sampled = F.xxhash64(*df.columns) % 3 == 0
        skewed_df = df.withColumn(
            key, F.when(is_sampled, hot_order[key]).otherwise(F.col(key))
        )
        return materialize(skewed_df.repartition(8))

    lines = inject_skew(lines, "order_id")
    orders = inject_skew(orders, "customer_id")
    mart = MARTS[name].compute(lines, orders, *other_inputs)
    mart.collect()
    mart.explain()
    assert re.search(r"skew=true\) \[(order|customer)_id", capsys.readouterr().out)


def test_salting_splits_only_hot_keys_and_colocates_equal_values(rows, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", 500)
    salted_df = skew.with_salt(rows, "key", "value", rows.groupBy("key").count())
    salt_counts = salted_df.groupBy("key").agg(
        F.count_distinct("share").alias("shares")
    )
    assert_rows(salt_counts.filter("shares > 1"), [(-1, 8)])
    assert salted_df.drop("id").distinct().count() == rows.drop("id").distinct().count()


@pytest.mark.parametrize("name", ["customer_lifetime_value", "supplier_performance"])
def test_marts_count_distinct_ids_without_per_id_shuffle(
    rows, small_dir, monkeypatch, name
):
    inputs = read_staged(rows.sparkSession, small_dir, *MARTS[name].reads)
    mart = MARTS[name].compute(*inputs)
    per_id_shuffle = (
        r"hashpartitioning\((customer_id#\d+L, [^)]*part_id|supplier_id#\d+L, order_id)"
    )
    assert not re.search(per_id_shuffle, explain_plan(mart))
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", 5)
    assert_rows(MARTS[name].compute(*inputs), mart.collect())


def test_skew_aware_join_rejects_mismatched_key_types(rows):
    with pytest.raises(TypeError):
        skew.skew_aware_join(rows, rows.selectExpr("int(key) AS key"), "key")


def test_with_position_matches_row_number_window(rows):
    position = F.row_number().over(Window.partitionBy("key").orderBy("value", "id")) - 1
    actual_df = skew.with_position(rows, ["key"], ["value", "id"], "position")
    assert_rows(actual_df, rows.withColumn("position", position).collect())


@pytest.mark.parametrize("size", [60, 400, ROW_COUNT])
def test_with_preceding_values_matches_sliding_window(rows, size):
    rows = rows.filter(f"id < {size}").withColumn("id", F.col("id") * 10**12)
    window = Window.partitionBy("key").orderBy("id").rowsBetween(-5, -1)
    actual_df = skew.with_preceding_values(rows, ["key"], "id", "value", 5)
    assert _max_partition_size(actual_df) < ROW_COUNT / 4
    assert_rows(
        actual_df,
        rows.withColumn("preceding", F.collect_list("value").over(window)).collect(),
    )


def test_median_is_exact(rows):
    values_by_key = defaultdict(list)
    for row in rows.collect():
        values_by_key[row.key].append(row.value)
    expected = [
        (key, float(statistics.median(group))) for key, group in values_by_key.items()
    ]
    assert_rows(skew.median_per_key(rows, ["key"], "value", bucket_width=50), expected)


def test_salted_join_distributes_hot_key_output_across_tasks(rows):
    out_edges = rows.select("key", "id")
    in_edges = rows.filter("id < 90").selectExpr("key", "id AS origin")
    plain_df = out_edges.join(in_edges, "key")
    salted_df = skew.salted_join(out_edges, in_edges, "key")
    # At the default threshold, the hot key's input partition is too small for AQE to split.
    rows.sparkSession.conf.unset(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    assert (
        _max_partition_size(plain_df)
        > 0.99 * plain_df.count()
        > 4 * _max_partition_size(salted_df)
    )
    assert salted_df.exceptAll(plain_df).union(plain_df.exceptAll(salted_df)).isEmpty()


@pytest.mark.parametrize("count", [1, 100, ROW_COUNT + 1])
def test_get_n_smallest_rows_filters_by_upper_bound_and_matches_sort_limit(rows, count):
    sort_key = F.struct("key", "id")
    actual_df = skew.get_n_smallest_rows(rows, sort_key, count)
    assert_rows(actual_df, rows.orderBy(sort_key).limit(count).collect())
    assert re.search(
        r"Condition : coalesce\(\(_order#\d+ <= Subquery", explain_plan(actual_df)
    )


def test_mart_reconciliation_reads_two_checkpointed_line_item_aggregates(
    spark, small_dir
):
    input_files = quality.mart_reconciliation(spark, small_dir).inputFiles()
    assert not [file for file in input_files if "src_lineitem" in file]
    assert (
        len({file.rsplit("/", 1)[0] for file in input_files if "checkpoint_" in file})
        == 2
    )
