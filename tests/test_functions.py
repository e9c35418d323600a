"""Test column expressions that operators rely on for exact results."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from martworks.functions import times
from martworks.functions.measures import sum_net_amounts, sum_columns
from martworks.operators.warehouse.sales import aggregate_lines
from tests.compare import assert_rows


def test_sum_beyond_double_precision_is_exact_regardless_of_partitioning(spark):
    lines = spark.range(200_000).selectExpr(
        "id",
        "CAST(pmod(xxhash64(id), 999999999999) / 100 AS DECIMAL(12,2)) AS extended_price",
        "CAST(id % 11 / 100 AS DECIMAL(4,2)) AS discount",
        *(
            f"NULL AS {unused_column}"
            for unused_column in ("line_number", "quantity", "tax")
        ),
    )
    exact_total = sum(
        line.extended_price * (1 - line.discount) for line in lines.collect()
    )
    assert exact_total * 10**4 > 2**53
    for num_orders, num_partitions in ((1, 3), (5000, 7)):
        repartitioned_df = lines.repartition(num_partitions).withColumn(
            "order_id", F.col("id") % num_orders
        )
        subtotals = aggregate_lines(repartitioned_df, "order_id")
        assert subtotals.agg(*sum_columns("net_revenue")).first()[0] == exact_total


def test_offsetting_amounts_sum_to_exactly_zero(spark):
    amounts = spark.range(1).select(F.explode(F.lit([0.1, 0.2, -0.3])).alias("amount"))
    assert amounts.agg(sum_net_amounts("amount")).first()[0] == 0


def test_time_buckets_ignore_dst_and_floor_pre_epoch_timestamps(spark):
    hour = timedelta(hours=1)
    literals = [
        "2024-03-10 02:30:00",
        "2024-11-03 01:59:59.999999",
        "1969-12-31 23:59:59.999999",
    ]
    timestamps = spark.range(1).select(
        F.explode(F.lit(literals).cast("array<timestamp_ntz>")).alias("t")
    )
    bucket_starts = timestamps.select(
        times.slot_start(times.time_bucket(F.col("t"), hour), hour)
    )
    expected = [
        datetime(2024, 3, 10, 2),
        datetime(2024, 11, 3, 1),
        datetime(1969, 12, 31, 23),
    ]
    assert_rows(bucket_starts, [(start,) for start in expected])
