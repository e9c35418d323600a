"""Approximate distinct counts using compact, mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns
from martworks.functions.measures import coalesce_zero, sum_columns
from martworks.operators.warehouse.sales import (
    join_lines_with_customers,
    with_geography,
)

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
MERGE_TASKS = 256
REACH_KEYS = ("customer", "order", "part")


def _estimate(sketch_col: str) -> Column:
    return F.expr(f"hll_sketch_estimate(hll_union_agg(`{sketch_col}`))")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column in a single scan.

    Values are hashed before sketching to support all data types and empty strings. Per-partition
    sketches are merged in two stages because there can be too many for a single task.
    """
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"count(`{name}`) AS filled"),
            F.expr(
                f"hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), NULL), {SKETCH_BITS}) AS sketch"
            ),
        )
        for name in df.columns
    ]
    agg_exprs = alias_columns(row_count=F.count("*"), profiles=F.array(*profiles))
    partial_profiles = (
        df.withColumn("_merger", F.spark_partition_id() % MERGE_TASKS)
        .groupBy("_merger")
        .agg(*agg_exprs)
        .drop("_merger")
    )
    # A global aggregate over no rows returns one row of zeros, so empty tables are still profiled.
    empty_profile = df.limit(0).agg(*agg_exprs)
    return (
        partial_profiles.unionByName(empty_profile)
        .select("row_count", F.inline("profiles"))
        .groupBy("column_name")
        .agg(
            *alias_columns(
                row_count=F.sum("row_count"),
                null_count=F.sum("row_count") - F.sum("filled"),
                distinct_estimate=F.least(_estimate("sketch"), F.sum("filled")),
            )
        )
    )


def build_monthly_reach_sketches(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Build line counts and customer, order and part sketches per nation and order month."""
    sales = join_lines_with_customers(
        lines, orders.filter("order_date IS NOT NULL"), customers
    )
    monthly_sketches = sales.groupBy(
        "nation_id", F.trunc("order_date", "month").alias("month")
    ).agg(
        F.count("*").alias("line_count"),
        *(
            F.hll_sketch_agg(f"{key}_id", SKETCH_BITS).alias(f"{key}_sketch")
            for key in REACH_KEYS
        ),
    )
    return with_geography(monthly_sketches, nations, regions)


def estimate_reach_by_region(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into estimates by region and year, by region and overall."""
    grains = F.lit(["year", "region", "total"])
    totals = (
        monthly_sketches.withColumn("order_year", F.year("month"))
        .rollup("region_name", "order_year")
        .agg(
            F.get(grains, F.bit_count(F.grouping_id())).alias("grain"),
            *sum_columns("line_count"),
            *(
                coalesce_zero(_estimate(f"{key}_sketch")).alias(f"{key}_estimate")
                for key in REACH_KEYS
            ),
        )
    )
    return totals.select("grain", *totals.drop("grain").columns)
