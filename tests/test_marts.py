"""Tests for the marts using a small dataset with hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from martworks.operators.warehouse.models import MARTS
from martworks.operators.warehouse.staging import STAGING_MODELS
from martworks.plans.inputs import read_staged
from tests.builders import table
from tests.compare import assert_rows

NEW_YEAR = date(2024, 1, 1)


def _make_line_item(
    order_id,
    line_number,
    part_id,
    quantity,
    price,
    discount,
    tax,
    return_flag,
    ship_day,
    receipt_day,
):
    return {
        "orderkey": order_id,
        "linenumber": line_number,
        "partkey": part_id,
        "suppkey": 1,
        "quantity": quantity,
        "extendedprice": price,
        "discount": Decimal(discount),
        "tax": Decimal(tax),
        "returnflag": return_flag,
        "shipmode": "AIR",
        "shipdate": date(2024, 1, ship_day),
        "commitdate": date(2024, 1, 5),
        "receiptdate": receipt_day and date(2024, 1, receipt_day),
    }


# Customer 2 has no orders, order 12 has no lines, supplier 2 has no sales, part 3 has no supplier.
RAW_TABLES = {
    "region": [{"r_regionkey": 0, "r_name": "R"}],
    "nation": [{"n_nationkey": 0, "n_name": "N", "n_regionkey": 0}],
    "src_customer": [
        {"custkey": key, "name": f"c{key}", "nationkey": 0} for key in (1, 2)
    ],
    "src_supplier": [
        {"suppkey": key, "name": f"s{key}", "nationkey": 0} for key in (1, 2)
    ],
    "src_part": [
        {"partkey": k, "type": f"t{k}", "retailprice": 10 + 10 * k} for k in (1, 2, 3)
    ],
    "src_partsupp": [
        {
            "partkey": part_id,
            "suppkey": supplier_id,
            "availqty": stock,
            "supplycost": cost,
        }
        for part_id, supplier_id, stock, cost in [
            (1, 1, 100, 8),
            (1, 2, 10, 14),
            (2, 1, 50, 2),
        ]
    ],
    "src_orders": [
        {"orderkey": key, "custkey": 1, "totalprice": price, "orderdate": NEW_YEAR}
        for key, price in [(10, 100), (11, 400), (12, 600)]
    ],
    "src_lineitem": [
        _make_line_item(10, 1, 1, 1, 100, "0.10", "0.05", "R", 2, 6),
        _make_line_item(10, 2, 1, 2, 200, "0", "0", "N", 3, 5),
        _make_line_item(11, 1, 3, 3, 10, "0", "0", None, 4, None),
    ],
}


def _compute_mart(spark, name, raw_tables=RAW_TABLES):
    staging_models = [STAGING_MODELS[model] for model in MARTS[name].reads]
    return MARTS[name].compute(
        *(
            s.apply(table(spark, s.source, *raw_tables[s.source]))
            for s in staging_models
        )
    )


def test_mean_order_value_is_weighted_by_line_count(spark):
    assert_rows(
        _compute_mart(spark, "revenue_by_region"), [("R", "N", 1, 2, 300.0, 200.0)]
    )


def test_order_summary_excludes_orders_without_lines(spark):
    common_fields = (NEW_YEAR, None, None, "c1", None, "N", "R")
    expected = [
        (10, *common_fields, 100.0, 2, 3.0, 300.0, 290.0, 294.5),
        (11, *common_fields, 400.0, 1, 3.0, 10.0, 10.0, 10.0),
    ]
    assert_rows(_compute_mart(spark, "order_summary"), expected)


def test_lifetime_value_includes_customers_without_orders_and_orders_without_lines(
    spark,
):
    expected = [
        (
            1,
            "c1",
            None,
            "N",
            "R",
            None,
            3,
            NEW_YEAR,
            NEW_YEAR,
            300.0,
            6.0,
            300.0,
            100.0,
            3,
            2,
            1,
        ),
        (2, "c2", None, "N", "R", None, 0, None, None, None, None, None, None, 0, 0, 0),
    ]
    assert_rows(_compute_mart(spark, "customer_lifetime_value"), expected)


def test_null_receipt_date_and_return_flag_count_as_on_time_and_not_returned(spark):
    expected = [("AIR", "R", "N", 3, 6.0, 300.0, 3.0, 0.5, 2.0, 1, 1 / 3, 1, 1 / 3)]
    assert_rows(_compute_mart(spark, "shipping_analysis"), expected)


def test_supplier_stock_is_counted_once_per_line_item(spark):
    expected = [(1, "s1", "N", "R", 1, 3.0, 300.0, 290.0, 150.0, 8.0, 8.0, 200)]
    assert_rows(_compute_mart(spark, "supplier_performance"), expected)


def test_duplicate_partsupp_rows_double_sums_but_not_means_or_distinct_counts(spark):
    raw_tables = RAW_TABLES | {"src_partsupp": RAW_TABLES["src_partsupp"] * 2}
    expected = [(1, "s1", "N", "R", 1, 6.0, 600.0, 580.0, 150.0, 8.0, 8.0, 400)]
    assert_rows(_compute_mart(spark, "supplier_performance", raw_tables), expected)


def test_unsold_partsupp_row_has_unit_weight_and_zero_sales(spark):
    expected = [
        (
            "t1",
            None,
            None,
            None,
            1,
            20.0,
            20.0,
            20.0,
            2,
            10.0,
            10.0,
            210,
            3.0,
            290.0,
            0.05,
        ),
        ("t2", None, None, None, 1, 30.0, 30.0, 30.0, 1, 2.0, 28.0, 50, 0.0, 0.0, 0.0),
    ]
    assert_rows(_compute_mart(spark, "part_pricing_analysis"), expected)


@pytest.mark.parametrize("name", MARTS)
def test_plan_prunes_comment_columns_and_avoids_slow_operators(
    spark, small_dir, capsys, name
):
    mart = MARTS[name]
    mart.compute(*read_staged(spark, small_dir, *mart.reads)).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema" in plan
    for disallowed in (
        "comment",
        "Python",
        "CartesianProduct",
        "NestedLoop",
        "SortAggregate",
    ):
        assert disallowed not in plan
