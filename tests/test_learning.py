"""Tests for ML predictions: holdout accuracy, data leakage and edge-case coverage."""

from datetime import date

import numpy
import pandas
import pytest
from pyspark.sql import functions as F

from martworks.operators.learning.customers import forecast_customer_value
from martworks.operators.learning.late_delivery import (
    LateDeliveryModel,
    enrich_order_lines,
)
from martworks.operators.learning.revenue import forecast_revenue
from martworks.operators.warehouse.models import SALES_INPUTS, SUPPLIERS
from martworks.plans import forecasts
from martworks.plans.inputs import read_staged
from martworks.plans.warehouse_sql import NET_REVENUE_EXPR, SALES_LINES_JOIN
from tests.compare import assert_matches_sql

CUTOFF = date(2023, 1, 1)

# Reference SQL for each query's fact columns. The last column, the prediction, is excluded.
EXPECTED_FACTS_SQL = {
    forecasts.late_delivery_prediction: """
        SELECT orderkey AS order_id, linenumber AS line_number, receiptdate > commitdate AS was_late
        FROM src_lineitem JOIN src_orders USING (orderkey) WHERE year(orderdate) >= 2023
    """,
    forecasts.customer_value_forecast: f"""
        SELECT custkey AS customer_id,
            ifnull(sum({NET_REVENUE_EXPR}) FILTER (year(orderdate) < 2023), 0)::DOUBLE AS past_net_revenue,
            ifnull(sum({NET_REVENUE_EXPR}) FILTER (year(orderdate) = 2023), 0)::DOUBLE AS actual_net_revenue
        FROM src_customer JOIN src_orders USING (custkey) LEFT JOIN src_lineitem l USING (orderkey)
        GROUP BY custkey HAVING min(year(orderdate)) < 2023
    """,
    forecasts.revenue_forecast: f"""
        SELECT region_name, month_start, (
            SELECT ifnull(sum({NET_REVENUE_EXPR}), 0) FROM {SALES_LINES_JOIN}
            WHERE r_name = region_name AND date_trunc('month', orderdate) = month_start
        )::DOUBLE AS actual_net_revenue
        FROM (
            SELECT r_name AS region_name, make_date(2023, unnest(range(1, 13)), 1) AS month_start
            FROM region
        )
    """,
    forecasts.customer_segments: """
        SELECT custkey AS customer_id,
            (max(max(orderdate)) OVER () - max(orderdate))::INT AS recency_days,
            count(*) AS order_count, ifnull(sum(totalprice), 0)::DOUBLE AS total_spend
        FROM src_orders JOIN src_customer USING (custkey) WHERE orderdate IS NOT NULL
        GROUP BY custkey
    """,
}


def _run_and_validate(spark, query, data_dir) -> pandas.DataFrame:
    result_df = query(spark, data_dir)
    prediction_col = result_df.columns[-1]
    assert_matches_sql(
        result_df.drop(prediction_col), EXPECTED_FACTS_SQL[query], data_dir
    )
    result_pdf = result_df.toPandas()
    assert (
        numpy.isfinite(result_pdf[prediction_col]).all()
        and (result_pdf[prediction_col] >= 0).all()
    )
    return result_pdf


@pytest.mark.parametrize("query", EXPECTED_FACTS_SQL, ids=lambda query: query.__name__)
def test_every_edge_case_row_gets_a_prediction(spark, awkward_dir, query):
    _run_and_validate(spark, query, awkward_dir)


@pytest.mark.parametrize("query", EXPECTED_FACTS_SQL, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_late_delivery_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    predictions = _run_and_validate(
        spark, forecasts.late_delivery_prediction, medium_dir
    )
    labeled = predictions.dropna(subset="was_late")
    is_late = labeled.was_late.astype(bool)
    rank_sum = labeled.late_probability.rank()[is_late].sum()
    auc = (rank_sum - is_late.sum() * (is_late.sum() + 1) / 2) / (
        is_late.sum() * (~is_late).sum()
    )
    assert auc >= 0.78
    assert abs(labeled.late_probability.mean() - is_late.mean()) <= 0.05


def test_customer_forecast_correlates_with_actual_revenue(spark, medium_dir):
    predictions = _run_and_validate(
        spark, forecasts.customer_value_forecast, medium_dir
    )
    predicted = predictions.predicted_net_revenue
    actual = predictions.actual_net_revenue
    assert predicted.rank().corr(actual.rank()) >= 0.45
    assert 0.5 <= predicted.sum() / actual.sum() <= 2


def test_revenue_forecast_error_is_within_20_percent(spark, large_dir):
    predictions = _run_and_validate(spark, forecasts.revenue_forecast, large_dir)
    error = (
        (predictions.forecast_net_revenue - predictions.actual_net_revenue).abs().sum()
    )
    assert error <= 0.2 * predictions.actual_net_revenue.sum()


def test_customer_segments_are_compact_and_converged(spark, medium_dir):
    customers = _run_and_validate(spark, forecasts.customer_segments, medium_dir)
    log_spend = numpy.log1p(customers.total_spend.clip(lower=0))
    features = numpy.column_stack(
        [customers.recency_days, numpy.log(customers.order_count), log_spend]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(customers.segment.unique()) == [0, 1, 2, 3, 4]
    centroids = numpy.array(
        [features[customers.segment == s].mean(axis=0) for s in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == customers.segment).mean() >= 0.95
    assert ((features - centroids[customers.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def _assert_same_predictions(left_df, right_df, column):
    values = [
        sorted(row[0] for row in df.select(column).collect())
        for df in (left_df, right_df)
    ]
    assert values[0] == pytest.approx(values[1], rel=1e-6)


def test_forecasts_do_not_leak_future_orders(spark, small_dir):
    lines, orders, customers, *geography = read_staged(spark, small_dir, *SALES_INPUTS)
    histories = (orders, orders.where(F.col("order_date") < CUTOFF))
    values = (
        forecast_customer_value(lines, history, customers, CUTOFF)
        for history in histories
    )
    _assert_same_predictions(*values, "predicted_net_revenue")
    revenues = (
        forecast_revenue(lines, history, customers, *geography, 2023)
        for history in histories
    )
    _assert_same_predictions(*revenues, "forecast_net_revenue")


def test_late_delivery_model_has_no_target_leakage(spark, small_dir):
    staged = read_staged(spark, small_dir, *SALES_INPUTS, SUPPLIERS)
    lines, orders, customers, nations, _, suppliers = staged
    enriched_df = enrich_order_lines(lines, orders, customers, suppliers, nations)
    is_holdout = F.col("order_date") >= CUTOFF
    outcome_cols = [
        "ship_date",
        "receipt_date",
        "return_flag",
        "line_status",
        "order_status",
    ]
    masked_df = enriched_df.withColumns(
        {name: F.when(~is_holdout, F.col(name)) for name in outcome_cols}
    )
    scores = (
        LateDeliveryModel.train(df, CUTOFF).score(df.where(is_holdout))
        for df in (enriched_df, masked_df)
    )
    _assert_same_predictions(*scores, "late_probability")


def test_late_probability_keeps_decreasing_for_long_lead_times(spark, small_dir):
    staged = read_staged(spark, small_dir, *SALES_INPUTS, SUPPLIERS)
    lines, orders, customers, nations, _, suppliers = staged
    enriched_df = enrich_order_lines(lines, orders, customers, suppliers, nations)
    commit_dates = F.explode(
        F.array(*(F.date_add("order_date", days) for days in (60, 180, 200, 400)))
    )
    test_df = (
        enriched_df.dropna(subset="order_date")
        .limit(1)
        .withColumn("commit_date", commit_dates)
    )
    scored_df = (
        LateDeliveryModel.train(enriched_df, CUTOFF)
        .score(test_df)
        .orderBy("commit_date")
    )
    probabilities = [row.late_probability for row in scored_df.collect()]
    assert probabilities == sorted(set(probabilities), reverse=True)
