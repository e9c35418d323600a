"""Test that approximate aggregates match exact results within their stated error bounds."""

import bisect

import pytest

from martworks.plans import logs, logs_sql, quality, reports, reports_sql
from tests.compare import connect_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_column_profile(spark, data_dir):
    profile = quality.source_column_profile(spark, data_dir).collect()
    assert len(profile) == 54
    connection = connect_duckdb(data_dir)
    for row in profile:
        column = f'"{row.column_name}"'
        sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {row.table_name}"
        total, non_null, distinct = connection.sql(sql).fetchall()[0]
        assert (row.row_count, row.null_count) == (total, total - non_null)
        assert (
            _is_close(row.distinct_estimate, distinct)
            and row.distinct_estimate <= non_null
        )


def test_revenue_reach(spark, data_dir):
    exact_rows = (
        connect_duckdb(data_dir).sql(reports_sql.EXACT_REVENUE_REACH).fetchall()
    )
    exact = {row[:4]: row[4:] for row in exact_rows}
    estimated_rows = reports.revenue_reach_approx(spark, data_dir).collect()
    estimated = {row[:4]: row[4:] for row in estimated_rows}
    assert estimated.keys() == exact.keys()
    assert all(all(map(_is_close, estimated[group], exact[group])) for group in exact)


def test_lag_quantiles(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in connect_duckdb(data_dir).sql(logs_sql.SORTED_LOG_LAGS).fetchall()
    }
    estimated = logs.log_lag_quantiles(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        lags = exact[row[:2]]
        assert (row.row_count, row.max_lag_us) == (len(lags), lags[-1])
        assert row.p50_lag_us <= row.p95_lag_us <= row.p99_lag_us
        for quantile, value in zip((0.5, 0.95, 0.99), row[4:]):
            ranks = range(
                bisect.bisect_left(lags, value) + 1,
                bisect.bisect_right(lags, value) + 1,
            )
            assert any(
                abs(rank - quantile * len(lags)) <= 1 + 0.002 * len(lags)
                for rank in ranks
            )
