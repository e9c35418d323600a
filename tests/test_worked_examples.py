"""Reports on a few made-up rows with ties, nulls and boundary values, worked out by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from martworks.plans import catalog, logs, quality, reports, runs
from tests import awkward
from tests.builders import NOON, result, make_upload
from tests.compare import assert_rows

HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
JANUARY = date(2023, 1, 1)
PROMISED = date(2024, 1, 10)
SLOT_MS = 6 * 3600 * 1000
EPOCH = datetime(1970, 1, 1)


def _make_records(columns: str, *rows: tuple) -> list[dict]:
    def exact(value: object) -> object:
        return Decimal(str(value)) if isinstance(value, float) else value

    return [dict(zip(columns.split(), map(exact, row))) for row in rows]


def _make_line_item(
    order, number, part, supplier, quantity, price, discount, mode, days_late, flag
) -> tuple:
    received = None if days_late is None else PROMISED + timedelta(days_late)
    keys = order, number, part, supplier
    return *keys, quantity, price, discount, 0, mode, PROMISED, received, flag


def _make_log_event(
    event_id, pod, ts, severity="ERROR", message=None, received_at=NOON, **task
) -> dict:
    fields = {
        "ts": ts,
        "received_at": received_at,
        "severity": severity,
        "message": message,
    }
    return {"event_id": event_id, "kubernetes": {"pod_name": pod, **task}, **fields}


# Customers 1 and 2 tie at 150. Order 13 has no lines, 14 no known customer, and 99 does not exist.
WAREHOUSE = {
    "region": _make_records("r_regionkey r_name", (0, "R")),
    "nation": _make_records("n_nationkey n_name n_regionkey", (0, "N", 0)),
    "src_customer": _make_records(
        "custkey name nationkey", (1, "a", 0), (2, "b", 0), (3, "c", None)
    ),
    "src_supplier": _make_records(
        "suppkey name nationkey", (1, "s", 0), (2, "t", 7), (3, "u", 0)
    ),
    "src_part": _make_records(
        "partkey type retailprice", (1, "T", 20), (2, None, None)
    ),
    "src_partsupp": _make_records(
        "partkey suppkey availqty supplycost",
        *[
            (1, 1, 10, 8),
            (1, 1, None, 9),
            (1, 2, 0, 4),
            (1, 5, 1, 6),
            (1, 4, 2, 6),
            (2, 2, 3, 1),
        ],
    ),
    "src_orders": _make_records(
        "orderkey custkey totalprice orderdate",
        (10, 1, 100.02, date(2023, 1, 31)),
        (11, 1, 50.02, date(2024, 1, 1)),
        (12, 2, None, None),
        (13, 2, 5, JANUARY),
        (14, 9, 7, JANUARY),
    ),
    "src_lineitem": _make_records(
        "orderkey linenumber partkey suppkey quantity extendedprice discount tax shipmode"
        " commitdate receiptdate returnflag",
        *[_make_line_item(10, 1, 1, 1, 2, 100, 0.5, "AIR", 3, "R")] * 2,
        _make_line_item(11, 1, 1, 2, 1, 50, 0, "AIR", 0, "r"),
        _make_line_item(12, 1, 1, 2, 0, 150, 0, None, 1, "R"),
        _make_line_item(12, None, None, 2, 1, 999, None, "AIR", None, "R"),
        _make_line_item(14, 1, 3, 3, 1, 7, 0, "air", -1, None),
        _make_line_item(99, 1, 3, None, 1, 1, 0, None, None, None),
    ),
}

RUN_RECORDS = {
    "manifest_nodes": _make_records(
        "unique_id project kind depends_on",
        ("m", "p", "model", ["n", "stray", None]),
        ("n", "p", "model", ["m"]),
        ("o", "p", "model", ["o"]),
        ("s", "p", "source", None),
    ),
    "run_shards": [
        make_upload(1, "r", "b", result("m", "error")),
        make_upload(
            2,
            "r",
            "b",
            result("m", execution_time=2),
            result("m", 5, execution_time="3"),
        ),
        make_upload(3, "r", "a", result("n", message="ok"), uploaded_at=NOON + TICK),
        make_upload(4, "r", "B", body="[]"),
        make_upload(5, "r", "B", body="[]"),
        make_upload(
            6,
            "r",
            "c",
            *[result("x", "fail")] * 2,
            result("stray"),
            uploaded_at=NOON + HOUR,
        ),
    ],
}

ID, NAME = ("id", "int"), ("name", None)
CHANGED_COLUMNS = [("name", "text"), NAME, ("ID", "int"), (None, "")]
CATALOG = {
    "catalog_crawls": _make_records(
        "listing_id service crawled_at fqn kind column_list",
        (1, "s", NOON, "t", "view", [NAME]),
        (2, "s", NOON, "t", "table", [ID, NAME]),
        (3, "s", NOON + HOUR, "t", "table", [NAME, ID]),
        (4, "s", NOON + 2 * HOUR, "u", "table", None),
        (5, "s", NOON + 3 * HOUR, "u", "table", []),
        (6, "s", NOON + 3 * HOUR, "t", "table", CHANGED_COLUMNS),
    ),
    "ingestion_events": _make_records(
        "record_id ingestion kind ts_ms state",
        (1, "i", "trigger", 0, None),
        (2, "i", "status", SLOT_MS - 1, "partialSuccess"),
        *[(3, "i", "trigger", 2 * SLOT_MS, None)] * 2,
        (4, "i", "status", 2 * SLOT_MS, "Success"),
        (5, "i", "status", 3 * SLOT_MS, "success"),
    ),
}

LAST_NIGHT = NOON - 12 * HOUR - TICK
TWO_LINES = "Lost  v2\tlink\nconnection TIMEOUT"
TASK = {"project": "p", "run_id": "r", "task_id": "c"}
LOGS = {
    "log_events": [
        _make_log_event(1, "a", LAST_NIGHT, " fatal ", TWO_LINES),
        _make_log_event(
            2, "a", NOON - 6 * HOUR, "WARN", "Lost 7 link\rconnections timeout", **TASK
        ),
        _make_log_event(3, "a", NOON, "error", "", **TASK),
        _make_log_event(4, None, None, "ERROR", "Lost 8 link", **TASK),
        _make_log_event(4, "b", NOON, "INFO", "connection timeout", NOON + 12 * HOUR),
    ]
}

MONTHS = [date(2023, month, 1) for month in range(2, 13)]
EXPECTED = {
    reports.revenue_rollup: [
        ("year", "R", "N", 2023, 1, 1, 2, 100.0),
        ("year", "R", "N", 2024, 1, 1, 1, 50.0),
        ("year", "R", "N", None, 1, 1, 2, 150.0),
        ("nation", "R", "N", None, 2, 3, 5, 300.0),
        ("region", "R", None, None, 2, 3, 5, 300.0),
        ("total", None, None, None, 2, 3, 5, 300.0),
    ],
    reports.revenue_monthly_trend: [
        ("N", JANUARY, 1, 100.0, 100.0, None),
        *(("N", month, 0, 0.0, 100.0, None) for month in MONTHS),
        ("N", date(2024, 1, 1), 1, 50.0, 50.0, 100.0),
    ],
    reports.top_customers_by_nation: [
        ("N", 1, 1, "a", 150.0, 0.5),
        ("N", 2, 2, "b", 150.0, 0.5),
    ],
    reports.dashboard_top_orders: [
        (1, 12, None, "b", "N", 150.0),
        (2, 10, date(2023, 1, 31), "a", "N", 100.0),
        (3, 11, date(2024, 1, 1), "a", "N", 50.0),
    ],
    reports.customer_cohorts: [
        (JANUARY, 0, 2, 2, 1.0, 100.0, 50.0),
        (JANUARY, 12, 2, 1, 0.5, 50.0, 75.0),
    ],
    reports.order_value_per_order: [("R", "N", 3, 75.02, 250.06 / 3, 75.02)],
    reports.supplier_stock_per_offer: [
        (1, 2, 8.0, 8.5, 10, 80.0, 0, 0.0),
        (2, 2, 1.0, 2.5, 3, 3.0, 1, 3.0),
        (3, 0, None, None, 0, 0.0, 0, 0.0),
    ],
    reports.part_pricing_per_part: [
        ("T", None, None, None, 1, 20.0, 6.6, 13.4, 13, 5.0, 300.0),
        (None, None, None, None, 1, None, 1.0, None, 3, 0.0, 0.0),
    ],
    reports.supplier_delivery_scorecard: [
        (1, "s", 2, 2, 1.0, 2 / 3, 3.0, 2),
        (2, "t", 2, 1, 0.5, 5 / 6, 1.0, 1),
        (3, "u", 1, 0, 0.0, 0.0, None, 0),
    ],
    reports.cheapest_supplier_savings: [(1, 4, 6.0, 5.0, 36.0, 8.0)],
    quality.order_total_mismatches: [
        (11, 1, 50.02, 50.0, "mismatch"),
        (12, 2, None, 150.0, "incomplete"),
        (13, 0, 5.0, None, "no_lines"),
        (99, 1, None, 1.0, "no_order"),
    ],
    quality.source_key_checks: [
        ("src_supplier", "suppkey", "unique", 3, 0, 0),
        ("src_customer", "custkey", "unique", 3, 0, 0),
        ("src_part", "partkey", "unique", 2, 0, 0),
        ("src_orders", "orderkey", "unique", 5, 0, 0),
        ("src_partsupp", "partkey,suppkey", "unique", 6, 0, 2),
        ("src_lineitem", "orderkey,linenumber", "unique", 7, 1, 2),
        ("src_supplier", "nationkey", "reference", 3, 0, 1),
        ("src_customer", "nationkey", "reference", 3, 1, 0),
        ("src_orders", "custkey", "reference", 5, 0, 1),
        ("src_partsupp", "partkey", "reference", 6, 0, 0),
        ("src_partsupp", "suppkey", "reference", 6, 0, 2),
        ("src_lineitem", "orderkey", "reference", 7, 0, 1),
        ("src_lineitem", "partkey", "reference", 7, 1, 2),
        ("src_lineitem", "suppkey", "reference", 7, 1, 0),
        ("src_lineitem", "partkey,suppkey", "reference", 7, 2, 1),
    ],
    quality.mart_reconciliation: [
        ("revenue_by_region", 7, 2, 0, 308.0, 300.0),
        ("order_summary", 7, 2, 0, 308.0, 300.0),
        ("customer_lifetime_value", 7, 2, 0, 308.0, 300.0),
        ("shipping_analysis", 7, 2, 0, 308.0, 300.0),
        ("supplier_performance", 7, 5, 2, 308.0, 200.0),
        ("part_pricing_analysis", 7, 3, 2, 308.0, 400.0),
    ],
    runs.run_results_merge: [
        ("p", "r", 0, "a", "n", "success", None, "ok"),
        ("p", "r", 1, "b", "m", "success", 2.0, None),
        ("p", "r", 2, "b", "m", None, None, None),
        ("p", "r", 3, "c", "x", "fail", None, None),
        ("p", "r", 4, "c", "x", "fail", None, None),
        ("p", "r", 5, "c", "stray", "success", None, None),
    ],
    runs.run_results_summary: [("p", "r", 4, 1, 6, 2.0, "a", "i3", None)],
    runs.model_run_status: [
        ("p", "r", "m", "model", "unknown", None),
        ("p", "r", "n", "model", "success", None),
        ("p", "r", "o", "model", "not run", None),
    ],
    runs.task_retry_report: [
        ("p", "B", 1, 0, 0, 0, 0.0),
        ("p", "a", 1, 0, 0, 0, 0.0),
        ("p", "b", 1, 1, 0, 1, 1.0),
        ("p", "c", 1, 0, 1, 0, 0.0),
    ],
    runs.model_staleness: [
        ("m", "p", None, NOON, NOON + TICK, "stale"),
        ("n", "p", None, NOON + TICK, NOON, "fresh"),
        ("o", "p", None, None, None, "never built"),
    ],
    catalog.catalog_history: [
        ("s", "t", 1, NOON, NOON + HOUR, "changed", "table", None, 2),
        ("s", "t", 2, NOON + HOUR, NOON + 2 * HOUR, "deleted", "table", None, 2),
        ("s", "t", 3, NOON + 3 * HOUR, None, None, "table", None, 4),
        ("s", "u", 1, NOON + 2 * HOUR, NOON + 3 * HOUR, "changed", "table", None, 0),
        ("s", "u", 2, NOON + 3 * HOUR, None, None, "table", None, 0),
    ],
    catalog.catalog_schema_drift: [
        ("s", "t", NOON + 3 * HOUR, "name", "retyped", None, "text"),
        ("s", "t", NOON + 3 * HOUR, "id", "dropped", "int", None),
        ("s", "t", NOON + 3 * HOUR, "ID", "added", None, "int"),
    ],
    catalog.ingestion_schedule_gaps: [
        ("i", EPOCH + 6 * HOUR, 0, "missed", EPOCH + 6 * HOUR - 1000 * TICK),
        ("i", EPOCH + 12 * HOUR, 1, "unsuccessful", EPOCH + 6 * HOUR - 1000 * TICK),
    ],
    logs.log_index_counts: [
        ("logs-2024.02.29", 1, 1, 1, 0),
        ("logs-2024.03.01", 4, 3, 1, 1),
    ],
    logs.log_message_patterns: [
        (None, "Lost <*> link", 3, 2, 1, LAST_NIGHT, NOON - 6 * HOUR),
        (None, "", 1, 1, 1, NOON, NOON),
    ],
    logs.log_search: [(1, "logs-2024.02.29", LAST_NIGHT, "a", " fatal ", TWO_LINES, 2)],
    logs.log_silence_gaps: [("a", LAST_NIGHT, NOON - 6 * HOUR, 21_600)],
    logs.log_noisy_pods: [("a", 3, 4), ("b", 1, 4)],
    logs.failed_task_logs: [("p", "r", "c", 2, 3, 2, NOON, "")],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("examples")
    awkward.write_tables(folder, WAREHOUSE | RUN_RECORDS | CATALOG | LOGS)
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_gives_the_rows_worked_out_by_hand(spark, example_dir, query):
    assert_rows(query(spark, example_dir), EXPECTED[query])


def test_a_regression_is_strictly_above_twice_the_lower_median_of_three_or_more(
    spark, tmp_path
):
    builds = [
        make_upload(
            number * 10**12, f"r{number}", "t", result("m", execution_time=seconds)
        )
        for number, seconds in enumerate([1, 9, 2, 4, 4.5, 8])
    ]
    awkward.write_tables(tmp_path, {"run_shards": builds})
    found = runs.model_runtime_regressions(spark, str(tmp_path))
    assert_rows(found, [(4 * 10**12, "m", "p", "r4", 4.5, 2.0)])


def test_a_spike_is_strictly_above_three_times_the_mean_of_the_day_before(
    spark, tmp_path
):
    day_before = NOON - 24 * HOUR
    errors = {
        "at the mean": [day_before] * 40 + [NOON] * 5,
        "above": [day_before - TICK] + [day_before] * 39 + [NOON + HOUR - TICK] * 5,
        "too few": [NOON] * 4 + [None],
    }
    timed = [(pod, ts) for pod, times in errors.items() for ts in times]
    awkward.write_tables(
        tmp_path,
        {"log_events": [_make_log_event(n, *e) for n, e in enumerate(timed)] * 2},
    )
    assert_rows(
        logs.log_error_spikes(spark, str(tmp_path)),
        [
            ("at the mean", day_before, 40, 0),
            ("above", day_before, 39, 1),
            ("above", NOON, 5, 39),
        ],
    )
