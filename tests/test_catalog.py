"""Test the persisted catalog and ingestion status polling."""

import re
from datetime import timedelta

import pytest

from martworks.jobs.catalog import Catalog
from martworks.operators.catalog import ingestion, search
from martworks.plans import catalog_sql
from martworks.sources.tables import read_table, read_tables
from tests.builders import NOON, fail_on_read, explain_plan, result, table, make_upload
from tests.compare import assert_matches_sql, assert_rows

ORDERS = {"fqn": "db.orders", "service": "s", "kind": "table"}


def test_sync_preserves_tags_and_descriptions_of_remaining_columns(spark, tmp_path):
    stored_columns = [("id", "int", "The key."), ("gone", "int", "Dropped soon.")]
    entry = ORDERS | {
        "deleted": True,
        "tags": ["x", "x"],
        "column_list": stored_columns,
    }
    crawled_columns = [("new", "date"), ("id", "bigint")]
    listing = ORDERS | {
        "listing_id": 1,
        "crawled_at": NOON,
        "column_list": crawled_columns,
    }
    catalog = Catalog(spark, str(tmp_path), table(spark, "catalog_entries", entry))
    catalog.sync(table(spark, "catalog_crawls", listing))

    (synced,) = catalog.entries().collect()
    assert (synced.action, synced.deleted, synced.tags) == (
        "restored",
        False,
        ["x", "x"],
    )
    assert synced.column_list == [("new", "date", None), ("id", "bigint", "The key.")]


def test_failed_or_repeated_sync_leaves_entries_unchanged(spark, awkward_dir, tmp_path):
    entries, crawls = read_tables(
        spark, awkward_dir, "catalog_entries", "catalog_crawls"
    )
    catalog = Catalog(spark, str(tmp_path), entries)
    catalog.sync(crawls)
    synced_rows = catalog.entries().select(*entries.columns).collect()

    with pytest.raises(Exception, match="made up for the test"):
        catalog.sync(fail_on_read(crawls))
    assert_rows(catalog.entries().select(*entries.columns), synced_rows)
    catalog.sync(crawls)
    assert_rows(catalog.entries().select(*entries.columns), synced_rows)


@pytest.mark.parametrize("broadcast_limit, shuffles", [("1m", 2), ("1", 6)])
def test_sync_shuffles_rows_once_when_services_are_broadcast(
    spark, tmp_path, written, broadcast_limit, shuffles
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    entry = ORDERS | {"deleted": False}
    listing = ORDERS | {"listing_id": 1, "crawled_at": NOON}
    stale_listing = listing | {"listing_id": 9, "crawled_at": NOON - timedelta(hours=6)}
    entries = [entry, entry, entry | {"service": None}, entry | {"fqn": "db.gone"}]
    listings = [
        listing,
        listing | {"listing_id": 2, "description": "last"},
        listing | {"service": None},
        listing | {"fqn": None},
        listing | {"fqn": "db.undated", "crawled_at": None},
        stale_listing,
        stale_listing | {"fqn": "db.gone"},
    ]
    catalog = Catalog(
        session, str(tmp_path), table(session, "catalog_entries", *entries)
    )
    catalog.sync(table(session, "catalog_crawls", *listings))

    expected = [
        *[("s", "db.orders", "last", "refreshed")] * 2,
        (None, "db.orders", None, "kept"),
        ("s", "db.gone", None, "deleted"),
        ("s", None, None, "added"),
    ]
    assert_rows(
        catalog.entries().select("service", "fqn", "description", "action"), expected
    )
    assert [*written.values()][-1].count("Exchange hashpartitioning") == shuffles


def test_import_stores_column_docs_and_lineage_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    catalog = Catalog(
        spark, str(tmp_path), read_table(spark, awkward_dir, "catalog_entries")
    )
    nodes = read_table(spark, awkward_dir, "manifest_nodes")
    catalog.import_models(nodes)
    imported_rows = catalog.entries().collect()
    catalog.import_models(nodes)
    assert_rows(catalog.entries(), imported_rows)

    edges = catalog.lineage().drop("upstream_service", "downstream_service")
    assert_matches_sql(edges, catalog_sql.CATALOG_LINEAGE_EDGES, awkward_dir)
    columns = (
        catalog.entries()
        .filter("NOT deleted")
        .selectExpr("fqn", "posexplode(column_list)")
        .selectExpr("fqn", "pos + 1 AS ordinal", "col.description")
    )
    reference_sql = (
        f"SELECT fqn, ordinal, description FROM ({catalog_sql.CATALOG_COLUMN_DOCS})"
    )
    assert_matches_sql(columns, reference_sql, awkward_dir)


def test_refresh_is_idempotent_and_skips_indexing_on_failure(spark, tmp_path):
    listings = [
        ORDERS | {"service": s, "listing_id": 1, "crawled_at": NOON} for s in ("s", "t")
    ]
    model = {
        "unique_id": "m",
        "project": "p",
        "kind": "model",
        "fqn": "DB.Orders",
        "tags": ["x"],
    }
    test_node = {
        "unique_id": "c",
        "project": "p",
        "kind": "test",
        "depends_on": ["m", "m"],
    }
    crawls = table(spark, "catalog_crawls", *listings)
    nodes = table(spark, "manifest_nodes", model | {"depends_on": ["m"]}, test_node)
    uploads = table(spark, "run_shards", make_upload(1, "r", "a", result("c", "fail")))

    with pytest.raises(Exception, match="made up for the test"):
        Catalog(spark, str(tmp_path)).refresh(crawls, nodes, fail_on_read(uploads))
    synced = [
        (service, "db.orders", False, None, "", 0, 0, 0, 0, 0) for service in "st"
    ]
    assert_rows(Catalog(spark, str(tmp_path)).overview(), synced)
    for _ in range(2):
        Catalog(spark, str(tmp_path)).refresh(crawls, nodes, uploads)
        refreshed = [
            (service, "db.orders", False, None, "x", 0, 1, 1, 1, 3) for service in "st"
        ]
        assert_rows(Catalog(spark, str(tmp_path)).overview(), refreshed)


def test_search_requires_all_terms_and_ranks_name_matches_higher(spark, tmp_path):
    texts = {
        "db.daily_orders": None,
        "db.sales": "Orders, daily.",
        "db.orders": "All of them.",
    }
    entries = [
        ORDERS | {"fqn": n, "description": d, "deleted": False}
        for n, d in texts.items()
    ]
    catalog = Catalog(spark, str(tmp_path), table(spark, "catalog_entries", *entries))
    catalog.rebuild_search_index()
    matches = catalog.search("DAILY orders").orderBy("score", ascending=False)
    assert [row.fqn for row in matches.collect()] == ["db.daily_orders", "db.sales"]
    assert "In(term, [daily,orders])" in explain_plan(matches)


def test_index_counts_terms_without_shuffling_postings(
    spark, small_dir, tmp_path, written
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    entries = read_table(session, small_dir, "catalog_entries")
    Catalog(session, str(tmp_path), entries).rebuild_search_index()

    count_plan, index_plan = written.values()
    assert "Exchange" not in count_plan and count_plan.count("sort_array") == 1
    assert not re.search(r"hashpartitioning\(term#\d+, service", index_plan)
    assert (
        index_plan.count("BroadcastExchange")
        == index_plan.count(f"limit={search.COMMON_TERMS}")
        == 2
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_index_preserves_null_keys_and_merges_duplicates(
    spark, tmp_path, monkeypatch, copies
):
    monkeypatch.setattr(search, "COMMON_TERMS", 1)
    active_entry = {"service": "s", "deleted": False}
    entries = [
        *[active_entry | {"fqn": "a.b", "description": "B c, c b", "tags": ["C", None]}]
        * copies,
        active_entry | {"fqn": "a.b", "description": "gone", "deleted": True},
        active_entry | {"fqn": "unknown", "deleted": None},
        active_entry | {"fqn": "...", "description": "", "column_list": []},
        active_entry | {"fqn": "a", "service": None},
        active_entry | {"column_list": [None, ("c", "int", None)]},
    ]
    catalog = Catalog(spark, str(tmp_path), table(spark, "catalog_entries", *entries))
    catalog.rebuild_search_index()
    expected = [
        ("a", "s", "a.b", copies, True, 2),
        ("b", "s", "a.b", 3 * copies, True, 1),
        ("c", "s", "a.b", 3 * copies, False, 2),
        ("a", None, "a", 1, True, 2),
        ("c", "s", None, 1, None, 2),
    ]
    assert_rows(catalog.search_index(), expected)


def test_polling_only_observes_state_at_poll_time(spark):
    cases = {
        "gone before a poll": (
            [(1000, "failed"), (9000, "running")],
            "timeout",
            600,
            "running",
        ),
        "exactly on a poll": (
            [(20_000, "partialSuccess")],
            "succeeded",
            20,
            "partialSuccess",
        ),
        "with the trigger": (
            [(0, "error"), (10_001, "success")],
            "failed",
            10,
            "error",
        ),
        "outside the wait": (
            [(-1, "success"), (600_001, "success")],
            "timeout",
            600,
            None,
        ),
        "tied in time": (
            [(600_000, "success"), (600_000, None)],
            "timeout",
            600,
            "unknown",
        ),
    }
    trigger_ms = 599_123
    events = []
    for name, (statuses, *_) in cases.items():
        events.append({"ingestion": name, "kind": "trigger", "ts_ms": trigger_ms})
        for offset_ms, state in statuses:
            status = {"kind": "status", "ts_ms": trigger_ms + offset_ms, "state": state}
            events.append({"ingestion": name} | status)
    records = (
        event | {"record_id": record_id} for record_id, event in enumerate(events)
    )

    outcomes = ingestion.polled_outcomes(table(spark, "ingestion_events", *records))
    expected = [(name, *outcome) for name, (_, *outcome) in cases.items()]
    assert_rows(outcomes.drop("trigger_id", "trigger_ms"), expected)
