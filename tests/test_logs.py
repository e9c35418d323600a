"""Tests for the JSON sink, daily log indexes and log template learning."""

import json
import random
from datetime import date, datetime, timedelta
from unittest.mock import Mock

import pytest

from martworks.functions.times import utc_now
from martworks.jobs.log_indexes import LogIndexes
from martworks.jobs.log_templates import TemplateStore
from martworks.operators.logs import search
from martworks.plans import logs, logs_sql
from martworks.sources.tables import read_table, stream_table
from martworks.storage import files
from martworks.storage.metastore import Schema
from martworks.storage.versioned import MAX_FOLDERS
from martworks.streaming.logs import IndexSink, JsonLineSink
from tests.builders import NOON, explain_plan, table
from tests.compare import assert_matches_sql, assert_rows


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_json_lines_round_trip(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    output_df = logs.log_json_sink(spark, data_dir)
    assert_matches_sql(output_df.drop("json_line"), logs_sql.FLAT_LOG_EVENTS, data_dir)
    for row in output_df.collect():
        assert row.json_line.isprintable()
        assert json.loads(row.json_line).get("message") == row.message


def test_json_sink_is_idempotent(spark, small_dir, tmp_path):
    sink = JsonLineSink(spark, str(tmp_path))
    for _ in range(2):
        sink.start(stream_table(spark, small_dir, "log_events")).awaitTermination()
    assert sink.read().count() == read_table(spark, small_dir, "log_events").count()


@pytest.fixture
def indexes(spark, tmp_path) -> LogIndexes:
    midnight = datetime(2024, 3, 1)
    event_times = [midnight - timedelta(microseconds=1), midnight, None]
    received_at = datetime(2024, 3, 2)
    events = [
        {"event_id": i, "ts": ts, "received_at": received_at}
        for i, ts in enumerate(event_times)
    ]
    store = LogIndexes(spark, str(tmp_path))
    store.append(table(spark, "log_events", *events))
    return store


def test_wildcard_reads_only_matching_indexes(indexes):
    assert indexes.partitions() == [
        "logs-2024.02.29",
        "logs-2024.03.01",
        "logs-2024.03.02",
    ]
    march_df = indexes.matching("logs-2024.03.*")
    assert_rows(march_df.select("event_id"), [(1,), (2,)])
    assert all("logs-2024.03" in file for file in march_df.inputFiles())
    assert indexes.matching("logs-2024.0...*").isEmpty()


def test_expire_removes_old_indexes_without_rewriting_others(indexes, tmp_path):
    retained_files = sorted(indexes.matching("logs-2024.03.*").inputFiles())
    assert indexes.expire(date(2024, 3, 8), timedelta(days=7)) == ["logs-2024.02.29"]
    assert not list(tmp_path.rglob("*logs-2024.02.29"))

    version = indexes.version()
    assert indexes.expire(date(2024, 3, 8), timedelta(days=7)) == []
    assert (
        indexes.version() == version
        and sorted(indexes.read().inputFiles()) == retained_files
    )


def test_sink_applies_retention_when_streaming_from_catalog_table(spark, tmp_path):
    now = utc_now()
    events = [
        {"event_id": age, "received_at": now - timedelta(days=age)}
        for age in (0, 3, 30)
    ]
    raw_schema = Schema.scratch(spark, "raw")
    raw_schema.create()
    table(spark, "log_events", *events).write.saveAsTable(
        raw_schema.identifier("log_events")
    )

    sink = IndexSink(spark, str(tmp_path), retention=timedelta(days=7))
    retained_df = sink.catch_up(
        stream_table(spark, f"catalog:{raw_schema.name}", "log_events")
    )
    assert_rows(retained_df.select("event_id"), [(0,), (3,)])
    assert sink.indexes.unused_folders() == []


def test_folder_count_stays_bounded_across_micro_batches(spark, tmp_path):
    sink = IndexSink(spark, str(tmp_path))
    for batch_id in range(2 * MAX_FOLDERS + 3):
        sink.apply(
            table(spark, "log_events", {"event_id": batch_id, "received_at": NOON}),
            batch_id,
        )
        sink.tidy()
        assert len(sink.indexes.version().folders_of()) <= MAX_FOLDERS
    assert_rows(
        sink.read().select("event_id"),
        [(event_id,) for event_id in range(batch_id + 1)],
    )


def test_compaction_survives_failed_commit_and_preserves_concurrent_appends(
    spark, indexes, tmp_path, monkeypatch
):
    first_day_df = indexes.matching("*02.29")
    indexes.append(first_day_df)
    late_df = table(
        spark, "log_events", {"event_id": 9, "received_at": datetime(2024, 2, 29)}
    )
    rows = indexes.read().collect()
    original_publish = LogIndexes._publish_beside_others
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(indexes, "_commit", lambda _: 1 / 0)
        indexes.merge_small_files()
    assert_rows(LogIndexes(spark, str(tmp_path)).read(), rows)

    def append_then_publish(draft):
        LogIndexes(spark, str(tmp_path)).append(late_df)
        original_publish(indexes, draft)

    with monkeypatch.context() as patch:
        patch.setattr(indexes, "_publish_beside_others", append_then_publish)
        assert indexes.merge_small_files() == ["logs-2024.02.29"]
    assert indexes.merge_small_files() == ["logs-2024.02.29"]
    assert indexes.merge_small_files() == []
    assert len(indexes.read().inputFiles()) == 3
    assert_rows(indexes.read(), rows + late_df.collect())


def test_index_above_target_size_is_compacted_into_multiple_files(
    spark, medium_dir, tmp_path
):
    events = read_table(spark, medium_dir, "log_events").filter(
        "date(ts) = '2024-03-01'"
    )
    indexes = LogIndexes(spark, str(tmp_path))
    indexes.append_by_hour(events)
    target_bytes = indexes.file_figures().first().bytes // 3 + 1
    assert indexes.merge_small_files(target_bytes) and not indexes.merge_small_files(
        target_bytes
    )
    assert (
        1 < indexes.file_figures().first().files <= 3 and not indexes.unused_folders()
    )
    assert_rows(indexes.read(), events.collect())


@pytest.mark.parametrize("hours", [24, 25])
def test_compaction_cleanup_lists_folders_only_once(
    spark, tmp_path, monkeypatch, hours
):
    times = [datetime(2024, 3, 1) + timedelta(hours=hour) for hour in range(hours)]
    events = table(
        spark, "log_events", *({"event_id": 1, "received_at": time} for time in times)
    )
    indexes = LogIndexes(spark, str(tmp_path))
    indexes.append_by_hour(events)

    monkeypatch.setattr(files, "list_folders", Mock(wraps=files.list_folders))
    assert indexes.merge_small_files() == ["logs-2024.03.01"]
    assert files.list_folders.call_count == 1
    assert indexes.unused_folders() == []
    assert_rows(indexes.read(), events.collect())


def test_compaction_writes_one_file_per_small_index_and_preserves_contents(
    spark, awkward_dir
):
    report = logs.log_index_compaction(spark, awkward_dir)
    assert report.filter("files_after <> 1 OR files_before < append_count").isEmpty()
    contents = report.drop(
        "files_before", "bytes_before", "files_after", "largest_file_bytes"
    )
    assert_matches_sql(contents, logs_sql.LOG_INDEX_CONTENTS, awkward_dir)


def test_sample_pushes_down_timestamp_bounds(spark, indexes):
    plan = explain_plan(search.sample(indexes.read(), "logs-2024.03.*", 1))
    for predicate in (
        "GreaterThanOrEqual(ts,2024-03-01",
        "LessThanOrEqual(ts,2024-03-01",
    ):
        assert predicate in plan
    cases = {
        "logs-2024.03.02": [2],
        "logs-2024.0*": [0, 1],
        "*1": [1],
        "logs-2024.13.*": [],
    }
    for pattern, expected_ids in cases.items():
        assert_rows(
            search.sample(indexes.read(), pattern, 2).select("event_id"),
            zip(expected_ids),
        )


def test_search_rejects_empty_or_invalid_terms(indexes):
    for terms in ([], ["time.*"]):
        with pytest.raises(ValueError):
            search.search(indexes.read(), terms)


def test_learned_templates_match_source_log_statements(spark, tmp_path):
    # The messages and user names are synthetic test data.
    rng = random.Random(1)

    def make_word() -> str:
        return "".join(rng.choices("abc", k=3))

    def make_stack_trace() -> str:
        return "".join(f"\n\tat {make_word()}.run" for _ in range(rng.randint(1, 6)))

    generators = {
        "Session opened for <*>": lambda: f"Session opened for {make_word()}",
        "Copied <*> rows to <*> in <*>": lambda: f"Copied {make_word()} rows to {make_word()} in  {make_word()}",
        "Disk <*> is full": lambda: f"Disk {rng.randint(0, 99)} is full",
        "Job <*> crashed\nat <*>": lambda: f"Job {make_word()} crashed{make_stack_trace()}",
        "Listening on 443": lambda: "Listening on 443",
        "": lambda: rng.choice([None, "", " "]),
    }

    def check_load(load_id: int, cases: list[tuple[str, str, bool]]) -> None:
        events = [
            {"event_id": event_id, "message": message, "received_at": NOON}
            for event_id, (_, message, _) in enumerate(cases)
        ]
        events[0]["ts"] = datetime(2999, 1, 1)
        events_df = table(spark, "log_events", *events, *events[:9])
        assigned_df = TemplateStore(spark, str(tmp_path)).assign(events_df, load_id)
        expected = [
            (n, template, is_new) for n, (template, _, is_new) in enumerate(cases)
        ]
        assert_rows(assigned_df.select("event_id", "template", "is_new"), expected)

    check_load(
        0,
        [
            (template, generate(), True)
            for template, generate in list(generators.items()) * 40
        ],
    )
    incremental_cases = [
        (template, generate(), False) for template, generate in generators.items()
    ]
    incremental_cases.append(("Disk quota was raised", "Disk quota was raised", True))
    check_load(1, incremental_cases)
    check_load(1, incremental_cases)
    check_load(
        2, [(template, message, False) for template, message, _ in incremental_cases]
    )


def test_top_templates_cover_nearly_all_events(spark, medium_dir):
    assigned_df = logs.log_pattern_learning(spark, medium_dir)
    events = read_table(spark, medium_dir, "log_events").select("event_id").distinct()
    assert_rows(assigned_df.select("event_id"), events.collect())
    counts = sorted(
        row["count"] for row in assigned_df.groupBy("template_id").count().collect()
    )
    assert sum(counts[-30:]) > 0.98 * sum(counts)
