"""Streaming jobs reach the batch result through shuffled arrivals, restarts and crashes."""

import pytest
from pyspark.errors import StreamingQueryException

from martworks.plans import logs, streams
from martworks.storage.versioned import VersionedTable
from tests import awkward
from tests.compare import assert_matches_sql, get_reference_sql

STREAMED_TABLES = {
    streams.stream_revenue_by_region: "src_lineitem",
    streams.stream_shipping_analysis: "src_lineitem",
    streams.stream_run_progress: "run_shards",
    streams.stream_catalog_sync: "catalog_crawls",
    streams.stream_ingestion_outcomes: "ingestion_events",
    streams.stream_log_dedup: "log_events",
    streams.stream_log_error_rates: "log_events",
    streams.stream_log_error_bursts: "log_events",
    logs.log_aggregation: "log_events",
}


def _crash_after_each_commit(patch: pytest.MonkeyPatch) -> None:
    commit = VersionedTable._commit

    def commit_and_crash(table, state):
        commit(table, state)
        raise OSError("crash made up for the test")

    patch.setattr(VersionedTable, "_commit", commit_and_crash)


@pytest.mark.parametrize("query", STREAMED_TABLES, ids=lambda query: query.__name__)
def test_stream_resumes_without_loss_or_double_counting(
    spark, tmp_path, monkeypatch, query
):
    tables = awkward.make_tables(seed=3)
    name = STREAMED_TABLES[query]
    records = tables.pop(name)
    data_dir = tmp_path / "data"
    awkward.write_tables(data_dir, tables)
    # With a fixed location, each call of the query is a restart of the same job.
    monkeypatch.setattr(
        f"{query.__module__}.scratch_location", lambda *_: str(tmp_path / "job")
    )

    def catch_up_and_check():
        assert_matches_sql(
            query(spark, str(data_dir)), get_reference_sql(query), data_dir
        )

    awkward.write_tables(data_dir, {name: records[5::2]})
    catch_up_and_check()

    awkward.write_tables(data_dir, {name: records[6::2]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        _crash_after_each_commit(patch)
        query(spark, str(data_dir))
    catch_up_and_check()

    # A batch this small touches only some of the stored partitions.
    awkward.write_tables(data_dir, {name: records[:5]})
    catch_up_and_check()

    awkward.write_tables(data_dir, {name: []})
    catch_up_and_check()
