"""Test that write amplification for a small batch does not grow with store size."""

from collections.abc import Callable
from datetime import timedelta

import pytest

from martworks.jobs.incremental_marts import IncrementalCustomerValue
from martworks.jobs.run_records import RunResultStore, ShardStore
from martworks.operators.warehouse.staging import STAGING_MODELS
from martworks.streaming.logs import DeduplicatingIndexSink, StreamingErrorBursts
from martworks.streaming.metadata import StreamingCatalog, StreamingRunProgress
from tests.builders import NOON, result, count_rows_per_file, table, make_upload

BatchLoader = Callable[[range, int], None]


def _make_uploads(spark, keys: range, batch: int):
    return table(
        spark,
        "run_shards",
        *(make_upload(batch, f"r{key}", "a", result("m")) for key in keys),
    )


def _make_error_events(spark, keys: range, batch: int):
    event_time = NOON + timedelta(minutes=batch)
    common_fields = {"ts": event_time, "received_at": event_time, "severity": "ERROR"}
    events = (
        {"event_id": 2 * key + batch, "kubernetes": {"pod_name": f"p{key}"}}
        for key in keys
    )
    return table(spark, "log_events", *(common_fields | event for event in events))


def _make_listings(spark, keys: range, batch: int):
    crawl = {
        "listing_id": batch,
        "service": "s",
        "crawled_at": NOON + timedelta(hours=batch),
    }
    return table(spark, "catalog_crawls", *(crawl | {"fqn": f"t{key}"} for key in keys))


def _streaming_loader_factory(
    job_type: type, make_rows: Callable
) -> Callable[..., BatchLoader]:
    def make_loader(spark, location: str) -> BatchLoader:
        job = job_type(spark, location)
        return lambda keys, batch: job.apply(
            job.prepare(make_rows(spark, keys, batch)), batch
        )

    return make_loader


def _make_shard_loader(spark, location: str) -> BatchLoader:
    return lambda keys, batch: ShardStore(spark, location).put(
        _make_uploads(spark, keys, batch)
    )


def _make_finalized_run_loader(spark, location: str) -> BatchLoader:
    def load_batch(keys: range, batch: int) -> None:
        shard_store = ShardStore(spark, f"{location}/shards")
        shard_store.put(_make_uploads(spark, keys, batch))
        RunResultStore(spark, f"{location}/results").finalize(shard_store)

    return load_batch


def _make_customer_value_loader(spark, location: str) -> BatchLoader:
    def make_staging_df(model: str, *records: dict):
        return STAGING_MODELS[model].apply(
            table(spark, STAGING_MODELS[model].source, *records)
        )

    def load_batch(keys: range, batch: int) -> None:
        sales = [
            {"orderkey": 2 * key + batch, "custkey": key, "partkey": batch}
            for key in keys
        ]
        mart = IncrementalCustomerValue(
            location,
            make_staging_df(
                "stg_customers",
                *({"custkey": key, "nationkey": 0} for key in range(400)),
            ),
            make_staging_df("stg_nations", {"n_nationkey": 0, "n_regionkey": 0}),
            make_staging_df("stg_regions", {"r_regionkey": 0}),
        )
        mart.merge(
            make_staging_df("stg_line_items", *sales),
            make_staging_df("stg_orders", *sales),
            batch,
        )

    return load_batch


LOADER_FACTORIES = {
    "shards": _make_shard_loader,
    "finalized_runs": _make_finalized_run_loader,
    "customer_values": _make_customer_value_loader,
    "run_progress": _streaming_loader_factory(StreamingRunProgress, _make_uploads),
    "catalog": _streaming_loader_factory(StreamingCatalog, _make_listings),
    "error_bursts": _streaming_loader_factory(StreamingErrorBursts, _make_error_events),
    "deduplicated_log": _streaming_loader_factory(
        DeduplicatingIndexSink, _make_error_events
    ),
}


@pytest.mark.parametrize("store", LOADER_FACTORIES)
def test_rows_written_for_small_batch_do_not_grow_with_store_size(
    spark, tmp_path, store
):
    rows_written = []
    for store_size in (20, 400):
        store_dir = tmp_path / str(store_size)
        load_batch = LOADER_FACTORIES[store](spark, str(store_dir))
        load_batch(range(store_size), 0)
        existing_files = count_rows_per_file(store_dir)
        load_batch(range(3), 1)
        rows_written.append(
            sum(
                n
                for file, n in count_rows_per_file(store_dir).items()
                if file not in existing_files
            )
        )
    assert 0 < rows_written[0] == rows_written[1] <= 6
