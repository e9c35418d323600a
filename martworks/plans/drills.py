"""Recovery drills that interrupt a job on real data, restart it and report the outcome."""

from pyspark.sql import DataFrame, SparkSession

from martworks.jobs.model_run import (
    PROJECT,
    ModelOutcome,
    RunFailedError,
    model_id,
    run_models,
)
from martworks.jobs.run_records import RunResultStore, ShardStore
from martworks.jobs.warehouse import Warehouse
from martworks.operators.logs.search import count_rows_per_index
from martworks.operators.warehouse.models import MODELS, ORDERS
from martworks.sources.tables import (
    from_records,
    read_table,
    stream_table,
    table_location,
)
from martworks.storage.scratch import scratch_location
from martworks.streaming.logs import LogAggregator

DRILL_RUN = "resume_drill"
PASSES_SCHEMA = """
    model STRING, unique_id STRING, first_status STRING, first_attempts INT, resumed_attempts INT
"""
RECEIVED_BEFORE_STOP = "received_at < TIMESTAMP_NTZ '2024-03-01 00:00:00'"


def warehouse_build_resume(
    spark: SparkSession, data_dir: str, broken: str = ORDERS
) -> DataFrame:
    """Run the models with a failure injected into `broken`, resume, and compare the two passes."""
    warehouse = Warehouse.scratch(spark, data_dir)
    location = scratch_location(spark, "resume_drill")
    shard_store = ShardStore(spark, f"{location}/shards")
    result_store = RunResultStore(spark, f"{location}/results")

    def build_with_injected_failure(model: str) -> None:
        if model == broken:
            raise RuntimeError(f"{model} is switched off for the drill")
        warehouse.build_model(model)

    try:
        first_pass = run_models(build_with_injected_failure, shard_store, DRILL_RUN)
    except RunFailedError as exc:
        first_pass = exc.outcomes
    second_pass = run_models(warehouse.build_model, shard_store, DRILL_RUN)
    result_store.finalize(shard_store, (PROJECT, DRILL_RUN))

    comparison = _compare_passes(spark, first_pass, second_pass)
    return (
        comparison.join(result_store.results(), "unique_id", "left")
        .join(warehouse.summary(), "model")
        .selectExpr(
            *comparison.drop("unique_id").columns, "status AS final_status", "row_count"
        )
    )


def _compare_passes(
    spark: SparkSession, first_pass: list[ModelOutcome], second_pass: list[ModelOutcome]
) -> DataFrame:
    first, second = (
        {o.model: o for o in outcomes} for outcomes in (first_pass, second_pass)
    )
    records = [
        {
            "model": model,
            "unique_id": model_id(model),
            "first_status": first[model].status if model in first else "not run",
            "first_attempts": first[model].attempts if model in first else 0,
            "resumed_attempts": second[model].attempts if model in second else 0,
        }
        for model in MODELS
    ]
    return from_records(spark, records, PASSES_SCHEMA)


def log_aggregation_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop log aggregation, restart it twice, and count rows per index in both sinks.

    The first restart processes the backlog; the second has no new input.
    """
    events = read_table(spark, data_dir, "log_events")
    input_dir = scratch_location(spark, "log_inbox")
    sink_dir = scratch_location(spark, "log_sinks")

    def append_events(df: DataFrame) -> None:
        df.write.mode("append").parquet(table_location(input_dir, "log_events"))

    def run_until_idle() -> LogAggregator:
        aggregator = LogAggregator(spark, sink_dir)
        aggregator.catch_up([stream_table(spark, input_dir, "log_events")])
        return aggregator

    append_events(events.filter(RECEIVED_BEFORE_STOP))
    rows_at_stop = run_until_idle().index_sink.read()
    append_events(events.filter(f"NOT {RECEIVED_BEFORE_STOP}"))
    run_until_idle()
    final_run = run_until_idle()
    return count_rows_per_index(
        rows_at_stop=rows_at_stop,
        index_rows=final_run.index_sink.read(),
        json_lines=final_run.json_sink.read(),
    )
