"""Run the warehouse models, recording results so that a run can be resumed."""

import itertools
import json
import logging
import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from martworks import __version__
from martworks.functions.times import utc_now
from martworks.jobs.run_records import ShardStore
from martworks.operators.runs.shards import get_current_results
from martworks.operators.warehouse.models import LAYERS, get_model_dependencies
from martworks.session import run_concurrently
from martworks.sources.schemas import SCHEMAS
from martworks.sources.tables import from_records

logger = logging.getLogger(__name__)

PROJECT = "order_warehouse"


def model_id(model: str) -> str:
    return f"model.{PROJECT}.{model}"


@dataclass(frozen=True)
class ModelOutcome:
    model: str
    status: str
    attempts: int
    seconds: float
    message: str


class RunFailedError(RuntimeError):
    """Raised when any model fails to build. `outcomes` covers all attempted models."""

    def __init__(self, run_id: str, outcomes: list[ModelOutcome]):
        failures = [
            f"{o.model} ({o.message})" for o in outcomes if o.status != "success"
        ]
        super().__init__(f"Run {run_id!r} failed at {'; '.join(failures)}")
        self.outcomes = outcomes


def run_models(
    build: Callable[[str], None],
    shards: ShardStore,
    run_id: str,
    reuse: Callable[[str], None] = lambda model: None,
    retries: int = 1,
) -> list[ModelOutcome]:
    """Call `build` for each model that has not yet succeeded in this run.

    Each model's outcome is stored as soon as it finishes. Progress is read only from the run's
    shards, so calling this again with the same run ID resumes the run. Models that already
    succeeded are passed to `reuse` instead. Models downstream of a failure are skipped; all others
    are attempted before `RunFailedError` is raised.
    """
    spark = shards.spark
    run_shards = shards.read_run(PROJECT, run_id, missing_ok=True)
    prior_results = (
        get_current_results(run_shards, "status")
        .select("task_id", "status", "upload_id")
        .collect()
    )
    succeeded = {row.task_id for row in prior_results if row.status == "success"}
    run_concurrently(spark, reuse, succeeded)
    # Time-based IDs order runs, but must exceed existing IDs even if the clock moves backwards.
    upload_ids = itertools.count(
        max([time.time_ns(), *(row.upload_id + 1 for row in prior_results)])
    )
    write_lock = threading.Lock()

    def build_and_record(model: str) -> ModelOutcome:
        outcome = _build_with_retries(build, model, retries)
        with write_lock:
            upload = _create_upload_record(outcome, run_id, next(upload_ids))
            shards.put(from_records(spark, [upload], SCHEMAS["run_shards"]))
        return outcome

    outcomes: list[ModelOutcome] = []
    for layer in LAYERS:
        runnable = [
            m
            for m in layer
            if m not in succeeded and succeeded >= set(get_model_dependencies(m))
        ]
        layer_outcomes = run_concurrently(spark, build_and_record, runnable)
        succeeded |= {
            outcome.model for outcome in layer_outcomes if outcome.status == "success"
        }
        outcomes += layer_outcomes

    if any(outcome.status != "success" for outcome in outcomes):
        raise RunFailedError(run_id, outcomes)
    return outcomes


def _build_with_retries(
    build: Callable[[str], None], model: str, retries: int
) -> ModelOutcome:
    start_time = time.monotonic()
    for attempt in range(1, retries + 2):
        try:
            build(model)
        except Exception as error:
            logger.warning("Attempt %d at %s failed: %s", attempt, model, error)
            status, message = "error", f"{type(error).__name__}: {error}"
        else:
            status, message = "success", "built"
            break
    return ModelOutcome(model, status, attempt, time.monotonic() - start_time, message)


def _create_upload_record(
    outcome: ModelOutcome, run_id: str, upload_id: int
) -> dict[str, Any]:
    now = utc_now()
    body = {
        "metadata": {
            "tool_version": __version__,
            "generated_at": f"{now.isoformat()}Z",
            "invocation_id": uuid.uuid4().hex,
        },
        "args": {"which": "run", "select": [outcome.model]},
        "elapsed_time": outcome.seconds,
        "results": [
            {
                "unique_id": model_id(outcome.model),
                "status": outcome.status,
                "execution_time": outcome.seconds,
                "message": outcome.message,
                "attempts": outcome.attempts,
            }
        ],
    }
    return {
        "upload_id": upload_id,
        "project": PROJECT,
        "run_id": run_id,
        "task_id": outcome.model,
        "uploaded_at": now,
        "body": json.dumps(body),
    }
