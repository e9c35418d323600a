"""Reports over the uploads of multiple runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns
from martworks.functions.json_values import is_json_object, json_string
from martworks.functions.measures import safe_divide, sum_columns
from martworks.operators.runs.shards import (
    RUN_KEY,
    SHARD_KEY,
    get_current_results,
    get_current_shards,
    execution_seconds,
    failed_result_count,
    parse_uploads,
    reported_status,
)
from martworks.operators.skew import (
    last_per_key,
    skew_aware_join,
    salted_join,
    with_position,
    with_preceding_values,
)

BASELINE_WINDOW_SIZE = 5
MIN_BASELINE_SAMPLES = 3


def merge_results(uploads: DataFrame) -> DataFrame:
    """Merge each run's results, indexed from 0 by task ID and then by position in the shard."""
    fields = ["unique_id", "status", "execution_time", "message"]
    results = get_current_results(uploads, *fields).select(
        *SHARD_KEY, "position", *fields
    )
    indexed = with_position(results, RUN_KEY, ["task_id", "position"], "result_index")
    return indexed.select(*RUN_KEY, "result_index", "task_id", *fields)


def summarize_runs(uploads: DataFrame) -> DataFrame:
    """Summarize each run's counts and execution time, with its first readable shard's envelope."""
    document = F.col("document")
    shards = get_current_shards(
        uploads,
        readable=is_json_object(document),
        result_count=F.array_size("results"),
        elapsed_time=execution_seconds(),
        invocation_id=json_string(document, "$.metadata.invocation_id"),
        command=json_string(document, "$.args.which"),
    )
    # These structs sort by task ID first, so the minimum belongs to the first readable shard.
    fields = F.struct(
        F.col("task_id").alias("first_task_id"), "invocation_id", "command"
    )
    envelope = F.when(F.col("readable"), fields)
    runs = shards.groupBy(*RUN_KEY).agg(
        *alias_columns(
            shard_count=F.count("*"), unreadable_count=F.count_if(~F.col("readable"))
        ),
        *sum_columns("result_count", "elapsed_time"),
        F.min(envelope).alias("envelope"),
    )
    return runs.select("*", "envelope.*").drop("envelope")


def compute_task_progress(uploads: DataFrame) -> DataFrame:
    """Compute the failure flag, result count and elapsed time of each current shard."""
    return get_current_shards(
        uploads,
        failed=failed_result_count() > 0,
        result_count=F.array_size("results"),
        elapsed_time=execution_seconds(),
    )


def run_progress(tasks: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_task_progress` per run."""
    return tasks.groupBy(*RUN_KEY).agg(
        *alias_columns(task_count=F.count("*"), failed_tasks=F.count_if("failed")),
        *sum_columns("result_count", "elapsed_time"),
        F.max("uploaded_at").alias("last_upload_at"),
    )


def get_node_statuses(uploads: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the status of each model and test in each run of its project, including 'not run'."""
    results = get_current_results(uploads, "unique_id", "status", "execution_time")
    run_node_key = [*RUN_KEY, "unique_id"]
    last_results = last_per_key(
        results.drop("upload_id", "uploaded_at"), run_node_key, "task_id", "position"
    )
    runnable_nodes = nodes.filter("kind IN ('model', 'test')").select(
        "project", "unique_id", "kind"
    )
    return (
        salted_join(uploads.select(*RUN_KEY).distinct(), runnable_nodes, "project")
        .join(last_results, run_node_key, "left")
        .select(
            *run_node_key,
            "kind",
            reported_status(F.isnotnull("position")).alias("status"),
            "execution_time",
        )
    )


def summarize_task_retries(uploads: DataFrame) -> DataFrame:
    """Count the runs in which each task was retried, ended in failure or recovered.

    Superseded uploads are included. Re-uploading an identical body does not count as a retry.
    """
    attempts = parse_uploads(uploads).select(
        *SHARD_KEY,
        "upload_id",
        *alias_columns(
            body_hash=F.when(F.isnotnull("body"), F.xxhash64("body")),
            failed=failed_result_count() > 0,
            reported=F.array_size("results") > 0,
        ),
    )
    per_run = attempts.groupBy(*SHARD_KEY).agg(
        *alias_columns(
            retried=F.min("body_hash") != F.max("body_hash"),
            ever_failed=F.bool_or("failed"),
            ended_failed=F.max_by("failed", "upload_id"),
            ended_good=F.max_by(F.expr("reported AND NOT failed"), "upload_id"),
        )
    )
    per_task = per_run.groupBy("project", "task_id").agg(
        *alias_columns(
            runs=F.count("*"),
            retried_runs=F.count_if("retried"),
            failed_runs=F.count_if("ended_failed"),
            recovered_runs=F.count_if(F.expr("ever_failed AND ended_good")),
        )
    )
    return per_task.withColumn("flaky_rate", safe_divide("recovered_runs", "runs"))


def detect_runtime_regressions(
    uploads: DataFrame, slowdown_factor: float = 2.0
) -> DataFrame:
    """Return successful builds that took over `slowdown_factor` times their trailing median."""
    timings = (
        get_current_results(uploads, "unique_id", "status", "execution_time")
        .filter(
            "status = 'success' AND unique_id IS NOT NULL AND execution_time IS NOT NULL"
        )
        .groupBy("upload_id", "unique_id", *RUN_KEY)
        .agg(F.max("execution_time").alias("execution_time"))
    )
    history = with_preceding_values(
        timings,
        keys=["project", "unique_id"],
        order="upload_id",
        value="execution_time",
        count=BASELINE_WINDOW_SIZE,
    )
    lower_median = F.expr("get(sort_array(preceding), int((size(preceding) - 1) / 2))")
    return (
        history.filter(F.array_size("preceding") >= MIN_BASELINE_SAMPLES)
        .select(*timings.columns, lower_median.alias("baseline_time"))
        .filter(F.col("execution_time") > slowdown_factor * F.col("baseline_time"))
    )


def classify_model_staleness(uploads: DataFrame, nodes: DataFrame) -> DataFrame:
    """Classify each model as 'never built', 'stale' (older than a direct dependency) or 'fresh'."""
    successes = (
        get_current_results(uploads, "unique_id", "status")
        .filter("status = 'success' AND unique_id IS NOT NULL")
        .groupBy("unique_id")
        .agg(F.max("uploaded_at").alias("last_success_at"))
    )
    models = nodes.filter("kind = 'model'")
    dependencies = models.selectExpr(
        "unique_id AS reader", "explode(depends_on) AS unique_id"
    )
    latest_upstream_builds = (
        skew_aware_join(
            dependencies,
            successes.join(nodes.select("unique_id"), "unique_id"),
            "unique_id",
        )
        .groupBy(F.col("reader").alias("unique_id"))
        .agg(F.max("last_success_at").alias("newest_input_at"))
    )
    state = (
        F.when(F.isnull("last_success_at"), "never built")
        .when(F.expr("newest_input_at > last_success_at"), "stale")
        .otherwise("fresh")
    )
    return (
        models.select("unique_id", "project", "materialization")
        .join(successes, "unique_id", "left")
        .join(latest_upstream_builds, "unique_id", "left")
        .withColumn("state", state)
    )
