"""Log monitoring for inactivity gaps, error spikes and bursts, ingestion lag and noisy pods.

Log volume can be heavily skewed towards one pod. Events are pre-aggregated by time bucket before
any per-pod window function, so partition size depends on the time range rather than the volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns
from martworks.functions.measures import coalesce_zero, sum_columns
from martworks.functions.times import (
    floor_div,
    micros,
    micros_between,
    time_bucket,
    slot_start,
)
from martworks.operators.logs.events import (
    event_time,
    deduplicate_and_filter_events,
    is_error,
)
from martworks.operators.runs.shards import (
    SHARD_KEY,
    get_current_shards,
    failed_result_count,
)

HOUR = timedelta(hours=1)
HOURS_PER_DAY = 24
BURST_SESSION_GAP = timedelta(minutes=5)
LAG_PERCENTILES = (50, 95, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _pod_name() -> Column:
    return F.col("kubernetes.pod_name").alias("pod_name")


def _container_name() -> Column:
    return F.col("kubernetes.container_name").alias("container_name")


def _has_pod_and_time() -> Column:
    return F.expr("ts IS NOT NULL AND kubernetes.pod_name IS NOT NULL")


def find_inactivity_gaps(
    events: DataFrame, threshold: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Find gaps longer than `threshold` between a pod's consecutive events.

    Such a gap cannot fit in a bucket of that size, so each bucket's min and max timestamps suffice.
    """
    buckets = (
        events.filter(_has_pod_and_time())
        .groupBy(_pod_name(), time_bucket(F.col("ts"), threshold).alias("slot"))
        .agg(*alias_columns(gap_end=F.min("ts"), last_ts=F.max("ts")))
    )
    pod_window = Window.partitionBy("pod_name").orderBy("slot")
    gap_micros = micros_between(F.col("gap_start"), F.col("gap_end"))
    gap_seconds = floor_div(gap_micros, micros(timedelta(seconds=1)))
    return (
        buckets.withColumn("gap_start", F.lag("last_ts").over(pod_window))
        .filter(gap_micros > micros(threshold))
        .select("pod_name", "gap_start", "gap_end", gap_seconds.alias("gap_seconds"))
    )


def detect_error_spikes(
    events: DataFrame, min_errors: int = 5, factor: int = 3
) -> DataFrame:
    """Find hours when a pod's errors exceed `factor` times its hourly mean in the prior 24 hours."""
    errors = deduplicate_and_filter_events(
        events, is_error() & _has_pod_and_time(), _pod_name(), "ts"
    )
    trailing_window = (
        Window.partitionBy("pod_name").orderBy("hour").rangeBetween(-HOURS_PER_DAY, -1)
    )
    error_count = F.col("error_count")
    return (
        errors.groupBy("pod_name", time_bucket(F.col("ts"), HOUR).alias("hour"))
        .agg(F.count("*").alias("error_count"))
        .select(
            "pod_name",
            slot_start(F.col("hour"), HOUR).alias("hour_start"),
            error_count,
            coalesce_zero(F.sum(error_count).over(trailing_window)).alias(
                "errors_day_before"
            ),
        )
        .filter(error_count >= min_errors)
        .filter(error_count * HOURS_PER_DAY > F.col("errors_day_before") * factor)
    )


def count_errors_by_window(
    events: DataFrame, duration: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Count rows and errors per container in sliding windows.

    `duration` must be a multiple of `slide`. Events are pre-aggregated per slide interval, so only
    the partial counts are replicated across overlapping windows.
    """
    slide_counts = events.groupBy(
        F.window(event_time(), slide).alias("slide"), _container_name()
    ).agg(*alias_columns(row_count=F.count("*"), error_count=F.count_if(is_error())))
    window_start = F.window("slide.start", duration, slide)["start"]
    return add_window_counts(slide_counts.withColumn("window_start", window_start))


def add_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "container_name").agg(
        *sum_columns("row_count", "error_count")
    )


def select_pod_errors(events: DataFrame) -> DataFrame:
    """Select the pod name, timestamp and id of error events with a non-null pod and timestamp."""
    return events.filter(is_error() & _has_pod_and_time()).select(
        _pod_name(), "ts", "event_id"
    )


def aggregate_partial_bursts(
    errors: DataFrame, session_gap: timedelta = BURST_SESSION_GAP
) -> DataFrame:
    """Aggregate deduplicated `select_pod_errors` rows into partial bursts per pod and time bucket.

    Buckets are `session_gap` wide, so all of a pod's errors in a bucket belong to the same burst.
    """
    return (
        errors.groupBy("pod_name", time_bucket(F.col("ts"), session_gap).alias("slot"))
        .agg(
            *alias_columns(
                burst_start=F.min("ts"), burst_end=F.max("ts"), error_count=F.count("*")
            )
        )
        .drop("slot")
    )


def merge_bursts(
    bursts: DataFrame, session_gap: timedelta = BURST_SESSION_GAP
) -> DataFrame:
    """Merge a pod's full or partial bursts that overlap or are at most `session_gap` apart."""
    pod_window = Window.partitionBy("pod_name").orderBy("burst_start")
    previous_end = F.max("burst_end").over(
        pod_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = micros_between(previous_end, F.col("burst_start")) > micros(
        session_gap
    )
    return (
        bursts.withColumn("after_quiet", is_new_burst)
        .withColumn("burst", F.count_if("after_quiet").over(pod_window))
        .groupBy("pod_name", "burst")
        .agg(
            *alias_columns(
                burst_start=F.min("burst_start"), burst_end=F.max("burst_end")
            ),
            *sum_columns("error_count"),
        )
        .drop("burst")
    )


def compute_lag_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate quantiles of ingestion lag per container and day."""
    lag = micros_between(F.col("ts"), F.col("received_at"))
    probabilities = [percentile / 100 for percentile in LAG_PERCENTILES]
    lag_stats = (
        events.filter("ts IS NOT NULL")
        .groupBy(_container_name(), F.col("ts").cast("date").alias("event_day"))
        .agg(
            *alias_columns(
                row_count=F.count("*"),
                max_lag_us=F.max(lag),
                quantiles=F.percentile_approx(lag, probabilities, QUANTILE_ACCURACY),
            )
        )
    )
    columns = {
        f"p{p}_lag_us": F.col("quantiles")[i] for i, p in enumerate(LAG_PERCENTILES)
    }
    return lag_stats.withColumns(columns).drop("quantiles")


def find_noisy_pods(events: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find pods that account for at least `min_percent` of all rows with a pod name.

    Counts are exact. A pod's rows are clustered in the log, so each task shuffles few partial
    aggregates, and the total is derived from those same counts to avoid a second scan.
    """
    counts = (
        events.filter("kubernetes.pod_name IS NOT NULL")
        .groupBy(_pod_name())
        .agg(F.count("*").alias("row_estimate"))
    )
    total = counts.select(F.sum("row_estimate")).scalar()
    return counts.withColumn("total_rows", total).filter(
        F.col("row_estimate") * 100 >= F.col("total_rows") * min_percent
    )


def summarize_failed_task_logs(uploads: DataFrame, events: DataFrame) -> DataFrame:
    """Return log counts and the first logged error for each task with failed results."""
    shards = get_current_shards(
        uploads, failed_results=failed_result_count().cast("long")
    )
    # Field order matters: min() picks the earliest error, with null timestamps sorted last.
    error = F.struct(F.isnull("ts").alias("undated"), "ts", "event_id", "message")
    task_events = deduplicate_and_filter_events(
        events,
        F.isnotnull("kubernetes.task_id"),
        *(F.col(f"kubernetes.{key}").alias(key) for key in SHARD_KEY),
        F.when(is_error(), error).alias("error"),
    )
    log_stats = task_events.groupBy(*SHARD_KEY).agg(
        *alias_columns(
            event_count=F.count("*"), error_count=F.count("error"), first=F.min("error")
        )
    )
    return (
        shards.filter("failed_results > 0")
        .join(log_stats, SHARD_KEY, "left")
        .select(
            *SHARD_KEY,
            "failed_results",
            *alias_columns(
                event_count=coalesce_zero("event_count"),
                error_count=coalesce_zero("error_count"),
                first_error_at=F.col("first.ts"),
                first_error_message=F.col("first.message"),
            ),
        )
    )
