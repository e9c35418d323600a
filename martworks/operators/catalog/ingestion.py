"""Derive catalog ingestion job outcomes from trigger and status events.

A status has no trigger id; it matches every trigger of the same ingestion in the preceding ten
minutes. A range join would compare every trigger of a high-volume ingestion with all its statuses.
Instead, time is bucketed into ten-minute slots, each slot's triggers are unioned with the statuses
of that slot and the next, and a single running window resolves all matches. Both sides are first
aggregated to one row per millisecond, which bounds window partition size regardless of volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns, union_all
from martworks.functions.measures import coalesce_zero
from martworks.functions.times import floor_div, from_epoch_millis, millis, slot_start
from martworks.operators.skew import skew_aware_join

# Terminal states, polling settings and schedule interval for ingestion jobs.
SUCCESS_STATES = ["success", "partialSuccess"]
FAILURE_STATES = ["failed", "error"]
POLL_INTERVAL_MS = millis(timedelta(seconds=10))
TIMEOUT_MS = millis(timedelta(minutes=10))
SCHEDULE_INTERVAL = timedelta(hours=6)

LAST_POLL = TIMEOUT_MS // POLL_INTERVAL_MS
TRIGGER_TIME_KEY = ["ingestion", "trigger_ms"]
SLOT_KEY = ["ingestion", "slot"]


def is_trigger() -> Column:
    return F.col("kind") == "trigger"


def is_final_status() -> Column:
    return (F.col("kind") == "status") & F.col("state").isin(
        SUCCESS_STATES + FAILURE_STATES
    )


def _classify_outcome(status_col: str) -> Column:
    state = F.col(f"{status_col}.state")
    return (
        F.when(state.isin(SUCCESS_STATES), "succeeded")
        .when(state.isin(FAILURE_STATES), "failed")
        .otherwise("timeout")
    )


def _reported_state(status_col: str) -> Column:
    return F.when(
        F.isnotnull(status_col), F.coalesce(f"{status_col}.state", F.lit("unknown"))
    )


def _distinct_triggers(events: DataFrame) -> DataFrame:
    triggers = events.filter(is_trigger()).select("record_id", "ingestion", "ts_ms")
    return triggers.toDF("trigger_id", *TRIGGER_TIME_KEY).distinct()


def _distinct_trigger_times(events: DataFrame) -> DataFrame:
    """Return the distinct trigger timestamps per ingestion, with their time slot."""
    trigger_times = (
        events.filter(is_trigger())
        .selectExpr("ingestion", "ts_ms AS trigger_ms")
        .distinct()
    )
    return trigger_times.withColumn("slot", floor_div(F.col("trigger_ms"), TIMEOUT_MS))


def _replicate_to_trigger_slots(statuses: DataFrame) -> DataFrame:
    """Replicate each status to its own slot and the previous one, to match triggers in either."""
    status_slot = floor_div(F.col("ts_ms"), TIMEOUT_MS)
    return statuses.withColumn("slot", F.explode(F.array(status_slot, status_slot - 1)))


def _asof_join_statuses(
    probes: DataFrame, statuses: DataFrame, ahead: bool = False
) -> DataFrame:
    """Join each probe to the nearest `status` at or before its `ts_ms`, or at or after if `ahead`.

    `passed` is the running count of statuses in that direction, within the probe's slot and the next.
    """
    status = F.struct("record_id", "ts_ms", "state")
    statuses_per_ms = statuses.groupBy("ingestion", "ts_ms").agg(
        *alias_columns(reports=F.count_distinct("record_id"), status=F.max(status))
    )
    time_order = F.desc("ts_ms") if ahead else F.asc("ts_ms")
    running_window = (
        Window.partitionBy(*SLOT_KEY)
        .orderBy(time_order, F.asc_nulls_first("trigger_ms"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    window_columns = {
        "status": F.last("status", ignorenulls=True).over(running_window),
        "passed": coalesce_zero(F.sum("reports").over(running_window)),
    }
    timeline = union_all([probes, _replicate_to_trigger_slots(statuses_per_ms)])
    return timeline.withColumns(window_columns).filter("trigger_ms IS NOT NULL")


def latest_statuses(events: DataFrame) -> DataFrame:
    """Return the status count and latest status within each trigger's timeout."""
    range_bounds = F.expr(f"array(trigger_ms - 1, trigger_ms + {TIMEOUT_MS})")
    probes = _distinct_trigger_times(events).withColumn(
        "ts_ms", F.explode(range_bounds)
    )
    status_summary = (
        _asof_join_statuses(probes, events.filter("kind = 'status'"))
        .groupBy(*TRIGGER_TIME_KEY, "slot")
        .agg(
            F.expr("max(passed) - min(passed) AS status_count"),
            F.expr("max(status) FILTER (WHERE status.ts_ms >= trigger_ms) AS latest"),
        )
    )
    return (
        _distinct_triggers(events)
        .join(status_summary, TRIGGER_TIME_KEY)
        .select(
            "trigger_id",
            "ingestion",
            *alias_columns(
                triggered_at=from_epoch_millis(F.col("trigger_ms")),
                status_count=F.col("status_count"),
                status_at=from_epoch_millis(F.col("latest.ts_ms")),
                state=_reported_state("latest"),
                outcome=_classify_outcome("latest"),
            ),
        )
    )


def polled_outcomes(events: DataFrame) -> DataFrame:
    """Return each trigger's outcome as observed by polling the latest status every ten seconds.

    A state superseded between two polls is never observed. Only the first poll after a final
    status can stop polling early, so only those polls and the last poll are evaluated.
    """
    final_ticks = (
        _replicate_to_trigger_slots(events.filter(is_final_status()))
        .groupBy(*SLOT_KEY)
        .agg(F.collect_set(floor_div(F.col("ts_ms"), POLL_INTERVAL_MS)).alias("ticks"))
    )
    start_tick = floor_div(F.col("trigger_ms"), POLL_INTERVAL_MS)
    candidate_polls = F.transform(
        F.coalesce("ticks", F.array()),
        lambda tick: F.array(tick - start_tick, tick - start_tick + 1),
    )
    polls = F.array_distinct(F.array_append(F.flatten(candidate_polls), LAST_POLL))
    probes = (
        skew_aware_join(_distinct_trigger_times(events), final_ticks, SLOT_KEY, "left")
        .select(*TRIGGER_TIME_KEY, "slot", F.explode(polls).alias("poll"))
        .filter(F.col("poll").between(1, LAST_POLL))
        .withColumn("ts_ms", F.expr(f"trigger_ms + poll * {POLL_INTERVAL_MS}"))
    )
    final_polls = (
        _asof_join_statuses(probes, events.filter("kind = 'status'"))
        .withColumn("seen", F.expr("if(status.ts_ms >= trigger_ms, status, NULL)"))
        .filter((_classify_outcome("seen") != "timeout") | (F.col("poll") == LAST_POLL))
        .groupBy(*TRIGGER_TIME_KEY, "slot")
        .agg(*alias_columns(poll=F.min("poll"), seen=F.min_by("seen", "poll")))
    )
    return (
        _distinct_triggers(events)
        .join(final_polls, TRIGGER_TIME_KEY)
        .select(
            "trigger_id",
            *TRIGGER_TIME_KEY,
            *alias_columns(
                outcome=_classify_outcome("seen"),
                waited_seconds=F.expr(f"int(poll * {POLL_INTERVAL_MS} DIV 1000)"),
                state=_reported_state("seen"),
            ),
        )
    )


def first_final_statuses(events: DataFrame) -> DataFrame:
    """Match each trigger with the earliest final status within the timeout."""
    probes = _distinct_trigger_times(events).withColumn("ts_ms", F.col("trigger_ms"))
    matches = _asof_join_statuses(
        probes, events.filter(is_final_status()), ahead=True
    ).selectExpr(
        *TRIGGER_TIME_KEY,
        f"if(status.ts_ms - trigger_ms <= {TIMEOUT_MS}, status, NULL) AS ending",
    )
    return (
        _distinct_triggers(events)
        .join(matches, TRIGGER_TIME_KEY)
        .select(
            "trigger_id",
            *TRIGGER_TIME_KEY,
            *alias_columns(
                outcome=_classify_outcome("ending"),
                status_id=F.col("ending.record_id"),
                duration_ms=F.expr("ending.ts_ms - trigger_ms"),
            ),
        )
    )


def find_schedule_gaps(
    events: DataFrame, interval: timedelta = SCHEDULE_INTERVAL
) -> DataFrame:
    """Return schedule slots with no success between each ingestion's first and last trigger."""
    is_success = (F.col("kind") == "status") & F.col("state").isin(SUCCESS_STATES)
    active_slots = (
        events.filter(is_trigger() | is_success)
        .groupBy(
            "ingestion", floor_div(F.col("ts_ms"), millis(interval)).alias("active")
        )
        .agg(
            *alias_columns(
                triggers=F.count_distinct(F.when(is_trigger(), F.col("record_id"))),
                success_ms=F.max(F.when(is_success, F.col("ts_ms"))),
            )
        )
    )
    ingestion_window = Window.partitionBy("ingestion")
    ordered_window = ingestion_window.orderBy("active")
    triggered_slot = F.expr("if(triggers > 0, active, NULL)")
    window_columns = {
        "first_slot": F.min(triggered_slot).over(ingestion_window),
        "last_slot": F.max(triggered_slot).over(ingestion_window),
        "quiet_until": F.coalesce(F.lead("active").over(ordered_window) - 1, "active"),
        "last_success_ms": F.max("success_ms").over(ordered_window),
    }
    trigger_count = F.expr("if(slot = active, triggers, 0)")
    return (
        active_slots.withColumns(window_columns)
        .filter("active BETWEEN first_slot AND last_slot")
        .withColumn(
            "slot", F.expr("explode(sequence(active, least(quiet_until, last_slot)))")
        )
        .filter("slot > active OR success_ms IS NULL")
        .select(
            "ingestion",
            *alias_columns(
                slot_start=slot_start(F.col("slot"), interval),
                trigger_count=trigger_count,
                problem=F.when(trigger_count == 0, "missed").otherwise("unsuccessful"),
                last_success_at=from_epoch_millis(F.col("last_success_ms")),
            ),
        )
    )
