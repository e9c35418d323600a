"""Shared log helpers for event time, daily indexes, error detection and deduplication."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.operators.skew import first_per_key
from martworks.sources.schemas import SCHEMAS

INDEX_PREFIX = "logs-"
# Spark's default format would truncate timestamps to milliseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
# Control characters and separators that JSON allows unescaped but some tools treat as line breaks.
UNESCAPED_CONTROLS = "".join(map(chr, [*range(0x7F, 0xA0), 0x2028, 0x2029]))


def event_time() -> Column:
    """Return the event timestamp, falling back to `received_at` when it is null."""
    return F.coalesce("ts", "received_at")


def log_index() -> Column:
    """Derive the daily index name, `logs-YYYY.MM.DD`, from event time, even for late arrivals."""
    day = event_time().cast("date").cast("string")
    return F.concat(F.lit(INDEX_PREFIX), F.replace(day, F.lit("-"), F.lit(".")))


def parse_index_date(index_name: str) -> date:
    return datetime.strptime(index_name, f"{INDEX_PREFIX}%Y.%m.%d").date()


def is_error() -> Column:
    """Check whether the severity is ERROR or FATAL, ignoring case and surrounding spaces."""
    return F.col("severity").rlike(r"(?i)\A *(ERROR|FATAL) *\z")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first received row per `event_id`. Callers should prune unused columns first."""
    return first_per_key(events, ["event_id"], "received_at")


def deduplicate_and_filter_events(
    events: DataFrame, condition: Column, *columns: Column | str
) -> DataFrame:
    """Select `event_id` and `columns` from events whose first delivery matches `condition`.

    A redelivery may differ from the original, so the filter must be applied after deduplication.
    Non-matching rows carry only their id and arrival time through that step.
    """
    payload = F.when(condition, F.struct(*columns)).alias("wanted")
    deduplicated = deduplicate_events(events.select("event_id", "received_at", payload))
    return deduplicated.filter("wanted IS NOT NULL").select("event_id", "wanted.*")


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten events for a log viewer, with index, pod and container as top-level columns."""
    return events.select(
        log_index().alias("log_index"),
        *events.drop("kubernetes").columns,
        "kubernetes.pod_name",
        "kubernetes.container_name",
    )


def to_json_lines(events: DataFrame) -> DataFrame:
    """Serialize each event as a single line of JSON in the `value` column."""
    escape_sql = "value"
    for character in UNESCAPED_CONTROLS:
        escape_code = f"u{ord(character):04x}"
        escape_sql = rf"replace({escape_sql}, '\{escape_code}', '\\{escape_code}')"
    needs_escaping = F.col("value").rlike(f"[{UNESCAPED_CONTROLS}]")
    return events.select(
        F.to_json(F.struct("*"), JSON_OPTIONS).alias("value")
    ).withColumn(
        "value", F.when(needs_escaping, F.expr(escape_sql)).otherwise(F.col("value"))
    )


def from_json_lines(lines: DataFrame) -> DataFrame:
    """Parse events from the `value` column, keeping the raw JSON as `json_line`."""
    event = F.from_json("value", SCHEMAS["log_events"], JSON_OPTIONS)
    return lines.withColumn("event", event).selectExpr("event.*", "value AS json_line")
