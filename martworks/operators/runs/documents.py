"""Build JSON documents as ordered text parts, so no task holds a whole large document in memory.

Every document is an object with an envelope and one array. Its text consists of a header, which
includes the item count and ends with the array's opening bracket; the comma-separated items; and
the footer `]}`. Concatenating the parts in order yields a single JSON value, regardless of size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns
from martworks.functions.json_values import (
    is_json_object,
    json_field,
    json_number,
    json_string,
    parse_trusted_json,
)
from martworks.functions.measures import sum_columns
from martworks.operators.runs.shards import (
    RUN_KEY,
    SHARD_KEY,
    execution_seconds,
    failed_result_count,
    parse_uploads,
)
from martworks.operators.skew import skew_aware_join

DOCUMENT_FOOTER = "]}"
# A run's document has one part per shard, ordered by task ID. The other columns describe the source
# shard, so that a late-arriving shard can be merged after the earlier ones have been deleted.
RUN_PARTS_SCHEMA = """
    project STRING, run_id STRING, task_id STRING, text STRING, upload_id BIGINT, envelope STRING,
    results_start INT, results_length INT, result_count BIGINT, elapsed_time DOUBLE
"""


def head(array_name: str, item_count: Column, *extra_fields: Column) -> Column:
    """Build a document's header, up to its first item. `extra_fields` are JSON text fragments."""
    base_json = F.to_json(F.struct(*RUN_KEY, item_count.alias("item_count")))
    return F.concat_ws(
        ",", F.rtrim(base_json, F.lit("}")), *extra_fields, F.lit(f'"{array_name}":[')
    )


def build_run_header() -> Column:
    """Build the header of a run results document from a row of `classify_runs`."""
    elapsed_time = F.concat(
        F.lit('"elapsed_time":'),
        _strip_outer_brackets(F.to_json(F.array("elapsed_time"))),
    )
    return head("results", F.col("result_count"), F.col("envelope"), elapsed_time)


def _strip_outer_brackets(text: Column) -> Column:
    """Strip the outer brackets from JSON text. The lambda ensures `text` is evaluated only once."""
    return F.transform(F.array(text), lambda t: F.substr(t, F.lit(2), F.length(t) - 2))[
        0
    ]


def prepare_shards_for_merge(uploads: DataFrame) -> DataFrame:
    """Extract the columns needed to merge each upload, parsing its body only once.

    `envelope` and `results` are JSON text without the outer brackets, and both preserve unknown
    fields. `envelope` is null unless the body has both `metadata` and `args`.
    """
    document = F.col("document")
    metadata, args = (
        json_field(document, f"$.{name}") for name in ("metadata", "args")
    )
    envelope = _strip_outer_brackets(
        F.to_json(F.struct(*alias_columns(metadata=metadata, args=args)))
    )
    return parse_uploads(uploads).select(
        *SHARD_KEY,
        "upload_id",
        *alias_columns(
            readable=is_json_object(document),
            failed=failed_result_count() > 0,
            envelope=F.when(metadata.isNotNull() & args.isNotNull(), envelope),
            result_count=F.array_size("results").cast("long"),
            elapsed_time=execution_seconds(),
            results=_strip_outer_brackets(F.to_json("results")),
        ),
    )


def get_merged_shards(parts: DataFrame) -> DataFrame:
    """Reconstruct the `prepare_shards_for_merge` rows that published parts were built from."""
    return parts.selectExpr(
        *SHARD_KEY,
        "upload_id",
        "true AS readable",
        "false AS failed",
        "envelope",
        "result_count",
        "elapsed_time",
        "substr(text, results_start, results_length) AS results",
    )


def classify_runs(shards: DataFrame) -> DataFrame:
    """Classify runs as 'published' (publishable), 'blocked' (a result failed) or 'unreadable'.

    Only the shard with the lowest task ID needs an envelope, since the document uses that one.
    """
    outcome = (
        F.when(F.bool_or("failed"), "blocked")
        .when(
            F.bool_and("readable") & F.min_by(F.isnotnull("envelope"), "task_id"),
            "published",
        )
        .otherwise("unreadable")
    )
    return shards.groupBy(*RUN_KEY).agg(
        *alias_columns(
            outcome=outcome,
            shard_count=F.count("*"),
            last_upload_id=F.max("upload_id"),
            envelope=F.min_by("envelope", "task_id"),
            first_task=F.min("task_id"),
            first_reporting_task=F.expr("min(task_id) FILTER (WHERE result_count > 0)"),
            last_task=F.max("task_id"),
        ),
        *sum_columns("result_count", "elapsed_time"),
    )


def get_publishable_runs(shards: DataFrame) -> DataFrame:
    return classify_runs(shards).filter("outcome = 'published'")


def build_run_parts(shards: DataFrame) -> DataFrame:
    """Build the `RUN_PARTS_SCHEMA` rows of every publishable run.

    `shards` holds the current shards, in the format returned by `prepare_shards_for_merge`.
    """
    boundary_cols = ["first_task", "first_reporting_task", "last_task"]
    runs = get_publishable_runs(shards).select(
        *RUN_KEY, *boundary_cols, build_run_header().alias("head")
    )
    prefix = """CASE WHEN task_id = first_task THEN head
        WHEN result_count > 0 AND task_id > first_reporting_task THEN ',' ELSE '' END"""
    return skew_aware_join(shards, runs, RUN_KEY).selectExpr(
        *SHARD_KEY,
        f"concat({prefix}, results, if(task_id = last_task, '{DOCUMENT_FOOTER}', '')) AS text",
        "upload_id",
        "if(task_id = first_task, envelope, NULL) AS envelope",
        f"length({prefix}) + 1 AS results_start",
        "length(results) AS results_length",
        "result_count",
        "elapsed_time",
    )


def parse_results_array() -> Column:
    """Parse the `results` text from `prepare_shards_for_merge` into an array of variants."""
    return parse_trusted_json(F.col("results"))


def build_finalization_report(
    parts: DataFrame, remaining_uploads: DataFrame
) -> DataFrame:
    """Report the state of each run, based on the published text and the shards still in storage."""
    header_json = F.when(
        F.isnotnull("envelope"),
        F.expr(f"left(text, results_start - 1) || '{DOCUMENT_FOOTER}'"),
    )
    results_json = F.expr("'[' || substr(text, results_start, results_length) || ']'")
    published = (
        parts.withColumn("head", F.get(parse_trusted_json(header_json), 0))
        .groupBy(*RUN_KEY)
        .agg(
            *alias_columns(
                result_count=F.sum(F.json_array_length(results_json)),
                elapsed_time=F.max(json_number(F.col("head"), "$.elapsed_time")),
                invocation_id=F.max(
                    json_string(F.col("head"), "$.metadata.invocation_id")
                ),
            )
        )
    )
    outcomes = classify_runs(prepare_shards_for_merge(remaining_uploads))
    pending = outcomes.select(*RUN_KEY, "outcome", "shard_count")
    return published.join(pending, RUN_KEY, "full").selectExpr(
        *RUN_KEY,
        "coalesce(outcome, 'published') AS outcome",
        "result_count",
        "elapsed_time",
        "invocation_id",
        "coalesce(shard_count, 0) AS shards_left",
    )
