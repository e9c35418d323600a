"""Parse, deduplicate and validate result shards.

A shard is the result file of one task in one run. Retries upload it again, and the upload with
the highest `upload_id` is the current one. Its body should be a JSON object with `metadata`,
`args` and a `results` array, but may contain arbitrary data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns
from martworks.functions.json_values import (
    is_json_object,
    json_array,
    json_integer,
    json_number,
    json_string,
    with_parsed_json,
)
from martworks.functions.text import list_sum, percent_encoded
from martworks.operators.skew import last_per_key

RUN_KEY = ["project", "run_id"]
SHARD_KEY = [*RUN_KEY, "task_id"]
FAILING_STATUSES = ["error", "fail"]
RESULT_FIELDS = {
    "unique_id": json_string,
    "status": json_string,
    "execution_time": json_number,
    "message": json_string,
    "failures": json_integer,
}


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Add `document` (the body as a variant, or null if malformed) and its `results` array."""
    parsed = with_parsed_json(uploads, "body", "document")
    return parsed.withColumn("results", json_array(F.col("document"), "$.results"))


def extract_result_field(result: Column, name: str) -> Column:
    """Extract a field from a result, or null if it is missing or has the wrong JSON type."""
    return RESULT_FIELDS[name](result, f"$.{name}")


def extract_typed_results(*fields: str) -> Column:
    """Convert a parsed upload's results to structs with the given fields."""
    return F.transform(
        "results",
        lambda result: F.struct(
            *(extract_result_field(result, f).alias(f) for f in fields)
        ),
    )


def failed_result_count() -> Column:
    """Count the results in a parsed upload that report a failed model or test."""
    return F.array_size(
        F.filter(
            "results",
            lambda result: extract_result_field(result, "status").isin(
                FAILING_STATUSES
            ),
        )
    )


def execution_seconds() -> Column:
    """Sum the execution times of a parsed upload's results."""
    return list_sum(
        F.transform(
            "results", lambda result: extract_result_field(result, "execution_time")
        )
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload of each shard, whether or not its body is valid."""
    return last_per_key(uploads, SHARD_KEY, "upload_id")


def get_latest_runs(uploads: DataFrame) -> DataFrame:
    """Return the run with the highest upload ID for each project."""
    return last_per_key(
        uploads.select(*RUN_KEY, "upload_id"), ["project"], "upload_id"
    ).select(*RUN_KEY)


def get_current_shards(uploads: DataFrame, **exprs: Column) -> DataFrame:
    """Return one row per shard, with `exprs` evaluated on its latest parsed upload.

    The expressions are evaluated before deduplication to avoid shuffling the upload bodies.
    """
    projected = parse_uploads(uploads).select(
        *SHARD_KEY, "upload_id", "uploaded_at", *alias_columns(**exprs)
    )
    return get_latest_uploads(projected)


def explode_results(shards: DataFrame) -> DataFrame:
    """Explode typed `results` into one row per result, with its `position` in the shard."""
    other_cols = shards.drop("results").columns
    exploded = shards.select(
        *other_cols, F.posexplode("results").alias("position", "result")
    )
    return exploded.select(*other_cols, "position", "result.*")


def get_current_results(uploads: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields of every result in the current shards, including duplicates."""
    return explode_results(
        get_current_shards(uploads, results=extract_typed_results(*fields))
    )


def reported_status(has_result: Column) -> Column:
    """Return a node's `status` for display: 'unknown' if null, 'not run' if there is no result."""
    return F.when(has_result, F.coalesce("status", F.lit("unknown"))).otherwise(
        "not run"
    )


def object_key() -> Column:
    """Build a shard's object store key, with the run ID percent-encoded."""
    encoded_run_id = percent_encoded("run_id")
    return F.format_string(
        "%s/_runs/%s/run_results/%s.json", "project", encoded_run_id, "task_id"
    )


def with_upload_errors(uploads: DataFrame) -> DataFrame:
    """Add `reason`, the first validation error that would break or corrupt a merge, or null."""
    document = F.col("document")

    def is_missing_required_field(result: Column) -> Column:
        return (
            extract_result_field(result, "unique_id").isNull()
            | extract_result_field(result, "status").isNull()
        )

    has_envelope = is_json_object(document, "$.metadata") & is_json_object(
        document, "$.args"
    )
    reason = (
        F.when(F.expr("body IS NULL OR body = ''"), "empty")
        .when(document.isNull(), "not_json")
        .when(~is_json_object(document), "not_object")
        .when(~has_envelope, "no_envelope")
        .when(F.array_size("results") == 0, "no_results")
        .when(F.exists("results", is_missing_required_field), "bad_result")
    )
    return parse_uploads(uploads).select(*uploads.columns, reason.alias("reason"))
