"""Group log messages by pattern, using either a fixed mask or learned templates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns
from martworks.operators.logs.events import (
    event_time,
    deduplicate_events,
    deduplicate_and_filter_events,
    is_error,
)
from martworks.operators.skew import first_per_key, skew_aware_join
from martworks.storage.scratch import materialize

WILDCARD = "<*>"
# A token shared by fewer distinct lines than this may be a coincidence.
MIN_SUPPORT = 3


def mask_first_line(message_col: str) -> Column:
    """Return a message's first line, normalizing spaces and masking tokens that contain digits."""
    first_line = F.regexp_extract(message_col, r"\A[^\r\n]*", 0)
    normalized = F.trim(F.regexp_replace(first_line, r"[ \t]{2,}|\t", " "))
    return F.regexp_replace(normalized, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", WILDCARD)


def summarize_message_patterns(events: DataFrame) -> DataFrame:
    """Aggregate counts and first/last seen times per container and `mask_first_line` pattern."""
    masked_events = deduplicate_and_filter_events(
        events,
        F.isnotnull("message"),
        "ts",
        *alias_columns(
            container_name=F.col("kubernetes.container_name"),
            pod_name=F.col("kubernetes.pod_name"),
            pattern=mask_first_line("message"),
            is_error=is_error(),
        ),
    )
    return masked_events.groupBy("container_name", "pattern").agg(
        *alias_columns(
            event_count=F.count("*"),
            error_count=F.count_if("is_error"),
            pod_count=F.count_distinct("pod_name"),
            first_seen=F.min("ts"),
            last_seen=F.max("ts"),
        )
    )


def explode_message_lines(events: DataFrame) -> DataFrame:
    """Explode each event's first delivery into whitespace-normalized lines indexed by `place`."""
    messages = events.select(
        "event_id", "received_at", event_time().alias("time"), "message"
    )
    lines = F.split(F.coalesce("message", F.lit("")), r"[\r\n]+")
    return (
        deduplicate_events(messages)
        .select("event_id", "time", F.posexplode(lines).alias("place", "line"))
        .withColumn("line", F.trim(F.regexp_replace("line", r"\s{2,}|\t", " ")))
    )


def build_message_templates(lines: DataFrame, line_templates: DataFrame) -> DataFrame:
    """Build each event's `template` by concatenating its distinct line templates in order.

    `lines` is the output of `explode_message_lines`.
    """
    distinct_templates = F.array_remove(
        F.array_distinct(_collect_ordered("place", "template")), ""
    )
    return (
        skew_aware_join(lines, line_templates, "line")
        .groupBy("event_id", "time")
        .agg(F.array_join(distinct_templates, "\n").alias("template"))
    )


def match_line_templates(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """Match each `line` to the `template` with the fewest wildcards, dropping unmatched lines.

    Each line is masked once per distinct wildcard layout among templates with the same token count,
    then looked up with an equi-join. This avoids comparing lines and templates pairwise.
    """
    is_wildcard = F.transform(F.split("template", " "), lambda token: token == WILDCARD)
    masks = templates.select(is_wildcard.alias("mask")).distinct()
    masked = F.zip_with(
        "tokens",
        "mask",
        lambda token, is_masked: F.when(is_masked, WILDCARD).otherwise(token),
    )
    candidates = skew_aware_join(
        lines.withColumn("tokens", F.split("line", " ")).withColumn(
            "length", F.size("tokens")
        ),
        masks.withColumn("length", F.size("mask")),
        "length",
    ).select(
        "line",
        *alias_columns(
            template=F.array_join(masked, " "),
            wildcards=F.size(F.array_remove("mask", False)),
        ),
    )
    matches = skew_aware_join(
        candidates, templates.select("template"), "template", "left_semi"
    )
    return first_per_key(matches, ["line"], "wildcards", "template").drop("wildcards")


def learn_line_templates(lines: DataFrame) -> DataFrame:
    """Learn a `template` for each distinct `line`. Tokens must be separated by single spaces.

    A token's support is the number of distinct lines of the same length that contain it at the same
    position. The constant tokens of a log statement co-occur and so have equal support, while its
    variable tokens have less. Each line therefore uses the mode of its tokens' supports as the
    threshold for treating a token as constant. Lines with the same constant tokens form a cluster,
    and only the positions that actually differ within a cluster become wildcards.
    """
    tokenized = lines.select(
        *alias_columns(line_id=_fingerprint(F.col("line")), tokens=F.split("line", " "))
    )
    tokens = tokenized.withColumn("length", F.size("tokens")).select(
        "line_id", "length", F.posexplode("tokens").alias("place", "token")
    )
    token_key = ["length", "place", "token"]
    supports = tokens.groupBy(*token_key).agg(F.count("*").alias("support"))
    scored = (
        skew_aware_join(
            tokens, supports.filter(F.col("support") >= MIN_SUPPORT), token_key, "left"
        )
        .groupBy("line_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "token", "support"))).alias(
                "tokens"
            )
        )
        .withColumn("supports", F.sort_array(F.array_compact("tokens.support")))
        .withColumn("bar", _sorted_array_mode(F.col("supports")))
    )
    constant_tokens = F.transform(
        "tokens", lambda t: F.when(t["support"] >= F.col("bar"), t["token"])
    )
    signature = F.when(F.isnull("bar"), F.col("tokens.token")).otherwise(
        constant_tokens
    )
    cluster_id = _fingerprint(F.array_join(signature, " ", WILDCARD)).alias("cluster")
    clustered = materialize(scored.select("line_id", cluster_id, "tokens.token"))

    template_token = F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    templates = (
        clustered.select("cluster", F.posexplode("token").alias("place", "token"))
        .groupBy("cluster", "place")
        .agg(template_token.alias("token"))
        .groupBy("cluster")
        .agg(F.array_join(_collect_ordered("place", "token"), " ").alias("template"))
    )
    line = F.array_join("token", " ").alias("line")
    return skew_aware_join(clustered, templates, "cluster").select(line, "template")


def _fingerprint(text: Column) -> Column:
    """Hash a long string into a compact ID that is cheap to store on each of its token rows."""
    return F.unhex(F.md5(text))


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def _sorted_array_mode(sorted_values: Column) -> Column:
    """Return the mode of a sorted array, or null if it is empty. Ties go to the largest value."""

    def rank_by_frequency(value: Column) -> Column:
        other_count = F.array_size(F.array_remove(sorted_values, value))
        return F.struct(*alias_columns(rank=-other_count, value=value))

    return F.array_max(F.transform(F.array_distinct(sorted_values), rank_by_frequency))[
        "value"
    ]
