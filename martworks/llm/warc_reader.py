"""Read WARC archives and assemble their records into one nested row per capture."""

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.warc_format import Fields, parse_fields, read_archive
from martworks.operators.skew import skew_aware_join
from martworks.storage.scratch import Checkpoint, materialize
from martworks.workers import map_rows

RESPONSE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")

_RECORD_SCHEMA = """
    record_id string, type string, target_uri string, date string, refers_to string,
    concurrent_to array<string>, http_head string,
    fields array<struct<name: string, value: string>>,
    payload_bytes long, payload_sha1 string, payload binary
"""
_SINGLE_HEADERS = ("warc-type", "warc-target-uri", "warc-date", "warc-refers-to")
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n|\Z")


def read_records(
    spark: SparkSession, location: str, with_payloads: bool = True
) -> DataFrame:
    """Recursively read the `.warc` and `.warc.gz` files in a directory, one row per record.

    HTTP messages are split into `http_head` and `payload`, and named-field blocks are parsed into
    `fields`. `payload_bytes` and `payload_sha1` are computed from the bytes read, even when the
    payload is omitted. Each file is streamed by one task; a corrupt file fails the job.
    """
    archives = spark.read.load(
        location,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )

    def read_partition(paths: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in paths:
            for index, (headers, block) in enumerate(read_archive(path)):
                *attributes, payload = _record_to_row(headers, block)
                record_id = headers.get("warc-record-id", [f"<{path}#{index}>"])[0]
                yield record_id, *attributes, payload if with_payloads else None

    return map_rows(archives.select("path"), read_partition, _RECORD_SCHEMA)


def _record_to_row(headers: Fields, block: bytes) -> tuple:
    content_type = headers.get("content-type", [""])[0].lower()
    http_head, fields, payload = None, None, block
    if content_type.startswith("application/http"):
        separator = _END_OF_HEAD.search(block)
        http_head = block[: separator.start()].decode("latin-1")
        payload = block[separator.end() :]
    elif content_type.startswith("application/warc-fields"):
        fields = [
            (name, v) for name, values in parse_fields(block).items() for v in values
        ]
    header_values = [headers.get(name, [None])[0] for name in _SINGLE_HEADERS]
    links = headers.get("warc-concurrent-to", [])
    return (
        *header_values,
        links,
        http_head,
        fields,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        payload,
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join records into rows of `capture_id`, `response`, `requests` and `metadata`.

    A capture is a response, revisit or resource record plus its companions: the request and
    metadata records linked to it by WARC-Concurrent-To, directly or through other companions.
    Either record may declare the link, and links may span files. A companion linked to several
    captures is assigned to the lowest id; an unmatched companion becomes a capture with a null
    `response`. Records are deduplicated by id before grouping. Other types, such as warcinfo, are
    dropped.
    """
    checkpoint = Checkpoint(
        records.filter(F.col("type").isin(*RESPONSE_TYPES, *COMPANION_TYPES))
    )
    records = checkpoint.rows
    is_response = F.col("type").isin(*RESPONSE_TYPES)
    record = F.struct(*records.columns)

    def collect_records(record_type: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("record.type") == record_type, F.col("record")))
        )

    companions = (
        records.filter(~is_response)
        .groupBy("record_id")
        .agg(F.min(record).alias("record"))
        .join(_resolve_capture_ids(records), "record_id", "left")
        .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    responses = records.filter(is_response).select(
        F.col("record_id").alias("capture_id"), record.alias("response")
    )
    joined = responses.dropDuplicates(["capture_id"]).join(
        companions, "capture_id", "full"
    )
    companion_arrays = {
        name: F.coalesce(name, F.array()) for name in ("requests", "metadata")
    }
    captures = materialize(joined.withColumns(companion_arrays))
    checkpoint.release()
    return captures


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each companion's `record_id` to a `capture_id` by breadth-first search from responses."""
    is_response = F.col("type").isin(*RESPONSE_TYPES)
    directed_edges = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    edges = directed_edges.union(directed_edges.select("other", "record_id"))
    frontier = records.filter(is_response).selectExpr(
        "record_id", "record_id AS capture_id"
    )
    # Only traverse edges of companions that are not yet assigned to a capture.
    edges = skew_aware_join(
        edges,
        records.filter(~is_response).select("record_id"),
        "record_id",
        "left_semi",
    )
    assignments = frontier.limit(0)
    while True:
        candidates = skew_aware_join(
            edges, frontier.withColumnRenamed("record_id", "other"), "other", "left"
        )
        labels = materialize(
            candidates.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
        )
        frontier = labels.filter("capture_id IS NOT NULL")
        unassigned = labels.filter("capture_id IS NULL")
        assignments = assignments.union(frontier)
        if unassigned.isEmpty() or frontier.isEmpty():
            return assignments
        edges = materialize(
            skew_aware_join(edges, unassigned, "record_id", "left_semi")
        )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add an `original` column with the capture that stores each revisit's payload, if present."""
    is_revisit = F.col("response.type").eqNullSafe("revisit")
    non_revisits = captures.filter(~is_revisit)
    originals = non_revisits.select(
        F.col("capture_id").alias("_id"), F.struct("*").alias("original")
    )
    revisits = captures.filter(is_revisit).withColumn(
        "_id", F.col("response.refers_to")
    )
    resolved = skew_aware_join(revisits, originals, "_id", "left").drop("_id")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
