"""Write web pages to WARC archives with payload deduplication."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.corpus import IdSet, coalesce_empty
from martworks.llm.warc_format import (
    format_fields,
    format_record,
    compress_gzip_member,
    resolve_filesystem,
)
from martworks.operators.skew import skew_aware_join
from martworks.storage import files
from martworks.storage.scratch import materialize, releases_scratch
from martworks.workers import map_rows

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1024**3
PAGE_ID_FIELD = "page-id"
# Standard WARC profile URI for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*)/?([^#]*))?")


@releases_scratch
def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write each page (`page_id`, `url`, `html`) as request, response and metadata records.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id gets the
    response record, and the others get revisit records that refer to it. Null html becomes an empty
    payload, a missing URL becomes `about:blank`, and a page with a null id always gets its own
    response. Duplicate rows produce identical records and ids, so they read back as one capture.

    Each task writes `.warc.gz` files of about `archive_bytes`, compressed per record, to
    `location`, which must not already exist. Files are written to a temporary path and renamed when
    complete, and a retried task overwrites its own output. Returns the manifest (`archive`,
    `captures` and `bytes` per file), which is saved under `_manifest` once all tasks finish.
    """
    spark = pages.sparkSession
    if files.exists(spark, location):
        raise FileExistsError(location)
    output_dir = files.qualify_path(spark, location)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id", "url", coalesce_empty("html").cast("binary").alias("payload")
    )
    hashed = payloads.withColumn("content_key", F.unhex(F.sha2("payload", 256)))
    revisits = materialize(_find_revisits(hashed, min_revisit_bytes))
    revisit_ids = IdSet(revisits.select("page_id"))

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        def serialize_page(page: tuple) -> bytes:
            records = _build_capture_records(*page, date)
            return b"".join(
                [compress_gzip_member(record, compression_level) for record in records]
            )

        return _write_files(map(serialize_page, rows), output_dir, archive_bytes)

    revisit_pages = revisit_ids.inside(hashed).join(
        revisits, ["page_id", "content_key"], "left"
    )
    all_pages = revisit_ids.outside(payloads).unionByName(
        revisit_pages, allowMissingColumns=True
    )
    captures = all_pages.select("page_id", "url", "payload", "original_id")
    schema = "archive string, captures long, bytes long"
    map_rows(captures, write_partition, schema).write.parquet(f"{output_dir}/_manifest")
    return spark.read.schema(schema).parquet(f"{output_dir}/_manifest/*.parquet")


def _find_revisits(hashed: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with duplicate payloads; `original_id` is the page that stores the payload."""
    large_pages = hashed.filter(F.length("payload") >= min_bytes)
    keys = materialize(large_pages.select("page_id", "content_key").distinct())
    originals = keys.groupBy("content_key").agg(F.max("page_id").alias("original_id"))
    return skew_aware_join(keys, originals, "content_key").filter(
        "page_id < original_id"
    )


def _write_files(
    captures: Iterator[bytes], output_dir: str, archive_bytes: int
) -> Iterator[tuple]:
    filesystem, path = resolve_filesystem(output_dir)
    for file_index, first_capture in zip(count(), captures):
        filename = f"part-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        bytes_written = 0
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            for capture_count, capture in enumerate(
                chain([first_capture], captures), 1
            ):
                bytes_written += out.write(capture)
                if bytes_written >= archive_bytes:
                    break
        filesystem.move(temp_path, f"{path}/{filename}")
        yield filename, capture_count, bytes_written


def _build_capture_records(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> list[bytes]:
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    uri = quote(url or "about:blank", _URI_PUNCTUATION)

    def build_id(role: str, target_page_id: int | None = page_id) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{role}/{target_page_id}/{date}/{digest}').urn}>"

    def build_record(
        record_type: str, record_id: str, content_type: str, headers: dict, block: bytes
    ) -> bytes:
        base_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        target_headers = {"WARC-Target-URI": uri, "Content-Type": content_type}
        return format_record({**base_headers, **target_headers, **headers}, block)

    host, path = _HOST_AND_PATH.match(uri).groups("")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    response = b"HTTP/1.1 200 OK\r\n%b\r\n" % format_fields(http_headers)
    response_type = "response"
    warc_headers = {"WARC-Payload-Digest": digest}
    if original_id is None:
        response += payload
    else:
        response_type = "revisit"
        original_record_id = build_id("response", original_id)
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_record_id,
        }
    response_id = build_id("response")
    link_header = {"WARC-Concurrent-To": response_id}
    metadata = format_fields({PAGE_ID_FIELD: page_id})
    return [
        build_record(
            "request",
            build_id("request"),
            "application/http; msgtype=request",
            link_header,
            request,
        ),
        build_record(
            response_type,
            response_id,
            "application/http; msgtype=response",
            warc_headers,
            response,
        ),
        build_record(
            "metadata",
            build_id("metadata"),
            "application/warc-fields",
            link_header,
            metadata,
        ),
    ]
