"""Test WARC write/read round trips and capture assembly from synthetic records."""

import gzip
import zlib

import pytest

from martworks.llm import queries, queries_sql
from martworks.llm.warc_reader import assemble_captures, read_records, with_originals
from martworks.llm.warc_writer import write_archives
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.builders import fail_first_attempt, make_df

PAGE_SCHEMA = (
    "page_id long, url string, html string, payload string, original_id string"
)
HTML = [
    *[
        None,
        "",
        "x" * 999,
        "é" * 500,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00",
    ]
    * 2,
    *["<p>common</p>" * 100] * 30,
    "\U0001f600" * 1_500_000,
]
URLS = [
    None,
    "",
    "https://user@example.org/a b?q=é#top",
    "x\r\nWARC-Type: forged",
    "http://[",
]
ROWS = [((n * 37) % 101 - 50, URLS[n % len(URLS)], html) for n, html in enumerate(HTML)]


def _record(warc_type: str, record_id: str, *links: str, block: bytes = b"") -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {warc_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
    ]
    lines += [
        *(f"WARC-Concurrent-To: <{link}>" for link in links),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_archived_pages_match_reference_sql(spark, tmp_path, rows):
    pages = make_df(spark, "page_id long, url string, html string", rows)
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    actual_df = queries.archived_pages(spark, str(tmp_path))
    assert_matches_sql(actual_df, queries_sql.ARCHIVED_PAGES, str(tmp_path))


def test_sample_pages_match_reference_sql(spark, medium_dir):
    actual_df = queries.archived_pages(spark, medium_dir)
    assert_matches_sql(actual_df, queries_sql.ARCHIVED_PAGES, medium_dir)


def test_payloads_round_trip_with_per_record_gzip(spark, tmp_path):
    output_dir = tmp_path / "crawl 50%"
    rows = [*ROWS, (None, None, HTML[-2])]
    pages = make_df(spark, PAGE_SCHEMA, rows + ROWS[:12])
    manifest = write_archives(pages, str(output_dir), archive_bytes=9000).collect()
    assert {path.name for path in output_dir.glob("*.gz")} == {
        row.archive for row in manifest
    }
    assert len(manifest) > 4 and sum(row.captures for row in manifest) == len(rows) + 12
    first_member = zlib.decompressobj(31).decompress(
        (output_dir / manifest[0].archive).read_bytes()
    )
    assert (
        first_member.startswith(b"WARC/1.1\r\n")
        and first_member.count(b"\nWARC-Type") == 1
    )

    captures = with_originals(assemble_captures(read_records(spark, str(output_dir))))
    actual_df = captures.selectExpr(
        "bigint(get(metadata[0].fields, 0).value)",
        "size(requests)",
        "coalesce(original.response, response).payload",
    )
    assert_rows(
        actual_df, [(page_id, 1, (html or "").encode()) for page_id, _, html in rows]
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, str(output_dir))


def test_task_retries_write_each_page_exactly_once(spark, tmp_path):
    pages = spark.range(25_000, numPartitions=1).selectExpr(
        "id page_id", "'' url", "'x' html"
    )
    write_archives(
        fail_first_attempt(pages), str(tmp_path / "crawl"), archive_bytes=1_000_000
    )
    assert read_records(spark, str(tmp_path / "crawl")).count() == 3 * 25_000


def test_links_resolve_bidirectionally_and_transitively_across_files(spark, tmp_path):
    plain_records = [
        _record("warcinfo", "info"),
        _record("response", "a", "asks-a"),
        _record("request", "asks-b", "b"),
        _record("metadata", "far", "near"),
        _record("request", "lost", "missing"),
    ]
    gzip_records = [
        _record("request", "asks-a"),
        _record("metadata", "near", "asks-a"),
        _record("response", "b", "asks-b"),
        _record("metadata", "both", "c", "b"),
        *[_record("resource", "c")] * 2,
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    assert_rows(
        captures.select(
            "capture_id", "response.type", "requests.record_id", "metadata.record_id"
        ),
        [
            ("<a>", "response", ["<asks-a>"], ["<far>", "<near>"]),
            ("<b>", "response", ["<asks-b>"], ["<both>"]),
            ("<c>", "resource", [], []),
            ("<lost>", None, ["<lost>"], []),
        ],
    )


def test_linked_records_are_deduplicated_by_id_even_if_content_differs(spark, tmp_path):
    duplicates = [
        _record("request", "asks", "a", block=b"%d" % (n % 3)) for n in range(3000)
    ]
    (tmp_path / "one.warc").write_bytes(
        b"".join([_record("response", "a"), *duplicates])
    )
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    assert_rows(
        captures.select("capture_id", "requests.record_id"), [("<a>", ["<asks>"])]
    )


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [
        _record("resource", "a", block=b"x" * 50)[:-20],
        gzip.compress(_record("resource", "a"))[:-9],
        b"?",
    ],
    ids=["block", "gzip", "other"],
)
def test_corrupt_archive_raises_error_with_filename(spark, tmp_path, content):
    (tmp_path / "broken.warc.gz").write_bytes(content)
    with pytest.raises(Exception, match="BrokenArchiveError.*broken.warc.gz"):
        read_records(spark, str(tmp_path)).collect()
