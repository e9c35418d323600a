"""Test exact deduplication against reference SQL, including incremental hash index loads."""

import pytest

from martworks.llm import queries, queries_sql
from martworks.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.builders import fail_on_read
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    fail_first_attempt,
    generate_text,
)

WHITESPACE_VARIANTS = [
    "ab c",
    "a\tbc",
    "a b\x0b\x0cc",
    "abc\r\n ",
    "ab\xa0c",
    "ab\x1cc",
    "\U0001f600 a",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *WHITESPACE_VARIANTS,
    *(generate_text(n % 150, 30) for n in range(200)),
    *["common"] * 100,
]
ROWS = [((number * 7919) % 1009 - 500, text) for number, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("copies")
    documents(spark, ROWS).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def test_duplicate_groups_match_reference_sql(spark, corpus_dir, medium_dir):
    for data_dir in (corpus_dir, medium_dir):
        groups_df = queries.exact_copies(spark, data_dir)
        assert_matches_sql(groups_df, queries_sql.EXACT_COPIES, data_dir)


@pytest.mark.parametrize("key_bits", [63, 3])
def test_incremental_loads_split_buckets_and_handle_hash_collisions(
    spark, corpus_dir, tmp_path, key_bits
):
    bucket_counts = []
    for batch in (ROWS[:6], ROWS[6:100], [], ROWS[100:]):
        index = HashIndex(spark, str(tmp_path), bucket_bytes=12_000, key_bits=key_bits)
        index.add(documents(spark, batch))
        bucket_counts.append(len(index.pages))
    assert (
        bucket_counts == sorted(bucket_counts)
        and bucket_counts[0] == 1
        and bucket_counts[-1] > 4
    )
    assert_matches_sql(index.groups(), queries_sql.EXACT_COPIES, corpus_dir)


def test_small_load_rewrites_one_page_and_failed_load_rewrites_none(spark, tmp_path):
    index = HashIndex(spark, str(tmp_path), bucket_bytes=8000)
    index.add(documents(spark, ROWS[16:]))
    pages_before = index.pages
    with pytest.raises(Exception, match="made up for the test"):
        index.add(fail_on_read(documents(spark, ROWS)))
    index.add(documents(spark, [(9999, " common")]))
    assert (
        len(pages_before) > 4 and len(index.pages.items() - pages_before.items()) == 1
    )
    assert index.groups().filter("keep_id = 9999 AND group_size = 101").count() == 101


def test_task_retries_do_not_double_count_rows(spark, corpus_dir):
    groups_df = find_exact_duplicates(fail_first_attempt(documents(spark, ROWS)))
    assert_matches_sql(groups_df, queries_sql.EXACT_COPIES, corpus_dir)


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (None, "a"), (2, "b")])
    groups_df = find_exact_duplicates(docs_df).drop("text_sha256")
    assert_rows(
        groups_df,
        [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (2, 2, 1, True)],
    )
    assert_rows(
        drop_exact_duplicates(docs_df),
        docs_df.filter("doc_id > 0").distinct().collect(),
    )
    assert drop_exact_duplicates(documents(spark, [(None, "a")])).count() == 1


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
