"""Test that Python workers receive complete rows in size-limited Arrow batches."""

from martworks.workers import BATCH_BYTES, BATCH_BYTES_SETTING, map_rows


def test_map_rows_limits_batch_size_for_long_texts(spark):
    texts = (
        spark.newSession()
        .range(200, numPartitions=1)
        .selectExpr("lpad(id, 100000) AS text")
    )
    mapped_df = map_rows(texts, lambda rows: rows, "text string")
    assert mapped_df.selectExpr("sum(length(text))").first()[0] == 200 * 100_000
    batch_starts = texts.mapInArrow(
        lambda batches: (b[:1] for b in batches), texts.schema
    )
    assert batch_starts.count() >= 200 * 100_000 // BATCH_BYTES


def test_map_rows_preserves_session_batch_size_override(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "12345")
    configured_limit = session.conf.get(BATCH_BYTES_SETTING)
    map_rows(session.range(1), lambda rows: rows, "id long")
    assert session.conf.get(BATCH_BYTES_SETTING) == configured_limit
