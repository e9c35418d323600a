"""Test the pipeline stages on a corpus with known duplicates and edge-case rows."""

from collections import Counter

import corpus_pipeline
from martworks.storage.scratch import materialize
from tests.compare import assert_rows
from tests.llm.builders import documents, replace_random_words, generate_text

OTHER_SYLLABLES = "zo mu ka pri vu dem"
CLEAN = [
    *((n, generate_text(n, 120), "first", f"s{n % 3}") for n in range(30)),
    *(
        (n, generate_text(n, 120, OTHER_SYLLABLES), "second", None)
        for n in range(30, 50)
    ),
    (50, generate_text(50, 3000), None, "s0"),
]
NO_LANGUAGE = [
    (60, None, "first", "s0"),
    (61, "", None, None),
    (62, "1 2 3 #", "first", "s1"),
]
EXACT_DUPLICATES = [CLEAN[0], (70, CLEAN[1][1].replace(" ", "", 1), "first", "s2")]
NEAR_DUPLICATES = [
    (80 + n, replace_random_words(CLEAN[n][1], n, 1), "first", "s1") for n in (2, 3)
]


def test_stages_drop_expected_rows_and_packing_preserves_token_counts(
    spark, tmp_path, token_ids
):
    docs_df = documents(spark, CLEAN + NO_LANGUAGE + EXACT_DUPLICATES + NEAR_DUPLICATES)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))
    _, language_filtered_df, exact_deduped_df, near_deduped_df, mixed_df, packed_df = (
        outputs
    )

    assert_rows(
        language_filtered_df,
        documents(spark, CLEAN + EXACT_DUPLICATES + NEAR_DUPLICATES).collect(),
    )
    assert_rows(exact_deduped_df, documents(spark, CLEAN + NEAR_DUPLICATES).collect())
    assert_rows(near_deduped_df, documents(spark, CLEAN).collect())
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and mixed_df.subtract(near_deduped_df).isEmpty()
    )
    assert {count for _, count in mixed_df.groupBy("doc_id").count().collect()} > {1}

    token_counts = Counter()
    for row in mixed_df.collect():
        token_counts[row.doc_id] += len(token_ids(row.text)) + 1
    assert_rows(packed_df.groupBy("doc_id").sum("length"), token_counts.items())
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), packed_df.collect())


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
