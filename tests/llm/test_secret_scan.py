"""Test the secret scanner against Python regex results and held-out tokens.

All keys, tokens and passwords in this module are synthetic.
"""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from martworks.llm.corpus import read_corpus_table
from martworks.llm.queries import secrets
from martworks.llm.secret_samples import build_labelled_samples
from martworks.llm.secret_scan import MIN_LOG_RATIO, RandomnessModel, find_secret_spans
from tests.compare import assert_rows
from tests.llm.builders import EDGE_CASE_TEXTS, documents, make_df, uses_python_workers

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
PATTERNS = [
    (
        "assign",
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *"token PassWord api_key APIKEY secret passwd ſecret : = ' \" abcde abcdef".split(),
    *[" ", "  ", "\n", "\U0001f600", "é", "AKIA", "ABCDEFGH", "0123456789ab", "0" * 23],
]
IDENTIFIERS = """
    getElementsByTagName internationalization MAX_RETRY_ATTEMPTS_LIMIT src/main/resources/static
    AbstractSingletonProxyFactoryBean content-security-policy user_profile_image_2024
    4111111111111111 calculateMonthlyInterest unexpected_token_error
""".split()


def _reference_spans(text: str | None) -> list[str]:
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def _assert_matches_reference_spans(spark, data_dir: str) -> list:
    texts = dict(
        read_corpus_table(spark, data_dir, "documents")["doc_id", "text"].collect()
    )
    scanned_df = secrets(spark, data_dir)
    assert not uses_python_workers(scanned_df)
    rows = scanned_df.collect()
    for row in rows:
        spans = _reference_spans(texts[row.doc_id])
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("random")
        ] == spans
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        for kind, *_ in PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
    return rows


@pytest.fixture(scope="module")
def model(spark, medium_dir) -> RandomnessModel:
    docs = read_corpus_table(spark, medium_dir, "documents")
    return RandomnessModel.train(build_labelled_samples(docs))


def test_rule_spans_match_python_regex(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "token: token: abcdefgh", "é token=abcdef " * 30_000]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert len(_assert_matches_reference_spans(spark, str(tmp_path))) == len(rows)


def test_model_flags_keys_but_not_prose_in_sample_corpus(spark, large_dir):
    rows = _assert_matches_reference_spans(spark, large_dir)
    assert sum(row.n_random for row in rows if not row.n_assign) == 0
    assert (
        sum(row.n_random for row in rows) >= 0.95 * sum(row.n_hex for row in rows) > 0
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_unseen_random_strings_score_high(spark, model, alphabet):
    rng = random.Random(1)
    rows = [("".join(rng.choices(alphabet, k=32)),) for _ in range(300)]
    keys = make_df(spark, "key string", rows)
    assert keys.filter(model.log_ratio(F.col("key")) >= MIN_LOG_RATIO).count() >= 285


def test_model_adds_span_for_key_but_not_identifiers(spark, model):
    texts = [(1, "\U0001f600 use q7Zk2Xv9LmP4wRt8YbN3 now"), (2, " ".join(IDENTIFIERS))]
    spans = documents(spark, texts).select(
        "doc_id", F.inline(find_secret_spans("text", model))
    )
    assert_rows(spans, [(1, "random", 6, 26)])


def test_model_learns_from_training_labels(spark):
    rows = [
        ("abab", True),
        ("cdcd", False),
        (None, True),
        ("abé", False),
        ("abab", None),
    ]
    custom_model = RandomnessModel.train(
        make_df(spark, "token string, is_random boolean", rows * 9)
    )
    scores = [custom_model.log_ratio(F.lit(token)) for token in ("aba", "cdc")]
    random_score, non_random_score = spark.range(1).select(*scores).first()
    assert random_score > 0 > non_random_score


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert secrets(spark, str(tmp_path)).isEmpty()
