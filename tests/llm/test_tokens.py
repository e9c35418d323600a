"""Test encoding, token counts and packing against `tokenizers` and pure-Python references."""

import math
import os
import random
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from martworks.llm import token_counts
from martworks.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from martworks.llm.queries import packed_pieces
from martworks.llm.tokenization import DEFAULT_TOKENIZER, Encoder
from tests.compare import assert_rows
from tests.llm.builders import EDGE_CASE_TEXTS, documents, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    "<|endoftext|><|unused|>",
    *(generate_text(n, n * n % 700) for n in range(60)),
]


def _definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def test_encoder_matches_tokenizer_across_unicode_ranges(token_ids):
    encoder = Encoder(_definition(DEFAULT_TOKENIZER))
    code_points = [
        *range(0x3400),
        *range(0x4E00, 0xD800, 61),
        *range(0x10000, 0x20000, 13),
    ]
    texts = [f"a{c}b 1{c}2 {c}{c} !{c}'s \n{c}" for c in map(chr, code_points)]
    texts += [*TEXTS[1:], " " * 1_100_000 + "x"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == token_ids(text), ascii(text[:30])


def test_encoder_matches_tokenizer_on_whitespace_in_random_batches(token_ids):
    encoder = Encoder(_definition(DEFAULT_TOKENIZER))
    rng = random.Random(0)
    fragments = [*"    \n\n\t\xa0\x85\x1c\u2003\u3000é€あ1!'", "s", "the", "'ll"]
    for _ in range(1500):
        sizes = [rng.randrange(12) for _ in range(rng.randrange(8))]
        texts = ["".join(rng.choices(fragments, k=size)) for size in sizes]
        assert [ids.tolist() for ids in encoder.encode(texts)] == list(
            map(token_ids, texts)
        )


def test_encoder_falls_back_to_library_for_other_tokenizer_types():
    definition = _definition("word_bpe_49k.json")
    text = "Some  Words, été."
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert next(Encoder(definition).encode([text])).tolist() == expected


def test_histogram_totals_quantiles_and_truncation(spark, token_ids):
    texts = [*TEXTS, *TEXTS[:12]]
    lengths = sorted(len(token_ids(text)) for text in texts)
    histogram = token_counts.length_histogram(
        documents(spark, [(1, text) for text in texts])
    )

    def expected_row(n: int) -> tuple:
        longer = [m for m in lengths if m > n]
        count = lengths.count(n)
        retained_tokens = sum(min(m, n) for m in lengths)
        cdf = 1 - len(longer) / len(lengths)
        totals = len(lengths), sum(lengths)
        return (
            n,
            count,
            n * count,
            len(longer),
            sum(longer),
            retained_tokens,
            cdf,
            *totals,
        )

    assert_rows(histogram, map(expected_row, set(lengths)))
    limits = [0, 1, 77, lengths[50], 2048, 10**9]
    assert_rows(
        token_counts.truncated_totals(histogram, limits),
        [
            (
                n,
                expected_row(n)[3],
                expected_row(n)[5],
                sum(lengths) - expected_row(n)[5],
            )
            for n in limits
        ],
    )
    assert_rows(
        token_counts.quantiles(histogram, [0, 1 / 3, 0.5, 1]),
        [
            (0.0, lengths[0]),
            (1 / 3, lengths[26]),
            (0.5, lengths[40]),
            (1.0, lengths[-1]),
        ],
    )
    merged_df = token_counts.with_suffix_sums(histogram.union(histogram))
    assert merged_df.first().total_tokens == 2 * sum(lengths)


@pytest.mark.parametrize(
    "fit",
    [
        BestFitPacker(),
        BestFitPacker(256, max_documents=3, max_attention=30_000, rule="dot"),
    ],
)
def test_packing_round_trips_documents_and_respects_limits(spark, token_ids, fit):
    rows = [
        *enumerate(TEXTS),
        (20, TEXTS[20]),
        (None, "no id"),
        (-1, " a" * (fit.max_tokens - 1)),
    ]
    packed_df = pack_documents(
        documents(spark, rows), fit, with_ids=True, shard_pieces=50
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    ids_by_doc = defaultdict(list)
    lengths_by_sequence = defaultdict(list)
    for piece in packed_df.orderBy("piece").collect():
        data = sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        ids = ids_by_doc[piece.doc_id, piece["copy"]]
        assert (zlib.crc32(data), len(ids)) == (piece.ids_crc32, piece.start)
        assert piece.piece == 0 or piece.length == fit.max_tokens
        ids += struct.unpack(f"<{piece.length}I", data)
        lengths_by_sequence[piece.sequence_id].append(piece.length)
    expected = {(doc_id, 0): [*token_ids(text), 0] for doc_id, text in rows}
    assert ids_by_doc == expected | {(20, 1): expected[20, 0]}

    max_tokens, max_documents, max_attention = fit.capacities
    for lengths in lengths_by_sequence.values():
        assert sum(lengths) <= max_tokens and len(lengths) <= max_documents
        assert len(lengths) == 1 or sum(n * n for n in lengths) <= max_attention


def test_best_fit_picks_fullest_eligible_sequence():
    assert list(BestFitPacker(10).place([6, 7, 3])) == [(0, 0), (1, 0), (1, 7)]
    assert list(BestFitPacker(10, max_attention=50).place([6, 7, 3])) == [
        (0, 0),
        (1, 0),
        (0, 6),
    ]
    assert list(BestFitPacker(10, max_documents=2).place([1, 1, 1])) == [
        (0, 0),
        (0, 1),
        (1, 0),
    ]


def test_weights_control_capacity_priority():
    lengths = [9, 2, 2, 1]
    assert list(BestFitPacker(10, 3, weights=(1, 0, 0)).place(lengths))[-1] == (0, 9)
    assert list(BestFitPacker(10, 3, weights=(0, 1, 0)).place(lengths))[-1] == (1, 4)


def test_packing_is_independent_of_row_order(spark):
    rows = list(enumerate(TEXTS))
    expected = pack_documents(documents(spark, rows), shard_pieces=30).collect()
    random.Random(0).shuffle(rows)
    assert_rows(pack_documents(documents(spark, rows), shard_pieces=30), expected)


def test_sample_corpus_packing_is_near_optimal(spark, large_dir):
    agg_exprs = "count(DISTINCT sequence_id)", "sum(length)"
    sequence_count, token_count = (
        packed_pieces(spark, large_dir).selectExpr(*agg_exprs).first()
    )
    assert sequence_count <= 1.002 * math.ceil(token_count / 2048)


def test_empty_input_returns_empty_histogram_and_no_pieces(spark):
    assert token_counts.length_histogram(documents(spark, [])).isEmpty()
    assert pack_documents(documents(spark, [])).isEmpty()
