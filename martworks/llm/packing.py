"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost, which is the sum of the
squared piece lengths when attention is masked between documents. Pieces are hash-partitioned into
shards of bounded size. Within each shard they are assigned, longest first, to the open sequence
that satisfies all three constraints and would have the least remaining capacity.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, tee
from operator import itemgetter
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martworks.llm.tokenization import load_encoder
from martworks.storage.scratch import materialize
from martworks.workers import map_rows

PIECES_PER_SHARD = 8192
_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)


@dataclass(frozen=True)
class BestFitPacker:
    """Best-fit bin packer with configurable sequence capacities and scoring rule.

    `max_attention` defaults to the cost of one full-length piece. If it is lower, a piece that
    exceeds it on its own gets a dedicated sequence. Capacities are normalized to 1 and weighted by
    `weights`. The "norm" rule minimizes the norm of the remaining capacity, and "dot" minimizes
    the dot product of the remaining capacity and the piece's demand.
    """

    max_tokens: int = 2048
    max_documents: int = 256
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if min(self.capacities) < 1 or self.rule not in ("norm", "dot"):
            raise ValueError(
                f"Capacities must be positive and the rule 'norm' or 'dot': {self}"
            )

    @property
    def capacities(self) -> tuple[int, int, int]:
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return self.max_tokens, self.max_documents, attention

    def place(self, lengths: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Pack pieces in input order, yielding the sequence index and offset of each."""
        capacities = np.array(self.capacities, float)
        scales = np.array(self.weights) / capacities**2
        residuals = np.repeat(capacities[:, None], len(lengths), axis=1)
        num_open = 0
        for length in lengths:
            demand = np.array([length, 1, min(length**2, capacities[2])])
            candidates = np.flatnonzero(residuals[0, :num_open] >= length)
            slack = residuals.take(candidates, axis=1) - demand[:, None]
            fits = (slack[1] >= 0) & (slack[2] >= 0)
            if fits.any():
                scores = (
                    scales @ slack**2
                    if self.rule == "norm"
                    else (scales * demand) @ slack
                )
                sequence_idx = int(candidates[np.where(fits, scores, np.inf).argmin()])
            else:
                sequence_idx, num_open = num_open, num_open + 1
            yield sequence_idx, self.max_tokens - int(residuals[0, sequence_idx])
            residuals[:, sequence_idx] -= demand


def pack_documents(
    docs: DataFrame,
    fit: BestFitPacker = BestFitPacker(),
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    with_ids: bool = False,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and pack the results into sequences.

    Only documents longer than a sequence are split. The first piece holds the remainder and the
    rest are full-length. Returns one row per piece: `doc_id`, `piece`, `start` and `length` within
    the document, `ids_crc32`, `sequence_id`, `offset` and `copy`. `with_ids` adds `ids`, the
    little-endian 32-bit token ids that the checksum covers.

    A null or empty text encodes to just `eos_id`. Every row is packed: rows with a duplicate
    `doc_id`, including null, are numbered from 0 in `copy`. Input order does not affect the result.
    """
    pieces = materialize(
        _tokenize_and_split(docs, fit.max_tokens, tokenizer_path, eos_id, with_ids)
    )
    shards = max(1, math.ceil(pieces.count() / shard_pieces))
    duplicate_window = Window.partitionBy("doc_id", "piece").orderBy(
        "start", "length", "ids_crc32"
    )
    piece_hash = F.xxhash64("doc_id", "piece", "copy")
    sharded = (
        pieces.withColumn("copy", F.row_number().over(duplicate_window) - 1)
        .select(
            F.pmod(piece_hash, shards).alias("shard"),
            F.col("length").alias("tokens"),
            "*",
        )
        .repartitionById(shards, F.col("shard").cast("int"))
        .sortWithinPartitions("shard", F.desc("tokens"), piece_hash)
    )
    schema = f"{_PIECE_SCHEMA}, copy int, sequence_id long, offset long"
    packed = map_rows(sharded, partial(_pack_shards, fit=fit, shards=shards), schema)
    columns = "doc_id piece start length ids_crc32 sequence_id offset copy".split()
    return packed.select(*columns, *["ids"] * with_ids)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group pieces packed `with_ids` into one row per sequence: `ids`, `doc_ids` and `offsets`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _tokenize_and_split(
    docs: DataFrame,
    max_tokens: int,
    tokenizer_path: str | None,
    eos_id: int,
    with_ids: bool,
) -> DataFrame:
    encode = load_encoder(docs.sparkSession, tokenizer_path)
    eos = np.array([eos_id], "<u4")

    def split_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        text_rows, id_rows = tee(rows)
        for tokens, (doc_id, _) in zip(encode(text for _, text in text_rows), id_rows):
            ids = np.concatenate([tokens, eos], dtype="<u4")
            ends = range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens)
            for piece, end in enumerate(ends):
                start = max(0, end - max_tokens)
                id_bytes = ids[start:end].tobytes()
                output_ids = id_bytes if with_ids else None
                yield doc_id, piece, start, end - start, zlib.crc32(
                    id_bytes
                ), output_ids

    return map_rows(docs.select("doc_id", "text"), split_documents, _PIECE_SCHEMA)


def _pack_shards(
    rows: Iterator[tuple], fit: BestFitPacker, shards: int
) -> Iterator[tuple]:
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        lengths, pieces = zip(*((length, piece) for _, length, *piece in shard_rows))
        for piece, (sequence_idx, offset) in zip(pieces, fit.place(lengths)):
            yield *piece, sequence_idx * shards + shard, offset
