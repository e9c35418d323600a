"""Token statistics from an exact histogram of document lengths.

The corpus is tokenized once. Its histogram has at most sqrt(2 x tokens) + 1 rows, and suffix sums
over those rows give totals, quantiles and truncation counts without rereading the texts.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martworks.llm.tokenization import load_encoder
from martworks.storage.scratch import materialize
from martworks.workers import map_rows

LENGTH_BAND_WIDTH = 1024


def length_histogram(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize every `text` and return the length histogram described in `with_suffix_sums`.

    All rows are counted, including duplicates. Null and empty texts have length 0, and empty input
    produces no rows.
    """
    encode = load_encoder(docs.sparkSession, tokenizer_path)

    def count_lengths(rows: Iterator[tuple]) -> Iterable[tuple]:
        return Counter(map(len, encode(text for (text,) in rows))).items()

    counts = map_rows(docs.select("text"), count_lengths, "length long, documents long")
    return with_suffix_sums(counts)


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Sum `documents` by `length` and add suffix sums. Pass a union of histograms to merge them.

    Returns one row per distinct length with:

    - `documents` and `tokens` of exactly that length;
    - `longer_documents` and `longer_tokens`, the sums over all greater lengths;
    - `truncated_tokens`, the corpus token count after truncating documents to that length;
    - `quantile`, the fraction of documents of at most that length;
    - `total_documents` and `total_tokens`.

    Window sums are partitioned by length band, so the global window sees only one row per band.
    """
    histogram = materialize(
        counts.groupBy("length").agg(F.sum("documents").alias("documents"))
    )
    banded = histogram.selectExpr(
        "*", "length * documents AS tokens", f"length DIV {LENGTH_BAND_WIDTH} AS band"
    )
    measures = ("documents", "tokens")
    frame = (Window.unboundedPreceding, -1)
    suffix_window = Window.orderBy(F.desc("band")).rowsBetween(*frame)
    total_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_band_window = (
        Window.partitionBy("band").orderBy(F.desc("length")).rowsBetween(*frame)
    )
    band_sums = (
        banded.groupBy("band")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "band",
            *(
                F.sum(name).over(suffix_window).alias(f"higher_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(total_window).alias(f"total_{name}")
                for name in measures
            ),
        )
    )
    suffix_sums = {
        f"longer_{name}": F.zeroifnull(f"higher_{name}")
        + F.zeroifnull(F.sum(name).over(in_band_window))
        for name in measures
    }
    return (
        banded.join(band_sums, "band")
        .withColumns(suffix_sums)
        .selectExpr(
            "length",
            *measures,
            *suffix_sums,
            "total_tokens - longer_tokens + length * longer_documents AS truncated_tokens",
            "(total_documents - longer_documents) / total_documents AS quantile",
            "total_documents",
            "total_tokens",
        )
    )


def quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest `length` that covers at least each fraction (`share`) of documents."""
    fractions = [Fraction(prob).limit_denominator(10**6) for prob in probabilities]
    cumulative_docs = F.col("total_documents") - F.col("longer_documents")
    reached_quantiles = [
        F.when(
            cumulative_docs * frac.denominator
            >= F.col("total_documents") * frac.numerator,
            prob,
        )
        for frac, prob in zip(fractions, map(float, probabilities))
    ]
    return (
        histogram.select(
            "length",
            F.explode(F.array_compact(F.array(*reached_quantiles))).alias("share"),
        )
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `cut_documents`, `truncated_tokens` (retained) and `lost_tokens` per `context_limit`.

    Truncation losses are derived from the suffix sums at the smallest length above each limit.
    """
    suffix = "struct(documents + longer_documents AS documents, tokens + longer_tokens AS tokens)"
    lost_tokens = "coalesce(cut.tokens - context_limit * cut.documents, 0)"
    context_limit = F.explode(F.lit(list(limits)).cast("array<long>"))
    return (
        histogram.withColumn("context_limit", context_limit)
        .groupBy("context_limit", "total_tokens")
        .agg(F.expr(f"max({suffix}) FILTER (WHERE length > context_limit) AS cut"))
        .selectExpr(
            "context_limit",
            "coalesce(cut.documents, 0) AS cut_documents",
            f"total_tokens - {lost_tokens} AS truncated_tokens",
            f"{lost_tokens} AS lost_tokens",
        )
    )
