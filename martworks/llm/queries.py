"""Ready-to-run queries that apply the corpus operators to a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.corpus import read_corpus_table
from martworks.llm.exact_dedup import find_exact_duplicates
from martworks.llm.jaccard_join import near_copy_classes
from martworks.llm.language_id import train_language_model
from martworks.llm.mixing import Mixture, MixtureConfig
from martworks.llm.packing import pack_documents
from martworks.llm.secret_samples import build_labelled_samples
from martworks.llm.secret_scan import (
    RANDOM_KIND,
    RULES,
    RandomnessModel,
    find_secret_spans,
)
from martworks.llm.token_counts import length_histogram
from martworks.llm.warc_reader import assemble_captures, read_records, with_originals
from martworks.llm.warc_writer import PAGE_ID_FIELD, write_archives
from martworks.storage.scratch import create_scratch_folder

TIERED_RECIPE = MixtureConfig(weights=(5, 2, 1))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its match count at similarity >= 0.8."""
    return near_copy_classes(read_corpus_table(spark, data_dir, "documents"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token length histogram with totals, quantiles and truncated token counts."""
    return length_histogram(read_corpus_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("found")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts by kind, a digest of rule-based spans, and all spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = RandomnessModel.train(build_labelled_samples(docs))

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        matches = F.filter("found", lambda span: span.kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    rule_spans = F.filter("found", lambda span: span.kind != RANDOM_KIND)
    return docs.select(
        "doc_id", find_secret_spans("text", model).alias("found")
    ).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        count_spans(RANDOM_KIND),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return per-page payload metadata."""
    folder = create_scratch_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder.location)
    captures = assemble_captures(
        read_records(spark, folder.location, with_payloads=False)
    )
    folder.remove()

    def extract_page_id(metadata_col: str) -> Column:
        return F.map_from_entries(F.get(metadata_col, 0).fields)[PAGE_ID_FIELD].cast(
            "long"
        )

    resolved_response = F.coalesce("original.response", "response")
    return with_originals(captures).select(
        extract_page_id("metadata").alias("page_id"),
        resolved_response.payload_bytes.alias("payload_bytes"),
        resolved_response.payload_sha1.alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        extract_page_id("original.metadata").alias("refers_to"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contribution to a mixture with source weights cycling 5, 2, 1."""
    return Mixture(
        read_corpus_table(spark, data_dir, "documents"), TIERED_RECIPE
    ).report()
