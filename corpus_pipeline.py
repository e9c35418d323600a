"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema, including any extra columns. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from martworks.llm.corpus import read_corpus_table
from martworks.llm.exact_dedup import drop_exact_duplicates
from martworks.llm.jaccard_join import drop_near_copies
from martworks.llm.language_id import filter_by_language, train_language_model
from martworks.llm.mixing import Mixture
from martworks.llm.packing import pack_documents
from martworks.llm.queries import TIERED_RECIPE
from martworks.storage.scratch import Checkpoint


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and drop texts it cannot classify.

    Null texts, texts with no letters and low-confidence predictions are dropped. Documents are
    never dropped for lacking a label, even if all labels are missing.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences. Also drops duplicate rows."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match source weights that cycle through 5, 2, 1."""
    return Mixture(docs, TIERED_RECIPE).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row of the mixture, including repeats, into 2048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = Checkpoint(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.release()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
