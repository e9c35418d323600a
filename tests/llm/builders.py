"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.sources.tables import from_records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One",
    "\U0001f600 é\x00x",
    "12 34 !!",
    "a" * 70_000,
]
# Names that the operators also use for intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "document _key _rank first found size lot rank shard position key count".split()
)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions; omitted trailing fields are null."""
    column_names = [field.split()[0] for field in schema.split(",")]
    return from_records(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns that expose column name collisions."""
    return make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {n: F.lit(n) for n in CONFLICTING_COLUMN_NAMES}
    )


def generate_text(
    seed: int, words: int, syllables: str = "ta re mi on ul sha ing be"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(20)}"
    return " ".join(words)


def word_shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        marker in plan for marker in ("Python", "Pandas", "MapInArrow", "ExistingRDD")
    )


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Wrap the DataFrame so that each task's first attempt fails after emitting all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)
