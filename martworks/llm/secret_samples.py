"""Generate synthetic training tokens for the secret scanner when no labelled data is available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.llm.corpus import deterministic_uniform

SAMPLE_DOCUMENTS = 1000
SAMPLE_PHRASES = 5000

# Common words in source code identifiers, independent of the corpus domain.
CODE_WORDS = """
abstract access account adapter add address admin application array async attribute auth backup
batch buffer build button cache callback check class click client column component config
connection content context controller copy count create current customer data database debug
default delete description development dialog directory display document download element enable
environment error event exception execute export factory field file filter find format function
get global group handler hash header helper http image index initialize input instance interface
item java job json key layout length library link list listener load local lock logger manager
mapping max memory message method model module name network next node number object option order
output package page parameter parse password path pixel policy pool private process production
project property provider proxy public query queue read record request resource response result
retry row schema search security server service session settings size source start status storage
stream string switch system table task template test text thread timeout type update upload user
util validate value version view widget window worker wrapper write zone
""".split()

_THREE_WORDS = r"(?<![A-Za-z0-9])[A-Za-z][a-z]{0,23}(?: [a-z]{1,24}){2}(?![A-Za-z0-9])"


def build_labelled_samples(
    docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_phrases: int = SAMPLE_PHRASES,
) -> DataFrame:
    """Build training rows of `token` and `is_random`, deterministic for a given corpus.

    Extracts up to `sample_phrases` phrases from about `sample_documents` texts, and generates
    another `sample_phrases` from `CODE_WORDS`. Each phrase is formatted in common identifier styles
    (negative samples), and its hash in common key encodings (positive samples).
    """
    fraction = sample_documents / max(1, docs.count())
    corpus_phrases = (
        docs.filter(deterministic_uniform("doc_id") < fraction)
        .select(
            F.explode(F.regexp_extract_all("text", F.lit(_THREE_WORDS), 0)).alias(
                "phrase"
            )
        )
        .select(F.lower("phrase").alias("phrase"))
        .distinct()
        .orderBy(F.xxhash64("phrase"), "phrase")
        .limit(sample_phrases)
    )
    vocabulary = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    word_indices = (
        F.pmod(F.hash("id", F.lit(position)), len(CODE_WORDS)) for position in range(3)
    )
    code_phrases = docs.sparkSession.range(sample_phrases).select(
        F.concat_ws(" ", *(vocabulary[index] for index in word_indices))
    )
    phrase = F.col("phrase")
    samples = [
        F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))
        for is_random, tokens in (
            (False, _identifier_variants(phrase)),
            (True, _keys(phrase)),
        )
        for token in tokens
    ]
    return corpus_phrases.union(code_phrases).select(F.inline(F.array(*samples)))


def _identifier_variants(phrase: Column) -> list[Column]:
    joined = [F.translate(phrase, " ", separator) for separator in ("", "_", "-", "/")]
    pascal_case = F.translate(F.initcap(phrase), " ", "")
    digits = F.crc32(phrase).cast("string")
    return [
        *joined,
        F.upper(joined[1]),
        pascal_case,
        F.concat(F.substring(phrase, 1, 1), F.substr(pascal_case, F.lit(2))),
        F.concat(pascal_case, F.substring(digits, -1, 1)),
        F.concat_ws("_", joined[1], F.substring(digits, -2, 2), joined[0]),
        F.concat_ws(
            "-", joined[2], F.substring(digits, -4, 4), F.substring(digits, -6, 2)
        ),
        F.reverse(digits),
    ]


def _keys(phrase: Column) -> list[Column]:
    hex_digest = F.sha2(phrase, 256)
    base64 = F.substring(F.base64(F.unhex(hex_digest)), 1, 42)
    alphanumeric = F.translate(base64, "+/", "")
    return [
        F.substring(hex_digest, 1, 32),
        F.upper(F.substring(hex_digest, 33, 16)),
        base64,
        F.translate(F.reverse(base64), "+/", "-_"),
        F.upper(F.substring(alphanumeric, 1, 20)),
        F.lower(F.substring(alphanumeric, -20, 20)),
    ]
