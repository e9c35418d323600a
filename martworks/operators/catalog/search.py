"""Build and query the catalog's inverted index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns
from martworks.functions.text import search_terms
from martworks.operators.catalog.crawls import RELATION_KEY
from martworks.operators.skew import skew_aware_join
from martworks.storage.scratch import materialize

COMMON_TERMS = 10_000


def _count_terms(terms: str) -> Column:
    """Run-length encode a sorted array column into (`term`, `occurrences`) structs."""

    def find_run_boundaries(offset: int) -> Column:
        def index_if_boundary(term: Column, index: Column) -> Column:
            return F.when(~term.eqNullSafe(F.get(terms, index + offset)), index)

        return F.array_compact(F.transform(terms, index_if_boundary))

    def count_occurrences(first_index: Column, last_index: Column) -> Column:
        occurrences = (last_index - first_index + 1).cast("long")
        return F.struct(
            *alias_columns(term=F.get(terms, first_index), occurrences=occurrences)
        )

    return F.zip_with(
        find_run_boundaries(-1), find_run_boundaries(1), count_occurrences
    )


def _with_entry_count(postings: DataFrame) -> DataFrame:
    """Add `entry_count`, the document frequency of each posting's term.

    The vocabulary grows with the catalog, but postings are skewed toward a few common terms. Only
    those terms' counts are broadcast, and only the remaining postings go through a shuffle join.
    """
    frequencies = postings.groupBy("term").agg(F.count("*").alias("entry_count"))
    common_terms = F.broadcast(
        frequencies.orderBy(F.desc("entry_count"), "term").limit(COMMON_TERMS)
    )
    rare_postings = skew_aware_join(
        postings.join(common_terms, "term", "left_anti"), frequencies, "term"
    )
    return postings.join(common_terms, "term").unionByName(rare_postings)


def search_index(entries: DataFrame) -> DataFrame:
    """Index names, descriptions, tags and columns, with one posting per term and active entry.

    Postings are stored as rows rather than one array per term, since common terms appear in most
    entries. Term frequencies are computed within each row and aggregated across rows only if
    there are duplicate entries.
    """
    all_text = F.concat_ws(
        " ", "fqn", "description", "tags", "column_list.name", "column_list.description"
    )
    terms = alias_columns(
        name_terms=search_terms(F.col("fqn")),
        terms=F.sort_array(search_terms(all_text)),
    )
    active_entries = entries.filter("NOT deleted").select(*RELATION_KEY, *terms)
    term_counts = materialize(active_entries.withColumn("terms", _count_terms("terms")))
    postings = (
        term_counts.select(*RELATION_KEY, "name_terms", F.inline("terms"))
        .withColumn("in_name", F.array_contains("name_terms", F.col("term")))
        .select("term", *RELATION_KEY, "occurrences", "in_name")
    )
    if not term_counts.groupBy(*RELATION_KEY).count().filter("count > 1").isEmpty():
        aggregations = alias_columns(
            occurrences=F.sum("occurrences"), in_name=F.bool_or("in_name")
        )
        postings = materialize(
            postings.groupBy("term", *RELATION_KEY).agg(*aggregations)
        )
    return _with_entry_count(postings)


def find_entries(index: DataFrame, query: str) -> DataFrame:
    """Return the `service`, `fqn` and relevance `score` of entries matching all query terms.

    A term scores higher if it is frequent in the entry, rare in the catalog, or part of the name.
    The term filter is pushed down to the scan, so most of an index sorted by term is skipped.
    """
    (terms,) = index.sparkSession.range(1).select(search_terms(F.lit(query))).first()
    score = F.expr("(1 + ln(occurrences) + int(in_name)) / ln(1 + entry_count)")
    return (
        index.filter(F.col("term").isin(terms))
        .groupBy(*RELATION_KEY)
        .agg(*alias_columns(terms_found=F.count("*"), score=F.sum(score)))
        .filter(F.col("terms_found") == len(set(terms)))
        .drop("terms_found")
    )
