"""Enrich the catalog from the model manifest with descriptions, tags, lineage and test results.

The join key between nodes and entries is `relation`, the lowercase fqn. Multiple nodes may
reference one relation, so they are always aggregated per relation before the join. Deleted entries
never match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns
from martworks.functions.measures import coalesce_zero, safe_divide
from martworks.functions.text import has_text, list_length
from martworks.operators.catalog.crawls import RELATION_KEY
from martworks.operators.runs.shards import (
    FAILING_STATUSES,
    RUN_KEY,
    get_current_results,
    reported_status,
)
from martworks.operators.skew import first_per_key, skew_aware_join


def _with_relation(df: DataFrame) -> DataFrame:
    return df.withColumn("relation", F.lower("fqn"))


def _active_entries(entries: DataFrame) -> DataFrame:
    return _with_relation(entries.filter("NOT deleted"))


def get_documentation_nodes(nodes: DataFrame) -> DataFrame:
    """Return models and sources with their `relation` and `precedence` (models first, then by id)."""
    doc_nodes = _with_relation(
        nodes.filter("kind IN ('model', 'source') AND fqn IS NOT NULL")
    )
    return doc_nodes.withColumn("precedence", F.expr("(kind = 'source', unique_id)"))


def _relation_docs(nodes: DataFrame) -> DataFrame:
    description_precedence = F.when(has_text("description"), F.col("precedence"))
    return (
        get_documentation_nodes(nodes)
        .groupBy("relation")
        .agg(
            *alias_columns(
                matched_nodes=F.count("*"),
                node_description=F.min_by("description", description_precedence),
            )
        )
    )


def _relation_tags(nodes: DataFrame) -> DataFrame:
    tags = get_documentation_nodes(nodes).select(
        "relation", F.explode("tags").alias("tag")
    )
    return tags.groupBy("relation").agg(F.collect_set("tag").alias("node_tags"))


def column_docs(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each column of the active entries with its description and the description's `origin`."""
    manifest_docs = (
        get_documentation_nodes(nodes)
        .select(
            "relation", "precedence", F.posexplode("column_docs").alias("place", "doc")
        )
        .filter(has_text("doc.description"))
        .selectExpr(
            "relation",
            "lower(doc.name) AS name_key",
            "(precedence, place) AS precedence",
            "doc.description AS documented",
        )
    )
    column_key = ["relation", "name_key"]
    columns = (
        _active_entries(entries)
        .select(
            *RELATION_KEY,
            "relation",
            F.posexplode("column_list").alias("place", "stored"),
        )
        .withColumn("name_key", F.lower("stored.name"))
    )
    origin = (
        F.when(F.isnotnull("documented"), "manifest")
        .when(has_text("stored.description"), "catalog")
        .otherwise("none")
    )
    preferred_docs = first_per_key(manifest_docs, column_key, "precedence")
    return skew_aware_join(columns, preferred_docs, column_key, "left").select(
        *RELATION_KEY,
        *alias_columns(
            ordinal=F.col("place") + 1,
            column_name=F.col("stored.name"),
            data_type=F.col("stored.data_type"),
            description=F.coalesce("documented", "stored.description"),
            origin=origin,
        ),
    )


def apply_docs(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Overwrite catalog descriptions with node descriptions and merge in node tags.

    `matched_nodes` is the number of nodes matching an entry. Nodes never create or restore entries.
    """
    overrides = (
        column_docs(entries, nodes)
        .filter("origin = 'manifest'")
        .groupBy(*RELATION_KEY)
        .agg(
            F.expr(
                "map_from_entries(collect_list((ordinal, description))) AS overrides"
            )
        )
    )
    docs = _relation_docs(nodes).join(_relation_tags(nodes), "relation", "left")
    matched = skew_aware_join(
        _with_relation(entries.drop("matched_nodes")),
        docs.withColumn("deleted", F.lit(False)),
        ["relation", "deleted"],
        "left",
    ).join(overrides, RELATION_KEY, "left")

    def override_description(column: Column, index: Column) -> Column:
        override = F.try_element_at("overrides", index + 1)
        return column.withField(
            "description", F.coalesce(override, column["description"])
        )

    all_tags = F.array_union(
        F.coalesce("tags", F.array()), F.coalesce("node_tags", F.array())
    )
    updates = {
        "description": F.coalesce("node_description", "description"),
        "tags": F.sort_array(F.array_compact(all_tags)),
        "column_list": F.transform("column_list", override_description),
        "matched_nodes": coalesce_zero("matched_nodes"),
    }
    temp_columns = ["relation", "node_description", "node_tags", "overrides"]
    return matched.withColumns(updates).drop(*temp_columns)


def _upstream_relations(downstream_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return distinct rows of node (`reader`), output relation (`written`) and input relation (`read`)."""
    upstream_nodes = nodes.filter("fqn IS NOT NULL").selectExpr(
        "unique_id AS input", "lower(fqn) AS read"
    )
    return (
        downstream_nodes.selectExpr(
            "unique_id reader", "lower(fqn) written", "explode(depends_on) input"
        )
        .join(upstream_nodes, "input")
        .drop("input")
        .distinct()
    )


def lineage_edges(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return direct lineage edges between active entries, with the number of models per edge."""
    edges = (
        _upstream_relations(nodes.filter("kind = 'model'"), nodes)
        .groupBy("read", "written")
        .agg(F.count("*").alias("model_count"))
    )
    vertices = _active_entries(entries).select("relation", "fqn", "service")
    return (
        edges.join(vertices.toDF("read", "upstream_fqn", "upstream_service"), "read")
        .join(
            vertices.toDF("written", "downstream_fqn", "downstream_service"), "written"
        )
        .withColumn("crosses_service", F.expr("upstream_service <> downstream_service"))
        .filter("crosses_service OR upstream_fqn <> downstream_fqn")
        .drop("read", "written")
    )


def join_active_entries(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Join rows to active entries on lowercase `fqn`, taking `service` and `fqn` from the entry."""
    entry_keys = _active_entries(entries).select("relation", *RELATION_KEY)
    return skew_aware_join(_with_relation(df).drop("fqn"), entry_keys, "relation").drop(
        "relation"
    )


def node_links(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join `extract_published_nodes` output to catalog entries; tests match the entries they test."""
    relations = nodes.filter("kind IN ('model', 'source')")
    tested_relations = _upstream_relations(nodes.filter("kind = 'test'"), relations)
    targets = relations.select("unique_id", "fqn").union(
        tested_relations.select("reader", "read")
    )
    is_executable = F.col("kind") != "source"
    outcomes = nodes.select(
        "unique_id", "kind", *RUN_KEY, "cataloged_columns", "result", "result.status"
    ).withColumns(
        {
            "status": F.when(is_executable, reported_status(F.isnotnull("result"))),
            "failures": F.when(is_executable, F.col("result.failures")),
        }
    )
    return join_active_entries(targets, entries).join(
        outcomes.drop("result"), "unique_id"
    )


def data_test_outcomes(uploads: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per data test and tested relation, with the latest outcome and run counts."""
    # Field order matters: structs compare field by field, so the max is the latest result.
    result = F.struct("upload_id", "position", "status", "failures", "uploaded_at")
    test_stats = (
        get_current_results(uploads, "unique_id", "status", "failures")
        .groupBy("unique_id", *RUN_KEY)
        .agg(
            *alias_columns(
                latest=F.max(result),
                failed=F.bool_or(F.col("status").isin(FAILING_STATUSES)),
            )
        )
        .groupBy("unique_id")
        .agg(
            *alias_columns(
                latest=F.max("latest"),
                runs=F.count("*"),
                failed_runs=F.count_if("failed"),
            )
        )
        .selectExpr("unique_id AS reader", "latest.*", "runs", "failed_runs")
    )
    tests = _upstream_relations(nodes.filter("kind = 'test'"), nodes)
    return skew_aware_join(tests, test_stats, "reader", "left").select(
        *alias_columns(
            fqn=F.col("read"),
            test_id=F.col("reader"),
            status=reported_status(F.isnotnull("runs")),
            failures=F.col("failures"),
            tested_at=F.col("uploaded_at"),
            runs=coalesce_zero("runs"),
            failed_runs=coalesce_zero("failed_runs"),
        )
    )


def doc_coverage(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute per-service documentation coverage of active entries and the gaps an import would fill."""
    has_description = has_text("description")
    described_columns = F.filter(
        "column_list", lambda column: has_text(column["description"])
    )
    coverage = (
        skew_aware_join(
            _active_entries(entries), _relation_docs(nodes), "relation", "left"
        )
        .groupBy("service")
        .agg(
            *alias_columns(
                entry_count=F.count("*"),
                modeled_entries=F.count("matched_nodes"),
                described_entries=F.count_if(has_description),
                fillable_entries=F.count_if(
                    ~has_description & F.isnotnull("node_description")
                ),
                column_count=F.sum(list_length("column_list")),
                described_columns=F.sum(list_length(described_columns)),
            )
        )
    )
    return coverage.withColumn(
        "column_coverage", safe_divide("described_columns", "column_count")
    )
