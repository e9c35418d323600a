"""Serialize a project's three published JSON artifacts to text lines and parse them back.

Artifacts use the layout described in `documents`, with the header, each item and the footer on
separate lines, so that a single artifact can be written and read in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns, union_all
from martworks.functions.json_values import json_integer, json_string, with_parsed_json
from martworks.functions.measures import coalesce_zero
from martworks.functions.text import list_length
from martworks.operators.catalog.crawls import filter_latest_crawl
from martworks.operators.runs import documents
from martworks.operators.runs.documents import DOCUMENT_FOOTER
from martworks.operators.runs.shards import RUN_KEY, extract_result_field
from martworks.operators.skew import last_per_key, skew_aware_join
from martworks.sources.schemas import SCHEMAS

DOCUMENTS = RUN_RESULTS, MANIFEST, CATALOG = (
    "run_results.json",
    "manifest.json",
    "catalog.json",
)
HEAD, ITEM, END = range(3)
LINE_ORDER = ["section", "name", "position"]
_NODE_SCHEMA = f"""STRUCT<
    {SCHEMAS["manifest_nodes"]}, column_list ARRAY<STRUCT<name: STRING, data_type: STRING>>
>"""


def get_cataloged_nodes(nodes: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return nodes whose relation is in a service's latest crawl, with its `column_list`."""
    listings = filter_latest_crawl(crawls).select(
        F.lower("fqn").alias("relation"), "listing_id", "column_list"
    )
    return skew_aware_join(
        nodes.withColumn("relation", F.lower("fqn")),
        last_per_key(listings, ["relation"], "listing_id"),
        "relation",
    ).select("unique_id", "project", "fqn", "column_list")


def build_artifact_lines(
    runs: DataFrame, shards: DataFrame, nodes: DataFrame, crawls: DataFrame
) -> DataFrame:
    """Build the artifacts as rows of `project`, `document`, the `LINE_ORDER` columns and `line`.

    `runs` must contain one row of `get_publishable_runs` per project.
    """
    results = (
        skew_aware_join(shards, runs.select(*RUN_KEY, "first_reporting_task"), RUN_KEY)
        .select(
            "*", F.posexplode(documents.parse_results_array()).alias("position", "item")
        )
        .withColumn(
            "is_first", F.expr("task_id = first_reporting_task AND position = 0")
        )
        .withColumnRenamed("task_id", "name")
    )
    return union_all(
        [
            _lines(RUN_RESULTS, runs, documents.build_run_header(), results),
            _build_node_lines(MANIFEST, runs, nodes),
            _build_node_lines(CATALOG, runs, get_cataloged_nodes(nodes, crawls)),
        ]
    )


def _build_node_lines(document: str, runs: DataFrame, nodes: DataFrame) -> DataFrame:
    node_stats = nodes.groupBy("project").agg(
        *alias_columns(nodes=F.count("*"), first=F.min("unique_id"))
    )
    runs_with_stats = runs.select(*RUN_KEY).join(node_stats, "project", "left")
    items = skew_aware_join(nodes, runs_with_stats, "project").select(
        "project",
        *alias_columns(
            name=F.col("unique_id"),
            position=F.lit(0),
            is_first=F.expr("unique_id = first"),
            item=F.struct(*nodes.columns),
        ),
    )
    return _lines(
        document,
        runs_with_stats,
        documents.head("nodes", coalesce_zero("nodes")),
        items,
    )


def _lines(
    document: str, runs: DataFrame, header: Column, items: DataFrame
) -> DataFrame:
    header_and_footer = F.create_map(
        F.lit(HEAD), header, F.lit(END), F.lit(DOCUMENT_FOOTER)
    )
    item_line = F.expr("if(is_first, '', ',') || coalesce(to_json(item), 'null')")
    lines = [
        runs.select("project", F.explode(header_and_footer).alias("section", "line")),
        items.select(
            "project",
            "name",
            "position",
            *alias_columns(section=F.lit(ITEM), line=item_line),
        ),
    ]
    return union_all(lines).withColumn("document", F.lit(document))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each artifact `line`, identified by `project`, `document` and its position `place`.

    `section` is null for malformed JSON. Header lines populate `run_id` and `item_count`, and item
    lines populate either `node` or `result`.
    """
    line, parsed = F.col("line"), F.col("parsed")
    section = (
        F.when(line == DOCUMENT_FOOTER, END)
        .when(line.endswith("["), HEAD)
        .otherwise(ITEM)
    )
    json_text = (
        F.when(section == END, "null")
        .when(section == HEAD, F.concat(line, F.lit(DOCUMENT_FOOTER)))
        .otherwise(F.substr(line, 1 + line.startswith(",").cast("int")))
    )
    is_result = F.col("document") == RUN_RESULTS
    result_fields = [
        extract_result_field(parsed, f).alias(f)
        for f in ("unique_id", "status", "failures")
    ]
    return with_parsed_json(
        lines.withColumn("value", json_text), "value", "parsed"
    ).select(
        "project",
        "document",
        "place",
        *alias_columns(
            section=F.when(parsed.isNotNull(), section),
            has_comma=line.startswith(","),
            run_id=F.when(section == HEAD, json_string(parsed, "$.run_id")),
            item_count=F.when(section == HEAD, json_integer(parsed, "$.item_count")),
            node=F.when(
                (section == ITEM) & ~is_result,
                F.try_variant_get(parsed, "$", _NODE_SCHEMA),
            ),
            result=F.when((section == ITEM) & is_result, F.struct(*result_fields)),
        ),
    )


def find_invalid_documents(parsed_lines: DataFrame, projects: DataFrame) -> DataFrame:
    """Return the `project` and `document` of each missing, incomplete or malformed artifact."""
    is_valid = f"""
        count(section) = count(*)
        AND count_if(section = {HEAD}) = 1 AND min_by(section, place) = {HEAD}
        AND count_if(section = {END}) = 1 AND max_by(section, place) = {END}
        AND count_if(section = {ITEM}) = max(item_count)
        AND count_if(has_comma) = greatest(max(item_count) - 1, 0)
        AND (min_by(has_comma, place) FILTER (WHERE section = {ITEM})) IS NOT TRUE
    """
    validated = parsed_lines.groupBy("project", "document").agg(
        F.expr(is_valid).alias("is_whole")
    )
    expected = projects.select(
        "project", F.explode(F.lit(list(DOCUMENTS))).alias("document")
    )
    return expected.join(
        validated.filter("is_whole"), ["project", "document"], "left_anti"
    )


def extract_published_nodes(parsed_lines: DataFrame) -> DataFrame:
    """Return manifest nodes enriched from their project's run results and catalog.

    Adds `run_id`, the node's last `result` (if any) and its `cataloged_columns` count.
    """
    node_key = ["project", "unique_id"]

    def get_items(document: str) -> DataFrame:
        return parsed_lines.filter(
            (F.col("document") == document) & (F.col("section") == ITEM)
        )

    runs = parsed_lines.filter(
        f"document = '{RUN_RESULTS}' AND section = {HEAD}"
    ).select(*RUN_KEY)
    results = get_items(RUN_RESULTS).select(
        "project", "result.unique_id", "result", "place"
    )
    column_counts = get_items(CATALOG).select(
        "project",
        "node.unique_id",
        list_length("node.column_list").alias("cataloged_columns"),
    )
    return (
        skew_aware_join(
            get_items(MANIFEST).select("node.*").drop("column_list"), runs, "project"
        )
        .join(last_per_key(results, node_key, "place").drop("place"), node_key, "left")
        .join(column_counts, node_key, "left")
        .withColumn(
            "cataloged_columns", coalesce_zero("cataloged_columns").cast("long")
        )
    )


def build_artifact_report(parsed_lines: DataFrame) -> DataFrame:
    """Count the results, nodes and columns in each project's three published artifacts."""

    def count_items(document: str) -> Column:
        return F.count_if((F.col("document") == document) & (F.col("section") == ITEM))

    return parsed_lines.groupBy("project").agg(
        *alias_columns(
            run_id=F.max("run_id"),
            result_count=count_items(RUN_RESULTS),
            node_count=count_items(MANIFEST),
            cataloged_nodes=count_items(CATALOG),
            cataloged_columns=F.sum(list_length("node.column_list")),
        )
    )
