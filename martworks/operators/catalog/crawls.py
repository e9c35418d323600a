"""Build catalog entries and their history from crawls.

A crawl is a snapshot of the relations a crawler listed for one service at one `crawled_at`.
Duplicate listings of a relation resolve to the highest `listing_id`. Window functions run only
after deduplication, so each window partition has at most one row per crawl.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns
from martworks.functions.text import list_length
from martworks.operators.skew import last_per_key, skew_aware_join
from martworks.storage.scratch import materialize

CRAWL_KEY = ["service", "crawled_at"]
RELATION_KEY = ["service", "fqn"]
LISTING_KEY = [*RELATION_KEY, "crawled_at"]
CONTENT_COLUMNS = ["kind", "description", "column_list"]


def latest_crawls(crawls: DataFrame) -> DataFrame:
    return crawls.groupBy("service").agg(F.max("crawled_at").alias("crawled_at"))


def filter_latest_crawl(
    crawls: DataFrame, latest: DataFrame | None = None
) -> DataFrame:
    """Keep each service's latest crawl. Pass `latest` to reuse a `latest_crawls` result."""
    return skew_aware_join(
        crawls,
        latest_crawls(crawls) if latest is None else latest,
        CRAWL_KEY,
        "left_semi",
    )


def deduplicate_listings(
    crawls: DataFrame, keys: Sequence[str] = LISTING_KEY
) -> DataFrame:
    """Keep the highest `listing_id` per key. `RELATION_KEY` suffices with one crawl per service."""
    return last_per_key(crawls, keys, "listing_id")


def _find_column_by_name(column_list: Column, name: Column) -> Column:
    """Return the first element of `column_list` with the given name, or null."""
    return F.get(
        column_list, (F.array_position(column_list["name"], name) - 1).cast("int")
    )


def sync_entries(entries: DataFrame, crawls: DataFrame) -> DataFrame:
    """Upsert each service's latest crawl into the catalog, recording the change type in `action`.

    Relations that a crawled service no longer lists are soft-deleted. User-authored metadata is
    preserved: tags, descriptions of remaining columns, and the entry's description if the crawler
    found none.
    """
    # Materialize so Spark knows the actual size and can broadcast it, if it fits, before any shuffle.
    latest = materialize(latest_crawls(crawls))
    listings = deduplicate_listings(filter_latest_crawl(crawls, latest), RELATION_KEY)
    crawled_services = latest.withColumnRenamed("crawled_at", "crawled")
    merged = skew_aware_join(entries, crawled_services, "service", "left").join(
        listings.select(*RELATION_KEY, F.struct(*CONTENT_COLUMNS).alias("listed")),
        RELATION_KEY,
        "full",
    )

    def with_existing_description(column: Column) -> Column:
        existing = _find_column_by_name(F.col("column_list"), column["name"])
        return column.withField("description", existing["description"])

    is_listed = F.isnotnull("listed")
    is_newly_deleted = F.expr("listed IS NULL AND crawled IS NOT NULL AND NOT deleted")
    listed_columns = F.transform("listed.column_list", with_existing_description)
    action = (
        F.when(is_newly_deleted, "deleted")
        .when(~is_listed, "kept")
        .when(F.isnull("deleted"), "added")
        .when(F.col("deleted"), "restored")
        .otherwise("refreshed")
    )
    updates = {
        "kind": F.coalesce("listed.kind", "kind"),
        "description": F.coalesce("listed.description", "description"),
        "deleted": ~is_listed & (F.col("deleted") | is_newly_deleted),
        "column_list": F.when(is_listed, listed_columns).otherwise(
            F.col("column_list")
        ),
        "action": action,
    }
    return merged.withColumns(updates).drop("crawled", "listed")


def summarize_listings(listings: DataFrame) -> DataFrame:
    """Return each relation's `first_seen`, `last_seen` and the content of its latest listing."""
    summaries = listings.withColumnRenamed("crawled_at", "last_seen")
    return merge_listing_summaries(
        summaries.withColumn("first_seen", F.col("last_seen"))
    )


def merge_listing_summaries(summaries: DataFrame) -> DataFrame:
    """Aggregate listing summaries into one row per relation."""
    order_columns = ["last_seen", "listing_id"]
    latest_listing = F.max_by(
        F.struct(*order_columns, *CONTENT_COLUMNS), F.struct(*order_columns)
    )
    return (
        summaries.groupBy(*RELATION_KEY)
        .agg(*alias_columns(first_seen=F.min("first_seen"), newest=latest_listing))
        .select(*RELATION_KEY, "first_seen", "newest.*")
    )


def with_deleted_flag(relations: DataFrame) -> DataFrame:
    """Flag a relation as `deleted` if its service was crawled after its `last_seen`."""
    services = relations.groupBy("service").agg(F.max("last_seen").alias("last_crawl"))
    return skew_aware_join(relations, services, "service").selectExpr(
        *relations.columns, "last_seen < last_crawl AS deleted"
    )


def relation_history(crawls: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: a version spans consecutive crawls listing a relation unchanged."""
    service_window = Window.partitionBy("service").orderBy("crawled_at")
    crawl_times = crawls.select(*CRAWL_KEY).distinct()
    crawl_times = crawl_times.withColumn(
        "next_crawl", F.lead("crawled_at").over(service_window)
    )

    relation_window = Window.partitionBy(*RELATION_KEY).orderBy("crawled_at")
    content = F.struct(*CONTENT_COLUMNS)
    ended_by = F.when(
        ~F.col("next_listed").eqNullSafe(F.col("next_crawl")), "deleted"
    ).when(F.lead(content).over(relation_window) != content, "changed")
    # Keep only the last listing of each version; the next version begins at its `next_listed`.
    last_listings = (
        skew_aware_join(deduplicate_listings(crawls), crawl_times, CRAWL_KEY)
        .withColumn("first_listed", F.first("crawled_at").over(relation_window))
        .withColumn("next_listed", F.lead("crawled_at").over(relation_window))
        .withColumn("ended_by", ended_by)
        .filter("ended_by IS NOT NULL OR next_crawl IS NULL")
    )
    return last_listings.select(
        *RELATION_KEY,
        *alias_columns(
            version_number=F.row_number().over(relation_window),
            valid_from=F.coalesce(
                F.lag("next_listed").over(relation_window), "first_listed"
            ),
            valid_to=F.col("next_crawl"),
        ),
        "ended_by",
        "kind",
        "description",
        list_length("column_list").alias("column_count"),
    )


def detect_schema_drift(crawls: DataFrame) -> DataFrame:
    """Find columns added, dropped or retyped between listings, skipping listings with no columns."""
    relation_window = Window.partitionBy(*RELATION_KEY).orderBy("crawled_at")
    changed_listings = (
        deduplicate_listings(crawls.drop("kind", "description"))
        .filter(list_length("column_list") > 0)
        .withColumn("earlier_list", F.lag("column_list").over(relation_window))
        .filter("earlier_list <> column_list")
    )

    def pair_versions(name: Column) -> Column:
        old, new = (
            _find_column_by_name(F.col(side), name)
            for side in ("earlier_list", "column_list")
        )
        return F.struct(*alias_columns(column_name=name, old=old, new=new))

    names = F.array_compact(F.array_union("earlier_list.name", "column_list.name"))
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "dropped")
        .when(F.expr("NOT old.data_type <=> new.data_type"), "retyped")
    )
    return (
        changed_listings.select(
            *RELATION_KEY, "crawled_at", F.inline(F.transform(names, pair_versions))
        )
        .withColumn("change_kind", change_kind)
        .filter("change_kind IS NOT NULL")
        .withColumns(
            {"old_type": F.col("old.data_type"), "new_type": F.col("new.data_type")}
        )
        .drop("old", "new")
    )
