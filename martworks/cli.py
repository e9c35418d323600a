"""Build the warehouse, keep run records, the catalog and logs, or run a query."""

import argparse
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from martworks.functions.times import utc_now
from martworks.jobs.artifacts import ArtifactStore
from martworks.jobs.catalog import Catalog
from martworks.jobs.daily_run import DailyRun
from martworks.jobs.log_indexes import LogIndexes
from martworks.jobs.log_templates import TemplateStore
from martworks.jobs.run_records import RunResultStore, ShardStore
from martworks.jobs.sql_scripts import run_scripts
from martworks.jobs.warehouse import Warehouse
from martworks.operators.runs.documents import build_finalization_report
from martworks.operators.warehouse.models import MARTS
from martworks.plans.index import all_queries
from martworks.session import build_session
from martworks.sources.tables import read_table, read_tables, stream_table
from martworks.storage.metastore import Schema
from martworks.storage.scratch import temporary_scratch
from martworks.streaming.logs import LogAggregator

SHOWN_ROWS = 50
SHARED_OPTIONS = {
    "source": {"required": True, "help": "data folder or catalog:<schema>"},
    "target": {
        "required": True,
        "help": "location of the schema, or of the two log sinks",
    },
    "schema": {"default": "warehouse", "help": "name of the schema"},
    "state": {"required": True, "help": "folder for what the job keeps"},
    "root": {"required": True, "help": "folder of the published artifacts"},
    "catalog": {"required": True, "help": "folder of the stored catalog"},
    "output": {"help": "new folder for the whole result, as Parquet"},
}


def _days(text: str) -> timedelta:
    return timedelta(days=int(text))


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(args.source, Schema(spark, args.schema, args.target))


def _get_log_indexes(spark: SparkSession, args: argparse.Namespace) -> LogIndexes:
    return LogAggregator(spark, args.target).index_sink.indexes


def _show_or_save(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(SHOWN_ROWS, truncate=40)


def _print_unused_folders(folders: Iterable[str]) -> None:
    for folder in folders:
        print(f"unused\t{folder}")


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the staging views and mart tables."""
    warehouse = _create_warehouse(spark, args)
    warehouse.create_schemas()
    warehouse.build()
    warehouse.summary().show(SHOWN_ROWS, truncate=False)


def _daily_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the models, publish their artifacts and update the catalog."""
    warehouse = _create_warehouse(spark, args)
    if args.create_schema:
        warehouse.create_schemas()
    daily_run = DailyRun(warehouse, args.state)
    daily_run.run(args.run_id)
    daily_run.overview().show(SHOWN_ROWS, truncate=40)


def _audit_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the rows that differ between two stored versions of a mart."""
    _show_or_save(
        _create_warehouse(spark, args).changes(args.mart, args.old, args.new), args
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a folder of SQL scripts in name order."""
    parameters = dict(pair.split("=", 1) for pair in args.set)
    result = run_scripts(spark, args.folder, parameters, args.restarts)
    if result is not None:
        result.show(SHOWN_ROWS, truncate=False)


def _finalize_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store new uploads, and publish the merged result of every good run."""
    shards = ShardStore(spark, f"{args.state}/shards")
    results = RunResultStore(spark, f"{args.state}/results")
    shards.put(read_table(spark, args.source, "run_shards"))
    results.finalize(shards)
    build_finalization_report(results.parts(), shards.read()).groupBy(
        "outcome"
    ).count().show()
    _print_unused_folders(shards.unused_folders() + results.unused_folders())


def _publish_artifacts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each project's newest good run result, manifest and column catalog."""
    store = ArtifactStore(spark, args.root)
    inputs = read_tables(
        spark, args.source, "run_shards", "manifest_nodes", "catalog_crawls"
    )
    store.publish(*inputs)
    _print_unused_folders(
        row.folder for row in store.unused_folders().toLocalIterator()
    )


def _load_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the stored catalog's entries with those of a data folder."""
    Catalog(spark, args.catalog).load(read_table(spark, args.source, "catalog_entries"))


def _sync_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the stored catalog in line with each service's latest crawl."""
    Catalog(spark, args.catalog).sync(read_table(spark, args.source, "catalog_crawls"))


def _import_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import descriptions, tags, lineage and test outcomes into the stored catalog."""
    nodes, uploads = read_tables(spark, args.source, "manifest_nodes", "run_shards")
    Catalog(spark, args.catalog).import_models(nodes, uploads)


def _import_artifacts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import the published artifacts into the stored catalog."""
    Catalog(spark, args.catalog).import_artifacts(args.root)


def _reindex_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the stored catalog's search index, and print the folders no longer in use."""
    catalog = Catalog(spark, args.catalog)
    catalog.rebuild_search_index()
    _print_unused_folders(catalog.unused_folders())


def _search_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the entries that have all the words in the stored search index, best first."""
    matches = Catalog(spark, args.catalog).search(" ".join(args.words))
    _show_or_save(matches.orderBy("score", ascending=False), args)


def _aggregate_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver the producers' log events to JSON lines and daily indexes."""
    aggregator = LogAggregator(spark, args.target, args.days)
    producers = [stream_table(spark, folder, "log_events") for folder in args.producers]
    if args.every:
        aggregator.start(producers, args.every)
        spark.streams.awaitAnyTermination()
    else:
        aggregator.catch_up(producers)


def _expire_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop old daily indexes, and print the folders that are no longer in use."""
    indexes = _get_log_indexes(spark, args)
    for name in indexes.expire(args.as_of, args.days):
        print(f"dropped\t{name}")
    _print_unused_folders(indexes.unused_folders())


def _compact_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of the daily indexes, and print the folders no longer in use."""
    indexes = _get_log_indexes(spark, args)
    for name in indexes.merge_small_files():
        print(f"merged\t{name}")
    _print_unused_folders(indexes.unused_folders())


def _inspect_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count and sample the stored daily indexes that match a wildcard."""
    index_summary = _get_log_indexes(spark, args).inspect(
        args.pattern, args.sample_size
    )
    _show_or_save(index_summary.orderBy("log_index"), args)


def _learn_templates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match a load of log events with the stored templates, and list those not seen before."""
    events = read_table(spark, args.source, "log_events")
    assignments = TemplateStore(spark, args.state).assign(events, args.load)
    _show_or_save(
        assignments.filter("is_new").groupBy("template", "first_seen").count(), args
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a data folder, and show its first rows or save all of them."""
    _show_or_save(all_queries()[args.name](spark, args.source), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martworks", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not the configured one")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries and what they do.")

    def add_command(
        name: str, handler: Callable[..., None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **SHARED_OPTIONS[option])
        return subparser

    query = add_command("query", _query, "source", "output")
    query.add_argument("name", choices=all_queries(), metavar="name")

    add_command("build", _build, "source", "target", "schema")
    daily = add_command("daily-run", _daily_run, "source", "target", "schema", "state")
    daily.add_argument("--run-id", default=f"scheduled__{utc_now().date()}")
    daily.add_argument(
        "--create-schema", action="store_true", help="do not stop if it is missing"
    )
    audit = add_command("audit-mart", _audit_mart, "target", "schema", "output")
    audit.set_defaults(source=None)
    audit.add_argument("mart", choices=MARTS)
    for version in ("old", "new"):
        audit.add_argument(version, type=int, help=f"number of the {version} version")

    sql = add_command("sql", _sql)
    sql.add_argument("folder")
    sql.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    sql.add_argument("--restarts", type=int, default=0)

    add_command("finalize-runs", _finalize_runs, "source", "state")
    add_command("publish-artifacts", _publish_artifacts, "source", "root")

    add_command("load-catalog", _load_catalog, "catalog", "source")
    add_command("sync-catalog", _sync_catalog, "catalog", "source")
    add_command("import-models", _import_models, "catalog", "source")
    add_command("import-artifacts", _import_artifacts, "catalog", "root")
    add_command("reindex-catalog", _reindex_catalog, "catalog")
    add_command("search-catalog", _search_catalog, "catalog", "output").add_argument(
        "words", nargs="+"
    )

    aggregate = add_command("aggregate-logs", _aggregate_logs, "target")
    aggregate.add_argument(
        "producers", nargs="+", help="data folders that hold log_events.parquet"
    )
    aggregate.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    aggregate.add_argument(
        "--days", type=_days, help="retention period of the indexes, if any"
    )
    expire = add_command("expire-logs", _expire_logs, "target")
    expire.add_argument("--days", type=_days, required=True, help="retention period")
    expire.add_argument("--as-of", type=date.fromisoformat, default=utc_now().date())
    add_command("compact-logs", _compact_logs, "target")
    inspect = add_command("inspect-logs", _inspect_logs, "target", "output")
    inspect.add_argument("pattern", help="index names, with * for any characters")
    inspect.add_argument(
        "--sample-size", type=int, default=1, help="events to show per index"
    )
    templates = add_command(
        "learn-templates", _learn_templates, "source", "state", "output"
    )
    templates.add_argument(
        "--load", type=int, required=True, help="rising number of the load"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("martworks").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with temporary_scratch():
        args.run(spark, args)
