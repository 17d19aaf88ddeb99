"""Command-line interface: ``python -m shelfwatch COMMAND``. Command docstrings are the help text."""

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from shelfwatch.catalog import discover_queries
from shelfwatch.extraction.brands import extract_directory_brands
from shelfwatch.extraction.reviews import with_envelopes
from shelfwatch.functions.urls import brand_slug
from shelfwatch.ingest import calls, listings, sessions, states
from shelfwatch.jobs import database_sync, maintenance, refresh, setup
from shelfwatch.jobs.brand_catalogue import build_catalogue
from shelfwatch.jobs.curation import curate_snapshots
from shelfwatch.jobs.export import export_store
from shelfwatch.jobs.listing_repair import repair_listings
from shelfwatch.jobs.lookup import look_up_products
from shelfwatch.jobs.options import RefreshOptions
from shelfwatch.jobs.rating_merge import merge_ratings
from shelfwatch.jobs.renumbering import renumber_store
from shelfwatch.plans import brands, reviews
from shelfwatch.plans.listings import (
    build_listing_plan,
    build_new_run_plan,
    get_next_run_id,
)
from shelfwatch.plans.products import build_product_plan, build_refetch_plan
from shelfwatch.runtime import build_session, materialize
from shelfwatch.sources.brand_file import read_brand_file
from shelfwatch.sources.database import Database
from shelfwatch.sources.publish import get_current_version_path, publish
from shelfwatch.sources.schemas import PRIMARY_KEYS
from shelfwatch.sources.store import Store
from shelfwatch.sources.tables import read_for_parsing, read_table, table_path
from shelfwatch.streaming import ingest, monitoring, prices
from shelfwatch.streaming.landing import read_landing
from shelfwatch.views import register_views

Options = argparse.Namespace

REVIEW_MODES = {
    "resume": reviews.pages_after_resume,
    "sequence": reviews.pages_in_sequence,
    "gaps": reviews.pages_below_highest,
}

# Maps each stream name to its job and the tables whose landing folders it reads.
STREAMS = {
    "calls": (ingest.ingest_calls, ["store_calls"]),
    "repeated-states": (ingest.drop_repeated_states, ["store_calls"]),
    "price-alerts": (prices.watch_prices, ["product_api"]),
    "page-prices": (prices.follow_page_prices, ["product_pages"]),
    "session-counters": (monitoring.count_session_rows, ["listing_api", "product_api"]),
    "fetch-health": (monitoring.watch_fetch_health, ["product_pages"]),
    "overdue-sessions": (monitoring.watch_overdue_sessions, ["session_calls"]),
}

_FLAGS = {
    f"--{option.name.replace('_', '-')}": dict(action="store_true", **option.metadata)
    for option in fields(RefreshOptions)
}
_PRODUCT_FLAGS = ("--exact-brands", "--abbreviated-counters", "--strict-amounts")


def _parse_utc_timestamp(text: str) -> str:
    timestamp = datetime.fromisoformat(text)
    return str(
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


_ARGUMENTS = _FLAGS | {
    "--store": dict(required=True, help="the store's folder"),
    "--data": dict(
        required=True, help="a folder with one <table>.parquet per input table"
    ),
    "--output": dict(required=True, help="the folder to publish to"),
    "--brands": dict(
        required=True,
        help="the brand file, or 'all' for every brand in the shops' directories",
    ),
    "--batches-per-commit": dict(
        type=int, help="save the work after this many batches of brands"
    ),
    "--run-id": dict(
        type=int, help="the new run's number (default: after the last logged one)"
    ),
    "--due-since": dict(
        type=_parse_utc_timestamp,
        help="products not fetched since this UTC time are due (default: the log's last day)",
    ),
    "--mode": dict(
        choices=REVIEW_MODES, default="resume", help="which review pages to store"
    ),
    "--where": dict(
        default="status = 'failed'",
        help="an SQL condition on sessions (default: failed ones)",
    ),
    "--every": dict(
        help="a trigger interval such as '1 minute'; without it, stop when caught up"
    ),
    "--files-per-batch": dict(type=int, help="the most landing files in one batch"),
    "--url": dict(required=True, help="the database's JDBC address"),
    "--save": dict(
        help="write the whole result to this new folder instead of showing its start"
    ),
    "--format": dict(default="parquet", help="the file format for --save"),
    "stream": dict(choices=STREAMS),
    "name": dict(
        choices=discover_queries(), metavar="NAME", help="a name that 'list' shows"
    ),
    "products": dict(nargs="+", metavar="PRODUCT_ID", help="the products to look up"),
    "statement": dict(help="a Spark SQL query"),
}

_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def _command(name: str, *arg_names: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = (handler, arg_names)
        return handler

    return register


@_command("catalogue", "--data", "--output")
def _catalogue(spark: SparkSession, args: Options) -> None:
    """Publish the numbered catalogue of all brands as a text report."""
    build_catalogue(read_for_parsing(spark, args.data, "brand_pages"), args.output)
    print(get_current_version_path(spark, args.output))


@_command("setup", "--store", "--data")
def _setup(spark: SparkSession, args: Options) -> DataFrame:
    """Create the store from a database export."""
    exported_tables = {
        table: read_table(spark, args.data, table) for table in PRIMARY_KEYS
    }
    return setup.set_up_store(Store(spark, args.store), exported_tables)


@_command("first-load", "--store", "--data", *_FLAGS)
def _first_load(spark: SparkSession, args: Options) -> None:
    """Create the store and run the initial load from the four fetch logs."""
    logs = _read_fetch_logs(
        spark, args, "brand_pages", "listing_pages", "product_pages", "review_responses"
    )
    refresh.first_load(Store(spark, args.store), *logs, _build_refresh_options(args))


@_command("refresh-listings", "--store", "--data", "--brands", "--listing-key-per-shop")
def _refresh_listings(spark: SparkSession, args: Options) -> DataFrame:
    """Run the weekly refresh: load new listings from collection pages and report on every brand."""
    pages = read_for_parsing(spark, args.data, "listing_pages")
    crawl_report = refresh.refresh_and_report_listings(
        Store(spark, args.store),
        _brands(spark, args),
        pages,
        _build_refresh_options(args),
    )
    return crawl_report.groupBy("outcome").agg(
        count("*").alias("walks"), F.sum("new_listings").alias("new_listings")
    )


@_command(
    "refresh-products",
    "--store",
    "--data",
    "--brands",
    "--batches-per-commit",
    *_PRODUCT_FLAGS,
)
def _refresh_products(spark: SparkSession, args: Options) -> None:
    """Load new snapshots from product pages."""
    refresh.refresh_products(
        Store(spark, args.store),
        _brands(spark, args),
        read_for_parsing(spark, args.data, "product_pages"),
        args.batches_per_commit,
        options=_build_refresh_options(args),
    )


@_command("refresh-reviews", "--store", "--data", "--mode")
def _refresh_reviews(spark: SparkSession, args: Options) -> None:
    """Load new review pages from review service responses."""
    responses = read_for_parsing(spark, args.data, "review_responses")
    refresh.refresh_reviews(
        Store(spark, args.store), responses, REVIEW_MODES[args.mode]
    )


@_command(
    "refresh", "--store", "--data", "--brands", "--save", "--format", *_PRODUCT_FLAGS
)
def _refresh(spark: SparkSession, args: Options) -> DataFrame:
    """Run the daily refresh of products, then reviews. Write all counts to the report folder."""
    logs = _read_fetch_logs(spark, args, "product_pages", "review_responses")
    counts = refresh.refresh_all(
        Store(spark, args.store),
        _brands(spark, args),
        *logs,
        _build_refresh_options(args),
    )
    return counts.orderBy("brand", "source_name")


@_command("start-run", "--data", "--brands", "--output", "--run-id")
def _start_run(spark: SparkSession, args: Options) -> None:
    """Publish the first collection pages to fetch in a new listing run, as JSON lines."""
    run_id = args.run_id
    if run_id is None:
        run_id = get_next_run_id(read_table(spark, args.data, "listing_pages"))
    plan = build_new_run_plan(materialize(_brands(spark, args)), run_id)
    if not plan.isEmpty():
        print(publish(plan, f"{args.output}/listings", "json"))


@_command(
    "plan", "--store", "--data", "--brands", "--output", "--due-since", "--exact-brands"
)
def _plan(spark: SparkSession, args: Options) -> None:
    """Publish the collection, product and review pages to fetch next, as JSON lines."""
    version = Store(spark, args.store).current()
    target_brands = materialize(_brands(spark, args))
    stored_listings = version.read("listing_api")
    stored_reviews = version.read("review_api")
    listing_pages, product_pages, responses = _read_fetch_logs(
        spark, args, "listing_pages", "product_pages", "review_responses"
    )
    resume_points = reviews.get_resume_points(
        stored_listings, version.read("product_api"), stored_reviews
    )
    target_listings = materialize(
        brands.filter_target_listings(stored_listings, target_brands, args.exact_brands)
    )
    due_since = args.due_since and lit(args.due_since).cast("timestamp_ntz")
    plans = {
        "listings": build_listing_plan(listing_pages, target_brands),
        "products": build_product_plan(target_listings, product_pages),
        "product_refetches": build_refetch_plan(
            target_listings, product_pages, due_since
        ),
        "reviews": reviews.build_review_plan(resume_points, with_envelopes(responses)),
        "review_gaps": reviews.build_gap_plan(resume_points, stored_reviews),
    }
    for name, plan in plans.items():
        print(publish(plan, f"{args.output}/{name}", "json"))


@_command("apply-calls", "--store", "--data", "--listing-key-per-shop")
def _apply_calls(spark: SparkSession, args: Options) -> DataFrame:
    """Apply the workers' session calls, then their write calls."""
    store = Store(spark, args.store)
    sessions.apply_session_calls(store, read_table(spark, args.data, "session_calls"))
    call_log = read_for_parsing(spark, args.data, "store_calls")
    return calls.summarize(
        calls.apply_calls(
            store, call_log, None, _build_refresh_options(args).listing_key
        )
    )


@_command("merge-states", "--store", "--data")
def _merge_states(spark: SparkSession, args: Options) -> DataFrame:
    """Update the change-only history and the current catalogue from the write calls."""
    store = Store(spark, args.store)
    call_log = read_for_parsing(spark, args.data, "store_calls")
    states.append_changes(store, call_log)
    return states.merge_into_catalogue(store, call_log).groupBy("outcome").count()


@_command("merge-ratings", "--store", "--data")
def _merge_ratings(spark: SparkSession, args: Options) -> DataFrame:
    """Merge individual ratings from review service responses into the ratings table."""
    merged = merge_ratings(
        Store(spark, args.store), *_read_fetch_logs(spark, args, "review_responses")
    )
    return merged.groupBy("outcome").count()


@_command("curate", "--store", "--output")
def _curate(spark: SparkSession, args: Options) -> DataFrame:
    """Add new snapshots to the typed history in the output store, which may be the input store."""
    added = curate_snapshots(Store(spark, args.store), Store(spark, args.output))
    return added.groupBy("layout", "labels_mended").count()


@_command("export", "--store", "--output")
def _export(spark: SparkSession, args: Options) -> DataFrame:
    """Publish the five tables as files without duplicate keys or dangling references."""
    outcomes = export_store(Store(spark, args.store), args.output)
    print(get_current_version_path(spark, args.output))
    return (
        outcomes.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome")
    )


@_command("follow", "stream", "--store", "--data", "--every", "--files-per-batch")
def _run_stream(spark: SparkSession, args: Options) -> None:
    """Run a streaming job on the landing folders in the data folder."""
    job, tables = STREAMS[args.stream]
    streams = [
        read_landing(spark, table_path(args.data, table), table, args.files_per_batch)
        for table in tables
    ]
    job(Store(spark, args.store), *streams, every=args.every).awaitTermination()


@_command("cleanup", "--store")
def _cleanup(spark: SparkSession, args: Options) -> DataFrame:
    """Delete duplicate home documents, snapshots and review pages."""
    return maintenance.delete_duplicates(Store(spark, args.store))


@_command("delete-sessions", "--store", "--where")
def _delete_sessions(spark: SparkSession, args: Options) -> DataFrame:
    """Delete sessions, cascading to all dependent rows."""
    deleted = maintenance.delete_sessions(Store(spark, args.store), expr(args.where))
    return deleted.groupBy("table_name", "cause").count()


@_command("backfill-urls", "--store")
def _backfill_urls(spark: SparkSession, args: Options) -> DataFrame:
    """Backfill the listings' URL column from their documents."""
    return listings.backfill_urls(Store(spark, args.store)).groupBy("changed").count()


@_command("repair-listings", "--store", "--data")
def _repair_listings(spark: SparkSession, args: Options) -> DataFrame:
    """Repair listings with a missing or stale URL using the latest collection pages."""
    outcomes = repair_listings(
        Store(spark, args.store), *_read_fetch_logs(spark, args, "listing_pages")
    )
    return outcomes.groupBy("outcome").count().orderBy("outcome")


@_command("renumber", "--store")
def _renumber(spark: SparkSession, args: Options) -> DataFrame:
    """Assign consecutive ids from 1 in every table and update foreign keys to snapshots."""
    id_mapping = renumber_store(Store(spark, args.store))
    counts = [
        count("*").alias("rows"),
        expr("count_if(old_id != new_id) as changed_ids"),
    ]
    return id_mapping.groupBy("table_name").agg(*counts).orderBy("table_name")


@_command("compact", "--store")
def _compact(spark: SparkSession, args: Options) -> None:
    """Compact tables that appends have fragmented across many folders."""
    maintenance.compact(Store(spark, args.store))


@_command("unused-folders", "--store")
def _unused_folders(spark: SparkSession, args: Options) -> None:
    """List the store's folders that the current version no longer uses."""
    for folder in maintenance.unused_folders(Store(spark, args.store)):
        print(folder)


@_command("pull", "--store", "--url")
def _pull(spark: SparkSession, args: Options) -> None:
    """Overwrite the store's five tables from a relational database."""
    database_sync.pull(Database(spark, args.url), Store(spark, args.store))


@_command("push", "--store", "--url")
def _push(spark: SparkSession, args: Options) -> None:
    """Insert the store's rows that are missing from the relational database."""
    print(database_sync.push(Store(spark, args.store), Database(spark, args.url)))


@_command("lookup", "products", "--store", "--save", "--format")
def _lookup(spark: SparkSession, args: Options) -> DataFrame:
    """Look up products' price history, listing and highest review page, scanning minimal data."""
    results = look_up_products(Store(spark, args.store), args.products)
    return results.orderBy("product_id", "snapshot_no")


@_command("sql", "statement", "--store", "--save", "--format")
def _sql(spark: SparkSession, args: Options) -> DataFrame:
    """Query the store's tables and diagnostic views."""
    register_views(Store(spark, args.store))
    return spark.sql(args.statement)


@_command("query", "name", "--data", "--save", "--format")
def _query(spark: SparkSession, args: Options) -> DataFrame:
    """Run a named query on a data folder without modifying the folder."""
    return discover_queries()[args.name](spark, args.data)


def _read_fetch_logs(
    spark: SparkSession, args: Options, *tables: str
) -> list[DataFrame]:
    return [read_for_parsing(spark, args.data, table) for table in tables]


def _brands(spark: SparkSession, args: Options) -> DataFrame:
    if args.brands == "all":
        directory_brands = brands.assign_single_batch(
            extract_directory_brands(*_read_fetch_logs(spark, args, "brand_pages"))
        )
        return directory_brands.withColumn("slug", brand_slug("brand"))
    return brands.build_target_brands(read_brand_file(spark, args.brands))


def _build_refresh_options(args: Options) -> RefreshOptions:
    return RefreshOptions(
        *(getattr(args, field.name, False) for field in fields(RefreshOptions))
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfwatch", description="Track shop prices, stock and reviews."
    )
    parser.set_defaults(save=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return

    if spark is None:
        logging.basicConfig()
        logging.getLogger("shelfwatch").setLevel(logging.INFO)
        # SIGTERM from a scheduler should close open sessions as failed, as Ctrl+C does.
        signal.signal(signal.SIGTERM, lambda signum, frame: sys.exit(128 + signum))
        spark = build_session(f"shelfwatch {args.command}")
    result = _COMMANDS[args.command][0](spark, args)
    if result is not None and args.save:
        result.write.format(args.format).save(args.save, header=True)
    elif result is not None:
        result.show(100, truncate=60)
