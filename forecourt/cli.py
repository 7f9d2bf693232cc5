"""Build, test and query used-vehicle listings."""

import argparse
import hashlib
import inspect
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from forecourt import queries, schemas
from forecourt.operators import checks, profiling
from forecourt.plans.build import Sources, build_all_datasets
from forecourt.plans.delivery import DeliveryPipeline
from forecourt.plans.incremental import IncrementalInventory
from forecourt.rules import DEFAULT_RULES, STRICT_RULES
from forecourt.session import start_session
from forecourt.sources import files, lookup
from forecourt.sources.csv_export import MAX_PART_BYTES, CsvExport
from forecourt.sources.csv_load import CsvLandingZone
from forecourt.sources.review_store import ReviewStore
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import scan
from forecourt.streaming import JOBS

MAX_DISPLAY_ROWS = 50
_SOURCE_OPTIONS = ("listings", "manufacturers", "reviews")


def build(options: argparse.Namespace) -> int:
    """Build and write all datasets, and show their control totals."""
    datasets = build_all_datasets(
        start_session(),
        _resolve_sources(options),
        options.output_dir,
        options.rules,
        options.database,
    )
    profiling.compute_control_totals(datasets).show(truncate=False)
    return 0


def check(options: argparse.Namespace) -> int:
    """Run data quality tests on the published datasets. Exit with status 1 if any test fails."""
    spark = start_session()
    datasets = _resolve_sources(options).read(spark, options.rules)
    tables = {name: getattr(datasets, name) for name in checks.REQUIRED_COLUMNS}
    if options.output_dir:
        for name in "listing_fact", "consumer_inventory":
            tables[name] = scan(
                spark, f"{options.output_dir}/{name}", schemas.ACCEPTED_LISTING
            )
    return _show_test_report(
        materialize(checks.published_test_report(tables, options.rules))
    )


def refresh(options: argparse.Namespace) -> int:
    """Incrementally update a stored inventory from a data directory containing only new rows."""
    spark = start_session()
    batch = _resolve_sources(options).read(spark)
    incremental = IncrementalInventory(spark, options.folder, batch.manufacturers)
    batch_name = _ingest_batch_name(
        spark, _resolve_sources(options).listings, options.edition
    )
    if batch_name in incremental.finished_deliveries():
        print(f"skipped {options.data_dir}: it has been taken in before")
        return 0
    incremental.apply(batch_name, batch.raw_listings, batch.listing_reviews)
    print(
        f"{incremental.inventory.written(batch_name).count()} vehicles changed by {options.data_dir}"
    )
    return 0


def deliver(options: argparse.Namespace) -> int:
    """Merge CSV files into the stored listings, then build, publish and test."""
    spark = start_session()
    datasets = _resolve_sources(options).read(spark)
    pipeline = DeliveryPipeline(
        spark, options.folder, datasets.manufacturers, datasets.listing_reviews
    )
    pipeline.initialize(datasets.raw_listings)
    batch_name = _ingest_batch_name(spark, options.files, options.edition)
    changes_df, report_df = pipeline.deliver(batch_name, options.files)
    changes_df.groupBy("change_type").count().show()
    return _show_test_report(report_df)


def stream(options: argparse.Namespace) -> int:
    """Run a streaming job on new files in the source tables, resuming from its checkpoint."""
    job = JOBS[options.job]
    job.run_on(start_session(), options.data_dir, options.folder, options.every).show(
        MAX_DISPLAY_ROWS
    )
    return 0


def query(options: argparse.Namespace) -> int:
    """Run a query and either write the result to a new Parquet directory or show its first rows."""
    result_df = queries.catalog()[options.name](start_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS)
    return 0


def list_queries(options: argparse.Namespace) -> int:
    """List the available queries."""
    for name, query_fn in queries.catalog().items():
        print(f"{name:32}{inspect.getdoc(query_fn)}")
    return 0


def load_csv(options: argparse.Namespace) -> int:
    """Load listing CSV files into the landing tables, skipping files that are already loaded."""
    landing_zone = CsvLandingZone(start_session(), options.folder)
    landing_zone.load_files(options.files)
    loaded_count = landing_zone.listings.read().count()
    rejected_count = landing_zone.rejected.read().count()
    print(f"{loaded_count} loaded, {rejected_count} rejected in all")
    return 0


def load_makes(options: argparse.Namespace) -> int:
    """Overwrite the manufacturer lookup table with the contents of a CSV file."""
    makes_df = lookup.load_manufacturers(start_session(), options.file, options.table)
    print(f"{makes_df.count()} makes")
    return 0


def add_reviews(options: argparse.Namespace) -> int:
    """Create the review store if needed and idempotently append each Parquet batch of decisions."""
    spark = start_session()
    store = ReviewStore(spark, options.store).create()
    for batch_path in options.deliveries:
        batch_name = _ingest_batch_name(spark, batch_path, options.edition)
        if not store.append(spark.read.parquet(batch_path), batch_name):
            print(f"skipped {batch_path}: it has been taken in before")
    print(f"{store.read().count()} decisions in all")
    return 0


def export_csv(options: argparse.Namespace) -> int:
    """Export raw listings as size-limited CSV files and show the manifest."""
    spark = start_session()
    listings_df = scan(spark, options.listings, schemas.RAW_LISTINGS)
    manifest_df = CsvExport(spark, options.output_dir).write(
        listings_df, options.max_bytes
    )
    manifest_df.select("file", "bytes", "records").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    return 0


def _show_test_report(report_df: DataFrame) -> int:
    report_df.orderBy("passed", "dataset").show(MAX_DISPLAY_ROWS, truncate=False)
    return 0 if checks.all_passed(report_df) else 1


def _ingest_batch_name(spark: SparkSession, path: str, edition: str) -> str:
    """Hash the fully qualified path and the edition into a short, unique batch name."""
    batch_key = f"{files.qualify_path(spark, path)}\n{edition}"
    return hashlib.sha256(batch_key.encode()).hexdigest()[:32]


def _resolve_sources(options: argparse.Namespace) -> Sources:
    overrides = {
        name: getattr(options, name)
        for name in _SOURCE_OPTIONS
        if getattr(options, name)
    }
    return replace(Sources.in_folder(options.data_dir), **overrides)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *positional_args: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(action=handler)
        for arg_name in positional_args:
            command_parser.add_argument(arg_name)
        return command_parser

    build_parser = add_command("build", build, "data_dir", "output_dir")
    build_parser.add_argument(
        "--database", help="catalog database in which to name all nine datasets"
    )
    check_parser = add_command("check", check, "data_dir")
    check_parser.add_argument(
        "output_dir", nargs="?", help="leave out to test a build in advance"
    )
    refresh_parser = add_command("refresh", refresh, "data_dir", "folder")
    deliver_parser = add_command("deliver", deliver, "files", "data_dir", "folder")
    reviews_parser = add_command("add-reviews", add_reviews, "store")
    reviews_parser.add_argument("deliveries", nargs="*")
    for subparser in (refresh_parser, deliver_parser, reviews_parser):
        subparser.add_argument(
            "--edition",
            default="",
            help="a delivery is known by its full path; name an edition if a path is used again",
        )
    for subparser in (build_parser, check_parser, refresh_parser, deliver_parser):
        for name in _SOURCE_OPTIONS:
            subparser.add_argument(
                f"--{name}", help="PATH, table:NAME or stored:PATH to use instead"
            )
    for subparser in (build_parser, check_parser):
        subparser.add_argument(
            "--strict",
            dest="rules",
            action="store_const",
            const=STRICT_RULES,
            default=DEFAULT_RULES,
            help="switch on the repairs that leave one row per listing",
        )
    stream_parser = add_command("stream", stream)
    stream_parser.add_argument("job", choices=JOBS)
    stream_parser.add_argument("data_dir")
    stream_parser.add_argument("folder")
    stream_parser.add_argument(
        "--every", help='keep running, at an interval like "1 hour"'
    )
    query_parser = add_command("query", query)
    query_parser.add_argument("name", choices=queries.catalog(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output")
    add_command("list", list_queries)
    add_command("load-csv", load_csv, "files", "folder")
    add_command("load-makes", load_makes, "file", "table")
    export_parser = add_command("export-csv", export_csv, "listings", "output_dir")
    export_parser.add_argument("--max-bytes", type=int, default=MAX_PART_BYTES)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit status."""
    options = _build_parser().parse_args(argv)
    return options.action(options)
