"""Ingestion and export queries for listings and reviews."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.merge import AdvertisementTable
from forecourt.sources import csv_load
from forecourt.sources.csv_export import MAX_PART_BYTES, CsvExport
from forecourt.sources.review_store import ReviewStore
from forecourt.sources.scratch import create_scratch_folder
from forecourt.sources.tables import read_table, split_by_time


def scan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw listings and validate them against the declared schema."""
    return read_table(spark, data_dir, "raw_listings")


def scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews and validate them against the declared schema."""
    return read_table(spark, data_dir, "listing_reviews")


def review_store_append(
    spark: SparkSession, data_dir: str, cutoffs: tuple[str, ...] = ("2024-07-01",)
) -> DataFrame:
    """Append all reviews to a new store in batches split at `cutoffs` and return its contents."""
    store = ReviewStore(spark, create_scratch_folder(spark)).create()
    reviews = read_table(spark, data_dir, "listing_reviews")
    for batch_id, review_batch in split_by_time(
        reviews, "reviewed_at", cutoffs
    ).items():
        store.append(review_batch, batch_id)
    return store.read()


def ingest_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed records of the CSV export into a typed table."""
    landing_zone = csv_load.CsvLandingZone(spark, create_scratch_folder(spark))
    landing_zone.load(read_table(spark, data_dir, "listing_csv_records"))
    return landing_zone.advertisements()


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, loaded, rejected and partially parsed records per CSV file."""
    return csv_load.csv_load_report(read_table(spark, data_dir, "listing_csv_records"))


def merge_listing_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV export and return the current listings, each with its merge action."""
    table = AdvertisementTable(spark, create_scratch_folder(spark))
    table.initialize(read_table(spark, data_dir, "raw_listings"))
    table.merge("export", read_table(spark, data_dir, "listing_csv_records"))
    return table.read("export")


def export_csv_parts(
    spark: SparkSession, data_dir: str, max_bytes: int = MAX_PART_BYTES
) -> DataFrame:
    """Export the raw listings to CSV files of at most `max_bytes` and read them back."""
    export = CsvExport(spark, f"{create_scratch_folder(spark)}/export")
    export.write(read_table(spark, data_dir, "raw_listings"), max_bytes)
    return export.read()
