"""Individual build steps, run in isolation to inspect each rule's effect on real data."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import cleaning, inventory, review
from forecourt.plans.datasets import Datasets
from forecourt.sources import csv_load
from forecourt.sources.tables import read_table


def parse_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV export into typed values, keeping the raw text of rejected records."""
    records = read_table(spark, data_dir, "listing_csv_records")
    return csv_load.parse_records(records.filter("record_no != 0"))


def latest_load_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw listings, keeping the latest load of each."""
    return cleaning.latest_load_per_listing(read_table(spark, data_dir, "raw_listings"))


def project_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the listing columns from the raw table and standardize their names."""
    return cleaning.project_listings(read_table(spark, data_dir, "raw_listings"))


def normalize_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize text case in all listings, regardless of title status."""
    return cleaning.normalize_case(project_listings(spark, data_dir))


def exclude_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that pass the title filter, without normalizing their values."""
    return cleaning.exclude_titles(project_listings(spark, data_dir))


def match_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged listings with each make that prefixes the model where the make is missing."""
    datasets = Datasets.read(spark, data_dir)
    return cleaning.match_manufacturer(datasets.stage_listings, datasets.manufacturers)


def flag_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all graded listings with their five issue flags."""
    return Datasets.read(spark, data_dir).graded


def keep_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with at least one issue, before the join to reviews."""
    return review.filter_flagged(flag_issues(spark, data_dir))


def attach_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reviews to all graded listings, including those outside the audit queue."""
    datasets = Datasets.read(spark, data_dir)
    return review.join_reviews(datasets.grade_mileage, datasets.listing_reviews)


def select_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved or updated audit queue rows with their original values."""
    return review.filter_releasable(Datasets.read(spark, data_dir).decided_queue)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to approved or updated rows, keeping their original grades."""
    return review.apply_corrections(select_reviewed(spark, data_dir))


def accept_automatically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows accepted without review."""
    return inventory.automated_history(Datasets.read(spark, data_dir).graded)


def release_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that pass all rules after correction."""
    return inventory.reviewed_history(
        Datasets.read(spark, data_dir).resolve_reviews, ["updated"]
    )


def release_approved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows whose suspicious values were approved in review."""
    return inventory.reviewed_history(
        Datasets.read(spark, data_dir).resolve_reviews, ["approved"]
    )


def rank_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each vehicle's history rows newest first; rows with rank 1 form the inventory."""
    return inventory.rank_listings(Datasets.read(spark, data_dir).listing_fact)
