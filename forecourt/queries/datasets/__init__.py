"""Queries for the nine datasets and the jobs that build and refresh them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import profiling
from forecourt.plans import build
from forecourt.plans.datasets import Datasets
from forecourt.plans.delivery import DeliveryPipeline
from forecourt.plans.incremental import IncrementalInventory
from forecourt.rules import STRICT_RULES
from forecourt.sources.published import publish_table, publish_view
from forecourt.sources.review_store import ReviewStore
from forecourt.sources.scratch import create_scratch_folder
from forecourt.sources.tables import read_table, split_by_time


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view, with column names and case normalized and no excluded titles."""
    return publish_view(Datasets.read(spark, data_dir).stage_listings, "stage_listings")


def repair_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing makes in staged listings from the model text, and grade the model."""
    return Datasets.read(spark, data_dir).repair_make_model


def grade_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repaired listings with a price quality grade and reason."""
    return Datasets.read(spark, data_dir).grade_price


def grade_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully graded listings that feed the audit queue and listing history."""
    return Datasets.read(spark, data_dir).grade_mileage


def audit_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged listings with one flag per issue type and any reviews."""
    return Datasets.read(spark, data_dir).audit_queue


def quarantine_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rejected listings, with their flags and review decision, to a quarantine table."""
    rejected = Datasets.read(spark, data_dir).quarantine_rejected
    return publish_table(
        rejected, f"{create_scratch_folder(spark)}/quarantine_rejected"
    )


def resolve_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved and corrected listings after regrading."""
    return Datasets.read(spark, data_dir).resolve_reviews


def listing_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of listings accepted automatically or released by a review."""
    return Datasets.read(spark, data_dir).listing_fact


def strict_listing_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history under `STRICT_RULES`, with exactly one row per accepted listing."""
    return Datasets.read(spark, data_dir, STRICT_RULES).listing_fact


def consumer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table with the latest accepted listing for each vehicle."""
    vehicles = Datasets.read(spark, data_dir).consumer_inventory
    return publish_table(vehicles, f"{create_scratch_folder(spark)}/consumer_inventory")


def inventory_as_known_on(
    spark: SparkSession, data_dir: str, day: str = "2024-10-01"
) -> DataFrame:
    """Return the inventory as of the start of `day`, ignoring later loads and reviews."""
    return Datasets.read(spark, data_dir).as_known_on(day).consumer_inventory


def strict_inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory vehicles that switching to `STRICT_RULES` would add, change or remove."""
    datasets = Datasets.read(spark, data_dir)
    strict_datasets = replace(datasets, rules=STRICT_RULES)
    return build.diff_inventory(
        datasets.consumer_inventory, strict_datasets.consumer_inventory
    )


def build_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full build and return the control totals of the nine published datasets."""
    sources = build.Sources.in_folder(data_dir)
    return profiling.compute_control_totals(
        build.build_all_datasets(spark, sources, create_scratch_folder(spark))
    )


def deliver_csv_to_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV export, build and publish, and return each vehicle with its change status."""
    datasets = Datasets.read(spark, data_dir)
    pipeline = DeliveryPipeline(
        spark,
        create_scratch_folder(spark),
        datasets.manufacturers,
        datasets.listing_reviews,
    )
    pipeline.initialize(datasets.raw_listings)
    return pipeline.deliver(
        "export", read_table(spark, data_dir, "listing_csv_records")
    ).vehicles


def rebuild_after_reviews(
    spark: SparkSession, data_dir: str, since: str = "2024-07-01"
) -> DataFrame:
    """Return inventory changes caused by undated reviews and those on or after `since`."""
    scratch_dir = create_scratch_folder(spark)
    store = ReviewStore(spark, f"{scratch_dir}/reviews").create()
    raw_listings, makes = (
        read_table(spark, data_dir, name) for name in ("raw_listings", "manufacturers")
    )
    reviews = read_table(spark, data_dir, "listing_reviews")
    for batch_id, review_batch in split_by_time(
        reviews, "reviewed_at", [since]
    ).items():
        store.append(review_batch, batch_id)
        changes = build.rebuild_inventory(
            raw_listings, makes, store, f"{scratch_dir}/inventory"
        )
    return changes


def incremental_inventory_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[str, ...] = ("2024-10-01", "2024-12-01"),
) -> DataFrame:
    """Load the sources in batches split at `cutoffs` and return the stored inventory."""
    makes = read_table(spark, data_dir, "manufacturers")
    listing_batches = split_by_time(
        read_table(spark, data_dir, "raw_listings"), "loaded_at", cutoffs
    )
    review_batches = split_by_time(
        read_table(spark, data_dir, "listing_reviews"), "reviewed_at", cutoffs
    )
    incremental = IncrementalInventory(spark, create_scratch_folder(spark), makes)
    for batch_id in listing_batches:
        incremental.apply(batch_id, listing_batches[batch_id], review_batches[batch_id])
    return incremental.inventory.read()
