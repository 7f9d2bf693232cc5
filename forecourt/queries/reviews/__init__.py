"""Review status reports and audits of released and withheld listings."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import reconciliation, review, review_reports
from forecourt.plans.datasets import Datasets
from forecourt.sources.tables import read_table


def latest_review_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review for each listing."""
    return review.latest_review_per_listing(
        read_table(spark, data_dir, "listing_reviews")
    )


def conflicting_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with conflicting reviews."""
    return review_reports.conflicting_reviews(
        read_table(spark, data_dir, "listing_reviews")
    )


def issue_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize co-occurring issues and the review outcomes for each combination."""
    return review_reports.issue_combinations(Datasets.read(spark, data_dir).audit_queue)


def review_backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flagged listings awaiting a decision, by state and age."""
    return review_reports.review_backlog_aging(
        Datasets.read(spark, data_dir).audit_queue
    )


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report decision counts and time from posting to decision, by week and outcome."""
    return review_reports.review_turnaround(
        Datasets.read(spark, data_dir).decided_queue
    )


def correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level audit log of the values changed by reviews."""
    return review_reports.correction_log(Datasets.read(spark, data_dir).decided_queue)


def blocked_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approved or corrected listings that are still excluded from the history."""
    return review_reports.blocked_releases(
        Datasets.read(spark, data_dir).resolve_reviews
    )


def ineffective_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that the build ignores, with the reason for each."""
    datasets = Datasets.read(spark, data_dir)
    return review_reports.ineffective_reviews(
        datasets.listing_reviews, datasets.raw_listings, datasets.graded
    )


def listing_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final pipeline outcome of each raw listing."""
    datasets = Datasets.read(spark, data_dir)
    published = datasets.history_and_vehicles("listing_id")
    return reconciliation.listing_disposition(
        datasets.raw_listings, datasets.audit_queue, *published
    )


def held_back_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that are stale or missing in the inventory because of the audit queue."""
    datasets = Datasets.read(spark, data_dir)
    published = datasets.history_and_vehicles(
        "listing_id", "listing_price", "posting_date"
    )
    return reconciliation.held_back_vehicles(datasets.audit_queue, *published)


def excluded_title_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published vehicles that have an excluded title in any listing or review."""
    datasets = Datasets.read(spark, data_dir)
    vehicles = datasets.vehicles("listing_id", "title_status")
    return reconciliation.excluded_title_leaks(
        vehicles, datasets.raw_listings, datasets.listing_reviews
    )


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of published vehicles, stratified by state and resolution."""
    return reconciliation.spot_check_sample(
        Datasets.read(spark, data_dir).consumer_inventory
    )
