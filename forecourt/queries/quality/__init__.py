"""Data quality checks and profiling queries."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import checks, cleaning, inventory, profiling, sketches
from forecourt.plans.datasets import Datasets
from forecourt.rules import RESOLUTIONS, REVIEW_STATUSES
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import read_table


def _get_tables_to_check(
    datasets: Datasets, history: DataFrame
) -> dict[str, DataFrame]:
    return {
        "stage_listings": datasets.stage_listings,
        "listing_fact": history,
        "consumer_inventory": inventory.consumer_inventory(history),
    }


def data_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations for each of the 16 data tests on staging, history and inventory."""
    datasets = Datasets.read(spark, data_dir)
    _, history = datasets.graded_and_history()
    return checks.data_test_report(
        _get_tables_to_check(datasets, history), checks.standard_tests()
    )


def check_unique_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listing IDs in staging, history or inventory."""
    datasets = Datasets.read(spark, data_dir)
    graded, history = datasets.graded_and_history()
    search_tables = {"stage_listings": graded, "consumer_inventory": history}
    return checks.union_findings(
        {
            name: checks.check_unique(df, "listing_id", search_tables.get(name))
            for name, df in _get_tables_to_check(datasets, history).items()
        }
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging, history or inventory rows with nulls in required columns."""
    datasets = Datasets.read(spark, data_dir)
    _, history = datasets.graded_and_history()
    tables = _get_tables_to_check(datasets, history)
    output_columns = [
        "column_name",
        "listing_id",
        "vin",
        "listing_price",
        "posting_date",
    ]
    return checks.union_findings(
        {
            name: checks.check_not_null(df, checks.REQUIRED_COLUMNS[name]).select(
                *output_columns
            )
            for name, df in tables.items()
        }
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resolutions and review statuses outside their accepted values."""
    datasets = Datasets.read(spark, data_dir)
    return checks.union_findings(
        {
            "listing_fact": checks.check_accepted_values(
                datasets.listing_fact, "record_resolution", RESOLUTIONS
            ),
            "listing_reviews": checks.check_accepted_values(
                datasets.listing_reviews, "approval_status", REVIEW_STATUSES
            ),
        }
    )


def check_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zero and negative prices in staging, and any that reached the inventory."""
    datasets = Datasets.read(spark, data_dir)
    tables = {
        "stage_listings": datasets.stage_listings,
        "consumer_inventory": datasets.vehicles("listing_id", "listing_price"),
    }
    return checks.union_findings(
        {name: checks.check_positive_price(df) for name, df in tables.items()}
    )


def check_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inventory vehicles with invalid map coordinates."""
    return checks.check_coordinates(Datasets.read(spark, data_dir).consumer_inventory)


def check_excluded_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find excluded titles in the source, and any that reached staging or the inventory."""
    datasets = Datasets.read(spark, data_dir)
    _, history = datasets.graded_and_history()
    # Staging is a row-level transform, so only source rows with an excluded title need checking.
    excluded_listings = materialize(
        cleaning.stage_excluded_title_listings(datasets.raw_listings)
    )
    tables = {
        "raw_listings": excluded_listings,
        "stage_listings": cleaning.exclude_titles(excluded_listings),
        "consumer_inventory": inventory.consumer_inventory(history),
    }
    return checks.union_findings(
        {name: checks.check_excluded_titles(df) for name, df in tables.items()}
    )


def profile_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, extremes and exact upper quantiles of price and mileage."""
    return profiling.profile_tails(Datasets.read(spark, data_dir).graded)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values in each source column."""
    return profiling.profile_columns(read_table(spark, data_dir, "raw_listings"))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings and entire vehicles that each candidate threshold would send to review."""
    return profiling.threshold_sensitivity(
        Datasets.read(spark, data_dir).stage_listings
    )


def quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each listing issue type by region, by state and overall."""
    return profiling.quality_rollup(Datasets.read(spark, data_dir).graded)


def approx_tail_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of price and mileage for each make."""
    return sketches.approx_tail_quantiles(read_table(spark, data_dir, "raw_listings"))


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts by state and month from stored, mergeable sketches."""
    vehicle_sketches = sketches.build_vehicle_sketches(
        read_table(spark, data_dir, "raw_listings")
    )
    return sketches.combine_vehicle_sketches(materialize(vehicle_sketches))


def approx_frequent_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placeholder and mass-posted VINs with their approximate listing counts."""
    return sketches.approx_frequent_vins(read_table(spark, data_dir, "raw_listings"))
