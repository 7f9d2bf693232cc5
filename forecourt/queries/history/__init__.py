"""Queries over each vehicle's listing history."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import history
from forecourt.plans.datasets import Datasets


def vin_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listing prices per vehicle: count, average, range, first and latest."""
    return history.vin_price_summary(Datasets.read(spark, data_dir).listing_fact)


def vin_price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's listing prices in posting order, each with the previous price."""
    return history.vin_price_timeline(Datasets.read(spark, data_dir).listing_fact)


def inventory_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory vehicle with all its accepted listings, newest first."""
    return history.inventory_with_history(Datasets.read(spark, data_dir).listing_fact)


def alternating_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose price changes and then reverts within a week."""
    return history.alternating_prices(Datasets.read(spark, data_dir).listing_fact)


def inventory_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period during which each listing was its vehicle's latest accepted listing."""
    return history.inventory_validity_periods(
        Datasets.read(spark, data_dir).listing_fact
    )


def inventory_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end inventory size and average price by state."""
    return history.inventory_month_end(Datasets.read(spark, data_dir).listing_fact)


def syndicated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings cross-posted to other regions within a day."""
    return history.syndicated_listings(Datasets.read(spark, data_dir).listing_fact)


def odometer_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted listings with mileage well below an earlier reading for the same vehicle."""
    return history.odometer_rollbacks(Datasets.read(spark, data_dir).listing_fact)


def vin_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find VINs whose listings have conflicting vehicle attributes."""
    return history.vin_attribute_conflicts(Datasets.read(spark, data_dir).listing_fact)
