"""Vehicle pricing queries."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.learning import fair_price, segments
from forecourt.operators import peers, price_bounds, price_index
from forecourt.plans.datasets import Datasets

_PRICING_COLUMNS = ("make", "model", "year", "listing_price", "mileage")


def comparable_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vehicle's three nearest peers by mileage with the same make, model and year."""
    return peers.comparable_vehicles(
        Datasets.read(spark, data_dir).vehicles(*_PRICING_COLUMNS)
    )


def peer_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted prices that are outliers among vehicles of the same make and similar age."""
    vehicles = Datasets.read(spark, data_dir).vehicles("make", "year", "listing_price")
    return peers.peer_price_outliers(vehicles)


def depreciation_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price depreciation by age and by mileage for each make and model."""
    return peers.depreciation_by_model(
        Datasets.read(spark, data_dir).vehicles(*_PRICING_COLUMNS)
    )


def clipped_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each make's typical price range by iteratively trimming outliers."""
    return price_bounds.clipped_price_bounds(Datasets.read(spark, data_dir).graded)


def repeat_listing_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index from vehicles listed more than once."""
    return price_index.repeat_listing_price_index(
        Datasets.read(spark, data_dir).listing_fact
    )


def learn_fair_price(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-10-01"
) -> DataFrame:
    """Train on vehicles posted before `cutoff` and predict fair prices for those posted since."""
    vehicles = Datasets.read(spark, data_dir).vehicles(*fair_price.INPUT_COLUMNS)
    return fair_price.predict_fair_price(vehicles, cutoff)


def learn_vehicle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the inventory into eight market segments by price, age and mileage."""
    vehicles = Datasets.read(spark, data_dir).vehicles(
        "listing_price", "year", "mileage"
    )
    return segments.cluster_vehicles(vehicles)
