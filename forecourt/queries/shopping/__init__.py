"""Shopper dashboard queries: searches, loans, filters, drill-downs and the map."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import dashboard, financing, search
from forecourt.plans.datasets import Datasets
from forecourt.sources.tables import read_table

_OFFER_COLUMNS = ("listing_id", "make", "model", "year", "listing_price", "mileage")


def search_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles that match each saved search."""
    vehicles = Datasets.read(spark, data_dir).vehicles(*_OFFER_COLUMNS, "state")
    return search.search_inventory(
        vehicles, read_table(spark, data_dir, "saved_searches")
    )


def shopper_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten newest matches by model year within budget for each saved search."""
    return search.shopper_shortlist(
        Datasets.read(spark, data_dir).vehicles(*_OFFER_COLUMNS, "state"),
        read_table(spark, data_dir, "saved_searches"),
        read_table(spark, data_dir, "financing_scenarios"),
    )


def nearby_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles within each shopper's search radius."""
    vehicles = Datasets.read(spark, data_dir).consumer_inventory
    return search.nearby_inventory(
        vehicles, read_table(spark, data_dir, "saved_searches")
    )


def loan_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly payment for each vehicle under each financing scenario."""
    vehicles = Datasets.read(spark, data_dir).vehicles("listing_price")
    return financing.loan_quotes(
        vehicles, read_table(spark, data_dir, "financing_scenarios")
    )


def affordable_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles whose payment is within each scenario's monthly budget."""
    vehicles = Datasets.read(spark, data_dir).vehicles(*_OFFER_COLUMNS)
    scenarios = read_table(spark, data_dir, "financing_scenarios")
    return financing.affordable_inventory(vehicles, scenarios)


def affordability_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each state's inventory that is affordable under each scenario."""
    vehicles = Datasets.read(spark, data_dir).vehicles(
        "listing_price", "mileage", "state"
    )
    scenarios = read_table(spark, data_dir, "financing_scenarios")
    return financing.affordability_by_market(vehicles, scenarios)


def inventory_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle count and price range for each facet value."""
    vehicles = Datasets.read(spark, data_dir).vehicles(
        "listing_price", *dashboard.FACETS
    )
    return dashboard.inventory_facets(vehicles)


def inventory_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up price and mileage by make, model and year, including a grand total."""
    return dashboard.inventory_price_rollup(
        Datasets.read(spark, data_dir).vehicles(*_OFFER_COLUMNS)
    )


def inventory_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the inventory into map grid cells at three zoom levels."""
    return dashboard.inventory_map_cells(
        Datasets.read(spark, data_dir).consumer_inventory
    )
