"""End-to-end pipeline for a CSV export: load, merge, rebuild, publish and test."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.functions.sql import with_sql_columns
from forecourt.operators import checks
from forecourt.plans import build
from forecourt.plans.datasets import Datasets
from forecourt.plans.merge import AdvertisementTable
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.scale.splits import small_splits
from forecourt.sources import files
from forecourt.sources.published import publish_table
from forecourt.sources.stored import StoredTable


class DeliveryOutcome(NamedTuple):
    """Every vehicle with its change type, and the data test report for the published tables."""

    vehicles: DataFrame
    test_report: DataFrame


class DeliveryPipeline:
    """Maintains the advertisements table and the tables published from it, all under `folder`.

    The manufacturers and reviews are read-only. All reviews apply to every build, so an earlier
    decision also covers a redelivered advertisement.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        manufacturers: DataFrame,
        reviews: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        self._spark = spark
        self._folder = folder
        self._manufacturers = manufacturers
        self._reviews = reviews
        self._rules = rules
        self._shown_before = StoredTable(
            spark, f"{folder}/shown_before", schemas.ACCEPTED_LISTING
        )
        self.advertisements = AdvertisementTable(spark, folder)
        self.inventory_path = f"{folder}/consumer_inventory"

    def initialize(self, raw: DataFrame) -> None:
        """Seed the advertisements and inventory, if missing, from the latest load per id in `raw`."""
        self.advertisements.initialize(raw)
        if not files.exists(self._spark, self.inventory_path):
            with small_splits(self._spark):
                publish_table(self._datasets().consumer_inventory, self.inventory_path)

    def deliver(self, delivery_id: str, export: DataFrame | str) -> DeliveryOutcome:
        """Run the pipeline on `export`, a DataFrame of CSV records or a path to CSV files.

        Failed data tests are reported but do not block publishing. Retries are idempotent: changes
        are computed against the inventory snapshot saved by the first attempt.
        """
        self._shown_before.replace(
            self._spark.read.parquet(self.inventory_path), delivery_id
        )
        with small_splits(self._spark):
            self.advertisements.merge(delivery_id, export)
            published = build.publish_datasets(self._datasets(), self._folder)
            test_results = checks.published_test_report(published, self._rules)
            report = publish_table(test_results, f"{self._folder}/data_test_report")
        return DeliveryOutcome(
            build.inventory_with_changes(
                self._shown_before.written(delivery_id), published["consumer_inventory"]
            ),
            report,
        )

    def _datasets(self) -> Datasets:
        # The table is already deduplicated by id, so the load timestamp has no effect.
        current = with_sql_columns(
            self.advertisements.current(), loaded_at="CAST(NULL AS timestamp_ntz)"
        )
        return Datasets(current, self._manufacturers, self._reviews, self._rules)
