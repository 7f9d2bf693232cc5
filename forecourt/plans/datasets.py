"""The nine pipeline datasets, from staged advertisements to the consumer inventory."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.functions.times import is_before
from forecourt.operators import cleaning, inventory, review
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import read_table

DATASET_NAMES = (
    "stage_listings",
    "repair_make_model",
    "grade_price",
    "grade_mileage",
    "audit_queue",
    "quarantine_rejected",
    "resolve_reviews",
    "listing_fact",
    "consumer_inventory",
)


def project_grading_stage(graded: DataFrame, last_grade: str) -> DataFrame:
    """Select a stage's output: listing columns, then make, model and grades through `last_grade`."""
    passthrough_columns = [
        name for name in schemas.LISTING.names if name not in ("make", "model")
    ]
    grade_columns = schemas.GRADES.names
    return graded.selectExpr(
        *passthrough_columns,
        "make",
        "model",
        *grade_columns[: grade_columns.index(last_grade) + 1]
    )


@dataclass(frozen=True, eq=False)
class Datasets:
    """The pipeline datasets, exposed as lazy DataFrames over the three sources."""

    raw_listings: DataFrame
    manufacturers: DataFrame
    listing_reviews: DataFrame
    rules: Rules = DEFAULT_RULES

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
    ) -> "Datasets":
        """Create the datasets from the source tables in `data_dir`."""
        sources = ("raw_listings", "manufacturers", "listing_reviews")
        return cls(*(read_table(spark, data_dir, name) for name in sources), rules)

    def as_known_on(self, cutoff_date: str) -> "Datasets":
        """Return point-in-time datasets using only loads and reviews from before `cutoff_date`."""
        return replace(
            self,
            raw_listings=self.raw_listings.filter(is_before("loaded_at", cutoff_date)),
            listing_reviews=self.listing_reviews.filter(
                is_before("reviewed_at", cutoff_date)
            ),
        )

    @cached_property
    def stage_listings(self) -> DataFrame:
        """Advertisements with standardized names and casing, without the excluded title statuses."""
        return cleaning.stage_listings(self.raw_listings, self.rules)

    @cached_property
    def graded(self) -> DataFrame:
        """Listings with all quality grades and issue flags. Downstream datasets derive from these."""
        return cleaning.grade_listings(
            self.raw_listings, self.manufacturers, self.rules
        )

    @cached_property
    def repair_make_model(self) -> DataFrame:
        """Staged listings with makes recovered and models graded."""
        return project_grading_stage(self.graded, "model_quality_status")

    @cached_property
    def grade_price(self) -> DataFrame:
        """Repaired listings with prices graded."""
        return project_grading_stage(self.graded, "price_quality_reason")

    @cached_property
    def grade_mileage(self) -> DataFrame:
        """Repaired listings with prices and mileages graded."""
        return project_grading_stage(self.graded, "mileage_quality_status")

    @cached_property
    def audit_queue(self) -> DataFrame:
        """Flagged listings with their issue flags and reviews."""
        return review.audit_queue(self.graded, self.listing_reviews, self.rules)

    @cached_property
    def decided_queue(self) -> DataFrame:
        """Audit queue rows that are approved, updated or rejected."""
        return review.decided_queue(self.graded, self.listing_reviews, self.rules)

    @cached_property
    def quarantine_rejected(self) -> DataFrame:
        """Flagged listings that a review rejected."""
        return review.quarantine_rejected(self.decided_queue)

    @cached_property
    def resolve_reviews(self) -> DataFrame:
        """Approved and corrected listings, regraded."""
        return review.resolve_reviews(self.decided_queue, self.rules)

    @cached_property
    def listing_fact(self) -> DataFrame:
        """The history of all accepted listings."""
        return inventory.listing_fact(self.graded, self.resolve_reviews)

    @cached_property
    def consumer_inventory(self) -> DataFrame:
        """The latest accepted listing for each vehicle."""
        return inventory.consumer_inventory(self.listing_fact, self.rules)

    def vehicles(self, *columns: str) -> DataFrame:
        """Return `vin` and `columns` of the inventory, pruning other columns early to reduce cost."""
        return inventory.consumer_inventory(
            self.listing_fact, self.rules, ("vin", *columns)
        )

    def graded_and_history(self) -> tuple[DataFrame, DataFrame]:
        """Return the graded listings and history, backed by scratch tables from one source scan.

        Most of the history is a filter of the graded listings, so only its reviewed rows are
        materialized separately.
        """
        graded = materialize(self.graded)
        queue = review.decided_queue(graded, self.listing_reviews, self.rules)
        reviewed = inventory.reviewed_history(review.resolve_reviews(queue, self.rules))
        return graded, inventory.automated_history(graded).unionByName(
            materialize(reviewed)
        )

    def history_and_vehicles(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Return `vin` and `columns` of the history and inventory, computing the history once."""
        output_columns = ("vin", *columns)
        history = materialize(
            self.listing_fact.selectExpr(
                "vin", *inventory.listing_order(output_columns)
            )
        )
        vehicles = inventory.consumer_inventory(history, self.rules, output_columns)
        return history.selectExpr(*output_columns), vehicles
