"""Incrementally maintain the inventory table from a stream of listings or review decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from forecourt import schemas
from forecourt.operators import cleaning, inventory, review
from forecourt.plans.datasets import Datasets
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.sources.scratch import materialize
from forecourt.sources.upserts import upsert_latest
from forecourt.streaming.job import StreamJob, create_foreach_batch_writer


class InventoryFromListings(StreamJob):
    """Maintains each vehicle's latest accepted listing as new listings arrive."""

    STATIC_TABLES = ("manufacturers", "listing_reviews")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        manufacturers: DataFrame,
        reviews: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder, rules)
        self._manufacturers = manufacturers
        self._reviews = reviews
        self._inventory = self.table("inventory", schemas.ACCEPTED_LISTING, ["vin"])

    def writers(self, listings: DataFrame) -> dict[str, DataStreamWriter]:
        # Column pruning doesn't cross the foreachBatch boundary, so drop large text columns first.
        return {
            "inventory": create_foreach_batch_writer(
                listings.drop("description", "image_url"), self._store
            )
        }

    def result(self) -> DataFrame:
        return self._inventory.read()

    def _store(self, batch_df: DataFrame, label: str) -> None:
        accepted_listings = Datasets(
            batch_df, self._manufacturers, self._reviews, self.rules
        ).listing_fact
        upsert_latest(
            self._inventory, accepted_listings, inventory.LISTING_ORDER, label
        )


class InventoryFromDecisions(StreamJob):
    """Applies incoming review decisions to the inventory, using the latest decision per listing.

    A newer decision can revoke a listing's release or reassign it to another VIN. Each micro-batch
    therefore recomputes the releases of listings whose decision changed, and re-ranks the listings
    of both their previous and current VINs. Vehicles with no accepted listing left are deleted.
    """

    STATIC_TABLES = ("raw_listings", "manufacturers")
    STREAMED_TABLES = ("listing_reviews",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listings: DataFrame,
        manufacturers: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder, rules)
        self._graded = cleaning.grade_listings(listings, manufacturers, rules)
        self._flagged = self.table("flagged", schemas.GRADED, index=["listing_id"])
        self._fallbacks = self.table(
            "fallbacks", schemas.ACCEPTED_LISTING, index=["vin"]
        )
        self._decisions = self.table("decisions", schemas.REVIEWS, ["listing_id"])
        self._releases = self.table(
            "releases", schemas.ACCEPTED_LISTING, ["vin", "listing_id"], index=["vin"]
        )
        self._inventory = self.table("inventory", schemas.ACCEPTED_LISTING, ["vin"])

    def writers(self, reviews: DataFrame) -> dict[str, DataStreamWriter]:
        self._start_without_reviews()
        return {
            "inventory": create_foreach_batch_writer(
                reviews.filter("listing_id IS NOT NULL"), self._store
            )
        }

    def result(self) -> DataFrame:
        return self._inventory.read()

    def _start_without_reviews(self) -> None:
        """Seed the flagged listings and the fallback inventory used when none are released."""
        baseline_inventory = inventory.consumer_inventory(
            inventory.automated_history(self._graded)
        )
        self._flagged.replace(review.filter_flagged(self._graded), "start")
        self._fallbacks.replace(baseline_inventory, "start")
        self._inventory.replace(self._fallbacks.read(), "start")

    def _store(self, batch_df: DataFrame, label: str) -> None:
        upsert_latest(self._decisions, batch_df, review.REVIEW_ORDER, label)
        changed_decisions = self._decisions.written(label)

        listings = materialize(self._flagged.lookup(changed_decisions))

        def compute_releases(decisions: DataFrame) -> DataFrame:
            queue = review.decided_queue(listings, decisions, self.rules)
            return inventory.reviewed_history(review.resolve_reviews(queue, self.rules))

        previous_releases = compute_releases(
            self._decisions.lookup(changed_decisions, before=label)
        )
        self._releases.upsert(
            compute_releases(changed_decisions), label, clear=previous_releases
        )

        affected_releases = previous_releases.unionByName(self._releases.written(label))
        affected_vins = materialize(affected_releases.select("vin").distinct())
        candidates = self._fallbacks.lookup(affected_vins).unionByName(
            self._releases.lookup(affected_vins)
        )
        self._inventory.upsert(
            inventory.consumer_inventory(candidates), label, clear=affected_vins
        )
