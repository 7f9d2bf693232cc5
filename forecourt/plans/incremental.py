"""Incremental updates to the history and inventory for each delivery, without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.operators import cleaning, inventory, review
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.sources.scratch import scratch_scope
from forecourt.sources.stored import StoredTable
from forecourt.sources.upserts import upsert_latest


class IncrementalInventory:
    """Maintains history and inventory tables equivalent to a full build over all deliveries so far.

    All reviews apply, so the history is append-only. A delivery adds its clean listings, its flagged
    listings resolved by any review so far, and earlier flagged listings resolved by its reviews.
    Each write is labelled with the delivery id, so an interrupted delivery can resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        manufacturers: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        rules.require_off("latest_load_only", "latest_review_only", "null_dates_first")
        self._manufacturers = manufacturers
        self._rules = rules
        index_columns = ["listing_id"]
        self._flagged = StoredTable(
            spark, f"{folder}/flagged", schemas.GRADED, index=index_columns
        )
        self._reviews = StoredTable(
            spark, f"{folder}/reviews", schemas.REVIEWS, index=index_columns
        )
        self.history = StoredTable(spark, f"{folder}/history", schemas.ACCEPTED_LISTING)
        self.inventory = StoredTable(
            spark, f"{folder}/inventory", self.history.schema, ["vin"]
        )

    def finished_deliveries(self) -> list[str]:
        """Return the ids of the deliveries committed to the inventory, in order."""
        return self.inventory.labels()

    def apply(self, delivery_id: str, listings: DataFrame, reviews: DataFrame) -> None:
        """Ingest a delivery's raw listings and reviews, unless it has already been applied."""
        finished = self.finished_deliveries()
        if delivery_id in finished:
            return
        if interrupted := set(self._flagged.labels()) - {*finished, delivery_id}:
            raise RuntimeError(
                f"delivery {interrupted.pop()} was stopped; apply it again first"
            )

        graded = cleaning.grade_listings(listings, self._manufacturers, self._rules)
        self._flagged.append(review.filter_flagged(graded), delivery_id)
        self._reviews.append(reviews, delivery_id)

        new_flagged = self._flagged.written(delivery_id)
        new_reviews = self._reviews.written(delivery_id)
        prior_flagged = self._flagged.lookup(new_reviews, before=delivery_id)
        combined_reviews = new_reviews.unionByName(
            self._reviews.lookup(new_flagged, before=delivery_id)
        )
        queue = review.decided_queue(
            new_flagged, combined_reviews, self._rules
        ).unionByName(review.decided_queue(prior_flagged, new_reviews, self._rules))
        resolved = review.resolve_reviews(queue, self._rules)
        self.history.append(inventory.listing_fact(graded, resolved), delivery_id)
        with scratch_scope():
            accepted = self.history.written(delivery_id)
            upsert_latest(
                self.inventory, accepted, inventory.LISTING_ORDER, delivery_id
            )
